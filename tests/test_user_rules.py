"""Test user-defined reducers, aggregators, and partition and group functions against pure Python."""

import math
import random
from collections import defaultdict
from datetime import date
from functools import reduce
from operator import itemgetter

import numpy as np
import pyarrow.compute as pc
import pytest
from pyspark.errors import PythonException
from pyspark.sql.functions import col, desc, lit, nullif

from tests.support import feed, make_df, collect_sorted_rows, count_shuffled_rows
from tillhouse.feeds.price_bars import price_bars, store_quote_summaries
from tillhouse.operators.folds import Aggregator, reduce_by_key, from_row_function
from tillhouse.operators.user_rules import map_groups, map_partitions
from tillhouse.shop.best_purchases import unbeaten_purchases
from tillhouse.shop.bid_replay import replay_auctions
from tillhouse.shop.tables import BIDS, ITEMS, ORDERS

BATCH_ROWS = 50

gcd_reducer = from_row_function(
    lambda left, right: {"n": math.gcd(left["n"], right["n"])}
)

# The accumulator's schema differs from the input's: a bitmask of letters and a word count.
LETTER_COUNT_AGGREGATOR = Aggregator(
    "letters bigint, n_words bigint",
    zero={"letters": 0, "n_words": 0},
    add=from_row_function(
        lambda acc, row: {
            "letters": acc["letters"]
            | sum({1 << ord(c) % 32 for c in row["word"] or ""}),
            "n_words": acc["n_words"] + 1,
        }
    ),
    merge=lambda left, right: {
        "letters": pc.bit_wise_or(left["letters"], right["letters"]),
        "n_words": pc.add(left["n_words"], right["n_words"]),
    },
)


@pytest.fixture
def small_batches(configure, many_partitions):
    """Reduce the Arrow batch size so that each key spans many batches, as a large group would."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", BATCH_ROWS)


def group_rows(rows, key_func):
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


@pytest.mark.parametrize(
    ("n_partitions", "held_bytes"), [(1, 2**25), (5, 2**25), (3, 64)]
)
def test_reduce_by_key_matches_python_reference(
    spark, small_batches, n_partitions, held_bytes
):
    rng = random.Random(3)
    keys = [("hot", 1)] * 20 + [
        (name, number) for name in (None, "", "a") for number in (None, *range(12))
    ]
    rows = [
        (*key, (key[1] or 99) * rng.randrange(1, 5)) for key in rng.choices(keys, k=900)
    ]
    df = make_df(spark, "name string, no int, n bigint", rows).repartition(n_partitions)
    reduced = reduce_by_key(df, ["name", "no"], gcd_reducer, held_bytes).collect()
    groups = group_rows(rows, itemgetter(0, 1))
    assert len(reduced) == len(groups)
    assert all(
        row.n == math.gcd(*(input_row[2] for input_row in groups[row[:2]]))
        for row in reduced
    )


def test_hot_key_shuffles_one_row_per_task(spark):
    df = spark.range(1, 300_001, numPartitions=4).select(lit("hot").alias("key"), "id")
    reduced = reduce_by_key(
        df, ["key"], lambda a, b: {"id": np.bitwise_xor(a["id"], b["id"])}
    )
    assert (
        collect_sorted_rows(reduced) == [("hot", 300_000)]
        and count_shuffled_rows(reduced) == 4
    )


def test_key_equality_matches_spark_semantics(spark):
    keys = [0.0, -0.0, math.nan, -math.nan, None, None]
    df = make_df(
        spark, "key double, n bigint", zip(keys, [4, 6, 9, 6, 10, 15])
    ).coalesce(1)
    assert collect_sorted_rows(reduce_by_key(df, ["key"], gcd_reducer).select("n")) == [
        (2,),
        (3,),
        (5,),
    ]


def test_global_reduce_returns_one_row_unless_input_is_empty(spark):
    numbers = spark.range(6, 600, 6, 3).toDF("n")
    assert collect_sorted_rows(reduce_by_key(numbers, [], gcd_reducer)) == [(6,)]
    assert (
        collect_sorted_rows(reduce_by_key(numbers.filter("n < 0"), [], gcd_reducer))
        == []
    )


def test_reducer_must_return_one_row_per_pair(spark):
    with pytest.raises(PythonException, match="gave 1 rows for 2 pairs"):
        reduce_by_key(spark.range(0, 4, 1, 1), [], lambda left, _: left[:1]).collect()


def test_merged_partial_aggregates_match_single_pass(spark, tmp_path, small_batches):
    rng = random.Random(4)
    words = ["", None, "a", "bad", "fig", "jolly", "quartz"]
    rows = [(i % 5, int(rng.expovariate(0.2)), rng.choice(words)) for i in range(800)]
    expected = sorted(
        (
            key,
            sum({1 << ord(c) % 32 for row in group for c in row[2] or ""}),
            len(group),
        )
        for key, group in group_rows(rows, itemgetter(1)).items()
    )
    df = make_df(spark, "day int, key int, word string", rows)
    assert (
        collect_sorted_rows(LETTER_COUNT_AGGREGATOR.summarize(df.coalesce(1), ["key"]))
        == expected
    )
    LETTER_COUNT_AGGREGATOR.summarize(df.repartition(7), ["day", "key"]).write.parquet(
        f"{tmp_path}/days"
    )
    assert (
        collect_sorted_rows(
            LETTER_COUNT_AGGREGATOR.combine(
                spark.read.parquet(f"{tmp_path}/days"), ["key"]
            )
        )
        == expected
    )


def test_map_partitions_runs_once_per_partition_on_bounded_batches(
    spark, small_batches
):
    def summarize_partition(batches):
        ids = [batch["id"].to_pylist() for batch in batches]
        yield {
            "first": [ids[0][0]],
            "last": [ids[-1][-1]],
            "most_held": [max(map(len, ids))],
        }

    schema = "first bigint, last bigint, most_held int"
    result = map_partitions(
        spark.range(0, 900, 1, 3), summarize_partition, schema, [desc("id")]
    )
    assert collect_sorted_rows(result) == [
        (start + 299, start, BATCH_ROWS) for start in (0, 300, 600)
    ]


def test_map_groups_passes_sorted_rows_and_allows_early_exit(spark, small_batches):
    def collect_ids(key, batches):
        seen_ids = []
        for batch in batches:
            assert len(batch) <= BATCH_ROWS
            seen_ids += batch["id"].to_pylist()
            if key == (2,):
                return
        yield from [(seen_ids[:3],), (seen_ids[3:],)]

    df = spark.range(0, 600, 1, 4).withColumn("key", nullif(col("id") % 3, lit(0)))
    result = map_groups(df, ["key"], [desc("id")], collect_ids, "ids array<bigint>")
    assert collect_sorted_rows(result) == [
        (key, chunk)
        for key, ids in [(None, list(range(597, -1, -3))), (1, list(range(598, 0, -3)))]
        for chunk in (ids[3:], ids[:3])
    ]


@pytest.mark.parametrize("increment", [1.0, 0.0])
def test_replay_auctions_matches_python_reference(spark, small_batches, increment):
    rng = random.Random(5)
    bids = [
        {
            "auctionid": rng.choice([1, 1, 1, *range(2, 6)]),
            "bidtime": float(bid_time := rng.randrange(40)),
            "bid": rng.randrange(bid_time + 60) / 4,
            "bidder": rng.choice(["al", "Al", "al ", "é", None]),
        }
        for _ in range(3000)
    ]
    expected = []
    for auction_id, auction_bids in sorted(
        group_rows(bids, itemgetter("auctionid")).items()
    ):
        auction_bids.sort(
            key=lambda b: (
                b["bidtime"],
                -b["bid"],
                b["bidder"] is None,
                b["bidder"] or "",
            )
        )
        accepted = []
        for bid in auction_bids:
            if not accepted or bid["bid"] >= accepted[-1][1] + increment:
                accepted.append((bid["bidder"], bid["bid"]))
        n_lead_changes = sum(a[0] != b[0] for a, b in zip(accepted, accepted[1:]))
        expected.append(
            (
                auction_id,
                len(auction_bids),
                len(accepted),
                n_lead_changes,
                *accepted[-1],
            )
        )

    invalid_bids = [
        bids[0] | {column: None} for column in ("auctionid", "bid", "bidtime")
    ]
    bids_df = make_df(
        spark, BIDS.schema, [*bids, *invalid_bids, bids[0] | {"bid": math.inf}]
    )
    outcomes = replay_auctions(bids_df.coalesce(3), increment)
    assert (
        collect_sorted_rows(outcomes) == expected
        and count_shuffled_rows(outcomes) < len(bids) / 4
    )


def test_unbeaten_purchases_match_brute_force_pareto_frontier(spark, small_batches):
    rng = random.Random(6)
    order_dates = {1: "monday", 2: "monday", 3: "friday", 4: None}
    items = [
        {
            "item_id": item_id,
            "order_id": rng.randint(1, 5),
            "quantity": (quantity := rng.randint(-2, 12)),
            "unit_price": float(rng.randint(-9, 4) - quantity // 2),
        }
        for item_id in range(700)
    ]
    get_point = itemgetter("quantity", "unit_price")
    expected = set()
    matched_items = (item for item in items if item["order_id"] in order_dates)
    for day, day_items in group_rows(
        matched_items, lambda item: order_dates[item["order_id"]]
    ).items():
        items_by_point = group_rows(day_items, get_point)
        for (quantity, price), tied_items in items_by_point.items():
            if (
                sum(
                    other[0] >= quantity and other[1] >= price
                    for other in items_by_point
                )
                == 1
            ):
                expected.add(
                    (day, quantity, price, len(tied_items), tied_items[0]["item_id"])
                )

    orders = make_df(
        spark,
        ORDERS.schema,
        [
            {"order_id": order_id, "order_date": order_dates[order_id]}
            for order_id in order_dates
        ],
    )
    result = unbeaten_purchases(
        orders, make_df(spark, ITEMS.schema, items).repartition(3)
    ).collect()
    assert len(result) == len(expected) > 12 and set(map(tuple, result)) == expected


def test_price_bars_match_for_full_and_incremental_loads(spark, tmp_path, job_log):
    rng = random.Random(7)
    daily_dfs = []
    quotes_by_bar = defaultdict(list)
    for drop_day in (1, 2, 3):
        lines = ["header", "A,30-Feb-2021,1,1,1,1,1", "A,01-Feb-2021,1,1,1,1"]
        for _ in range(80):
            symbol = rng.choice(["A", ""])
            volume = rng.randrange(3)
            day = date(rng.randint(2020, 2021), rng.randint(1, 2), rng.randint(1, 2))
            prices = [rng.randrange(-4, 400) / 4 for _ in range(4)]
            lines.append(
                ",".join(map(str, [symbol, f"{day:%d-%b-%Y}", *prices, volume]))
            )
            for period in (f"{day:%Y-%m}", f"{day:%Y}", "all"):
                quotes_by_bar[symbol, period].append((day, *prices, volume))
        daily_dfs.append(feed(spark, lines, day=drop_day))
    expected = []
    for key, quotes in sorted(quotes_by_bar.items()):
        _, opens, closes, highs, lows, volumes = zip(*sorted(quotes, key=itemgetter(0)))
        totals = (
            len(quotes),
            sum(volumes),
            pytest.approx(np.average(closes, weights=volumes)),
        )
        expected.append((*key, opens[0], closes[-1], max(highs), min(lows), *totals))

    full_load_dir = str(tmp_path / "at once")
    incremental_dir = str(tmp_path / "day by day")
    combined_df = reduce(lambda a, b: a.union(b), daily_dfs).repartition(5)
    store_quote_summaries(combined_df, full_load_dir, f"{tmp_path}/rejects")
    for i in (2, 0, 1, 0):
        store_quote_summaries(daily_dfs[i], incremental_dir)
    assert (
        collect_sorted_rows(price_bars(spark, full_load_dir))
        == collect_sorted_rows(price_bars(spark, incremental_dir))
        == expected
    )
    assert "set aside 6 rejected quote lines" in job_log.text
