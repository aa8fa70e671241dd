"""Test the distributed operators against brute-force results on data with a hot key."""

import random
from collections import Counter, defaultdict

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, spark_partition_id

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillhouse.operators import lists, placement, ranking
from tillhouse.operators.joins import (
    join_lookup,
    join_with_adaptive_skew,
    join_aggregate,
)
from tillhouse.operators.windows import SlidingWindow

pytestmark = pytest.mark.usefixtures("many_partitions")

_rng = random.Random(1)
ROWS = [
    (row_id, _rng.choice(["hot"] * 6 + ["a", "b", "", None]), _rng.randrange(-5, 20))
    for row_id in range(600)
]
ROWS_BY_VALUE_DESC = sorted(ROWS, key=lambda row: (-row[2], row[0]))


@pytest.fixture
def skewed(spark):
    return make_df(spark, "id int, key string, value int", ROWS)


def compute_expected_ranks() -> dict[int, int]:
    key_counts, ranks = Counter(), {}
    for row_id, key, _ in ROWS_BY_VALUE_DESC:
        key_counts[key] += 1
        ranks[row_id] = key_counts[key]
    return ranks


def test_global_row_number_is_consecutive_across_partitions(skewed):
    numbered_df = ranking.with_global_row_number(
        skewed, [desc("value"), "id"], "position"
    )
    expected = {
        row[0]: position for position, row in enumerate(ROWS_BY_VALUE_DESC, start=1)
    }
    assert dict(numbered_df.select("id", "position").collect()) == expected
    assert "SinglePartition" not in get_physical_plan(numbered_df)


def test_group_row_number_handles_groups_spanning_partitions(skewed):
    numbered_df = ranking.with_group_row_number(
        skewed, ["key"], [desc("value"), "id"], "position"
    )
    assert (
        dict(numbered_df.select("id", "position").collect()) == compute_expected_ranks()
    )


def test_row_numbers_handle_empty_input(skewed):
    empty_df = skewed.filter("id < 0")
    assert ranking.with_global_row_number(empty_df, ["id"], "position").collect() == []
    assert (
        ranking.with_group_row_number(empty_df, ["key"], ["id"], "position").collect()
        == []
    )


@pytest.mark.parametrize("largest_pushed_k", [1000, 2])
def test_top_k_per_group_with_and_without_limit_pushdown(
    skewed, configure, largest_pushed_k
):
    configure("spark.sql.optimizer.windowGroupLimitThreshold", largest_pushed_k)
    top_df = ranking.top_k_per_group(skewed, ["key"], [desc("value"), "id"], 3)
    expected = {
        row_id: rank for row_id, rank in compute_expected_ranks().items() if rank <= 3
    }
    assert dict(top_df.select("id", "place").collect()) == expected


def test_group_limit_is_applied_before_shuffle(skewed):
    plan = get_physical_plan(ranking.first_per_group(skewed, ["key"], ["value", "id"]))
    assert "WindowGroupLimit" in plan[plan.index("Exchange") :]


def test_hot_key_values_are_chunked_and_concatenated_in_order(skewed):
    chunks_df = lists.build_value_chunks(skewed, ["key"], "value", ",")
    concatenated = (
        chunks_df.groupBy("key").agg(lists.concat_chunks(","), F.count("*")).collect()
    )
    values_by_key = defaultdict(list)
    for _, key, value in ROWS:
        values_by_key[key].append(value)
    assert {key: text for key, text, _ in concatenated} == {
        key: ",".join(map(str, sorted(values))) for key, values in values_by_key.items()
    }
    assert {key: n_chunks for key, _, n_chunks in concatenated}["hot"] > 1


def test_chunk_size_is_bounded_regardless_of_partition_size(spark, configure):
    configure("spark.sql.shuffle.partitions", 1)
    df = spark.range(10_000).withColumn("key", col("id") * 0)
    chunks = (
        lists.build_value_chunks(df, ["key"], "id", ",").orderBy("piece_no").collect()
    )
    assert max(chunk.n_values for chunk in chunks) == lists.PIECE_ROWS
    assert ",".join(chunk.text for chunk in chunks) == ",".join(map(str, range(10_000)))


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, configure, how):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    join_key = expr(
        "CASE id % 4 WHEN 0 THEN 7 WHEN 1 THEN NULL WHEN 2 THEN -1 ELSE id % 50 END"
    )
    df = spark.range(160_000, numPartitions=8).select(join_key.alias("key"))
    lookup_df = make_df(
        spark, "key bigint, name string", [(7, "a"), (7, "b"), (3, "c"), (None, "d")]
    )
    salted_df = join_lookup(df, lookup_df, ["key"], how)
    unsalted_df = df.join(lookup_df, "key", how)
    assert "_salt" in get_physical_plan(salted_df)
    assert collect_sorted_rows(
        salted_df.groupBy(unsalted_df.columns).count()
    ) == collect_sorted_rows(unsalted_df.groupBy(unsalted_df.columns).count())


def test_salting_distributes_identical_rows_across_partitions(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(80_000, numPartitions=8).select((col("id") * 0).alias("key"))
    joined_df = join_lookup(df, spark.range(5).toDF("key"), ["key"])
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 80_000 and max(partition_sizes) <= 40_000


def test_lookup_is_broadcast_only_within_threshold(spark, skewed, configure):
    lookup_df = placement.materialize(
        make_df(spark, "key string, name string", [("hot", "x")])
    )
    df = placement.materialize(skewed)
    assert "BroadcastHashJoin" in get_physical_plan(join_lookup(df, lookup_df, ["key"]))
    configure("spark.sql.autoBroadcastJoinThreshold", 10)
    assert "Broadcast" not in get_physical_plan(join_lookup(df, lookup_df, ["key"]))


def test_highly_compressed_lookup_is_not_forced_to_broadcast(spark):
    lookup_df = placement.materialize(
        spark.range(2_000_000, numPartitions=2).selectExpr("7L AS key")
    )
    df = placement.materialize(spark.range(10, numPartitions=1).toDF("key"))
    assert "BuildLeft" in get_physical_plan(join_lookup(df, lookup_df, ["key"]))


def test_duplicate_values_are_split_into_bounded_chunks(spark, monkeypatch):
    monkeypatch.setattr(lists, "PIECE_ROWS", 4)
    df = spark.range(101).selectExpr("'k' AS key", "IF(id = 50, 1, 7) AS value")
    chunks = (
        lists.build_value_chunks(df, ["key"], "value", ",")
        .orderBy("piece_no")
        .collect()
    )
    assert ",".join(chunk.text for chunk in chunks) == "1" + ",7" * 100
    assert max(chunk.n_values for chunk in chunks) <= 16


def test_adaptive_skew_join_splits_hot_key_in_aggregate_self_join(
    spark, configure, many_partitions
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", 1000)
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    df = spark.range(80_000, numPartitions=8).selectExpr(
        "IF(id % 10 = 0, id, 1) AS key", "id"
    )
    joined_df = join_with_adaptive_skew(
        df, df.groupBy("key").agg(F.min("id").alias("least")), "key"
    )
    partition_sizes = (
        joined_df.filter("id >= least").groupBy(spark_partition_id()).count().collect()
    )
    assert (
        sum(size for _, size in partition_sizes) == 80_000
        and max(size for _, size in partition_sizes) < 20_000
    )


def test_joining_small_aggregate_avoids_shuffling_large_table(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", 50_000)
    df = placement.materialize(
        spark.range(100_000).selectExpr("id % 3 AS key", "hash(id) AS x")
    )
    joined_df = join_aggregate(df, df.groupBy("key").count(), ["key"])
    assert "Exchange hash" not in get_physical_plan(joined_df)
    assert collect_sorted_rows(joined_df.drop("x").distinct()) == [
        (0, 33_334),
        (1, 33_333),
        (2, 33_333),
    ]


def test_only_inputs_with_few_partitions_are_repartitioned(skewed):
    single_partition_df = placement.materialize(skewed.coalesce(1))
    parallelism = skewed.sparkSession.sparkContext.defaultParallelism
    assert placement.repartition_small_input(single_partition_df) is single_partition_df
    assert (
        placement.repartition_small_input(
            single_partition_df, min_bytes=0
        ).rdd.getNumPartitions()
        == parallelism
    )
    multi_partition_df = placement.materialize(skewed.repartition(parallelism))
    assert (
        placement.repartition_small_input(multi_partition_df, min_bytes=0)
        is multi_partition_df
    )


def test_buckets_use_disjoint_partitions(skewed):
    bucket = (col("id") >= 100).cast("int")
    repartitioned_df = placement.repartition_by_bucket(skewed, bucket, 2, "id", 3)
    partition_buckets = collect_sorted_rows(
        repartitioned_df.select(spark_partition_id(), bucket).distinct()
    )
    assert partition_buckets == [(0, 0), (1, 0), (2, 0), (3, 1), (4, 1), (5, 1)]


@settings(
    max_examples=12,
    deadline=None,
    derandomize=True,
    suppress_health_check=[HealthCheck.function_scoped_fixture],
)
@given(
    slide=st.integers(1, 5),
    overlap=st.integers(1, 6),
    panes=st.dictionaries(
        st.tuples(st.sampled_from("ab"), st.integers(-15, 15)),
        st.integers(1, 9),
        min_size=5,
    ),
)
def test_sliding_window_counts_match_brute_force(spark, slide, overlap, panes):
    expected = Counter()
    for (key, pane_index), count in panes.items():
        for offset in range(overlap):
            expected[key, (pane_index - offset) * slide] += count
    rows = [
        (key, pane_index * slide, count) for (key, pane_index), count in panes.items()
    ]
    counts_df = SlidingWindow(slide * overlap, slide).counts(
        make_df(spark, "key string, pane bigint, n_times bigint", rows), "key"
    )
    assert collect_sorted_rows(counts_df) == sorted(
        (*key, count) for key, count in expected.items()
    )


@pytest.mark.parametrize(("length", "slide"), [(10, 3), (5, 10), (10, 0)])
def test_window_length_must_be_multiple_of_slide(length, slide):
    with pytest.raises(ValueError, match="multiple"):
        SlidingWindow(length, slide)
