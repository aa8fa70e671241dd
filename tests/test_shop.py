import re

from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillhouse.shop import auctions, orders, products, queries
from tillhouse.shop.tables import BIDS, ITEMS, ORDERS, PRODUCTS


def make_items_df(spark, *subtotals):
    rows = [
        {"item_id": item_id, "order_id": order_id, "subtotal": subtotal}
        for item_id, (order_id, subtotal) in enumerate(subtotals)
    ]
    return make_df(spark, ITEMS.schema, rows)


def test_large_order_threshold_is_inclusive(spark):
    cancelled_df = make_df(
        spark, ORDERS.schema, [(1, "d", 5, "AUTO_CANCELED"), (2, "d", 5, "CANCELED")]
    )
    # Summing 10,000 subtotals of 0.1 as doubles would not give exactly 1000.
    items_df = make_items_df(spark, *[(1, 0.1)] * 10_000, (2, 1500.0), (2, -500.01))
    assert collect_sorted_rows(
        orders.cancelled_large_orders(cancelled_df, items_df)
    ) == [(1, "d", 5, "AUTO_CANCELED", 1000.0)]


def test_null_order_id_is_excluded_from_largest_order_but_not_max_subtotal(spark):
    items_df = make_items_df(
        spark, (None, 99.0), (2, 5.0), (1, 2.0), (1, 3.0), (0, None)
    )
    assert collect_sorted_rows(orders.largest_order(items_df)) == [(1, 5.0, 99.0)]
    assert (
        collect_sorted_rows(
            orders.largest_order(make_items_df(spark, (None, 99.0), (1, None)))
        )
        == []
    )


def test_summaries_handle_empty_input(spark):
    assert collect_sorted_rows(orders.average_order_revenue(make_items_df(spark))) == [
        (None, 0, None)
    ]
    empty_bids_df = make_df(spark, BIDS.schema, [])
    assert collect_sorted_rows(auctions.auction_summary(empty_bids_df)) == [
        (0, None, None, None)
    ]


def test_price_ties_are_broken_by_id_in_both_sort_directions(spark, many_partitions):
    prices = {1: 99.9, 2: 100.0, 3: float("nan"), 4: 99.9, 5: None, 6: 0.0, 7: -0.0}
    products_df = make_df(
        spark,
        PRODUCTS.schema,
        [
            {"product_id": product_id, "price": price}
            for product_id, price in prices.items()
        ],
    )
    ranked_rows = products.products_sorted_by_price(products_df).collect()
    assert [row[0] for row in sorted(ranked_rows, key=lambda row: row.asc_pos)] == [
        6,
        7,
        1,
        4,
        2,
        3,
        5,
    ]
    assert [row[0] for row in sorted(ranked_rows, key=lambda row: row.desc_pos)] == [
        2,
        1,
        4,
        6,
        7,
        3,
        5,
    ]
    price_lists_df = products.category_price_lists(products_df)
    assert collect_sorted_rows(price_lists_df) == [(None, 5, "6,7,1,4,2", "2,1,4,6,7")]


def test_bids_are_sorted_by_auction_with_nulls_first(spark, many_partitions):
    rows = [{"auctionid": auction_id, "price": 5} for auction_id in (3, None, 1, 2)] + [
        {"auctionid": 0}
    ]
    listing_df = auctions.bid_listing(
        make_df(spark, BIDS.schema, rows), "price BETWEEN 1 AND 9"
    )
    assert [row.auctionid for row in listing_df.collect()] == [None, 1, 2, 3]


def test_daily_revenue_aggregates_items_before_join(spark, sample_dir, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    plan = get_physical_plan(queries.revenue_per_day(spark, sample_dir))
    assert re.search(r"SortMergeJoin.*HashAggregate\(keys=\[order_id", plan, re.DOTALL)
    assert plan.count("Exchange") == 3
    assert "struct<order_id:bigint,subtotal:double>" in plan


def test_top_n_products_avoid_global_sort(spark, sample_dir):
    plan = get_physical_plan(queries.product_top_five(spark, sample_dir))
    assert plan.count("TakeOrderedAndProject") == 4
    assert "Exchange" not in plan[plan.index("TakeOrderedAndProject") :]


def test_order_selections_use_single_scan(spark, sample_dir):
    assert (
        get_physical_plan(queries.order_selections(spark, sample_dir)).count("FileScan")
        == 1
    )
