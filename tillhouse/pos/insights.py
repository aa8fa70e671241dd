"""Order-level analytics: reconciliation, offer performance, service times and basket analysis."""

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    explode,
    isnotnull,
    nvl,
    posexplode,
    size,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from tillhouse.functions.numbers import AMOUNT, INTEGER
from tillhouse.operators.joins import join_lookup, join_aggregate
from tillhouse.operators.placement import materialize
from tillhouse.pos.hub import LINE_KEY, version_ts
from tillhouse.pos.tables import (
    TENDER_GROUPS,
    Hub,
    OfferList,
    filter_sale_headers,
    filter_sale_lines,
    seconds,
)

_PERCENTILES = (50, 90)
_LARGE_BASKET_THRESHOLD = 200


def order_reconciliation(hub: Hub) -> DataFrame:
    """Check that each sale's lines add up to its net total, and its tenders to its gross total.

    Lines are deduplicated to their latest version, with ties resolved by the maximum amount.
    Order-level totals come from line 1. A check is null if either side is missing.
    """
    tender_cols = [f"{prefix}pos_tend_am" for prefix in TENDER_GROUPS]
    amount_cols = [
        "pos_itm_net_tot_am",
        "pos_tot_net_trn_am",
        "pos_tot_grss_trn_am",
        *tender_cols,
    ]

    def get_latest_amount(name: str) -> Column:
        return F.max(
            struct(version_ts(), AMOUNT.parse(name).alias("amount"))
        ).amount.alias(name)

    def get_header_amount(amount: Column) -> Column:
        return F.max(when(col("pos_itm_line_seq_nu") == "1", amount))

    lines_df = (
        filter_sale_lines(hub)
        .dropna(subset=LINE_KEY)
        .groupBy(*LINE_KEY)
        .agg(*map(get_latest_amount, amount_cols))
    )
    tender_total = when(
        coalesce(*tender_cols).isNotNull(), reduce(add, map(zeroifnull, tender_cols))
    )
    amounts = {
        "lines_net": F.sum("pos_itm_net_tot_am"),
        "order_net": get_header_amount(col("pos_tot_net_trn_am")),
        "order_gross": get_header_amount(col("pos_tot_grss_trn_am")),
        "tendered": get_header_amount(tender_total),
    }
    return lines_df.groupBy("pos_ord_key_id").agg(
        count("*").alias("n_lines"),
        *(amount.cast("double").alias(name) for name, amount in amounts.items()),
        (amounts["lines_net"] == amounts["order_net"]).alias("lines_agree"),
        (amounts["tendered"] == amounts["order_gross"]).alias("tenders_agree"),
    )


def offer_performance(hub: Hub, offers: OfferList) -> DataFrame:
    """Aggregate sales, discounts, customers and unlisted redemptions by territory and offer.

    A returning customer redeemed the digital offer on at least two business dates. A redemption is
    unlisted if it falls outside all of the restaurant's listing periods. Periods are collected
    into one array per restaurant, so overlaps cannot fan out the join. Null bounds are open-ended.
    """
    restaurant_no = INTEGER.parse("pos_rest_id").alias("restaurant_no")
    listings_df = offers.groupBy("terr_cd", restaurant_no).agg(
        collect_set(struct("eff_strt_dt", "eff_end_dt")).alias("periods")
    )
    offer_key = ["terr_cd", "cust_offr_digl_offr_id"]
    business_date = col("pos_busn_dt")
    redemptions_df = filter_sale_headers(hub).filter(
        col("ord_digl_offr_appd_fl") == "1"
    )
    redemptions_df = redemptions_df.select(
        *(
            *offer_key,
            business_date,
            "cust_id",
            "pos_tot_net_trn_am",
            "pos_prmo_disc_am",
        ),
        INTEGER.parse("lgcy_lcl_rfr_def_cd").alias("restaurant_no"),
    )

    def is_in_period(period: Column) -> Column:
        return business_date.between(
            nvl(period.eff_strt_dt, business_date),
            nvl(period.eff_end_dt, business_date),
        )

    joined_df = join_lookup(
        redemptions_df, listings_df.dropna(), ["terr_cd", "restaurant_no"], "left"
    )
    customer_totals_df = joined_df.groupBy(*offer_key, "cust_id").agg(
        count("*").alias("n_sales"),
        F.sum(AMOUNT.parse("pos_tot_net_trn_am")).alias("net_amount"),
        F.sum(AMOUNT.parse("pos_prmo_disc_am")).alias("discount_amount"),
        (F.min(business_date) < F.max(business_date)).alias("came_again"),
        count_if(~exists("periods", is_in_period).eqNullSafe(True)).alias("n_unlisted"),
    )
    return customer_totals_df.groupBy(offer_key).agg(
        F.sum("n_sales").alias("n_sales"),
        *(
            F.sum(name).cast("double").alias(name)
            for name in ("net_amount", "discount_amount")
        ),
        count("cust_id").alias("n_customers"),
        count_if(col("came_again") & isnotnull("cust_id")).alias("n_returning"),
        F.sum("n_unlisted").alias("n_unlisted"),
    )


def _compute_percentiles(
    histogram_df: DataFrame, keys: list[str], prefix: str, *extra_aggs: Column
) -> DataFrame:
    """Compute exact nearest-rank percentiles from a histogram of `count` by key and `seconds`."""
    window = Window.partitionBy(keys)
    cumulative_df = histogram_df.withColumns(
        {
            "so_far": F.sum("count").over(window.orderBy("seconds")),
            "all": F.sum("count").over(window),
        }
    )

    def compute_percentile(percent: int) -> Column:
        candidate_seconds = when(
            100 * col("so_far") >= percent * col("all"), col("seconds")
        )
        return F.min(candidate_seconds).alias(f"{prefix}p{percent}_seconds")

    return cumulative_df.groupBy(keys).agg(
        *extra_aggs, *map(compute_percentile, _PERCENTILES)
    )


def service_time_percentiles(hub: Hub) -> DataFrame:
    """Compute the median and 90th percentile order time for each restaurant and its territory.

    `n_slow` counts the restaurant's orders above the territory's 90th percentile. Orders are
    pre-aggregated into a per-second histogram, so window size depends on the number of distinct
    durations rather than on order volume.
    """
    restaurant_key = ["terr_cd", "gbal_lcat_id_nu"]
    line_times_df = hub.select(
        *restaurant_key, "pos_ord_key_id", seconds("tot_ord_tm_sc_qt").alias("seconds")
    )
    grouped_by_order = line_times_df.dropna().groupBy(*restaurant_key, "pos_ord_key_id")
    order_times_df = grouped_by_order.agg(F.max("seconds").alias("seconds"))
    histogram_df = materialize(
        order_times_df.groupBy(*restaurant_key, "seconds").count()
    )
    territory_histogram_df = histogram_df.groupBy("terr_cd", "seconds").agg(
        F.sum("count").alias("count")
    )
    territory_percentiles_df = _compute_percentiles(
        territory_histogram_df, ["terr_cd"], "terr_"
    )

    restaurant_cols, territory_cols = (
        [f"{prefix}p{percent}_seconds" for percent in _PERCENTILES]
        for prefix in ("", "terr_")
    )
    slow_order_count = when(
        col("seconds") > col("terr_p90_seconds"), col("count")
    ).otherwise(0)
    return _compute_percentiles(
        join_aggregate(histogram_df, territory_percentiles_df, ["terr_cd"]),
        [*restaurant_key, *territory_cols],
        "",
        F.sum("count").alias("n_orders"),
        F.sum(slow_order_count).alias("n_slow"),
    ).select(*restaurant_key, "n_orders", *restaurant_cols, *territory_cols, "n_slow")


def _generate_item_pairs(baskets_df: DataFrame) -> DataFrame:
    """Explode each basket into item pairs, rebalancing large baskets across tasks to avoid skew."""
    exploded_df = baskets_df.select("*", posexplode("items").alias("place", "item_a"))
    is_large = size("items") > _LARGE_BASKET_THRESHOLD
    rebalanced_df = exploded_df.filter(~is_large).union(
        exploded_df.filter(is_large).hint("rebalance", "item_a")
    )
    remaining_items = F.slice("items", col("place") + 2, size("items"))
    return rebalanced_df.select(
        "terr_cd", "item_a", explode(remaining_items).alias("item_b"), "count"
    )


def item_affinity(hub: Hub) -> DataFrame:
    """Compute co-occurrence counts and lift for pairs of menu items in each territory.

    A basket is an order's set of distinct items, so its size is bounded by the menu. Identical
    baskets are aggregated first and exploded into pairs only once.
    """
    order_items_df = (
        filter_sale_lines(hub)
        .select("terr_cd", "pos_ord_key_id", "sld_menu_itm_id")
        .dropna()
    )
    items = sort_array(collect_set("sld_menu_itm_id")).alias("items")
    orders_df = order_items_df.groupBy("terr_cd", "pos_ord_key_id").agg(items)
    baskets_df = materialize(orders_df.groupBy("terr_cd", "items").count())

    def sum_counts(df: DataFrame, output_col: str, *keys: str) -> DataFrame:
        return df.groupBy("terr_cd", *keys).agg(F.sum("count").alias(output_col))

    pairs_df = sum_counts(
        _generate_item_pairs(baskets_df), "n_both", "item_a", "item_b"
    )
    item_counts_df = materialize(
        sum_counts(baskets_df.withColumn("item", explode("items")), "n", "item")
    )
    for suffix in "ab":
        join_key = ["terr_cd", f"item_{suffix}"]
        pairs_df = join_lookup(
            pairs_df, item_counts_df.toDF(*join_key, f"n_{suffix}"), join_key
        )
    n_both = col("n_both").cast("double")
    n_a = col("n_a").cast("double")
    lift = n_both * col("n_baskets") / (n_a * col("n_b"))
    return join_aggregate(
        pairs_df, sum_counts(baskets_df, "n_baskets"), ["terr_cd"]
    ).select(
        "terr_cd",
        "item_a",
        "item_b",
        "n_both",
        "n_a",
        "n_b",
        "n_baskets",
        lift.alias("lift"),
    )
