"""The digital-offer data mart and other reports built directly from the hub.

The reports aggregate the hub by its raw keys before joining name and code lookups, so those
joins process a few thousand aggregated rows instead of every sale.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.functions.numbers import AMOUNT, INTEGER, NumberFormat
from tillhouse.functions.times import duration_text
from tillhouse.operators.joins import join_lookup
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.pos.codes import code_dictionary, to_dictionary_key, with_code
from tillhouse.pos.tables import (
    CALENDAR,
    DAY_SEGMENTS,
    HUB,
    OFFER_LIST,
    TENDER_GROUPS,
    Calendar,
    CodeLines,
    DaySegments,
    Hub,
    OfferList,
    filter_territories,
    filter_sale_headers,
    filter_sale_lines,
    seconds,
)
from tillhouse.session import with_session_conf

OFFER_MART_VIEW = "offer_mart"

_AGG_FALLBACK_THRESHOLD_KEY = (
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold"
)
_DURATION_SECONDS = NumberFormat("[0-9]{1,12}", "bigint")


def _with_weekday_and_segment_names(
    df: DataFrame, day_segments: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add the weekday and day segment names, or null where the lookup table has no match."""
    weekdays_df = calendar.select(col("cal_dt").alias("pos_busn_dt"), "dy_of_cal_wk_ds")
    segments_df = day_segments.select("dypt_id_nu", "dypt_ds")
    with_weekday_df = join_lookup(df, weekdays_df, ["pos_busn_dt"], "left")
    return join_lookup(with_weekday_df, segments_df, ["dypt_id_nu"], "left")


def offer_datamart(
    hub: Hub,
    offers: OfferList,
    day_segments: DaySegments,
    calendar: Calendar,
    market: int = 840,
) -> DataFrame:
    """Return a market's digital-offer sales at listed restaurants, with weekday and day segment.

    Restaurant numbers are padded differently in the hub and the offer list, so they are joined as
    integers. A sale appears once per matching offer list row. The four inputs are registered as
    temp views under their table names, and the result as `offer_mart`.
    """
    territories = [str(market)]
    listings_df = filter_territories(offers, territories).select(
        INTEGER.parse("pos_rest_id").alias("restaurant_no")
    )
    passthrough_cols = [
        "terr_cd",
        "pos_ord_key_id",
        "gbal_lcat_id_nu",
        "pos_busn_dt",
        "dypt_id_nu",
        "lgcy_lcl_rfr_def_cd",
        "pos_trn_strt_ts",
        "pos_area_typ_shrt_ds",
        "pos_prd_dlvr_meth_cd",
    ]
    net = AMOUNT.parse("pos_tot_net_trn_am")
    tax = AMOUNT.parse("pos_tot_tax_am")
    null_filled_cols = {
        "net_amount": zeroifnull(net).cast("double"),
        "gross_amount": zeroifnull(net + tax).cast("double"),
        "item_qty": zeroifnull(INTEGER.parse("pos_tot_itm_qt")),
        "order_seconds": zeroifnull(INTEGER.parse("tot_ord_tm_sc_qt")),
        "cust_offr_digl_offr_id": coalesce("cust_offr_digl_offr_id", lit("0")),
        "cust_id": coalesce("cust_id", lit("0")),
        "cust_offr_id": coalesce("cust_offr_id", lit("0")),
    }
    offer_sales_df = (
        filter_sale_headers(filter_territories(hub, territories))
        .filter(col("ord_digl_offr_appd_fl") == "1")
        .select(
            *passthrough_cols,
            *(expr.alias(name) for name, expr in null_filled_cols.items()),
            INTEGER.parse("lgcy_lcl_rfr_def_cd").alias("restaurant_no"),
        )
    )
    listed_sales_df = join_lookup(offer_sales_df, listings_df, ["restaurant_no"])
    mart_df = _with_weekday_and_segment_names(
        listed_sales_df, day_segments, calendar
    ).select(
        *passthrough_cols,
        "dy_of_cal_wk_ds",
        "dypt_ds",
        *null_filled_cols,
        lit(market).alias("market_cd"),
    )
    views = {
        HUB.name: hub,
        OFFER_LIST.name: offers,
        DAY_SEGMENTS.name: day_segments,
        CALENDAR.name: calendar,
        OFFER_MART_VIEW: mart_df,
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return mart_df


def segment_sales(hub: Hub, day_segments: DaySegments, calendar: Calendar) -> DataFrame:
    """Aggregate sales, offer usage and mean service time by territory, weekday and day segment."""
    order_seconds = seconds("tot_ord_tm_sc_qt")
    daily_df = (
        filter_sale_headers(hub)
        .groupBy("terr_cd", "pos_busn_dt", "dypt_id_nu")
        .agg(
            count("*").alias("n_sales"),
            count_if(col("ord_digl_offr_appd_fl") == "1").alias("n_offer_sales"),
            F.sum(AMOUNT.parse("pos_tot_net_trn_am")).alias("net_amount"),
            F.sum(order_seconds.cast("decimal(18,0)")).alias("seconds"),
            count(order_seconds).alias("n_timed"),
        )
    )
    return (
        _with_weekday_and_segment_names(daily_df, day_segments, calendar)
        .groupBy("terr_cd", "dy_of_cal_wk_ds", "dypt_ds")
        .agg(
            F.sum("n_sales").alias("n_sales"),
            F.sum("n_offer_sales").alias("n_offer_sales"),
            F.sum("net_amount").cast("double").alias("net_amount"),
            try_divide(F.sum("seconds").cast("double"), F.sum("n_timed")).alias(
                "avg_seconds"
            ),
        )
    )


def unpivot_tenders(hub: DataFrame) -> DataFrame:
    """Unpivot each sale's tender groups to (`terr_cd`, `method`, `amount`), dropping null amounts."""
    tender_structs = [
        struct(
            col(f"{prefix}pos_pymt_meth_ds_tx").alias("method"),
            AMOUNT.parse(f"{prefix}pos_tend_am").alias("amount"),
        )
        for prefix in TENDER_GROUPS
    ]
    return (
        filter_sale_headers(hub)
        .select("terr_cd", inline(array(tender_structs)))
        .dropna(subset="amount")
    )


def tender_mix(hub: Hub, code_values: CodeLines) -> DataFrame:
    """Return the tender count and total amount per territory and payment code."""
    method_totals_df = (
        unpivot_tenders(hub)
        .groupBy("terr_cd", "method")
        .agg(count("*").alias("n_tenders"), F.sum("amount").alias("amount"))
    )
    coded_df = with_code(
        method_totals_df,
        code_dictionary(code_values),
        "TENDER",
        "method",
        "tender_code",
    )
    return coded_df.groupBy("terr_cd", "tender_code").agg(
        F.sum("n_tenders").alias("n_tenders"),
        F.sum("amount").cast("double").alias("tender_amount"),
    )


def uncoded_descriptions(hub: Hub, code_values: CodeLines) -> DataFrame:
    """Count occurrences of each sale description that is missing from the code dictionary.

    These produce null codes in the extracts, so the dictionary maintainer needs to add them.
    """

    def build_description_struct(domain: Column, col_name: str) -> Column:
        return struct(domain.alias("code_domain"), col(col_name).alias("as_written"))

    description_structs = [
        build_description_struct(lit("AREA"), "pos_area_typ_shrt_ds"),
        build_description_struct(lit("DELIVERY"), "pos_prd_dlvr_meth_cd"),
        build_description_struct(lit("KIND"), "pos_trn_typ_cd"),
    ]
    for prefix in TENDER_GROUPS:
        has_amount = AMOUNT.parse(f"{prefix}pos_tend_am").isNotNull()
        description_structs.append(
            build_description_struct(
                when(has_amount, "TENDER"), f"{prefix}pos_pymt_meth_ds_tx"
            )
        )
    join_keys = ["terr_cd", "code_domain", "description"]
    return (
        filter_sale_headers(hub)
        .select("terr_cd", inline(array(description_structs)))
        .dropna(subset="code_domain")
        .groupBy("terr_cd", "code_domain", "as_written")
        .count()
        .withColumn("description", to_dictionary_key("as_written"))
        .groupBy(join_keys)
        .agg(F.sum("count").alias("n_uses"))
        .join(code_dictionary(code_values), join_keys, "left_anti")
    )


def top_items_per_restaurant(hub: Hub, k: int = 5) -> DataFrame:
    """Return the top k menu items by quantity sold for each restaurant."""
    item_totals_df = (
        filter_sale_lines(hub)
        .groupBy("gbal_lcat_id_nu", "sld_menu_itm_id")
        .agg(F.sum(INTEGER.parse("pos_itm_tot_qt")).alias("quantity"))
        .dropna()
    )
    top_items_df = top_k_per_group(
        item_totals_df, ["gbal_lcat_id_nu"], [desc("quantity"), "sld_menu_itm_id"], k
    )
    return top_items_df.select(
        "gbal_lcat_id_nu", "place", "sld_menu_itm_id", "quantity"
    )


def approx_distinct_orders(hub: Hub, precision: int = 15) -> DataFrame:
    """Estimate distinct order and customer counts per territory and business date.

    Tasks shuffle one HyperLogLog sketch per group instead of their distinct keys. The standard
    error is 1.04 / sqrt(2 ** precision): 0.6% by default, using at most 16 KB per sketch.
    """

    def estimate_distinct(col_name: str) -> Column:
        # Hash the values first, because the sketch ignores empty strings.
        hashed = when(col(col_name).isNotNull(), xxhash64(col_name))
        return hll_sketch_estimate(hll_sketch_agg(hashed, precision))

    estimates_df = hub.groupBy("terr_cd", "pos_busn_dt").agg(
        count("*").alias("n_rows"),
        estimate_distinct("pos_ord_key_id").alias("approx_orders"),
        estimate_distinct("cust_id").alias("approx_customers"),
    )
    # By default, Spark falls back to sort-based aggregation above 128 groups per task.
    return with_session_conf(estimates_df, {_AGG_FALLBACK_THRESHOLD_KEY: 2048})


def duration_breakdown(hub: Hub) -> DataFrame:
    """Return each order's service duration in milliseconds and as hours, minutes and seconds."""
    duration_ms = _DURATION_SECONDS.parse("tot_ord_tm_sc_qt") * 1000
    return (
        hub.filter(col("pos_itm_line_seq_nu") == "1")
        .select("pos_ord_key_id", duration_ms.alias("duration_ms"))
        .withColumn("duration_text", duration_text(col("duration_ms")))
    )
