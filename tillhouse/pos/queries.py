"""Run the point-of-sale jobs against a data directory, writing any output to scratch paths."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.folders import scratch_path
from tillhouse.pos import analysis, codes, extracts, hub, insights, partners
from tillhouse.pos.tables import (
    CALENDAR,
    CODE_VALUES,
    DAY_SEGMENTS,
    HUB,
    ITEM_CODES,
    OFFER_LIST,
    OWNERS,
)


def code_dictionary_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the code dictionary as a lookup table."""
    return codes.code_dictionary(
        CODE_VALUES.load(spark, data_dir), scratch_path(spark, "rejects")
    )


def hub_latest_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the original rows, then the corrections, and return each line's latest version."""
    hub_df = HUB.load(spark, data_dir)
    work_dir = scratch_path(spark, "hub")
    is_correction = col("last_updt_ts").isNotNull()
    n_shards = spark.sparkContext.defaultParallelism
    for batch_df in hub_df.filter(~is_correction), hub_df.filter(is_correction):
        merged_df = hub.merge_load(
            batch_df, f"{work_dir}/table", f"{work_dir}/keyless", n_shards=n_shards
        )
    return merged_df.select(
        *hub.LINE_KEY,
        hub.version_ts().alias("version_ts"),
        "pos_itm_tot_qt",
        "pos_itm_net_tot_am",
    )


def audit_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the audit columns of every line to CSV and return the exported rows."""
    return hub.export_audit(HUB.load(spark, data_dir), scratch_path(spark, "audit"))


def sales_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract sale headers with their territory's area and delivery codes."""
    return extracts.extract_sales(
        HUB.load(spark, data_dir),
        CODE_VALUES.load(spark, data_dir),
        scratch_path(spark, "sales"),
    )


def service_time_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract speed-of-service times per order."""
    return extracts.extract_service_times(
        HUB.load(spark, data_dir), scratch_path(spark, "times")
    )


def product_mix_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract quantity and net sales per restaurant, date and menu item."""
    return extracts.extract_product_mix(
        HUB.load(spark, data_dir), scratch_path(spark, "mix")
    )


def extract_workflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join sales with their service times and write one file per core."""
    scratch_dir = scratch_path(spark, "extracts")
    return extracts.run_extract_chain(
        HUB.load(spark, data_dir),
        work=f"{scratch_dir}/work",
        output=f"{scratch_dir}/final",
        n_files=spark.sparkContext.defaultParallelism,
    )


def extract_job_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full extract pipeline for franchised restaurants and return per-step counts."""
    scratch_dir = scratch_path(spark, "extracts")
    n_cores = spark.sparkContext.defaultParallelism
    return extracts.run_owner_chain(
        *(
            table.load(spark, data_dir)
            for table in (HUB, OWNERS, ITEM_CODES, CODE_VALUES)
        ),
        work=f"{scratch_dir}/work",
        output=f"{scratch_dir}/final",
        ownership=["FRANCHISE"],
        n_sales_files=n_cores,
        n_mix_files=n_cores,
    )


def partner_layout_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export franchise partner records with research fields, writing territory 902 separately."""
    scratch_dir = scratch_path(spark, "partners")
    exported_df = partners.export_for_partners(
        *(
            table.load(spark, data_dir)
            for table in (HUB, CODE_VALUES, OWNERS, ITEM_CODES)
        ),
        work=f"{scratch_dir}/work",
        output=f"{scratch_dir}/main",
        ownership=["FRANCHISE"],
        research=True,
        separate_territory="902",
        separate_output=f"{scratch_dir}/separate",
    )
    return exported_df.select(
        *("folder", "layout", "terr_cd", "gbal_lcat_id_nu", "pos_busn_dt"),
        *("pos_ord_key_id", "area_code", "delivery_code", "item", "quantity"),
        col("net_amount").cast("double"),
        "pos_trn_strt_ts",
    )


def order_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each sale's lines and tenders against its totals."""
    return insights.order_reconciliation(HUB.load(spark, data_dir))


def offer_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales, discounts, customers and unlisted redemptions per digital offer."""
    return insights.offer_performance(
        HUB.load(spark, data_dir), OFFER_LIST.load(spark, data_dir)
    )


def service_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each restaurant's order time percentiles with those of its territory."""
    return insights.service_time_percentiles(HUB.load(spark, data_dir))


def item_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of menu items that are purchased together."""
    return insights.item_affinity(HUB.load(spark, data_dir))


def offer_datamart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digital-offer sales for the listed restaurants in market 840."""
    inputs = (
        table.load(spark, data_dir)
        for table in (HUB, OFFER_LIST, DAY_SEGMENTS, CALENDAR)
    )
    return analysis.offer_datamart(*inputs)


def segment_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate sales by territory, weekday and day segment."""
    inputs = (table.load(spark, data_dir) for table in (HUB, DAY_SEGMENTS, CALENDAR))
    return analysis.segment_sales(*inputs)


def tender_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tenders by territory and payment code."""
    return analysis.tender_mix(
        HUB.load(spark, data_dir), CODE_VALUES.load(spark, data_dir)
    )


def uncoded_descriptions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find descriptions in the hub that are missing from the code dictionary."""
    return analysis.uncoded_descriptions(
        HUB.load(spark, data_dir), CODE_VALUES.load(spark, data_dir)
    )


def top_items_per_restaurant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's five best-selling menu items."""
    return analysis.top_items_per_restaurant(HUB.load(spark, data_dir))


def approx_distinct_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct orders and customers per territory and business date."""
    return analysis.approx_distinct_orders(HUB.load(spark, data_dir))


def duration_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each order's service duration as human-readable text."""
    return analysis.duration_breakdown(HUB.load(spark, data_dir))
