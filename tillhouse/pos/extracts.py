"""Sales, service-time and product-mix extracts, and the pipelines that publish them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    isnull,
)

from tillhouse import folders
from tillhouse.functions.numbers import AMOUNT, INTEGER
from tillhouse.operators.joins import join_lookup
from tillhouse.plans.workflow import Run, ControlTotalsFunction
from tillhouse.pos.codes import code_dictionary, with_code
from tillhouse.pos.side_files import filter_by_ownership, with_item_code
from tillhouse.pos.tables import (
    VALID_TERRITORIES,
    CodeLines,
    Hub,
    ItemCodes,
    Owners,
    filter_territories,
    filter_sale_headers,
    filter_sale_lines,
    seconds,
)
from tillhouse.sinks.files import store

ORDER_KEY = ["terr_cd", "pos_ord_key_id"]
SALE_COLUMNS = [*ORDER_KEY, "gbal_lcat_id_nu", "pos_busn_dt"]
MIX_KEY = ["terr_cd", "gbal_lcat_id_nu", "pos_busn_dt", "sld_menu_itm_id"]

# Maps each service-time output column to its source column in the hub.
SERVICE_TIMES = {
    "keyed_seconds": "untl_tot_key_prss_sc_qt",
    "paid_seconds": "untl_paid_sc_qt",
    "served_seconds": "untl_srv_sc_qt",
    "total_seconds": "tot_ord_tm_sc_qt",
}


def sales(hub: DataFrame, *extra_columns: str) -> DataFrame:
    """Return one row per sale header, with `net_amount` as an exact decimal."""
    net_amount = AMOUNT.parse("pos_tot_net_trn_am").alias("net_amount")
    return filter_sale_headers(hub).select(*SALE_COLUMNS, *extra_columns, net_amount)


def get_sales_with_codes(
    hub: DataFrame, dictionary_df: DataFrame, *extra_columns: str
) -> DataFrame:
    """Return `sales` enriched with the territory's order area and delivery method codes."""
    area_col = "pos_area_typ_shrt_ds"
    delivery_col = "pos_prd_dlvr_meth_cd"
    sales_df = sales(hub, area_col, delivery_col, *extra_columns)
    sales_df = with_code(sales_df, dictionary_df, "AREA", area_col, "area_code")
    sales_df = with_code(
        sales_df, dictionary_df, "DELIVERY", delivery_col, "delivery_code"
    )
    return sales_df.select(
        *SALE_COLUMNS, "area_code", "delivery_code", "net_amount", *extra_columns
    )


def service_times(hub: DataFrame) -> DataFrame:
    """Return the maximum valid value of each service time per order, dropping orders with none."""
    return (
        hub.filter(col("pos_ord_key_id").isNotNull())
        .groupBy(ORDER_KEY)
        .agg(
            *(
                F.max(seconds(source_col)).alias(name)
                for name, source_col in SERVICE_TIMES.items()
            )
        )
        .dropna(how="all", subset=list(SERVICE_TIMES))
    )


def product_mix(hub: DataFrame, *labels: str) -> DataFrame:
    """Aggregate line count, quantity and exact net sales by restaurant, date, item and `labels`."""
    return (
        filter_sale_lines(hub)
        .groupBy(*MIX_KEY, *labels)
        .agg(
            count("*").alias("n_lines"),
            F.sum(INTEGER.parse("pos_itm_tot_qt")).alias("quantity"),
            F.sum(AMOUNT.parse("pos_itm_net_tot_am")).alias("net_amount"),
        )
    )


def coded_product_mix(hub: DataFrame, item_codes: DataFrame, *labels: str) -> DataFrame:
    """Return `product_mix` with item IDs mapped to partner codes, summing items that share a code.

    An unmapped item keeps its ID and has `is_coded` set to false. `labels` are descriptive item
    columns; if their values conflict, the maximum is kept. The lookup join runs on the aggregated
    rows rather than on every order line.
    """
    mix_df = with_item_code(product_mix(hub, *labels), item_codes)
    return (
        mix_df.withColumn("sld_menu_itm_id", coalesce("item_code", "sld_menu_itm_id"))
        .groupBy(MIX_KEY)
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_lines", "quantity", "net_amount")
            ),
            bool_or(isnotnull("item_code")).alias("is_coded"),
            *(F.max(label).alias(label) for label in labels),
        )
    )


def repartition_for_output(rows: DataFrame, n_files: int | None) -> DataFrame:
    """Repartition evenly into `n_files` partitions. If None, the write yields one file per task."""
    return rows if n_files is None else rows.repartition(n_files)


def _join_service_times(headers_df: DataFrame, times_df: DataFrame) -> DataFrame:
    return join_lookup(
        headers_df, times_df.select(*ORDER_KEY, "total_seconds"), ORDER_KEY, "left"
    )


def _cast_for_delivery(df: DataFrame) -> DataFrame:
    return df.withColumn("net_amount", col("net_amount").cast("double"))


def extract_sales(
    hub: Hub,
    code_values: CodeLines,
    output: str,
    territories: Sequence[str] = VALID_TERRITORIES,
) -> DataFrame:
    """Write the sale headers for the given territories, with area and delivery codes."""
    sales_df = get_sales_with_codes(
        filter_territories(hub, territories), code_dictionary(code_values)
    )
    return store(_cast_for_delivery(sales_df), output)


def extract_service_times(
    hub: Hub, output: str, territories: Sequence[str] = VALID_TERRITORIES
) -> DataFrame:
    """Write the speed-of-service times per order for the given territories."""
    return store(service_times(filter_territories(hub, territories)), output)


def extract_product_mix(
    hub: Hub, output: str, territories: Sequence[str] = VALID_TERRITORIES
) -> DataFrame:
    """Write quantity and net sales per restaurant, date and menu item for the given territories."""
    return store(
        _cast_for_delivery(product_mix(filter_territories(hub, territories))), output
    )


def run_extract_chain(
    hub: Hub,
    work: str,
    output: str,
    territories: Sequence[str] = VALID_TERRITORIES,
    n_files: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Extract sales and service times, then publish each sale joined with its total service time.

    Both extracts and the metadata for each step are stored under `work`. Rerunning with the same
    `run_id` resumes after the last completed step. `output` is updated only if the final step
    succeeds, and contains at most `n_files` files (one per task by default).
    """
    run = Run.start(
        hub.sparkSession, work, run_id, {"territories": sorted(territories)}
    )
    filtered_df = filter_territories(hub, territories)
    headers_df = run.step("sales", lambda: _cast_for_delivery(sales(filtered_df)))
    times_df = run.step("service_times", lambda: service_times(filtered_df))

    def build_timed_sales() -> DataFrame:
        return repartition_for_output(
            _join_service_times(headers_df, times_df), n_files
        )

    return run.deliver("timed_sales", build_timed_sales, output, maxRecordsPerFile=0)


def _count_by_territory(is_unmatched: Column) -> ControlTotalsFunction:
    count_exprs = count("*").alias("n_records"), count_if(is_unmatched).alias(
        "n_unmatched"
    )
    return lambda rows: rows.groupBy(col("terr_cd").alias("key")).agg(*count_exprs)


def run_owner_chain(
    hub: Hub,
    owners: Owners,
    item_codes: ItemCodes,
    code_values: CodeLines,
    work: str,
    output: str,
    territories: Sequence[str] = VALID_TERRITORIES,
    ownership: Sequence[str] = (),
    n_sales_files: int | None = None,
    n_mix_files: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Run the full extract pipeline for the given ownership types and return per-step counts.

    Coded sales and service times are written under `work`. The joined result and the coded product
    mix are then published atomically to `output`/sales and `output`/product_mix. Rerunning with
    the same `run_id` reuses the completed extracts.

    `n_unmatched` is reported per step and territory. Depending on the step, it counts sales with a
    missing code, timed orders with no matching sale, sales with no service time, or product-mix
    rows with no partner item code.
    """
    run_config = {"territories": sorted(territories), "ownership": sorted(ownership)}
    run = Run.start(hub.sparkSession, work, run_id, run_config)
    filtered_df = filter_by_ownership(
        filter_territories(hub, territories), owners, ownership
    )

    def build_sales() -> DataFrame:
        return _cast_for_delivery(
            get_sales_with_codes(filtered_df, code_dictionary(code_values))
        )

    def build_service_times() -> DataFrame:
        sale_counts_df = headers_df.groupBy(ORDER_KEY).agg(count("*").alias("n_sales"))
        return (
            service_times(filtered_df)
            .dropna(subset="total_seconds")
            .join(sale_counts_df, ORDER_KEY, "left")
        )

    is_missing_code = isnull("area_code") | isnull("delivery_code")
    headers_df = run.step("sales", build_sales, _count_by_territory(is_missing_code))
    times_df = run.step(
        "service", build_service_times, _count_by_territory(isnull("n_sales"))
    )

    def build_timed_sales() -> DataFrame:
        return repartition_for_output(
            _join_service_times(headers_df, times_df), n_sales_files
        )

    def build_product_mix() -> DataFrame:
        return repartition_for_output(
            _cast_for_delivery(coded_product_mix(filtered_df, item_codes)), n_mix_files
        )

    with folders.publishing(hub.sparkSession, output) as staging_dir:
        for step_name, build_fn, subdir, is_unmatched in [
            ("joined", build_timed_sales, "sales", isnull("total_seconds")),
            ("mix", build_product_mix, "product_mix", ~col("is_coded")),
        ]:
            options = {"published_as": f"{output}/{subdir}", "maxRecordsPerFile": 0}
            run.deliver(
                step_name,
                build_fn,
                f"{staging_dir}/{subdir}",
                _count_by_territory(is_unmatched),
                **options,
            )
    counts_df = (
        run.details()
        .filter(col("status") == "succeeded")
        .select("step", inline("totals"))
    )
    return counts_df.withColumnsRenamed({"step": "step_name", "key": "terr_cd"})
