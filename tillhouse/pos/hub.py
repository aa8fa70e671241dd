"""Load, upsert and audit the hub export."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    desc,
    expr,
    lit,
    sha2,
    size,
    when,
    zeroifnull,
)

from tillhouse import folders
from tillhouse.operators.ranking import first_per_group
from tillhouse.pos.tables import HUB, HUB_COLUMNS, Hub
from tillhouse.session import with_session_conf
from tillhouse.sinks.files import rebalance_for_write, save, quarantine_records
from tillhouse.sinks.partitioned_table import PartitionedTable
from tillhouse.sinks.upsert_table import UpsertTable
from tillhouse.sources.formats import read_files
from tillhouse.sources.wide_tables import read_wide_table

LINE_KEY = ("pos_ord_key_id", "pos_itm_line_seq_nu")
N_SHARDS = 64
AUDIT_COLUMNS = ("posbusndt", "pos_itm_lvl_nu", "last_updt_ts")

# Maps each partition column to its source column and the regex that valid values must match.
_PARTITION_COLUMNS = {
    "territory": ("terr_cd", r"\A[0-9]{1,6}\z"),
    "business_date": ("pos_busn_dt", r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}\z"),
}
_COLLAPSE_PROJECT_CONF = {"spark.sql.optimizer.collapseProjectAlwaysInline": "true"}
# Scanning a sixth of the columns at a time lets Spark count them without materializing rows.
_N_SCANS = 6


def _to_partition_value(value: Column, pattern: str) -> Column:
    hashed_value = concat(lit("other-"), sha2(value, 256))
    # This form is non-nullable, so Spark does not copy rows to check for null partition values.
    return coalesce(when(value.rlike(pattern), value), hashed_value, lit("missing"))


def _with_partition_columns(df: DataFrame) -> DataFrame:
    """Add the partition columns, inlined into the upstream projection to avoid copying each row."""
    return with_session_conf(df, _COLLAPSE_PROJECT_CONF).withColumns(
        {
            name: _to_partition_value(col(source_col), pattern)
            for name, (source_col, pattern) in _PARTITION_COLUMNS.items()
        }
    )


def _build_partition_filter(territories: Sequence[str], dates: Sequence[str]) -> Column:
    """Build a partition predicate for the territories and dates. An empty sequence matches all."""
    condition = lit(True)
    for (name, (_, pattern)), values in zip(
        _PARTITION_COLUMNS.items(), (territories, dates), strict=True
    ):
        if values:
            condition &= col(name).isin(
                [_to_partition_value(lit(value), pattern) for value in values]
            )
    return condition


def _get_hub_table(spark: SparkSession, path: str) -> PartitionedTable:
    schema = ", ".join([HUB.schema, *(f"{name} string" for name in _PARTITION_COLUMNS)])
    return PartitionedTable(spark, path, schema, list(_PARTITION_COLUMNS))


def _read_hub_rows(spark: SparkSession, path: str) -> DataFrame:
    return read_wide_table(spark, lambda session: _get_hub_table(session, path).read())


def load_hub(hub: Hub, output: str) -> DataFrame:
    """Write the hub as Parquet partitioned by territory and business date; return control totals.

    All source columns are written unchanged. Malformed partition values are hashed, so a bad
    export cannot produce directory names that the file system rejects.
    """
    save(
        rebalance_for_write(_with_partition_columns(hub), *_PARTITION_COLUMNS),
        output,
        partition_by=list(_PARTITION_COLUMNS),
    )
    return compute_control_totals(read_stored_hub(hub.sparkSession, output), _N_SCANS)


def reload_days(
    hub: Hub,
    table: str,
    load_no: int | None = None,
    territories: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> int:
    """Overwrite only the territory and business date partitions present in the input batch.

    The batch must contain complete partitions: existing rows missing from it are deleted. The
    table may be new or one written by `load_hub`. A failed load leaves the table unchanged, as
    does repeating a completed `load_no`. Returns the load number.

    If `territories` or `dates` are given, a batch with any sale outside that scope is rejected;
    without this check, one late-arriving sale would overwrite its entire partition. Listed dates
    with no sales in the batch are truncated.
    """
    partition_filter = (
        _build_partition_filter(territories, dates) if territories or dates else None
    )
    return _get_hub_table(hub.sparkSession, table).replace(
        _with_partition_columns(hub), load_no, partition_filter
    )


def take_back_load(spark: SparkSession, table: str, load_no: int) -> int:
    """Roll back a load by restoring the partitions it overwrote, recorded as a new load."""
    return _get_hub_table(spark, table).take_back(load_no)


def load_report(spark: SparkSession, table: str) -> DataFrame:
    """Report load number and row, non-null cell and replaced-row counts per territory and date."""
    hub_table = _get_hub_table(spark, table)
    load_keys = [*_PARTITION_COLUMNS, "load_no"]
    cell_counts_df = _count_populated_cells(
        _read_hub_rows(spark, table), _N_SCANS, ["terr_cd", "pos_busn_dt", *load_keys]
    )
    totals_df = cell_counts_df.groupBy("terr_cd", "pos_busn_dt", *load_keys).agg(
        count("row").alias("n_rows"), F.sum("filled").alias("n_filled")
    )
    joined_df = totals_df.join(hub_table.replaced_counts(), load_keys, "left")
    n_replaced = zeroifnull("n_replaced").alias("n_replaced")
    return joined_df.select(*totals_df.drop(*_PARTITION_COLUMNS).columns, n_replaced)


def read_stored_hub(
    spark: SparkSession,
    path: str,
    territories: Sequence[str] = (),
    dates: Sequence[str] = (),
) -> DataFrame:
    """Read the table written by `load_hub`, optionally pruning partitions by territory and date."""
    if not folders.exists(spark, path):
        raise FileNotFoundError(f"no hub is stored in {path}")
    hub_df = _read_hub_rows(spark, path).filter(
        _build_partition_filter(territories, dates)
    )
    return hub_df.drop(*_PARTITION_COLUMNS, "load_no")


def _count_populated_cells(
    hub: DataFrame, n_scans: int, keys: Sequence[str], *first_scan_columns: str
) -> DataFrame:
    """Return `keys` and the non-null cell count (`filled`) for each row and column group.

    Each column group is scanned separately. Only the first scan includes `first_scan_columns` and
    the `row` marker.
    """

    def count_non_null(scan_index: int) -> Column:
        # A single long sum would compile to a method too large for the JVM to optimise.
        start, end = (
            i * len(HUB_COLUMNS) // n_scans for i in (scan_index, scan_index + 1)
        )
        flags = ", ".join(f"{name} IS NOT NULL" for name in HUB_COLUMNS[start:end])
        return size(array_remove(expr(f"array({flags})"), False)).alias("filled")

    cell_counts_df = hub.select(
        *keys, *first_scan_columns, lit(True).alias("row"), count_non_null(0)
    )
    for scan_index in range(1, n_scans):
        cell_counts_df = cell_counts_df.unionByName(
            hub.select(*keys, count_non_null(scan_index)), allowMissingColumns=True
        )
    return cell_counts_df


def compute_control_totals(hub: DataFrame, n_scans: int = 1) -> DataFrame:
    """Count rows, orders and non-null cells per territory and date for source reconciliation.

    For columnar sources, several narrow scans are faster than a single wide scan.
    """
    cell_counts_df = _count_populated_cells(
        hub, n_scans, ["terr_cd", "pos_busn_dt"], "pos_ord_key_id"
    )
    return cell_counts_df.groupBy("terr_cd", "pos_busn_dt").agg(
        count("row").alias("n_rows"),
        count_distinct("pos_ord_key_id").alias("n_orders"),
        F.sum("filled").alias("n_filled"),
    )


def version_ts() -> Column:
    """Return the row's last update timestamp, falling back to its insert timestamp."""
    return coalesce("last_updt_ts", "last_isrt_ts")


def latest_lines(hub: DataFrame) -> DataFrame:
    """Return the latest version of each order line, breaking ties by quantity and then amount."""
    sort_order = [
        version_ts().desc(),
        desc("pos_itm_tot_qt"),
        desc("pos_itm_net_tot_am"),
    ]
    return first_per_group(hub, LINE_KEY, sort_order)


def get_current_hub_table(
    spark: SparkSession, table: str, n_shards: int = N_SHARDS
) -> UpsertTable:
    """Return the upsert table maintained by `merge_load`, with one full row per order line.

    It is sharded by line key rather than by date, since a correction may change the date.
    """
    return UpsertTable(spark, table, HUB.schema, LINE_KEY, latest_lines, n_shards)


def merge_load(
    hub: Hub, table: str, rejects: str, compact: bool = False, n_shards: int = N_SHARDS
) -> DataFrame:
    """Upsert a batch of duplicate, late or corrected lines and return the updated table.

    Row timestamps determine the latest version, so the merge is idempotent and order-independent.
    Rows with a null order key or line number cannot be matched and are quarantined under
    `rejects`, in one directory per load. `compact` also rewrites shards that contain superseded
    versions, making reads cheaper. `n_shards` is fixed by the first load.
    """
    has_key = col("pos_ord_key_id").isNotNull() & col("pos_itm_line_seq_nu").isNotNull()
    quarantine_records(
        hub.filter(~has_key),
        f"{rejects}/load={folders.generate_unique_name()}",
        "hub rows",
    )
    target_table = get_current_hub_table(hub.sparkSession, table, n_shards)
    target_table.merge(hub.filter(has_key))
    if compact:
        target_table.compact()
    return target_table.read()


def export_audit(hub: Hub, output: str) -> DataFrame:
    """Write every line's business date, item level and update time as CSV, and read them back."""
    audit_df = hub.select(*AUDIT_COLUMNS)
    save(audit_df, output, "csv")
    return read_files(hub.sparkSession, output, "csv", audit_df.schema, multi_line=True)
