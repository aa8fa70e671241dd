"""File sinks that publish their output directories atomically."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    when,
)

from tillhouse import folders
from tillhouse.functions.text import column

log = logging.getLogger(__name__)

# Use standard CSV quoting and disable trimming; by default Spark strips whitespace around values.
_LOSSLESS_CSV_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"


def save(
    rows: DataFrame,
    path: str,
    file_format: str = "parquet",
    *,
    partition_by: Sequence[str] = (),
    replace: bool = True,
    skip_empty: bool = False,
    **options,
) -> int:
    """Write the rows to a directory and return the row count observed during the write.

    An existing directory is overwritten, or raises an error if `replace=False`. With `skip_empty`,
    nothing is published when there are no rows.
    """
    if file_format == "csv":
        options = _LOSSLESS_CSV_OPTIONS | options
    metrics = Observation()
    observed = rows.observe(metrics, count("*").alias("n_rows"))
    with folders.publishing(rows.sparkSession, path, replace=replace) as staging_dir:
        if file_format == "text":
            _write_text(observed, staging_dir, list(partition_by), options)
        else:
            observed.write.save(
                staging_dir, file_format, None, list(partition_by) or None, **options
            )
        n_rows = metrics.get["n_rows"]
        if skip_empty and n_rows == 0:
            raise folders.SkipPublish
    log.info("wrote %d rows to %s", n_rows, path)
    return n_rows


def _write_text(
    lines: DataFrame, staging_dir: str, partition_by: list[str], options: dict
) -> None:
    """Write text files so that every line round-trips unchanged.

    Readers treat U+FEFF at the start of a file as a byte order mark (BOM) and strip it. If a file's
    first line starts with that character, an extra BOM is prepended to preserve it.
    """
    text_column = lines.drop(*partition_by).columns[0]
    text = column(text_column)
    row_id = monotonically_increasing_id()
    has_bom = text.startswith(_BYTE_ORDER_MARK)

    def escape_bom(rows: DataFrame, is_first_line: Column) -> DataFrame:
        prefixed = concat(lit(_BYTE_ORDER_MARK), text)
        return rows.withColumn(
            text_column, when(is_first_line & has_bom, prefixed).otherwise(text)
        )

    def write(rows: DataFrame) -> None:
        write_options = options | {
            "partitionBy": partition_by or None,
            "maxRecordsPerFile": 0,
        }
        rows.write.save(staging_dir, "text", "overwrite", **write_options)

    if not partition_by:
        write(escape_bom(lines, row_id % 2**33 == 0))
        return
    # Finding each file's first line in a partitioned write requires a shuffle, so write first and
    # rewrite only in the rare case that a line starts with a BOM.
    metrics = Observation()
    task_id = spark_partition_id()
    write(
        lines.observe(
            metrics, count_if(has_bom).alias("n_at_risk"), F.max(task_id).alias("task")
        )
    )
    if metrics.get["n_at_risk"]:
        n_tasks = metrics.get["task"] + 1
        indexed = lines.withColumns({"_task": task_id % n_tasks, "_row": row_id})
        line_number = row_number().over(
            Window.partitionBy("_task", *partition_by).orderBy("_row")
        )
        escaped = escape_bom(
            indexed.repartitionById(n_tasks, "_task"), line_number == 1
        )
        write(escaped.sortWithinPartitions(*partition_by, "_row").drop("_task", "_row"))


def store(
    rows: DataFrame, path: str, *, partition_by: Sequence[str] = (), **options
) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads them back."""
    save(rows, path, partition_by=partition_by, **options)
    return (
        rows.sparkSession.read.schema(rows.schema).parquet(path).select(*rows.columns)
    )


def save_text(rows: DataFrame, line: Column | str, path: str, **options) -> int:
    """Write each row's text verbatim, followed by a line feed.

    To guarantee one line per row, apply `to_single_line` to the text first.
    """
    value = col(line) if isinstance(line, str) else line
    lines = rows.select(*options.get("partition_by", ()), value.alias("value"))
    return save(lines, path, "text", **options)


def rebalance_for_write(rows: DataFrame, *partition_columns: str) -> DataFrame:
    """Rebalance rows for a partitioned write to avoid small files and split skewed partitions."""
    return rows.hint("rebalance", *partition_columns)


def quarantine_records(
    rejected: DataFrame, path: str | None, description: str
) -> int | None:
    """Write rejected records to `path` and return their count. Does nothing if `path` is None."""
    if path is None:
        return None
    n_rejected = save(rejected, path)
    log.info("set aside %d rejected %s in %s", n_rejected, description, path)
    return n_rejected
