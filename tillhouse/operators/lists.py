"""Ordered string aggregation (LISTAGG) of each group's values.

A list is built in two stages. `build_list_chunks` sorts and concatenates bounded chunks of each
group in parallel. `concat_chunks` then concatenates only the group's few chunks, so no single task
collects or sorts all rows of a hot group. A list too long for one value (2 GB in Spark) can be
output as separate chunks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    explode,
    expr,
    least,
    lit,
    monotonically_increasing_id,
    repeat,
    sequence,
    sort_array,
    struct,
    when,
)

PIECE_ROWS = 2048


def _concat_sorted(entry: Column, separator: str) -> Column:
    """Return an aggregate that sorts structs and concatenates their last field, `text`."""
    return array_join(sort_array(collect_list(entry))["text"], separator)


def build_list_chunks(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    text: Column,
    separator: str,
    *,
    totals: Sequence[Column] = (),
    piece_no: Column | None = None,
) -> DataFrame:
    """Build each group's list in ascending `order`, as chunks of keys, `piece_no`, `text`, `totals`.

    `order` must have no ties. Rows are range-partitioned, sorted and split every `PIECE_ROWS` rows.
    To skip that sort, pass a `piece_no` that increases with `order` and bounds the chunk size.
    """
    if piece_no is None:
        sorted_df = rows.repartitionByRange(*keys, *order).sortWithinPartitions(
            *keys, *order
        )
        rows = sorted_df.withColumn("_row", monotonically_increasing_id())
        order = ["_row"]
        piece_no = expr(f"_row DIV {PIECE_ROWS}")
    entry = struct(*order, text.alias("text"))
    return rows.groupBy(*keys, piece_no.alias("piece_no")).agg(
        _concat_sorted(entry, separator).alias("text"), *totals
    )


def build_value_chunks(
    rows: DataFrame, keys: Sequence[str], value: str, separator: str
) -> DataFrame:
    """Build list chunks of each group's sorted values, keeping duplicates, with `n_values` per chunk.

    Duplicates are counted before the shuffle and run-length encoded in runs of at most `PIECE_ROWS`.
    """
    counts_df = rows.groupBy(*keys, value).count()
    run_starts = explode(sequence(lit(0), col("count") - 1, lit(PIECE_ROWS)))
    run_length = least(col("count") - col("_run"), lit(PIECE_ROWS))
    runs_df = counts_df.withColumn("_run", run_starts).withColumn(
        "n_values", run_length
    )
    text = col(value).cast("string")
    repeats = repeat(concat(lit(separator), text), (col("n_values") - 1).cast("int"))
    order = [value, "_run"]
    totals = [F.sum("n_values").alias("n_values")]
    return build_list_chunks(
        runs_df, keys, order, concat(text, repeats), separator, totals=totals
    )


def concat_chunks(separator: str, where: Column | None = None) -> Column:
    """Return an aggregate that concatenates a group's chunks, optionally filtered by `where`."""
    chunk = struct("piece_no", "text")
    return _concat_sorted(chunk if where is None else when(where, chunk), separator)
