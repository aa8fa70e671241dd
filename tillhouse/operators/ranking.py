"""Top-k selection and row numbering, globally and within groups."""

from collections.abc import Mapping, Sequence
from functools import reduce
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.placement import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id() stores the row index within a partition in its lower 33 bits.
_ROW_INDEX_MASK = 2**33 - 1


def top_k_per_input(inputs: Mapping[str, DataFrame], order: Order, k: int) -> DataFrame:
    """Return the top k rows of each input, with its name in `list_name` and the rank in `place`.

    Each task keeps k rows as it scans; nothing else is sorted or shuffled.
    """
    top_k_dfs = (
        df.orderBy(*order).limit(k).withColumn("list_name", lit(name))
        for name, df in inputs.items()
    )
    rank = F.row_number().over(Window.partitionBy("list_name").orderBy(*order))
    return reduce(DataFrame.unionByName, top_k_dfs).withColumn("place", rank)


def top_k_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int, output_col: str = "place"
) -> DataFrame:
    """Return the top k rows of each group, with the rank in `output_col`.

    Spark's window group limit applies before the shuffle, so a hot group shuffles only k rows per
    task. If k exceeds that optimization's threshold, all rows are ranked using range partitioning.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        window = Window.partitionBy(*keys).orderBy(*order)
        ranked_df = df.withColumn(output_col, F.row_number().over(window))
    else:
        ranked_df = with_group_row_number(df, keys, order, output_col)
    return ranked_df.filter(col(output_col) <= k).withColumn(
        output_col, col(output_col).cast("int")
    )


def first_per_group(df: DataFrame, keys: Sequence[str], order: Order) -> DataFrame:
    """Return the first row of each group in `order`, such as the latest version or the best offer."""
    return top_k_per_group(df, keys, order, 1, "_place").drop("_place")


def _sort_into_range_partitions(df: DataFrame, order: Order) -> DataFrame:
    """Range-partition and sort, adding the partition ID (`_slice`) and index within it (`_row`).

    Range boundaries are sampled and differ between evaluations, so the result is materialized.
    """
    return materialize(
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns(
            {
                "_slice": spark_partition_id(),
                "_row": monotonically_increasing_id().bitwiseAND(_ROW_INDEX_MASK),
            }
        )
    )


def with_global_row_number(df: DataFrame, order: Order, output_col: str) -> DataFrame:
    """Add a 1-based global row number in `order`, which must have no ties.

    The row number is the row's index in its range partition plus the sizes of all preceding
    partitions. Only those sizes, one per partition, are collected to the driver.
    """
    sorted_df = _sort_into_range_partitions(df, order)
    partition_sizes = dict(sorted_df.groupBy("_slice").count().collect())
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(max(partition_sizes, default=0))),
        initial=1,
    )
    partition_offsets = expr(
        "array(" + ", ".join(f"{offset}L" for offset in offsets) + ")"
    )
    row_number = partition_offsets[col("_slice")] + col("_row")
    return sorted_df.withColumn(output_col, row_number).drop("_slice", "_row")


def with_group_row_number(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group in `order`, which must have no ties.

    A plain window would sort a whole group in one task. Here a large group can span many range
    partitions, and the window runs over just one row per group and partition.
    """
    sorted_df = _sort_into_range_partitions(df, [*keys, *order]).withColumn(
        "_group", struct(*keys)
    )
    cumulative_window = Window.partitionBy("_group").orderBy("_slice")
    preceding_count = F.sum("_size").over(cumulative_window) - col("_size")
    offsets_df = (
        sorted_df.groupBy("_group", "_slice")
        .agg(count("*").alias("_size"), F.min("_row").alias("_first_row"))
        .select(
            "_group",
            "_slice",
            (preceding_count - col("_first_row") + 1).alias("_shift"),
        )
    )
    row_number = (col("_row") + col("_shift")).alias(output_col)
    return join_aggregate(sorted_df, offsets_df, ["_group", "_slice"]).select(
        *df.columns, row_number
    )
