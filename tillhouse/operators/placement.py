"""Partitioning and materialization helpers that control where and how often rows are computed."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, lit, pmod

from tillhouse import folders

_SPLIT_BYTES = 128 * 2**20


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint the DataFrame as Parquet in shared storage, so it survives executor loss."""
    path = folders.scratch_path(df.sparkSession, "rows")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def get_input_bytes(df: DataFrame, max_files: int) -> float:
    """Return the total size of the input files, or infinity if there are none or over `max_files`."""
    # Keep the array in the JVM: `df.inputFiles()` makes one Py4J call for each file name.
    files = df._jdf.inputFiles()
    if not 0 < len(files) <= max_files:
        return float("inf")
    return sum(
        folders.get_size_in_bytes(df.sparkSession, unquote(file)) for file in files
    )


def repartition_small_input(df: DataFrame, min_bytes: int = 2**20) -> DataFrame:
    """Repartition across all cores if the input is too small to give each core a split.

    Use this before expensive per-row work. Large inputs already have enough splits and tiny ones
    are not worth a shuffle; both are returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if (
        min_bytes
        <= get_input_bytes(df, max_files=cores // 2)
        < cores // 2 * _SPLIT_BYTES
    ):
        return df.repartition(cores)
    return df


def with_column_computed_once(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add an expensive column that downstream filters read rather than recompute.

    Predicate pushdown inlines a projected expression into the filter once per reference. `explode`
    acts as an optimization barrier that prevents this.
    """
    return df.withColumn(name, explode(array(value)))


def repartition_by_bucket(
    df: DataFrame, bucket: Column, n_buckets: int, key: str, partitions_per_bucket: int
) -> DataFrame:
    """Give each zero-based bucket its own partitions, and hash-partition by `key` within them."""
    partition_id = bucket * partitions_per_bucket + pmod(
        F.hash(key), lit(partitions_per_bucket)
    )
    return df.repartitionById(
        n_buckets * partitions_per_bucket, partition_id.cast("int")
    )
