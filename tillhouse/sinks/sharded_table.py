"""A table hash-partitioned by key, for point lookups without a full scan."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from tillhouse import folders
from tillhouse.sinks.files import rebalance_for_write

_LAYOUT_FILE = "_layout.json"


def _shard_id(key: Column, n_shards: int) -> Column:
    return pmod(xxhash64(key), lit(n_shards)).cast("int")


def write_sharded(df: DataFrame, path: str, key: str, n_shards: int) -> None:
    """Write `df` to `n_shards` partitions by the hash of `key`, sorting each file by `key`.

    A shard with a hot key is written by multiple tasks. Choose `n_shards` for a few GB per shard.
    """
    sharded_df = df.withColumn("shard", _shard_id(col(key), n_shards))
    layout = {"key": key, "n_shards": n_shards, "schema": sharded_df.schema.jsonValue()}
    with folders.publishing(df.sparkSession, path) as staging_dir:
        sorted_df = rebalance_for_write(sharded_df, "shard").sortWithinPartitions(
            "shard", key
        )
        sorted_df.write.partitionBy("shard").parquet(staging_dir)
        folders.write_note(df.sparkSession, f"{staging_dir}/{_LAYOUT_FILE}", layout)


def look_up(spark: SparkSession, path: str, value: int | str | None) -> DataFrame:
    """Return the rows for one key, using partition pruning to read only its shard."""
    layout = folders.read_metadata(spark, f"{path}/{_LAYOUT_FILE}")
    schema = StructType.fromJson(layout["schema"])
    lookup_key = lit(value).cast(schema[layout["key"]].dataType)
    return (
        spark.read.schema(schema)
        .parquet(path)
        .filter(col("shard") == _shard_id(lookup_key, layout["n_shards"]))
        .filter(col(layout["key"]).eqNullSafe(lookup_key))
        .drop("shard")
    )
