"""Read and upsert keyed tables in an external store or a directory that emulates one."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, lit

from tillhouse import folders
from tillhouse.sinks.batch_table import BatchTable, keep_latest_rule

# File-based connector for deployments without a key-value store. The `path` option locates it.
KEYED_FOLDER = "keyed-folder"

# Short names for connectors. Add their JARs with spark-submit --packages.
CONNECTOR_ALIASES = {"cassandra": "org.apache.spark.sql.cassandra"}


def _open_keyed_folder(spark: SparkSession, path: str) -> BatchTable:
    settings = folders.read_pinned_settings(spark, path)
    merge_rule = keep_latest_rule(settings["keys"], [desc("_write_no")])
    return BatchTable(
        spark, path, f"{settings['columns']}, _write_no bigint", merge_rule
    )


def upsert(
    df: DataFrame, keys: Sequence[str], connector: str, options: Mapping[str, str]
) -> None:
    """Upsert rows into the store by key. Keys must be unique within `df`.

    A `KEYED_FOLDER` table is created if missing. Other connectors must treat appends as upserts.
    """
    if connector != KEYED_FOLDER:
        writer = df.write.format(CONNECTOR_ALIASES.get(connector, connector))
        writer.mode("append").options(**options).save()
        return
    spark = df.sparkSession
    schema_ddl = ", ".join(f"`{name}` {dtype}" for name, dtype in df.dtypes)
    folders.pin_settings(
        spark, options["path"], {"keys": list(keys), "columns": schema_ddl}
    )
    table = _open_keyed_folder(spark, options["path"])
    table.merge(df.withColumn("_write_no", lit(table.last_number() + 1).cast("bigint")))


def read_connector(
    spark: SparkSession, connector: str, options: Mapping[str, str]
) -> DataFrame:
    """Read a table using the store's schema. Spark pushes down filters and column pruning."""
    if connector == KEYED_FOLDER:
        return _open_keyed_folder(spark, options["path"]).read().drop("_write_no")
    return (
        spark.read.format(CONNECTOR_ALIASES.get(connector, connector))
        .options(**options)
        .load()
    )
