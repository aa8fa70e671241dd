"""Entry points that run the transfer jobs on a data directory. Output files go to scratch space."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillhouse.feeds.snapshots import BASE_FEED
from tillhouse.folders import scratch_path
from tillhouse.shop.tables import ORDERS, PRODUCTS
from tillhouse.sources.text_files import read_text
from tillhouse.transfer import catalog, files


def object_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the products as Parquet and read them back."""
    return files.archive_records(
        PRODUCTS.load(spark, data_dir), scratch_path(spark, "records")
    )


def sequence_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the person snapshot as keyed and keyless SequenceFiles and read it back."""
    return files.to_sequence_files(
        BASE_FEED.load(spark, data_dir), scratch_path(spark, "records")
    )


def key_value_text_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the person snapshot as tab-separated key-value pairs and return the output lines."""
    output = scratch_path(spark, "pairs")
    files.export_pairs(BASE_FEED.load(spark, data_dir), output)
    return read_text(spark, output).toDF("line")


def managed_table_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append COMPLETE orders, then the rest, to a new catalog table and count orders per month."""
    orders = ORDERS.load(spark, data_dir)
    is_complete = col("order_status").eqNullSafe("COMPLETE")
    table = f"orders_{uuid.uuid4().hex}"
    location = scratch_path(spark, "orders")
    catalog.append_orders(orders.filter(is_complete), table, location)
    try:
        catalog.append_orders(orders.filter(~is_complete), table, location)
        return catalog.reconcile_months(spark, table)
    finally:
        # Drops only the catalog entry, which must not outlive the scratch files the result reads.
        spark.sql(f"DROP TABLE {table}")
