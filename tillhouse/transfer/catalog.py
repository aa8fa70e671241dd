"""Create, append to and reconcile tables in the session catalog."""

import json

from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders
from tillhouse.shop.tables import Orders
from tillhouse.sources.formats import AnyTable


def append_orders(orders: Orders, table: str, location: str | None = None) -> None:
    """Append orders to a table, creating it if needed at `location` (default: the warehouse)."""
    spark = orders.sparkSession
    # Create the table explicitly: an append-mode write that creates it clears the location first.
    if not spark.catalog.tableExists(table):
        if location:
            folders.create(spark, location)
        spark.catalog.createTable(table, location, "parquet", orders.schema)
    orders.write.saveAsTable(table, format="parquet", mode="append")


def create_bucketed(
    rows: AnyTable, table: str, key: str, n_buckets: int, location: str | None = None
) -> None:
    """Create a table bucketed and sorted by `key`, so joins and aggregations on it need no shuffle.

    Useful for frequently joined tables, such as orders and items on order_id. Use the same number
    of buckets for both. Each bucket is processed by a single task, so the key must not be skewed.
    """
    writer = rows.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    writer.saveAsTable(table, format="parquet", path=location)


def get_table_location(spark: SparkSession, table: str) -> str:
    description = spark.sql(
        "DESCRIBE EXTENDED IDENTIFIER(:table) AS JSON", args={"table": table}
    )
    return json.loads(description.first()[0])["location"]


def reconcile_months(spark: SparkSession, table: str) -> DataFrame:
    """Count orders per month both through the catalog and directly from the table's files.

    The counts differ if the files were modified without updating the catalog.
    """
    path_identifier = (
        "parquet.`" + get_table_location(spark, table).replace("`", "``") + "`"
    )
    return spark.sql(
        """
        SELECT left(order_date, 7) AS order_month,
               count_if(by_name) AS n_by_name, count_if(NOT by_name) AS n_by_files
        FROM (SELECT order_date, true AS by_name FROM IDENTIFIER(:table)
              UNION ALL
              SELECT order_date, false FROM IDENTIFIER(:files))
        GROUP BY order_month
        """,
        args={"table": table, "files": path_identifier},
    )
