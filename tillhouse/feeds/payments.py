"""Process payment feeds, delivered as CSV files with a header or as JSON lines."""

import logging
from typing import Annotated

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_csv,
    lit,
    spark_partition_id,
    trim,
    try_divide,
    when,
    zeroifnull,
)

from tillhouse.functions import json_values as json
from tillhouse.functions.numbers import AMOUNT, INTEGER, exact_sum
from tillhouse.operators import placement
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.lists import concat_chunks, build_value_chunks
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.sinks.files import quarantine_records, store
from tillhouse.sinks.sharded_table import look_up, write_sharded
from tillhouse.sources.layouts import LineLayout, with_json_fields
from tillhouse.sources.lines import Feed

log = logging.getLogger(__name__)

_JSON_FIELDS = ("transactionId", "customerId", "itemId", "itemName", "amountPaid")

CSV_FEED = Feed("payments")
JSON_FEED = Feed("payments_json")
CsvLines = Annotated[DataFrame, CSV_FEED]
JsonLines = Annotated[DataFrame, JSON_FEED]

PAYMENT_LAYOUT = LineLayout(
    "payment",
    {
        "transaction_id": INTEGER,
        "customer_id": INTEGER,
        "item_id": INTEGER,
        "amount": AMOUNT,
    },
    header=True,
    skip_empty=True,
    lenient=("transaction_id", "customer_id", "item_id"),
)

DEFAULT_BUCKET_RULE = "IF(customer_id >= 2, 1, 0)"


def csv_to_parquet(payments: CsvLines, output: str, header: bool = True) -> DataFrame:
    """Convert payment CSV files to Parquet with string columns. Fails if `output` exists.

    Values are not validated or trimmed. Missing and empty fields are null; extra ones are dropped.
    """
    schema = (
        "transaction_id string, customer_id string, item_id string, amount_paid string"
    )
    data_lines = payments.filter(col("line_no") > int(header)).filter(
        trim("line") != ""
    )
    records = data_lines.select(
        from_csv("line", schema, {"escape": '"'}).alias("record")
    )
    metrics = Observation()
    observed = records.select("record.*").observe(
        metrics, count("*").alias("n_rows"), count("transaction_id").alias("n_ids")
    )
    converted = store(observed, output, replace=False)
    log.info(
        "converted %(n_rows)d payments, %(n_ids)d of them with a transaction id",
        metrics.get,
    )
    return converted


def amount_summary(payments: CsvLines, rejects: str | None = None) -> DataFrame:
    """Return the count, sum, mean, min and max of the amounts, and the rejected line count."""
    quarantine_records(PAYMENT_LAYOUT.rejected(payments), rejects, "payment lines")
    amount = when(PAYMENT_LAYOUT.fits(), PAYMENT_LAYOUT.values()["amount"]).alias(
        "amount"
    )
    total = F.sum("amount").cast("double")
    n_payments = count("amount")
    amounts = payments.filter(PAYMENT_LAYOUT.is_data()).select(amount)
    return amounts.agg(
        n_payments.alias("n_payments"),
        total.alias("total_amount"),
        try_divide(total, n_payments).alias("avg_amount"),
        F.min("amount").cast("double").alias("min_amount"),
        F.max("amount").cast("double").alias("max_amount"),
        (count("*") - n_payments).alias("n_rejected"),
    )


def customer_amount_pieces(payments: CsvLines, rejects: str | None = None) -> DataFrame:
    """Return each customer's amounts in cents, ascending, in numbered chunks to allow any length."""
    cents = (col("amount") * 100).cast("bigint").alias("cents")
    amounts = PAYMENT_LAYOUT.parse(payments, rejects).select("customer_id", cents)
    return build_value_chunks(amounts, ["customer_id"], "cents", ",")


def customer_buckets(
    payments: CsvLines,
    output: str,
    rejects: str | None = None,
    rule: str = DEFAULT_BUCKET_RULE,
) -> DataFrame:
    """Collect each customer's amounts in cents and write the result partitioned by bucket.

    `rule` is a SQL expression over `customer_id` that returns the bucket number; null maps to 0.
    Partitioning on write separates the buckets without forcing a whole bucket through one task.
    """
    customers = (
        customer_amount_pieces(payments, rejects)
        .groupBy("customer_id")
        .agg(
            _compute_bucket_no(rule).alias("bucket_no"),
            F.sum("n_values").alias("n_payments"),
            concat_chunks(",").alias("amounts_cents"),
        )
    )
    stored = store(customers, output, partition_by=["bucket_no"])
    bucket_sizes = stored.groupBy("bucket_no").agg(count("*").alias("bucket_customers"))
    return join_aggregate(stored, bucket_sizes, ["bucket_no"]).select(
        *stored.columns, "bucket_customers"
    )


def _compute_bucket_no(rule: str) -> Column:
    return zeroifnull(expr(rule).cast("int"))


def bucket_partition_sizes(
    payments: CsvLines,
    rule: str = DEFAULT_BUCKET_RULE,
    n_buckets: int = 2,
    partitions_per_bucket: int = 16,
) -> DataFrame:
    """Preview a bucket rule by repartitioning customers with it and reporting partition sizes."""
    customers = PAYMENT_LAYOUT.parse(payments).groupBy("customer_id").count()
    bucketed = customers.withColumn("bucket_no", _compute_bucket_no(rule))
    repartitioned = placement.repartition_by_bucket(
        bucketed, col("bucket_no"), n_buckets, "customer_id", partitions_per_bucket
    )
    return repartitioned.groupBy(
        spark_partition_id().alias("partition_no"), "bucket_no"
    ).agg(count("*").alias("n_customers"), F.sum("count").alias("n_payments"))


def payments_of_customer(
    payments: CsvLines,
    table: str,
    customer: int,
    rejects: str | None = None,
    n_shards: int = 16,
) -> DataFrame:
    """Write all payments to `table`, sharded by customer, then look up one customer's payments.

    Use `sharded_table.look_up` to query the same table for other customers.
    """
    typed = PAYMENT_LAYOUT.parse(payments, rejects).select(
        "file_path", "line_no", *PAYMENT_LAYOUT.fields
    )
    write_sharded(typed, table, "customer_id", n_shards)
    customer_payments = look_up(payments.sparkSession, table, customer).drop(
        "customer_id"
    )
    return customer_payments.withColumn("amount", col("amount").cast("double"))


def json_report(
    payments: JsonLines, rejects: str | None = None, view: str = "payments"
) -> DataFrame:
    """List the paying customers, numbered in item name order, with the grand total on every row.

    Each line must be a single JSON object; fields of the wrong type become null. The lines are
    parsed once, and the valid payments are registered as the temp view `view`.
    """
    fields = col("fields")
    is_rejected = col("line").isNotNull()
    parsed = placement.materialize(
        with_json_fields(payments, col("line"), wanted=_JSON_FIELDS).select(
            "file_path",
            "line_no",
            when(fields.isNull(), col("line")).alias("line"),
            json.as_integer(fields["transactionId"]).alias("transaction_id"),
            json.as_integer(fields["customerId"]).alias("customer_id"),
            json.as_integer(fields["itemId"]).alias("item_id"),
            json.as_string(fields["itemName"]).alias("item_name"),
            json.as_number(fields["amountPaid"], "double").alias("amount_paid"),
        )
    )
    rejected = parsed.filter(is_rejected).select("file_path", "line_no", "line")
    quarantine_records(rejected, rejects, "JSON payment lines")
    typed = parsed.filter(~is_rejected).drop("line")
    typed.createOrReplaceTempView(view)

    sort_cols = ["item_name", "file_path", "line_no"]
    numbered = with_global_row_number(
        typed.select(*sort_cols, "customer_id"), sort_cols, "sort_pos"
    )
    total = lit(exact_sum(typed, "amount_paid")).cast("double")
    return numbered.select(
        "sort_pos", "customer_id", "item_name", total.alias("total_paid")
    )
