"""Upsert employee messages (id|name|salary) into a table of each employee's latest values."""

import logging
from collections.abc import Mapping
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat, count, desc, lit, pmod, xxhash64

from tillhouse import folders
from tillhouse.feeds.staff import EMPLOYEE_MESSAGE, employee_messages
from tillhouse.functions.text import to_single_line
from tillhouse.operators.ranking import first_per_group
from tillhouse.sinks import keyed_store, topics
from tillhouse.sinks.batch_table import BatchTable, save_batch
from tillhouse.sinks.files import save_text
from tillhouse.sources.messages import (
    ARRIVAL_COLUMNS,
    MessageSource,
    with_arrival_columns,
)
from tillhouse.sources.text_files import read_text
from tillhouse.streaming.jobs import BatchSink, StreamJob, to_each

log = logging.getLogger(__name__)

STAFF = MessageSource(("staff",))
StaffMessages = Annotated[DataFrame, STAFF]

_EMPLOYEES = ", ".join(
    [
        "empid bigint, emp_name string, salary bigint",
        *map(" ".join, ARRIVAL_COLUMNS.items()),
    ]
)


def _get_latest_employees(employees: DataFrame) -> DataFrame:
    return first_per_group(
        employees, ["empid"], [desc(name) for name in ARRIVAL_COLUMNS]
    )


def _open_employee_table(spark: SparkSession, folder: str) -> BatchTable:
    folders.create(spark, f"{folder}/employees")
    return BatchTable(spark, f"{folder}/employees", _EMPLOYEES, _get_latest_employees)


def _make_table_sink(table: BatchTable, rejects: str) -> BatchSink:
    def upsert_batch(batch: DataFrame, number: int) -> None:
        lines_df = batch.withColumnRenamed("payload", "line")
        if n_rejected := save_batch(
            EMPLOYEE_MESSAGE.rejected(lines_df), rejects, number
        ):
            log.info("batch %d: set aside %d rejected messages", number, n_rejected)
        valid_df = EMPLOYEE_MESSAGE.parse(with_arrival_columns(lines_df))
        table.merge(
            _get_latest_employees(
                valid_df.select(*EMPLOYEE_MESSAGE.fields, *ARRIVAL_COLUMNS)
            ),
            number,
        )

    return upsert_batch


def _make_store_sink(
    table: BatchTable, connector: str, options: Mapping[str, str]
) -> BatchSink:
    def upsert_to_store(employees: DataFrame) -> None:
        records_df = employees.select(*EMPLOYEE_MESSAGE.fields)
        keyed_store.upsert(records_df, ["empid"], connector, options)

    # An empty write creates the table if it is missing, so it can be queried before the first batch.
    upsert_to_store(table.read().limit(0))

    def sync_batch(_batch: DataFrame, number: int) -> None:
        # Read from the table, so that an out-of-order message cannot overwrite a newer value.
        batch_keys_df = table.read_batches(since=number).select("empid")
        upsert_to_store(
            table.read(lambda df: df.join(batch_keys_df, "empid", "left_semi"))
        )

    return sync_batch


def _make_upsert_sinks(
    table: BatchTable,
    folder: str,
    connector: str | None,
    options: Mapping[str, str] | None,
) -> list[BatchSink]:
    store_sinks = (
        [_make_store_sink(table, connector, options or {})] if connector else []
    )
    return [_make_table_sink(table, f"{folder}/rejects"), *store_sinks]


def _make_text_sink(path: str) -> BatchSink:
    def append_batch(batch: DataFrame, number: int) -> None:
        non_null_df = batch.dropna(subset="payload")
        save_batch(non_null_df, path, number, save_text, line=to_single_line("payload"))

    return append_batch


def _print_batch(batch: DataFrame, number: int) -> None:
    if batch.isEmpty():
        print(f"Batch {number} is empty.")
    else:
        print(f"Batch {number}:")
        batch.show()


def upsert_employees(
    messages: StaffMessages,
    folder: str,
    connector: str | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamJob:
    """Upsert each employee's latest valid message into a table and quarantine invalid messages.

    If `connector` names a keyed store such as cassandra, changed rows are also upserted there.
    """
    table = _open_employee_table(messages.sparkSession, folder)
    sinks = _make_upsert_sinks(table, folder, connector, options)
    writer = messages.writeStream.foreachBatch(to_each(*sinks))
    return StreamJob(writer, folder, lambda: table.read().drop(*ARRIVAL_COLUMNS))


def fan_out(
    messages: StaffMessages,
    folder: str,
    connector: str | None = None,
    options: Mapping[str, str] | None = None,
) -> StreamJob:
    """Write one stream to the console, the employee table and raw text files.

    If `connector` names a keyed store such as cassandra, changed rows are also upserted there.
    The result counts the copies of each distinct record in the 'table' and 'files' sinks.
    """
    spark = messages.sparkSession
    text_path = f"{folder}/text"
    table = _open_employee_table(spark, folder)
    folders.create(spark, text_path)

    def count_stored_records() -> DataFrame:
        files_df = read_text(spark, text_path).select(lit("files"), "value")
        table_df = employee_messages(table.read()).select(lit("table"), "payload")
        records_df = files_df.union(table_df).toDF("sink", "record_text")
        return records_df.groupBy(records_df.columns).agg(count("*").alias("n_copies"))

    upsert_sinks = _make_upsert_sinks(table, folder, connector, options)
    sinks = _print_batch, *upsert_sinks, _make_text_sink(text_path)
    return StreamJob(
        messages.writeStream.foreachBatch(to_each(*sinks)), folder, count_stored_records
    )


def publish_sample_staff(
    spark: SparkSession,
    destination: str,
    n_messages: int,
    topic: str = "staff",
    seed: int = 0,
) -> None:
    """Publish synthetic employee messages for testing a consumer, deterministic for a given seed."""
    empid = pmod(xxhash64("id", lit(seed)), lit(1000))
    employees = spark.range(n_messages).select(
        empid.alias("empid"),
        concat(lit("Employee-"), empid.cast("string")).alias("emp_name"),
        pmod(xxhash64(lit(seed), "id"), lit(500_000)).alias("salary"),
    )
    topics.publish(employee_messages(employees), destination, topic)
