"""Enrich streaming employee messages with departments from a versioned lookup table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce

from tillhouse.feeds.staff import EMPLOYEE, EMPLOYEE_MESSAGE, StaffLines
from tillhouse.operators.ranking import first_per_group
from tillhouse.sinks.batch_table import read_saved_batches
from tillhouse.sinks.side_table import VersionedTable
from tillhouse.sources.lines import latest_delivery_order
from tillhouse.streaming.jobs import (
    StreamJob,
    make_branch_sink,
    multiplex_streams,
    to_each,
)
from tillhouse.streaming.staff import StaffMessages


def _directory(spark: SparkSession, path: str) -> VersionedTable:
    return VersionedTable(spark, path, "empid bigint, dept string")


def publish_directory(
    staff: StaffLines, directory: str, rejects: str | None = None
) -> int:
    """Publish each employee's latest department as a new lookup table version and return its ID."""
    latest_df = first_per_group(
        EMPLOYEE.parse(staff, rejects), ["empid"], latest_delivery_order()
    )
    return _directory(staff.sparkSession, directory).publish(
        latest_df.select("empid", "dept")
    )


def add_departments(messages: StaffMessages, directory: str, folder: str) -> StreamJob:
    """Join each employee message to the lookup table version that is current for its batch.

    Rows are appended to `folder`/rows with that version in `edition` and are never updated; `dept`
    is null for unknown employees. Invalid messages go to `folder`/rejects. New versions need no
    restart, but one published without sharing the stream's catalog is picked up one batch later.
    """
    spark = messages.sparkSession
    departments = _directory(messages.sparkSession, directory)
    lines = messages.withColumnRenamed("payload", "line")
    joined_df = EMPLOYEE_MESSAGE.parse(lines).join(departments.live(), "empid", "left")
    version = coalesce("edition", departments.live_edition()).alias("edition")
    enriched_df = joined_df.select(
        "partition_no", "offset_no", *EMPLOYEE_MESSAGE.fields, version, "dept"
    )

    multiplexed_df = multiplex_streams(
        rows=enriched_df, rejects=EMPLOYEE_MESSAGE.rejected(lines)
    )
    sinks = (
        make_branch_sink("rows", folder),
        make_branch_sink("rejects", folder),
        lambda *_: departments.follow(),
    )
    return StreamJob(
        multiplexed_df.writeStream.foreachBatch(to_each(*sinks)),
        folder,
        lambda: read_saved_batches(spark, f"{folder}/rows", enriched_df.schema),
        before_start=departments.follow,
    )
