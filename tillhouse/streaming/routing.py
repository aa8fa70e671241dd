"""Jobs that pass messages on: filtered, relayed to another topic or archived as text."""

import logging
from collections.abc import Sequence
from typing import Annotated

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import array, arrays_overlap, col, concat, count, lit, split

from tillhouse import folders
from tillhouse.functions.text import ascii_upper, to_single_line
from tillhouse.sinks import topics
from tillhouse.sinks.files import save_text
from tillhouse.sources.messages import KAFKA_SCHEME, MESSAGE_LOG, MessageSource
from tillhouse.sources.text_files import read_partitioned_text
from tillhouse.streaming.hashtags import StatusMessages
from tillhouse.streaming.jobs import StreamJob, stream_to_parquet
from tillhouse.streaming.staff import StaffMessages

log = logging.getLogger(__name__)

WEB_LOG = MessageSource(("weblog",))
ALL_TOPICS = MessageSource()
LogMessages = Annotated[DataFrame, WEB_LOG]
AnyMessages = Annotated[DataFrame, ALL_TOPICS]

RELAY_PREFIX = "Message from spark to kafka"

_OUTPUT_COLUMNS = ("partition_no", "offset_no", "sent_ts", "payload")


def filter_lines_containing(
    df: DataFrame, substring: str, column: str = "payload"
) -> DataFrame:
    """Filter a streaming or batch DataFrame to the rows whose `column` contains `substring`."""
    return df.filter(col(column).contains(substring))


def error_lines(messages: LogMessages, folder: str, marker: str = "error") -> StreamJob:
    """Write the log lines that contain the error `marker` to Parquet."""
    return stream_to_parquet(
        filter_lines_containing(messages, marker).select(*_OUTPUT_COLUMNS), folder
    )


def keyword_statuses(
    messages: StatusMessages, folder: str, keywords: Sequence[str] = ()
) -> StreamJob:
    """Write the statuses that contain a keyword as a whole word to Parquet, ignoring ASCII case.

    If `keywords` is empty, no filter is applied.
    """
    if keywords:
        upper_keywords = array([ascii_upper(lit(keyword)) for keyword in keywords])
        messages = messages.filter(
            arrays_overlap(split(ascii_upper("payload"), " "), upper_keywords)
        )
    return stream_to_parquet(messages.select(*_OUTPUT_COLUMNS), folder)


def relay(
    messages: StaffMessages,
    folder: str,
    destination: str | None = None,
    topic: str = "test",
    prefix: str = RELAY_PREFIX,
) -> StreamJob:
    """Publish every payload, with a prefix, to another topic.

    The `destination` is kafka://host:port or a log folder, by default one inside `folder`. The
    result is the relayed log, which keeps the messages' original offsets; Kafka gives none.
    """
    destination = destination or f"{folder}/log"
    non_null_df = messages.filter(col("payload").isNotNull())
    prefixed_df = non_null_df.withColumn("payload", concat(lit(prefix), "payload"))

    def read_relayed_messages() -> DataFrame | None:
        if destination.startswith(KAFKA_SCHEME):
            return None
        relayed_df = MESSAGE_LOG.read(
            messages.sparkSession, destination, file_format="parquet"
        )
        return relayed_df.select("partition_no", "offset_no", "topic", "payload")

    return StreamJob(
        topics.build_stream_writer(prefixed_df, destination, topic),
        folder,
        read_relayed_messages,
    )


def archive(messages: AnyMessages, folder: str) -> StreamJob:
    """Archive each payload exactly once as a line of text, partitioned by topic.

    Each batch atomically adds its own subfolder to the partition of every topic it contains.
    """
    spark = messages.sparkSession
    archive_path = f"{folder}/archive"
    folders.create(spark, archive_path)

    def archive_batch(batch_df: DataFrame, batch_id: int) -> None:
        # The emptied staging folder is kept as a marker, so a replay does not rewrite the files.
        staging_path = f"{folder}/written/{batch_id}"
        if not folders.exists(spark, staging_path):
            observation = Observation()
            lines_df = batch_df.observe(observation, count("*").alias("n")).dropna(
                subset="payload"
            )
            save_text(
                lines_df,
                to_single_line("payload"),
                staging_path,
                partition_by=["topic"],
            )
            log.info("batch %d: %d messages", batch_id, observation.get["n"])
        for topic in folders.entries(spark, staging_path):
            folders.rename(
                spark,
                f"{staging_path}/{topic}",
                f"{archive_path}/{topic}/batch={batch_id}",
            )

    def read_archive() -> DataFrame:
        return read_partitioned_text(spark, archive_path, "topic").drop("batch")

    return StreamJob(
        messages.writeStream.foreachBatch(archive_batch), folder, read_archive
    )
