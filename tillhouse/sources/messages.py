"""Streaming message sources. Every source is normalized to the `MESSAGE_LOG` columns."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, monotonically_increasing_id, struct
from pyspark.sql.streaming import DataStreamReader

from tillhouse import folders
from tillhouse.functions.times import to_utc_ntz
from tillhouse.sources.tables import Table

MESSAGE_LOG = Table(
    "topic_messages",
    "topic string, partition_no bigint, offset_no bigint, sent_ts timestamp_ntz, "
    "arrived_ts timestamp_ntz, payload string",
)

# Sort keys that define message arrival order, in order of precedence, mapped to their types.
ARRIVAL_COLUMNS = {
    "arrived_ts": "timestamp_ntz",
    "partition_no": "bigint",
    "offset_no": "bigint",
    "split": "struct<file_path: string, file_block_start: bigint>",
    "place": "bigint",
}

KAFKA_SCHEME = "kafka://"
SOCKET_SCHEME = "socket://"

_FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of this size, each committed separately.
    "maxBytesPerTrigger": 64 * 2**30,
    # By default Spark ignores a file that is a week older than the newest one it has seen.
    "maxFileAge": "36500d",
}


@dataclass(frozen=True)
class MessageSource:
    """A streaming message source with default topics and a default file format."""

    topics: tuple[str, ...] = ()
    file_format: str = "parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, MESSAGE_LOG.path_in(data_dir))

    def read(
        self,
        spark: SparkSession,
        source: str,
        *,
        topics: Sequence[str] = (),
        file_format: str | None = None,
        options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Read a stream from kafka://host:port[,host:port], socket://host:port or a directory.

        A directory holds a Parquet message log or, if `file_format` is text, one message per line.
        Text and socket sources ignore `topics`, and a socket cannot replay data after a restart.
        `options` are passed to Spark's reader, e.g. Kafka security settings or a batch size limit.
        """
        topics, options = list(topics or self.topics), dict(options or {})

        def build_reader(defaults: dict) -> DataStreamReader:
            reader_options = defaults | options
            if "maxFilesPerTrigger" in options:
                reader_options.pop("maxBytesPerTrigger", None)
            return spark.readStream.options(**reader_options)

        if source.startswith(KAFKA_SCHEME):
            return kafka_to_messages(
                build_reader(build_kafka_options(source, topics)).load(format="kafka")
            )
        if source.startswith(SOCKET_SCHEME):
            host, _, port = source.removeprefix(SOCKET_SCHEME).rpartition(":")
            socket_reader = build_reader(
                {"host": host, "port": port, "includeTimestamp": True}
            )
            return _lines_to_messages(
                socket_reader.load(format="socket"), "socket", col("timestamp")
            )
        file_reader = build_reader(_FILE_STREAM_OPTIONS)
        path = _to_glob_pattern(spark, source)
        if (file_format or self.file_format) == "text":
            lines = file_reader.text(path, recursiveFileLookup=True)
            split = struct("_metadata.file_path", "_metadata.file_block_start").alias(
                "split"
            )
            return _lines_to_messages(
                lines, "files", col("_metadata.file_modification_time"), split
            )
        messages = file_reader.schema(MESSAGE_LOG.schema).parquet(path)
        return messages.filter(col("topic").isin(topics)) if topics else messages


def _to_glob_pattern(spark: SparkSession, path: str) -> str:
    """Convert a single file's path to a glob, since file streams require a directory or a glob."""
    if not folders.is_file(spark, path):
        return path
    parent, separator, file_name = path.rpartition("/")
    return f"{parent}{separator}{{{file_name}}}"


def build_kafka_options(source: str, topics: Sequence[str]) -> dict[str, str]:
    """Build Kafka options to read `topics` (all topics if empty) from the earliest offsets."""
    subscription = (
        {"subscribe": ",".join(topics)} if topics else {"subscribePattern": ".*"}
    )
    servers = source.removeprefix(KAFKA_SCHEME)
    return {
        "kafka.bootstrap.servers": servers,
        "startingOffsets": "earliest",
    } | subscription


def kafka_to_messages(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages, using their timestamp for `sent_ts` and `arrived_ts`."""
    return records.select(
        "topic",
        col("partition").cast("bigint").alias("partition_no"),
        col("offset").alias("offset_no"),
        to_utc_ntz(col("timestamp")).alias("sent_ts"),
        to_utc_ntz(col("timestamp")).alias("arrived_ts"),
        col("value").cast("string").alias("payload"),
    )


def _lines_to_messages(
    lines: DataFrame, topic: str, timestamp: Column, *extra_cols: Column
) -> DataFrame:
    return lines.select(
        lit(topic).alias("topic"),
        lit(None).cast("bigint").alias("partition_no"),
        lit(None).cast("bigint").alias("offset_no"),
        to_utc_ntz(timestamp).alias("sent_ts"),
        to_utc_ntz(timestamp).alias("arrived_ts"),
        col("value").alias("payload"),
        *extra_cols,
    )


def with_arrival_columns(batch: DataFrame) -> DataFrame:
    """Add the missing `ARRIVAL_COLUMNS` to a batch, which must still be in read order.

    Lines of a text file share one timestamp and have no offsets, so they are ordered by `split`
    (null for other sources) and then by their position within the split.
    """
    if "split" not in batch.columns:
        batch = batch.withColumn("split", lit(None).cast(ARRIVAL_COLUMNS["split"]))
    return batch.withColumn("place", monotonically_increasing_id())
