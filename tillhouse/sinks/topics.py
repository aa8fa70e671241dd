"""Publish messages to kafka://host:port, or to a Parquet log directory that streams can consume."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)
from pyspark.sql.streaming import DataStreamWriter

from tillhouse.functions.times import to_utc_ntz
from tillhouse.sources.messages import KAFKA_SCHEME


def prepare_topic_sink(
    messages_df: DataFrame, destination: str, topic: str
) -> tuple[DataFrame, str, dict]:
    """Return the DataFrame, sink format and sink options for writing messages to a topic."""
    messages_df = messages_df.withColumn("topic", lit(topic))
    if destination.startswith(KAFKA_SCHEME):
        kafka_df = messages_df.select("topic", col("payload").alias("value"))
        return (
            kafka_df,
            "kafka",
            {"kafka.bootstrap.servers": destination.removeprefix(KAFKA_SCHEME)},
        )
    return messages_df, "parquet", {"path": destination}


def publish(payloads_df: DataFrame, destination: str, topic: str) -> None:
    """Publish each `payload` as a message without a key. Kafka delivery is at-least-once."""
    now = to_utc_ntz(current_timestamp())
    messages_df = payloads_df.select(
        spark_partition_id().cast("bigint").alias("partition_no"),
        monotonically_increasing_id().alias("offset_no"),
        now.alias("sent_ts"),
        now.alias("arrived_ts"),
        "payload",
    )
    output_df, sink_format, options = prepare_topic_sink(
        messages_df, destination, topic
    )
    output_df.write.format(sink_format).options(**options).mode("append").save()


def build_stream_writer(
    messages_df: DataFrame, destination: str, topic: str
) -> DataStreamWriter:
    """Build a stream writer: exactly-once for a log directory, at-least-once for Kafka."""
    output_df, sink_format, options = prepare_topic_sink(
        messages_df, destination, topic
    )
    return output_df.writeStream.format(sink_format).options(**options)
