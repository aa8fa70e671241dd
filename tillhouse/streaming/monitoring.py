"""Monitor a consumer's traffic for idle intervals."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, least, lit, sequence, struct, zeroifnull

from tillhouse.functions.times import from_epoch_seconds
from tillhouse.operators.windows import pane_start
from tillhouse.sinks.batch_table import BatchTable
from tillhouse.streaming.jobs import StreamJob, observe_message_count, stream_to_table
from tillhouse.streaming.routing import AnyMessages

_INTERVAL_KEYS = ["topic", "start"]
_INTERVALS_PER_CHUNK = 100_000


def _merge_interval_counts(intervals: DataFrame) -> DataFrame:
    return intervals.groupBy(_INTERVAL_KEYS).agg(
        F.sum("n_messages").alias("n_messages"), F.min("first").alias("first")
    )


def _generate_intervals(active_df: DataFrame, seconds: int) -> DataFrame:
    """Generate every interval from each topic's first active interval to its last.

    The range is split into chunks first, so that a multi-year span does not become one huge array
    in a single task.
    """
    chunk_seconds = lit(seconds * _INTERVALS_PER_CHUNK).cast("bigint")
    chunk_end = least(col("since") + chunk_seconds - 1, "until")
    return (
        active_df.groupBy("topic")
        .agg(F.min("start").alias("since"), F.max("start").alias("until"))
        .withColumn("since", explode(sequence("since", "until", chunk_seconds)))
        .repartition(
            active_df.sparkSession.sparkContext.defaultParallelism, "topic", "since"
        )
        .select(
            "topic", explode(sequence("since", chunk_end, lit(seconds))).alias("start")
        )
    )


def interval_traffic(messages: AnyMessages, folder: str, seconds: int = 5) -> StreamJob:
    """Report the message count and first payload per topic and arrival interval, even if idle."""
    # Structs compare field by field, so with the payload last, min() selects the earliest message.
    arrivals_df = observe_message_count(messages).select(
        "topic",
        pane_start(col("arrived_ts"), seconds).alias("start"),
        lit(1).cast("bigint").alias("n_messages"),
        struct("arrived_ts", "partition_no", "offset_no", "payload").alias("first"),
    )
    intervals = BatchTable(
        messages.sparkSession,
        f"{folder}/intervals",
        arrivals_df.schema,
        _merge_interval_counts,
    )

    def read_traffic() -> DataFrame:
        active_df = intervals.read()
        return (
            _generate_intervals(active_df, seconds)
            .join(active_df, _INTERVAL_KEYS, "left")
            .select(
                "topic",
                from_epoch_seconds(col("start")).alias("interval_start"),
                zeroifnull("n_messages").alias("n_messages"),
                col("n_messages").isNull().alias("is_idle"),
                col("first.payload").alias("first_payload"),
            )
        )

    writer = stream_to_table(arrivals_df, intervals, _merge_interval_counts)
    return StreamJob(writer, folder, read_traffic, {"seconds": seconds})
