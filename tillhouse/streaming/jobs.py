"""Helpers to start streaming queries, log their progress and read their output."""

import logging
import time
from collections.abc import Callable
from dataclasses import dataclass, replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, struct
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillhouse import folders
from tillhouse.sinks.batch_table import BatchTable, save_batch

log = logging.getLogger(__name__)

BatchSink = Callable[[DataFrame, int], None]

_RECEIVED_METRIC = "received"
_REPORT_INTERVAL_SECONDS = 5


@dataclass(frozen=True)
class StreamJob:
    """A configured streaming query that is ready to start.

    Attributes:
        result: Reads the output as of the last completed batch. It does not need a running query,
            so any application can define the job on the same folder and call it.
        settings: Parameters that determine the output. They must not change across restarts.
        before_start: Hook called before every run, including restarts.
    """

    writer: DataStreamWriter
    folder: str
    result: Callable[[], DataFrame | None]
    settings: dict | None = None
    before_start: Callable[[], None] | None = None

    def showing(self, transform: Callable[[DataFrame], DataFrame]) -> "StreamJob":
        """Return a copy of the job with `transform` applied to its result."""
        return replace(self, result=lambda: transform(self.result()))

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with trigger interval `every` (e.g. '2 seconds'), else `availableNow`."""
        if self.settings:
            folders.pin_settings(SparkSession.active(), self.folder, self.settings)
        if self.before_start:
            self.before_start()
        trigger = {"processingTime": every} if every else {"availableNow": True}
        checkpoint = f"{self.folder}/checkpoint"
        return (
            self.writer.trigger(**trigger)
            .option("checkpointLocation", checkpoint)
            .start()
        )

    def run(
        self, every: str | None = None, seconds: float | None = None
    ) -> DataFrame | None:
        """Run the query until it terminates or `seconds` have elapsed, and return the result."""
        deadline = time.monotonic() + (float("inf") if seconds is None else seconds)
        query = self.start(every)
        last_logged_id, terminated = -1, False
        try:
            while not terminated and (remaining := deadline - time.monotonic()) > 0.01:
                terminated = query.awaitTermination(
                    min(remaining, _REPORT_INTERVAL_SECONDS)
                )
                last_logged_id = _log_batch_progress(query, last_logged_id)
        finally:
            query.stop()
        return self.result()


def get_last_committed_batch(spark: SparkSession, folder: str) -> int:
    """Return the last batch ID committed to the job's checkpoint, or -1 if there is none."""
    return max(folders.numbers(spark, f"{folder}/checkpoint/commits"), default=-1)


def read_state_store(
    spark: SparkSession, folder: str, batch_id: int, operator_id: int = 0
) -> DataFrame:
    """Read a stateful operator's `key` and `value` rows as of a completed batch."""
    reader = spark.read.format("statestore").options(
        batchId=batch_id, operatorId=operator_id
    )
    return reader.load(f"{folder}/checkpoint")


def multiplex_streams(**streams: DataFrame) -> DataFrame:
    """Union several streams so they share a checkpoint. Use `select_branch` to separate them."""
    struct_dfs = (df.select(struct("*").alias(name)) for name, df in streams.items())
    return reduce(partial(DataFrame.unionByName, allowMissingColumns=True), struct_dfs)


def select_branch(batch: DataFrame, name: str) -> DataFrame:
    """Select the named stream's rows from a batch produced by `multiplex_streams`."""
    return batch.filter(col(name).isNotNull()).select(f"{name}.*")


def make_branch_sink(name: str, folder: str) -> BatchSink:
    """Create an idempotent sink that appends a branch to `folder`/`name` and logs the row count."""

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if n_rows := save_batch(
            select_branch(batch, name), f"{folder}/{name}", batch_id
        ):
            log.info("batch %d: added %d rows to %s", batch_id, n_rows, name)

    return append_batch


def advance_state(batch: DataFrame, _number: int) -> None:
    """Force evaluation with a no-op write. Every stateful job needs this alongside its own sinks.

    Spark commits state only when the batch is computed, and fails the query otherwise. Without
    this sink, a replayed batch whose outputs were all written before a crash would compute nothing.
    """
    batch.write.format("noop").mode("append").save()


def observe_message_count(messages: DataFrame) -> DataFrame:
    """Attach a per-batch message count metric for `StreamJob.run` to log."""
    return messages.observe(_RECEIVED_METRIC, count("*").alias("n_messages"))


def _log_batch_progress(query: StreamingQuery, last_logged_id: int) -> int:
    """Log newly completed batches, or that no data arrived, and return the last logged batch ID."""
    new_batches = [
        progress
        for progress in query.recentProgress
        if progress.batchId > last_logged_id and progress.numInputRows
    ]
    for batch in new_batches:
        if _RECEIVED_METRIC in batch.observedMetrics:
            n_messages = batch.observedMetrics[_RECEIVED_METRIC]["n_messages"]
            log.info("batch %d: %d messages", batch.batchId, n_messages)
    is_idle = (
        not query.status["isDataAvailable"] if query.isActive else last_logged_id < 0
    )
    if is_idle and not new_batches:
        log.info("no messages came")
    return new_batches[-1].batchId if new_batches else last_logged_id


def stream_to_parquet(df: DataFrame, folder: str) -> StreamJob:
    """Append a stream to Parquet files with exactly-once semantics."""
    spark, path = df.sparkSession, f"{folder}/rows"
    writer = df.writeStream.format("parquet").option("path", path)
    return StreamJob(writer, folder, lambda: spark.read.schema(df.schema).parquet(path))


def stream_to_table(
    df: DataFrame, table: BatchTable, summarize: Callable[[DataFrame], DataFrame]
) -> DataStreamWriter:
    """Merge a summary of each batch into `table`, which ignores replayed batches."""

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        table.merge(summarize(batch), batch_id)

    return df.writeStream.foreachBatch(merge_batch)


def to_each(*sinks: BatchSink) -> BatchSink:
    """Create a sink that caches each batch and fans it out to `sinks`, which must be idempotent."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for sink in sinks:
                sink(batch, batch_id)
        finally:
            batch.unpersist()

    return write_batch
