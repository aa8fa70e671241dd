"""A persistent audit ledger of a consumer's runs, batches and idle periods.

A `StreamingQueryListener` records batch durations and idle events. Listener events are asynchronous
and can be lost in a crash, so batch metrics are written from within the batch, before Spark commits
it. This keeps the ledger's totals consistent with the message log.
"""

from threading import Event

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, zeroifnull
from pyspark.sql.streaming import listener

from tillhouse import folders
from tillhouse.sinks.batch_table import save_batch
from tillhouse.streaming.jobs import BatchSink, StreamJob, to_each
from tillhouse.streaming.routing import AnyMessages

_ENTRY_SCHEMA = (
    "kind string, run_no int, batch_no bigint, n_messages bigint, n_bytes bigint, "
    "last_arrived_ts string, duration_ms bigint, noted_at string, error string"
)
_LAST_EVENT_TIMEOUT_SECONDS = 120


class _RunRecorder(listener.StreamingQueryListener):
    """Records the ledger entries of one run, each as a small, atomically written file."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._run_id = None
        self._has_entries = False
        self._has_ended = Event()
        self.query_name = f"ledger-{folders.generate_unique_name()}"
        self.run_no = max(folders.numbers(spark, f"{path}/start"), default=0) + 1
        self._enter("start", self.run_no)

    def enter_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        metrics = batch_df.agg(
            count("*").alias("n_messages"),
            zeroifnull(F.sum(octet_length("payload"))).alias("n_bytes"),
            F.max("arrived_ts").cast("string").alias("last_arrived_ts"),
        ).first()
        self._enter(
            "batch" if metrics.n_messages else "idle",
            batch_id,
            batch_id,
            **metrics.asDict(),
        )
        self._has_entries = True

    def wait_if_stopped(self) -> None:
        """If the query has stopped, block until its final listener events are recorded."""
        is_running = any(
            query.name == self.query_name for query in self._spark.streams.active
        )
        if (
            self._run_id
            and not is_running
            and not self._has_ended.wait(_LAST_EVENT_TIMEOUT_SECONDS)
        ):
            raise TimeoutError(
                f"the end of run {self.run_no} has not reached the ledger"
            )

    def onQueryStarted(self, event: listener.QueryStartedEvent) -> None:
        if event.name == self.query_name:
            self._run_id = event.runId

    def onQueryProgress(self, event: listener.QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId == self._run_id and "addBatch" in progress.durationMs:
            timing = {
                "duration_ms": progress.batchDuration,
                "noted_at": progress.timestamp,
            }
            self._enter("timing", progress.batchId, progress.batchId, **timing)

    def onQueryIdle(self, event: listener.QueryIdleEvent) -> None:
        if event.runId == self._run_id:
            self._enter(
                "idle", folders.generate_unique_name(), noted_at=event.timestamp
            )
            self._has_entries = True

    def onQueryTerminated(self, event: listener.QueryTerminatedEvent) -> None:
        if event.runId == self._run_id:
            # Spark emits idle events only after several seconds, so a short run may not get one.
            if not self._has_entries and event.exception is None:
                self._enter("idle", folders.generate_unique_name())
            self._enter("end", self.run_no, error=event.exception)
            self._spark.streams.removeListener(self)
            self._has_ended.set()

    def _enter(
        self, kind: str, name: int | str, batch_no: int | None = None, **fields
    ) -> None:
        """Write an entry keyed by `kind` and `name` unless it exists, so replays are idempotent."""
        if not folders.exists(self._spark, path := f"{self._path}/{kind}/{name}"):
            entry = {"kind": kind, "run_no": self.run_no, "batch_no": batch_no}
            folders.write_note(self._spark, path, entry | fields)


def read_ledger(spark: SparkSession, folder: str) -> DataFrame:
    """Read a consumer's ledger entries. Their `kind` is start, batch, timing, idle or end."""
    paths = [
        f"{folder}/ledger/{kind}" for kind in folders.entries(spark, f"{folder}/ledger")
    ]
    ledger_df = spark.read.schema(_ENTRY_SCHEMA).json(paths)
    return ledger_df.withColumn(
        "last_arrived_ts", col("last_arrived_ts").cast("timestamp_ntz")
    )


def aggregate_run_totals(ledger_df: DataFrame) -> DataFrame:
    """Return each run's message, byte, batch and idle-entry counts and its latest arrival time."""
    return ledger_df.groupBy("run_no").agg(
        *(zeroifnull(F.sum(name)).alias(name) for name in ("n_messages", "n_bytes")),
        F.max("last_arrived_ts").alias("last_arrived_ts"),
        count_if(col("kind") == "batch").alias("n_batches"),
        count_if(col("kind") == "idle").alias("n_idle"),
    )


def with_ledger(messages: DataFrame, folder: str, sink: BatchSink) -> StreamJob:
    """Pass each batch to `sink` and record it in a ledger under `folder`.

    Every start begins a new run. A batch is recorded once, under the run that first completed it.
    The job's result is the output of `aggregate_run_totals`.
    """
    spark, recorder = messages.sparkSession, None

    def record_batch(batch_df: DataFrame, batch_id: int) -> None:
        recorder.enter_batch(batch_df, batch_id)

    writer = messages.writeStream.foreachBatch(to_each(sink, record_batch))

    def start_run() -> None:
        nonlocal recorder
        recorder = _RunRecorder(spark, f"{folder}/ledger")
        writer.queryName(recorder.query_name)
        spark.streams.addListener(recorder)

    def read_run_totals() -> DataFrame:
        if recorder:
            recorder.wait_if_stopped()
        return aggregate_run_totals(read_ledger(spark, folder))

    return StreamJob(writer, folder, read_run_totals, before_start=start_run)


def copy_with_ledger(messages: AnyMessages, folder: str) -> StreamJob:
    """Copy messages to `folder`/rows and record batches and idle periods in a ledger."""
    return with_ledger(
        messages,
        folder,
        lambda df, batch_id: save_batch(df, f"{folder}/rows", batch_id),
    )
