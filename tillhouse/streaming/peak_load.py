"""Event-time traffic windows, each published once with its peak per-interval message count.

Two chained aggregations in append mode count messages per interval and roll the intervals up into
windows. The watermark trails the latest event time (`sent_ts`). When it reaches a window's end, the
window is published and Spark evicts its state.

Spark would silently drop a message that arrives after its interval has closed, and one far-future
timestamp would close every window. Misdated and late messages are therefore filtered out and
counted upstream of the watermark. To do so, the job also tracks the watermark in a side table.
"""

from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    lit,
    nvl,
    timestamp_seconds,
    unix_seconds,
    when,
    window,
    window_time,
)

from tillhouse.functions.times import (
    to_epoch_micros,
    epoch_seconds,
    floor_to_multiple,
    from_epoch_seconds,
)
from tillhouse.sinks.batch_table import read_saved_batches, save_batch
from tillhouse.sinks.side_table import VersionedTable
from tillhouse.streaming.jobs import (
    StreamJob,
    advance_state,
    select_branch,
    get_last_committed_batch,
    make_branch_sink,
    multiplex_streams,
    read_state_store,
    to_each,
)
from tillhouse.streaming.routing import LogMessages

_COUNTS = "start bigint, outcome string, n_messages bigint, peak_messages bigint"
_SECONDS_BEFORE_1970 = 1970 * 366 * 86_400


@dataclass(frozen=True)
class _TimingConfig:
    """Window and watermark settings, all in seconds."""

    interval: int
    length: int
    delay: int
    clock_slack: int

    def __post_init__(self) -> None:
        if (
            not 0 < self.interval <= self.length
            or self.length % self.interval
            or self.delay < 0
        ):
            raise ValueError(
                "a window must be whole intervals, and the delay must not be negative"
            )

    @property
    def _shift(self) -> int:
        """Offset, in whole windows, that moves event times past Spark's initial 1970 watermark."""
        return (_SECONDS_BEFORE_1970 // self.length + 1) * self.length

    def to_clock(self, seconds: Column) -> Column:
        return timestamp_seconds(seconds + self._shift)

    def from_clock(self, shifted_ts: Column) -> Column:
        return unix_seconds(shifted_ts) - self._shift


def _classify_messages(
    messages: DataFrame, timing: _TimingConfig, watermark: Column
) -> DataFrame:
    """Return each message's `outcome` (null if on time) and the epoch `second` to window it by."""
    clock_skew_micros = to_epoch_micros(col("sent_ts")) - to_epoch_micros(
        col("arrived_ts")
    )
    has_valid_ts = nvl(clock_skew_micros <= timing.clock_slack * 10**6, lit(False))
    event_second = epoch_seconds(
        when(has_valid_ts, col("sent_ts")).otherwise(col("arrived_ts"))
    )
    is_late = (
        floor_to_multiple(col("second"), timing.interval) + timing.interval <= watermark
    )
    outcome = when(~col("is_dated"), "misdated").when(is_late, "late")
    timestamped_df = messages.select(
        event_second.alias("second"), has_valid_ts.alias("is_dated")
    )
    return timestamped_df.select("second", outcome.alias("outcome"))


def _aggregate_closed_windows(
    on_time_df: DataFrame, timing: _TimingConfig
) -> DataFrame:
    events_df = on_time_df.select(timing.to_clock(col("second")).alias("clock"))
    events_df = events_df.withWatermark("clock", f"{timing.delay} seconds")
    intervals_df = events_df.groupBy(
        window("clock", f"{timing.interval} seconds")
    ).count()
    windows_df = intervals_df.groupBy(
        window(window_time("window"), f"{timing.length} seconds")
    ).agg(F.sum("count").alias("n_messages"), F.max("count").alias("peak_messages"))
    start = timing.from_clock(col("window.start")).alias("start")
    return windows_df.select(
        start, lit("published").alias("outcome"), "n_messages", "peak_messages"
    )


def _extract_open_counts(state: DataFrame, timing: _TimingConfig) -> DataFrame:
    """Extract counts from either aggregation's state: (count) per interval, (sum, max) per window."""
    agg_values = [col("value")[name] for name in state.schema["value"].dataType.names]
    start = timing.from_clock(col("key.window.start"))
    return state.select(start, lit("open"), agg_values[0], agg_values[-1])


def peak_load(
    messages: LogMessages,
    folder: str,
    interval: int = 10,
    length: int = 600,
    delay: int = 120,
    clock_slack: int = 10,
) -> StreamJob:
    """Publish each window of `length` seconds once, with its peak message count per `interval`.

    The watermark is `delay` seconds behind the latest event time seen so far. Published windows are
    appended to `folder`/published and never updated. The result accounts for every message by
    window and `outcome`: 'published', still 'open', 'late' if the watermark had passed its interval,
    or 'misdated' if its `sent_ts` is null or more than `clock_slack` seconds after its arrival.
    Misdated messages are windowed by arrival time and do not advance the watermark.
    """
    spark = messages.sparkSession
    timing = _TimingConfig(interval, length, delay, clock_slack)
    watermark_table = VersionedTable(spark, f"{folder}/marks", "mark bigint")
    watermark = watermark_table.live().agg(F.max("mark")).scalar()
    classified_df = _classify_messages(messages, timing, watermark)
    is_on_time = col("outcome").isNull()

    def count_missed_and_advance_watermark(batch_df: DataFrame, batch_id: int) -> None:
        arrived_df = select_branch(batch_df, "arrived")
        start = floor_to_multiple(col("second"), interval).alias("start")
        missed_groups = arrived_df.filter(~is_on_time).groupBy(start, "outcome")
        save_batch(
            missed_groups.agg(count("*").alias("n_messages")),
            f"{folder}/missed",
            batch_id,
        )
        if not arrived_df.isEmpty():
            candidate_df = arrived_df.filter(is_on_time).agg(
                (F.max("second") - delay).alias("reached")
            )
            watermark_table.publish(
                candidate_df.select(greatest("reached", watermark).alias("mark")),
                batch_id + 1,
            )

    def restore_watermark() -> None:
        # A replayed batch must be classified against the previous watermark, not the one it wrote.
        watermark_table.follow(at_most=get_last_committed_batch(spark, folder) + 1)

    def read_window_counts() -> DataFrame:
        last_batch_id = get_last_committed_batch(spark, folder)
        published_df, missed_df = (
            read_saved_batches(spark, f"{folder}/{name}", _COUNTS, last_batch_id)
            for name in ("published", "missed")
        )
        missed_df = missed_df.groupBy("start", "outcome").agg(
            F.sum("n_messages"), F.sum("n_messages")
        )
        states = [
            read_state_store(spark, folder, last_batch_id, op_id)
            for op_id in (0, 1)
            if last_batch_id >= 0
        ]
        count_dfs = (
            published_df,
            missed_df,
            *(_extract_open_counts(state, timing) for state in states),
        )
        window_start = from_epoch_seconds(
            floor_to_multiple(col("start"), length)
        ).alias("window_start")
        return (
            reduce(DataFrame.union, count_dfs).groupBy(window_start, "outcome")
        ).agg(
            F.sum("n_messages").alias("n_messages"),
            F.max("peak_messages").alias("peak_messages"),
        )

    multiplexed_df = multiplex_streams(
        published=_aggregate_closed_windows(classified_df.filter(is_on_time), timing),
        arrived=classified_df,
    )
    sink = to_each(
        advance_state,
        make_branch_sink("published", folder),
        count_missed_and_advance_watermark,
    )
    writer = multiplexed_df.writeStream.foreachBatch(sink)
    return StreamJob(
        writer,
        folder,
        read_window_counts,
        asdict(timing),
        before_start=restore_watermark,
    )
