"""Per-key streaming state with user-defined update logic, emitted on change or expiry.

Each batch is processed in two stages. First, each key's events are sorted and pre-aggregated into
one-second segments, which spreads even a hot key across all tasks. The segments are then applied
to the key's state in Spark's state store. A state expires once the watermark passes its last event
by the inactivity timeout; it is then emitted once and removed, and the key's next event starts a
new state. Without a timeout, state is kept indefinitely. In both cases, the rule is called only
for keys present in the batch.
"""

import math
import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial, reduce
from itertools import groupby
from operator import itemgetter

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    pmod,
    raise_error,
    struct,
    timestamp_micros,
    xxhash64,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from tillhouse.functions.times import to_epoch_micros, from_epoch_micros
from tillhouse.streaming.jobs import read_state_store
from tillhouse.workers import prepare_workers

_MICROS_PER_SECOND = 1_000_000
_EVENT_CHUNK_SIZE = 10_000

# Workers sort each group of events in memory. Even with few shuffle partitions, there are enough
# groups to split the largest batch that `MessageSource` reads into chunks of about 256 MB.
_GROUPS_PER_PARTITION = 4
_MIN_GROUPS = 256


@dataclass(frozen=True)
class StateRule:
    """Defines how events update a key's state, which is a tuple of the columns in `schema`.

    Attributes:
        update: Takes the current state (initially None) and the next event; returns the new state.
        merge: Combines the states of two consecutive segments of events. If provided, each key
            sends at most one pre-aggregated state per second to the state store. Otherwise, all of
            a key's events in a batch must fit in a worker's memory.
    """

    schema: str
    update: Callable[[tuple | None, tuple], tuple]
    merge: Callable[[tuple, tuple], tuple] | None = None

    def condensed(self, events: Iterable[tuple]) -> bytes:
        return pickle.dumps(
            reduce(self.update, events, None) if self.merge else list(events)
        )

    def extended(self, state: tuple | None, serialized_segment: bytes) -> tuple:
        segment = pickle.loads(serialized_segment)
        if self.merge is None:
            return reduce(self.update, segment, state)
        return segment if state is None else self.merge(state, segment)


def _iter_ordered_events(events: pa.Table) -> Iterator[tuple]:
    """Yield sorted (key, second, time, values) tuples, converting in chunks to limit memory use."""
    tiebreakers = [name for name in events.column_names if name.startswith("tie_")]
    events = events.sort_by(
        [(name, "ascending") for name in ("key", "time", *tiebreakers)]
    )
    for chunk in events.to_batches(_EVENT_CHUNK_SIZE):
        values = zip(*(field.to_pylist() for field in chunk["event"].flatten()))
        yield from zip(
            *(chunk[name].to_pylist() for name in ("key", "second", "time")), values
        )


def _aggregate_segments(rule: StateRule, events: pa.Table) -> pa.Table:
    """Aggregate events into one row per key and second."""
    rows = []
    for (key, _), segment in groupby(_iter_ordered_events(events), itemgetter(0, 1)):
        _, _, timestamps, ordered_events = zip(*segment)
        rows.append(
            (key, timestamps[0], timestamps[-1], rule.condensed(ordered_events))
        )
    arrow_types = events["key"].type, pa.int64(), pa.int64(), pa.binary()
    return pa.table(
        list(map(pa.array, zip(*rows), arrow_types)),
        ["key", "since", "until", "content"],
    )


def _update_key_state(
    rule: StateRule,
    quiet: float,
    with_open: bool,
    names: list[str],
    key: tuple,
    arrived: Iterator[pd.DataFrame],
    stored: GroupState,
) -> Iterator[pd.DataFrame]:
    """Apply a batch's segments to one key's state, or handle the key's timeout.

    Yields the expired states and, if `with_open` is set, the state that remains active.
    """
    if stored.hasTimedOut:
        rows = [(*key, *stored.get, True)]
        stored.remove()
    else:
        rows = []
        first_ts = None
        last_ts = None
        state = None
        if stored.exists:
            (first_ts, last_ts), state = stored.get[:2], stored.get[2:]
        chunks = (zip(pdf["since"], pdf["until"], pdf["content"]) for pdf in arrived)
        for start, end, content in sorted(
            segment for chunk in chunks for segment in chunk
        ):
            if state is not None and start - last_ts > quiet:
                rows.append((*key, first_ts, last_ts, *state, True))
                state = None
            first_ts, last_ts = (
                (start, end)
                if state is None
                else (min(first_ts, start), max(last_ts, end))
            )
            state = rule.extended(state, content)
        stored.update((first_ts, last_ts, *state))
        if quiet < math.inf:
            expiry_ms = (last_ts + quiet) // 1000
            stored.setTimeoutTimestamp(
                max(expiry_ms, stored.getCurrentWatermarkMs(), 1)
            )
        if with_open:
            rows.append((*key, first_ts, last_ts, *state, False))
    if rows:
        yield pd.DataFrame(rows, columns=names, dtype=object)


def _with_timeout_watermark(segments: DataFrame) -> DataFrame:
    """Add the watermark that drives event-time timeouts.

    Spark would also drop rows older than the watermark, so the `clock` event-time column is set to
    null once the watermark has been derived from it.
    """
    timed_df = segments.withColumn("clock", timestamp_micros("until"))
    timed_df = timed_df.withWatermark("clock", "0 seconds")
    null_clock = (
        lit(None)
        .cast("timestamp")
        .alias("clock", metadata=timed_df.schema["clock"].metadata)
    )
    return timed_df.select(*segments.columns, null_clock)


@dataclass(frozen=True)
class KeyedState:
    """Per-key state of a stream, output as the key, `first_ts`, `last_ts` and the rule's columns.

    Events are passed to the rule as tuples of the `values` columns, sorted by `time` and then by
    the `order` columns. Batches should arrive in that order too. Late events are never dropped:
    they update the key's active state or start a new one. An event with a null timestamp fails the
    query, so filter those out first. If `quiet_seconds` is None, state never expires.
    """

    events: DataFrame
    key: str
    time: str
    order: Sequence[str]
    values: Sequence[str]
    rule: StateRule
    quiet_seconds: int | None = None

    def __post_init__(self) -> None:
        if self.quiet_seconds is not None and self.quiet_seconds < 1:
            raise ValueError("the quiet period must be at least one second")

    def expired(self) -> DataFrame:
        """Return an append-mode stream of states that expired due to inactivity."""
        return self._states(with_open=False).drop("is_expired")

    def changes(self) -> DataFrame:
        """Return an append-mode stream of updated and expired states, flagged by `is_expired`."""
        return self._states(with_open=True)

    def still_open(self, folder: str, batch_id: int) -> DataFrame:
        """Read the active states from the job's checkpoint in `folder` as of a completed batch."""
        states = read_state_store(self.events.sparkSession, folder, batch_id)
        return self._named(states.select("key.key", "value.groupState.*"))

    def _condensed(self) -> DataFrame:
        spark, rule = self.events.sparkSession, self.rule
        prepare_workers(spark)
        null_time_error = raise_error(f"an event has no {self.time}")
        keyed_df = self.events.select(
            col(self.key).alias("key"),
            coalesce(to_epoch_micros(col(self.time)), null_time_error).alias("time"),
            *(col(name).alias(f"tie_{index}") for index, name in enumerate(self.order)),
            struct(*self.values).alias("event"),
        ).withColumn("second", col("time") - pmod("time", lit(_MICROS_PER_SECOND)))
        n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
        n_groups = max(_GROUPS_PER_PARTITION * n_partitions, _MIN_GROUPS)
        groups = keyed_df.groupBy(
            pmod(xxhash64("key", "second"), lit(n_groups)).alias("group")
        )
        schema = f"{self._key_field}, since bigint, until bigint, content binary"
        return groups.applyInArrow(
            lambda events: _aggregate_segments(rule, events), schema
        )

    def _states(self, with_open: bool) -> DataFrame:
        segments = self._condensed()
        quiet = math.inf
        timeout_conf = GroupStateTimeout.NoTimeout
        if self.quiet_seconds is not None:
            segments = _with_timeout_watermark(segments)
            quiet = self.quiet_seconds * _MICROS_PER_SECOND
            timeout_conf = GroupStateTimeout.EventTimeTimeout
        state_schema = f"since bigint, until bigint, {self.rule.schema}"
        output_schema = StructType.fromDDL(
            f"{self._key_field}, {state_schema}, is_expired boolean"
        )
        update_fn = partial(
            _update_key_state, self.rule, quiet, with_open, output_schema.names
        )
        states = segments.groupBy("key").applyInPandasWithState(
            update_fn, output_schema, state_schema, "append", timeout_conf
        )
        return self._named(states)

    @property
    def _key_field(self) -> str:
        return f"key {dict(self.events.dtypes)[self.key]}"

    def _named(self, states: DataFrame) -> DataFrame:
        return states.select(
            col("key").alias(self.key),
            from_epoch_micros(col("since")).alias("first_ts"),
            from_epoch_micros(col("until")).alias("last_ts"),
            *states.columns[3:],
        )
