"""Reduce and aggregate by key with user-defined functions.

Each task runs a map-side combine, so even a hot key shuffles only one row per task. The partial
results are then merged as a stream sorted by key, so a key's rows are never all in memory at once.

Combine functions are vectorised: one call handles many keys, pairing row i of one batch with row i
of the other. A key's rows are merged by pairwise tree reduction, so a batch takes a logarithmic
number of calls. `from_row_function` wraps a plain function of two rows as a combine function.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.user_rules import (
    Batches,
    Columns,
    PartitionFunction,
    to_record_batch,
    to_struct_type,
    factorize_keys,
    map_partitions,
)
from tillhouse.sources.formats import AnyTable

CombineFunction = Callable[[pa.RecordBatch, pa.RecordBatch], Columns]

# A task flushes its partial aggregates when they outgrow this buffer size.
MAX_BUFFER_BYTES = 32 * 2**20

_ROWS_PER_SUMMARY = 8
_GLOBAL_KEY = "_all_rows"


def from_row_function(row_fn: Callable[[dict, dict], dict]) -> CombineFunction:
    """Wrap a function of two row dicts as a combine function. Easier to write, but slower."""

    def combine_batches(left: pa.RecordBatch, right: pa.RecordBatch) -> Columns:
        results = list(map(row_fn, left.to_pylist(), right.to_pylist()))
        return {name: [row[name] for row in results] for name in left.schema.names}

    return combine_batches


def _group_by_key(
    rows: pa.RecordBatch, keys: list[str]
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return the rows grouped by key, and each row's position within its group."""
    group_ids = factorize_keys(rows.select(keys))
    group_sizes = np.bincount(group_ids)
    positions = np.arange(len(rows)) - np.repeat(
        np.cumsum(group_sizes) - group_sizes, group_sizes
    )
    return rows.take(np.argsort(group_ids, kind="stable")), positions


def _combine_at(
    combine_fn: CombineFunction,
    values: pa.RecordBatch,
    indices: np.ndarray,
    others: pa.RecordBatch,
) -> pa.RecordBatch:
    """Return `values` with the rows at `indices` replaced by their combination with `others`."""
    results = to_record_batch(combine_fn(values.take(indices), others), values.schema)
    if len(results) != len(indices):
        raise ValueError(f"a rule gave {len(results)} rows for {len(indices)} pairs")
    take_indices = np.arange(len(values))
    take_indices[indices] = len(values) + np.arange(len(indices))
    return pa.concat_batches([values, results]).take(take_indices)


def _concat_columns(keys: pa.RecordBatch, values: pa.RecordBatch) -> pa.RecordBatch:
    schema = pa.schema([*keys.schema, *values.schema])
    return pa.record_batch([*keys.columns, *values.columns], schema=schema)


def _reduce_batch_by_key(
    rows: pa.RecordBatch, keys: list[str], merge: CombineFunction
) -> pa.RecordBatch:
    """Reduce a batch to one row per key, in order of first appearance."""
    rows, positions = _group_by_key(rows, keys)
    distinct_keys = rows.select(keys).filter(positions == 0)
    values = rows.drop_columns(keys)
    while positions.any():
        is_left = positions % 2 == 0
        left_indices = np.cumsum(is_left)[~is_left] - 1
        values = _combine_at(
            merge, values.filter(is_left), left_indices, values.filter(~is_left)
        )
        positions = positions[is_left] // 2
    return _concat_columns(distinct_keys, values)


def _fold_by_key(
    rows: DataFrame,
    keys: list[str],
    to_values: PartitionFunction,
    value_schema: StructType,
    merge: CombineFunction,
    held_bytes: int,
) -> DataFrame:
    schema = StructType([*rows.select(keys).schema, *value_schema]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def combine_map_side(batches: Batches) -> Batches:
        buffer, n_bytes = [], 0
        for batch in to_values(batches):
            buffer.append(
                _reduce_batch_by_key(to_record_batch(batch, arrow_schema), keys, merge)
            )
            n_bytes += buffer[-1].nbytes + 2**12
            if n_bytes > held_bytes:
                buffer = [_reduce_batch_by_key(pa.concat_batches(buffer), keys, merge)]
                if buffer[0].nbytes > held_bytes / 2:
                    yield buffer.pop()
                n_bytes = sum(buffered.nbytes for buffered in buffer)
        if buffer:
            yield _reduce_batch_by_key(pa.concat_batches(buffer), keys, merge)

    def merge_partials(batches: Batches) -> Batches:
        pending = []
        for batch in batches:
            reduced = _reduce_batch_by_key(
                pa.concat_batches([*pending, to_record_batch(batch, arrow_schema)]),
                keys,
                merge,
            )
            yield reduced[:-1]
            pending = [reduced[-1:]]
        yield from pending

    partial_df = map_partitions(rows, combine_map_side, schema)
    return map_partitions(
        partial_df.repartition(*keys), merge_partials, schema, keys
    ).drop(_GLOBAL_KEY)


def _ensure_group_keys(
    rows: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, list[str]]:
    return (
        (rows, list(keys))
        if keys
        else (rows.withColumn(_GLOBAL_KEY, lit(0)), [_GLOBAL_KEY])
    )


def reduce_by_key(
    rows: AnyTable,
    keys: Sequence[str],
    merge: CombineFunction,
    held_bytes: int = MAX_BUFFER_BYTES,
) -> DataFrame:
    """Reduce to one row per key by merging the value columns pairwise.

    `merge` takes two batches of the value columns and returns one with the same schema. It must be
    associative and commutative, since the merge order is not deterministic. Null is a valid key,
    and keys must not have nested types. With no keys, all rows are reduced to one.
    """
    rows, keys = _ensure_group_keys(rows, keys)
    return _fold_by_key(rows, keys, iter, rows.drop(*keys).schema, merge, held_bytes)


@dataclass(frozen=True)
class Aggregator:
    """A user-defined aggregate whose state has its own schema and can be stored and merged later.

    Attributes:
        schema: The schema of the aggregation state.
        zero: The initial state, by column. Omitted columns are null.
        add: Takes equal-length batches of states and rows, and returns each state updated with
            its row.
        merge: Takes two batches of states and returns one. The result must not depend on how the
            rows were partitioned among the states.
    """

    schema: str
    zero: Mapping[str, object]
    add: CombineFunction
    merge: CombineFunction

    def summarize(
        self, rows: DataFrame, keys: Sequence[str], held_bytes: int = MAX_BUFFER_BYTES
    ) -> DataFrame:
        """Return each key with its aggregation state. Empty input produces no rows."""
        rows, keys = _ensure_group_keys(rows, keys)
        state_schema = to_struct_type(self.schema)
        zero = pa.RecordBatch.from_pylist([self.zero], to_arrow_schema(state_schema))
        add = self.add

        def build_partial_states(batches: Batches) -> Batches:
            # Split each key's rows across many states, so even a hot key needs few `add` calls.
            for batch in batches:
                batch, positions = _group_by_key(batch, keys)
                steps = positions % _ROWS_PER_SUMMARY
                state_indices = np.cumsum(steps == 0) - 1
                states = zero.take(np.zeros(state_indices[-1] + 1, int))
                for step in range(steps.max() + 1):
                    step_mask = steps == step
                    states = _combine_at(
                        add, states, state_indices[step_mask], batch.filter(step_mask)
                    )
                yield _concat_columns(batch.select(keys).filter(steps == 0), states)

        return _fold_by_key(
            rows, keys, build_partial_states, state_schema, self.merge, held_bytes
        )

    def combine(self, states_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Merge aggregation states by key, e.g. to roll up stored states to a coarser grain."""
        columns = *keys, *to_struct_type(self.schema).names
        return reduce_by_key(states_df.select(*columns), keys, self.merge)
