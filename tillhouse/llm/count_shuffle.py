"""Aggregation of counts by integer key, for cases where per-row overhead would exceed the payload.

Each task pre-aggregates its counts and packs each key group into one row, using a few bytes per
count. The shuffle therefore never has more rows than pre-aggregated counts, regardless of the
number of groups, and no Python code runs per row.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tillhouse.llm.arrays import sizes_to_offsets, decode_varints, encode_varints
from tillhouse.llm.batches import Columns, map_slices
from tillhouse.operators.user_rules import Batches, iter_groups

# Parallel arrays of non-negative keys and their counts.
KeyCounts = tuple[np.ndarray, np.ndarray]
Part = TypeVar("Part")

_CHUNK_SIZE = 2**20


def iter_chunks(
    parts: Iterable[Part], size_fn: Callable[[Part], int]
) -> Iterator[list[Part]]:
    """Group parts into chunks small enough for a task to aggregate in memory."""
    chunk, size = [], 0
    for part in parts:
        if chunk and size + size_fn(part) > _CHUNK_SIZE:
            yield chunk
            chunk, size = [], 0
        chunk.append(part)
        size += size_fn(part)
    if chunk:
        yield chunk


def summed(parts: Iterable[KeyCounts]) -> KeyCounts:
    """Return the distinct keys in ascending order and their total counts."""
    keys, counts = map(np.concatenate, zip(*parts))
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(counts[order], starts)


def _encode_counts(groups: np.ndarray, keys: np.ndarray, counts: np.ndarray) -> Columns:
    order = np.argsort(groups.astype(np.min_scalar_type(groups.max())), kind="stable")
    groups, keys = groups[order], keys[order]
    starts = np.flatnonzero(np.diff(groups, prepend=-1))
    deltas = np.diff(keys, prepend=0)
    offsets = np.append(starts, len(keys))
    deltas[starts] = keys[starts]
    return (
        groups[starts],
        encode_varints(deltas, offsets),
        encode_varints(counts[order], offsets),
    )


def _decode_counts(rows: pa.RecordBatch) -> KeyCounts:
    deltas, offsets = decode_varints(rows["gaps"])
    prefix_sums = sizes_to_offsets(deltas)
    keys = prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], np.diff(offsets))
    return keys, decode_varints(rows["counts"])[0]


def sum_counts_by_group(
    rows: DataFrame,
    count_fn: Callable[[Batches], Iterable[KeyCounts]],
    group_fn: Callable[[np.ndarray], np.ndarray],
    finalize_fn: Callable[[int, np.ndarray, np.ndarray], Columns],
    schema: str,
) -> DataFrame:
    """Sum the counts from `count_fn` and call `finalize_fn` on each group's sorted keys and totals.

    `count_fn` must yield chunks sorted by key. A group's distinct keys must fit in a task's memory.
    """

    def encode_partial_counts(batches: Batches) -> Iterator[Columns]:
        return (
            _encode_counts(group_fn(keys), keys, counts)
            for keys, counts in count_fn(batches)
        )

    def merge_counts(batches: Batches) -> Iterator[Columns]:
        for (group,), group_batches in iter_groups(batches, ["group"]):
            acc = []
            for parts in iter_chunks(
                map(_decode_counts, group_batches), lambda part: len(part[0])
            ):
                acc = [summed([*acc, *parts])]
            yield finalize_fn(group, *acc[0])

    encoded_df = map_slices(
        rows, encode_partial_counts, "group int, gaps binary, counts binary"
    )
    return map_slices(
        encoded_df.repartition("group").sortWithinPartitions("group"),
        merge_counts,
        schema,
    )
