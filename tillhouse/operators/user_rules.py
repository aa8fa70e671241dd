"""Apply a user-defined function to each partition or group.

The function receives a stream of Arrow batches of a few megabytes each, so neither a partition nor
a group has to fit in memory. Spark handles sorting and spills to disk as needed. Use these helpers
only for logic that built-in functions cannot express, since rows are serialized to Python and back.
"""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.operators.ranking import Order
from tillhouse.sources.formats import AnyTable
from tillhouse.workers import prepare_workers

Batches = Iterator[pa.RecordBatch]

# Output of a user function: a batch, or column names mapped to Arrow arrays, NumPy arrays or lists.
Columns = pa.RecordBatch | Mapping[str, pa.Array | np.ndarray | list]

PartitionFunction = Callable[[Batches], Iterable[Columns]]
GroupFunction = Callable[[tuple, Batches], Iterable[tuple]]

_RESULT_BATCH_ROWS = 10_000


def to_struct_type(schema: StructType | str) -> StructType:
    return StructType.fromDDL(schema) if isinstance(schema, str) else schema


def to_record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch by selecting the schema's columns by name and casting to its types."""

    def to_typed_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return pa.record_batch(
        [to_typed_array(columns[field.name], field.type) for field in schema],
        schema=schema,
    )


def factorize_keys(keys: pa.RecordBatch) -> np.ndarray:
    """Assign zero-based group IDs in order of first appearance. Nulls are equal, as in GROUP BY."""
    group_ids = np.zeros(len(keys), np.int64)
    for column in keys.columns:
        if pa.types.is_floating(column.type):
            # Normalize -0.0 and NaN to match Spark, since Arrow distinguishes their bit patterns.
            column = pc.if_else(pc.is_nan(column), np.nan, pc.add(column, 0.0))
        encoded = column.dictionary_encode(null_encoding="encode")
        combined = group_ids * len(encoded.dictionary) + encoded.indices.to_numpy()
        group_ids = (
            pa.array(combined).dictionary_encode().indices.to_numpy().astype(np.int64)
        )
    return group_ids


def map_partitions(
    rows: AnyTable, rule: PartitionFunction, schema: StructType | str, order: Order = ()
) -> DataFrame:
    """Apply `rule` once to each partition, sorting its rows by `order` first if given."""
    prepare_workers(rows.sparkSession)
    schema = to_struct_type(schema)
    arrow_schema = to_arrow_schema(schema)

    def process_partition(batches: Batches) -> Batches:
        return (
            to_record_batch(columns, arrow_schema)
            for columns in rule(filter(len, batches))
        )

    return (rows.sortWithinPartitions(*order) if order else rows).mapInArrow(
        process_partition, schema
    )


def iter_groups(
    batches: Batches, keys: Sequence[str]
) -> Iterator[tuple[tuple, Batches]]:
    """Yield each group's key and batches. The input must be sorted by `keys`."""

    def iter_group_slices() -> Iterator[tuple[tuple[int, tuple], pa.RecordBatch]]:
        group, last_key = (0, ()), None
        for batch in batches:
            batch_keys = batch.select(keys)
            previous_key = batch_keys[:1] if last_key is None else last_key
            is_group_start = (
                np.diff(factorize_keys(pa.concat_batches([previous_key, batch_keys])))
                != 0
            )
            is_group_start[0] |= last_key is None
            starts = np.union1d([0], np.flatnonzero(is_group_start)).tolist()
            for start, end, key in zip(
                starts, [*starts[1:], None], batch_keys.take(starts).to_pylist()
            ):
                if is_group_start[start]:
                    group = group[0] + 1, tuple(key.values())
                yield group, batch[start:end]
            last_key = batch_keys[-1:]

    for (_, key), slices in groupby(iter_group_slices(), itemgetter(0)):
        yield key, map(itemgetter(1), slices)


def map_groups(
    rows: AnyTable,
    keys: Sequence[str],
    order: Order,
    rule: GroupFunction,
    schema: StructType | str,
) -> DataFrame:
    """Apply `rule` to each group sorted by `order`, and return its output rows with their keys.

    `rule` receives the key values and the group's batches, and need not consume them all. Each
    group is processed by a single task, so pre-reduce hot groups with `map_partitions` where
    possible, or use `folds` if the order does not matter. Keys must not have nested types.
    """
    keys = list(keys)
    output_schema = StructType([*rows.select(keys).schema, *to_struct_type(schema)])

    def process_groups(batches: Batches) -> Iterator[Columns]:
        groups = iter_groups(batches, keys)
        output_rows = (
            (*key, *row) for key, group in groups for row in rule(key, group)
        )
        while chunk := list(islice(output_rows, _RESULT_BATCH_ROWS)):
            yield dict(zip(output_schema.names, zip(*chunk), strict=True))

    return map_partitions(
        rows.repartition(*keys), process_groups, output_schema, [*keys, *order]
    )
