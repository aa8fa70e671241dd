"""Helpers for running vectorised code over a DataFrame in size-bounded Arrow batches."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.llm.arrays import sizes_to_offsets
from tillhouse.workers import prepare_workers

Columns = Sequence[pa.Array | np.ndarray | list]

# Intermediate arrays use tens of bytes per byte of text, so this bounds a task's memory usage.
SLICE_BYTES = 2**20


def sanitize_text(name: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return make_valid_utf8(coalesce(col(name).cast("string"), lit(""))).alias(name)


def iter_slice_bounds(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split rows into (start, end) ranges, each exceeding `limit` by less than its last row's size."""
    _, starts = np.unique(sizes_to_offsets(sizes)[:-1] // limit, return_index=True)
    return pairwise([*starts.tolist(), len(sizes)])


def _slices(batch: pa.RecordBatch, limit: int) -> Iterator[pa.RecordBatch]:
    sizes = np.full(len(batch), 64)
    for column in batch.columns:
        if pa.types.is_list(column.type):
            sizes += 4 * column.value_lengths().fill_null(0).to_numpy()
        elif column.type in (
            pa.string(),
            pa.large_string(),
            pa.binary(),
            pa.large_binary(),
        ):
            sizes += pc.binary_length(column).fill_null(0).to_numpy()
    return (batch[start:end] for start, end in iter_slice_bounds(sizes, limit))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: StructType | str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Run `mapInArrow` over size-bounded slices. `func` must yield columns in schema order."""
    prepare_workers(df.sparkSession)
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values, data_type: pa.DataType) -> pa.Array:
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in func(
            chunk for batch in batches for chunk in _slices(batch, slice_bytes)
        ):
            arrays = [
                to_arrow_array(*pair)
                for pair in zip(columns, arrow_schema.types, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(run, schema)


def map_texts(
    documents: DataFrame,
    func: Callable[[pa.Array], Columns],
    schema: str,
    keep: Sequence[Column | str] = ("doc_id",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Return one row per document: the `keep` columns plus those `func` computes from the text."""
    input_df = documents.select(*keep, sanitize_text())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            *passthrough_columns, texts = batch.columns
            yield [*passthrough_columns, *func(texts)]

    fields = [*input_df.schema.fields[:-1], *StructType.fromDDL(schema).fields]
    return map_slices(input_df, run, StructType(fields), slice_bytes)


def make_text_udf(
    spark: SparkSession,
    func: Callable[[pa.Array], pa.Array | np.ndarray],
    return_type: str,
) -> Column:
    """Apply `func` to `text` as a UDF, to filter or update rows while other columns stay in the JVM."""
    prepare_workers(spark)

    def run(texts: pa.Array) -> pa.Array:
        chunks = _slices(pa.record_batch([texts], ["text"]), SLICE_BYTES)
        return pa.concat_arrays([pa.array(func(chunk["text"])) for chunk in chunks])

    # Keeps the optimizer from copying the call into both sides of a later join or filter.
    return arrow_udf(run, return_type).asNondeterministic()(sanitize_text())
