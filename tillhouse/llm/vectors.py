"""Quantize embeddings to integer matrices so that scores and distances are exact."""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, forall, size, zeroifnull

from tillhouse.llm.arrays import from_lists


def filter_finite_vectors(embeddings: DataFrame) -> DataFrame:
    """Keep rows whose `embedding` is not null and has no null, NaN or infinite component."""
    return embeddings.filter(forall("embedding", lambda value: F.abs(value) < math.inf))


@dataclass(frozen=True)
class Extent:
    """The row count and maximum dimensionality of a set of vectors."""

    n_rows: int
    n_dimensions: int

    @classmethod
    def of(cls, embeddings: DataFrame) -> "Extent":
        return cls(
            *embeddings.agg(count("*"), zeroifnull(F.max(size("embedding")))).first()
        )


def quantize_vectors(
    vectors: pa.ListArray, scale: int, n_dimensions: int
) -> np.ndarray:
    """Return one zero-padded row per vector, quantizing each component x to floor(scale * x)."""
    values, offsets = from_lists(vectors)
    sizes = np.diff(offsets)
    quantized = np.floor(values.astype(np.float64) * scale)
    if sizes.max(initial=0) > n_dimensions:
        raise ValueError(f"a vector has more than {n_dimensions} components")
    if np.abs(quantized).max(initial=0) >= 2**30 / math.sqrt(max(n_dimensions, 1)):
        raise ValueError(
            f"at a scale of {scale}, sums of products would not fit in 64 bits"
        )
    matrix = np.zeros((len(sizes), n_dimensions), np.int64)
    matrix[np.arange(n_dimensions) < sizes[:, None]] = quantized
    return matrix


def select_exact_dtype(*matrices: np.ndarray) -> type:
    """Return the fastest dtype in which dot products and distances of these rows are exact."""
    max_squared_norm = max(
        np.square(matrix, dtype=float).sum(axis=1).max(initial=0) for matrix in matrices
    )
    if 4 * max_squared_norm < 2**24:
        return np.float32
    return np.float64 if 4 * max_squared_norm < 2**53 else np.int64
