"""Compress embeddings to a few bytes with product quantization (Jégou et al., TPAMI 2011).

Each vector is split into equal-length subvectors (parts), and each subvector is replaced by the
index of the nearest centroid (entry) in that position's codebook. Codebooks are trained with exact
k-means over all rows in integer arithmetic, so they do not depend on partitioning.

Each slice of a few megabytes gets one `ball_tree` per subvector position. The trees are built once,
materialized to shared storage, and traversed in every iteration. An iteration shuffles only each
task's per-centroid totals, and only the codebooks pass through the driver.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, lit, struct

from tillhouse.llm.arrays import from_binaries, to_binaries, to_lists
from tillhouse.llm.ball_tree import BallTree, Codebook
from tillhouse.llm.batches import Columns, map_slices
from tillhouse.llm.model_files import load_model, load_or_train_model
from tillhouse.llm.tables import Embeddings
from tillhouse.llm.vectors import Extent, quantize_vectors, filter_finite_vectors
from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.placement import materialize
from tillhouse.sources.formats import AnyTable

SCALE = 1024
MAX_ENTRIES = 256

_TREE_BYTES = 2**21


@dataclass(frozen=True)
class Codebooks:
    """Centroids as `entries[part, index]`, with each component x quantized to floor(scale * x)."""

    entries: np.ndarray
    scale: int

    def sha256(self) -> str:
        """Hash all centroid components, to link codes to the codebooks needed to decode them."""
        return sha256(
            ",".join(map(str, self.entries.ravel().tolist())).encode()
        ).hexdigest()

    def parts_of(self, vectors: pa.ListArray) -> np.ndarray:
        """Quantize the vectors and split them into subvectors, indexed by `[part, row]`."""
        n_parts, _, subvector_dim = self.entries.shape
        matrix = quantize_vectors(vectors, self.scale, n_parts * subvector_dim)
        return matrix.reshape(len(vectors), n_parts, subvector_dim).swapaxes(0, 1)


def _init_codebooks(
    vectors_df: DataFrame, n_parts: int, n_entries: int, scale: int
) -> Codebooks:
    if not 0 < n_entries <= MAX_ENTRIES:
        raise ValueError(
            f"a part's code is one byte, so it can have 1 to {MAX_ENTRIES} entries"
        )
    subvector_dim = -(-Extent.of(vectors_df).n_dimensions // n_parts)
    seeds = (
        vectors_df.orderBy(asc_nulls_last("vec_id"), "embedding")
        .limit(n_entries)
        .toArrow()
    )
    empty_codebooks = Codebooks(np.zeros((n_parts, 0, subvector_dim), np.int64), scale)
    return replace(
        empty_codebooks,
        entries=empty_codebooks.parts_of(seeds["embedding"].combine_chunks()),
    )


def _build_partition_trees(vectors_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    """Return one row per slice, with `vec_id` and `label` arrays and a ball tree for each part."""

    def build_trees(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            parts, offsets = codebooks.parts_of(batch["embedding"]), np.array(
                [0, len(batch)]
            )
            trees = [BallTree.build(part).to_bytes() for part in parts]
            yield to_lists(batch["vec_id"], offsets), to_lists(
                batch["label"], offsets
            ), [trees]

    dtypes = dict(vectors_df.dtypes)
    schema = f"vec_id array<{dtypes['vec_id']}>, label array<{dtypes['label']}>, trees array<binary>"
    return map_slices(vectors_df, build_trees, schema, _TREE_BYTES)


def _update_codebooks(trees_df: DataFrame, codebooks: Codebooks) -> Codebooks:
    """Run one k-means iteration, moving each non-empty cluster's centroid to its floored mean."""
    n_parts, n_entries, subvector_dim = codebooks.entries.shape
    shape = n_parts, n_entries, 1 + subvector_dim

    def compute_partial_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        part_codebooks = list(map(Codebook, codebooks.entries))
        totals = np.zeros(shape, np.int64)
        for batch in batches:
            for trees in batch["trees"].to_pylist():
                totals += list(
                    map(
                        BallTree.totals, map(BallTree.from_bytes, trees), part_codebooks
                    )
                )
        nonzero_indices = np.flatnonzero(totals)
        yield nonzero_indices, totals.ravel()[nonzero_indices]

    partial_totals_df = map_slices(
        trees_df.select("trees"), compute_partial_totals, "cell bigint, total bigint"
    )
    totals_table = (
        partial_totals_df.groupBy("cell").agg(F.sum("total").alias("total")).toArrow()
    )
    totals = np.zeros(shape, np.int64)
    totals.ravel()[totals_table["cell"].to_numpy()] = totals_table["total"].to_numpy()
    counts, sums = totals[..., :1], totals[..., 1:]
    means = np.where(counts > 0, sums // np.maximum(counts, 1), codebooks.entries)
    return replace(codebooks, entries=means)


def _assign_codes(trees_df: DataFrame, codebooks: Codebooks) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        part_codebooks = [
            Codebook(entries) for entries in codebooks.entries if len(entries)
        ]
        for batch in batches:
            for ids, labels, trees in zip(*batch.columns):
                trees = map(BallTree.from_bytes, trees.as_py())
                centroid_indices, errors = zip(
                    *map(BallTree.assign, trees, part_codebooks)
                )
                codes = np.column_stack(centroid_indices).astype(np.uint8).ravel()
                offsets = np.arange(len(ids) + 1) * len(part_codebooks)
                yield ids.values, labels.values, to_binaries(codes, offsets), sum(
                    errors
                )

    passthrough_fields = (
        f"{f.name} {f.dataType.elementType.simpleString()}" for f in trees_df.schema[:2]
    )
    codes = map_slices(
        trees_df,
        encode_batches,
        ", ".join([*passthrough_fields, "code binary, error bigint"]),
    )
    return codes.withColumn("codebooks_sha256", lit(codebooks.sha256()))


def compress_vectors(
    embeddings: Embeddings,
    n_parts: int = 4,
    n_entries: int = MAX_ENTRIES,
    n_rounds: int = 4,
    scale: int = SCALE,
    model_folder: str | None = None,
) -> DataFrame:
    """Train codebooks on all vectors and encode each vector as one byte per subvector.

    Codebooks are initialized from the `n_entries` rows with the smallest ids (or all rows, if there
    are fewer) and refined for `n_rounds` k-means iterations. The metric is squared Euclidean
    distance, with ties going to the lower centroid index. Codebooks are saved to `model_folder`. If
    it already has codebooks they are reused without training, so later vectors get matching codes.

    Returns `vec_id`, `label`, `code`, `error` (the squared distance between the quantized vector
    and its reconstruction) and `codebooks_sha256`.

    Rows with a null vector, or a null or non-finite component, are dropped. Null labels and ids are
    passed through; null ids sort last, and ties on id are broken by vector. Duplicate rows each
    count in training and each produce an output row. Vectors are zero-padded to the maximum length,
    rounded up to a multiple of `n_parts`. Other columns are ignored, and empty input produces empty
    output.
    """
    vectors_df = filter_finite_vectors(embeddings).select(
        "vec_id", "label", "embedding"
    )
    trees_df = None

    def train() -> Codebooks:
        nonlocal trees_df
        codebooks = _init_codebooks(vectors_df, n_parts, n_entries, scale)
        trees_df = materialize(_build_partition_trees(vectors_df, codebooks))
        for _ in range(n_rounds if codebooks.entries.size else 0):
            codebooks = _update_codebooks(trees_df, codebooks)
        return codebooks

    codebooks = load_or_train_model(
        vectors_df.sparkSession, Codebooks, model_folder, train
    )
    return _assign_codes(
        _build_partition_trees(vectors_df, codebooks) if trees_df is None else trees_df,
        codebooks,
    )


def with_label_errors(codes: DataFrame) -> DataFrame:
    """Add `label_error`, the sum of `error` per label, to show which labels are distorted most.

    Null labels form their own group.
    """
    keyed_df = materialize(codes).withColumn("label_key", struct("label"))
    label_errors_df = keyed_df.groupBy("label_key").agg(
        F.sum("error").alias("label_error")
    )
    return join_aggregate(keyed_df, label_errors_df, ["label_key"]).drop("label_key")


def restore_vectors(
    spark: SparkSession, codes: AnyTable, model_folder: str
) -> DataFrame:
    """Decode codes into `vec_id` and an approximate `embedding`, dropping rows with a null code.

    Each component is reconstructed as the midpoint of its quantization interval.
    """
    codebooks = load_model(spark, Codebooks, model_folder)
    n_parts, _, subvector_dim = codebooks.entries.shape

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            centroid_indices = from_binaries(batch["code"])[0].reshape(
                len(batch), n_parts
            )
            quantized = codebooks.entries[np.arange(n_parts), centroid_indices].ravel()
            values = ((quantized + 0.5) / codebooks.scale).astype(np.float32)
            yield batch["vec_id"], to_lists(
                values, np.arange(len(batch) + 1) * n_parts * subvector_dim
            )

    valid_codes_df = codes.dropna(subset="code").select(
        col("vec_id").cast("bigint"), "code"
    )
    return map_slices(
        valid_codes_df, decode_batches, "vec_id bigint, embedding array<float>"
    )
