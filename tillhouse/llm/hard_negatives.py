"""Hard negative mining for training triplets: an anchor, a similar row with the same label, and a
row with a different label that scores almost as high.

Both searches are exact and use the scan in `vertical_scan`. Rows and anchors are hash-partitioned
into blocks of bounded size, and each task searches one anchor block against one row block. Nothing
is broadcast, and partitioning ignores labels and values, so a dominant label or a heavily
duplicated vector causes no skew. Each task emits only the top k rows of each search.

Each side is shuffled once per block of the other side, so blocks are as large as comfortably fits
in worker memory. Within a block, rows are scanned in batches that fit the CPU cache.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    desc,
    explode,
    expr,
    floor,
    get,
    lit,
    pmod,
    sequence,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from tillhouse.llm.tables import Embeddings
from tillhouse.llm.vectors import (
    Extent,
    select_exact_dtype,
    quantize_vectors,
    filter_finite_vectors,
)
from tillhouse.llm.vertical_scan import UNBOUNDED_SCORE_WINDOW, ColumnBlock, TopKSearch
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import first_per_group, top_k_per_group
from tillhouse.workers import prepare_workers

QUANTIZATION_SCALE = 256
ROW_BLOCK_COMPONENTS = 2**23
ANCHOR_BLOCK_COMPONENTS = 2**21
SCAN_BATCH_COMPONENTS = 2**20

# Ids, labels and hits also use memory, so shorter vectors count as having this many components.
_MIN_COMPONENTS_PER_ROW = 64

_HIT_COLUMNS = "anchor_id", "window_no", "row_id", "score"


def _rows_per_block(n_components: int, n_dimensions: int) -> int:
    return max(n_components // max(n_dimensions, _MIN_COMPONENTS_PER_ROW), 1)


def compute_block_counts(
    extent: Extent,
    n_anchors: int,
    n_cores: int,
    row_components: int = ROW_BLOCK_COMPONENTS,
    anchor_components: int = ANCHOR_BLOCK_COMPONENTS,
) -> tuple[int, int]:
    """Return the row and anchor block counts: the fewest that fit, unless cores would be idle."""

    def count_blocks(n_vectors: int, n_components: int) -> int:
        return n_vectors // _rows_per_block(n_components, extent.n_dimensions) + 1

    n_anchor_blocks = count_blocks(n_anchors, anchor_components)
    n_parallel_blocks = min(
        n_cores // n_anchor_blocks, count_blocks(extent.n_rows, SCAN_BATCH_COMPONENTS)
    )
    return (
        max(count_blocks(extent.n_rows, row_components), n_parallel_blocks),
        n_anchor_blocks,
    )


def _make_score_window(low: Column, high: Column) -> Column:
    return array(low, high).cast("array<bigint>")


@dataclass(frozen=True)
class _BlockSearch:
    """Top-k search of anchors against all `rows`, with one tile per (row, anchor) block pair."""

    rows: DataFrame
    scale: int
    n_dimensions: int
    n_row_blocks: int
    n_anchor_blocks: int

    def best(self, anchors: DataFrame, label_filter: Callable, k: int) -> DataFrame:
        """Return the top k rows in each anchor's score `windows`, as `_HIT_COLUMNS` and `rank`.

        `label_filter` takes the row labels and the anchor label and returns a mask of eligible rows.
        """
        scale = self.scale
        n_dimensions = self.n_dimensions

        def search(row_block: pa.Table, anchor_block: pa.Table) -> pa.Table:
            return _search_tile(
                row_block, anchor_block, scale, n_dimensions, label_filter, k
            )

        prepare_workers(self.rows.sparkSession)
        n_blocks = {
            "row_block": self.n_row_blocks,
            "anchor_block": self.n_anchor_blocks,
        }

        def group_by_tile(df: DataFrame, hash_col: str, replica_col: str):
            df = df.withColumn(
                hash_col, pmod(xxhash64("vec_id"), lit(n_blocks[hash_col])).cast("int")
            )
            replica_ids = explode(sequence(lit(0), lit(n_blocks[replica_col] - 1)))
            return df.withColumn(replica_col, replica_ids).groupBy(*n_blocks)

        tiles = group_by_tile(self.rows, "row_block", "anchor_block").cogroup(
            group_by_tile(anchors.toDF(*anchors.columns), "anchor_block", "row_block")
        )
        hits_df = tiles.applyInArrow(
            search, ", ".join(f"{name} bigint" for name in _HIT_COLUMNS)
        )
        order_by = [desc("score"), "row_id"]
        return top_k_per_group(hits_df, ["anchor_id", "window_no"], order_by, k, "rank")


def _search_tile(
    rows: pa.Table,
    anchors: pa.Table,
    scale: int,
    n_dimensions: int,
    label_filter: Callable,
    k: int,
) -> pa.Table:
    """Return each anchor's top rows as `_HIT_COLUMNS`, scanning a few thousand rows per batch."""
    hits = ()
    if len(rows) and len(anchors):
        queries = quantize_vectors(
            anchors["embedding"].combine_chunks(), scale, n_dimensions
        )
        anchor_ids, anchor_labels, windows = (
            anchors[name].to_pylist() for name in ("vec_id", "label", "windows")
        )
        searches = [
            TopKSearch(*search_args, k) for search_args in zip(queries, windows)
        ]
        for batch in rows.sort_by("vec_id").to_batches(
            _rows_per_block(SCAN_BATCH_COMPONENTS, n_dimensions)
        ):
            ids, labels = (np.asarray(batch[name]) for name in ("vec_id", "label"))
            vectors = quantize_vectors(batch["embedding"], scale, n_dimensions)
            block = ColumnBlock(vectors, select_exact_dtype(vectors, queries))
            for search, anchor_id, anchor_label in zip(
                searches, anchor_ids, anchor_labels
            ):
                search.scan(
                    block, ids, label_filter(labels, anchor_label) & (ids != anchor_id)
                )
        hits = (
            (anchor_id, window_no, *hit)
            for anchor_id, search in zip(anchor_ids, searches)
            for window_no, window_hits in enumerate(search.found)
            for hit in window_hits
        )
    columns = np.fromiter(hits, (np.int64, len(_HIT_COLUMNS))).T
    return pa.table(list(columns), names=_HIT_COLUMNS)


def _get_valid_embeddings(embeddings: DataFrame, is_anchor: Column) -> DataFrame:
    valid_df = filter_finite_vectors(embeddings).dropna(subset=["vec_id", "label"])
    flagged_df = valid_df.select(
        "vec_id", "label", "embedding", is_anchor.alias("is_anchor")
    )
    return first_per_group(
        flagged_df, ["vec_id"], ["label", "embedding", desc("is_anchor")]
    )


def mine_hard_negatives(
    embeddings: Embeddings,
    anchors: str = "true",
    n_positives: int = 5,
    n_negatives: int = 5,
    min_percent: int = 80,
    max_percent: int = 100,
    scale: int = QUANTIZATION_SCALE,
    row_components: int = ROW_BLOCK_COMPONENTS,
    anchor_components: int = ANCHOR_BLOCK_COMPONENTS,
) -> DataFrame:
    """Find the hardest negatives for each (anchor, positive) pair.

    `anchors` is a SQL predicate that selects the anchor rows. A row's score is its inner product
    with the anchor, after quantizing each component x to floor(scale * x). Rows are ranked by
    descending score, with ties broken by the smaller vec_id. The positives are the top
    `n_positives` other rows with the anchor's label. A positive's negatives are the top
    `n_negatives` rows with a different label that score between `min_percent` and `max_percent`
    of the positive's score; higher-scoring rows are excluded as probably mislabelled.

    Returns anchor_id, positive_id, `rank` (1-based), negative_id, positive_score and negative_score.
    Positives without a matching negative are omitted, and empty input gives empty output.

    Rows with a null id, label or vector, or with a null or non-finite component, are dropped. Rows
    are deduplicated by id, keeping the first when ordered by label and vector. Short and empty
    vectors are zero-padded. Other columns are only used by the `anchors` predicate.
    """
    if min(n_positives, n_negatives) < 1:
        raise ValueError("a triple takes at least one positive and one negative")
    rows_df = materialize(_get_valid_embeddings(embeddings, expr(anchors)))
    anchors_df = rows_df.filter("is_anchor").drop("is_anchor")
    rows_df = rows_df.drop("is_anchor")
    extent = Extent.of(rows_df)
    n_cores = rows_df.sparkSession.sparkContext.defaultParallelism
    n_blocks = compute_block_counts(
        extent, anchors_df.count(), n_cores, row_components, anchor_components
    )
    search = _BlockSearch(rows_df, scale, extent.n_dimensions, *n_blocks)

    unbounded_windows = array(_make_score_window(*map(lit, UNBOUNDED_SCORE_WINDOW)))
    nearest_df = search.best(
        anchors_df.withColumn("windows", unbounded_windows), np.equal, n_positives
    )
    sorted_hits = sort_array(collect_list(struct("rank", "row_id", "score")))
    positives_df = materialize(
        nearest_df.groupBy("anchor_id").agg(sorted_hits.alias("positives"))
    )

    def floor_percent(score: Column, percent: int) -> Column:
        return floor(score.cast("decimal(19,0)") * percent / 100)

    def make_negative_window(positive: Column) -> Column:
        low = -floor_percent(-positive.score, min_percent)
        return _make_score_window(low, floor_percent(positive.score, max_percent))

    windows_df = positives_df.select(
        col("anchor_id").alias("vec_id"),
        transform("positives", make_negative_window).alias("windows"),
    )
    negatives_df = search.best(
        anchors_df.join(windows_df, "vec_id"), np.not_equal, n_negatives
    )
    positive = get("positives", col("window_no").cast("int"))
    return negatives_df.join(positives_df, "anchor_id").select(
        "anchor_id",
        positive.row_id.alias("positive_id"),
        "rank",
        col("row_id").alias("negative_id"),
        positive.score.alias("positive_score"),
        col("score").alias("negative_score"),
    )
