"""Detection of benchmark items in documents. See `leak_search` for the algorithm.

A benchmark within the size limit is broadcast, so the corpus is scanned once and never shuffled.
A larger one stays distributed: one scan joins the documents' shingles to its inverted index, and
only the document-item pairs with enough overlap are fetched and searched.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    monotonically_increasing_id,
    octet_length,
    struct,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm.arrays import find, count_prior_occurrences, owners, sums
from tillhouse.llm.batches import Columns, map_slices, make_text_udf, sanitize_text
from tillhouse.llm.leak_search import (
    ROUNDING,
    SPARED_PART,
    BenchmarkIndex,
    WeightedShingles,
    group_by_shingle_width,
)
from tillhouse.llm.tables import Benchmark, Corpus
from tillhouse.operators.joins import join_with_adaptive_skew
from tillhouse.operators.placement import materialize
from tillhouse.operators.user_rules import Batches

SHINGLE_WORDS = 3
MIN_SIMILARITY = 0.6
MAX_BROADCAST_BYTES = 8 * 2**20

_LEAK_SCHEMA = "doc_id bigint, item_id bigint, similarity double, first_word bigint"


@dataclass(frozen=True)
class _LeakDetector:
    """Leak detection parameters and the batch operations that use them."""

    shingle_words: int
    radius: int | None
    min_similarity: float

    def index(self, items: pa.Array) -> BenchmarkIndex:
        return BenchmarkIndex(
            items, self.shingle_words, self.radius, self.min_similarity
        )

    def item_shingles(self, batches: Batches) -> Iterator[Columns]:
        """Yield each item's shingles with their width and share of the item's total weight."""
        for batch in batches:
            for width, item_indices in group_by_shingle_width(
                batch["text"], self.shingle_words
            ):
                shingles = WeightedShingles.of(batch["text"].take(item_indices), width)
                rows = owners(shingles.bounds)
                shares = (
                    shingles.weights / sums(shingles.weights, shingles.bounds)[rows]
                )
                hashes = shingles.hashes.view(np.int64)
                yield batch["item"].take(item_indices[rows]), hashes, np.full(
                    len(rows), width
                ), shares

    def paired_leaks(self, batches: Batches) -> Iterator[Columns]:
        """Verify candidate pairs, yielding those whose `text` contains a match for `item_text`."""
        for batch in batches:
            texts, items = (
                batch[name].dictionary_encode() for name in ("text", "item_text")
            )
            rows, item_indices, *metrics = self.index(items.dictionary).search(
                texts.dictionary
            )
            pair_keys = (
                texts.indices.to_numpy().astype(int) * len(batch)
                + items.indices.to_numpy()
            )
            match_indices = find(rows * len(batch) + item_indices, pair_keys)
            matched_ids = batch.filter(match_indices >= 0).select(
                ["version", "doc_id", "item_id"]
            )
            yield *matched_ids.columns, *(
                metric[match_indices[match_indices >= 0]] for metric in metrics
            )


def _deduplicate_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(col("item_id").cast("bigint"), sanitize_text()).distinct()


def _collect_items_if_small(
    items: DataFrame, max_bytes: int
) -> tuple[pa.Array, pa.Array] | None:
    """Collect item ids and texts to the driver, or return None if they exceed `max_bytes`."""
    if items.agg(zeroifnull(F.sum(octet_length("text") + 8))).first()[0] > max_bytes:
        return None
    return tuple(column.combine_chunks() for column in items.toArrow().columns)


def _document_version_hash() -> Column:
    """Hash a document's id and text into a compact join key. Collisions only add candidate pairs."""
    return xxhash64(col("doc_id").cast("bigint"), sanitize_text()).alias("version")


def _select_rare_shingles(shingles: DataFrame, max_pruned_share: float) -> DataFrame:
    """Sum `share` by item and shingle, pruning each item's most common up to `max_pruned_share`."""
    shares = shingles.groupBy("item", "shingle").agg(F.sum("share").alias("share"))
    with_counts = join_with_adaptive_skew(
        shares, shares.groupBy("shingle").count(), "shingle"
    )
    cumulative_share = F.sum("share").over(
        Window.partitionBy("item").orderBy(desc("count"), "shingle")
    )
    postings = with_counts.withColumn(
        "is_posted", cumulative_share > max_pruned_share
    ).filter("is_posted")
    return materialize(postings.select(*shares.columns))


def _iter_document_shingles(widths: list[int], batches: Batches) -> Iterator[Columns]:
    for batch in batches:
        for shingles in (WeightedShingles.of(batch["text"], width) for width in widths):
            is_first = count_prior_occurrences(shingles.hashes, shingles.bounds) == 0
            versions = batch["version"].take(owners(shingles.bounds)[is_first])
            yield versions, shingles.hashes[is_first].view(np.int64)


def _find_leaks_by_join(
    documents: DataFrame, items: DataFrame, detector: _LeakDetector
) -> DataFrame:
    """Find leaks, with each document's `version`, for a benchmark that is too large to broadcast."""
    docs = documents.select(
        _document_version_hash(), col("doc_id").cast("bigint"), sanitize_text()
    )
    items = materialize(items.withColumn("item", monotonically_increasing_id()))
    schema = "item bigint, shingle bigint, width int, share double"
    shingles = materialize(map_slices(items, detector.item_shingles, schema))
    widths = [row.width for row in shingles.select("width").distinct().collect()]
    max_pruned_share = SPARED_PART * detector.min_similarity

    doc_shingles = map_slices(
        docs, partial(_iter_document_shingles, widths), "version bigint, shingle bigint"
    )
    overlap = doc_shingles.join(
        _select_rare_shingles(shingles, max_pruned_share), "shingle"
    )
    is_candidate = (
        F.sum("share") + max_pruned_share + ROUNDING >= detector.min_similarity
    )
    candidates = (
        overlap.groupBy("version", "item")
        .agg(is_candidate.alias("is_enough"))
        .filter("is_enough")
    )
    # Materialize the candidates so their size is known: if Spark broadcasts them, no text is shuffled.
    candidate_docs = docs.join(materialize(candidates), "version")
    text_pairs = candidate_docs.join(
        items.withColumnRenamed("text", "item_text"), "item"
    )
    return map_slices(
        text_pairs, detector.paired_leaks, f"version bigint, {_LEAK_SCHEMA}"
    )


def find_leaks(
    documents: Corpus,
    benchmark: Benchmark,
    shingle_words: int = SHINGLE_WORDS,
    radius: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """List the benchmark items that each document contains, verbatim or lightly edited.

    Returns `doc_id`, `item_id`, and the `similarity` and zero-based `first_word` of the best
    window; ties go to the earliest. Matching ignores case and punctuation. A document shorter than
    an item is treated as one window. An item shorter than a shingle matches wherever its words
    occur, so exclude trivial answers from the benchmark. Texts and items that are null or have no
    words never match, and items are deduplicated. By default, `radius` is derived from
    `min_similarity`.

    All windows are considered regardless of text length. Null ids are preserved, duplicate
    documents produce duplicate rows, and other columns are ignored. If either input is empty, the
    result is empty.

    A benchmark larger than `max_broadcast_bytes` is joined rather than broadcast, with the same
    result.
    """
    detector = _LeakDetector(shingle_words, radius, min_similarity)
    items = _deduplicate_items(benchmark)
    if not (collected_items := _collect_items_if_small(items, max_broadcast_bytes)):
        return _find_leaks_by_join(documents, items, detector).drop("version")
    item_ids = collected_items[0]
    index = detector.index(collected_items[1])

    def search_batches(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            rows, item_indices, *metrics = index.search(batch["text"])
            yield batch["doc_id"].take(rows), item_ids.take(item_indices), *metrics

    return map_slices(
        documents.select(col("doc_id").cast("bigint"), sanitize_text()),
        search_batches,
        _LEAK_SCHEMA,
    )


def drop_contaminated(
    documents: Corpus,
    benchmark: Benchmark,
    shingle_words: int = SHINGLE_WORDS,
    radius: int | None = None,
    min_similarity: float = MIN_SIMILARITY,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Drop the documents flagged by `find_leaks`, keeping those with null or empty text."""
    detector = _LeakDetector(shingle_words, radius, min_similarity)
    items = _deduplicate_items(benchmark)
    if collected_items := _collect_items_if_small(items, max_broadcast_bytes):
        index = detector.index(collected_items[1])
        return documents.filter(
            make_text_udf(documents.sparkSession, index.is_clean, "boolean")
        )
    leaked_keys = _find_leaks_by_join(documents, items, detector).select(
        struct("doc_id", "version")
    )
    join_key = struct(
        col("doc_id").cast("bigint").alias("doc_id"), _document_version_hash()
    )
    keyed_docs = documents.select(join_key.alias("key"), struct("*").alias("row"))
    return keyed_docs.join(
        materialize(leaked_keys.toDF("key").distinct()), "key", "anti"
    ).select("row.*")
