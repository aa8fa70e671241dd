"""Cluster exact and near-duplicate documents using Order MinHash and banded alignment.

Two texts are connected by an edge if they share a sketch (see `order_minhash`) and both of these
reach the similarity threshold: their word-level edit similarity, and the fraction of each text's
words covered by k-mers they have in common. The coverage check discounts chance matches of single
words.

A cluster is a connected component of that graph. Texts that share a sketch form a bucket. One
bucket may hold a third of the corpus, so its pairs are never enumerated, but the resulting clusters
are the same as if every pair had been aligned:

1. Deduplicate identical texts into a single node.
2. Align each bucket's most central text, its pivot, with the other members. This resolves buckets
   that contain a single group of duplicates.
3. In buckets that still span multiple clusters, prune texts with too little coverage from k-mers
   that also occur in other clusters. This removes texts that only share boilerplate.
4. Partition the remaining texts into tiles of bounded size and align the pairs within each tile.

Steps 1 to 3 run in linear time. Texts are shuffled once, to fetch the words of bucket members.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat,
    count,
    explode,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)

from tillhouse.llm import order_minhash
from tillhouse.llm.alignment import max_allowed_edits, is_similar
from tillhouse.llm.arrays import (
    sizes_to_offsets,
    find,
    from_binaries,
    owners,
    sums,
    to_binaries,
    to_lists,
)
from tillhouse.llm.batches import Columns, map_slices, map_texts, sanitize_text
from tillhouse.llm.components import connected_components
from tillhouse.llm.tables import Corpus
from tillhouse.llm.words import split_normalized_words
from tillhouse.operators.joins import join_lookup, join_with_adaptive_skew
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import first_per_group
from tillhouse.operators.user_rules import iter_groups

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
# Two texts share at least one sketch with 95% probability if 1 word in 10 differs, and almost
# always if 1 in 25 differs.
N_SKETCHES = 40
KMERS_PER_SKETCH = 3

# Maximum words and texts per side of a tile. These bound its memory use and number of pairs.
TILE_WORDS = 200_000
TILE_TEXTS = 48
# Target number of k-mers per hash range when finding k-mers shared by multiple clusters.
RANGE_KMERS = 2**16

_SEVERAL = -1


def _hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_normalized_words(texts)
    return words.hashes().astype(np.uint32), words.bounds


class _KmerDocument(NamedTuple):
    words: np.ndarray
    kmers: np.ndarray


def _deduplicate_kmers(kmers: np.ndarray, roots: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the sorted unique k-mers, their cluster roots and the inverse indices.

    A k-mer that occurs in multiple clusters gets `_SEVERAL` as its root.
    """
    unique_kmers, first_indices, inverse = np.unique(
        kmers, return_index=True, return_inverse=True
    )
    kmer_roots = roots[first_indices]
    kmer_roots[inverse[roots != kmer_roots[inverse]]] = _SEVERAL
    return unique_kmers, kmer_roots, inverse


class _NodeBatch:
    """A batch of nodes packed into one row, so its k-mers are deduplicated before the shuffle."""

    SCHEMA = (
        "node array<bigint>, root array<bigint>, words array<binary>, n_words bigint"
    )

    def __init__(self, row: pa.StructScalar, k: int):
        self.number = row["bundle"].as_py()
        self.nodes = row["node"].values
        words, word_offsets = from_binaries(row["words"].values, np.uint32)
        kmers, self.bounds = order_minhash.kmers(words, word_offsets, k)
        self.sizes = np.diff(word_offsets)
        roots = row["root"].values.to_numpy()
        self.kmers, self.roots, self.numbers = _deduplicate_kmers(
            kmers, roots[owners(self.bounds)]
        )

    @staticmethod
    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            list_columns = (
                to_lists(column, np.array([0, len(batch)])) for column in batch.columns
            )
            yield *list_columns, [len(from_binaries(batch["words"], np.uint32)[0])]


def _find_shared_kmers(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """For each hash range, flag the k-mers found in multiple clusters across all node batches."""
    for _, group_batches in iter_groups(batches, ["range"]):
        rows = pa.concat_batches(list(group_batches))
        kmers, offsets = from_binaries(rows["kmers"], np.uint64)
        _, roots, inverse = _deduplicate_kmers(
            kmers, from_binaries(rows["roots"], np.int64)[0]
        )
        yield rows["bundle"], rows["range"], to_binaries(
            roots[inverse] == _SEVERAL, offsets
        )


@dataclass(frozen=True)
class NearDuplicateMatcher:
    """Near-duplicate matching parameters and the executor-side functions that use them."""

    shingle_words: int = SHINGLE_WORDS
    min_similarity: float = MIN_SIMILARITY
    n_sketches: int = N_SKETCHES
    kmers_per_sketch: int = KMERS_PER_SKETCH

    def sketch(self, texts: pa.Array) -> Columns:
        kmers = order_minhash.kmers(*_hash_words(texts), self.shingle_words)
        return [
            to_lists(
                *order_minhash.sketches(*kmers, self.n_sketches, self.kmers_per_sketch)
            )
        ]

    def _texts(self, words: pa.Array) -> list[_KmerDocument]:
        words, offsets = from_binaries(words, np.uint32)
        kmers, kmer_offsets = order_minhash.kmers(words, offsets, self.shingle_words)
        return list(
            map(
                _KmerDocument,
                np.split(words, offsets[1:-1]),
                np.split(kmers, kmer_offsets[1:-1]),
            )
        )

    def _is_covered(self, is_shared: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return whether shared k-mers cover enough of each text's words to meet the threshold."""
        k = self.shingle_words
        word_counts = np.diff(offsets) + self.shingle_words - 1
        positions = np.flatnonzero(is_shared)
        shared_offsets = np.searchsorted(positions, offsets)
        gaps = np.diff(positions + k * owners(shared_offsets), prepend=-k)
        n_covered = sums(np.minimum(gaps, k), shared_offsets)
        return word_counts - n_covered <= max_allowed_edits(
            word_counts, self.min_similarity
        )

    def _are_alike(self, first: _KmerDocument, second: _KmerDocument) -> bool:
        for kmers, other_kmers in (first.kmers, second.kmers), (
            second.kmers,
            first.kmers,
        ):
            if not self._is_covered(
                find(np.sort(other_kmers), kmers) >= 0, np.array([0, len(kmers)])
            )[0]:
                return False
        return is_similar(first.words, second.words, self.min_similarity)

    def aligned_pairs(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            sides = self._texts(batch["words"]), self._texts(batch["pivot_words"])
            matches = batch.filter(list(map(self._are_alike, *sides)))
            yield matches["node"], matches["pivot"]

    def kmer_ranges(
        self, n_ranges: int, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[Columns]:
        """Split each node batch's unique k-mers and their roots into equal-width hash ranges."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            node_batch = _NodeBatch(row, self.shingle_words)
            ranges, sizes = np.unique(
                (node_batch.kmers >> 32) * n_ranges >> 32, return_counts=True
            )
            columns = (
                to_binaries(values, sizes_to_offsets(sizes))
                for values in (node_batch.kmers, node_batch.roots)
            )
            yield np.full(len(ranges), node_batch.number), ranges, *columns

    def covered_nodes(self, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        """Yield the nodes that are sufficiently covered by their batch's `shared` k-mers."""
        for row in (row for batch in batches for row in batch.to_struct_array()):
            node_batch = _NodeBatch(row, self.shingle_words)
            is_shared, _ = from_binaries(row["shared"].values, bool)
            is_covered = self._is_covered(
                is_shared[node_batch.numbers], node_batch.bounds
            )
            yield node_batch.nodes.filter(is_covered), node_batch.sizes[is_covered]

    def tile_links(self, tile: pa.Table) -> pa.Table:
        """Find edges by aligning each probe with rows in a shared bucket but another cluster."""
        texts = self._texts(tile["words"].combine_chunks())
        kmers = np.concatenate([text.kmers for text in texts])
        offsets = sizes_to_offsets([len(text.kmers) for text in texts])
        unique_kmers, inverse = np.unique(kmers, return_inverse=True)
        roots = tile["root"].to_numpy().copy()
        is_probe = tile["is_probe"].to_numpy()
        buckets = list(map(set, tile["buckets"].to_pylist()))
        edges = []
        for probe in np.flatnonzero(is_probe):
            in_probe = np.zeros(len(unique_kmers), bool)
            in_probe[inverse[offsets[probe] : offsets[probe + 1]]] = True
            for candidate in np.flatnonzero(
                ~is_probe & self._is_covered(in_probe[inverse], offsets)
            ):
                if roots[probe] == roots[candidate] or buckets[probe].isdisjoint(
                    buckets[candidate]
                ):
                    continue
                if self._are_alike(texts[probe], texts[candidate]):
                    edges.append((roots[probe], roots[candidate]))
                    roots[roots == roots[probe]] = roots[candidate]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"]
        )


def _text_digest() -> Column:
    return unhex(substring(sha2(sanitize_text(), 256), 1, 32)).alias("digest")


def _row_key(digest: Column) -> Column:
    """Build a join key from the text digest and doc_id.

    Unlike the digest alone, it spreads exact duplicates across partitions.
    """
    doc_id = nvl(col("doc_id").cast("string"), lit(""))
    return concat(digest, doc_id.cast("binary")).alias("row_key")


def _deduplicate_texts(
    documents: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Return one `node` per distinct text, with its digest, sketches, min doc_id and row count."""
    rows = map_texts(
        documents, matcher.sketch, "sketches array<bigint>", ["doc_id", _text_digest()]
    )
    texts = rows.groupBy("digest", "sketches").agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("n_rows")
    )
    return materialize(texts.withColumn("node", monotonically_increasing_id()))


def _get_bucket_members(texts: DataFrame) -> DataFrame:
    """Return the members of each bucket with more than one node, along with its `pivot`.

    The pivot is the most central member, since the original in a group of duplicates shares the
    most sketches with the rest of the group.
    """
    members = texts.select("node", explode("sketches").alias("bucket"))
    bucket_sizes = members.groupBy("bucket").count()
    collisions = join_with_adaptive_skew(
        members, bucket_sizes.filter("count > 1"), "bucket"
    )
    scored = collisions.withColumn(
        "centrality", F.sum("count").over(Window.partitionBy("node"))
    )
    pivots = scored.groupBy("bucket").agg(
        F.max(struct("centrality", "node")).node.alias("pivot")
    )
    return materialize(join_with_adaptive_skew(members, pivots, "bucket"))


def _get_node_word_hashes(
    nodes: DataFrame, texts: DataFrame, documents: DataFrame
) -> DataFrame:
    """Return the `words` of the given nodes as 32-bit hashes."""
    node_keys = texts.join(nodes, "node", "semi").select(
        "node", _row_key(col("digest"))
    )
    keyed_docs = documents.select(_row_key(_text_digest()), sanitize_text())
    node_texts = first_per_group(keyed_docs, ["row_key"], ["row_key"]).join(
        node_keys, "row_key"
    )
    return materialize(
        map_texts(
            node_texts,
            lambda texts: [to_binaries(*_hash_words(texts))],
            "words binary",
            ["node"],
        )
    )


def _find_pivot_edges(
    members: DataFrame, words: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    # Join the pivot words last, when the rows of a hot pivot are wide enough for adaptive query
    # execution (AQE) to detect the skew and split the partition.
    pairs = members.select("node", "pivot").distinct().join(words, "node")
    pairs = pairs.join(words.toDF("pivot", "pivot_words"), "pivot")
    return materialize(
        map_slices(pairs, matcher.aligned_pairs, "node bigint, root bigint")
    )


def _with_roots(nodes: DataFrame, clusters: DataFrame) -> DataFrame:
    return nodes.join(clusters, "node", "left").withColumn("root", nvl("root", "node"))


def _find_cross_cluster_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return the keys that occur in more than one cluster."""
    return (
        rows.groupBy(key)
        .agg((F.min("root") < F.max("root")).alias("spans"))
        .filter("spans")
    )


def _filter_candidate_nodes(
    nodes: DataFrame, matcher: NearDuplicateMatcher
) -> DataFrame:
    """Return the nodes, with their `size`, sufficiently covered by all other clusters' k-mers.

    Only these nodes can gain an edge. Each node batch shuffles a k-mer only once, however frequent
    it is.
    """
    node_batches = map_slices(
        nodes.select("node", "root", "words"), _NodeBatch.packed, _NodeBatch.SCHEMA
    )
    node_batches = materialize(
        node_batches.withColumn("bundle", monotonically_increasing_id())
    )
    n_ranges = (
        node_batches.agg(zeroifnull(F.sum("n_words"))).first()[0] // RANGE_KMERS + 1
    )
    schema = "bundle bigint, range int, kmers binary, roots binary"
    kmer_ranges = map_slices(
        node_batches, partial(matcher.kmer_ranges, n_ranges), schema
    )
    partitioned = kmer_ranges.repartition("range").sortWithinPartitions("range")
    masks = map_slices(
        partitioned, _find_shared_kmers, "bundle bigint, range int, shared binary"
    )
    sorted_masks = sort_array(collect_list(struct("range", "shared"))).shared.alias(
        "shared"
    )
    batches_with_masks = node_batches.join(
        masks.groupBy("bundle").agg(sorted_masks), "bundle"
    )
    return map_slices(
        batches_with_masks, matcher.covered_nodes, "node bigint, size int"
    )


def _group_buckets_by_largest_cluster(members: DataFrame) -> DataFrame:
    """Group cross-cluster buckets by their largest cluster and collect each node's `buckets`.

    The `family` column holds that cluster's root. A set of duplicates fills one bucket per sketch,
    so grouping those buckets lets its members be compared only once.
    """
    sizes = members.groupBy("bucket", "root").agg(F.sum("size").alias("size"))
    largest_root = F.max(struct("size", "root")).root.alias("family")
    buckets = (
        sizes.groupBy("bucket").agg(largest_root, count("*").alias("n")).filter("n > 1")
    )
    grouped = join_with_adaptive_skew(members, buckets, "bucket").groupBy(
        "family", "node", "root", "size"
    )
    return grouped.agg(collect_list("bucket").alias("buckets"))


def _assign_tiles(members: DataFrame) -> DataFrame:
    """Assign each `family`'s members to tiles so that every cross-cluster pair shares a tile.

    Members outside the largest cluster are the probes. Probes are hash-partitioned across the rows
    of a grid, and all members across its columns. When there are few probes they are cheap to
    replicate, so the grid uses many small tiles.
    """
    is_probe = col("root") != col("family")
    padded_size = greatest("size", lit(TILE_WORDS // TILE_TEXTS))
    total_probe_size = F.sum(when(is_probe, padded_size))
    tile_size = least(greatest(total_probe_size, lit(TILE_WORDS // 4)), lit(TILE_WORDS))
    grids = members.groupBy("family").agg(
        ceil(total_probe_size / tile_size).alias("n_rows"),
        ceil(F.sum(padded_size) / tile_size).alias("n_columns"),
    )

    def build_tiles(hash_axis: str, replica_axis: str) -> Column:
        def build_tile(index: Column) -> Column:
            coords = {
                hash_axis: pmod(xxhash64("node"), col(f"n_{hash_axis}s")),
                replica_axis: index,
            }
            fields = (coords[name].alias(name) for name in ("row", "column"))
            return struct(lit(hash_axis == "row").alias("is_probe"), *fields)

        return transform(sequence(lit(0), col(f"n_{replica_axis}s") - 1), build_tile)

    probe_tiles = when(is_probe, build_tiles("row", "column")).otherwise(array())
    tiles = inline(concat(probe_tiles, build_tiles("column", "row")))
    members_with_grid = join_with_adaptive_skew(members, grids, "family")
    return members_with_grid.select("family", "node", "root", "buckets", tiles)


def _find_remaining_edges(
    members: DataFrame,
    clusters: DataFrame,
    words: DataFrame,
    matcher: NearDuplicateMatcher,
) -> DataFrame:
    """Return the cross-cluster edges that pivot alignment did not find."""
    members_with_roots = _with_roots(members, clusters)
    buckets = _find_cross_cluster_keys(members_with_roots, "bucket")
    unresolved = materialize(
        join_with_adaptive_skew(members_with_roots, buckets, "bucket", "semi")
    )
    nodes = unresolved.select("node", "root").distinct().join(words, "node")
    candidates = materialize(
        unresolved.join(_filter_candidate_nodes(nodes, matcher), "node")
    )
    # Join the words last so they are shuffled by tile and never by bucket or family alone.
    tile_members = _assign_tiles(_group_buckets_by_largest_cluster(candidates)).join(
        words, "node"
    )
    tile_key = "family", "row", "column"
    tiles = tile_members.repartition(*tile_key).groupBy(*tile_key)
    return materialize(
        tiles.applyInArrow(lambda tile: matcher.tile_links(tile), clusters.schema)
    )


def _cluster_texts(documents: DataFrame, matcher: NearDuplicateMatcher) -> DataFrame:
    """Return the digest, min doc_id, class_id, class_size and `leads` of each distinct text.

    `leads` is true for the representative text of each cluster.
    """
    texts = _deduplicate_texts(documents, matcher)
    members = _get_bucket_members(texts)
    words = _get_node_word_hashes(members.select("node").distinct(), texts, documents)
    non_pivots = members.filter("node != pivot")
    clusters = connected_components(_find_pivot_edges(non_pivots, words, matcher))
    remaining_edges = _find_remaining_edges(
        non_pivots.drop("pivot"), clusters, words, matcher
    )
    clusters = connected_components(clusters.union(remaining_edges))

    texts_with_roots = _with_roots(texts.drop("sketches"), clusters)
    representatives = texts_with_roots.groupBy("root").agg(
        F.min(struct(isnull("doc_id"), "doc_id", "digest")).alias("leader"),
        F.sum("n_rows").alias("class_size"),
    )
    return materialize(
        join_with_adaptive_skew(texts_with_roots, representatives, "root").select(
            *("digest", "doc_id", col("leader.doc_id").alias("class_id"), "class_size"),
            (col("digest") == col("leader.digest")).alias("leads"),
        )
    )


def duplicate_classes(
    documents: Corpus,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    n_sketches: int = N_SKETCHES,
    kmers_per_sketch: int = KMERS_PER_SKETCH,
) -> DataFrame:
    """Assign each document to a duplicate cluster, returning doc_id, `class_id` and `class_size`.

    `class_id` is the cluster's smallest doc_id, or null if all its ids are null. `class_size` is
    its row count. Matching ignores case and punctuation. A text shorter than one shingle matches
    only texts with the same words, and a text with no words matches only exact duplicates. Null and
    empty texts form a single cluster.

    Texts are sketched and aligned without truncation. Repeated rows count as duplicates and each
    produces an output row. Other columns are ignored, and empty input produces empty output.
    """
    matcher = NearDuplicateMatcher(
        shingle_words, min_similarity, n_sketches, kmers_per_sketch
    )
    clusters = _cluster_texts(documents, matcher).select(
        "digest", "class_id", "class_size"
    )
    return join_lookup(
        documents.select("doc_id", _text_digest()), clusters, ["digest"]
    ).drop("digest")


def drop_near_duplicates(
    documents: Corpus,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    n_sketches: int = N_SKETCHES,
    kmers_per_sketch: int = KMERS_PER_SKETCH,
) -> DataFrame:
    """Keep exactly one row per `duplicate_classes` cluster: the one with the smallest doc_id.

    Ties are broken by text digest, then by the remaining columns serialized as JSON, so the result
    does not depend on input order.
    """
    matcher = NearDuplicateMatcher(
        shingle_words, min_similarity, n_sketches, kmers_per_sketch
    )
    representatives = _cluster_texts(documents, matcher).filter("leads")
    keyed_docs = documents.select(
        _row_key(_text_digest()), struct("*").alias("document")
    )
    unique_docs = first_per_group(
        keyed_docs, ["row_key"], [to_json(col("document").dropFields("text"))]
    )
    deduplicated = unique_docs.join(
        representatives.select(_row_key(col("digest"))), "row_key", "semi"
    )
    return deduplicated.select("document.*")
