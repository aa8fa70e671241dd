import math

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    embeddings,
    is_finite,
    generate_vectors,
)
from tests.support import get_physical_plan, collect_sorted_rows
from tillhouse.llm.hard_negatives import compute_block_counts, mine_hard_negatives
from tillhouse.llm.vectors import Extent, select_exact_dtype, quantize_vectors
from tillhouse.llm.vertical_scan import UNBOUNDED_SCORE_WINDOW, ColumnBlock, TopKSearch


def brute_force_triples(
    rows, n_positives=5, n_negatives=5, min_percent=80, max_percent=100
):
    rows_by_id = {}
    valid_rows = [
        (i, label, v) for i, v, label in rows if None not in (i, label) and is_finite(v)
    ]
    for vec_id, label, vector in sorted(valid_rows):
        rows_by_id.setdefault(vec_id, (label, [math.floor(256 * x) for x in vector]))
    triples = []
    for anchor in (vec_id for vec_id in rows_by_id if vec_id % 10 == 0):
        anchor_label, query = rows_by_id[anchor]
        scores = {
            i: sum(a * b for a, b in zip(query, v)) for i, (_, v) in rows_by_id.items()
        }
        ranked_ids = sorted(scores.keys() - {anchor}, key=lambda i: (-scores[i], i))
        negatives = [i for i in ranked_ids if rows_by_id[i][0] != anchor_label]
        for positive in [i for i in ranked_ids if rows_by_id[i][0] == anchor_label][
            :n_positives
        ]:
            low, high = min_percent * scores[positive], max_percent * scores[positive]
            hard_negatives = [i for i in negatives if low <= 100 * scores[i] <= high][
                :n_negatives
            ]
            triples += [
                (anchor, positive, rank, negative, scores[positive], scores[negative])
                for rank, negative in enumerate(hard_negatives, start=1)
            ]
    return sorted(triples)


@pytest.mark.parametrize(
    "blocks", [{}, {"row_components": 2400, "anchor_components": 800}], ids=len
)
def test_matches_brute_force_for_any_block_size(spark, blocks):
    rows = generate_vectors(240) + EDGE_CASE_VECTORS
    triples_df = mine_hard_negatives(
        embeddings(spark, rows), "vec_id % 10 = 0", **blocks
    )
    assert collect_sorted_rows(triples_df) == brute_force_triples(rows) != []
    assert "Cartesian" not in get_physical_plan(
        triples_df
    ) and "NestedLoop" not in get_physical_plan(triples_df)


def test_matches_brute_force_when_block_is_scanned_in_chunks(spark, monkeypatch):
    monkeypatch.setattr("pyspark.SparkContext.defaultParallelism", 1)
    # All vectors are padded to the length of the longest, which limits each chunk to 64 rows.
    rows = [*generate_vectors(240), (999, [0.125] * 2**14, 1)]
    triples_df = mine_hard_negatives(embeddings(spark, rows), "vec_id % 10 = 0")
    assert collect_sorted_rows(triples_df) == brute_force_triples(rows) != []


def test_prefers_large_blocks_unless_cores_would_be_idle():
    assert compute_block_counts(Extent(10**8, 64), 10**6, n_cores=4000) == (763, 31)
    assert compute_block_counts(Extent(10**6, 64), 10**4, n_cores=32) == (32, 1)
    assert compute_block_counts(Extent(0, 0), 0, n_cores=32) == (1, 1)


def test_matches_brute_force_with_low_scoring_positives_and_custom_window(spark):
    rows = generate_vectors(40, seed=3) + EDGE_CASE_VECTORS
    params = (50, 2, 33, 120)
    triples_df = mine_hard_negatives(
        embeddings(spark, rows), "vec_id % 10 = 0", *params
    )
    assert collect_sorted_rows(triples_df) == brute_force_triples(rows, *params)


@pytest.mark.parametrize(
    "rows", [[], EDGE_CASE_VECTORS[:6], [(0, [1.0], 1), (1, [1.0], 1)]], ids=len
)
def test_returns_no_rows_without_negatives(spark, rows):
    assert collect_sorted_rows(mine_hard_negatives(embeddings(spark, rows))) == []


@pytest.mark.parametrize("magnitude", [2, 100, 10**5, 10**8])
def test_scan_is_exact_at_any_magnitude(magnitude):
    rng = np.random.default_rng(magnitude)
    vectors = rng.integers(-magnitude, magnitude + 1, (400, 19))
    block = ColumnBlock(vectors, select_exact_dtype(vectors))
    for query in vectors[:40]:
        scores, eligible = vectors @ query, rng.random(400) < rng.random()
        random_windows = np.sort(rng.choice(scores, (3, 2))).tolist()
        for windows in ([UNBOUNDED_SCORE_WINDOW], random_windows, [(5, 4)]):
            results = block.best_in_windows(query, eligible, windows, 4)
            for (low, high), (rows, top_scores) in zip(windows, results, strict=True):
                candidates = np.flatnonzero(
                    eligible & (scores >= low) & (scores <= high)
                )
                assert (
                    rows.tolist()
                    == sorted(candidates, key=lambda row: -scores[row])[:4]
                )
                assert top_scores.tolist() == scores[rows].tolist()


def test_query_with_few_dominant_dimensions_reads_few_columns():
    rng = np.random.default_rng(0)
    vectors = rng.integers(-100, 101, (5000, 64))
    query = rng.permutation(200 * 0.7 ** np.arange(64) + 1).astype(np.int64)
    block = ColumnBlock(vectors, np.float64)
    ((rows, _),) = block.best_in_windows(
        query, np.ones(5000, bool), [UNBOUNDED_SCORE_WINDOW], 5
    )
    assert rows.tolist() == np.argsort(-(vectors @ query), kind="stable")[:5].tolist()
    assert block.n_values_read < vectors.size / 4


@pytest.mark.parametrize("magnitude", [1, 50])
def test_top_k_search_is_exact_and_prunes_more_in_later_blocks(magnitude):
    rng = np.random.default_rng(magnitude)
    vectors = rng.integers(-magnitude, magnitude + 1, (8000, 24))
    ids_per_block = np.split(np.arange(8000), 8)
    blocks = [ColumnBlock(vectors[ids], np.float64) for ids in ids_per_block]
    for query in vectors[:20]:
        scores = vectors @ query
        windows = [
            (int(0.8 * upper), int(upper)) for upper in np.sort(scores)[[-400, -200]]
        ] + [(5, 4)]
        search = TopKSearch(query, windows, 5)
        for block, ids in zip(blocks, ids_per_block):
            search.scan(block, ids, np.ones(len(ids), bool))
        ranked = [(row, scores[row]) for row in np.argsort(-scores, kind="stable")]
        for (low, high), hits in zip(windows, search.found, strict=True):
            assert hits == [hit for hit in ranked if low <= hit[1] <= high][:5]
    assert blocks[-1].n_values_read < blocks[0].n_values_read


def test_rejects_components_that_would_overflow_scores():
    with pytest.raises(ValueError, match="64 bits"):
        quantize_vectors(pa.array([[1e30]]), 256, 1)
