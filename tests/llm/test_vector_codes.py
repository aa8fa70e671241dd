import math
from collections import Counter
from hashlib import sha256

import numpy as np
import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import sort_rows
from tests.llm.embeddings import (
    EDGE_CASE_VECTORS,
    embeddings,
    is_finite,
    generate_vectors,
)
from tests.support import collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.ball_tree import BallTree, Codebook
from tillhouse.llm.vector_codes import (
    compress_vectors,
    restore_vectors,
    with_label_errors,
)


def find_nearest_centroids(points, centroids):
    distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    return distances.argmin(axis=1), distances.min(axis=1)


def brute_force_quantize(rows, n_parts=4, n_entries=256):
    """Run reference product quantization, returning (id, label, code, error, codebook digest, label error) rows."""
    rows = [row for row in rows if is_finite(row[1])]
    rows.sort(key=lambda row: (row[0] is None, row[0], row[1]))
    padded_dim = math.ceil(max(len(row[1]) for row in rows) / n_parts) * n_parts
    scaled_vectors = [
        [math.floor(1024 * x) for x in row[1] + [0] * (padded_dim - len(row[1]))]
        for row in rows
    ]
    codebooks, assignments = [], []
    for points in np.hsplit(np.array(scaled_vectors, np.int64), n_parts):
        centroids = points[:n_entries].copy()
        for _ in range(4):
            cluster_ids, _ = find_nearest_centroids(points, centroids)
            for cluster_id in set(cluster_ids):
                centroids[cluster_id] = (
                    points[cluster_ids == cluster_id].sum(axis=0)
                    // (cluster_ids == cluster_id).sum()
                )
        codebooks += centroids.ravel().tolist()
        assignments.append(find_nearest_centroids(points, centroids))
    codes, errors = np.array(assignments).transpose(1, 2, 0).tolist()
    digest = sha256(",".join(map(str, codebooks)).encode()).hexdigest()
    error_by_label = Counter()
    for row, error in zip(rows, errors):
        error_by_label[row[2]] += sum(error)
    return sort_rows(
        (vec_id, label, bytes(code), sum(error), digest, error_by_label[label])
        for (vec_id, _, label), code, error in zip(rows, codes, errors)
    )


@pytest.mark.parametrize(
    ("n_parts", "n_entries", "partitions"), [(4, 256, 1), (3, 7, 5)]
)
def test_matches_reference_k_means_regardless_of_partitioning(
    spark, n_parts, n_entries, partitions
):
    rows = generate_vectors(1500) + EDGE_CASE_VECTORS
    codes_df = compress_vectors(embeddings(spark, rows, partitions), n_parts, n_entries)
    assert collect_sorted_rows(with_label_errors(codes_df)) == brute_force_quantize(
        rows, n_parts, n_entries
    )


@pytest.mark.parametrize("rows", [EDGE_CASE_VECTORS, [(1, [], None)]], ids=len)
def test_error_is_zero_with_fewer_rows_than_centroids(spark, rows):
    actual = collect_sorted_rows(
        with_label_errors(compress_vectors(embeddings(spark, rows)))
    )
    assert actual == brute_force_quantize(rows) and all(row[3] == 0 for row in actual)


def test_returns_no_rows_without_valid_vectors(spark):
    for rows in ([], EDGE_CASE_VECTORS[:5]):
        assert (
            collect_sorted_rows(
                with_label_errors(compress_vectors(embeddings(spark, rows)))
            )
            == []
        )


def test_report_matches_reference_k_means(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/embeddings.parquet")
    rows = [tuple(row.values()) for row in table.to_pylist()]
    expected = [
        (row[0], row[2].hex(), row[3], row[5], row[4])
        for row in brute_force_quantize(rows)
    ]
    assert (
        collect_sorted_rows(queries.vector_code_report(spark, sample_dir)) == expected
    )


def test_saved_codebooks_are_reused_to_encode_and_decode(spark, tmp_path):
    rows = generate_vectors(90)
    model_dir = f"{tmp_path}/model"
    first_run_df = compress_vectors(
        embeddings(spark, rows), n_rounds=1, model_folder=model_dir
    )
    second_run_df = compress_vectors(
        embeddings(spark, rows[50:]), model_folder=model_dir
    )
    assert collect_sorted_rows(second_run_df) == collect_sorted_rows(first_run_df)[50:]
    restored = [
        row[1]
        for row in collect_sorted_rows(restore_vectors(spark, first_run_df, model_dir))
    ]
    assert np.abs(np.array(restored) - [row[1] for row in rows]).max() <= 0.5 / 1024


@pytest.mark.parametrize("magnitude", [2, 500, 10**6, 10**8])
@pytest.mark.parametrize("width", [1, 3, 16])
def test_ball_tree_matches_brute_force_and_breaks_ties_by_lowest_index(
    magnitude, width
):
    rng = np.random.default_rng(width)
    points = rng.integers(-magnitude, magnitude + 1, (700, width))
    centroids = rng.integers(-magnitude, magnitude + 1, (20, width))
    tree = BallTree.from_bytes(BallTree.build(points, leaf_points=4).to_bytes())
    cluster_ids, errors = find_nearest_centroids(points, centroids)
    np.testing.assert_equal(tree.assign(Codebook(centroids)), (cluster_ids, errors))
    totals = [
        [(cluster_ids == n).sum(), *points[cluster_ids == n].sum(axis=0)]
        for n in range(20)
    ]
    assert tree.totals(Codebook(centroids)).tolist() == totals


def test_ball_tree_assigns_whole_subtrees_for_clustered_points():
    rng = np.random.default_rng(0)
    centroids = rng.integers(-1000, 1000, (16, 16))
    tree = BallTree.build(
        np.repeat(centroids, 400, axis=0) + rng.integers(-30, 30, (6400, 16))
    )
    cluster_ids = [cluster_id for _, cluster_id in tree.walk(Codebook(centroids))]
    assert sorted(cluster_ids) == list(range(16))
