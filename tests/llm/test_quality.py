import math
import os
import random
import re
from collections import Counter
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import ordinal, quality
from tillhouse.llm.tables import CORPUS, LABELS

RATINGS_SCHEMA = "doc_id bigint, grade int"


def graded_text(seed: int) -> str:
    """Generate synthetic junk, toxic or good text, with the grade given by `seed % 3`."""
    words = generate_text(seed, random.Random(seed).randint(50, 300)).split()
    if seed % 3 == quality.JUNK:
        return "!! ".join(words).upper() if seed % 2 else " ".join(words[:2] * 40)
    if seed % 3 == quality.TOXIC:
        words[::40] = random.Random(seed).choices(
            ["nitwit", "dullard"], k=len(words[::40])
        )
    return " ".join(words)


def dense_rows(features: np.ndarray) -> ordinal.SparseRows:
    n_rows, n_columns = features.shape
    columns = np.tile(np.arange(n_columns), n_rows)
    return ordinal.SparseRows(
        columns, features.ravel(), n_columns * np.arange(n_rows + 1)
    )


@pytest.fixture(scope="module")
def model(spark):
    documents = corpus(spark, [(seed, graded_text(seed)) for seed in range(300)])
    ratings = make_df(spark, RATINGS_SCHEMA, [(seed, seed % 3) for seed in range(300)])
    return quality.train_quality_model(documents, ratings)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    batches = [dense_rows(rng.normal(size=(10, 3))) for _ in range(2)]
    objective = ordinal.negative_log_likelihood(
        batches, np.arange(20) % 4, np.array([1.0, 2, 3])
    )
    params = rng.normal(size=6)
    differences = [
        objective(params + step)[0] - objective(params - step)[0]
        for step in 1e-6 * np.eye(6)
    ]
    assert objective(params)[1] == pytest.approx(np.array(differences) / 2e-6, abs=1e-6)


def test_fit_recovers_weights_and_ordered_thresholds():
    rng = np.random.default_rng(1)
    features = rng.normal(size=(20_000, 2))
    weights = [2, -1]
    thresholds = [-2, 0, 0.5, 3]
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = ordinal.fit_cumulative_link(
        [dense_rows(features)], levels, 5, np.full(2, 3.0), 100
    )
    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.1)


def test_sparse_fit_matches_dense_newton_method():
    rng = np.random.default_rng(3)
    features = rng.normal(size=(120, 4)) * (rng.random((120, 4)) < 0.5)
    levels = np.searchsorted([-1, 1], features @ [2, -1, 0, 1] + rng.logistic(size=120))
    prior_stds = np.array([0.5, 1, 2, 4])

    def loss(params):
        weights, thresholds = np.split(params, [4])
        total = np.sum((weights / prior_stds) ** 2) / 2
        for score, level in zip(features @ weights, levels):
            tail_probs = [
                1,
                *(1 / (1 + math.exp(threshold - score)) for threshold in thresholds),
                0,
            ]
            total -= math.log(tail_probs[level] - tail_probs[level + 1])
        return total

    def numerical_gradient(func, params):
        return (
            np.array([func(params + h) - func(params - h) for h in np.eye(6) / 1e4])
            / 2e-4
        )

    params = np.array([0, 0, 0, 0, -1.0, 1])
    for _ in range(7):
        params -= np.linalg.solve(
            numerical_gradient(lambda x: numerical_gradient(loss, x), params),
            numerical_gradient(loss, params),
        )
    rows, columns = np.nonzero(features)
    sparse = ordinal.SparseRows(
        columns, features[rows, columns], rows.searchsorted(range(121))
    )
    fitted = ordinal.fit_cumulative_link([sparse], levels, 3, prior_stds, 100)
    assert np.concatenate(fitted) == pytest.approx(params, abs=0.01)


def plain_features(text: str) -> Counter:
    words = re.findall("[a-z0-9]+", text.lower())
    shapes = re.sub("[0-9]", "0", re.sub("[A-Z]", "A", re.sub("[a-z]", "a", text)))
    counts = Counter(words)
    counts.update(pair for pair in pairwise(shapes) if pair != ("a", "a"))
    counts.update(
        (size, word[:size]) for size in (4, 6) for word in words if len(word) > size
    )
    values = Counter(
        {key: math.sqrt(n / max(len(words), 1)) for key, n in counts.items()}
    )
    trigrams = list(zip(words, words[1:], words[2:]))
    values[10 * (len(trigrams) - len(set(trigrams))) // max(len(trigrams), 1)] = 1
    return values


def test_feature_hashing_preserves_inner_products():
    texts = [
        "",
        "?!",
        "Buy NOW, buy now, buy now 1000x",
        "understand understood under",
        "Under 9",
    ]
    texts += [generate_text(seed, 25) for seed in range(4)]
    sparse = quality.extract_text_features(pa.array(texts))
    dense = np.zeros((len(texts), 2**20))
    for row, (start, end) in zip(dense, pairwise(sparse.bounds)):
        row[sparse.columns[start:end]] = sparse.values[start:end]
    unhashed = list(map(plain_features, texts))
    inner_products = [
        [sum(a[key] * b[key] for key in a) for b in unhashed] for a in unhashed
    ]
    assert dense @ dense.T == pytest.approx(np.array(inner_products), rel=1e-5)


def test_calibration_reduces_held_out_log_loss():
    """Only one feature is informative, and noise features outnumber the training rows."""
    rng = np.random.default_rng(2)
    features = rng.normal(size=(3200, 300))
    levels = np.searchsorted(
        [-4, -2], 4 * features[:, 0] + rng.logistic(size=len(features))
    )
    batches = list(map(dense_rows, np.split(features[:200], 4)))
    folds = np.arange(200) // 50

    def fit(batches, levels):
        return ordinal.fit_cumulative_link(batches, levels, 3, np.full(300, 3.0), 100)

    def held_out_log_loss(weights, thresholds):
        top_level_probs = ordinal.sigmoid(features[200:] @ weights - thresholds[-1])
        return -np.log(
            np.where(levels[200:] == 2, top_level_probs, 1 - top_level_probs)
        ).mean()

    uncalibrated = fit(batches, levels[:200])
    calibrated = ordinal.fit_calibrated(fit, batches, levels[:200], folds)
    assert held_out_log_loss(*calibrated) < 0.8 * held_out_log_loss(*uncalibrated)
    assert np.diff(calibrated[1]) > 0


def test_features_are_independent_of_other_rows_in_batch():
    texts = ["A!", "", "b c b c b c", generate_text(1, 30)]
    weights = np.random.default_rng(0).random(2**20)
    per_row_scores = [
        quality.extract_text_features(pa.array([text])).times(weights)[0]
        for text in texts
    ]
    assert quality.extract_text_features(pa.array(texts)).times(
        weights
    ) == pytest.approx(per_row_scores)


def test_maps_labels_to_grades(spark):
    cases = {
        (0, 1): 0,
        (0, None): 0,
        (1, 1): 1,
        (None, 1): 1,
        (1, 0): 2,
        (1, None): None,
    }
    labels = make_df(spark, LABELS.schema, [(n, *case) for n, case in enumerate(cases)])
    assert collect_sorted_rows(quality.grades_from_labels(labels)) == list(
        enumerate(cases.values())
    )


def test_predicts_grades_of_unseen_texts(spark, model):
    documents = corpus(spark, [(seed, graded_text(seed)) for seed in range(300, 450)])
    for seed, expected_grade, tail_prob, keep in quality.grade_documents(
        documents, model
    ).collect():
        assert round(expected_grade) == seed % 3
        assert keep == (tail_prob >= 0.5) == (seed % 3 == quality.GOOD)
    selected_df = quality.select_documents(documents, model, min_grade=quality.TOXIC)
    assert selected_df.columns == documents.columns
    assert [row[0] for row in collect_sorted_rows(selected_df)] == [
        seed for seed in range(300, 450) if seed % 3
    ]


def test_grading_handles_edge_case_rows(spark, model):
    graded_rows = collect_sorted_rows(
        quality.grade_documents(corpus(spark, EDGE_CASE_ROWS), model)
    )
    assert len(graded_rows) == len(EDGE_CASE_ROWS)
    assert all(
        0 <= grade <= 2 and 0 <= tail_prob <= 1
        for _, grade, tail_prob, _ in graded_rows
    )
    assert len({row[1:] for row in graded_rows if row[0] in (1, 2)}) == 1
    assert quality.grade_documents(corpus(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("ratings", "grades"),
    [
        ([], [quality.GOOD]),
        ([(5, 0), (5, 0), (None, 1), (6, None), (404, 2)], [0]),
        ([(1, 0), (6, 3), (6, 5), (7, 5)], [0, 3, 5]),
    ],
)
def test_training_handles_edge_case_ratings(spark, ratings, grades):
    trained_model = quality.train_quality_model(
        corpus(spark, EDGE_CASE_ROWS), make_df(spark, RATINGS_SCHEMA, ratings)
    )
    (expected_grade,), (tail_prob,) = trained_model.predict(
        pa.array(["any text"]), min(grades)
    )
    assert trained_model.grades.tolist() == grades
    assert min(grades) <= expected_grade <= max(grades) and tail_prob == 1


@pytest.mark.parametrize("bound", [{"max_examples": 10}, {"max_features": 20}])
def test_training_sample_respects_size_limits(spark, bound):
    ratings = make_df(spark, RATINGS_SCHEMA, [(n, n) for n in range(50)])
    documents = corpus(spark, [(n, "word") for n in range(50)])
    assert (
        len(
            quality.train_quality_model(documents, ratings, max_steps=1, **bound).grades
        )
        == 10
    )


def test_training_ignores_ratings_without_matching_documents(spark, model):
    documents = corpus(spark, [(seed, graded_text(seed)) for seed in range(300)])
    ratings = spark.range(10 * quality.MAX_EXAMPLES).selectExpr(
        "id doc_id", "int(id % 3) grade"
    )
    trained_model = quality.train_quality_model(documents, ratings)
    assert np.allclose(trained_model.weights, model.weights)
    assert np.allclose(trained_model.thresholds, model.thresholds)


@pytest.mark.parametrize("rare", [-1, 1, 3], ids=["lowest", "middle", "highest"])
def test_fits_threshold_for_grade_with_single_example(spark, rare):
    seeds = [seed for seed in range(150) if seed % 3 != quality.TOXIC]
    documents = corpus(spark, [(seed, graded_text(seed)) for seed in [*seeds, 1]])
    ratings = make_df(
        spark, RATINGS_SCHEMA, [*((seed, seed % 3) for seed in seeds), (1, rare)]
    )
    trained_model = quality.train_quality_model(documents, ratings)
    assert (
        trained_model.grades.tolist() == sorted([0, 2, rare])
        and np.diff(trained_model.thresholds) > 0
    )
    _, (junk_tail_prob, good_tail_prob) = trained_model.predict(
        pa.array(map(graded_text, [300, 302])), quality.GOOD
    )
    assert junk_tail_prob < 0.5 < good_tail_prob


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    data_dir = os.path.join(os.path.dirname(sample_dir), "sf0.1")
    documents = CORPUS.load(spark, data_dir)
    ratings = quality.grades_from_labels(LABELS.load(spark, data_dir))
    is_held_out = "doc_id % 4 = 0"
    trained_model = quality.train_quality_model(
        documents, ratings.filter(f"NOT {is_held_out}")
    )
    graded_df = quality.grade_documents(
        documents.filter(is_held_out), trained_model
    ).join(ratings, "doc_id")
    keep_rates = dict(
        graded_df.groupBy("grade").agg(avg(col("keep").cast("int"))).collect()
    )
    assert (
        keep_rates[quality.JUNK] < 0.05
        and keep_rates[quality.TOXIC] < 0.15
        and keep_rates[quality.GOOD] > 0.98
    )
