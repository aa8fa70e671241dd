import math
import random
import zlib
from collections import Counter
from functools import partial
from itertools import pairwise

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, sort_rows
from tests.support import make_arrow_table, collect_sorted_rows
from tillhouse.llm import count_shuffle, queries, word_classes
from tillhouse.llm.arrays import unpack
from tillhouse.llm.duckdb_sql import UNIGRAM_SCORES
from tillhouse.llm.language_model import (
    score_documents,
    score_with_held_out,
    train_language_model,
)
from tillhouse.llm.tables import CORPUS

ARTICLES = ["the", "a", "some"]
NOUNS = ["cat", "dog", "bird", "fox", "owl", "bee"]
VERBS = ["sees", "likes", "fears", "hears"]


def generate_sentences(seed: int, n_sentences: int) -> str:
    """Generate article-noun-verb sentences. A few nouns are rare words with a shared suffix."""
    rng = random.Random(seed)
    nouns = [*NOUNS * 3, f"n{seed}ling"]
    return " ".join(map(rng.choice, [ARTICLES, nouns, VERBS] * n_sentences))


TRAINING_TEXTS = [generate_sentences(seed, 20) for seed in range(60)]


@pytest.fixture(scope="module")
def model(spark):
    documents = corpus(spark, enumerate(TRAINING_TEXTS))
    return train_language_model(
        documents, n_classes=4, n_endings=8, max_broadcast_words=100
    )


def assert_base_scores_match_sql(scored_df, rows):
    flagged_rows = [
        (*row, row[0] is not None and zlib.crc32(b"%d" % row[0]) % 7 == 2)
        for row in rows
    ]
    table = make_arrow_table(
        "doc_id bigint, text string, held_out boolean", flagged_rows
    )
    connection = duckdb.connect().register("documents", table)
    expected = sort_rows(connection.sql(UNIGRAM_SCORES).fetchall())
    actual = collect_sorted_rows(scored_df)
    assert [row[:6] for row in actual] == [
        (*row[:5], pytest.approx(row[5])) for row in expected
    ]
    assert all(-math.inf < row[6] < 0 for row in actual)


def test_exchange_clustering_recovers_parts_of_speech(model):
    groups = ARTICLES, [*NOUNS, "n3ling", "unseenling"], VERBS
    classes = (tuple(set(model.classes_of(words))) for words in groups)
    assert sorted(classes) == [(1,), (2,), (3,)]


def test_clusters_words_by_context_regardless_of_frequency_rank(spark):
    # The synthetic nouns and verbs share a suffix, so only context distinguishes them.
    texts = [
        text for n in range(3000) for text in (f"the {n}ning is", f"to {n}ving it")
    ]
    trained_model = train_language_model(corpus(spark, enumerate(texts * 5)))
    noun_classes, verb_classes = (
        trained_model.classes_of([f"{n}{pos_tag}ing" for n in range(3000)])
        for pos_tag in "nv"
    )
    assert set(noun_classes).isdisjoint(verb_classes)


def test_sweep_with_conflicting_moves_retries_with_fewer_moves(spark):
    documents = corpus(
        spark, enumerate([f"the n{n}ing v{n}ing" for n in range(3000)] * 5)
    )
    models = (
        train_language_model(documents, n_classes=4, max_sweeps=n) for n in (0, 1)
    )
    initial_likelihood, final_likelihood = (
        word_classes.log_likelihood(lm.bigrams.transitions) for lm in models
    )
    assert final_likelihood > initial_likelihood


def test_scores_are_independent_of_shard_size_and_broadcast_limits(
    spark, model, monkeypatch
):
    monkeypatch.setattr(word_classes, "_SHARD_TOKENS", 500)
    documents = corpus(spark, enumerate(TRAINING_TEXTS))
    limits = {"max_broadcast_words": 2, "max_broadcast_classes": 12}
    sharded_model = train_language_model(documents, n_classes=4, n_endings=8, **limits)
    assert np.array_equal(sharded_model.bigrams.transitions, model.bigrams.transitions)
    expected = collect_sorted_rows(score_documents(documents, model))
    assert collect_sorted_rows(score_documents(documents, sharded_model)) == list(
        map(pytest.approx, expected)
    )


def test_find_best_classes_matches_brute_force_maximum_likelihood():
    rng = np.random.default_rng(0)
    n_units = 30
    n_classes = 5
    bigrams = list(pairwise([0, *(rng.zipf(1.3, 600) % n_units), 0]))
    classes = np.append(0, rng.integers(1, n_classes, n_units - 1))
    contexts = [(first, classes[second]) for first, second in bigrams]
    contexts += [(second, n_classes + classes[first]) for first, second in bigrams]

    def log_likelihood_after_move(moved_unit: int, target_class: int) -> float:
        pairs = [
            (target_class if unit == moved_unit else classes[unit], context)
            for unit, context in contexts
        ]
        class_counts = Counter(class_id for class_id, _ in pairs)
        return sum(
            n * math.log(n / class_counts[class_id])
            for (class_id, _), n in Counter(pairs).items()
        )

    profiles = np.zeros((n_units, 2 * n_classes))
    np.add.at(profiles, tuple(zip(*contexts)), 1)
    actual = word_classes.find_best_classes(
        profiles, classes, profiles.T @ np.eye(n_classes)[classes]
    )
    expected = [
        max(range(1, n_classes), key=partial(log_likelihood_after_move, u))
        for u in range(1, n_units)
    ]
    assert actual.tolist() == [word_classes.BOUNDARY, *expected]


def test_find_best_classes_breaks_ties_by_lowest_class_id():
    profiles = np.array([[2.0, 0, 0, 0, 2, 0, 0, 0]] * 4)
    classes = np.array([1, 2, 3, 3])
    assert (
        word_classes.find_best_classes(
            profiles, classes, profiles.T @ np.eye(4)[classes]
        )[-1]
        == 1
    )


def test_shards_stay_balanced_with_skewed_word_frequencies(spark, monkeypatch):
    monkeypatch.setattr(word_classes, "_SHARD_TOKENS", 1000)
    tokens = np.random.default_rng(0).integers(2, 20_000, 30_000)
    tokens[::3], tokens[[0, -1]] = 1, word_classes.BOUNDARY
    units = word_classes.ClusteringUnits(
        n_units=20_000, n_unranked=1, n_broadcast=100, n_tokens=len(tokens)
    )
    shards = word_classes._build_context_shards(
        spark.range(1), lambda rows: (tokens for _ in rows), units
    )
    shard_sizes = [unpack(shard.counts).sum() for shard in shards.collect()]
    assert sum(shard_sizes) == 2 * (len(tokens) - 1) and max(
        shard_sizes
    ) < 1.5 * np.median(shard_sizes)


@pytest.mark.parametrize("n_groups", [1, 7, 100_000])
def test_sums_counts_for_any_number_of_groups(spark, n_groups):
    def count_keys(batches):
        for batch in batches:
            keys, counts = np.unique(batch["id"].to_numpy() % 60, return_counts=True)
            yield 2**keys - 1, counts << keys // 2

    def finalize_group(group, keys, totals):
        return np.full(len(keys), group), keys, totals

    input_df = spark.range(0, 600, 1, 4)
    schema = "group int, key bigint, total bigint"
    result_df = count_shuffle.sum_counts_by_group(
        input_df, count_keys, lambda keys: keys % n_groups, finalize_group, schema
    )
    totals = {2**n - 1: 10 << n // 2 for n in range(60)}
    assert collect_sorted_rows(result_df) == sorted(
        (key % n_groups, key, total) for key, total in totals.items()
    )


def test_scores_match_reference_formula(spark, model):
    def get_class_sequence(text: str) -> list[int]:
        return [0, *model.classes_of(text.split()), 0]

    word_counts = Counter(" ".join(TRAINING_TEXTS).split())
    bigram_counts = Counter(
        pair for text in TRAINING_TEXTS for pair in pairwise(get_class_sequence(text))
    )
    class_counts = Counter(next_class for _, next_class in bigram_counts.elements())

    def compute_reference_score(text: str) -> float:
        total = 0
        for (prev_class, next_class), word in zip(
            pairwise(get_class_sequence(text)), [*text.split(), None]
        ):
            prior = (class_counts[next_class] + 1) / (class_counts.total() + 4)
            total += math.log10(
                (bigram_counts[prev_class, next_class] + 4 * prior)
                / (class_counts[prev_class] + 4)
            )
            total += (
                math.log10(max(word_counts[word], 1) / (class_counts[next_class] + 1))
                if word
                else 0
            )
        return total

    texts = [
        *TRAINING_TEXTS[:5],
        generate_sentences(99, 5),
        "owl owl unseen n1ling n1ling",
        "",
    ]
    scored_df = score_documents(corpus(spark, enumerate(texts)), model).select(
        "doc_id", "score"
    )
    assert [score for _, score in collect_sorted_rows(scored_df)] == pytest.approx(
        list(map(compute_reference_score, texts))
    )


def test_unseen_text_scores_better_in_order_than_shuffled(spark, model):
    words = generate_sentences(100, 30).split()
    texts = [" ".join(words), " ".join(random.Random(0).sample(words, len(words)))]
    fluent, shuffled = sorted(
        score_documents(corpus(spark, enumerate(texts)), model).collect()
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < fluent.score
    assert fluent.perplexity < 7 < 30 < shuffled.perplexity


@pytest.mark.parametrize(
    "rows", [EDGE_CASE_ROWS, [(1, None)], []], ids=["odd", "no words", "empty"]
)
def test_edge_case_scores_match_sql(spark, rows):
    assert_base_scores_match_sql(score_with_held_out(corpus(spark, rows)), rows)


def test_model_trained_on_empty_corpus_gives_uniform_probabilities(spark):
    empty_model = train_language_model(corpus(spark, []), n_classes=10)
    scored_df = score_documents(corpus(spark, [(1, "two words")]), empty_model)
    assert tuple(scored_df.first()) == pytest.approx((1, 3, 0, 0, 0, -3, 10))


def test_sample_corpus_scores_match_sql(spark, sample_dir):
    rows = collect_sorted_rows(CORPUS.load(spark, sample_dir).select("doc_id", "text"))
    assert_base_scores_match_sql(queries.language_model_scores(spark, sample_dir), rows)
