import re
import zlib
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import collect_sorted_rows
from tillhouse.llm import language_id, queries
from tillhouse.llm.tables import CORPUS

# Ten synthetic languages, so the language bitmasks need more than one byte.
SYLLABLES = {
    f"l{index}": [consonant + vowel for consonant in consonants for vowel in "aeiou"]
    for index, consonants in enumerate(
        "bcd fgh jkl mnp qrs tvw xyz бвг βγδ 山川田".split()
    )
}


@pytest.fixture(scope="module")
def filters(spark):
    rows = [
        (0, generate_text(0, 3000, syllables), lang)
        for lang, syllables in SYLLABLES.items()
    ]
    foreign_quote_row = (1, generate_text(1, 100, SYLLABLES["l1"]), "l0")
    return language_id.learn_languages(
        corpus(spark, [*rows, foreign_quote_row, (2, "unlabelled", None)])
    )


def test_predicts_language_of_unseen_texts(spark, filters):
    languages = list(SYLLABLES) * 3
    rows = [
        (n, generate_text(10 + n, 6, SYLLABLES[lang]).upper(), "l0")
        for n, lang in enumerate(languages)
    ]
    predictions = collect_sorted_rows(
        language_id.predict_languages(corpus(spark, rows), filters)
    )
    assert [lang for _, lang, _ in predictions] == languages
    assert all(0.9 < score <= 1 for *_, score in predictions)


def test_prediction_uses_full_text(filters):
    text = f"{generate_text(1, 20_000, SYLLABLES['l2'])} {generate_text(2, 60_000, SYLLABLES['l3'])}"
    languages, scores = filters.predict(pa.array([text]))
    assert (languages[0].as_py(), scores[0]) == ("l3", pytest.approx(0.75, abs=0.02))


def extract_ngrams(text: str) -> list[bytes]:
    padded = " ".join(["", *re.findall(r"[^\W\d_]+", text.casefold()), ""]).encode()
    return [
        padded[start : start + size]
        for size in (3, 5)
        for start in range(len(padded) - size + 1)
    ]


@pytest.mark.parametrize(("max_bytes", "tolerance"), [(2**20, 0.01), (2**12, 0.12)])
def test_filters_approximate_exact_ngram_sets(spark, max_bytes, tolerance):
    def generate_mixed_text(seed: int, n_words: int) -> str:
        return generate_text(
            seed, n_words, 4 * SYLLABLES[f"l{seed % 3}"] + SYLLABLES[f"l{seed % 3 + 1}"]
        )

    rows = [
        (i, f"{generate_mixed_text(i, 3000 - 500 * i)}, Ünique{'xyz'[i]}!", f"l{i}")
        for i in range(3)
    ]
    counts = [Counter(extract_ngrams(text)) for _, text, _ in rows]
    profiles = [
        Counter(dict(zip(c, np.array([*c.values()]) / c.total()))) for c in counts
    ]

    def compute_exact_hit_rates(text: str, profile: Counter) -> list[float]:
        thresholds = (
            (ngram, max(1e-3, *(freqs[ngram] / 5 for freqs in profiles)))
            for ngram in extract_ngrams(text)
        )
        return np.mean(
            [
                (profile[ngram] > 0, profile[ngram] >= min_freq)
                for ngram, min_freq in thresholds
            ],
            axis=0,
        )

    texts = [text for _, text, _ in rows] + [
        generate_mixed_text(seed, 300) for seed in range(3, 9)
    ]
    exact_rates = np.array(
        [
            [compute_exact_hit_rates(text, profile) for profile in profiles]
            for text in texts
        ]
    )
    model = language_id.learn_languages(corpus(spark, rows), 1e-3, max_bytes)
    assert model.languages == ["l0", "l1", "l2"] and model.masks.nbytes <= max_bytes
    assert (model.hit_rates(pa.array(texts)) >= exact_rates - 1e-12).all()
    assert (
        model.shares(pa.array(texts)).argmax(1).tolist()
        == exact_rates.mean(2).argmax(1).tolist()
    )
    weights = 1 - model.false_positive_rates.max(axis=0)
    expected = np.average(exact_rates, axis=2, weights=weights)
    assert model.shares(pa.array(texts)) == pytest.approx(expected, abs=tolerance)


def test_distinguishes_hundreds_of_languages(spark):
    words = ["".join(letters) for letters in product("abcdefghi", repeat=3)]
    model = language_id.learn_languages(
        corpus(spark, [(0, word, word) for word in words])
    )
    assert model.predict(pa.array(words))[0].to_pylist() == words


def test_corrects_for_false_positives_in_saturated_filter():
    masks = 3 * (np.random.default_rng(0).random((1, 2**20)) < 0.8).astype(np.uint8)
    saturated_filters = language_id.LanguageFilters.of(["noise"], masks)
    assert (
        saturated_filters.shares(
            pa.array([generate_text(1, 5000, sum(SYLLABLES.values(), []))])
        ).max()
        < 0.05
    )


def test_prediction_handles_edge_case_rows(spark, filters):
    rows = [*EDGE_CASE_ROWS, (10, "123 456"), (11, "😀 ™")]
    predictions = collect_sorted_rows(
        language_id.predict_languages(corpus(spark, rows), filters)
    )
    assert len(predictions) == len(rows) and all(
        0 <= score <= 1 for *_, score in predictions
    )
    undetermined = [
        (doc_id, score) for doc_id, lang, score in predictions if lang == "und"
    ]
    assert undetermined == [(doc_id, 0) for doc_id in (None, 1, 2, 3, 4, 10, 11)]


def test_tie_break_prefers_language_with_more_training_text(spark):
    rows = [
        (1, "same", "a"),
        (2, "same", "b"),
        (2, "same", "b"),
        (3, "?", "c"),
        (4, None, "d"),
    ]
    model = language_id.learn_languages(corpus(spark, rows))
    assert model.languages == ["b", "a"]
    assert model.predict(pa.array(["same", "ξ"]))[0].to_pylist() == ["b", "b"]


def test_handles_empty_or_unlabelled_corpus(spark):
    assert language_id.identify_languages(corpus(spark, [])).count() == 0
    predictions_df = language_id.identify_languages(
        corpus(spark, [(None, "text", None)])
    )
    assert collect_sorted_rows(predictions_df) == [(None, False, "und", 0)]


def test_held_out_accuracy_on_sample_corpus(spark, sample_dir):
    labels = dict(CORPUS.load(spark, sample_dir).select("doc_id", "lang").collect())
    predictions = (
        queries.language_predictions(spark, sample_dir).filter("held_out").collect()
    )
    assert {row.doc_id for row in predictions} == {
        n for n in labels if zlib.crc32(b"%d" % n) % 5 == 0
    }
    assert np.mean([row.lang_pred == labels[row.doc_id] for row in predictions]) >= 0.95
