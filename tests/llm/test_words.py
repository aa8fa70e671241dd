import re
import unicodedata

import numpy as np
import pyarrow as pa
import regex
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, unhex

from tests.llm.corpus import corpus
from tests.support import collect_sorted_rows
from tillhouse.llm.arrays import sizes_to_offsets, count_prior_occurrences, sums
from tillhouse.llm.batches import map_texts
from tillhouse.llm.words import split_normalized_words, split_words

TEXT_LIST_STRATEGY = st.lists(
    st.text("aB1 .\n\x00éß’漢か😀́", max_size=40), min_size=1, max_size=5
)
UNSPACED_SCRIPTS = r"\p{Han}\p{Hiragana}\p{Katakana}"


def group_words_by_text(words) -> list[list[str]]:
    strings = words.strings().to_pylist()
    return [strings[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_split_words_matches_regex(texts):
    sliced = pa.array(["skipped", *texts])[1:]
    assert group_words_by_text(split_words(sliced, r" \n")) == [
        re.findall(r"[^ \n]+", text) for text in texts
    ]


@given(TEXT_LIST_STRATEGY)
@settings(deadline=None)
def test_split_normalized_words_matches_regex(texts):
    word_pattern = regex.compile(
        rf"[{UNSPACED_SCRIPTS}]|[[\p{{L}}\p{{M}}\p{{N}}]--[{UNSPACED_SCRIPTS}]]+",
        regex.V1,
    )
    normalized = (unicodedata.normalize("NFKC", text).casefold() for text in texts)
    assert group_words_by_text(split_normalized_words(pa.array(texts))) == list(
        map(word_pattern.findall, normalized)
    )


@given(st.lists(st.text("ab\x00", min_size=1, max_size=20), min_size=1))
@settings(deadline=None)
def test_word_hashes_are_consistent_and_collision_free(words):
    hashes = split_words(pa.array(words), " ").hashes().tolist()
    assert len(set(zip(words, hashes))) == len(set(words)) == len(set(hashes))


@given(st.lists(st.lists(st.integers(0, 3))))
def test_sums_and_occurrence_counts_are_computed_per_list(lists):
    values = np.array(sum(lists, []), np.uint64)
    offsets = sizes_to_offsets(list(map(len, lists)))
    assert sums(values, offsets).tolist() == list(map(sum, lists))
    expected = [
        items[:index].count(value)
        for items in lists
        for index, value in enumerate(items)
    ]
    assert count_prior_occurrences(values, offsets).tolist() == expected


def test_map_texts_limits_slice_size_without_splitting_texts(spark):
    documents_df = corpus(
        spark, [(n, "x" * 400) for n in range(20)] + [(20, "y" * 5000)], 1
    )

    def get_text_and_slice_sizes(texts):
        return [len(text) for text in texts.to_pylist()], [len(texts)] * len(texts)

    rows = collect_sorted_rows(
        map_texts(
            documents_df,
            get_text_and_slice_sizes,
            "length int, slice_rows int",
            slice_bytes=1000,
        )
    )
    assert [length for _, length, _ in rows] == [400] * 20 + [5000]
    assert max(slice_rows for *_, slice_rows in rows) == 3


def test_invalid_utf8_becomes_replacement_characters(spark):
    # The 0xFF byte is deliberately invalid UTF-8.
    documents_df = corpus(spark, [(1, None)]).withColumn(
        "text", unhex(lit("61FF")).cast("string")
    )
    assert collect_sorted_rows(
        map_texts(documents_df, lambda texts: [texts], "seen string")
    ) == [(1, "a�")]


def test_arrow_batch_size_is_small_unless_overridden(spark):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"

    def get_max_batch_rows(session) -> int:
        texts_df = session.range(0, 100, 1, 1).selectExpr(
            "id doc_id", "repeat('x', 100000) text"
        )
        sizes_df = map_texts(
            texts_df,
            lambda batch: [[len(batch)] * len(batch)],
            "n int",
            slice_bytes=2**30,
        )
        return sizes_df.agg(F.max("n")).first()[0]

    configured_session = spark.newSession()
    configured_session.conf.set(config_key, "32m")
    assert (
        get_max_batch_rows(spark.newSession())
        < 50
        < get_max_batch_rows(configured_session)
    )
