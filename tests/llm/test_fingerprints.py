import random
from collections import Counter

import pytest
import xxhash
from pyspark.sql.functions import col

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, generate_text
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillhouse.llm.fingerprints import (
    compare_fingerprints,
    compare_versions,
    fingerprint_documents,
)

TEXT_PAIR_SCHEMA = "doc_id bigint, text string, new string"


def compute_expected_digests(text: str | None) -> set[int]:
    line_counts = Counter(line.strip(" \t\r") for line in (text or "").split("\n"))
    return {
        int.from_bytes(xxhash.xxh64_digest(line.encode(), 42), signed=True) + occurrence
        for line, count in line_counts.items()
        for occurrence in range(count if line else 0)
    }


def changes(old: str | None, new: str | None) -> tuple:
    old = compute_expected_digests(old)
    new = compute_expected_digests(new)
    jaccard = len(old & new) / len(old | new) if old | new else 1
    return sorted(old - new), sorted(new - old), pytest.approx(jaccard)


def generate_text_versions(n_paragraphs: int, n_changed: int) -> tuple[str, str]:
    old = [generate_text(seed, 8) for seed in range(n_paragraphs)]
    new = old[n_changed:] + [
        generate_text(10**6 + seed, 8) for seed in range(n_changed)
    ]
    return "\n".join(old), "\r\n\n".join(random.Random(0).sample(new, len(new)))


def test_peeling_decoder_recovers_exact_paragraph_diff(spark):
    pairs = [
        generate_text_versions(2000, 2),
        generate_text_versions(2000, 900),
        *(generate_text_versions(40, n) for n in range(40)),
    ]
    pairs += [
        ("a\n" * 300, "a\n" * 44),
        (None, None),
        (None, "a"),
        ("a", ""),
        ("a\na\nb", "b\na"),
    ]
    pairs_df = make_df(
        spark, TEXT_PAIR_SCHEMA, [(i, *pair) for i, pair in enumerate(pairs)]
    ).coalesce(2)
    diff_df = compare_versions(pairs_df, ["new"])
    diff_rows = sorted(diff_df.collect())
    assert [
        (row.new_removed, row.new_added, row.new_likeness) for row in diff_rows
    ] == [changes(*pair) for pair in pairs]
    assert (diff_rows[0].new_cells, diff_rows[1].new_cells) == (24, 3072)
    assert "Exchange" not in get_physical_plan(diff_df)


def test_compares_stored_fingerprints_without_source_text(spark):
    pairs = [
        generate_text_versions(500, 3),
        generate_text_versions(500, 0),
        generate_text_versions(500, 200),
    ]
    pairs_df = make_df(
        spark, TEXT_PAIR_SCHEMA, [(i, *pair) for i, pair in enumerate(pairs)]
    ).coalesce(1)
    fingerprints_df = compare_versions(pairs_df, ["new"]).select(
        "doc_id", col("fingerprint").alias("old"), col("new_fingerprint").alias("new")
    )
    fingerprints_df = fingerprints_df.union(
        make_df(spark, TEXT_PAIR_SCHEMA, [(3, None, None)])
    )
    assert collect_sorted_rows(compare_fingerprints(fingerprints_df)) == [
        (0, *changes(*pairs[0])),
        (1, [], [], 1.0),
        (2, None, None, None),
        (3, None, None, None),
    ]


def test_edge_case_rows_have_fixed_length_fingerprints(spark):
    texts = [text for _, text in EDGE_CASE_ROWS]
    fingerprints = [
        fp
        for _, fp in collect_sorted_rows(
            fingerprint_documents(corpus(spark, enumerate(texts)))
        )
    ]
    assert {len(fp) for fp in fingerprints} == {424}
    digest_sets = [frozenset(compute_expected_digests(text)) for text in texts]
    assert (
        len(set(fingerprints))
        == len(set(digest_sets))
        == len(set(zip(fingerprints, digest_sets)))
    )
    assert fingerprint_documents(corpus(spark, EDGE_CASE_ROWS)).count() == len(
        EDGE_CASE_ROWS
    )
    assert fingerprint_documents(corpus(spark, [])).count() == 0
