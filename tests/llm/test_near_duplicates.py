import random
from collections import Counter
from itertools import combinations, permutations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import alignment, near_duplicates, order_minhash
from tillhouse.llm.components import connected_components
from tillhouse.llm.near_duplicates import (
    NearDuplicateMatcher,
    drop_near_duplicates,
    duplicate_classes,
)

SEQUENCE_STRATEGY = st.lists(st.integers(0, 2), max_size=40)


def edit_distance(first: list, second: list) -> int:
    offsets = np.arange(len(second) + 1)
    second = np.array(second)
    row = offsets
    for i, symbol in enumerate(first, start=1):
        row = np.append(i, np.minimum(row[1:] + 1, row[:-1] + (second != symbol)))
        row = np.minimum.accumulate(row - offsets) + offsets
    return row[-1]


def compute_component_roots(nodes, edges) -> dict:
    roots = {node: node for node in nodes}
    for edge in edges:
        new_root, old_root = sorted(roots[node] for node in edge)
        roots = {
            node: new_root if root == old_root else root for node, root in roots.items()
        }
    return roots


def is_covered(words: list[str], other_words: list[str]) -> bool:
    shingles = {tuple(other_words[i : i + 5]) for i in range(len(other_words) - 4)}
    starts = [i for i in range(len(words) - 4) if tuple(words[i : i + 5]) in shingles]
    return 5 * len({i + offset for i in starts for offset in range(5)}) >= 4 * len(
        words
    )


def brute_force_clusters(
    texts: list[str], shares_sketch=lambda *pair: True
) -> list[tuple]:
    edges = [
        (i, j)
        for (i, first), (j, second) in combinations(enumerate(map(str.split, texts)), 2)
        if is_covered(first, second)
        and is_covered(second, first)
        and shares_sketch(i, j)
        and 5 * edit_distance(first, second) <= max(len(first), len(second))
    ]
    roots = compute_component_roots(range(len(texts)), edges)
    return [(node, root, Counter(roots.values())[root]) for node, root in roots.items()]


def compute_sketches(texts: list[str], **settings) -> list[list[int]]:
    return NearDuplicateMatcher(**settings).sketch(pa.array(texts))[0].to_pylist()


@given(SEQUENCE_STRATEGY, SEQUENCE_STRATEGY, st.integers(0, 30), st.integers(1, 9))
def test_banded_edit_distance_is_exact_within_band(
    first, second, band_width, strip_size
):
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(alignment, "_STRIP", strip_size)
        actual = alignment.banded_edit_distance(first, second, band_width)
        exact = edit_distance(first, second)
    assert actual == exact if exact <= band_width else actual > band_width


@pytest.mark.parametrize(
    ("n_moved", "similar"), [(100, True), (300, True), (301, False)]
)
def test_band_widens_up_to_similarity_threshold(n_moved, similar):
    sequence = np.arange(3000)
    assert alignment.is_similar(sequence, np.roll(sequence, n_moved), 0.8) == similar
    assert alignment.is_similar(sequence, sequence[2 * n_moved :], 0.8) == similar


def test_sketches_are_sensitive_to_order_and_repetition():
    def collision_rate(first: list[int], second: list[int]) -> float:
        bounds = np.array([0, len(first), len(first + second)])
        sketches, _ = order_minhash.sketches(
            np.array(first + second, np.uint64), bounds, 600, 2
        )
        return np.mean(sketches[:600] == sketches[600:])

    kmers = list(range(1, 201))
    assert collision_rate(kmers, kmers) == 1
    assert collision_rate(kmers, kmers[::-1]) == 0
    assert collision_rate(kmers, kmers[100:] + kmers[:100]) == pytest.approx(
        0.5, abs=0.08
    )
    assert collision_rate(kmers, kmers[:160]) == pytest.approx(0.8**2, abs=0.08)
    assert collision_rate(kmers, kmers + [7] * 200) == pytest.approx(0.5**2, abs=0.08)


def test_sketches_are_independent_of_other_rows_in_batch():
    texts = ["one", "", generate_text(1, 6), generate_text(2, 50), "two words"]
    assert compute_sketches(texts) == [compute_sketches([text])[0] for text in texts]


def test_connected_components_handles_chains_stars_and_self_loops(
    spark, many_partitions
):
    rng = random.Random(0)
    chain = rng.sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((999, n) for n in range(100, 400)),
        (500, 500),
        (7, 7),
    ]
    edges += [(rng.randrange(600, 700), rng.randrange(600, 700)) for _ in range(60)]
    roots = compute_component_roots(range(1000), edges)
    components_df = connected_components(
        make_df(spark, "a bigint, b bigint", edges * 2)
    )
    assert collect_sorted_rows(components_df) == [
        (node, root) for node, root in roots.items() if node != root
    ]


def generate_adversarial_texts(max_edits: int) -> list[str]:
    """Generate variants of one text, a chain of successive edits, partial overlaps and unrelated texts."""
    texts = [
        apply_random_edits(generate_text(1, 150), seed % max_edits, seed)
        for seed in range(60)
    ] + [generate_text(2, 120)]
    for seed in range(30):
        texts.append(apply_random_edits(texts[-1], 3, 100 + seed))
    texts += [
        f"{generate_text(3, 70)} {generate_text(200 + seed, 12 + seed % 20)}"
        for seed in range(40)
    ]
    texts += [generate_text(300 + seed, 80) for seed in range(20)]
    random.Random(0).shuffle(texts)
    return texts


def test_clusters_match_brute_force(spark):
    texts = generate_adversarial_texts(max_edits=15)
    clusters_df = duplicate_classes(corpus(spark, enumerate(texts)))
    assert collect_sorted_rows(clusters_df) == brute_force_clusters(texts)


def test_clusters_all_matching_pairs_within_bucket(
    spark, configure, many_partitions, monkeypatch
):
    """A single weak sketch produces large, mixed buckets where pivot comparisons resolve few pairs."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    monkeypatch.setattr(near_duplicates, "TILE_WORDS", 600)
    monkeypatch.setattr(near_duplicates, "RANGE_KMERS", 500)
    texts = generate_adversarial_texts(max_edits=40)
    weak_settings = {"n_sketches": 1, "kmers_per_sketch": 1}
    sketches = compute_sketches(texts, **weak_settings)
    expected = brute_force_clusters(texts, lambda i, j: sketches[i] == sketches[j])
    assert (
        collect_sorted_rows(
            duplicate_classes(corpus(spark, enumerate(texts)), **weak_settings)
        )
        == expected
    )


def test_matches_word_substitutions_but_not_swapped_halves(spark):
    rows = []
    for seed in range(100):
        words = generate_text(seed, 200).split()
        edited_words = [
            f"new{position}" if position % 12 == 11 else word
            for position, word in enumerate(words)
        ]
        variants = words, edited_words, words[100:] + words[:100]
        rows += [
            (3 * seed + i, " ".join(variant)) for i, variant in enumerate(variants)
        ]
    duplicates = (
        duplicate_classes(corpus(spark, rows)).filter("doc_id != class_id").collect()
    )
    assert len(duplicates) >= 90
    assert all(
        row.doc_id - 1 == row.class_id == row.doc_id // 3 * 3 for row in duplicates
    )


def test_clustering_handles_edge_case_rows(spark):
    long_near_duplicate = (10, apply_random_edits(generate_text(0, 60_000), 40, 1))
    clusters_df = duplicate_classes(
        corpus(spark, [*EDGE_CASE_ROWS, long_near_duplicate, (11, "WORD!")])
    )
    singletons = [(doc_id, doc_id, 1) for doc_id in (None, -8, 3, 4, 7, 7, 9)]
    empty_text_cluster = [(doc_id, 1, 3) for doc_id in (None, 1, 2)]
    pairs = [(5, 5, 2), (11, 5, 2), (6, 6, 2), (6, 6, 2), (10, 10, 2), (2**62, 10, 2)]
    assert collect_sorted_rows(clusters_df) == sort_rows(
        singletons + empty_text_cluster + pairs
    )


def test_dedup_keeps_one_row_per_cluster(spark):
    documents = corpus(
        spark,
        [
            *EDGE_CASE_ROWS,
            (5, "Word"),
            *((n, generate_text(1, 30)) for n in range(20, 50)),
        ],
    )
    deduped_df = drop_near_duplicates(documents)
    assert deduped_df.columns == documents.columns
    assert [row[0] for row in collect_sorted_rows(deduped_df)] == [
        None,
        -8,
        1,
        3,
        4,
        5,
        6,
        7,
        7,
        9,
        20,
        2**62,
    ]


def test_dedup_tie_break_is_independent_of_row_order(spark):
    orderings = enumerate(permutations(["de", "en", None]))
    rows = [
        (doc_id, generate_text(doc_id, 9), lang)
        for doc_id, ordering in orderings
        for lang in ordering
    ]
    assert (
        collect_sorted_rows(drop_near_duplicates(corpus(spark, rows)).select("lang"))
        == [("de",)] * 6
    )


def test_empty_corpus_returns_no_clusters(spark):
    assert duplicate_classes(corpus(spark, [])).count() == 0
