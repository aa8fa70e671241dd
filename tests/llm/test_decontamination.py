import random
from collections import Counter
from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    corpus,
    apply_random_edits,
    sort_rows,
    generate_text,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows
from tillhouse.llm import leak_search, queries
from tillhouse.llm.decontamination import (
    MAX_BROADCAST_BYTES,
    drop_contaminated,
    find_leaks,
)
from tillhouse.llm.hamming import HammingIndex
from tillhouse.llm.leak_search import (
    BenchmarkIndex,
    WeightedShingles,
    compute_hamming_radius,
)
from tillhouse.llm.tables import BENCHMARK, CORPUS

BENCHMARK_ITEMS = [
    generate_text(100 + i, length) for i, length in enumerate([14, 25, 25, 40, 60])
]


def benchmark(spark, rows=None):
    return make_df(
        spark, BENCHMARK.schema, enumerate(BENCHMARK_ITEMS) if rows is None else rows
    )


@cache
def shingles_of(text: str, width: int) -> list[tuple[int, int]]:
    shingles = WeightedShingles.of(pa.array([text]), width)
    return list(zip(shingles.hashes.tolist(), shingles.weights.tolist()))


def compute_simhash(shingles: list[tuple[int, int]]) -> np.ndarray:
    hashes, weights = np.array(shingles, np.uint64).T
    bits = (hashes[:, None] >> np.arange(64, dtype=np.uint64) & 1).astype(int)
    return weights.astype(int) @ (2 * bits - 1) > 0


def find_best_window(
    text: str, item: str, radius: int, threshold: float
) -> tuple | None:
    """Find the best match by brute force, checking each window's SimHash and weighted Jaccard."""
    width = min(len(item.split()), 3)
    doc_shingles = shingles_of(text, width)
    item_shingles = shingles_of(item, width)
    matches = []
    for start in range(max(len(doc_shingles) - len(item_shingles), 0) + 1):
        window = doc_shingles[start : start + len(item_shingles)]
        if (
            window
            and (compute_simhash(window) != compute_simhash(item_shingles)).sum()
            <= radius
        ):
            multisets = Counter(window) & Counter(item_shingles), Counter(
                window
            ) | Counter(item_shingles)
            intersection, union = (
                sum(weight for _, weight in multiset.elements())
                for multiset in multisets
            )
            matches += [(intersection / union, -start)] * (
                intersection / union >= threshold
            )
    return (max(matches)[0], -max(matches)[1]) if matches else None


@pytest.mark.parametrize("radius", [0, 7, 8, 15, 20, 23])
def test_hamming_index_finds_all_matches_within_radius(radius):
    rng = random.Random(radius)
    indexed_hashes = [rng.getrandbits(64) for _ in range(50)] * 2
    flip_masks = (
        sum(1 << bit for bit in rng.sample(range(64), n % 24)) for n in range(500)
    )
    probes = [rng.choice(indexed_hashes) ^ mask for mask in flip_masks]
    index = HammingIndex(
        np.array(indexed_hashes, np.uint64), np.arange(len(indexed_hashes)) % 2, radius
    )
    matches = index.search(np.array(probes, np.uint64), np.arange(len(probes)) % 2)
    assert list(zip(*matches)) == [
        (i, j)
        for i, probe in enumerate(probes)
        for j, candidate in enumerate(indexed_hashes)
        if i % 2 == j % 2 and (probe ^ candidate).bit_count() <= radius
    ]


@pytest.mark.parametrize(("radius", "threshold"), [(15, 0.6), (9, 0.8), (23, 0.3)])
def test_search_matches_brute_force(monkeypatch, radius, threshold):
    monkeypatch.setattr(leak_search, "_SLAB_CELLS", 1000)
    shared_prefix_items = [
        f"{generate_text(50, 12)} {generate_text(60 + n, n)}" for n in range(11)
    ]
    items = [
        *BENCHMARK_ITEMS,
        *shared_prefix_items,
        "so so so so so so tu tu tu so so so",
        "so so",
        "tu",
    ]
    texts = [
        f"{generate_text(seed, seed % 3 * 20)} {apply_random_edits(item, seed % 5, seed)} {generate_text(-seed, seed % 2 * 9)}"
        for seed, item in enumerate(items[:-2] * 3)
    ] + [
        f"{BENCHMARK_ITEMS[0]} {BENCHMARK_ITEMS[1]} {BENCHMARK_ITEMS[0]}",
        "so " * 40,
        "",
        "tu",
        generate_text(50, 11),
    ]
    matches = BenchmarkIndex(pa.array(items), 3, radius, threshold).search(
        pa.array(texts)
    )
    expected = [
        (text_index, item_index, *best_match)
        for text_index, text in enumerate(texts)
        for item_index, item in enumerate(items)
        if (best_match := find_best_window(text, item, radius, threshold))
    ]
    assert list(zip(*matches)) == expected
    assert len(expected) > 10


def test_varied_item_lengths_need_about_one_probe_per_leak(monkeypatch):
    """Every shingle in these texts also occurs in some item, as it would with a large benchmark."""
    rng = random.Random(0)
    words = [f"word{i}" for i in range(20)]
    items = [" ".join(rng.choices(words, k=size)) for size in range(20, 320)]
    texts = [" ".join([*rng.choices(words, k=2000), item]) for item in items[::30]]
    index = BenchmarkIndex(pa.array(items), 3, None, 0.6)
    original_search = HammingIndex.search
    probe_counts = []

    def search_spy(self, probes, groups):
        probe_counts.append(len(probes))
        return original_search(self, probes, groups)

    monkeypatch.setattr(HammingIndex, "search", search_spy)
    assert index.search(pa.array(texts))[1].tolist() == list(range(0, 300, 30))
    assert sum(probe_counts) < 2 * len(texts)


def test_radius_increases_as_threshold_decreases():
    assert [compute_hamming_radius(threshold) for threshold in (1.0, 0.8, 0.6)] == [
        0,
        17,
        23,
    ]


@pytest.mark.parametrize("threshold", [0.45, 0.6, 0.8])
def test_default_radius_has_high_recall_on_edited_items(threshold):
    texts = [
        f"{generate_text(seed, 9)} {apply_random_edits(item, 1 + seed % 4, seed)} {generate_text(1000 + seed, 9)}"
        for seed, item in enumerate(BENCHMARK_ITEMS * 120)
    ]
    n_within_radius, n_total = (
        len(
            BenchmarkIndex(pa.array(BENCHMARK_ITEMS), 3, radius, threshold).search(
                pa.array(texts)
            )[0]
        )
        for radius in (None, 64)
    )
    assert n_within_radius >= 0.99 * n_total > 50


def test_finds_leaks_regardless_of_position_and_case(spark):
    docs_df = corpus(
        spark,
        [
            (1, f"{generate_text(1, 200_000)} {BENCHMARK_ITEMS[0]}"),
            (2, BENCHMARK_ITEMS[1].upper().replace(" ", ",\n")),
            (
                3,
                f"{generate_text(3, 10)} {apply_random_edits(BENCHMARK_ITEMS[4], 2, 3)} {generate_text(4, 10)}",
            ),
            (4, generate_text(5, 500)),
            (None, BENCHMARK_ITEMS[2]),
            (None, BENCHMARK_ITEMS[2]),
        ],
    )
    leaks_df = find_leaks(docs_df, benchmark(spark))
    *exact_matches, fuzzy_match = collect_sorted_rows(leaks_df)
    assert exact_matches == [(None, 2, 1.0, 0)] * 2 + [
        (1, 0, 1.0, 200_000),
        (2, 1, 1.0, 0),
    ]
    assert fuzzy_match[:2] == (3, 4) and 0.6 < fuzzy_match[2] < 1
    assert "Exchange" not in get_physical_plan(leaks_df)
    joined_df = find_leaks(docs_df, benchmark(spark), max_broadcast_bytes=400)
    assert "Join" in get_physical_plan(joined_df) and collect_sorted_rows(
        joined_df
    ) == [*exact_matches, fuzzy_match]


@pytest.mark.parametrize("limit", [MAX_BROADCAST_BYTES, 0], ids=["broadcast", "joined"])
def test_keeps_edge_case_documents_and_detects_edge_case_items(spark, limit):
    leaked_rows = [
        (50, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (52, "Two, words"),
        (53, "it is Mumbai"),
    ]
    docs_df = corpus(spark, [*EDGE_CASE_ROWS, *leaked_rows])
    edge_case_items = [
        (0, BENCHMARK_ITEMS[0]),
        (0, BENCHMARK_ITEMS[0]),
        (None, BENCHMARK_ITEMS[1]),
        (2, None),
        (3, ""),
        (4, "?!"),
    ]
    items_df = benchmark(spark, [*edge_case_items, (5, "two words"), (6, "mumbai")])
    assert collect_sorted_rows(
        find_leaks(docs_df, items_df, max_broadcast_bytes=limit)
    ) == [
        (None, None, 1.0, 0),
        (50, 0, 1.0, 0),
        (52, 5, 1.0, 0),
        (53, 6, 1.0, 2),
    ]
    clean_df = drop_contaminated(docs_df, items_df, max_broadcast_bytes=limit)
    assert clean_df.columns == docs_df.columns
    assert collect_sorted_rows(clean_df.select("doc_id", "text")) == sort_rows(
        EDGE_CASE_ROWS
    )


def test_handles_empty_tables(spark):
    assert find_leaks(corpus(spark, []), benchmark(spark)).count() == 0
    assert drop_contaminated(
        corpus(spark, EDGE_CASE_ROWS), benchmark(spark, [])
    ).count() == len(EDGE_CASE_ROWS)


def test_finds_all_verbatim_leaks_in_sample_corpus(spark, sample_dir):
    items = BENCHMARK.load(spark, sample_dir).collect()
    exact_matches = {
        (document.doc_id, item.item_id)
        for document in CORPUS.load(spark, sample_dir).collect()
        for item in items
        if item.text in document.text
    }
    assert exact_matches <= {
        row[:2] for row in queries.benchmark_leaks(spark, sample_dir).collect()
    }
