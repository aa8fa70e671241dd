"""Helpers for building small test corpora. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    row row_key node root digest document sketches words bucket count ids spans score keep grade
    draw start place label tokens held_out n_tokens item_id class_id fingerprint similarity
""".split()

_SYLLABLES = "ba ce di fo gu ha je ki lo mu na pe ri so tu va".split()


def generate_text(seed: int, n_words: int, syllables: list[str] = _SYLLABLES) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    """Return the text after `n_edits` random word replacements, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for i in range(n_edits):
        pos, (n_removed, n_added) = rng.randrange(len(words)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        words[pos : pos + n_removed] = [f"edit{seed}x{i}"] * n_added
    return " ".join(words)


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (4, "?!"),
    (5, "word"),
    (None, "a row without an id"),
    (None, None),
    (6, "The same row twice."),
    (6, "The same row twice."),
    (7, "One id, first text"),
    (7, "One id, second text"),
    (-8, "ΟΔΟΣ İstanbul é é 漢字かな 😀 no break\x00nul\x1cfs\x85nel it's 12,345."),
    (2**62, generate_text(0, 60_000)),
    (9, "x" * 30_000),
]


def corpus(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    """Build a DataFrame from (doc_id, text[, lang]) rows and add all `CONFLICTING_COLUMNS`."""
    padded_rows = [(*row, None)[:3] for row in rows]
    docs_df = make_df(
        spark, "doc_id bigint, text string, lang string", padded_rows
    ).coalesce(partitions)
    return docs_df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMNS})


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
