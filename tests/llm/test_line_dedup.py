import random
import re
from collections import defaultdict

import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, sort_rows, generate_text
from tests.support import assert_matches_sql, get_physical_plan, collect_sorted_rows
from tillhouse.llm import duckdb_sql, queries
from tillhouse.llm.line_dedup import (
    drop_repeated_lines,
    find_repeated_lines,
    list_repeated_lines,
)

FOOTER = "Subscribe to our made-up newsletter"
INTERNAL_COLUMNS = [
    "version",
    "position",
    "line",
    "lines",
    "dropped",
    "kept",
    "keeper",
    "n_lines",
]


def key(line):
    return re.sub("[A-Z]", lambda match: match[0].lower(), line.strip(" \t\n\v\f\r"))


def brute_force_dedup(rows, min_documents=3, min_length=20):
    docs_by_line = defaultdict(set)
    for doc_id, text in rows:
        for line in (text or "").split("\n"):
            docs_by_line[key(line)].add((doc_id is not None, doc_id))
    retained_doc_by_line = {
        line: max(ids)[1]
        for line, ids in docs_by_line.items()
        if len(ids) >= min_documents and len(line) >= min_length
    }
    results = []
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        keep_mask = [
            retained_doc_by_line.get(key(line), doc_id) == doc_id for line in lines
        ]
        deduped_text = "\n".join(
            line for line, is_kept in zip(lines, keep_mask) if is_kept
        )
        dropped_positions = [n for n, is_kept in enumerate(keep_mask) if not is_kept]
        results.append((doc_id, len(lines), dropped_positions, deduped_text))
    return sort_rows(results)


def make_mixed_rows():
    rng = random.Random(1)
    line_pool = [generate_text(seed, rng.randint(1, 7)) for seed in range(150)]
    line_pool += [
        FOOTER,
        f" \t{FOOTER.upper()}\r",
        f"\xa0{FOOTER}",
        "",
        "😀" * 19,
        "😀" * 20,
    ]
    line_pool += ["É" * 25 + "A", "É" * 25 + "a", "é" * 25 + "a"]
    rows = [
        (100 + n, "\n".join(rng.choices(line_pool, k=rng.randint(1, 12))))
        for n in range(90)
    ]
    return (
        EDGE_CASE_ROWS
        + rows
        + rows[:5]
        + [(None, FOOTER), (7, f"{FOOTER}\n{line_pool[0]}\n")]
    )


@pytest.mark.parametrize("settings", [(3, 20), (2, 0)])
@pytest.mark.parametrize("broadcast_bytes", [2**20, -1])
def test_find_repeated_lines_matches_brute_force(
    spark, configure, settings, broadcast_bytes
):
    configure("spark.sql.autoBroadcastJoinThreshold", broadcast_bytes)
    rows = make_mixed_rows()
    documents = corpus(spark, rows).withColumns(
        {name: lit(1) for name in INTERNAL_COLUMNS}
    )
    assert collect_sorted_rows(
        find_repeated_lines(documents, *settings)
    ) == brute_force_dedup(rows, *settings)


def test_counts_distinct_documents_and_keeps_all_copies_in_highest_doc_id(spark):
    double_footer = f"{FOOTER}\n{FOOTER}"
    rows = [(1, double_footer), (1, double_footer), (2, double_footer)]
    assert all(
        row[2] == []
        for row in collect_sorted_rows(find_repeated_lines(corpus(spark, rows)))
    )
    actual = collect_sorted_rows(
        find_repeated_lines(corpus(spark, [*rows, (0, FOOTER)]))
    )
    assert [row[3] for row in actual] == ["", "", "", double_footer]


def test_preserves_line_order_in_large_document(spark):
    long_text = "\n".join(FOOTER if n % 2 else str(n) for n in range(200_000))
    rows = [(1, long_text), (2, FOOTER), (3, FOOTER)]
    assert collect_sorted_rows(
        find_repeated_lines(corpus(spark, rows))
    ) == brute_force_dedup(rows)


def test_drop_repeated_lines_preserves_rows_and_schema(spark):
    rows = [(1, f"a\n{FOOTER}\nb"), (2, FOOTER), (3, FOOTER), (4, None)]
    extra_columns = {
        name: lit(-1).cast("bigint") for name in [*INTERNAL_COLUMNS, "n_chars"]
    }
    documents = corpus(spark, rows).withColumns(extra_columns)
    deduped_df = drop_repeated_lines(documents)
    assert deduped_df.dtypes == documents.dtypes
    assert collect_sorted_rows(
        deduped_df.select("doc_id", "text", "n_chars", "kept", "row")
    ) == [
        (1, "a\nb", 3, -1, "extra"),
        (2, "", 0, -1, "extra"),
        (3, FOOTER, -1, -1, "extra"),
        (4, None, -1, -1, "extra"),
    ]


def test_empty_corpus_returns_no_rows(spark):
    assert collect_sorted_rows(find_repeated_lines(corpus(spark, []))) == []
    assert collect_sorted_rows(drop_repeated_lines(corpus(spark, []))) == []


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    report = queries.repeated_line_report(spark, sample_dir)
    assert_matches_sql(report, duckdb_sql.TEXTS_WITHOUT_REPEATED_LINES, sample_dir)
    assert not re.search("Python|Arrow", get_physical_plan(report))


@pytest.mark.parametrize("rows", [make_mixed_rows(), []], ids=["mixed", "empty"])
def test_list_repeated_lines_matches_brute_force(spark, rows):
    occurrences = defaultdict(lambda: defaultdict(list))
    for doc_id, text in rows:
        for position, line in enumerate((text or "").split("\n")):
            occurrences[key(line)][doc_id is not None, doc_id].append((position, line))
    expected = sorted(
        (min(by_doc[max(by_doc)])[1], max(by_doc)[1], len(by_doc))
        for line, by_doc in occurrences.items()
        if len(line) >= 20 and len(by_doc) >= 3
    )
    documents = corpus(spark, rows).withColumns(
        {name: lit("extra") for name in INTERNAL_COLUMNS}
    )
    assert collect_sorted_rows(list_repeated_lines(documents)) == expected
    assert bool(expected) == bool(rows)
