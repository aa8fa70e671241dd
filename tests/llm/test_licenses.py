import random
import re

import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, corpus, apply_random_edits, generate_text
from tests.support import assert_matches_sql, make_df, collect_sorted_rows
from tillhouse.llm import queries
from tillhouse.llm.duckdb_sql import LICENSE_PHRASE_PLACES
from tillhouse.llm.license_templates import TEMPLATES
from tillhouse.llm.licenses import containment_join, license_report, scan_licenses


@pytest.mark.parametrize("threshold", [0.3, 0.8, 1.0])
def test_containment_join_matches_brute_force(spark, threshold):
    rng = random.Random(1)
    templates = [
        (f"t{n}", set(rng.sample(range(14), rng.randint(1, 10)))) for n in range(25)
    ]
    blocks = [(n, rng.sample(range(14), rng.randint(0, 12))) for n in range(200)]
    blocks_df = make_df(spark, "block int, tokens array<int>", blocks)
    matches_df = containment_join(blocks_df, templates, threshold).drop(
        "shared", "missing"
    )
    assert collect_sorted_rows(matches_df) == sorted(
        (block, label, containment)
        for block, tokens in blocks
        for label, template in templates
        if (containment := len(template.intersection(tokens)) / len(template))
        >= threshold
    )


def test_detects_line_wrapped_and_reworded_notices(spark):
    texts = {
        "apache-2.0": "# Licensed under the Apache\r\n# License, Version 2.0 (the 'License');",
        "bsd": "Redistribution and use in source and binary forms, with or without\n * changes, "
        "are permitted provided that the following conditions are met:",
        "cc-by,cc-by-nc": "Licensed under CC BY-NC 4.0.",
        "gpl,reserved": "All rights reserved.\nThe GNU General Public License applies.",
        "mit": f"{generate_text(1, 100_000)}. Released under the MIT License.",
        "": "Licensed under the.\nApache License.\nVersion 2.0. Rights, all reserved by cc.",
    }
    report = license_report(corpus(spark, enumerate(texts.values())))
    actual = collect_sorted_rows(report.select("doc_id", "labels", "score"))
    assert [labels for _, labels, _ in actual] == list(texts)
    assert [score for *_, score in actual] == [1.0, 16 / 19, 1.0, 1.0, 1.0, 0.0]


def test_most_specific_template_takes_precedence(spark):
    gpl, lgpl = (TEMPLATES[label][0] for label in ("gpl", "lgpl"))
    labels_by_text = {
        "creativecommons.org/licenses/by-nc-nd/4.0/": ["cc-by-nc-nd"],
        "https://creativecommons.org/licenses/by/4.0/": ["cc-by"],
        "This work is licensed under a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 "
        "International License": ["cc-by-nc-sa"],
        "SPDX-License-Identifier: AGPL-3.0-only": ["agpl"],
        "   Apache License\n Version 2.0, January 2004": ["apache-2.0"],
        "This is not under the GPL, and we never used the MIT License": [],
        gpl: ["gpl"],
        lgpl: ["lgpl"],
        f"The tool {gpl}; the library {lgpl}": ["gpl", "lgpl"],
    }
    scanned_df = scan_licenses(corpus(spark, enumerate(labels_by_text))).select(
        "doc_id", "notices.label"
    )
    assert collect_sorted_rows(scanned_df) == list(enumerate(labels_by_text.values()))


def plain_notices(text: str) -> list[tuple]:
    """Find notices by brute force, comparing all block-template pairs and all pairs of matches."""

    def tokenize(passage: str) -> list[str]:
        return re.findall("[a-z0-9]+", passage.lower())

    def extract_trigrams(passage: str) -> set[tuple]:
        return set(zip(*(tokenize(passage)[offset:] for offset in range(3))))

    templates = [
        (label, extract_trigrams(template_text))
        for label in TEMPLATES
        for template_text in TEMPLATES[label]
    ]
    best_scores, start = {}, 0
    for block in re.split(r"(?<=[.!?\n])\n", text):
        trigrams = extract_trigrams(block)
        matches = [
            (label, template)
            for label, template in templates
            if 5 * len(template & trigrams) >= 4 * len(template)
        ]
        for label, template in matches:
            if not any(
                other_label != label
                and template & other & trigrams
                and (len(template & trigrams), -len(template))
                < (len(other & trigrams), -len(other))
                and 2 * len((template - other) & trigrams) <= len(template - other)
                for other_label, other in matches
            ):
                best_scores[start, label] = max(
                    best_scores.get((start, label), 0),
                    len(template & trigrams) / len(template),
                )
        start += len(tokenize(block))
    return sorted((*key, containment) for key, containment in best_scores.items())


def test_scan_matches_python_reference_end_to_end(spark):
    rng = random.Random(2)
    template_texts = [text for texts in TEMPLATES.values() for text in texts[:5]]

    def generate_passage(seed: int) -> str:
        notice = apply_random_edits(rng.choice(template_texts), seed % 2, seed)
        return notice + rng.choice(
            [" ", "\n", ".\n", "\n\n", f" {generate_text(seed, 3)}"]
        )

    texts = [
        "".join(generate_passage(10 * doc_id + i) for i in range(5))
        for doc_id in range(100)
    ]
    expected = list(enumerate(map(plain_notices, texts)))
    scanned_df = scan_licenses(corpus(spark, enumerate(texts))).select(
        "doc_id", "notices"
    )
    assert collect_sorted_rows(scanned_df) == expected
    assert {label for _, notices in expected for _, label, _ in notices} == set(
        TEMPLATES
    )


def test_locates_custom_templates_and_phrases(spark):
    documents = corpus(
        spark, [(1, "Intro.\nFor internal use only.\n\nok, for internal use only")]
    )
    scanned_df = scan_licenses(
        documents, {"closed": ["for internal use only"]}, {"use only": "only"}
    )
    assert collect_sorted_rows(scanned_df) == [
        (1, 10, [(3, "only"), (8, "only")], [(1, "closed", 1.0), (5, "closed", 1.0)])
    ]
    with pytest.raises(ValueError, match="three words"):
        scan_licenses(documents, {"short": ["two words"]})


def test_edge_case_report_matches_sql(spark, tmp_path):
    split_phrase_rows = [
        (20, "all rights"),
        (21, "reserved cc"),
        (22, "by"),
        (23, "cc cc by_cc by"),
    ]
    word_boundary_rows = [
        (24, "all rights reservedé"),
        (25, "cc by"),
        *[(26, "CC\n\nBY")] * 2,
    ]
    documents = corpus(
        spark, [*EDGE_CASE_ROWS, *split_phrase_rows, *word_boundary_rows], 1
    )
    documents.select("doc_id", "text").write.parquet(f"{tmp_path}/documents.parquet")
    report = license_report(documents).drop("labels", "score")
    assert_matches_sql(report, LICENSE_PHRASE_PLACES, str(tmp_path))


def test_handles_empty_corpus_and_null_text(spark):
    assert license_report(corpus(spark, [])).count() == 0
    assert collect_sorted_rows(license_report(corpus(spark, [(1, None)]))) == [
        (1, 0, 0, None, None, "", "", 0)
    ]


def test_sample_corpus_report_matches_sql(spark, sample_dir):
    report = queries.license_report(spark, sample_dir).drop("labels", "score")
    assert_matches_sql(report, LICENSE_PHRASE_PLACES, sample_dir)
