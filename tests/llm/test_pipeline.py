from itertools import compress

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tests.llm.corpus import EDGE_CASE_ROWS, corpus, apply_random_edits, generate_text
from tests.llm.test_bpe import encode_with_reference
from tests.llm.test_quality import graded_text
from tests.support import make_df, collect_sorted_rows
from tillhouse.llm import quality
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tables import BENCHMARK, CORPUS, LABELS
from tillhouse.plans.workflow import job_details

BENCHMARK_ITEM = generate_text(7000, 30)
# The password is a dummy test value.
INJECTED_DOCUMENTS = {
    1000: graded_text(2),
    1001: apply_random_edits(graded_text(5), 1, 0),
    1002: f"{generate_text(7001, 200)} {BENCHMARK_ITEM}",
    1003: f"{generate_text(7002, 400)} password=hunter22",
}


@pytest.fixture(scope="module")
def corpus_dir(spark, tmp_path_factory):
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    texts = {seed: graded_text(seed) for seed in range(300)} | INJECTED_DOCUMENTS
    tables = {
        CORPUS: [
            (doc_id, text, "en", "web", len(text)) for doc_id, text in texts.items()
        ],
        LABELS: [(seed, int(seed % 3 > 0), int(seed % 3 == 1)) for seed in range(240)],
        BENCHMARK: [(0, BENCHMARK_ITEM)],
    }
    for table, rows in tables.items():
        make_df(spark, table.schema, rows).coalesce(2).write.parquet(
            table.path_in(data_dir)
        )
    return data_dir


def test_applies_all_stages_and_skips_them_on_rerun(
    spark, corpus_dir, tmp_path, monkeypatch
):
    expected_texts = {seed: graded_text(seed) for seed in range(2, 300, 3)}
    expected_texts[1003] = INJECTED_DOCUMENTS[1003].replace("hunter22", "[REDACTED]")
    encoded = {
        doc_id: encode_with_reference(WORD_TOKENIZER, text)
        for doc_id, text in expected_texts.items()
    }
    expected = [
        (doc_id, token_ids, len(token_ids)) for doc_id, token_ids in encoded.items()
    ]
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir, str(tmp_path), "r"))
        == expected
    )
    row_counts = [
        step.n_rows for step in job_details(spark, str(tmp_path), "r").collect()
    ]
    assert row_counts == [104, 102, 101, 101, 101]

    failing_stages = [(name, pytest.fail) for name, _ in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", failing_stages)
    assert (
        collect_sorted_rows(corpus_pipeline.run(spark, corpus_dir, str(tmp_path), "r"))
        == expected
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stage_handles_edge_case_rows_and_empty_input(spark, corpus_dir, name, stage):
    null_columns = {
        "source": lit(None).cast("string"),
        "n_chars": lit(None).cast("bigint"),
    }
    documents = corpus(spark, EDGE_CASE_ROWS).withColumns(null_columns)
    result_df = stage(spark, documents, corpus_dir)
    assert name == "bpe_encoding" or result_df.dtypes == documents.dtypes
    doc_ids = [row.doc_id for row in result_df.collect()]
    assert 2**62 in doc_ids
    if name != "quality_classifier":
        assert len(doc_ids) == len(EDGE_CASE_ROWS) - 3 * (name == "minhash_near_dedup")
    assert stage(spark, documents.limit(0), corpus_dir).collect() == []


def test_quality_stage_keeps_only_edge_case_rows_graded_good(spark, corpus_dir):
    documents = corpus(
        spark, [*EDGE_CASE_ROWS, *[(None, graded_text(seed)) for seed in (0, 1, 2, 2)]]
    )
    ratings = quality.grades_from_labels(LABELS.load(spark, corpus_dir))
    model = quality.train_quality_model(CORPUS.load(spark, corpus_dir), ratings)
    rows = collect_sorted_rows(documents.select("doc_id", "text"))
    _, tail_probs = model.predict(
        pa.array([text or "" for _, text in rows]), quality.GOOD
    )
    filtered_df = corpus_pipeline.keep_good_documents(spark, documents, corpus_dir)
    assert (
        collect_sorted_rows(filtered_df.select("doc_id", "text"))
        == list(compress(rows, tail_probs >= 0.5))
        != rows
    )
