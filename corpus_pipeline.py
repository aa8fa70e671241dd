"""Pipeline that turns raw documents into token ids for training.

    spark-submit --conf spark.checkpoint.dir=... corpus_pipeline.py DATA_DIR WORK RUN_ID

Each stage writes its output to WORK/RUN_ID/<stage>; the final stage writes the token ids.

DATA_DIR contains `documents`, `labels` and `benchmark` as `<name>.parquet`. Every stage takes the
SparkSession, the previous stage's output and the data directory. All stages except the last
preserve their input columns, including extra ones, and empty input produces empty output.
"""

import sys
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import size

from tillhouse.folders import scratch_path
from tillhouse.llm import bpe, decontamination, near_duplicates, quality, secret_scan
from tillhouse.llm.queries import WORD_TOKENIZER
from tillhouse.llm.tables import BENCHMARK, CORPUS, LABELS
from tillhouse.operators.placement import repartition_small_input
from tillhouse.plans.workflow import Run
from tillhouse.session import build_session


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out low-quality and toxic documents using a model trained on the labelled documents.

    Only the text is scored, and null text is treated as empty. Duplicate rows are either all kept
    or all dropped.
    """
    grades_df = quality.grades_from_labels(LABELS.load(spark, sf_dir))
    model = quality.train_quality_model(CORPUS.load(spark, sf_dir), grades_df)
    return quality.select_documents(docs, model)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the row with the lowest id in each cluster.

    Identical rows count as duplicates, as do all rows with null or empty text.
    """
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts never match."""
    return decontamination.drop_contaminated(docs, BENCHMARK.load(spark, sf_dir))


def redact_credentials(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials. No rows are dropped, and null or empty text is left unchanged."""
    return secret_scan.redact_secrets(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return `doc_id`, `ids` and `n_tokens` per document. Null or empty text yields no tokens."""
    return bpe.encode(docs, WORD_TOKENIZER).withColumn(
        "n_tokens", size("ids").cast("bigint")
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("minhash_near_dedup", drop_copies),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_credentials),
    ("bpe_encoding", tokenize),
]


def run(
    spark: SparkSession, sf_dir: str, work: str | None = None, run_id: str | None = None
) -> DataFrame:
    """Run all stages in order, writing each output to Parquet and reading it back.

    Outputs and job metadata go under `work`, which defaults to a scratch path in the shared
    directory. Rerunning with the same `work` and `run_id` resumes after the last completed stage.
    """
    pipeline = Run.start(
        spark, work or scratch_path(spark, "corpus"), run_id, {"data": sf_dir}
    )
    docs = repartition_small_input(CORPUS.load(spark, sf_dir))
    for name, stage in STAGES:
        docs = pipeline.step(name, partial(stage, spark, docs, sf_dir))
    return docs


if __name__ == "__main__":
    if len(sys.argv) != 4:
        sys.exit(__doc__)
    run(build_session("corpus pipeline"), *sys.argv[1:])
