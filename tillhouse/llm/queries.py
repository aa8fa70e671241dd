"""Corpus operators with their default parameters, applied to a directory of tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lower,
    sha2,
    size,
    transform,
)

from tillhouse import folders
from tillhouse.llm import (
    bpe,
    decontamination,
    language_id,
    language_model,
    licenses,
    line_dedup,
    near_duplicates,
    quality,
    secret_scan,
    token_files,
    vector_codes,
)
from tillhouse.llm.tables import BENCHMARK, CORPUS, EMBEDDINGS, LABELS
from tillhouse.operators.placement import repartition_small_input

WORD_TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
END_OF_DOCUMENT = 2


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_small_input(CORPUS.load(spark, data_dir))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return decontamination.find_leaks(
        _load_documents(spark, data_dir), BENCHMARK.load(spark, data_dir)
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and hashes of its token ids and decoded text."""
    return bpe.round_trip(_load_documents(spark, data_dir), WORD_TOKENIZER).select(
        "doc_id",
        size("ids").cast("bigint").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return near_duplicates.duplicate_classes(_load_documents(spark, data_dir))


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return licenses.license_report(_load_documents(spark, data_dir))


def token_file_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token shards, read them back, and summarize each document."""
    output_dir = folders.scratch_path(spark, "tokens")
    documents = CORPUS.load(spark, data_dir)
    token_files.write_token_files(
        documents, output_dir, BYTE_TOKENIZER, END_OF_DOCUMENT
    )
    tokens_df = token_files.read_token_files(spark, output_dir, packed=True)
    return tokens_df.select(
        "doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_model.score_with_held_out(_load_documents(spark, data_dir))


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counts and a hash of each document's pattern matches, plus all its secret spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return array_join(entries, ",")

    patterns = secret_scan.SECRET_PATTERNS
    return secret_scan.find_secrets(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in patterns
        ),
        sha2(format_spans(filter_spans(*patterns)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    return quality.grade_from_labels(
        _load_documents(spark, data_dir), LABELS.load(spark, data_dir)
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return language_id.identify_languages(_load_documents(spark, data_dir))


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the boilerplate lines dropped from each document and hash the remaining text."""
    return line_dedup.find_repeated_lines(_load_documents(spark, data_dir)).select(
        "doc_id",
        "n_lines",
        size("dropped").cast("bigint").alias("n_dropped"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def vector_code_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's 4-byte code, its quantization error and its label's total error."""
    codes = vector_codes.compress_vectors(EMBEDDINGS.load(spark, data_dir))
    return vector_codes.with_label_errors(codes).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        "codebooks_sha256",
    )
