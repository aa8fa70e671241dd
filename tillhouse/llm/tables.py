"""Table definitions for a training corpus."""

from typing import Annotated

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32

from tillhouse.sources.tables import Table

CORPUS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
BENCHMARK = Table("benchmark", "item_id bigint, text string")
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
EMBEDDINGS = Table("embeddings", "vec_id bigint, embedding array<float>, label int")

Corpus = Annotated[DataFrame, CORPUS]
Benchmark = Annotated[DataFrame, BENCHMARK]
Labels = Annotated[DataFrame, LABELS]
Embeddings = Annotated[DataFrame, EMBEDDINGS]


def held_out(n_folds: int, fold: int) -> Column:
    """Flag documents in the holdout fold, by CRC-32 of `doc_id`. Null ids are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )
