"""Read unstructured text as one row per line."""

from dataclasses import dataclass
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, posexplode, split

from tillhouse.operators.placement import repartition_small_input
from tillhouse.sources.formats import Paths, infer_format
from tillhouse.sources.tables import Table
from tillhouse.sources.text_files import read_numbered_lines, read_text

DOCUMENTS = Table("documents", "doc_id bigint, text string")


@dataclass(frozen=True)
class TextCollection:
    """A source that reads text files or a Parquet table of documents into a `line` column.

    If `numbered` is set, rows also include `doc_id` (the path, for text files) and `line_no`.
    """

    numbered: bool

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, DOCUMENTS.path_in(data_dir))

    def read(
        self, spark: SparkSession, paths: Paths, *, file_format: str | None = None
    ) -> DataFrame:
        if (file_format or infer_format(paths, "text")) == "parquet":
            lines_df = split_document_lines(
                repartition_small_input(
                    DOCUMENTS.read(spark, paths, file_format="parquet")
                )
            )
            return lines_df if self.numbered else lines_df.select("line")
        if self.numbered:
            lines_df = read_numbered_lines(spark, paths)
            return lines_df.select(col("file_path").alias("doc_id"), "line_no", "line")
        return read_text(spark, paths).toDF("line")


LINES = TextCollection(numbered=False)
NUMBERED_LINES = TextCollection(numbered=True)

Lines = Annotated[DataFrame, LINES]
NumberedLines = Annotated[DataFrame, NUMBERED_LINES]


def split_document_lines(df: DataFrame) -> DataFrame:
    """Split each document on line feeds. Empty lines are kept; null text produces no rows."""
    lines_df = df.select(
        "doc_id", posexplode(split("text", "\n")).alias("index", "line")
    )
    return lines_df.select("doc_id", (col("index") + 1).alias("line_no"), "line")
