"""Read raw text as numbered lines or whole documents, from files or their Parquet archives.

Line numbers let a job skip file headers, keep the latest record when deduplicating, and trace a
rejected line back to its source.
"""

from dataclasses import dataclass
from typing import Annotated

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, desc, lit

from tillhouse.sources.formats import Paths, infer_format
from tillhouse.sources.tables import Table
from tillhouse.sources.text_files import read_numbered_lines, read_whole_files

FEED_LINES = Table(
    "feed_lines",
    "file_path string, line_no bigint, feed string, drop_date date, line string",
)
LOOKUP_LINES = Table("lookup_lines", "file_name string, line_no bigint, line string")


def latest_delivery_order() -> list[Column]:
    """Return a latest-first sort order, so that corrections precede the lines they supersede."""
    return [desc("drop_date"), desc("file_path"), desc("line_no")]


@dataclass(frozen=True)
class Feed:
    """A source of text files delivered daily, read with the `FEED_LINES` schema.

    A `name` of None selects all feeds.
    """

    name: str | None

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, FEED_LINES.path_in(data_dir))

    def read(
        self, spark: SparkSession, paths: Paths, *, file_format: str | None = None
    ) -> DataFrame:
        """Read the raw text files, or this feed's rows from a Parquet archive."""
        if (file_format or infer_format(paths, "text")) == "parquet":
            archive_df = FEED_LINES.read(spark, paths, file_format="parquet")
            return (
                archive_df.filter(col("feed") == self.name) if self.name else archive_df
            )
        feed_col = lit(self.name).cast("string").alias("feed")
        return read_numbered_lines(spark, paths).select(
            "file_path", "line_no", feed_col, "drop_date", "line"
        )


ALL_FEEDS = Feed(None)
AllFeeds = Annotated[DataFrame, ALL_FEEDS]


@dataclass(frozen=True)
class SideFile:
    """A text file of lookup data, read as `file_path`, `line_no` and `line`."""

    name: str

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.read(spark, LOOKUP_LINES.path_in(data_dir))

    def read(
        self, spark: SparkSession, paths: Paths, *, file_format: str | None = None
    ) -> DataFrame:
        """Read the raw text file, or its rows from a Parquet archive of lookup files."""
        if (file_format or infer_format(paths, "text")) == "parquet":
            archive_df = LOOKUP_LINES.read(spark, paths, file_format="parquet")
            lines_df = archive_df.filter(col("file_name") == self.name)
            return lines_df.withColumnRenamed("file_name", "file_path")
        return read_numbered_lines(spark, paths).drop("drop_date")


@dataclass(frozen=True)
class WholeFiles:
    """A source of small files with one document each, read as `file_path` and `body`."""

    name: str

    @property
    def archive(self) -> Table:
        return Table(self.name, "file_path string, body string")

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        return self.archive.load(spark, data_dir)

    def read(
        self, spark: SparkSession, paths: Paths, *, file_format: str | None = None
    ) -> DataFrame:
        """Read each file as a single record, or read a Parquet archive of such files."""
        if (file_format or infer_format(paths, "text")) == "parquet":
            return self.archive.read(spark, paths, file_format="parquet")
        return read_whole_files(spark, paths)
