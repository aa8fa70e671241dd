"""Tables with a declared schema, read from Parquet or from a delimited export."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.formats import Paths, infer_format, read_files
from tillhouse.sources.tab_files import read_tab_files


@dataclass(frozen=True)
class Table:
    """A table's name, schema and default text export format.

    A `tsv` table can set `header` to None to detect header lines by their column names. When read
    as `csv`, it still uses tabs as delimiters, which supports exporters that quote their values.
    """

    name: str
    schema: str
    text_format: str = "csv"
    header: bool | None = False

    def path_in(self, data_dir: str) -> str:
        return f"{data_dir.rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Load the table from `<data_dir>/<name>.parquet`."""
        return self.read(spark, self.path_in(data_dir))

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        *,
        file_format: str | None = None,
        header: bool | None = None,
        multi_line: bool = False,
        escaped: bool = False,
        mode: str = "FAILFAST",
    ) -> DataFrame:
        """Read files or directories as Parquet if named *.parquet, otherwise as delimited text.

        Text is either quoted `csv`, whose values may contain line breaks if `multi_line` is set, or
        unquoted `tsv` (see `tab_files`), whose values may be `escaped`. By default, a row that does
        not match the schema fails the job instead of silently producing nulls; set `mode` to
        PERMISSIVE or DROPMALFORMED to relax this.
        """
        file_format = file_format or infer_format(paths, self.text_format)
        header = self.header if header is None else header
        if file_format == "tsv":
            return read_tab_files(spark, paths, self.schema, header, escaped, mode)
        delimiter = "\t" if self.text_format == "tsv" else ","
        options = {"header": bool(header), "multi_line": multi_line, "mode": mode}
        return read_files(
            spark, paths, file_format, self.schema, delimiter=delimiter, **options
        )
