"""Sources whose format is specified at runtime."""

from collections.abc import Sequence
from functools import reduce
from typing import Annotated

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

Paths = str | Sequence[str]


def to_path_list(paths: Paths) -> list[str]:
    return [paths] if isinstance(paths, str) else list(paths)


def infer_format(paths: Paths, default: str) -> str:
    """Return `parquet` if every path ends in .parquet, otherwise `default`."""
    is_parquet = all(
        path.rstrip("/").endswith(".parquet") for path in to_path_list(paths)
    )
    return "parquet" if is_parquet else default


def read_files(
    spark: SparkSession,
    paths: Paths,
    file_format: str,
    schema: StructType | str | None = None,
    *,
    header: bool = False,
    delimiter: str = ",",
    multi_line: bool = False,
    **options,
) -> DataFrame:
    """Read files or directories into one DataFrame, inferring the schema if none is given.

    If `file_format` is `table`, the paths are treated as catalog table names.

    `multi_line` allows line breaks inside a record: in quoted CSV values, or anywhere in a JSON
    document. It is off by default because it makes files non-splittable.
    Multi-line CSV records end with a line feed unless the `lineSep` option overrides it, because
    the parser's auto-detection uses the first line break it finds, even inside a value.
    """
    if file_format == "table":
        return reduce(DataFrame.unionByName, map(spark.table, to_path_list(paths)))
    if multi_line:
        options = {"multiLine": True} | options
    if file_format == "csv":
        defaults = {"escape": '"', "inferSchema": schema is None}
        if multi_line:
            defaults["lineSep"] = "\n"
        options = defaults | {"header": header, "sep": delimiter} | options
    return spark.read.load(to_path_list(paths), file_format, schema, **options)


class GenericFileSource:
    """A source that reads files of any format and schema, for schema-agnostic jobs."""

    def read(
        self,
        spark: SparkSession,
        paths: Paths,
        *,
        file_format: str = "parquet",
        schema: str | None = None,
        header: bool = False,
    ) -> DataFrame:
        return read_files(spark, paths, file_format, schema, header=header)


AnyTable = Annotated[DataFrame, GenericFileSource()]
