"""Helpers for building small test inputs and comparing results."""

import math
from collections import Counter
from collections.abc import Iterable
from datetime import date
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.lines import FEED_LINES

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int", "TIMESTAMP": "timestamp_ntz"}


def make_arrow_table(schema: str, rows: Iterable[tuple | dict]) -> pa.Table:
    """Build an Arrow table from rows. Columns omitted from a dict row are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        (
            row
            if isinstance(row, dict)
            else dict(zip(arrow_schema.names, row, strict=True))
        )
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def make_df(
    spark: SparkSession, schema: str, rows: Iterable[tuple | dict]
) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def feed(
    spark: SparkSession,
    lines: Iterable[str],
    name: str = "feed",
    day: int = 1,
    file: str = "a.txt",
) -> DataFrame:
    """Build a DataFrame of lines from one feed file, delivered on the given day of March 2024."""
    rows = [
        (file, line_no, name, date(2024, 3, day), line)
        for line_no, line in enumerate(lines, start=1)
    ]
    return make_df(spark, FEED_LINES.schema, rows)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(
        map(tuple, df.collect()), key=lambda row: [(v is not None, v) for v in row]
    )


def write_files(folder: Path, files: dict[str, str]) -> str:
    for name, text in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_data_files(folder: Path | str) -> list[Path]:
    return sorted(Path(folder).rglob("part-*"))


def read_text_lines(folder: Path | str) -> list[str]:
    """Read a directory's text part files recursively, without Spark, and return the sorted lines."""
    texts = (file.read_bytes().decode() for file in list_data_files(folder))
    return sorted(line for text in texts for line in text.split("\n")[:-1])


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df: DataFrame) -> int:
    """Return the number of shuffle records written when the DataFrame was collected."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        child_total = sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )
        return child_total + (metric.get().value() if metric.isDefined() else 0)

    return count_shuffle_records(df._jdf.queryExecution().executedPlan())


def run_duckdb(sql: str, data_dir: str) -> duckdb.DuckDBPyConnection:
    """Run SQL in DuckDB with each Parquet table in `data_dir` registered as a view."""
    connection = duckdb.connect()
    for table in Path(data_dir).glob("*.parquet"):
        files = f"{table}/*.parquet" if table.is_dir() else table
        connection.execute(f"CREATE VIEW {table.stem} AS SELECT * FROM '{files}'")
    return connection.execute(sql)


def _to_multiset(rows: Iterable[tuple]) -> Counter:
    def normalize_nan(value: object) -> object:
        return "NaN" if isinstance(value, float) and math.isnan(value) else value

    return Counter(tuple(map(normalize_nan, row)) for row in rows)


def assert_matches_sql(df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the columns, types and rows match the DuckDB query result, ignoring row order."""
    cursor = run_duckdb(sql, data_dir)
    duckdb_types = [(name, str(dtype)) for name, dtype, *_ in cursor.description]
    assert df.dtypes == [
        (name, _SPARK_TYPES.get(dtype, dtype.lower())) for name, dtype in duckdb_types
    ]
    columns = (column.to_pylist() for column in df.toArrow().columns)
    actual = _to_multiset(zip(*columns, strict=True))
    expected = _to_multiset(cursor.fetchall())
    extra = list(actual - expected)[:5]
    missing = list(expected - actual)[:5]
    assert not extra and not missing, f"surplus rows: {extra}\nmissing rows: {missing}"
