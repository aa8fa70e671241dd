"""Copy, compact, convert and inspect directories of files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    concat_ws,
    count,
    count_distinct,
    inline,
    length,
    lit,
    pmod,
    regexp_extract,
    split_part,
    struct,
    url_decode,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DataType, DecimalType, IntegralType, NumericType

from tillhouse import folders
from tillhouse.functions.text import column, to_single_line
from tillhouse.sinks.files import save, save_text
from tillhouse.sinks.hadoop_files import SEQUENCE_FILE, write_key_value_pairs
from tillhouse.sources.documents import Lines
from tillhouse.sources.formats import AnyTable, Paths, read_files
from tillhouse.sources.sequence_files import read_sequence_files
from tillhouse.sources.text_files import read_text, read_text_in_splits


def count_line_occurrences(lines: DataFrame, *keys: str) -> DataFrame:
    """Return each distinct `line` with its count, `n_copies`, regardless of file layout."""
    return lines.groupBy(*keys, col("value").alias("line")).agg(
        count("*").alias("n_copies")
    )


def copy_text(spark: SparkSession, source: Paths, output: str) -> int:
    """Copy text files line by line, processing input splits independently; return the line count."""
    return save(read_text(spark, source), output, "text")


def split_report(spark: SparkSession, source: Paths, min_splits: int = 2) -> DataFrame:
    """Read text in at least `min_splits` splits, and report the split count and line statistics."""
    lines = read_text_in_splits(spark, source, min_splits)
    return lines.agg(
        lit(min_splits).alias("min_splits"),
        lit(lines.rdd.getNumPartitions()).alias("n_splits"),
        count("*").alias("n_lines"),
        count_distinct("value").alias("n_distinct"),
        zeroifnull(F.sum(length("value"))).alias("n_chars"),
    )


def compact_text(
    spark: SparkSession, source: str, output: str, n_files: int, file_type: str = "*"
) -> int:
    """Compact each feed's small text files into at most `n_files` files; return the line count.

    Each subdirectory of `source` is a feed, written to `output`/feed=<name>. `file_type` filters
    files by extension. Input splits are assigned to output files by a hash of their path and
    offset, which avoids skew from duplicate lines and is deterministic across task retries.
    """
    pattern = "*" if file_type == "*" else f"*.{file_type}"
    split_hash = xxhash64("_metadata.file_path", "_metadata.file_block_start")
    lines = read_text(spark, source, pathGlobFilter=pattern).select(
        _feed_name(folders.get_absolute_path(spark, source)).alias("feed"),
        pmod(split_hash, lit(n_files)).alias("file_no"),
        "value",
    )
    # Use consecutive partition IDs so a feed's output files never share a partition and merge.
    n_partitions = max(n_files, int(spark.conf.get("spark.sql.shuffle.partitions")))
    partition_id = pmod(F.hash("feed") + col("file_no"), lit(n_partitions)).cast("int")
    compacted = lines.repartitionById(n_partitions, partition_id).drop("file_no")
    return save(compacted, output, "text", partition_by=["feed"], maxRecordsPerFile=0)


def _feed_name(source: str) -> Column:
    """Return the name of a line's subdirectory in `source`, or of `source` for top-level files."""
    scheme_and_host = "[^/]*(?://[^/]*)?+"
    depth = source.rstrip("/").count("/")
    pattern = f"^{scheme_and_host}(?:/[^/]+){{0,{depth}}}/(?:feed=)?([^/]+)/"
    encoded = regexp_extract("_metadata.file_path", pattern, 1)
    return url_decode(F.replace(encoded, lit("+"), lit("%2B")))


def convert(
    spark: SparkSession,
    source: Paths,
    source_format: str,
    output: str,
    output_format: str = "parquet",
    header: bool = False,
    schema: str | None = None,
    replace: bool = False,
) -> int:
    """Convert files to another format and return the row count. Overwrite only with `replace`."""
    df = read_files(spark, source, source_format, schema, header=header)
    return save(df, output, output_format, replace=replace, header=header)


def archive_records(records: AnyTable, output: str) -> DataFrame:
    """Save records as Parquet and read them back using the schema stored in the files."""
    save(records, output)
    return records.sparkSession.read.parquet(output)


def _csv_field(position: int) -> Column:
    return split_part("line", lit(","), lit(position))


def _filter_lines_with_comma(lines: DataFrame) -> DataFrame:
    return lines.filter(col("line").contains(","))


def to_sequence_files(lines: Lines, output: str) -> DataFrame:
    """Write lines as keyed and keyless SequenceFiles, and return the records read back from them.

    `output`/keyed has a line's first comma-separated field as the key and its second as the value.
    `output`/keyless has the whole line as the value.
    """
    pairs_by_layout = {
        "keyed": _filter_lines_with_comma(lines).select(_csv_field(1), _csv_field(2)),
        "keyless": lines.select(lit(None), "line"),
    }
    results = []
    for layout, pairs in pairs_by_layout.items():
        write_key_value_pairs(pairs, f"{output}/{layout}")
        records = read_sequence_files(lines.sparkSession, f"{output}/{layout}")
        results.append(records.select(lit(layout).alias("file_form"), "*"))
    return DataFrame.unionByName(*results)


def export_pairs(lines: Lines, output: str, output_format: str = "text") -> None:
    """Export each line's first field as the key, and its second and first concatenated as the value.

    `output_format` is "text" (tab-separated), "sequence", or any Hadoop OutputFormat class name.
    """
    cleaned = _filter_lines_with_comma(lines).select(
        to_single_line("line").alias("line")
    )
    pairs = cleaned.select(
        _csv_field(1).alias("key"), concat(_csv_field(2), _csv_field(1)).alias("value")
    )
    if output_format == "text":
        save_text(pairs, concat_ws("\t", "key", "value"), output)
    else:
        write_key_value_pairs(
            pairs,
            output,
            SEQUENCE_FILE if output_format == "sequence" else output_format,
        )


def field_names(
    spark: SparkSession, source: Paths, source_format: str, header: bool = False
) -> list[str]:
    """Return a source's column names. Only JSON requires a scan of the data."""
    return read_files(
        spark, source, source_format, header=header, inferSchema=False
    ).columns


def describe_source(
    spark: SparkSession,
    source: Paths,
    source_format: str,
    header: bool = False,
    multi_line: bool = False,
) -> DataFrame:
    """Return each column's inferred type category and non-null count, omitting all-null columns."""
    df = read_files(spark, source, source_format, header=header, multi_line=multi_line)
    column_stats = array(
        [
            struct(
                lit(field.name),
                lit(_type_category(field.dataType)),
                count(column(field.name)),
            )
            for field in df.schema
        ]
    ).cast("array<struct<column_name: string, column_kind: string, n_values: bigint>>")
    return (
        df.agg(column_stats.alias("columns"))
        .select(lit(source_format).alias("source_format"), inline("columns"))
        .filter(col("n_values") > 0)
    )


def _type_category(data_type: DataType) -> str:
    is_integral_decimal = isinstance(data_type, DecimalType) and data_type.scale == 0
    if isinstance(data_type, IntegralType) or is_integral_decimal:
        return "integer"
    return "float" if isinstance(data_type, NumericType) else "text"
