"""Read text files as lines, numbered lines or whole documents."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    floor,
    lit,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    unix_seconds,
)

from tillhouse.operators.joins import join_aggregate
from tillhouse.operators.placement import materialize
from tillhouse.session import clone_session
from tillhouse.sources.formats import Paths, read_files


def read_text(spark: SparkSession, paths: Paths, **options) -> DataFrame:
    """Recursively read all files under `paths`, with one row per line in the `value` column."""
    return read_files(spark, paths, "text", recursiveFileLookup=True, **options)


def compute_split_bytes(spark: SparkSession, paths: Paths, min_splits: int) -> int:
    """Return the configured split size, reduced if needed to produce `min_splits` splits."""
    files = read_files(spark, paths, "binaryFile", recursiveFileLookup=True)
    total_bytes = files.agg(F.sum("length")).first()[0] or 0
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return min(max(total_bytes // min_splits, 1), max_partition_bytes)


def read_text_in_splits(
    spark: SparkSession, paths: Paths, min_splits: int
) -> DataFrame:
    """Read text in at least `min_splits` splits, unless the files are compressed or too small."""
    split_conf = {
        "spark.sql.files.maxPartitionBytes": compute_split_bytes(
            spark, paths, min_splits
        )
    }
    # A scan is split using the config of the session that created it, wherever it is used later.
    return read_text(clone_session(spark, split_conf), paths)


def read_whole_files(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read each file as one row of `file_path` and `body`, including zero-byte files.

    Spark's scan skips empty files, so they are found by anti-joining the file listing to the scan.
    """

    def normalize_path(path_col: str) -> Column:
        return regexp_replace(path_col, "^([^/]*:)///", "$1/").alias("file_path")

    files = read_files(spark, paths, "binaryFile", recursiveFileLookup=True)
    body = make_valid_utf8(col("content").cast("string")).alias("body")
    non_empty_df = files.select(normalize_path("_metadata.file_path"), body)
    input_files = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        files._jdf.inputFiles()
    )
    string_encoder = spark._jvm.org.apache.spark.sql.Encoders.STRING()
    listing_df = DataFrame(
        spark._jsparkSession.createDataset(input_files, string_encoder).toDF(), spark
    )
    empty_df = listing_df.select(normalize_path("value")).join(
        non_empty_df, "file_path", "left_anti"
    )
    return non_empty_df.unionByName(empty_df.withColumn("body", lit("")))


def read_partitioned_text(
    spark: SparkSession, path: str, partition_col: str
) -> DataFrame:
    """Read text partitioned by `partition_col`, with one row per line in the `value` column."""
    lines = spark.read.schema(f"value string, {partition_col} string").text(path)
    # With no partition directories, Spark would treat the second column as a data column and fail.
    return lines if len(lines._jdf.inputFiles()) else lines.limit(0)


def read_numbered_lines(spark: SparkSession, paths: Paths) -> DataFrame:
    """Read text files as `file_path`, `line_no` (1-based), `drop_date` and `line`.

    Large files are still read in parallel splits: a line's number is its index within its split
    plus the line count of the file's preceding splits. Split boundaries depend on the current
    number of executors, so the files are scanned once and materialized before counting.
    """
    lines = materialize(
        read_text(spark, paths).select(
            col("_metadata.file_path").alias("file_path"),
            col("_metadata.file_block_start").alias("split"),
            monotonically_increasing_id().alias("row"),
            _drop_date().alias("drop_date"),
            col("value").alias("line"),
        )
    )
    cumulative_window = Window.partitionBy("file_path").orderBy("split")
    lines_before = F.sum("n_lines").over(cumulative_window) - col("n_lines")
    split_offsets = (
        lines.groupBy("file_path", "split")
        .agg(count("*").alias("n_lines"), F.min("row").alias("first_row"))
        .select(
            "file_path", "split", (lines_before - col("first_row") + 1).alias("shift")
        )
    )
    return join_aggregate(lines, split_offsets, ["file_path", "split"]).select(
        "file_path", (col("row") + col("shift")).alias("line_no"), "drop_date", "line"
    )


def _drop_date() -> Column:
    """Return the delivery date: the innermost yyyy-MM-dd directory, else the UTC modified date."""
    path_date = regexp_extract(
        "_metadata.file_path", r"^.*/([0-9]{4}-[0-9]{2}-[0-9]{2})/", 1
    )
    epoch_days = floor(unix_seconds("_metadata.file_modification_time") / 86_400)
    return coalesce(
        path_date.try_cast("date"), date_from_unix_date(epoch_days.cast("int"))
    )
