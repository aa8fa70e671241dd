"""Read tables with too many columns for Spark's whole-stage code generation.

Without whole-stage codegen, each operator in the plan copies every column of every row. On a
200-column table, those copies cost more than reading the files.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillhouse.session import dataframe_from_plan, clone_session

_V1_SOURCES = "spark.sql.sources.useV1SourceList"
_SPLITS_PER_CORE = 4
_OPEN_COST_BYTES = 2**18


def read_wide_table(
    spark: SparkSession, read_fn: Callable[[SparkSession], DataFrame]
) -> DataFrame:
    """Call `read_fn` with scan settings tuned for using all columns. `_metadata` is unavailable.

    The default V1 Parquet source copies each row before processing it, whereas the V2 source
    filters and projects the decoded columns directly. Splits are also balanced: by default Spark
    adds a 4 MB open cost per file and packs files by descending size, giving one task the largest.
    """
    v1_sources = (
        name
        for name in spark.conf.get(_V1_SOURCES).split(",")
        if name.strip() != "parquet"
    )
    split_conf = {
        "spark.sql.files.minPartitionNum": _SPLITS_PER_CORE
        * spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
    }
    missing_conf = {
        key: value
        for key, value in split_conf.items()
        if spark.conf.get(key, None) is None
    }
    # A scan keeps the data source and split settings of the session that created it.
    df = read_fn(
        clone_session(spark, missing_conf | {_V1_SOURCES: ",".join(v1_sources)})
    )
    return dataframe_from_plan(spark, df._jdf.logicalPlan())
