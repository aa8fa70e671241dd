"""SparkSession creation and configuration."""

from collections.abc import Mapping

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

# Default runtime configuration. Values set by the cluster or the user take precedence.
DEFAULT_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # State for running totals never expires, so store it on disk rather than on the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str, conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master and resources come from spark-submit or `conf`."""
    spark = (
        SparkSession.builder.appName(app_name)
        .config(map=dict(conf or {}))
        .getOrCreate()
    )
    for key, value in DEFAULT_SPARK_CONF.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """A copy of the session with some other settings, which jobs that run beside it never see."""
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in conf.items():
        cloned_session.conf.set(key, value)
    return cloned_session


def with_session_conf(df: DataFrame, conf: Mapping[str, str | int]) -> DataFrame:
    """Rebind `df` to a cloned session with `conf` applied. File reads keep their original settings."""
    return dataframe_from_plan(
        clone_session(df.sparkSession, conf), df._jdf.logicalPlan()
    )


def dataframe_from_plan(spark: SparkSession, plan: JavaObject) -> DataFrame:
    dataset_cls = spark._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(dataset_cls.ofRows(spark._jsparkSession, plan), spark)
