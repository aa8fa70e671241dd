"""Read Hadoop SequenceFiles, which Spark supports only through the RDD API.

Records stay in the JVM and go through the same converter as in PySpark's own RDD reader.
"""

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

_ENCODERS = {
    "string": "STRING",
    "binary": "BINARY",
    "int": "INT",
    "bigint": "LONG",
    "void": "STRING",
}


def build_pair_encoder(
    spark: SparkSession, key_type: str, value_type: str
) -> JavaObject:
    """Build a JVM encoder that maps key-value tuples to and from two-column rows."""
    encoders = spark._jvm.org.apache.spark.sql.Encoders
    key_encoder, value_encoder = (
        getattr(encoders, _ENCODERS[dtype])() for dtype in (key_type, value_type)
    )
    return encoders.tuple(key_encoder, value_encoder)


def convert_pairs(
    spark: SparkSession, pair_rdd: JavaObject, converter: JavaObject
) -> JavaObject:
    """Apply `converter` to the keys and values of a JVM RDD of tuples."""
    hadoop_util = spark._jvm.org.apache.spark.api.python.PythonHadoopUtil
    return hadoop_util.convertRDD(pair_rdd, converter, converter)


def load_hadoop_class(spark: SparkSession, class_name: str) -> JavaObject:
    return spark._jvm.org.apache.spark.util.Utils.classForName(class_name, True, False)


def pair_rdd_to_dataframe(
    spark: SparkSession, writable_rdd: JavaObject, key_type: str, value_type: str
) -> DataFrame:
    """Convert a JVM pair RDD of Hadoop Writables to `record_key` and `record_value` columns."""
    spark_pkg = spark._jvm.org.apache.spark
    jsc = spark._jsc
    broadcast_conf = jsc.broadcast(
        spark_pkg.util.SerializableConfiguration(jsc.hadoopConfiguration())
    )
    pair_rdd = convert_pairs(
        spark,
        writable_rdd.rdd(),
        spark_pkg.api.python.WritableToJavaConverter(broadcast_conf),
    )
    dataset = spark._jsparkSession.createDataset(
        pair_rdd, build_pair_encoder(spark, key_type, value_type)
    )
    return DataFrame(dataset.toDF(), spark).toDF("record_key", "record_value")


def read_sequence_files(
    spark: SparkSession, path: str, key_type: str = "string", min_splits: int = 2
) -> DataFrame:
    """Read SequenceFiles as `record_key` (null for keyless files) and a string `record_value`."""
    writable_class = load_hadoop_class(spark, "org.apache.hadoop.io.Writable")
    writable_rdd = spark._jsc.sequenceFile(
        path, writable_class, writable_class, min_splits
    )
    return pair_rdd_to_dataframe(spark, writable_rdd, key_type, "string")
