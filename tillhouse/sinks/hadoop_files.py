"""Write key-value pairs with a Hadoop OutputFormat, which Spark only supports for RDDs.

Records stay in the JVM and go through the same converter that PySpark's RDD writers use.
"""

from pyspark.sql import DataFrame

from tillhouse import folders
from tillhouse.sources.sequence_files import convert_pairs, build_pair_encoder

SEQUENCE_FILE = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

# Hadoop Writable class for each Spark type. Use a void key, F.lit(None), to write values only.
_WRITABLES = {
    "string": "Text",
    "int": "IntWritable",
    "bigint": "LongWritable",
    "void": "NullWritable",
}


def write_key_value_pairs(
    df: DataFrame, path: str, output_format: str = SEQUENCE_FILE
) -> None:
    """Write a (key, value) DataFrame as SequenceFiles or with another OutputFormat class."""
    spark = df.sparkSession
    dtypes = [dtype for _, dtype in df.dtypes]
    spark_package = spark._jvm.org.apache.spark
    tuple_rdd = getattr(df._jdf, "as")(build_pair_encoder(spark, *dtypes)).rdd()
    writable_rdd = convert_pairs(
        spark, tuple_rdd, spark_package.api.python.JavaToWritableConverter()
    )
    class_names = [
        *(f"org.apache.hadoop.io.{_WRITABLES[dtype]}" for dtype in dtypes),
        output_format,
    ]
    classes = [
        spark_package.util.Utils.classForName(name, True, False) for name in class_names
    ]
    with folders.publishing(spark, path) as staging_dir:
        pair_rdd = spark_package.api.java.JavaPairRDD.fromJavaRDD(
            writable_rdd.toJavaRDD()
        )
        pair_rdd.saveAsNewAPIHadoopFile(staging_dir, *classes)
