"""Read files with a Hadoop InputFormat specified at runtime.

This supports what Spark's built-in readers do not: byte offsets, fixed-length records and custom
formats. Records stay in the JVM.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import input_file_name

from tillhouse.sources.sequence_files import load_hadoop_class, pair_rdd_to_dataframe
from tillhouse.sources.text_files import compute_split_bytes

_INPUT_FORMAT_PACKAGE = "org.apache.hadoop.mapreduce.lib.input"
_FILE_INPUT_CONF_PREFIX = "mapreduce.input.fileinputformat"

RECORD_DELIMITER = "textinputformat.record.delimiter"


def read_input_format(
    spark: SparkSession,
    path: str,
    input_format: str = "TextInputFormat",
    options: Mapping[str, str] | None = None,
    min_splits: int = 2,
    key_type: str = "bigint",
    value_type: str = "string",
) -> DataFrame:
    """Recursively read the files under `path` as `file_path`, `record_key` and `record_value`.

    `input_format` names a class from Hadoop's `mapreduce` API; built-in formats may omit the
    package. `options` are Hadoop settings for this read only. The input, even a single file, yields
    at least `min_splits` splits unless it is compressed or has fewer bytes than that. `key_type`
    and `value_type` must match the format and can be bigint, int, string or binary.
    """
    hadoop_conf = spark._jvm.org.apache.hadoop.conf.Configuration(
        spark._jsc.hadoopConfiguration()
    )
    defaults = {
        f"{_FILE_INPUT_CONF_PREFIX}.input.dir.recursive": "true",
        f"{_FILE_INPUT_CONF_PREFIX}.split.minsize": 1,
        f"{_FILE_INPUT_CONF_PREFIX}.split.maxsize": compute_split_bytes(
            spark, path, min_splits
        ),
    }
    for key, value in (defaults | dict(options or {})).items():
        hadoop_conf.set(key, str(value))
    class_name = (
        input_format
        if "." in input_format
        else f"{_INPUT_FORMAT_PACKAGE}.{input_format}"
    )
    writable_class = load_hadoop_class(spark, "org.apache.hadoop.io.Writable")
    pair_rdd = spark._jsc.newAPIHadoopFile(
        path,
        load_hadoop_class(spark, class_name),
        writable_class,
        writable_class,
        hadoop_conf,
    )
    records_df = pair_rdd_to_dataframe(spark, pair_rdd, key_type, value_type)
    return records_df.select(input_file_name().alias("file_path"), "*")
