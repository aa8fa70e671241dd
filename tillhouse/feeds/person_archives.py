"""Read person documents delivered in large archive files rather than one file per document."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.input_formats import RECORD_DELIMITER, read_input_format

# The ASCII record separator, which cannot appear in valid JSON.
RECORD_TERMINATOR = "\x1e"


def read_archives(
    spark: SparkSession,
    path: str,
    input_format: str = "TextInputFormat",
    options: Mapping[str, str] | None = None,
    min_splits: int = 2,
) -> DataFrame:
    """Read archives of multi-line records as `file_path`, `byte_offset` and `record_text`.

    Records end with U+001E unless `options` sets another delimiter. A record belongs to the input
    split it starts in and is read past the split boundary, so splitting never affects the result.
    Record text is unchanged, except that a byte order mark at the start of a file is stripped.
    """
    options = {RECORD_DELIMITER: RECORD_TERMINATOR} | dict(options or {})
    records = read_input_format(spark, path, input_format, options, min_splits)
    return records.toDF("file_path", "byte_offset", "record_text")
