"""Entry points that run the text jobs on a data directory. Output files go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import scratch_path
from tillhouse.sources.documents import LINES, NUMBERED_LINES
from tillhouse.sources.lines import ALL_FEEDS
from tillhouse.text import words


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents."""
    return words.word_count(LINES.load(spark, data_dir))


def word_count_stop_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the occurrences of each word in the documents, excluding stop words."""
    lines = LINES.load(spark, data_dir)
    stop_words = words.STOP_WORDS.load(spark, data_dir)
    return words.word_count_without(lines, stop_words, scratch_path(spark, "counts"))


def frequent_word_characters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the characters in the distinct words that occur at least twice."""
    return words.frequent_word_characters(LINES.load(spark, data_dir))


def line_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tokenize the documents into one row per word, with its position."""
    return words.line_tokens(NUMBERED_LINES.load(spark, data_dir))


def line_keyword_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the lines that contain 'with' or 'que', and those that do not contain 'the'."""
    return words.keyword_lines(NUMBERED_LINES.load(spark, data_dir))


def file_concatenation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate the lines of each archived feed file into a single string."""
    return words.concatenate_files(ALL_FEEDS.load(spark, data_dir))
