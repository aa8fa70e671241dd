"""Queries that run a streaming job over a data folder's message log until it has caught up."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.folders import scratch_path
from tillhouse.streaming import (
    hashtags,
    monitoring,
    routing,
    salaries,
    staff,
    web_traffic,
    word_counts,
)
from tillhouse.streaming.hashtags import STATUSES
from tillhouse.streaming.routing import ALL_TOPICS, WEB_LOG
from tillhouse.streaming.staff import STAFF
from tillhouse.streaming.word_counts import BASELINE_TEXT, WORDS
from tillhouse.transfer.files import count_line_occurrences


def _folder(spark: SparkSession) -> str:
    return scratch_path(spark, "stream")


def word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 10-second tumbling windows."""
    return word_counts.window_counts(
        WORDS.load(spark, data_dir), _folder(spark), 10
    ).run()


def sliding_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 30-second windows that slide every 10 seconds."""
    return word_counts.window_counts(
        WORDS.load(spark, data_dir), _folder(spark), 30, 10
    ).run()


def long_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words in 10-minute windows that slide every 2 seconds."""
    return word_counts.window_counts(
        WORDS.load(spark, data_dir), _folder(spark), 600, 2
    ).run()


def closed_window_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count words per 10-second window, marked final once the log is 30 minutes past its end."""
    return word_counts.closed_window_counts(
        WORDS.load(spark, data_dir), _folder(spark)
    ).run()


def running_word_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each word's running total since the start of the stream."""
    return word_counts.running_totals(WORDS.load(spark, data_dir), _folder(spark)).run()


def static_count_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each window's word counts to those of the static baseline text."""
    messages = WORDS.load(spark, data_dir)
    baseline = BASELINE_TEXT.load(spark, data_dir)
    return word_counts.counts_over_baseline(messages, baseline, _folder(spark)).run()


def popular_hashtags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten hashtags in 60- and 10-second windows that slide every 2 seconds."""
    return hashtags.popular_hashtags(
        STATUSES.load(spark, data_dir), _folder(spark)
    ).run()


def keyword_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the statuses that mention 'coupon' or 'queue'."""
    statuses = STATUSES.load(spark, data_dir)
    return routing.keyword_statuses(statuses, _folder(spark), ["coupon", "queue"]).run()


def error_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the web log lines that contain 'error'."""
    return routing.error_lines(WEB_LOG.load(spark, data_dir), _folder(spark)).run()


def weblog_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the web log's requests, bytes and distinct clients per minute and status."""
    return web_traffic.traffic_per_minute(
        WEB_LOG.load(spark, data_dir), _folder(spark)
    ).run()


def topic_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Relay the staff messages to the topic 'test' and return the relayed messages."""
    return routing.relay(STAFF.load(spark, data_dir), _folder(spark)).run()


def archive_to_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive each topic as text and count the occurrences of each distinct line per topic."""
    archived_df = routing.archive(
        ALL_TOPICS.load(spark, data_dir), _folder(spark)
    ).run()
    return count_line_occurrences(archived_df, "topic")


def idle_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each topic's traffic per 5-second interval, including idle intervals."""
    return monitoring.interval_traffic(
        ALL_TOPICS.load(spark, data_dir), _folder(spark)
    ).run()


def staff_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each employee's latest name and salary."""
    return staff.upsert_employees(STAFF.load(spark, data_dir), _folder(spark)).run()


def pay_histories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each employee's salary changes since the start of the stream."""
    return salaries.pay_histories(STAFF.load(spark, data_dir), _folder(spark)).run()


def fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the staff messages to both a table and text files, and return each sink's contents."""
    return staff.fan_out(STAFF.load(spark, data_dir), _folder(spark)).run()
