"""Streaming word counts: per window, per batch of files and as running totals.

Windows accept late messages indefinitely, so Spark's state store could never evict them. Instead,
each batch's partial counts are merged into a table that sums them, and the windowed queries stay
stateless. Sliding windows are stored as panes and assembled on read.
"""

from dataclasses import asdict
from functools import partial
from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit

from tillhouse.functions.text import words
from tillhouse.functions.times import epoch_seconds, from_epoch_seconds
from tillhouse.operators.placement import materialize
from tillhouse.operators.windows import SlidingWindow, pane_start
from tillhouse.sinks.batch_table import BatchTable, sum_counts_rule
from tillhouse.sources.lines import SideFile
from tillhouse.sources.messages import MessageSource
from tillhouse.streaming.jobs import StreamJob, stream_to_table
from tillhouse.text.words import word_count

WORDS = MessageSource(("words",))
WATCHED_FOLDER = MessageSource(file_format="text")
BASELINE_TEXT = SideFile("baseline_text.txt")

WordMessages = Annotated[DataFrame, WORDS]
WatchedLines = Annotated[DataFrame, WATCHED_FOLDER]
BaselineLines = Annotated[DataFrame, BASELINE_TEXT]


def _extract_lines(messages: DataFrame) -> DataFrame:
    return messages.select(col("payload").alias("line"))


def _extract_timestamped_lines(messages: DataFrame, *extra_columns: str) -> DataFrame:
    timestamped_df = messages.filter(col("sent_ts").isNotNull())
    return timestamped_df.select(
        "sent_ts", col("payload").alias("line"), *extra_columns
    )


def _open_counts_table(
    df: DataFrame, folder: str, schema: str, count_column: str = "n_times"
) -> BatchTable:
    return BatchTable(
        df.sparkSession, f"{folder}/counts", schema, sum_counts_rule(count_column)
    )


def _explode_words_by_pane(lines: DataFrame, seconds: int) -> DataFrame:
    with_pane_df = lines.withColumn("pane", pane_start(col("sent_ts"), seconds))
    return with_pane_df.withColumn("word", explode(words("line")))


def _count_words_by_pane(lines: DataFrame, seconds: int) -> DataFrame:
    words_df = _explode_words_by_pane(lines, seconds)
    return words_df.groupBy("word", "pane").agg(count("*").alias("n_times"))


def _panes_to_windows(panes_df: DataFrame, window: SlidingWindow) -> DataFrame:
    window_start = from_epoch_seconds(col("start")).alias("window_start")
    return window.counts(panes_df, "word").select(window_start, "word", "n_times")


def window_counts(
    messages: WordMessages, folder: str, length: int = 10, slide: int | None = None
) -> StreamJob:
    """Count words in event-time (`sent_ts`) windows of `length` seconds, including all late data.

    A window starts every `slide` seconds; by default the windows are tumbling.
    """
    window = SlidingWindow(length, slide or length)
    panes_table = _open_counts_table(
        messages, folder, "word string, pane bigint, n_times bigint"
    )
    writer = stream_to_table(
        _extract_timestamped_lines(messages),
        panes_table,
        partial(_count_words_by_pane, seconds=window.slide),
    )
    settings = asdict(window) | {"stores": "panes"}
    return StreamJob(
        writer, folder, lambda: _panes_to_windows(panes_table.read(), window), settings
    )


def closed_window_counts(
    messages: WordMessages, folder: str, length: int = 10, lateness: int = 1800
) -> StreamJob:
    """Count words per window, flagging closed windows and counting late arrivals.

    A window `is_final` once any counted word has arrived at least `lateness` seconds after its end.
    This uses the log's arrival time, so a producer with a skewed clock cannot close a window.
    `n_times` counts all occurrences and `n_late` those that arrived after the window closed. If the
    log is read in order, their difference no longer changes once the window is final.
    """
    arrival_time = epoch_seconds(col("arrived_ts"))
    close_time = col("pane") + length + lateness

    def merge_counts(df: DataFrame) -> DataFrame:
        totals = (F.sum(name).alias(name) for name in ("n_times", "n_late"))
        return df.groupBy("word", "pane").agg(
            *totals, F.max("arrived").alias("arrived")
        )

    def count_words(lines: DataFrame) -> DataFrame:
        metrics = {
            "n_times": lit(1),
            "n_late": (arrival_time >= close_time).cast("int"),
            "arrived": arrival_time,
        }
        return merge_counts(_explode_words_by_pane(lines, length).withColumns(metrics))

    def read_window_counts() -> DataFrame:
        counts_df = counts_table.read()
        latest_arrival = counts_df.agg(F.max("arrived")).scalar()
        window_start = from_epoch_seconds(col("pane")).alias("window_start")
        is_final = (latest_arrival >= close_time).alias("is_final")
        return counts_df.select(window_start, "word", "n_times", "n_late", is_final)

    schema = "word string, pane bigint, n_times bigint, n_late bigint, arrived bigint"
    counts_table = BatchTable(
        messages.sparkSession, f"{folder}/counts", schema, merge_counts
    )
    writer = stream_to_table(
        _extract_timestamped_lines(messages, "arrived_ts"), counts_table, count_words
    )
    return StreamJob(
        writer, folder, read_window_counts, {"length": length, "lateness": lateness}
    )


def counts_over_baseline(
    messages: WordMessages,
    baseline: BaselineLines,
    folder: str,
    length: int = 10,
    keep_new_words: bool = False,
) -> StreamJob:
    """Add each window's word counts to those of a static baseline text.

    Words missing from the baseline are dropped, or get a baseline count of 0 with `keep_new_words`.
    """
    window = SlidingWindow(length, length)
    baseline_counts_df = materialize(
        word_count(baseline).withColumnRenamed("n_times", "n_baseline")
    )

    def join_baseline(batch_df: DataFrame) -> DataFrame:
        windowed_df = _panes_to_windows(_count_words_by_pane(batch_df, length), window)
        stream_counts_df = windowed_df.withColumnRenamed("n_times", "n_stream")
        joined_df = stream_counts_df.join(
            baseline_counts_df, "word", "left" if keep_new_words else "inner"
        )
        return joined_df.fillna(0, "n_baseline")

    schema = (
        "window_start timestamp_ntz, word string, n_stream bigint, n_baseline bigint"
    )
    counts_table = _open_counts_table(messages, folder, schema, "n_stream")
    n_total = col("n_stream") + col("n_baseline")
    writer = stream_to_table(
        _extract_timestamped_lines(messages), counts_table, join_baseline
    )
    settings = {"length": length, "keep_new_words": keep_new_words}
    return StreamJob(
        writer,
        folder,
        lambda: counts_table.read().withColumn("n_total", n_total),
        settings,
    )


def delivery_counts(lines: WatchedLines, folder: str) -> StreamJob:
    """Write the word counts of each batch of newly arrived files; the result is their sum."""
    schema = "word string, n_times bigint"
    counts_table = _open_counts_table(lines, folder, schema)
    return StreamJob(
        stream_to_table(_extract_lines(lines), counts_table, word_count),
        folder,
        counts_table.read,
    )


def running_totals(messages: WordMessages, folder: str) -> StreamJob:
    """Maintain each word's running total and write the totals that each batch updates.

    The totals are held in the state store, one entry per word, and restored from the checkpoint.
    """

    def get_latest_totals(df: DataFrame) -> DataFrame:
        return df.groupBy("word").agg(F.max("n_times").alias("n_times"))

    schema = "word string, n_times bigint"
    totals_table = BatchTable(
        messages.sparkSession, f"{folder}/totals", schema, get_latest_totals
    )

    def upsert_totals(updates_df: DataFrame, batch_id: int) -> None:
        if totals_table.merge(updates_df, batch_id) is None:
            # State is committed only when a batch is evaluated, so force evaluation on replay too.
            updates_df.write.format("noop").mode("append").save()

    writer = (
        word_count(_extract_lines(messages))
        .writeStream.outputMode("update")
        .foreachBatch(upsert_totals)
    )
    return StreamJob(writer, folder, totals_table.read)
