"""Top-k hashtags over sliding windows.

Streaming DataFrames do not support ranking, and a late message can change the ranking of a window
that ended long ago. Each batch therefore merges its counts into a table of panes, and the affected
windows are re-ranked from the neighboring panes.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, lit, split

from tillhouse.functions.times import from_epoch_seconds
from tillhouse.operators.ranking import top_k_per_group
from tillhouse.operators.windows import SlidingWindow, pane_start
from tillhouse.sinks.batch_table import BatchTable, sum_counts_rule, keep_latest_rule
from tillhouse.sources.messages import MessageSource
from tillhouse.streaming.jobs import StreamJob

STATUSES = MessageSource(("statuses",))
StatusMessages = Annotated[DataFrame, STATUSES]

_PANE_SCHEMA = "pane bigint, hashtag string, n_times bigint"
_RANKING_SCHEMA = (
    "window_seconds int, window_start timestamp_ntz, place int, hashtag string, n_times bigint, "
    "n_hashtags bigint, batch_no bigint"
)


def _count_hashtags_by_pane(statuses: DataFrame, slide: int) -> DataFrame:
    return (
        statuses.withColumn("pane", pane_start(col("sent_ts"), slide))
        .select("pane", explode(split("payload", " ")).alias("hashtag"))
        .filter(col("hashtag").startswith("#"))
        .groupBy("pane", "hashtag")
        .agg(count("*").alias("n_times"))
    )


def _rank_affected_windows(
    panes: DataFrame, updated_panes: DataFrame, windows: Sequence[SlidingWindow], k: int
) -> DataFrame:
    """Return the top k hashtags of every window that contains one of `updated_panes`."""
    pane = col("pane")
    window_key = ["window_seconds", "start"]

    def union_over_windows(build_df: Callable[[SlidingWindow], DataFrame]) -> DataFrame:
        dfs = (
            build_df(window).withColumn("window_seconds", lit(window.length))
            for window in windows
        )
        return reduce(DataFrame.unionByName, dfs)

    longest_window = max(windows, key=lambda window: window.length)
    required_panes = updated_panes.select(
        explode(longest_window.neighbours(pane)).alias("pane")
    ).distinct()
    neighbor_panes = panes.join(required_panes, "pane", "left_semi")
    counts = union_over_windows(lambda window: window.counts(neighbor_panes, "hashtag"))
    affected_windows = union_over_windows(
        lambda window: updated_panes.select(explode(window.starts(pane)).alias("start"))
    )
    distinct_counts = counts.groupBy(window_key).agg(count("*").alias("n_hashtags"))
    return (
        top_k_per_group(counts, window_key, [desc("n_times"), "hashtag"], k)
        .join(distinct_counts, window_key)
        .join(affected_windows.distinct(), window_key)
        .withColumn("window_start", from_epoch_seconds(col("start")))
        .drop("start")
    )


def popular_hashtags(
    messages: StatusMessages,
    folder: str,
    lengths: Sequence[int] = (60, 10),
    slide: int = 2,
    k: int = 10,
) -> StreamJob:
    """Rank the top k hashtags per sliding window. `lengths` and `slide` are in seconds."""
    spark = messages.sparkSession
    windows = [SlidingWindow(length, slide) for length in lengths]
    max_pane_offset = max(lengths) - slide
    panes = BatchTable(
        spark, f"{folder}/panes", _PANE_SCHEMA, sum_counts_rule("n_times")
    )
    merge_rule = keep_latest_rule(
        ["window_seconds", "window_start", "place"], [desc("batch_no")]
    )
    rankings = BatchTable(spark, f"{folder}/rankings", _RANKING_SCHEMA, merge_rule)

    def update_rankings(batch: DataFrame, batch_id: int) -> None:
        panes.merge(_count_hashtags_by_pane(batch, slide), batch_id)
        updated_panes = panes.read_batches(since=batch_id).select("pane")
        min_pane, max_pane = updated_panes.agg(F.min("pane"), F.max("pane")).first()
        if min_pane is None:
            return
        candidate_panes = panes.read().filter(
            col("pane").between(min_pane - max_pane_offset, max_pane + max_pane_offset)
        )
        ranked_df = _rank_affected_windows(
            candidate_panes, updated_panes.distinct(), windows, k
        )
        rankings.merge(
            ranked_df.withColumn("batch_no", lit(batch_id).cast("bigint")), batch_id
        )

    tagged_df = messages.filter(
        col("sent_ts").isNotNull() & col("payload").contains("#")
    )
    writer = tagged_df.select("sent_ts", "payload").writeStream.foreachBatch(
        update_rankings
    )
    settings = {"lengths": sorted(lengths), "slide": slide, "k": k}
    return StreamJob(writer, folder, lambda: rankings.read().drop("batch_no"), settings)
