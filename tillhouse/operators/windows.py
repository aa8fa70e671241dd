"""Pane-based counts over sliding time windows.

Spark's `window` duplicates each row into every window that contains it: 300 copies for a ten-minute
window with a two-second slide. Here rows are pre-aggregated into panes of one slide each, and the
windows are derived from the panes, so the cost scales with input plus output size rather than with
window overlap. Times are epoch seconds.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    inline,
    lead,
    lit,
    sequence,
    struct,
)

from tillhouse.functions.times import epoch_seconds, floor_to_multiple


def pane_start(timestamp: Column, seconds: int) -> Column:
    """Return the start of the pane of length `seconds` that contains the timestamp."""
    return floor_to_multiple(epoch_seconds(timestamp), seconds)


@dataclass(frozen=True)
class SlidingWindow:
    """Windows of `length` seconds that start at every multiple of `slide` seconds."""

    length: int
    slide: int

    def __post_init__(self) -> None:
        if not 0 < self.slide <= self.length or self.length % self.slide:
            raise ValueError(
                "a window's length must be a positive multiple of its slide"
            )

    def starts(self, pane: Column) -> Column:
        """Return the start times of all windows that contain `pane`."""
        return sequence(pane - (self.length - self.slide), pane, lit(self.slide))

    def neighbours(self, pane: Column) -> Column:
        """Return all panes that share a window with `pane`."""
        max_offset = self.length - self.slide
        return sequence(pane - max_offset, pane + max_offset, lit(self.slide))

    def counts(self, panes_df: DataFrame, key: str) -> DataFrame:
        """Aggregate `n_times` from one row per (key, `pane`) to one per (key, window `start`).

        Each pane emits a positive delta at the first window that contains it and a negative delta
        after the last, and a running sum of the deltas gives every window's count. The sum restarts
        in blocks of one window length, so even a hot key is summed in small, independent groups.
        """
        if self.length == self.slide:
            return panes_df.select(key, col("pane").alias("start"), "n_times")

        def build_delta(block: Column, window_start: Column, amount: Column) -> Column:
            return struct(
                block.alias("block"), window_start.alias("at"), amount.alias("by")
            )

        pane, n_times = col("pane"), col("n_times")
        block = floor_to_multiple(pane, self.length)
        deltas = array(
            build_delta(block - self.length, pane - self.length + self.slide, n_times),
            build_delta(block, block, n_times),
            build_delta(block, pane + self.slide, -n_times),
        )
        block_window = Window.partitionBy(key, "block").orderBy("at")
        interval_end = coalesce(
            lead("at").over(block_window), col("block") + self.length
        )
        cumulative_window = block_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        # Set explicitly, or Spark would size partitions by the few input panes, not the many windows.
        n_partitions = int(
            panes_df.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        intervals_df = (
            panes_df.select(key, inline(deltas))
            .repartition(n_partitions, key, "block")
            .withColumns(
                {"until": interval_end, "n_times": F.sum("by").over(cumulative_window)}
            )
            .filter((col("until") > col("at")) & (n_times > 0))
        )
        window_starts = sequence("at", col("until") - self.slide, lit(self.slide))
        return intervals_df.select(
            key, explode(window_starts).alias("start"), "n_times"
        )
