"""A merge-on-read Parquet table of numbered batches, used for upserts and running counts."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse import folders
from tillhouse.operators.ranking import Order, first_per_group
from tillhouse.sinks.files import save

MergeRule = Callable[[DataFrame], DataFrame]

# Limit write amplification by compacting only when the rewrite budget covers the snapshot size.
# Each batch adds a fixed number of bytes to the budget, plus a multiple of its own size.
_REWRITE_BYTES_PER_BATCH = 2**28
_REWRITE_FACTOR = 4


def keep_latest_rule(keys: Sequence[str], latest_first: Order) -> MergeRule:
    """Return an upsert merge rule that keeps the latest row for each key."""
    return lambda rows: first_per_group(rows, keys, latest_first)


def sum_counts_rule(*count_columns: str) -> MergeRule:
    """Return a merge rule that sums the count columns, grouping by all other columns."""
    totals = [F.sum(name).alias(name) for name in count_columns]
    return lambda rows: rows.groupBy(rows.drop(*count_columns).columns).agg(*totals)


def save_batch(
    rows: DataFrame,
    path: str,
    batch_id: int,
    write: Callable[..., int] = save,
    **options,
) -> int | None:
    """Idempotently write a batch to its own directory under `path` and return its row count.

    If the batch already exists, it is treated as a replay: nothing is written and None is returned.
    """
    batch_dir = _folder(path, "batch", batch_id)
    if folders.exists(rows.sparkSession, batch_dir):
        return None
    return write(rows, path=batch_dir, replace=False, **{"skip_empty": True} | options)


def read_saved_batches(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    max_batch_id: float = float("inf"),
) -> DataFrame:
    """Read the batches written by `save_batch` under `path`, up to and including `max_batch_id`."""
    batch_ids = (n for n in folders.numbers(spark, path, "batch-") if n <= max_batch_id)
    return spark.read.schema(schema).parquet(
        *(_folder(path, "batch", n) for n in batch_ids)
    )


def _folder(path: str, prefix: str, number: int) -> str:
    return f"{path}/{prefix}-{number:012d}"


@dataclass(frozen=True)
class BatchTable:
    """A snapshot plus subsequent batches, combined by a merge rule at read time.

    The cost of merging a batch scales with the batch size, not the table size. Existing files are
    never modified, so an interrupted write leaves the table readable. To keep reads fast, the table
    is compacted periodically: `generation-N` holds a snapshot of all batches before N and receives
    later batches. Only the latest generation is read; older ones can be deleted.

    Attributes:
        compact_after: Minimum number of batches per generation, or None to disable automatic
            compaction. Large tables wait for more batches to limit write amplification.
    """

    spark: SparkSession
    path: str
    schema: StructType | str
    merge_rule: MergeRule
    compact_after: int | None = 32

    def merge(
        self, rows: DataFrame, batch_id: int | None = None, **options
    ) -> int | None:
        """Append a batch, which must have unique keys, and return its row count.

        Batch ids must be strictly increasing and auto-increment by default. An id at or below the
        last one is treated as a replay: nothing is written and None is returned.
        """
        generation, batch_ids = self._state()
        next_batch_id = max(batch_ids, default=generation - 1) + 1
        if batch_id is not None and batch_id < next_batch_id:
            return None
        if self._compaction_is_due(generation, len(batch_ids)):
            self.compact()
            generation = next_batch_id
        return save_batch(
            rows, self._generation(generation), batch_id or next_batch_id, **options
        )

    def read(
        self, key_filter: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> DataFrame:
        """Return the current table contents, or an empty DataFrame if the table does not exist.

        `key_filter` is applied before the merge rule, so only the selected keys are shuffled.
        """
        generation, batch_ids = self._state()
        snapshot_paths = [self._snapshot(generation)] if generation else []
        paths = snapshot_paths + self._batch_folders(generation, batch_ids)
        rows = key_filter(self._scan(paths))
        return (
            self.merge_rule(rows).selectExpr(*rows.columns) if len(paths) > 1 else rows
        )

    def read_batches(self, since: int = 0) -> DataFrame:
        """Return the unmerged rows of the latest generation's batches with id >= `since`."""
        generation, batch_ids = self._state()
        return self._scan(
            self._batch_folders(generation, [n for n in batch_ids if n >= since])
        )

    def last_number(self) -> int:
        """Return the id of the last merged batch, or -1 if there is none."""
        generation, batch_ids = self._state()
        return max(batch_ids, default=generation - 1)

    def compact(self) -> None:
        """Start a new generation whose snapshot has one row per key."""
        _, batch_ids = self._state()
        if batch_ids:
            generation_dir = self._generation(batch_ids[-1] + 1)
            with folders.publishing(
                self.spark, generation_dir, replace=False
            ) as staging_dir:
                self.read().write.parquet(f"{staging_dir}/snapshot")

    def _state(self) -> tuple[int, list[int]]:
        """Return the latest generation number and its batch ids."""
        generation = max(
            folders.numbers(self.spark, self.path, "generation-"), default=0
        )
        return generation, folders.numbers(
            self.spark, self._generation(generation), "batch-"
        )

    def _compaction_is_due(self, generation: int, n_batches: int) -> bool:
        if self.compact_after is None or n_batches < self.compact_after:
            return False
        snapshot_bytes = (
            folders.get_size_in_bytes(self.spark, self._snapshot(generation))
            if generation
            else 0
        )
        batch_bytes = (
            folders.get_size_in_bytes(self.spark, self._generation(generation))
            - snapshot_bytes
        )
        rewrite_budget = (
            n_batches * _REWRITE_BYTES_PER_BATCH + batch_bytes * _REWRITE_FACTOR
        )
        return rewrite_budget >= snapshot_bytes

    def _generation(self, generation: int) -> str:
        return _folder(self.path, "generation", generation)

    def _snapshot(self, generation: int) -> str:
        return f"{self._generation(generation)}/snapshot"

    def _batch_folders(self, generation: int, batch_ids: list[int]) -> list[str]:
        return [
            _folder(self._generation(generation), "batch", batch_id)
            for batch_id in batch_ids
        ]

    def _scan(self, paths: list[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*paths)
