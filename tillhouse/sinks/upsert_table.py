"""A merge-on-read keyed table whose upsert cost scales with the load size, not the table size."""

from collections import defaultdict
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, pmod, spark_partition_id

from tillhouse import folders
from tillhouse.operators.joins import fits_broadcast
from tillhouse.operators.placement import materialize
from tillhouse.session import with_session_conf
from tillhouse.sinks.batch_table import MergeRule
from tillhouse.sources.folder_tables import FolderTable, make_table_name

# Compact a shard when its deltas reach this count, or this fraction of its base part's size.
_MAX_LATER_PARTS = 32
_MAX_LATER_SHARE = 0.25
# Below this total delta size, merging on read is cheaper than rewriting the shard after each load.
_LEAST_BYTES_TO_COMPACT = 2**24
# Cells (rows x columns) sorted per task. This is about 200 MB for short values.
_CELLS_PER_TASK = 2**24

_PARTITIONS = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class UpsertTable:
    """A table sharded by key hash. Each shard consists of a base part and subsequent deltas.

    Each write atomically publishes one directory with a part for every affected shard:
    `N-load/shard=K` appends to shard K, and `N-compacted/shard=K` supersedes all its earlier parts.
    Keys are unique within a part. Shards are Spark buckets and a join reads each in a single task,
    so choose `n_shards` for a few GB per shard.
    """

    spark: SparkSession
    path: str
    schema: str
    keys: Sequence[str]
    merge_rule: MergeRule
    n_shards: int

    def merge(self, rows: DataFrame) -> None:
        """Upsert the rows, then compact any affected shards that reach a compaction threshold."""
        folders.pin_settings(self.spark, self.path, {"n_buckets": self.n_shards})
        affected_shards = folders.entries(self.spark, self._write(rows, "load"))
        parts = self._parts()
        self._compact(
            parts[shard] for shard in affected_shards if self._is_due(parts[shard])
        )

    def compact(self) -> None:
        """Compact every shard that has more than one part."""
        self._compact(parts for parts in self._parts().values() if len(parts) > 1)

    def read(self) -> DataFrame:
        """Read the current snapshot. Base rows with no matching delta are never shuffled.

        Delta keys are broadcast if small enough. Otherwise only those keys are shuffled, each to
        the task that scans its shard.
        """
        shards = self._parts().values()
        base_only_df = self._scan(parts[0] for parts in shards if len(parts) == 1)
        shards_with_deltas = [parts for parts in shards if len(parts) > 1]
        if not shards_with_deltas:
            return base_only_df
        base_df = self._scan_as_buckets([parts[0] for parts in shards_with_deltas])
        delta_df = self._scan(
            part for parts in shards_with_deltas for part in parts[1:]
        )
        keys = list(self.keys)
        delta_keys_df = materialize(delta_df.select(keys).hint("rebalance"))
        if not fits_broadcast(delta_keys_df):
            # A hash join also avoids sorting the base rows. Compaction bounds delta keys per shard.
            delta_keys_df = delta_keys_df.hint("shuffle_hash")
        unchanged_df, matched_df = (
            base_df.join(delta_keys_df, keys, how) for how in ("left_anti", "left_semi")
        )
        merged_df = self.merge_rule(delta_df.unionByName(matched_df))
        return base_only_df.unionByName(unchanged_df).unionByName(merged_df)

    def _parts(self) -> dict[str, list[str]]:
        """Return the active part directories of each shard, oldest first."""
        parts = defaultdict(list)
        for commit_dir in folders.entries(self.spark, f"{self.path}/data"):
            for shard in folders.entries(self.spark, f"{self.path}/data/{commit_dir}"):
                if commit_dir.endswith("compacted"):
                    parts[shard].clear()
                parts[shard].append(f"{self.path}/data/{commit_dir}/{shard}")
        return parts

    def _is_due(self, parts: list[str]) -> bool:
        if len(parts) == 1:
            return False
        base_size, *delta_sizes = (
            folders.get_size_in_bytes(self.spark, part) for part in parts
        )
        size_limit_reached = sum(delta_sizes) >= max(
            _MAX_LATER_SHARE * base_size, _LEAST_BYTES_TO_COMPACT
        )
        return size_limit_reached or len(delta_sizes) >= _MAX_LATER_PARTS

    def _compact(self, shards: Iterable[list[str]]) -> None:
        if parts := [part for shard in shards for part in shard]:
            self._write(self._scan(parts), "compacted")

    def _write(self, rows: DataFrame, kind: str) -> str:
        last_commit = max(
            folders.entries(self.spark, f"{self.path}/data"), default="0"
        ).split("-")[0]
        folder = f"{self.path}/data/{int(last_commit) + 1:012d}-{kind}"
        shard_id = pmod(F.hash(*self.keys), lit(self.n_shards))
        merged_df = self.merge_rule(self._dealt(rows, shard_id))
        self._save_as_buckets(merged_df.withColumn("shard", shard_id), folder)
        return folder

    def _dealt(self, rows: DataFrame, shard_id: Column) -> DataFrame:
        """Repartition the rows so that each partition is small enough to sort in memory.

        The shuffle must precede the merge rule, which would otherwise sort each input split in
        full. Wide rows take about 30 times more space in memory than in Parquet.
        """
        key_counts_df = rows.groupBy(*self.keys).agg(count("*").alias("_n"))
        shard_stats_df = key_counts_df.groupBy(shard_id).agg(
            F.sum("_n").alias("rows"), F.max("_n").alias("most")
        )
        max_shard_rows, max_key_rows = shard_stats_df.agg(
            F.max("rows"), F.max("most")
        ).first()
        rows_per_task = _CELLS_PER_TASK // len(rows.columns)
        # Repartitioning by key uses the same hash as sharding. With a partition count that is a
        # multiple of the shard count, each partition maps to one shard and produces one file.
        n_partitions = self.n_shards * ceil((max_shard_rows or 1) / rows_per_task)
        configured_df = with_session_conf(rows, {_PARTITIONS: n_partitions})
        if (max_key_rows or 0) <= rows_per_task:
            return configured_df.repartition(n_partitions, *self.keys)
        # A hot key is too large for one task, so salt by input partition and let the merge rule
        # reduce it in parallel.
        return configured_df.repartition(n_partitions, *self.keys, spark_partition_id())

    def _save_as_buckets(self, rows: DataFrame, folder: str) -> None:
        """Write buckets via a temporary external table, since `bucketBy` requires the catalog."""
        with folders.publishing(self.spark, folder, replace=False) as staging_dir:
            table_name = make_table_name()
            writer = rows.write.partitionBy("shard").bucketBy(self.n_shards, *self.keys)
            writer.saveAsTable(table_name, "parquet", path=staging_dir)
            self.spark.sql(f"DROP TABLE {table_name}")
            if not folders.entries(self.spark, staging_dir):
                raise folders.SkipPublish

    def _scan_as_buckets(self, parts: Sequence[str]) -> DataFrame:
        """Read one part per shard as a bucketed table, which Spark can join without a shuffle."""
        n_shards = folders.read_pinned_settings(self.spark, self.path)["n_buckets"]
        bucket_clause = f"CLUSTERED BY ({', '.join(self.keys)}) INTO {n_shards} BUCKETS"
        table = FolderTable.create(self.spark, self.path, self.schema, bucket_clause)
        table.add(parts)
        return table.detach()

    def _scan(self, parts: Iterable[str]) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(*parts)
