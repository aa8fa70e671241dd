"""A partitioned Parquet table with dynamic partition overwrite and rollback.

Spark's built-in dynamic overwrite deletes old partitions one by one, so a failure mid-commit leaves
the table inconsistent and unrecoverable. This module stages the new partitions first, moves the old
ones to a backup directory instead of deleting them, and records the swap in a manifest so that a
failed load can be rolled back. The table remains plain Parquet that any engine can read.
"""

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl, regexp_extract, zeroifnull

from tillhouse import folders
from tillhouse.sinks.files import rebalance_for_write

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PartitionedTable:
    """A table partitioned by the columns in `levels`. Concurrent loads are not supported.

    Each row is stored with its `load_no`; rows from other writers are treated as load 0. Data
    overwritten by load N stays in `_loads/load-N/replaced` until a retention policy deletes it.
    """

    spark: SparkSession
    path: str
    schema: str
    levels: Sequence[str]

    def replace(
        self, df: DataFrame, load_no: int | None = None, scope: Column | None = None
    ) -> int:
        """Overwrite the partitions present in `df` and return the load number.

        Load numbers must increase, and are incremented by one by default. Reusing the number of a
        committed load is a no-op, so retries are idempotent.

        `scope` is a predicate on the partition columns that selects the target partitions. Target
        partitions with no rows in `df` are emptied. Any out-of-scope row fails the load, since it
        would otherwise overwrite its entire partition.
        """
        return self._load(df, load_no, scope)

    def take_back(self, load_no: int) -> int:
        """Revert a committed load by restoring its backup as a new load; return the new number.

        Partitions added by the reverted load are emptied. Fails if a later load modified any of the
        same partitions, or if the backed-up rows have been deleted.
        """
        committed_loads = self._finished_loads()
        if load_no not in committed_loads:
            raise ValueError(f"{self.path} has no load {load_no}")
        affected_partitions = self._touched_by(load_no)
        for later_load in committed_loads[committed_loads.index(load_no) + 1 :]:
            if affected_partitions & self._touched_by(later_load):
                raise ValueError(
                    f"taking back load {load_no} would undo load {later_load} too"
                )
        backup_df = self._scan(f"{self._load_folder(load_no)}/replaced")
        counts_df = self.replaced_counts().filter(col("load_no") == load_no)
        if (
            backup_df.count()
            != counts_df.agg(zeroifnull(F.sum("n_replaced"))).first()[0]
        ):
            raise FileNotFoundError(
                f"rows that load {load_no} replaced have been cleared"
            )
        return self._load(backup_df, covered=affected_partitions)

    def roll_back(self) -> None:
        """Roll back a load that was interrupted while swapping partitions, if there is one."""
        if manifest := self._pending_note():
            for partition in manifest["partitions"]:
                if not folders.exists(self.spark, f"{self._pending}/new/{partition}"):
                    self._move(partition, self.path, f"{self._pending}/new")
                self._move(partition, f"{self._pending}/replaced", self.path)
            for partition in manifest["emptied"]:
                self._move(partition, f"{self._pending}/replaced", self.path)
            failed_dir = f"{self.path}/_loads/failed-{folders.generate_unique_name()}"
            folders.rename(self.spark, self._pending, failed_dir)

    def read(self) -> DataFrame:
        """Read the table as of the last committed load, even if a later one was interrupted."""
        if manifest := self._pending_note():
            df = self._scan(self.path).unionByName(
                self._scan(f"{self._pending}/replaced")
            )
            return df.filter(col("load_no") != manifest["load_no"])
        return self._scan(self.path)

    def replaced_counts(self) -> DataFrame:
        """Return the overwritten row count (`n_replaced`) per partition and `load_no`."""
        paths = (
            f"{self._load_folder(load_no)}/counts" for load_no in self._finished_loads()
        )
        return self.spark.read.schema(self._counts([], 0).schema).parquet(*paths)

    @property
    def _pending(self) -> str:
        return f"{self.path}/_loads/pending"

    def _pending_note(self) -> dict | None:
        path = f"{self._pending}/note.json"
        return (
            folders.read_metadata(self.spark, path)
            if folders.exists(self.spark, path)
            else None
        )

    def _load_folder(self, load_no: int) -> str:
        return f"{self.path}/_loads/load-{load_no:010d}"

    def _finished_loads(self) -> list[int]:
        return folders.numbers(self.spark, f"{self.path}/_loads", "load-")

    def _touched_by(self, load_no: int) -> set[str]:
        manifest = folders.read_metadata(
            self.spark, f"{self._load_folder(load_no)}/note.json"
        )
        return {*manifest["partitions"], *manifest["emptied"]}

    def _stored_partitions(self, scope: Column) -> list[str]:
        """List the existing partition directories that match `scope`, as Spark named them."""
        if not folders.entries(self.spark, self.path):
            return []
        table_df = self.spark.read.schema(self.schema).parquet(self.path)
        partition_pattern = f"/((?:[^/]+/){{{len(self.levels)}}})[^/]+$"
        dir_col = regexp_extract("_metadata.file_path", partition_pattern, 1).alias(
            "_folder"
        )
        dirs_df = (
            table_df.select(*self.levels, dir_col)
            .filter(scope)
            .select("_folder")
            .distinct()
        )
        return [unquote(name) for (name,) in dirs_df.collect()]

    def _refuse_strays(self, staged_path: str, scope: Column) -> None:
        """Raise if any staged row is outside `scope`.

        Checks the written files because Spark could push an inline check below the caller's join.
        """
        invalid_df = (
            self._scan(staged_path).filter(~nvl(scope, lit(False))).select(*self.levels)
        )
        if row := invalid_df.first():
            raise ValueError(
                f"the load has rows outside the scope, such as of {row.asDict()}"
            )

    def _load(
        self,
        df: DataFrame,
        load_no: int | None = None,
        scope: Column | None = None,
        covered: Iterable[str] = (),
    ) -> int:
        """Swap in the partitions of `df` and empty any others in `scope` or `covered`."""
        self.roll_back()
        committed_loads = self._finished_loads()
        last_load_no = max(committed_loads, default=0)
        load_no = last_load_no + 1 if load_no is None else load_no
        if load_no in committed_loads:
            log.info("load %d is in %s already", load_no, self.path)
            return load_no
        if load_no <= last_load_no:
            raise ValueError(
                f"load {load_no} would undo load {last_load_no} of {self.path}"
            )

        partitions = self._prepare(df, load_no, scope, covered)
        try:
            for partition in partitions:
                self._move(partition, self.path, f"{self._pending}/replaced")
                self._move(partition, f"{self._pending}/new", self.path)
            folders.rename(self.spark, self._pending, self._load_folder(load_no))
        except BaseException:
            self.roll_back()
            raise
        log.info(
            "load %d replaced %d partitions of %s", load_no, len(partitions), self.path
        )
        return load_no

    def _prepare(
        self, df: DataFrame, load_no: int, scope: Column | None, covered: Iterable[str]
    ) -> list[str]:
        """Run all of a load's Spark jobs without modifying the table; return its partitions."""
        load_df = rebalance_for_write(
            df.withColumn("load_no", lit(load_no).cast("int")), *self.levels
        )
        with folders.publishing(
            self.spark, self._pending, replace=False
        ) as staging_dir:
            load_df.write.partitionBy(*self.levels).parquet(f"{staging_dir}/new")
            if scope is not None:
                self._refuse_strays(f"{staging_dir}/new", scope)
                covered = self._stored_partitions(scope)
            partitions = [""]
            for _ in self.levels:
                partitions = [
                    f"{parent}{name}/"
                    for parent in partitions
                    for name in folders.entries(
                        self.spark, f"{staging_dir}/new/{parent}"
                    )
                ]
            emptied = sorted(set(covered).difference(partitions))
            self._counts(partitions + emptied, load_no).write.parquet(
                f"{staging_dir}/counts"
            )
            manifest = {
                "load_no": load_no,
                "partitions": partitions,
                "emptied": emptied,
            }
            folders.write_note(self.spark, f"{staging_dir}/note.json", manifest)
        return partitions + emptied

    def _counts(self, partitions: Sequence[str], load_no: int) -> DataFrame:
        existing_df = self._scan(self.path, partitions).withColumn(
            "load_no", lit(load_no)
        )
        return existing_df.groupBy(*self.levels, "load_no").agg(
            count("*").alias("n_replaced")
        )

    def _move(self, partition: str, source: str, destination: str) -> None:
        if folders.exists(self.spark, f"{source}/{partition}"):
            folders.rename(
                self.spark, f"{source}/{partition}", f"{destination}/{partition}"
            )

    def _scan(self, root: str, partitions: Sequence[str] = ("",)) -> DataFrame:
        paths = [f"{root}/{partition}" for partition in partitions]
        paths = [path for path in paths if folders.exists(self.spark, path)]
        reader = self.spark.read.schema(f"{self.schema}, load_no int")
        df = (reader.option("basePath", root) if paths else reader).parquet(*paths)
        return df.withColumn("load_no", zeroifnull("load_no"))
