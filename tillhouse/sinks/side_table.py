"""A versioned lookup table for stream-static joins that can be refreshed while streams run.

Spark lists a static DataFrame's files only once, so a stream joined to it keeps seeing stale rows.
Catalog partitions, however, are resolved each time a micro-batch is planned. Each version is
therefore an immutable directory, and a catalog table's single partition points to the current one.
Every micro-batch sees one complete version, and Spark re-evaluates whether to broadcast it.
"""

from dataclasses import dataclass
from functools import cached_property
from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse import folders
from tillhouse.sinks.files import save
from tillhouse.sources.folder_tables import FolderTable

# Prevents a stream with a stale version listing from overwriting a publisher's newer pointer.
_pointer_lock = Lock()


@dataclass(frozen=True)
class VersionedTable:
    """A table stored as immutable versions, numbered from 1. Older versions may be deleted."""

    spark: SparkSession
    path: str
    schema: str

    def publish(self, df: DataFrame, version: int | None = None) -> int:
        """Write `df` as a version (the next one by default) and return the version number.

        Existing versions are never overwritten. Streams sharing this session's catalog see the
        latest version from their next micro-batch; other streams must call `follow` first.
        """
        version = max(self._editions(), default=0) + 1 if version is None else version
        if version not in self._editions():
            # Add a sentinel row so that even an empty version records its version number.
            sentinel_df = self.spark.range(0, 1, 1, 1).select(
                lit(True).alias("is_label")
            )
            combined_df = df.unionByName(sentinel_df, allowMissingColumns=True)
            versioned_df = combined_df.withColumn("edition", lit(version).cast("int"))
            save(versioned_df, self._folder(version), replace=False)
        self.follow()
        return version

    def follow(self, at_most: float = float("inf")) -> None:
        """Point the catalog table at the latest stored version no greater than `at_most`."""
        with _pointer_lock:
            version = max((v for v in self._editions() if v <= at_most), default=0)
            folders.create(self.spark, self._folder(version))
            self._pointer.point_at(self._folder(version))

    def live(self) -> DataFrame:
        """Return the current version's rows and `edition` column, resolved per micro-batch."""
        return self._pointer.read().filter(col("is_label").isNull()).drop("is_label")

    def live_edition(self) -> Column:
        """Return the current version number as a scalar subquery; null if none is published."""
        return self._pointer.read().filter("is_label").agg(F.max("edition")).scalar()

    @cached_property
    def _pointer(self) -> FolderTable:
        schema = f"{self.schema}, is_label boolean, edition int"
        return FolderTable.create(self.spark, self.path, schema, shared=True)

    def _editions(self) -> list[int]:
        return [v for v in folders.numbers(self.spark, self.path, "edition-") if v > 0]

    def _folder(self, version: int) -> str:
        return f"{self.path}/edition-{version:010d}"
