"""Register Parquet directories as partitions of an external table in the Spark catalog.

Unlike a path-based read, a catalog table provides bucketing metadata and resolves partition
locations at query planning time. Dropping the table does not delete any data.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders
from tillhouse.session import dataframe_from_plan


def make_table_name(seed: str | None = None) -> str:
    """Return a deterministic table name for `seed`, or a random one if no seed is given."""
    table_uuid = uuid.uuid5(uuid.NAMESPACE_URL, seed) if seed else uuid.uuid4()
    return f"tillhouse_{table_uuid.hex}"


@dataclass(frozen=True)
class FolderTable:
    spark: SparkSession
    name: str

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        path: str,
        schema: str,
        clauses: str = "",
        shared: bool = False,
    ) -> "FolderTable":
        """Create a table with no partitions. If `shared`, get or create one table per `path`."""
        location = folders.get_qualified_path(spark, path, escaped=False)
        name = make_table_name(location if shared else None)
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema}, folder_no int) USING parquet "
            f"PARTITIONED BY (folder_no) {clauses} LOCATION ?",
            [location],
        )
        return cls(spark, name)

    def add(self, paths: Sequence[str]) -> None:
        """Register the paths as partitions numbered from 0, skipping numbers that already exist."""
        partition_specs = (
            f"PARTITION (folder_no = {i}) LOCATION ?" for i in range(len(paths))
        )
        self._alter(f"ADD IF NOT EXISTS {' '.join(partition_specs)}", paths)

    def point_at(self, path: str) -> None:
        """Atomically set the location of the table's single partition."""
        self.add([path])
        self._alter("PARTITION (folder_no = 0) SET LOCATION ?", [path])

    def read(self) -> DataFrame:
        # The partition filter makes Spark estimate the table size from the partitions' files.
        return self.spark.table(self.name).filter("folder_no >= 0").drop("folder_no")

    def detach(self) -> DataFrame:
        """Return a DataFrame pinned to the current file listing, and drop the catalog entry."""
        optimized_plan = self.read()._jdf.queryExecution().optimizedPlan()
        self.spark.sql(f"DROP TABLE {self.name}")
        return dataframe_from_plan(self.spark, optimized_plan)

    def _alter(self, clause: str, paths: Sequence[str]) -> None:
        locations = [
            folders.get_qualified_path(self.spark, path, escaped=False)
            for path in paths
        ]
        self.spark.sql(f"ALTER TABLE {self.name} {clause}", locations)
