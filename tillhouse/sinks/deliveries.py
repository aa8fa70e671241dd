"""Exactly-once delivery of rows to an external system through a user-supplied writer.

Spark retries failed tasks and may speculatively execute slow ones, so a plain `foreachPartition`
can write duplicates. Two mechanisms prevent this. First, rows are staged as numbered parts, so a
part has the same rows in every attempt regardless of changes to the input or the cluster. Second,
the writer commits each part atomically, keyed by its name and number.
"""

import logging
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from py4j.protocol import Py4JJavaError
from pyarrow import fs
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import regexp_extract, zeroifnull
from pyspark.sql.types import StructType

from tillhouse import folders
from tillhouse.operators.user_rules import Batches, Columns, iter_groups, map_partitions
from tillhouse.session import clone_session
from tillhouse.sinks.files import save
from tillhouse.sources.formats import AnyTable

log = logging.getLogger(__name__)

_PART_COLUMN = "_delivery_part"

# Read exactly one whole file per task, so a staged part reaches its writer without a shuffle.
_FILE_PER_TASK_CONF = {
    "spark.sql.files.maxPartitionBytes": 2**40,
    "spark.sql.files.openCostInBytes": 2**40,
}


@dataclass(frozen=True)
class Part:
    """Identifies a writer's unit of work. Its name, number and rows are stable across retries."""

    target: str
    name: str
    number: int


class PartWriter(ABC):
    """Writer for one attempt at one part. Created on the executor, so it can open connections."""

    @abstractmethod
    def is_committed(self) -> bool:
        """Return whether this part is already committed, in which case the write is skipped."""

    @abstractmethod
    def write(self, rows: pa.RecordBatch) -> None:
        """Write a batch of rows without making them visible to readers."""

    @abstractmethod
    def commit(self) -> None:
        """Atomically make all rows visible. Must be idempotent for an already committed part."""

    @abstractmethod
    def close(self) -> None:
        """Release resources and discard uncommitted rows. Always called, even after a failure."""


class FolderWriter(PartWriter):
    """Writes a part as a single Parquet file under `target`/`name`, hidden until committed.

    The target is opened through Arrow rather than Hadoop, so it must be a mounted directory or a
    URI that Arrow supports.
    """

    def __init__(self, part: Part):
        self._files, root = fs.FileSystem.from_uri(part.target)
        self._folder = f"{root}/{part.name}"
        self._final = f"{self._folder}/part-{part.number:06d}.parquet"
        self._hidden = f"{self._folder}/.attempt-{uuid.uuid4().hex}"
        self._open_file = None

    def is_committed(self) -> bool:
        return self._files.get_file_info(self._final).is_file

    def write(self, rows: pa.RecordBatch) -> None:
        if self._open_file is None:
            self._files.create_dir(self._folder)
            self._open_file = pq.ParquetWriter(self._hidden, rows.schema, self._files)
        self._open_file.write_batch(rows)

    def commit(self) -> None:
        self._open_file.close()
        self._files.move(self._hidden, self._final)
        self._open_file = None

    def close(self) -> None:
        if self._open_file is not None:
            self._open_file.close()
            self._files.delete_file(self._hidden)


def _stage_parts(rows: DataFrame, path: str) -> DataFrame:
    """Stage one file (part) per partition, unless already staged, and read the parts back."""
    if not folders.exists(rows.sparkSession, path):
        save(rows, path, replace=False, maxRecordsPerFile=0)
    staged = (
        clone_session(rows.sparkSession, _FILE_PER_TASK_CONF)
        .read.schema(rows.schema)
        .parquet(path)
    )
    number = regexp_extract(
        staged.metadataColumn("_metadata").file_name, "^part-([0-9]+)", 1
    )
    return staged.withColumn(_PART_COLUMN, number.cast("int"))


def _deliver_part(batches: Batches, writer: PartWriter) -> int:
    """Write and commit one part, unless it is already committed, and return its row count."""
    n_rows = 0
    with closing(writer):
        should_write = not writer.is_committed()
        for batch in batches:
            n_rows += len(batch)
            if should_write:
                writer.write(batch.drop_columns(_PART_COLUMN))
        if should_write:
            writer.commit()
    return n_rows


def deliver(
    rows: AnyTable,
    open_writer: Callable[[Part], PartWriter],
    target: str,
    name: str,
    work: str,
    n_attempts: int = 3,
) -> int:
    """Write each partition through its own writer and return the total row count.

    If Spark exhausts its task retries, the delivery is retried, up to `n_attempts` attempts in
    total, skipping committed parts. A later call with the same `name` and `work` directory resumes
    with the rows staged by the first call, and opens no writers if the delivery is complete.
    No writer is opened for an empty partition.
    """
    if n_attempts < 1:
        raise ValueError("a delivery takes at least one attempt")
    spark = rows.sparkSession
    state_dir = f"{work}/{name}"
    folders.pin_settings(spark, state_dir, {"target": target})
    if folders.exists(spark, f"{state_dir}/receipt.json"):
        return folders.read_metadata(spark, f"{state_dir}/receipt.json")["n_rows"]

    def write_partition(batches: Batches) -> Iterator[Columns]:
        for (number,), part in iter_groups(batches, [_PART_COLUMN]):
            yield {
                "n_rows": [_deliver_part(part, open_writer(Part(target, name, number)))]
            }

    parts = _stage_parts(rows, f"{state_dir}/rows")
    for attempt in range(1, n_attempts + 1):
        row_counts = map_partitions(parts, write_partition, "n_rows bigint")
        try:
            n_rows = row_counts.agg(zeroifnull(F.sum("n_rows"))).first()[0]
            break
        except (PySparkException, Py4JJavaError):
            if attempt == n_attempts:
                raise
            log.warning("attempt %d of delivery %s failed; trying again", attempt, name)
    folders.write_note(spark, f"{state_dir}/receipt.json", {"n_rows": n_rows})
    return n_rows


def read_delivered(
    spark: SparkSession, target: str, name: str, schema: StructType
) -> DataFrame:
    """Read the rows that `FolderWriter` has committed for a delivery."""
    path = f"{target}/{name}"
    return spark.read.schema(schema).parquet(
        *([path] if folders.exists(spark, path) else [])
    )


def deliver_to_folder(rows: AnyTable, target: str, name: str, work: str) -> DataFrame:
    """Deliver rows to `target`/`name` exactly once and read back the committed parts."""
    spark = rows.sparkSession
    deliver(rows, FolderWriter, folders.get_qualified_path(spark, target), name, work)
    return read_delivered(spark, target, name, rows.schema)
