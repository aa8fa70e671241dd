"""Session setup for jobs that run Python code on the executors."""

import io
import zipfile
from pathlib import Path
from threading import Lock
from weakref import WeakSet

from pyspark.sql import SparkSession

from tillhouse import folders

# Spark's default is 64 MB, and each task holds several times that amount outside the JVM heap.
_ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch", 4 * 2**20

_prepared_contexts = WeakSet()
_ship_library_lock = Lock()


def prepare_workers(spark: SparkSession) -> None:
    """Limit the Arrow batch size, unless already configured, and ship the library to executors."""
    key, value = _ARROW_BATCH_BYTES
    if spark.conf.get(key, None) is None:
        spark.conf.set(key, value)
    with _ship_library_lock:
        _ship_library(spark)


def _ship_library(spark: SparkSession) -> None:
    """Zip the library and ship it to the executors, unless already submitted as an archive."""
    package_dir = Path(__file__).parent
    if spark.sparkContext in _prepared_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for file in package_dir.rglob("*.py"):
            archive.writestr(
                file.relative_to(package_dir.parent).as_posix(), file.read_bytes()
            )
    path = folders.scratch_path(
        spark, f"tillhouse-{folders.generate_unique_name()}.zip"
    )
    folders.write_bytes(spark, path, buffer.getvalue())
    spark.sparkContext.addPyFile(folders.get_qualified_path(spark, path))
    _prepared_contexts.add(spark.sparkContext)
