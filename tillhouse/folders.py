"""Hadoop file system utilities: directory listing, scratch paths and atomic publishing."""

import json
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager
from datetime import UTC, datetime

from pyspark.sql import SparkSession

_SETTINGS_NOTE = "settings.json"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop `FileSystem` and `Path` objects for `path`."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def create(spark: SparkSession, path: str) -> None:
    """Create the directory if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def get_absolute_path(spark: SparkSession, path: str) -> str:
    """Return the absolute path, without scheme or host."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath()


def get_qualified_path(spark: SparkSession, path: str, *, escaped: bool = True) -> str:
    """Return the path with scheme and host, for processes that lack the Hadoop configuration."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    hadoop_path = fs.makeQualified(hadoop_path)
    return hadoop_path.toUri().toASCIIString() if escaped else hadoop_path.toString()


def rename(spark: SparkSession, source: str, destination: str) -> None:
    """Atomically move a file or directory. The destination must not already exist."""
    (fs, src_path), (_, dst_path) = _resolve_hadoop_path(
        spark, source
    ), _resolve_hadoop_path(spark, destination)
    fs.mkdirs(dst_path.getParent())
    if fs.exists(dst_path) or not fs.rename(src_path, dst_path):
        raise OSError(f"cannot rename {source} to {destination}")


def get_size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def entries(spark: SparkSession, path: str) -> list[str]:
    """Return the sorted names of a directory's non-hidden entries, or [] if it does not exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    if not fs.exists(hadoop_path):
        return []
    names = (status.getPath().getName() for status in fs.listStatus(hadoop_path))
    return sorted(name for name in names if name[0] not in "._")


def numbers(spark: SparkSession, path: str, prefix: str = "") -> list[int]:
    """Return the numeric suffixes of entries named `<prefix><number>`, in ascending order."""
    suffixes = (
        name.removeprefix(prefix)
        for name in entries(spark, path)
        if name.startswith(prefix)
    )
    return sorted(int(suffix) for suffix in suffixes if suffix.isdecimal())


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    with publishing(spark, path) as staging_path:
        fs, hadoop_path = _resolve_hadoop_path(spark, staging_path)
        with closing(fs.create(hadoop_path, False)) as stream:
            stream.write(content)


def write_note(spark: SparkSession, path: str, note: dict) -> None:
    """Write a small JSON metadata file, such as a run's settings or details."""
    write_bytes(spark, path, json.dumps(note).encode())


def read_bytes(spark: SparkSession, path: str) -> bytes:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return bytes(stream.readAllBytes())


def read_metadata(spark: SparkSession, path: str) -> dict:
    return json.loads(read_bytes(spark, path))


def pin_settings(spark: SparkSession, folder: str, settings: dict) -> None:
    """Save the settings in `folder` on first use, and raise ValueError if they later differ."""
    if not exists(spark, f"{folder}/{_SETTINGS_NOTE}"):
        write_note(spark, f"{folder}/{_SETTINGS_NOTE}", settings)
    elif (pinned := read_pinned_settings(spark, folder)) != settings:
        raise ValueError(
            f"the work in {folder} was started with other settings: {pinned}"
        )


def read_pinned_settings(spark: SparkSession, folder: str) -> dict:
    return read_metadata(spark, f"{folder}/{_SETTINGS_NOTE}")


def run_stamp(run_time: datetime | None = None) -> str:
    """Format the run time in UTC as dd-MM-yyyy-HH-mm-ss, for naming the output directory."""
    return (run_time or datetime.now(UTC)).astimezone(UTC).strftime("%d-%m-%Y-%H-%M-%S")


def generate_unique_name() -> str:
    """Generate a name that is unique across runs and sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    # Local mode runs on a single machine, so the system temp directory is already shared.
    return f"file://{tempfile.gettempdir()}"


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return an unused path in a new shared subdirectory that is deleted on application exit."""
    scratch_dir = f"{get_shared_dir(spark)}/tillhouse-{generate_unique_name()}"
    fs, hadoop_path = _resolve_hadoop_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    fs.deleteOnExit(hadoop_path)
    return f"{scratch_dir}/{name}"


class SkipPublish(Exception):
    """Raised inside `publishing` to leave the target unchanged without failing."""


@contextmanager
def publishing(
    spark: SparkSession, path: str, *, replace: bool = True
) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `path` if the block succeeds.

    Readers never see partial output, and a failed run leaves the previous output in place.
    Replaced output is not deleted: it is kept in the same directory as `.<name>.replaced-<time>`,
    available for rollback until the site's retention policy removes it.
    """
    fs, target_path = _resolve_hadoop_path(spark, path)
    target_path = fs.makeQualified(target_path)

    def build_sibling_path(label: str):
        return target_path.getParent().suffix(
            f"/.{target_path.getName()}.{label}-{generate_unique_name()}"
        )

    def check_existing_target() -> bool:
        target_exists = fs.exists(target_path)
        if target_exists and not replace:
            raise FileExistsError(f"{path} exists and must not be replaced")
        return target_exists

    def rename_or_raise(source, destination) -> None:
        if not fs.rename(source, destination):
            raise OSError(f"cannot rename {source} to {destination}")

    check_existing_target()
    staging_path = build_sibling_path("staging")
    try:
        yield staging_path.toString()
        if check_existing_target():
            rename_or_raise(target_path, build_sibling_path("replaced"))
        rename_or_raise(staging_path, target_path)
    except SkipPublish:
        pass
    finally:
        fs.delete(staging_path, True)
