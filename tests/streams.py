"""Helpers for sending incremental input to streaming jobs and simulating crashes."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from types import ModuleType

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tests.support import make_arrow_table
from tillhouse.sources.messages import MESSAGE_LOG, MessageSource
from tillhouse.streaming.jobs import to_each

NOON = datetime(2024, 3, 1, 12)


def at(seconds: float | None) -> datetime | None:
    """Return the timestamp `seconds` after NOON, or None if `seconds` is None."""
    return None if seconds is None else NOON + timedelta(seconds=seconds)


class TopicLog:
    """A file-backed message log for a single topic."""

    def __init__(self, folder: Path, topic: str):
        folder.mkdir()
        self._folder = folder
        self._topic = topic
        self._n_messages = 0

    def read(self, spark: SparkSession) -> DataFrame:
        return MessageSource((self._topic,)).read(spark, str(self._folder))

    def append(
        self, messages: Iterable[tuple[float | None, float, str | None]]
    ) -> None:
        """Append one file of (event time, arrival time, payload), with times in seconds after NOON."""
        rows = [
            (self._topic, 0, offset, at(event_time), at(arrival_time), payload)
            for offset, (event_time, arrival_time, payload) in enumerate(
                messages, self._n_messages
            )
        ]
        self._n_messages += len(rows)
        # Reverse the rows, as order within a file must not matter. Keep the file hidden until complete.
        pq.write_table(
            make_arrow_table(MESSAGE_LOG.schema, rows[::-1]), self._folder / ".new"
        )
        (self._folder / ".new").rename(self._folder / f"{self._n_messages}.parquet")


def wait_for_stream(query: StreamingQuery) -> None:
    """Wait for all input twice, as the first wait may use a listing that predates the latest file."""
    query.processAllAvailable()
    query.processAllAvailable()


def delete_last_commit(folder: Path) -> None:
    """Simulate a crash after the last batch was written but before it was committed to the checkpoint."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@contextmanager
def crashing_after_outputs(module: ModuleType) -> Iterator[None]:
    """Inject and expect a failure in the module's job after its next batch writes all outputs."""

    def crash(_batch_df: DataFrame, _batch_id: int) -> None:
        raise OSError("made-up crash")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(module, "to_each", lambda *outputs: to_each(*outputs, crash))
        with pytest.raises(StreamingQueryException, match="made-up crash"):
            yield
