"""Tests for exactly-once delivery to an external system under writer failures."""

import math
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from tests.awkward_tables import TEXT_VALUES
from tests.support import make_df, collect_sorted_rows
from tillhouse.sinks.deliveries import (
    FolderWriter,
    Part,
    deliver,
    deliver_to_folder,
    read_delivered,
)


@pytest.fixture
def outside(spark, tmp_path, configure):
    """Provide a directory-backed sink that logs writer calls and can inject failures."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 10)
    call_log = tmp_path / "diary"
    target = str(tmp_path / "target")

    class FakeExternalSink:
        def deliver(self, df, fail_after=None, n_failures=0, n_attempts=3):
            class RecordingWriter(FolderWriter):
                def __init__(self, part):
                    super().__init__(part)
                    self.number = part.number
                    self.record("open")

                def record(self, step):
                    with call_log.open("a") as log_file:
                        log_file.write(f"{step} {self.number}\n")
                    is_failure_point = (step, self.number) == (fail_after, 1)
                    if (
                        is_failure_point
                        and call_log.read_text().count("open 1") <= n_failures
                    ):
                        raise ConnectionError("made-up failure")

                def write(self, rows):
                    super().write(rows)
                    self.record("write")

                def commit(self):
                    super().commit()
                    self.record("commit")

                def close(self):
                    super().close()
                    self.record("close")

            return deliver(
                df, RecordingWriter, target, "march", str(tmp_path / "work"), n_attempts
            )

        def ids(self):
            return [
                row_id
                for row_id, in collect_sorted_rows(
                    read_delivered(spark, target, "march", "id bigint")
                )
            ]

        def steps(self):
            return Counter(call_log.read_text().splitlines())

    return FakeExternalSink()


def test_opens_one_writer_per_partition_and_skips_completed_delivery(spark, outside):
    assert outside.deliver(spark.range(0, 90, 1, 3)) == 90
    assert outside.deliver(spark.range(0, 90, 1, 5)) == 90
    expected_calls = {"open": 1, "write": 3, "commit": 1, "close": 1}
    assert outside.steps() == {
        f"{step} {partition_id}": expected_calls[step]
        for step in expected_calls
        for partition_id in range(3)
    }
    assert outside.ids() == list(range(90))


@pytest.mark.parametrize("step", ["write", "commit"])
def test_writer_retry_does_not_lose_or_duplicate_rows(spark, outside, step):
    assert outside.deliver(spark.range(0, 90, 1, 3), step, n_failures=1) == 90
    call_counts = outside.steps()
    assert outside.ids() == list(range(90))
    assert (call_counts["open 1"], call_counts["close 1"], call_counts["commit 1"]) == (
        2,
        2,
        1,
    )


def test_failed_delivery_resumes_with_original_partitions(spark, outside):
    with pytest.raises(PythonException, match="made-up failure"):
        outside.deliver(spark.range(0, 90, 1, 3), "write", n_failures=2, n_attempts=2)
    assert set(outside.ids()).isdisjoint(range(30, 60)) and len(outside.ids()) % 30 == 0
    assert outside.deliver(spark.range(90).repartition(7)) == 90
    assert outside.ids() == list(range(90))


def test_speculative_task_attempts_commit_partition_once(spark, tmp_path):
    writers = [FolderWriter(Part(str(tmp_path), "march", 0)) for _ in range(2)]
    for writer in writers:
        writer.write(pa.record_batch({"id": [1, 1]}))
    assert read_delivered(spark, str(tmp_path), "march", "id bigint").collect() == []
    for writer in writers:
        writer.commit()
        writer.close()
    assert collect_sorted_rows(
        read_delivered(spark, str(tmp_path), "march", "id bigint")
    ) == [(1,), (1,)]


def test_delivery_preserves_values_and_handles_empty_input(spark, tmp_path):
    rows = [(text, 2**63 - 1, math.inf) for text in TEXT_VALUES] * 2
    df = make_df(spark, "text string, id bigint, amount double", rows)
    for name, input_df in {"all": df, "none": df.limit(0)}.items():
        delivered_df = deliver_to_folder(
            input_df, f"{tmp_path}/the target", name, f"{tmp_path}/work"
        )
        assert collect_sorted_rows(delivered_df) == collect_sorted_rows(input_df)
