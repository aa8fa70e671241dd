"""Test that a consumer's ledger matches the message log across restarts, failures and replays."""

import time

import pytest
from pyspark.errors import StreamingQueryException

from tests.streams import TopicLog, at, delete_last_commit
from tests.support import collect_sorted_rows
from tillhouse.streaming.ledger import copy_with_ledger, read_ledger, with_ledger


@pytest.fixture
def log(tmp_path) -> TopicLog:
    return TopicLog(tmp_path / "log", "words")


def test_replayed_batch_is_recorded_once(spark, tmp_path, log):
    def run_job():
        return collect_sorted_rows(
            copy_with_ledger(log.read(spark), str(tmp_path / "job")).run()
        )

    log.append([(0, 1, "é"), (0, 3, None), (0, 2, "é")])
    assert run_job() == [(1, 3, 4, at(3), 1, 0)]
    run_job()
    delete_last_commit(tmp_path / "job")
    log.append([(0, 9, "abc")])
    assert run_job() == [
        (1, 3, 4, at(3), 1, 0),
        (2, 0, 0, None, 0, 1),
        (3, 1, 3, at(9), 1, 0),
    ]
    timings_df = read_ledger(spark, str(tmp_path / "job")).filter(
        "kind = 'timing' AND duration_ms > 0"
    )
    assert collect_sorted_rows(timings_df.select("batch_no")) == [(0,), (1,)]


def test_failed_batch_is_attributed_to_the_run_that_completes_it(spark, tmp_path, log):
    def fail_batch(_batch_df, _batch_id):
        raise RuntimeError("made-up failure")

    log.append([(0, 1, "a")])
    job_dir = str(tmp_path / "job")
    failing_job = with_ledger(log.read(spark), job_dir, fail_batch)
    with pytest.raises(StreamingQueryException):
        failing_job.run()
    assert collect_sorted_rows(failing_job.result()) == [(1, 0, 0, None, 0, 0)]
    assert (
        "made-up failure"
        in read_ledger(spark, job_dir).filter("kind = 'end'").first().error
    )
    assert collect_sorted_rows(copy_with_ledger(log.read(spark), job_dir).run())[1] == (
        2,
        1,
        1,
        at(1),
        1,
        0,
    )


def test_batches_and_idle_events_are_recorded_while_consumer_runs(
    spark, tmp_path, log, configure
):
    configure("spark.sql.streaming.noDataProgressEventInterval", "200ms")
    log.append([(0, 1, "a")])
    job = copy_with_ledger(log.read(spark), str(tmp_path / "job"))
    query = job.start("50 milliseconds")
    deadline = time.monotonic() + 60
    try:
        while (
            totals := job.result().first()
        ).n_idle < 2 and time.monotonic() < deadline:
            time.sleep(0.2)
        assert query.isActive and totals.n_batches == 1 and totals.n_idle >= 2
    finally:
        query.stop()
    assert job.result().first().n_messages == 1
