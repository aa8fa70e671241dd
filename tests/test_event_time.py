"""Tests that event-time windows account for every message, even with late or invalid timestamps."""

import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.errors import StreamingQueryException

from tests.streams import TopicLog, at, crashing_after_outputs, delete_last_commit
from tests.support import list_data_files, collect_sorted_rows
from tillhouse.sinks.side_table import VersionedTable
from tillhouse.streaming import peak_load as peaks
from tillhouse.streaming.jobs import get_last_committed_batch, read_state_store

INTERVAL, LENGTH, DELAY = 5, 30, 20
SECONDS_PER_CENTURY = 100 * 365 * 86_400


@pytest.fixture
def log(tmp_path, configure) -> TopicLog:
    configure("spark.sql.shuffle.partitions", 2)
    return TopicLog(tmp_path / "log", "weblog")


@pytest.fixture
def run(spark, tmp_path, log):
    """Provide a function that appends (event time, arrival time) messages, runs a new job and returns its rows."""

    def run_batch(timestamps):
        log.append(
            (event_time, arrival_time, None) for event_time, arrival_time in timestamps
        )
        job = peaks.peak_load(
            log.read(spark), str(tmp_path / "job"), INTERVAL, LENGTH, DELAY
        )
        return collect_sorted_rows(job.run())

    return run_batch


def compute_expected_windows(batches: list[list[tuple]]) -> list[tuple]:
    watermark, classified = -math.inf, []
    for batch in batches:
        next_watermark = watermark
        for event_time, arrival_time in batch:
            if event_time is None or event_time > arrival_time + 10:
                classified.append((arrival_time, "misdated"))
            else:
                is_late = event_time - event_time % INTERVAL + INTERVAL <= watermark
                classified.append((event_time, "late" if is_late else None))
                next_watermark = max(next_watermark, event_time - DELAY)
        watermark = next_watermark
    windows = defaultdict(Counter)
    for timestamp, outcome in classified:
        window_start = timestamp - timestamp % LENGTH
        outcome = outcome or (
            "published" if window_start + LENGTH <= watermark else "open"
        )
        windows[at(window_start), outcome][timestamp // INTERVAL] += 1
    return sorted(
        (*key, counts.total(), max(counts.values())) for key, counts in windows.items()
    )


def test_message_outcomes_match_reference_implementation(tmp_path, run):
    rng, batches = random.Random(2), []
    lags = [
        0,
        0,
        0,
        0.25,
        3,
        19,
        20,
        21,
        25,
        70,
        -10,
        -10.25,
        -SECONDS_PER_CENTURY,
        SECONDS_PER_CENTURY,
    ]
    for start in (0, 100, 200):
        arrival_times = rng.choices(range(start, start + 100), k=300)
        batches.append(
            [
                (None, start),
                *(
                    (arrival_time - rng.choice(lags), arrival_time)
                    for arrival_time in arrival_times
                ),
            ]
        )
        actual = run(batches[-1])
        assert actual == compute_expected_windows(batches)
        delete_last_commit(tmp_path / "job")
    assert {row[1] for row in actual} == {"published", "open", "late", "misdated"}
    assert sum(row[2] for row in actual) == 3 * 301


def test_published_window_is_evicted_from_state_and_never_updated(spark, tmp_path, run):
    assert run([(1, 1), (2, 2), (29, 29), (SECONDS_PER_CENTURY, 30), (49.75, 50)]) == [
        (at(0), "open", 3, 2),
        (at(30), "misdated", 1, 1),
        (at(30), "open", 1, 1),
    ]
    assert run([(50, 50)])[0] == (at(0), "published", 3, 2)
    published_files = list_data_files(tmp_path / "job/published")
    assert run([(29, 51)])[:2] == [(at(0), "late", 1, 1), (at(0), "published", 3, 2)]
    assert list_data_files(tmp_path / "job/published") == published_files

    job_dir = str(tmp_path / "job")
    state_dfs = (
        read_state_store(
            spark, job_dir, get_last_committed_batch(spark, job_dir), operator_id
        )
        for operator_id in (0, 1)
    )
    assert sum(state_df.count() for state_df in state_dfs) == 2


def test_batch_failing_after_watermark_update_replays_with_original_watermark(
    run, monkeypatch
):
    def publish_and_fail(*args, publish=VersionedTable.publish):
        publish(*args)
        raise RuntimeError("made-up crash")

    batches = [[(40, 40)], [(25, 41), (3, 42), (200, 200)], [(150, 201)]]
    run(batches[0])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(VersionedTable, "publish", publish_and_fail)
        run(batches[1])
    assert run(batches[2]) == compute_expected_windows(batches)


def test_batch_replay_is_idempotent_after_all_outputs_were_written(tmp_path, run):
    batches = [[(10, 10), (100, 100)], [(3, 101), (102, 102)], [(200, 200)]]
    run(batches[0])
    # Remove the no-data batch that published the first window, so the next data batch publishes it.
    delete_last_commit(tmp_path / "job")
    for name in ("1", ".1.crc"):
        (tmp_path / "job/checkpoint/offsets" / name).unlink(missing_ok=True)
    with crashing_after_outputs(peaks):
        run(batches[1])
    assert run(batches[2]) == compute_expected_windows(batches)


def test_window_length_must_be_multiple_of_interval(spark, tmp_path, log):
    with pytest.raises(ValueError, match="whole intervals"):
        peaks.peak_load(log.read(spark), str(tmp_path), interval=7)
