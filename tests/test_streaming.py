"""Streaming results are consistent across micro-batch boundaries, restarts and replays."""

import os
import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from tests.streams import NOON, delete_last_commit
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    list_data_files,
    feed,
    collect_sorted_rows,
    write_files,
)
from tillhouse.sinks.keyed_store import KEYED_FOLDER, read_connector
from tillhouse.sources.messages import MESSAGE_LOG
from tillhouse.streaming import (
    duckdb_sql,
    monitoring,
    queries,
    routing,
    staff,
    web_traffic,
    word_counts,
)


def deliver(
    log_dir: Path,
    topic: str,
    *payloads: str | None,
    sent: datetime = NOON,
    arrived: datetime = NOON,
) -> str:
    """Append one Parquet file of messages to a message log directory and return the directory."""
    log_dir.mkdir(exist_ok=True)
    file_index = len(list(log_dir.iterdir()))
    rows = [
        (topic, 0, file_index * 100 + i, sent, arrived, payload)
        for i, payload in enumerate(payloads)
    ]
    pq.write_table(
        make_arrow_table(MESSAGE_LOG.schema, rows), log_dir / f"{file_index}.parquet"
    )
    return str(log_dir)


@pytest.mark.parametrize(
    "name",
    [
        "archive_to_files",
        "closed_window_word_count",
        "error_lines",
        "fan_out",
        "idle_intervals",
        "long_window_word_count",
        "popular_hashtags",
        "running_word_totals",
        "static_count_join",
        "topic_relay",
        "weblog_traffic",
    ],
)
def test_result_is_unchanged_after_crash_between_batches(
    spark, awkward_dir, tmp_path, monkeypatch, name
):
    job_dir = tmp_path / "job"
    input_dir = tmp_path / "arrived"
    monkeypatch.setattr(queries, "scratch_path", lambda *_: str(job_dir))
    shutil.copytree(
        f"{awkward_dir}/lookup_lines.parquet", input_dir / "lookup_lines.parquet"
    )
    log_dir = Path(MESSAGE_LOG.path_in(str(input_dir)))
    log_dir.mkdir()
    # Each file holds a random half of the messages, so the second contains many late events.
    first_file, second_file = sorted(Path(MESSAGE_LOG.path_in(awkward_dir)).iterdir())
    run_query = getattr(queries, name)

    shutil.copy(first_file, log_dir)
    assert not run_query(spark, str(input_dir)).isEmpty()
    delete_last_commit(job_dir)
    shutil.copy(second_file, log_dir)
    assert_matches_sql(
        run_query(spark, str(input_dir)), getattr(duckdb_sql, name.upper()), awkward_dir
    )


def test_fan_out_is_exactly_once_after_failure_between_sinks(
    spark, tmp_path, monkeypatch, capsys, job_log
):
    messages = staff.STAFF.read(
        spark, deliver(tmp_path / "log", "staff", "1|a|5", "1|b|6", "junk")
    )
    job_dir = tmp_path / "job"

    def fail_write(*_, **__):
        raise RuntimeError("made-up stop")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="made-up"
    ):
        patch.setattr(staff, "save_text", fail_write)
        staff.fan_out(messages, str(job_dir)).run()
    assert list_data_files(job_dir / "employees") and not list_data_files(
        job_dir / "text"
    )

    assert collect_sorted_rows(staff.fan_out(messages, str(job_dir)).run()) == [
        ("files", "1|a|5", 1),
        ("files", "1|b|6", 1),
        ("files", "junk", 1),
        ("table", "1|b|6", 1),
    ]
    assert job_log.text.count("set aside 1 rejected messages") == 1
    assert "1|a|5" in capsys.readouterr().out

    files_before = list_data_files(job_dir)
    deliver(tmp_path / "log", "another topic", "2|c|7")
    staff.fan_out(messages, str(job_dir)).run()
    assert "Batch 1 is empty" in capsys.readouterr().out
    assert list_data_files(job_dir) == files_before


def test_file_source_counts_each_new_file_once(spark, tmp_path):
    def run_job():
        lines = word_counts.WATCHED_FOLDER.read(spark, str(tmp_path / "inbox"))
        return collect_sorted_rows(
            word_counts.delivery_counts(lines, str(tmp_path / "job")).run()
        )

    write_files(tmp_path / "inbox", {"a.txt": "x y\n"})
    assert run_job() == [("x", 1), ("y", 1)]
    write_files(tmp_path / "inbox", {"same as a.txt": "x y\n", "later/b.txt": "x\n"})
    assert run_job() == [("x", 3), ("y", 2)]
    second_batch_dir = max((tmp_path / "job" / "counts").glob("*/batch-*"))
    assert collect_sorted_rows(spark.read.parquet(str(second_batch_dir))) == [
        ("x", 2),
        ("y", 1),
    ]


def test_keep_new_words_retains_unmatched_words_across_micro_batches(spark, tmp_path):
    for payload in ("old new", "old", "new"):
        log_dir = deliver(tmp_path / "log", "words", payload)
    messages = word_counts.WORDS.read(
        spark, log_dir, options={"maxFilesPerTrigger": "1"}
    )
    baseline = feed(spark, ["old old old unused"])
    job_dir = tmp_path / "job"
    job = word_counts.counts_over_baseline(
        messages, baseline, str(job_dir), keep_new_words=True
    )
    assert collect_sorted_rows(job.run()) == [
        (NOON, "new", 2, 0, 2),
        (NOON, "old", 2, 3, 5),
    ]
    assert len(list(job_dir.glob("counts/*/batch-*"))) == 3


def test_windows_close_on_arrival_time_and_count_late_events(spark, tmp_path):
    next_year = NOON + timedelta(days=365)
    late_arrival = NOON + timedelta(seconds=70)
    log_dir = deliver(tmp_path / "log", "words", "b", sent=next_year)
    messages = word_counts.WORDS.read(spark, log_dir)
    job = word_counts.closed_window_counts(messages, str(tmp_path / "job"), lateness=60)
    assert collect_sorted_rows(job.run()) == [(next_year, "b", 1, 0, False)]
    deliver(tmp_path / "log", "words", "a")
    assert collect_sorted_rows(job.run())[0] == (NOON, "a", 1, 0, False)
    deliver(tmp_path / "log", "words", "a a", arrived=late_arrival)
    assert collect_sorted_rows(job.run()) == [
        (NOON, "a", 3, 2, True),
        (next_year, "b", 1, 0, False),
    ]


def test_long_window_stores_one_row_per_pane_and_word(spark, tmp_path):
    for i in range(4):
        log_dir = deliver(
            tmp_path / "log", "words", "a b a", sent=NOON + timedelta(seconds=2 * i)
        )
    messages = word_counts.WORDS.read(
        spark, log_dir, options={"maxFilesPerTrigger": "1"}
    )
    windows = word_counts.window_counts(messages, str(tmp_path / "job"), 600, 2).run()
    assert sum(row.n_times for row in windows.collect()) == 12 * 300
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(tmp_path / "job")
        )
        == 8
    )


def test_upsert_keeps_latest_record_by_file_and_line_order(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 200)
    lines = "".join(f"{i % 3}|a|{i}\n" for i in range(99, -1, -1))
    input_dir = write_files(
        tmp_path / "inbox", {"a.txt": lines, "b.txt": "1|old|1\n1|new|3\n"}
    )
    for file in Path(input_dir).iterdir():
        os.utime(file, (1e9, 1e9))
    store_config = KEYED_FOLDER, {"path": str(tmp_path / "store")}
    messages = staff.STAFF.read(spark, input_dir, file_format="text")
    staff.fan_out(messages, str(tmp_path / "job"), *store_config).run()
    assert collect_sorted_rows(read_connector(spark, *store_config)) == [
        (0, "a", 0),
        (1, "new", 3),
        (2, "a", 2),
    ]


def test_malformed_access_log_lines_are_quarantined(spark, tmp_path, job_log):
    log_dir = deliver(
        tmp_path / "log", "weblog", 'a - - [t] "GET /" 200 5', "junk", None
    )
    job = web_traffic.traffic_per_minute(
        routing.WEB_LOG.read(spark, log_dir), str(tmp_path / "job")
    )
    assert collect_sorted_rows(job.run()) == [(NOON, 200, 1, 5, 1)]
    assert "set aside 2 rejected access lines" in job_log.text


def test_restart_with_different_window_length_raises(spark, tmp_path):
    messages = word_counts.WORDS.read(spark, deliver(tmp_path / "log", "words", "a"))
    word_counts.window_counts(messages, str(tmp_path / "job"), length=10).run()
    with pytest.raises(ValueError, match="other settings"):
        word_counts.window_counts(messages, str(tmp_path / "job"), length=20).run()


def test_counts_are_readable_while_query_is_active(spark, tmp_path):
    messages = word_counts.WORDS.read(spark, deliver(tmp_path / "log", "words", "a"))
    job = word_counts.window_counts(messages, str(tmp_path / "job"))
    query = job.start(every="100 milliseconds")
    try:
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [(NOON, "a", 1)]
        deliver(tmp_path / "next", "words", "a a")
        (tmp_path / "next" / "0.parquet").rename(tmp_path / "log" / "1.parquet")
        # The first call may return after a directory listing that began before the file arrived.
        query.processAllAvailable()
        query.processAllAvailable()
        assert collect_sorted_rows(job.result()) == [(NOON, "a", 3)]
    finally:
        query.stop()


def test_logs_batch_progress_and_idle_periods(spark, tmp_path, job_log):
    messages = routing.ALL_TOPICS.read(
        spark, deliver(tmp_path / "log", "any", "a", None)
    )
    job = monitoring.interval_traffic(messages, str(tmp_path / "job"))
    assert collect_sorted_rows(job.run()) == [("any", NOON, 2, False, "a")]
    assert "batch 0: 2 messages" in job_log.text
    job_log.clear()
    job.run(every="200 milliseconds", seconds=2)
    assert "no messages came" in job_log.text
    assert not spark.streams.active


def test_archive_is_empty_when_all_payloads_are_null(spark, tmp_path, job_log):
    messages = routing.ALL_TOPICS.read(spark, deliver(tmp_path / "log", "any", None))
    assert routing.archive(messages, str(tmp_path / "job")).run().collect() == []
    assert list_data_files(tmp_path / "job") == []
    assert "batch 0: 1 messages" in job_log.text


def test_empty_keyword_filter_keeps_all_statuses(spark, tmp_path):
    messages = routing.ALL_TOPICS.read(
        spark, deliver(tmp_path / "log", "statuses", "a", None)
    )
    assert routing.keyword_statuses(messages, str(tmp_path / "job")).run().count() == 2


def test_published_messages_are_consumed_and_upserted(spark, tmp_path):
    log_dir = str(tmp_path / "log")
    store_dir = str(tmp_path / "store")
    staff.publish_sample_staff(spark, log_dir, 3000, topic="trial")
    messages = staff.STAFF.read(spark, log_dir, topics=["trial"])
    job = staff.upsert_employees(
        messages, str(tmp_path / "job"), "parquet", {"path": store_dir}
    )
    employees = collect_sorted_rows(job.run())
    published = (
        spark.read.parquet(log_dir).orderBy("partition_no", "offset_no").collect()
    )
    latest_by_key = {row.payload.split("|")[0]: row.payload for row in published}
    assert len(published) == 3000
    assert {"|".join(map(str, row)) for row in employees} == set(latest_by_key.values())
    assert collect_sorted_rows(spark.read.parquet(store_dir)) == employees
