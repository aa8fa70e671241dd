"""Test custom keyed state rules against a Python reference, across expiry, restarts and crashes."""

import random
from collections import defaultdict
from dataclasses import replace
from functools import reduce
from itertools import groupby

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.streams import (
    TopicLog,
    at,
    wait_for_stream,
    crashing_after_outputs,
    delete_last_commit,
)
from tests.support import collect_sorted_rows
from tillhouse.streaming import visits
from tillhouse.streaming.jobs import get_last_committed_batch, read_state_store
from tillhouse.streaming.keyed_state import StateRule

SESSION_GAP_SECONDS = 60

# A rule with no merge function that concatenates pages in request order.
CONCAT_RULE = StateRule(
    "trail string", lambda state, event: ((state[0] if state else "") + event[0],)
)


@pytest.fixture
def log(tmp_path, configure) -> TopicLog:
    configure("spark.sql.shuffle.partitions", 2)
    return TopicLog(tmp_path / "log", "weblog")


def make_log_message(
    second: float, client: str, page: str = "/", status: int = 200, size: int = 1
) -> tuple:
    return None, second, f'{client} - - [now] "{page}" {status} {size}'


def compute_expected_visits(requests: list[tuple]) -> list[tuple]:
    visits_by_client = defaultdict(list)
    for request in requests:
        client_visits = visits_by_client[request[1]]
        if (
            not client_visits
            or request[0] - client_visits[-1][-1][0] > SESSION_GAP_SECONDS
        ):
            client_visits.append([])
        client_visits[-1].append(request)
    expected = []
    for visit in (
        visit for client_visits in visits_by_client.values() for visit in client_visits
    ):
        seconds, clients, pages, statuses, sizes = zip(*visit)
        error_streaks = [
            len(list(run)) * is_error
            for is_error, run in groupby(statuses, lambda s: s >= 400)
        ]
        metrics = (
            pages[0],
            len(visit),
            sum(sizes),
            max(error_streaks),
            requests[-1][0] - seconds[-1] > SESSION_GAP_SECONDS,
        )
        expected.append((clients[0], at(seconds[0]), at(seconds[-1]), *metrics))
    return sorted(expected)


@pytest.mark.parametrize(
    "merge", [visits.join_visits, None], ids=["condensed", "one by one"]
)
def test_visits_match_python_reference_across_restarts(spark, tmp_path, log, merge):
    rng = random.Random(1)
    clients = ["hot"] * 12 + [f"client-{i}" for i in range(24)]
    requests = [
        (tick / 4, rng.choice(clients), f"/{i}", rng.choice([200, 404, 500]), i)
        for i, tick in enumerate(sorted(rng.choices(range(2400), k=600)))
    ]
    job_dir = tmp_path / "job"
    rule = replace(visits.VISIT_RULE, merge=merge)
    for end in (200, 400, 600):
        log.append(make_log_message(*request) for request in requests[end - 200 : end])
        visits_df = visits.follow_clients(
            log.read(spark), str(job_dir), rule, SESSION_GAP_SECONDS
        ).run()
        visits_df = visits_df.drop("errors_at_start", "errors_at_end")
        assert collect_sorted_rows(visits_df) == compute_expected_visits(requests[:end])
        delete_last_commit(job_dir)


def test_inactive_client_is_emitted_and_evicted_while_stream_runs(
    spark, tmp_path, log, job_log
):
    job_dir = str(tmp_path / "job")

    def process_messages(*messages):
        log.append(messages)
        wait_for_stream(query)
        batch_paths = [str(path) for path in (tmp_path / "job").glob("visits/batch-*")]
        emitted_df = spark.read.schema("client string, trail string").parquet(
            *batch_paths
        )
        state_keys_df = read_state_store(
            spark, job_dir, get_last_committed_batch(spark, job_dir)
        ).select("key.key")
        return collect_sorted_rows(emitted_df), collect_sorted_rows(state_keys_df)

    query = visits.follow_clients(
        log.read(spark), job_dir, CONCAT_RULE, SESSION_GAP_SECONDS
    ).start("50 milliseconds")
    try:
        initial_messages = (
            make_log_message(0, "ann", "a"),
            make_log_message(60, "ann", "b"),
            (0, 1, "junk"),
            (0, 1, None),
        )
        assert process_messages(
            *initial_messages, make_log_message(120, "bo", "x")
        ) == ([], [("ann",), ("bo",)])
        assert process_messages(make_log_message(121, "bo", "y")) == (
            [("ann", "ab")],
            [("bo",)],
        )
        expected = [("ann", "ab"), ("bo", "xy")], [("ann",)]
        assert process_messages(make_log_message(500, "ann", "c")) == expected
    finally:
        query.stop()
    assert "batch 0: added 2 rows to rejects" in job_log.text


def test_batch_is_replayed_after_crash_between_write_and_commit(spark, tmp_path, log):
    def run_job():
        return visits.follow_clients(
            log.read(spark), str(tmp_path / "job"), CONCAT_RULE, SESSION_GAP_SECONDS
        ).run()

    log.append(
        [
            make_log_message(0, "ann", "a"),
            (0, 1, "junk"),
            make_log_message(100, "ann", "b"),
        ]
    )
    with crashing_after_outputs(visits):
        run_job()
    log.append([make_log_message(110, "ann", "c")])
    assert collect_sorted_rows(run_job().select("trail", "is_expired")) == [
        ("a", True),
        ("bc", False),
    ]


def test_late_event_is_not_dropped(spark, tmp_path, log):
    job = visits.follow_clients(
        log.read(spark), str(tmp_path / "job"), CONCAT_RULE, SESSION_GAP_SECONDS
    )
    for messages in (
        [make_log_message(900, "bo", "x")],
        [make_log_message(901, "bo", "y")],
        [make_log_message(0, "ann", "a")],
    ):
        log.append(messages)
        visits_df = job.run()
    assert collect_sorted_rows(visits_df.select("client", "trail", "is_expired")) == [
        ("ann", "a", True),
        ("bo", "xy", False),
    ]


def test_empty_job_returns_no_visits_and_rejects_changed_session_gap(
    spark, tmp_path, log
):
    job_dir = str(tmp_path / "job")
    assert visits.client_visits(log.read(spark), job_dir).run().collect() == []
    with pytest.raises(ValueError, match="other settings"):
        visits.client_visits(log.read(spark), job_dir, pause_seconds=5).run()


@given(st.lists(st.sampled_from([200, 500]), min_size=2), st.data())
def test_merging_partial_visits_matches_sequential_aggregation(statuses, data):
    def build_visit(status_codes):
        return reduce(
            visits.add_request, [("/", status, 1) for status in status_codes], None
        )

    split_index = data.draw(st.integers(1, len(statuses) - 1))
    assert visits.join_visits(
        build_visit(statuses[:split_index]), build_visit(statuses[split_index:])
    ) == build_visit(statuses)
