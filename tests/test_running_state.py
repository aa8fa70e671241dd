"""Test streaming state updates against a plain Python reference, including crash recovery."""

import random
from collections import defaultdict
from functools import reduce
from itertools import pairwise

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import StreamingQueryException

from tests.streams import TopicLog, at, crashing_after_outputs
from tests.support import collect_sorted_rows
from tillhouse.streaming import salaries
from tillhouse.streaming.jobs import stream_to_parquet
from tillhouse.streaming.keyed_state import KeyedState, StateRule

MAX_INTEGER = 10**18 - 1

COUNT = StateRule("n bigint", lambda state, _event: (state[0] + 1 if state else 1,))


@pytest.fixture
def log(tmp_path, configure) -> TopicLog:
    configure("spark.sql.shuffle.partitions", 2)
    return TopicLog(tmp_path / "log", "staff")


def compute_expected_histories(messages: list[tuple]) -> list[tuple]:
    by_employee = defaultdict(list)
    for second, empid, name, salary in messages:
        by_employee[empid].append((at(second), name, salary))
    histories = []
    for empid, events in by_employee.items():
        timestamps, names, amounts = zip(*events)
        deltas = [0, *(after - before for before, after in pairwise(amounts))]
        change_stats = sum(map(bool, deltas)), max(deltas), -min(deltas)
        histories.append(
            (
                empid,
                timestamps[0],
                timestamps[-1],
                names[-1],
                amounts[0],
                amounts[-1],
                len(events),
                *change_stats,
            )
        )
    return sorted(histories)


def test_each_batch_emits_updated_states_including_after_crash(spark, tmp_path, log):
    def run():
        return salaries.pay_histories(log.read(spark), str(tmp_path / "job")).run()

    # Skewed synthetic data: one employee sends half of the messages. Batches are a year apart.
    rng, all_messages = random.Random(4), []
    for batch_id in range(3):
        start, ids = batch_id * 365 * 86_400, [MAX_INTEGER] * 6 + [
            *range(batch_id, batch_id + 6)
        ]
        batch = [
            (
                start + tick / 4,
                rng.choice(ids),
                f"n{i}",
                rng.choice([5, 5, 9, -MAX_INTEGER]),
            )
            for i, tick in enumerate(sorted(rng.choices(range(40), k=100)))
        ]
        valid_messages = [
            (None, second, "|".join(map(str, fields))) for second, *fields in batch
        ]
        log.append([*valid_messages, (None, start, "1|no salary"), (None, start, None)])
        if batch_id == 1:
            with crashing_after_outputs(salaries):
                run()
        all_messages += batch
        assert collect_sorted_rows(run()) == compute_expected_histories(all_messages)

        latest_batch_dir = max((tmp_path / "job/changes").glob("batch-*"))
        updated_ids = {message[1] for message in batch}
        expected_changes = [
            state
            for state in compute_expected_histories(all_messages)
            if state[0] in updated_ids
        ]
        assert (
            collect_sorted_rows(spark.read.parquet(str(latest_batch_dir)))
            == expected_changes
        )
    assert spark.read.parquet(f"{tmp_path}/job/rejects/batch-*").count() == 6


def test_empty_stream_produces_no_histories(spark, tmp_path, log):
    assert (
        salaries.pay_histories(log.read(spark), str(tmp_path / "job")).run().collect()
        == []
    )


def test_changes_distinguish_active_and_expired_states(spark, tmp_path, log):
    keyed_state = KeyedState(
        log.read(spark), "payload", "arrived_ts", [], ["offset_no"], COUNT, 60
    )
    job = stream_to_parquet(keyed_state.changes(), str(tmp_path / "job"))
    for batch in [(0, 0, "ann"), (0, 1, "ann"), (0, 2, None)], [(0, 100, "bo")]:
        log.append(batch)
        changes_df = job.run()
    assert collect_sorted_rows(changes_df.select("payload", "n", "is_expired")) == [
        (None, 1, False),
        (None, 1, True),
        ("ann", 2, False),
        ("ann", 2, True),
        ("bo", 1, False),
    ]


def test_null_event_time_fails_query_with_descriptive_error(spark, tmp_path, log):
    log.append([(None, 0, "ann")])
    keyed_state = KeyedState(
        log.read(spark), "payload", "sent_ts", [], ["offset_no"], COUNT
    )
    with pytest.raises(
        StreamingQueryException, match="USER_RAISED.*an event has no sent_ts"
    ):
        stream_to_parquet(keyed_state.changes(), str(tmp_path / "job")).run()


@given(st.lists(st.integers(-3, 3), min_size=2), st.data())
def test_merging_partial_histories_matches_sequential_aggregation(amounts, data):
    def build_history(values):
        return reduce(
            salaries.add_message, [("Ann", salary) for salary in values], None
        )

    split_index = data.draw(st.integers(1, len(amounts) - 1))
    assert salaries.join_histories(
        build_history(amounts[:split_index]), build_history(amounts[split_index:])
    ) == build_history(amounts)
