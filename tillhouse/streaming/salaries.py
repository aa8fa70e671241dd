"""Maintain each employee's pay history from the stream of employee messages.

An upsert keeps only the latest salary. Payroll audits need the number and size of salary changes,
which depend on the order of all messages, so they are tracked as keyed state with a `StateRule`.
"""

from typing import NamedTuple

from pyspark.sql import DataFrame

from tillhouse.feeds.staff import EMPLOYEE_MESSAGE
from tillhouse.sinks.batch_table import read_saved_batches
from tillhouse.streaming.jobs import (
    StreamJob,
    advance_state,
    get_last_committed_batch,
    make_branch_sink,
    multiplex_streams,
    to_each,
)
from tillhouse.streaming.keyed_state import KeyedState, StateRule
from tillhouse.streaming.staff import StaffMessages


class PayHistory(NamedTuple):
    """Summary of an employee's consecutive messages, with the latest `emp_name` and `salary`."""

    emp_name: str
    first_salary: int
    salary: int
    n_messages: int
    n_changes: int
    largest_raise: int
    largest_cut: int


def join_histories(earlier: tuple, later: tuple) -> PayHistory:
    first = PayHistory(*earlier)
    second = PayHistory(*later)
    salary_delta = second.first_salary - first.salary
    return second._replace(
        first_salary=first.first_salary,
        n_messages=first.n_messages + second.n_messages,
        n_changes=first.n_changes + (salary_delta != 0) + second.n_changes,
        largest_raise=max(first.largest_raise, salary_delta, second.largest_raise),
        largest_cut=max(first.largest_cut, -salary_delta, second.largest_cut),
    )


def add_message(history: tuple | None, message: tuple) -> PayHistory:
    name, salary = message
    new_history = PayHistory(name, salary, salary, 1, 0, 0, 0)
    return new_history if history is None else join_histories(history, new_history)


PAY_RULE = StateRule(
    ", ".join(
        ["emp_name string", *(f"{name} bigint" for name in PayHistory._fields[1:])]
    ),
    add_message,
    join_histories,
)


def follow_employees(
    messages: StaffMessages, folder: str, rule: StateRule
) -> StreamJob:
    """Maintain non-expiring state per employee by applying `rule` to (name, salary) messages.

    Each batch appends its updated states to `folder`/changes and its invalid messages to
    `folder`/rejects. The result is each employee's current state, read from the checkpoint.
    """
    spark = messages.sparkSession
    lines_df = messages.withColumnRenamed("payload", "line")
    keyed_state = KeyedState(
        EMPLOYEE_MESSAGE.parse(lines_df),
        key="empid",
        time="arrived_ts",
        order=["partition_no", "offset_no"],
        values=["emp_name", "salary"],
        rule=rule,
    )
    changes_df = keyed_state.changes().drop("is_expired")

    def read_current_states() -> DataFrame:
        if (last_batch_id := get_last_committed_batch(spark, folder)) < 0:
            return read_saved_batches(
                spark, f"{folder}/changes", changes_df.schema, last_batch_id
            )
        return keyed_state.still_open(folder, last_batch_id)

    multiplexed_df = multiplex_streams(
        changes=changes_df, rejects=EMPLOYEE_MESSAGE.rejected(lines_df)
    )
    sink = to_each(
        advance_state,
        make_branch_sink("changes", folder),
        make_branch_sink("rejects", folder),
    )
    writer = multiplexed_df.writeStream.foreachBatch(sink)
    return StreamJob(writer, folder, read_current_states, {"state": rule.schema})


def pay_histories(messages: StaffMessages, folder: str) -> StreamJob:
    """Track each employee's first and current salary, change count, and largest raise and cut.

    Messages are applied in arrival order. A repeated salary does not count as a change. The largest
    raise or cut is 0 if the employee has had none.
    """
    return follow_employees(messages, folder, PAY_RULE)
