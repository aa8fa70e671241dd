"""Sessionize web client requests into visits, separated by an inactivity gap."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tillhouse.functions.times import to_epoch_micros
from tillhouse.sinks.batch_table import read_saved_batches
from tillhouse.streaming import web_traffic
from tillhouse.streaming.jobs import (
    StreamJob,
    advance_state,
    get_last_committed_batch,
    make_branch_sink,
    multiplex_streams,
    to_each,
)
from tillhouse.streaming.keyed_state import KeyedState, StateRule
from tillhouse.streaming.routing import LogMessages

FIRST_ERROR_STATUS = 400


class Visit(NamedTuple):
    """Summary of consecutive requests. Leading and trailing error counts let a run span a merge."""

    first_request: str
    n_requests: int
    n_bytes: int
    longest_error_run: int
    errors_at_start: int
    errors_at_end: int


def join_visits(earlier: tuple, later: tuple) -> Visit:
    first, second = Visit(*earlier), Visit(*later)
    boundary_error_run = first.errors_at_end + second.errors_at_start
    return Visit(
        first.first_request,
        first.n_requests + second.n_requests,
        first.n_bytes + second.n_bytes,
        max(first.longest_error_run, second.longest_error_run, boundary_error_run),
        (
            boundary_error_run
            if first.errors_at_start == first.n_requests
            else first.errors_at_start
        ),
        (
            boundary_error_run
            if second.errors_at_end == second.n_requests
            else second.errors_at_end
        ),
    )


def add_request(visit: tuple | None, request: tuple) -> Visit:
    request_line, status, n_bytes = request
    n_errors = int(status >= FIRST_ERROR_STATUS)
    new_visit = Visit(request_line, 1, n_bytes, n_errors, n_errors, n_errors)
    return new_visit if visit is None else join_visits(visit, new_visit)


VISIT_RULE = StateRule(
    ", ".join(
        ["first_request string", *(f"{name} bigint" for name in Visit._fields[1:])]
    ),
    add_request,
    join_visits,
)


def follow_clients(
    messages: LogMessages, folder: str, rule: StateRule, pause_seconds: int = 60
) -> StreamJob:
    """Maintain state per web client by applying `rule` to its (request line, status, bytes) tuples.

    Once a client has been inactive for more than `pause_seconds` of log arrival time, its state is
    appended to `folder`/visits and evicted. Messages that are not access lines go to
    `folder`/rejects. The result contains both the emitted visits and those still open in the
    checkpoint, distinguished by `is_expired`.
    """
    spark = messages.sparkSession
    is_request = web_traffic.is_access_line()
    keyed_state = KeyedState(
        messages.filter(is_request).withColumns(web_traffic.parse_access_fields()),
        key="client",
        time="arrived_ts",
        order=["partition_no", "offset_no"],
        values=["request", "status", "n_bytes"],
        rule=rule,
        quiet_seconds=pause_seconds,
    )
    expired_df = keyed_state.expired()

    def read_all_visits() -> DataFrame:
        last_batch_id = get_last_committed_batch(spark, folder)
        visits_df = read_saved_batches(
            spark, f"{folder}/visits", expired_df.schema, last_batch_id
        )
        visits_df = visits_df.withColumn("is_expired", lit(True))
        if last_batch_id >= 0:
            # Timeouts have millisecond precision, so a visit may expire just before it is emitted.
            open_df = keyed_state.still_open(folder, last_batch_id)
            end_micros = to_epoch_micros(col("last_ts"))
            is_expired = (
                lit(open_df.agg(F.max(end_micros)).first()[0]) - end_micros
                > pause_seconds * 10**6
            )
            visits_df = visits_df.unionByName(
                open_df.withColumn("is_expired", is_expired)
            )
        return visits_df.withColumnsRenamed(
            {"first_ts": "visit_start", "last_ts": "visit_end"}
        )

    multiplexed_df = multiplex_streams(
        visits=expired_df, rejects=messages.filter(~is_request)
    )
    sink = to_each(
        advance_state,
        make_branch_sink("visits", folder),
        make_branch_sink("rejects", folder),
    )
    settings = {"pause_seconds": pause_seconds, "state": rule.schema}
    return StreamJob(
        multiplexed_df.writeStream.foreachBatch(sink), folder, read_all_visits, settings
    )


def client_visits(
    messages: LogMessages, folder: str, pause_seconds: int = 60
) -> StreamJob:
    """Emit each visit when it expires, with its request count, bytes and longest error run."""
    job = follow_clients(messages, folder, VISIT_RULE, pause_seconds)
    return job.showing(
        lambda visits_df: visits_df.drop("errors_at_start", "errors_at_end")
    )
