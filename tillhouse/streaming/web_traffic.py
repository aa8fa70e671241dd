"""Aggregate per-minute traffic from a stream of web server access log lines."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl, regexp_extract, replace

from tillhouse.functions.times import from_epoch_seconds
from tillhouse.operators.windows import pane_start
from tillhouse.sinks.batch_table import BatchTable, sum_counts_rule, save_batch
from tillhouse.streaming.jobs import StreamJob, to_each
from tillhouse.streaming.routing import LogMessages

log = logging.getLogger(__name__)

# Common Log Format: client ident user [time] "request" status size. Trailing fields are allowed.
_ACCESS_LOG_PATTERN = r'\A([^ ]++) [^ ]++ [^ ]++ \[[^\]]++\] "([^"]++)" ([0-9]{3}) ([0-9]{1,12}|-)(?: |\z)'

_CLIENT_STATS_SCHEMA = (
    "minute bigint, status int, client string, n_requests bigint, n_bytes bigint"
)


def is_access_line() -> Column:
    """Return whether `payload` starts with a line in the Common Log Format."""
    return nvl(col("payload").rlike(_ACCESS_LOG_PATTERN), lit(False))


def parse_access_fields() -> dict[str, Column]:
    """Parse `client`, `request`, `status` and `n_bytes` from the access line in `payload`."""
    client, request, status, size = (
        regexp_extract("payload", _ACCESS_LOG_PATTERN, n) for n in range(1, 5)
    )
    n_bytes = replace(size, lit("-"), lit("0")).cast("bigint")
    return {
        "client": client,
        "request": request,
        "status": status.cast("int"),
        "n_bytes": n_bytes,
    }


def _is_valid_request() -> Column:
    return col("sent_ts").isNotNull() & is_access_line()


def _parse_requests(messages: DataFrame) -> DataFrame:
    minute = pane_start(col("sent_ts"), 60).alias("minute")
    n_requests = lit(1).alias("n_requests")
    requests_df = messages.filter(_is_valid_request()).withColumns(
        parse_access_fields()
    )
    return requests_df.select(minute, "status", "client", n_requests, "n_bytes")


def traffic_per_minute(messages: LogMessages, folder: str) -> StreamJob:
    """Count requests, bytes and distinct clients per minute and status, including all late data.

    Distinct counts are not additive across batches, so totals are stored per client and clients are
    counted on read. Malformed lines and those without a `sent_ts` go to `folder`/rejects.
    """
    sum_counts = sum_counts_rule("n_requests", "n_bytes")
    client_table = BatchTable(
        messages.sparkSession, f"{folder}/clients", _CLIENT_STATS_SCHEMA, sum_counts
    )

    def quarantine_invalid_lines(batch_df: DataFrame, batch_id: int) -> None:
        if n_rejected := save_batch(
            batch_df.filter(~_is_valid_request()), f"{folder}/rejects", batch_id
        ):
            log.info(
                "batch %d: set aside %d rejected access lines", batch_id, n_rejected
            )

    def merge_counts(batch_df: DataFrame, batch_id: int) -> None:
        client_table.merge(sum_counts(_parse_requests(batch_df)), batch_id)

    def read_traffic() -> DataFrame:
        minute_start = from_epoch_seconds(col("minute")).alias("minute_start")
        totals = (F.sum(name).alias(name) for name in ("n_requests", "n_bytes"))
        grouped = client_table.read().groupBy(minute_start, "status")
        return grouped.agg(*totals, count("*").alias("n_clients"))

    return StreamJob(
        messages.writeStream.foreachBatch(
            to_each(quarantine_invalid_lines, merge_counts)
        ),
        folder,
        read_traffic,
    )
