"""DuckDB SQL reference queries for the standard reports, used to verify results in tests."""

from tillhouse.functions.duckdb_sql import to_money

_EVENTS_IN_RANGE = (
    "events WHERE ts BETWEEN epoch_ms(328896854000) AND epoch_ms(5404113599000)"
)

REPORT_DAILY_CHANGE = f"""
WITH daily AS (
    SELECT user_id AS account_id, ts::DATE AS report_date, sum({to_money("value")}) AS total
    FROM {_EVENTS_IN_RANGE} GROUP BY ALL)
SELECT today.account_id, today.report_date, today.total::DOUBLE AS value_sum,
       (today.total - yesterday.total)::DOUBLE AS value_change,
       (row_number() OVER (ORDER BY today.account_id NULLS LAST, today.report_date) - 1) // 1000 + 1
           AS page_no
FROM daily AS today
LEFT JOIN daily AS yesterday ON yesterday.account_id IS NOT DISTINCT FROM today.account_id
                            AND yesterday.report_date = today.report_date - 1
"""

REPORT_BY_NETWORK = f"""
WITH daily AS (
    SELECT user_id AS account_id, ts::DATE AS report_date, event_type AS network,
           sum({to_money("value")})::DOUBLE AS value_sum
    FROM {_EVENTS_IN_RANGE} GROUP BY ALL)
SELECT *, (row_number() OVER (ORDER BY account_id NULLS LAST, report_date, network NULLS LAST) - 1)
              // 1000 + 1 AS page_no
FROM daily
"""
