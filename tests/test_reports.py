import json
from datetime import date, datetime

import pytest

from tests.support import make_df, collect_sorted_rows
from tillhouse.plans.report_spec import ReportSpec, ReportSpecError
from tillhouse.plans.reports import build_paginated_report, run_report

ACCOUNT_GROUP_BY = {
    "heading": "account",
    "dimensionName": "user_id",
    "groupType": "FIELD",
}
DAY_GROUP_BY = {"heading": "day", "dimensionName": "ts", "groupType": "DATE_HISTOGRAM"}
TOTAL_METRIC = {
    "heading": "total",
    "measurementName": "value",
    "aggregateFunction": "SUM",
}
REPORT_SPEC = {
    "reportingEngine": "PLATFORM",
    "startTime": 0,
    "endTime": 2_000_000_000_000,
    "pageSize": 2,
    "groupBys": [ACCOUNT_GROUP_BY, DAY_GROUP_BY | {"details": {}}],
    "projections": [TOTAL_METRIC | {"details": None}],
}


@pytest.fixture
def events(spark):
    rows = [
        (1, datetime(2024, 1, 30, 23), 0.1),
        (1, datetime(2024, 1, 31), 0.1),
        (1, datetime(2024, 1, 31, 1), 0.2),
        (1, datetime(2024, 2, 2), 5.0),
        (None, datetime(2024, 1, 1), 7.0),
    ]
    return make_df(spark, "user_id bigint, ts timestamp_ntz, value double", rows)


def report(events_df, **changes):
    return collect_sorted_rows(
        build_paginated_report(
            events_df, ReportSpec.from_json(json.dumps(REPORT_SPEC | changes))
        )
    )


def test_day_over_day_change_is_exact_and_null_without_previous_day(
    events, many_partitions
):
    assert report(events, projectionDecorations=["CHANGE"]) == [
        (None, date(2024, 1, 1), 7.0, None, 2),
        (1, date(2024, 1, 30), 0.1, None, 1),
        (1, date(2024, 1, 31), 0.3, 0.2, 1),
        (1, date(2024, 2, 2), 5.0, None, 2),
    ]


def test_report_supports_filters_monthly_interval_and_multiple_aggregates(events):
    assert report(
        events,
        filters=[
            {"dimensionName": "user_id", "filterType": "IN", "values": [1, 2]},
            {"dimensionName": "value", "filterType": "GT", "values": [0.1]},
        ],
        groupBys=[DAY_GROUP_BY | {"details": {"interval": "1M"}}],
        projections=[
            TOTAL_METRIC,
            TOTAL_METRIC | {"heading": "No. of values", "aggregateFunction": "COUNT"},
        ],
        projectionDecorations=["CHANGE"],
    ) == [
        (date(2024, 1, 1), 0.2, 1, None, None, 1),
        (date(2024, 2, 1), 5.0, 1, 4.8, 0, 1),
    ]


def test_time_range_is_inclusive_and_tz_aware_timestamps_use_utc(spark):
    midnight_ms = 1_706_659_200_000
    tz_aware_df = spark.range(-1, 3).selectExpr(
        "1 AS user_id", f"timestamp_millis({midnight_ms} + id) AS ts", "1 AS value"
    )
    assert report(tz_aware_df, startTime=midnight_ms, endTime=midnight_ms + 1) == [
        (1, date(2024, 1, 31), 2, 1)
    ]


def test_run_report_returns_requested_page(events, tmp_path):
    spec_file = tmp_path / "spec.json"
    spec_file.write_text(json.dumps(REPORT_SPEC | {"page": 1}))
    assert collect_sorted_rows(run_report(events, str(spec_file)).select("total")) == [
        (0.1,),
        (0.3,),
    ]
    assert collect_sorted_rows(
        run_report(events, str(spec_file), page=2).select("total")
    ) == [(5.0,), (7.0,)]


@pytest.mark.parametrize(
    ("changes", "complaint"),
    [
        ({"filter": []}, "unknown key 'filter'"),
        (
            {"groupBys": [ACCOUNT_GROUP_BY | {"dimensionName": "user"}]},
            "unknown field 'user'",
        ),
        (
            {"groupBys": [DAY_GROUP_BY | {"details": {"interval": "3d"}}]},
            "unknown interval",
        ),
        ({"groupBys": [{"heading": "x"}]}, "missing dimensionName, groupType"),
        (
            {"projections": [TOTAL_METRIC | {"aggregateFunction": "MEDIAN"}]},
            "unknown aggregate",
        ),
        ({"projections": [TOTAL_METRIC, TOTAL_METRIC]}, "headings must differ"),
        ({"projections": []}, "at least one"),
        ({"projectionDecorations": ["TREND"]}, "unknown decoration"),
        (
            {"projectionDecorations": ["CHANGE"], "groupBys": [ACCOUNT_GROUP_BY]},
            "DATE_HISTOGRAM",
        ),
        (
            {"filters": [{"dimensionName": "value", "filterType": "GT", "values": []}]},
            "list of 1",
        ),
        ({"pageSize": 0}, "at least 1"),
        ({"endTime": -1}, "after endTime"),
    ],
)
def test_invalid_spec_is_rejected(events, changes, complaint):
    with pytest.raises(ReportSpecError, match=complaint):
        report(events, **changes)
