"""Run declarative reports against any table of timestamped events."""

from datetime import datetime, timedelta
from importlib import resources
from pathlib import Path

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, expr, lag, lit, when
from pyspark.sql.types import DoubleType, FloatType, TimestampType

from tillhouse.functions.numbers import money
from tillhouse.functions.text import column
from tillhouse.functions.times import to_utc_ntz
from tillhouse.operators.ranking import with_global_row_number
from tillhouse.plans.report_spec import AGGREGATES, ReportSpec, validate_choice
from tillhouse.sources.formats import AnyTable


def load_standard_spec(name: str) -> ReportSpec:
    """Load a bundled report specification from `specs/` by name."""
    spec_file = resources.files(__package__) / "specs" / f"{name}.json"
    return ReportSpec.from_json(spec_file.read_text(encoding="utf-8"))


def run_report(
    events: AnyTable, spec_file: str, page: int | None = None, time_column: str = "ts"
) -> DataFrame:
    """Run the report defined in a JSON specification file.

    `page` overrides the page in the specification. If neither is set, all pages are returned.
    """
    spec = ReportSpec.from_json(Path(spec_file).read_text(encoding="utf-8"))
    report_df = build_paginated_report(events, spec, time_column)
    page = spec.page if page is None else page
    return report_df if page is None else report_df.filter(col("page_no") == page)


def build_paginated_report(
    events: DataFrame, spec: ReportSpec, time_column: str = "ts"
) -> DataFrame:
    """Aggregate events to one row per group and assign `page_no` in group key order, nulls last.

    Floating-point measurements are rounded to two decimal places and aggregated as exact decimals.
    """
    float_cols = {
        field.name
        for field in events.schema
        if isinstance(field.dataType, DoubleType | FloatType)
    }
    agg_exprs, double_cols = [], []
    for proj in spec.projections:
        measure = _resolve_column(events, proj.measurement)
        if proj.measurement in float_cols and proj.aggregate != "COUNT":
            measure = money(measure)
            double_cols += [proj.heading, proj.change_heading]
        agg_exprs.append(AGGREGATES[proj.aggregate](measure).alias(proj.heading))
    group_keys = [
        group.key(_resolve_column(events, group.dimension)).alias(group.heading)
        for group in spec.groupings
    ]

    report_df = (
        _filter_events(events, spec, time_column).groupBy(group_keys).agg(*agg_exprs)
    )
    if spec.with_change:
        report_df = _with_period_changes(report_df, spec)
    sort_order = [column(group.heading).asc_nulls_last() for group in spec.groupings]
    return with_global_row_number(report_df, sort_order, "_position").select(
        *(
            column(h).cast("double") if h in double_cols else column(h)
            for h in spec.headings
        ),
        expr(f"(_position - 1) DIV {spec.page_size:d} + 1").alias("page_no"),
    )


def _resolve_column(events: DataFrame, col_name: str) -> Column:
    """Resolve a column referenced by the spec, converting timezone-aware timestamps to UTC."""
    field = events.schema[validate_choice(col_name, events.columns, "field")]
    return (
        to_utc_ntz(column(col_name))
        if isinstance(field.dataType, TimestampType)
        else column(col_name)
    )


def _timestamp_literal(epoch_ms: int) -> Column:
    timestamp = datetime(1970, 1, 1) + timedelta(milliseconds=epoch_ms)
    return lit(timestamp.isoformat()).cast("timestamp_ntz")


def _filter_events(events: DataFrame, spec: ReportSpec, time_column: str) -> DataFrame:
    in_range = _resolve_column(events, time_column).between(
        _timestamp_literal(spec.start_ms), _timestamp_literal(spec.end_ms)
    )
    filtered_df = events.filter(in_range)
    for filter_spec in spec.filters:
        filtered_df = filtered_df.filter(
            filter_spec.condition(_resolve_column(events, filter_spec.dimension))
        )
    return filtered_df


def _with_period_changes(aggregated_df: DataFrame, spec: ReportSpec) -> DataFrame:
    """Add each metric's period-over-period change, or null if the previous bucket is missing.

    The window runs after aggregation, so each partition holds one row per bucket regardless of
    an account's event volume.
    """
    histogram = next(group for group in spec.groupings if group.interval)
    bucket = column(histogram.heading)
    partition_cols = [
        column(group.heading) for group in spec.groupings if group is not histogram
    ]
    window = Window.partitionBy(*partition_cols).orderBy(bucket)
    is_consecutive = lag(bucket).over(window) == histogram.bucket_before(bucket)

    def compute_change(metric: Column) -> Column:
        return when(is_consecutive, metric - lag(metric).over(window))

    return aggregated_df.withColumns(
        {
            proj.change_heading: compute_change(column(proj.heading))
            for proj in spec.projections
        }
    )
