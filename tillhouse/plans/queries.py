"""Entry points that run the standard reports against a data directory."""

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.reports import build_paginated_report, load_standard_spec
from tillhouse.sources.events import EVENTS


def report_daily_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paginated report of daily totals per account with the day-over-day change."""
    return build_paginated_report(
        EVENTS.load(spark, data_dir), load_standard_spec("daily_change")
    )


def report_by_network(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a paginated report of totals per account, day and network."""
    return build_paginated_report(
        EVENTS.load(spark, data_dir), load_standard_spec("by_network")
    )
