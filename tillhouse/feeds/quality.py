"""Data quality metrics for the daily deliveries of delimited feeds."""

from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from tillhouse.feeds import (
    cars,
    payments,
    people,
    products,
    signups,
    snapshots,
    staff,
    stocks,
)
from tillhouse.operators.placement import with_column_computed_once
from tillhouse.sources.lines import FEED_LINES

ArchivedLines = Annotated[DataFrame, FEED_LINES]

LAYOUTS_BY_FEED = {
    cars.FEED: cars.CAR_LAYOUT,
    payments.CSV_FEED: payments.PAYMENT_LAYOUT,
    people.FEED: people.PERSON_LAYOUT,
    products.FEED: products.PRODUCT_LAYOUT,
    signups.FEED: signups.USER_LAYOUT,
    snapshots.BASE_FEED: snapshots.PERSON_LINE_LAYOUT,
    snapshots.DELTA_FEED: snapshots.PERSON_LINE_LAYOUT,
    staff.FEED: staff.EMPLOYEE,
    stocks.FEED: stocks.QUOTE_WITH_CLOSE_LAYOUT,
}


def delivery_quality(lines: ArchivedLines) -> DataFrame:
    """Count accepted and rejected data lines per delimited feed, day and rejection reason.

    This surfaces upstream schema drift before rows silently go missing from reports.
    """
    outcome = lit(None)
    for feed, layout in LAYOUTS_BY_FEED.items():
        feed_outcome = when(layout.fits(), "accepted").otherwise(layout.reason())
        is_feed_data = (col("feed") == feed.name) & layout.is_data()
        outcome = when(is_feed_data, feed_outcome).otherwise(outcome)
    delimited_df = lines.filter(
        col("feed").isin([feed.name for feed in LAYOUTS_BY_FEED])
    )
    outcomes_df = with_column_computed_once(delimited_df, "outcome", outcome).dropna(
        subset="outcome"
    )
    return outcomes_df.groupBy("feed", "drop_date", "outcome").agg(
        count("*").alias("n_lines")
    )
