"""Build OHLC price bars from stored partial aggregates of the daily quote deliveries.

A delivery may contain quotes for any date. Each delivery is aggregated once, by symbol and month,
and the summaries are partitioned by delivery date. Monthly, yearly and all-time bars are rolled
up from those summaries, level by level, so raw quotes are never re-read.
"""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    lpad,
    nvl,
    replace,
    substring,
    trim,
    try_divide,
    year,
)

from tillhouse.feeds.stocks import QuoteLines
from tillhouse.functions.numbers import AMOUNT, NumberFormat
from tillhouse.functions.times import parse_day_month_year
from tillhouse.operators.folds import Aggregator
from tillhouse.operators.placement import materialize, with_column_computed_once
from tillhouse.operators.user_rules import Columns
from tillhouse.sinks.files import quarantine_records
from tillhouse.sinks.partitioned_table import PartitionedTable
from tillhouse.sources.layouts import TEXT, LineLayout

COMPLETE_QUOTE_LAYOUT = LineLayout(
    "quote",
    {"symbol": TEXT, "quote_date": TEXT}
    | dict.fromkeys(["open", "close", "high", "low"], AMOUNT)
    | {"volume": NumberFormat("[0-9]{1,12}", "bigint")},
    header=True,
)
MIN_YEAR = 1900


def _merge_bars(left: pa.RecordBatch, right: Columns) -> Columns:
    first_key = pc.min_element_wise(left["first"], right["first"])
    last_key = pc.max_element_wise(left["last"], right["last"])
    left_is_first = pc.equal(first_key, left["first"])
    left_is_last = pc.equal(last_key, left["last"])
    return {
        "first": first_key,
        "last": last_key,
        "open": pc.if_else(left_is_first.fill_null(False), left["open"], right["open"]),
        "close": pc.if_else(
            left_is_last.fill_null(False), left["close"], right["close"]
        ),
        "high": pc.max_element_wise(left["high"], right["high"]),
        "low": pc.min_element_wise(left["low"], right["low"]),
    } | {
        name: pc.add_checked(left[name], right[name])
        for name in ("n_quotes", "volume", "value")
    }


def _add_quotes(bars: pa.RecordBatch, quotes: pa.RecordBatch) -> Columns:
    columns = dict(zip(quotes.schema.names, quotes.columns))
    return _merge_bars(
        bars,
        columns | {"first": columns["place"], "last": columns["place"], "n_quotes": 1},
    )


# Prices are integer cents and `value` is the sum of close times volume, so every merge is exact.
# `first` and `last` are the sort keys of the quotes that supply the open and close prices.
PRICE_BAR_AGGREGATOR = Aggregator(
    "first string, last string, open bigint, close bigint, high bigint, low bigint, "
    "n_quotes bigint, volume bigint, value decimal(37,0)",
    zero={"n_quotes": 0, "volume": 0, "value": 0},
    add=_add_quotes,
    merge=_merge_bars,
)


def _place() -> Column:
    """Build a string sort key that orders quotes by quote date, then by delivery order."""
    # Terminate the path with two NUL bytes so it sorts before any longer path it is a prefix of.
    path = concat(replace("file_path", lit("\0"), lit("\0\1")), lit("\0\0"))
    dates = (col(name).cast("string") for name in ("day", "drop_date"))
    return concat(*dates, path, lpad(col("line_no").cast("string"), 19, "0"))


def _parse_dated_quotes(lines: DataFrame, rejects: str | None) -> DataFrame:
    parsed_date = parse_day_month_year(trim("quote_date"))
    quotes = with_column_computed_once(
        COMPLETE_QUOTE_LAYOUT.parse(lines), "day", parsed_date
    )
    has_valid_date = nvl(year("day") >= MIN_YEAR, lit(False))
    reason = lit("malformed date").alias("reason")
    date_rejects = quotes.filter(~has_valid_date).select(*lines.columns, reason)
    quarantine_records(
        COMPLETE_QUOTE_LAYOUT.rejected(lines).unionByName(date_rejects),
        rejects,
        "quote lines",
    )

    cents = {
        name: (col(name) * 100).cast("bigint")
        for name in ("open", "close", "high", "low")
    }
    return quotes.filter(has_valid_date).select(
        "drop_date",
        "symbol",
        substring(col("day").cast("string"), 1, 7).alias("period"),
        _place().alias("place"),
        *(price.alias(name) for name, price in cents.items()),
        "volume",
        (cents["close"].cast("decimal(14,0)") * col("volume")).alias("value"),
    )


def _get_summary_table(spark: SparkSession, table: str) -> PartitionedTable:
    schema = (
        f"symbol string, period string, {PRICE_BAR_AGGREGATOR.schema}, drop_date date"
    )
    return PartitionedTable(spark, table, schema, ["drop_date"])


def store_quote_summaries(
    quotes: QuoteLines, table: str, rejects: str | None = None
) -> None:
    """Aggregate complete daily quote deliveries and overwrite those days' partitions in `table`.

    Lines that are not complete quotes with a valid date in 1900 or later go to `rejects`.
    """
    keys = ["drop_date", "symbol", "period"]
    summaries = PRICE_BAR_AGGREGATOR.summarize(
        _parse_dated_quotes(quotes, rejects), keys
    )
    _get_summary_table(quotes.sparkSession, table).replace(summaries)


def price_bars(spark: SparkSession, table: str) -> DataFrame:
    """Roll up the stored summaries into monthly, yearly and all-time ('all') bars per symbol.

    `avg_close` is volume-weighted, and null when the total volume is zero.
    """
    keys = ["symbol", "period"]
    monthly = materialize(
        PRICE_BAR_AGGREGATOR.combine(_get_summary_table(spark, table).read(), keys)
    )
    keyed_by_year = monthly.withColumn("period", substring("period", 1, 4))
    yearly = materialize(PRICE_BAR_AGGREGATOR.combine(keyed_by_year, keys))
    all_time = PRICE_BAR_AGGREGATOR.combine(
        yearly.withColumn("period", lit("all")), keys
    )
    return (monthly.unionByName(yearly).unionByName(all_time)).select(
        *keys,
        *(
            (col(name) / 100).alias(f"{name}_price")
            for name in ("open", "close", "high", "low")
        ),
        "n_quotes",
        col("volume").alias("total_volume"),
        try_divide(col("value").cast("double"), col("volume") * 100.0).alias(
            "avg_close"
        ),
    )
