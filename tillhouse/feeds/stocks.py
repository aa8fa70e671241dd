"""Jobs for the stock quote feed and the company lookup file."""

from dataclasses import replace
from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, nullif

from tillhouse.functions.numbers import AMOUNT, INTEGER
from tillhouse.operators.joins import join_lookup
from tillhouse.sources.layouts import TEXT, LineLayout
from tillhouse.sources.lines import Feed, SideFile

FEED = Feed("quotes")
COMPANIES = SideFile("companies.psv")
QuoteLines = Annotated[DataFrame, FEED]
CompanyLines = Annotated[DataFrame, COMPANIES]

QUOTE_LAYOUT = LineLayout(
    "quote",
    {
        "symbol": TEXT,
        "quote_date": TEXT,
        "open": AMOUNT,
        "close": AMOUNT,
        "high": AMOUNT,
        "low": AMOUNT,
        "volume": INTEGER,
    },
    header=True,
    lenient=("open", "close", "high", "low", "volume"),
)
QUOTE_WITH_CLOSE_LAYOUT = replace(
    QUOTE_LAYOUT, lenient=("open", "high", "low", "volume")
)
COMPANY = LineLayout(
    "company",
    dict.fromkeys(
        [
            "symbol",
            "name",
            "last_sale",
            "market_cap",
            "shares",
            "year_listed",
            "sector",
        ],
        TEXT,
    ),
    delimiter="|",
    header=True,
    surplus=True,
    quoted=True,
)


def max_close(quotes: QuoteLines, rejects: str | None = None) -> DataFrame:
    """Return the highest closing price for each symbol, compared numerically."""
    quotes_df = QUOTE_WITH_CLOSE_LAYOUT.parse(quotes, rejects)
    return quotes_df.groupBy("symbol").agg(
        F.max("close").cast("double").alias("max_close")
    )


def sector_volumes(
    quotes: QuoteLines,
    companies: CompanyLines,
    rejects: str | None = None,
    above: int = 1000,
) -> DataFrame:
    """Join quotes whose volume exceeds `above` to sectors, one row per matching company record."""
    high_volume_df = QUOTE_LAYOUT.parse(quotes, rejects and f"{rejects}/quotes").filter(
        col("volume") > above
    )
    sectors_df = (
        COMPANY.parse(companies, rejects and f"{rejects}/companies")
        .filter(col("symbol") != "")
        .select("symbol", nullif("sector", lit("")).alias("sector"))
    )
    joined_df = join_lookup(high_volume_df, sectors_df, ["symbol"])
    return joined_df.select("symbol", "sector", "quote_date", "volume")
