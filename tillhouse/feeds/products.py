"""Ingest new catalogue entries. Fields are unquoted, so a comma in a name invalidates the line."""

import logging
from typing import Annotated

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, when

from tillhouse.functions.numbers import AMOUNT, INTEGER
from tillhouse.sinks.files import store
from tillhouse.sources.layouts import TEXT, LineLayout
from tillhouse.sources.lines import Feed

log = logging.getLogger(__name__)

FEED = Feed("products")
ProductLines = Annotated[DataFrame, FEED]

PRODUCT_LAYOUT = LineLayout(
    "product",
    {
        "product_id": INTEGER,
        "category_id": INTEGER,
        "product_name": TEXT,
        "product_description": TEXT,
        "price": AMOUNT,
        "image_url": TEXT,
    },
    skip_empty=True,
)


def ingest_products(products: ProductLines, output: str) -> DataFrame:
    """Split product lines into a typed table and a quarantine in one pass, and return all rows.

    Valid rows are written to `output`/accepted=true. Rejected lines are written unchanged to
    `output`/accepted=false, with their file path, line number and rejection reason.
    """
    is_accepted = col("accepted")
    values = PRODUCT_LAYOUT.values()
    values["price"] = values["price"].cast("double")
    metrics = Observation()
    validated = (
        products.filter(PRODUCT_LAYOUT.is_data())
        .withColumn("accepted", PRODUCT_LAYOUT.fits())
        .select(
            "file_path",
            "line_no",
            "accepted",
            *(when(is_accepted, value).alias(name) for name, value in values.items()),
            when(~is_accepted, col("line")).alias("line"),
            when(~is_accepted, PRODUCT_LAYOUT.reason()).alias("reason"),
        )
        .observe(metrics, count_if(~is_accepted).alias("n_rejected"))
    )
    stored = store(validated, output, partition_by=["accepted"])
    log.info("set aside %(n_rejected)d rejected product lines", metrics.get)
    return stored.drop("line", "reason")
