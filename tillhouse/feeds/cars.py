"""Jobs for tab-separated car records."""

from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from tillhouse.functions.numbers import INTEGER, NUMBER
from tillhouse.sources.layouts import TEXT, LineLayout
from tillhouse.sources.lines import Feed

FEED = Feed("cars")
CarLines = Annotated[DataFrame, FEED]

CAR_LAYOUT = LineLayout(
    "car",
    {
        "make": TEXT,
        "model": TEXT,
        "mpg": TEXT,
        "cylinders": INTEGER,
        "displacement": INTEGER,
        "horsepower": INTEGER,
        "weight": INTEGER,
        "acceleration": NUMBER,
        "year": INTEGER,
        "origin": TEXT,
    },
    delimiter="\t",
)


def cars_by_origin(cars: CarLines, rejects: str | None = None) -> DataFrame:
    """Count cars by origin."""
    return (
        CAR_LAYOUT.parse(cars, rejects)
        .groupBy("origin")
        .agg(count("*").alias("n_cars"))
    )


def make_weights(
    cars: CarLines, rejects: str | None = None, origin: str = "American"
) -> DataFrame:
    """Compute the total and integer average weight per make for cars of the given origin."""
    return (
        CAR_LAYOUT.parse(cars, rejects)
        .filter(col("origin") == origin)
        .groupBy("make")
        .agg(count("*").alias("n_cars"), F.sum("weight").alias("weight_sum"))
        .withColumn("avg_weight", expr("weight_sum DIV n_cars"))
    )
