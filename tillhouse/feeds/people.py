"""Process comma-separated records of people's names and ages."""

from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    create_map,
    floor,
    lit,
    posexplode,
)

from tillhouse.folders import run_stamp
from tillhouse.functions.numbers import INTEGER
from tillhouse.sinks.files import store
from tillhouse.sources.layouts import TEXT, LineLayout
from tillhouse.sources.lines import Feed

FEED = Feed("people")
PeopleLines = Annotated[DataFrame, FEED]

PERSON_LAYOUT = LineLayout(
    "people", {"first_name": TEXT, "last_name": TEXT, "age": INTEGER}
)


def age_sums(
    people: PeopleLines, output: str, rejects: str | None = None, n_files: int = 1
) -> DataFrame:
    """Write the parsed records to Parquet, then read them back and sum the ages per full name.

    Writes `n_files` files to a subdirectory of `output` named after the run's UTC timestamp.
    Use 0 for large feeds: it writes one file per input split and avoids a shuffle.
    """
    typed = PERSON_LAYOUT.parse(people, rejects).select(*PERSON_LAYOUT.fields)
    partitioned = typed.repartition(n_files) if n_files else typed
    stored = store(partitioned, f"{output}/{run_stamp()}")
    return stored.groupBy("first_name", "last_name").agg(
        F.sum("age").alias("age_sum"),
        count("*").alias("n_people"),
        count_if(col("age") > 25).alias("n_over_25"),
    )


def teenagers(
    people: PeopleLines, rejects: str | None = None, view: str = "people"
) -> DataFrame:
    """Return people aged 13 to 19 with a display label. Registers all people as temp view `view`."""
    typed = PERSON_LAYOUT.parse(people, rejects).select(
        "file_path", "line_no", *PERSON_LAYOUT.fields
    )
    typed.createOrReplaceTempView(view)
    return people.sparkSession.sql(
        """
        SELECT file_path, line_no, first_name, age, 'Name: ' || first_name AS name_label
        FROM IDENTIFIER(:view)
        WHERE age BETWEEN 13 AND 19
        """,
        args={"view": view},
    )


def with_values_map(people: DataFrame) -> DataFrame:
    """Add a `values` map column with the keys name and age, for consumers of untyped records."""
    values = create_map(
        lit("name"), "first_name", lit("age"), col("age").cast("string")
    )
    return people.withColumn("values", values)


def age_histogram(
    people: PeopleLines,
    rejects: str | None = None,
    n_buckets: int = 10,
    years: int = 10,
) -> DataFrame:
    """Count people per first name and age bucket, including empty buckets.

    Buckets start at age 0 and are `years` wide. Out-of-range ages are excluded.
    """
    bucketed = (
        PERSON_LAYOUT.parse(people, rejects)
        .filter(col("age").between(0, n_buckets * years - 1))
        .select("first_name", floor(col("age") / years).alias("bucket"))
    )
    counts = array([count_if(col("bucket") == bucket) for bucket in range(n_buckets)])
    histograms = bucketed.groupBy("first_name").agg(counts.alias("counts"))
    return histograms.select(
        "first_name", posexplode("counts").alias("bucket_no", "n_people")
    )
