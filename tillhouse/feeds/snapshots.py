"""Jobs for the base person snapshot and its daily deltas.

Each line is `id, first, last`. Only the ID is validated. It is compared numerically, so 007 is 7.
"""

from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, desc, lit, split_part, trim

from tillhouse.functions.numbers import INTEGER
from tillhouse.operators.lists import concat_chunks, build_value_chunks
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import first_per_group
from tillhouse.sinks.files import store
from tillhouse.sources.layouts import LineLayout
from tillhouse.sources.lines import Feed, latest_delivery_order

BASE_FEED = Feed("person_base")
DELTA_FEED = Feed("person_delta")
BaseLines = Annotated[DataFrame, BASE_FEED]
DeltaLines = Annotated[DataFrame, DELTA_FEED]

PERSON_LINE_LAYOUT = LineLayout("person", {"person_id": INTEGER}, surplus=True)


def _union_base_and_delta(base: DataFrame, delta: DataFrame) -> DataFrame:
    flagged_base_df = base.withColumn("is_delta", lit(False))
    return flagged_base_df.unionByName(delta.withColumn("is_delta", lit(True)))


def upsert_snapshot(
    base: BaseLines, delta: DeltaLines, output: str, rejects: str | None = None
) -> DataFrame:
    """Write the latest record for each person, with delta records taking precedence over base."""
    persons_df = PERSON_LINE_LAYOUT.parse(_union_base_and_delta(base, delta), rejects)
    latest_df = first_per_group(
        persons_df, ["person_id"], [desc("is_delta"), *latest_delivery_order()]
    )
    return store(latest_df.select("person_id", "line", "feed"), output)


def _build_name_chunks(
    base: DataFrame, delta: DataFrame, rejects: str | None
) -> DataFrame:
    first_name = trim(split_part("line", lit(","), lit(2)))
    names_df = PERSON_LINE_LAYOUT.parse(
        _union_base_and_delta(base, delta), rejects
    ).withColumn("name", first_name)
    return build_value_chunks(names_df, ["person_id", "is_delta"], "name", ",")


def common_name_pieces(
    base: BaseLines, delta: DeltaLines, rejects: str | None = None
) -> DataFrame:
    """Return each feed's sorted first names as numbered chunks, for IDs present in both feeds."""
    chunks_df = materialize(_build_name_chunks(base, delta, rejects))
    is_delta = col("is_delta")
    in_both = (bool_or(is_delta) & bool_or(~is_delta)).alias("in_both")
    common_ids_df = chunks_df.groupBy("person_id").agg(in_both).filter("in_both")
    return chunks_df.join(common_ids_df, "person_id", "left_semi")


def common_name_lists(
    base: BaseLines, delta: DeltaLines, rejects: str | None = None
) -> DataFrame:
    """Return the sorted first names in one column per feed, for IDs present in both feeds."""
    is_delta = col("is_delta")
    return (
        _build_name_chunks(base, delta, rejects)
        .groupBy("person_id")
        .agg(
            concat_chunks(",", where=~is_delta).alias("base_names"),
            concat_chunks(",", where=is_delta).alias("delta_names"),
            (bool_or(is_delta) & bool_or(~is_delta)).alias("in_both"),
        )
        .filter("in_both")
        .drop("in_both")
    )
