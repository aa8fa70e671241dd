"""Join hub rows to the restaurant ownership and partner item code lookup tables.

The hub stores restaurant and item IDs as strings, often padded, so join keys are cast to integers.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillhouse.functions.numbers import INTEGER
from tillhouse.operators.joins import join_lookup


def filter_by_ownership(
    df: DataFrame, owners_df: DataFrame, ownership: Sequence[str]
) -> DataFrame:
    """Filter to restaurants with the given ownership types, or return all rows if none are given."""
    if not ownership:
        return df
    restaurant_ids_df = owners_df.filter(col("ownership").isin(list(ownership))).select(
        "gbal_lcat_id_nu"
    )
    keyed_df = df.withColumn("_restaurant", INTEGER.parse("gbal_lcat_id_nu"))
    filtered_df = join_lookup(
        keyed_df, restaurant_ids_df.toDF("_restaurant"), ["_restaurant"], "left_semi"
    )
    return filtered_df.drop("_restaurant")


def with_item_code(df: DataFrame, item_codes_df: DataFrame) -> DataFrame:
    """Add `item_code`, null if unmatched. Uses the maximum code per item to avoid join fan-out."""
    grouped_by_item = item_codes_df.groupBy(
        "terr_cd", col("sld_menu_itm_id").alias("_item")
    )
    lookup_df = grouped_by_item.agg(F.max("item_code").alias("item_code"))
    keyed_df = df.withColumn("_item", INTEGER.parse("sld_menu_itm_id"))
    return join_lookup(keyed_df, lookup_df, ["terr_cd", "_item"], "left").drop("_item")
