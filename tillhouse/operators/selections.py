"""Apply multiple named filters in a single scan."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, explode, when


def select_by_conditions(df: DataFrame, conditions: Mapping[str, Column]) -> DataFrame:
    """Return each row once per matching condition, named in a leading `selection` column."""
    matched_names = array(
        *(when(condition, name) for name, condition in conditions.items())
    )
    return df.select(explode(matched_names).alias("selection"), "*").dropna(
        subset="selection"
    )
