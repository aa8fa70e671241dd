"""Skew-tolerant joins of large tables to lookup tables and per-key aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from tillhouse.operators.placement import get_input_bytes, materialize

_SAMPLE_FRACTION = 0.01
_HOT_KEY_ROWS = 20_000
_MAX_SALTED_KEYS = 100


def join_lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run an inner, left, semi or anti join that tolerates key skew in `df`.

    If the lookup is within the session's broadcast threshold, the join is left to Spark, which
    broadcasts the smaller side. Otherwise both sides are shuffled and the hot keys are salted:
    their rows are salted by input partition, and their lookup rows are replicated for each salt.
    Hot key detection affects only load balancing, never the result.
    """
    keys = list(keys)
    if not fits_broadcast(lookup_df) and get_input_bytes(
        lookup_df, 100
    ) <= _get_broadcast_threshold(lookup_df):
        # Spark overestimates the size of joins over small files. Materialize to get the true size.
        lookup_df = materialize(lookup_df)
    if fits_broadcast(lookup_df):
        return df.join(lookup_df, keys, how)
    hot_hashes = _find_hot_key_hashes(df, keys)
    if not hot_hashes:
        return df.join(lookup_df, keys, how)
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_salts = when(xxhash64(*keys).isin(hot_hashes), n_partitions).otherwise(1)
    # Salting by partition ID also spreads duplicate rows, and is stable across task retries.
    salted_df = df.withColumn("_salt", spark_partition_id() % n_salts)
    replicated_df = lookup_df.withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def join_aggregate(
    df: DataFrame, agg_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Run `join_lookup` against an aggregate that has one row per key.

    An aggregate of a large table is often small, but its size is unknown until it is computed. It
    is materialized first, so that a small one can be broadcast to avoid shuffling `df`.
    """
    lookup_df = agg_df if fits_broadcast(agg_df) else materialize(agg_df)
    return join_lookup(df, lookup_df, keys, how)


def join_with_adaptive_skew(
    df: DataFrame, agg_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join to an aggregate on its grouping key, so that adaptive execution can split a hot key.

    AQE splits skewed partitions only when both sides come directly from a shuffle, but an aggregate
    would be joined in the task that computed it. The coalesce merges no partitions; it only makes
    Spark discard the aggregate's partitioning. Unlike `join_aggregate`, this triggers no extra job.
    """
    return df.join(agg_df.coalesce(2**31 - 1), key, how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the DataFrame's estimated size is within the auto-broadcast threshold."""
    estimated_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(str(estimated_bytes)) <= _get_broadcast_threshold(df)


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def _find_hot_key_hashes(df: DataFrame, keys: Sequence[str]) -> list[int]:
    """Return the hashes of the most frequent keys in a sample.

    Any key excluded by the `_MAX_SALTED_KEYS` limit holds under 1% of the rows.
    """
    hot_keys_df = (
        df.select(xxhash64(*keys).alias("key_hash"))
        .sample(_SAMPLE_FRACTION, seed=0)
        .groupBy("key_hash")
        .count()
        .filter(col("count") >= _HOT_KEY_ROWS * _SAMPLE_FRACTION)
        .orderBy(desc("count"))
    )
    return [row.key_hash for row in hot_keys_df.take(_MAX_SALTED_KEYS)]
