"""Helpers for building small tables of synthetic embeddings."""

import math
import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import make_df

# Intermediate and output column names used by the operators, for testing name collisions.
CONFLICTING_COLUMNS = """
    is_anchor windows row_block anchor_block anchor_id rank score positives trees code error cell
    label_key label_error
""".split()

EDGE_CASE_VECTORS = [
    (1000, None, 1),
    (1001, [0.5, None, 0.5], 1),
    (1002, [0.5, math.nan], 2),
    (1003, [math.inf], 2),
    (1004, [-math.inf, 1.0], 0),
    (1005, [0.5] * 8, None),
    (1010, [], 1),
    (1020, [0.75, -0.25], 2),
    (None, [0.25] * 8, 1),
    (-10, [0.5] * 8, 0),
    (-10, [0.5] * 8, 0),
    (-20, [0.125] * 8, 2),
    (-20, [-0.5] * 8, 1),
    (2**62, [0.0] * 8, 1),
]


def generate_vectors(n_rows: int, n_dimensions: int = 8, seed: int = 0) -> list[tuple]:
    """Generate random rows with one of three labels. A third of the rows share the same vector."""
    rng = random.Random(seed)

    def random_vector() -> list[float]:
        return [rng.randint(-4096, 4096) / 4096 for _ in range(n_dimensions)]

    shared_vector = random_vector()
    return [
        (i, shared_vector if i % 3 == 1 else random_vector(), rng.randrange(3))
        for i in range(n_rows)
    ]


def is_finite(vector: list | None) -> bool:
    return vector is not None and all(
        x is not None and math.isfinite(x) for x in vector
    )


def embeddings(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 2
) -> DataFrame:
    df = make_df(spark, "vec_id bigint, embedding array<float>, label int", rows)
    return df.repartition(partitions).withColumns(
        {name: lit("extra") for name in CONFLICTING_COLUMNS}
    )
