"""Read from relational databases over JDBC."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tillhouse.functions.text import column

SETTINGS_PREFIX = "spark.tillhouse.database"


@dataclass(frozen=True)
class Database:
    """A JDBC source. Its options may contain a password, so they are excluded from `repr`."""

    spark: SparkSession
    options: Mapping[str, str] = field(repr=False)

    @classmethod
    def named(cls, spark: SparkSession, name: str) -> "Database":
        """Create a Database from the `spark.tillhouse.database.<name>.<option>` config keys."""
        prefix = f"{SETTINGS_PREFIX}.{name}."
        options = {
            key.removeprefix(prefix): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(prefix)
        }
        if "url" not in options:
            raise ValueError(f"{prefix}url is not set")
        return cls(spark, options)

    def read(self, table: str, **options) -> DataFrame:
        """Read a table or aliased subquery over a single connection, using the source schema."""
        return self.spark.read.load(
            format="jdbc", **self.options, dbtable=table, **options
        )

    def read_sliced(self, table: str, key: str, n_partitions: int) -> DataFrame:
        """Read a full table in parallel, partitioned by an integer key. Includes null keys."""
        quoted_key = self._quoted(key)
        bounds_query = f"(SELECT MIN({quoted_key}) AS low_key, MAX({quoted_key}) AS high_key FROM {table}) bounds"
        lower, upper = self.read(bounds_query).first()
        return self._slices(table, key, int(lower or 0), int(upper or 0), n_partitions)

    def read_range(
        self, table: str, key: str, lower: int, upper: int, n_partitions: int
    ) -> DataFrame:
        """Read the rows with `lower` <= key <= `upper` in parallel.

        Spark uses JDBC bounds only for the partition stride, so they are also applied as a filter.
        """
        df = self._slices(table, key, lower, max(lower, upper), n_partitions)
        return df.filter(column(key).between(lit(lower), lit(upper)))

    def _slices(
        self, table: str, key: str, lower: int, upper: int, n_partitions: int
    ) -> DataFrame:
        return self.read(
            table,
            partitionColumn=key,
            lowerBound=lower,
            upperBound=upper,
            numPartitions=n_partitions,
        )

    def _quoted(self, identifier: str) -> str:
        dialects = getattr(self.spark._jvm, "org.apache.spark.sql.jdbc.JdbcDialects")
        return dialects.get(self.options["url"]).quoteIdentifier(identifier)
