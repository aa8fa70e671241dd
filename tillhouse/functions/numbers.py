"""Strict parsing of numeric strings, and exact decimal arithmetic for monetary values."""

from dataclasses import dataclass
from decimal import Decimal, localcontext

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, nvl, rint, rlike, split, trim, when


@dataclass(frozen=True)
class NumberFormat:
    """A strict numeric format, defined by a regex and a target SQL type.

    A plain cast would also accept `1e3`, `+5` or `NaN`, which indicate corruption in these files.
    """

    digits: str
    sql_type: str

    @property
    def pattern(self) -> str:
        """The regex for the number, allowing leading and trailing spaces."""
        return f" *{self.digits} *"

    def cast(self, text: Column | str) -> Column:
        """Cast a string that is already known to match `pattern`."""
        return trim(text).try_cast(self.sql_type)

    def parse(self, text: Column | str) -> Column:
        """Parse a string, returning null if it does not match this format."""
        return when(rlike(text, lit(rf"\A{self.pattern}\z")), self.cast(text))


INTEGER = NumberFormat("-?[0-9]{1,18}", "bigint")
AMOUNT = NumberFormat("-?[0-9]{1,12}(?:[.][0-9]{1,2})?", "decimal(14,2)")
NUMBER = NumberFormat("-?[0-9]+(?:[.][0-9]+)?", "double")


def money(value: Column | str) -> Column:
    """Convert a floating-point column to a decimal, rounding half up to cents.

    Null and non-finite values yield null. Sums of the result are exact, so they do not depend on
    partitioning.
    """
    value = col(value) if isinstance(value, str) else value
    # Spark casts double to decimal via a string. Skip that for whole cents, the common case.
    cents = rint(value * 100)
    is_whole_cents = (F.abs(value) < 1e12) & (cents / 100 == value)
    from_cents = cents.try_cast("bigint").try_cast("decimal(15,0)") * lit(
        Decimal("0.01")
    )
    return when(is_whole_cents, from_cents).otherwise(value.try_cast("decimal(38,2)"))


def exact_sum(df: DataFrame, col_name: str) -> float | None:
    """Sum the decimal representations of a column's finite doubles, rounding only once.

    Mantissas are summed as decimals, grouped by base-10 exponent (about 630 possible groups). This
    preserves values of every magnitude and makes the result independent of row order. Returns None
    if there are no finite values.
    """
    notation_parts = split(col(col_name).cast("string"), "E")
    by_exponent = df.filter(is_finite(col_name)).groupBy(
        nvl(get(notation_parts, 1), lit("0"))
    )
    partial_sums = by_exponent.agg(
        F.sum(notation_parts[0].cast("decimal(28,20)"))
    ).collect()
    with localcontext(prec=700):
        return (
            float(
                sum(
                    mantissa.scaleb(int(exponent))
                    for exponent, mantissa in partial_sums
                )
            )
            if partial_sums
            else None
        )


def is_finite(col_name: str) -> Column:
    """Check that a number is neither infinite nor NaN, which Spark orders above infinity."""
    return F.abs(col_name) < float("inf")
