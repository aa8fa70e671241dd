"""Column expressions for splitting, normalizing and concatenating strings."""

import string
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    lit,
    octet_length,
    regexp_extract_all,
    replace,
    rtrim,
    split,
    translate,
    when,
)


def words(line: Column | str) -> Column:
    """Split a line into tokens on every space.

    Trailing empty tokens are dropped and other empty tokens are kept. An empty line yields one
    empty token, while a null line or a line of only spaces yields an empty array.
    """
    trimmed = rtrim(line)
    has_words = (trimmed != "") | (octet_length(line) == 0)
    return when(has_words, split(trimmed, " ")).otherwise(array())


def characters(text: Column | str) -> Column:
    """Split text into an array with one string per Unicode code point."""
    return regexp_extract_all(text, lit("(?s)."), 0)


def ascii_upper(text: Column | str) -> Column:
    """Uppercase only ASCII letters, so that matching does not depend on Unicode case rules."""
    return translate(text, string.ascii_lowercase, string.ascii_uppercase)


def to_single_line(text: Column | str) -> Column:
    """Replace each carriage return and line feed with a space, for writing to a text file."""
    return replace(replace(text, lit("\r"), lit(" ")), lit("\n"), lit(" "))


def concat_delimited(
    col_names: Iterable[str], delimiter: str, null_text: str = "NULL"
) -> Column:
    """Concatenate columns into an unquoted delimited record, writing nulls as `null_text`."""
    fields = (
        coalesce(column(col_name).cast("string"), lit(null_text))
        for col_name in col_names
    )
    return concat_ws(delimiter, *fields)


def column(col_name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + col_name.replace("`", "``") + "`")
