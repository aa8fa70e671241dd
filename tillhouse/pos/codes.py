"""The code dictionary: a lookup table from POS descriptions to territory-specific codes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    least,
    length,
    lit,
    max_by,
    nullif,
    regexp_extract,
    trim,
)

from tillhouse.functions.text import ascii_upper
from tillhouse.operators.joins import join_lookup
from tillhouse.pos.tables import CodeLines
from tillhouse.sinks.files import quarantine_records

# Format: territory-domain-description|code. Only the description and code may contain hyphens.
_ENTRY_PATTERN = r"\A([^|-]*)-([^|-]*)-([^|]*)\|([^|]*)\z"
_ENTRY_FIELDS = ("terr_cd", "code_domain", "description", "code")
_NULL_DESCRIPTION = "NULL"


def code_dictionary(code_values: CodeLines, rejects: str | None = None) -> DataFrame:
    """Parse the padded dictionary file into one code per territory, domain and description.

    Descriptions are uppercased. Duplicate keys keep the code from the last line, and `n_lines`
    counts the lines per key. Lines with a missing or empty field are quarantined to `rejects`.
    """
    fields = {
        name: trim(regexp_extract("line", _ENTRY_PATTERN, group_index))
        for group_index, name in enumerate(_ENTRY_FIELDS, start=1)
    }
    is_valid = least(*(length(field) for field in fields.values())) > 0
    quarantine_records(code_values.filter(~is_valid), rejects, "dictionary lines")
    entries_df = code_values.filter(is_valid).withColumns(fields)
    return entries_df.groupBy(
        "terr_cd", "code_domain", ascii_upper("description").alias("description")
    ).agg(max_by("code", "line_no").alias("code"), count("*").alias("n_lines"))


def to_dictionary_key(description: Column | str) -> Column:
    """Trim and uppercase a POS description into a join key. Null or blank values become "NULL"."""
    return coalesce(
        nullif(ascii_upper(trim(description)), lit("")), lit(_NULL_DESCRIPTION)
    )


def with_code(
    df: DataFrame,
    dictionary_df: DataFrame,
    domain: str,
    description_col: str,
    output_col: str,
) -> DataFrame:
    """Add `output_col` with the territory's code for `description_col`, or null if unmatched."""
    lookup_df = dictionary_df.filter(col("code_domain") == domain).select(
        "terr_cd", col("description").alias("_key"), col("code").alias(output_col)
    )
    keyed_df = df.withColumn("_key", to_dictionary_key(description_col))
    return join_lookup(keyed_df, lookup_df, ["terr_cd", "_key"], "left").drop("_key")
