r"""Unquoted tab-separated (TSV) files, as exported by point-of-sale systems and most databases.

Newlines always delimit rows and tabs always delimit fields. As a result, quotes are ordinary
characters, a line containing only tabs is a row of nulls, and any file can be split across tasks.
Exporters whose values may contain tabs or line breaks escape them as \t, \n and \r, and double
any backslashes; read such files with `escaped=True`.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_join,
    assert_true,
    col,
    expr,
    format_string,
    lit,
    lower,
    replace,
    size,
    split,
    substring_index,
    transform,
    when,
)
from pyspark.sql.types import StringType, StructType

from tillhouse.operators.placement import with_column_computed_once
from tillhouse.sources.formats import Paths
from tillhouse.sources.text_files import read_numbered_lines, read_text

_BACKSLASH = "\\"
_ESCAPES = {"\t": r"\t", "\n": r"\n", "\r": r"\r"}


def _escape(text: Column) -> Column:
    for character, escape in ({_BACKSLASH: 2 * _BACKSLASH} | _ESCAPES).items():
        text = replace(text, lit(character), lit(escape))
    return text


def _unescape(text: Column) -> Column:
    def unescape_part(part: Column) -> Column:
        for character, escape in _ESCAPES.items():
            part = replace(part, lit(escape), lit(character))
        return part

    return array_join(transform(split(text, r"\\\\"), unescape_part), _BACKSLASH)


def build_escaped_line(column_names: Sequence[str]) -> Column:
    """Concatenate string columns into an escaped TSV line. Nulls become empty fields."""
    fields = array(*column_names)
    raw_line = array_join(fields, "\t", "")
    escaped_line = array_join(transform(fields, _escape), "\t", "")
    # Check the concatenated line so that most rows build their field array only once.
    needs_escaping = substring_index(raw_line, "\t", len(column_names)) != raw_line
    for character in _BACKSLASH, "\n", "\r":
        needs_escaping |= raw_line.contains(character)
    return when(needs_escaping, escaped_line).otherwise(raw_line)


def _read_data_lines(
    spark: SparkSession, paths: Paths, column_names: Sequence[str], header: bool | None
) -> DataFrame:
    if header:
        numbered_lines = read_numbered_lines(spark, paths)
        return numbered_lines.filter(col("line_no") > 1).select(
            col("line").alias("value")
        )
    lines = read_text(spark, paths)
    is_header = (
        lower(substring_index("value", "\t", 2)) == "\t".join(column_names[:2]).lower()
    )
    return lines.filter(~is_header) if header is None else lines


def read_tab_files(
    spark: SparkSession,
    paths: Paths,
    schema: str,
    header: bool | None,
    escaped: bool,
    mode: str,
) -> DataFrame:
    """Read TSV files into one DataFrame. Empty fields become null and empty lines are skipped.

    If `header` is None, any line starting with the first two column names is treated as a header.

    A line is malformed if it has the wrong field count or a field that cannot be cast to its type.
    `mode` FAILFAST fails the job, DROPMALFORMED drops the line, and PERMISSIVE keeps what parses.
    """
    struct_type = StructType.fromDDL(schema)
    line = col("value")
    lines = _read_data_lines(spark, paths, struct_type.names, header)
    fields = split(line, "\t")
    if escaped:
        unescaped_fields = transform(fields, _unescape)
        fields = when(line.contains(_BACKSLASH), unescaped_fields).otherwise(fields)
    fields_df = with_column_computed_once(lines.filter(line != ""), "fields", fields)

    select_exprs = []
    conditions = [f"size(fields) = {len(struct_type)}"]
    for index, column in enumerate(struct_type):
        text = f"nullif(get(fields, {index}), '')"
        cast_expr = f"try_cast({text} AS {column.dataType.simpleString()})"
        select_exprs.append(f"{cast_expr} AS `{column.name}`")
        if column.dataType != StringType():
            conditions.append(f"isnull({text}) = isnull({cast_expr})")
    is_valid = expr(" AND ".join(conditions))
    error_message = format_string(
        f"a line of %d fields does not fit the {len(struct_type)} declared ones: %.200s",
        size("fields"),
        line,
    )
    filter_by_mode = {
        "FAILFAST": assert_true(is_valid, error_message).isNull(),
        "DROPMALFORMED": is_valid,
        "PERMISSIVE": lit(True),
    }
    return fields_df.filter(filter_by_mode[mode.upper()]).selectExpr(*select_exprs)
