"""Declarative layouts for parsing raw lines into typed records and rejected lines."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    get,
    length,
    lit,
    regexp_extract_all,
    replace,
    size,
    split,
    substring,
    when,
)

from tillhouse.functions import json_values
from tillhouse.functions.numbers import NumberFormat
from tillhouse.operators.placement import (
    repartition_small_input,
    with_column_computed_once,
)
from tillhouse.sinks.files import quarantine_records

TEXT = None
"""Format for a free-text field, which is kept as is without validation."""


@dataclass(frozen=True)
class LineLayout:
    """The schema and parsing rules for a delimited line.

    A line is valid if it has the expected field count and every number is well formed. Spark's CSV
    reader cannot check this because it reads both missing and empty fields as null.

    Attributes:
        name: Label for these lines in reports.
        fields: Ordered mapping of field name to format.
        delimiter: Single-character field separator.
        header: Whether to skip the first line of each file.
        skip_empty: Whether to skip empty lines instead of rejecting them.
        surplus: Whether to ignore extra trailing fields instead of rejecting the line.
        quoted: Whether text fields may be double-quoted, with embedded quotes escaped by doubling.
        lenient: Numeric fields that become null when malformed, instead of rejecting the line.
    """

    name: str
    fields: Mapping[str, NumberFormat | None]
    delimiter: str = ","
    header: bool = False
    skip_empty: bool = False
    surplus: bool = False
    quoted: bool = False
    lenient: tuple[str, ...] = ()

    def parse(self, lines_df: DataFrame, rejects_path: str | None = None) -> DataFrame:
        """Parse valid lines into typed columns. Quarantine the rest in `rejects_path`, if set."""
        if rejects_path:
            quarantine_records(
                self.rejected(lines_df), rejects_path, f"{self.name} lines"
            )
        return lines_df.filter(self.is_data() & self.fits()).withColumns(self.values())

    def rejected(self, lines_df: DataFrame) -> DataFrame:
        """Return the invalid lines unchanged, with the first validation failure in `reason`."""
        return lines_df.filter(self.is_data() & ~self.fits()).withColumn(
            "reason", self.reason()
        )

    def is_data(self) -> Column:
        """Return whether `line` is a data row rather than a header or a skipped empty line."""
        is_data = col("line_no") > 1 if self.header else lit(True)
        return is_data & (col("line") != "") if self.skip_empty else is_data

    def fits(self) -> Column:
        """Return whether `line` is valid, using a single regex. Null lines are invalid."""
        patterns = (
            self._required[name].pattern if name in self._required else self._any_field
            for name in self.fields
        )
        end = self._field_end if self.surplus else r"\z"
        return coalesce(
            col("line").rlike(rf"\A{self._cut.join(patterns)}{end}"), lit(False)
        )

    def values(self) -> dict[str, Column]:
        """Return a typed column expression for each field of a valid `line`."""
        columns = {}
        for name, raw_value in self._texts().items():
            fmt = self.fields[name]
            if fmt is TEXT:
                columns[name] = raw_value
            else:
                columns[name] = (
                    fmt.parse(raw_value)
                    if name in self.lenient
                    else fmt.cast(raw_value)
                )
        return columns

    def reason(self) -> Column:
        """Return the rejection reason for `line`, or null if it is valid."""
        n_fields = size(self._pieces())
        reason = when(coalesce("line", lit("")) == "", "empty line")
        reason = reason.when(n_fields < len(self.fields), "too few fields")
        if not self.surplus:
            reason = reason.when(n_fields > len(self.fields), "too many fields")
        raw_values = self._texts()
        for name, fmt in self._required.items():
            reason = reason.when(
                fmt.parse(raw_values[name]).isNull(), f"malformed {name}"
            )
        return reason

    @property
    def _required(self) -> dict[str, NumberFormat]:
        return {
            name: fmt
            for name, fmt in self.fields.items()
            if fmt is not TEXT and name not in self.lenient
        }

    @property
    def _cut(self) -> str:
        return "\\" + self.delimiter

    @property
    def _field_end(self) -> str:
        return rf"(?={self._cut}|\z)"

    @property
    def _any_field(self) -> str:
        unquoted = f"[^{self._cut}]*+"
        return (
            f"(?>{_QUOTED_FIELD_PATTERN}{self._field_end}|{unquoted})"
            if self.quoted
            else unquoted
        )

    def _pieces(self) -> Column:
        if not self.quoted:
            return split("line", self._cut)
        terminated_line = concat("line", lit(self.delimiter))
        return regexp_extract_all(
            terminated_line, lit(f"({self._any_field}){self._cut}")
        )

    def _texts(self) -> dict[str, Column]:
        tokens = self._pieces()
        raw_values = {
            name: get(tokens, index) for index, name in enumerate(self.fields)
        }
        return (
            {name: _unquote(value) for name, value in raw_values.items()}
            if self.quoted
            else raw_values
        )


_QUOTED_FIELD_PATTERN = '"(?:[^"]++|"")*+"'


def _unquote(text: Column) -> Column:
    unescaped = replace(substring(text, 2, length(text) - 2), lit('""'), lit('"'))
    return when(text.rlike(rf"\A{_QUOTED_FIELD_PATTERN}\z"), unescaped).otherwise(text)


def with_json_fields(
    df: DataFrame, json_col: Column, wanted: Sequence[str] = ()
) -> DataFrame:
    """Parse `json_col` into a `fields` column, which is null unless it holds exactly one object.

    An object with duplicate keys also yields null, unless `wanted` lists the fields to extract, in
    which case all other fields are ignored.
    """
    parsed_df = with_column_computed_once(
        repartition_small_input(df), "parsed", json_values.parse_strict_json(json_col)
    )
    fields = json_values.get_root_object(col("parsed"), json_col)
    if wanted:
        fields = coalesce(fields, json_values.extract_named_fields(json_col, wanted))
    return with_column_computed_once(parsed_df, "fields", fields).drop("parsed")
