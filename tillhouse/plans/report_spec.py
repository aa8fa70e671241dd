"""Parse and validate JSON report specifications. See `specs/` for examples.

Unknown keys and options are rejected, because a misspelled filter would otherwise be silently
ignored and the report would include too many rows.
"""

import json
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, avg, count, date_sub, trunc

AGGREGATES = {"SUM": F.sum, "MIN": F.min, "MAX": F.max, "AVG": avg, "COUNT": count}

# Filter type -> (expected number of values or None for any number, predicate builder).
FILTERS = {
    "IN": (None, lambda column, *values: column.isin(*values)),
    "NOT_IN": (None, lambda column, *values: ~column.isin(*values) | column.isNull()),
    "GT": (1, lambda column, bound: column > bound),
    "GTE": (1, lambda column, bound: column >= bound),
    "LT": (1, lambda column, bound: column < bound),
    "LTE": (1, lambda column, bound: column <= bound),
    "BETWEEN": (2, lambda column, low, high: column.between(low, high)),
}

# Histogram interval -> (truncate a date to its bucket start, get the previous bucket start).
INTERVALS = {
    "1d": (lambda day: day, lambda bucket: date_sub(bucket, 1)),
    "1w": (lambda day: trunc(day, "week"), lambda bucket: date_sub(bucket, 7)),
    "1M": (lambda day: trunc(day, "month"), lambda bucket: add_months(bucket, -1)),
}


class ReportSpecError(ValueError):
    """Raised when a specification is malformed or references an unknown field or option."""


@dataclass(frozen=True)
class Filter:
    dimension: str
    filter_type: str
    values: tuple

    def condition(self, column: Column) -> Column:
        return FILTERS[self.filter_type][1](column, *self.values)


@dataclass(frozen=True)
class Grouping:
    """A group-by dimension. If `interval` is set, its values are bucketed by date."""

    heading: str
    dimension: str
    interval: str | None

    def key(self, column: Column) -> Column:
        return (
            INTERVALS[self.interval][0](column.cast("date"))
            if self.interval
            else column
        )

    def bucket_before(self, bucket: Column) -> Column:
        return INTERVALS[self.interval][1](bucket)


@dataclass(frozen=True)
class Projection:
    heading: str
    measurement: str
    aggregate: str
    change_heading: str


@dataclass(frozen=True)
class ReportSpec:
    """A validated report specification. The time range is inclusive, in epoch milliseconds."""

    start_ms: int
    end_ms: int
    filters: tuple[Filter, ...]
    groupings: tuple[Grouping, ...]
    projections: tuple[Projection, ...]
    with_change: bool
    page_size: int
    page: int | None

    def __post_init__(self) -> None:
        if not self.groupings or not self.projections:
            raise ReportSpecError(
                "a report needs at least one groupBy and one projection"
            )
        if self.start_ms > self.end_ms:
            raise ReportSpecError("startTime lies after endTime")
        if self.page_size < 1 or (self.page is not None and self.page < 1):
            raise ReportSpecError("page and pageSize must be at least 1")
        if (
            self.with_change
            and sum(bool(grouping.interval) for grouping in self.groupings) != 1
        ):
            raise ReportSpecError("CHANGE needs exactly one DATE_HISTOGRAM grouping")
        headings = [heading.lower() for heading in (*self.headings, "page_no")]
        if len(set(headings)) < len(headings):
            raise ReportSpecError(
                "headings must differ from each other and from page_no"
            )

    @property
    def headings(self) -> list[str]:
        """The output column names in order: groupings, projections, then any change columns."""
        change_headings = (
            [proj.change_heading for proj in self.projections]
            if self.with_change
            else []
        )
        return [
            field.heading for field in (*self.groupings, *self.projections)
        ] + change_headings

    @classmethod
    def from_json(cls, text: str) -> "ReportSpec":
        raw_spec = _validate_keys(
            json.loads(text),
            required=("startTime", "endTime", "pageSize", "groupBys", "projections"),
            optional=(
                "reportingEngine",
                "report",
                "page",
                "filters",
                "projectionDecorations",
            ),
        )
        decorations = raw_spec.get("projectionDecorations") or []
        for decoration in decorations:
            validate_choice(decoration, ["CHANGE"], "decoration")
        return cls(
            start_ms=raw_spec["startTime"],
            end_ms=raw_spec["endTime"],
            filters=tuple(map(_parse_filter, raw_spec.get("filters") or [])),
            groupings=tuple(map(_parse_grouping, raw_spec["groupBys"])),
            projections=tuple(map(_parse_projection, raw_spec["projections"])),
            with_change=bool(decorations),
            page_size=raw_spec["pageSize"],
            page=raw_spec.get("page"),
        )


def validate_choice(value: str, choices: Collection[str], label: str) -> str:
    if value not in choices:
        raise ReportSpecError(
            f"unknown {label} {value!r}; known are: {', '.join(choices)}"
        )
    return value


def _validate_keys(
    entry: dict | None, required: tuple = (), optional: tuple = ()
) -> dict:
    entry = entry or {}
    for key in entry:
        validate_choice(key, required + optional, "key")
    if missing := [key for key in required if key not in entry]:
        raise ReportSpecError(f"missing {', '.join(missing)}")
    return entry


def _parse_filter(entry: dict) -> Filter:
    entry = _validate_keys(entry, ("dimensionName", "filterType", "values"))
    filter_type = validate_choice(entry["filterType"], FILTERS, "filter type")
    n_values = FILTERS[filter_type][0]
    if not isinstance(entry["values"], list) or n_values not in (
        None,
        len(entry["values"]),
    ):
        raise ReportSpecError(
            f"{filter_type} takes a list of {n_values or 'any number of'} values"
        )
    return Filter(entry["dimensionName"], filter_type, tuple(entry["values"]))


def _parse_grouping(entry: dict) -> Grouping:
    entry = _validate_keys(
        entry, ("heading", "dimensionName", "groupType"), ("details",)
    )
    is_histogram = (
        validate_choice(entry["groupType"], ["FIELD", "DATE_HISTOGRAM"], "group type")
        != "FIELD"
    )
    details = _validate_keys(
        entry.get("details"), optional=("interval",) if is_histogram else ()
    )
    interval = (
        validate_choice(details.get("interval", "1d"), INTERVALS, "interval")
        if is_histogram
        else None
    )
    return Grouping(entry["heading"], entry["dimensionName"], interval)


def _parse_projection(entry: dict) -> Projection:
    entry = _validate_keys(
        entry, ("heading", "measurementName", "aggregateFunction"), ("details",)
    )
    details = _validate_keys(entry.get("details"), optional=("changeHeading",))
    return Projection(
        entry["heading"],
        entry["measurementName"],
        validate_choice(entry["aggregateFunction"], AGGREGATES, "aggregate"),
        details.get("changeHeading", f"{entry['heading']}_change"),
    )
