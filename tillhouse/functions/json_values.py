"""Strict JSON parsing that preserves the type of every value.

`from_json` cannot distinguish missing, unknown and mistyped fields, and it ignores trailing content
after the first value. Validation must detect all of these, so objects are read as maps of variants.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    from_json,
    get,
    is_variant_null,
    lit,
    map_from_arrays,
    schema_of_variant,
    size,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

_FIELD_MAP_TYPE = "map<string,variant>"
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_strict_json(text: Column) -> Column:
    """Parse JSON text into a variant that lets `get_root_object` detect trailing content.

    Spark's parser stops after the first value, so the text is wrapped in an array with its own
    hash as a sentinel second element. Any trailing content either makes the array malformed or
    displaces the sentinel.
    """
    sentinel = xxhash64(text).cast("string")
    return try_parse_json(concat(lit("["), text, lit(","), sentinel, lit("]")))


def get_root_object(parsed: Column, text: Column) -> Column:
    """Return the fields of `parse_strict_json(text)`; null unless one object with unique keys."""
    is_single_value = try_variant_get(parsed, "$[1]", "bigint") == xxhash64(text)
    return when(is_single_value, try_variant_get(parsed, "$[0]", _FIELD_MAP_TYPE))


def extract_named_fields(
    text: Column, field_names: Sequence[str], within: str | None = None
) -> Column:
    """Extract the given fields from the root object, or from its nested object `within`.

    Returns null unless the text is a single object. Duplicate keys are allowed at any level, and
    the last occurrence is used. Variants do not support duplicate keys, so each field is extracted
    by a separate parse that skips all other fields. Try `get_root_object` first.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',{"_seal":"'), sentinel, lit('"}]'))

    def parse_with_schema(fields_ddl: str) -> Column:
        return from_json(
            wrapped_json, f"array<struct<{fields_ddl}>>", _STRICT_JSON_OPTIONS
        )

    def extract_field(name: str) -> Column:
        if within is None:
            return get(parse_with_schema(f"`{name}` variant"), 0)[name]
        return get(parse_with_schema(f"`{within}` struct<`{name}` variant>"), 0)[
            within
        ][name]

    objects = parse_with_schema("_seal string")
    is_single_object = get(objects, 0).isNotNull() & (
        get(objects, 1)["_seal"] == sentinel
    )
    return when(
        is_single_object,
        map_from_arrays(
            lit(list(field_names)), array(*map(extract_field, field_names))
        ),
    )


def get_object_fields(value: Column) -> Column:
    """Return the fields of a nested value as a map, or null if it is not an object."""
    return try_variant_get(value, "$", _FIELD_MAP_TYPE)


def has_only_fields(fields: Column, allowed_names: Sequence[str]) -> Column:
    """Check that an object has no fields outside `allowed_names`."""
    return size(fields) == sum(
        fields[name].isNotNull().cast("int") for name in allowed_names
    )


def is_missing(value: Column) -> Column:
    """Check whether a field is absent or JSON null."""
    return value.isNull() | is_variant_null(value)


def is_nested(value: Column) -> Column:
    """Check whether a field is an object or an array."""
    return coalesce(schema_of_variant(value).endswith(">"), lit(False))


def as_text(value: Column) -> Column:
    """Cast any value to a string. Strings are unquoted; objects and arrays become JSON."""
    return try_variant_get(value, "$", "string")


def as_scalar_text(value: Column) -> Column:
    """Cast a JSON string, number or boolean to a string; null for any other type."""
    return when(~is_nested(value), as_text(value))


def as_string(value: Column) -> Column:
    """Return the value of a JSON string; null for any other type."""
    return when(schema_of_variant(value) == "STRING", value.cast("string"))


def as_integer(value: Column) -> Column:
    """Return the value of a JSON integer; null for any other type, including "7" and 7.0."""
    return when(schema_of_variant(value) == "BIGINT", value.try_cast("bigint"))


def as_number(value: Column, sql_type: str) -> Column:
    """Cast a JSON number to `sql_type`; null for any other type or on overflow."""
    is_number = schema_of_variant(value).rlike("^(BIGINT|DECIMAL|DOUBLE)")
    return when(is_number, value.try_cast(sql_type))
