"""Ingest JSON person records, either one multi-line document per file or one record per line."""

from typing import Annotated

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, format_string, lit, replace, when

from tillhouse import folders
from tillhouse.functions import json_values as json
from tillhouse.functions.text import to_single_line
from tillhouse.operators.placement import with_column_computed_once
from tillhouse.sinks.files import save_text, quarantine_records, store
from tillhouse.sources.layouts import with_json_fields
from tillhouse.sources.lines import Feed, WholeFiles

DOCUMENTS = WholeFiles("person_docs")
FEED = Feed("person_json")
PersonDocuments = Annotated[DataFrame, DOCUMENTS]
PersonLines = Annotated[DataFrame, FEED]

# The person schema and the text output format for accepted records.
NAME_FIELDS = ("first", "last")
ADDRESS_FIELDS = ("line1", "line2", "city", "state", "zip")
RECORD_FORMAT = "Person(first=%s, last=%s, address=Address(line1=%s, line2=%s, city=%s, state=%s, zip=%s))"


def _parse_person_records(
    records: DataFrame, json_text: Column, forgiving: bool = False
) -> DataFrame:
    """Parse the JSON into `fields` and `address` columns. `forgiving` allows duplicate keys."""
    persons = with_json_fields(records, json_text, NAME_FIELDS if forgiving else ())
    address = json.get_object_fields(col("fields")["address"])
    if forgiving:
        address = coalesce(
            address,
            json.extract_named_fields(json_text, ADDRESS_FIELDS, within="address"),
        )
    return with_column_computed_once(persons, "address", address)


def _get_person_field(name: str) -> Column:
    return col("fields" if name in NAME_FIELDS else "address")[name]


def _matches_person_schema() -> Column:
    """Check for an object with only known scalar fields and an optional address object."""
    fields = col("fields")
    is_valid = json.has_only_fields(fields, (*NAME_FIELDS, "address")) & (
        json.is_missing(fields["address"])
        | json.has_only_fields(col("address"), ADDRESS_FIELDS)
    )
    for name in NAME_FIELDS + ADDRESS_FIELDS:
        is_valid &= ~json.is_nested(_get_person_field(name))
    return coalesce(is_valid, lit(False))


def classify_records(records: DataFrame, json_col: str, city: str) -> DataFrame:
    """Add an `outcome` column: 'bad' for invalid records, 'kept' for valid persons in `city`.

    Kept records are formatted into `record_text`. Valid persons in other cities are filtered out.
    """
    matches_city = json.as_text(_get_person_field("city")) == city
    outcome = when(~_matches_person_schema(), "bad").when(matches_city, "kept")
    field_values = (
        json.as_text(_get_person_field(name)) for name in NAME_FIELDS + ADDRESS_FIELDS
    )
    record_text = when(
        col("outcome") == "kept", format_string(RECORD_FORMAT, *field_values)
    )
    return (
        with_column_computed_once(
            _parse_person_records(records, col(json_col)), "outcome", outcome
        )
        .dropna(subset="outcome")
        .select(*records.columns, "outcome", record_text.alias("record_text"))
    )


def _ingest(records: DataFrame, json_col: str, output: str, city: str) -> DataFrame:
    """Parse the records once into `outcomes`, then derive `kept` and `quarantine` from it."""
    is_invalid = col("outcome") == "bad"
    classified = classify_records(records, json_col, city).withColumn(
        json_col, when(is_invalid, col(json_col))
    )
    with folders.publishing(records.sparkSession, output) as staging:
        outcomes = store(classified, f"{staging}/outcomes")
        save_text(
            outcomes.filter(~is_invalid),
            to_single_line("record_text"),
            f"{staging}/kept",
        )
        rejected = outcomes.filter(is_invalid).select(records.columns)
        quarantine_records(rejected, f"{staging}/quarantine", "person records")
    published = records.sparkSession.read.schema(classified.schema).parquet(
        f"{output}/outcomes"
    )
    return published.drop(json_col)


def ingest_documents(
    documents: PersonDocuments, output: str, city: str = "mumbai"
) -> DataFrame:
    """Write persons in `city` as text to `output`/kept and invalid files to `output`/quarantine."""
    return _ingest(documents, "body", output, city)


def ingest_lines(persons: PersonLines, output: str, city: str = "mumbai") -> DataFrame:
    """Write persons in `city` as text to `output`/kept and invalid lines to `output`/quarantine."""
    return _ingest(persons.select("file_path", "line_no", "line"), "line", output, city)


def flatten_addresses(documents: PersonDocuments, view: str = "persons") -> DataFrame:
    """Flatten each document's name and address fields into columns and register temp view `view`.

    Parsing is permissive: line feeds are stripped first (even inside values), unknown fields are
    ignored, and unparseable values become null.
    """
    column_mapping = {
        "first_name": "first",
        "last_name": "last",
        "city": "city",
        "line1": "line1",
        "state_code": "state",
        "zip": "zip",
    }
    flattened = _parse_person_records(
        documents, replace("body", lit("\n")), forgiving=True
    ).select(
        "file_path",
        *(
            json.as_scalar_text(_get_person_field(key)).alias(name)
            for name, key in column_mapping.items()
        ),
    )
    flattened.createOrReplaceTempView(view)
    return flattened
