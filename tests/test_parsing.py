"""Fuzz the parsers against Python's standard library using randomly corrupted synthetic text."""

import csv
import io
import json
import random
from datetime import datetime

from tests.awkward_tables import PERSON_JSON_SAMPLES
from tests.support import feed, make_df, collect_sorted_rows
from tillhouse.feeds import events, payments, person_json, stocks
from tillhouse.feeds.person_json import ADDRESS_FIELDS, NAME_FIELDS


def generate_corrupted_texts(
    texts: list[str], alphabet: str, n_texts: int
) -> list[str]:
    """Return distinct copies of `texts` with up to two characters deleted, inserted or replaced."""
    rng, variants = random.Random(0), set()
    for _ in range(n_texts):
        text = rng.choice(texts)
        for _ in range(rng.randint(0, 2)):
            index = rng.randint(0, len(text))
            text = (
                text[:index]
                + rng.choice(["", *alphabet])
                + text[index + rng.randint(0, 1) :]
            )
        variants.add(text)
    return sorted(variants)


def get_expected_person_outcome(text: str) -> str | None:
    def reject_duplicate_keys(pairs):
        if len(dict(pairs)) < len(pairs):
            raise ValueError("repeated key")
        return dict(pairs)

    def is_flat_object(value, allowed_fields):
        return isinstance(value, dict) and all(
            name in allowed_fields and not isinstance(field_value, dict | list)
            for name, field_value in value.items()
        )

    try:
        person = json.loads(
            text, object_pairs_hook=reject_duplicate_keys, parse_constant=int
        )
    except ValueError:
        return "bad"
    address = person.pop("address", None) if isinstance(person, dict) else None
    address = {} if address is None else address
    if not (
        is_flat_object(person, NAME_FIELDS) and is_flat_object(address, ADDRESS_FIELDS)
    ):
        return "bad"
    return "kept" if address.get("city") == "mumbai" else None


def test_person_validation_matches_strict_json_parser(spark):
    bodies = generate_corrupted_texts(
        PERSON_JSON_SAMPLES + PERSON_JSON_SAMPLES[:4] * 10,
        '{}[]",:\\ \t\n\0/0.-eu\ufeff\xa0',
        30_000,
    )
    documents_df = make_df(spark, "body string", [(body,) for body in bodies])
    outcomes_df = person_json.classify_records(documents_df, "body", "mumbai").select(
        "body", "outcome"
    )
    expected = {
        body: outcome
        for body in bodies
        if (outcome := get_expected_person_outcome(body))
    }
    assert list(expected.values()).count("kept") > 500
    assert dict(outcomes_df.collect()) == expected


def test_parses_only_valid_timestamps_in_exact_format(spark):
    def get_expected_fields(text):
        try:
            timestamp = datetime.fromisoformat(text)
        except ValueError:
            return (None,) * 5
        is_exact_format = (
            timestamp.replace(tzinfo=None).isoformat(" ", "seconds") == text
        )
        return timestamp.timetuple()[:5] if is_exact_format else (None,) * 5

    texts = generate_corrupted_texts(
        ["2024-02-29 23:59:50", "0001-10-31 20:00:00"], "0123469-: TZ.", 5000
    )
    lines = feed(spark, [json.dumps({"timestamp": text}) for text in texts])
    parsed_df = events.event_time_fields(lines).drop(
        "file_path", "line_no", "event_name"
    )
    assert collect_sorted_rows(parsed_df) == [
        (text, *get_expected_fields(text)) for text in texts
    ]


def generate_quoted_records(
    n_fields: int, delimiter: str
) -> list[tuple[list[str], str]]:
    """Return random records, each paired with its line as serialized by `csv.writer`."""
    rng, records = random.Random(0), []
    for _ in range(3000):
        fields = [
            "".join(rng.choices("a ,|\"\\#\t'", k=rng.randint(0, 4)))
            for _ in range(n_fields)
        ]
        buffer = io.StringIO()
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, delimiter=delimiter, quoting=quoting, lineterminator=""
        ).writerow(fields)
        records.append((fields, buffer.getvalue()))
    return records


def test_quoted_payment_fields_round_trip(spark, tmp_path):
    records = generate_quoted_records(4, ",")
    lines = feed(spark, [line for _, line in records])
    converted_df = payments.csv_to_parquet(lines, str(tmp_path / "out"), header=False)
    assert collect_sorted_rows(converted_df.fillna("")) == sorted(
        tuple(fields) for fields, _ in records
    )


def test_quoted_company_fields_round_trip(spark):
    records = generate_quoted_records(8, "|")
    companies_df = stocks.COMPANY.parse(
        feed(spark, ["header", *(line for _, line in records)])
    )
    expected = sorted(tuple(fields[:7]) for fields, _ in records)
    assert collect_sorted_rows(companies_df.select(*stocks.COMPANY.fields)) == expected
