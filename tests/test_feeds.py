"""Tests for feed job outputs and reports. All person records and malformed lines are synthetic."""

import re
from collections import Counter
from datetime import date
from functools import reduce

import pytest
from pyspark.sql import DataFrame

from tests.support import (
    list_data_files,
    feed,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb,
    read_text_lines,
)
from tillhouse.feeds import (
    cars,
    daily_deltas,
    duckdb_sql,
    events,
    payments,
    people,
    person_json,
    products,
    quality,
    queries,
    signups,
    snapshots,
)
from tillhouse.sinks.batch_table import BatchTable

RUN_STAMP_PATTERN = r"\d\d-\d\d-\d{4}-\d\d-\d\d-\d\d"


def test_average_weight_is_truncated_toward_zero(spark):
    weights = [("up", 3), ("up", 4), ("down", -3), ("down", -4)]
    lines = [
        f"{make}\tm\t1\t1\t1\t1\t{weight}\t1\t1\tAmerican" for make, weight in weights
    ]
    assert collect_sorted_rows(cars.make_weights(feed(spark, lines))) == [
        ("down", 2, -7, -3),
        ("up", 2, 7, 3),
    ]


def test_age_sums_writes_single_file_to_timestamped_directory(spark, tmp_path):
    sums_df = people.age_sums(feed(spark, ["a,b,25", "a,b,26", "a,b,x"]), str(tmp_path))
    assert collect_sorted_rows(sums_df) == [("a", "b", 51, 2, 1)]
    [file] = list_data_files(tmp_path)
    assert re.fullmatch(RUN_STAMP_PATTERN, file.parent.name)


def test_teenagers_registers_view_and_converts_to_map(spark):
    teenagers_df = people.teenagers(
        feed(spark, ["a,b,12", "c,d,13", "e,f,20"]), view="everyone"
    )
    assert people.with_values_map(teenagers_df).first()["values"] == {
        "name": "c",
        "age": "13",
    }
    assert spark.table("everyone").count() == 3


def test_names_for_common_ids_are_split_into_chunks(spark, monkeypatch):
    monkeypatch.setattr("tillhouse.operators.lists.PIECE_ROWS", 4)
    names = [f"n{index:02}" for index in range(20)]
    base_df = feed(
        spark, [*(f"1, {name}, x" for name in reversed(names)), "2, only, base"]
    )
    delta_df = feed(spark, ["1, new, x", "3, only, delta"])
    chunks = (
        snapshots.common_name_pieces(base_df, delta_df).orderBy("piece_no").collect()
    )
    assert {chunk.person_id for chunk in chunks} == {1}
    assert [chunk.text for chunk in chunks if chunk.is_delta] == ["new"]
    assert ",".join(chunk.text for chunk in chunks if not chunk.is_delta) == ",".join(
        names
    )
    assert max(chunk.n_values for chunk in chunks) <= 4


def test_csv_to_parquet_logs_row_counts_and_never_overwrites(spark, tmp_path, job_log):
    output = str(tmp_path / "out")
    converted_df = payments.csv_to_parquet(
        feed(spark, ['1,"a,""b", c', ",2"]), output, header=False
    )
    assert "converted 2 payments, 1 of them with a transaction id" in job_log.text
    with pytest.raises(FileExistsError):
        payments.csv_to_parquet(feed(spark, ["header", "9"]), output)
    assert collect_sorted_rows(converted_df) == [
        (None, "2", None, None),
        ("1", 'a,"b', " c", None),
    ]


def test_customer_buckets_partitions_output_by_rule(spark, tmp_path):
    lines_df = feed(
        spark, ["header", "1,1,1,10", "2,1,1,9.5", "3,2,1,1", "4,x,1,-1", "5,3,1,2"]
    )
    buckets_df = payments.customer_buckets(
        lines_df, str(tmp_path / "out"), rule="customer_id % 2"
    )
    assert collect_sorted_rows(buckets_df) == [
        (None, 0, 1, "-100", 2),
        (1, 1, 2, "950,1000", 2),
        (2, 0, 1, "100", 2),
        (3, 1, 1, "200", 2),
    ]
    odd_ids_df = spark.read.parquet(str(tmp_path / "out" / "bucket_no=1"))
    assert collect_sorted_rows(odd_ids_df.select("customer_id")) == [(1,), (3,)]


def test_partition_sizes_sum_to_bucket_totals(spark, data_dir):
    customer_counts = Counter()
    payment_counts = Counter()
    for row in queries.customer_partition_sizes(spark, data_dir).collect():
        assert row.partition_no // 16 == row.bucket_no
        customer_counts[row.bucket_no] += row.n_customers
        payment_counts[row.bucket_no] += row.n_payments
    customer_rows = run_duckdb(duckdb_sql.CUSTOMER_PAYMENT_BUCKETS, data_dir).fetchall()
    for _, bucket_no, n_payments, *_ in customer_rows:
        customer_counts[bucket_no] -= 1
        payment_counts[bucket_no] -= n_payments
    assert not any(customer_counts.values()) and not any(payment_counts.values())


def test_rejected_products_are_quarantined_unchanged(spark, tmp_path, job_log):
    lines_df = feed(spark, ["1,2,a,,3.5,", "", "1,2,a, b,,3.5,u"])
    products.ingest_products(lines_df, str(tmp_path / "p"))
    quarantine_df = spark.read.parquet(str(tmp_path / "p" / "accepted=false"))
    assert collect_sorted_rows(
        quarantine_df.select("file_path", "line_no", "line", "reason")
    ) == [("a.txt", 3, "1,2,a, b,,3.5,u", "too many fields")]
    assert "set aside 1 rejected product lines" in job_log.text


def test_allowed_and_blocked_users_are_written_to_separate_partitions(spark, tmp_path):
    lines_df = feed(
        spark, ["eve,e@example.com,1", "eve,other@example.com,2", "no comma"]
    )
    block_list_df = feed(spark, ["eve,e@example.com", "eve,e@example.com"])
    signups.split_by_block_list(lines_df, block_list_df, str(tmp_path / "users"))
    for partition_dir, line_no in [("is_blocked=true", 1), ("is_blocked=false", 2)]:
        users_df = spark.read.parquet(str(tmp_path / "users" / partition_dir))
        assert collect_sorted_rows(users_df.select("line_no")) == [(line_no,)]


def test_person_ingest_writes_text_and_quarantine_idempotently(
    spark, tmp_path, job_log
):
    bodies = {
        "kept": '{"first": "A",\r\n"address": {"city": "pune", "zip": 7}}',
        "elsewhere": '{"address": {"city": "Pune"}}',
        "bad": '{"first": "A", "nickname": "B"}',
    }
    documents_df = make_df(spark, "file_path string, body string", bodies.items())
    for _ in range(2):
        person_json.ingest_documents(documents_df, str(tmp_path / "out"), city="pune")
    assert read_text_lines(tmp_path / "out" / "kept") == [
        "Person(first=A, last=null, address=Address(line1=null, line2=null, city=pune, "
        "state=null, zip=7))"
    ]
    quarantine_df = spark.read.parquet(str(tmp_path / "out" / "quarantine"))
    assert collect_sorted_rows(quarantine_df) == [("bad", bodies["bad"])]
    assert "set aside 1 rejected person records" in job_log.text


def test_person_json_is_parsed_once(spark, sample_dir):
    classified_df = person_json.classify_records(
        person_json.DOCUMENTS.load(spark, sample_dir), "body", "x"
    )
    assert get_physical_plan(classified_df).count("parseJson") == 1


def test_only_lenient_json_jobs_accept_duplicate_keys(spark):
    bodies = [
        '{"first":"A","x":{"k":1,"k":2},"address":{"city":"mumbai"}}',
        '{"first":"Z","first":"A","address":{"k":1,"k":2,"zip":{"k":1,"k":2},"city":"mumbai"}}',
        '{"first":"A","k":1,"k":2,"address":"mumbai"}',
    ]
    documents_df = make_df(spark, "file_path string, body string", zip("abc", bodies))
    flattened_df = person_json.flatten_addresses(documents_df).select(
        "first_name", "city", "zip"
    )
    assert collect_sorted_rows(flattened_df) == [
        ("A", None, None),
        ("A", "mumbai", None),
        ("A", "mumbai", None),
    ]
    strict_df = person_json.classify_records(documents_df, "body", "mumbai")
    assert collect_sorted_rows(strict_df.select("outcome")) == [("bad",)] * 3
    event = '{"event":"a","timestamp":"2024-03-01 10:00:00","x":{"k":1,"k":2}}'
    assert events.event_time_fields(feed(spark, [event])).first().event_hour == 10


def test_total_paid_preserves_precision_across_magnitudes(spark):
    amounts = ["1e300", "0.1", "0.2", "1e-15", "-1e300", "12345678.9", "-12345678.9"]
    lines_df = feed(spark, [f'{{"amountPaid":{amount}}}' for amount in amounts])
    assert payments.json_report(lines_df).first().total_paid == 0.300000000000001


DELTAS = {
    11: ["1, a", "02, b", "3, c", ""],
    12: ["junk", "4, d"],
    13: ["3, x", "3, c", "1, z", "4, d"],
}
EXPECTED_DAILY_REPORT = [
    (date(2024, 3, 11), 1, 1, 1, 1, 3),
    (date(2024, 3, 12), 1, 0, 0, 1, 4),
    (date(2024, 3, 13), 0, 1, 2, 0, 4),
]


def apply_deltas_for_days(spark, folder, *days, more=()):
    base_df = feed(spark, ["1, a", "2, old", "2, b"])
    delta_df = reduce(
        DataFrame.union, [*(feed(spark, DELTAS[day], day=day) for day in days), *more]
    )
    return collect_sorted_rows(
        daily_deltas.apply_daily_deltas(
            base_df, delta_df, f"{folder}/t", f"{folder}/rejects"
        )
    )


def read_person_lines(spark, folder):
    persons_df = daily_deltas.get_person_table(spark, f"{folder}/t").read()
    return sorted(row.line for row in persons_df.collect())


def test_daily_deltas_resume_after_failure(spark, tmp_path, monkeypatch):
    original_merge, merged_days = BatchTable.merge, []

    def merge_and_fail_once_after_second_day(self, df):
        merged_days.append(df.first().day)
        original_merge(self, df)
        if len(merged_days) == 3:
            raise RuntimeError("made-up stop")

    monkeypatch.setattr(BatchTable, "merge", merge_and_fail_once_after_second_day)
    with pytest.raises(RuntimeError, match="made-up stop"):
        apply_deltas_for_days(spark, tmp_path, 11, 12, 13)
    assert apply_deltas_for_days(spark, tmp_path, 11, 12, 13) == EXPECTED_DAILY_REPORT
    assert merged_days[3:] == ["2024-03-12", "2024-03-13"]
    assert read_person_lines(spark, tmp_path) == ["02, b", "1, z", "3, c", "4, d"]


def test_applies_out_of_order_days_and_late_arriving_files(spark, tmp_path):
    assert apply_deltas_for_days(spark, tmp_path, 11) == EXPECTED_DAILY_REPORT[:1]
    assert apply_deltas_for_days(spark, tmp_path, 13) == [
        (date(2024, 3, 13), 1, 1, 1, 0, 4)
    ]
    assert apply_deltas_for_days(spark, tmp_path, 11, 12, 13) == EXPECTED_DAILY_REPORT
    assert read_person_lines(spark, tmp_path) == ["02, b", "1, z", "3, c", "4, d"]

    late_file_df = feed(spark, ["1, y", "5, e", "?"], day=12, file="b.txt")
    assert apply_deltas_for_days(spark, tmp_path, more=[late_file_df]) == [
        (date(2024, 3, 12), 2, 1, 0, 2, 5)
    ]
    assert read_person_lines(spark, tmp_path) == [
        "02, b",
        "1, z",
        "3, c",
        "4, d",
        "5, e",
    ]
    rejects_df = spark.read.parquet(f"{tmp_path}/rejects").select("line")
    assert collect_sorted_rows(rejects_df) == [("",), ("?",), ("junk",)]


def test_incremental_run_does_not_read_earlier_days(spark, tmp_path):
    apply_deltas_for_days(spark, tmp_path, 11, 12)
    # Corrupt the stored daily files so that any attempt to read them fails.
    for file in list_data_files(tmp_path / "t" / "days"):
        file.write_bytes(b"corrupted")
    assert apply_deltas_for_days(spark, tmp_path, 13) == EXPECTED_DAILY_REPORT[2:]


def get_expected_outcome(layout, line):
    """Return the expected result of validating a line against a layout, computed without Spark."""
    raw_values = line.split(layout.delimiter)
    if not line:
        return "empty line"
    if len(raw_values) < len(layout.fields):
        return "too few fields"
    if len(raw_values) > len(layout.fields) and not layout.surplus:
        return "too many fields"
    for (name, numeric_type), raw_value in zip(
        layout.fields.items(), raw_values, strict=False
    ):
        if (
            numeric_type
            and name not in layout.lenient
            and not re.fullmatch(numeric_type.pattern, raw_value)
        ):
            return f"malformed {name}"
    return "accepted"


def test_delivery_quality_matches_per_line_validation(spark, data_dir):
    layouts = {
        source.name: layout for source, layout in quality.LAYOUTS_BY_FEED.items()
    }
    expected = Counter()
    rows = run_duckdb(
        "SELECT feed, drop_date, line_no, line FROM feed_lines", data_dir
    ).fetchall()
    for feed_name, drop_date, line_no, line in rows:
        layout = layouts.get(feed_name)
        if (
            layout
            and not (layout.header and line_no == 1)
            and (line or not layout.skip_empty)
        ):
            expected[feed_name, drop_date, get_expected_outcome(layout, line)] += 1
    actual = queries.feed_delivery_quality(spark, data_dir).collect()
    assert {row[:3]: row.n_lines for row in actual} == expected
