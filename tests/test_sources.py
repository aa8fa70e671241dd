from datetime import date, datetime
from itertools import product

import pytest

from tests.support import (
    feed,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    write_files,
)
from tillhouse.functions.numbers import INTEGER
from tillhouse.pos.tables import DAY_SEGMENTS, HUB, HUB_COLUMNS, OWNERS
from tillhouse.shop.tables import ORDERS
from tillhouse.sinks.files import save_text
from tillhouse.sources import messages
from tillhouse.sources.layouts import TEXT, LineLayout
from tillhouse.sources.lines import Feed, WholeFiles
from tillhouse.sources.tab_files import build_escaped_line
from tillhouse.sources.text_files import read_numbered_lines, read_text_in_splits


def test_lines_are_numbered_across_splits(spark, tmp_path, configure):
    configure("spark.sql.files.maxPartitionBytes", 300)
    files = {
        "2024-03-11/a.txt": "".join(f"{line_no}\r\n" for line_no in range(1, 501)),
        "b.txt": "1\n2",
    }
    lines = read_numbered_lines(spark, write_files(tmp_path, files)).collect()
    assert len(lines) == 502
    assert all(row.line == str(row.line_no) for row in lines)
    assert {row.drop_date for row in lines if "a.txt" in row.file_path} == {
        date(2024, 3, 11)
    }
    assert all(row.drop_date for row in lines)


def test_feed_filter_is_pushed_down_to_scan(spark, sample_dir):
    assert "EqualTo(feed,cars)" in get_physical_plan(
        Feed("cars").load(spark, sample_dir)
    )


def test_whole_file_reader_includes_empty_files_and_avoids_rdd_scan(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"a 1%.json": "{\r\n}\n", "b é.json": "", "c/d.json": "é"}
    )
    files_df = WholeFiles("docs").read(spark, input_dir)
    assert [body for _, body in collect_sorted_rows(files_df)] == ["{\r\n}\n", "", "é"]
    assert "ExistingRDD" not in get_physical_plan(files_df)


@pytest.mark.parametrize(
    ("n_files", "min_splits"), [(1, 2), (1, 16), (15, 16), (3, 40)]
)
def test_text_reader_respects_min_splits(spark, tmp_path, n_files, min_splits):
    lines = ["", "é😀", *map(str, range(20)), ""]
    write_files(
        tmp_path, {f"{i}.txt": "\r\n".join(lines) + "\n" for i in range(n_files)}
    )
    lines_df = read_text_in_splits(spark, str(tmp_path), min_splits)
    assert lines_df.rdd.getNumPartitions() >= min_splits
    assert [line for (line,) in collect_sorted_rows(lines_df)] == sorted(
        lines * n_files
    )


@pytest.mark.parametrize("header", [False, True])
def test_delimited_reader_keeps_all_rows_with_or_without_header(
    spark, tmp_path, header
):
    header_line = "id\tname\tflag\n" if header else ""
    write_files(
        tmp_path,
        {"a/1": header_line + "01\t Dawn \t\n", "b/1": header_line + "2\tNULL\t1\n"},
    )
    df = DAY_SEGMENTS.read(
        spark, [str(tmp_path / "a"), str(tmp_path / "b")], header=header
    )
    assert collect_sorted_rows(df) == [("01", " Dawn ", None), ("2", "NULL", "1")]


def test_header_is_detected_by_column_names(spark, tmp_path):
    files = {
        "with": "DYPT_ID_NU\tdypt_ds\tflag\n1\tDawn\t1\n",
        "without": "2\tdypt_ds\t1\n\t\t0\n",
    }
    df = DAY_SEGMENTS.read(spark, write_files(tmp_path, files))
    assert collect_sorted_rows(df) == [
        (None, None, "0"),
        ("1", "Dawn", "1"),
        ("2", "dypt_ds", "1"),
    ]


def test_tsv_reader_preserves_quotes_backslashes_and_all_null_rows(spark, tmp_path):
    text = '1\t"Big"\t1\n2\t"open\t0\n\t\t\n\n3\ta\\tb\tshut"\n'
    assert collect_sorted_rows(
        DAY_SEGMENTS.read(spark, write_files(tmp_path, {"a": text}))
    ) == [
        (None, None, None),
        ("1", '"Big"', "1"),
        ("2", '"open', "0"),
        ("3", "a\\tb", 'shut"'),
    ]


def test_csv_format_parses_quoted_tsv_fields(spark, tmp_path):
    input_dir = write_files(tmp_path, {"a": '1\t"a\tb"\t0\n'})
    assert collect_sorted_rows(
        DAY_SEGMENTS.read(spark, input_dir, file_format="csv")
    ) == [("1", "a\tb", "0")]


def test_escaped_tsv_is_splittable_and_round_trips(spark, tmp_path, configure):
    texts = sorted(
        {"".join(chars) for chars in product(["", *'tn"\\\t\r\n'], repeat=4)}
    )
    df = make_df(spark, DAY_SEGMENTS.schema, [(text, None, text) for text in texts])
    save_text(df.coalesce(1), build_escaped_line(df.columns), str(tmp_path / "export"))
    configure("spark.sql.files.maxPartitionBytes", 5000)
    reloaded_df = DAY_SEGMENTS.read(spark, str(tmp_path / "export"), escaped=True)
    assert reloaded_df.rdd.getNumPartitions() > 4
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(df.replace("", None))


@pytest.mark.parametrize(
    ("line", "lenient"),
    [("2", (2, None)), ("2\ta\tb", (2, "a")), ("two\ta", (None, "a"))],
)
def test_malformed_tsv_line_fails_unless_parse_mode_allows_it(
    spark, tmp_path, line, lenient
):
    input_dir = write_files(tmp_path, {"owners": f"1\tCOMPANY\n{line}\n"})
    with pytest.raises(Exception, match="does not fit the 2 declared"):
        OWNERS.read(spark, input_dir).count()
    assert collect_sorted_rows(OWNERS.read(spark, input_dir, mode="DROPMALFORMED")) == [
        (1, "COMPANY")
    ]
    assert set(
        collect_sorted_rows(OWNERS.read(spark, input_dir, mode="PERMISSIVE"))
    ) == {(1, "COMPANY"), lenient}


def test_malformed_csv_row_fails_unless_parse_mode_allows_it(spark, tmp_path):
    input_dir = write_files(
        tmp_path, {"orders": "1,day,7,COMPLETE\nx,day,7,COMPLETE\n"}
    )
    with pytest.raises(Exception, match="MALFORMED_RECORD|FAILED_READ_FILE"):
        ORDERS.read(spark, input_dir).collect()
    assert len(ORDERS.read(spark, input_dir, mode="DROPMALFORMED").collect()) == 1


def test_hub_schema_matches_export_columns(spark, sample_dir):
    assert list(HUB_COLUMNS) == spark.read.parquet(HUB.path_in(sample_dir)).columns
    assert len(HUB_COLUMNS) == 204


def test_rejected_lines_are_quarantined_with_location_and_reason(
    spark, tmp_path, job_log
):
    layout = LineLayout("pair", {"name": TEXT, "size": INTEGER}, header=True)
    lines_df = feed(spark, ["name,size", " a , 1 ", "", "a", "a,1,", "a,one", ",2"])
    parsed_df = layout.parse(lines_df, str(tmp_path / "rejects"))
    assert collect_sorted_rows(parsed_df.select("name", "size")) == [
        ("", 2),
        (" a ", 1),
    ]
    rejects_df = spark.read.parquet(str(tmp_path / "rejects"))
    assert collect_sorted_rows(
        rejects_df.select("file_path", "line_no", "line", "reason")
    ) == [
        ("a.txt", 3, "", "empty line"),
        ("a.txt", 4, "a", "too few fields"),
        ("a.txt", 5, "a,1,", "too many fields"),
        ("a.txt", 6, "a,one", "malformed size"),
    ]
    assert "set aside 4 rejected pair lines" in job_log.text


def test_quoted_fields_support_embedded_delimiters_and_long_values(spark):
    layout = LineLayout("pair", {"a": TEXT, "b": TEXT}, delimiter="|", quoted=True)
    lines = ['"x|""y"""|', '"only|one"', 'a"b|""', '"' + 'z""' * 50_000 + '"|long']
    parsed_df = layout.parse(feed(spark, lines)).select("a", "b")
    assert collect_sorted_rows(parsed_df) == [
        ('a"b', ""),
        ('x|"y"', ""),
        ('z"' * 50_000, "long"),
    ]


def test_kafka_records_are_mapped_to_message_schema(spark):
    records_df = spark.sql(
        """SELECT 't' AS topic, 2 AS partition, 9L AS offset, binary('é') AS value,
                  timestamp_seconds(1710037800) AS timestamp"""
    )
    expected_ts = datetime(2024, 3, 10, 2, 30)
    [message] = messages.kafka_to_messages(records_df).toArrow().to_pylist()
    assert list(message.values()) == ["t", 2, 9, expected_ts, expected_ts, "é"]
    assert messages.build_kafka_options("kafka://a:1,b:2", ["x", "y"]) == {
        "kafka.bootstrap.servers": "a:1,b:2",
        "startingOffsets": "earliest",
        "subscribe": "x,y",
    }


def test_all_message_sources_have_same_schema(spark, sample_dir, tmp_path):
    # The streams are only defined, never started, so nothing connects to the socket.
    source = messages.MessageSource()
    log_df = source.load(spark, sample_dir)
    assert source.read(spark, "socket://localhost:1").dtypes == log_df.dtypes
    assert (
        source.read(spark, str(tmp_path), file_format="text").drop("split").dtypes
        == log_df.dtypes
    )
