"""Test that Hadoop InputFormat reads return each record once, regardless of split boundaries."""

import gzip
from itertools import accumulate

import pytest

from tests.support import get_physical_plan, collect_sorted_rows, write_files
from tillhouse.feeds.person_archives import RECORD_TERMINATOR, read_archives
from tillhouse.sources.input_formats import RECORD_DELIMITER, read_input_format

RECORDS = ['{\r\n "first": "Zoë"\r\n}', "", "", "😀" * 40, " twice\n", " twice\n", "\r"]


def with_offsets(
    records: list[str], terminator: str = RECORD_TERMINATOR
) -> list[tuple[int, str]]:
    sizes = (len((record + terminator).encode()) for record in records)
    return list(zip(accumulate(sizes, initial=0), records))


@pytest.mark.parametrize("min_splits", [1, 7, 100])
def test_archive_records_are_independent_of_split_count(spark, tmp_path, min_splits):
    write_files(
        tmp_path, {"archive": "".join(record + RECORD_TERMINATOR for record in RECORDS)}
    )
    records_df = read_archives(spark, str(tmp_path / "archive"), min_splits=min_splits)
    assert (
        records_df.rdd.getNumPartitions() >= min_splits
        and "Python" not in get_physical_plan(records_df)
    )
    assert collect_sorted_rows(records_df.drop("file_path")) == with_offsets(RECORDS)


def test_reads_directory_recursively_with_per_file_offsets(spark, tmp_path):
    write_files(
        tmp_path,
        {"a/one": "x<>y<>", "b/c/two": "a<b<>unended", "empty": "", "_note": "n"},
    )
    (tmp_path / "packed.gz").write_bytes(gzip.compress(b"z<>"))
    records_df = read_archives(
        spark, str(tmp_path), options={RECORD_DELIMITER: "<>"}, min_splits=20
    )
    assert sorted(
        (path.rpartition("/")[2], *rest) for path, *rest in records_df.collect()
    ) == [
        ("one", 0, "x"),
        ("one", 3, "y"),
        ("packed.gz", 0, "z"),
        ("two", 0, "a<b"),
        ("two", 5, "unended"),
    ]


def test_input_format_and_options_are_configurable_per_read(spark, tmp_path):
    path = write_files(tmp_path, {"pairs": "a=1\nb=2\n"})

    def read_rows(input_format, option, value, **types):
        records_df = read_input_format(
            spark, path, input_format, {option: value}, 3, **types
        )
        return collect_sorted_rows(records_df.drop("file_path"))

    separator_option = "mapreduce.input.keyvaluelinerecordreader.key.value.separator"
    pairs = read_rows(
        "KeyValueTextInputFormat", separator_option, "=", key_type="string"
    )
    assert pairs == [("a", "1"), ("b", "2")]
    qualified_name = "org.apache.hadoop.mapreduce.lib.input.FixedLengthInputFormat"
    fixed_length_rows = read_rows(
        qualified_name, "fixedlengthinputformat.record.length", "4", value_type="binary"
    )
    assert fixed_length_rows == [(0, b"a=1\n"), (4, b"b=2\n")]
    assert spark._jsc.hadoopConfiguration().get(separator_option) is None
