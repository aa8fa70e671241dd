"""Tests that a line's leading U+FEFF survives a round trip, even on the first line of a file."""

import pytest

from tests.streams import TopicLog
from tests.support import make_df, collect_sorted_rows, write_files
from tillhouse.sinks.files import save_text
from tillhouse.sources.text_files import (
    read_partitioned_text,
    read_text,
    read_text_in_splits,
)
from tillhouse.streaming import routing, staff, word_counts
from tillhouse.transfer import files

BOM = "\N{BYTE ORDER MARK}"
LINES = sorted([BOM, f"{BOM}a,b", f"{BOM}a,b", f"{BOM}{BOM}c,d"])


def values(df) -> list[str]:
    return sorted(row.value for row in df.collect())


@pytest.fixture
def saved(spark, tmp_path) -> str:
    save_text(
        make_df(spark, "line string", zip(LINES)).coalesce(2),
        "line",
        f"{tmp_path}/in/feed",
    )
    return f"{tmp_path}/in"


def test_save_copy_and_compact_preserve_bom(spark, tmp_path, saved):
    assert (
        values(read_text(spark, saved))
        == values(read_text_in_splits(spark, saved, 16))
        == LINES
    )
    files.copy_text(spark, saved, f"{tmp_path}/copy")
    assert values(read_text(spark, f"{tmp_path}/copy")) == LINES
    files.compact_text(spark, saved, f"{tmp_path}/compact", n_files=1)
    assert values(read_partitioned_text(spark, f"{tmp_path}/compact", "feed")) == LINES


def test_exported_keys_preserve_bom(spark, tmp_path):
    files.export_pairs(
        make_df(spark, "line string", [(f"{BOM}a,b",)]), str(tmp_path / "pairs")
    )
    assert values(read_text(spark, str(tmp_path / "pairs"))) == [f"{BOM}a\tb{BOM}a"]


def test_streaming_jobs_preserve_bom(spark, tmp_path, saved):
    log = TopicLog(tmp_path / "log", "staff")
    log.append((0, 0, line) for line in LINES)
    assert (
        values(routing.archive(log.read(spark), f"{tmp_path}/archive").run()) == LINES
    )
    expected_counts = sorted((line, LINES.count(line)) for line in set(LINES))
    assert (
        collect_sorted_rows(
            staff.fan_out(log.read(spark), f"{tmp_path}/fan").run().drop("sink")
        )
        == expected_counts
    )
    stream_df = word_counts.WATCHED_FOLDER.read(spark, saved)
    assert (
        collect_sorted_rows(
            word_counts.delivery_counts(stream_df, f"{tmp_path}/counts").run()
        )
        == expected_counts
    )


def test_strips_leading_bom_from_external_file(spark, tmp_path):
    path = write_files(tmp_path, {"export.txt": f"{BOM}a\n{BOM}b\n"})
    assert values(read_text(spark, path)) == ["a", f"{BOM}b"]
