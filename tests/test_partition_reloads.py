"""Test that a load atomically overwrites its target partitions and leaves the rest unchanged."""

from itertools import count

import pytest
from pyspark.sql.functions import col, lit

from tests.support import (
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)
from tillhouse import folders
from tillhouse.pos import hub
from tillhouse.pos.tables import HUB, HUB_COLUMNS
from tillhouse.sinks.partitioned_table import PartitionedTable

SCHEMA = "value int, shop string, day string"
FIRST_LOAD_ROWS = [
    (1, "a", "mon"),
    (2, "a", "mon"),
    (3, "a", "tue"),
    (4, None, "x/y %z"),
]
SECOND_LOAD_ROWS = [(5, "a", "mon"), (6, "b", "mon"), (7, None, "x/y %z")]
ROWS_BEFORE_RELOAD = [(*row, 1) for row in FIRST_LOAD_ROWS]
ROWS_AFTER_RELOAD = [(3, "a", "tue", 1), *((*row, 2) for row in SECOND_LOAD_ROWS)]


@pytest.fixture
def table(spark, tmp_path) -> PartitionedTable:
    partitioned_table = PartitionedTable(spark, str(tmp_path), SCHEMA, ["shop", "day"])
    assert (
        partitioned_table.read().collect() == []
        and partitioned_table.replace(make_df(spark, SCHEMA, FIRST_LOAD_ROWS)) == 1
    )
    return partitioned_table


def content(table: PartitionedTable) -> list[tuple]:
    return collect_sorted_rows(table.read().select("value", "shop", "day", "load_no"))


def inject_rename_failures(patch: pytest.MonkeyPatch, should_fail) -> None:
    """Patch `folders.rename` to raise when `should_fail` is true for the zero-based call index."""
    call_counter = count()
    original_rename = folders.rename

    def flaky_rename(*args):
        if should_fail(next(call_counter)):
            raise OSError("made-up failure")
        original_rename(*args)

    patch.setattr(folders, "rename", flaky_rename)


def test_load_does_not_modify_files_in_other_partitions(spark, tmp_path, table):
    def get_other_partition_mtimes():
        return {
            file: file.stat().st_mtime_ns
            for file in list_data_files(tmp_path / "shop=a/day=tue")
        }

    mtimes_before = get_other_partition_mtimes()
    assert table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS)) == 2
    assert (
        content(table) == ROWS_AFTER_RELOAD
        and get_other_partition_mtimes() == mtimes_before != {}
    )
    assert collect_sorted_rows(table.replaced_counts()) == [
        (None, "x/y %z", 2, 1),
        ("a", "mon", 2, 2),
    ]
    assert spark.read.parquet(str(tmp_path)).count() == len(ROWS_AFTER_RELOAD)


def test_repeated_and_empty_loads_preserve_data_and_stale_loads_are_rejected(
    spark, tmp_path, table
):
    files = list_data_files(tmp_path)
    assert table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS), load_no=1) == 1
    assert list_data_files(tmp_path) == files
    assert table.replace(make_df(spark, SCHEMA, []), load_no=5) == 5
    with pytest.raises(ValueError, match="would undo load 5"):
        table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS), load_no=3)
    assert content(table) == ROWS_BEFORE_RELOAD


def test_failed_spark_job_leaves_table_unchanged(spark, tmp_path, table):
    files = list_data_files(tmp_path)
    with pytest.raises(Exception, match="made-up failure"):
        second_load_df = make_df(spark, SCHEMA, SECOND_LOAD_ROWS)
        table.replace(
            second_load_df.filter("value < 7 OR raise_error('made-up failure') IS NULL")
        )
    assert list_data_files(tmp_path) == files and content(table) == ROWS_BEFORE_RELOAD


def test_load_is_rolled_back_when_any_rename_fails(spark, tmp_path, table, monkeypatch):
    for failing_index in range(6):
        with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
            inject_rename_failures(patch, failing_index.__eq__)
            table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS))
        assert (
            collect_sorted_rows(
                spark.read.parquet(str(tmp_path)).select("value", "shop", "day")
            )
            == FIRST_LOAD_ROWS
        )
    assert (
        table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS)) == 2
        and content(table) == ROWS_AFTER_RELOAD
    )


@pytest.mark.parametrize("n_renames", [1, 2, 5])
def test_interrupted_load_is_invisible_and_rolled_back_by_next_load(
    spark, table, monkeypatch, n_renames
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_rename_failures(patch, lambda call_index: call_index >= n_renames)
        table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS))
    assert content(table) == ROWS_BEFORE_RELOAD
    assert (
        table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS)) == 2
        and content(table) == ROWS_AFTER_RELOAD
    )


def test_in_scope_partitions_without_new_rows_are_truncated(spark, tmp_path, table):
    table.replace(
        make_df(spark, SCHEMA, SECOND_LOAD_ROWS[:1]), scope=col("shop") == "a"
    )
    assert content(table) == [ROWS_BEFORE_RELOAD[3], (5, "a", "mon", 2)]
    assert collect_sorted_rows(table.replaced_counts()) == [
        ("a", "mon", 2, 2),
        ("a", "tue", 2, 1),
    ]
    table.replace(make_df(spark, SCHEMA, []), scope=col("day") == "x/y %z")
    assert content(table) == [(5, "a", "mon", 2)]
    assert spark.read.parquet(str(tmp_path)).count() == 1


@pytest.mark.parametrize("stray", SECOND_LOAD_ROWS[1:], ids=["another value", "null"])
def test_out_of_scope_row_fails_load(spark, tmp_path, table, stray):
    files = list_data_files(tmp_path)
    with pytest.raises(ValueError, match="outside the scope"):
        table.replace(
            make_df(spark, SCHEMA, [SECOND_LOAD_ROWS[0], stray]),
            scope=col("shop") == "a",
        )
    assert list_data_files(tmp_path) == files and content(table) == ROWS_BEFORE_RELOAD


def test_scope_check_ignores_rows_dropped_by_upstream_join(spark, table):
    filter_df = make_df(spark, "value int", [(5,)])
    table.replace(
        make_df(spark, SCHEMA, SECOND_LOAD_ROWS).join(filter_df, "value"),
        scope=col("shop") == "a",
    )
    assert content(table) == [ROWS_BEFORE_RELOAD[3], (5, "a", "mon", 2)]


def test_partitions_truncated_by_interrupted_load_are_restored(
    spark, table, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(OSError, match="made-up"):
        inject_rename_failures(patch, lambda call_index: call_index >= 3)
        table.replace(make_df(spark, SCHEMA, []), scope=lit(True))
    assert content(table) == ROWS_BEFORE_RELOAD
    table.roll_back()
    assert content(table) == ROWS_BEFORE_RELOAD


def test_reverting_load_preserves_later_loads_in_other_partitions(spark, table):
    table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS))
    table.replace(make_df(spark, SCHEMA, [(8, "a", "tue")]))
    assert table.take_back(2) == 4
    restored_rows = [(*row, 4) for row in FIRST_LOAD_ROWS if row[2] != "tue"]
    assert content(table) == [*restored_rows, (8, "a", "tue", 3)]
    with pytest.raises(ValueError, match="would undo load 4"):
        table.take_back(2)
    with pytest.raises(ValueError, match="has no load 9"):
        table.take_back(9)


def test_load_cannot_be_reverted_after_replaced_files_are_deleted(
    spark, tmp_path, table
):
    table.replace(make_df(spark, SCHEMA, SECOND_LOAD_ROWS))
    next(tmp_path.glob("_loads/*/replaced/*/*/part-*")).unlink()
    with pytest.raises(FileNotFoundError, match="cleared"):
        table.take_back(2)
    assert content(table) == ROWS_AFTER_RELOAD


@pytest.fixture
def sales(spark):
    def make_single_territory_df(*days_and_orders):
        rows = (
            {"pos_busn_dt": day, "pos_ord_key_id": order}
            for day, order in days_and_orders
        )
        return make_df(spark, HUB.schema, [row | {"terr_cd": "840"} for row in rows])

    return make_single_territory_df


def test_reload_corrects_misdated_sales_and_can_be_reverted(spark, tmp_path, sales):
    def read_stored_rows():
        return collect_sorted_rows(
            hub.read_stored_hub(spark, path).select("pos_busn_dt", "pos_ord_key_id")
        )

    path = str(tmp_path / "hub")
    misdated_rows = [("2000-01-01", "a"), ("2024-03-02", "b")]
    hub.reload_days(sales(*misdated_rows), path, territories=["840"])
    load_no = hub.reload_days(
        sales(("2024-03-01", "a")), path, dates=["2000-01-01", "2024-03-01"]
    )
    assert read_stored_rows() == [("2024-03-01", "a"), ("2024-03-02", "b")]
    hub.take_back_load(spark, path, load_no)
    assert read_stored_rows() == misdated_rows


def test_hub_days_can_be_reloaded_after_full_load(spark, tmp_path, sales):
    path = str(tmp_path / "hub")
    hub.load_hub(
        sales(("2024-03-01", "a"), ("2024-03-02", "b"), ("2024-03-02", "c")), path
    )
    hub.reload_days(sales(("2024-03-02", "d"), (None, "e")), path)
    assert collect_sorted_rows(hub.load_report(spark, path)) == [
        ("840", None, 1, 1, 2, 0),
        ("840", "2024-03-01", 0, 1, 3, 0),
        ("840", "2024-03-02", 1, 1, 3, 2),
    ]
    reloaded_df = hub.read_stored_hub(spark, path, dates=["2024-03-02"])
    assert collect_sorted_rows(reloaded_df.select("pos_ord_key_id")) == [("d",)]


def test_load_report_counts_each_cell_once_without_materializing_wide_rows(
    spark, tmp_path, configure
):
    path = str(tmp_path / "hub")
    partition_values = {"terr_cd": "840", "pos_busn_dt": "2024-03-01"}
    assert collect_sorted_rows(hub.load_report(spark, path)) == []
    hub.reload_days(
        make_df(
            spark,
            HUB.schema,
            [dict.fromkeys(HUB_COLUMNS, "x") | partition_values, partition_values],
        ),
        path,
    )
    configure("spark.sql.adaptive.enabled", "false")
    report_df = hub.load_report(spark, path)
    assert collect_sorted_rows(report_df) == [("840", "2024-03-01", 1, 2, 204 + 2, 0)]
    plan = get_physical_plan(report_df)
    assert plan.count("ColumnarToRow") == plan.count("Scan parquet")
