from itertools import product
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import desc, lit, raise_error, spark_partition_id

from tests.awkward_tables import TEXT_VALUES
from tests.support import (
    list_data_files,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    count_shuffled_rows,
)
from tillhouse import folders
from tillhouse.sinks import keyed_store, upsert_table
from tillhouse.sinks.batch_table import BatchTable, sum_counts_rule, keep_latest_rule
from tillhouse.sinks.files import save, save_text
from tillhouse.sinks.sharded_table import look_up, write_sharded
from tillhouse.sinks.topics import prepare_topic_sink
from tillhouse.sources.formats import read_files

COUNTS_SCHEMA = "word string, n bigint"


def inject_failure(df):
    return df.filter(raise_error("made-up failure").isNull())


def test_rerun_overwrites_output_and_keeps_backup(spark, tmp_path):
    output = str(tmp_path / "out")
    assert save(spark.range(5), output) == 5
    assert save(spark.range(2), output) == 2
    assert collect_sorted_rows(spark.read.parquet(output)) == [(0,), (1,)]
    assert len(list(tmp_path.glob(".out.replaced-*"))) == 1


def test_failed_write_preserves_previous_output_and_cleans_up_staging(spark, tmp_path):
    output = str(tmp_path / "out")
    save(spark.range(3), output)
    with pytest.raises(Exception, match="made-up failure"):
        save(inject_failure(spark.range(9)), output)
    assert spark.read.parquet(output).count() == 3
    assert [path.name for path in tmp_path.iterdir()] == ["out"]


def test_save_can_overwrite_its_input_path(spark, tmp_path):
    output = str(tmp_path / "a folder with spaces" / "out")
    save(spark.range(3), output)
    save(spark.read.parquet(output).filter("id > 0"), output)
    assert collect_sorted_rows(spark.read.parquet(output)) == [(1,), (2,)]


@pytest.mark.parametrize("delimiter", [",", "\t"])
def test_csv_round_trips_all_values_except_empty_strings(spark, tmp_path, delimiter):
    texts = TEXT_VALUES + [
        "".join(chars) for chars in product(["", *'a ,"\\#\t\r\n'], repeat=4)
    ]
    df = make_df(
        spark, "a string, no int, b string", [(t, i, t) for i, t in enumerate(texts)]
    )
    path = str(tmp_path / "csv")
    save(df, path, "csv", sep=delimiter)
    reloaded_df = read_files(
        spark, path, "csv", df.schema, delimiter=delimiter, multi_line=True
    )
    assert collect_sorted_rows(reloaded_df) == collect_sorted_rows(df.replace("", None))


def test_save_text_writes_values_verbatim(spark, tmp_path):
    df = make_df(spark, "t string", [("a\r\nb",), ("",)]).coalesce(1)
    save_text(df, "t", str(tmp_path / "text"))
    assert [file.read_bytes() for file in list_data_files(tmp_path)] == [b"a\r\nb\n\n"]


def test_scratch_path_is_under_configured_dir(spark):
    assert folders.scratch_path(spark, "x").startswith(folders.get_shared_dir(spark))
    if checkpoint_dir := spark.conf.get("spark.checkpoint.dir", None):
        assert folders.get_shared_dir(spark) == checkpoint_dir.rstrip("/")


def test_shared_dir_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        folders.get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_counts_stay_correct_after_replays_and_compaction(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), COUNTS_SCHEMA, sum_counts_rule("n"), compact_after=2
    )
    assert table.read().collect() == []
    for batch_id in range(5):
        batch_df = make_df(spark, COUNTS_SCHEMA, [("all", 1), (f"only {batch_id}", 1)])
        assert table.merge(batch_df, batch_id) == 2
        assert table.merge(batch_df, batch_id) is None
    assert table.merge(batch_df, 0) is None
    expected = [("all", 5)] + [(f"only {batch_id}", 1) for batch_id in range(5)]
    assert collect_sorted_rows(table.read()) == expected
    assert len(list(tmp_path.glob("generation-*"))) == 3
    table.compact()
    assert table.merge(batch_df, 4) is None
    assert collect_sorted_rows(table.read()) == expected


def test_empty_and_failed_batches_leave_table_unchanged(spark, tmp_path):
    table = BatchTable(
        spark, str(tmp_path), COUNTS_SCHEMA, keep_latest_rule(["word"], [desc("n")])
    )
    table.merge(make_df(spark, COUNTS_SCHEMA, [("a", 2)]))
    next_batch_df = make_df(spark, COUNTS_SCHEMA, [("a", 1), ("b", 1)])
    assert table.merge(next_batch_df.filter("n > 5")) == 0
    with pytest.raises(Exception, match="made-up failure"):
        table.merge(inject_failure(next_batch_df))
    assert (table.last_number(), collect_sorted_rows(table.read())) == (0, [("a", 2)])
    table.merge(next_batch_df)
    assert collect_sorted_rows(table.read()) == [("a", 2), ("b", 1)]


@pytest.fixture
def versions(spark, tmp_path):
    """Return a four-shard upsert table with keys 0 to 19,999 at version 1."""
    merge_rule = keep_latest_rule(["id"], [desc("version")])
    schema = "id bigint, version int"
    table = upsert_table.UpsertTable(
        spark, str(tmp_path), schema, ["id"], merge_rule, n_shards=4
    )
    table.merge(spark.range(20_000).withColumn("version", lit(1)))
    return table


def test_single_key_upsert_shuffles_only_that_key_and_rewrites_one_shard(
    spark, tmp_path, versions, configure
):
    initial_files = set(list_data_files(tmp_path))
    versions.merge(make_df(spark, versions.schema, [(7, 2), (7, 0)]))
    expected = [(key, 1 + (key == 7)) for key in range(20_000)]
    current_df = versions.read()
    assert (
        collect_sorted_rows(current_df) == expected
        and count_shuffled_rows(current_df) == 2
    )
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    current_df = versions.read()
    assert (
        collect_sorted_rows(current_df) == expected
        and count_shuffled_rows(current_df) <= 4
    )

    versions.compact()
    new_files = set(list_data_files(tmp_path)) - initial_files
    assert len(new_files) <= 3 and len({file.parent.name for file in new_files}) == 1
    assert collect_sorted_rows(
        versions.read()
    ) == expected and "Exchange" not in get_physical_plan(versions.read())


def test_read_after_upsert_to_all_shards_does_not_shuffle_unchanged_rows(
    spark, versions, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    initial_tables = spark.catalog.listTables()
    versions.merge(spark.range(0, 21_000, 10).withColumn("version", lit(2)))
    current_df = versions.read()
    existing = dict.fromkeys(range(20_000), 1)
    updates = dict.fromkeys(range(0, 21_000, 10), 2)
    assert collect_sorted_rows(current_df) == sorted((existing | updates).items())
    # Allow for shuffling the upserted keys for two joins, the new rows and the rows they replace.
    assert count_shuffled_rows(current_df) <= 4 * len(updates)
    assert "SortMergeJoin" not in get_physical_plan(current_df)
    assert spark.catalog.listTables() == initial_tables


def test_shard_is_compacted_when_delta_parts_exceed_limit(
    spark, tmp_path, versions, monkeypatch
):
    monkeypatch.setattr(upsert_table, "_MAX_LATER_PARTS", 2)
    with pytest.raises(Exception, match="made-up failure"):
        versions.merge(inject_failure(versions.read()))
    for version in (4, 3, 2):
        versions.merge(make_df(spark, versions.schema, [(7, version)]))
    assert len(list(tmp_path.glob("data/*-compacted/shard=*"))) == 1
    assert collect_sorted_rows(versions.read().groupBy("version").count()) == [
        (1, 19_999),
        (4, 1),
    ]


@pytest.mark.parametrize(
    ("n_keys", "n_rows"), [(5_000, 5_000), (20_000, 20_000), (2_000, 10_000)]
)
def test_merge_task_sizes_are_bounded(spark, tmp_path, monkeypatch, n_keys, n_rows):
    def record_sizes_and_deduplicate(df):
        task_sizes.extend(
            n for _, n in df.groupBy(spark_partition_id()).count().collect()
        )
        return keep_latest_rule(["id"], [desc("version")])(df)

    monkeypatch.setattr(upsert_table, "_CELLS_PER_TASK", 2 * 1_000, raising=False)
    schema = "id bigint, version bigint"
    task_sizes = []
    last_key = n_keys - 1
    table = upsert_table.UpsertTable(
        spark, str(tmp_path), schema, ["id"], record_sizes_and_deduplicate, n_shards=4
    )
    # Simulate skew: rows beyond n_keys are versions of the last key, spread over many partitions.
    ids_df = spark.range(0, n_keys, 1, 1).union(spark.range(n_keys, n_rows, 1, 80))
    table.merge(ids_df.selectExpr(f"least(id, {last_key}) AS id", "id AS version"))
    assert sum(task_sizes) == n_rows and max(task_sizes) < 2_000
    assert collect_sorted_rows(table.read()) == [
        *((key, key) for key in range(last_key)),
        (last_key, n_rows - 1),
    ]


def test_upsert_creates_keyed_store_and_keeps_last_write(spark, tmp_path):
    store = keyed_store.KEYED_FOLDER, {"path": str(tmp_path / "store")}
    keyed_store.upsert(make_df(spark, COUNTS_SCHEMA, []), ["word"], *store)
    assert keyed_store.read_connector(spark, *store).dtypes == [
        ("word", "string"),
        ("n", "bigint"),
    ]
    for rows in ([("a", 5), ("b", 1)], [("a", 2)]):
        keyed_store.upsert(make_df(spark, COUNTS_SCHEMA, rows), ["word"], *store)
    assert collect_sorted_rows(keyed_store.read_connector(spark, *store)) == [
        ("a", 2),
        ("b", 1),
    ]


def test_lookup_scans_single_shard(spark, tmp_path):
    table_path = str(tmp_path / "table")
    write_sharded(
        spark.range(200).selectExpr("nullif(id % 50, 0) AS key", "id"),
        table_path,
        "key",
        8,
    )
    result_df = look_up(spark, table_path, 7)
    assert collect_sorted_rows(result_df) == [(7, 7), (7, 57), (7, 107), (7, 157)]
    scan = result_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numPartitions").value() == 1
    assert look_up(spark, table_path, None).count() == 4
    assert look_up(spark, table_path, 999).collect() == []


def test_kafka_sink_receives_only_topic_and_value_columns(spark):
    df, sink_format, options = prepare_topic_sink(
        make_df(spark, "payload string", [("x",)]), "kafka://b:1", "t"
    )
    assert (sink_format, options) == ("kafka", {"kafka.bootstrap.servers": "b:1"})
    assert df.first().asDict() == {"topic": "t", "value": "x"}
