import uuid
from contextlib import closing

import pytest

from tests.support import (
    list_data_files,
    feed,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    read_text_lines,
    write_files,
)
from tillhouse.shop.orders import revenue_per_day
from tillhouse.shop.tables import ITEMS, ORDERS
from tillhouse.sinks.files import save
from tillhouse.sinks.hadoop_files import write_key_value_pairs
from tillhouse.sources.database import SETTINGS_PREFIX, Database
from tillhouse.sources.sequence_files import read_sequence_files
from tillhouse.transfer import catalog, files

ORDER_ROWS = [
    (1, "day ", 2**62, "COMPLETE"),
    (2, None, None, ""),
    (30, "a|\r", 7, None),
]


def test_copy_text_is_lossless_and_idempotent(spark, tmp_path):
    source_dir = write_files(tmp_path / "in", {"a": " x \n\nx\n", "deeper/b": "x"})
    for _ in range(2):
        assert files.copy_text(spark, source_dir, str(tmp_path / "out")) == 4
    assert read_text_lines(tmp_path / "out") == ["", " x ", "x", "x"]


def test_compacts_small_files_per_feed(spark, tmp_path, many_partitions):
    small_files = {
        f"{name}/x/{i}.csv": f"same\n\n{i}\n"
        for name in ("a", "b+ c")
        for i in range(12)
    }
    source_dir = write_files(
        tmp_path / "in put", small_files | {"a/skipped.json": "{}", "loose.csv": "z"}
    )
    assert (
        files.compact_text(spark, source_dir, str(tmp_path / "out"), 2, file_type="csv")
        == 73
    )
    for name in ("a", "b+ c"):
        partition_dir = tmp_path / "out" / f"feed={name}"
        assert len(list_data_files(partition_dir)) <= 2
        assert read_text_lines(partition_dir) == sorted(
            ["same", ""] * 12 + [str(i) for i in range(12)]
        )
    assert read_text_lines(tmp_path / "out" / "feed=in put") == ["z"]


def test_lists_field_names_and_infers_schema_on_conversion(spark, tmp_path):
    source_dir = write_files(
        tmp_path / "in", {"a.csv": "id,a.b,note,none\n1,1,2024-01-01,\n2,1.5,,\n"}
    )
    output_dir = str(tmp_path / "out")
    assert files.field_names(spark, source_dir, "csv", header=True) == [
        "id",
        "a.b",
        "note",
        "none",
    ]
    assert files.convert(spark, source_dir, "csv", output_dir, header=True) == 2
    assert collect_sorted_rows(files.describe_source(spark, output_dir, "parquet")) == [
        ("parquet", "a.b", "float", 2),
        ("parquet", "id", "integer", 2),
        ("parquet", "note", "text", 1),
    ]
    with pytest.raises(FileExistsError):
        files.convert(spark, source_dir, "csv", output_dir)


def test_sequence_files_round_trip_integer_keys_and_empty_input(spark, tmp_path):
    pairs = make_df(spark, "key int, value string", [(1, "é"), (1, "")])
    write_key_value_pairs(pairs, str(tmp_path / "some"))
    assert collect_sorted_rows(
        read_sequence_files(spark, str(tmp_path / "some"), "int")
    ) == [(1, ""), (1, "é")]
    lineage = (
        read_sequence_files(spark, str(tmp_path / "some"), "int")
        ._jdf.rdd()
        .toDebugString()
    )
    assert "PythonRDD" not in lineage
    write_key_value_pairs(pairs.filter("key > 1"), str(tmp_path / "none"))
    assert collect_sorted_rows(read_sequence_files(spark, str(tmp_path / "none"))) == []


def test_export_pairs_supports_sequence_and_custom_output_formats(spark, tmp_path):
    lines = feed(spark, ["1, a,b", "no comma"])
    files.export_pairs(lines, str(tmp_path / "sequence"), "sequence")
    assert collect_sorted_rows(
        read_sequence_files(spark, str(tmp_path / "sequence"))
    ) == [("1", " a1")]
    text_format = "org.apache.hadoop.mapreduce.lib.output.TextOutputFormat"
    files.export_pairs(lines, str(tmp_path / "custom"), text_format)
    assert read_text_lines(tmp_path / "custom") == ["1\t a1"]


def test_append_preserves_data_files_of_dropped_external_table(spark, tmp_path):
    orders = make_df(spark, ORDERS.schema, ORDER_ROWS)
    location = str(tmp_path / "orders")
    catalog.append_orders(orders.filter("order_id = 1"), "forgotten", location)
    spark.sql("DROP TABLE forgotten")
    catalog.append_orders(orders.filter("order_id > 1"), "forgotten", location)
    assert collect_sorted_rows(spark.table("forgotten")) == ORDER_ROWS


def test_bucketed_tables_join_without_shuffle(spark, sample_dir, tmp_path, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    unbucketed_dfs, bucketed_dfs = [], []
    for table in (ORDERS, ITEMS):
        table_name = f"bucketed_{table.name}"
        unbucketed_dfs.append(table.load(spark, sample_dir))
        catalog.create_bucketed(
            unbucketed_dfs[-1], table_name, "order_id", 4, str(tmp_path / table_name)
        )
        bucketed_dfs.append(table.read(spark, table_name, file_format="table"))
    revenue = revenue_per_day(*bucketed_dfs)
    assert "hashpartitioning(order_id" not in get_physical_plan(revenue)
    assert collect_sorted_rows(revenue) == collect_sorted_rows(
        revenue_per_day(*unbucketed_dfs)
    )


@pytest.fixture
def shop_database(spark, configure):
    """Create an in-memory Derby database, configured as 'shop', with an empty orders table."""
    url = f"jdbc:derby:memory:{uuid.uuid4().hex}"
    java = spark._jvm.java
    java.lang.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    with closing(
        java.sql.DriverManager.getConnection(f"{url};create=true")
    ) as connection:
        connection.createStatement().execute(
            """CREATE TABLE orders ("order_id" BIGINT PRIMARY KEY, "order_status" CLOB,
               "order_date" CLOB, "customer_id" BIGINT, "shop" INT DEFAULT 9)"""
        )
    configure(f"{SETTINGS_PREFIX}.shop.url", url)
    return "shop"


def test_database_requires_url_and_omits_password_from_repr(spark, configure):
    with pytest.raises(ValueError, match="url is not set"):
        Database.named(spark, "hr")
    # The URL and password are dummy test values.
    configure(f"{SETTINGS_PREFIX}.hr.url", "jdbc:none")
    configure(f"{SETTINGS_PREFIX}.hr.password", "not-a-password")
    database = Database.named(spark, "hr")
    assert database.options == {"url": "jdbc:none", "password": "not-a-password"}
    assert "not-a-password" not in repr(database)
