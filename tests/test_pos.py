import re
from collections import Counter
from decimal import Decimal
from functools import partial
from hashlib import sha256
from itertools import product

import pytest
from pyspark.sql.functions import raise_error, spark_partition_id

from tests.support import (
    list_data_files,
    feed,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
    run_duckdb,
    read_text_lines,
)
from tillhouse.plans import workflow
from tillhouse.plans.workflow import Run, StepFailed, job_details
from tillhouse.pos import (
    analysis,
    codes,
    duckdb_sql,
    extracts,
    hub,
    insights,
    partners,
    queries,
)
from tillhouse.pos.tables import HUB, HUB_COLUMNS, ITEM_CODES, OWNERS

DEFAULT_SALE = {
    "terr_cd": "840",
    "pos_busn_dt": "2024-02-29",
    "gbal_lcat_id_nu": "1",
    "pos_ord_key_id": "o1",
    "pos_evnt_typ_cd": "TRX_Sale",
    "pos_itm_line_seq_nu": "1",
}


def make_hub_df(spark, *overrides):
    return make_df(
        spark, HUB.schema, [DEFAULT_SALE | override for override in overrides]
    )


def test_hub_is_partitioned_by_territory_and_date(spark, tmp_path):
    output = str(tmp_path / "hub")
    hub_df = make_hub_df(
        spark, {}, {}, {"terr_cd": "0901"}, {"terr_cd": "../x", "pos_busn_dt": None}
    )
    assert collect_sorted_rows(hub.load_hub(hub_df, output)) == [
        ("../x", None, 1, 1, 5),
        ("0901", "2024-02-29", 1, 1, 6),
        ("840", "2024-02-29", 2, 1, 12),
    ]
    assert [
        str(file.parent.relative_to(output)) for file in list_data_files(output)
    ] == [
        "territory=0901/business_date=2024-02-29",
        "territory=840/business_date=2024-02-29",
        f"territory=other-{sha256(b'../x').hexdigest()}/business_date=missing",
    ]
    filtered_df = hub.read_stored_hub(
        spark, output, territories=["0901", "../x"]
    ).select("terr_cd")
    assert collect_sorted_rows(filtered_df) == [("../x",), ("0901",)]
    assert "PartitionFilters: [territory" in get_physical_plan(filtered_df)


def test_large_date_partitions_are_spread_across_read_tasks(spark, tmp_path):
    output = str(tmp_path / "hub")
    n_dates = 3 * spark.sparkContext.defaultParallelism
    orders_per_year = enumerate([2_000] * 3 + [1] * (n_dates - 3), start=2000)
    sales = (
        {"pos_busn_dt": f"{year}-01-01", "pos_ord_key_id": str(order_id)}
        for year, n_orders in orders_per_year
        for order_id in range(n_orders)
    )
    hub.load_hub(make_hub_df(spark, *sales), output)
    task_sizes_df = (
        hub.read_stored_hub(spark, output).groupBy(spark_partition_id()).count()
    )
    assert 2_000 <= max(n_rows for _, n_rows in task_sizes_df.collect()) < 4_000


def test_partition_columns_add_no_extra_projection(spark, tmp_path):
    (tmp_path / "export").write_text(
        "\t".join(DEFAULT_SALE.get(name, "") for name in HUB_COLUMNS)
    )
    hub_df = hub._with_partition_columns(HUB.read(spark, str(tmp_path)))
    assert get_physical_plan(hub_df).count("Project") == 1
    partition_values_df = hub_df.select("territory", "business_date")
    assert collect_sorted_rows(partition_values_df) == [("840", "2024-02-29")]
    assert not any(field.nullable for field in partition_values_df.schema)


def test_merge_load_is_order_independent_and_idempotent(spark, tmp_path):
    table_path = str(tmp_path / "table")
    rejects_path = str(tmp_path / "rejects")
    original = {"last_isrt_ts": "2024-03-01", "pos_itm_sds": "as sent"}
    corrected = {"last_updt_ts": "2024-03-02", "pos_itm_sds": "corrected"}
    initial_df = make_hub_df(
        spark, original, original | {"pos_ord_key_id": "o2"}, {"pos_ord_key_id": None}
    )
    hub.merge_load(make_hub_df(spark, corrected), table_path, rejects_path)
    hub.merge_load(initial_df, table_path, rejects_path)
    current_df = hub.merge_load(initial_df, table_path, rejects_path, compact=True)
    expected = [("o1", "corrected"), ("o2", "as sent")]
    assert current_df.columns == list(HUB_COLUMNS)
    assert (
        collect_sorted_rows(current_df.select("pos_ord_key_id", "pos_itm_sds"))
        == expected
    )
    assert collect_sorted_rows(
        spark.read.parquet(rejects_path).groupBy("load").count().drop("load")
    ) == [(1,), (1,)]


def test_code_dictionary_keeps_last_duplicate_and_rejects_malformed_lines(
    spark, tmp_path
):
    lines = [
        "840-KIND-Deal - café |01",
        " 840 -KIND-DEAL - CAFé| 002 ",
        "840-KIND|3",
        "a-b-c|1|2",
    ]
    dictionary_df = codes.code_dictionary(feed(spark, lines), str(tmp_path / "rejects"))
    assert collect_sorted_rows(dictionary_df) == [
        ("840", "KIND", "DEAL - CAFé", "002", 2)
    ]
    assert spark.read.parquet(str(tmp_path / "rejects")).count() == 2


def test_failed_extract_chain_publishes_only_after_successful_restart(
    spark, tmp_path, monkeypatch
):
    work_dir = str(tmp_path / "work")
    output = tmp_path / "final"
    hub_df = make_hub_df(
        spark,
        {"pos_tot_net_trn_am": "1.50", "tot_ord_tm_sc_qt": "-1"},
        {"pos_itm_line_seq_nu": "2", "tot_ord_tm_sc_qt": "40"},
        {"pos_ord_key_id": None, "tot_ord_tm_sc_qt": "9"},
        {"terr_cd": "903"},
    )

    def run(**options):
        return extracts.run_extract_chain(
            hub_df, work_dir, str(output), n_files=1, run_id="r", **options
        )

    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="service_times.*made-up"
    ):
        failing_predicate = raise_error("made-up failure").isNull()
        patch.setattr(
            extracts,
            "service_times",
            lambda valid_df: valid_df.filter(failing_predicate),
        )
        run()
    assert not output.exists()

    assert collect_sorted_rows(run()) == [
        ("840", None, "1", "2024-02-29", None, None),
        ("840", "o1", "1", "2024-02-29", 1.5, 40),
    ]
    assert len(list_data_files(output)) == 1
    attempts_df = Run(spark, f"{work_dir}/r").details().orderBy("started")
    assert [
        tuple(row) for row in attempts_df.select("step", "status", "n_rows").collect()
    ] == [
        ("sales", "succeeded", 2),
        ("service_times", "failed", None),
        ("service_times", "succeeded", 1),
        ("timed_sales", "succeeded", 2),
    ]
    with pytest.raises(ValueError, match="other settings"):
        run(territories=["903"])


@pytest.fixture
def export(spark, tmp_path):
    """Return a callable that exports the company-owned restaurants of a small hub.

    Territory 902 is written to `separate`; the other exported records go to `shared`.
    """
    line_item = {
        "sld_menu_itm_id": "7",
        "pos_itm_tot_qt": "2",
        "pos_itm_net_tot_am": "1.5",
    }
    order_header = {
        "pos_tot_net_trn_am": "3",
        "pos_area_typ_shrt_ds": "till",
        "pos_trn_strt_ts": "noon",
    }
    hub_df = make_hub_df(
        spark,
        line_item | order_header | {"pos_itm_sds": ' a|b;"c"\r\n'},
        line_item | {"pos_itm_line_seq_nu": "2", "sld_menu_itm_id": "8"},
        line_item | {"gbal_lcat_id_nu": "2"},
        line_item | {"gbal_lcat_id_nu": None},
        line_item | {"terr_cd": "902", "pos_tot_itm_qt": " 2"},
        line_item | {"terr_cd": "903"},
    )
    owners = [(1, "company"), (1, "company"), (2, "franchise")]
    item_codes = [("840", 7, "X"), ("840", 7, "X"), ("840", 8, "X")]
    return partial(
        partners.export_for_partners,
        hub_df,
        feed(spark, ["840-AREA-Till|01", "840-KIND-NULL|09"]),
        make_df(spark, OWNERS.schema, owners),
        make_df(spark, ITEM_CODES.schema, item_codes),
        str(tmp_path / "work"),
        str(tmp_path / "shared"),
        ownership=["company"],
        separate_territory="902",
        separate_output=str(tmp_path / "separate"),
    )


def test_partner_export_applies_options_and_overwrites_previous_output(
    export, tmp_path
):
    def read_outputs():
        destinations = product(("shared", "separate"), ("sales", "mix"))
        return [
            read_text_lines(tmp_path / folder / layout)
            for folder, layout in destinations
        ]

    export(research=True)
    assert read_outputs() == [
        ["840|1|2024-02-29|o1|01||3.00|noon"],
        ["840|1|2024-02-29|X|4|3.00"],
        ["902|1|2024-02-29|o1||||"],
        ["902|1|2024-02-29|7|2|1.50"],
    ]
    export(research=False, replace_items=False)
    assert read_outputs() == [
        ["840|1|2024-02-29|o1|01||3.00"],
        ["840|1|2024-02-29|7|2|1.50", "840|1|2024-02-29|8|2|1.50"],
        ["902|1|2024-02-29|o1|||"],
        ["902|1|2024-02-29|7|2|1.50"],
    ]


def test_partner_export_supports_custom_fields_order_and_delimiter(export, tmp_path):
    layouts = {
        "sales_fields": ["kind_code", "item_qty"],
        "mix_fields": ["pos_itm_sds", "item"],
    }
    records_df = export(**layouts, delimiter=";", research=True)
    assert read_text_lines(tmp_path / "shared/sales") == ["09;"]
    assert read_text_lines(tmp_path / "separate/sales") == [";2"]
    mix_df = records_df.filter("layout = 'mix'").select("folder", "pos_itm_sds", "item")
    assert collect_sorted_rows(mix_df) == [
        ("main", ' a|b;"c"\r\n', "X"),
        ("separate", None, "7"),
    ]
    with pytest.raises(ValueError, match="at most once"):
        export(sales_fields=["cust_id"])


def test_owner_chain_publishes_both_extracts_or_neither(spark, tmp_path, monkeypatch):
    hub_df = make_hub_df(
        spark,
        {"sld_menu_itm_id": "07", "tot_ord_tm_sc_qt": "40"},
        {"sld_menu_itm_id": "8", "pos_ord_key_id": "o2", "gbal_lcat_id_nu": " 01"},
        {
            "pos_evnt_typ_cd": "TRX_Waste",
            "pos_ord_key_id": "o3",
            "tot_ord_tm_sc_qt": "5",
        },
        {"gbal_lcat_id_nu": "2", "pos_ord_key_id": "left out", "tot_ord_tm_sc_qt": "9"},
    )
    lookup_dfs = (
        make_df(spark, OWNERS.schema, [(1, "FRANCHISE"), (2, "COMPANY")]),
        make_df(spark, ITEM_CODES.schema, [("840", 7, "X")]),
        feed(spark, ["840-AREA-NULL|01", "840-DELIVERY-NULL|02"]),
    )
    work_dir = str(tmp_path / "work")
    output = tmp_path / "final"

    def run():
        options = {
            "ownership": ["FRANCHISE"],
            "n_sales_files": 1,
            "n_mix_files": 1,
            "run_id": "r",
        }
        return collect_sorted_rows(
            extracts.run_owner_chain(
                hub_df, *lookup_dfs, work_dir, str(output), **options
            )
        )

    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="'mix'.*division"
    ):
        patch.setattr(extracts, "coded_product_mix", lambda *_: 1 / 0)
        run()
    assert not output.exists()
    unmatched_counts = {"joined": 1, "mix": 1, "sales": 0, "service": 1}
    assert run() == [
        (step, "840", 2, count) for step, count in unmatched_counts.items()
    ]
    assert (
        len(list_data_files(output / "sales"))
        == len(list_data_files(output / "product_mix"))
        == 1
    )
    mix_df = spark.read.parquet(str(output / "product_mix"))
    assert collect_sorted_rows(mix_df.select("sld_menu_itm_id")) == [("8",), ("X",)]
    assert collect_sorted_rows(
        job_details(spark, work_dir, "r").select("step", "status", "n_files")
    ) == [
        ("joined", "succeeded", 1),
        ("mix", "failed", None),
        ("mix", "succeeded", 1),
        ("sales", "succeeded", len(list_data_files(f"{work_dir}/r/sales"))),
        ("service", "succeeded", len(list_data_files(f"{work_dir}/r/service"))),
    ]


def test_partner_export_resumes_without_rereading_hub(spark, tmp_path, monkeypatch):
    def run(df):
        lookup_dfs = feed(spark, []), *(
            make_df(spark, t.schema, []) for t in (OWNERS, ITEM_CODES)
        )
        separate_options = {
            "separate_territory": "902",
            "separate_output": f"{tmp_path}/out/separate",
        }
        paths = f"{tmp_path}/work", f"{tmp_path}/out/shared"
        partners.export_for_partners(
            df, *lookup_dfs, *paths, **separate_options, n_files=1, run_id="r"
        )

    def fail_on_separate_output(df, path, *args, save=workflow.save, **options):
        return 1 / 0 if ".separate" in path else save(df, path, *args, **options)

    hub_df = make_hub_df(spark, {}, {"pos_ord_key_id": "o2"}, {"terr_cd": "902"})
    with monkeypatch.context() as patch, pytest.raises(
        StepFailed, match="'separate_sales'"
    ):
        patch.setattr(workflow, "save", fail_on_separate_output)
        run(hub_df)
    assert list_data_files(tmp_path / "out") == []
    run(hub_df.limit(0))
    assert (
        len(list_data_files(tmp_path / "out")) == 4
        and len(read_text_lines(tmp_path / "out")) == 5
    )


def test_partner_export_reconciles_with_source_counts_and_amounts(spark, data_dir):
    def parse_amount(text):
        is_amount = text and re.fullmatch(r" *-?[0-9]{1,12}([.][0-9]{1,2})? *", text)
        return Decimal(text) if is_amount else 0

    expected = Counter()
    sale_lines = run_duckdb(
        f"""SELECT terr_cd, gbal_lcat_id_nu, pos_itm_line_seq_nu, pos_tot_net_trn_am,
                   pos_itm_net_tot_am
            FROM ({duckdb_sql.FRANCHISE_ROWS}) WHERE pos_evnt_typ_cd = 'TRX_Sale'""",
        data_dir,
    )
    for territory, restaurant, line_no, order_net, line_net in sale_lines.fetchall():
        group_key = (
            "separate" if territory == "902" else "main",
            territory,
            restaurant,
        )
        expected[group_key, "mix net"] += parse_amount(line_net)
        if line_no == "1":
            expected[group_key, "sales"] += 1
            expected[group_key, "sales net"] += parse_amount(order_net)

    actual = Counter()
    for record in queries.partner_layout_export(spark, data_dir).collect():
        group_key = (record.folder, record.terr_cd, record.gbal_lcat_id_nu)
        actual[group_key, f"{record.layout} net"] += Decimal(
            str(record.net_amount or 0)
        )
        actual[group_key, "sales"] += record.layout == "sales"
    assert expected and actual == expected


def test_item_affinity_returns_all_pairs_for_large_basket(spark):
    large_basket = [{"sld_menu_itm_id": f"{item:03d}"} for item in range(300)]
    small_basket = [
        {"sld_menu_itm_id": item, "pos_ord_key_id": "o2"} for item in ("000", "001")
    ]
    pairs_df = insights.item_affinity(make_hub_df(spark, *large_basket, *small_basket))
    assert collect_sorted_rows(pairs_df.groupBy("n_both").count()) == [
        (1, 300 * 299 // 2 - 1),
        (2, 1),
    ]


def is_close(estimate, exact):
    return abs(estimate - exact) <= max(3, exact * 0.05) and (
        exact > 0 or estimate == 0
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    def index_by_group(rows):
        return {row[:2]: row[2:] for row in rows}

    exact = index_by_group(
        run_duckdb(duckdb_sql.EXACT_DISTINCT_ORDERS, data_dir).fetchall()
    )
    estimates = index_by_group(
        queries.approx_distinct_orders(spark, data_dir).collect()
    )
    assert estimates.keys() == exact.keys()
    for group, (n_rows, *counts) in exact.items():
        assert estimates[group][0] == n_rows
        assert all(map(is_close, estimates[group][1:], counts))


def test_approx_distinct_counts_are_within_tolerance_for_large_group(spark):
    df = spark.range(600_000).selectExpr(
        "'840' AS terr_cd",
        "'day' AS pos_busn_dt",
        "string(id DIV 2) AS pos_ord_key_id",
        "string(NULL) AS cust_id",
    )
    estimate = analysis.approx_distinct_orders(df).first()
    assert is_close(estimate.approx_orders, 300_000) and estimate.approx_customers == 0


def test_offer_datamart_registers_views_and_does_not_shuffle_hub(spark, sample_dir):
    mart_df = queries.offer_datamart(spark, sample_dir)
    plan = get_physical_plan(mart_df)
    assert plan.count("BroadcastHashJoin") == 3 and "Exchange hash" not in plan
    assert spark.table("offer_mart").count() == mart_df.count() > 0
    for name in ("pos_hub", "offer_list", "day_segments", "cal_days"):
        assert spark.catalog.tableExists(name)
