"""Export sales and product mix to partners as delimited text files."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, nullif

from tillhouse import folders
from tillhouse.functions.numbers import AMOUNT, INTEGER
from tillhouse.plans.workflow import Run
from tillhouse.pos.codes import code_dictionary, with_code
from tillhouse.pos.extracts import (
    coded_product_mix,
    get_sales_with_codes,
    repartition_for_output,
)
from tillhouse.pos.side_files import filter_by_ownership
from tillhouse.pos.tables import (
    VALID_TERRITORIES,
    CodeLines,
    Hub,
    ItemCodes,
    Owners,
    filter_territories,
)
from tillhouse.sources.formats import read_files


@dataclass(frozen=True)
class RecordType:
    """The default, optional and market-research fields of a partner record type."""

    usual_fields: Sequence[str]
    further_fields: Sequence[str]
    research_fields: Sequence[str]

    def layout(self, requested_fields: Sequence[str], research: bool) -> list[str]:
        """Return the requested or default fields in order, omitting research fields unless allowed."""
        valid_fields = {*self.usual_fields, *self.further_fields, *self.research_fields}
        if not valid_fields.issuperset(requested_fields) or len(
            set(requested_fields)
        ) < len(requested_fields):
            raise ValueError(
                f"a layout names each of these at most once: {sorted(valid_fields)}"
            )
        fields = requested_fields or self.usual_fields
        return [name for name in fields if research or name not in self.research_fields]


_LOCATION_DATE_COLUMNS = ("terr_cd", "gbal_lcat_id_nu", "pos_busn_dt")

SALES_RECORD = RecordType(
    (
        *_LOCATION_DATE_COLUMNS,
        "pos_ord_key_id",
        "area_code",
        "delivery_code",
        "net_amount",
        "pos_trn_strt_ts",
    ),
    further_fields=("kind_code", "tax_amount"),
    research_fields=(
        "pos_trn_strt_ts",
        "item_qty",
        "dypt_id_nu",
        "ord_digl_offr_appd_fl",
    ),
)
PRODUCT_MIX_RECORD = RecordType(
    (*_LOCATION_DATE_COLUMNS, "item", "quantity", "net_amount"),
    further_fields=("n_lines",),
    research_fields=("pos_itm_sds", "pos_itm_cat_cd", "pos_itm_fmly_grp_cd"),
)


def _build_partner_sales(hub: DataFrame, dictionary_df: DataFrame) -> DataFrame:
    sales_df = get_sales_with_codes(
        hub,
        dictionary_df,
        "pos_trn_strt_ts",
        "pos_trn_typ_cd",
        "pos_tot_tax_am",
        "pos_tot_itm_qt",
        "dypt_id_nu",
        "ord_digl_offr_appd_fl",
    )
    return with_code(
        sales_df, dictionary_df, "KIND", "pos_trn_typ_cd", "kind_code"
    ).withColumns(
        {
            "tax_amount": AMOUNT.parse("pos_tot_tax_am"),
            "item_qty": INTEGER.parse("pos_tot_itm_qt"),
        }
    )


def _records(df: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Select the given fields and convert empty strings to null."""
    selected_df = df.select(*fields)
    string_cols = (name for name, dtype in selected_df.dtypes if dtype == "string")
    return selected_df.withColumns(
        {name: nullif(name, lit("")) for name in string_cols}
    )


def export_for_partners(
    hub: Hub,
    code_values: CodeLines,
    owners: Owners,
    item_codes: ItemCodes,
    work: str,
    output: str,
    territories: Sequence[str] = VALID_TERRITORIES,
    ownership: Sequence[str] = (),
    sales_fields: Sequence[str] = (),
    mix_fields: Sequence[str] = (),
    delimiter: str = "|",
    research: bool = False,
    replace_items: bool = True,
    separate_territory: str | None = None,
    separate_output: str | None = None,
    n_files: int | None = None,
    run_id: str | None = None,
) -> DataFrame:
    """Export a partner's sales and product mix as delimited text to `output`/sales and `output`/mix.

    `sales_fields`, `mix_fields` and `delimiter` define the partner's record layouts. Values that
    contain the delimiter, a quote or a line break are CSV-quoted. `ownership` limits the export to
    restaurants with those ownership types in `owners`, `research` enables the market-research
    fields, and `replace_items` maps item IDs to partner codes. Records for `separate_territory`
    must be isolated, so they go to `separate_output` and are never written to `output`. Returns
    the records read back from the files, tagged with `folder` ('main' or 'separate') and `layout`
    ('sales' or 'mix').

    The hub is scanned once per record type into intermediate tables under `work`, which are reused
    on a restart with the same `run_id`. Neither output is published until both are written. Each
    record type is written to at most `n_files` files.
    """
    if (separate_territory is None) != (separate_output is None):
        raise ValueError(
            "separate_territory and separate_output must be given together"
        )
    spark = hub.sparkSession
    fields = {
        "sales": SALES_RECORD.layout(sales_fields, research),
        "mix": PRODUCT_MIX_RECORD.layout(mix_fields, research),
    }
    labels = [
        name for name in PRODUCT_MIX_RECORD.research_fields if name in fields["mix"]
    ]
    run_config = {"territories": sorted(territories), "ownership": sorted(ownership)}
    run = Run.start(
        spark, work, run_id, run_config | {"labels": labels, "coded": replace_items}
    )
    filtered_df = filter_by_ownership(
        filter_territories(hub, territories), owners, ownership
    )

    def build_product_mix() -> DataFrame:
        codes_df = item_codes if replace_items else item_codes.limit(0)
        return coded_product_mix(filtered_df, codes_df, *labels).withColumnRenamed(
            "sld_menu_itm_id", "item"
        )

    extracts = {
        "sales": run.step(
            "sales",
            lambda: _build_partner_sales(filtered_df, code_dictionary(code_values)),
        ),
        "mix": run.step("mix", build_product_mix),
    }

    def build_records(destination: str, layout: str) -> DataFrame:
        matches_destination = col("terr_cd").eqNullSafe(separate_territory) == (
            destination == "separate"
        )
        return repartition_for_output(
            _records(extracts[layout].filter(matches_destination), fields[layout]),
            n_files,
        )

    output_paths = {"main": output} | (
        {"separate": separate_output} if separate_output else {}
    )
    write_options = {"file_format": "csv", "sep": delimiter, "maxRecordsPerFile": 0}
    with ExitStack() as stack:
        for destination, path in output_paths.items():
            staging_dir = stack.enter_context(folders.publishing(spark, path))
            for layout in extracts:
                build_fn, step_name = (
                    partial(build_records, destination, layout),
                    f"{destination}_{layout}",
                )
                publish_options = {"published_as": f"{path}/{layout}"}
                run.deliver(
                    step_name,
                    build_fn,
                    f"{staging_dir}/{layout}",
                    **publish_options,
                    **write_options,
                )

    def read_export(destination: str, layout: str) -> DataFrame:
        path = f"{output_paths[destination]}/{layout}"
        schema = build_records(destination, layout).schema
        df = read_files(
            spark, path, "csv", schema, delimiter=delimiter, multi_line=True
        )
        return df.select(
            lit(destination).alias("folder"), lit(layout).alias("layout"), "*"
        )

    exported_dfs = (
        read_export(destination, layout)
        for destination in output_paths
        for layout in extracts
    )
    return reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), exported_dfs
    )
