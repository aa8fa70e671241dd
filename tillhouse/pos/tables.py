"""Schemas for the hub export and its lookup tables, all tab-delimited with an optional header.

The hub is denormalized: one row per order line, with order-level values repeated on each line.
"""

from collections.abc import Iterable, Sequence
from typing import Annotated

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when

from tillhouse.functions.numbers import INTEGER
from tillhouse.sources.lines import SideFile
from tillhouse.sources.tables import Table

VALID_TERRITORIES = ("840", "901", "902")
TENDER_GROUPS = ("t1_", "t2_", "t3_", "t4_", "t5_")
STATION_GROUPS = ("mfy_", "cbb_")

# The export's column names in file order. Tender and station columns repeat once per group prefix.
_ORDER_COLUMNS = """
    posbusndt pos_ord_key_id lgcy_lcl_rfr_def_cd gbal_lcat_id_nu terrcd pos_evnt_typ_cd
    pos_area_typ_shrt_ds pos_trn_strt_ts pos_ord_uniq_id pos_trn_typ_cd pos_paid_dvce_id
    pos_mfy_side_cd pos_prd_dlvr_meth_cd pos_tot_net_trn_am pos_tot_grss_trn_am
    pos_tot_nprd_net_trn_am pos_tot_nprd_grss_trn_am pos_tot_tax_am pos_tot_nprd_tax_am
    pos_ord_strt_ts pos_ord_end_ts
"""
_LINE_COLUMNS = """
    sld_menu_itm_id pos_itm_prd_typ_cd pos_itm_actn_cd pos_itm_sds pos_itm_lvl_nu pos_itm_seq_nu
    pos_itm_line_seq_nu pos_itm_tot_qt pos_itm_grll_qt pos_itm_grll_mod_cd pos_itm_prmo_qt
    pos_itm_chg_aft_tot_fl pos_itm_bp_prc_am pos_itm_bp_tax_am pos_itm_bd_prc_am
    pos_itm_bd_tax_am pos_itm_unt_prc pos_itm_unt_tax_am pos_itm_grss_tot_prc_am
    pos_itm_net_tot_prc_am pos_itm_tot_tax_am pos_itm_net_unt_prc_am pos_itm_grss_unt_prc_am
    pos_itm_net_tot_am pos_itm_grss_tot_am pos_itm_tax_pc pos_itm_net_prmo_am
    pos_itm_grss_prmo_am pos_itm_net_prc_disc_am pos_itm_grss_prc_disc_am
    pos_itm_net_tot_disc_am pos_itm_grss_tot_disc_am pos_itm_orgn_net_unt_prc_am
    pos_itm_orgn_grss_unt_prc_am pos_itm_cat_cd pos_itm_fmly_grp_cd pos_itm_void_qt
    pos_itm_tax_rate_am pos_itm_tax_bas_am
"""
_PROMOTION_COLUMNS = """
    itm_prmo_appd_fl itm_promo_id itm_promo_nm itm_promo_qt itm_prmo_appd_digl_offr_id
    itm_prmo_appd_offr_cter_qt itm_prmo_appd_offr_elig_fl itm_prmo_appd_orgn_prc_am
    itm_prmo_appd_disc_am itm_prmo_appd_disc_typ_cd itm_prmo_appd_orgn_offr_qt
    itm_prmo_appd_orgn_prd_cd pos_prmo_digl_offr_id pos_prmo_cter_qt pos_prmo_disc_typ_cd
    pos_prmo_disc_am pos_prmo_cust_offr_id pos_prmo_xclu_fl pos_prmo_on_tend_fl
    pos_prmo_rtrn_val_am cust_offr_tag_id cust_offr_id cust_offr_ovrd_fl cust_offr_appd_fl
    cust_offr_cler_aft_ovrd_fl cust_offr_digl_offr_id
"""
_TENDER_COLUMNS = """
    pos_tend_typ_cd pos_pymt_meth_typ_cd pos_pymt_meth_ds_tx pos_tend_qt pos_tend_am
    pos_cshl_card_pvdr_typ_cd pos_cshl_data_tx pos_cshl_card_nu pos_cshl_athz_cd
    pos_cshl_pymt_am pos_cshl_tokn_cd pos_cshl_card_xpir_mo_nu pos_cshl_card_xpir_yr_nu
"""
_TOTALS_COLUMNS = """
    pos_tot_itm_qt pos_paid_for_ord_ts pos_tot_key_prss_ts pos_ord_str_in_sys_ts pos_rduc_qt
    pos_rduc_aft_tot_qt pos_rduc_b4_tot_qt pos_rduc_b4_tot_am pos_rduc_am pos_rduc_aft_tot_am
    cust_id ord_digl_offr_appd_fl dypt_id_nu
"""
_SERVICE_TIME_COLUMNS = """
    untl_tot_key_prss_sc_qt untl_str_in_sys_sc_qt untl_ord_rcll_sc_qt untl_drwr_clse_sc_qt
    untl_paid_sc_qt untl_srv_sc_qt tot_ord_tm_sc_qt abov_psnt_tm_trgt_fl abov_tot_tm_trgt_fl
    abov_tot_mfy_trgt_tm_tm_fl abov_tot_frnt_cter_trgt_tm_fl abov_tot_drv_trgt_tm_fl
    abov_50_sc_fl bel_25_sc_fl held_tm_sc_qt ord_held_fl pos_tm_prod_node_na untl_ord_prep_sc_qt
"""
_STATION_COLUMNS = """
    tm_prod_node_na untl_tot_key_prss_sc_qt untl_strd_in_sys_sc_qt untl_ord_rcll_sys_sc_qt
    untl_drwr_clse_sc_qt untl_paid_sc_qt untl_srv_sc_qt tot_ord_tm_sc_qt tot_itm_cnt_qt
"""
_LOAD_COLUMNS = "last_isrt_ts last_updt_ts terr_cd pos_busn_dt"

HUB_COLUMNS = (
    *(_ORDER_COLUMNS + _LINE_COLUMNS + _PROMOTION_COLUMNS).split(),
    *(prefix + name for prefix in TENDER_GROUPS for name in _TENDER_COLUMNS.split()),
    *(_TOTALS_COLUMNS + _SERVICE_TIME_COLUMNS).split(),
    *(prefix + name for prefix in STATION_GROUPS for name in _STATION_COLUMNS.split()),
    *_LOAD_COLUMNS.split(),
)


def _string_table(name: str, columns: Iterable[str]) -> Table:
    return Table(
        name, ", ".join(f"{column} string" for column in columns), "tsv", header=None
    )


HUB = _string_table("pos_hub", HUB_COLUMNS)
OFFER_LIST = _string_table(
    "offer_list", ("terr_cd", "pos_rest_id", "eff_strt_dt", "eff_end_dt")
)
DAY_SEGMENTS = _string_table(
    "day_segments", ("dypt_id_nu", "dypt_ds", "dypt_real_dy_seg_fl")
)
CALENDAR = _string_table(
    "cal_days",
    """cal_dt yr_nu mo_nu mo_dy_nu cal_qtr_id_nu wk_end_sun_beg_dt wk_ds dy_of_cal_wk_ds
    cal_ly_dy_dt cal_ly_dt""".split(),
)
OWNERS = Table(
    "restaurant_owners", "gbal_lcat_id_nu bigint, ownership string", "tsv", header=None
)
ITEM_CODES = Table(
    "item_codes",
    "terr_cd string, sld_menu_itm_id bigint, item_code string",
    "tsv",
    header=None,
)
CODE_VALUES = SideFile("code_values.psv")

Hub = Annotated[DataFrame, HUB]
OfferList = Annotated[DataFrame, OFFER_LIST]
DaySegments = Annotated[DataFrame, DAY_SEGMENTS]
Calendar = Annotated[DataFrame, CALENDAR]
Owners = Annotated[DataFrame, OWNERS]
ItemCodes = Annotated[DataFrame, ITEM_CODES]
CodeLines = Annotated[DataFrame, CODE_VALUES]


def filter_territories(hub: DataFrame, territories: Sequence[str]) -> DataFrame:
    return hub.filter(col("terr_cd").isin(list(territories)))


def filter_sale_lines(hub: DataFrame) -> DataFrame:
    """Filter to sale lines, excluding returns, waste and other event types."""
    return hub.filter(col("pos_evnt_typ_cd") == "TRX_Sale")


def filter_sale_headers(hub: DataFrame) -> DataFrame:
    """Filter to the first line of each sale, which serves as the order header."""
    return filter_sale_lines(hub).filter(col("pos_itm_line_seq_nu") == "1")


def seconds(col_name: str) -> Column:
    """Parse a service time, or null if malformed or negative (tills write -1 for untimed steps)."""
    value = INTEGER.parse(col_name)
    return when(value >= 0, value)
