"""DuckDB reference SQL that the tests use to verify the point-of-sale queries."""

from tillhouse.functions.duckdb_sql import amount, ascii_upper, integer

_IS_VALID_TERRITORY = "terr_cd IN ('840', '901', '902')"
_IS_SALE = "pos_evnt_typ_cd = 'TRX_Sale'"
_IS_SALE_HEADER = f"{_IS_SALE} AND pos_itm_line_seq_nu = '1'"
_NET_AMOUNT = amount("pos_tot_net_trn_am")
_DAY_NAME_JOINS = "LEFT JOIN day_segments USING (dypt_id_nu) LEFT JOIN cal_days ON cal_dt = pos_busn_dt"


def _seconds(col_name: str) -> str:
    return f"if({integer(col_name)} >= 0, {integer(col_name)}, NULL)"


def _key(description_col: str) -> str:
    trimmed = f"trim({description_col}, ' ')"
    return f"coalesce(nullif({ascii_upper(trimmed)}, ''), 'NULL')"


def _code_lookup_sql(domain: str, description_col: str) -> str:
    return f"""(SELECT code FROM dictionary
                WHERE dictionary.terr_cd = sale.terr_cd AND code_domain = '{domain}'
                  AND description = {_key(description_col)})"""


CODE_DICTIONARY_LOAD = f"""
WITH halves AS (
    SELECT line_no, string_split(line, '|') AS half, string_split(half[1], '-') AS piece
    FROM lookup_lines WHERE file_name = 'code_values.psv'),
entries AS (
    SELECT line_no, trim(piece[1], ' ') AS terr_cd, trim(piece[2], ' ') AS code_domain,
           trim(array_to_string(piece[3:], '-'), ' ') AS as_written, trim(half[2], ' ') AS code
    FROM halves WHERE len(half) = 2 AND len(piece) >= 3)
SELECT terr_cd, code_domain, {ascii_upper("as_written")} AS description,
       arg_max(code, line_no) AS code, count(*) AS n_lines
FROM entries WHERE '' NOT IN (terr_cd, code_domain, as_written, code) GROUP BY ALL
"""

HUB_LATEST_MERGE = """
SELECT pos_ord_key_id, pos_itm_line_seq_nu, coalesce(last_updt_ts, last_isrt_ts) AS version_ts,
       pos_itm_tot_qt, pos_itm_net_tot_am
FROM pos_hub WHERE pos_ord_key_id IS NOT NULL AND pos_itm_line_seq_nu IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY pos_ord_key_id, pos_itm_line_seq_nu
    ORDER BY version_ts DESC NULLS LAST, pos_itm_tot_qt DESC NULLS LAST,
             pos_itm_net_tot_am DESC NULLS LAST)
"""

AUDIT_CSV_EXPORT = """
SELECT nullif(posbusndt, '') AS posbusndt, nullif(pos_itm_lvl_nu, '') AS pos_itm_lvl_nu,
       nullif(last_updt_ts, '') AS last_updt_ts
FROM pos_hub
"""

SALES_EXTRACT = f"""
WITH dictionary AS ({CODE_DICTIONARY_LOAD})
SELECT terr_cd, pos_ord_key_id, gbal_lcat_id_nu, pos_busn_dt,
       {_code_lookup_sql("AREA", "pos_area_typ_shrt_ds")} AS area_code,
       {_code_lookup_sql("DELIVERY", "pos_prd_dlvr_meth_cd")} AS delivery_code,
       {_NET_AMOUNT}::DOUBLE AS net_amount
FROM pos_hub AS sale WHERE {_IS_VALID_TERRITORY} AND {_IS_SALE_HEADER}
"""

SERVICE_TIME_EXTRACT = f"""
SELECT terr_cd, pos_ord_key_id,
       max({_seconds("untl_tot_key_prss_sc_qt")}) AS keyed_seconds,
       max({_seconds("untl_paid_sc_qt")}) AS paid_seconds,
       max({_seconds("untl_srv_sc_qt")}) AS served_seconds,
       max({_seconds("tot_ord_tm_sc_qt")}) AS total_seconds
FROM pos_hub WHERE {_IS_VALID_TERRITORY} AND pos_ord_key_id IS NOT NULL GROUP BY ALL
HAVING coalesce(keyed_seconds, paid_seconds, served_seconds, total_seconds) IS NOT NULL
"""

PRODUCT_MIX_EXTRACT = f"""
SELECT terr_cd, gbal_lcat_id_nu, pos_busn_dt, sld_menu_itm_id, count(*) AS n_lines,
       sum({integer("pos_itm_tot_qt")})::BIGINT AS quantity,
       sum({amount("pos_itm_net_tot_am")})::DOUBLE AS net_amount
FROM pos_hub WHERE {_IS_VALID_TERRITORY} AND {_IS_SALE} GROUP BY ALL
"""

EXTRACT_WORKFLOW = f"""
SELECT terr_cd, pos_ord_key_id, gbal_lcat_id_nu, pos_busn_dt, {_NET_AMOUNT}::DOUBLE AS net_amount,
       total_seconds
FROM pos_hub LEFT JOIN ({SERVICE_TIME_EXTRACT}) USING (terr_cd, pos_ord_key_id)
WHERE {_IS_VALID_TERRITORY} AND {_IS_SALE_HEADER}
"""

OFFER_DATAMART = f"""
SELECT pos_hub.terr_cd, pos_ord_key_id, gbal_lcat_id_nu, pos_busn_dt, dypt_id_nu,
       lgcy_lcl_rfr_def_cd, pos_trn_strt_ts, pos_area_typ_shrt_ds, pos_prd_dlvr_meth_cd,
       dy_of_cal_wk_ds, dypt_ds,
       coalesce({_NET_AMOUNT}, 0)::DOUBLE AS net_amount,
       coalesce({_NET_AMOUNT} + {amount("pos_tot_tax_am")}, 0)::DOUBLE AS gross_amount,
       coalesce({integer("pos_tot_itm_qt")}, 0) AS item_qty,
       coalesce({integer("tot_ord_tm_sc_qt")}, 0) AS order_seconds,
       coalesce(cust_offr_digl_offr_id, '0') AS cust_offr_digl_offr_id,
       coalesce(cust_id, '0') AS cust_id, coalesce(cust_offr_id, '0') AS cust_offr_id,
       840 AS market_cd
FROM pos_hub
JOIN offer_list ON offer_list.terr_cd = pos_hub.terr_cd
               AND {integer("pos_rest_id")} = {integer("lgcy_lcl_rfr_def_cd")}
{_DAY_NAME_JOINS}
WHERE pos_hub.terr_cd = '840' AND {_IS_SALE_HEADER} AND ord_digl_offr_appd_fl = '1'
"""

SEGMENT_SALES = f"""
SELECT terr_cd, dy_of_cal_wk_ds, dypt_ds, count(*) AS n_sales,
       count(*) FILTER (ord_digl_offr_appd_fl = '1') AS n_offer_sales,
       sum({_NET_AMOUNT})::DOUBLE AS net_amount, avg({_seconds("tot_ord_tm_sc_qt")}) AS avg_seconds
FROM pos_hub {_DAY_NAME_JOINS} WHERE {_IS_SALE_HEADER} GROUP BY ALL
"""

_TENDERS = " UNION ALL ".join(
    f"""SELECT terr_cd, t{group}_pos_pymt_meth_ds_tx AS paid_with,
               {amount(f"t{group}_pos_tend_am")} AS paid
        FROM pos_hub WHERE {_IS_SALE_HEADER} AND paid IS NOT NULL"""
    for group in range(1, 6)
)

TENDER_MIX = f"""
WITH dictionary AS ({CODE_DICTIONARY_LOAD})
SELECT terr_cd, tender_code, count(*) AS n_tenders, sum(paid)::DOUBLE AS tender_amount
FROM (SELECT *, {_code_lookup_sql("TENDER", "paid_with")} AS tender_code FROM ({_TENDERS}) AS sale)
GROUP BY ALL
"""

UNCODED_DESCRIPTIONS = f"""
WITH uses (terr_cd, code_domain, as_written) AS (
    SELECT terr_cd, 'AREA', pos_area_typ_shrt_ds FROM pos_hub WHERE {_IS_SALE_HEADER}
    UNION ALL SELECT terr_cd, 'DELIVERY', pos_prd_dlvr_meth_cd FROM pos_hub WHERE {_IS_SALE_HEADER}
    UNION ALL SELECT terr_cd, 'KIND', pos_trn_typ_cd FROM pos_hub WHERE {_IS_SALE_HEADER}
    UNION ALL SELECT terr_cd, 'TENDER', paid_with FROM ({_TENDERS}))
SELECT terr_cd, code_domain, description, count(*) AS n_uses
FROM (SELECT *, {_key("as_written")} AS description FROM uses)
ANTI JOIN ({CODE_DICTIONARY_LOAD}) USING (terr_cd, code_domain, description)
GROUP BY ALL
"""

TOP_ITEMS_PER_RESTAURANT = f"""
WITH sold AS (
    SELECT gbal_lcat_id_nu, sld_menu_itm_id, sum({integer("pos_itm_tot_qt")})::BIGINT AS quantity
    FROM pos_hub WHERE {_IS_SALE} AND gbal_lcat_id_nu IS NOT NULL AND sld_menu_itm_id IS NOT NULL
    GROUP BY ALL HAVING quantity IS NOT NULL)
SELECT gbal_lcat_id_nu,
       row_number() OVER (
           PARTITION BY gbal_lcat_id_nu ORDER BY quantity DESC, sld_menu_itm_id)::INT AS place,
       sld_menu_itm_id, quantity
FROM sold QUALIFY place <= 5
"""

DURATION_BREAKDOWN = """
SELECT pos_ord_key_id,
       if(regexp_full_match(tot_ord_tm_sc_qt, ' *[0-9]{1,12} *'),
          try_cast(tot_ord_tm_sc_qt AS BIGINT) * 1000, NULL) AS duration_ms,
       strftime(epoch_ms(duration_ms), '%H hours, %M mins, %S seconds') AS duration_text
FROM pos_hub WHERE pos_itm_line_seq_nu = '1'
"""

# The exact counts that `approx_distinct_orders` estimates.
EXACT_DISTINCT_ORDERS = """
SELECT terr_cd, pos_busn_dt, count(*) AS n_rows, count(DISTINCT pos_ord_key_id) AS n_orders,
       count(DISTINCT cust_id) AS n_customers
FROM pos_hub GROUP BY ALL
"""

FRANCHISE_ROWS = f"""
SELECT * FROM pos_hub WHERE {_IS_VALID_TERRITORY} AND {integer("gbal_lcat_id_nu")} IN (
    SELECT gbal_lcat_id_nu FROM restaurant_owners WHERE ownership = 'FRANCHISE')
"""

_CODED_SALE_LINES = f"""
SELECT *, (SELECT max(item_code) FROM item_codes AS item
           WHERE item.terr_cd = owned.terr_cd
             AND item.sld_menu_itm_id = {integer("owned.sld_menu_itm_id")}) AS item_code
FROM owned WHERE {_IS_SALE}
"""

PARTNER_LAYOUT_EXPORT = f"""
WITH dictionary AS ({CODE_DICTIONARY_LOAD}),
owned AS ({FRANCHISE_ROWS}),
records AS (
    SELECT 'sales' AS layout, terr_cd, gbal_lcat_id_nu, pos_busn_dt, pos_ord_key_id,
           {_code_lookup_sql("AREA", "pos_area_typ_shrt_ds")} AS area_code,
           {_code_lookup_sql("DELIVERY", "pos_prd_dlvr_meth_cd")} AS delivery_code,
           {_NET_AMOUNT}::DOUBLE AS net_amount, pos_trn_strt_ts
    FROM owned AS sale WHERE {_IS_SALE_HEADER}
    UNION ALL BY NAME
    SELECT 'mix' AS layout, terr_cd, gbal_lcat_id_nu, pos_busn_dt,
           coalesce(item_code, sld_menu_itm_id) AS item,
           sum({integer("pos_itm_tot_qt")})::BIGINT AS quantity,
           sum({amount("pos_itm_net_tot_am")})::DOUBLE AS net_amount
    FROM ({_CODED_SALE_LINES}) GROUP BY ALL)
SELECT if(terr_cd = '902', 'separate', 'main') AS folder, layout, terr_cd, gbal_lcat_id_nu,
       nullif(pos_busn_dt, '') AS pos_busn_dt, nullif(pos_ord_key_id, '') AS pos_ord_key_id,
       area_code, delivery_code, nullif(item, '') AS item, quantity, net_amount,
       nullif(pos_trn_strt_ts, '') AS pos_trn_strt_ts
FROM records
"""

EXTRACT_JOB_DETAILS = f"""
WITH dictionary AS ({CODE_DICTIONARY_LOAD}),
owned AS ({FRANCHISE_ROWS}),
sale AS (SELECT * FROM owned WHERE {_IS_SALE_HEADER}),
timed AS (
    SELECT DISTINCT terr_cd, pos_ord_key_id FROM owned
    WHERE pos_ord_key_id IS NOT NULL AND {integer("tot_ord_tm_sc_qt")} >= 0),
coded AS ({_CODED_SALE_LINES}),
records(step_name, terr_cd, is_unmatched) AS (
    SELECT 'sales', terr_cd, {_code_lookup_sql("AREA", "pos_area_typ_shrt_ds")} IS NULL
        OR {_code_lookup_sql("DELIVERY", "pos_prd_dlvr_meth_cd")} IS NULL FROM sale
    UNION ALL
    SELECT 'service', terr_cd, NOT EXISTS (FROM sale WHERE sale.terr_cd = timed.terr_cd
        AND sale.pos_ord_key_id = timed.pos_ord_key_id) FROM timed
    UNION ALL
    SELECT 'joined', terr_cd, timed.terr_cd IS NULL
    FROM sale LEFT JOIN timed USING (terr_cd, pos_ord_key_id)
    UNION ALL
    SELECT 'mix', terr_cd, count(item_code) = 0 FROM coded
    GROUP BY terr_cd, gbal_lcat_id_nu, pos_busn_dt, coalesce(item_code, sld_menu_itm_id))
SELECT step_name, terr_cd, count(*) AS n_records, count(*) FILTER (is_unmatched) AS n_unmatched
FROM records GROUP BY ALL
"""

ORDER_RECONCILIATION = f"""
WITH latest AS (
    SELECT * FROM pos_hub
    WHERE {_IS_SALE} AND pos_ord_key_id IS NOT NULL AND pos_itm_line_seq_nu IS NOT NULL
    QUALIFY 1 = rank() OVER (PARTITION BY pos_ord_key_id, pos_itm_line_seq_nu
                             ORDER BY coalesce(last_updt_ts, last_isrt_ts) DESC NULLS LAST)),
lines AS (
    SELECT pos_ord_key_id, pos_itm_line_seq_nu, max({amount("pos_itm_net_tot_am")}) AS line_net,
           max({_NET_AMOUNT}) AS net, max({amount("pos_tot_grss_trn_am")}) AS gross,
           list_sum([{", ".join(f"max({amount(f't{n}_pos_tend_am')})" for n in "12345")}]) AS paid
    FROM latest GROUP BY 1, 2),
orders AS (SELECT pos_ord_key_id, count(*) AS n_lines, sum(line_net) AS total FROM lines GROUP BY 1)
SELECT pos_ord_key_id, n_lines, total::DOUBLE AS lines_net, net::DOUBLE AS order_net,
       gross::DOUBLE AS order_gross, paid::DOUBLE AS tendered,
       total = net AS lines_agree, paid = gross AS tenders_agree
FROM orders LEFT JOIN (FROM lines WHERE pos_itm_line_seq_nu = '1') USING (pos_ord_key_id)
"""

OFFER_PERFORMANCE = f"""
WITH uses AS (
    SELECT *,
           count(DISTINCT pos_busn_dt) OVER (
               PARTITION BY terr_cd, cust_offr_digl_offr_id, cust_id) AS n_days,
           EXISTS (FROM offer_list WHERE offer_list.terr_cd = pos_hub.terr_cd
               AND {integer("pos_rest_id")} = {integer("lgcy_lcl_rfr_def_cd")}
               AND pos_busn_dt IS NOT NULL
               AND (eff_strt_dt IS NULL OR eff_strt_dt <= pos_busn_dt)
               AND (eff_end_dt IS NULL OR pos_busn_dt <= eff_end_dt)) AS is_listed
    FROM pos_hub WHERE {_IS_SALE_HEADER} AND ord_digl_offr_appd_fl = '1')
SELECT terr_cd, cust_offr_digl_offr_id, count(*) AS n_sales, sum({_NET_AMOUNT})::DOUBLE AS net_amount,
       sum({amount("pos_prmo_disc_am")})::DOUBLE AS discount_amount,
       count(DISTINCT cust_id) AS n_customers,
       count(DISTINCT cust_id) FILTER (n_days > 1) AS n_returning,
       count(*) FILTER (NOT is_listed) AS n_unlisted
FROM uses GROUP BY ALL
"""

SERVICE_TIME_PERCENTILES = f"""
WITH orders AS (
    SELECT terr_cd, gbal_lcat_id_nu, max({_seconds("tot_ord_tm_sc_qt")}) AS seconds FROM pos_hub
    WHERE terr_cd || gbal_lcat_id_nu || pos_ord_key_id IS NOT NULL
    GROUP BY terr_cd, gbal_lcat_id_nu, pos_ord_key_id HAVING seconds IS NOT NULL),
territories AS (SELECT terr_cd, list_sort(list(seconds)) AS every FROM orders GROUP BY ALL),
restaurants AS (
    SELECT terr_cd, gbal_lcat_id_nu, list_sort(list(seconds)) AS own FROM orders GROUP BY ALL)
SELECT terr_cd, gbal_lcat_id_nu, len(own) AS n_orders,
       own[(50 * len(own) + 99) // 100] AS p50_seconds,
       own[(90 * len(own) + 99) // 100] AS p90_seconds,
       every[(50 * len(every) + 99) // 100] AS terr_p50_seconds,
       every[(90 * len(every) + 99) // 100] AS terr_p90_seconds,
       len(list_filter(own, lambda time: time > every[(90 * len(every) + 99) // 100])) AS n_slow
FROM restaurants JOIN territories USING (terr_cd)
"""

ITEM_AFFINITY = f"""
WITH sold AS (
    SELECT DISTINCT terr_cd, pos_ord_key_id, sld_menu_itm_id AS item FROM pos_hub
    WHERE {_IS_SALE} AND terr_cd || pos_ord_key_id || sld_menu_itm_id IS NOT NULL),
counted AS (
    SELECT *, count(*) OVER (PARTITION BY terr_cd, item) AS n,
           count(DISTINCT pos_ord_key_id) OVER (PARTITION BY terr_cd) AS n_baskets
    FROM sold),
pairs AS (
    SELECT terr_cd, a.item AS item_a, b.item AS item_b, count(*) AS n_both,
           a.n AS n_a, b.n AS n_b, a.n_baskets
    FROM counted AS a JOIN counted AS b USING (terr_cd, pos_ord_key_id)
    WHERE a.item < b.item GROUP BY ALL)
SELECT *, n_both * n_baskets / (n_a * n_b) AS lift FROM pairs
"""
