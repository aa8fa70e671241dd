"""DuckDB SQL equivalents of the transfer queries, used as reference results in tests."""

from tillhouse.functions.duckdb_sql import to_single_line

_PERSON_BASE_LINES = "feed_lines WHERE feed = 'person_base'"

OBJECT_FILE_ROUND_TRIP = "SELECT * FROM shop_products"

SEQUENCE_FILE_ROUND_TRIP = f"""
SELECT 'keyed' AS file_form, split_part(line, ',', 1) AS record_key,
       split_part(line, ',', 2) AS record_value
FROM {_PERSON_BASE_LINES} AND contains(line, ',')
UNION ALL
SELECT 'keyless', NULL, line FROM {_PERSON_BASE_LINES}
"""

KEY_VALUE_TEXT_EXPORT = f"""
SELECT field[1] || chr(9) || field[2] || field[1] AS line
FROM (SELECT string_split({to_single_line("line")}, ',') AS field FROM {_PERSON_BASE_LINES}) WHERE len(field) > 1
"""

MANAGED_TABLE_APPEND = """
SELECT left(order_date, 7) AS order_month, count(*) AS n_by_name, count(*) AS n_by_files
FROM shop_orders GROUP BY ALL
"""
