"""DuckDB SQL equivalents of the feed queries, used as reference implementations in tests."""

from tillhouse.functions.duckdb_sql import (
    amount,
    integer,
    json_object,
    json_scalar,
    number,
)


def _split_feed_lines(feed: str, delimiter: str = "','") -> str:
    """Return a subquery that splits each line of a feed into the list column `f`."""
    return f"(SELECT *, string_split(line, {delimiter}) AS f FROM feed_lines WHERE feed = '{feed}')"


_CARS = f"""(
    SELECT f[1] AS make, {integer("f[7]")} AS weight, f[10] AS origin
    FROM {_split_feed_lines("cars", "chr(9)")}
    WHERE len(f) = 10 AND {number("f[8]")} IS NOT NULL
      AND {" AND ".join(integer(f"f[{i}]") + " IS NOT NULL" for i in (4, 5, 6, 7, 9))})"""

CARS_BY_ORIGIN = f"SELECT origin, count(*) AS n_cars FROM {_CARS} GROUP BY origin"

AMERICAN_MAKE_WEIGHTS = f"""
SELECT make, count(*) AS n_cars, sum(weight)::BIGINT AS weight_sum,
       weight_sum // n_cars AS avg_weight
FROM {_CARS} WHERE origin = 'American' GROUP BY make
"""

_PEOPLE = f"""(
    SELECT file_path, line_no, f[1] AS first_name, f[2] AS last_name, {integer("f[3]")} AS age
    FROM {_split_feed_lines("people")} WHERE len(f) = 3 AND age IS NOT NULL)"""

PEOPLE_AGE_SUMS = f"""
SELECT first_name, last_name, sum(age)::BIGINT AS age_sum, count(*) AS n_people,
       count(*) FILTER (age > 25) AS n_over_25
FROM {_PEOPLE} GROUP BY ALL
"""

TEENAGER_LISTING = f"""
SELECT file_path, line_no, first_name, age, 'Name: ' || first_name AS name_label
FROM {_PEOPLE} WHERE age >= 13 AND age <= 19
"""

AGE_HISTOGRAM = f"""
SELECT first_name, bucket_no::INT AS bucket_no, count(*) FILTER (age // 10 = bucket_no) AS n_people
FROM (SELECT *, unnest(range(10)) AS bucket_no FROM {_PEOPLE} WHERE age BETWEEN 0 AND 99)
GROUP BY ALL
"""

_PERSON_LINES = f"""(
    SELECT *, {integer("split_part(line, ',', 1)")} AS person_id, feed = 'person_delta' AS is_delta
    FROM feed_lines WHERE feed IN ('person_base', 'person_delta'))"""
_LATEST_FIRST_ORDER = "drop_date DESC, file_path DESC, line_no DESC"

PERSON_BASE_DELTA_UPSERT = f"""
SELECT person_id, line, feed FROM {_PERSON_LINES} WHERE person_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY is_delta DESC, {_LATEST_FIRST_ORDER}) = 1
"""

COMMON_KEY_LISTS = f"""
SELECT person_id, string_agg(name, ',' ORDER BY name) FILTER (NOT is_delta) AS base_names,
       string_agg(name, ',' ORDER BY name) FILTER (is_delta) AS delta_names
FROM (SELECT *, trim(split_part(line, ',', 2), ' ') AS name FROM {_PERSON_LINES})
WHERE person_id IS NOT NULL GROUP BY person_id HAVING count(DISTINCT feed) = 2
"""

PERSON_INCREMENTAL_MERGE = f"""
WITH lines AS {_PERSON_LINES},
applied AS (
    SELECT person_id, line, drop_date FROM lines WHERE is_delta AND person_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY person_id, drop_date ORDER BY {_LATEST_FIRST_ORDER}) = 1),
compared AS (
    SELECT *, (SELECT line FROM lines
               WHERE lines.person_id = applied.person_id
                 AND (NOT is_delta OR lines.drop_date < applied.drop_date)
               ORDER BY is_delta DESC, {_LATEST_FIRST_ORDER} LIMIT 1) AS earlier
    FROM applied),
days AS (
    SELECT drop_date, count(*) FILTER (person_id IS NULL) AS n_rejected
    FROM lines WHERE is_delta GROUP BY drop_date),
sized AS (
    SELECT *, (SELECT count(DISTINCT person_id) FROM lines
               WHERE NOT is_delta OR lines.drop_date <= days.drop_date) AS n_persons
    FROM days)
SELECT drop_date, count(person_id) FILTER (earlier IS NULL) AS n_inserted,
       count(*) FILTER (earlier <> line) AS n_updated,
       count(*) FILTER (earlier = line) AS n_unchanged, n_rejected, n_persons
FROM sized LEFT JOIN compared USING (drop_date) GROUP BY ALL
"""


def _build_person_outcomes_sql(source: str, key_cols: str, json_col: str) -> str:
    address_fields = ["line1", "line2", "city", "state", "zip"]
    paths = ["$.first", "$.last", *(f"$.address.{name}" for name in address_fields)]
    type_exprs = ", ".join(f"json_type(doc, '{path}')" for path in paths)
    value_exprs = ", ".join(
        f"coalesce(json_extract_string(doc, '{path}'), 'null')" for path in paths
    )
    record_format = "Person(first=%s, last=%s, address=Address(line1=%s, line2=%s, city=%s, state=%s, zip=%s))"
    return f"""
    WITH checked AS (
        SELECT *, coalesce(
            list_has_all(['first', 'last', 'address'], json_keys(doc))
            AND coalesce(json_type(doc, '$.address'), 'NULL') IN ('NULL', 'OBJECT')
            AND list_has_all({address_fields}, coalesce(json_keys(doc, '$.address'), []))
            AND NOT list_has_any([{type_exprs}], ['OBJECT', 'ARRAY']), false) AS good
        FROM (SELECT *, {json_object(json_col)} AS doc FROM {source}))
    SELECT {key_cols}, if(good, 'kept', 'bad') AS outcome,
           if(good, printf('{record_format}', {value_exprs}), NULL) AS record_text
    FROM checked WHERE NOT good OR json_extract_string(doc, '$.address.city') = 'mumbai'
    """


PERSON_DOCUMENT_INGEST = _build_person_outcomes_sql("person_docs", "file_path", "body")

PERSON_JSON_LINES_INGEST = _build_person_outcomes_sql(
    "feed_lines WHERE feed = 'person_json'", "file_path, line_no", "line"
)

PERSON_ADDRESS_FLATTEN = f"""
SELECT file_path, {json_scalar("doc", "$.first")} AS first_name,
       {json_scalar("doc", "$.last")} AS last_name, {json_scalar("doc", "$.address.city")} AS city,
       {json_scalar("doc", "$.address.line1")} AS line1,
       {json_scalar("doc", "$.address.state")} AS state_code,
       {json_scalar("doc", "$.address.zip")} AS zip
FROM (SELECT file_path, {json_object("replace(body, chr(10), '')")} AS doc FROM person_docs)
"""

_PAYMENT_LINES = f"""(
    SELECT file_path, line_no, {integer("f[1]")} AS transaction_id,
           {integer("f[2]")} AS customer_id, {integer("f[3]")} AS item_id,
           if(len(f) = 4, {amount("f[4]")}, NULL) AS amount
    FROM {_split_feed_lines("payments")} WHERE line_no > 1 AND line <> '')"""


def _split_quoted_fields(delimiter: str) -> str:
    """Return a SQL expression that splits a line into fields, which may be double-quoted."""
    pattern = f'("(?:[^"]|"")*"|[^{delimiter}]*)[{delimiter}]'
    return f"""list_transform(
        regexp_extract_all(line || '{delimiter}', '{pattern}', 1),
        lambda x: if(x LIKE '"%"', replace(x[2:-2], '""', '"'), x))"""


PAYMENTS_CSV_TO_PARQUET = f"""
SELECT nullif(f[1], '') AS transaction_id, nullif(f[2], '') AS customer_id,
       nullif(f[3], '') AS item_id, nullif(f[4], '') AS amount_paid
FROM (SELECT {_split_quoted_fields(",")} AS f FROM feed_lines
      WHERE feed = 'payments' AND line_no > 1 AND trim(line, ' ') <> '')
"""

PAYMENT_AMOUNT_SUMMARY = f"""
SELECT count(amount) AS n_payments, sum(amount)::DOUBLE AS total_amount, avg(amount) AS avg_amount,
       min(amount)::DOUBLE AS min_amount, max(amount)::DOUBLE AS max_amount,
       count(*) FILTER (amount IS NULL) AS n_rejected
FROM {_PAYMENT_LINES}
"""

CUSTOMER_PAYMENT_BUCKETS = f"""
WITH customers AS (
    SELECT customer_id, if(customer_id >= 2, 1, 0) AS bucket_no, count(*) AS n_payments,
           string_agg((amount * 100)::BIGINT, ',' ORDER BY amount) AS amounts_cents
    FROM {_PAYMENT_LINES} WHERE amount IS NOT NULL GROUP BY customer_id)
SELECT *, count(*) OVER (PARTITION BY bucket_no) AS bucket_customers FROM customers
"""

CUSTOMER_POINT_LOOKUP = f"""
SELECT file_path, line_no, transaction_id, item_id, amount::DOUBLE AS amount
FROM {_PAYMENT_LINES} WHERE amount IS NOT NULL AND customer_id = 1
"""

PAYMENTS_JSON_REPORT = f"""
WITH typed AS (
    SELECT file_path, line_no,
           if(json_type(doc, '$.customerId') IN ('BIGINT', 'UBIGINT'),
              try_cast(doc ->> 'customerId' AS BIGINT), NULL) AS customer_id,
           if(json_type(doc, '$.itemName') = 'VARCHAR', doc ->> 'itemName', NULL) AS item_name,
           if(json_type(doc, '$.amountPaid') IN ('BIGINT', 'UBIGINT', 'DOUBLE'),
              try_cast(doc ->> 'amountPaid' AS DECIMAL(38,12)), NULL) AS paid
    FROM (SELECT *, {json_object("line")} AS doc FROM feed_lines WHERE feed = 'payments_json')
    WHERE doc IS NOT NULL)
SELECT row_number() OVER (ORDER BY item_name NULLS FIRST, file_path, line_no) AS sort_pos,
       customer_id, item_name, (sum(paid) OVER ())::DOUBLE AS total_paid
FROM typed
"""

PRODUCT_FILE_INGEST = f"""
WITH checked AS (
    SELECT file_path, line_no,
           len(f) = 6 AND {integer("f[1]")} IS NOT NULL AND {integer("f[2]")} IS NOT NULL
               AND {amount("f[5]")} IS NOT NULL AS accepted,
           if(accepted, f, NULL) AS kept
    FROM {_split_feed_lines("products")} WHERE line <> '')
SELECT file_path, line_no, accepted, {integer("kept[1]")} AS product_id,
       {integer("kept[2]")} AS category_id, kept[3] AS product_name,
       kept[4] AS product_description, {amount("kept[5]")}::DOUBLE AS price, kept[6] AS image_url
FROM checked
"""

STAFF_ROWS = f"""
SELECT {integer("f[1]")} AS empid, f[2] AS emp_name, f[3] AS dept, {integer("f[4]")} AS salary,
       {integer("f[5]")} AS projects, drop_date, file_path, line_no
FROM {_split_feed_lines("staff", "'|'")}
WHERE line_no > 1 AND empid IS NOT NULL AND salary IS NOT NULL AND projects IS NOT NULL
"""

STAFF_SALARY_ROLLUP = f"""
SELECT *, max(max_salary) OVER (PARTITION BY empid) AS employee_max_salary,
       max(max_salary) OVER () AS overall_max_salary
FROM (SELECT empid, emp_name, dept, sum(salary)::BIGINT AS salary_sum,
             sum(projects)::BIGINT AS project_sum, max(salary) AS max_salary
      FROM ({STAFF_ROWS}) GROUP BY ALL)
"""

STAFF_MESSAGE_PUBLISH = f"""
SELECT 'staff' AS topic, empid || '|' || emp_name || '|' || salary AS payload FROM ({STAFF_ROWS})
"""

_QUOTES = f"""(
    SELECT f[1] AS symbol, f[2] AS quote_date, {amount("f[4]")} AS closing,
           {integer("f[7]")} AS volume
    FROM {_split_feed_lines("quotes")} WHERE line_no > 1 AND len(f) = 7)"""

STOCK_MAX_CLOSE = f"""
SELECT symbol, max(closing)::DOUBLE AS max_close FROM {_QUOTES} WHERE closing IS NOT NULL
GROUP BY symbol
"""

STOCK_SECTOR_VOLUMES = f"""
SELECT symbol, nullif(company[7], '') AS sector, quote_date, volume
FROM {_QUOTES}
JOIN (SELECT {_split_quoted_fields("|")} AS company FROM lookup_lines
      WHERE file_name = 'companies.psv' AND line_no > 1) ON company[1] = symbol
WHERE len(company) >= 7 AND symbol <> '' AND volume > 1000
"""

BLOCKLIST_SPLIT = f"""
SELECT file_path, line_no, f[1] AS username, f[2] AS email,
       f[:2] IN (SELECT string_split(line, ',')[:2] FROM lookup_lines
                 WHERE file_name = 'blocked_users.csv') AS is_blocked
FROM {_split_feed_lines("signups")} WHERE len(f) >= 2
"""

EPOCH_TO_DATE_TEXT = f"""
SELECT file_path, line_no,
       if(regexp_full_match(f[3], ' *-?[0-9]{{1,10}} *'), {integer("f[3]")}, NULL) AS epoch_seconds,
       strftime(epoch_ms(epoch_seconds * 1000), '%-m/%-d/%y %-I:%M %p') AS date_text
FROM {_split_feed_lines("signups")} WHERE line <> ''
"""

EVENT_TIME_FIELDS = f"""
WITH texts AS (
    SELECT file_path, line_no, {json_scalar("doc", "$.event")} AS event_name,
           {json_scalar("doc", "$.timestamp")} AS event_time
    FROM (SELECT *, {json_object("line")} AS doc FROM feed_lines
          WHERE feed = 'event_json' AND trim(line, ' ') <> '')),
timed AS (
    SELECT *, try_strptime(event_time, '%Y-%m-%d %H:%M:%S') AS guess,
           if(strftime(guess, '%Y-%m-%d %H:%M:%S') = event_time, guess, NULL) AS moment
    FROM texts)
SELECT file_path, line_no, event_name, event_time, year(moment)::INT AS event_year,
       month(moment)::INT AS event_month, day(moment)::INT AS event_day,
       hour(moment)::INT AS event_hour, minute(moment)::INT AS event_minute
FROM timed
"""

TIME_FOLDER_KEYS = """
SELECT event_id, strftime(ts, '%d-%m-%Y-%H-%M-%S') AS run_stamp,
       strftime(ts, '%Y-%m-%d-%H-%M') AS minute_folder, strftime(ts, '%Y-%m-%d-%H') AS hour_folder,
       strftime(ts, '%Y-%m-%d') AS date_folder,
       strftime(ts - INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS prev_hour_folder,
       strftime(ts + INTERVAL 1 HOUR, '%Y-%m-%d-%H') AS next_hour_folder,
       strftime(ts - INTERVAL 48 HOUR, '%Y-%m-%d-%H') AS two_days_ago_folder,
       strftime(ts - INTERVAL 1 DAY, '%Y-%m-%d') AS prev_date_folder,
       strftime(ts - INTERVAL 1 MONTH, '%Y-%m') AS prev_month_folder,
       upper(dayname(ts)) AS day_name,
       strftime(ts, '%U')::INT - strftime(date_trunc('month', ts), '%U')::INT + 1 AS week_of_month
FROM events
"""

STOCK_PRICE_BARS = f"""
WITH quotes AS (
    SELECT f[1] AS symbol, try_strptime(trim(f[2], ' '), '%d-%b-%Y') AS day,
           {amount("f[3]")} AS opened, {amount("f[4]")} AS closed, {amount("f[5]")} AS high,
           {amount("f[6]")} AS low, {integer("f[7]")} AS volume,
           (day, drop_date, file_path, line_no) AS place
    FROM {_split_feed_lines("quotes")}
    WHERE line_no > 1 AND len(f) = 7 AND regexp_full_match(f[7], ' *[0-9]{{1,12}} *')
      AND opened + closed + high + low IS NOT NULL
      AND year(day) >= 1900 AND strftime(day, '%d-%b-%Y') = trim(f[2], ' '))
SELECT symbol, period, first(opened ORDER BY place)::DOUBLE AS open_price,
       last(closed ORDER BY place)::DOUBLE AS close_price, max(high)::DOUBLE AS high_price,
       min(low)::DOUBLE AS low_price, count(*) AS n_quotes, sum(volume)::BIGINT AS total_volume,
       sum((closed * 100)::HUGEINT * volume) / nullif(total_volume * 100, 0) AS avg_close
FROM (SELECT *, unnest([strftime(day, '%Y-%m'), strftime(day, '%Y'), 'all']) AS period FROM quotes)
GROUP BY symbol, period
"""
