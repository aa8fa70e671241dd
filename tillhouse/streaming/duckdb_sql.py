"""DuckDB reference queries that compute the streaming jobs' expected final results for tests."""

from tillhouse.functions.duckdb_sql import ascii_upper, integer, to_single_line, words


def _time_bucket_sql(timestamp: str, seconds: int) -> str:
    return (
        f"time_bucket(INTERVAL {seconds} SECOND, {timestamp}, TIMESTAMP '1970-01-01')"
    )


def _window_counts_sql(tokens: str, name: str, length: int, slide: int) -> str:
    """Build SQL that counts tokens per window by exploding each into all windows containing it."""
    window_offset = f"to_seconds(unnest(range(0, {length}, {slide})))"
    return f"""
    SELECT window_start, {name}, count(*) AS n_times
    FROM (SELECT {_time_bucket_sql("sent_ts", slide)} - {window_offset} AS window_start, {name}
          FROM {tokens} WHERE sent_ts IS NOT NULL)
    GROUP BY ALL
    """


_WORDS = f"""(
    SELECT *, unnest({words("payload")}) AS word FROM topic_messages WHERE topic = 'words')"""

WORD_COUNT = _window_counts_sql(_WORDS, "word", 10, 10)
SLIDING_WORD_COUNT = _window_counts_sql(_WORDS, "word", 30, 10)
LONG_WINDOW_WORD_COUNT = _window_counts_sql(_WORDS, "word", 600, 2)

CLOSED_WINDOW_WORD_COUNT = f"""
WITH timed AS (
    SELECT *, {_time_bucket_sql("sent_ts", 10)} AS window_start, window_start + INTERVAL 1810 SECOND AS closes
    FROM {_WORDS} WHERE sent_ts IS NOT NULL)
SELECT window_start, word, count(*) AS n_times, count(*) FILTER (arrived_ts >= closes) AS n_late,
       closes <= (SELECT max(arrived_ts) FROM timed) AS is_final
FROM timed GROUP BY window_start, closes, word
"""

WEBLOG_TRAFFIC = rf"""
WITH parsed AS (
    SELECT sent_ts, regexp_extract(
        payload, '^([^ ]+) [^ ]+ [^ ]+ \[[^\]]+\] "[^"]+" ([0-9]{{3}}) ([0-9]{{1,12}}|-)(?: |$)',
        ['client', 'status', 'size']) AS part
    FROM topic_messages WHERE topic = 'weblog' AND sent_ts IS NOT NULL)
SELECT {_time_bucket_sql("sent_ts", 60)} AS minute_start, part.status::INTEGER AS status,
       count(*) AS n_requests, sum(coalesce(try_cast(part.size AS BIGINT), 0))::BIGINT AS n_bytes,
       count(DISTINCT part.client) AS n_clients
FROM parsed WHERE part.client <> '' GROUP BY ALL
"""

RUNNING_WORD_TOTALS = f"SELECT word, count(*) AS n_times FROM {_WORDS} GROUP BY word"

STATIC_COUNT_JOIN = f"""
WITH baseline AS (
    SELECT word, count(*) AS n_baseline
    FROM (SELECT unnest({words("line")}) AS word FROM lookup_lines
          WHERE file_name = 'baseline_text.txt')
    GROUP BY word)
SELECT window_start, word, n_times AS n_stream, n_baseline, n_times + n_baseline AS n_total
FROM ({WORD_COUNT}) JOIN baseline USING (word)
"""

_HASHTAGS = """(
    SELECT * FROM (SELECT sent_ts, unnest(string_split(payload, ' ')) AS hashtag
                   FROM topic_messages WHERE topic = 'statuses')
    WHERE hashtag LIKE '#%')"""

POPULAR_HASHTAGS = " UNION ALL ".join(
    f"""(SELECT {length} AS window_seconds, window_start,
                row_number() OVER (PARTITION BY window_start ORDER BY n_times DESC, hashtag)::INT
                    AS place,
                hashtag, n_times, count(*) OVER (PARTITION BY window_start) AS n_hashtags
         FROM ({_window_counts_sql(_HASHTAGS, "hashtag", length, 2)}) QUALIFY place <= 10)"""
    for length in (60, 10)
)

KEYWORD_STATUSES = f"""
SELECT partition_no, offset_no, sent_ts, payload FROM topic_messages
WHERE topic = 'statuses'
  AND regexp_matches(' ' || {ascii_upper("payload")} || ' ', ' (COUPON|QUEUE) ')
"""

ERROR_LINES = """
SELECT partition_no, offset_no, sent_ts, payload FROM topic_messages
WHERE topic = 'weblog' AND payload LIKE '%error%'
"""

TOPIC_RELAY = """
SELECT partition_no, offset_no, 'test' AS topic, 'Message from spark to kafka' || payload AS payload
FROM topic_messages AS sent WHERE sent.topic = 'staff' AND sent.payload IS NOT NULL
"""

ARCHIVE_TO_FILES = f"""
SELECT topic, {to_single_line("payload")} AS line, count(*) AS n_copies
FROM topic_messages WHERE payload IS NOT NULL GROUP BY ALL
"""

IDLE_INTERVALS = f"""
WITH busy AS (
    SELECT topic, {_time_bucket_sql("arrived_ts", 5)} AS interval_start, count(*) AS n,
           first(payload ORDER BY arrived_ts, partition_no, offset_no) AS first_payload
    FROM topic_messages GROUP BY ALL),
intervals AS (
    SELECT topic,
           unnest(generate_series(min(interval_start), max(interval_start), INTERVAL 5 SECOND))
               AS interval_start
    FROM busy GROUP BY topic)
SELECT topic, interval_start, coalesce(n, 0) AS n_messages, n IS NULL AS is_idle, first_payload
FROM intervals LEFT JOIN busy USING (topic, interval_start)
"""

STAFF_UPSERT = f"""
SELECT {integer("f[1]")} AS empid, f[2] AS emp_name, {integer("f[3]")} AS salary
FROM (SELECT *, string_split(payload, '|') AS f FROM topic_messages WHERE topic = 'staff')
WHERE empid IS NOT NULL AND salary IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY empid ORDER BY arrived_ts DESC, partition_no DESC, offset_no DESC)
"""

PAY_HISTORIES = f"""
WITH messages AS (
    SELECT {integer("f[1]")} AS empid, f[2] AS name, {integer("f[3]")} AS pay, arrived_ts,
           (arrived_ts, partition_no, offset_no) AS place
    FROM (SELECT *, string_split(payload, '|') AS f FROM topic_messages WHERE topic = 'staff')
    WHERE empid IS NOT NULL AND pay IS NOT NULL)
SELECT empid, min(arrived_ts) AS first_ts, max(arrived_ts) AS last_ts,
       last(name ORDER BY place) AS emp_name, first(pay ORDER BY place) AS first_salary,
       last(pay ORDER BY place) AS salary, count(*) AS n_messages,
       count(*) FILTER (step <> 0) AS n_changes,
       greatest(max(step), 0) AS largest_raise, greatest(max(-step), 0) AS largest_cut
FROM (SELECT *, pay - lag(pay) OVER (PARTITION BY empid ORDER BY place) AS step FROM messages)
GROUP BY empid
"""

FAN_OUT = f"""
SELECT 'files' AS sink, line AS record_text, n_copies FROM ({ARCHIVE_TO_FILES})
WHERE topic = 'staff'
UNION ALL
SELECT 'table', empid || '|' || emp_name || '|' || salary, 1 FROM ({STAFF_UPSERT})
"""
