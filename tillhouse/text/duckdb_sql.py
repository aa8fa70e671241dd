"""DuckDB SQL equivalents of the text queries, used as reference results in tests."""

from tillhouse.functions.duckdb_sql import words

_LINES = """(
    SELECT doc_id, generate_subscripts(lines, 1)::INT AS line_no, unnest(lines) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS lines FROM documents))"""

WORD_COUNT = f"""
SELECT word, count(*) AS n_times FROM (SELECT unnest({words("line")}) AS word FROM {_LINES})
GROUP BY word
"""

WORD_COUNT_STOP_WORDS = f"""
SELECT * FROM ({WORD_COUNT}) WHERE word NOT IN (
    SELECT unnest({words("line")}) FROM lookup_lines WHERE file_name = 'stop_words.txt')
"""

FREQUENT_WORD_CHARACTERS = f"""
SELECT char_text, count(*) AS n_times
FROM (SELECT substring(word, unnest(range(1, length(word) + 1)), 1) AS char_text
      FROM ({WORD_COUNT}) WHERE n_times >= 2)
GROUP BY char_text
"""

LINE_TOKENS = f"""
SELECT doc_id, line_no, generate_subscripts(tokens, 1)::INT AS word_no, unnest(tokens) AS word,
       len(tokens)::INT AS line_words
FROM (SELECT doc_id, line_no, {words("line")} AS tokens FROM {_LINES})
"""

LINE_KEYWORD_FILTER = f"""
SELECT 'either' AS selection, * FROM {_LINES} WHERE line LIKE '%with%' OR line LIKE '%que%'
UNION ALL
SELECT 'without', * FROM {_LINES} WHERE line NOT LIKE '%the%'
"""

FILE_CONCATENATION = f"""
SELECT file_path, string_agg(line, '' ORDER BY line_no) AS joined_text, count(*) AS n_lines,
       length(joined_text) AS n_chars, sum(len({words("line")}))::BIGINT AS n_words
FROM feed_lines GROUP BY file_path
"""
