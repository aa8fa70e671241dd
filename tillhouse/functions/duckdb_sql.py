"""DuckDB SQL equivalents of the column functions, used by the queries' `duckdb_sql` modules.

Those modules provide a reference implementation of each query in simple SQL, without regard to
scalability. The tests run both versions and compare the results. No job depends on them.
"""

import string


def integer(text: str) -> str:
    return _strict_cast(text, "-?[0-9]{1,18}", "BIGINT")


def amount(text: str) -> str:
    return _strict_cast(text, "-?[0-9]{1,12}([.][0-9]{1,2})?", "DECIMAL(14,2)")


def number(text: str) -> str:
    return _strict_cast(text, "-?[0-9]+([.][0-9]+)?", "DOUBLE")


def _strict_cast(text: str, pattern: str, sql_type: str) -> str:
    trimmed = f"trim({text}, ' ')"
    return f"if(regexp_full_match({trimmed}, '{pattern}'), try_cast({trimmed} AS {sql_type}), NULL)"


def to_money(value: str) -> str:
    return f"try_cast(CAST({value} AS VARCHAR) AS DECIMAL(38,2))"


def words(line: str) -> str:
    return f"if(regexp_full_match({line}, ' +'), [], string_split(rtrim({line}, ' '), ' '))"


def ascii_upper(text: str) -> str:
    return f"translate({text}, '{string.ascii_lowercase}', '{string.ascii_uppercase}')"


def to_single_line(text: str) -> str:
    return f"translate({text}, chr(13) || chr(10), '  ')"


def json_object(text: str) -> str:
    parsed = f"try_cast({text} AS JSON)"
    return f"CASE WHEN json_type({parsed}) = 'OBJECT' THEN {parsed} END"


def json_scalar(document: str, path: str) -> str:
    is_nested = f"json_type({document}, '{path}') IN ('OBJECT', 'ARRAY')"
    return f"if({is_nested}, NULL, json_extract_string({document}, '{path}'))"
