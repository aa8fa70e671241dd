import random
from datetime import datetime, timedelta
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql.functions import col, expr

from tests.support import make_df
from tillhouse.functions import json_values, text, times
from tillhouse.functions.numbers import AMOUNT, INTEGER, money
from tillhouse.sources.layouts import with_json_fields


def assert_function_outputs(spark, column_fn, sql_type, cases):
    """Assert that `column_fn` maps each input key in `cases` to its expected value."""
    input_df = make_df(spark, f"no int, x {sql_type}", enumerate(cases))
    results = dict(input_df.select("no", column_fn(col("x"))).collect())
    assert {value: results[i] for i, value in enumerate(cases)} == cases


def test_words_drops_only_trailing_empty_tokens(spark):
    cases = {
        "a  b ": ["a", "", "b"],
        " a": ["", "a"],
        "": [""],
        "  ": [],
        "a\tb\n": ["a\tb\n"],
    }
    assert_function_outputs(spark, text.words, "string", cases | {None: []})


def test_characters_splits_into_code_points(spark):
    cases = {
        "a\U0001f600\r": ["a", "\U0001f600", "\r"],
        "e\u0301": ["e", "\u0301"],
        "": [],
    }
    assert_function_outputs(spark, text.characters, "string", cases)


def test_ascii_upper_preserves_non_ascii_letters(spark):
    assert_function_outputs(spark, text.ascii_upper, "string", {"café ß": "CAFé ß"})


def test_integer_parsing_is_strict(spark):
    malformed = dict.fromkeys(
        ["+5", "1.0", "1e3", "5\n", "\t5", "\u0665", "9" * 19, "", None]
    )
    cases = {" 007 ": 7, "-0": 0, "9" * 18: 10**18 - 1}
    assert_function_outputs(spark, INTEGER.parse, "string", cases | malformed)


def test_amount_parsing_is_strict_and_exact(spark):
    cases = {" -3.5": Decimal("-3.50"), "7": Decimal("7.00")}
    malformed = dict.fromkeys(["1,50", "1.234", ".5", "5.", "NaN", "1" * 13])
    assert_function_outputs(spark, AMOUNT.parse, "string", cases | malformed)


def test_money_rounds_half_up_and_returns_null_for_non_finite_values(spark):
    cases = {1.005: Decimal("1.01"), -0.125: Decimal("-0.13"), float("inf"): None}
    assert_function_outputs(spark, money, "double", cases | {float("nan"): None})


def test_money_matches_rounded_float_repr_across_magnitudes(spark):
    rng = random.Random(0)
    values = [
        rng.randrange(-(10**digits), 10**digits) / 10**decimals
        for digits in range(1, 16)
        for decimals in range(5)
        for _ in range(20)
    ]
    cases = {
        x: Decimal(repr(x)).quantize(Decimal("0.01"), ROUND_HALF_UP)
        for x in [*values, 1e20]
    }
    assert_function_outputs(spark, money, "double", cases)


def test_concat_delimited_preserves_null_positions(spark):
    df = make_df(spark, "`a.b` int, c string, d string", [(1, None, "")])
    assert df.select(text.concat_delimited(df.columns, "|")).first()[0] == "1|NULL|"


def test_epoch_to_date_text_is_callable_from_sql(spark):
    times.register_sql_functions(spark)
    cases = {
        "1709845559": "3/7/24 9:05 PM",
        " 0 ": "1/1/70 12:00 AM",
        "-1": "12/31/69 11:59 PM",
        "43200": "1/1/70 12:00 PM",
        "1710037800": "3/10/24 2:30 AM",
        "1710037800000": None,
        None: None,
    }
    assert_function_outputs(
        spark, lambda _: expr("epoch_to_date_text(x)"), "string", cases
    )


def test_duration_text_wraps_at_24_hours(spark):
    cases = {
        3_723_999: "01 hours, 02 mins, 03 seconds",
        90_000_000: "01 hours, 00 mins, 00 seconds",
        None: None,
    }
    assert_function_outputs(spark, times.duration_text, "bigint", cases)


def test_week_of_month_increments_on_sundays_after_day_one(spark):
    days = [datetime(2023, 12, 20) + timedelta(days=offset) for offset in range(400)]
    cases = {
        day: 1
        + sum(
            day.replace(day=day_no).isoweekday() == 7
            for day_no in range(2, day.day + 1)
        )
        for day in days
    }
    assert_function_outputs(spark, times.week_of_month, "timestamp_ntz", cases)


def test_previous_month_handles_year_boundaries_and_short_months(spark):
    cases = {datetime(2024, 1, 15): "2023-12", datetime(2024, 3, 31): "2024-02"}
    assert_function_outputs(
        spark, lambda ts: times.format_month_folder(ts, 1), "timestamp_ntz", cases
    )


def test_epoch_seconds_rounds_down_before_1970(spark):
    cases = {
        datetime(1969, 12, 31, 23, 59, 59, 500_000): -1,
        datetime(2100, 1, 1): 4_102_444_800,
    }
    assert_function_outputs(spark, times.epoch_seconds, "timestamp_ntz", cases)


def test_json_must_be_exactly_one_object(spark):
    # The malformed documents are synthetic test data.
    invalid = [
        '{"a":1} x',
        '{"a":1}{}',
        '{"a":1},2]',
        '{"a":1,}',
        "{'a':1}",
        '{"a":NaN}',
        '{"a":01}',
    ]
    invalid += ['{"a":1,"a":2}', '[{"a":1}]', '"{}"', "null", ""]
    valid = {
        ' {"a":1}\r\n': "1",
        '{"a":"x"}': "x",
        '{"a":[1]}': None,
        '{"a":null}': None,
    }
    input_df = make_df(
        spark, "text string", [(document,) for document in [*invalid, *valid]]
    )
    parsed_df = with_json_fields(input_df, col("text")).filter(
        col("fields").isNotNull()
    )
    values_df = parsed_df.select("text", json_values.as_scalar_text(col("fields")["a"]))
    assert dict(values_df.collect()) == valid
