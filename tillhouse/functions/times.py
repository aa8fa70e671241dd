"""Column expressions for calendar fields, time-based directory names and durations.

Timestamps are `timestamp_ntz` values interpreted as UTC. No time of day is converted through the
session time zone, so results are the same on every cluster, even across DST transitions.
"""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import (
    add_months,
    array_position,
    ceil,
    concat,
    concat_ws,
    date_format,
    date_sub,
    dayofmonth,
    dayofweek,
    expr,
    floor,
    hour,
    lit,
    lpad,
    make_dt_interval,
    minute,
    pmod,
    second,
    substring,
    trunc,
    unix_date,
    unix_micros,
    upper,
    when,
)

SECONDS_PER_DAY = 86_400
_EPOCH_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MONTHS = "Jan Feb Mar Apr May Jun Jul Aug Sep Oct Nov Dec".split()

_SQL_FUNCTIONS = (
    r"""parse_epoch_seconds(text STRING) RETURNS BIGINT
    RETURN IF(text RLIKE r'\A *-?[0-9]{1,10} *\z', try_cast(trim(text) AS BIGINT), NULL)""",
    """short_date_time(moment TIMESTAMP_NTZ) RETURNS STRING
    RETURN concat(
        date_format(CAST(moment AS DATE), 'M/d/yy '),
        (hour(moment) + 11) % 12 + 1, ':', lpad(minute(moment), 2, '0'),
        IF(hour(moment) < 12, ' AM', ' PM'))""",
    f"""epoch_to_date_text(text STRING) RETURNS STRING
    RETURN short_date_time({_EPOCH_SQL} + parse_epoch_seconds(text) * INTERVAL 1 SECOND)""",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register `parse_epoch_seconds`, `short_date_time` and `epoch_to_date_text` as SQL UDFs.

    Spark inlines SQL UDFs into the calling query. For example, `epoch_to_date_text('1709845500')`
    returns '3/7/24 9:05 PM'.
    """
    for definition in _SQL_FUNCTIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")


def parse_timestamp(text: Column) -> Column:
    """Parse a timestamp in strict yyyy-MM-dd HH:mm:ss format, returning null if invalid."""
    pattern = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
    return when(text.rlike(pattern), text.try_cast("timestamp_ntz"))


def parse_day_month_year(text: Column) -> Column:
    """Parse a date in strict dd-MMM-yyyy format (e.g. 05-Mar-2021), returning null if invalid."""
    month = array_position(lit(_MONTHS), substring(text, 4, 3)).cast("string")
    iso_date = concat_ws("-", substring(text, 8, 4), month, substring(text, 1, 2))
    return when(
        text.rlike(r"\A[0-9]{2}-[A-Za-z]{3}-[0-9]{4}\z"), iso_date.try_cast("date")
    )


def epoch_seconds(moment: Column) -> Column:
    """Convert a timestamp to Unix epoch seconds, rounding down."""
    days = unix_date(moment.cast("date")).cast("bigint")
    return (
        days * SECONDS_PER_DAY
        + hour(moment) * 3600
        + minute(moment) * 60
        + second(moment)
    )


def from_epoch_seconds(seconds: Column) -> Column:
    return expr(_EPOCH_SQL) + seconds * expr("INTERVAL 1 SECOND")


def to_epoch_micros(moment: Column) -> Column:
    return ((moment - expr(_EPOCH_SQL)).cast("decimal(18,6)") * 1_000_000).cast(
        "bigint"
    )


def from_epoch_micros(micros: Column) -> Column:
    return expr(_EPOCH_SQL) + micros * expr("INTERVAL 1 MICROSECOND")


def to_utc_ntz(timestamp: Column) -> Column:
    """Convert a time-zone-aware `timestamp` to a `timestamp_ntz` in UTC."""
    return from_epoch_micros(unix_micros(timestamp))


def floor_to_multiple(seconds: Column, step: int) -> Column:
    """Round `seconds` down to a multiple of `step`."""
    return seconds - pmod(seconds, lit(step))


def add_hours(moment: Column, hours: int) -> Column:
    return moment + make_dt_interval(hours=lit(hours))


def _format_time_suffix(moment: Column, n_fields: int) -> Column:
    """Format the first `n_fields` fields of -HH-mm-ss."""
    fields = (hour(moment), minute(moment), second(moment))[:n_fields]
    return concat(*(concat(lit("-"), _pad_two_digits(field)) for field in fields))


def _pad_two_digits(number: Column) -> Column:
    return lpad(number.cast("string"), 2, "0")


def run_stamp(moment: Column) -> Column:
    """Format a timestamp as dd-MM-yyyy-HH-mm-ss."""
    return concat(
        date_format(moment.cast("date"), "dd-MM-yyyy"), _format_time_suffix(moment, 3)
    )


def minute_folder(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd-HH-mm."""
    return concat(date_folder(moment), _format_time_suffix(moment, 2))


def hour_folder(moment: Column) -> Column:
    """Format a timestamp as yyyy-MM-dd-HH."""
    return concat(date_folder(moment), _format_time_suffix(moment, 1))


def date_folder(moment: Column, days_back: int = 0) -> Column:
    """Subtract `days_back` days from a timestamp and format it as yyyy-MM-dd."""
    return date_sub(moment.cast("date"), days_back).cast("string")


def format_month_folder(moment: Column, months_back: int = 0) -> Column:
    """Subtract `months_back` months from a timestamp and format it as yyyy-MM."""
    return date_format(add_months(moment.cast("date"), -months_back), "yyyy-MM")


def day_name(moment: Column) -> Column:
    """Return the English weekday name in uppercase."""
    return upper(date_format(moment.cast("date"), "EEEE"))


def week_of_month(moment: Column) -> Column:
    """Return the week of the month. Weeks start on Sunday, and week 1 contains the first day."""
    day = moment.cast("date")
    first_day_offset = dayofweek(trunc(day, "month")) - 1
    return ceil((dayofmonth(day) + first_day_offset) / 7).cast("int")


def duration_text(milliseconds: Column) -> Column:
    """A duration as '01 hours, 02 mins, 03 seconds'. Like a clock, the hours wrap at 24."""
    seconds = floor(pmod(milliseconds, lit(SECONDS_PER_DAY * 1000)) / 1000)
    return concat(
        _pad_two_digits(floor(seconds / 3600)),
        lit(" hours, "),
        _pad_two_digits(floor(seconds / 60) % 60),
        lit(" mins, "),
        _pad_two_digits(seconds % 60),
        lit(" seconds"),
    )
