"""Derive calendar fields and time partition keys from event timestamps."""

from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, dayofmonth, hour, minute, month, trim, year

from tillhouse.functions import times
from tillhouse.functions.json_values import as_scalar_text
from tillhouse.operators.placement import repartition_small_input
from tillhouse.sources.events import Events
from tillhouse.sources.layouts import with_json_fields
from tillhouse.sources.lines import Feed

FEED = Feed("event_json")
EventLines = Annotated[DataFrame, FEED]


def event_time_fields(events: EventLines, view: str = "event_times") -> DataFrame:
    """Extract each JSON event's year, month, day, hour and minute, and register temp view `view`.

    Lines that are not JSON objects or have an invalid timestamp are kept, with null fields.
    """
    fields = col("fields")
    event_ts = col("moment")
    parsed = (
        with_json_fields(
            events.filter(trim("line") != ""), col("line"), ["event", "timestamp"]
        )
        .withColumn("event_time", as_scalar_text(fields["timestamp"]))
        .withColumn("moment", times.parse_timestamp(col("event_time")))
        .select(
            "file_path",
            "line_no",
            as_scalar_text(fields["event"]).alias("event_name"),
            "event_time",
            year(event_ts).alias("event_year"),
            month(event_ts).alias("event_month"),
            dayofmonth(event_ts).alias("event_day"),
            hour(event_ts).alias("event_hour"),
            minute(event_ts).alias("event_minute"),
        )
    )
    parsed.createOrReplaceTempView(view)
    return parsed


def time_folder_keys(events: Events) -> DataFrame:
    """Return minute, hour, day and month partition keys at and around each event's timestamp."""
    event_ts = col("ts")
    return repartition_small_input(events).select(
        "event_id",
        times.run_stamp(event_ts).alias("run_stamp"),
        times.minute_folder(event_ts).alias("minute_folder"),
        times.hour_folder(event_ts).alias("hour_folder"),
        times.date_folder(event_ts).alias("date_folder"),
        times.hour_folder(times.add_hours(event_ts, -1)).alias("prev_hour_folder"),
        times.hour_folder(times.add_hours(event_ts, 1)).alias("next_hour_folder"),
        times.hour_folder(times.add_hours(event_ts, -48)).alias("two_days_ago_folder"),
        times.date_folder(event_ts, days_back=1).alias("prev_date_folder"),
        times.format_month_folder(event_ts, months_back=1).alias("prev_month_folder"),
        times.day_name(event_ts).alias("day_name"),
        times.week_of_month(event_ts).alias("week_of_month"),
    )
