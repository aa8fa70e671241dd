"""The account events table, used as the source for reports and time-partitioned outputs."""

from typing import Annotated

from pyspark.sql import DataFrame

from tillhouse.sources.tables import Table

EVENTS = Table(
    "events",
    "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double, "
    "props string",
)

Events = Annotated[DataFrame, EVENTS]
