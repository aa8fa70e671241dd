"""Jobs for the user signup feed, whose lines are `username,email,epoch seconds`."""

from typing import Annotated

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, split_part

from tillhouse.functions.times import register_sql_functions
from tillhouse.operators.joins import join_lookup
from tillhouse.sinks.files import store
from tillhouse.sources.layouts import TEXT, LineLayout
from tillhouse.sources.lines import Feed, SideFile

FEED = Feed("signups")
BLOCK_LIST = SideFile("blocked_users.csv")
SignupLines = Annotated[DataFrame, FEED]
BlockListLines = Annotated[DataFrame, BLOCK_LIST]

USER_LAYOUT = LineLayout("user", {"username": TEXT, "email": TEXT}, surplus=True)


def split_by_block_list(
    signups: SignupLines, block_list: BlockListLines, output: str
) -> DataFrame:
    """Store admitted users in `output`/is_blocked=false and blocked ones in is_blocked=true.

    A user is blocked if one line of the list has both the same name and the same address.
    """
    join_keys = list(USER_LAYOUT.fields)
    blocked_df = (
        USER_LAYOUT.parse(block_list)
        .select(join_keys)
        .distinct()
        .withColumn("listed", lit(True))
    )
    flagged_df = join_lookup(
        USER_LAYOUT.parse(signups), blocked_df, join_keys, "left"
    ).select(
        "file_path",
        "line_no",
        *join_keys,
        col("listed").isNotNull().alias("is_blocked")
    )
    return store(flagged_df, output, partition_by=["is_blocked"])


def signup_dates(signups: SignupLines) -> DataFrame:
    """Return each signup's timestamp as epoch seconds and as a short date-time string.

    Uses the library's SQL functions. A timestamp that is missing or has too many digits to be in
    seconds, such as one in milliseconds, yields null.
    """
    register_sql_functions(signups.sparkSession)
    return (
        signups.filter(col("line") != "")
        .withColumn("epoch_text", split_part("line", lit(","), lit(3)))
        .selectExpr(
            "file_path",
            "line_no",
            "parse_epoch_seconds(epoch_text) AS epoch_seconds",
            "epoch_to_date_text(epoch_text) AS date_text",
        )
    )
