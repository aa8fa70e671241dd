"""Incrementally upsert daily delta files into a persisted person table.

The table directory contains:

    current/   the latest line per person, in a batch table that is compacted periodically
    days/      the deduplicated lines and rejects of each day and of the base snapshot
    applied/   one commit marker per applied day, with that day's change counts

A day is committed once its marker is written, and every step before that is idempotent. A new
day is compared only with the current rows for the ids it contains. Earlier days are re-read only
when a day arrives out of order, receives additional files, or was interrupted.
"""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import bit_xor, col, desc, isnull, lag, lit, when, xxhash64

from tillhouse import folders
from tillhouse.feeds.snapshots import PERSON_LINE_LAYOUT, BaseLines, DeltaLines
from tillhouse.operators.placement import materialize
from tillhouse.operators.ranking import first_per_group
from tillhouse.sinks.batch_table import BatchTable, keep_latest_rule
from tillhouse.sinks.files import save, quarantine_records, store
from tillhouse.sources.lines import latest_delivery_order

# The base snapshot is stored under a sentinel date that sorts before every real day.
_BASE_DAY = date.min.isoformat()

_PERSON_COLUMNS = ["person_id", "line", "day"]
_DAY_SCHEMA = (
    "person_id bigint, line string, day string, "
    "file_path string, line_no bigint, drop_date date, reason string"
)
_OUTCOME_COLUMNS = ("n_inserted", "n_updated", "n_unchanged", "n_rejected")


def get_person_table(spark: SparkSession, table: str) -> BatchTable:
    """Return the table holding each person's current line and the `day` it was delivered."""
    merge_rule = keep_latest_rule(["person_id"], [desc("day")])
    schema = "person_id bigint, line string, day string"
    return BatchTable(spark, f"{table}/current", schema, merge_rule, compact_after=8)


@dataclass(frozen=True)
class _DeltaHistory:
    """Access to a table's daily partitions (named yyyy-MM-dd) and their commit markers."""

    spark: SparkSession
    table: str

    def days(self) -> list[str]:
        return folders.entries(self.spark, f"{self.table}/days")

    def folder(self, day: str) -> str:
        return f"{self.table}/days/{day}"

    def lines(self, days: list[str]) -> DataFrame:
        return self.spark.read.schema(_DAY_SCHEMA).parquet(*map(self.folder, days))

    def notes(self) -> dict[str, dict]:
        days = folders.entries(self.spark, f"{self.table}/applied")
        return {
            day: folders.read_metadata(self.spark, f"{self.table}/applied/{day}")
            for day in days
        }

    def write_note(self, day: str, metadata: dict) -> None:
        folders.write_note(self.spark, f"{self.table}/applied/{day}", metadata)


def apply_daily_deltas(
    base: BaseLines, delta: DeltaLines, table: str, rejects: str | None = None
) -> DataFrame:
    """Upsert the deltas into the table day by day and return the change counts per day.

    Days may arrive out of order, be replayed, or span several deliveries: the table and report
    always match applying all lines received so far in date order. Only the first call reads the
    base. Rejected lines go to one directory per day in `rejects`. The report covers the days in
    `delta`.
    """
    history = _DeltaHistory(base.sparkSession, table)
    commits = history.notes()
    existing_days = history.days()
    lines = delta.withColumn("day", col("drop_date").cast("string"))
    checksum_expr = bit_xor(xxhash64("file_path", "line_no", "line"))
    checksums = dict(lines.groupBy("day").agg(checksum_expr).collect())

    def get_applied_checksums(day: str) -> list[int]:
        return commits.get(day, {}).get("deliveries", [])

    new_days = [
        day
        for day, checksum in checksums.items()
        if checksum not in get_applied_checksums(day)
    ]
    lines = lines.filter(col("day").isin(new_days))
    if _BASE_DAY not in existing_days:
        new_days.append(_BASE_DAY)
        lines = lines.unionByName(base.withColumn("day", lit(_BASE_DAY)))
    if new_days:
        _store_days(history, lines, sorted(new_days))

    if pending := sorted(
        {*new_days, *(day for day in existing_days if day not in commits)}
    ):
        changes = _count_daily_changes(
            history, pending[0], max(existing_days, default="") < pending[0]
        )
        # Update later days' counts first, so an interruption leaves the day that changed them pending.
        for day in [*changes.keys() - pending, *pending]:
            if day in pending:
                _apply_daily_delta(history, day, rejects, changes[day]["n_rejected"])
            day_checksums = [
                *get_applied_checksums(day),
                *[checksums.get(day)] * (day in new_days),
            ]
            commits[day] = changes[day] | {"deliveries": day_checksums}
            history.write_note(day, commits[day])
    return _build_report(history.spark, commits, checksums)


def _store_days(history: _DeltaHistory, lines: DataFrame, days: list[str]) -> None:
    """Write each day's rejects and latest line per person, merged with the day's existing rows."""
    existing = history.lines([day for day in history.days() if day in days])
    lines = lines.unionByName(
        existing.drop("person_id", "reason"), allowMissingColumns=True
    )
    latest = first_per_group(
        PERSON_LINE_LAYOUT.parse(lines), ["day", "person_id"], latest_delivery_order()
    )
    rejected = PERSON_LINE_LAYOUT.rejected(lines).drop("feed").distinct()
    combined = latest.unionByName(rejected, allowMissingColumns=True).select(
        *existing.columns
    )
    # Partition by day in a single pass, so each write below scans only its own partition.
    path = folders.scratch_path(history.spark, "days")
    partitioned = store(
        combined.withColumn("folder", col("day")), path, partition_by=["folder"]
    )
    for day in days:
        save(
            partitioned.filter(col("folder") == day).drop("folder"), history.folder(day)
        )


def _count_daily_changes(
    history: _DeltaHistory, start_day: str, is_latest: bool
) -> dict[str, dict[str, int]]:
    """Count inserted, updated, unchanged and rejected rows per stored day from `start_day` on."""
    days = [day for day in history.days() if day >= start_day]
    lines = history.lines(days)
    persons = lines.dropna(subset="person_id").select(_PERSON_COLUMNS)
    if start_day != _BASE_DAY:
        affected_ids = materialize(persons.select("person_id"))

        def filter_to_affected_ids(df: DataFrame) -> DataFrame:
            return df.join(affected_ids, "person_id", "left_semi").select(
                _PERSON_COLUMNS
            )

        if is_latest:
            previous = get_person_table(history.spark, history.table).read(
                filter_to_affected_ids
            )
        else:
            previous = filter_to_affected_ids(
                history.lines([day for day in history.days() if day < start_day])
            )
        persons = persons.unionByName(previous)

    previous_line = lag("line").over(Window.partitionBy("person_id").orderBy("day"))
    change_type = (
        when(previous_line.isNull(), "n_inserted")
        .when(previous_line != col("line"), "n_updated")
        .otherwise("n_unchanged")
    )
    rejected = lines.filter(isnull("person_id")).select("day", lit("n_rejected"))
    outcomes = persons.select("day", change_type.alias("outcome")).union(rejected)
    counts = {
        row[:2]: row["count"]
        for row in outcomes.groupBy("day", "outcome").count().collect()
    }
    return {
        day: {name: counts.get((day, name), 0) for name in _OUTCOME_COLUMNS}
        for day in days
    }


def _apply_daily_delta(
    history: _DeltaHistory, day: str, rejects: str | None, n_rejected: int
) -> None:
    lines = history.lines([day])
    if rejects and n_rejected:
        rejected = lines.filter(isnull("person_id")).drop("person_id", "day")
        quarantine_records(
            rejected,
            f"{rejects}/day={'base' if day == _BASE_DAY else day}",
            "person lines",
        )
    persons = lines.dropna(subset="person_id").select(_PERSON_COLUMNS)
    get_person_table(history.spark, history.table).merge(persons)


def _build_report(
    spark: SparkSession, commits: dict[str, dict], days: dict[str, int]
) -> DataFrame:
    running_totals = accumulate(commits[day]["n_inserted"] for day in sorted(commits))
    rows = [
        (
            date.fromisoformat(day),
            *(commits[day][name] for name in _OUTCOME_COLUMNS),
            n_persons,
        )
        for day, n_persons in zip(sorted(commits), running_totals, strict=True)
        if day in days
    ]
    counts_ddl = ", ".join(
        f"{name} bigint" for name in (*_OUTCOME_COLUMNS, "n_persons")
    )
    return spark.createDataFrame(rows, f"drop_date date, {counts_ddl}")
