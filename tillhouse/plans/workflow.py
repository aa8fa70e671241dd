"""Checkpoint the steps of a multi-step job and track their status, duration and errors."""

import time
from collections.abc import Callable
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from tillhouse import folders
from tillhouse.sinks.files import save

_DETAILS_SCHEMA = """
    step string, status string, started timestamp, seconds double, n_rows bigint, n_files bigint,
    totals array<struct<key: string, n_records: bigint, n_unmatched: bigint>>,
    output string, error string
"""

# Aggregates a step's output to a few control total rows: `key`, `n_records` and `n_unmatched`.
ControlTotalsFunction = Callable[[DataFrame], DataFrame]


class StepFailed(RuntimeError):
    """Raised when a step fails and aborts the run. The message includes the step and its error."""


@dataclass(frozen=True)
class Run:
    """A single workflow run. Its folder stores the intermediate tables and job details."""

    spark: SparkSession
    folder: str

    @classmethod
    def start(
        cls, spark: SparkSession, work: str, run_id: str | None, settings: dict
    ) -> "Run":
        """Start a run under `work`, or resume an existing run with the same ID and settings."""
        folder = f"{work}/{run_id or folders.generate_unique_name()}"
        folders.pin_settings(spark, folder, settings)
        return cls(spark, folder)

    def step(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        totals: ControlTotalsFunction | None = None,
    ) -> DataFrame:
        """Write and return an intermediate table, reusing it if the step has already succeeded."""
        path = f"{self.folder}/{name}"
        if folders.exists(self.spark, self._note(name)):
            return self.spark.read.parquet(path)
        return self.deliver(name, build_df, path, totals)

    def deliver(
        self,
        name: str,
        build_df: Callable[[], DataFrame],
        path: str,
        totals: ControlTotalsFunction | None = None,
        file_format: str = "parquet",
        published_as: str | None = None,
        **options,
    ) -> DataFrame:
        """Write a step's output to `path`, record the attempt's status, and return the table.

        If `path` is a staging location, pass `published_as` to record the final path instead.
        """
        status_name = f"{name}-failed-{folders.generate_unique_name()}"
        start_time = time.monotonic()
        started_at = datetime.now(UTC).isoformat()
        details = {"step": name, "output": published_as or path, "started": started_at}
        try:
            df = build_df()
            n_rows = save(df, path, file_format, **options)
            written_df = self.spark.read.load(path, file_format, df.schema)
            if totals:
                details["totals"] = [
                    row.asDict() for row in totals(written_df).collect()
                ]
            n_files = len(written_df._jdf.inputFiles())
            details |= {"status": "succeeded", "n_rows": n_rows, "n_files": n_files}
            status_name = name
        except Exception as error:
            details |= {"status": "failed", "error": str(error)}
            raise StepFailed(
                f"step '{name}' of {self.folder} failed: {error}"
            ) from error
        finally:
            details["seconds"] = time.monotonic() - start_time
            folders.write_note(self.spark, self._note(status_name), details)
        return written_df

    def details(self) -> DataFrame:
        """Return one row per failed attempt and one for each step's latest successful attempt."""
        return self.spark.read.schema(_DETAILS_SCHEMA).json(f"{self.folder}/details")

    def _note(self, name: str) -> str:
        return f"{self.folder}/details/{name}.json"


def job_details(spark: SparkSession, work: str, run_id: str) -> DataFrame:
    """List a run's steps with their status, timing, row and file counts, and control totals."""
    return Run(spark, f"{work}/{run_id}").details().orderBy("started")
