"""The run log: a single JSON object of aggregate counts, with no student-level data."""

from __future__ import annotations

import json
from collections.abc import Mapping
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.replies import read_logged_batches, total_usage
from earlybell.ingest.exports import Exports
from earlybell.quality.events import write_events
from earlybell.scoring.risk import count_levels, scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage import files
from earlybell.storage.workspace import resolve_output_folder

RUN_LOG = "run_log.json"

_FIELD_TYPE_OVERRIDES = {
    "run_timestamp": "timestamp",
    "errors_encountered": "array<string>",
}


@dataclass
class RunLog:
    """Run statistics, updated incrementally so that a failed run still reports its progress."""

    run_timestamp: str = field(
        default_factory=lambda: datetime.now(timezone.utc).isoformat()
    )
    students_processed: int = 0
    critical_count: int = 0
    high_count: int = 0
    medium_count: int = 0
    low_count: int = 0
    data_quality_warnings: int = 0
    duplicate_ids: int = 0
    api_calls_made: int = 0
    input_tokens: int = 0
    output_tokens: int = 0
    total_tokens: int = 0
    fallbacks_triggered: int = 0
    errors_encountered: list[str] = field(default_factory=list)

    def record_scores(self, scored: DataFrame) -> None:
        counts = count_levels(scored)
        self.students_processed = sum(counts.values())
        self.critical_count, self.high_count = counts["CRITICAL"], counts["HIGH"]
        self.medium_count, self.low_count = counts["MEDIUM"], counts["LOW"]

    def record_events(self, events: DataFrame) -> None:
        counts = events.agg(
            count("*"), count_if(col("event_type") == "duplicate_id")
        ).first()
        self.data_quality_warnings, self.duplicate_ids = counts

    def record_usage(self, usage: Mapping[str, int]) -> None:
        self.api_calls_made, self.fallbacks_triggered = (
            usage["api_calls"],
            usage["fallbacks"],
        )
        self.input_tokens, self.output_tokens = (
            usage["input_tokens"],
            usage["output_tokens"],
        )
        self.total_tokens = self.input_tokens + self.output_tokens

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the log without launching a Spark job, since Spark jobs may be failing."""
        files.replace_text(
            spark, f"{folder}/{RUN_LOG}", json.dumps(asdict(self), indent=2) + "\n"
        )


def read_run_log(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest run's log from an output directory as a single-row DataFrame."""
    schema = ", ".join(
        f"{name} {_FIELD_TYPE_OVERRIDES.get(name, 'bigint')}"
        for name in asdict(RunLog())
    )
    return spark.read.json(f"{folder}/{RUN_LOG}", schema, multiLine=True)


@job
def run_log(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the run log and data quality events, using the call log for API call and token counts."""
    log = RunLog()
    folder = resolve_output_folder(spark, output_dir)
    exports = Exports.from_tables(spark, data_dir)
    run_concurrently(
        spark,
        {
            "scores": lambda: log.record_scores(scored_students(exports, settings)),
            "events": lambda: log.record_events(write_events(exports, folder)),
            "usage": lambda: log.record_usage(
                total_usage(read_logged_batches(spark, data_dir))
            ),
        },
    )
    log.write(spark, folder)
    return read_run_log(spark, folder)
