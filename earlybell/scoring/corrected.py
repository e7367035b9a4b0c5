"""Impact of correcting metric records, which the standard risk score uses as exported."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from earlybell.catalog import job
from earlybell.ingest.activity import get_period_daily_records, summarize_sessions
from earlybell.ingest.exports import Exports
from earlybell.ingest.students import with_activity
from earlybell.scoring.risk import scored_students, with_risk
from earlybell.settings import COURSE_SETTINGS, Settings


def compare_with_calendar(
    scored: DataFrame, metrics: DataFrame, settings: Settings
) -> DataFrame:
    """Compare each student's score with one from the period's metrics, deduplicated per day and ordered by date."""
    summaries = summarize_sessions(
        get_period_daily_records(metrics, settings), ["student_id"], order="metric_date"
    )
    baseline = struct("risk_score", "risk_level", "trend_direction").alias(
        "as_exported"
    )
    students = with_activity(
        scored.select("student_id", "latest_note_date", baseline),
        summaries,
        ["student_id"],
    )
    return with_risk(students, settings).select(
        "student_id",
        "as_exported.*",
        col("risk_score").alias("calendar_score"),
        col("risk_level").alias("calendar_level"),
        col("trend_direction").alias("calendar_trend"),
        (col("risk_level") != col("as_exported.risk_level")).alias("level_changed"),
    )


@job
def calendar_rescore(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Compare student risk before and after correcting late-arriving, duplicate and misdated metric records."""
    exports = Exports.from_tables(spark, data_dir)
    return compare_with_calendar(
        scored_students(exports, settings), exports.metrics_to_match, settings
    )
