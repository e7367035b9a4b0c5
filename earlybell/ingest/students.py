"""The student table: the roster joined with each student's activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from earlybell.concurrency import run_concurrently
from earlybell.ingest.activity import (
    TOTALS,
    summarize_metrics,
    summarize_notes,
    trend_sign,
)
from earlybell.ingest.exports import Exports
from earlybell.sources.tables import METRICS, ROSTER_DETAIL_COLUMNS

STUDENT_COLUMNS = (
    "student_id",
    *ROSTER_DETAIL_COLUMNS,
    "session_total_min",
    "practice_total_q",
    "attendance_days",
    "latest_note_date",
    "latest_note_text",
)


def with_activity(
    students: DataFrame, summaries: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add totals and ``trend_sign`` from metric summaries. Students without a summary get zero totals."""
    activity = summaries.withColumn("trend_sign", trend_sign()).drop(
        "early_minutes", "recent_minutes", "edge_sessions"
    )
    return students.join(activity, list(keys), "left").fillna(0, list(TOTALS))


def join_students(
    roster: DataFrame, metrics: DataFrame, notes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join metric and note summaries to a cleaned roster, dropping activity for unmatched ids.

    Metrics and notes are first aggregated to one row per student, so the joins are one-to-one and
    reuse the partitioning of the aggregations.
    """
    return _join_summaries(
        roster, summarize_metrics(metrics, keys), summarize_notes(notes, keys), keys
    )


def student_table(exports: Exports) -> DataFrame:
    """Load and clean the three exports concurrently, then join them as ``join_students`` does."""
    keys = exports.student_key

    def build_metric_summaries() -> DataFrame:
        # Skip the row count for uploaded files, since it would parse them again.
        return summarize_metrics(
            exports.metrics_to_match,
            keys,
            0 if exports.scope else exports.raw(METRICS).count(),
        )

    tasks = {
        "roster": lambda: exports.students,
        "metrics": build_metric_summaries,
        "notes": lambda: summarize_notes(exports.notes_to_match, keys),
    }
    return _join_summaries(**run_concurrently(SparkSession.active(), tasks), keys=keys)


def _join_summaries(
    roster: DataFrame, metrics: DataFrame, notes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    return with_activity(roster, metrics, keys).join(notes, list(keys), "left")
