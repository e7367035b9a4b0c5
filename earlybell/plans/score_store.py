"""Update stored scores incrementally, without reprocessing earlier deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from earlybell.catalog import job
from earlybell.functions.cells import is_blank
from earlybell.ingest.activity import (
    merge_summaries,
    summarize_metrics,
    summarize_notes,
)
from earlybell.ingest.exports import Exports, parse_metrics, parse_notes
from earlybell.ingest.students import with_activity
from earlybell.operators.rows import union_by_name
from earlybell.scoring.risk import with_risk
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.sources.tables import METRICS, NOTES
from earlybell.storage.keyed_table import KeyedTable

_ACTIVITY_SCHEMA = """
    student_id string, session_total_min double, practice_total_q double, attendance_days bigint,
    metric_rows bigint, early_minutes double, recent_minutes double,
    edge_sessions array<struct<place: bigint, minutes: double>>, latest_note_date date
"""
_SCORE_SCHEMA = """
    student_id string, campus_id string, session_total_min double, practice_total_q double,
    attendance_days bigint, latest_note_date date, trend_direction string, days_since_last_note double,
    risk_score double, risk_level string
"""


def _build_activity_summaries(metrics: DataFrame, notes: DataFrame) -> DataFrame:
    metric_summaries = summarize_metrics(parse_metrics(metrics), ["student_id"])
    note_summaries = summarize_notes(parse_notes(notes), ["student_id"]).select(
        "student_id", "latest_note_date"
    )
    return union_by_name([metric_summaries, note_summaries]).filter(
        ~is_blank("student_id")
    )


def _merge_activity_summaries(new: DataFrame, stored: DataFrame) -> DataFrame:
    return merge_summaries(
        union_by_name([new, stored]),
        ["student_id"],
        F.max("latest_note_date").alias("latest_note_date"),
    )


class ScoreStore:
    """Stores a fixed-size summary per student in ``activity`` and the derived risk scores in ``scores``.

    Merging summaries is exact and order-independent, so the scores match a full recompute over
    all deliveries so far. Summaries are retained for ids that are not yet on the roster.
    """

    def __init__(self, spark: SparkSession, folder: str, settings: Settings) -> None:
        self.settings = settings
        self.activity = KeyedTable(
            spark, f"{folder}/activity", _ACTIVITY_SCHEMA, ["student_id"]
        )
        self.scores = KeyedTable(
            spark, f"{folder}/scores", _SCORE_SCHEMA, ["student_id"]
        )

    def deliver(
        self, label: str, roster: DataFrame, metrics: DataFrame, notes: DataFrame
    ) -> None:
        """Ingest a day's raw records and rescore the full cleaned roster, since scores depend on note age.

        Writes only changed scores and the summaries of students in this delivery. Scores of students no
        longer on the roster are deleted. Idempotent per ``label``: retrying an interrupted delivery
        completes the remaining steps.
        """
        if not self.scores.has_applied(label):
            self.absorb(label, metrics, notes)
            self.scores.sync(label, self.score(roster, self.activity.read()))

    def absorb(self, label: str, metrics: DataFrame, notes: DataFrame) -> DataFrame:
        """Merge raw records into the stored summaries and return only the affected summaries."""
        return self.activity.merge(
            label, _build_activity_summaries(metrics, notes), _merge_activity_summaries
        )

    def score(self, students: DataFrame, summaries: DataFrame) -> DataFrame:
        """Compute ``scores`` rows for the given students, treating those without a summary as inactive."""
        student_activity = with_activity(
            students.select("student_id", "campus_id"), summaries, ["student_id"]
        )
        return with_risk(student_activity, self.settings)


@job
def apply_activity_delivery(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    label: str,
    settings: Settings = COURSE_SETTINGS,
) -> DataFrame:
    """Update the stored scores from a data directory containing the full roster and only new metrics and notes."""
    exports = Exports.from_tables(spark, data_dir)
    store = ScoreStore(spark, output_dir, settings)
    store.deliver(label, exports.roster, exports.raw(METRICS), exports.raw(NOTES))
    return store.scores.read()
