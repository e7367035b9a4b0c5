"""Student follow-up rates, response times and effect on attendance."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    datediff,
    expr,
    instr,
    isnull,
    lit,
    try_divide,
    when,
)

from earlybell.catalog import job
from earlybell.functions.dates import day_bitmask, day_bitstring
from earlybell.functions.numbers import total
from earlybell.ingest.activity import get_period_daily_records
from earlybell.ingest.exports import Exports
from earlybell.outreach.engagement import with_attendance_bitmap
from earlybell.scoring.risk import is_at_risk, scored_students
from earlybell.settings import (
    ALERT_AFTER_DAYS,
    COURSE_SETTINGS,
    LAST_QUIZ_DATE,
    Settings,
)
from earlybell.sources.tables import OUTCOMES, read_table

PASS_MARK = 60
TARGET_RATE = 0.8
EFFECT_WINDOW_DAYS = 3
RESPONSE_TARGET_DAYS = 2


def with_follow_ups(
    students: DataFrame, notes: DataFrame, quiz_day: date, as_of: date
) -> DataFrame:
    """Add ``followed_up``, true if the student has a note between ``quiz_day`` and ``as_of`` inclusive."""
    followed_up_ids = (
        notes.filter(col("note_date").between(quiz_day, as_of))
        .select("student_id")
        .distinct()
    )
    joined = students.join(
        followed_up_ids.withColumn("followed_up", lit(True)), "student_id", "left"
    )
    return joined.fillna(False, ["followed_up"])


def compute_follow_up_rates(
    scored: DataFrame,
    notes: DataFrame,
    outcomes: DataFrame,
    quiz_day: date,
    as_of: date,
) -> DataFrame:
    """Compute each campus's follow-up rate for students who failed the quiz, and count those at risk still waiting."""
    failed_quiz = col("quiz1_score") < PASS_MARK
    followed_up = col("followed_up")
    return (
        with_follow_ups(scored, notes, quiz_day, as_of)
        .join(outcomes.filter(failed_quiz), "student_id", "left")
        .groupBy("campus_id")
        .agg(
            count_if(failed_quiz).alias("failed"),
            count_if(failed_quiz & followed_up).alias("reached"),
            count_if(failed_quiz & ~followed_up & is_at_risk()).alias(
                "waiting_flagged"
            ),
        )
        .withColumn("rate", try_divide("reached", "failed"))
        .withColumn("meets_target", col("rate") >= TARGET_RATE)
    )


def compute_attendance_around_notes(
    roster: DataFrame, metrics: DataFrame, notes: DataFrame, settings: Settings
) -> DataFrame:
    """Sum each student's attended minutes in the windows before and after each note date.

    Only notes with ``EFFECT_WINDOW_DAYS`` days of the period on both sides are included. Both sides
    of the join have at most one row per student and day, regardless of the input record count.
    """
    margin = timedelta(days=EFFECT_WINDOW_DAYS)
    note_days = (
        notes.filter(
            col("note_date").between(
                settings.period_start + margin, settings.as_of - margin
            )
        )
        .groupBy("student_id", "note_date")
        .agg(count("*").alias("notes"))
    )

    def sum_minutes(start_offset: int, end_offset: int) -> Column:
        in_window = datediff("metric_date", "note_date").between(
            start_offset, end_offset
        )
        return total(when(in_window, col("session_attended_min")))

    return (
        note_days.join(roster.select("student_id"), "student_id")
        .join(get_period_daily_records(metrics, settings), "student_id", "left")
        .groupBy(*note_days.columns)
        .agg(
            sum_minutes(-EFFECT_WINDOW_DAYS, -1).alias("minutes_before"),
            sum_minutes(1, EFFECT_WINDOW_DAYS).alias("minutes_after"),
        )
        .withColumn("improved", col("minutes_after") > col("minutes_before"))
    )


def compute_response_times(
    roster: DataFrame, metrics: DataFrame, notes: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize by campus the days from each student's first absence alert in the period to their next note.

    ``longest_open_wait`` is the longest wait in days, up to the as-of date, among students with no note since the alert.
    """
    note_mask = day_bitmask(
        "note_date", settings.period_start, settings.as_of, lit(True)
    )
    student_note_masks = notes.groupBy("student_id").agg(note_mask.alias("noted"))
    absence_pattern = "0" * ALERT_AFTER_DAYS
    return (
        with_attendance_bitmap(roster, metrics, settings)
        .filter(col("presence").contains(absence_pattern))
        .join(student_note_masks, "student_id", "left")
        .withColumn("noted", day_bitstring("noted", settings.period_days))
        .withColumn(
            "alert_day", instr("presence", absence_pattern) + ALERT_AFTER_DAYS - 1
        )
        .withColumn(
            "wait", expr("nullif(locate('1', noted, alert_day), 0) - alert_day")
        )
        .groupBy("campus_id")
        .agg(
            count("*").alias("absentees"),
            count("wait").alias("followed_up"),
            count_if(col("wait") <= RESPONSE_TARGET_DAYS).alias("followed_up_promptly"),
            avg("wait").alias("mean_days_to_note"),
            F.max(when(isnull("wait"), settings.period_days - col("alert_day"))).alias(
                "longest_open_wait"
            ),
        )
    )


@job
def absence_response_times(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Measure how quickly each campus's facilitators follow up after three consecutive days of absence."""
    exports = Exports.from_tables(spark, data_dir)
    return compute_response_times(
        exports.roster, exports.metrics_to_match, exports.notes_to_match, settings
    )


@job
def outreach_rate(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    quiz_day: date = LAST_QUIZ_DATE,
) -> DataFrame:
    """Measure the follow-up rate among students who failed the quiz."""
    exports = Exports.from_tables(spark, data_dir)
    outcomes = read_table(spark, data_dir, OUTCOMES)
    scored = scored_students(exports, settings)
    return compute_follow_up_rates(
        scored, exports.notes_to_match, outcomes, quiz_day, settings.as_of
    )


@job
def note_effect(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Compare each student's attended minutes before and after a facilitator's note."""
    exports = Exports.from_tables(spark, data_dir)
    return compute_attendance_around_notes(
        exports.roster, exports.metrics_to_match, exports.notes_to_match, settings
    )
