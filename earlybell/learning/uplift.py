"""Estimation of the effect of a post-quiz follow-up on the next quiz score.

Facilitators prioritize the students who struggle most, so a naive comparison of treated (followed-up)
and control students has selection bias. Students are therefore stratified by first quiz score and
attendance before that quiz, and compared only within a stratum. Other confounders remain, so the
result does not prove causation.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count

from earlybell.catalog import job
from earlybell.functions.dates import day_bitmask
from earlybell.ingest.activity import attended
from earlybell.ingest.exports import Exports
from earlybell.outreach.follow_up import PASS_MARK, with_follow_ups
from earlybell.settings import COURSE_SETTINGS, LAST_QUIZ_DATE, Settings
from earlybell.sources.tables import OUTCOMES, read_table

# Bin widths for stratification, in quiz points and days attended.
QUIZ_BAND = 10
ATTENDANCE_BAND = 3


def compute_quiz_gains(
    exports: Exports, outcomes: DataFrame, quiz_day: date, settings: Settings
) -> DataFrame:
    """Return the ``gain``, stratification bands and ``followed_up`` flag of each student with both quiz scores."""
    attendance_mask = day_bitmask(
        "metric_date", settings.period_start, quiz_day - timedelta(days=1), attended()
    )
    attendance = exports.metrics_to_match.groupBy("student_id").agg(
        bit_count(attendance_mask).alias("days_present")
    )
    students = exports.roster.join(
        outcomes.dropna(subset=["quiz1_score", "quiz2_score"]), "student_id"
    )
    return (
        with_follow_ups(students, exports.notes_to_match, quiz_day, settings.as_of)
        .join(attendance, "student_id", "left")
        .selectExpr(
            f"IF(quiz1_score < {PASS_MARK}, 'failed', 'passed') AS first_quiz",
            f"quiz1_score DIV {QUIZ_BAND} AS quiz_band",
            f"coalesce(days_present, 0) DIV {ATTENDANCE_BAND} AS attendance_band",
            "followed_up",
            "DOUBLE(quiz2_score) - quiz1_score AS gain",
        )
    )


def estimate_uplift(gains: DataFrame) -> DataFrame:
    """Estimate follow-up uplift in quiz points, by first quiz result (failed or passed) and overall (ALL).

    Each stratum is weighted by its number of treated students. Strata with fewer than two students
    in either arm have undefined variance and are excluded from the adjusted, but not the raw, difference.
    """
    strata = gains.groupBy("first_quiz", "quiz_band", "attendance_band").agg(
        *(
            F.expr(f"{stat}(gain) FILTER (WHERE {condition}) AS {arm}_{stat}")
            for arm, condition in (
                ("noted", "followed_up"),
                ("other", "NOT followed_up"),
            )
            for stat in ("count", "sum", "avg", "variance")
        )
    )
    weighted_strata = strata.selectExpr(
        "*",
        "try_divide(noted_variance, noted_count) + try_divide(other_variance, other_count) AS variance",
        "IF(least(noted_count, other_count) >= 2, noted_count, 0) AS weight",
    )
    agg_exprs = {
        "followed_up": "sum(noted_count)",
        "not_followed_up": "sum(other_count)",
        "compared": "sum(weight)",
        "raw_difference": "try_divide(sum(noted_sum), sum(noted_count)) - try_divide(sum(other_sum), sum(other_count))",
        "adjusted_difference": "try_divide(sum(weight * (noted_avg - other_avg)), sum(weight))",
        "standard_error": "try_divide(sqrt(sum(variance * weight * weight)), sum(weight))",
    }
    totals = weighted_strata.rollup("first_quiz").agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in agg_exprs.items())
    )
    return totals.fillna("ALL", ["first_quiz"])


@job
def follow_up_uplift(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    quiz_day: date = LAST_QUIZ_DATE,
) -> DataFrame:
    """Estimate the quiz score uplift from a follow-up, stratified by first quiz score and attendance."""
    exports = Exports.from_tables(spark, data_dir)
    outcomes = read_table(spark, data_dir, OUTCOMES)
    return estimate_uplift(compute_quiz_gains(exports, outcomes, quiz_day, settings))
