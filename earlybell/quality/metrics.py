"""Find metric records that pass cleaning but distort scores, since scoring does not validate ranges or dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, isnotnull, lit, max_by, when

from earlybell.catalog import job
from earlybell.concurrency import repartition_by_keys
from earlybell.functions.numbers import total
from earlybell.ingest.activity import attended, in_period
from earlybell.ingest.exports import Exports
from earlybell.operators.rows import explode_non_null
from earlybell.operators.skew import SkewedKeys
from earlybell.settings import COURSE_SETTINGS, SESSION_MINUTES, Settings
from earlybell.sources.tables import MEASURES
from earlybell.storage.workspace import resolve_output_folder, save_table


def find_duplicate_days(metrics: DataFrame) -> DataFrame:
    """Find duplicate (student, date) keys, with their row count, distinct variants and extra attendance.

    Only skewed keys, such as shared logins, are pre-aggregated. Other students have too few
    duplicates to benefit, so their records are shuffled as is.
    """
    day_keys = ["student_id", "metric_date"]

    def aggregate_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(*day_keys, *MEASURES).agg(
            F.sum("copies").alias("copies"), F.max("line_no").alias("line_no")
        )

    records = metrics.filter(isnotnull("metric_date")).selectExpr(
        *day_keys, *MEASURES, "1L AS copies", "line_no"
    )
    if skewed_keys := SkewedKeys.of(metrics, ["student_id"]).for_join():
        records = records.filter(~skewed_keys.holds_row()).union(
            aggregate_duplicates(records.filter(skewed_keys.holds_row()))
        )
    variants = aggregate_duplicates(
        repartition_by_keys(records, day_keys, metrics.count())
    )
    attendance_count = total(when(attended(), col("copies")))
    daily_stats = variants.groupBy(*day_keys).agg(
        F.sum("copies").alias("row_count"),
        count("*").alias("variants"),
        greatest(attendance_count - 1, lit(0)).alias("extra_attendance"),
        max_by("session_attended_min", "line_no").alias("last_session_min"),
        max_by("practice_questions", "line_no").alias("last_practice_questions"),
    )
    return daily_stats.filter(col("row_count") > 1)


def find_rule_violations(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Return one row per cleaned record and violated plausibility rule."""
    minutes, questions = map(col, MEASURES)
    rules = {
        "negative_minutes": minutes < 0,
        "overlong_session": minutes > SESSION_MINUTES,
        "negative_practice": questions < 0,
        "outside_period": ~in_period(settings),
    }
    violations = explode_non_null(
        metrics,
        (when(is_violated, rule) for rule, is_violated in rules.items()),
        "rule",
    )
    return violations.select("line_no", "rule", "student_id", "metric_date", *MEASURES)


@job
def repeated_metric_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days recorded more than once for a student, which inflate attendance."""
    return find_duplicate_days(Exports.from_tables(spark, data_dir).metrics)


@job
def implausible_metrics(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write a review table of metric records with negative values, overlong sessions or out-of-period dates."""
    violations = find_rule_violations(
        Exports.from_tables(spark, data_dir).metrics, settings
    )
    return save_table(
        violations, f"{resolve_output_folder(spark, output_dir)}/implausible_metrics"
    )
