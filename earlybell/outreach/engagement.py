"""Attendance and practice metrics over time at the student, campus and overall levels."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    col,
    concat_ws,
    count,
    count_if,
    date_add,
    date_sub,
    element_at,
    explode,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    length,
    lit,
    sequence,
    size,
    split,
    unix_date,
    when,
)

from earlybell.catalog import job
from earlybell.functions.cells import is_blank
from earlybell.functions.dates import WEEK_DAYS, day_bitmask, day_bitstring
from earlybell.ingest.activity import attended, deduplicate_daily_records
from earlybell.ingest.exports import Exports, parse_metrics
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.sources.tables import METRICS, read_table
from earlybell.storage.workspace import resolve_output_folder, save_table

# Each HyperLogLog (HLL) sketch uses 2 ** 14 registers (about 16 kB), giving a standard error below 1%.
SKETCH_BITS = 14


def aggregate_daily_campus_metrics(roster: DataFrame, metrics: DataFrame) -> DataFrame:
    """Aggregate attendance and practice by campus and date, with a rolling seven-day attendance rate."""
    week_window = (
        Window.partitionBy("campus_id")
        .orderBy(unix_date("metric_date"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return (
        deduplicate_daily_records(metrics)
        .join(roster.select("student_id", "campus_id"), "student_id")
        .groupBy("campus_id", "metric_date")
        .agg(
            count("*").alias("reported"),
            count_if(attended()).alias("present"),
            F.sum("session_attended_min").alias("session_min"),
            F.sum("practice_questions").alias("practice_questions"),
        )
        .withColumn(
            "week_rate",
            F.sum("present").over(week_window) / F.sum("reported").over(week_window),
        )
    )


def with_attendance_bitmap(
    roster: DataFrame, metrics: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``presence``, a bit string over the period with 1 for each day attended and 0 otherwise.

    It is built from one integer bitmask per student, which avoids generating a row per day and sorting by date.
    """
    attendance_mask = day_bitmask(
        "metric_date", settings.period_start, settings.as_of, attended()
    )
    students = roster.join(
        metrics.groupBy("student_id").agg(attendance_mask.alias("presence")),
        "student_id",
        "left",
    )
    return students.withColumn(
        "presence", day_bitstring("presence", settings.period_days)
    )


def summarize_absences(
    roster: DataFrame, metrics: DataFrame, settings: Settings
) -> DataFrame:
    """Summarize each student's absent days and absence streaks in the period. Days without data count as absences."""
    absence_streaks = split("presence", "1")
    current_streak = length(element_at(absence_streaks, -1))
    return with_attendance_bitmap(roster, metrics, settings).select(
        "student_id",
        length(concat_ws("", absence_streaks)).alias("absent_days"),
        length(array_max(absence_streaks)).alias("longest_streak"),
        current_streak.alias("current_streak"),
        when(
            size(absence_streaks) > 1, date_sub(lit(settings.as_of), current_streak)
        ).alias("last_present"),
    )


def daily_sketches(metrics: DataFrame) -> DataFrame:
    """Return the active record count and a mergeable HLL sketch of active student IDs for each date."""
    active_records = metrics.filter(
        isnotnull("metric_date") & (attended() | (col("practice_questions") > 0))
    )
    return active_records.groupBy("metric_date").agg(
        count("*").alias("active_rows"),
        hll_sketch_agg("student_id", SKETCH_BITS).alias("sketch"),
    )


def estimate_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate daily and rolling seven-day active student counts using only the daily sketches."""
    metric_date = col("metric_date")
    is_last_day = metric_date == col("week_end")
    estimates = (
        sketches.withColumn(
            "week_end",
            explode(sequence(metric_date, date_add(metric_date, WEEK_DAYS - 1))),
        )
        .groupBy("week_end")
        .agg(
            F.max(when(is_last_day, col("active_rows"))).alias("active_rows"),
            F.max(when(is_last_day, hll_sketch_estimate("sketch"))).alias(
                "daily_students"
            ),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("weekly_students"),
        )
    )
    # A week includes its last day, so enforce weekly >= daily despite estimation error.
    clamped = estimates.withColumn(
        "weekly_students", greatest("daily_students", "weekly_students")
    )
    return clamped.filter(isnotnull("active_rows")).withColumnRenamed(
        "week_end", "metric_date"
    )


@job
def campus_daily_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily attendance and practice per campus, with a rolling seven-day attendance rate."""
    exports = Exports.from_tables(spark, data_dir)
    return aggregate_daily_campus_metrics(exports.roster, exports.metrics_to_match)


@job
def absence_streaks(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Compute each student's absence streaks, treating days without data as absences."""
    exports = Exports.from_tables(spark, data_dir)
    return summarize_absences(exports.roster, exports.metrics_to_match, settings)


@job
def approx_active_students(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily and weekly active students from stored daily sketches."""
    metrics = parse_metrics(
        read_table(spark, data_dir, METRICS).filter(~is_blank("student_id"))
    )
    return estimate_active_students(
        save_table(
            daily_sketches(metrics),
            f"{resolve_output_folder(spark, output_dir)}/daily_sketches",
        )
    )
