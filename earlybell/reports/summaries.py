"""Student counts and score statistics by risk level, campus and cohort."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    inline,
    lit,
    percentile,
    percentile_approx,
    struct,
)

from earlybell.catalog import job
from earlybell.functions.numbers import percent
from earlybell.functions.text import normalise_text
from earlybell.scoring.risk import has_level, is_at_risk, read_scored_students
from earlybell.settings import COURSE_SETTINGS, LEVELS, Settings

PERCENTILES = {"p50": 0.5, "p80": 0.8, "p95": 0.95}

# The rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY of the campus's student count.
PERCENTILE_ACCURACY = 1000


def compute_level_distribution(scored: DataFrame) -> DataFrame:
    """Compute the student count and percentage for all four risk levels, including empty ones."""

    def build_level_stats(level: str) -> Column:
        student_count = count_if(has_level(level))
        pct = percent(student_count, count("*"), 1)
        return struct(
            lit(level).alias("risk_level"),
            student_count.alias("students"),
            pct.alias("pct"),
        )

    return scored.agg(array(*map(build_level_stats, LEVELS)).alias("lines")).select(
        inline("lines")
    )


def compute_campus_totals(scored: DataFrame) -> DataFrame:
    """Compute total, critical and high-risk student counts and the at-risk percentage per campus."""
    counts = scored.groupBy("campus_id").agg(
        count("*").alias("total_students"),
        count_if(has_level("CRITICAL")).alias("critical_count"),
        count_if(has_level("HIGH")).alias("high_count"),
    )
    at_risk_count = col("critical_count") + col("high_count")
    return counts.withColumn(
        "coverage_pct", percent(at_risk_count, col("total_students"), 1)
    )


def compute_cohort_totals(scored: DataFrame) -> DataFrame:
    """Aggregate risk by grade and learning track, with subtotals labelled ALL.

    Scores have two decimal places, so a cohort of any size reduces to a histogram of at most
    10,001 bins, from which the exact median is computed.
    """
    cohort_keys = ["grade", "learning_track"]
    cohort_labels = (
        coalesce(normalise_text(name), lit("unknown")).alias(name)
        for name in cohort_keys
    )
    histogram = scored.groupBy(*cohort_labels, "risk_score").agg(
        count("*").alias("students"), count_if(is_at_risk()).alias("at_risk")
    )
    return (
        histogram.cube(*cohort_keys)
        .agg(
            F.sum("students").alias("students"),
            F.sum("at_risk").alias("at_risk"),
            (F.sum(col("risk_score") * col("students")) / F.sum("students")).alias(
                "mean_score"
            ),
            percentile("risk_score", 0.5, col("students")).alias("median_score"),
        )
        .fillna("ALL", cohort_keys)
    )


def estimate_campus_percentiles(scored: DataFrame) -> DataFrame:
    """Estimate score percentiles per campus using sketches that are partially aggregated before the shuffle."""
    estimates = percentile_approx(
        "risk_score", list(PERCENTILES.values()), PERCENTILE_ACCURACY
    )
    percentile_columns = (
        estimates[index].alias(name) for index, name in enumerate(PERCENTILES)
    )
    return scored.groupBy("campus_id").agg(
        count("*").alias("students"), *percentile_columns
    )


@job
def level_distribution(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Count the students at each risk level, with percentages of the total."""
    return compute_level_distribution(read_scored_students(spark, data_dir, settings))


@job
def campus_summary(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Count total and at-risk students per campus."""
    return compute_campus_totals(read_scored_students(spark, data_dir, settings))


@job
def cohort_risk_breakdown(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Compare risk across grades and learning tracks, with subtotals."""
    return compute_cohort_totals(read_scored_students(spark, data_dir, settings))


@job
def approx_score_percentiles(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Estimate score percentiles per campus to help tune thresholds to facilitator capacity."""
    return estimate_campus_percentiles(read_scored_students(spark, data_dir, settings))
