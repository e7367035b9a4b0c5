"""Risk score breakdowns that give facilitators actionable reasons why a student is flagged."""

from __future__ import annotations

from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, rint, when

from earlybell.catalog import job
from earlybell.operators.skew import salted_join
from earlybell.scoring.risk import COMPONENT_COLUMNS, is_at_risk, read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings, Weights
from earlybell.storage.workspace import materialize


def compute_campus_score_cdf(scored: DataFrame) -> DataFrame:
    """Compute the fraction of each campus's students at or below each score; at most 10,001 rows per campus."""
    campus_window = Window.partitionBy("campus_id")
    cdf = F.sum("count").over(campus_window.orderBy("risk_score")) / F.sum(
        "count"
    ).over(campus_window)
    counts = scored.groupBy("campus_id", "risk_score").count()
    return counts.select("campus_id", "risk_score", cdf.alias("campus_percentile"))


def explain_risk(scored: DataFrame, weights: Weights) -> DataFrame:
    """Return each at-risk student's weighted points per component, main risk driver and campus percentile."""
    scored = materialize(
        scored.select(
            "student_id", "campus_id", "risk_score", "risk_level", *COMPONENT_COLUMNS
        )
    )
    points = {
        name: col(f"{name}_component") * weight
        for name, weight in asdict(weights).items()
    }
    # Compare at six decimal places so floating-point error cannot break a tie. Ties go to the first component.
    scaled_points = {name: rint(value * 1e6) for name, value in points.items()}
    max_scaled_points = greatest(*scaled_points.values())
    at_risk_students = scored.filter(is_at_risk())
    score_cdf = compute_campus_score_cdf(scored)
    with_percentiles = salted_join(
        at_risk_students,
        score_cdf,
        ["campus_id", "risk_score"],
        "left",
        spread_by=["student_id"],
    )
    return with_percentiles.select(
        "student_id",
        "campus_id",
        "risk_score",
        *(value.alias(f"{name}_points") for name, value in points.items()),
        coalesce(
            *(
                when(value == max_scaled_points, name)
                for name, value in scaled_points.items()
            )
        ).alias("main_driver"),
        "campus_percentile",
    )


@job
def risk_drivers(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Explain why each at-risk student is flagged and how they compare with their campus."""
    return explain_risk(
        read_scored_students(spark, data_dir, settings), settings.weights
    )
