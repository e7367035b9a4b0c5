"""Stratified sampling of students for manual review of their scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count, least, lit, row_number, xxhash64

from earlybell.catalog import job
from earlybell.scoring.risk import read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.workspace import materialize

SAMPLES_PER_STRATUM = 3


def stratified_sample(
    scored: DataFrame, seed: int, samples_per_stratum: int = SAMPLES_PER_STRATUM
) -> DataFrame:
    """Sample from every campus and risk level, with sampling weights that sum to the number of students.

    Rows are ordered by a hash of the seed and id, so the sample is independent of partitioning. Spark
    applies the row number limit before the shuffle, so no task has to receive an entire stratum.
    """
    strata_cols = ["campus_id", "risk_level"]
    students = materialize(scored.select(*strata_cols, "student_id", "risk_score"))
    window = Window.partitionBy(*strata_cols).orderBy(
        xxhash64(lit(seed).cast("bigint"), "student_id"), "student_id"
    )
    size = col("group_size")
    return (
        students.withColumn("slot", row_number().over(window))
        .filter(col("slot") <= samples_per_stratum)
        .join(
            students.groupBy(*strata_cols).agg(count("*").alias("group_size")),
            strata_cols,
        )
        .select(
            *strata_cols,
            "slot",
            "student_id",
            "risk_score",
            size,
            (size / least(size, lit(samples_per_stratum))).alias("weight"),
        )
    )


@job
def review_sample(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    seed: int = 0,
) -> DataFrame:
    """Draw a reproducible random sample of students, stratified by campus and risk level."""
    return stratified_sample(read_scored_students(spark, data_dir, settings), seed)
