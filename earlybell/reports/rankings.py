"""Student rankings by contact priority."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, lit, row_number

from earlybell.catalog import job
from earlybell.drafting.templates import read_templates, with_template_drafts
from earlybell.operators.ordering import sort_and_rank
from earlybell.operators.rows import aggregate_latest_by_key
from earlybell.scoring.risk import (
    SIGNAL_COLUMNS,
    priority_order,
    read_scored_students,
    urgency,
)
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.spreadsheet import save_spreadsheet
from earlybell.storage.workspace import materialize, resolve_output_folder

PRIORITY_LIST = "priority_list"
PRIORITY_COLUMNS = (
    "student_id",
    "student_name",
    "campus_id",
    "facilitator_email",
    "risk_score",
    "risk_level",
    *SIGNAL_COLUMNS,
    "recommended_action",
)
BRIEF_COLUMNS = ("student_id", "student_name", "campus_id", "risk_score", "risk_level")


def write_priority_list(scored: DataFrame, folder: str) -> DataFrame:
    """Write all students in priority order across part files sorted by name. ``scored`` should be materialized."""
    ranked = sort_and_rank(
        scored.select("line_no", *PRIORITY_COLUMNS), urgency(), "rank"
    )
    return save_spreadsheet(
        ranked.select("rank", *PRIORITY_COLUMNS), f"{folder}/{PRIORITY_LIST}"
    )


def get_top_at_risk(scored: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top ``limit`` students by priority. Each task emits only its local top ``limit`` rows."""
    top_students = (
        scored.select("line_no", *BRIEF_COLUMNS).orderBy(*priority_order()).limit(limit)
    )
    rank = row_number().over(Window.orderBy(*priority_order()))
    return top_students.select(rank.cast("bigint").alias("rank"), *BRIEF_COLUMNS)


def get_top_student_per_level(scored: DataFrame) -> DataFrame:
    """Return the highest-scoring student per risk level, using an aggregation to avoid sorting each level."""
    return aggregate_latest_by_key(
        scored.withColumn("urgency", urgency()), ["risk_level"], order="urgency"
    )


def get_top_ties_per_level(scored: DataFrame) -> DataFrame:
    """Return all students tied for the highest score in their risk level. ``scored`` should be materialized."""
    max_scores = scored.groupBy("risk_level").agg(
        F.max("risk_score").alias("risk_score")
    )
    return scored.join(broadcast(max_scores), max_scores.columns, "left_semi")


def build_student_case_studies(drafted: DataFrame) -> DataFrame:
    """Select the metrics and facilitator summary for the report's student case studies."""
    summary = coalesce("facilitator_summary", lit("N/A")).alias("facilitator_summary")
    student_columns = (
        "risk_level",
        "student_id",
        "student_name",
        "campus_id",
        "risk_score",
    )
    return drafted.select(
        *student_columns, *SIGNAL_COLUMNS, summary, "recommended_action"
    )


@job
def priority_list(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Rank all students by risk and write the contact priority list."""
    scored = materialize(
        read_scored_students(spark, data_dir, settings).select(
            "line_no", *PRIORITY_COLUMNS
        )
    )
    return write_priority_list(scored, resolve_output_folder(spark, output_dir))


@job
def top_ten_at_risk(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Return the ten highest-risk students across all campuses."""
    return get_top_at_risk(read_scored_students(spark, data_dir, settings))


@job
def level_deep_dives(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Select the highest-scoring student in each risk level as a case study for the report."""
    top_students = get_top_student_per_level(
        read_scored_students(spark, data_dir, settings)
    )
    return build_student_case_studies(
        with_template_drafts(top_students, read_templates(spark, data_dir))
    )
