"""Batch at-risk students and build request payloads for the drafting service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    size,
    sort_array,
    struct,
    to_json,
)

from earlybell.catalog import job
from earlybell.operators.ordering import with_rank
from earlybell.scoring.risk import (
    SIGNAL_COLUMNS,
    is_at_risk,
    priority_order,
    read_scored_students,
)
from earlybell.settings import COURSE_SETTINGS, Settings

# Allowlist of fields sent to the external service. Excludes names, phone numbers, emails and note text.
REQUEST_FIELDS = (
    "student_id",
    "risk_level",
    "risk_score",
    *SIGNAL_COLUMNS,
    "recommended_action",
)


def batch_students(scored_df: DataFrame, batch_size: int) -> DataFrame:
    """Assign each at-risk student a per-campus ``batch_no`` and a ``slot`` within the batch, in priority order."""
    at_risk_df = scored_df.filter(is_at_risk()).select(
        "campus_id", "line_no", *REQUEST_FIELDS
    )
    rank = col("place")
    return with_rank(at_risk_df, ["campus_id"], priority_order(), "place").select(
        "campus_id",
        ceil(rank / batch_size).alias("batch_no"),
        ((rank - 1) % batch_size + 1).cast("int").alias("slot"),
        *REQUEST_FIELDS,
    )


def build_requests(scored_df: DataFrame, batch_size: int) -> DataFrame:
    """Return one row per batch, with its students serialized as a JSON ``payload`` in slot order."""
    sorted_slots = sort_array(
        collect_list(struct("slot", struct(*REQUEST_FIELDS).alias("student")))
    )
    grouped_by_batch = batch_students(scored_df, batch_size).groupBy(
        "campus_id", "batch_no"
    )
    return grouped_by_batch.agg(sorted_slots["student"].alias("students")).select(
        "campus_id",
        "batch_no",
        size("students").alias("student_count"),
        col("students.student_id").alias("student_ids"),
        to_json("students").alias("payload"),
    )


@job
def draft_batches(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Split each campus's at-risk students into request batches, in priority order."""
    batched_df = batch_students(
        read_scored_students(spark, data_dir, settings), settings.batch_size
    )
    return batched_df.select(
        "student_id", "campus_id", "batch_no", "slot", "risk_score", "risk_level"
    )


@job
def draft_request_payloads(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Build each batch's request payload from allowlisted fields only, excluding names and phone numbers."""
    return build_requests(
        read_scored_students(spark, data_dir, settings), settings.batch_size
    )
