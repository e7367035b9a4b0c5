"""Merge drafts from the call log, for service calls made outside the daily run."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import max_by, struct

from earlybell.catalog import job
from earlybell.drafting.replies import read_logged_batches, extract_student_answers
from earlybell.drafting.templates import (
    DRAFT_COLUMNS,
    read_templates,
    with_service_drafts,
)
from earlybell.scoring.risk import read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import resolve_output_folder


def get_latest_answers(batches_df: DataFrame) -> DataFrame:
    """Return each student's outcome and answer from the latest logged batch whose request included them."""
    latest_answer = max_by(struct("outcome", "answer"), struct("called_at", "batch_id"))
    answers_df = extract_student_answers(batches_df, keep=["called_at", "batch_id"])
    return (
        answers_df.groupBy("student_id")
        .agg(latest_answer.alias("latest"))
        .select("student_id", "latest.*")
    )


def read_logged_drafts(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the scored students from ``data_dir`` and add their drafts from the call log."""
    answers_df = get_latest_answers(read_logged_batches(spark, data_dir))
    return with_service_drafts(
        read_scored_students(spark, data_dir, settings),
        answers_df,
        read_templates(spark, data_dir),
    )


@job
def merge_model_drafts(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Merge logged replies into the drafts table, falling back to templates if the service failed or was not called.

    Only changed rows are written, in one atomic commit, so an interrupted or repeated run loses no drafts.
    """
    drafts_df = read_logged_drafts(spark, data_dir, settings).select(
        "student_id", "risk_level", *DRAFT_COLUMNS
    )
    path = f"{resolve_output_folder(spark, output_dir)}/student_drafts"
    drafts_table = KeyedTable(
        spark, path, drafts_df.schema.toNullable().toDDL(), ["student_id"]
    )
    drafts_table.sync(f"replies-{uuid4().hex}", drafts_df)
    return drafts_table.read()
