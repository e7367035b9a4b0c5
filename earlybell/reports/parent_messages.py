"""CSV export of the messages that facilitators send to parents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from earlybell.catalog import job
from earlybell.drafting.merge import read_logged_drafts
from earlybell.scoring.risk import is_at_risk
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.spreadsheet import save_spreadsheet
from earlybell.storage.workspace import resolve_output_folder

PARENT_MESSAGES = "parent_messages"
MESSAGE_COLUMNS = (
    "student_id",
    "student_name",
    "parent_phone",
    "facilitator_email",
    "campus_id",
    "risk_level",
    "whatsapp_message",
    "generated_by",
)


def write_parent_messages(drafted: DataFrame, folder: str) -> DataFrame:
    """Write at-risk students in roster order, including those with no phone number or message."""
    messages = drafted.filter(is_at_risk()).orderBy("line_no").select(*MESSAGE_COLUMNS)
    return save_spreadsheet(
        messages, f"{folder}/{PARENT_MESSAGES}", keep_empty_text=False
    )


@job
def parent_message_export(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export parent messages for at-risk students as spreadsheet-compatible CSV."""
    return write_parent_messages(
        read_logged_drafts(spark, data_dir, settings),
        resolve_output_folder(spark, output_dir),
    )
