"""Score any number of campus uploads independently in a single Spark plan.

Every step is scoped by upload id, so the same student id in two uploads is treated as two students
and a failed upload does not block the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from earlybell.catalog import job
from earlybell.functions.numbers import total
from earlybell.ingest.exports import Exports
from earlybell.operators.rows import union_by_name
from earlybell.quality.events import repair_events
from earlybell.scoring.risk import scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    ROSTER,
    UPLOADS,
    read_table,
)
from earlybell.sources.uploads import extract_file_records, parse_files
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

UPLOAD_SCORE_COLUMNS = (
    "upload_id",
    "student_id",
    "student_name",
    "campus_id",
    "parent_phone",
    "session_total_min",
    "practice_total_q",
    "attendance_days",
    "latest_note_date",
    "latest_note_text",
    "trend_direction",
    "risk_score",
    "risk_level",
)


def validate_uploads(uploads: DataFrame) -> tuple[DataFrame, Exports]:
    """Return the status of every upload and the exports of those that passed validation."""
    is_export = col("file_name").isin(*EXPORT_FILE_NAMES.values())
    files = materialize(
        parse_files(
            uploads.withColumn("content", when(is_export, col("content")).otherwise(""))
        )
    )

    export_count = sum(
        F.max(col("file_name") == name).cast("int")
        for name in EXPORT_FILE_NAMES.values()
    )
    is_valid = col("status") == "ok"
    status = (
        when(export_count < len(EXPORT_FILE_NAMES), "missing_file")
        .when(F.max(col("status") == "malformed"), "malformed_file")
        .when(
            ~F.max((col("file_name") == EXPORT_FILE_NAMES[ROSTER]) & is_valid),
            "no_students",
        )
        .otherwise("ok")
    )
    statuses = files.groupBy("upload_id").agg(status.alias("status"))

    valid_files = files.filter(is_valid).join(
        statuses.filter(is_valid), "upload_id", "left_semi"
    )
    all_columns = list(
        dict.fromkeys(name for columns in EXPORT_COLUMNS.values() for name in columns)
    )
    records = materialize(extract_file_records(valid_files, all_columns))

    def select_export(table: str) -> DataFrame:
        table_records = records.filter(col("file_name") == EXPORT_FILE_NAMES[table])
        return table_records.select(
            "upload_id", col("record_no").alias("line_no"), *EXPORT_COLUMNS[table]
        )

    return statuses, Exports(select_export, scope=["upload_id"])


@job
def upload_run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each campus upload and report whether its run would succeed, abort or fail."""
    statuses, exports = validate_uploads(read_table(spark, data_dir, UPLOADS))
    students = exports.roster.select("upload_id", lit(1).alias("student"))
    warnings = repair_events(exports).select("upload_id", lit(1).alias("warning"))
    return (
        union_by_name([statuses, students, warnings])
        .groupBy("upload_id")
        .agg(
            F.max("status").alias("status"),
            (F.max("status") != "ok").cast("int").alias("exit_code"),
            total("student").alias("students_processed"),
            total("warning").alias("data_quality_warnings"),
        )
    )


@job
def score_campus_uploads(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Score each campus upload from its raw CSV files, and record failed uploads with the failure reason."""
    folder = resolve_output_folder(spark, output_dir)
    statuses, exports = validate_uploads(read_table(spark, data_dir, UPLOADS))
    save_table(statuses.filter(col("status") != "ok"), f"{folder}/failed_uploads")
    return save_table(
        scored_students(exports, settings).select(*UPLOAD_SCORE_COLUMNS),
        f"{folder}/upload_scores",
    )
