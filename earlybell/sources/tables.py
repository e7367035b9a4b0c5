"""The input tables and their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

ROSTER = "student_metadata"
METRICS = "daily_metrics"
NOTES = "facilitator_notes"
UPLOADS = "campus_uploads"
CALLS = "model_calls"
OUTCOMES = "student_outcomes"
TEMPLATES = "message_templates"
PROFILES = "scoring_profiles"

ROSTER_DETAIL_COLUMNS = (
    "student_name",
    "campus_id",
    "parent_phone",
    "facilitator_email",
    "grade",
    "target_score",
    "learning_track",
)
MEASURES = ("session_attended_min", "practice_questions")

# All columns of the three exports are strings, except line_no, which defines record order.
EXPORT_COLUMNS = {
    ROSTER: ("student_id", *ROSTER_DETAIL_COLUMNS),
    METRICS: ("student_id", "metric_date", *MEASURES),
    NOTES: ("note_id", "student_id", "facilitator_email", "note_date", "note_text"),
}

# CSV file name of each export.
EXPORT_FILE_NAMES = {
    ROSTER: "student_metadata.csv",
    METRICS: "student_daily_metrics.csv",
    NOTES: "facilitator_notes.csv",
}

# Fallback header names, used when a CSV file lacks the canonical column name.
HEADER_ALIASES = {"metric_date": "date", "note_date": "date"}

SCHEMAS = {
    **{
        table: ", ".join(["line_no bigint", *(f"{name} string" for name in columns)])
        for table, columns in EXPORT_COLUMNS.items()
    },
    UPLOADS: "file_id bigint, upload_id bigint, file_name string, received_at timestamp, content string",
    CALLS: (
        "batch_id bigint, attempt int, called_at timestamp, campus_id string, student_ids array<string>, "
        "error_kind string, stop_reason string, input_tokens bigint, output_tokens bigint, content string"
    ),
    OUTCOMES: "student_id string, quiz1_score int, quiz2_score int, disengaged boolean, re_engaged boolean",
    TEMPLATES: "risk_level string, facilitator_summary string, whatsapp_message string",
    PROFILES: (
        "profile_name string, weight_attendance double, weight_practice double, weight_trend double, "
        "weight_notes double, high_from int, critical_from int"
    ),
}


class InvalidExport(ValueError):
    """Raised when an export as a whole is unreadable. The message never includes cell values."""


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in ``data_dir``, which may be a single Parquet file or a directory."""
    return f"{data_dir}/{table}.parquet"


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from ``data_dir`` using its declared schema."""
    return spark.read.schema(SCHEMAS[table]).parquet(table_path(data_dir, table))


def conform_to_export_schema(df: DataFrame, table: str) -> DataFrame:
    """Conform ``df`` to an export's schema. Only ``line_no`` is required; other columns are cast to string."""
    cast_exprs = (
        f"STRING({name if name in df.columns else 'NULL'}) AS {name}"
        for name in EXPORT_COLUMNS[table]
    )
    return df.selectExpr("BIGINT(line_no) AS line_no", *cast_exprs)


def stream_table(
    spark: SparkSession, data_dir: str, table: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table from ``data_dir`` as a stream of existing and newly arriving files."""
    reader = spark.readStream.schema(SCHEMAS[table])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The streaming file source accepts a single file only if its path is a glob, hence the braces.
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))
