"""Per-campus student lists for facilitators."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    coalesce,
    concat,
    count,
    expr,
    isnotnull,
    isnull,
    lit,
    regexp_replace,
    row_number,
    when,
)

from earlybell.catalog import job
from earlybell.drafting.templates import read_offline_drafts
from earlybell.functions.text import safe_folder_name
from earlybell.ingest.exports import Exports
from earlybell.operators.ordering import with_rank
from earlybell.operators.rows import union_by_name
from earlybell.operators.skew import SkewedKeys, with_group_aggregates
from earlybell.reports.rankings import PRIORITY_COLUMNS
from earlybell.reports.summaries import compute_campus_totals
from earlybell.scoring.risk import priority_order
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.spreadsheet import (
    repartition_by_sheet,
    read_sheets,
    write_sheets,
)
from earlybell.storage.workspace import materialize, resolve_output_folder

CAMPUS_LISTS = "campus_lists"
CAMPUS_LIST_COLUMNS = (
    *PRIORITY_COLUMNS,
    "facilitator_summary",
    "whatsapp_message",
    "generated_by",
)
DOWNLOAD_PREFIX = "facilitator_dashboard_"

# A campus is split into part files only at multiples of this many students.
SHEET_STUDENTS = 5_000

_SUMMARY_COLUMNS = ("total_students", "critical_count", "high_count", "coverage_pct")
_SHEET_SCHEMA = """
    rank bigint, student_id string, student_name string, campus_id string, facilitator_email string,
    risk_score double, risk_level string, attendance_rate double, avg_practice_questions double,
    trend_direction string, days_since_last_note double, recommended_action string,
    facilitator_summary string, whatsapp_message string, generated_by string,
    total_students bigint, critical_count bigint, high_count bigint, coverage_pct double
"""


def write_campus_lists(drafted: DataFrame, folder: str) -> None:
    """Write ranked student lists partitioned by campus. ``drafted`` should be materialized.

    Each list starts with a summary row (null rank), followed by the students in rank order.
    Skewed campuses are written by several tasks as consecutive part files, so they must be
    ranked up front. All other campuses are ranked within the task that writes them.
    """
    students = drafted.select("line_no", *CAMPUS_LIST_COLUMNS)
    skewed_keys = SkewedKeys.of(students, ["campus_id"], SHEET_STUDENTS)
    dfs = [
        students.filter(~skewed_keys.holds_row()).withColumn(
            "rank", lit(None).cast("bigint")
        ),
        compute_campus_totals(students),
    ]
    if skewed_keys:
        dfs.append(
            with_rank(
                students.filter(skewed_keys.holds_row()),
                ["campus_id"],
                priority_order(),
                "rank",
            )
        )

    path = f"{folder}/{CAMPUS_LISTS}"
    sheet_keys = ("campus_id", "sheet")
    is_student = isnull("total_students")
    sheet_rows = union_by_name(dfs).withColumn(
        "sheet", expr(f"coalesce(rank - 1, 0) DIV {SHEET_STUDENTS}")
    )
    rank_in_sheet = (
        row_number().over(
            Window.partitionBy(*sheet_keys).orderBy("is_student", *priority_order())
        )
        - 1
    )
    sheets = (
        repartition_by_sheet(sheet_rows, path, *sheet_keys)
        .withColumn("is_student", is_student)
        .withColumn("rank", coalesce("rank", when(is_student, rank_in_sheet)))
        .sortWithinPartitions(*sheet_keys, "is_student", *priority_order())
        .select(
            "rank",
            *CAMPUS_LIST_COLUMNS,
            *_SUMMARY_COLUMNS,
            safe_folder_name("campus_id").alias("campus"),
            "sheet",
        )
    )
    write_sheets(sheets, path, "campus", "sheet")


def read_campus_lists(
    spark: SparkSession, folder: str, columns: Sequence[str] = CAMPUS_LIST_COLUMNS
) -> DataFrame:
    """Read ``rank`` and ``columns`` from all campus lists, excluding summary rows."""
    return read_sheets(
        spark, f"{folder}/{CAMPUS_LISTS}", _SHEET_SCHEMA, ["rank", *columns]
    ).filter(isnotnull("rank"))


def get_campus_list_locations(spark: SparkSession, folder: str) -> DataFrame:
    """Return the student count and partition path of each written campus list."""
    location = concat(
        lit(f"{folder}/{CAMPUS_LISTS}/campus="), safe_folder_name("campus_id")
    )
    counts = (
        read_campus_lists(spark, folder, ["campus_id"])
        .groupBy("campus_id")
        .agg(count("*").alias("row_count"))
    )
    return counts.withColumn("location", location)


def build_download_names(roster: DataFrame) -> DataFrame:
    """Return each campus's filter position, sanitized file stem and number of name collisions."""
    stem = concat(
        lit(DOWNLOAD_PREFIX), regexp_replace("campus_id", r"[^\p{L}\p{N}_-]", "_")
    )
    campuses = (
        roster.groupBy("campus_id")
        .agg(count("*").alias("students"))
        .withColumn("file_stem", stem)
    )
    ranked = with_rank(campuses, [], ["campus_id"], "position")
    with_collisions = with_group_aggregates(
        ranked,
        ["file_stem"],
        (count("*") - 1).alias("clashes"),
        spread_by=["campus_id"],
    )
    return with_collisions.select(
        "campus_id", "position", "students", "file_stem", "clashes"
    )


@job
def campus_lists(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write one ranked list per campus, with drafts and a summary row."""
    folder = resolve_output_folder(spark, output_dir)
    drafted = read_offline_drafts(spark, data_dir, settings).select(
        "line_no", *CAMPUS_LIST_COLUMNS
    )
    write_campus_lists(materialize(drafted), folder)
    return read_campus_lists(spark, folder)


@job
def campus_output_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """List campuses in filter order with safe file names, and show which names would collide."""
    return build_download_names(Exports.from_tables(spark, data_dir).roster)
