"""Data export and search queries for the facilitator dashboard."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    from_json,
    lit,
    lower,
    replace,
    struct,
    to_json,
    when,
)

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.merge import read_logged_drafts
from earlybell.operators.ordering import with_rank
from earlybell.operators.rows import explode_non_null
from earlybell.reports.rankings import BRIEF_COLUMNS
from earlybell.scoring.risk import (
    COMPONENT_COLUMNS,
    SIGNAL_COLUMNS,
    has_level,
    priority_order,
    read_scored_students,
)
from earlybell.settings import COURSE_SETTINGS, ONLINE_CAMPUS, Settings
from earlybell.storage.workspace import (
    materialize,
    resolve_output_folder,
    create_overwrite_writer,
)

DASHBOARD = "dashboard"
DASHBOARD_COLUMNS = (
    *BRIEF_COLUMNS,
    *SIGNAL_COLUMNS,
    "facilitator_summary",
    "whatsapp_message",
    "generated_by",
    *COMPONENT_COLUMNS,
)


class SearchFilter(NamedTuple):
    """Dashboard search criteria. An unset field matches every student."""

    campus_id: str | None = None
    risk_level: str | None = None
    name_part: str | None = None

    def matches(self) -> Column:
        """Build the predicate: exact match on campus and level, case-insensitive literal substring match on name."""
        condition = lit(True)
        if self.campus_id is not None:
            condition &= col("campus_id") == self.campus_id
        if self.risk_level is not None:
            condition &= has_level(self.risk_level)
        if self.name_part:
            condition &= lower("student_name").contains(lower(lit(self.name_part)))
        return condition


SAVED_SEARCHES = (
    SearchFilter(campus_id=ONLINE_CAMPUS, risk_level="CRITICAL"),
    SearchFilter(risk_level="HIGH", name_part="MIR"),
    SearchFilter(campus_id=ONLINE_CAMPUS, name_part="É"),
    SearchFilter(name_part="_"),
)


def search_students(scored: DataFrame, searches: Sequence[SearchFilter]) -> DataFrame:
    """Evaluate all ``searches`` (numbered from 1) in one pass, ranking each one's matches by descending risk."""
    search_numbers = (
        when(search.matches(), search_no)
        for search_no, search in enumerate(searches, start=1)
    )
    matches = explode_non_null(
        scored.select("line_no", *BRIEF_COLUMNS), search_numbers, "search_no"
    )
    return with_rank(matches, ["search_no"], priority_order(), "position").select(
        "search_no", "position", *BRIEF_COLUMNS
    )


def to_script_safe_json(column: Column) -> Column:
    """Serialize to JSON, keeping null fields and escaping ``</`` and ``<!--`` for embedding in a script element."""
    json_text = to_json(column, {"ignoreNullFields": "false"})
    for token, escaped in (("</", "<\\/"), ("<!--", f"<\\u{ord('!'):04x}--")):
        json_text = replace(json_text, lit(token), lit(escaped))
    return json_text


def write_dashboard(drafted: DataFrame, folder: str) -> DataFrame:
    """Write one JSON line per student and the sorted campus IDs; return the parsed fields and raw records.

    ``drafted`` is read twice and should be materialized.
    """
    spark = drafted.sparkSession
    students = drafted.select(*DASHBOARD_COLUMNS)
    records = students.select(to_script_safe_json(struct("*")))
    campuses = students.select("campus_id").distinct().orderBy("campus_id")
    path = f"{folder}/{DASHBOARD}"
    run_concurrently(
        spark,
        {
            "records": partial(
                create_overwrite_writer(records, f"{path}/records").save, format="text"
            ),
            "campuses": partial(
                create_overwrite_writer(campuses, f"{path}/campuses").save,
                format="json",
            ),
        },
    )
    saved_records = spark.read.text(f"{path}/records").toDF("record")
    return saved_records.withColumn(
        "parsed", from_json("record", students.schema)
    ).select("parsed.*", "record")


@job
def dashboard_records(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export one JSON record per student, safe to embed in a script element."""
    drafted = materialize(
        read_logged_drafts(spark, data_dir, settings).select(*DASHBOARD_COLUMNS)
    )
    return write_dashboard(drafted, resolve_output_folder(spark, output_dir))


@job
def dashboard_search(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    searches: Sequence[SearchFilter] = SAVED_SEARCHES,
) -> DataFrame:
    """Search students by campus, risk level and name substring, ranked by descending risk."""
    return search_students(read_scored_students(spark, data_dir, settings), searches)
