"""Route parent messages so that each family receives one and campus offices receive none."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, isnotnull, isnull, max_by, when

from earlybell.catalog import job
from earlybell.functions.text import phone_key
from earlybell.operators.rows import union_by_name
from earlybell.operators.skew import with_group_aggregates
from earlybell.scoring.risk import is_at_risk, read_scored_students, urgency
from earlybell.settings import COURSE_SETTINGS, MAX_FAMILY_SIZE, Settings
from earlybell.storage.workspace import materialize


def route_messages(
    scored: DataFrame, max_family_size: int = MAX_FAMILY_SIZE
) -> DataFrame:
    """Assign a ``route`` to each at-risk student's message: send, with_sibling, shared_number or no_phone.

    Among siblings sharing a phone number, only the message for the most urgent one (``lead_student_id``) is sent.
    """
    output_columns = ("student_id", "campus_id", "risk_score", "risk_level")
    students = materialize(
        scored.select(
            *output_columns, "line_no", phone_key("parent_phone").alias("phone")
        )
    )
    students_with_phone = with_group_aggregates(
        students.filter(isnotnull("phone")),
        ["phone"],
        count("*").alias("students_on_phone"),
        when(count("*") <= max_family_size, max_by("student_id", urgency())).alias(
            "lead_student_id"
        ),
        spread_by=["student_id"],
    )
    route = (
        when(isnull("phone"), "no_phone")
        .when(isnull("lead_student_id"), "shared_number")
        .when(col("lead_student_id") == col("student_id"), "send")
        .otherwise("with_sibling")
    )
    at_risk = union_by_name(
        [students_with_phone, students.filter(isnull("phone"))]
    ).filter(is_at_risk())
    return at_risk.select(
        *output_columns,
        "phone",
        "students_on_phone",
        route.alias("route"),
        "lead_student_id",
    )


@job
def parent_message_routes(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Route parent messages, suppressing sibling duplicates and messages to office or invalid numbers."""
    return route_messages(
        read_scored_students(spark, data_dir, settings), settings.largest_family
    )
