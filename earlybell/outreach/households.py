"""Group students into households by the parent phone numbers on their current or historical roster records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, count, count_if, lit

from earlybell.catalog import job
from earlybell.functions.text import phone_key
from earlybell.ingest.exports import Exports
from earlybell.operators.components import find_connected_components
from earlybell.operators.skew import salted_join, with_group_aggregates
from earlybell.scoring.risk import is_at_risk, scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.sources.tables import ROSTER
from earlybell.storage.workspace import materialize


def resolve_household_phones(roster_records: DataFrame) -> DataFrame:
    """Return the canonical ``household_phone`` for each student with a valid phone number.

    Only students with multiple numbers create edges, so the graph uses phone numbers as nodes and
    stays much smaller than the roster. A number shared by an entire campus is a single node.
    """
    phones = materialize(
        roster_records.select("student_id", phone_key("parent_phone").alias("phone"))
        .dropna()
        .distinct()
    )
    min_phones = materialize(
        phones.groupBy("student_id").agg(F.min("phone").alias("node"))
    )
    edges = salted_join(
        phones, min_phones, ["student_id"], "inner", spread_by=["phone"]
    )
    components = find_connected_components(
        edges.filter(col("phone") != col("node")).select("phone", "node")
    )
    student_components = salted_join(
        min_phones, components, ["node"], "left", spread_by=["student_id"]
    )
    return student_components.select(
        "student_id", coalesce("root", "node").alias("household_phone")
    )


def build_households(scored: DataFrame, roster_records: DataFrame) -> DataFrame:
    """Return each student's household ID (its minimum student ID), with total and at-risk member counts."""
    household_key = coalesce(
        concat(lit("phone:"), "household_phone"), concat(lit("student:"), "student_id")
    )
    members = scored.join(
        resolve_household_phones(roster_records), "student_id", "left"
    ).select(
        "student_id", household_key.alias("household"), is_at_risk().alias("at_risk")
    )
    return with_group_aggregates(
        materialize(members),
        ["household"],
        F.min("student_id").alias("household_id"),
        count("*").alias("members"),
        count_if("at_risk").alias("at_risk_members"),
        spread_by=["student_id"],
    ).drop("household", "at_risk")


@job
def household_groups(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Group students by shared parent phone numbers so that each family is contacted once."""
    exports = Exports.from_tables(spark, data_dir)
    return build_households(
        scored_students(exports, settings), exports.identified(ROSTER)
    )
