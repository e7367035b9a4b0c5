"""Find roster issues that deduplicating by id hides: overwritten fields and students enrolled under two ids."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
)

from earlybell.catalog import job
from earlybell.functions.cells import is_blank
from earlybell.functions.text import normalise_text, phone_key
from earlybell.ingest.exports import Exports, parse_roster
from earlybell.operators.near_matches import find_fuzzy_matches
from earlybell.operators.ordering import with_previous_row
from earlybell.operators.rows import explode_non_null
from earlybell.operators.skew import salted_join, with_group_aggregates
from earlybell.sources.tables import ROSTER, ROSTER_DETAIL_COLUMNS, read_table
from earlybell.storage.workspace import materialize

MAX_NAME_EDITS = 2

# Target hash bucket (tile) size when pairing students with the same phone number and normalised name.
TILE_STUDENTS = 256


def find_roster_changes(records: DataFrame) -> DataFrame:
    """Return one row per field that changed between a student's consecutive raw roster records."""
    records_with_id = parse_roster(records.filter(~is_blank("student_id")))
    updates = with_previous_row(
        records_with_id, ["student_id"], "line_no", "previous"
    ).filter(isnotnull("previous"))

    def detect_change(name: str) -> Column:
        old, new = col(f"previous.{name}"), col(name)
        return when(
            ~old.eqNullSafe(new),
            struct(lit(name).alias("name"), old.alias("old"), new.alias("new")),
        )

    return explode_non_null(
        updates, map(detect_change, ROSTER_DETAIL_COLUMNS), "change"
    ).select(
        "line_no",
        col("change.name").alias("column_name"),
        "student_id",
        col("previous.line_no").alias("previous_line_no"),
        col("change.old").alias("old_value"),
        col("change.new").alias("new_value"),
    )


def find_likely_duplicates(
    roster: DataFrame, max_edits: int = MAX_NAME_EDITS
) -> DataFrame:
    """Find pairs of students with the same parent phone and names within an edit distance of ``max_edits``.

    Fuzzy matching runs once per distinct name, so a number shared by thousands of students, such as a
    campus office's, causes neither an all-pairs name comparison nor a single skewed task.
    """
    students = _find_students_with_shared_phone(roster)
    group_keys = ["phone_key", "name"]
    with_counts = with_group_aggregates(
        students, group_keys, count("*").alias("namesakes"), spread_by=["student_id"]
    )
    num_buckets = ceil(col("namesakes") / TILE_STUDENTS)
    bucketed_students = materialize(
        with_counts.withColumn("tile", pmod(xxhash64("student_id"), num_buckets))
    )

    fuzzy_matches = find_fuzzy_matches(
        bucketed_students.select(*group_keys).distinct(), "phone_key", "name", max_edits
    )
    exact_matches = bucketed_students.filter(col("namesakes") > 1).select(
        "phone_key",
        col("name").alias("shorter"),
        col("name").alias("longer"),
        lit(0).alias("distance"),
    )
    return _expand_to_student_pairs(
        fuzzy_matches.unionByName(exact_matches.distinct()), bucketed_students
    )


def _find_students_with_shared_phone(roster: DataFrame) -> DataFrame:
    keys = phone_key("parent_phone").alias("phone_key"), normalise_text(
        "student_name"
    ).alias("name")
    students = materialize(roster.select("student_id", *keys)).dropna()
    shared_phones = (
        students.groupBy("phone_key")
        .count()
        .filter(col("count") > 1)
        .select("phone_key")
    )
    return materialize(
        salted_join(
            students,
            shared_phones,
            ["phone_key"],
            "left_semi",
            spread_by=["student_id"],
        )
    )


def _expand_to_student_pairs(
    name_pairs: DataFrame, bucketed_students: DataFrame
) -> DataFrame:
    """Expand name pairs to hash bucket (tile) pairs first, then to student pairs."""
    sides = {
        side: bucketed_students.select(
            "phone_key",
            col("name").alias(side),
            col("tile").alias(f"{side}_tile"),
            col("student_id").alias(f"{side}_id"),
        )
        for side in ("shorter", "longer")
    }
    pairs = name_pairs
    for side, students in sides.items():
        pairs = pairs.join(students.drop(f"{side}_id").distinct(), ["phone_key", side])
    for side, students in sides.items():
        pairs = pairs.join(students, ["phone_key", side, f"{side}_tile"])
    return pairs.filter(
        (col("distance") > 0) | (col("shorter_id") < col("longer_id"))
    ).select(
        least("shorter_id", "longer_id").alias("student_id"),
        greatest("shorter_id", "longer_id").alias("other_id"),
        "phone_key",
        "distance",
    )


@job
def roster_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the names, campuses, phone numbers and facilitators overwritten by later roster records."""
    return find_roster_changes(read_table(spark, data_dir, ROSTER))


@job
def duplicate_enrolments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who appear to be enrolled under two ids."""
    return find_likely_duplicates(Exports.from_tables(spark, data_dir).roster)
