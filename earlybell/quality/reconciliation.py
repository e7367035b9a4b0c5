"""Reconciliation checks for the join of the three exports, which silently drops unmatched activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, raise_error, when

from earlybell.catalog import job
from earlybell.functions.numbers import total
from earlybell.functions.text import id_key
from earlybell.ingest.exports import Exports
from earlybell.ingest.students import student_table
from earlybell.operators.rows import union_by_name
from earlybell.operators.skew import salted_join
from earlybell.sources.tables import METRICS, NOTES, ROSTER
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table


def reconcile(students: DataFrame, exports: Exports) -> DataFrame:
    """Return one row reconciling all record counts. Evaluating it raises if ``students`` has duplicate ids."""
    counts_by_id = students.groupBy("student_id").agg(
        count("*").alias("copies"),
        total("metric_rows").alias("metrics"),
        total("note_rows").alias("notes"),
    )
    one_if_unique = when(col("copies") == 1, 1).otherwise(
        raise_error("the student table holds a student_id twice")
    )
    no_metrics = col("metrics") == 0
    no_notes = col("notes") == 0
    join_counts = counts_by_id.agg(
        total(one_if_unique).alias("students"),
        total("metrics").alias("matched_metrics"),
        total("notes").alias("matched_notes"),
        count_if(no_metrics).alias("students_without_metrics"),
        count_if(no_notes).alias("students_without_notes"),
        count_if(no_metrics & no_notes).alias("students_without_either"),
    )
    count_columns = {"roster_rows": ROSTER, "metric_rows": METRICS, "note_rows": NOTES}
    all_counts = join_counts.withColumns(
        {
            name: exports.raw(table).agg(count("*")).scalar()
            for name, table in count_columns.items()
        }
    )
    return all_counts.select(
        *count_columns,
        "students",
        (col("roster_rows") - col("students")).alias("superseded_rows"),
        "students_without_metrics",
        "students_without_notes",
        "students_without_either",
        (col("metric_rows") - col("matched_metrics")).alias("unmatched_metric_rows"),
        (col("note_rows") - col("matched_notes")).alias("unmatched_note_rows"),
    )


def unmatched_records(exports: Exports, roster_ids: DataFrame) -> DataFrame:
    """Return metric and note records whose id is not on the roster, keeping raw values in all other columns."""
    tables = (METRICS, NOTES)
    activity = union_by_name(
        exports.identified(table).select(lit(table).alias("source_table"), "*")
        for table in tables
    )
    raw = union_by_name(map(exports.raw, tables))
    return salted_join(
        activity,
        roster_ids,
        ["student_id"],
        "left_anti",
        spread_by=["line_no"],
        sized_like=raw,
    )


def suggest_roster_matches(unmatched: DataFrame, roster_ids: DataFrame) -> DataFrame:
    """Count records per unmatched id and suggest a roster id if exactly one matches, ignoring case and padding."""
    suggestions = roster_ids.groupBy(id_key("student_id").alias("id_key")).agg(
        when(count("*") == 1, F.min("student_id")).alias("suggested_id")
    )
    return (
        unmatched.groupBy("source_table", "student_id")
        .agg(count("*").alias("row_count"), F.min("line_no").alias("first_line_no"))
        .withColumn("id_key", id_key("student_id"))
        .join(suggestions, "id_key", "left")
        .drop("id_key")
    )


@job
def merge_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the joined student table with its three inputs."""
    exports = Exports.from_tables(spark, data_dir)
    return reconcile(student_table(exports), exports)


@job
def unmatched_activity(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine activity that matches no student, and suggest likely roster matches."""
    exports = Exports.from_tables(spark, data_dir)
    roster_ids = materialize(exports.roster.select("student_id"))
    quarantine_path = f"{resolve_output_folder(spark, output_dir)}/unmatched_records"
    return suggest_roster_matches(
        save_table(unmatched_records(exports, roster_ids), quarantine_path), roster_ids
    )
