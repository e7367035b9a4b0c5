"""Maintain a stored roster through idempotent, order-independent upserts."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.functions.cells import as_text, is_blank
from earlybell.ingest.exports import parse_roster
from earlybell.operators.rows import union_by_name
from earlybell.sources.tables import ROSTER, ROSTER_DETAIL_COLUMNS, SCHEMAS, read_table
from earlybell.storage.keyed_table import KeyedTable

_STUDENT_SCHEMA = ", ".join(
    [
        "student_id string",
        "line_no bigint",
        "first_line_no bigint",
        *(f"{name} string" for name in ROSTER_DETAIL_COLUMNS),
    ]
)


def _get_latest_records(*records: DataFrame) -> DataFrame:
    return (
        union_by_name(records)
        .groupBy("student_id")
        .agg(
            F.max("line_no").alias("line_no"),
            F.min("first_line_no").alias("first_line_no"),
            *(max_by(name, "line_no").alias(name) for name in ROSTER_DETAIL_COLUMNS),
        )
    )


class RosterStore:
    """Stores each student's latest record in ``students`` and records without an id in ``quarantine``.

    Placeholder ids are not assigned here because they depend on the row order of a full export.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.students = KeyedTable(
            spark, f"{folder}/roster", _STUDENT_SCHEMA, ["student_id"]
        )
        self.quarantine = KeyedTable(
            spark, f"{folder}/roster_quarantine", SCHEMAS[ROSTER], ["line_no"]
        )

    def apply(self, label: str, delivery: DataFrame) -> None:
        """Upsert raw roster records. Readers see the previous roster until the upsert completes."""
        records = parse_roster(delivery)
        has_blank_id = is_blank("student_id")
        quarantined = (
            records.filter(has_blank_id)
            .withColumn("student_id", as_text("student_id"))
            .distinct()
        )
        latest_records = _get_latest_records(
            records.filter(~has_blank_id).withColumn("first_line_no", col("line_no"))
        )
        updates = {
            "quarantine": partial(self.quarantine.upsert, label, quarantined),
            "students": partial(
                self.students.merge, label, latest_records, _get_latest_records
            ),
        }
        run_concurrently(delivery.sparkSession, updates)


@job
def apply_roster_delivery(
    spark: SparkSession, data_dir: str, output_dir: str, label: str
) -> DataFrame:
    """Upsert the roster records from a data directory into the stored roster."""
    store = RosterStore(spark, output_dir)
    store.apply(label, read_table(spark, data_dir, ROSTER))
    return store.students.read()
