"""Streaming updates of risk scores and latest notes."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit, when

from earlybell.catalog import job
from earlybell.functions.cells import is_blank
from earlybell.ingest.activity import note_merge_aggregates, note_summaries
from earlybell.ingest.exports import Exports, parse_notes
from earlybell.operators.rows import union_by_name
from earlybell.plans.score_store import ScoreStore
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.sources.tables import METRICS, NOTES, stream_table
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import materialize, resolve_output_folder
from earlybell.streaming.runner import (
    run_available_now,
    foreach_labeled_batch,
    deduplicate_stream,
    create_upsert_writer,
)

_LATEST_NOTE_SCHEMA = "student_id string, line_no bigint, latest_note_date date, latest_note_text string, notes bigint"
_LIVE_SCORE_COLUMNS = (
    "student_id",
    "campus_id",
    "attendance_days",
    "practice_total_q",
    "trend_direction",
    "days_since_last_note",
    "risk_score",
    "risk_level",
)


def latest_notes(records: DataFrame) -> DataFrame:
    """Return each student's latest note and note count as a streaming aggregation.

    Every record is a candidate for the latest note, but the count is deduplicated by note id.
    """
    keys = ["student_id"]
    notes = parse_notes(records.filter(~is_blank("student_id")))
    keyed_df = notes.withColumn("own_line", when(isnull("note_id"), col("line_no")))
    deduplicated_df = note_summaries(
        deduplicate_stream(keyed_df, [*keys, "note_id", "own_line"]), keys
    )
    candidates_df = note_summaries(notes, keys).withColumn("note_rows", lit(0))
    latest_df = (
        deduplicated_df.unionByName(candidates_df)
        .groupBy(*keys)
        .agg(*note_merge_aggregates())
    )
    return latest_df.withColumnsRenamed(
        {"latest_note_line": "line_no", "note_rows": "notes"}
    )


@job
def stream_latest_note(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each student's latest note, handling late and duplicate records."""
    folder = resolve_output_folder(spark, output_dir)
    table = KeyedTable(
        spark, f"{folder}/latest_notes", _LATEST_NOTE_SCHEMA, ["student_id"]
    )
    notes = stream_table(spark, data_dir, NOTES, files_per_batch)
    run_available_now(
        folder, {"latest_notes": create_upsert_writer(table, latest_notes(notes))}
    )
    return table.read()


@job
def stream_risk_scores(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each student's risk score as metrics and notes arrive.

    The table is initialized from the full roster, and each micro-batch rescores only the affected students.
    """
    folder = resolve_output_folder(spark, output_dir)
    roster = materialize(
        Exports.from_tables(spark, data_dir).roster.select("student_id", "campus_id")
    )
    store = ScoreStore(spark, folder, settings)
    store.scores.sync(
        f"start-{uuid4().hex}", store.score(roster, store.activity.read())
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        metrics, notes = (
            batch_df.filter(col("source_table") == table) for table in (METRICS, NOTES)
        )
        updated_df = store.absorb(label, metrics, notes)
        store.scores.upsert(
            label,
            store.score(roster.join(updated_df, "student_id", "left_semi"), updated_df),
        )

    input_stream = union_by_name(
        stream_table(spark, data_dir, table, files_per_batch).withColumn(
            "source_table", lit(table)
        )
        for table in (METRICS, NOTES)
    )
    run_available_now(
        folder, {"risk_scores": foreach_labeled_batch(input_stream, process_batch)}
    )
    return store.scores.read().select(*_LIVE_SCORE_COLUMNS)
