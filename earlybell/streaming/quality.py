"""Streaming data cleaning and quality counts for the daily metrics."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from earlybell.catalog import job
from earlybell.functions.cells import as_date, is_blank, is_missing
from earlybell.ingest.exports import parse_metrics
from earlybell.ingest.placeholders import blank_flag_name
from earlybell.quality.events import get_repair_rules, build_repair_events
from earlybell.sources.tables import METRICS, stream_table
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import resolve_output_folder
from earlybell.streaming.runner import (
    create_append_writer,
    run_available_now,
    create_upsert_writer,
)

_COUNT_SCHEMA = "date_label string, row_count bigint, missing_ids bigint, missing_numeric bigint, type_mismatch bigint"


def with_blank_ids_as_null(records: DataFrame) -> DataFrame:
    """Flag blank student ids and set them to null.

    Placeholder ids depend on the row order of a full export, which is not available in a stream.
    """
    flag_col = blank_flag_name("student_id")
    flagged_df = records.withColumn(flag_col, is_blank("student_id"))
    return flagged_df.withColumn("student_id", when(~col(flag_col), col("student_id")))


def count_repairs_per_day(records: DataFrame) -> DataFrame:
    """Return running counts of records and repairs per metric date."""

    def count_repairs(event_type: str) -> Column:
        return sum(
            count_if(rule.needed)
            for rule in get_repair_rules(METRICS)
            if rule.event_type == event_type
        )

    fallback_label = when(is_missing("metric_date"), "missing").otherwise("invalid")
    return records.groupBy(
        coalesce(as_date("metric_date").cast("string"), fallback_label).alias(
            "date_label"
        )
    ).agg(
        count("*").alias("row_count"),
        count_repairs("missing_id").alias("missing_ids"),
        count_repairs("missing_numeric").alias("missing_numeric"),
        count_repairs("type_mismatch").alias("type_mismatch"),
    )


@job
def stream_metric_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Clean daily metrics as they arrive, log the repairs, and keep running counts per day."""
    folder = resolve_output_folder(spark, output_dir)
    records = with_blank_ids_as_null(
        stream_table(spark, data_dir, METRICS, files_per_batch)
    )
    counts_table = KeyedTable(
        spark, f"{folder}/metric_quality", _COUNT_SCHEMA, ["date_label"]
    )
    writers = {
        "clean_metrics": create_append_writer(
            f"{folder}/clean_metrics", parse_metrics(records)
        ),
        "metric_repairs": create_append_writer(
            f"{folder}/metric_repairs",
            build_repair_events(records, METRICS, get_repair_rules(METRICS)),
        ),
        "metric_quality": create_upsert_writer(
            counts_table, count_repairs_per_day(records)
        ),
    }
    run_available_now(folder, writers)
    return counts_table.read()
