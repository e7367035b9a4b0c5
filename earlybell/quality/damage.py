"""Split CSV exports into valid and malformed records."""

from __future__ import annotations

import logging
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, when

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.operators.rows import union_by_name
from earlybell.sources.csv_exports import CsvExport
from earlybell.sources.csv_records import SOUND, strip_trailing_cr
from earlybell.sources.tables import EXPORT_COLUMNS, table_path
from earlybell.storage.workspace import resolve_output_folder, save_table

logger = logging.getLogger(__name__)

RECOVERED = "recovered"
DAMAGED_RECORDS = "damaged_records"


def salvage_export(
    spark: SparkSession, data_dir: str, table: str, folder: str
) -> DataFrame:
    """Write an export's valid records, quarantine malformed ones for review, and return each record's status."""
    export = CsvExport(spark, data_dir, table)
    is_valid = col("status") == SOUND
    records = export.records.withColumns(
        {name: export.cell(name) for name in EXPORT_COLUMNS[table]}
    )
    valid_records = records.filter(is_valid).select("line_no", *EXPORT_COLUMNS[table])
    raw_text = strip_trailing_cr(col("text")).alias("raw_text")
    malformed_records = records.filter(~is_valid).select(
        "file", "line_no", raw_text, col("status").alias("reason")
    )
    save_table(valid_records, table_path(f"{folder}/{RECOVERED}", table))
    save_table(malformed_records, table_path(f"{folder}/{DAMAGED_RECORDS}", table))
    logger.info("Salvaged %s; set aside: %s", table, export.damage)
    cells = array(*(cell for _, cell in export.cells())).cast("array<string>")
    return records.select(
        lit(table).alias("source_table"),
        "line_no",
        "status",
        "student_id",
        when(is_valid, cells).alias("cells"),
    )


@job
def salvage_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recover valid records from the three CSV exports, and report records with unclosed quotes or extra fields."""
    folder = resolve_output_folder(spark, output_dir)
    actions = {
        table: partial(salvage_export, spark, data_dir, table, folder)
        for table in EXPORT_COLUMNS
    }
    return union_by_name(run_concurrently(spark, actions).values())
