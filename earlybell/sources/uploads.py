"""Parse CSV files uploaded by independent campuses, stored as one file per row.

Every file has its own header, so columns are resolved per file. Each file is parsed within its row,
with no shuffle or Python UDF, so a malformed file cannot affect the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    coalesce,
    col,
    get,
    posexplode,
    size,
    transform,
    when,
)

from earlybell.catalog import job
from earlybell.functions.cells import as_text
from earlybell.functions.csv_text import split_fields, split_records, unquote
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    HEADER_ALIASES,
    METRICS,
    NOTES,
    ROSTER,
    UPLOADS,
    read_table,
)
from earlybell.storage.workspace import resolve_output_folder, save_table

_FILE_COLUMNS = ("file_id", "upload_id", "file_name")


def parse_files(uploads: DataFrame) -> DataFrame:
    """Parse each file into its ``header``, data ``lines``, per-record field counts (``widths``) and ``status``."""
    records = col("records")
    header = coalesce(transform(split_fields(get(records, 0)), unquote), array())
    status = (
        when(size("header") == 0, "empty")
        .when(size("widths") == 0, "header_only")
        .when(array_max("widths") > size("header"), "malformed")
        .otherwise("ok")
    )
    return (
        uploads.select(*_FILE_COLUMNS, split_records(col("content")).alias("records"))
        .select(
            *_FILE_COLUMNS,
            header.alias("header"),
            F.slice(records, 2, size(records)).alias("lines"),
        )
        .withColumn("widths", transform("lines", lambda line: size(split_fields(line))))
        .withColumn("status", status)
    )


def extract_file_records(files: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Explode parsed files into records with string ``columns`` and a 1-based ``record_no`` per file.

    Missing columns, fields missing from short records and missing-value tokens become null.
    """

    def find_column_index(name: str) -> Column:
        position = array_position("header", name)
        if name in HEADER_ALIASES:
            position = when(position > 0, position).otherwise(
                array_position("header", HEADER_ALIASES[name])
            )
        return (position - 1).cast("int")

    source_columns = ("upload_id", "file_name")
    cells = (
        get("fields", col("places")[index]).alias(name)
        for index, name in enumerate(columns)
    )
    return (
        files.withColumn("places", array(*map(find_column_index, columns)))
        .select(*source_columns, "places", posexplode("lines").alias("index", "line"))
        .withColumn("fields", split_fields(col("line")))
        .select(
            *source_columns,
            (col("index").cast("bigint") + 1).alias("record_no"),
            *cells,
        )
        .withColumns({name: unquote(col(name)) for name in columns})
        .withColumns({name: as_text(name) for name in columns})
    )


def read_uploaded_export(uploads: DataFrame, table: str, folder: str) -> DataFrame:
    """Return the records from all valid uploaded files of one export.

    Parsed files are saved under ``folder``, partitioned by status, which quarantines the malformed ones.
    """
    parsed = parse_files(uploads.filter(col("file_name") == EXPORT_FILE_NAMES[table]))
    files = save_table(parsed, f"{folder}/{table}_files", partition_by=["status"])
    return extract_file_records(
        files.filter(col("status") == "ok"), EXPORT_COLUMNS[table]
    ).drop("file_name")


@job
def upload_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the structure of every uploaded CSV file before it is loaded."""
    return parse_files(read_table(spark, data_dir, UPLOADS)).select(
        *_FILE_COLUMNS,
        "status",
        "header",
        size("widths").cast("bigint").alias("records"),
        size(F.filter("widths", lambda width: width < size("header")))
        .cast("bigint")
        .alias("short_records"),
        size(F.filter("widths", lambda width: width > size("header")))
        .cast("bigint")
        .alias("long_records"),
    )


@job
def read_roster_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded roster files into one table of strings, regardless of column order."""
    return read_uploaded_export(
        read_table(spark, data_dir, UPLOADS),
        ROSTER,
        resolve_output_folder(spark, output_dir),
    )


@job
def read_metric_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded metric files of both layouts into one table, preserving record order."""
    return read_uploaded_export(
        read_table(spark, data_dir, UPLOADS),
        METRICS,
        resolve_output_folder(spark, output_dir),
    )


@job
def read_note_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Read the uploaded note files, including multiline free text, into one table."""
    return read_uploaded_export(
        read_table(spark, data_dir, UPLOADS),
        NOTES,
        resolve_output_folder(spark, output_dir),
    )
