"""Read and write CSV files that spreadsheet programs open correctly."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyarrow import csv
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, concat_ws, expr, lit, struct, to_csv
from pyspark.sql.types import StructType

from earlybell.concurrency import task_count
from earlybell.functions.csv_text import BYTE_ORDER_MARK, QUOTE_ESCAPE_OPTIONS
from earlybell.storage import files
from earlybell.storage.named_files import write_files_lazily
from earlybell.storage.workspace import create_overwrite_writer

# Just under the row limit of spreadsheet programs.
ROWS_PER_FILE = 1_000_000

_CSV_OPTIONS = {"header": True, "lineSep": "\n", **QUOTE_ESCAPE_OPTIONS}
_NO_TRIM_OPTIONS = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}

# Manifest of the files written by ``write_sheets``. The leading underscore makes readers of the folder skip it.
_SHEET_MANIFEST = "_sheets"

# The reader maps an unquoted empty field to this sentinel and then to null, so a quoted "" stays an empty string.
_NULL_SENTINEL = "\0null\0"


def write_spreadsheet(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    *,
    keep_empty_text: bool = True,
) -> None:
    """Write ``df`` as CSV files under ``path``, preserving row order.

    Every file starts with a byte-order mark, without which spreadsheets garble Arabic, and a header.
    Quotes are escaped by doubling and whitespace is preserved. Unless ``keep_empty_text`` is set, empty
    strings are written as nulls. The ``partition_by`` columns appear in folder names, not in the files.
    """
    first_column = df.columns[0]
    create_overwrite_writer(
        df.withColumnRenamed(first_column, BYTE_ORDER_MARK + first_column), path
    ).partitionBy(*partition_by).save(
        format="csv",
        **_CSV_OPTIONS,
        emptyValue='""' if keep_empty_text else "",
        **_NO_TRIM_OPTIONS,
        maxRecordsPerFile=ROWS_PER_FILE,
    )


def _is_local_filesystem(spark: SparkSession, path: str) -> bool:
    return files.full_uri(spark, path).startswith("file:")


def repartition_by_sheet(
    df: DataFrame, path: str, group_col: str, sheet_col: str
) -> DataFrame:
    """Repartition ``df`` for writing under ``path``, keeping each sheet in a single partition.

    Spark's writer numbers files by task, so it needs range partitioning, which costs an extra pass over ``df``.
    On a local or mounted file system, files are named by sheet, so hash partitioning is enough.
    """
    # File creation dominates the cost, so set the partition count explicitly to prevent coalescing by size.
    repartition = (
        df.repartition
        if _is_local_filesystem(df.sparkSession, path)
        else df.repartitionByRange
    )
    return repartition(task_count(df.sparkSession), group_col, sheet_col)


def write_sheets(df: DataFrame, path: str, group_col: str, sheet_col: str) -> None:
    """Write CSV files like ``write_spreadsheet``, optimized for many small partition folders.

    Each ``group_col`` value gets one folder and must be path-safe. ``sheet_col`` numbers the parts of a group,
    each small enough to fit in memory. Neither column is written to the files. ``df`` must be sorted by both,
    either globally or within the partitions from ``repartition_by_sheet``.

    On a local or mounted file system, Spark's writer may spawn several processes per file to set permissions.
    To avoid this, the tasks write the same content directly and record their files in a manifest.
    """
    spark = df.sparkSession
    output_df = df.drop(sheet_col)
    if not _is_local_filesystem(spark, path):
        write_spreadsheet(output_df, path, [group_col])
        return

    # Overwrite with an empty DataFrame to clear previous output. The _SUCCESS marker is written only at the end.
    empty_writer = create_overwrite_writer(output_df.limit(0), path).option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    empty_writer.partitionBy(group_col).save(format="csv")
    columns = output_df.drop(group_col).columns
    csv_row = to_csv(struct(*columns), _CSV_OPTIONS | _NO_TRIM_OPTIONS)
    part_number = expr(f"repeat('0', 6 - length(STRING({sheet_col}))) || {sheet_col}")
    lines_df = df.select(
        concat_ws(
            "", lit(f"{group_col}="), group_col, lit("/part-"), part_number, lit(".csv")
        ).alias("path"),
        concat(csv_row, lit("\n")).alias("content"),
    )
    write_files_lazily(
        lines_df, path, f"{BYTE_ORDER_MARK}{','.join(columns)}\n"
    ).write.parquet(f"{path}/{_SHEET_MANIFEST}")
    files.write_text(spark, f"{path}/_SUCCESS", "")


def read_spreadsheet(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    *,
    keep_empty_text: bool = True,
) -> DataFrame:
    """Read all files written by ``write_spreadsheet`` under ``path``."""
    null_value = _NULL_SENTINEL if keep_empty_text else ""
    reader = spark.read.options(
        **_CSV_OPTIONS, multiLine=True, recursiveFileLookup=True, nullValue=null_value
    )
    return reader.schema(schema).csv(path)


def read_sheets(
    spark: SparkSession, path: str, schema: str, columns: Sequence[str]
) -> DataFrame:
    """Read ``columns`` from all files written by ``write_sheets`` under ``path``.

    If a manifest exists, the tasks open its files directly without listing any directories.
    """
    if not files.exists(spark, f"{path}/{_SHEET_MANIFEST}"):
        return read_spreadsheet(spark, path, schema).select(*columns)
    uri = files.full_uri(spark, path)
    fields = StructType.fromDDL(schema)
    string_types = dict.fromkeys(columns, pa.string())

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        null_options = {
            "null_values": [""],
            "strings_can_be_null": True,
            "quoted_strings_can_be_null": False,
        }
        convert_options = csv.ConvertOptions(
            column_types=string_types, include_columns=columns, **null_options
        )
        for batch in batches:
            for relative_path in batch["path"].to_pylist():
                with fs.open_input_file(f"{root}/{relative_path}") as file:
                    read_options = csv.ReadOptions(
                        use_threads=False, block_size=file.size() + 1
                    )
                    yield from csv.read_csv(
                        file,
                        read_options,
                        csv.ParseOptions(newlines_in_values=True),
                        convert_options,
                    ).to_batches()

    manifest_df = (
        spark.read.schema("path string")
        .parquet(f"{path}/{_SHEET_MANIFEST}/part-*")
        .repartition(task_count(spark))
    )
    raw_df = manifest_df.mapInArrow(
        read_partition, ", ".join(f"{name} string" for name in columns)
    )
    return raw_df.select(*(col(name).cast(fields[name].dataType) for name in columns))


def save_spreadsheet(
    df: DataFrame, path: str, *, keep_empty_text: bool = True
) -> DataFrame:
    """Write ``df`` as one folder of CSV files and read it back."""
    write_spreadsheet(df, path, keep_empty_text=keep_empty_text)
    return read_spreadsheet(
        df.sparkSession, path, df.schema, keep_empty_text=keep_empty_text
    )
