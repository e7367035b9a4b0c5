"""Test helpers for building input tables and comparing results."""

import csv
from collections import Counter
from contextlib import contextmanager
from datetime import datetime
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from earlybell.definitions import definition
from earlybell.session import shared_folder
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    SCHEMAS,
    table_path,
)
from earlybell.storage import files

# Small enough that the test inputs exercise the code paths for skewed keys.
SMALL_SLICE_ROWS = 20

ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def to_arrow_table(rows, schema):
    """Build an Arrow table from dicts, or from tuples that may omit trailing columns."""
    arrow_schema = pa.schema(
        (name, ARROW_TYPES[dtype]) for name, dtype in map(str.split, schema.split(","))
    )
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def frame(spark, rows, schema):
    """Create a DataFrame from rows and either a DDL schema or the name of an input table."""
    return spark.createDataFrame(to_arrow_table(rows, SCHEMAS.get(schema, schema)))


def add_file(data_dir, table, rows):
    """Append rows to a table in ``data_dir`` as a new Parquet part file."""
    table_dir = Path(table_path(data_dir, table))
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(rows, SCHEMAS[table]),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Unspecified tables are empty."""
    for table in SCHEMAS:
        add_file(data_dir, table, tables.get(table, []))
    return str(data_dir)


def read_table_rows(data_dir, table):
    return pq.read_table(table_path(data_dir, table)).to_pylist()


def run_sql(statement, data_dir):
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(table_path(data_dir, table))
            connection.sql(
                f"CREATE VIEW {table} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        result = connection.sql(statement)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]


def run_reference_query(name, data_dir):
    """Run the named result's reference SQL in DuckDB and return its rows."""
    return run_sql(definition(name), data_dir)


def collect_dicts(df):
    return [row.asDict() for row in df.collect()]


def _to_comparable(value):
    if isinstance(value, float):
        return round(value + 1e-12, 8)
    if isinstance(value, datetime):
        return value.timestamp()
    return (
        tuple(map(_to_comparable, value)) if isinstance(value, (list, tuple)) else value
    )


def assert_same_rows(df, expected):
    """Assert that ``df`` has the expected rows and column order, ignoring row order."""
    actual_counts, expected_counts = (
        Counter(_to_comparable(list(row.items())) for row in rows)
        for rows in (collect_dicts(df), expected)
    )
    unexpected = sorted(actual_counts - expected_counts, key=str)[:2]
    missing = sorted(expected_counts - actual_counts, key=str)[:2]
    assert (
        not unexpected and not missing
    ), f"unexpected: {unexpected}\nlacking: {missing}"


def csv_records(directory):
    """Read all CSV part files in order with ``csv.DictReader``, asserting that each has a UTF-8 BOM."""
    records = []
    for part in sorted(Path(directory).glob("part-*.csv")):
        assert part.read_bytes().startswith(b"\xef\xbb\xbf")
        with part.open(encoding="utf-8-sig", newline="") as file:
            records += csv.DictReader(file)
    return records


def write_csv(path, header, records, encoding="utf-8", line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", encoding=encoding, newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows([header, *records])


def write_csv_exports(data_dir, output_dir, parts=1, numbered=False):
    """Write the three export tables as CSV, optionally with line numbers or split into part files."""
    for table, name in EXPORT_FILE_NAMES.items():
        header = [*EXPORT_COLUMNS[table], *["line_no"] * numbered]
        rows = sorted(
            read_table_rows(data_dir, table),
            key=lambda row: row["line_no"],
            reverse=numbered,
        )
        records = [[row[column] for column in header] for row in rows]
        for part in range(parts):
            path = (
                output_dir / name / f"part-{part}.csv"
                if parts > 1
                else output_dir / name
            )
            write_csv(
                path,
                header,
                records[
                    part * len(records) // parts : (part + 1) * len(records) // parts
                ],
            )
    return str(output_dir)


def get_file_mtimes(directory):
    """Map every file under ``directory`` to its modification time in nanoseconds."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(directory).rglob("*")
        if path.is_file()
    }


def list_scratch_folders(spark):
    return set(Path(shared_folder(spark)).glob("earlybell-scratch-*"))


@contextmanager
def stopping_after(table_name):
    """Inject a failure right after a commit to the named keyed table, and assert that the enclosed job raises it."""
    original_write_text = files.write_text

    def write_then_fail(spark, path, text):
        original_write_text(spark, path, text)
        if f"/{table_name}/commits/" in path:
            raise RuntimeError("stopped for the test")

    with patch.object(files, "write_text", write_then_fail), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield
