"""Tests that compare CSV upload processing with Python's CSV reader and with a separate run per upload."""

import csv
import io
from collections import defaultdict

from earlybell.functions.cells import MISSING_TOKENS
from earlybell.plans.upload_runs import (
    UPLOAD_SCORE_COLUMNS,
    score_campus_uploads,
    upload_run_status,
)
from earlybell.sources.tables import (
    EXPORT_COLUMNS,
    EXPORT_FILE_NAMES,
    METRICS,
    NOTES,
    ROSTER,
    UPLOADS,
)
from earlybell.sources.uploads import (
    read_metric_files,
    read_note_files,
    read_roster_files,
    upload_file_audit,
)
from tests.support import (
    assert_same_rows,
    run_reference_query,
    read_table_rows,
    write_tables,
)


class UploadedFile:
    def __init__(self, row):
        self.upload_id = row["upload_id"]
        self.name = row["file_name"]
        buffer = io.StringIO(
            row["content"].removeprefix("\N{BYTE ORDER MARK}"), newline=""
        )
        self.header, *self.lines = [line for line in csv.reader(buffer) if line] or [[]]
        num_short = sum(len(line) < len(self.header) for line in self.lines)
        num_long = sum(len(line) > len(self.header) for line in self.lines)
        self.status = (
            "empty"
            if not self.header
            else "header_only" if not self.lines else "malformed" if num_long else "ok"
        )
        self.audit = {name: row[name] for name in ("file_id", "upload_id", "file_name")}
        self.audit |= {
            "status": self.status,
            "header": self.header,
            "records": len(self.lines),
        }
        self.audit |= {"short_records": num_short, "long_records": num_long}

    def cell(self, line, name):
        if name.endswith("_date") and name not in self.header:
            name = "date"
        value = next(
            (value for column, value in zip(self.header, line) if column == name), None
        )
        return None if value in MISSING_TOKENS else value

    def records(self, table, row_number_col):
        return [
            {
                row_number_col: row_number,
                **{name: self.cell(line, name) for name in EXPORT_COLUMNS[table]},
            }
            for row_number, line in enumerate(self.lines, start=1)
            if self.status == "ok" and self.name == EXPORT_FILE_NAMES[table]
        ]


def load_uploaded_files(data_dir):
    return [UploadedFile(row) for row in read_table_rows(data_dir, UPLOADS)]


def get_run_status(files):
    statuses = {
        table: files.get(name) and files[name].status
        for table, name in EXPORT_FILE_NAMES.items()
    }
    if None in statuses.values():
        return "missing_file"
    return (
        "malformed_file"
        if "malformed" in statuses.values()
        else "ok" if statuses[ROSTER] == "ok" else "no_students"
    )


def test_file_audit_and_records_match_python_csv_reader(spark, any_dir):
    files = load_uploaded_files(any_dir)
    assert_same_rows(upload_file_audit(spark, any_dir), [file.audit for file in files])
    for table, reader in {
        ROSTER: read_roster_files,
        METRICS: read_metric_files,
        NOTES: read_note_files,
    }.items():
        expected = [
            {"upload_id": file.upload_id, **row}
            for file in files
            for row in file.records(table, "record_no")
        ]
        assert_same_rows(reader(spark, any_dir), expected)


def test_each_upload_matches_standalone_run(spark, any_dir, tmp_path):
    uploads = defaultdict(dict)
    for file in load_uploaded_files(any_dir):
        uploads[file.upload_id][file.name] = file

    statuses, scores = [], []
    for upload_id, files in uploads.items():
        status, students, warnings = get_run_status(files), {}, []
        if status == "ok":
            exports = {
                table: files[name].records(table, "line_no")
                for table, name in EXPORT_FILE_NAMES.items()
            }
            data_dir = write_tables(tmp_path / str(upload_id), **exports)
            students = {
                row["student_id"]: row | {"upload_id": upload_id}
                for row in run_reference_query("student_table", data_dir)
            }
            scores += [
                students[row["student_id"]] | row
                for row in run_reference_query("score_students", data_dir)
            ]
            warnings = run_reference_query("quality_events", data_dir)
        counts = {
            "students_processed": len(students),
            "data_quality_warnings": len(warnings),
        }
        statuses.append(
            {
                "upload_id": upload_id,
                "status": status,
                "exit_code": int(status != "ok"),
                **counts,
            }
        )

    assert_same_rows(upload_run_status(spark, any_dir), statuses)
    scored_df = score_campus_uploads(spark, any_dir, output_dir=str(tmp_path))
    assert_same_rows(
        scored_df,
        [{name: row[name] for name in UPLOAD_SCORE_COLUMNS} for row in scores],
    )
    expected_failures = {
        row["upload_id"]: row["status"] for row in statuses if row["exit_code"]
    }
    assert (
        dict(spark.read.parquet(str(tmp_path / "failed_uploads")).collect())
        == expected_failures
    )


def test_parser_tolerates_large_fields_and_malformed_quoting(spark, tmp_path):
    # These files are synthetic; the second is intentionally corrupted.
    text = 'a "quote",\r\n' * 100_000
    contents = [
        'student_id,note_text\n1,"'
        + text.replace('"', '""')
        + '"\n2,5" tall\n3,lone\rreturn\n  \n',
        'student_id,note_text\n1,"never closed\n2,"a"b',
        "student_id\n1,too many",
    ]
    uploads = [
        (i, i, EXPORT_FILE_NAMES[NOTES], None, content)
        for i, content in enumerate(contents)
    ]
    notes_df = read_note_files(
        spark,
        write_tables(tmp_path / "in", campus_uploads=uploads),
        str(tmp_path / "out"),
    )
    valid_rows = (
        notes_df.filter("upload_id = 0")
        .orderBy("record_no")
        .select("student_id", "note_text")
        .collect()
    )
    assert valid_rows == [
        ("1", text),
        ("2", '5" tall'),
        ("3", "lone\rreturn"),
        ("  ", None),
    ]
    quarantined_df = spark.read.parquet(
        str(tmp_path / "out" / "facilitator_notes_files" / "status=malformed")
    )
    assert [file.file_id for file in quarantined_df.collect()] == [2]
