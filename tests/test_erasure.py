"""Tests for erasing student data from stored tables. All students and replies are synthetic."""

import json

import pyarrow.parquet as pq
import pytest

from earlybell.plans import erasure
from earlybell.plans.erasure import PII_TABLES, erase_departed_students
from tests.support import get_file_mtimes, read_table_rows, write_tables


def make_reply_json(*student_id_lists):
    blocks = (
        {"type": "tool_use", "input": {"students": [{"student_id": s} for s in ids]}}
        for ids in student_id_lists
    )
    return json.dumps(list(blocks))


CALLS = [
    (["stays", "leaver", None, "stays"], make_reply_json(["stays"])),
    (["stays"], make_reply_json(["stays"], [" LEAVER"])),
    (["stays"], '[{"type": "text", "text": "leaver, cut off'),
    (["other"], make_reply_json(["other"])),
    (["Leaver"], None),
]
SCHOOL_TABLES = {
    "student_metadata": [
        (1, "leaver", "First"),
        (2, "stays"),
        (3, " Leaver ", "Second"),
        (4, "N/A"),
        (5, None),
    ],
    "daily_metrics": [
        *((line_no, "LEAVER") for line_no in range(60)),
        (60, "stays"),
        (61, "stays"),
        (62, " stays"),
    ],
    "facilitator_notes": [(1, "N1", "leaver"), (2, "N1", "leaver")],
    "student_outcomes": [
        ("leaver", 1, 1, True),
        ("N/A", 1, 1, True),
        ("stays", 1, 1, False),
        ("other",),
    ],
    "model_calls": [
        {"batch_id": n, "student_ids": ids, "content": text}
        for n, (ids, text) in enumerate(CALLS)
    ]
    * 2,
}


def read_all_parquet_as_text(directory):
    return str(
        [pq.read_table(path).to_pylist() for path in directory.rglob("part-*.parquet")]
    ).lower()


def test_erases_departed_students_from_all_tables_and_reports_counts(
    spark, tmp_path, small_slices
):
    data_dir = write_tables(tmp_path / "in", **SCHOOL_TABLES)
    output_dir = tmp_path / "out"
    input_mtimes = get_file_mtimes(data_dir)
    assert erase_departed_students(spark, data_dir, str(output_dir)).collect() == [
        ("student_metadata", 5, 3, 2, 0),
        ("daily_metrics", 63, 3, 2, 0),
        ("facilitator_notes", 2, 0, 0, 0),
        ("student_outcomes", 4, 3, 3, 0),
        ("model_calls", 10, 10, 2, 6),
    ]
    calls = {
        row["batch_id"]: (row["student_ids"], row["content"])
        for row in read_table_rows(output_dir / "tables", "model_calls")
    }
    assert (calls[0], calls[3], calls[4]) == (
        (["stays", None, "stays"], None),
        CALLS[3],
        ([], None),
    )
    assert (
        "leaver" not in read_all_parquet_as_text(output_dir)
        and get_file_mtimes(data_dir) == input_mtimes
    )

    retained_rows = [
        sorted(read_table_rows(output_dir / "tables", table), key=str)
        for table in PII_TABLES
    ]
    erase_departed_students(spark, data_dir, str(output_dir))
    assert [
        sorted(read_table_rows(output_dir / "tables", table), key=str)
        for table in PII_TABLES
    ] == retained_rows


def test_restart_recovers_partially_overwritten_table(spark, tmp_path, monkeypatch):
    def fail_mid_write(df, path):
        if path.endswith("tables/daily_metrics.parquet") and df.count() == 3:
            save_table(df.limit(1), path)
            raise OSError("stopped for the test")
        return save_table(df, path)

    data_dir = write_tables(tmp_path / "in", **SCHOOL_TABLES)
    save_table = erasure.save_table
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(erasure, "save_table", fail_mid_write)
        erase_departed_students(spark, data_dir, str(tmp_path / "out"))
    audit_rows = erase_departed_students(
        spark, data_dir, str(tmp_path / "out")
    ).collect()
    assert [row.rows_after for row in audit_rows] == [3, 3, 0, 3, 10]
    assert "leaver" not in read_all_parquet_as_text(tmp_path / "out")
