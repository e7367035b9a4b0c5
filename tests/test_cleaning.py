"""Tests for cleaning and joining the exports. Names and malformed values are synthetic."""

import random
import re
from contextlib import suppress
from datetime import date
from math import inf

import pytest

from earlybell.functions.cells import (
    MISSING_TOKENS,
    as_date,
    as_measure,
    as_text,
    is_blank,
)
from earlybell.ingest.exports import Exports
from earlybell.ingest.series import build_series_blocks
from earlybell.ingest.students import student_table
from earlybell.quality.events import repair_events
from earlybell.quality.reconciliation import reconcile, unmatched_activity
from earlybell.sources.tables import METRICS, NOTES, ROSTER
from tests.support import frame


def make_exports(spark, roster=(), metrics=(), notes=()):
    return Exports.from_frames(
        frame(spark, roster, ROSTER),
        frame(spark, metrics, METRICS),
        frame(spark, notes, NOTES),
    )


@pytest.mark.parametrize(
    ("reader", "expected"),
    [
        (
            as_text,
            {
                **dict.fromkeys(MISSING_TOKENS),
                " ": " ",
                "NONE": "NONE",
                "Null": "Null",
                " NA": " NA",
            },
        ),
        (
            is_blank,
            {
                None: True,
                "n/a": True,
                "\t\N{NO-BREAK SPACE}": True,
                " a": False,
                "\N{ZERO WIDTH SPACE}": False,
            },
        ),
        (
            as_measure,
            {
                " 12 ": 12,
                "1e3": 1000,
                "+5": 5,
                ".5": 0.5,
                "5.": 5,
                "-3": -3,
                "-INF": -inf,
                " Infinity": inf,
            },
        ),
        (
            as_measure,
            dict.fromkeys(
                [
                    None,
                    "12d",
                    "12f",
                    "1,000",
                    "0x10",
                    "1_0",
                    "٤٥",
                    "NaN",
                    "e3",
                    "infinit",
                ],
                0,
            ),
        ),
        (
            as_date,
            {
                "2026-5-3": date(2026, 5, 3),
                "1677-09-22": date(1677, 9, 22),
                "2024-02-29": date(2024, 2, 29),
            },
        ),
        (
            as_date,
            dict.fromkeys(
                [
                    "2026-02-30",
                    " 2026-05-03",
                    "2026-05-03\n",
                    "2026-05-03T",
                    "2026",
                    "2262-04-12",
                ]
            ),
        ),
    ],
)
def test_cells_are_parsed_strictly(spark, reader, expected):
    cells_df = frame(spark, zip(expected), "cell string")
    assert dict(cells_df.select("cell", reader("cell")).collect()) == expected


def test_as_date_requires_exact_year_month_day_format(spark):
    def parse_strict_date(cell):
        match = re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", cell, re.ASCII)
        with suppress(ValueError):
            if match and date(1677, 9, 22) <= (
                parsed := date(*map(int, match.groups()))
            ) <= date(2262, 4, 11):
                return parsed

    def mutate(cell):
        for _ in range(rng.randrange(4)):
            position = rng.randrange(len(cell) + 1)
            replacement = rng.choice(["", *"0129--+T t:Z.\t\n\0\x7f٣é"])
            cell = cell[:position] + replacement + cell[position + rng.randrange(3) :]
        return cell

    rng = random.Random(5)
    valid_dates = [
        "2026-09-03",
        "2026-9-3",
        "2024-02-29",
        "1677-09-22",
        "2262-4-11",
        "1700-1-1",
        "2200-12-31",
    ]
    expected = {
        cell: parse_strict_date(cell)
        for cell in map(mutate, rng.choices(valid_dates, k=50_000))
    }
    assert (
        dict(
            frame(spark, zip(expected), "cell string")
            .select("cell", as_date("cell"))
            .collect()
        )
        == expected
    )


def test_placeholder_ids_share_one_sequence_beyond_999(spark):
    roster = [(line * 5000, None, "Nameless", "C1") for line in range(1, 1000)] + [
        (1, "S1", "Lina", " ")
    ]
    exports = make_exports(
        spark, roster, metrics=[(7, "", None, "1", "1")], notes=[(3, "N1", "\t")]
    )
    events = repair_events(exports).collect()
    assigned = {(event.source_table, event.line_no): event.assigned for event in events}
    assert len(set(assigned.values())) == len(events) == 1002
    assert assigned[ROSTER, 5000] == "UNKNOWN_001"
    assert assigned[ROSTER, 1] == "UNKNOWN_1000"
    assert assigned[METRICS, 7] == "UNKNOWN_1001"
    assert assigned[NOTES, 3] == "UNKNOWN_1002"


def test_roster_deduplication_keeps_entire_last_record(spark):
    roster = [
        (9, "S1", None, "C2", "0501234567"),
        (2, "S1", "Lina", "C1", "0500000000"),
    ]
    [latest] = make_exports(spark, roster).roster.collect()
    assert (
        latest.student_name,
        latest.campus_id,
        latest.parent_phone,
        latest.versions,
    ) == (None, "C2", "0501234567", 2)


def test_student_table_aggregates_all_metrics_and_selects_latest_note(spark):
    exports = make_exports(
        spark,
        roster=[
            (1, "S1", "Lina", "C1"),
            (2, "S2", "Omar", "C1"),
            (3, "S3", "Noor", "C1"),
        ],
        metrics=[
            (1, "S1", "2026-09-01", "", "10"),
            (2, "S1", "soon", "40", "12"),
            (3, "S1", "soon", "40", "many"),
        ],
        notes=[
            (5, "N1", "S1", None, "2026-09-02", "later line"),
            (4, "N2", "S1", None, "2026-09-02", "earlier line"),
            (1, "N3", "S1", None, None, "undated"),
            (2, "N4", "S2", None, "last week", "only undated"),
        ],
    )
    columns = (
        "session_total_min",
        "practice_total_q",
        "attendance_days",
        "latest_note_date",
        "latest_note_text",
    )
    assert student_table(exports).orderBy("student_id").select(*columns).collect() == [
        (80, 22, 2, date(2026, 9, 2), "earlier line"),
        (0, 0, 0, None, "only undated"),
        (0, 0, 0, None, None),
    ]


def test_from_frames_accepts_typed_and_missing_columns(spark):
    exports = Exports.from_frames(
        frame(spark, [(1, 7)], "line_no int, student_id int"),
        frame(
            spark,
            [(1, 7, 45.5), (2, 7, None)],
            "line_no int, student_id int, session_attended_min double",
        ),
        frame(
            spark,
            [(1, 7, date(2026, 9, 2))],
            "line_no int, student_id int, note_date date",
        ),
    )
    columns = ("student_id", "campus_id", "session_total_min", "latest_note_date")
    assert student_table(exports).select(*columns).collect() == [
        ("7", "UNKNOWN_001", 45.5, date(2026, 9, 2))
    ]


@pytest.mark.parametrize("is_heavy", [True, False])
def test_long_series_is_split_into_blocks_without_data_loss(spark, request, is_heavy):
    if is_heavy:
        request.getfixturevalue("small_slices")
    metrics = [(line * 70_000, "S1", "never", str(line), "0") for line in range(250)]
    exports = make_exports(
        spark, [(1, "S1", "Guest", "C1"), (2, "S2", "Omar", "C1")], metrics
    )
    *blocks, empty_block = (
        build_series_blocks(exports.roster, exports.metrics, length=7)
        .orderBy("student_id", "block_no")
        .collect()
    )
    assert [
        minutes for block in blocks for minutes in block.daily_session_series
    ] == list(range(250))
    assert [block.daily_dates for block in blocks] == [[None] * 7] * 35 + [[None] * 5]
    assert empty_block == ("S2", 1, None, None, None)


def test_reconciliation_fails_on_duplicate_student_id(spark):
    exports = make_exports(spark, [(1, "S1", "Lina", "C1")])
    students_df = student_table(exports)
    with pytest.raises(Exception, match="holds a student_id twice"):
        reconcile(students_df.union(students_df), exports).collect()


def test_unmatched_records_are_quarantined(spark, odd_dir, tmp_path):
    summary = unmatched_activity(spark, odd_dir, output_dir=str(tmp_path)).collect()
    assert (
        spark.read.parquet(str(tmp_path / "unmatched_records")).count()
        == sum(row.row_count for row in summary)
        > 0
    )
