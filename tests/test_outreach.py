"""Check outreach planning and metrics against hand-computed results. All students and phone numbers are synthetic."""

from dataclasses import replace
from datetime import date

import pytest

from earlybell.outreach.facilitators import (
    ContactSchedule,
    reassign_unscheduled_students,
)
from earlybell.outreach.follow_up import absence_response_times
from earlybell.outreach.routing import parent_message_routes
from earlybell.settings import COURSE_SETTINGS, InvalidSettings
from tests.support import frame, write_tables


@pytest.mark.parametrize(
    ("largest_family", "routes"),
    [
        (6, [("shared_number", None)] * 7),
        (7, [("send", "F0"), *[("with_sibling", "F0")] * 6]),
    ],
)
def test_routes_one_message_per_family_and_skips_shared_numbers(
    spark, tmp_path, largest_family, routes
):
    roster = [
        (1, "A", None, "C", "050-111-2222"),
        (2, "B", None, "C", "0501112222"),
        (3, "C", None, "C", "000000000"),
    ]
    roster += [(10 + i, f"F{i}", None, "C", "0509999999") for i in range(7)]
    # One day of attendance gives A a slightly lower priority than sibling B.
    data_dir = write_tables(
        tmp_path,
        student_metadata=roster,
        daily_metrics=[(1, "A", "2026-09-01", "30", "0")],
    )
    routed_rows = sorted(
        parent_message_routes(
            spark, data_dir, replace(COURSE_SETTINGS, largest_family=largest_family)
        ).collect()
    )
    assert [row[-2:] for row in routed_rows] == [
        ("with_sibling", "B"),
        ("send", "B"),
        ("no_phone", None),
        *routes,
    ]


def test_reassigns_highest_risk_unscheduled_student_to_earliest_free_slot(spark):
    schema = """
        student_id string, campus_id string, facilitator_email string, risk_score double, risk_level string, line_no int
    """
    rows = [(f"S{i}", "A", "busy", 90.0 - i, "CRITICAL", i) for i in range(6)]
    rows += [
        ("T", "A", "half", 60.0, "HIGH", 6),
        ("U", "A", "idle", 5.0, "LOW", 7),
        ("V", "B", "far", 5.0, "LOW", 8),
    ]
    monday = date(2026, 9, 14)
    tuesday = date(2026, 9, 15)
    reassigned_df = reassign_unscheduled_students(
        frame(spark, rows, schema),
        ContactSchedule(monday, date(2026, 9, 16), per_day=1),
    )
    assert sorted(
        reassigned_df.select("student_id", "handed_to", "contact_date").collect()
    ) == [
        ("S2", "idle", monday),
        ("S3", "half", tuesday),
        ("S4", "idle", tuesday),
        ("S5", None, None),
    ]


def test_response_time_is_measured_from_third_absent_day_to_next_note(spark, tmp_path):
    absences = {
        "prompt": (2, 3, 4),
        "slow": (1, 2, 3, 4),
        "open": (7, 8, 9),
        "regular": (5, 6),
    }
    attendance = [
        (student_id, day)
        for student_id in absences
        for day in range(1, 15)
        if day not in absences[student_id]
    ]
    notes = [("prompt", 4), ("slow", 2), ("slow", 10), ("open", 8), ("open", 20)]
    data_dir = write_tables(
        tmp_path,
        student_metadata=[
            (line_no, student_id, None, "A")
            for line_no, student_id in enumerate(absences)
        ],
        daily_metrics=[
            (line_no, student_id, f"2026-09-{day}", "45", "0")
            for line_no, (student_id, day) in enumerate(attendance)
        ],
        facilitator_notes=[
            (line_no, None, student_id, None, f"2026-09-{day}")
            for line_no, (student_id, day) in enumerate(notes)
        ],
    )
    assert absence_response_times(spark, data_dir).collect() == [("A", 3, 2, 1, 3.5, 5)]
    with pytest.raises(InvalidSettings, match="at most 63"):
        absence_response_times(
            spark, data_dir, replace(COURSE_SETTINGS, period_days=90)
        )
