"""Tests that streaming results match batch results regardless of arrival order or interruptions."""

from datetime import date

import pytest

from earlybell.catalog import all_jobs
from earlybell.sources.tables import CALLS, METRICS, NOTES, ROSTER
from earlybell.streaming.attendance import stream_absence_alerts
from tests.support import (
    add_file,
    assert_same_rows,
    run_reference_query,
    stopping_after,
    read_table_rows,
)

# Maps each streaming job to the first table its micro-batches commit to.
FIRST_COMMITS = {
    "stream_metric_quality": "metric_quality",
    "stream_risk_scores": "activity",
    "stream_latest_note": "latest_notes",
    "stream_campus_attendance": "attendance_calendars",
    "stream_absence_alerts": "absence_calendars",
    "stream_call_health": "call_health",
    "stream_retry_pairs": "retry_pairs",
}


@pytest.mark.parametrize("name", FIRST_COMMITS)
def test_stream_resumes_without_data_loss_or_duplicates(spark, odd_dir, tmp_path, name):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"

    def run_stream(*batch_nos):
        for batch_no in batch_nos:
            for table in (METRICS, NOTES, CALLS):
                add_file(input_dir, table, read_table_rows(odd_dir, table)[batch_no::4])
        return all_jobs()[name](
            spark, str(input_dir), output_dir=str(output_dir), files_per_batch=1
        )

    add_file(input_dir, ROSTER, read_table_rows(odd_dir, ROSTER))
    run_stream(2)
    with stopping_after(FIRST_COMMITS[name]):
        run_stream(0)
    assert_same_rows(run_stream(3, 1), run_reference_query(name, odd_dir))
    assert_same_rows(run_stream(), run_reference_query(name, odd_dir))

    if name == "stream_metric_quality":
        clean_rows = spark.read.parquet(str(output_dir / "clean_metrics")).collect()
        assert sorted(row.line_no for row in clean_rows) == sorted(
            row["line_no"] for row in read_table_rows(odd_dir, METRICS)
        )
        repairs = [
            event
            for event in run_reference_query("quality_events", odd_dir)
            if event["source_table"] == METRICS
        ]
        assert spark.read.parquet(str(output_dir / "metric_repairs")).count() == len(
            repairs
        )


def test_late_records_merge_split_and_retract_alerts(spark, tmp_path):
    def ingest_and_get_alerts(minutes_by_day):
        add_file(
            tmp_path,
            METRICS,
            [
                (day, "S1", f"2026-09-{day}", minutes)
                for day, minutes in minutes_by_day.items()
            ],
        )
        alerts = stream_absence_alerts(
            spark, str(tmp_path), str(tmp_path / "out")
        ).collect()
        return sorted((alert.first_date, alert.absent_days) for alert in alerts)

    assert ingest_and_get_alerts(dict.fromkeys([1, 2, 3, 5, 6, 7], "0")) == [
        (date(2026, 9, 1), 3),
        (date(2026, 9, 5), 3),
    ]
    assert ingest_and_get_alerts({4: "sick"}) == [(date(2026, 9, 1), 7)]
    assert ingest_and_get_alerts({2: "45"}) == [(date(2026, 9, 3), 5)]
    assert ingest_and_get_alerts({5: "45", 2: "0"}) == []
