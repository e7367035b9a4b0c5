"""Tests for the synthetic school data generator."""

from collections import Counter

import numpy as np

from earlybell.cli import main
from earlybell.plans import demo
from earlybell.plans.demo import SyntheticSchool, demo_run, run_demo
from earlybell.sources.tables import EXPORT_FILE_NAMES
from tests.support import csv_records

# Per cohort: (mean minutes, variance of minutes, mean questions).
EXPECTED = {
    "CRITICAL": (2, 2, 1),
    "HIGH": (15, 25, 3),
    "MEDIUM": (35, 64, 8),
    "LOW": (50, 25, 15),
}


def test_cohorts_and_dirty_records_match_expected_distributions(spark, tmp_path):
    students = sorted(run_demo(SyntheticSchool(spark, 1_001), str(tmp_path)).collect())
    assert [row.cohort for row in students] == ["CRITICAL"] * 150 + ["HIGH"] * 250 + [
        "MEDIUM"
    ] * 400 + ["LOW"] * 201
    assert list(Counter(row.campus_id for row in students).values()) == [15] * 66 + [11]
    assert Counter(row.roster_records for row in students) == {1: 971, 2: 30}
    roster = csv_records(tmp_path / "exports" / "student_metadata.csv")
    assert [row["student_name"].endswith(" DUPE") for row in roster] == [
        False
    ] * 1_001 + [True] * 30
    daily_metrics = [
        metric
        for row in students
        for metric in zip(row.minutes, row.questions, strict=True)
    ]
    assert (
        len(daily_metrics) == 14_014
        and sum(questions in ("abc", "many", "?") for _, questions in daily_metrics)
        == 280
    )
    assert 680 < sum(None in metric for metric in daily_metrics) <= 700
    assert 0.63 < np.mean([bool(row.note_dates) for row in students]) < 0.77

    for cohort, (mean_minutes, minutes_var, mean_questions) in EXPECTED.items():
        for column, mean, variance in (
            ("minutes", mean_minutes, minutes_var),
            ("questions", mean_questions, mean_questions),
        ):
            raw_values = [
                value
                for row in students
                if row.cohort == cohort
                for value in row[column]
            ]
            values = np.array(
                [int(value) for value in raw_values if value and value.isdigit()]
            )
            assert abs(values.mean() - mean) < 4 * (variance / len(values)) ** 0.5
            assert 0.85 < values.var() / variance < 1.15


def test_seeded_exports_are_independent_of_partitioning(spark, tmp_path):
    assert main(["demo", "--output", str(tmp_path), "--students", "20"]) == 0
    assert (tmp_path / "dashboard_pages" / "index.htm").exists()
    no_coalesce_session = spark.newSession()
    no_coalesce_session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    SyntheticSchool(no_coalesce_session, 20).write(str(tmp_path / "again"))
    for name in EXPORT_FILE_NAMES.values():
        assert (
            csv_records(tmp_path / "again" / name)
            == csv_records(tmp_path / "exports" / name)
            != []
        )


def test_dirty_records_are_sampled_without_ranking_all_rows(
    spark, tmp_path, monkeypatch
):
    def spy_with_rank(df, *args):
        ranked_row_counts.append(df.count())
        return with_rank(df, *args)

    ranked_row_counts, with_rank = [], demo.with_rank
    monkeypatch.setattr(demo, "with_rank", spy_with_rank)
    SyntheticSchool(spark, 500).write(str(tmp_path))
    daily_metrics = csv_records(tmp_path / "student_daily_metrics.csv")
    assert [(row["metric_date"], row["student_id"]) for row in daily_metrics] == [
        (f"2026-05-{day:02d}", f"DEMO{student:06d}")
        for day in range(1, 15)
        for student in range(1, 501)
    ]
    assert (
        sum(row["practice_questions"] in ("abc", "many", "?") for row in daily_metrics)
        == 140
    )
    assert max(ranked_row_counts) < len(daily_metrics) / 100


def test_empty_school_returns_no_rows(spark, empty_dir):
    assert demo_run(spark, empty_dir).isEmpty()
