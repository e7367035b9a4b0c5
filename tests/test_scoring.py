import logging
import random
from dataclasses import replace
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from earlybell.functions.numbers import percent
from earlybell.ingest import activity
from earlybell.ingest.exports import parse_metrics
from earlybell.operators.rows import union_by_name
from earlybell.scoring import profiles
from earlybell.scoring.history import risk_history_backfill
from earlybell.scoring.risk import score_students, with_risk
from earlybell.settings import COURSE_SETTINGS, InvalidSettings, Weights
from earlybell.sources.tables import METRICS
from tests.support import (
    assert_same_rows,
    run_reference_query,
    get_file_mtimes,
    frame,
    write_tables,
)

STUDENT_SCHEMA = "attendance_days bigint, practice_total_q double, trend_sign int, latest_note_date date"


def scored(
    spark, attendance_days, questions, trend, note_age_days, settings=COURSE_SETTINGS
):
    note_date = (
        None
        if note_age_days is None
        else settings.as_of - timedelta(days=note_age_days)
    )
    return with_risk(
        frame(spark, [(attendance_days, questions, trend, note_date)], STUDENT_SCHEMA),
        settings,
    ).first()


@pytest.mark.parametrize(
    ("student", "score", "level"),
    [
        ((0, 0, -1, None), 100, "CRITICAL"),
        ((0, 0, None, None), 90, "CRITICAL"),
        ((0, 0, None, 0), 75, "CRITICAL"),
        ((0, 7, None, 0), 74, "HIGH"),
        ((0, 210, None, 15), 52.5, "HIGH"),
        ((0, 210, 0, 30), 50, "HIGH"),
        ((0, 210, 1, 0), 35, "MEDIUM"),
        ((7, 210, 0, 15), 25, "MEDIUM"),
        ((14, 36, 0, 0), 24.86, "LOW"),
        ((40, 9999, 1, -5), 0, "LOW"),
        ((14, -50, 0, 400), 45, "MEDIUM"),
    ],
)
def test_known_scores(spark, student, score, level):
    result = scored(spark, *student)
    assert (result.risk_score, result.risk_level) == (score, level)


def test_custom_settings_change_score(spark):
    settings = replace(
        COURSE_SETTINGS,
        period_days=10,
        weights=Weights(1, 0, 0, 0),
        high_from=30,
        critical_from=60,
    )
    result = scored(spark, 4, 0, None, None, settings)
    assert (result.risk_score, result.recommended_action) == (
        60,
        "Contact parent immediately",
    )


@pytest.mark.parametrize(
    "change",
    [
        {"high_from": 25},
        {"high_from": 75},
        {"critical_from": 4},
        {"batch_size": 0},
        {"period_days": 0},
        {"as_of": "x"},
    ],
)
def test_invalid_settings_are_rejected(change):
    with pytest.raises(InvalidSettings):
        replace(COURSE_SETTINGS, **change)


@pytest.mark.parametrize(
    "shares", [(0.5, 0.5, 0.5, 0), (1.1, -0.1, 0, 0), (float("nan"), 1, 0, 0)]
)
def test_invalid_weights_are_rejected(shares):
    with pytest.raises(InvalidSettings):
        Weights(*shares)


def test_trend_compares_last_three_sessions_with_first_eleven(spark):
    cases = {
        "declining": ([10] * 11 + [0] * 3, -1),
        "improving": ([0] * 11 + [10] * 3, 1),
        "middle is ignored": ([5] * 11 + [90] * 20 + [5] * 3, 0),
        "overlapping": ([0, 10, 10, 10], 1),
        "constant tenths": ([45.1] * 14, 0),
        "too short": ([10, 20], None),
    }
    sessions = [
        (name, minutes) for name, (values, _) in cases.items() for minutes in values
    ]
    metrics_df = frame(
        spark,
        [(i, name, None, str(minutes)) for i, (name, minutes) in enumerate(sessions)],
        METRICS,
    )
    summaries_df = activity.summarize_metrics(parse_metrics(metrics_df), ["student_id"])
    trends = dict(summaries_df.select("student_id", activity.trend_sign()).collect())
    assert trends == {name: sign for name, (_, sign) in cases.items()}


def test_skewed_student_summary_is_exact_for_full_and_partial_aggregation(
    spark, small_slices
):
    line_nos = random.Random(1).sample(range(1000), 1000)
    metrics_df = parse_metrics(
        frame(
            spark,
            [(line_no, "guest", None, str(line_no), "2") for line_no in line_nos],
            METRICS,
        )
    )
    key_cols = ["student_id"]
    partials_df = union_by_name(
        activity.summarize_metrics(metrics_df.filter(f"line_no % 3 = {i}"), key_cols)
        for i in range(3)
    )
    for summaries_df in (
        activity.summarize_metrics(metrics_df, key_cols),
        activity.merge_summaries(partials_df, key_cols),
    ):
        [summary] = summaries_df.collect()
        assert [session.minutes for session in summary.edge_sessions] == [
            *range(11),
            997,
            998,
            999,
        ]
        assert (summary.early_minutes, summary.recent_minutes) == (5, 998)
        assert (
            summary.metric_rows,
            summary.attendance_days,
            summary.practice_total_q,
        ) == (1000, 999, 2000)


def test_session_order_is_preserved_when_presort_misorders_extreme_line_numbers(
    spark, capsys
):
    line_nos = [
        -(2**62),
        -(2**32) - 1,
        -1,
        *(step * 2**32 - step for step in range(16)),
        2**63 - 1,
    ]
    records = [
        (line_no, student, None, str(position))
        for student in "AB"
        for position, line_no in enumerate(line_nos)
    ]
    metrics_df = parse_metrics(
        frame(spark, random.Random(2).sample(records, len(records)), METRICS)
    )
    summaries_df = activity.summarize_metrics(metrics_df, ["student_id"])
    assert (
        summaries_df.select("edge_sessions.minutes").collect()
        == [([*range(11), 17, 18, 19],)] * 2
    )
    summaries_df.explain()
    assert "Sort [(shiftleft(" in capsys.readouterr().out


def test_infinite_metric_values_produce_valid_score(spark, tmp_path):
    metrics = [
        (line_no, "S1", "2026-09-01", value, value)
        for line_no, value in enumerate(["inf", "-inf", "1e999"])
    ]
    data_dir = write_tables(
        tmp_path, student_metadata=[(1, "S1")], daily_metrics=metrics
    )
    assert 0 <= score_students(spark, data_dir).first().risk_score <= 100


def test_percent_rounds_ties_exactly(spark):
    numerator = col("part")
    denominator = col("whole")
    df = frame(
        spark, [(1, 16), (3, 2000), (1, 400), (0, 0)], "part bigint, whole bigint"
    )
    rounded = df.select(
        percent(numerator, denominator, 1),
        percent(numerator, denominator, 1, halves_up=True),
    ).collect()
    assert rounded == [(6.2, 6.3), (0.2, 0.2), (0.2, 0.3), (0, 0)]


def test_scoring_logs_counts_only(spark, odd_dir, caplog):
    with caplog.at_level(logging.INFO, "earlybell"):
        num_students = score_students(spark, odd_dir).count()
    [message] = caplog.messages
    assert (
        message.startswith(f"Scored {num_students} students")
        and "CRITICAL" in message
        and "S0" not in message
    )


def test_single_date_backfill_overwrites_only_that_partition(spark, odd_dir, tmp_path):
    risk_history_backfill(spark, odd_dir, output_dir=str(tmp_path))
    mtimes_before = get_file_mtimes(tmp_path)
    day = date(2026, 9, 9)
    history_df = risk_history_backfill(
        spark, odd_dir, replace(COURSE_SETTINGS, as_of=day), str(tmp_path), since=day
    )
    changed_files = dict(mtimes_before.items() ^ get_file_mtimes(tmp_path).items())
    assert {
        path.parent.name for path in changed_files if path.suffix == ".parquet"
    } == {f"as_of={day}"}
    assert_same_rows(history_df, run_reference_query("risk_history_backfill", odd_dir))


def test_profile_comparison_runs_in_batches_and_records_rejection_reasons(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(profiles, "PROFILES_PER_PASS", 1)
    comparison_df = profiles.scoring_profile_comparison(
        spark, odd_dir, output_dir=str(tmp_path)
    )
    assert_same_rows(
        comparison_df, run_reference_query("scoring_profile_comparison", odd_dir)
    )
    assert dict(
        spark.read.parquet(str(tmp_path / "rejected_profiles"))
        .select("profile_name", "reason")
        .collect()
    ) == {
        "too heavy": "the weights do not add up to 1",
        "negative": "a weight lies outside 0 to 1",
        "not a number": "a weight lies outside 0 to 1",
        "unordered": "the thresholds do not increase",
        "unfinished": "a value is missing",
    }
