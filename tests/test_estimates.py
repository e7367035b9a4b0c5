"""Check approximate aggregations and sampling against exact results."""

import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, when

from earlybell.learning.sampling import review_sample, stratified_sample
from earlybell.outreach.engagement import approx_active_students
from earlybell.quality.profiles import dominant_metric_values, find_dominant_values
from earlybell.reports.summaries import PERCENTILES, approx_score_percentiles
from earlybell.sources.tables import EXPORT_COLUMNS, METRICS
from tests.support import run_reference_query, read_table_rows


def test_percentile_rank_error_is_within_one_percent(spark, any_dir):
    scores_by_campus = defaultdict(list)
    for student in run_reference_query("score_students", any_dir):
        scores_by_campus[student["campus_id"]].append(student["risk_score"])
    for campus in approx_score_percentiles(spark, any_dir).collect():
        scores = sorted(scores_by_campus.pop(campus.campus_id))
        assert campus.students == len(scores)
        for name, quantile in PERCENTILES.items():
            min_rank = math.floor((quantile - 0.01) * len(scores))
            max_rank = math.ceil((quantile + 0.01) * len(scores))
            assert campus[name] in scores[max(min_rank, 1) - 1 : max_rank]
    assert not scores_by_campus


def test_active_students_are_estimated_within_five_percent(spark, any_dir):
    missing_id_lines = {
        row["line_no"]
        for row in run_reference_query("missing_id_placeholders", any_dir)
        if row["source_table"] == METRICS
    }
    active_by_date = defaultdict(list)
    for row in run_reference_query("clean_metrics", any_dir):
        was_active = max(row["session_attended_min"], row["practice_questions"]) > 0
        if was_active and row["metric_date"] and row["line_no"] not in missing_id_lines:
            active_by_date[row["metric_date"]].append(row["student_id"])

    estimates = approx_active_students(spark, any_dir).collect()
    assert {row.metric_date: row.active_rows for row in estimates} == {
        day: len(ids) for day, ids in active_by_date.items()
    }
    for row in estimates:
        weekly_ids = {
            student_id
            for day, ids in active_by_date.items()
            if 0 <= (row.metric_date - day).days < 7
            for student_id in ids
        }
        assert row.daily_students == pytest.approx(
            len(set(active_by_date[row.metric_date])), rel=0.05, abs=2
        )
        assert row.weekly_students == pytest.approx(len(weekly_ids), rel=0.05, abs=2)


def test_dominant_value_counts_are_within_error_bounds(spark, any_dir):
    rows = read_table_rows(any_dir, METRICS)
    exact_counts = Counter(
        (name, row[name])
        for row in rows
        for name in EXPORT_COLUMNS[METRICS]
        if row[name] is not None
    )
    approx_counts = {
        (name, value): count
        for name, value, count in dominant_metric_values(spark, any_dir).collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= 0.01 * len(rows)
    } <= set(approx_counts)
    for key, estimate in approx_counts.items():
        assert (
            exact_counts[key] >= 0.005 * len(rows) >= abs(estimate - exact_counts[key])
        )


def test_finds_dominant_value_in_high_cardinality_column(spark):
    id_col = col("id")
    injected_col = when(id_col % 100 == 0, "one percent").when(
        id_col % 201 == 1, "too rare"
    )
    value_col = injected_col.otherwise(id_col.cast("string"))
    [result] = find_dominant_values(
        spark.range(400_000).select(value_col.alias("cell")), ["cell"]
    ).collect()
    assert (
        result.raw_value == "one percent" and abs(result.estimated_rows - 4000) <= 2000
    )


def test_review_sample_draws_up_to_three_per_stratum(spark, any_dir):
    students = {
        row["student_id"]: row for row in run_reference_query("score_students", any_dir)
    }
    stratum_sizes = Counter(
        (row["campus_id"], row["risk_level"]) for row in students.values()
    )
    sample = review_sample(spark, any_dir).collect()
    expected_slots = [
        (*stratum, slot + 1)
        for stratum, size in stratum_sizes.items()
        for slot in range(min(3, size))
    ]
    assert sorted(row[:3] for row in sample) == sorted(expected_slots)
    assert len({row.student_id for row in sample}) == len(sample)
    assert sum(row.weight for row in sample) == pytest.approx(len(students))
    for row in sample:
        assert (row.group_size, row.risk_score) == (
            stratum_sizes[row[:2]],
            students[row.student_id]["risk_score"],
        )


def test_stratified_sample_is_unbiased_and_deterministic_per_seed(spark):
    students_df = spark.range(30_000).selectExpr(
        "id div 10 AS campus_id",
        "'LOW' AS risk_level",
        "concat('S', id) AS student_id",
        "id % 10 AS risk_score",
    )
    sample = set(stratified_sample(students_df, seed=1).collect())
    assert sample == set(
        stratified_sample(students_df.repartition(7, "student_id"), seed=1).collect()
    )
    assert sample != set(stratified_sample(students_df, seed=2).collect())
    assert Counter(row.risk_score for row in sample) == pytest.approx(
        dict.fromkeys(range(10), 900), rel=0.12
    )
