"""Tests for the physical plan properties required to run at scale."""

import re

import pytest

from earlybell.learning.sampling import review_sample
from earlybell.reports.rankings import top_ten_at_risk
from earlybell.reports.summaries import level_distribution
from earlybell.scoring.risk import read_scored_students
from earlybell.settings import COURSE_SETTINGS
from earlybell.sources.uploads import upload_file_audit


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_scoring_scans_metrics_once_prunes_columns_and_avoids_python_udfs(
    spark, sample_dir, plan_of
):
    plan = plan_of(level_distribution(spark, sample_dir))
    schemas = re.findall(r"ReadSchema: (.*)", plan)
    assert sum("session_attended_min" in schema for schema in schemas) == 1
    assert not re.search(
        "note_text|student_name|parent_phone|metric_date", " ".join(schemas)
    )
    assert not re.search("Python|Pandas|Cartesian|NestedLoop", plan)


def test_scoring_avoids_single_partition_and_collect_list(spark, sample_dir, plan_of):
    assert not re.search(
        "SinglePartition|collect_list",
        plan_of(read_scored_students(spark, sample_dir, COURSE_SETTINGS)),
    )


def test_top_ten_avoids_global_sort(spark, sample_dir, plan_of):
    plan = plan_of(top_ten_at_risk(spark, sample_dir))
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_review_sample_applies_window_limit_before_shuffle(spark, sample_dir, plan_of):
    assert re.search(
        r"row_number\(\), 3, Partial", plan_of(review_sample(spark, sample_dir))
    )


def test_upload_audit_parses_records_once_without_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(upload_file_audit(spark, sample_dir))
    assert (
        plan.count("regexp_extract_all(CASE WHEN StartsWith(content") == 1
        and "Exchange" not in plan
    )
