"""Tests that jobs that sort or hash all metric records scale task count, not task size, with the input."""

import re

import pytest

from earlybell.catalog import all_jobs
from earlybell.concurrency import TASK_ROWS_SETTING
from earlybell.ingest.exports import Exports
from earlybell.scoring.history import risk_history
from earlybell.settings import COURSE_SETTINGS
from earlybell.sources.tables import METRICS, ROSTER
from tests.support import assert_same_rows, run_reference_query, read_table_rows

NUM_TASKS = 10


@pytest.fixture
def task_rows(spark, odd_dir, small_slices):
    """Lower the rows per task so the metrics need ``NUM_TASKS`` tasks, more than the session default."""
    rows_per_task = len(read_table_rows(odd_dir, METRICS)) // NUM_TASKS
    spark.conf.set(TASK_ROWS_SETTING, rows_per_task)
    yield rows_per_task
    spark.conf.unset(TASK_ROWS_SETTING)


@pytest.fixture
def tasks_by_keys(capsys):
    """Return a function that maps partition keys to task count for each hash shuffle AQE cannot coalesce."""

    def get_task_counts(df):
        df.explain()
        shuffles = re.findall(
            r"hashpartitioning\((.*), (\d+)\), REPARTITION_BY_NUM",
            capsys.readouterr().out,
        )
        return {
            re.sub(r"#\d+L?", "", keys): int(num_tasks) for keys, num_tasks in shuffles
        }

    return get_task_counts


@pytest.fixture
def checked(spark, odd_dir, task_rows):
    """Return a function that runs a job, checks it against its reference query and returns the result."""

    def run_and_validate(job_name):
        result_df = all_jobs()[job_name](spark, odd_dir)
        assert_same_rows(result_df, run_reference_query(job_name, odd_dir))
        return result_df

    return run_and_validate


def test_level_transitions_task_count_scales_with_weeks_per_record(
    spark, odd_dir, checked, tasks_by_keys
):
    assert (
        tasks_by_keys(checked("level_transitions"))["student_id, _part"]
        >= 7 * NUM_TASKS
    )
    spark.conf.set(TASK_ROWS_SETTING, len(read_table_rows(odd_dir, ROSTER)))
    assert (
        tasks_by_keys(all_jobs()["level_transitions"](spark, odd_dir))["student_id"]
        == 8
    )


def test_repeated_metric_days_bounds_task_size(checked, tasks_by_keys):
    result_df = checked("repeated_metric_days")
    assert (
        result_df.rdd.getNumPartitions()
        == tasks_by_keys(result_df)["student_id, metric_date"]
        >= NUM_TASKS
    )


def test_risk_history_bounds_join_and_write_task_size(spark, odd_dir, checked):
    checked("risk_history_backfill")
    assert (
        risk_history(
            Exports.from_tables(spark, odd_dir), COURSE_SETTINGS
        ).rdd.getNumPartitions()
        >= NUM_TASKS
    )


def test_note_effect_bounds_task_size(checked, tasks_by_keys):
    assert tasks_by_keys(checked("note_effect"))["student_id"] >= NUM_TASKS


def test_calendar_rescore_bounds_task_size_for_both_scores(checked, tasks_by_keys):
    task_counts = tasks_by_keys(checked("calendar_rescore"))
    assert (
        min(task_counts["student_id"], task_counts["student_id, _middle"]) >= NUM_TASKS
    )
