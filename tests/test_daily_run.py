"""End-to-end tests of the daily job, through both the Python API and the CLI."""

import json
import logging
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from earlybell.catalog import all_jobs
from earlybell.cli import main
from earlybell.drafting.templates import DEFAULT_TEMPLATES
from earlybell.ingest.exports import Exports
from earlybell.plans.daily_run import DailyRun, publish_outputs
from earlybell.settings import COURSE_SETTINGS
from tests.services import read_recorded_requests, make_scripted_service
from tests.support import (
    assert_same_rows,
    csv_records,
    run_reference_query,
    list_scratch_folders,
    write_csv,
    write_csv_exports,
    write_tables,
)


def read_run_log(output_dir):
    return json.loads(Path(output_dir, "run_log.json").read_text())


def daily(input_dir, output_dir, *options):
    return main(
        [
            "daily",
            "--input",
            str(input_dir),
            "--output",
            str(output_dir),
            "--as-of",
            "2026-09-14",
            *options,
        ]
    )


def test_run_from_csv_produces_expected_outputs_and_is_idempotent(
    spark, odd_dir, tmp_path
):
    exports = Exports.from_csv(spark, write_csv_exports(odd_dir, tmp_path / "in"))
    service = make_scripted_service(tmp_path / "sent")
    run = DailyRun(
        spark,
        exports,
        DEFAULT_TEMPLATES,
        str(tmp_path / "out"),
        COURSE_SETTINGS,
        service,
    )
    scores = run_reference_query("score_students", odd_dir)
    batch_rows = run_reference_query("draft_batches", odd_dir)
    request_count = sum(row["slot"] == 1 for row in batch_rows)
    for _ in range(2):
        result = run.run()
        assert result.exit_code == 0
        assert_same_rows(result.outputs["students"].select(*scores[0]), scores)
        assert_same_rows(
            result.outputs["priority_list"],
            run_reference_query("priority_list", odd_dir),
        )
        messages = csv_records(tmp_path / "out" / "parent_messages")
        assert [record["whatsapp_message"] for record in messages] == ["Hello"] * len(
            batch_rows
        )
        log = read_run_log(tmp_path / "out")
        assert (log["students_processed"], log["total_tokens"]) == (
            len(scores),
            230 * request_count,
        )
        assert (
            log["api_calls_made"]
            == len(read_recorded_requests(tmp_path / "sent"))
            == request_count
        )


def test_publish_outputs_returns_manifest_and_overwrites_previous_outputs(
    spark, odd_dir, tmp_path
):
    manifest = publish_outputs(
        spark, odd_dir, output_dir=str(tmp_path / "out")
    ).collect()
    [report] = run_reference_query("risk_report", odd_dir)
    assert {row.output_key: row.row_count for row in manifest} == {
        "priority_list": report["students"],
        "dashboard": report["students"],
        "whatsapp": report["critical_count"] + report["high_count"],
        "report": 1,
        "run_log": 1,
        **{
            f"campus_{row['campus_id']}": row["total_students"]
            for row in run_reference_query("campus_summary", odd_dir)
        },
    }
    assert len(
        {row.location for row in manifest if Path(row.location).exists()}
    ) == len(manifest)

    small_data_dir = write_tables(
        tmp_path / "in", student_metadata=[(1, "S1", None, "new")]
    )
    assert {
        row.row_count
        for row in publish_outputs(
            spark, small_data_dir, output_dir=str(tmp_path / "out")
        ).collect()
    } == {1}
    assert len(list((tmp_path / "out" / "campus_lists").glob("campus=*"))) == 1


def test_run_without_service_persists_scores_only_in_student_table(
    spark, odd_dir, tmp_path
):
    scratch_before = list_scratch_folders(spark)
    scores = run_reference_query("score_students", odd_dir)
    result = DailyRun(
        spark,
        Exports.from_tables(spark, odd_dir),
        DEFAULT_TEMPLATES,
        str(tmp_path),
        COURSE_SETTINGS,
    ).run()
    assert_same_rows(result.outputs["students"].select(*scores[0]), scores)
    assert read_run_log(tmp_path)["students_processed"] == len(scores)
    assert read_run_log(tmp_path)["fallbacks_triggered"] == len(
        run_reference_query("draft_batches", odd_dir)
    )
    for folder in list_scratch_folders(spark) - scratch_before:
        assert "notes_component" not in spark.read.parquet(str(folder / "rows")).columns


def test_failure_writes_partial_run_log_without_logging_pii(spark, tmp_path, caplog):
    # The name and phone number are synthetic.
    data_dir = write_tables(
        tmp_path / "in",
        student_metadata=[(1, "S1", "Private Name", "C1", "0501234567")],
    )
    error = ValueError("cannot write Private Name, 0501234567")

    def fail(output):
        raise error

    with caplog.at_level(logging.INFO, "earlybell"):
        exports = Exports.from_tables(spark, data_dir)
        result = DailyRun(
            spark,
            exports,
            DEFAULT_TEMPLATES,
            str(tmp_path),
            COURSE_SETTINGS,
            on_written=fail,
        ).run()
    assert (result.exit_code, result.error) == (1, error)
    assert read_run_log(tmp_path)["students_processed"] == 1
    assert read_run_log(tmp_path)["errors_encountered"] == ["unrecoverable_error"]
    assert (
        "ValueError" in caplog.text
        and "Private" not in caplog.text
        and "0501234567" not in caplog.text
    )


def test_cli_applies_options_to_daily_run(spark, odd_dir, tmp_path):
    assert (
        daily(
            write_csv_exports(odd_dir, tmp_path / "in"),
            tmp_path / "out",
            "--critical-from",
            "60",
            "--pages",
        )
        == 0
    )
    assert len(list(tmp_path.glob("out/dashboard_pages/*/students-*.htm"))) == len(
        run_reference_query("campus_summary", odd_dir)
    )
    critical_rows = [
        row
        for row in run_reference_query("score_students", odd_dir)
        if row["risk_score"] >= 60
    ]
    assert read_run_log(tmp_path / "out")["critical_count"] == len(critical_rows)


def test_run_fails_on_missing_export(spark, tmp_path):
    assert daily(tmp_path / "nowhere", tmp_path) == 1
    assert read_run_log(tmp_path)["students_processed"] == 0
    assert read_run_log(tmp_path)["errors_encountered"] == ["unrecoverable_error"]


def test_empty_roster_writes_no_output(spark, empty_dir, tmp_path):
    assert daily(empty_dir, tmp_path, "--format", "parquet") == 1
    assert publish_outputs(spark, empty_dir, output_dir=str(tmp_path)).isEmpty()
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "options",
    [
        "--high-from 80",
        "--batch-size 0",
        "--parallel-calls -1",
        "--drafting on",
        "--drafting maybe",
        "--as-of soon",
    ],
)
def test_invalid_options_fail_fast(odd_dir, tmp_path, options):
    assert daily(odd_dir, tmp_path, *options.split()) == 1
    assert not list(tmp_path.iterdir())


def test_cli_lists_and_runs_jobs(spark, odd_dir, tmp_path, capsys):
    assert main(["list"]) == 0
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == list(
        all_jobs()
    )
    assert (
        main(
            [
                "run",
                "campus_summary",
                "--data",
                odd_dir,
                "--save",
                str(tmp_path / "result"),
            ]
        )
        == 0
    )
    assert_same_rows(
        spark.read.parquet(str(tmp_path / "result")),
        run_reference_query("campus_summary", odd_dir),
    )
    assert main(["run", "no_such_job", "--data", odd_dir]) == 1
    assert main(["run", "draft_with_service", "--data", odd_dir]) == 1


def test_cli_accepts_search_option(spark, odd_dir, tmp_path):
    output_path = str(tmp_path / "found")
    assert (
        main(
            [
                "run",
                "dashboard_search",
                "--data",
                odd_dir,
                "--search",
                ":HIGH:MIR",
                "--save",
                output_path,
            ]
        )
        == 0
    )
    expected = [
        row | {"search_no": 1}
        for row in run_reference_query("dashboard_search", odd_dir)
        if row["search_no"] == 2
    ]
    assert_same_rows(spark.read.parquet(output_path), expected)


def test_missing_api_key_fails_before_any_io(spark, tmp_path, caplog):
    model_options = [
        "--model-url",
        "https://model.example",
        "--model",
        "some-model",
        "--model-key-variable",
        "UNSET_KEY",
    ]
    assert daily(tmp_path / "nowhere", tmp_path, *model_options) == 1
    assert "UNSET_KEY" in caplog.text and not list(tmp_path.iterdir())


def read_run_outputs(output_dir):
    """Read a run's outputs for comparison, ignoring the run timestamp and part file names."""
    rows_by_path = {}
    for path in Path(output_dir).rglob("[!._]*.*"):
        if path.is_file() and path.name != "run_log.json":
            is_parquet = path.suffix == ".parquet"
            rows = (
                pq.ParquetFile(path).read().to_pylist()
                if is_parquet
                else path.read_bytes().split(b"\n")
            )
            output_path = path.parent if path.name.startswith("part-") else path
            rows_by_path.setdefault(output_path.relative_to(output_dir), []).extend(
                map(str, rows)
            )
    return (
        {output_path: sorted(rows) for output_path, rows in rows_by_path.items()}
        | read_run_log(output_dir)
        | {"run_timestamp": None}
    )


def test_rerun_after_partial_failure_matches_clean_run(spark, tmp_path):
    def make_run(student_id, campus_id, output_name):
        data_dir = write_tables(
            tmp_path / f"{student_id}-{output_name}",
            student_metadata=[(1, student_id, None, campus_id)],
        )
        return DailyRun(
            spark,
            Exports.from_tables(spark, data_dir),
            DEFAULT_TEMPLATES,
            str(tmp_path / output_name),
            COURSE_SETTINGS,
        )

    def fail(output):
        raise OSError("stopped for the test")

    assert (
        replace(make_run("earlier", "A", "out"), with_pages=True).run().exit_code == 0
    )
    current_run = make_run("current", "B", "out")
    assert replace(current_run, one_by_one=True, on_written=fail).run().exit_code == 1
    student_ids = [
        csv_records(tmp_path / "out" / name)[0]["student_id"]
        for name in ("priority_list", "parent_messages")
    ]
    assert student_ids == ["current", "earlier"]

    assert (
        current_run.run().exit_code
        == replace(make_run("current", "B", "clean"), with_pages=True).run().exit_code
        == 0
    )
    assert read_run_outputs(tmp_path / "out") == read_run_outputs(tmp_path / "clean")


def test_cli_supports_extra_roster_columns_custom_template_fields_and_long_period(
    spark, empty_dir, tmp_path
):
    input_dir = write_csv_exports(empty_dir, tmp_path / "in")
    # The name is synthetic.
    write_csv(
        Path(input_dir, "student_metadata.csv"),
        ["student_id", "student_name", "Bus No."],
        [["S1", "Lina", "7"]],
    )
    templates_dir = write_tables(
        tmp_path / "own", message_templates=[("CRITICAL", None, "About {student_name}")]
    )
    options = [
        "--templates",
        f"{templates_dir}/message_templates.parquet",
        "--any-template-field",
        "--roster-columns",
    ]
    assert daily(input_dir, tmp_path / "out", *options, "--period-days", "90") == 0
    student = spark.read.parquet(str(tmp_path / "out" / "students")).first()
    assert (student["Bus No."], student.whatsapp_message) == ("7", "About Lina")
