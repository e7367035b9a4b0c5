"""Tests for facilitator and management report files, read back without Spark where possible."""

import json
import math
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import Row

from earlybell.plans.run_log import run_log
from earlybell.reports.campuses import campus_lists
from earlybell.reports.dashboard import (
    DASHBOARD_COLUMNS,
    SearchFilter,
    dashboard_records,
    dashboard_search,
)
from earlybell.reports.document import SECTIONS, render_report
from earlybell.reports.management import risk_report
from earlybell.reports.pages import dashboard_directory, dashboard_pages
from earlybell.reports.parent_messages import parent_message_export
from earlybell.reports.rankings import priority_list
from earlybell.storage.files import CLAIM_MARKER_DIR
from tests.support import (
    assert_same_rows,
    csv_records,
    run_reference_query,
    write_tables,
)


def read_json_lines(folder):
    part_files = sorted(Path(folder).glob("part-*"))
    return [
        json.loads(line)
        for part_file in part_files
        for line in part_file.read_bytes().splitlines()
    ]


@pytest.mark.parametrize("in_parts", [False, True])
def test_priority_list_is_written_in_rank_order(
    spark, odd_dir, tmp_path, many_partitions, request, in_parts
):
    if in_parts:
        request.getfixturevalue("small_slices")
    priority_list(spark, odd_dir, output_dir=str(tmp_path))
    assert (len(list((tmp_path / "priority_list").glob("part-*"))) > 1) == in_parts
    expected = sorted(
        run_reference_query("priority_list", odd_dir), key=lambda row: row["rank"]
    )
    actual = csv_records(tmp_path / "priority_list")
    assert list(actual[0]) == list(expected[0])
    assert [record["student_id"] for record in actual] == [
        row["student_id"] for row in expected
    ]


def test_campus_lists_are_partitioned_by_campus_with_summary_row(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("earlybell.reports.campuses.SHEET_STUDENTS", 12)
    campus_lists(spark, odd_dir, output_dir=str(tmp_path))
    summaries = {
        row["campus_id"]: row for row in run_reference_query("campus_summary", odd_dir)
    }
    assert {path.name for path in tmp_path.iterdir()} == {
        "campus_lists",
        CLAIM_MARKER_DIR,
    }
    partition_dirs = list((tmp_path / "campus_lists").glob("campus=*"))
    assert len({partition_dir.name.lower() for partition_dir in partition_dirs}) == len(
        summaries
    )
    for partition_dir in partition_dirs:
        summary, *students = csv_records(partition_dir)
        expected = summaries[summary["campus_id"]]
        assert {name: summary[name] for name in expected} == {
            name: str(value) for name, value in expected.items()
        }
        assert [int(student["rank"]) for student in students] == list(
            range(1, expected["total_students"] + 1)
        )
        assert {student["campus_id"] for student in students} == {summary["campus_id"]}
        assert len(list(partition_dir.glob("part-*"))) <= math.ceil(len(students) / 12)
    assert len(list(tmp_path.rglob("part-*"))) > len(partition_dirs)


def test_parent_messages_preserve_roster_order_and_exact_text(
    spark, odd_dir, tmp_path, many_partitions
):
    parent_message_export(spark, odd_dir, output_dir=str(tmp_path))
    line_nos = {
        row["student_id"]: row["line_no"]
        for row in run_reference_query("clean_roster", odd_dir)
    }
    expected = sorted(
        run_reference_query("parent_message_export", odd_dir),
        key=lambda row: line_nos[row["student_id"]],
    )
    actual = csv_records(tmp_path / "parent_messages")
    assert actual == [
        {name: value or "" for name, value in row.items()} for row in expected
    ]


def test_dashboard_records_are_escaped_for_script_tags(spark, any_dir, tmp_path):
    records_df = dashboard_records(spark, any_dir, output_dir=str(tmp_path))
    expected = run_reference_query("dashboard_values", any_dir)
    assert_same_rows(records_df.drop("record"), expected)
    for *values, record in records_df.collect():
        assert not any(markup in record for markup in ("</", "<!--", "\n"))
        assert list(json.loads(record).items()) == list(zip(DASHBOARD_COLUMNS, values))
    campuses = [
        line["campus_id"]
        for line in read_json_lines(tmp_path / "dashboard" / "campuses")
    ]
    assert campuses == sorted({row["campus_id"] for row in expected})


def test_dashboard_pages_list_each_student_once_and_escape_markup(
    spark, any_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("earlybell.reports.pages.PAGE_STUDENTS", 25)
    ranks = {
        row["student_id"]: row["rank"]
        for row in run_reference_query("campus_lists", any_dir)
    }
    expected = {
        (row["campus_id"], ranks[row["student_id"]]): row
        for row in run_reference_query("dashboard_values", any_dir)
    }
    summaries = {
        row["campus_id"]: row for row in run_reference_query("campus_summary", any_dir)
    }
    for page_info in dashboard_pages(
        spark, any_dir, output_dir=str(tmp_path)
    ).collect():
        path = Path(urlparse(page_info.location).path)
        html = path.read_text(encoding="utf-8")
        assert path.suffix == ".htm" and html.startswith("<!DOCTYPE html>")
        assert html.count("</script") == 2 and "<!--" not in html
        page = json.loads(re.search('application/json">(.*?)</script', html)[1])
        assert summaries[page_info.campus_id].items() <= page.items()
        assert (
            len(page["students"]) == page_info.students
            and page_info.first_rank == 25 * (page_info.page - 1) + 1
        )
        for rank, student in enumerate(page["students"], start=page_info.first_rank):
            assert student == {
                "rank": rank,
                **expected.pop((page_info.campus_id, rank)),
            }
    assert not expected


def test_every_student_is_reachable_from_index_page(
    spark, odd_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr("earlybell.reports.pages.PAGE_STUDENTS", 7)
    monkeypatch.setattr("earlybell.reports.pages.PAGE_CAMPUSES", 2)
    previous_data_dir = write_tables(
        tmp_path / "earlier", student_metadata=[(1, "S", None, "gone")]
    )
    dashboard_directory(spark, previous_data_dir, output_dir=str(tmp_path))
    directory_df = dashboard_directory(spark, odd_dir, output_dir=str(tmp_path))

    def name_sort_key(student):
        return (
            student["student_name"] is None,
            (student["student_name"] or "").strip(" ").lower(),
            student["line_no"],
        )

    roster = sorted(run_reference_query("clean_roster", odd_dir), key=name_sort_key)
    levels = {
        row["student_id"]: row["risk_level"]
        for row in run_reference_query("score_students", odd_dir)
    }
    campuses = [None, *sorted({student["campus_id"] for student in roster}), None]
    assert sorted(row[:-1] for row in directory_df.collect()) == sorted(
        (
            row["student_id"],
            row["student_name"],
            campus,
            levels[row["student_id"]],
            campus_no,
            prev_campus,
            next_campus,
            row_no,
        )
        for campus_no, (prev_campus, campus, next_campus) in enumerate(
            zip(campuses, campuses[1:], campuses[2:]), start=1
        )
        for row_no, row in enumerate(
            (row for row in roster if row["campus_id"] == campus), start=1
        )
    )
    for row in directory_df.collect():
        page = json.loads(
            re.search(
                'application/json">(.*?)</script', (tmp_path / row.link).read_text()
            )[1]
        )
        assert row.student_id in [student["student_id"] for student in page["students"]]

    visited = set()
    stack = [tmp_path / "dashboard_pages" / "index.htm"]
    while stack:
        if (path := stack.pop().resolve()) not in visited:
            visited.add(path)
            stack += [
                path.parent / target
                for target in re.findall('<a href="([^"#]+)', path.read_text())
            ]
    assert visited == set(tmp_path.rglob("*.htm"))


def test_search_treats_wildcards_as_literals_and_allows_empty_filter(spark, odd_dir):
    matches_df = dashboard_search(
        spark,
        odd_dir,
        searches=[
            SearchFilter(name_part="%"),
            SearchFilter(name_part=".*"),
            SearchFilter(),
        ],
    )
    assert dict(matches_df.groupBy("search_no").count().collect()) == {
        3: len(run_reference_query("clean_roster", odd_dir))
    }


def test_risk_report_writes_all_tables(spark, odd_dir, tmp_path):
    risk_report(spark, odd_dir, output_dir=str(tmp_path))
    for name in (
        "level_distribution",
        "top_ten_at_risk",
        "campus_summary",
        "level_deep_dives",
        "quality_summary",
    ):
        assert_same_rows(
            spark.read.parquet(str(tmp_path / "report" / name)),
            run_reference_query(name, odd_dir),
        )
    method = spark.read.parquet(str(tmp_path / "report" / "method")).first()
    assert (method.weight_attendance, method.medium_from, method.critical_from) == (
        0.35,
        25,
        75,
    )

    document = (tmp_path / "report" / "report.md").read_text(encoding="utf-8")
    intro, *sections = document.split("\n\n## ")
    assert f"Of {len(run_reference_query('clean_roster', odd_dir))} students" in intro
    assert [section.count("\n| ") - 2 for section in sections] == [4, 10, 10, 4, 5, 1]


def test_report_escapes_markup_in_table_cells():
    # Synthetic student name containing markup.
    tables = dict.fromkeys(SECTIONS, []) | {
        "top_ten_at_risk": [Row(student_name="a|b\n<i>[c]", risk_score=None)]
    }
    headline = Row(
        students=1000,
        campuses=1,
        critical_count=0,
        high_count=0,
        critical_pct=0,
        coverage_pct=0.0,
    )
    assert r"| a\|b \<i\>\[c\] | N/A |" in render_report(headline, tables).splitlines()


def test_run_log_contains_only_run_statistics(spark, any_dir, tmp_path):
    log_df = run_log(spark, any_dir, output_dir=str(tmp_path))
    [expected_stats] = run_reference_query("run_figures", any_dir)
    assert_same_rows(
        log_df.drop("run_timestamp"), [{**expected_stats, "errors_encountered": []}]
    )
    assert log_df.first().run_timestamp is not None
    assert list(json.loads((tmp_path / "run_log.json").read_text())) == log_df.columns
    assert (
        spark.read.parquet(str(tmp_path / "quality_events")).count()
        == expected_stats["data_quality_warnings"]
    )
