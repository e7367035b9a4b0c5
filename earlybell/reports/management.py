"""Management report tables, and a Markdown document presenting the small ones."""

from __future__ import annotations

from dataclasses import asdict
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, desc, lit

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.drafting.templates import read_templates, with_template_drafts
from earlybell.functions.numbers import percent, total
from earlybell.ingest.exports import Exports
from earlybell.quality.events import repair_events, summarize_events
from earlybell.reports.document import SECTIONS, render_report
from earlybell.reports.rankings import (
    build_student_case_studies,
    get_top_student_per_level,
    get_top_ties_per_level,
    get_top_at_risk,
)
from earlybell.reports.summaries import (
    compute_campus_totals,
    compute_level_distribution,
)
from earlybell.scoring.risk import SCORE_COLUMNS, scored_students
from earlybell.settings import COURSE_SETTINGS, LEVELS, MEDIUM_THRESHOLD, Settings
from earlybell.storage import files
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

REPORT = "report"


def headline(campus_totals: DataFrame) -> DataFrame:
    """Aggregate ``compute_campus_totals`` output into one row of headline metrics for the report and dashboard."""
    counts = campus_totals.agg(
        total("total_students").alias("students"),
        count("*").alias("campuses"),
        total("critical_count").alias("critical_count"),
        total("high_count").alias("high_count"),
    )
    student_count = col("students")
    critical_count = col("critical_count")
    high_count = col("high_count")
    return counts.withColumns(
        {
            "critical_pct": percent(critical_count, student_count, 0).cast("int"),
            "coverage_pct": percent(
                critical_count + high_count, student_count, 1, halves_up=True
            ),
        }
    )


def method(spark: SparkSession, settings: Settings) -> DataFrame:
    """Return the scoring period, weights and thresholds as a single row for the report's appendix."""
    scoring_params = {
        "as_of": settings.as_of,
        "period_days": settings.period_days,
        **{
            f"weight_{name}": weight
            for name, weight in asdict(settings.weights).items()
        },
        "medium_from": MEDIUM_THRESHOLD,
        "high_from": settings.high_from,
        "critical_from": settings.critical_from,
    }
    return spark.range(1, numPartitions=1).select(
        *(lit(value).alias(name) for name, value in scoring_params.items())
    )


def busiest_campuses(campus_totals: DataFrame, limit: int = 10) -> DataFrame:
    """Return the ``limit`` rows of ``compute_campus_totals`` output with the most at-risk students."""
    return campus_totals.orderBy(
        (col("critical_count") + col("high_count")).desc(), "campus_id"
    ).limit(limit)


def write_report(
    drafted: DataFrame, events: DataFrame, settings: Settings, folder: str
) -> DataFrame:
    """Write the report tables and document; return the headline metrics. ``drafted`` should be materialized."""
    spark = drafted.sparkSession
    path = f"{folder}/{REPORT}"
    tables = {
        "level_distribution": compute_level_distribution(drafted),
        "top_ten_at_risk": get_top_at_risk(drafted),
        "campus_summary": compute_campus_totals(drafted),
        "level_deep_dives": build_student_case_studies(
            get_top_student_per_level(get_top_ties_per_level(drafted))
        ),
        "quality_summary": summarize_events(events),
        "method": method(spark, settings),
    }
    saved_tables = run_concurrently(
        spark,
        {
            name: partial(save_table, table, f"{path}/{name}")
            for name, table in tables.items()
        },
    )
    saved_tables["headline"] = save_table(
        headline(saved_tables["campus_summary"]), f"{path}/headline"
    )

    display_tables = saved_tables | {
        "busiest_campuses": busiest_campuses(saved_tables["campus_summary"]),
        "level_deep_dives": saved_tables["level_deep_dives"]
        .orderBy(desc("risk_score"))
        .limit(len(LEVELS)),
    }
    rows_by_table = run_concurrently(
        spark, {name: display_tables[name].collect for name in ("headline", *SECTIONS)}
    )
    files.replace_text(
        spark,
        f"{path}/report.md",
        render_report(rows_by_table["headline"][0], rows_by_table),
    )
    return saved_tables["headline"]


@job
def risk_report(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Write the management report and return its headline metrics."""
    exports = Exports.from_tables(spark, data_dir)
    report_columns = (
        "student_id",
        "line_no",
        "student_name",
        "campus_id",
        *SCORE_COLUMNS,
    )
    scored = scored_students(exports, settings).select(*report_columns)
    inputs = run_concurrently(
        spark,
        {
            "scored": partial(materialize, scored),
            "events": partial(repair_events, exports),
        },
    )
    drafted = with_template_drafts(inputs["scored"], read_templates(spark, data_dir))
    return write_report(
        drafted, inputs["events"], settings, resolve_output_folder(spark, output_dir)
    )
