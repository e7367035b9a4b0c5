"""Daily risk history, with each date scored over a trailing one-week window."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    date_add,
    explode,
    get,
    greatest,
    isnotnull,
    lag,
    least,
    lit,
    posexplode,
    sequence,
    when,
)

from earlybell.catalog import job
from earlybell.concurrency import repartition_by_keys
from earlybell.functions.dates import WEEK_DAYS
from earlybell.ingest.activity import (
    PART,
    merge_partial_summaries,
    repartition_sessions,
    summarize_sessions,
)
from earlybell.ingest.exports import Exports
from earlybell.ingest.students import with_activity
from earlybell.scoring.risk import is_at_risk, with_risk
from earlybell.settings import COURSE_SETTINGS, InvalidSettings, Settings
from earlybell.sources.tables import METRICS, ROSTER
from earlybell.storage.workspace import resolve_output_folder, overwrite_partitions

_REST_OF_WEEK = timedelta(days=WEEK_DAYS - 1)


def get_history_dates(settings: Settings, since: date | None = None) -> list[date]:
    """Return the dates from ``since`` (default: the end of the period's first week) through the as-of date."""
    start_date = since or min(settings.period_start + _REST_OF_WEEK, settings.as_of)
    end_date = settings.as_of
    if start_date > end_date:
        raise InvalidSettings("the history cannot start after the as-of date")
    return [
        start_date + timedelta(days=offset)
        for offset in range((end_date - start_date).days + 1)
    ]


def risk_history(
    exports: Exports, settings: Settings, since: date | None = None
) -> DataFrame:
    """Score every student on each date from ``since`` through the as-of date in a single pass.

    By default the history starts at the end of the period's first week. Scores are point-in-time:
    each date uses only the metrics in its trailing week and the notes dated on or before it.
    """
    dates = get_history_dates(settings, since)
    student_day_keys = ["student_id", "as_of"]
    start_date = dates[0]
    end_date = dates[-1]
    metric_count = exports.raw(METRICS).count()

    metric_date = col("metric_date")
    window_end_dates = sequence(
        greatest(metric_date, lit(start_date)),
        least(date_add(metric_date, WEEK_DAYS - 1), lit(end_date)),
    )
    metrics = exports.metrics_to_match.filter(
        metric_date.between(start_date - _REST_OF_WEEK, end_date)
    )
    # Explode records into their windows after repartitioning, so each record is shuffled only once.
    estimated_exploded_rows = metric_count * min(len(dates), WEEK_DAYS)
    sessions = repartition_sessions(
        metrics,
        ["student_id"],
        within=["metric_date"],
        rows=estimated_exploded_rows,
        in_parts=True,
    )
    partial_summaries = summarize_sessions(
        sessions.withColumn("as_of", explode(window_end_dates)),
        [*student_day_keys, PART],
    )
    # Co-partition the partial summaries with the roster's student-days so the merge and join run in the same tasks.
    estimated_join_rows = max(metric_count, exports.raw(ROSTER).count() * len(dates))
    weekly_summaries = merge_partial_summaries(
        repartition_by_keys(partial_summaries, student_day_keys, estimated_join_rows),
        student_day_keys,
    )

    note_date = col("note_date")
    latest_by_date = array(
        *(F.max(when(note_date <= as_of, note_date)) for as_of in dates)
    )
    notes = exports.notes_to_match.groupBy("student_id").agg(
        latest_by_date.alias("latest_by_date")
    )
    student_days = (
        exports.roster.join(notes, "student_id", "left")
        .select(
            "student_id",
            "campus_id",
            "latest_by_date",
            posexplode(lit(dates)).alias("place", "as_of"),
        )
        .withColumn("latest_note_date", get("latest_by_date", "place"))
    )
    students = with_activity(
        repartition_by_keys(student_days, student_day_keys, estimated_join_rows),
        weekly_summaries,
        student_day_keys,
    )
    scored = with_risk(
        students, replace(settings, period_days=WEEK_DAYS), as_of_column="as_of"
    )
    return scored.select(
        "as_of",
        "student_id",
        "campus_id",
        "trend_direction",
        "risk_score",
        "risk_level",
    )


def count_level_transitions(history: DataFrame) -> DataFrame:
    """Count students for each day-over-day risk level transition, per campus and date."""
    group_keys = ["campus_id", "as_of", "from_level"]
    from_level = lag("risk_level").over(
        Window.partitionBy("student_id").orderBy("as_of")
    )
    return (
        history.withColumn("from_level", from_level)
        .filter(isnotnull("from_level"))
        .groupBy(*group_keys, col("risk_level").alias("to_level"))
        .agg(count("*").alias("students"))
        .withColumn(
            "share",
            col("students") / F.sum("students").over(Window.partitionBy(*group_keys)),
        )
        .withColumn("newly_at_risk", ~is_at_risk("from_level") & is_at_risk("to_level"))
    )


@job
def risk_history_backfill(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Backfill the date-partitioned risk history table, overwriting only the partitions in this run."""
    history = risk_history(Exports.from_tables(spark, data_dir), settings, since)
    return overwrite_partitions(
        history, f"{resolve_output_folder(spark, output_dir)}/risk_history", ["as_of"]
    )


@job
def level_transitions(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Count student transitions between risk levels per campus and day."""
    exports = Exports.from_tables(spark, data_dir)
    student_day_count = exports.raw(ROSTER).count() * len(get_history_dates(settings))
    return count_level_transitions(
        repartition_by_keys(
            risk_history(exports, settings), ["student_id"], student_day_count
        )
    )
