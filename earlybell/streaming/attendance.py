"""Live attendance and absence alerts.

Both jobs use the same state layout: a calendar per student, with one bit per day for "has a record"
and one for "was in class". Bitwise OR supports partial aggregation before the shuffle and is
idempotent, so duplicates, late records and shared logins need no special handling.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    count,
    date_add,
    date_sub,
    explode,
    getbit,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    unix_date,
    when,
)

from earlybell.catalog import job
from earlybell.functions.cells import is_blank
from earlybell.ingest.activity import attended
from earlybell.ingest.exports import Exports, parse_metrics
from earlybell.settings import ALERT_AFTER_DAYS
from earlybell.sources.tables import METRICS, stream_table
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import materialize, resolve_output_folder
from earlybell.streaming.runner import run_available_now, foreach_labeled_batch

_PAGE_DAYS = 64
_BITMAP_COLUMNS = ("reported", "present")
_CALENDAR_SCHEMA = "student_id string, page_start date, reported bigint, present bigint, newly_reported bigint, newly_present bigint"
_CAMPUS_DAY_SCHEMA = "campus_id string, metric_date date, reported bigint, present bigint, enrolled bigint, present_share double"
_ALERT_SCHEMA = "student_id string, first_date date, last_date date, absent_days int"


class AttendanceCalendarStore:
    """Per-student attendance bitmaps, stored in pages of 64 days."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.pages = KeyedTable(
            spark, path, _CALENDAR_SCHEMA, ["student_id", "page_start"]
        )

    def mark(self, label: str, records: DataFrame) -> DataFrame:
        """Merge raw metric records into the bitmaps and return the changed pages with their newly set bits."""
        day_offset = pmod(unix_date("metric_date"), lit(_PAGE_DAYS))
        day_mask = call_function("shiftleft", lit(1).cast("bigint"), day_offset)
        present_mask = when(attended(), day_mask).otherwise(0)
        updates_df = (
            parse_metrics(records.filter(~is_blank("student_id")))
            .filter(isnotnull("metric_date"))
            .groupBy(
                "student_id", date_sub("metric_date", day_offset).alias("page_start")
            )
            .agg(
                bit_or(day_mask).alias("now_reported"),
                bit_or(present_mask).alias("now_present"),
            )
        )
        return self.pages.merge(label, updates_df, self._combine)

    def _combine(self, updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        bitmap_exprs = {}
        for name in _BITMAP_COLUMNS:
            old = coalesce(name, lit(0))
            new = col(f"now_{name}")
            bitmap_exprs |= {
                name: old.bitwiseOR(new),
                f"newly_{name}": new.bitwiseAND(bitwise_not(old)),
            }
        pages = updates_df.join(existing_df, self.pages.keys, "left").withColumns(
            bitmap_exprs
        )
        return pages.filter((col("newly_reported") != 0) | (col("newly_present") != 0))


def _explode_marked_days(pages: DataFrame, bitmap: Column) -> DataFrame:
    days = pages.filter(bitmap != 0).withColumn(
        "day", explode(sequence(lit(0), lit(_PAGE_DAYS - 1)))
    )
    return days.filter(getbit(bitmap, "day") == 1).withColumn(
        "metric_date", date_add("page_start", "day")
    )


def add_attendance(
    table: KeyedTable,
    label: str,
    changed_pages: DataFrame,
    roster: DataFrame,
    enrolment: DataFrame,
) -> None:
    """Increment the daily campus counts by the newly set bits in ``changed_pages``."""
    new_bits = col("newly_reported").bitwiseOR(col("newly_present"))
    increments_df = (
        _explode_marked_days(changed_pages.join(roster, "student_id"), new_bits)
        .groupBy(*table.keys)
        .agg(
            *(
                F.sum(getbit(f"newly_{name}", "day")).alias(name)
                for name in _BITMAP_COLUMNS
            )
        )
    )

    def merge_counts(updates_df: DataFrame, existing_df: DataFrame) -> DataFrame:
        grouped = updates_df.unionByName(
            existing_df.select(*updates_df.columns)
        ).groupBy(*table.keys)
        return (
            grouped.agg(*(F.sum(name).alias(name) for name in _BITMAP_COLUMNS))
            .join(enrolment, "campus_id")
            .withColumn("present_share", col("present") / col("enrolled"))
        )

    table.merge(label, increments_df, merge_counts)


def find_absence_streaks(pages: DataFrame) -> DataFrame:
    """Return streaks of at least ``ALERT_AFTER_DAYS`` consecutive days with records but no attendance."""
    absences = _explode_marked_days(
        pages, col("reported").bitwiseAND(bitwise_not("present"))
    )
    row_number = F.row_number().over(
        Window.partitionBy("student_id").orderBy("metric_date")
    )
    streaks = (
        absences.withColumn("run", unix_date("metric_date") - row_number)
        .groupBy("student_id", "run")
        .agg(
            F.min("metric_date").alias("first_date"),
            F.max("metric_date").alias("last_date"),
            count("*").cast("int").alias("absent_days"),
        )
    )
    return streaks.filter(col("absent_days") >= ALERT_AFTER_DAYS).drop("run")


def sync_alerts(
    alerts: KeyedTable,
    label: str,
    calendars: AttendanceCalendarStore,
    students: DataFrame,
) -> None:
    """Insert, update and delete the alerts of ``students`` to match their calendars."""
    existing_df = alerts.read(matching=students).select(
        *alerts.keys, col("last_date").alias("standing_until")
    )
    joined_df = find_absence_streaks(calendars.pages.read(matching=students)).join(
        existing_df, alerts.keys, "full"
    )
    changes_df = joined_df.filter(~col("last_date").eqNullSafe(col("standing_until")))
    alerts.upsert(label, changes_df, remove_where=isnull("last_date"))


@job
def stream_campus_attendance(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track live attendance against enrolment per campus and day, with exact distinct student counts."""
    folder = resolve_output_folder(spark, output_dir)
    roster = materialize(
        Exports.from_tables(spark, data_dir).roster.select("student_id", "campus_id")
    )
    enrolment = materialize(
        roster.groupBy("campus_id").agg(count("*").alias("enrolled"))
    )
    calendars = AttendanceCalendarStore(spark, f"{folder}/attendance_calendars")
    table = KeyedTable(
        spark,
        f"{folder}/campus_attendance",
        _CAMPUS_DAY_SCHEMA,
        ["campus_id", "metric_date"],
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        add_attendance(table, label, calendars.mark(label, batch_df), roster, enrolment)

    run_available_now(
        folder,
        {
            "campus_attendance": foreach_labeled_batch(
                stream_table(spark, data_dir, METRICS, files_per_batch), process_batch
            )
        },
    )
    return table.read()


@job
def stream_absence_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Alert on three consecutive days of absence, and correct the alert when late records arrive."""
    folder = resolve_output_folder(spark, output_dir)
    calendars = AttendanceCalendarStore(spark, f"{folder}/absence_calendars")
    alerts = KeyedTable(
        spark, f"{folder}/absence_alerts", _ALERT_SCHEMA, ["student_id", "first_date"]
    )

    def process_batch(label: str, batch_df: DataFrame) -> None:
        sync_alerts(
            alerts,
            label,
            calendars,
            calendars.mark(label, batch_df).select("student_id"),
        )

    run_available_now(
        folder,
        {
            "absence_alerts": foreach_labeled_batch(
                stream_table(spark, data_dir, METRICS, files_per_batch), process_batch
            )
        },
    )
    return alerts.read()
