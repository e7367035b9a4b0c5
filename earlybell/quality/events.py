"""Audit trail for data cleaning: one event per repair, traceable to its source record.

Events contain ids and unparseable numeric values, but never names, phone numbers or note text.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, count_if, expr, inline, lit, struct, when

from earlybell.catalog import job
from earlybell.concurrency import run_concurrently
from earlybell.functions.cells import as_date, is_missing, is_number
from earlybell.functions.numbers import total
from earlybell.ingest.exports import ID_COLUMNS, Exports
from earlybell.ingest.placeholders import flag_blank_ids, blank_flag_name
from earlybell.operators.rows import explode_non_null, union_by_name
from earlybell.sources.tables import MEASURES, METRICS, NOTES, ROSTER
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

# Maps each event type to the action shown in the summary report.
EVENT_ACTIONS = {
    "missing_id": None,
    "bad_date": None,
    "type_mismatch": "Coerced to 0",
    "missing_numeric": "Filled with 0",
    "duplicate_id": "Kept last record",
}

_DATE_COLUMNS = {METRICS: "metric_date", NOTES: "note_date"}


class RepairRule(NamedTuple):
    """A repair type, the column it applies to, and the condition that triggers it."""

    event_type: str
    column_name: str
    needed: Column


def get_repair_rules(table: str) -> list[RepairRule]:
    """Return the repair rules that apply to records from ``Exports.identified(table)``."""
    rules = [
        RepairRule("missing_id", name, col(blank_flag_name(name)))
        for name in ID_COLUMNS[table]
    ]
    if date_column := _DATE_COLUMNS.get(table):
        rules.append(
            RepairRule(
                "bad_date",
                date_column,
                as_date(date_column).isNull() & ~is_missing(date_column),
            )
        )
    if table == METRICS:
        for name in MEASURES:
            rules.append(RepairRule("missing_numeric", name, is_missing(name)))
            rules.append(
                RepairRule("type_mismatch", name, ~is_number(name) & ~is_missing(name))
            )
    return rules


def build_repair_events(
    records: DataFrame, table: str, rules: list[RepairRule], scope: tuple[str, ...] = ()
) -> DataFrame:
    """Build one event per record and matching repair rule, in a single pass."""

    def build_event(rule: RepairRule) -> Column:
        event_sql = f"""struct(
            '{rule.column_name}' AS column_name,
            '{rule.event_type}' AS event_type,
            student_id,
            STRING({rule.column_name if rule.event_type == "missing_id" else "NULL"}) AS assigned,
            STRING({rule.column_name if rule.event_type == "type_mismatch" else "NULL"}) AS raw_value
        )"""
        return when(rule.needed, expr(event_sql))

    events = explode_non_null(records, map(build_event, rules), "event")
    return events.select(*scope, lit(table).alias("source_table"), "line_no", "event.*")


def repair_events(exports: Exports) -> DataFrame:
    """Return all repair events for the three exports, including those for superseded records."""
    # Numbering placeholders takes several passes, so scan the largest export once and materialize its dirty records.
    filtered_exports = exports.with_table(
        METRICS, lambda: materialize(_find_dirty_metrics(exports))
    )

    def build_cell_events(source: Exports, table: str) -> DataFrame:
        rules = get_repair_rules(table)
        return build_repair_events(
            source.identified(table), table, rules, exports.scope
        )

    def build_roster_events() -> DataFrame:
        duplicate_rule = RepairRule("duplicate_id", "student_id", col("versions") > 1)
        return build_cell_events(exports, ROSTER).union(
            build_repair_events(exports.roster, ROSTER, [duplicate_rule], exports.scope)
        )

    actions = {
        ROSTER: build_roster_events,
        **{
            table: partial(build_cell_events, filtered_exports, table)
            for table in (METRICS, NOTES)
        },
    }
    return union_by_name(run_concurrently(SparkSession.active(), actions).values())


def _find_dirty_metrics(exports: Exports) -> DataFrame:
    flagged = flag_blank_ids(exports.raw(METRICS), ID_COLUMNS[METRICS])
    return flagged.filter(
        reduce(or_, (rule.needed for rule in get_repair_rules(METRICS)))
    )


def write_events(exports: Exports, folder: str) -> DataFrame:
    """Write the repair events as a table under ``folder`` and return it."""
    return save_table(repair_events(exports), f"{folder}/quality_events")


def summarize_events(events: DataFrame) -> DataFrame:
    """Count events and affected students per event type, with zeros for types that did not occur."""

    def build_summary(event_type: str, action: str | None) -> Column:
        matches_type = col("event_type") == event_type
        return struct(
            lit(event_type).alias("event_type"),
            total(when(matches_type, col("count"))).alias("events"),
            count_if(matches_type).alias("students"),
            lit(action).cast("string").alias("action_taken"),
        )

    summaries = array(
        *(
            build_summary(event_type, action)
            for event_type, action in EVENT_ACTIONS.items()
        )
    )
    return (
        events.groupBy("event_type", "student_id")
        .count()
        .agg(summaries.alias("lines"))
        .select(inline("lines"))
    )


@job
def missing_id_placeholders(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the numbered placeholder assigned to each blank student or campus id."""
    exports = Exports.from_tables(spark, data_dir)

    def build_missing_id_events(table: str) -> DataFrame:
        rules = [
            rule for rule in get_repair_rules(table) if rule.event_type == "missing_id"
        ]
        return build_repair_events(exports.identified(table), table, rules)

    return union_by_name(map(build_missing_id_events, ID_COLUMNS)).select(
        "source_table", "column_name", "line_no", "assigned"
    )


@job
def quality_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the table of all repairs made while cleaning the three exports."""
    return write_events(
        Exports.from_tables(spark, data_dir), resolve_output_folder(spark, output_dir)
    )


@job
def quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the automatic repairs by type."""
    return summarize_events(repair_events(Exports.from_tables(spark, data_dir)))
