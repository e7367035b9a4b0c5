"""Fixed-size summaries of a student's metrics and notes.

Merging the summaries of disjoint record sets gives exactly the summary of their union, so
incremental and streaming jobs can merge a new batch into their stored state.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    isnotnull,
    isnull,
    lit,
    pmod,
    shiftleft,
    shiftright,
    when,
    xxhash64,
)

from earlybell.concurrency import repartition_by_keys
from earlybell.operators.ordering import over
from earlybell.operators.rows import aggregate_latest_by_key
from earlybell.operators.skew import MIDDLE_COLUMN, mark_middle_rows
from earlybell.settings import Settings

# The trend compares the mean duration of a student's most recent sessions with that of their earliest.
EARLY_SESSIONS = 11
RECENT_SESSIONS = 3

TOTALS = {
    "session_total_min": "sum(session_attended_min)",
    "practice_total_q": "sum(practice_questions)",
    "attendance_days": "count_if(session_attended_min > 0)",
    "metric_rows": "count(*)",
}

# The middle rows of a skewed key can be salted into this many buckets, each with its own partial summary.
PART = "_part"
_MIDDLE_PARTS = 1_024

# Differences between means below this tolerance are treated as floating-point noise.
_MEAN_TOLERANCE = 1e-12


def attended() -> Column:
    """Return whether a cleaned metric record shows that the student attended."""
    return col("session_attended_min") > 0


def in_period(settings: Settings) -> Column:
    """Return whether a cleaned metric record falls within the scoring period."""
    return col("metric_date").between(settings.period_start, settings.as_of)


def deduplicate_daily_records(metrics: DataFrame) -> DataFrame:
    """Keep the latest record per student and date, dropping records with a null date."""
    return aggregate_latest_by_key(
        metrics.filter(isnotnull("metric_date")), ["student_id", "metric_date"]
    )


def get_period_daily_records(metrics: DataFrame, settings: Settings) -> DataFrame:
    """Return deduplicated daily records for the scoring period, partitioned by student in a single shuffle.

    The middle rows of a skewed (student, date) key cannot include its latest record, so they are dropped pre-shuffle.
    """
    marked = mark_middle_rows(
        metrics.filter(in_period(settings)),
        ["student_id", "metric_date"],
        "line_no",
        1,
        1,
    )
    return deduplicate_daily_records(
        repartition_by_keys(
            marked.filter(isnull(MIDDLE_COLUMN)), ["student_id"], metrics.count()
        )
    )


def summarize_metrics(
    metrics: DataFrame, keys: Sequence[str], rows: int = 0
) -> DataFrame:
    """Aggregate cleaned metrics per key, handling skewed keys. ``rows`` is the row count used to size partitions."""
    # Spark sorts on a single integer without full row comparisons. Presorting leaves little work for the exact sort.
    presort_key = shiftleft(_sort_group_hash(keys), 32).bitwiseOR(
        col("line_no").bitwiseAND(2**32 - 1)
    )
    return summarize_sessions(
        repartition_sessions(metrics, keys, rows=rows).sortWithinPartitions(
            presort_key
        ),
        keys,
    )


def _sort_group_hash(keys: Sequence[str]) -> Column:
    """Return a 32-bit hash shared by all records in the same sort group."""
    return shiftright(xxhash64(*keys, MIDDLE_COLUMN), 32)


def repartition_sessions(
    metrics: DataFrame,
    keys: Sequence[str],
    within: Sequence[str] = (),
    rows: int = 0,
    in_parts: bool = False,
) -> DataFrame:
    """Repartition records by key, spreading the middle rows of skewed keys across partitions.

    Exports are ordered by day, so a task rarely sees a non-skewed student twice and map-side
    aggregation does not help. The middle rows of a skewed key, such as a shared login, only affect
    totals, so they are distributed across all tasks and summed there. If ``within`` columns are given,
    the first and last sessions of each subgroup stay in the key's partition.

    ``rows``, if given, is the expected downstream row count used to size partitions. ``in_parts`` adds a ``PART``
    salt column; its partial summaries need no further shuffle and are combined by ``merge_partial_summaries``.
    """
    marked = mark_middle_rows(
        metrics, [*keys, *within], "line_no", EARLY_SESSIONS, RECENT_SESSIONS
    )
    if not in_parts:
        return repartition_by_keys(marked, [*keys, MIDDLE_COLUMN], rows)
    salt = when(
        isnotnull(MIDDLE_COLUMN), pmod(xxhash64(MIDDLE_COLUMN), lit(_MIDDLE_PARTS))
    )
    return repartition_by_keys(marked.withColumn(PART, salt), [*keys, PART], rows)


def summarize_sessions(
    partitioned: DataFrame, keys: Sequence[str], order: str = "line_no"
) -> DataFrame:
    """Aggregate ``TOTALS``, the early and recent mean minutes, and the early and recent sessions per key.

    Spark prunes the ``edge_sessions`` array unless a job reads it.
    """
    # Ids share long prefixes, which slows sorting; a leading hash resolves most comparisons immediately.
    window = over(["_hash", *keys, MIDDLE_COLUMN], order)
    flagged = partitioned.withColumn("_hash", _sort_group_hash(keys)).selectExpr(
        "*",
        f"{MIDDLE_COLUMN} IS NULL AND row_number() {window} <= {EARLY_SESSIONS} AS is_early",
        f"{MIDDLE_COLUMN} IS NULL AND lead({order}, {RECENT_SESSIONS}) {window} IS NULL AS is_recent",
    )
    session = f"struct({order} AS place, session_attended_min AS minutes)"
    aggregates = {
        **TOTALS,
        "early_minutes": "avg(session_attended_min) FILTER (WHERE is_early)",
        "recent_minutes": "avg(session_attended_min) FILTER (WHERE is_recent)",
        "edge_sessions": f"sort_array(collect_list({session}) FILTER (WHERE is_early OR is_recent))",
    }
    return flagged.groupBy(*keys).agg(
        *(F.expr(f"{expr} AS {name}") for name, expr in aggregates.items())
    )


def merge_partial_summaries(summaries: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge ``PART`` summaries into ``TOTALS`` and means per key. One part holds all early and recent sessions."""
    totals = (F.sum(name).alias(name) for name in TOTALS)
    means = (F.max(name).alias(name) for name in ("early_minutes", "recent_minutes"))
    return summaries.groupBy(*keys).agg(*totals, *means)


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], *extra_aggregates: Column
) -> DataFrame:
    """Merge a small number of summaries per key, computing ``extra_aggregates`` in the same pass."""
    merged = summaries.groupBy(*keys).agg(
        *(F.expr(f"sum({name}) AS {name}") for name in TOTALS),
        F.expr("sort_array(flatten(collect_list(edge_sessions))) AS sessions"),
        *extra_aggregates,
    )
    early = f"slice(sessions, 1, {EARLY_SESSIONS})"
    recent = f"slice(sessions, -{RECENT_SESSIONS}, {RECENT_SESSIONS})"

    def mean_minutes(sessions: str) -> str:
        return f"try_divide(aggregate({sessions}.minutes, 0D, (total, minutes) -> total + minutes), size({sessions}))"

    return merged.selectExpr(
        "* EXCEPT (sessions)",
        f"{mean_minutes(early)} AS early_minutes",
        f"{mean_minutes(recent)} AS recent_minutes",
        f"IF(size(sessions) > {EARLY_SESSIONS + RECENT_SESSIONS}, {early} || {recent}, sessions) AS edge_sessions",
    )


def trend_sign() -> Column:
    """Return a summary's session duration trend: -1 if falling, 1 if rising, 0 if flat; null if too few sessions."""
    change = f"rint(nanvl(recent_minutes - early_minutes, 0) / {_MEAN_TOLERANCE})"
    return F.expr(f"IF(metric_rows >= {RECENT_SESSIONS}, INT(signum({change})), NULL)")


def note_summaries(notes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Convert each cleaned note to a single-note summary for ``note_merge_aggregates``."""
    return notes.selectExpr(
        *keys,
        "1L AS note_rows",
        "note_date AS latest_note_date",
        "line_no AS latest_note_line",
        "note_text AS latest_note_text",
    )


def note_merge_aggregates() -> list[Column]:
    """Return aggregates for the note count and latest note. Undated notes rank last; ties go to the earlier line."""
    recency = "struct(latest_note_date, ~latest_note_line)"
    return [
        F.expr("sum(note_rows) AS note_rows"),
        F.expr("max(latest_note_date) AS latest_note_date"),
        F.expr(f"max_by(latest_note_line, {recency}) AS latest_note_line"),
        F.expr(f"max_by(latest_note_text, {recency}) AS latest_note_text"),
    ]


def summarize_notes(notes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the note count and latest note for each key."""
    return note_summaries(notes, keys).groupBy(*keys).agg(*note_merge_aggregates())
