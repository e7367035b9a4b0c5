"""Risk scoring: a weighted sum of four components, each from 0 (lowest risk) to 100 (highest risk)."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bitwise_not,
    col,
    count_if,
    desc,
    get,
    lit,
    struct,
)

from earlybell.catalog import job
from earlybell.ingest.exports import Exports
from earlybell.ingest.students import student_table
from earlybell.settings import (
    ACTIONS,
    AT_RISK_LEVELS,
    COMPONENTS,
    COURSE_SETTINGS,
    LEVELS,
    MEDIUM_THRESHOLD,
    Settings,
)
from earlybell.storage.workspace import materialize

logger = logging.getLogger(__name__)

DAILY_PRACTICE_GOAL = 15
MAX_NOTE_AGE_DAYS = 30
NEUTRAL_TREND = 50

COMPONENT_COLUMNS = tuple(f"{name}_component" for name in COMPONENTS)
SIGNAL_COLUMNS = (
    "attendance_rate",
    "avg_practice_questions",
    "trend_direction",
    "days_since_last_note",
)
SCORE_COLUMNS = (
    *SIGNAL_COLUMNS,
    *COMPONENT_COLUMNS,
    "risk_score",
    "risk_level",
    "recommended_action",
)


def weighted_score(weights: Mapping[str, float | str]) -> Column:
    """Return the weighted sum of the components, rounded half-even. Each weight is a number or a column name."""
    weighted_sum = " + ".join(
        f"{name}_component * DOUBLE({weights[name]})" for name in COMPONENTS
    )
    return F.expr(_clamp_sql(f"rint(({weighted_sum}) * 100) / 100", 100))


def level_index(high_from: float | str, critical_from: float | str) -> Column:
    """Map ``risk_score`` to an index into ``LEVELS``. Each threshold is a number or a column name."""
    return F.expr(
        " + ".join(
            f"INT(risk_score < {cutoff})"
            for cutoff in (critical_from, high_from, MEDIUM_THRESHOLD)
        )
    )


def _clamp_sql(expr: str, upper_bound: float) -> str:
    return f"least(greatest(DOUBLE({expr}), 0), {upper_bound})"


def has_level(level: str) -> Column:
    """Return whether a scored student has the given risk level."""
    return col("risk_level") == level


def is_at_risk(level_column: str = "risk_level") -> Column:
    """Return whether the risk level requires outreach."""
    return col(level_column).isin(*AT_RISK_LEVELS)


def priority_order() -> list[Column]:
    """Return sort keys for descending risk score, with ties broken by roster order."""
    return [desc("risk_score"), asc("line_no")]


def urgency() -> Column:
    """Return an ordering key that is greatest for the student who comes first in ``priority_order``."""
    return struct("risk_score", bitwise_not("line_no"))


def with_risk(
    students: DataFrame, settings: Settings, as_of_column: str | None = None
) -> DataFrame:
    """Add ``SCORE_COLUMNS`` to the student table. If set, ``as_of_column`` supplies a per-row as-of date."""
    as_of = as_of_column or f"DATE '{settings.as_of}'"
    note_age = f"coalesce(datediff({as_of}, latest_note_date), {MAX_NOTE_AGE_DAYS})"
    signals = {
        "attendance_rate": f"attendance_days / {settings.period_days}",
        "avg_practice_questions": f"practice_total_q / {settings.period_days}",
        "trend_direction": "CASE trend_sign WHEN -1 THEN 'declining' WHEN 1 THEN 'improving' ELSE 'stable' END",
        "days_since_last_note": _clamp_sql(note_age, MAX_NOTE_AGE_DAYS),
    }
    components = {
        "attendance_component": "(1 - attendance_rate) * 100",
        "practice_component": f"(1 - avg_practice_questions / {DAILY_PRACTICE_GOAL}) * 100",
        "trend_component": f"CASE WHEN trend_sign < 0 THEN 100 WHEN trend_sign >= 0 THEN 0 ELSE {NEUTRAL_TREND} END",
        "notes_component": f"days_since_last_note / {MAX_NOTE_AGE_DAYS} * 100",
    }
    level = level_index(settings.high_from, settings.critical_from)
    level_lookups = {
        "risk_level": list(ACTIONS),
        "recommended_action": list(ACTIONS.values()),
    }
    return (
        students.withColumns({name: F.expr(signal) for name, signal in signals.items()})
        .withColumns(
            {
                name: F.expr(_clamp_sql(component, 100))
                for name, component in components.items()
            }
        )
        .withColumn("risk_score", weighted_score(asdict(settings.weights)))
        .withColumns(
            {name: get(lit(values), level) for name, values in level_lookups.items()}
        )
    )


def scored_students(exports: Exports, settings: Settings) -> DataFrame:
    """Return the student table with risk scores. Column pruning limits each job to the inputs it needs."""
    return with_risk(student_table(exports), settings)


def read_scored_students(
    spark: SparkSession, data_dir: str, settings: Settings
) -> DataFrame:
    """Read the tables in ``data_dir`` and score them with ``scored_students``."""
    return scored_students(Exports.from_tables(spark, data_dir), settings)


def count_levels(scored: DataFrame) -> dict[str, int]:
    """Count students per risk level and log the totals. No student-level data is logged."""
    counts = (
        scored.agg(*(count_if(has_level(level)).alias(level) for level in LEVELS))
        .first()
        .asDict()
    )
    logger.info("Scored %d students: %s", sum(counts.values()), counts)
    return counts


@job
def score_students(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Compute each student's risk score, its four components, risk level and recommended action."""
    scores = materialize(
        read_scored_students(spark, data_dir, settings).select(
            "student_id", "campus_id", *SCORE_COLUMNS
        )
    )
    count_levels(scores)
    return scores
