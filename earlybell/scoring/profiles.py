"""Evaluate proposed weights and thresholds against current students before adopting them."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from itertools import batched

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    explode,
    get,
    greatest,
    inline,
    isnotnull,
    isnull,
    least,
    lit,
    struct,
    when,
)

from earlybell.catalog import job
from earlybell.functions.numbers import total
from earlybell.operators.rows import union_by_name
from earlybell.scoring.risk import (
    COMPONENT_COLUMNS,
    level_index,
    read_scored_students,
    weighted_score,
)
from earlybell.settings import (
    COMPONENTS,
    COURSE_SETTINGS,
    LEVELS,
    MEDIUM_THRESHOLD,
    WEIGHT_TOLERANCE,
    Settings,
)
from earlybell.sources.tables import PROFILES, read_table
from earlybell.storage.workspace import materialize, resolve_output_folder, save_table

logger = logging.getLogger(__name__)

# Profiles are inlined into the plan as literals, this many per pass over the distinct component combinations.
PROFILES_PER_PASS = 100

_WEIGHT_COLUMNS = {name: f"weight_{name}" for name in COMPONENTS}
_PROFILE_COLUMNS = (
    "profile_name",
    *_WEIGHT_COLUMNS.values(),
    "high_from",
    "critical_from",
)


def rejection_reason() -> Column:
    """Return the validation error for a manually entered profile, or null if it is valid."""
    weights = [col(name) for name in _WEIGHT_COLUMNS.values()]
    high = col("high_from")
    critical = col("critical_from")
    return (
        when(
            sum(weights).isNull() | high.isNull() | critical.isNull(),
            "a value is missing",
        )
        .when(
            (least(*weights) < 0) | (greatest(*weights) > 1),
            "a weight lies outside 0 to 1",
        )
        .when(
            F.abs(sum(weights) - 1) > WEIGHT_TOLERANCE, "the weights do not add up to 1"
        )
        .when(
            (high <= MEDIUM_THRESHOLD) | (critical <= high),
            "the thresholds do not increase",
        )
    )


def compare_profiles(
    scored: DataFrame, profiles: DataFrame, settings: Settings
) -> DataFrame:
    """Count students per valid profile and risk level, including how many moved up or down to that level."""
    current_level = level_index(settings.high_from, settings.critical_from)
    component_counts = materialize(
        scored.groupBy(*COMPONENT_COLUMNS, current_level.alias("current")).count()
    )
    profile_levels = profiles.select(
        "profile_name", explode(lit(list(range(len(LEVELS))))).alias("level")
    )
    zero_counts = profile_levels.withColumns({"current": col("level"), "count": lit(0)})
    batches = batched(
        profiles.select(*_PROFILE_COLUMNS).toLocalIterator(), PROFILES_PER_PASS
    )

    level = col("level")
    student_count = col("count")
    return (
        union_by_name(
            [
                zero_counts,
                *(
                    _compute_levels_per_profile(component_counts, batch)
                    for batch in batches
                ),
            ]
        )
        .groupBy("profile_name", get(lit(list(LEVELS)), level).alias("risk_level"))
        .agg(
            total(student_count).alias("students"),
            total(when(level < col("current"), student_count)).alias("moved_up"),
            total(when(level > col("current"), student_count)).alias("moved_down"),
        )
    )


def _compute_levels_per_profile(
    counts: DataFrame, profiles: Sequence[Row]
) -> DataFrame:
    literals = (
        struct(*(lit(profile[name]).alias(name) for name in _PROFILE_COLUMNS))
        for profile in profiles
    )
    scored = counts.select("*", inline(array(*literals))).withColumn(
        "risk_score", weighted_score(_WEIGHT_COLUMNS)
    )
    return scored.select(
        "profile_name",
        level_index("high_from", "critical_from").alias("level"),
        "current",
        "count",
    )


@job
def scoring_profile_comparison(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Show how each proposed profile would change risk levels, and report invalid profiles."""
    profiles = read_table(spark, data_dir, PROFILES).withColumn(
        "reason", rejection_reason()
    )
    path = f"{resolve_output_folder(spark, output_dir)}/rejected_profiles"
    for rejected in save_table(
        profiles.filter(isnotnull("reason")), path
    ).toLocalIterator():
        logger.warning(
            "Rejected scoring profile %s: %s", rejected.profile_name, rejected.reason
        )
    return compare_profiles(
        read_scored_students(spark, data_dir, settings),
        profiles.filter(isnull("reason")),
        settings,
    )
