"""Persisted risk scores with incremental refresh by campus."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, lit

from earlybell.catalog import job
from earlybell.ingest.exports import Exports, parse_metrics
from earlybell.ingest.students import join_students
from earlybell.operators.skew import salted_join
from earlybell.scoring.risk import scored_students, with_risk
from earlybell.settings import COURSE_SETTINGS, ONLINE_CAMPUS, Settings
from earlybell.sources.tables import METRICS
from earlybell.storage.keyed_table import KeyedTable
from earlybell.storage.workspace import materialize, resolve_output_folder

_SCHEMA = "student_id string, campus_id string, as_of date, days_since_last_note double, risk_score double, risk_level string"


def score_roster_subset(
    exports: Exports, roster: DataFrame, settings: Settings
) -> DataFrame:
    """Score a materialized subset of the roster, filtering out other students' metrics before parsing."""
    join_keys = exports.student_key
    matched_metrics = salted_join(
        exports.to_match(METRICS),
        roster.select(*join_keys),
        join_keys,
        "left_semi",
        spread_by=["line_no"],
    )
    metrics = materialize(parse_metrics(matched_metrics).drop("metric_date"))
    return with_risk(
        join_students(roster, metrics, exports.notes_to_match, join_keys), settings
    )


class CampusScoreStore:
    """A table holding one risk score per student, along with its as-of date."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.table = KeyedTable(
            spark, f"{folder}/campus_scores", _SCHEMA, ["student_id"]
        )

    def score_all(self, exports: Exports, settings: Settings) -> None:
        """Score all students and overwrite the table."""
        self.table.rewrite(
            uuid4().hex,
            scored_students(exports, settings).withColumn("as_of", lit(settings.as_of)),
        )

    def refresh(
        self, exports: Exports, settings: Settings, campuses: Sequence[str]
    ) -> None:
        """Rescore and upsert students whose current or stored campus is in ``campuses``. No other rows are rewritten.

        Transferred students are stored under their new campus; only those no longer on the roster are deleted.
        """
        is_target_campus = col("campus_id").isin(*campuses)
        stored_ids = materialize(
            self.table.read_where(is_target_campus).select(
                "student_id", lit(True).alias("was_here")
            )
        )
        roster_subset = (
            exports.roster.join(stored_ids, "student_id", "left")
            .filter(is_target_campus | col("was_here"))
            .drop("was_here")
        )
        scored = score_roster_subset(
            exports, materialize(roster_subset), settings
        ).withColumn("as_of", lit(settings.as_of))
        self.table.upsert(
            uuid4().hex,
            scored.join(stored_ids, "student_id", "full"),
            remove_where=isnull("as_of"),
        )


@job
def campus_refresh(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
    campuses: Sequence[str] = (ONLINE_CAMPUS,),
    refresh_to: date | None = None,
) -> DataFrame:
    """Refresh the stored scores of the selected campuses to a later date, leaving the others unchanged.

    The target date is ``refresh_to``, which defaults to the day after the as-of date. If nothing is
    stored yet, all campuses are first scored for the as-of date.
    """
    exports = Exports.from_tables(spark, data_dir)
    store = CampusScoreStore(spark, resolve_output_folder(spark, output_dir))
    if store.table.is_new():
        store.score_all(exports, settings)
    store.refresh(
        exports,
        replace(settings, as_of=refresh_to or settings.as_of + timedelta(days=1)),
        campuses,
    )
    return store.table.read()
