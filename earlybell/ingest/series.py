"""Collect each student's metrics into arrays, for charts and models that need the raw sequence."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, expr, lit, sort_array, struct

from earlybell.catalog import job
from earlybell.ingest.exports import Exports
from earlybell.operators.ordering import with_running_total
from earlybell.operators.rows import union_by_name
from earlybell.operators.skew import SkewedKeys
from earlybell.sources.tables import MEASURES

SERIES_LENGTH = 1000


def build_series_blocks(
    roster: DataFrame, metrics: DataFrame, length: int = SERIES_LENGTH
) -> DataFrame:
    """Build aligned arrays of minutes, questions and dates in export order, with at most ``length`` elements each.

    A skewed key, such as a shared login, spans multiple rows to avoid an unbounded array. A student
    without metrics gets one row of null arrays.
    """
    skewed = SkewedKeys.of(metrics, ["student_id"])
    salting = skewed.for_join()
    join_keys = ["student_id", "salt"]
    # Only skewed keys need row numbers up front. All other keys are shuffled once and then split into blocks.
    numbered = with_running_total(
        metrics.filter(skewed.holds_row()), ["student_id"], "line_no", lit(1), "place"
    )
    collected = (
        union_by_name([metrics.filter(~skewed.holds_row()), numbered])
        .withColumn("blocks_before", expr(f"coalesce(place - 1, 0) DIV {length}"))
        .withColumn("salt", salting.salt(col("blocks_before")))
        .repartition(*join_keys)
        .groupBy(*join_keys, "blocks_before")
        .agg(
            sort_array(collect_list(struct("line_no", "metric_date", *MEASURES))).alias(
                "records"
            )
        )
    )
    return (
        roster.select("student_id", salting.every_salt().alias("salt"))
        .join(collected, join_keys, "left")
        # The first block always has salt 0, so only an unmatched row with salt 0 means the student has no metrics.
        .filter("records IS NOT NULL OR salt = 0")
        .withColumn(
            "cut",
            expr(f"explode_outer(sequence(0, (array_size(records) - 1) DIV {length}))"),
        )
        .withColumn(
            "records", expr(f"slice(records, INT(cut * {length} + 1), {length})")
        )
        .selectExpr(
            "student_id",
            "coalesce(blocks_before + cut, 0) + 1 AS block_no",
            "records.session_attended_min AS daily_session_series",
            "records.practice_questions AS daily_practice_series",
            "records.metric_date AS daily_dates",
        )
    )


@job
def daily_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collect each student's minutes, questions and dates as aligned arrays."""
    exports = Exports.from_tables(spark, data_dir)
    return build_series_blocks(exports.roster, exports.metrics_to_match)
