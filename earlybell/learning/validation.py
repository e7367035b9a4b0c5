"""Evaluation of the risk score as a predictor of tracked disengagement."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    desc,
    floor,
    isnotnull,
    lit,
    rint,
    try_divide,
)

from earlybell.catalog import job
from earlybell.functions.numbers import total
from earlybell.operators.ordering import with_running_total
from earlybell.operators.rows import create_literal_df, union_by_name
from earlybell.scoring.risk import COMPONENT_COLUMNS, read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.sources.tables import OUTCOMES, read_table
from earlybell.storage.workspace import materialize


def read_tracked(spark: SparkSession, data_dir: str, settings: Settings) -> DataFrame:
    """Read scored students joined with their outcomes, which are null for untracked students."""
    return read_scored_students(spark, data_dir, settings).join(
        read_table(spark, data_dir, OUTCOMES), "student_id", "left"
    )


def area_under_curve(
    df: DataFrame, signal_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Compute exact ROC AUC per signal: the fraction of positive-negative pairs ranked correctly, ties counting half.

    To avoid a cross join, rows are counted per value (rounded to six decimals), and each value's positives
    are multiplied by the running total of negatives below it. Rows with a null label are excluded.
    """
    counts = materialize(
        df.filter(isnotnull(label_col))
        .unpivot(label_col, list(signal_cols), "signal", "reading")
        .groupBy("signal", rint(col("reading") * 1e6).cast("bigint").alias("value"))
        .agg(
            count_if(label_col).alias("positives"),
            count_if(~col(label_col)).alias("negatives"),
        )
    )
    ranked = with_running_total(
        counts, ["signal"], "value", col("negatives"), "negatives_so_far"
    )
    concordant_pairs = col("positives") * (
        col("negatives_so_far") - col("negatives") / 2
    )
    all_signals = create_literal_df(df.sparkSession, zip(signal_cols), "signal string")
    return (
        union_by_name([ranked, all_signals])
        .groupBy("signal")
        .agg(
            total("positives").alias("positives"),
            total("negatives").alias("negatives"),
            try_divide(
                F.sum(concordant_pairs),
                F.sum("positives").cast("double") * F.sum("negatives"),
            ).alias("auc"),
        )
    )


def sweep_thresholds(tracked: DataFrame) -> DataFrame:
    """Compute the flagged count, precision and recall at every integer threshold from a histogram of scores."""
    disengaged = col("disengaged")
    counts = tracked.groupBy(floor("risk_score").cast("int").alias("threshold")).agg(
        count("*").alias("students"),
        count_if(disengaged).alias("positives"),
        count_if(~disengaged).alias("negatives"),
    )
    thresholds = tracked.sparkSession.range(101, numPartitions=1).select(
        col("id").cast("int").alias("threshold")
    )
    at_or_above_window = Window.orderBy(desc("threshold"))
    below_window = at_or_above_window.rowsBetween(1, Window.unboundedFollowing)
    true_positives = col("true_positives")
    return (
        thresholds.join(broadcast(counts), "threshold", "left")
        .fillna(0)
        .select(
            "threshold",
            F.sum("students").over(at_or_above_window).alias("flagged"),
            F.sum("positives").over(at_or_above_window).alias("true_positives"),
            F.sum("negatives").over(at_or_above_window).alias("false_positives"),
            coalesce(F.sum("positives").over(below_window), lit(0)).alias(
                "false_negatives"
            ),
        )
        .withColumn(
            "precision",
            try_divide(true_positives, true_positives + col("false_positives")),
        )
        .withColumn(
            "recall",
            try_divide(true_positives, true_positives + col("false_negatives")),
        )
    )


@job
def score_validation(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Measure how well the risk score and each component predict tracked disengagement."""
    return area_under_curve(
        read_tracked(spark, data_dir, settings),
        ["risk_score", *COMPONENT_COLUMNS],
        "disengaged",
    )


@job
def threshold_sweep(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Report the number of flagged students, precision and recall for every at-risk threshold."""
    return sweep_thresholds(read_tracked(spark, data_dir, settings))
