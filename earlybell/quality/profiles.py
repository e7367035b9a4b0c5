"""Profile the raw exports for missing and unusually frequent values."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    count_if,
    inline,
    isnotnull,
    lit,
    struct,
)

from earlybell.catalog import job
from earlybell.functions.cells import is_missing_token
from earlybell.operators.rows import union_by_name
from earlybell.sources.tables import EXPORT_COLUMNS, METRICS, read_table

DOMINANT_SHARE = 0.01


def count_missing_cells(records: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count nulls, missing-value tokens and populated cells per column in a single pass."""

    def build_counts(name: str) -> Column:
        token_count = count_if(is_missing_token(name))
        return struct(
            lit(name).alias("column_name"),
            (count("*") - count(name)).alias("null_cells"),
            token_count.alias("token_cells"),
            (count(name) - token_count).alias("present_cells"),
        )

    return records.agg(array(*map(build_counts, columns)).alias("counts")).select(
        inline("counts")
    )


def find_dominant_values(
    records: DataFrame, columns: Sequence[str], share: float = DOMINANT_SHARE
) -> DataFrame:
    """Find all values with a relative frequency of at least ``share`` in a column, and none below ``share / 2``.

    Uses a frequent-items sketch per column to avoid shuffling all distinct values. With ``m`` counters,
    the count error is at most 3.5 / m of the row count, which here is less than ``share / 4``, so a
    threshold of ``0.75 * share`` satisfies both guarantees.
    """
    threshold = 0.75 * share

    def build_sketch(name: str) -> Column:
        top_k = call_function(
            "approx_top_k",
            col(name),
            lit(math.ceil(2 / share)),
            lit(math.ceil(15 / share)),
        )
        return struct(lit(name).alias("column_name"), top_k.alias("top"))

    return (
        records.agg(
            count("*").alias("rows"),
            array(*map(build_sketch, columns)).alias("sketches"),
        )
        .select("rows", inline("sketches"))
        .select("rows", "column_name", inline("top"))
        .filter(isnotnull("item") & (col("count") >= threshold * col("rows")))
        .select(
            "column_name",
            col("item").alias("raw_value"),
            col("count").alias("estimated_rows"),
        )
    )


@job
def missing_value_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls and missing-value tokens in every column of the three exports."""
    return union_by_name(
        count_missing_cells(read_table(spark, data_dir, table), columns).select(
            lit(table).alias("source_table"), "*"
        )
        for table, columns in EXPORT_COLUMNS.items()
    )


@job
def dominant_metric_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect shared logins and default values that dominate the raw daily metrics."""
    return find_dominant_values(
        read_table(spark, data_dir, METRICS), EXPORT_COLUMNS[METRICS]
    )
