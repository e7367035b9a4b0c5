"""Data quality scorecard per campus. Where many values were zero-filled, high risk may only reflect missing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from earlybell.catalog import job
from earlybell.ingest.exports import ID_COLUMNS, Exports
from earlybell.operators.rows import union_by_name
from earlybell.quality.events import RepairRule, get_repair_rules
from earlybell.sources.tables import MEASURES, METRICS, ROSTER


def _needed(rules: list[RepairRule]) -> Column:
    return sum((rule.needed.cast("int") for rule in rules), lit(0))


def _count_repairs_per_record(exports: Exports, table: str) -> DataFrame:
    rules = get_repair_rules(table)
    records = exports.identified(table) if table == ROSTER else exports.to_match(table)
    return records.select(
        "student_id",
        lit(int(table == METRICS)).alias("metric_rows"),
        _needed([rule for rule in rules if rule.column_name in MEASURES]).alias(
            "zeroed_cells"
        ),
        _needed([rule for rule in rules if rule.column_name not in MEASURES]).alias(
            "other_cells"
        ),
    )


def build_scorecard(exports: Exports) -> DataFrame:
    """Aggregate repair counts by campus, using each student's campus from the deduplicated roster."""
    counts_by_student = (
        union_by_name(_count_repairs_per_record(exports, table) for table in ID_COLUMNS)
        .groupBy("student_id")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("metric_rows", "zeroed_cells", "other_cells")
            )
        )
    )
    event_count = (
        col("zeroed_cells") + col("other_cells") + (col("versions") > 1).cast("int")
    )
    return (
        exports.roster.join(counts_by_student, "student_id", "left")
        .groupBy("campus_id")
        .agg(
            count("*").alias("students"),
            F.sum("metric_rows").alias("metric_rows"),
            F.sum(event_count).alias("events"),
            count_if(event_count > 0).alias("students_affected"),
            F.sum("zeroed_cells").alias("zeroed_cells"),
        )
        .withColumn(
            "zeroed_share",
            try_divide("zeroed_cells", len(MEASURES) * col("metric_rows")),
        )
    )


@job
def campus_quality_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which campuses have the most data quality issues."""
    return build_scorecard(Exports.from_tables(spark, data_dir))
