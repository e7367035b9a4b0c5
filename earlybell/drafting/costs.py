"""Cost tracking and forecasting for the drafting service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    count_if,
    lit,
    size,
    trunc,
    try_divide,
    when,
)

from earlybell.catalog import job
from earlybell.drafting.replies import read_logged_batches
from earlybell.functions.dates import utc_date
from earlybell.scoring.risk import is_at_risk, read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings

# Prices in US dollars per million tokens. Forecasts use one blended price for input and output.
INPUT_PRICE = 3.0
OUTPUT_PRICE = 15.0
BLENDED_PRICE = 6.0

MONTHLY_BUDGET_USD = 200
RUNS_PER_MONTH = 30
ASSUMED_TOKENS_PER_STUDENT = 106.0


def daily_costs(batches_df: DataFrame) -> DataFrame:
    """Aggregate usage and cost per UTC day, with month-to-date spend and its share of the monthly budget."""
    month_to_date_window = Window.partitionBy(trunc("call_date", "month")).orderBy(
        "call_date"
    )
    usage_sums = (
        F.sum(name).alias(name)
        for name in ("api_calls", "fallbacks", "input_tokens", "output_tokens")
    )
    return (
        batches_df.groupBy(utc_date("called_at").alias("call_date"))
        .agg(count("*").alias("batches"), *usage_sums)
        .withColumn(
            "cost_usd",
            (col("input_tokens") * INPUT_PRICE + col("output_tokens") * OUTPUT_PRICE)
            / 1e6,
        )
        .withColumn("month_to_date_usd", F.sum("cost_usd").over(month_to_date_window))
        .withColumn("budget_share", col("month_to_date_usd") / MONTHLY_BUDGET_USD)
    )


def forecast_costs(
    scored_df: DataFrame, batches_df: DataFrame, batch_size: int
) -> DataFrame:
    """Forecast requests, tokens and monthly cost per campus from the tokens per student of past accepted batches."""
    is_accepted = col("outcome") == "ok"
    total_tokens = F.sum(when(is_accepted, col("input_tokens") + col("output_tokens")))
    total_students = F.sum(when(is_accepted, size("student_ids")))
    tokens_per_student = batches_df.agg(
        coalesce(
            try_divide(total_tokens, total_students), lit(ASSUMED_TOKENS_PER_STUDENT)
        )
    ).scalar()
    at_risk_count = col("at_risk")
    return (
        scored_df.groupBy("campus_id")
        .agg(count_if(is_at_risk()).alias("at_risk"))
        .withColumns(
            {
                "calls_per_run": ceil(at_risk_count / batch_size),
                "tokens_per_run": at_risk_count * tokens_per_student,
            }
        )
        .withColumn(
            "monthly_cost_usd",
            col("tokens_per_run") * RUNS_PER_MONTH * BLENDED_PRICE / 1e6,
        )
    )


@job
def token_cost_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track drafting calls, tokens and spending per day against the monthly budget."""
    return daily_costs(read_logged_batches(spark, data_dir))


@job
def draft_budget_forecast(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Estimate each campus's requests, tokens and monthly cost before calling the service."""
    scored_df = read_scored_students(spark, data_dir, settings)
    return forecast_costs(
        scored_df, read_logged_batches(spark, data_dir), settings.batch_size
    )
