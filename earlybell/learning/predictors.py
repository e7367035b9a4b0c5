"""Models that predict re-engagement, the next quiz score and disengagement.

A fifth of the students, selected by the last digit of their id, form a holdout set whose labels are
used only for evaluation. Each model is saved as an MLlib ``PipelineModel`` that adds an ``estimate``
column, with its holdout metrics alongside it in ``quality.json``.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Callable, Mapping, Sequence

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, SQLTransformer
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    isnotnull,
    lit,
    log1p,
    sqrt,
    substring,
    try_divide,
    when,
)
from pyspark.sql.types import DoubleType

from earlybell.catalog import job
from earlybell.functions.cells import as_measure, is_number
from earlybell.functions.numbers import clip
from earlybell.ingest.exports import Exports
from earlybell.learning.validation import area_under_curve, read_tracked
from earlybell.scoring.risk import COMPONENT_COLUMNS, DAILY_PRACTICE_GOAL
from earlybell.settings import COURSE_SETTINGS, SESSION_MINUTES, Settings
from earlybell.sources.tables import OUTCOMES, read_table
from earlybell.storage import files
from earlybell.storage.workspace import materialize, resolve_output_folder

logger = logging.getLogger(__name__)

# L2 prior strength, as an equivalent number of students. Regularization weakens as the training set grows.
PROFILE_PRIOR = 10
WORD_PRIOR = 2000

# Number of hash buckets for words. This bounds each student's word set regardless of their note count.
WORD_IDS = 2**18


def is_held_out() -> Column:
    """Return whether a student is in the holdout set."""
    return substring("student_id", -1, 1).isin("0", "1")


def profile_features(settings: Settings) -> Column:
    """Build a tracked student's feature vector from data available on the as-of date, clipping outliers."""

    def clipped_ratio(numerator: str, denominator: str, upper_bound: float) -> Column:
        return clip(
            coalesce(try_divide(numerator, denominator), lit(0.0)), 0, upper_bound
        )

    def impute_with_indicator(score: Column) -> list[Column]:
        return [clip(coalesce(score, lit(70)), 0, 100), score.isNull()]

    features = [
        *map(col, COMPONENT_COLUMNS),
        *impute_with_indicator(col("quiz1_score")),
        *impute_with_indicator(
            when(is_number("target_score"), as_measure("target_score"))
        ),
        clipped_ratio("session_total_min", "attendance_days", SESSION_MINUTES),
        clipped_ratio("attendance_days", "metric_rows", 1),
        log1p(
            clipped_ratio("practice_total_q", "metric_rows", 2 * DAILY_PRACTICE_GOAL)
        ),
        clip(col("metric_rows"), 0, settings.period_days),
    ]
    return array_to_vector(array(*(feature.cast("double") for feature in features)))


def build_note_tokenizer() -> SQLTransformer:
    """Build the note model's first stage, which collects the distinct ``word_ids`` of each student with note text.

    An empty token is added for every student, so the vocabulary is non-empty even if no note contains a letter.
    """
    words = (
        r"array_union(regexp_extract_all(lower(note_text), r'\p{L}+', 0), array(''))"
    )
    return SQLTransformer(statement=f"""
            SELECT student_id, CAST(collect_set(pmod(xxhash64(word), {WORD_IDS})) AS ARRAY<STRING>) AS word_ids
            FROM __THIS__ LATERAL VIEW explode({words}) AS word
            WHERE note_text IS NOT NULL
            GROUP BY student_id
        """)


def train(
    students: DataFrame,
    label_col: str,
    build_stages: Callable[[int], Sequence[Estimator]],
    blind_guess: float,
) -> PipelineModel:
    """Fit the stages from ``build_stages(num_rows)`` on the labelled students outside the holdout set.

    Return a constant model if all labels are identical (predicting that label) or there are none (``blind_guess``).
    """
    training_df = students.filter(~col("held_out") & isnotnull(label_col)).withColumn(
        "label", col(label_col).cast("double")
    )
    num_rows, min_label, max_label = training_df.agg(
        count("*"), F.min("label"), F.max("label")
    ).first()
    if min_label != max_label:
        return Pipeline(stages=list(build_stages(num_rows))).fit(training_df)
    constant = min_label if num_rows else blind_guess
    return PipelineModel(
        [
            SQLTransformer(
                statement=f"SELECT *, DOUBLE({constant}) AS estimate FROM __THIS__"
            )
        ]
    )


def predict(model: PipelineModel, students: DataFrame, output_col: str) -> DataFrame:
    """Add the estimate of a newly fitted or reloaded model as the scalar column ``output_col``."""
    predictions = model.transform(students)
    is_scalar = predictions.schema["estimate"].dataType == DoubleType()
    estimate = col("estimate") if is_scalar else vector_to_array(col("estimate"))[1]
    return predictions.select(*students.columns, estimate.alias(output_col))


def _read_profiles(
    spark: SparkSession, data_dir: str, settings: Settings, label_col: str
) -> DataFrame:
    held_out = is_held_out().alias("held_out")
    features = profile_features(settings).alias("features")
    tracked = read_tracked(spark, data_dir, settings)
    return materialize(
        tracked.select("student_id", "risk_score", held_out, label_col, features)
    )


def _classifier(prior: float, num_rows: int) -> LogisticRegression:
    return LogisticRegression(
        regParam=prior / num_rows, probabilityCol="estimate", tol=1e-5
    )


def _held_out_auc(predictions: DataFrame, label_col: str) -> dict[str, object]:
    return (
        area_under_curve(predictions.filter("held_out"), ["probability"], label_col)
        .drop("signal")
        .first()
        .asDict()
    )


def _held_out_error(predictions: DataFrame) -> dict[str, object]:
    error = col("predicted_score") - col("quiz2_score")
    metrics = count(error).alias("students"), sqrt(avg(error * error)).alias("rmse")
    return predictions.filter("held_out").agg(*metrics).first().asDict()


def _save(
    spark: SparkSession, model: PipelineModel, metrics: Mapping[str, object], path: str
) -> None:
    files.claim_output_path(spark, path)
    model.write().overwrite().save(f"{path}/model")
    files.write_text(spark, f"{path}/quality.json", json.dumps(metrics, indent=2))
    logger.info("Saved %s; on held-out students: %s", path, metrics)


@job
def reengagement_model(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Train on past outreach to predict which students re-engage when contacted, and score all students."""
    students = _read_profiles(spark, data_dir, settings, "re_engaged")
    model = train(
        students,
        "re_engaged",
        lambda num_rows: [_classifier(PROFILE_PRIOR, num_rows)],
        blind_guess=0.5,
    )
    predictions = predict(model, students, "probability").drop("features")
    _save(
        spark,
        model,
        _held_out_auc(predictions, "re_engaged"),
        f"{resolve_output_folder(spark, output_dir)}/reengagement",
    )
    return predictions


@job
def quiz_score_forecast(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    output_dir: str | None = None,
) -> DataFrame:
    """Predict each student's next quiz score to support early intervention."""

    def build_stages(num_rows: int) -> list[Estimator]:
        return [
            LinearRegression(
                regParam=PROFILE_PRIOR / num_rows,
                solver="normal",
                predictionCol="estimate",
            )
        ]

    students = _read_profiles(spark, data_dir, settings, "quiz2_score").drop(
        "risk_score"
    )
    model = train(students, "quiz2_score", build_stages, blind_guess=50)
    unclipped = predict(model, students, "predicted_score").drop("features")
    predictions = unclipped.withColumn(
        "predicted_score", clip(col("predicted_score"), 0, 100)
    )
    _save(
        spark,
        model,
        _held_out_error(predictions),
        f"{resolve_output_folder(spark, output_dir)}/quiz_forecast",
    )
    return predictions


@job
def note_text_risk_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train a disengagement classifier on the text of facilitator notes, which the risk score ignores.

    The saved model takes raw notes with ``student_id`` and ``note_text``, and returns one row per student.
    """

    def build_stages(num_rows: int) -> list[Estimator]:
        vectorizer = CountVectorizer(
            inputCol="word_ids", outputCol="features", binary=True, vocabSize=WORD_IDS
        )
        return [vectorizer, _classifier(WORD_PRIOR, num_rows)]

    exports = Exports.from_tables(spark, data_dir)
    students = materialize(
        build_note_tokenizer()
        .transform(exports.notes_to_match)
        # Avoid a semi join: Spark would push it below the aggregation, sending all notes of a skewed key to one task.
        .join(exports.roster.select("student_id"), "student_id")
        .join(read_table(spark, data_dir, OUTCOMES), "student_id", "left")
        .select("student_id", is_held_out().alias("held_out"), "disengaged", "word_ids")
    )
    model = train(students, "disengaged", build_stages, blind_guess=0.5)
    predictions = predict(model, students, "probability").drop("word_ids")
    path = f"{resolve_output_folder(spark, output_dir)}/note_text_risk"
    _save(
        spark,
        PipelineModel([build_note_tokenizer(), *model.stages]),
        _held_out_auc(predictions, "disengaged"),
        path,
    )
    return predictions
