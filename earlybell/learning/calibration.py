"""Risk score weights fitted to tracked outcomes, for comparison with the manually chosen weights."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, isnotnull

from earlybell.catalog import job
from earlybell.functions.numbers import total
from earlybell.learning.validation import read_tracked
from earlybell.operators.rows import create_literal_df
from earlybell.scoring.risk import COMPONENT_COLUMNS
from earlybell.settings import COMPONENTS, COURSE_SETTINGS, Settings
from earlybell.storage.workspace import materialize

# L2 regularization strength. The objective is mean log loss + RIDGE / 2 * sum of squared coefficients.
RIDGE = 0.001

_SCHEMA = "term string, coefficient double, suggested_weight double, students bigint"


def calibrate_weights(tracked: DataFrame) -> DataFrame:
    """Fit a logistic regression of disengagement on the four components. Return no rows unless both classes occur.

    Students with identical components and label are aggregated into one weighted row, so the solver
    iterates over a table that barely grows with the number of students.
    """
    label = col("disengaged").cast("double").alias("label")
    training_df = materialize(
        tracked.filter(isnotnull("disengaged"))
        .groupBy(*COMPONENT_COLUMNS, label)
        .count()
    )
    num_students, has_both_classes = training_df.agg(
        total("count"), F.min("label") < F.max("label")
    ).first()
    if not has_both_classes:
        return create_literal_df(tracked.sparkSession, [], _SCHEMA)

    features = array_to_vector(array(*(col(name) / 100 for name in COMPONENT_COLUMNS)))
    regression = LogisticRegression(
        weightCol="count", regParam=RIDGE, standardization=False, tol=1e-14, maxIter=200
    )
    model = regression.fit(training_df.withColumn("features", features))

    coefficients = dict(zip(COMPONENTS, map(float, model.coefficients)))
    positive_sum = sum(max(value, 0.0) for value in coefficients.values())
    terms = [
        (
            name,
            value,
            max(value, 0.0) / positive_sum if positive_sum else None,
            num_students,
        )
        for name, value in coefficients.items()
    ]
    return create_literal_df(
        tracked.sparkSession,
        [*terms, ("intercept", model.intercept, None, num_students)],
        _SCHEMA,
    )


@job
def weight_calibration(
    spark: SparkSession, data_dir: str, settings: Settings = COURSE_SETTINGS
) -> DataFrame:
    """Recalibrate the four score weights against tracked disengagement."""
    return calibrate_weights(read_tracked(spark, data_dir, settings))
