"""K-means clustering by engagement pattern, since students with the same score can need different support."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    element_at,
    lit,
    sqrt,
    struct,
)

from earlybell.catalog import job
from earlybell.scoring.risk import COMPONENT_COLUMNS, read_scored_students
from earlybell.settings import COURSE_SETTINGS, Settings
from earlybell.storage.workspace import materialize

DEFAULT_NUM_CLUSTERS = 6

# Clustering has converged once every centre is within this distance of the mean of its members.
CONVERGENCE_TOLERANCE = 0.1

Centre = Sequence[float]


def with_nearest_centre(points: DataFrame, centres: Sequence[Centre]) -> DataFrame:
    """Add each point's nearest ``centre``, its 1-based ``cluster`` index and the Euclidean ``distance`` to it."""

    def distance_to(centre: Centre) -> Column:
        deltas = [
            col(name) - coordinate
            for name, coordinate in zip(COMPONENT_COLUMNS, centre)
        ]
        return sqrt(sum(delta * delta for delta in deltas))

    return (
        points.withColumn("distances", array(*map(distance_to, centres)))
        .withColumn("distance", array_min("distances"))
        .withColumn("cluster", array_position("distances", col("distance")).cast("int"))
        .withColumn(
            "centre",
            element_at(lit([list(centre) for centre in centres]), col("cluster")),
        )
        .drop("distances")
    )


def find_centres(points: DataFrame, num_clusters: int, seed: int) -> list[Centre]:
    """Return the centres of up to ``num_clusters`` non-empty clusters of distinct ``points``, weighted by ``count``.

    MLlib's k-means may stop before converging or leave a cluster empty, so its result is checked against
    the data, and an empty cluster is reinitialized at the point farthest from its nearest centre.
    """
    first_points = points.select(*COMPONENT_COLUMNS).limit(num_clusters + 1).collect()
    if len(first_points) <= num_clusters:
        return [list(point) for point in first_points] or [
            [0.0] * len(COMPONENT_COLUMNS)
        ]

    vectors = points.withColumn("features", array_to_vector(array(*COMPONENT_COLUMNS)))
    model = KMeans(
        k=num_clusters,
        weightCol="count",
        seed=seed,
        tol=CONVERGENCE_TOLERANCE / 2,
        maxIter=100,
    ).fit(vectors)
    centres = [centre.tolist() for centre in model.clusterCenters()]
    weighted_mean = array(
        *(
            F.sum(col(name) * col("count")) / F.sum("count")
            for name in COMPONENT_COLUMNS
        )
    )
    farthest = F.max(struct("distance", array(*COMPONENT_COLUMNS).alias("point")))
    while True:
        by_centre = with_nearest_centre(points, centres).groupBy("centre")
        clusters = by_centre.agg(
            weighted_mean.alias("mean"), farthest.alias("farthest")
        ).collect()
        if len(clusters) < num_clusters:
            centres = [
                *(cluster.centre for cluster in clusters),
                max(cluster.farthest for cluster in clusters).point,
            ]
        elif all(
            math.dist(cluster.centre, cluster.mean) <= CONVERGENCE_TOLERANCE
            for cluster in clusters
        ):
            return centres
        else:
            centres = [cluster.mean for cluster in clusters]


def cluster_students(
    scored: DataFrame, num_clusters: int = DEFAULT_NUM_CLUSTERS, seed: int = 0
) -> DataFrame:
    """Cluster students by their four score components. Cluster 1 is the most engaged."""
    students = materialize(
        scored.select("student_id", "risk_level", *COMPONENT_COLUMNS)
    )
    centres = find_centres(
        materialize(students.groupBy(*COMPONENT_COLUMNS).count()), num_clusters, seed
    )
    clustered = with_nearest_centre(students, sorted(centres, key=sum))
    return clustered.select("student_id", "risk_level", "cluster", "centre", "distance")


@job
def engagement_clusters(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = COURSE_SETTINGS,
    seed: int = 0,
) -> DataFrame:
    """Cluster students into six engagement patterns so that outreach can be tailored to each."""
    return cluster_students(read_scored_students(spark, data_dir, settings), seed=seed)
