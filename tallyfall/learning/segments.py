"""Behavioural risk segments: k-means over each account's mean health score components."""

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, count, expr, sqrt, struct, var_pop

from tallyfall.operators.health import SCORE_COMPONENTS
from tallyfall.session import run_in_parallel
from tallyfall.sources.scratch import materialize

Point = Sequence[float]

# A run has converged when no centroid moves by more than this fraction of the points' overall standard deviation.
_CONVERGENCE_TOLERANCE = 0.005


def risk_segments(
    rescaled: DataFrame, num_segments: int = 5, seeds: Sequence[int] = (1, 2, 3)
) -> DataFrame:
    """Return each account's mean score components and its ``segment_no``, where 1 is the lowest-scoring segment.

    Runs k-means once per seed and keeps the lowest-cost run. No segment is empty if there are enough distinct points.
    """
    profiles = materialize(
        rescaled.groupBy("account_id").agg(
            *(avg(c).alias(c) for c in SCORE_COMPONENTS)
        ),
        "profiles",
    )
    # Round so that equal profiles map to the same point regardless of floating-point summation order.
    account_points = profiles.withColumn(
        "point", array(*(F.round(component, 12) for component in SCORE_COMPONENTS))
    )
    points = materialize(account_points.groupBy("point").count(), "points")
    centroids = _sort_centroids_by_risk(
        points, _fit_best_centroids(points, num_segments, seeds), num_segments
    )
    return account_points.select(
        "account_id",
        *SCORE_COMPONENTS,
        (_nearest_centroid(centroids)["segment"] + 1).alias("segment_no"),
    )


def _fit_best_centroids(
    points: DataFrame, num_segments: int, seeds: Sequence[int]
) -> list[Point]:
    stddev = sqrt(
        sum(var_pop(col("point")[axis]) for axis in range(len(SCORE_COMPONENTS)))
    )
    num_points, stddev = points.agg(count("*"), stddev).head()
    if num_points <= num_segments:
        return [row["point"] for row in points.take(num_segments)]
    vectors = points.select(array_to_vector(col("point")).alias("features"), "count")

    def fit_kmeans(seed: int) -> tuple[float, list[Point]]:
        model = KMeans(
            k=num_segments,
            seed=seed,
            weightCol="count",
            tol=_CONVERGENCE_TOLERANCE * stddev,
            maxIter=100,
        ).fit(vectors)
        return model.summary.trainingCost, [
            centroid.tolist() for centroid in model.clusterCenters()
        ]

    return min(run_in_parallel(points.sparkSession, fit_kmeans, seeds))[1]


def _sort_centroids_by_risk(
    points: DataFrame, centroids: list[Point], num_segments: int
) -> list[Point]:
    """Sort centroids by their members' mean component sum, first reseeding any empty cluster at the farthest point."""
    component_sum = sum(col("point")[axis] for axis in range(len(SCORE_COMPONENTS)))
    while True:
        cluster_stats = (
            points.select("*", _nearest_centroid(centroids).alias("nearest"))
            .groupBy("nearest.segment")
            .agg(
                (F.sum(component_sum * col("count")) / F.sum("count")).alias("height"),
                F.max(struct("nearest.distance", "point")).alias("outlier"),
            )
            .collect()
        )
        centroids = [
            centroids[row["segment"]]
            for row in sorted(cluster_stats, key=lambda row: row["height"])
        ]
        max_distance, farthest_point = max(
            (row["outlier"] for row in cluster_stats), default=(0, None)
        )
        if len(centroids) == num_segments or max_distance == 0:
            return centroids
        centroids.append(farthest_point)


def _nearest_centroid(centroids: Sequence[Point]) -> Column:
    """Return a struct of the squared ``distance`` to a row's nearest centroid and its index as ``segment``."""
    candidates = ["named_struct('distance', double('inf'), 'segment', int(null))"]
    for index, centroid in enumerate(centroids):
        distance = " + ".join(
            f"power(point[{axis}] - {value!r}D, 2)"
            for axis, value in enumerate(centroid)
        )
        candidates.append(f"named_struct('distance', {distance}, 'segment', {index})")
    return expr(f"array_min(array({', '.join(candidates)}))")
