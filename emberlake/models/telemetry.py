"""Clustering and outlier detection on the six telemetry measures.

Both models use standardised features and only include incidents whose measures are all finite.
"""

import itertools
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberlake.incidents import KEY
from emberlake.models.features import MEASURES, scaled_measures
from emberlake.scratch import materialize

# The 99.9th percentile of the chi-squared distribution with six degrees of freedom.
OUTLIER_THRESHOLD = 22.458
_VARIANCE_EPSILON = 1e-9


class _ScaledFeatures(NamedTuple):
    points: DataFrame
    size: int


def _standardise_measures(incidents: DataFrame) -> _ScaledFeatures:
    """Scale measures to zero mean and unit population variance. Constant measures become 0."""
    scaled = materialize(
        incidents.withColumns(scaled_measures()).select(KEY, *MEASURES).dropna()
    )
    stat_exprs = [
        F.struct(F.avg(m), F.stddev_pop(m), F.min(m) != F.max(m)) for m in MEASURES
    ]
    row_count, *stats = scaled.agg(F.count("*"), *stat_exprs).first()
    z_scores = {
        name: (F.col(name) - mean) / stddev if has_variance else F.lit(0.0)
        for name, (mean, stddev, has_variance) in zip(MEASURES, stats, strict=True)
    }
    return _ScaledFeatures(scaled.withColumns(z_scores), row_count)


def _squared_norm(coordinates: list[Column]) -> Column:
    return sum((value * value for value in coordinates), F.lit(0.0))


def score_outliers(incidents: DataFrame) -> DataFrame:
    """Score incidents by squared Mahalanobis distance from the mean and flag ``is_outlier``."""
    points, _ = _standardise_measures(incidents)
    pairs = list(itertools.combinations_with_replacement(MEASURES, 2))
    mean_products = points.agg(*[F.avg(F.col(a) * F.col(b)) for a, b in pairs]).first()
    covariance = np.zeros((len(MEASURES), len(MEASURES)))
    covariance[np.triu_indices(len(MEASURES))] = [
        product or 0.0 for product in mean_products
    ]

    eigenvalues, eigenvectors = np.linalg.eigh(covariance, UPLO="U")
    whitened = [
        sum(F.col(name) * float(weight) for name, weight in zip(MEASURES, eigenvector))
        / float(eigenvalue**0.5)
        for eigenvalue, eigenvector in zip(eigenvalues, eigenvectors.T, strict=True)
        if eigenvalue > _VARIANCE_EPSILON
    ]
    return points.select(
        KEY, _squared_norm(whitened).alias("outlier_score")
    ).withColumn("is_outlier", F.col("outlier_score") > OUTLIER_THRESHOLD)


def _squared_distances(centroids: list[list[float]]) -> Column:
    return F.array(
        *[
            _squared_norm(
                [F.col(name) - value for name, value in zip(MEASURES, centroid)]
            )
            for centroid in centroids
        ]
    )


def _assign_clusters(points: DataFrame, centroids: list[list[float]]) -> DataFrame:
    """Add the ``cluster_no`` of the nearest centroid and the ``squared_distance`` to it."""
    min_distance = F.array_min("distances")
    return points.withColumn("distances", _squared_distances(centroids)).withColumns(
        {
            "cluster_no": (F.array_position("distances", min_distance) - 1).cast("int"),
            "squared_distance": min_distance,
        }
    )


def cluster_signatures(
    incidents: DataFrame, num_clusters: int = 6, seed: int = 1
) -> DataFrame:
    """Return each incident's k-means ``cluster_no`` and ``squared_distance`` to the cluster mean.

    Produces ``num_clusters`` non-empty clusters unless there are fewer distinct points than that.
    """
    points, row_count = _standardise_measures(incidents)
    if not row_count:
        origin = [0.0] * len(MEASURES)
        return _assign_clusters(points, [origin]).select(
            KEY, "cluster_no", "squared_distance"
        )
    model = KMeans(k=num_clusters, seed=seed, maxIter=25, tol=0.01).fit(
        points.select(array_to_vector(F.array(*MEASURES)).alias("features"))
    )
    centroids = [centroid.tolist() for centroid in model.clusterCenters()]
    while True:
        assigned = _assign_clusters(points, centroids)
        mean_rows = (
            assigned.groupBy("cluster_no").agg(F.array(*map(F.avg, MEASURES))).collect()
        )
        cluster_means = dict(sorted(mean_rows))
        if len(cluster_means) < len(centroids):
            centroids = [centroids[cluster_no] for cluster_no in cluster_means]
            continue
        if len(cluster_means) == num_clusters:
            break
        farthest_point = assigned.orderBy(F.desc("squared_distance")).first()
        if farthest_point.squared_distance < _VARIANCE_EPSILON**2:
            break
        centroids.append([farthest_point[name] for name in MEASURES])
    distance_to_mean = F.get(
        _squared_distances(list(cluster_means.values())), "cluster_no"
    )
    return assigned.select(
        KEY, "cluster_no", distance_to_mean.alias("squared_distance")
    )
