"""Unsupervised models: PCA and k-means clustering on standardised columns."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, balanced_sum, literal
from cohortwise.functions.vectors import number_array
from cohortwise.models.scaling import means_and_deviations, standard_score
from cohortwise.operators.correlation import mean_and_covariance
from cohortwise.runtime import materialise, create_local_df

N_COMPONENTS = 5
N_CLUSTERS = 4

# Stop iterating once no centroid moves by more than this many standard deviations.
CONVERGENCE_TOLERANCE = 1e-3
MAX_ITERATIONS = 300

# Clustering has converged when at most this fraction of points is closer to another cluster's centroid.
MAX_REASSIGNED_FRACTION = 0.01


class PCAResult(NamedTuple):
    loadings: DataFrame
    scores: DataFrame


class KMeansResult(NamedTuple):
    members: DataFrame
    centres: DataFrame


def principal_components(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    n_components: int = N_COMPONENTS,
) -> PCAResult:
    """Run PCA on the correlation matrix of the non-constant columns and return the loadings and per-row scores."""
    mean, covariance = mean_and_covariance(
        df.select(number_array(columns)), len(columns)
    )
    non_constant = np.flatnonzero(np.diag(covariance) > 0)
    names = [columns[index] for index in non_constant]
    stddev = np.sqrt(np.diag(covariance)[non_constant])
    eigenvalues, eigenvectors = np.linalg.eigh(
        covariance[np.ix_(non_constant, non_constant)] / np.outer(stddev, stddev)
    )
    standardised = [
        standard_score(*scale) for scale in zip(names, mean[non_constant], stddev)
    ]

    rows, scores = [], []
    for component, eigenvalue, eigenvector in zip(
        range(1, n_components + 1), eigenvalues.clip(0)[::-1], eigenvectors.T[::-1]
    ):
        # An eigenvector's sign is arbitrary. Make its largest-magnitude entry positive to keep runs comparable.
        loadings = eigenvector * np.sign(eigenvector[np.abs(eigenvector).argmax()])
        rows += [
            (component, name, loading, eigenvalue, eigenvalue / len(names))
            for name, loading in zip(names, loadings)
        ]
        terms = [
            f"{literal(loading)} * {term}"
            for loading, term in zip(loadings, standardised)
        ]
        scores.append(f"{balanced_sum(terms)} AS component_{component}")

    schema = "component int, variable string, loading double, eigenvalue double, variance_share double"
    return PCAResult(
        create_local_df(df.sparkSession, rows, schema), df.selectExpr(*keep, *scores)
    )


def k_means(
    df: DataFrame,
    columns: Sequence[str],
    keep: Sequence[str],
    order_by: str,
    k: int = N_CLUSTERS,
) -> KMeansResult:
    """Cluster rows on their standardised non-constant columns, numbering clusters by their mean ``order_by``.

    ``members`` contains ``keep``, ``order_by``, ``cluster`` and the ``distance`` to the cluster centroid.
    ``centres`` contains one row per cluster and column, in both standardised and original units.
    """
    scales = means_and_deviations(df, columns)
    feature_exprs = [
        standard_score(column, *scale) for column, scale in scales.items()
    ] or ["0D"]
    points_df = materialise(
        df.selectExpr(*keep, order_by, f"array({', '.join(feature_exprs)}) AS point")
    )
    assigned_df, clusters = _assign_clusters(points_df, len(feature_exprs), order_by, k)

    cluster_ids_sql = ", ".join(str(cluster.prediction) for cluster in clusters)
    centroids_sql = ", ".join(array_literal(cluster.centre) for cluster in clusters)
    squared_distance_sql = balanced_sum(
        [f"pow(point[{dim}] - centre[{dim}], 2)" for dim in range(len(feature_exprs))]
    )
    members_df = (
        assigned_df.selectExpr(
            "*",
            f"int(array_position(array({cluster_ids_sql}), prediction)) - 1 AS cluster",
        )
        .selectExpr(
            "*",
            f"get(CAST(array({centroids_sql}) AS array<array<double>>), cluster) AS centre",
        )
        .selectExpr(
            *keep, order_by, "cluster", f"sqrt({squared_distance_sql}) AS distance"
        )
    )
    rows = [
        (cluster_id, cluster.n, column, coordinate, mean + coordinate * stddev)
        for cluster_id, cluster in enumerate(clusters)
        for (column, (mean, stddev)), coordinate in zip(scales.items(), cluster.centre)
    ]
    schema = "cluster int, n_members bigint, variable string, centre double, mean_value double"
    return KMeansResult(members_df, create_local_df(df.sparkSession, rows, schema))


def _assign_clusters(
    points_df: DataFrame, n_dims: int, order_by: str, k: int
) -> tuple[DataFrame, list[Row]]:
    """Return the points with their cluster ``prediction``, and cluster summaries sorted by mean ``order_by``.

    Centroids are initialised with MLlib's k-means, then refined until no cluster is empty and the assignments
    converge. An empty cluster is reseeded with the point farthest from its nearest centroid. Each iteration
    reduces the sum of squared distances, so the loop terminates.
    """
    k = min(k, _adaptive_count_distinct(points_df, few=25 * k))
    centroids = [[0.0] * n_dims]
    if k > 1:
        # Each initialisation step samples at least one new point, so k steps find enough even if they are rare.
        kmeans = KMeans(
            k=k, initSteps=k, maxIter=MAX_ITERATIONS, tol=CONVERGENCE_TOLERANCE, seed=0
        )
        centroids = kmeans.fit(
            points_df.select(array_to_vector("point").alias("features"))
        ).clusterCenters()
    agg_exprs = [
        F.expr("count(*) AS n"),
        F.expr(f"avg({order_by}) AS level"),
        F.expr(
            f"array({', '.join(f'avg(point[{dim}])' for dim in range(n_dims))}) AS centre"
        ),
    ]
    while True:
        assigned_df = points_df.withColumn(
            "prediction", _nearest_centroid(centroids)["index"]
        )
        clusters = (
            assigned_df.groupBy("prediction")
            .agg(*agg_exprs)
            .orderBy("prediction")
            .collect()
        )
        centroids = [cluster.centre for cluster in clusters]
        if len(clusters) < k:
            centroids.append(
                points_df.agg(
                    F.max_by("point", _nearest_centroid(centroids)["squares"])
                ).first()[0]
            )
        elif (
            k < 2
            or _reassigned_fraction(assigned_df, centroids) <= MAX_REASSIGNED_FRACTION
        ):
            return assigned_df, sorted(
                clusters, key=lambda cluster: (cluster.level, cluster.centre)
            )


def _nearest_centroid(centroids: Sequence[Sequence[float]]) -> Column:
    """Return a struct of the ``index`` and squared distance (``squares``) of the centroid nearest to ``point``."""
    squared_distance_sql = "aggregate(zip_with(point, centre, (a, b) -> (a - b) * (a - b)), 0D, (total, square) -> total + square)"
    centroids_sql = f"array({', '.join(map(array_literal, centroids))})"
    return F.expr(
        f"array_min(transform({centroids_sql}, (centre, i) -> named_struct('squares', {squared_distance_sql}, 'index', i)))"
    )


def _reassigned_fraction(
    assigned_df: DataFrame, centroids: Sequence[Sequence[float]]
) -> float:
    return assigned_df.agg(
        F.avg(
            (_nearest_centroid(centroids)["index"] != F.col("prediction")).cast("int")
        )
    ).first()[0]


def _adaptive_count_distinct(points_df: DataFrame, few: int) -> int:
    """Count distinct points exactly at low cardinality; otherwise use an estimate to avoid shuffling them."""
    estimate = points_df.agg(F.approx_count_distinct(F.xxhash64("point"))).first()[0]
    return estimate if estimate > few else points_df.select("point").distinct().count()
