import numpy as np
import pandas as pd
import pytest
from pyspark.ml.clustering import KMeansModel

from cohortwise.models.segments import k_means, principal_components
from cohortwise.plans import profiles
from cohortwise.plans.cleaning_sql import CLEANED_ENROLMENTS
from cohortwise.schemas import ACTIVITY_COLUMNS, ENROLMENT_KEY
from tests.support import assert_rows, frame, run_sql, make_result_fixture


def load_standardised_features(source: str) -> pd.DataFrame:
    features = frame(run_sql(CLEANED_ENROLMENTS, source), ENROLMENT_KEY)[
        ACTIVITY_COLUMNS
    ]
    return ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]


@make_result_fixture(profiles.engagement_pca, "small", "gaps")
def test_components_are_the_leading_eigenvectors(job, source, result, sources):
    corr_matrix = load_standardised_features(sources[source]).corr()
    actual = frame(result)
    loadings = (
        actual.pivot(index="variable", columns="component", values="loading")
        .loc[corr_matrix.index]
        .to_numpy()
    )
    eigenvalues = actual.groupby("component").eigenvalue.first().to_numpy()
    assert eigenvalues == pytest.approx(np.linalg.eigvalsh(corr_matrix)[::-1][:5])
    assert corr_matrix.to_numpy() @ loadings == pytest.approx(
        loadings * eigenvalues, abs=1e-9
    )
    assert loadings.T @ loadings == pytest.approx(np.eye(len(eigenvalues)), abs=1e-9)
    assert actual.variance_share.to_numpy() == pytest.approx(
        actual.eigenvalue / len(corr_matrix)
    )


def test_component_score_variance_equals_eigenvalue(spark):
    df = spark.range(20).selectExpr(
        "id", "id * 2.5D AS a", "id * id AS b", "0.1D AS constant"
    )
    loadings, scores = map(
        frame, principal_components(df, ["a", "b", "constant"], ["id"])
    )
    variances = scores.drop(columns="id").var(ddof=0).to_numpy()
    assert variances == pytest.approx(
        loadings.groupby("component").eigenvalue.first().to_numpy()
    )


@make_result_fixture(profiles.engagement_clusters, "medium", "awkward")
def test_clusters_converge_and_are_ordered_by_activity(job, source, result, sources):
    points = load_standardised_features(sources[source])
    actual = frame(result, ENROLMENT_KEY)
    centroids = points.groupby(actual.cluster).mean()
    distances = np.linalg.norm(
        points.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert list(centroids.index) == [0, 1, 2, 3]
    assert actual.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(actual)), actual.cluster], abs=1e-9
    )
    assert (distances.argmin(axis=1) == actual.cluster).mean() >= 0.99
    assert actual.groupby("cluster").total_n_days.mean().is_monotonic_increasing


@pytest.mark.parametrize("n_points", [1, 3])
def test_fewer_than_k_distinct_points_get_one_cluster_each(spark, n_points):
    df = spark.range(30).selectExpr("id", f"least(id, {n_points - 1}) AS level")
    assignments = k_means(df, ["level"], ["id"], order_by="level").members
    expected = [(n, min(n, n_points - 1), 0.0) for n in range(30)]
    assert_rows(assignments.select("id", "cluster", "distance"), expected)


def test_k_means_recovers_from_empty_and_unconverged_initial_clusters(
    spark, monkeypatch
):
    monkeypatch.setattr(
        KMeansModel, "clusterCenters", lambda _: [[-1.7], [50.0], [60.0], [70.0]]
    )
    df = spark.range(40).selectExpr("id", "id div 10 * 100 + id % 10 AS level")
    assignments = k_means(df, ["level"], ["id"], order_by="level").members
    assert_rows(assignments.select("id", "cluster"), [(n, n // 10) for n in range(40)])
