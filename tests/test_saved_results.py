"""Tests for the outputs that jobs write in addition to their returned rows, read back without Spark."""

from functools import partial

import numpy as np
import pandas as pd
import pytest

from cohortwise.models.forest import ForestSettings
from cohortwise.plans import cleaning, master, outcomes, profiles, scores
from cohortwise.plans.cleaning_sql import CLEANED_ENROLMENTS, FEATURE_MATRIX
from cohortwise.plans.scores_sql import CLEANED_SUBMISSIONS
from cohortwise.runtime import run_concurrently
from cohortwise.schemas import ENROLMENT_KEY, INDICATOR_COLUMNS, SUBMISSION_KEY
from tests.support import (
    get_current_version_path,
    frame,
    pairwise_auc,
    read_output,
    run_sql,
)

GRID = {"max_depth": [1, 3], "n_trees": [5]}
JOBS = [
    partial(outcomes.grid_search, grid=GRID),
    partial(outcomes.tuning_metric_choice, grid=GRID, metric="f1"),
    partial(outcomes.cross_validate_outcome, settings=ForestSettings(n_trees=5)),
    partial(scores.score_model_job, grid=GRID),
    *map(
        partial,
        [
            outcomes.outcome_logistic_regression,
            scores.score_linear_regression,
            master.score_etl_job,
        ],
    ),
    *map(
        partial,
        [
            profiles.engagement_clusters,
            profiles.engagement_pca,
            cleaning.drop_duplicate_columns,
        ],
    ),
]


@pytest.fixture(scope="module")
def done(spark, sources, tmp_path_factory):
    """Run all jobs and map each job name to its (pandas result, output folder)."""

    def run_job(job, folder):
        return job.func.__name__, (
            frame(job(spark, sources["small"], str(folder))),
            folder,
        )

    return dict(
        run_concurrently(
            spark,
            [partial(run_job, job, tmp_path_factory.mktemp("saved")) for job in JOBS],
            at_once=4,
        )
    )


def test_saves_best_parameters(done):
    for name, condition in {
        "grid_search": "is_best",
        "tuning_metric_choice": "metric == 'f1'",
    }.items():
        (result, folder), columns = done[name], ["max_depth", "n_trees", "mean_auc"]
        saved = read_output(folder / "best_parameters")[columns].to_numpy()
        assert saved == pytest.approx(result.query(condition)[columns].to_numpy())


def test_saves_auc_per_fold(done):
    result, folder = done["cross_validate_outcome"]
    aucs = {
        str(fold): pairwise_auc(group.dv, group.probability)
        for fold, group in result.groupby("fold")
    }
    saved = (
        read_output(folder / "fold_aucs")
        .astype({"fold": str})
        .set_index("fold")
        .auc.to_dict()
    )
    assert saved == pytest.approx(aucs | {"mean": np.mean(list(aucs.values()))})


def test_saved_logistic_weights_reproduce_probabilities(done, sources):
    result, folder = done["outcome_logistic_regression"]
    inputs = result.merge(frame(run_sql(FEATURE_MATRIX, sources["small"])))
    features = inputs.filter(regex="^x_").rename(columns=lambda name: name[2:])
    module_indicators = pd.get_dummies(inputs[["code_module"]], dtype=float)
    design = ((features - features.mean()) / features.std(ddof=0)).join(
        module_indicators
    )
    weights = read_output(folder / "logistic_weights").set_index("predictor").weight
    log_odds = design.assign(**{"(intercept)": 1})[weights.index] @ weights
    assert inputs.probability.to_numpy() == pytest.approx(1 / (1 + np.exp(-log_odds)))
    assert read_output(folder / "logistic_fit").converged.tolist() == [True]


def test_saved_score_coefficients_reproduce_predictions(done, sources):
    result, folder = done["score_linear_regression"]
    inputs = result.merge(
        frame(run_sql(CLEANED_SUBMISSIONS, sources["small"])), on=SUBMISSION_KEY
    )
    design = pd.get_dummies(inputs, columns=INDICATOR_COLUMNS, dtype=float).assign(
        **{"(intercept)": 1}
    )
    weights = read_output(folder / "score_coefficients").set_index("predictor").weight
    assert inputs.prediction.to_numpy() == pytest.approx(
        design[weights.index] @ weights
    )


def test_score_report_metrics_match_saved_predictions(done):
    result, folder = done["score_model_job"]
    predictions = read_output(folder / "score_predictions")
    report = read_output(folder / "score_model_report")
    mse = ((predictions.score - predictions.prediction) ** 2).mean()
    assert (
        sorted(report.value) == pytest.approx(sorted(result.value))
        and predictions.filter(regex="^x_").shape[1] == 55
    )
    r2 = 1 - mse / predictions.score.var(ddof=0)
    assert report.set_index("metric").value[["mse", "r2"]].tolist() == pytest.approx(
        [mse, r2]
    )


def test_saves_submission_master_table(done):
    result, folder = done["score_etl_job"]
    tables = [
        pdf.sort_values(SUBMISSION_KEY, ignore_index=True)
        for pdf in (read_output(folder / "score_master"), result)
    ]
    assert list(tables[0]) == list(result)
    pd.testing.assert_frame_equal(
        *[pdf[result.select_dtypes("number").columns] for pdf in tables],
        check_dtype=False
    )


def test_saved_centroids_match_cluster_means(done, sources):
    result, folder = done["engagement_clusters"]
    clusters = result.merge(
        frame(run_sql(CLEANED_ENROLMENTS, sources["small"]))
    ).groupby("cluster")
    centroids = read_output(folder / "cluster_centres")
    assert set(centroids.cluster) == {0, 1, 2, 3}
    for centroid in centroids.itertuples():
        values = clusters.get_group(centroid.cluster)[centroid.variable]
        assert (centroid.n_members, centroid.mean_value) == (
            len(values),
            pytest.approx(values.mean(), abs=1e-9),
        )


def test_pca_loadings_reproduce_saved_component_scores(done, sources):
    result, folder = done["engagement_pca"]
    loadings = result.pivot(index="variable", columns="component", values="loading")
    features = frame(run_sql(CLEANED_ENROLMENTS, sources["small"]), ENROLMENT_KEY)[
        loadings.index
    ]
    saved = (
        pd.read_parquet(get_current_version_path(folder / "component_scores"))
        .set_index(ENROLMENT_KEY)
        .sort_index()
    )
    assert saved.to_numpy() == pytest.approx(
        ((features - features.mean()) / features.std(ddof=0) @ loadings).to_numpy()
    )


def test_saves_table_without_duplicate_columns(done, sources):
    result, folder = done["drop_duplicate_columns"]
    cleaned = frame(run_sql(CLEANED_ENROLMENTS, sources["small"])).dropna(
        axis=1, how="all"
    )
    saved = pd.read_parquet(get_current_version_path(folder / "distinct_columns"))
    assert (
        list(saved)
        == list(cleaned.columns[~cleaned.T.duplicated()])
        == list(result.column_name[result.kept])
    )
    assert len(saved) == len(cleaned)
