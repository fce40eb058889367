"""Tests for the random forest training jobs, comparing held-out performance with simple baselines."""

from functools import partial

import pandas as pd
import pytest

from cohortwise.models.forest import ForestSettings
from cohortwise.models.tuning import OUTCOME_GRID, expand_grid
from cohortwise.plans import outcomes, profiles, progress, risk, scores
from cohortwise.plans.cleaning_sql import FEATURE_MATRIX
from cohortwise.plans.scores_sql import CLEANED_SUBMISSIONS
from cohortwise.runtime import run_concurrently
from cohortwise.schemas import (
    ENROLMENT_KEY,
    OUTCOME_FEATURES,
    SCORE_FEATURES,
    SUBMISSION_KEY,
)
from tests.datasets import make_edge_case_dataset
from tests.support import (
    assert_rows,
    frame,
    pairwise_auc,
    get_query_plan,
    run_sql,
    make_result_fixture,
    write_tables,
)

SMALL_FOREST_SETTINGS = ForestSettings(n_trees=30)
SMALL_GRID = {"max_depth": [2, 4], "feature_subset": ["third"], "n_trees": [10]}


@pytest.fixture(scope="module")
def matrix(sources) -> pd.DataFrame:
    return frame(run_sql(FEATURE_MATRIX, sources["medium"]), ENROLMENT_KEY)


@pytest.fixture(scope="module")
def submissions(sources) -> pd.DataFrame:
    pdf = frame(run_sql(CLEANED_SUBMISSIONS, sources["medium"]), SUBMISSION_KEY)
    return pdf.assign(
        baseline_error=(
            pdf.score - pdf.groupby("assessment_type").score.transform("mean")
        )
        ** 2
    )


def beats_active_days_baseline(pdf: pd.DataFrame, probability: pd.Series) -> bool:
    return pairwise_auc(pdf.dv, probability) > pairwise_auc(pdf.dv, -pdf.x_total_n_days)


def test_outcome_grid_has_144_candidates_including_default():
    assert len(
        expand_grid(OUTCOME_GRID)
    ) == 144 and outcomes.DEFAULT_FOREST in expand_grid(OUTCOME_GRID)


@make_result_fixture(outcomes.predict_outcome, "medium")
def test_forest_beats_active_days_baseline_on_test_set(job, source, result, matrix):
    actual = frame(result, ENROLMENT_KEY)
    pd.testing.assert_frame_equal(actual[matrix.columns], matrix)
    assert (
        actual.probability.between(0, 1).all()
        and (actual.prediction == (actual.probability > 0.5)).all()
    )
    test_set = actual[actual.split == "test"]
    assert beats_active_days_baseline(test_set, test_set.probability)


@make_result_fixture(
    partial(outcomes.cross_validate_outcome, settings=SMALL_FOREST_SETTINGS), "medium"
)
def test_cross_validated_predictions_beat_active_days_baseline(
    job, source, result, matrix
):
    assert beats_active_days_baseline(matrix, frame(result, ENROLMENT_KEY).probability)


@make_result_fixture(partial(outcomes.grid_search, grid=SMALL_GRID), "medium")
def test_best_grid_search_candidate_beats_active_days_baseline(
    job, source, result, matrix
):
    actual = frame(result)
    assert actual.mean_auc[actual.is_best].item() > pairwise_auc(
        matrix.dv, -matrix.x_total_n_days
    )


@make_result_fixture(
    partial(outcomes.explain_trained_forest, settings=SMALL_FOREST_SETTINGS),
    "medium",
    "awkward",
)
def test_shap_values_and_base_value_sum_to_predicted_probability(job, source, result):
    actual = frame(result, [*ENROLMENT_KEY, "feature"])
    total = actual.base_value + actual.shap.groupby(ENROLMENT_KEY).transform("sum")
    assert total.to_numpy() == pytest.approx(actual.probability.to_numpy(), abs=1e-12)
    assert actual.base_value.unique() == pytest.approx(
        [actual.probability.mean()], abs=0.02
    )


@make_result_fixture(
    partial(outcomes.feature_importances, settings=SMALL_FOREST_SETTINGS), "medium"
)
def test_engagement_features_have_highest_importance(job, source, result):
    ranking = frame(result, ["rank"]).feature
    assert set(ranking) == set(OUTCOME_FEATURES)
    assert {ranking[1], ranking[2]} == {"total_n_days", "overall_total_clicks"}


@make_result_fixture(
    partial(outcomes.activity_feature_importances, settings=SMALL_FOREST_SETTINGS),
    "medium",
)
def test_activity_features_are_ranked_and_dropped_columns_have_zero_importance(
    job, source, result
):
    actual = frame(result, ["rank"])
    assert (
        list(actual.index) == list(range(1, 55))
        and actual.importance.is_monotonic_decreasing
    )
    assert actual.importance.sum() == pytest.approx(1)
    assert actual.set_index("feature").importance["avg_sum_clicks_htmlactivity"] == 0


@make_result_fixture(
    partial(outcomes.outcome_model_comparison, settings=SMALL_FOREST_SETTINGS), "medium"
)
def test_model_comparison_uses_same_test_set(job, source, result):
    actual = frame(result, ["model"])
    assert list(actual.index) == [
        "boosted_trees",
        "logistic_regression",
        "random_forest",
    ]
    assert (actual.tp + actual.fn).nunique() == (actual.tn + actual.fp).nunique() == 1
    assert (actual.auc > 0.8).all()


def test_saved_forest_can_be_loaded_for_scoring(spark, sources, tmp_path, matrix):
    outcomes.forest_classifier(
        spark, sources["medium"], str(tmp_path), SMALL_FOREST_SETTINGS
    )
    scored = frame(
        risk.forest_scoring(
            spark, sources["medium"], str(tmp_path), model=str(tmp_path)
        ),
        ENROLMENT_KEY,
    )
    assert beats_active_days_baseline(matrix, scored.probability)


@make_result_fixture(scores.predict_score, "medium")
def test_predicted_scores_beat_assessment_type_mean_baseline(
    job, source, result, submissions
):
    actual = frame(result, SUBMISSION_KEY)
    is_test = actual.split == "test"
    assert actual.score.equals(submissions.score) and is_test.mean() == pytest.approx(
        0.2, abs=0.02
    )
    assert ((actual.score - actual.prediction) ** 2)[
        is_test
    ].mean() < submissions.baseline_error[is_test].mean()


@make_result_fixture(
    partial(scores.score_residuals, settings=expand_grid(SMALL_GRID)[-1]), "medium"
)
def test_residuals_reconcile_with_group_statistics_and_beat_baseline(
    job, source, result, submissions
):
    key = ["code_module", "assessment_type"]
    actual = frame(result, key)
    groups = submissions.groupby(key).score
    assert actual.n.to_dict() == groups.size().to_dict()
    assert (actual.mean_prediction + actual.mean_residual).to_numpy() == pytest.approx(
        groups.mean().to_numpy()
    )
    assert actual.score_variance.to_numpy() == pytest.approx(
        groups.var(ddof=0).to_numpy()
    )
    assert (actual.mse * actual.n).sum() < submissions.baseline_error.sum()


@make_result_fixture(partial(scores.score_model_job, grid=SMALL_GRID), "medium")
def test_score_report_lists_all_features_and_r2_beats_baseline(
    job, source, result, submissions
):
    report = frame(result, ["metric", "item"]).value
    assert set(report["importance"].index) == set(SCORE_FEATURES) and report[
        "importance"
    ].sum() == pytest.approx(1)
    assert (
        report["r2", ""]
        > 1 - submissions.baseline_error.mean() / submissions.score.var()
    )


@make_result_fixture(
    partial(progress.early_warning_auc, settings=SMALL_FOREST_SETTINGS), "medium"
)
def test_early_warning_auc_is_comparable_to_active_days_baseline(job, source, result):
    actual = frame(result, ["cutoff_day"])
    assert (
        tuple(actual.index) == progress.CUTOFF_DAYS
        and actual.n_enrolled.is_monotonic_decreasing
    )
    assert (actual.forest_auc > actual.days_auc - 0.1).all()


def test_infinite_scores_are_treated_as_null(spark, sources, tmp_path):
    tables = make_edge_case_dataset()
    existing_keys = {row[:2] for row in tables["student_assessment"]}
    inf_rows = [
        (0, i, 1, 0, (-1) ** i * float("inf"))
        for i in range(20)
        if (0, i) not in existing_keys
    ]
    inf_source = write_tables(
        tmp_path,
        **tables | {"student_assessment": tables["student_assessment"] + inf_rows}
    )
    jobs = [
        scores.score_clean_job,
        scores.score_correlation,
        scores.score_linear_regression,
        scores.predict_score,
    ]

    def assert_output_unchanged(score_job):
        assert_rows(score_job(spark, inf_source), score_job(spark, sources["awkward"]))

    run_concurrently(
        spark, [partial(assert_output_unchanged, score_job) for score_job in jobs]
    )


def test_score_correlation_plan_has_no_arrow_udfs(spark, sources):
    assert "Arrow" not in get_query_plan(
        scores.score_correlation(spark, sources["awkward"])
    )


# Expected row counts per job: (empty tables, three enrolments without submissions).
DEGENERATE_SIZES = {
    partial(outcomes.model_job, grid=SMALL_GRID): (20, 20),
    partial(outcomes.cross_validate_outcome, settings=SMALL_FOREST_SETTINGS): (0, 3),
    partial(outcomes.predict_outcome, settings=SMALL_FOREST_SETTINGS): (0, 3),
    partial(outcomes.explain_trained_forest, settings=SMALL_FOREST_SETTINGS): (0, 42),
    partial(outcomes.activity_feature_importances, settings=SMALL_FOREST_SETTINGS): (
        54,
        54,
    ),
    partial(outcomes.outcome_model_comparison, settings=SMALL_FOREST_SETTINGS): (3, 3),
    partial(outcomes.outcome_logistic_regression): (0, 3),
    partial(outcomes.tuning_metric_choice, grid=SMALL_GRID): (3, 3),
    partial(progress.early_warning_auc, settings=SMALL_FOREST_SETTINGS): (5, 5),
    partial(risk.approx_shap_values): (0, 42),
    partial(scores.score_model_job, grid=SMALL_GRID): (57, 57),
    partial(scores.score_residuals): (0, 0),
    partial(scores.score_linear_regression): (0, 0),
    partial(profiles.engagement_pca): (0, 16),
    partial(profiles.engagement_clusters): (0, 3),
}


@pytest.mark.parametrize("source", ["empty", "five"])
@pytest.mark.parametrize("job", DEGENERATE_SIZES, ids=lambda job: job.func.__name__)
def test_jobs_handle_insufficient_training_data(job, source, result):
    assert result.num_rows == DEGENERATE_SIZES[job][source == "five"]
