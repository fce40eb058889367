import numpy as np
import pandas as pd
import pytest

from cohortwise.models import linear
from cohortwise.plans import outcomes, scores
from cohortwise.plans.cleaning_sql import FEATURE_MATRIX
from cohortwise.plans.scores_sql import CLEANED_SUBMISSIONS
from cohortwise.schemas import ENROLMENT_KEY, INDICATOR_COLUMNS, SUBMISSION_KEY
from tests.support import assert_rows, frame, run_sql, make_result_fixture


def standardise(features: pd.DataFrame) -> pd.DataFrame:
    return ((features - features.mean()) / features.std(ddof=0)).loc[
        :, features.nunique() > 1
    ]


def build_design_matrix(categorical: pd.DataFrame, numeric: pd.DataFrame) -> np.ndarray:
    indicators = pd.get_dummies(categorical, drop_first=True, dtype=float)
    return np.column_stack([np.ones(len(numeric)), indicators, standardise(numeric)])


@make_result_fixture(scores.score_linear_regression, "small", "awkward", "gaps")
def test_linear_regression_matches_numpy_lstsq(job, source, result, sources):
    pdf = frame(run_sql(CLEANED_SUBMISSIONS, sources[source]), SUBMISSION_KEY)
    x = build_design_matrix(pdf[INDICATOR_COLUMNS[1:]], pdf[scores.SCORE_NUMERIC])
    expected = x @ np.linalg.lstsq(x, pdf.score.to_numpy())[0]
    assert frame(result, SUBMISSION_KEY).prediction.to_numpy() == pytest.approx(
        expected, abs=1e-8
    )


@make_result_fixture(outcomes.outcome_logistic_regression, "medium", "awkward")
def test_logistic_regression_matches_newtons_method(job, source, result, sources):
    pdf = frame(run_sql(FEATURE_MATRIX, sources[source]), ENROLMENT_KEY).reset_index()
    x = build_design_matrix(
        pdf[["code_module"]], pdf.filter(regex="^x_").drop(columns="x_code_module")
    )
    weights = np.zeros(x.shape[1])
    penalty = np.diag([0.0] + [0.01] * (x.shape[1] - 1))
    for _ in range(30):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - pdf.dv) / len(x) + penalty @ weights
        weights -= np.linalg.solve(x.T * (p * (1 - p)) @ x / len(x) + penalty, gradient)
    assert frame(result, ENROLMENT_KEY).probability.to_numpy() == pytest.approx(
        p, abs=1e-7
    )


@pytest.mark.parametrize("sparse", [False, True])
def test_least_squares_handles_collinear_and_constant_predictors(
    spark, monkeypatch, sparse
):
    if sparse:
        monkeypatch.setattr(linear, "MAX_DENSE_PREDICTORS", 1)
    rows = [
        (kind, kind, x, 2.0 * x, 1.0, 3.0 + x + 5 * (kind == "b"))
        for kind in "ab"
        for x in (0.0, 1.0, 4.0)
    ]
    df = spark.createDataFrame(
        rows, "kind string, twin string, x double, twice double, one double, y double"
    )
    model = linear.fit_least_squares(df, ["kind", "twin"], ["x", "twice", "one"], "y")
    assert_rows(
        model.predict(df).select("y", "prediction"),
        [(row[-1], row[-1]) for row in rows],
        tolerance=1e-6,
    )
    weights = dict(model.coefficients().collect())
    expected = {
        "(intercept)": 3.0,
        "kind_b": 2.5,
        "twin_b": 2.5,
        "x": 0.5,
        "twice": 0.25,
        "one": 0.0,
    }
    assert weights == pytest.approx(expected, abs=1e-6)


def test_logistic_regression_predicts_probability_one_for_all_positive_labels(spark):
    df = spark.createDataFrame(
        [("a", 1.0, 1), ("b", 2.0, 1)], "kind string, x double, y int"
    )
    model = linear.fit_logistic(df, ["kind"], ["x"], "y")
    assert model.converged
    assert_rows(model.predict(df).select("probability"), [(1.0,), (1.0,)])


def test_least_squares_reaches_optimum_despite_iteration_limit(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_DENSE_PREDICTORS", 1)
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(
        {
            "kind": rng.choice(list("abcdef"), 90),
            "x": rng.normal(size=90),
            "y": rng.normal(size=90),
        }
    )
    pdf["near_x"] = pdf.x + rng.normal(size=90) / 100
    model = linear.fit_least_squares(
        spark.createDataFrame(pdf), ["kind"], ["x", "near_x"], "y"
    )
    x = build_design_matrix(pdf[["kind"]], pdf[["x", "near_x"]])
    expected = x @ np.linalg.lstsq(x, pdf.y.to_numpy())[0]
    assert frame(
        model.predict(spark.createDataFrame(pdf))
    ).prediction.to_numpy() == pytest.approx(expected, abs=1e-6)
