"""Linear and logistic regression on dummy-encoded categorical columns and numeric columns."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import balanced_sum, literal, quoted
from cohortwise.functions.vectors import number_array
from cohortwise.models.scaling import means_and_deviations, standard_score
from cohortwise.operators.correlation import mean_and_covariance
from cohortwise.operators.encoding import DummyEncoder
from cohortwise.runtime import create_local_df

# Up to this many predictors, least squares is solved from their covariance matrix in one pass.
MAX_DENSE_PREDICTORS = 500

# Relative singular value cutoff below which the standardised predictors are treated as collinear.
COLLINEARITY_TOLERANCE = 1e-11

# The logistic objective is mean log loss + L2_PENALTY / 2 * sum of squared weights.
L2_PENALTY = 0.01

MAX_ITERATIONS = 500
TOLERANCE = 1e-12

# Least squares has converged once no single weight update could move the fit by this fraction of the label's
# standard deviation. The loss changes with the square of this value, so double precision cannot resolve much less.
OPTIMALITY_TOLERANCE = 1e-7


@dataclass(frozen=True)
class LinearModel:
    """A fitted model. ``weights`` holds the indicator coefficients followed by the numeric coefficients."""

    indicators: DummyEncoder
    numeric: Sequence[str]
    intercept: float
    weights: np.ndarray
    predict: Callable[[DataFrame], DataFrame]
    n_iterations: int = 1

    @property
    def converged(self) -> bool:
        return self.n_iterations < MAX_ITERATIONS

    def coefficients(self) -> DataFrame:
        """Return one row per ``predictor`` with its ``weight``, including the intercept."""
        names_df = self.indicators.names()
        predictors = [None] * self.indicators.count + [*self.numeric, "(intercept)"]
        rows = zip(range(len(predictors)), predictors, [*self.weights, self.intercept])
        weights_df = create_local_df(
            names_df.sparkSession, rows, "position int, predictor string, weight double"
        )
        return weights_df.join(names_df, "position", "left").selectExpr(
            "coalesce(predictor, name) AS predictor", "weight"
        )


def fit_least_squares(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    label: str,
) -> LinearModel:
    """Fit ordinary least squares. The model's ``predict`` adds ``prediction``.

    Constant and collinear predictors are handled by taking the minimum-norm solution.
    Above ``MAX_DENSE_PREDICTORS``, MLlib iterates over sparse vectors until convergence is verified.
    """
    encoder = DummyEncoder(df, categorical_cols)
    predictors = [
        *(f"indicator_{position}" for position in range(encoder.count)),
        *numeric_cols,
    ]
    if len(predictors) > MAX_DENSE_PREDICTORS:
        return _iterate_least_squares(df, encoder, numeric_cols, label)

    vectors_df = encoder.with_columns(df).select(number_array([*predictors, label]))
    mean, covariance = mean_and_covariance(vectors_df, len(predictors) + 1)
    stddev = np.sqrt(np.diag(covariance)[:-1])
    scale = np.divide(1, stddev, out=np.zeros_like(stddev), where=stddev > 0)
    inverse = np.linalg.pinv(
        covariance[:-1, :-1] * np.outer(scale, scale),
        rcond=COLLINEARITY_TOLERANCE,
        hermitian=True,
    )
    weights = scale * (inverse @ (scale * covariance[:-1, -1]))
    return _build_regression_model(
        encoder, numeric_cols, mean[-1] - weights @ mean[:-1], weights
    )


def _build_regression_model(
    encoder: DummyEncoder,
    numeric_cols: Sequence[str],
    intercept: float,
    weights: np.ndarray,
) -> LinearModel:
    def predict(input_df: DataFrame) -> DataFrame:
        terms = [
            f"{literal(weight)} * {quoted(name)}"
            for weight, name in zip(weights[encoder.count :], numeric_cols)
        ]
        prediction = F.expr(balanced_sum([literal(intercept), "prediction", *terms]))
        return encoder.with_weighted_sum(input_df, weights, "prediction").withColumn(
            "prediction", prediction
        )

    return LinearModel(encoder, numeric_cols, intercept, weights, predict)


def _iterate_least_squares(
    df: DataFrame, encoder: DummyEncoder, numeric_cols: Sequence[str], label: str
) -> LinearModel:
    """Refit on the residuals until convergence, doubling the iteration limit each round."""
    mean, stddev = df.agg(F.avg(label), F.stddev_pop(label)).fillna(0).first()
    model = _build_regression_model(
        encoder, numeric_cols, mean, np.zeros(encoder.count + len(numeric_cols))
    )
    for max_iter in (MAX_ITERATIONS << attempt for attempt in range(12)):
        residuals_df = (
            model.predict(df)
            .withColumn("residual", F.col(label) - F.col("prediction"))
            .drop("prediction")
        )
        if (
            not stddev
            or _max_coordinate_step(residuals_df, encoder, numeric_cols)
            <= OPTIMALITY_TOLERANCE * stddev
        ):
            return model
        regression = LinearRegression(
            labelCol="residual",
            solver="l-bfgs",
            maxIter=max_iter,
            tol=OPTIMALITY_TOLERANCE**2 / 100,
        )
        residual_model = regression.fit(encoder.with_vector(residuals_df, numeric_cols))
        weights = model.weights + residual_model.coefficients.toArray()
        model = _build_regression_model(
            encoder, numeric_cols, model.intercept + residual_model.intercept, weights
        )
    raise ArithmeticError(f"The least-squares fit of {label} did not reach its optimum")


def _max_coordinate_step(
    residuals_df: DataFrame, encoder: DummyEncoder, numeric_cols: Sequence[str]
) -> float:
    """Return the largest RMS change in the fitted values from optimising any single weight."""
    step_exprs = [
        f"abs(try_divide(covar_pop(residual, {name}), stddev_pop({name})))"
        for name in map(quoted, numeric_cols)
    ]
    n_rows, *numeric_steps = residuals_df.selectExpr("count(*)", *step_exprs).first()
    exploded_df = encoder.with_lists(residuals_df).select(
        "residual", F.explode("hot_positions").alias("position")
    )
    indicator_steps_df = exploded_df.groupBy("position").agg(
        F.expr(f"abs(sum(residual)) / sqrt(count(*) * {n_rows}D) AS pull")
    )
    return max(
        step or 0
        for step in [*numeric_steps, indicator_steps_df.agg(F.max("pull")).first()[0]]
    )


def fit_logistic(
    df: DataFrame,
    categorical_cols: Sequence[str],
    numeric_cols: Sequence[str],
    label: str,
    tolerance: float = TOLERANCE,
) -> LinearModel:
    """Fit a logistic regression with an L2 penalty. The model's ``predict`` adds ``probability``.

    Numeric columns are standardised, so their weights are per standard deviation. Indicators are not scaled.
    If the label is constant, the model predicts that label as the probability.
    """
    encoder = DummyEncoder(df, categorical_cols)
    stats = means_and_deviations(df, [*numeric_cols, label])
    if label not in stats:
        return _constant_model(df, encoder, numeric_cols, label)
    scaled_cols = {
        f"_scaled_{index}": F.expr(
            standard_score(column, *stats[column]) if column in stats else "0D"
        )
        for index, column in enumerate(numeric_cols)
    }

    def with_features(input_df: DataFrame) -> DataFrame:
        return encoder.with_vector(input_df.withColumns(scaled_cols), list(scaled_cols))

    model = LogisticRegression(
        labelCol=label,
        regParam=L2_PENALTY,
        standardization=False,
        maxIter=MAX_ITERATIONS,
        tol=tolerance,
    ).fit(with_features(df))

    def predict(input_df: DataFrame) -> DataFrame:
        probability = vector_to_array("probability")[1].alias("probability")
        return model.transform(with_features(input_df)).select(
            *map(quoted, input_df.columns), probability
        )

    weights = model.coefficients.toArray()
    return LinearModel(
        encoder,
        numeric_cols,
        model.intercept,
        weights,
        predict,
        model.summary.totalIterations,
    )


def _constant_model(
    df: DataFrame, encoder: DummyEncoder, numeric_cols: Sequence[str], label: str
) -> LinearModel:
    constant_label = float(df.agg(F.max(label)).first()[0] or 0)

    def predict(input_df: DataFrame) -> DataFrame:
        return input_df.withColumn("probability", F.lit(constant_label))

    intercept = np.inf if constant_label else -np.inf
    return LinearModel(
        encoder,
        numeric_cols,
        intercept,
        np.zeros(encoder.count + len(numeric_cols)),
        predict,
    )
