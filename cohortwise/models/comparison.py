"""Compare classifier types on the same holdout set."""

from collections.abc import Callable
from functools import partial

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.vectors import input_array, input_columns
from cohortwise.models.forest import (
    FOREST_SEED,
    ForestSettings,
    TrainingSpec,
    fit_forest,
    training_vectors,
)
from cohortwise.models.linear import fit_logistic
from cohortwise.operators.metrics import CONFUSION_CELLS, probability_summary
from cohortwise.operators.reshape import stack, add_missing_groups
from cohortwise.runtime import run_concurrently

# Adds a ``probability`` column to a DataFrame of model inputs.
Scorer = Callable[[DataFrame], DataFrame]

BOOSTING_PARAMS = {"maxIter": 20, "maxDepth": 3, "stepSize": 0.2}


def compare_classifiers(
    train: DataFrame,
    test: DataFrame,
    problem: TrainingSpec,
    forest_settings: ForestSettings,
) -> DataFrame:
    """Fit the models concurrently and return each one's confusion counts, accuracy, F1 and ROC AUC."""
    fit_tasks = {
        "random_forest": partial(_fit_random_forest, train, problem, forest_settings),
        "boosted_trees": partial(_fit_boosted_trees, train, problem),
        "logistic_regression": partial(_fit_logistic_regression, train, problem),
    }
    scored = stack(
        scorer(test).select(F.lit(name).alias("model"), problem.label, "probability")
        for name, scorer in zip(
            fit_tasks, run_concurrently(train.sparkSession, fit_tasks.values())
        )
    )
    summary = probability_summary(scored, problem.label, "probability", ["model"]).drop(
        "n"
    )
    return add_missing_groups(
        summary, "model", list(fit_tasks), zero=[*CONFUSION_CELLS, "f1_score"]
    )


def _fit_random_forest(
    train: DataFrame, problem: TrainingSpec, settings: ForestSettings
) -> Scorer:
    forest = fit_forest(train, problem, settings)
    return lambda df: df.withColumn("probability", forest.prediction())


def _fit_boosted_trees(train: DataFrame, problem: TrainingSpec) -> Scorer:
    train_vectors = training_vectors(train, problem)
    if train_vectors is None:
        return lambda df: df.withColumn("probability", F.lit(0.0))
    model = GBTClassifier(**BOOSTING_PARAMS, seed=FOREST_SEED).fit(train_vectors)

    def score(df: DataFrame) -> DataFrame:
        scored = model.transform(
            df.withColumn("features", array_to_vector(input_array(problem.features)))
        )
        return scored.withColumn("probability", vector_to_array("probability")[1])

    return score


def _fit_logistic_regression(train: DataFrame, problem: TrainingSpec) -> Scorer:
    return fit_logistic(
        train, [], input_columns(problem.features), problem.label, tolerance=1e-6
    ).predict
