"""Jobs that train, evaluate and explain models that predict failure or withdrawal."""

import logging
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.derived import (
    adverse_outcome,
    predicted_class,
    presentation_year,
    year_number,
)
from cohortwise.functions.vectors import input_columns
from cohortwise.models import shapley, tuning
from cohortwise.models.comparison import compare_classifiers
from cohortwise.models.forest import Forest, ForestSettings, TrainingSpec, fit_forest
from cohortwise.models.linear import fit_logistic
from cohortwise.models.reports import importance_ranking, model_report
from cohortwise.operators import metrics, sampling
from cohortwise.plans.cleaning import feature_matrix
from cohortwise.plans.cohort import OUTCOME_SOURCE_COLUMNS, Cohort, enrolment_cohort
from cohortwise.plans.risk_model import load_model, save_model
from cohortwise.runtime import (
    HIGH_CARDINALITY_SETTINGS,
    freeing_intermediates,
    materialise_to_session,
    materialise,
    run_concurrently,
    clone_session,
    create_local_df,
)
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    ENROLMENT_KEY,
    LABEL,
    OUTCOME,
    OUTCOME_FEATURES,
)
from cohortwise.sources.outputs import Outputs

log = logging.getLogger(__name__)

OUTCOME_PROBLEM = TrainingSpec(
    ENROLMENT_KEY,
    OUTCOME_FEATURES,
    LABEL,
    leading=["total_n_days", "overall_total_clicks"],
)

# Default hyperparameters for jobs that do not run a grid search.
DEFAULT_FOREST = ForestSettings()


@freeing_intermediates()
def model_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: tuning.Grid = tuning.OUTCOME_GRID,
    tune_on_all_rows: bool = True,
    metric: str = "roc_auc",
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Tune, train, evaluate and explain the outcome forest, and save its predictions and report.

    ``metric`` is the tuning objective: ``roc_auc``, ``accuracy`` or ``f1``. ``max_fit_rows`` limits each forest's
    training sample size; by default all training rows are used. The limit does not apply to scoring.
    """
    cohort = enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS)
    return run_modelling(
        cohort, Outputs(spark, output), grid, tune_on_all_rows, metric, max_fit_rows
    )


def run_modelling(
    cohort: Cohort,
    outputs: Outputs,
    grid: tuning.Grid,
    tune_on_all_rows: bool = True,
    metric: str = "roc_auc",
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Write ``grid_search``, ``predictions``, ``model_report``, the tuned forest and its SHAP explanations.

    By default the grid search includes the test set, and this leakage makes the reported metrics slightly
    optimistic. Set ``tune_on_all_rows=False`` to hold out the test set for evaluation.
    """
    _validate_metric(metric)
    training_spec = replace(OUTCOME_PROBLEM, max_fit_rows=max_fit_rows)
    features_df = materialise(
        sampling.with_split(cohort.spread(cohort.outcome_input()), ENROLMENT_KEY)
    )
    folds_df = sampling.with_stratified_folds(
        features_df if tune_on_all_rows else _filter_train_split(features_df),
        ENROLMENT_KEY,
        LABEL,
    )
    search = tuning.cross_validate_classifiers(folds_df, training_spec, grid).search(
        metric
    )
    forest = fit_forest(_filter_train_split(features_df), training_spec, search.best)
    tasks = [
        lambda: _evaluate(forest, features_df, outputs),
        lambda: _explain_sample(forest, features_df, outputs),
        lambda: outputs.write_csv("grid_search", search.table),
        lambda: save_model(outputs, forest, cohort.encoding),
    ]
    report, *_ = run_concurrently(outputs.spark, tasks)
    return report


def _validate_metric(metric: str) -> None:
    if metric not in tuning.CLASSIFIER_METRICS:
        raise ValueError(
            f"metric must be one of {', '.join(tuning.CLASSIFIER_METRICS)}"
        )


def _filter_train_split(df: DataFrame) -> DataFrame:
    return df.filter("split = 'train'")


def _predict(forest: Forest, features_df: DataFrame) -> DataFrame:
    scored_df = features_df.withColumn("probability", forest.prediction())
    return materialise(
        scored_df.withColumn("prediction", predicted_class(F.col("probability")))
    )


def _evaluate(forest: Forest, features_df: DataFrame, outputs: Outputs) -> DataFrame:
    predictions = _predict(forest, features_df.filter("split = 'test'").drop("split"))
    outputs.write_csv("predictions", predictions)
    report_metrics = {
        cell: ("confusion_matrix", cell) for cell in metrics.CONFUSION_CELLS
    }
    report_metrics |= {"f1_score": ("f1_score", ""), "label_auc": ("roc_auc", "")}
    report = model_report(
        forest,
        metrics.classification_summary(predictions, LABEL, "prediction"),
        report_metrics,
    )
    outputs.write_csv("model_report", report)
    return report


def _explain_sample(forest: Forest, features_df: DataFrame, outputs: Outputs) -> None:
    sample = materialise(sampling.uniform_sample(features_df, ENROLMENT_KEY))
    shap_values = shapley.explain(
        sample, sample, OUTCOME_FEATURES, forest.leaves().shards(), ENROLMENT_KEY
    )
    shap_values = outputs.write_table("shap_values", shap_values)
    example = sampling.uniform_sample(sample, ENROLMENT_KEY, size=1)
    outputs.write_csv(
        "waterfall",
        shapley.waterfall(
            shap_values.join(example, ENROLMENT_KEY, "left_semi"), ENROLMENT_KEY
        ),
    )
    outputs.write_csv(
        "top_features",
        shapley.rank_features_by_attribution(
            shap_values, max_rows=sampling.SAMPLE_SIZE
        ),
    )


def train_test_split(spark: SparkSession, source: str) -> DataFrame:
    """Split the enrolments deterministically into 80% for training and 20% for testing."""
    return sampling.with_split(_load_labels(spark, source), ENROLMENT_KEY)


def stratified_folds(spark: SparkSession, source: str) -> DataFrame:
    """Assign the enrolments to five folds, stratified by label."""
    return sampling.with_stratified_folds(
        _load_labels(spark, source), ENROLMENT_KEY, LABEL
    )


def _load_labels(spark: SparkSession, source: str) -> DataFrame:
    enrolments = enrolment_cohort(spark, source, [OUTCOME]).filled
    return enrolments.select(
        *ENROLMENT_KEY, adverse_outcome(F.col(OUTCOME)).alias(LABEL)
    )


def fixed_size_sample(spark: SparkSession, source: str) -> DataFrame:
    """Return the deterministic uniform sample of 1500 feature rows used for SHAP explanations."""
    return sampling.uniform_sample(feature_matrix(spark, source), ENROLMENT_KEY)


def grid_search(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: tuning.Grid = tuning.OUTCOME_GRID,
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Evaluate each hyperparameter combination by five-fold cross-validated ROC AUC, and save the best one."""
    search = _cross_validate_grid(spark, source, grid, max_fit_rows).search("roc_auc")
    Outputs(spark, output).write_csv(
        "best_parameters", search.table.filter("is_best").drop("is_best")
    )
    return search.table


def tuning_metric_choice(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: tuning.Grid = tuning.OUTCOME_GRID,
    metric: str = "roc_auc",
    max_fit_rows: int | None = None,
) -> DataFrame:
    """Return the best hyperparameters for each of ROC AUC, accuracy and F1, and save those for ``metric``."""
    _validate_metric(metric)
    best_params = _cross_validate_grid(spark, source, grid, max_fit_rows).winners(
        tuning.CLASSIFIER_METRICS
    )
    Outputs(spark, output).write_csv(
        "best_parameters", best_params.filter(F.col("metric") == metric)
    )
    return best_params


@freeing_intermediates()
def _cross_validate_grid(
    spark: SparkSession, source: str, grid: tuning.Grid, max_fit_rows: int | None
) -> tuning.CrossValidationResults:
    folds_df = sampling.with_stratified_folds(
        feature_matrix(spark, source), ENROLMENT_KEY, LABEL
    )
    return tuning.cross_validate_classifiers(
        folds_df, replace(OUTCOME_PROBLEM, max_fit_rows=max_fit_rows), grid
    )


def cross_validate_outcome(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Return an out-of-fold risk score for every enrolment, and save each fold's ROC AUC."""
    features_df = feature_matrix(
        clone_session(spark, HIGH_CARDINALITY_SETTINGS), source
    )
    folds_df = sampling.with_stratified_folds(features_df, ENROLMENT_KEY, LABEL)
    predictions = tuning.out_of_fold(folds_df, OUTCOME_PROBLEM, [settings])
    risk_scores = materialise(
        predictions.selectExpr(
            *ENROLMENT_KEY, LABEL, "fold", "predictions[0] AS probability"
        )
    )
    aucs = (
        metrics.roc_auc(risk_scores, LABEL, "probability", ["fold"])
        .rollup("fold")
        .agg(F.avg("auc").alias("auc"))
    )
    Outputs(spark, output).write_csv(
        "fold_aucs", aucs.selectExpr("coalesce(string(fold), 'mean') AS fold", "auc")
    )
    return materialise_to_session(spark, risk_scores)


@freeing_intermediates()
def forest_classifier(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Fit the outcome forest on the training set and save its leaves, category codes and caps.

    Pass the output folder as ``model`` to the scoring and explanation jobs.
    """
    cohort = enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS)
    forest = fit_forest(
        _filter_train_split(sampling.with_split(cohort.outcome_input(), ENROLMENT_KEY)),
        OUTCOME_PROBLEM,
        settings,
    )
    return save_model(Outputs(spark, output), forest, cohort.encoding)


@freeing_intermediates()
def new_cohort_risk_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train the outcome forest on all prior years, save it, and score the latest year with the saved model.

    Category codes and caps are fitted on prior years only, so unseen categories are encoded as -1.
    If there is no historical data, no model is trained and the result is empty.
    """
    cohort = enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS)
    outputs = Outputs(spark, output)
    year = year_number(presentation_year(F.col("code_presentation")))
    is_latest_year = year == F.lit(cohort.filled.agg(F.max(year)).first()[0])
    train_cohort = Cohort(cohort.filled.filter(~is_latest_year), unique=True)
    if train_cohort.n_input_rows == 0:
        empty_df = train_cohort.outcome_input().selectExpr(
            "*", "0D AS probability", "0 AS prediction"
        )
        return outputs.write_table("new_cohort_risks", empty_df)
    save_model(
        outputs,
        fit_forest(train_cohort.outcome_input(), OUTCOME_PROBLEM, settings),
        train_cohort.encoding,
    )

    saved_model = load_model(spark, outputs.folder.path)
    features_df = cohort.spread(
        saved_model.encoding.outcome_input(cohort.filled.filter(is_latest_year))
    )
    return outputs.write_table(
        "new_cohort_risks", saved_model.forest.score(features_df).drop("risk_points")
    )


def predict_outcome(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train the forest on 80% of the enrolments, score all enrolments, and save the test predictions."""
    cohort = enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS)
    features_df = sampling.with_split(cohort.outcome_input(), ENROLMENT_KEY)
    predictions = _predict(
        fit_forest(_filter_train_split(features_df), OUTCOME_PROBLEM, settings),
        cohort.spread(features_df),
    )
    Outputs(spark, output).write_csv(
        "predictions", predictions.filter("split = 'test'").drop("split")
    )
    return predictions


def feature_importances(
    spark: SparkSession, source: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Rank the 14 outcome features by normalised impurity-based importance."""
    return _rank_features(spark, source, [], settings)


def activity_feature_importances(
    spark: SparkSession, source: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Rank the outcome features and per-activity columns by importance to identify predictive activities."""
    return _rank_features(spark, source, ACTIVITY_COLUMNS, settings)


@freeing_intermediates()
def _rank_features(
    spark: SparkSession, source: str, extra: list[str], settings: ForestSettings
) -> DataFrame:
    training_spec = replace(OUTCOME_PROBLEM, features=[*OUTCOME_FEATURES, *extra])
    features_df = enrolment_cohort(
        spark, source, [*OUTCOME_SOURCE_COLUMNS, *extra]
    ).outcome_input(training_spec.features)
    return importance_ranking(
        spark,
        fit_forest(
            _filter_train_split(sampling.with_split(features_df, ENROLMENT_KEY)),
            training_spec,
            settings,
        ),
    )


def explain_trained_forest(
    spark: SparkSession, source: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Train the outcome forest and compute SHAP values for every enrolment using a background sample."""
    cohort = enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS)
    features_df = sampling.with_split(cohort.outcome_input(), ENROLMENT_KEY)
    forest = fit_forest(_filter_train_split(features_df), OUTCOME_PROBLEM, settings)
    scored_df = cohort.spread(features_df).withColumn(
        "probability", forest.prediction()
    )
    background = materialise(sampling.uniform_sample(features_df, ENROLMENT_KEY))
    return shapley.explain(
        scored_df,
        background,
        OUTCOME_FEATURES,
        forest.leaves().shards(),
        ENROLMENT_KEY,
        ["probability"],
    )


def outcome_logistic_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit an interpretable logistic regression baseline with the module one-hot encoded, and save its coefficients."""
    numeric_features = [
        feature for feature in OUTCOME_FEATURES if feature != "code_module"
    ]
    features_df = feature_matrix(spark, source).withColumnsRenamed(
        dict(zip(input_columns(numeric_features), numeric_features))
    )
    model = fit_logistic(features_df, ["code_module"], numeric_features, LABEL)
    if not model.converged:
        log.warning(
            "The logistic regression had not converged after %d iterations",
            model.n_iterations,
        )

    outputs = Outputs(spark, output)
    outputs.write_csv("logistic_weights", model.coefficients())
    fit_summary = create_local_df(
        spark,
        [(model.converged, model.n_iterations)],
        "converged boolean, n_iterations int",
    )
    outputs.write_csv("logistic_fit", fit_summary)
    return model.predict(features_df).select(*ENROLMENT_KEY, LABEL, "probability")


def outcome_model_comparison(
    spark: SparkSession, source: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Compare the forest with boosted trees and logistic regression on the same held-out enrolments."""
    features_df = materialise(
        sampling.with_split(feature_matrix(spark, source), ENROLMENT_KEY)
    )
    return compare_classifiers(
        _filter_train_split(features_df),
        features_df.filter("split = 'test'"),
        OUTCOME_PROBLEM,
        settings,
    )
