"""Descriptive statistics and regression models for assessment scores."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.models import tuning
from cohortwise.models.forest import ForestSettings, TrainingSpec, fit_forest
from cohortwise.models.linear import fit_least_squares
from cohortwise.models.reports import model_report
from cohortwise.operators import describe, joins, metrics, sampling
from cohortwise.operators.correlation import correlations_with
from cohortwise.operators.encoding import DummyEncoder
from cohortwise.operators.reshape import join_group_summary
from cohortwise.plans.cohort import SUBMISSION_TABLES, Cohort, submission_cohort
from cohortwise.runtime import (
    WIDE_ROW_SETTINGS,
    freeing_intermediates,
    materialise_to_session,
    materialise,
    clone_session,
)
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    INDICATOR_COLUMNS,
    MAIN_NUMERIC,
    OUTCOME,
    SCORE_CATEGORIES,
    SCORE_FEATURES,
    SUBMISSION_KEY,
)
from cohortwise.sources.catalog import Catalog
from cohortwise.sources.outputs import Outputs

SCORE_PROBLEM = TrainingSpec(
    SUBMISSION_KEY,
    SCORE_FEATURES,
    "score",
    leading=["assessment_type", "overall_total_clicks"],
)
SCORE_NUMERIC = [*MAIN_NUMERIC, "overall_total_clicks"]
CORRELATION_COLUMNS = [*SCORE_NUMERIC, *ACTIVITY_COLUMNS]

# Default hyperparameters for jobs that do not run a grid search.
DEFAULT_FOREST = ForestSettings(
    max_depth=6, feature_subset="third", min_split_rows=20, n_trees=30
)


def score_clean_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the cleaned submissions used by all score statistics and models.

    Applies the same cleaning as for enrolments. Rows without a finite score are dropped, and scores are never capped.
    """
    cohort = submission_cohort(spark, source)
    Outputs(spark, output).write_csv(
        "score_cleaned", cohort.without_dropped(cohort.extended)
    )
    return cohort.extended


def _box_stats(cohort: Cohort) -> DataFrame:
    return describe.box_stats_by_category(
        cohort.filled, cohort.kept(SCORE_CATEGORIES), "score", cohort.n_input_rows
    )


def _correlations(cohort: Cohort) -> DataFrame:
    return correlations_with(cohort.extended, cohort.kept(CORRELATION_COLUMNS), "score")


def _scatter_points(cohort: Cohort) -> DataFrame:
    return describe.scatter_points(cohort.capped, cohort.kept(MAIN_NUMERIC), "score")


@freeing_intermediates()
def score_eda_job(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Clean the submissions once, write all score EDA tables, and return their row counts."""
    cohort = submission_cohort(spark, source)
    outputs = Outputs(spark, output)
    outputs.write_table("score_box_stats", _box_stats(cohort))
    outputs.write_table("score_correlation", _correlations(cohort))
    outputs.write_table("score_scatter_points", _scatter_points(cohort))
    return outputs.row_counts()


def score_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics of scores for each value of each categorical column."""
    return _box_stats(submission_cohort(spark, source, SCORE_CATEGORIES))


def score_correlation(spark: SparkSession, source: str) -> DataFrame:
    """Correlate each numeric column with the score."""
    return _correlations(submission_cohort(spark, source, CORRELATION_COLUMNS))


def score_scatter_points(spark: SparkSession, source: str) -> DataFrame:
    """Return unsampled scatter plot data for score against each main numeric column."""
    return _scatter_points(submission_cohort(spark, source, MAIN_NUMERIC))


def one_hot_encode(spark: SparkSession, source: str) -> DataFrame:
    """One-hot encode the categorical submission columns, dropping the first category of each."""
    cohort = submission_cohort(spark, source, INDICATOR_COLUMNS)
    encoded = DummyEncoder(cohort.filled, INDICATOR_COLUMNS).with_lists(cohort.filled)
    return encoded.select(*SUBMISSION_KEY, "n_indicators", "hot_positions", "hot_names")


def regression_metrics(spark: SparkSession, source: str) -> DataFrame:
    """Compute MSE and R-squared per module for a baseline that predicts each assessment type's mean score."""
    submissions, assessments = Catalog(spark, source).tables(*SUBMISSION_TABLES)
    scored = (
        submissions.filter("abs(score) < double('inf')")
        .select(*SUBMISSION_KEY, "score")
        .distinct()
    )
    enriched = joins.enrich_submissions(scored, assessments)
    scores = materialise(enriched.select("code_module", "assessment_type", "score"))
    baseline = scores.groupBy("assessment_type").agg(F.avg("score").alias("prediction"))
    predictions = join_group_summary(scores, baseline, ["assessment_type"])
    summary = metrics.regression_summary(
        predictions, "score", "prediction", ["code_module"]
    )
    return summary.select("code_module", "n", "mse", "r2")


def score_model_job(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    grid: tuning.Grid = tuning.SCORE_GRID,
) -> DataFrame:
    """Tune the score forest on the training set, evaluate it on the test set, and write the predictions and report."""
    dataset = _build_train_test_input(spark, source)
    train_df = dataset.filter("split = 'train'")
    search = tuning.search_by_mse(
        sampling.with_random_folds(train_df, SUBMISSION_KEY), SCORE_PROBLEM, grid
    )
    forest = fit_forest(train_df, SCORE_PROBLEM, search.best)
    predictions = materialise(
        dataset.filter("split = 'test'")
        .drop("split")
        .withColumn("prediction", forest.prediction())
    )
    summary = metrics.regression_summary(predictions, "score", "prediction")
    report = model_report(forest, summary, {"mse": ("mse", ""), "r2": ("r2", "")})

    outputs = Outputs(spark, output)
    outputs.write_csv("score_grid_search", search.table)
    outputs.write_csv("score_predictions", predictions)
    outputs.write_csv("score_model_report", report)
    return materialise_to_session(spark, report)


def predict_score(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Train a forest on 80% of the submissions, predict every score, and write the test predictions."""
    dataset = _build_train_test_input(spark, source)
    forest = fit_forest(dataset.filter("split = 'train'"), SCORE_PROBLEM, settings)
    predictions = materialise(
        dataset.select(
            *SUBMISSION_KEY, "score", "split", forest.prediction().alias("prediction")
        )
    )
    Outputs(spark, output).write_csv(
        "score_predictions", predictions.filter("split = 'test'").drop("split")
    )
    return materialise_to_session(spark, predictions)


def _build_model_input(
    spark: SparkSession, source: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Build the feature matrix and score target in a cloned session tuned for wide rows."""
    cohort = submission_cohort(clone_session(spark, WIDE_ROW_SETTINGS), source)
    return cohort.model_input(SCORE_FEATURES, [*SUBMISSION_KEY, *keep, "score"])


def _build_train_test_input(spark: SparkSession, source: str) -> DataFrame:
    return sampling.with_split(_build_model_input(spark, source), SUBMISSION_KEY)


def score_residuals(
    spark: SparkSession, source: str, settings: ForestSettings = DEFAULT_FOREST
) -> DataFrame:
    """Summarise the score forest's out-of-fold residuals by module and assessment type."""
    group_columns = ["code_module", "assessment_type"]
    dataset = _build_model_input(spark, source, group_columns)
    predictions = tuning.out_of_fold(
        sampling.with_random_folds(dataset, SUBMISSION_KEY), SCORE_PROBLEM, [settings]
    )
    held_out = predictions.selectExpr(
        *group_columns, "score", "predictions[0] AS prediction"
    )
    return materialise_to_session(
        spark,
        metrics.regression_summary(held_out, "score", "prediction", group_columns).drop(
            "r2"
        ),
    )


def score_linear_regression(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Fit a least-squares regression of score on dummy variables and engagement, and write the coefficients."""
    categorical_columns = [column for column in INDICATOR_COLUMNS if column != OUTCOME]
    cohort = submission_cohort(spark, source, [*categorical_columns, *MAIN_NUMERIC])
    model = fit_least_squares(
        cohort.extended, categorical_columns, cohort.kept(SCORE_NUMERIC), "score"
    )
    Outputs(spark, output).write_csv("score_coefficients", model.coefficients())
    return model.predict(cohort.extended).select(*SUBMISSION_KEY, "score", "prediction")
