"""Jobs that score enrolments with a stored forest, and evaluate and explain its predictions.

``model`` is the folder containing the ``forest_leaves`` table. It defaults to the input location.
Forests saved by this library include their category codes and caps; see ``risk_model``.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from cohortwise.functions.vectors import input_columns
from cohortwise.models import shapley
from cohortwise.models.leaves import StoredForest
from cohortwise.operators import metrics, sampling
from cohortwise.operators.reshape import (
    melt_categories,
    melt_numbers,
    add_missing_groups,
)
from cohortwise.plans.cohort import OUTCOME_SOURCE_COLUMNS, enrolment_cohort
from cohortwise.plans.risk_model import load_model
from cohortwise.runtime import freeing_intermediates, materialise, run_concurrently
from cohortwise.schemas import (
    DEMOGRAPHICS,
    ENROLMENT_KEY,
    GROUP_COLUMNS,
    LABEL,
    OUTCOME_FEATURES,
)
from cohortwise.sources.outputs import Outputs

# Round to this many decimals before ranking so that floating-point error does not break ties.
RANKING_DECIMALS = 9


class ScoringInput(NamedTuple):
    """A stored forest, the feature rows to score, and an upper bound on the row count."""

    forest: StoredForest
    rows: DataFrame
    max_rows: int

    def scored(self) -> DataFrame:
        return self.forest.score(self.rows)

    def explained(self) -> DataFrame:
        """Compute SHAP values for every row, using all rows as the background dataset."""
        return shapley.explain(
            self.rows,
            self.rows,
            OUTCOME_FEATURES,
            self.forest.probability_shards(),
            ENROLMENT_KEY,
        )


def _load_scoring_input(
    spark: SparkSession,
    source: str,
    model: str | None,
    keep: Sequence[str] = ENROLMENT_KEY,
) -> ScoringInput:
    load_tasks = [
        lambda: enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS),
        lambda: load_model(spark, model or source),
    ]
    cohort, saved_model = run_concurrently(spark, load_tasks)
    features_df = saved_model.encoding_for(cohort).outcome_input(
        cohort.filled, keep=keep
    )
    return ScoringInput(
        saved_model.forest, cohort.spread(features_df), cohort.n_input_rows
    )


@freeing_intermediates()
def forest_scoring(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    model: str | None = None,
) -> DataFrame:
    """Score every cleaned enrolment for its risk of failure or withdrawal, and save the scores."""
    scores = (
        _load_scoring_input(spark, source, model)
        .scored()
        .drop(*input_columns(OUTCOME_FEATURES))
    )
    return Outputs(spark, output).write_table("risk_scores", scores)


def confusion_matrix(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Count enrolments by actual class and the stored forest's predicted class."""
    return metrics.confusion_cells(
        _load_scoring_input(spark, source, model).scored(), LABEL, "prediction"
    )


def classification_metrics(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute accuracy, F1 and ROC AUC from the stored forest's predicted classes."""
    summary = metrics.classification_summary(
        _load_scoring_input(spark, source, model).scored(), LABEL, "prediction"
    )
    return summary.select("n", "accuracy", "f1_score", "label_auc")


def probability_auc(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute the exact ROC AUC of the stored forest's probabilities and of each individual feature."""
    scoring_input = _load_scoring_input(spark, source, model)
    predictor_names = {
        "probability": "forest",
        **dict(zip(input_columns(OUTCOME_FEATURES), OUTCOME_FEATURES)),
    }
    wide_df = (
        scoring_input.scored()
        .select(LABEL, *predictor_names)
        .toDF(LABEL, *predictor_names.values())
    )
    long_df = melt_numbers(
        wide_df, list(predictor_names.values()), keep=[LABEL]
    ).selectExpr(
        LABEL, "variable AS ranker", f"rint(value * 1e{RANKING_DECIMALS}) AS value"
    )
    aucs = metrics.roc_auc(long_df, LABEL, "value", ["ranker"], scoring_input.max_rows)
    return add_missing_groups(
        aucs,
        "ranker",
        list(predictor_names.values()),
        zero=["n_positive", "n_negative"],
    )


def roc_curve(spark: SparkSession, source: str, model: str | None = None) -> DataFrame:
    """Compute true and false positive counts and rates at each risk threshold, to help choose an outreach cutoff."""
    scoring_input = _load_scoring_input(spark, source, model)
    threshold = scoring_input.forest.probability("risk_points").alias("threshold")
    points = metrics.roc_points(
        scoring_input.scored(), LABEL, "risk_points", scoring_input.max_rows
    )
    return points.select("risk_points", threshold, "tp", "fp", "tpr", "fpr")


def risk_calibration(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compare the stored forest's probabilities with the observed rate of failure or withdrawal, in ten bins."""
    scoring_input = _load_scoring_input(spark, source, model)
    return metrics.calibration(
        scoring_input.scored(), LABEL, "risk_points", scoring_input.forest.full_marks
    )


def metrics_by_group(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute the stored forest's evaluation metrics for each course and demographic group."""
    scoring_input = _load_scoring_input(
        spark, source, model, keep=[*ENROLMENT_KEY, *DEMOGRAPHICS]
    )
    long_df = melt_categories(
        scoring_input.scored(), GROUP_COLUMNS, keep=[LABEL, "probability"]
    ).dropna(subset="category")
    summary = metrics.probability_summary(
        long_df, LABEL, "probability", ["variable", "category"], scoring_input.max_rows
    )
    return summary.drop(*metrics.CONFUSION_CELLS)


def shap_values(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Compute exact SHAP values for every enrolment's risk, using the whole cohort as the background dataset."""
    return _load_scoring_input(spark, source, model).explained()


def approx_shap_values(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Approximate SHAP values for every enrolment's risk, using a background sample of 1500 rows."""
    scoring_input = _load_scoring_input(spark, source, model)
    background = materialise(sampling.uniform_sample(scoring_input.rows, ENROLMENT_KEY))
    shards = scoring_input.forest.probability_shards()
    return shapley.explain(
        scoring_input.scored(),
        background,
        OUTCOME_FEATURES,
        shards,
        ENROLMENT_KEY,
        ["probability"],
    )


def shap_waterfall(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Build a SHAP waterfall from the cohort's base value to each enrolment's probability of a favourable outcome."""
    return shapley.waterfall(shap_values(spark, source, model), ENROLMENT_KEY)


def shap_summary(
    spark: SparkSession, source: str, model: str | None = None
) -> DataFrame:
    """Summarise the top 11 features by SHAP importance and the direction of their effect on predicted risk."""
    scoring_input = _load_scoring_input(spark, source, model)
    return shapley.rank_features_by_attribution(
        scoring_input.explained(), max_rows=scoring_input.max_rows
    )
