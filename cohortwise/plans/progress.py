"""Jobs that analyse coursework progress, retention and early-warning model performance."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.vectors import input_columns
from cohortwise.models.forest import Forest, ForestSettings, fit_forests
from cohortwise.models.tuning import choose_fit_parallelism
from cohortwise.operators import metrics, progress, sampling
from cohortwise.operators.reshape import stack
from cohortwise.plans.cohort import OUTCOME_SOURCE_COLUMNS, enrolment_cohort
from cohortwise.plans.outcomes import DEFAULT_FOREST, OUTCOME_PROBLEM
from cohortwise.runtime import materialise, create_local_df
from cohortwise.schemas import (
    CLICK_FEATURES,
    DEMOGRAPHICS,
    ENROLMENT_KEY,
    GROUP_COLUMNS,
    LABEL,
    OUTCOME,
    PRESENTATION_KEY,
)
from cohortwise.sources.catalog import Catalog

CUTOFF_DAYS = (14, 28, 56, 112, 224)


def coursework_progress(spark: SparkSession, source: str) -> DataFrame:
    """Return each enrolment's final result, coursework marks and counts of submitted, missed and late assessments."""
    students, *assessment_tables = Catalog(spark, source).tables(
        "student_info", "assessments", "student_assessment"
    )
    return progress.add_coursework_features(
        students.select(*ENROLMENT_KEY, OUTCOME).distinct(), *assessment_tables
    )


def withdrawal_curve(spark: SparkSession, source: str) -> DataFrame:
    """Compute Kaplan-Meier retention curves by day for each course and demographic group.

    Unregistering on or before the course's last day counts as a withdrawal, regardless of the final result.
    """
    students, registrations, courses = Catalog(spark, source).tables(
        "student_info", "student_registration", "courses"
    )
    enrolments = students.select(*ENROLMENT_KEY, *DEMOGRAPHICS).distinct()
    enrolments = enrolments.join(
        _get_withdrawal_days(registrations), ENROLMENT_KEY
    ).join(courses.dropna(), PRESENTATION_KEY)
    withdrawal_expr = (
        "coalesce(date_unregistration <= module_presentation_length, false) AS left"
    )
    survival_df = enrolments.selectExpr(
        *GROUP_COLUMNS,
        "least(date_unregistration, module_presentation_length) AS day",
        withdrawal_expr,
    )
    return progress.retention_curves(survival_df, GROUP_COLUMNS)


def early_warning_auc(
    spark: SparkSession,
    source: str,
    cutoff_days: Sequence[int] = CUTOFF_DAYS,
    settings: ForestSettings = DEFAULT_FOREST,
) -> DataFrame:
    """Evaluate how well the clicks up to each cutoff day predict failure or withdrawal.

    Each cutoff includes only students still enrolled on that day. ``days_auc`` covers all of them, treating
    fewer active days as higher risk. ``forest_auc`` is the test ROC AUC of a forest fitted for that cutoff.
    """
    if not (days := sorted(set(cutoff_days))):
        raise ValueError("At least one cutoff day is needed")
    features_df, max_rows = _features_at_cutoffs(spark, source, days)

    def score_test_split(day: int, forest: Forest) -> DataFrame:
        test_df = features_df.filter(f"cutoff_day = {day} AND split = 'test'")
        scored_df = test_df.select(
            "cutoff_day", LABEL, forest.prediction().alias("score")
        )
        return scored_df if forest.n_rows.any() else scored_df.limit(0)

    def compute_auc(scored_df: DataFrame, output_column: str) -> DataFrame:
        return metrics.roc_auc(
            scored_df, LABEL, "score", ["cutoff_day"], max_rows
        ).selectExpr("cutoff_day", f"auc {output_column}")

    train_df = features_df.filter("split = 'train'")
    train_counts = dict(train_df.groupBy("cutoff_day").count().collect())
    subsets = {f"cutoff_day = {day}": train_counts.get(day, 0) for day in days}
    parallelism = choose_fit_parallelism(spark, [settings], list(train_counts.values()))
    predictions = list(
        map(
            score_test_split,
            days,
            fit_forests(train_df, OUTCOME_PROBLEM, subsets, [settings], parallelism),
        )
    )
    cohort_stats = features_df.groupBy("cutoff_day").agg(
        F.expr("count(*) AS n_enrolled"),
        F.expr(f"count_if({LABEL} = 1) AS n_positive"),
        F.expr("avg(x_total_n_days) AS mean_days"),
        F.expr("avg(x_avg_total_sum_clicks) AS mean_clicks"),
    )
    return (
        create_local_df(spark, zip(days), "cutoff_day int")
        .join(cohort_stats, "cutoff_day", "left")
        .join(
            compute_auc(
                features_df.withColumn("score", -F.col("x_total_n_days")), "days_auc"
            ),
            "cutoff_day",
            "left",
        )
        .join(compute_auc(stack(predictions), "forest_auc"), "cutoff_day", "left")
        .fillna(0, ["n_enrolled", "n_positive"])
    )


def _get_withdrawal_days(registrations: DataFrame) -> DataFrame:
    return registrations.select(*ENROLMENT_KEY, "date_unregistration").distinct()


def _features_at_cutoffs(
    spark: SparkSession, source: str, days: list[int]
) -> tuple[DataFrame, int]:
    """Return the features of students still enrolled on each ``cutoff_day``, and an upper bound on rows per cutoff."""
    clicks, sites, registrations = Catalog(spark, source).tables(
        "student_vle", "vle", "student_registration"
    )
    cohort = enrolment_cohort(spark, source, OUTCOME_SOURCE_COLUMNS)
    click_columns = input_columns(CLICK_FEATURES)
    static_df = sampling.with_split(cohort.outcome_input(), ENROLMENT_KEY).drop(
        *click_columns
    )
    enrolments = static_df.join(
        _get_withdrawal_days(registrations), ENROLMENT_KEY
    ).withColumn("cutoff_day", F.explode(F.lit(days)))
    enrolments = enrolments.filter(
        "date_unregistration IS NULL OR date_unregistration > cutoff_day"
    )
    features_df = enrolments.join(
        progress.engagement_at_cutoffs(clicks, sites, days),
        [*ENROLMENT_KEY, "cutoff_day"],
        "left",
    )
    click_exprs = [
        f"coalesce(double({feature}), 0) AS {name}"
        for feature, name in zip(CLICK_FEATURES, click_columns)
    ]
    return (
        materialise(
            features_df.selectExpr("cutoff_day", *static_df.columns, *click_exprs)
        ),
        cohort.n_input_rows,
    )
