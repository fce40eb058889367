"""Descriptive statistics of the cleaned enrolments. Charts are output as their underlying data tables."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.parsing import parse_decimal
from cohortwise.operators import association, describe, quantiles
from cohortwise.operators.correlation import correlations
from cohortwise.operators.reshape import stack
from cohortwise.plans.cohort import Cohort, enrolment_cohort, submission_cohort
from cohortwise.runtime import freeing_intermediates, run_concurrently
from cohortwise.schemas import (
    ACTIVITY_COLUMNS,
    GROUP_COLUMNS,
    MAIN_CATEGORIES,
    MAIN_NUMERIC,
    OUTCOME,
    OUTCOMES,
    SCORE_CATEGORIES,
    TOTAL_COLUMNS,
)
from cohortwise.sources.outputs import Outputs

NUMERIC_AND_OUTCOME_COLUMNS = [*MAIN_NUMERIC, OUTCOME]
ENGAGEMENT_COLUMNS = [*TOTAL_COLUMNS, *ACTIVITY_COLUMNS]


def _histogram(cohort: Cohort) -> DataFrame:
    return describe.histograms(cohort.readable, cohort.kept(MAIN_NUMERIC))


def _category_counts(cohort: Cohort) -> DataFrame:
    return describe.category_frequencies(
        cohort.readable, cohort.kept(MAIN_CATEGORIES), cohort.n_input_rows
    )


def _correlation_matrix(cohort: Cohort) -> DataFrame:
    numeric_df = cohort.readable.withColumn(OUTCOME, parse_decimal(F.col(OUTCOME)))
    return correlations(numeric_df, cohort.kept(NUMERIC_AND_OUTCOME_COLUMNS))


def _outcome_crosstab(cohort: Cohort) -> DataFrame:
    return describe.crosstabs(cohort.readable, cohort.kept(GROUP_COLUMNS), OUTCOME)


def _grouped_box_stats(cohort: Cohort) -> DataFrame:
    return describe.box_stats_by_outcome(
        cohort.readable, cohort.kept(MAIN_NUMERIC), OUTCOME, cohort.n_input_rows
    )


def _utilisation_summary(cohort: Cohort) -> DataFrame:
    usage = describe.utilisation(cohort.readable, cohort.kept(ENGAGEMENT_COLUMNS))
    return usage.withColumnRenamed("variable", "vle_var")


class Chart(NamedTuple):
    """A chart definition: the function that computes its table, plus its statistic and label columns."""

    compute: Callable[[Cohort], DataFrame]
    statistics: Sequence[str]
    variable: str = "variable"
    item: str = "''"
    outcome: str = "''"


CHARTS = {
    "histogram": Chart(_histogram, ["lo", "hi", "n"], item="bin"),
    "category_counts": Chart(_category_counts, ["n"], item="category"),
    "correlation_matrix": Chart(_correlation_matrix, ["r"], variable="x", item="y"),
    "outcome_crosstab": Chart(
        _outcome_crosstab, ["share"], item="category", outcome="outcome"
    ),
    "grouped_box_stats": Chart(
        _grouped_box_stats,
        ["q1", "median", "q3", "whisker_low", "whisker_high", "n_outliers"],
        outcome="outcome",
    ),
    "utilisation_summary": Chart(
        _utilisation_summary, ["average", "pct_utilized"], variable="vle_var"
    ),
}


@freeing_intermediates()
def eda_job(spark: SparkSession, source: str, output: str | None = None) -> DataFrame:
    """Write all EDA tables for the cleaned cohort and return them in long format, one row per statistic."""
    return run_statistics(enrolment_cohort(spark, source), Outputs(spark, output))


def run_statistics(cohort: Cohort, outputs: Outputs) -> DataFrame:
    """Write each chart's table, the ``utilisation`` CSV, and the combined long-format ``statistics`` table."""

    def write_and_unpivot(name: str, chart: Chart) -> DataFrame:
        table = outputs.write_table(name, chart.compute(cohort))
        stack_args = ", ".join(
            f"'{statistic}', double({statistic})" for statistic in chart.statistics
        )
        return table.selectExpr(
            f"'{name}' AS report",
            f"{chart.variable} AS variable",
            f"string({chart.item}) AS item",
            f"{chart.outcome} AS outcome",
            f"stack({len(chart.statistics)}, {stack_args}) AS (statistic, value)",
        )

    # Accessing ``cohort.readable`` here computes the outlier caps once, before the charts run concurrently.
    long_tables = run_concurrently(
        cohort.readable.sparkSession,
        [partial(write_and_unpivot, *entry) for entry in CHARTS.items()],
    )
    outputs.write_csv("utilisation", outputs.written["utilisation_summary"])
    return outputs.write_table("statistics", stack(long_tables))


def engagement_by_outcome(spark: SparkSession, source: str) -> DataFrame:
    """Compute the enrolment count and mean engagement for each final result."""
    enrolments = enrolment_cohort(spark, source, [OUTCOME, *TOTAL_COLUMNS]).filled
    means = [F.avg(column).alias(f"mean_{column}") for column in TOTAL_COLUMNS]
    return (
        enrolments.dropna(subset=OUTCOME)
        .groupBy(OUTCOME)
        .agg(F.count("*").alias("n_enrolments"), *means)
    )


def cohort_summary(spark: SparkSession, source: str) -> DataFrame:
    """Return a one-row summary of the cleaned cohort's size and distribution of final results."""
    outcome = F.col(OUTCOME)
    distinct_count_columns = {
        "n_students": "id_student",
        "n_modules": "code_module",
        "n_semesters": "semester",
        "n_years": "year",
    }
    share_conditions = {
        f"share_{name.lower()}": outcome.eqNullSafe(name) for name in OUTCOMES
    }
    share_conditions["share_other"] = outcome.isNull() | ~outcome.isin(OUTCOMES)
    return enrolment_cohort(spark, source, [OUTCOME]).readable.agg(
        F.count("*").alias("n_enrolments"),
        *[
            F.count_distinct(column).alias(name)
            for name, column in distinct_count_columns.items()
        ],
        *[
            F.avg(condition.cast("int")).alias(name)
            for name, condition in share_conditions.items()
        ],
    )


def histogram(spark: SparkSession, source: str) -> DataFrame:
    """Compute a histogram with ten equal-width bins for each main numeric column of the cleaned cohort."""
    return _histogram(enrolment_cohort(spark, source, MAIN_NUMERIC))


def category_counts(spark: SparkSession, source: str) -> DataFrame:
    """Count and rank the values of each categorical column of the cleaned cohort."""
    return _category_counts(enrolment_cohort(spark, source, MAIN_CATEGORIES))


def correlation_matrix(spark: SparkSession, source: str) -> DataFrame:
    """Correlate the main numeric columns with each other, and with final results that parse as numbers."""
    return _correlation_matrix(
        enrolment_cohort(spark, source, NUMERIC_AND_OUTCOME_COLUMNS)
    )


def outcome_crosstab(spark: SparkSession, source: str) -> DataFrame:
    """Compute the share of each final result within each course and demographic group."""
    return _outcome_crosstab(enrolment_cohort(spark, source, MAIN_CATEGORIES))


def grouped_box_stats(spark: SparkSession, source: str) -> DataFrame:
    """Compute box plot statistics for each main numeric column, grouped by final result."""
    return _grouped_box_stats(
        enrolment_cohort(spark, source, NUMERIC_AND_OUTCOME_COLUMNS)
    )


def box_outlier_points(spark: SparkSession, source: str) -> DataFrame:
    """Return the outliers of all box plots: before and after capping, by final result, and for scores."""
    cohort_builders = [
        partial(enrolment_cohort, spark, source),
        partial(submission_cohort, spark, source, SCORE_CATEGORIES),
    ]
    enrolments, submissions = run_concurrently(spark, cohort_builders)
    counts_by_outcome = describe.value_counts_by_outcome(
        enrolments.readable, enrolments.kept(MAIN_NUMERIC), OUTCOME
    )
    score_counts = describe.value_counts_by_category(
        submissions.filled, submissions.kept(SCORE_CATEGORIES), "score"
    )
    plot_counts = [
        enrolments.values_by_stage().selectExpr(
            "stage AS plot", "variable", "'' AS category", "value", "n"
        ),
        counts_by_outcome.selectExpr(
            "'outcome' AS plot", "variable", "outcome AS category", "value", "n"
        ),
        score_counts.withColumn("plot", F.lit("score")),
    ]
    group_columns = ["plot", "variable", "category"]
    max_rows = max(enrolments.n_input_rows, submissions.n_input_rows)
    return quantiles.box_outliers(
        quantiles.value_counts(stack(plot_counts), group_columns, weight="n"),
        group_columns,
        max_rows,
    )


@freeing_intermediates()
def utilisation_summary(
    spark: SparkSession, source: str, output: str | None = None
) -> DataFrame:
    """Write the mean of each engagement column and the fraction of enrolments with a positive value."""
    summary = _utilisation_summary(enrolment_cohort(spark, source, ENGAGEMENT_COLUMNS))
    return Outputs(spark, output).write_csv("utilisation", summary)


def outcome_chi_square(spark: SparkSession, source: str) -> DataFrame:
    """Run a chi-square test of independence between each categorical column and the final result."""
    cohort = enrolment_cohort(spark, source, MAIN_CATEGORIES)
    return association.chi_square(cohort.filled, cohort.kept(GROUP_COLUMNS), OUTCOME)


def outcome_anova(spark: SparkSession, source: str) -> DataFrame:
    """Run a one-way ANOVA on each numeric column, grouped by final result."""
    cohort = enrolment_cohort(
        spark, source, [*NUMERIC_AND_OUTCOME_COLUMNS, *ACTIVITY_COLUMNS]
    )
    return association.anova(
        cohort.capped, cohort.kept([*MAIN_NUMERIC, *ACTIVITY_COLUMNS]), OUTCOME
    )
