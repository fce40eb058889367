"""Test statistics for the association between columns and a categorical outcome."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.describe import contingency_counts
from cohortwise.operators.reshape import melt_numbers
from cohortwise.runtime import materialise


def chi_square(df: DataFrame, columns: Sequence[str], outcome: str) -> DataFrame:
    """Compute Pearson's chi-square and Cramer's V for each categorical column, without continuity correction.

    An empty cell contributes exactly its expected count. The total for a category's empty cells is
    therefore derived from its observed outcomes, which keeps the contingency table sparse.
    """
    contingency_df = contingency_counts(df, columns, outcome)
    category_totals_df = contingency_df.groupBy("variable", "category").agg(
        F.expr("sum(n) AS n_category")
    )
    outcome_totals_df = contingency_df.groupBy("variable", "outcome").agg(
        F.expr("sum(n) AS n_outcome")
    )
    grand_totals_df = outcome_totals_df.groupBy("variable").agg(
        F.expr("sum(n_outcome) AS n_all"), F.expr("count(*) AS n_outcomes")
    )

    expected_sql = "(n_category / n_all * n_outcome)"
    empty_cells_sql = "n_category / n_all * (n_all - sum(n_outcome))"
    statistics_df = (
        contingency_df.join(outcome_totals_df, ["variable", "outcome"])
        .join(grand_totals_df, "variable")
        .join(category_totals_df, ["variable", "category"])
        .groupBy("variable", "category", "n_category", "n_all", "n_outcomes")
        .agg(
            F.expr(
                f"sum(pow(n - {expected_sql}, 2) / {expected_sql}) + {empty_cells_sql} AS part"
            )
        )
        .groupBy("variable", "n_all", "n_outcomes")
        .agg(F.expr("sum(part) AS statistic"), F.expr("count(*) AS n_categories"))
        .selectExpr("*", "least(n_categories, n_outcomes) - 1 AS shorter_side")
    )
    return statistics_df.selectExpr(
        "variable",
        "n_all AS n",
        "if(shorter_side = 0, 0, statistic) AS chi_square",
        "(n_categories - 1) * (n_outcomes - 1) AS dof",
        "sqrt(try_divide(statistic / n_all, shorter_side)) AS cramers_v",
    )


def anova(df: DataFrame, columns: Sequence[str], outcome: str) -> DataFrame:
    """Run a one-way ANOVA on each numeric column and return the F-statistic and eta squared."""
    group_stats_df = materialise(
        melt_numbers(df, columns, keep=[outcome])
        .dropna()
        .groupBy("variable", outcome)
        .agg(
            F.expr("count(*) AS n"),
            F.expr("avg(value) AS mean"),
            F.expr("min(value) AS low"),
            F.expr("max(value) AS high"),
            F.expr(
                "if(min(value) = max(value), 0, var_pop(value) * count(*)) AS squares"
            ),
        )
    )
    overall_means_df = group_stats_df.groupBy("variable").agg(
        F.expr("sum(n * mean) / sum(n) AS overall_mean")
    )
    sums_of_squares_df = (
        group_stats_df.join(overall_means_df, "variable")
        .groupBy("variable")
        .agg(
            F.expr("count(*) - 1 AS df_between"),
            F.expr("sum(n) - count(*) AS df_within"),
            F.expr("sum(n * pow(mean - overall_mean, 2)) AS ss_between"),
            F.expr("sum(squares) AS ss_within"),
            F.expr("min(low) < max(high) AS varies"),
        )
    )
    return sums_of_squares_df.selectExpr(
        "variable",
        "df_between",
        "df_within",
        "try_divide(ss_between * df_within, ss_within * df_between) AS f_statistic",
        "if(varies, try_divide(ss_between, ss_between + ss_within), NULL) AS eta_squared",
    )
