"""Aggregations for descriptive charts. Each operator processes all of its variables together."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, literal, quoted
from cohortwise.operators.ordering import add_rank
from cohortwise.operators.quantiles import box_statistics, value_counts
from cohortwise.operators.reshape import melt_categories, melt_numbers
from cohortwise.runtime import materialise

N_BINS = 10


def histograms(
    df: DataFrame, columns: Sequence[str], n_bins: int = N_BINS
) -> DataFrame:
    """Compute an equal-width histogram over each column's range, including empty bins.

    Bins include their lower edge, and the last bin includes both. A constant column uses its value +/- 0.5.
    Unlike ``width_bucket``, this compares values with the exact edges it reports. Scans ``df`` twice.
    """
    values = melt_numbers(df, columns).filter("value IS NOT NULL")
    ranges = values.groupBy("variable").agg(F.min("value"), F.max("value")).collect()
    entries = ", ".join(
        f"{literal(name)}, {array_literal(_bin_edges(low, high, n_bins))}"
        for name, low, high in ranges
    )
    edges_sql = f"CAST(map({entries}) AS map<string, array<double>>)[variable] AS edges"
    at_or_above_sql = ", ".join(
        f"count_if(value >= edges[{index}])" for index in range(n_bins)
    )
    return (
        values.selectExpr("*", edges_sql)
        .groupBy("variable")
        .agg(F.expr(f"array({at_or_above_sql}, 0) AS at_or_above"))
        .selectExpr("*", edges_sql, f"explode(sequence(0, {n_bins - 1})) AS bin")
        .selectExpr(
            "variable",
            "bin",
            "edges[bin] AS lo",
            "edges[bin + 1] AS hi",
            "at_or_above[bin] - at_or_above[bin + 1] AS n",
        )
    )


def _bin_edges(low: float, high: float, n_bins: int) -> list[float]:
    if low == high:
        low, high = low - 0.5, high + 0.5
    bin_width = (high - low) / n_bins
    return [low + index * bin_width for index in range(n_bins)] + [high]


def category_frequencies(
    df: DataFrame, columns: Sequence[str], max_rows: int | None = None
) -> DataFrame:
    """Count each category and rank it within its column by descending frequency."""
    counts = (
        melt_categories(df, columns)
        .dropna()
        .groupBy("variable", "category")
        .agg(F.count("*").alias("n"))
    )
    ranked = add_rank(counts, ["variable"], [F.desc("n"), "category"], max_rows)
    return ranked.selectExpr("variable", "category", "n", "int(rank) AS rank")


def contingency_counts(
    df: DataFrame, columns: Sequence[str], outcome: str
) -> DataFrame:
    """Count each observed combination of ``variable``, ``category`` and ``outcome``."""
    melted = melt_categories(
        df.withColumn("outcome", F.col(quoted(outcome))), columns, keep=["outcome"]
    )
    return materialise(
        melted.dropna()
        .groupBy("variable", "category", "outcome")
        .agg(F.count("*").alias("n"))
    )


def crosstabs(df: DataFrame, columns: Sequence[str], outcome: str) -> DataFrame:
    """Compute the count and share of each outcome within each category, including zero counts."""
    counts = contingency_counts(df, columns, outcome)
    category_totals = counts.groupBy("variable", "category").agg(
        F.sum("n").alias("n_category")
    )
    outcomes = counts.select("variable", "outcome").distinct()
    return (
        category_totals.join(outcomes, "variable")
        .join(counts, ["variable", "category", "outcome"], "left")
        .selectExpr(
            "variable",
            "category",
            "outcome",
            "coalesce(n, 0) AS n",
            "coalesce(n, 0) / n_category AS share",
        )
    )


def value_counts_by_outcome(
    df: DataFrame, columns: Sequence[str], outcome: str
) -> DataFrame:
    """Compute value counts for several numeric columns, grouped by outcome."""
    values = melt_numbers(
        df.withColumn("outcome", F.col(quoted(outcome))), columns, keep=["outcome"]
    )
    return value_counts(values.dropna(subset="outcome"), ["variable", "outcome"])


def value_counts_by_category(
    df: DataFrame, columns: Sequence[str], measure: str
) -> DataFrame:
    """Compute value counts for the numeric column ``measure`` within each category of ``columns``."""
    values = melt_categories(
        df.withColumn("value", F.col(quoted(measure)).cast("double")),
        columns,
        keep=["value"],
    )
    return value_counts(values.dropna(subset="category"), ["variable", "category"])


def box_stats_by_outcome(
    df: DataFrame, columns: Sequence[str], outcome: str, max_rows: int | None = None
) -> DataFrame:
    """Compute box plot statistics for several numeric columns, grouped by outcome."""
    return box_statistics(
        value_counts_by_outcome(df, columns, outcome), ["variable", "outcome"], max_rows
    )


def box_stats_by_category(
    df: DataFrame, columns: Sequence[str], measure: str, max_rows: int | None = None
) -> DataFrame:
    """Compute box plot statistics for the numeric column ``measure`` within each category of ``columns``."""
    return box_statistics(
        value_counts_by_category(df, columns, measure),
        ["variable", "category"],
        max_rows,
    )


def scatter_points(df: DataFrame, columns: Sequence[str], measure: str) -> DataFrame:
    """Return the distinct pairs of each column's value (``x``) and ``measure``, with their row counts."""
    points = melt_numbers(df, columns, keep=[measure]).withColumnRenamed("value", "x")
    return points.groupBy("variable", "x", measure).agg(F.count("*").alias("n"))


def utilisation(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's mean, including zeros, and the fraction of rows with a positive value."""
    return (
        melt_numbers(df, columns)
        .groupBy("variable")
        .agg(
            F.expr("avg(value) AS average"),
            F.expr("count_if(value > 0) / count(*) AS pct_utilized"),
        )
    )
