"""Helpers for standardising numeric columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import literal, quoted
from cohortwise.operators.reshape import melt_numbers


def standard_score(column: str, mean: float, stddev: float) -> str:
    """Return a SQL expression for the column's z-score."""
    return f"(({quoted(column)} - {literal(mean)}) / {literal(stddev)})"


def means_and_deviations(
    df: DataFrame, columns: Sequence[str]
) -> dict[str, tuple[float, float]]:
    """Return the mean and population standard deviation of each non-constant column, in the given order."""
    stats_rows = (
        melt_numbers(df, columns)
        .groupBy("variable")
        .agg(
            F.avg("value"),
            F.stddev_pop("value"),
            F.expr("min(value) < max(value) AS varies"),
        )
        .collect()
    )
    stats = {
        name: (mean, stddev)
        for name, mean, stddev, has_variance in stats_rows
        if has_variance
    }
    return {column: stats[column] for column in columns if column in stats}
