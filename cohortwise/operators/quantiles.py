"""Per-group quantiles and box plot statistics of a ``value`` column.

Spark's exact ``percentile`` holds all of a group's distinct values in one task's memory. This module
computes value counts first, then uses distributed running totals to locate the quantile positions.
"""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, literal
from cohortwise.operators.ordering import add_running_totals
from cohortwise.operators.reshape import join_group_summary
from cohortwise.runtime import materialise

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# Whiskers extend up to 1.5 IQR. The tolerance stops rounding error from making a value on a fence an outlier.
WHISKER_IQR_MULTIPLIER = 1.5
FENCE_TOLERANCE = 1e-9


def value_counts(
    df: DataFrame, by: Sequence[str], weight: str | None = None
) -> DataFrame:
    """Count each non-null ``value`` per group as ``n``. The result is the input to the exact statistics."""
    count_expr = F.sum(weight) if weight else F.count("*")
    return (
        df.groupBy(*by, "value").agg(count_expr.alias("n")).filter("value IS NOT NULL")
    )


def exact_quantiles(
    counts: DataFrame,
    by: Sequence[str],
    levels: Mapping[str, float],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Return one row per group with ``n``, ``min_value``, the exact quantile at each level, and ``max_value``.

    Level p is interpolated linearly at the 0-based position p * (n - 1) of the sorted values.
    """
    positions = map(_quantile_position_sql, [0, *levels.values(), 1])
    position_filter = " OR ".join(
        f"(n_before <= ceil({pos}) AND n_before + n > floor({pos}))"
        for pos in positions
    )
    cumulative_counts = add_running_totals(
        counts, by, ["value"], ["n"], max_group_rows, only=position_filter
    )
    return cumulative_counts.groupBy(*by).agg(
        F.max("n_total").alias("n"),
        F.min("value").alias("min_value"),
        *[_interpolate_quantile(level).alias(name) for name, level in levels.items()],
        F.max("value").alias("max_value"),
    )


def _quantile_position_sql(level: float) -> str:
    return f"{literal(level)} * (n_total - 1)"


def _interpolate_quantile(level: float) -> Column:
    position = _quantile_position_sql(level)
    lower = f"max(if(n_before <= floor({position}), value, NULL))"
    upper = f"max(if(n_before <= ceil({position}), value, NULL))"
    fraction = f"max({position} - floor({position}))"
    return F.expr(
        f"if({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * {fraction})"
    )


def approximate_quantiles(
    df: DataFrame, by: Sequence[str], levels: Mapping[str, float], rank_error: float
) -> DataFrame:
    """Estimate the ``exact_quantiles`` output in one pass over raw values, using a mergeable sketch.

    Each estimate is an observed value whose rank is off by at most ``rank_error`` times n.
    """
    percentiles_sql = f"percentile_approx(value, {array_literal(levels.values())}, {math.ceil(1 / rank_error)})"
    return (
        df.filter("value IS NOT NULL")
        .groupBy(*by)
        .agg(
            F.count("*").alias("n"),
            F.min("value").alias("min_value"),
            *[
                F.expr(f"{percentiles_sql}[{index}]").alias(name)
                for index, name in enumerate(levels)
            ],
            F.max("value").alias("max_value"),
        )
    )


def box_statistics(
    counts: DataFrame, by: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Compute box plot statistics for each group: quartiles, whiskers and outlier count."""
    stats = (
        _flag_inliers(counts, by, max_group_rows)
        .groupBy(*by, *QUARTILES)
        .agg(
            F.expr("sum(n) AS n"),
            F.expr("least(q1, min(if(inside, value, NULL))) AS whisker_low"),
            F.expr("greatest(q3, max(if(inside, value, NULL))) AS whisker_high"),
            F.expr("sum(if(inside, 0, n)) AS n_outliers"),
        )
    )
    return stats.select(
        *by, "n", *QUARTILES, "whisker_low", "whisker_high", "n_outliers"
    )


def box_outliers(
    counts: DataFrame, by: Sequence[str], max_group_rows: int | None = None
) -> DataFrame:
    """Return each distinct ``value`` beyond the box plot whiskers, with its ``side`` and count."""
    outliers = _flag_inliers(counts, by, max_group_rows).filter("NOT inside")
    return outliers.select(
        *by, "value", F.expr("if(value < q1, 'low', 'high') AS side"), "n"
    )


def _flag_inliers(
    counts: DataFrame, by: Sequence[str], max_group_rows: int | None
) -> DataFrame:
    """Join each value to its group's quartiles and flag whether it lies ``inside`` the IQR fences."""
    counts = materialise(counts)
    quartiles = exact_quantiles(counts, by, QUARTILES, max_group_rows).select(
        *by, *QUARTILES
    )
    fence_offset = f"{literal(WHISKER_IQR_MULTIPLIER)} * (q3 - q1)"
    tolerance = literal(FENCE_TOLERANCE)
    is_inlier = f"value BETWEEN q1 - {fence_offset} - {tolerance} AND q3 + {fence_offset} + {tolerance}"
    return join_group_summary(counts, quartiles, by).withColumn(
        "inside", F.expr(is_inlier)
    )
