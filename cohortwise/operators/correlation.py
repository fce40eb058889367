"""Single-pass covariance and correlation for many columns.

Narrow inputs use plain SQL aggregates. All pairs of 42 columns would need thousands of aggregation buffers, far
beyond Spark's codegen limits, so for wide inputs each task reduces its partition to a few square matrices with
NumPy, and Spark merges those per column pair.
Sums are mean-centred, which keeps them numerically stable and makes them exactly 0 for constant columns.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, quoted
from cohortwise.functions.vectors import number_array, to_matrix
from cohortwise.operators.reshape import melt_numbers

# Correlation matrices with up to this many columns are computed entirely in the JVM.
MAX_SQL_WIDTH = 8

# In Spark, NaN is greater than every number, so the upper bound excludes NaN as well as infinity.
_PEARSON = (
    "if(least(sxx, syy) > 0 AND greatest(sxx, syy, abs(sxy)) < double('inf'),"
    " greatest(-1, least(1, sxy / sqrt(sxx) / sqrt(syy))), NULL) AS r"
)
_PARTIAL_SCHEMA = "i int, j int, n bigint, mean_x double, mean_y double, sxx double, syy double, sxy double"


class _Moments(NamedTuple):
    """Pairwise moment matrices. Entry [i, j] describes column j over the rows where i and j are both non-null."""

    n: np.ndarray
    mean: np.ndarray
    squares: np.ndarray
    products: np.ndarray


def pairwise_moments(vectors_df: DataFrame, width: int) -> DataFrame:
    """Aggregate a DataFrame with a single ``array<double>`` column to one row per index pair ``i <= j``.

    Each row holds the means, centred sums of squares (``sxx``, ``syy``) and centred sum of
    cross-products (``sxy``) over the ``n`` input rows where both values are present.
    """
    partials_df = vectors_df.toDF("numbers").mapInArrow(
        partial(_aggregate_partition_moments, width=width), _PARTIAL_SCHEMA
    )
    pair_window = Window.partitionBy("i", "j")
    # Use the mean of the partition with the highest count as a baseline, so equal means differ by exactly 0.
    with_baseline_df = partials_df.withColumns(
        {
            f"base_{axis}": F.max_by(f"mean_{axis}", "n").over(pair_window)
            for axis in "xy"
        }
    )
    dx, dy = "(mean_x - base_x)", "(mean_y - base_y)"

    def merge_partial_sums(name: str, a: str, b: str):
        return F.expr(
            f"sum({name}) + sum(n * {a} * {b}) - sum(n * {a}) * sum(n * {b}) / sum(n) AS {name}"
        )

    return with_baseline_df.groupBy("i", "j").agg(
        F.expr("sum(n) AS n"),
        F.expr(f"max(base_x) + sum(n * {dx}) / sum(n) AS mean_x"),
        F.expr(f"max(base_y) + sum(n * {dy}) / sum(n) AS mean_y"),
        merge_partial_sums("sxx", dx, dx),
        merge_partial_sums("syy", dy, dy),
        merge_partial_sums("sxy", dx, dy),
    )


def correlations(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson's ``r`` for each ordered column pair (``x``, ``y``) over its ``n`` pairwise-complete rows.

    ``r`` is null if either column is constant or contains an infinite value in those rows.
    """
    width = len(columns)
    names_sql = f"CAST({array_literal(columns)} AS array<string>)"
    vectors_df = df.select(number_array(columns).alias("numbers"))
    if width <= MAX_SQL_WIDTH:
        pairs_df = vectors_df.selectExpr(
            "posexplode(numbers) AS (i, x)", "posexplode(numbers) AS (j, y)"
        )
        moments_df = _grouped_moments(pairs_df.filter("i <= j"), ["i", "j"])
    else:
        moments_df = pairwise_moments(vectors_df, width)
    correlations_df = moments_df.selectExpr("i", "j", "n", _PEARSON)
    all_pairs_df = (
        df.sparkSession.range(width * width, numPartitions=1)
        .selectExpr(
            f"int(id DIV {max(width, 1)}) AS a", f"int(id % {max(width, 1)}) AS b"
        )
        .selectExpr(
            f"{names_sql}[a] AS x",
            f"{names_sql}[b] AS y",
            "least(a, b) AS i",
            "greatest(a, b) AS j",
        )
    )
    return all_pairs_df.join(correlations_df, ["i", "j"], "left").selectExpr(
        "x", "y", "coalesce(n, 0) AS n", "r"
    )


def correlations_with(df: DataFrame, columns: Sequence[str], target: str) -> DataFrame:
    """Compute Pearson's ``r`` between each ``variable`` and the target, omitting variables with no complete pairs."""
    pairs_df = melt_numbers(df, columns, keep=[target]).selectExpr(
        "variable", "value AS x", f"{quoted(target)} AS y"
    )
    return _grouped_moments(pairs_df, ["variable"]).selectExpr(
        "variable", "n", _PEARSON
    )


def _grouped_moments(pairs_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute the count and centred sums of squares and cross-products of ``x`` and ``y`` per group.

    Constant columns are detected by comparing min and max, as rounding can leave their sum of squares above 0.
    """
    sum_of_squares_exprs = [
        f"if(min({axis}) < max({axis}), regr_s{axis * 2}(y, x), 0) AS s{axis * 2}"
        for axis in "xy"
    ]
    agg_exprs = map(
        F.expr, ["count(*) AS n", *sum_of_squares_exprs, "regr_sxy(y, x) AS sxy"]
    )
    return pairs_df.dropna(subset=["x", "y"]).groupBy(*group_cols).agg(*agg_exprs)


def mean_and_covariance(
    vectors_df: DataFrame, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean vector and population covariance matrix of a DataFrame of arrays without nulls."""
    moments = (
        pairwise_moments(vectors_df, width)
        .selectExpr("i", "j", "mean_x", "sxy / n")
        .toArrow()
    )
    i, j, means, pair_covariances = (column.to_numpy() for column in moments.columns)
    mean = np.zeros(width)
    covariance = np.zeros((width, width))
    mean[i] = means
    covariance[i, j] = covariance[j, i] = pair_covariances
    return mean, covariance


def _aggregate_partition_moments(
    batches: Iterable[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    batch_moments = (
        _moments(to_matrix(batch.column(0), width))
        for batch in batches
        if batch.num_rows
    )
    total = reduce(
        _merge_moments, batch_moments, _Moments(*np.zeros((4, width, width)))
    )
    i, j = np.nonzero(np.triu(total.n))
    yield pa.record_batch(
        {
            "i": i.astype(np.int32),
            "j": j.astype(np.int32),
            "n": total.n[i, j].astype(np.int64),
            "mean_x": total.mean[j, i],
            "mean_y": total.mean[i, j],
            "sxx": total.squares[j, i],
            "syy": total.squares[i, j],
            "sxy": total.products[i, j],
        }
    )


def _moments(values: np.ndarray) -> _Moments:
    width = values.shape[1]
    valid_mask = ~np.isnan(values)
    moments = _Moments(*np.zeros((4, width, width)))
    if valid_mask.all():
        moments.n[:], moments.mean[:], deviations = _centre(values, valid_mask)
        moments.products[:] = deviations.T @ deviations
        moments.squares[:] = np.diag(moments.products)
        return moments
    for i in np.flatnonzero(valid_mask.any(axis=0)):
        rows = values[valid_mask[:, i]]
        pair_mask = valid_mask[valid_mask[:, i]]
        moments.n[i], moments.mean[i], deviations = _centre(rows, pair_mask)
        *_, deviations_i = _centre(np.broadcast_to(rows[:, [i]], rows.shape), pair_mask)
        moments.squares[i] = np.einsum("rc,rc->c", deviations, deviations)
        moments.products[i] = np.einsum("rc,rc->c", deviations_i, deviations)
    return moments


def _centre(
    values: np.ndarray, valid_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each column's count, mean and deviations over its valid entries. Other entries get a deviation of 0."""
    n = valid_mask.sum(axis=0)
    first_valid = np.nan_to_num(
        values[valid_mask.argmax(axis=0), np.arange(values.shape[1])]
    )
    deviations = np.where(valid_mask, values - first_valid, 0.0)
    shift = deviations.sum(axis=0) / np.maximum(n, 1)
    deviations -= valid_mask * shift
    return n, np.where(n > 0, first_valid + shift, 0.0), deviations


def _merge_moments(a: _Moments, b: _Moments) -> _Moments:
    """Merge two sets of moments using the parallel algorithm of Chan, Golub and LeVeque (1979)."""
    n = a.n + b.n
    weight_b = b.n / np.maximum(n, 1)
    delta = b.mean - a.mean
    squares = a.squares + b.squares + delta * delta * a.n * weight_b
    products = a.products + b.products + delta * delta.T * a.n * weight_b
    return _Moments(n, a.mean + delta * weight_b, squares, products)
