"""Exact per-row SHAP values for a forest, against a background dataset of any size.

The value of a feature coalition is the forest's mean output when those features come from the explained
row and the rest from a background row (Lundberg et al., 2020). A cross join with the background would be
quadratic. However, a leaf depends only on which of its d conditions a row meets, one of 2**d bit *patterns*:

1. Count the background rows per leaf and pattern in Spark.
2. Use the counts to build a lookup table per leaf, mapping each pattern to its feature attributions.
3. Look up each row's attributions in those tables in Spark.

Both passes are linear in the row count, and the data transferred between them is bounded by the shard size.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import array_literal, literal
from cohortwise.functions.vectors import (
    posexplode_sql,
    input_array,
    input_columns,
    apply_matrix_udf,
    to_matrix,
)
from cohortwise.models.leaves import Leaves, sum_over_shards
from cohortwise.operators.quantiles import exact_quantiles, value_counts
from cohortwise.runtime import materialise

TOP_FEATURES = 11

# Compare attributions to this many decimal places so that floating-point noise does not affect ordering.
DECIMALS = 12


def explain(
    rows: DataFrame,
    background_df: DataFrame,
    features: Sequence[str],
    shards: Iterable[list[Leaves]],
    key: Sequence[str],
    keep: Sequence[str] = (),
) -> DataFrame:
    """Compute SHAP values in long format, with one row per input row and feature.

    The output has the key columns, ``feature``, ``feature_value``, ``shap``, ``base_value`` and the ``keep`` columns.
    """
    base_value = 0.0

    def iter_shard_attributions() -> Iterator[Column]:
        nonlocal base_value
        for shard in shards:
            weighted_values = _background_weighted_values(
                background_df, features, shard
            )
            base_value += sum(block[:, -1].sum() for block in weighted_values)
            yield apply_matrix_udf(
                input_columns(features),
                partial(
                    _look_up_attributions, shard, _build_lookup_tables(weighted_values)
                ),
            )

    shap_df = sum_over_shards(rows, "_shap", iter_shard_attributions(), len(features))
    return (
        shap_df.withColumn("_values", input_array(features))
        .selectExpr("*", posexplode_sql("_shap", "_place", "shap"))
        .selectExpr(
            *key,
            f"{array_literal(features)}[_place] AS feature",
            "_values[_place] AS feature_value",
            "shap",
            f"{literal(base_value)} AS base_value",
            *keep,
        )
    )


def waterfall(shap_df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Accumulate each row's class 0 probability from the base value, smallest absolute contribution first."""
    step_window = Window.partitionBy(*key).orderBy("size", "feature")
    running_total = F.sum("contribution").over(
        step_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    previous_total = F.sum("contribution").over(
        step_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    base_probability = 1 - F.col("base_value")
    return shap_df.selectExpr(
        "*", "0 - shap AS contribution", f"rint(abs(shap) * 1e{DECIMALS}) AS size"
    ).select(
        *key,
        "feature",
        F.row_number().over(step_window).alias("step"),
        "feature_value",
        "contribution",
        (base_probability + F.coalesce(previous_total, F.lit(0.0))).alias(
            "value_before"
        ),
        (base_probability + running_total).alias("value_after"),
    )


def rank_features_by_attribution(
    shap_df: DataFrame, top_n: int = TOP_FEATURES, max_rows: int | None = None
) -> DataFrame:
    """Rank features by mean absolute SHAP value, with the SHAP range, median and correlation with feature values."""
    shap_df = materialise(
        shap_df.selectExpr("feature", "feature_value AS x", "shap AS value")
    )
    has_variance_sql = (
        f"least(max(x) - min(x), max(value) - min(value)) >= 1e-{DECIMALS}"
    )
    importance_df = shap_df.groupBy("feature").agg(
        F.expr("avg(abs(value)) AS mean_abs_shap"),
        F.expr(
            f"if({has_variance_sql}, try_divide(covar_pop(x, value), stddev_pop(x) * stddev_pop(value)), NULL) AS r"
        ),
    )
    quantiles_df = exact_quantiles(
        value_counts(shap_df, ["feature"]), ["feature"], {"median_shap": 0.5}, max_rows
    )
    top_features_df = (
        importance_df.join(quantiles_df, "feature")
        .selectExpr(f"-round(mean_abs_shap, {DECIMALS}) AS weakness", "*")
        .orderBy("weakness", "feature")
        .limit(top_n)
    )
    return (
        top_features_df.selectExpr("sort_array(collect_list(struct(*))) AS ranking")
        .selectExpr("posexplode(ranking) AS (place, entry)")
        .selectExpr("place + 1 AS rank", "entry.*")
        .withColumnsRenamed({"min_value": "min_shap", "max_value": "max_shap"})
        .select(
            "feature",
            "rank",
            "mean_abs_shap",
            "min_shap",
            "median_shap",
            "max_shap",
            "r",
        )
    )


def _cell_indices(block: Leaves, columns: np.ndarray) -> np.ndarray:
    """Return the flat (leaf, pattern) index within the block for each leaf and input row."""
    return (
        block.patterns(columns)
        + np.arange(len(block.value))[:, None] * block.n_patterns
    )


def _count_patterns(
    batches: Iterable[pa.RecordBatch], shard: list[Leaves], width: int
) -> Iterator[pa.RecordBatch]:
    counts = [
        np.zeros(len(block.value) * block.n_patterns, np.int64) for block in shard
    ]
    for batch in batches:
        columns = to_matrix(batch.column(0), width).T.copy()
        for block, block_counts in zip(shard, counts):
            block_counts += np.bincount(
                _cell_indices(block, columns).ravel(), minlength=len(block_counts)
            )
    counts = np.concatenate(counts)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _background_weighted_values(
    background_df: DataFrame, features: Sequence[str], shard: list[Leaves]
) -> list[np.ndarray]:
    """Return a (leaf, pattern) matrix per block of leaf values weighted by the pattern's background frequency."""
    cell_counts = (
        background_df.select(input_array(features).alias("inputs"))
        .mapInArrow(
            partial(_count_patterns, shard=shard, width=len(features)),
            "cell bigint, n bigint",
        )
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
        .toArrow()
    )
    end_offsets = np.cumsum([len(block.value) * block.n_patterns for block in shard])
    counts = np.zeros(end_offsets[-1])
    counts[cell_counts["cell"].to_numpy()] = cell_counts["n"].to_numpy()
    frequencies = np.split(
        counts / max(counts[: shard[0].n_patterns].sum(), 1), end_offsets
    )
    return [
        frequency.reshape(-1, block.n_patterns) * block.value[:, None]
        for block, frequency in zip(shard, frequencies)
    ]


def _build_lookup_tables(weighted_values: list[np.ndarray]) -> list[np.ndarray]:
    """Build each block's attribution table, with a row per (leaf, pattern) and a column per block feature."""
    tables = {}
    for n_patterns in {block.shape[1] for block in weighted_values}:
        block_indices = [
            index
            for index, block in enumerate(weighted_values)
            if block.shape[1] == n_patterns
        ]
        combined_table = _shapley_table(
            np.concatenate([weighted_values[index] for index in block_indices])
        )
        tables.update(
            zip(
                block_indices,
                np.split(
                    combined_table,
                    np.cumsum([weighted_values[index].size for index in block_indices]),
                ),
            )
        )
    return [tables[index] for index in range(len(weighted_values))]


def _shapley_table(weighted_values: np.ndarray) -> np.ndarray:
    """Compute the Shapley values for each leaf using Owen's multilinear extension (1972).

    Let x and z be the pattern bits of the explained row and a background row. The attribution of feature j is
    (x_j - z_j) times the integral over t from 0 to 1 of the product of t x_i + (1 - t) z_i for i != j.
    The product factorises, so the sum over z can be computed one bit at a time. The integrand is a polynomial
    of degree below d, which Gauss-Legendre quadrature integrates exactly.
    """
    n_leaves, n_patterns = weighted_values.shape
    n_bits = n_patterns.bit_length() - 1
    table = np.zeros((n_bits, n_patterns, n_leaves))
    points, weights = np.polynomial.legendre.leggauss(max(1, (n_bits + 1) // 2))
    for t, weight in zip((points + 1) / 2, weights / 2):
        difference_matrix = np.array([[0.0, -1.0], [1.0, 0.0]])
        interpolation_matrix = np.array([[0.0, 1 - t], [t, 1.0]])
        for feature in range(n_bits):
            terms = weighted_values.T
            for bit in range(n_bits):
                terms = (
                    difference_matrix if bit == feature else interpolation_matrix
                ) @ terms.reshape(-1, 2, n_leaves << bit)
            table[feature] += weight * terms.reshape(n_patterns, n_leaves)
    return table.T.reshape(weighted_values.size, n_bits)


def _look_up_attributions(
    shard: list[Leaves], tables: list[np.ndarray], rows: np.ndarray
) -> np.ndarray:
    columns = rows.T.copy()
    attributions = np.zeros_like(columns)
    for block, table in zip(shard, tables):
        attributions[block.features] += (
            table.take(_cell_indices(block, columns), axis=0).sum(axis=0).T
        )
    return attributions.T
