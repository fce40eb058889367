"""Leaf-based forest representation used for storage, scoring and explanation.

Each leaf defines bounds, ``above < value <= at_most``, on every feature. The forest's output for a row is the
sum of the values of all matching leaves. Scores and Shapley values are both additive over leaves, so a
forest of any size can be sent to the executors in shards of bounded size, with one pass per shard.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cached_property, partial
from itertools import islice
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from cohortwise.functions.derived import predicted_class
from cohortwise.functions.vectors import input_columns, apply_matrix_udf
from cohortwise.runtime import materialise

# Batch size for fetching a stored forest's leaves to the driver.
LEAVES_PER_FETCH = 50_000

# Approximate limit on the number of doubles in one shard's Shapley lookup tables (32 MB).
CELLS_PER_SHARD = 4_000_000

# Process this many leaves at a time so that the arrays for an Arrow batch stay in the CPU cache.
LEAVES_PER_BLOCK = 16

PERMILLE = 1_000


class Leaves(NamedTuple):
    """Leaf bounds and values. The bounds have shape (n_leaves, n_features), with columns in ``features`` order."""

    features: np.ndarray
    above: np.ndarray
    at_most: np.ndarray
    value: np.ndarray

    @property
    def n_patterns(self) -> int:
        return 2 ** len(self.features)

    def tested(self) -> np.ndarray:
        """Return a mask of the features on which each leaf has a bound."""
        return (self.above > -np.inf) | (self.at_most < np.inf)

    def patterns(self, columns: np.ndarray) -> np.ndarray:
        """Return a bitmask per leaf and row, with a bit set for each feature value within the leaf's bounds.

        ``columns`` is the transposed feature matrix.
        """
        bitmask = np.zeros(
            (len(self.value), columns.shape[1]), np.min_scalar_type(self.n_patterns - 1)
        )
        for bit, feature in enumerate(self.features):
            values = columns[feature]
            in_bounds = (values > self.above[:, bit, None]) & (
                values <= self.at_most[:, bit, None]
            )
            bitmask += in_bounds * bitmask.dtype.type(1 << bit)
        return bitmask

    def shards(self) -> Iterator[list["Leaves"]]:
        """Split the leaves into shards, each a list of blocks. All leaves in a block test the same features."""
        feature_masks, group_ids, group_sizes = np.unique(
            self.tested(), axis=0, return_inverse=True, return_counts=True
        )
        leaf_groups = np.split(
            np.argsort(group_ids, kind="stable"), np.cumsum(group_sizes)
        )
        shard, n_cells = [], 0
        for feature_mask, leaf_indices in zip(feature_masks, leaf_groups):
            for start in range(0, len(leaf_indices), LEAVES_PER_BLOCK):
                rows = leaf_indices[start : start + LEAVES_PER_BLOCK]
                indexer = np.ix_(rows, feature_mask)
                block = Leaves(
                    self.features[feature_mask],
                    self.above[indexer],
                    self.at_most[indexer],
                    self.value[rows],
                )
                shard.append(block)
                n_cells += block.above.size * block.n_patterns
                if n_cells >= CELLS_PER_SHARD:
                    yield shard
                    shard, n_cells = [], 0
        if shard:
            yield shard


def sum_over_shards(
    df: DataFrame, name: str, terms: Iterable[Column], width: int
) -> DataFrame:
    """Add column ``name`` with the element-wise sum of the per-shard array ``terms``, using one pass per shard."""
    result_df = None
    for term in terms:
        if result_df is None:
            result_df = df.withColumn(name, term)
        else:
            summed = F.zip_with(name, "_term", lambda acc, x: acc + x)
            result_df = (
                materialise(result_df)
                .withColumn("_term", term)
                .withColumn(name, summed)
                .drop("_term")
            )
    return (
        df.withColumn(name, F.array_repeat(F.lit(0.0), width))
        if result_df is None
        else result_df
    )


class StoredForest:
    """A risk model stored as a table of leaves with columns ``tree_id``, ``bounds`` and ``risk_permille``.

    A null endpoint means unbounded. Null ``bounds`` entries, and bounds on columns not in ``features``, are ignored.
    """

    def __init__(self, table: DataFrame, features: Sequence[str]):
        self.features = list(features)
        self._table = table.select("tree_id", "bounds", "risk_permille")
        rows = self._table.limit(LEAVES_PER_FETCH + 1).collect()
        self._all_rows = rows if len(rows) <= LEAVES_PER_FETCH else None

    @cached_property
    def full_marks(self) -> int:
        """The risk points corresponding to a probability of 1, at 1000 per tree."""
        if self._all_rows is None:
            return PERMILLE * self._table.select("tree_id").distinct().count()
        return PERMILLE * len({row.tree_id for row in self._all_rows})

    @cached_property
    def digest(self) -> str:
        return forest_digest(self._table)

    def shards(self, scale: float = 1.0) -> Iterator[list[Leaves]]:
        """Yield shards whose leaf values are the risk points multiplied by ``scale``."""
        rows = (
            self._table.toLocalIterator()
            if self._all_rows is None
            else iter(self._all_rows)
        )
        while batch := list(islice(rows, LEAVES_PER_FETCH)):
            yield from self._to_leaves(batch, scale).shards()

    def probability_shards(self) -> Iterator[list[Leaves]]:
        """Return shards with leaf values scaled to sum to the predicted probability."""
        return self.shards(1 / max(self.full_marks, 1))

    def probability(self, risk_points_col: str) -> Column:
        """Convert a risk points column to a probability, which is null if the forest has no trees."""
        return F.expr(f"try_divide({risk_points_col}, {self.full_marks})")

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``risk_points``, ``probability`` and ``prediction``, without a shuffle."""
        shard_scores = (
            apply_matrix_udf(
                input_columns(self.features), partial(_sum_leaf_values, shard)
            )
            for shard in self.shards()
        )
        return (
            sum_over_shards(df, "risk_points", shard_scores, width=1)
            .withColumn("risk_points", F.expr("bigint(risk_points[0])"))
            .withColumn("probability", self.probability("risk_points"))
            .withColumn("prediction", predicted_class(F.col("probability")))
        )

    def _to_leaves(self, rows: Sequence[Row], scale: float) -> Leaves:
        feature_index = {feature: index for index, feature in enumerate(self.features)}
        lower_bounds = np.full((len(rows), len(feature_index)), -np.inf)
        upper_bounds = -lower_bounds
        for leaf, row in enumerate(rows):
            for feature, low, high in filter(None, row.bounds):
                if feature in feature_index:
                    cell = leaf, feature_index[feature]
                    lower_bounds[cell] = max(
                        lower_bounds[cell], -np.inf if low is None else low
                    )
                    upper_bounds[cell] = min(
                        upper_bounds[cell], np.inf if high is None else high
                    )
        return Leaves(
            np.arange(len(feature_index)),
            lower_bounds,
            upper_bounds,
            np.array([row.risk_permille * scale for row in rows]),
        )


def forest_digest(table: DataFrame) -> str:
    """Return a checksum of the forest that is independent of leaf order."""
    checksum_expr = (
        "sum(CAST(xxhash64(tree_id, string(bounds), risk_permille) AS decimal(28, 0)))"
    )
    return table.selectExpr(f"string(coalesce({checksum_expr}, 0))").first()[0]


def _sum_leaf_values(shard: list[Leaves], rows: np.ndarray) -> np.ndarray:
    columns = rows.T.copy()
    return sum(
        block.value @ (block.patterns(columns) == block.n_patterns - 1)
        for block in shard
    )[:, None]
