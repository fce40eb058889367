"""Random forest pruning, scoring and export. Trees are trained with MLlib or, on large datasets, ``histograms``.

Classification is trained as regression on the 0/1 label. The variance of a binary label is half its Gini
impurity, so the splits are the same and a leaf's mean is its positive rate. MLlib's classifier would merge
sibling leaves that predict the same class, coarsening the probabilities used to rank students by risk.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortwise.functions.vectors import (
    input_array,
    input_columns,
    apply_matrix_udf,
    pick,
)
from cohortwise.models.histograms import (
    MAX_BINS,
    MAX_LEVELS,
    FitSpec,
    TreeSettings,
    route_rows_to_nodes,
    grow_forests,
)
from cohortwise.models.leaves import PERMILLE, Leaves
from cohortwise.operators.sampling import uniform_sample
from cohortwise.runtime import run_concurrently
from cohortwise.sources.files import ScratchFolder

FOREST_SEED = 18

# A forest is sent to every executor, so forests with more nodes than this (400 MB) are rejected.
MAX_NODES = 5_000_000
# Maximum tree depth supported by MLlib.
MAX_DEPTH = 30

# During training, MLlib caches integers per row and tree. With 600 trees, that is 120 MB per partition.
MAX_TRAINING_ROWS_PER_TASK = 50_000
# Above this row count those caches are too expensive, so shallow forests are trained without them.
MANY_ROWS = 100_000

# Shallow trees traversed together for a batch of rows; few enough that their bitmaps fit in the CPU cache.
TREES_PER_TRAVERSAL = 8

# Number of candidate features per split, given n features, before rounding down.
FEATURE_SUBSETS = {
    "sqrt": math.sqrt,
    "log2": math.log2,
    "third": lambda n: n / 3,
    "all": lambda n: n,
}


@dataclass(frozen=True)
class ForestSettings:
    """Random forest hyperparameters. Nodes with fewer than ``min_split_rows`` rows are never split.

    A feature is split only at the edges of ``max_bins`` bins of roughly equal size. With one bin per
    distinct value the splits are exact, and training takes proportionally longer.
    """

    bootstrap: bool = True
    max_depth: int = 5
    feature_subset: str = "sqrt"
    min_split_rows: int = 10
    n_trees: int = 400
    max_bins: int = 32

    def __post_init__(self):
        if self.feature_subset not in FEATURE_SUBSETS:
            raise ValueError(
                f"feature_subset must be one of {', '.join(FEATURE_SUBSETS)}"
            )
        if (
            self.n_trees < 1
            or self.max_bins < 2
            or not 0 <= self.max_depth <= MAX_DEPTH
        ):
            raise ValueError(
                f"A forest needs a tree, two bins and a depth from 0 to {MAX_DEPTH}"
            )

    def most_nodes(self, n_rows: int) -> int:
        """Return an upper bound on the node count of a forest trained on ``n_rows`` rows."""
        return self.n_trees * 2 * min(2**self.max_depth, max(n_rows, 1))

    def features_per_split(self, n_features: int) -> int:
        return max(1, int(FEATURE_SUBSETS[self.feature_subset](n_features)))

    def uses_mllib(self, n_rows: int) -> bool:
        """Return whether to use MLlib: the dataset is small, or depth or bin count exceeds the ``histograms`` limits."""
        return (
            n_rows <= MANY_ROWS
            or self.max_depth > MAX_LEVELS
            or self.max_bins > MAX_BINS
        )


@dataclass(frozen=True)
class TrainingSpec:
    """A training task: predict ``label`` from the ``x_<feature>`` columns, with rows identified by ``key``.

    Training rows are sorted by the ``leading`` features, those that trees are expected to split on most.
    Adjacent rows then follow the same paths, which speeds up training because cache misses are the bottleneck.

    With ``max_fit_rows``, each forest is fitted on a uniform sample of at most that many training rows.
    All rows are still scored and evaluated. By default there is no limit.
    """

    key: Sequence[str]
    features: Sequence[str]
    label: str
    leading: Sequence[str] = ()
    max_fit_rows: int | None = None

    def n_fitted(self, n_rows: int) -> int:
        """Return the number of rows used for fitting, capped at ``max_fit_rows``."""
        return n_rows if self.max_fit_rows is None else min(n_rows, self.max_fit_rows)


@dataclass(frozen=True)
class Forest:
    """A fitted forest stored as per-node arrays, ordered by tree. ``children`` holds left and right child indices.

    A row goes right if its value exceeds the threshold. A leaf has an infinite threshold and is its own child,
    so traversal can always run for ``max_depth`` steps. A root is its own parent.
    """

    features: Sequence[str]
    settings: ForestSettings
    tree: np.ndarray
    depth: np.ndarray
    parent: np.ndarray
    children: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    value: np.ndarray
    n_rows: np.ndarray
    gain: np.ndarray

    def trimmed(self, settings: ForestSettings) -> "Forest":
        """Return the first ``n_trees`` trees, pruned to the given ``max_depth`` and ``min_split_rows``."""
        is_split = self._splits(settings)
        keep_mask = (self.tree < settings.n_trees) & (
            (self.depth == 0) | is_split[self.parent]
        )
        new_indices = np.cumsum(keep_mask) - 1
        nodes = {
            name: getattr(self, name)
            for name in ("tree", "depth", "feature", "value", "n_rows")
        }
        nodes["parent"] = new_indices[self.parent]
        nodes["children"] = np.where(
            is_split[:, None], new_indices[self.children], new_indices[:, None]
        )
        nodes["threshold"] = np.where(is_split, self.threshold, np.inf)
        nodes["gain"] = np.where(is_split, self.gain, 0.0)
        return Forest(
            self.features,
            settings,
            **{name: values[keep_mask] for name, values in nodes.items()},
        )

    def predict(
        self, rows: np.ndarray, variants: Sequence[ForestSettings]
    ) -> np.ndarray:
        """Return one column of predictions per pruned variant, traversing each tree only once."""
        n_trees = [variant.n_trees for variant in variants]
        values = self.value[:, None] * (self.tree[:, None] < n_trees)
        is_split = np.column_stack([self._splits(variant) for variant in variants])
        for depth in range(1, self.settings.max_depth + 1):
            level = np.flatnonzero(self.depth == depth)
            values[level] = np.where(
                is_split[self.parent[level]], values[level], values[self.parent[level]]
            )

        total = np.zeros((len(rows), len(variants)))
        traverse = (
            self._descend_by_bitmaps
            if self.settings.max_depth < MAX_LEVELS
            else self._descend_by_lookups
        )
        for leaf_values in traverse(rows, values):
            total += leaf_values
        return total / n_trees

    def prediction(self) -> Column:
        """Return the mean prediction across trees: a probability for a 0/1 label, otherwise a regression estimate."""
        return apply_matrix_udf(
            input_columns(self.features),
            partial(self.predict, variants=[self.settings]),
        )[0]

    def importances(self) -> dict[str, float]:
        """Return each feature's normalized impurity decrease, weighting all trees that have a split equally."""
        impurity_decrease = self.gain * self.n_rows
        tree_totals = np.bincount(self.tree, impurity_decrease)[self.tree]
        normalized = impurity_decrease / np.where(tree_totals > 0, tree_totals, 1)
        feature_totals = np.bincount(self.feature, normalized, len(self.features))
        return dict(
            zip(self.features, (feature_totals / (feature_totals.sum() or 1)).tolist())
        )

    def leaves(self) -> Leaves:
        """Return each leaf's feature bounds and value, scaled so that a row's leaves sum to its prediction."""
        node = np.flatnonzero(np.isinf(self.threshold))
        value = self.value[node] / self.settings.n_trees
        lower_bounds = np.full((len(node), len(self.features)), -np.inf)
        upper_bounds = -lower_bounds
        for _ in range(self.settings.max_depth):
            is_left_child, is_right_child = (
                self.children[self.parent[node]].T == node
            ) & (self.depth[node] > 0)
            node = self.parent[node]
            index = (np.arange(len(node)), self.feature[node])
            threshold = self.threshold[node]
            lower_bounds[index] = np.maximum(
                lower_bounds[index], np.where(is_right_child, threshold, -np.inf)
            )
            upper_bounds[index] = np.minimum(
                upper_bounds[index], np.where(is_left_child, threshold, np.inf)
            )
        return Leaves(np.arange(len(self.features)), lower_bounds, upper_bounds, value)

    def leaf_table(self, spark: SparkSession) -> DataFrame:
        """Export a classifier as the table that ``StoredForest`` reads, plus each leaf's training row count."""
        is_leaf = np.isinf(self.threshold)
        leaves = self.leaves()
        tree = self.tree[is_leaf]
        leaf, feature = np.nonzero(leaves.tested())
        limits = [leaves.above[leaf, feature], leaves.at_most[leaf, feature]]
        bounds = pa.StructArray.from_arrays(
            [
                pa.array(self.features).take(feature),
                *[pa.array(limit, mask=np.isinf(limit)) for limit in limits],
            ],
            ["feature", "above", "at_most"],
        )
        columns = {
            "leaf_id": np.arange(len(tree)) + 1,
            "tree_id": tree + 1,
            "bounds": pa.ListArray.from_arrays(
                np.searchsorted(leaf, np.arange(len(tree) + 1)), bounds
            ),
            "risk_permille": np.rint(self.value[is_leaf] * PERMILLE).astype(np.int32),
            "n_rows": self.n_rows[is_leaf],
        }
        return spark.createDataFrame(pa.table(columns))

    def _descend_by_lookups(
        self, rows: np.ndarray, values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """For each tree, yield the ``values`` of the leaves that the rows reach."""
        flat_rows = rows.ravel()
        row_offsets = np.arange(len(rows)) * rows.shape[1]
        for root in np.flatnonzero(self.depth == 0):
            node = np.full(len(rows), root)
            for _ in range(self.settings.max_depth):
                feature_values = pick(flat_rows, row_offsets + pick(self.feature, node))
                node = pick(
                    self.children,
                    node + node + (feature_values > pick(self.threshold, node)),
                )
            yield values.take(node, axis=0)

    def _descend_by_bitmaps(
        self, rows: np.ndarray, values: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield leaf ``values`` for shallow trees. Binning leaves few distinct splits, and each is evaluated once."""
        levels = [np.flatnonzero(self.depth == 0)[:, None]]
        for _ in range(self.settings.max_depth):
            levels.append(self.children[levels[-1]].reshape(len(levels[0]), -1))
        internal_nodes = np.hstack(levels)[:, : 2**self.settings.max_depth - 1]
        n_features = len(self.features)
        thresholds, ranks = np.unique(
            self.threshold[internal_nodes], return_inverse=True
        )
        split_keys, split_indices = np.unique(
            ranks * n_features + self.feature[internal_nodes], return_inverse=True
        )
        columns = np.ascontiguousarray(rows.T)
        goes_right = np.array(
            [
                np.packbits(columns[key % n_features] > thresholds[key // n_features])
                for key in split_keys
            ]
        )
        for start in range(0, len(split_indices), TREES_PER_TRAVERSAL):
            trees = slice(start, start + TREES_PER_TRAVERSAL)
            for leaves, leaf_indices in zip(
                levels[-1][trees],
                route_rows_to_nodes(goes_right, split_indices[trees].T, len(rows)),
            ):
                yield values[leaves].take(leaf_indices, axis=0)

    def _splits(self, settings: ForestSettings) -> np.ndarray:
        """Return a mask of nodes that split under stricter settings. If a node does not, neither do its descendants."""
        can_split = (self.depth < settings.max_depth) & (
            self.n_rows >= settings.min_split_rows
        )
        return np.isfinite(self.threshold) & can_split


class _WholeForestModel(RandomForestRegressionModel):
    """Model that skips PySpark's per-tree Python wrappers, which take longer to create than the trees do to train."""

    trees = None


class _Regressor(RandomForestRegressor):
    def _create_model(self, java_model) -> RandomForestRegressionModel:
        return _WholeForestModel(java_model)


def fit_forest(
    df: DataFrame,
    problem: TrainingSpec,
    settings: ForestSettings,
    seed: int = FOREST_SEED,
    alone: bool = True,
) -> Forest:
    """Fit a forest on ``df``, deterministically for a given set of rows. Empty input gives a forest that predicts 0.

    MLlib and ``histograms`` use the same binning, sampling and splitting rules, but different random streams.
    """
    df, n_rows = _sample_training_rows(df, problem)
    if n_rows == 0:
        roots = np.arange(settings.n_trees)
        zeros = np.zeros(settings.n_trees, np.int64)
        topology = {
            "tree": roots,
            "depth": zeros,
            "parent": roots,
            "children": np.column_stack([roots, roots]),
        }
        node_data = {
            "feature": zeros,
            "threshold": zeros + np.inf,
            "value": zeros + 0.0,
            "n_rows": zeros,
            "gain": zeros + 0.0,
        }
        return Forest(problem.features, settings, **topology, **node_data)
    if not settings.uses_mllib(n_rows):
        return _grow_from_histograms(df, problem, [("true", n_rows, settings)], seed)[0]
    model = _Regressor(
        numTrees=settings.n_trees,
        maxDepth=settings.max_depth,
        maxBins=settings.max_bins,
        bootstrap=settings.bootstrap,
        cacheNodeIds=True,
        featureSubsetStrategy=str(settings.features_per_split(len(problem.features))),
        seed=seed,
    ).fit(_as_vectors(df, problem, n_rows, alone))
    return read_trees(df.sparkSession, model, problem.features, settings)


def fit_forests(
    df: DataFrame,
    problem: TrainingSpec,
    subsets: Mapping[str, int],
    settings: Sequence[ForestSettings],
    at_once: int,
) -> list[Forest]:
    """Fit a forest, as ``fit_forest`` would, for each subset and entry of ``settings``, ordered by subset first.

    ``subsets`` maps SQL filter conditions to their row counts. Histogram-based fits share the passes that
    scan and bin the table.
    """
    fits = [
        (condition, n_rows, config)
        for condition, n_rows in subsets.items()
        for config in settings
    ]
    shared_fits = [
        (predicate, n, config)
        for predicate, n, config in fits
        if problem.n_fitted(n) == n and not config.uses_mllib(n)
    ]
    standalone_fits = [fit for fit in fits if fit not in shared_fits]
    fit_tasks = [
        partial(fit_forest, df.filter(condition), problem, config, alone=False)
        for condition, _, config in standalone_fits
    ]
    forests = dict(
        zip(standalone_fits, run_concurrently(df.sparkSession, fit_tasks, at_once))
    )
    if shared_fits:
        forests.update(
            zip(
                shared_fits,
                _grow_from_histograms(df, problem, shared_fits, FOREST_SEED, at_once),
            )
        )
    return [forests[fit] for fit in fits]


def _grow_from_histograms(
    df: DataFrame,
    problem: TrainingSpec,
    fit_requests: Sequence[tuple[str, int, ForestSettings]],
    seed: int,
    at_once: int = 1,
) -> list[Forest]:
    def to_tree_settings(settings: ForestSettings) -> TreeSettings:
        features_per_split = settings.features_per_split(len(problem.features))
        return TreeSettings(
            settings.n_trees,
            settings.max_depth,
            settings.max_bins,
            features_per_split,
            settings.bootstrap,
            seed,
        )

    fit_specs = [
        FitSpec(condition, n_rows, to_tree_settings(settings))
        for condition, n_rows, settings in fit_requests
    ]
    forest_nodes = grow_forests(
        df, problem.key, problem.features, problem.label, fit_specs, at_once
    )
    _check_node_count(max(len(nodes["tree"]) for nodes in forest_nodes))
    return [
        Forest(problem.features, config, **nodes).trimmed(config)
        for (*_, config), nodes in zip(fit_requests, forest_nodes)
    ]


def _sample_training_rows(
    df: DataFrame, problem: TrainingSpec
) -> tuple[DataFrame, int]:
    n_rows = df.count()
    sample_size = problem.n_fitted(n_rows)
    return (
        uniform_sample(df, problem.key, sample_size) if sample_size < n_rows else df
    ), sample_size


def _check_node_count(n_nodes: int) -> None:
    if n_nodes > MAX_NODES:
        raise ValueError(
            f"The forest has grown {n_nodes:,} nodes, and only {MAX_NODES:,} can be applied"
        )


def training_partitions(n_rows: int, alone: bool) -> int:
    """Return the number of partitions to train with.

    Every partition sends a histogram for every node, so partition count and size are scaled together.
    A fit that does not run ``alone`` shares cores with other fits and uses half as many to reduce overhead.
    """
    target_partitions = math.sqrt(n_rows / 1_000) / (1 if alone else 2)
    return max(
        1, round(target_partitions), math.ceil(n_rows / MAX_TRAINING_ROWS_PER_TASK)
    )


def training_vectors(
    df: DataFrame, problem: TrainingSpec, alone: bool = True
) -> DataFrame | None:
    """Build deterministically partitioned and sorted training vectors for MLlib trees. Return None for empty input."""
    df, n_rows = _sample_training_rows(df, problem)
    return _as_vectors(df, problem, n_rows, alone) if n_rows else None


def _as_vectors(
    df: DataFrame, problem: TrainingSpec, n_rows: int, alone: bool
) -> DataFrame:
    return (
        df.repartition(training_partitions(n_rows, alone), *problem.key)
        .sortWithinPartitions(*input_columns(problem.leading), *problem.key)
        .select(
            array_to_vector(input_array(problem.features)).alias("features"),
            F.col(problem.label).alias("label"),
        )
    )


def read_trees(
    spark: SparkSession,
    model: RandomForestRegressionModel,
    features: Sequence[str],
    settings: ForestSettings,
) -> Forest:
    """Convert an MLlib model to a ``Forest``. Its nodes are only accessible from Python via the saved model."""
    _check_node_count(model.totalNumNodes)
    model_dir = ScratchFolder(spark, "forest")
    model.write().save(model_dir.path)
    nodes = (
        spark.read.parquet((model_dir / "data").path)
        .selectExpr("bigint(treeID) AS tree", "nodeData.*")
        .selectExpr(
            "tree",
            "id",
            "leftChild AS left_id",
            "rightChild AS right_id",
            "bigint(greatest(split.featureIndex, 0)) AS feature",
            "coalesce(get(split.leftCategoriesOrThreshold, 0), double('inf')) AS threshold",
            "prediction AS value",
            "rawCount AS n_rows",
            "greatest(gain, 0) AS gain",
        )
        .toArrow()
        .sort_by([("tree", "ascending"), ("id", "ascending")])
    )
    model_dir.discard()
    node_data = {name: nodes[name].to_numpy() for name in nodes.column_names}

    node_indices = np.arange(nodes.num_rows)
    local_ids = node_data.pop("id")
    child_ids = np.column_stack([node_data.pop("left_id"), node_data.pop("right_id")])
    is_split = child_ids[:, 0] >= 0
    children = np.where(
        is_split[:, None],
        (node_indices - local_ids)[:, None] + child_ids,
        node_indices[:, None],
    )
    parent = node_indices.copy()
    depth = np.zeros_like(node_indices)
    parent[children[is_split]] = node_indices[is_split, None]
    for _ in range(settings.max_depth):
        depth = depth[parent] + (parent != node_indices)
    return Forest(
        features, settings, depth=depth, parent=parent, children=children, **node_data
    ).trimmed(settings)
