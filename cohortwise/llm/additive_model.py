"""A generalised additive model with pairwise interactions (Lou et al., "Accurate intelligible models", 2013).

The log odds are a sum of table lookups, with one table per binned feature and one per selected feature pair.
Cyclic boosting updates each table in turn with a shallow tree fitted only on that table's features.
"""

import itertools
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from cohortwise.llm.training import sigmoid

# Indices of the features in one model term.
FeatureIndices = tuple[int, ...]

# L2 regularisation: leaves with a Hessian sum below roughly this value are shrunk towards 0.
RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class BoostingSettings:
    n_bins: int = 64
    n_pairs: int = 6
    single_cycles: int = 60
    pair_cycles: int = 20
    learning_rate: float = 0.05


@dataclass
class AdditiveModel:
    intercept: float
    edges: list[np.ndarray]
    tables: dict[FeatureIndices, np.ndarray]

    def bins(self, features: np.ndarray) -> list[np.ndarray]:
        return [
            np.searchsorted(edges, values)
            for edges, values in zip(self.edges, features.T)
        ]

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        bins = self.bins(features)
        total = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            total += table[tuple(bins[feature] for feature in term)]
        return total


def fit_additive_model(
    features: np.ndarray,
    labels: np.ndarray,
    weights: np.ndarray,
    intercept: float,
    settings: BoostingSettings = BoostingSettings(),
) -> AdditiveModel:
    """Fit the main effects, then the pairwise interactions that best explain the residuals."""
    model = AdditiveModel(
        intercept, [_bin_edges(values, settings.n_bins) for values in features.T], {}
    )
    bins = model.bins(features)
    log_odds = np.full(len(labels), intercept)

    def fit_tree(term: FeatureIndices) -> tuple[np.ndarray, float]:
        shape = [len(model.edges[feature]) + 1 for feature in term]
        flat_bins = np.ravel_multi_index([bins[feature] for feature in term], shape)
        probs = sigmoid(log_odds)
        grad = np.bincount(
            flat_bins, weights * (labels - probs), np.prod(shape)
        ).reshape(shape)
        hess = np.bincount(
            flat_bins, weights * probs * (1 - probs), np.prod(shape)
        ).reshape(shape)
        tree = (
            _fit_main_effect_tree(grad, hess, depth=2)
            if len(term) == 1
            else _fit_interaction_tree(grad, hess)
        )
        return tree, (tree * grad).sum()

    def boost(terms: Sequence[FeatureIndices], n_cycles: int) -> None:
        for term in list(terms) * n_cycles:
            update = settings.learning_rate * fit_tree(term)[0]
            model.tables[term] = model.tables.get(term, 0) + update
            log_odds[:] += update[tuple(bins[feature] for feature in term)]

    boost([(feature,) for feature in range(len(bins))], settings.single_cycles)
    pairs = sorted(
        itertools.combinations(range(len(bins)), 2), key=lambda pair: -fit_tree(pair)[1]
    )
    boost(pairs[: settings.n_pairs], settings.pair_cycles)
    return model


def _bin_edges(values: np.ndarray, n_bins: int) -> np.ndarray:
    """Compute bin edges midway between observed values: half at quantiles and half in the widest gaps."""
    distinct = np.unique(values)
    quantile_indices = np.searchsorted(
        distinct, np.quantile(values, np.linspace(0, 1, n_bins // 2), method="lower")
    )
    edge_indices = np.union1d(
        quantile_indices, np.argsort(np.diff(distinct))[-(n_bins // 2) :]
    )
    edge_indices = edge_indices[edge_indices < len(distinct) - 1]
    return (distinct[edge_indices] + distinct[edge_indices + 1]) / 2


def _split_gains(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Compute the gain of splitting after each bin of the last axis. Splitting after the last bin gives one leaf."""
    grad, hess = grad.cumsum(-1), hess.cumsum(-1)
    right_grad = grad[..., -1:] - grad
    right_hess = hess[..., -1:] - hess
    return grad**2 / (hess + RIDGE_PENALTY) + right_grad**2 / (
        right_hess + RIDGE_PENALTY
    )


def _fit_main_effect_tree(grad: np.ndarray, hess: np.ndarray, depth: int) -> np.ndarray:
    """Fit a regression tree on one binned feature and return the Newton step for each bin."""
    split_index = _split_gains(grad, hess).argmax() + 1 if depth else len(grad)
    if split_index == len(grad):
        return np.full(len(grad), grad.sum() / (hess.sum() + RIDGE_PENALTY))
    children = zip(np.split(grad, [split_index]), np.split(hess, [split_index]))
    return np.concatenate(
        [_fit_main_effect_tree(*child, depth - 1) for child in children]
    )


def _fit_interaction_tree(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
    """Fit the best tree that splits on one feature of a pair at the root and on the other in each child."""

    def fit_rows_first(grad: np.ndarray, hess: np.ndarray) -> np.ndarray:
        upper_sums = grad.cumsum(0), hess.cumsum(0)
        lower_sums = [sums[-1] - sums for sums in upper_sums]
        row = (
            _split_gains(*upper_sums).max(1) + _split_gains(*lower_sums).max(1)
        ).argmax()
        upper, lower = (
            _fit_main_effect_tree(sums[0][row], sums[1][row], depth=1)
            for sums in (upper_sums, lower_sums)
        )
        return np.where(np.arange(len(grad))[:, None] <= row, upper, lower)

    return max(
        fit_rows_first(grad, hess),
        fit_rows_first(grad.T, hess.T).T,
        key=lambda tree: (tree * grad).sum(),
    )
