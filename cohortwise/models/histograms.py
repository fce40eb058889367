"""Histogram-based training of shallow random forests on large Spark DataFrames.

1. Features are binned and the rows are staged in blocks, once for all forests trained on a table.
2. For each level, tasks route their blocks through all trees and aggregate counts and labels by node, feature and bin.
3. Spark groups the histograms by tree and finds each node's best split. Only the splits are collected.

Every level uses all rows. No per-row, per-tree state is stored: a row's node is derived from the existing splits,
and its bootstrap count from the hash of its key. Runtime is thus linear in the row count and task memory is bounded.
Rows in a block with identical bins may be deduplicated into one *point*: they are sampled independently but routed
together. Cross-validation forests share random draws and most splits, so they are trained as a *forest group*: each
row is aggregated once for the group, and again only for forests that route it to a different node than the first.

Trees use a binary heap layout, in which node i has children 2i + 1 and 2i + 2. Label statistics (a *tally*) are
stored as a complex number, with the row count as the real part and the label sum as the imaginary part, so that
one addition updates both.
"""

import itertools
import math
import operator
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial, reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.functions.sql_text import quoted
from cohortwise.functions.vectors import input_array, input_columns, pick, to_matrix
from cohortwise.operators.sampling import sample_by_fraction
from cohortwise.runtime import run_concurrently, staged, choose_task_count

# A bin index, and a split node's index within its level, must each fit in one byte.
MAX_BINS = 256
MAX_LEVELS = 9

# Target rows per block, and the number of trees a block is routed through at a time.
BLOCK_ROWS = 60_000
TREES_PER_SWEEP = 32
# Aggregate points in chunks of this size so that their bins stay in the CPU cache.
CACHED_ROWS = 120_000
# Deduplicate a block only if at most this fraction of its rows would remain.
MAX_MERGED_SHARE = 0.75
# Up to this many nodes, per-node masks are faster than per-point lookups.
MAX_MASKED_NODES = 16
# Within a block, statistics for integer labels are packed into one number: row count + LABEL_SCALE * label sum.
LABEL_SCALE = 2**22
# Group forests if training them separately would aggregate more than this many points per input row.
MIN_FOREST_GROUP_OVERLAP = 2.5
# A forest group aggregates this many blocks at a time by fold, node and fine bin.
# Levels that exceed the cell limit fall back to per-forest aggregation.
FOREST_GROUP_BLOCKS = 4
MAX_FOREST_GROUP_CELLS = 2**15
# Every task emits histograms for all nodes, so it needs at least this many rows to amortise the cost.
MIN_ROWS_PER_TASK = 50_000
# Trees are trained in groups whose histograms have at most this many cells (64 MB).
MAX_TALLIES = 4_000_000
# As in MLlib, bin edges come from a sample of this many rows, or the bin count squared if that is larger.
BINNING_SAMPLE_ROWS = 10_000

_BLOCK_SCHEMA = (
    "bins binary, points binary, labels binary, hashes binary, members binary"
)
_HISTOGRAM_SCHEMA = "tree bigint, cells binary, tallies binary"


class TreeSettings(NamedTuple):
    """Hyperparameters for tree training."""

    n_trees: int
    max_depth: int
    n_bins: int
    features_per_split: int
    bootstrap: bool
    seed: int


class FitSpec(NamedTuple):
    """Specification of a forest to train on the ``n_rows`` rows matching the SQL ``condition``."""

    condition: str
    n_rows: int
    growth: TreeSettings


class BinnedBlock(NamedTuple):
    """Binned training rows, sorted by ``points``. ``bins`` has shape (n_features, n_points)."""

    bins: np.ndarray
    points: np.ndarray
    labels: np.ndarray
    hashes: np.ndarray


class ForestView(NamedTuple):
    """One forest's view of the shared blocks: the rows in ``subset``, with each feature rebinned via ``own_bins``."""

    subset: int
    own_bins: list[np.ndarray]

    def unpack(self, record: dict[str, bytes]) -> tuple[BinnedBlock, np.ndarray]:
        """Deserialise a block, returning all rows with their fine bins and a membership mask for each subset."""
        labels = np.frombuffer(record["labels"])
        hashes = np.frombuffer(record["hashes"], np.uint64)
        bins = np.frombuffer(
            record["bins"], _bin_dtype(map(len, self.own_bins))
        ).reshape(len(self.own_bins), -1)
        points = np.frombuffer(record["points"], bool).cumsum() - 1
        return BinnedBlock(bins, points, labels, hashes), np.frombuffer(
            record["members"], bool
        ).reshape(-1, len(labels))

    def read(self, record: dict[str, bytes]) -> BinnedBlock:
        block, subset_masks = self.unpack(record)
        rows = np.flatnonzero(subset_masks[self.subset])
        points = block.points[rows]
        is_first = np.diff(points, prepend=-1) > 0
        bins = np.array(
            list(map(pick, self.own_bins, block.bins.take(points[is_first], axis=1)))
        )
        return BinnedBlock(
            bins, is_first.cumsum() - 1, block.labels[rows], block.hashes[rows]
        )


class TreeHeaps(NamedTuple):
    """Trees in heap layout, as arrays of shape (n_trees, n_nodes). Only nodes with a positive ``gain`` are split."""

    feature: np.ndarray
    last_left_bin: np.ndarray
    gain: np.ndarray
    tally: np.ndarray


def grow_forests(
    df: DataFrame,
    key: Sequence[str],
    features: Sequence[str],
    label: str,
    fits: Sequence[FitSpec],
    at_once: int = 1,
) -> list[dict[str, np.ndarray]]:
    """Train regression trees for each of ``fits`` and return their nodes as ``Forest`` arrays.

    The table is binned once, using the union of all forests' bin edges. Each forest merges these fine bins into
    its own coarse bins, so the result is the same as training it separately.
    """
    spark = df.sparkSession
    conditions = list(dict.fromkeys(fit.condition for fit in fits))

    def compute_fit_edges(sample_df: DataFrame, fit: FitSpec) -> np.ndarray:
        return _compute_bin_edges(
            sample_df.filter(fit.condition),
            key,
            features,
            fit.n_rows,
            fit.growth.n_bins,
        )

    fraction = max(
        _binning_sample_fraction(fit.n_rows, fit.growth.n_bins) for fit in fits
    )
    with staged(sample_by_fraction(df, key, fraction)) as sample_df:
        fit_edges = run_concurrently(
            spark, [partial(compute_fit_edges, sample_df, fit) for fit in fits]
        )
    fine_edges = [np.unique(values[values < np.inf]) for values in np.hstack(fit_edges)]
    views = [
        ForestView(
            conditions.index(fit.condition),
            list(map(_map_fine_to_coarse_bins, edges, fine_edges)),
        )
        for fit, edges in zip(fits, fit_edges)
    ]

    def train_group(
        blocks_df: DataFrame, group: list[int], trees: range
    ) -> dict[int, TreeHeaps]:
        return dict(
            zip(
                group,
                _grow_trees(
                    blocks_df,
                    [views[index] for index in group],
                    trees,
                    fits[group[0]].growth,
                ),
            )
        )

    numeric_exprs = [
        f"double({quoted(name)})" for name in [label, *input_columns(features)]
    ]
    subset_exprs = [f"({condition}) IS TRUE" for condition in conditions]
    training_df = df.select(
        F.xxhash64(*key), *map(F.expr, numeric_exprs + subset_exprs)
    )
    blocks_df = training_df.mapInArrow(partial(_pack_blocks, fine_edges), _BLOCK_SCHEMA)
    with staged(
        blocks_df.repartition(
            choose_task_count(spark, max(fit.n_rows for fit in fits), MIN_ROWS_PER_TASK)
        )
    ) as blocks_df:
        groups = _group_forests(
            blocks_df, fits, [len(edges) + 1 for edges in fine_edges]
        )
        jobs = [
            (group, trees)
            for group in groups
            for trees in _tree_groups(fits[group[0]].growth, len(group))
        ]
        results = run_concurrently(
            spark, [partial(train_group, blocks_df, *job) for job in jobs], at_once
        )
    heaps_by_fit = [
        [heaps[index] for heaps in results if index in heaps]
        for index in range(len(fits))
    ]
    return [
        _heaps_to_nodes(TreeHeaps(*map(np.concatenate, zip(*heaps))), edges)
        for heaps, edges in zip(heaps_by_fit, fit_edges)
    ]


def _group_forests(
    blocks_df: DataFrame, fits: Sequence[FitSpec], n_fine_bins: Sequence[int]
) -> list[list[int]]:
    """Group the indices of fits to train together. A forest that would not benefit gets its own group."""
    if len(fits) == 1:
        return [[0]]
    n_rows, n_bytes = blocks_df.selectExpr(
        "sum(length(points))", "sum(length(bins))"
    ).first()
    n_points = n_bytes // (len(n_fine_bins) * _bin_dtype(n_fine_bins).itemsize)
    groups = []
    for settings in dict.fromkeys(fit.growth for fit in fits):
        fit_indices = [
            index for index, fit in enumerate(fits) if fit.growth == settings
        ]
        overlap = (
            sum(min(fits[index].n_rows, n_points) for index in fit_indices) / n_rows
        )
        groups += (
            [fit_indices]
            if overlap > MIN_FOREST_GROUP_OVERLAP
            else [[index] for index in fit_indices]
        )
    return groups


def _tree_groups(settings: TreeSettings, n_forests: int) -> list[range]:
    """Return ranges of trees to train together. A forest group gets about one per forest to preserve parallelism."""
    cells_per_tree = (
        n_forests
        * 2 ** max(settings.max_depth - 1, 0)
        * settings.features_per_split
        * settings.n_bins
    )
    trees = range(settings.n_trees)
    size = max(
        1, min(MAX_TALLIES // cells_per_tree, math.ceil(settings.n_trees / n_forests))
    )
    return [trees[start : start + size] for start in trees[::size]]


def _binning_sample_fraction(n_rows: int, n_bins: int) -> float:
    return max(BINNING_SAMPLE_ROWS, n_bins**2) / n_rows


def _compute_bin_edges(
    df: DataFrame, key: Sequence[str], features: Sequence[str], n_rows: int, n_bins: int
) -> np.ndarray:
    """Compute the upper edges of approximate quantile bins for each feature, midway between adjacent values."""
    sample = (
        sample_by_fraction(df, key, _binning_sample_fraction(n_rows, n_bins))
        .select(input_array(features))
        .toArrow()
    )
    edges = np.full((len(features), n_bins), np.inf)
    edge_indices = np.arange(n_bins - 1)
    for feature_edges, column in zip(
        edges, to_matrix(sample.column(0).combine_chunks(), len(features)).T
    ):
        values, counts = np.unique(column, return_counts=True)
        cut_indices = edge_indices
        if len(values) > n_bins:
            nearest = np.searchsorted(
                (np.cumsum(counts) - counts / 2)[1:],
                (edge_indices + 1) * len(column) / n_bins,
                "right",
            )
            # A frequent value can map several edges to one cut point. Shift the duplicates to the next cut points.
            cut_indices = np.maximum.accumulate(nearest - edge_indices) + edge_indices
        cut_indices = cut_indices[cut_indices < len(values) - 1]
        feature_edges[: len(cut_indices)] = (
            values[cut_indices] + values[cut_indices + 1]
        ) / 2
    return edges


def _map_fine_to_coarse_bins(limits: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """Map each fine bin (defined by ``edges``) to the coarse bin (defined by ``limits``) that contains it."""
    return np.append(
        0, np.searchsorted(limits[limits < np.inf], edges, "right")
    ).astype(np.uint8)


def _bin_dtype(n_bins: Iterable[int]) -> np.dtype:
    return np.min_scalar_type(max(n_bins) - 1)


def _pack_blocks(
    edges: Sequence[np.ndarray], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Bin and serialise rows into blocks. ``points`` flags each point's first row. NaN maps to the lowest bin."""
    for batch in map(pa.concat_batches, _batch_into_blocks(batches)):
        hashes, labels, *columns = (
            column.to_numpy() for column in batch.columns[: 2 + len(edges)]
        )
        subset_masks = np.array(
            [
                column.to_numpy(zero_copy_only=False)
                for column in batch.columns[2 + len(edges) :]
            ]
        )
        bins = np.empty(
            (len(edges), len(batch)),
            _bin_dtype(len(feature_edges) + 1 for feature_edges in edges),
        )
        for feature, column in enumerate(columns):
            bins[feature] = np.searchsorted(edges[feature], np.fmax(column, -np.inf))
        order, is_first = _group_duplicate_rows(bins)
        arrays = {"bins": bins.take(order[is_first], axis=1), "points": is_first}
        arrays |= {
            "labels": labels[order],
            "hashes": hashes[order],
            "members": subset_masks.take(order, axis=1),
        }
        yield pa.record_batch(
            {name: [values.tobytes()] for name, values in arrays.items()}
        )


def _group_duplicate_rows(bins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a sort order that groups duplicate rows into points, and a mask of each point's first row.

    If there are too few duplicates, every row is its own point.
    """
    rows = np.ascontiguousarray(bins.T)
    encoded = pa.Array.from_buffers(
        pa.binary(rows[0].nbytes), len(rows), [None, pa.py_buffer(rows)]
    ).dictionary_encode()
    points = (
        encoded.indices.to_numpy()
        if len(encoded.dictionary) <= MAX_MERGED_SHARE * len(rows)
        else np.arange(len(rows))
    )
    order = points.argsort(stable=True)
    return order, np.diff(points[order], prepend=-1) > 0


def _batch_into_blocks(
    chunks: Iterable, size_fn: Callable[..., int] = len
) -> Iterator[list]:
    """Buffer non-empty chunks and yield them once their total size reaches ``BLOCK_ROWS`` or the input ends."""
    pending = []
    for chunk in filter(size_fn, chunks):
        pending.append(chunk)
        if sum(map(size_fn, pending)) >= BLOCK_ROWS:
            yield pending
            pending = []
    if pending:
        yield pending


def _level_slice(depth: int) -> slice:
    return slice(2**depth - 1, 2 ** (depth + 1) - 1)


def _grow_trees(
    blocks_df: DataFrame,
    views: Sequence[ForestView],
    trees: range,
    settings: TreeSettings,
) -> list[TreeHeaps]:
    """Train ``trees`` for each view, one job per level. A tree's random draws depend only on the seed and its index."""
    n_levels = max(settings.max_depth, 1)
    n_features = len(views[0].own_bins)
    shape = (len(views) * len(trees), _level_slice(n_levels).stop)
    heaps = TreeHeaps(
        np.zeros(shape, np.int64),
        np.zeros(shape, np.int64),
        np.zeros(shape),
        np.zeros(shape, complex),
    )
    rngs = [np.random.default_rng([settings.seed % 2**64, tree]) for tree in trees]
    multipliers = np.array([rng.integers(2**64, dtype=np.uint64) | 1 for rng in rngs])
    is_active = np.ones((shape[0], 1), bool)
    for depth in range(n_levels):
        level = _level_slice(depth)
        candidates = np.array(
            [rng.random((2**depth, n_features)).argsort() for rng in rngs],
            np.min_scalar_type(n_features),
        )
        candidates = np.sort(candidates[:, :, : settings.features_per_split])
        encoded_splits = (heaps.feature * MAX_BINS + heaps.last_left_bin)[
            :, : level.start
        ]
        histogram_fn = partial(
            _compute_partition_histograms,
            views,
            encoded_splits,
            candidates,
            multipliers if settings.bootstrap else None,
            settings.n_bins,
        )
        best = _best_splits(
            blocks_df.mapInArrow(histogram_fn, _HISTOGRAM_SCHEMA),
            (candidates.shape[2], 2**depth, settings.n_bins),
        )

        should_split = is_active & (best["gain"] > 0) & (depth < settings.max_depth)
        best_features = np.take_along_axis(
            np.vstack([candidates] * len(views)), best["choice"][:, :, None], 2
        )
        heaps.feature[:, level] = best_features[:, :, 0] * should_split
        heaps.last_left_bin[:, level] = best["last_left_bin"] * should_split
        heaps.gain[:, level] = np.where(should_split, best["gain"], 0)
        heaps.tally[:, level] = best["sides"].sum(axis=2)
        heaps.tally[:, _level_slice(depth + 1)] = best["sides"].reshape(shape[0], -1)
        is_active = should_split.repeat(2, axis=1)
        if not is_active.any():
            break
    return [
        TreeHeaps(*arrays)
        for arrays in zip(*(np.split(values, len(views)) for values in heaps))
    ]


def _compute_partition_histograms(
    views: Sequence[ForestView],
    tests: np.ndarray,
    tried: np.ndarray,
    multipliers: np.ndarray | None,
    n_bins: int,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """For each tree, aggregate a partition's rows by candidate feature, node and bin.

    ``tests`` holds the encoded splits of the previous levels, and ``tried`` holds each node's candidate features.
    """
    n_trees, (_, n_nodes, n_candidates) = len(tests), tried.shape
    histograms = np.zeros((n_trees, n_candidates, n_nodes, n_bins), complex)
    records = (row.as_py() for batch in batches for row in batch.to_struct_array())
    for chunk in (
        itertools.batched(records, FOREST_GROUP_BLOCKS) if len(views) > 1 else [records]
    ):
        if len(views) > 1 and (fold_data := _read_folds(chunk, views, n_nodes)):
            _accumulate_forest_group(
                histograms, *fold_data, views, tests, tried, multipliers
            )
            continue
        for view, forest_histograms, forest_splits in zip(
            views, np.split(histograms, len(views)), np.split(tests, len(views))
        ):
            for block in _coalesce_blocks(map(view.read, chunk)):
                _accumulate_block(
                    forest_histograms, block, forest_splits, tried, multipliers
                )
    for tree, histogram in enumerate(histograms.reshape(n_trees, -1)):
        cells = np.flatnonzero(histogram.real > 0).astype(np.int32)
        yield pa.record_batch(
            {
                "tree": [tree],
                "cells": [cells.tobytes()],
                "tallies": [histogram[cells].tobytes()],
            }
        )


def _coalesce_blocks(blocks: Iterable[BinnedBlock]) -> Iterator[BinnedBlock]:
    """Coalesce a forest's filtered blocks to amortise the fixed cost of each pass over the trees."""

    def concat_blocks(parts: list[BinnedBlock]) -> BinnedBlock:
        offsets = itertools.accumulate(
            (part.bins.shape[1] for part in parts), initial=0
        )
        reindexed = [
            part._replace(points=part.points + offset)
            for part, offset in zip(parts, offsets)
        ]
        return BinnedBlock(*map(np.hstack, zip(*reindexed)))

    return map(
        concat_blocks, _batch_into_blocks(blocks, lambda block: block.bins.shape[1])
    )


def _accumulate_block(
    histograms: np.ndarray,
    block: BinnedBlock,
    tests: np.ndarray,
    tried: np.ndarray,
    multipliers: np.ndarray | None,
) -> None:
    """Add the rows of a block to the histograms of all trees."""
    n_points = block.bins.shape[1]
    n_bins = histograms.shape[-1]
    poisson_table = _poisson_quantiles()
    base_weights, (unique_splits, tests) = _pack_weights(
        block.labels, int(poisson_table.max())
    ), np.unique(tests, return_inverse=True)
    goes_right = np.array(
        [
            np.packbits(block.bins[split // MAX_BINS] > split % MAX_BINS)
            for split in unique_splits.tolist()
        ]
    )
    for trees in itertools.batched(range(len(tried)), TREES_PER_SWEEP):
        nodes = [
            route_rows_to_nodes(goes_right, tests[tree], n_points) for tree in trees
        ]
        for start in range(0, n_points, CACHED_ROWS):
            chunk = slice(start, start + CACHED_ROWS)
            rows = slice(*np.searchsorted(block.points, [chunk.start, chunk.stop]))
            bins, points = (
                np.ascontiguousarray(block.bins[:, chunk]),
                block.points[rows] - start,
            )
            random_bits, row_weights = (
                np.empty(len(points), np.uint64),
                base_weights[:, rows].copy(),
            )
            for tree, tree_nodes in zip(trees, nodes):
                if multipliers is not None:
                    np.multiply(block.hashes[rows], multipliers[tree], out=random_bits)
                    random_bits >>= 48
                    np.multiply(
                        base_weights[:, rows],
                        pick(poisson_table, random_bits.view(np.int64)),
                        out=row_weights,
                    )
                weights = (
                    [np.bincount(points, component) for component in row_weights]
                    if len(points) > bins.shape[1]
                    else row_weights
                )
                candidate_bins = _candidate_feature_bins(
                    tried[tree], bins, tree_nodes[chunk]
                )
                sums = [
                    _sum_by_bin(
                        tree_nodes[chunk],
                        candidate_bins,
                        component,
                        tried.shape[1],
                        n_bins,
                    )
                    for component in weights
                ]
                histograms[tree] += _unpack_sums(sums)


def _read_folds(
    records: Iterable[dict], views: Sequence[ForestView], n_nodes: int
) -> tuple[BinnedBlock, np.ndarray] | None:
    """Return one combined block with a point per row, and each row's fold (the index of the view that holds it out).

    Return None if the forests must be aggregated separately: the held-out sets do not partition the rows, the level
    has too many cells, or the packed sums would lose precision.
    """
    if len(views) * n_nodes * max(map(len, views[0].own_bins)) > MAX_FOREST_GROUP_CELLS:
        return None
    blocks, subset_masks = zip(*map(views[0].unpack, records))
    held_out = ~np.hstack(subset_masks)[[view.subset for view in views]]
    labels = np.hstack([block.labels for block in blocks])
    hashes = np.hstack([block.hashes for block in blocks])
    if (held_out.sum(axis=0) != 1).any() or len(
        _pack_weights(labels, int(_poisson_quantiles().max()))
    ) > 1:
        return None
    bins = np.hstack([block.bins.take(block.points, axis=1) for block in blocks])
    return BinnedBlock(bins, np.arange(len(labels)), labels, hashes), held_out.argmax(
        axis=0
    ).astype(np.uint16)


def _accumulate_forest_group(
    histograms: np.ndarray,
    block: BinnedBlock,
    folds: np.ndarray,
    views: Sequence[ForestView],
    tests: np.ndarray,
    tried: np.ndarray,
    multipliers: np.ndarray | None,
) -> None:
    """Add fine-binned rows to a forest group's histograms. ``histograms`` and ``tests`` are ordered by forest, then tree."""
    (n_trees, n_nodes, n_candidates), n_fine_bins = tried.shape, max(
        map(len, views[0].own_bins)
    )
    bin_maps = np.array(
        [
            [bin_map.take(range(n_fine_bins), mode="clip") for bin_map in view.own_bins]
            for view in views
        ]
    )
    feature, last_left_bin = np.divmod(tests, MAX_BINS)
    goes_left = (
        bin_maps[np.arange(len(tests))[:, None] // n_trees, feature]
        <= last_left_bin[:, :, None]
    )
    unique_splits, tests = np.unique(
        feature * n_fine_bins + goes_left.sum(axis=2) - 1, return_inverse=True
    )
    goes_right = np.array(
        [
            np.packbits(block.bins[split // n_fine_bins] > split % n_fine_bins)
            for split in unique_splits.tolist()
        ]
    )

    poisson_table = _poisson_quantiles()
    train_masks = folds != np.arange(len(views))[:, None]
    fold_offsets = folds * n_nodes
    (base_weights,), bootstrap_counts = _pack_weights(
        block.labels, int(poisson_table.max())
    ), np.ones(len(folds), np.uint8)
    weights = base_weights.copy()
    for tree in range(n_trees):
        if multipliers is not None:
            random_bits = np.multiply(
                block.hashes, multipliers[tree], out=weights.view(np.uint64)
            )
            random_bits >>= 48
            bootstrap_counts = pick(poisson_table, random_bits.view(np.int64))
            np.multiply(base_weights, bootstrap_counts, out=weights)
        base_nodes, *other_nodes = route_rows_to_nodes(
            goes_right, tests[tree::n_trees].T, len(folds)
        )
        bins, in_bag = (
            _candidate_feature_bins(tried[tree], block.bins, base_nodes),
            bootstrap_counts > 0,
        )
        fold_sums = _sum_by_bin(
            fold_offsets + base_nodes, bins, weights, len(views) * n_nodes, n_fine_bins
        )
        fold_sums = fold_sums.reshape(
            n_candidates, len(views), n_nodes, n_fine_bins
        ).swapaxes(0, 1)
        sums = fold_sums.sum(axis=0) - fold_sums
        for forest, nodes in enumerate(other_nodes, start=1):
            rows = np.flatnonzero((nodes != base_nodes) & train_masks[forest] & in_bag)
            rerouted_weights = pick(weights, rows)
            nodes = pick(nodes, rows)
            sums[forest] -= _sum_by_bin(
                pick(base_nodes, rows),
                [pick(feature_bins, rows) for feature_bins in bins],
                rerouted_weights,
                n_nodes,
                n_fine_bins,
            )
            sums[forest] += _sum_by_bin(
                nodes,
                _gather_candidate_bins(tried[tree], block.bins, nodes, rows),
                rerouted_weights,
                n_nodes,
                n_fine_bins,
            )
        histograms[tree::n_trees] += _unpack_sums(
            [_merge_bins(sums, bin_maps[:, tried[tree].T], histograms.shape[-1])]
        )


def _merge_bins(sums: np.ndarray, bin_maps: np.ndarray, n_bins: int) -> np.ndarray:
    """Merge fine bins along the last axis. ``bin_maps`` has the shape of ``sums`` and maps each to its coarse bin."""
    n_cells = math.prod(sums.shape[:-1]) * n_bins
    cells = np.arange(0, n_cells, n_bins).reshape(*sums.shape[:-1], 1) + bin_maps
    return np.bincount(cells.ravel(), sums.ravel(), n_cells).reshape(
        *sums.shape[:-1], n_bins
    )


def _pack_weights(labels: np.ndarray, max_bootstrap_count: int) -> np.ndarray:
    """Return counts and labels as a two-row matrix, or packed into a single row if all sums would stay exact."""
    in_range = (
        max_bootstrap_count * len(labels) < LABEL_SCALE
        and max_bootstrap_count * np.abs(labels).sum() < 2**52 / LABEL_SCALE
    )
    is_exact = in_range and (labels == np.rint(labels)).all()
    return np.array(
        [1 + LABEL_SCALE * labels] if is_exact else [np.ones_like(labels), labels]
    )


def _unpack_sums(sums: Sequence[np.ndarray]) -> np.ndarray:
    """Convert aggregated ``_pack_weights`` output to complex (row count, label sum) statistics."""
    if len(sums) == 1:
        label_sums = np.floor(sums[0] / LABEL_SCALE)
        sums = [sums[0] - LABEL_SCALE * label_sums, label_sums]
    return np.stack(sums, axis=-1).view(complex)[..., 0]


def _candidate_feature_bins(
    tried: np.ndarray, bins: np.ndarray, nodes: np.ndarray
) -> list[np.ndarray]:
    """Return a list whose i-th array holds each point's bin for the i-th candidate feature of its node."""
    if len(tried) > MAX_MASKED_NODES:
        return _gather_candidate_bins(tried, bins, nodes, np.arange(len(nodes)))
    node_masks = [(nodes == node).view(np.uint8) for node in range(len(tried))]
    candidate_bins = []
    for features in tried.T.tolist():
        feature_masks: dict[int, np.ndarray] = {}
        for feature, mask in zip(features, node_masks):
            feature_masks[feature] = (
                feature_masks[feature] | mask if feature in feature_masks else mask
            )
        candidate_bins.append(
            reduce(
                operator.ior,
                (bins[feature] * mask for feature, mask in feature_masks.items()),
            )
        )
    return candidate_bins


def _gather_candidate_bins(
    tried: np.ndarray, bins: np.ndarray, nodes: np.ndarray, points: np.ndarray
) -> list[np.ndarray]:
    """Like ``_candidate_feature_bins``, but only for the given ``points``, which are assigned to ``nodes``."""
    nodes = nodes.astype(np.intp)
    return [
        pick(bins, pick(offsets, nodes) + points)
        for offsets in tried.T.astype(np.intp) * bins.shape[1]
    ]


def _sum_by_bin(
    nodes: np.ndarray,
    bins: Sequence[np.ndarray],
    weights: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Sum weights by feature, node and bin. Process two features per pass if points outnumber joint histogram cells."""
    use_pairs = n_nodes * n_bins**2 <= min(len(nodes), 2**16)
    sums = []
    node_offsets = nodes.astype(np.uint16) * n_bins
    for first, *second in itertools.batched(bins, 2 if use_pairs else 1):
        cells = node_offsets + first
        if second:
            joint = np.bincount(
                cells * n_bins + second[0], weights, n_nodes * n_bins**2
            ).reshape(-1, n_bins, n_bins)
            sums += [np.einsum("nab->na", joint), np.einsum("nab->nb", joint)]
        else:
            sums.append(
                np.bincount(cells, weights, n_nodes * n_bins).reshape(-1, n_bins)
            )
    return np.array(sums)


def _poisson_quantiles() -> np.ndarray:
    """Return a lookup table from 16-bit random values to Poisson(1) bootstrap counts."""
    cdf = np.cumsum([1 / (math.e * math.factorial(count)) for count in range(12)])
    return np.searchsorted(cdf, (np.arange(2**16) + 0.5) / 2**16).astype(np.uint8)


def route_rows_to_nodes(
    goes_right: np.ndarray, tests: np.ndarray, n_rows: int
) -> np.ndarray:
    """Return each row's node in the level below the given splits, using bitmaps to route eight rows per byte.

    ``tests`` is a heap of indices into the ``goes_right`` bitmaps. If it has one column per tree, the result has
    one row per tree.
    """
    nodes = np.zeros((*tests.shape[1:], n_rows), np.uint8)
    n_levels = len(tests).bit_length()
    node_bitmaps = np.full((1, math.ceil(n_rows / 8)), 255, np.uint8)
    for depth in range(n_levels):
        right = goes_right[tests[_level_slice(depth)]]
        right &= node_bitmaps
        nodes += nodes
        nodes += np.unpackbits(np.bitwise_or.reduce(right), axis=-1, count=n_rows)
        if depth < n_levels - 1:
            node_bitmaps = np.concatenate(
                [node_bitmaps ^ right, right], axis=1
            ).reshape(2 * len(right), *right.shape[1:])
    return nodes


def _best_splits(histograms_df: DataFrame, shape: tuple[int, int, int]) -> np.ndarray:
    """Find the split with the largest variance reduction per tree and node. ``sides`` holds its child statistics."""
    split_dtype = np.dtype(
        [
            ("choice", np.int64),
            ("last_left_bin", np.int64),
            ("gain", float),
            ("sides", complex, 2),
        ]
    )
    _, n_nodes, n_bins = shape

    def find_tree_splits(partial_histograms: pa.Table) -> pa.Table:
        histogram = np.zeros(math.prod(shape), complex)
        for record in partial_histograms.to_pylist():
            histogram[np.frombuffer(record["cells"], np.int32)] += np.frombuffer(
                record["tallies"], complex
            )
        histogram = histogram.reshape(shape).swapaxes(0, 1)
        left = histogram.cumsum(axis=2)[:, :, :-1].reshape(n_nodes, -1)
        right = histogram[:, :, :0:-1].cumsum(axis=2)[:, :, ::-1].reshape(n_nodes, -1)
        gain = _variance_decrease(left, right)
        # Break near-ties by taking the first split, so the result does not depend on summation order.
        best_index = (gain >= gain.max(axis=1, keepdims=True) * (1 - 1e-9)).argmax(
            axis=1
        )
        best = np.zeros(n_nodes, split_dtype)
        selected = (np.arange(n_nodes), best_index)
        best["choice"], best["last_left_bin"] = np.divmod(best_index, n_bins - 1)
        best["gain"], best["sides"] = gain[selected], np.column_stack(
            [left[selected], right[selected]]
        )
        return pa.table(
            {"tree": partial_histograms["tree"][:1], "splits": [best.tobytes()]}
        )

    splits_table = (
        histograms_df.groupBy("tree")
        .applyInArrow(find_tree_splits, "tree bigint, splits binary")
        .toArrow()
        .sort_by("tree")
    )
    return np.array(
        [
            np.frombuffer(splits, split_dtype)
            for splits in splits_table["splits"].to_pylist()
        ]
    )


def _variance_decrease(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute split gain from child statistics. It is 0 if a child is empty or the means differ only by rounding."""
    left_mean, right_mean = (
        stats.imag / np.maximum(stats.real, 1) for stats in (left, right)
    )
    balance = left.real * right.real / np.maximum(left.real + right.real, 1) ** 2
    means_differ = (balance > 0) & ~np.isclose(
        left_mean, right_mean, rtol=1e-11, atol=0
    )
    return balance * np.where(means_differ, left_mean - right_mean, 0) ** 2


def _heaps_to_nodes(heaps: TreeHeaps, limits: np.ndarray) -> dict[str, np.ndarray]:
    """Flatten the heaps into node arrays ordered by tree, dropping unused slots."""
    parent_slots = np.maximum(np.arange(heaps.gain.shape[1]) - 1, 0) // 2
    exists = heaps.gain[:, parent_slots] > 0
    exists[:, 0] = True
    tree, slot = np.nonzero(exists)
    node_ids = np.cumsum(exists).reshape(exists.shape) - 1
    feature, last_left_bin, gain, stats = (values[exists] for values in heaps)
    child_slots = np.where(gain[:, None] > 0, 2 * slot[:, None] + [1, 2], slot[:, None])
    return {
        "tree": tree,
        "depth": np.log2(slot + 1).astype(np.int64),
        "parent": node_ids[tree, parent_slots[slot]],
        "children": node_ids[tree[:, None], child_slots],
        "feature": feature,
        "threshold": np.where(gain > 0, limits[feature, last_left_bin], np.inf),
        "value": stats.imag / np.maximum(stats.real, 1),
        "n_rows": stats.real.astype(np.int64),
        "gain": gain,
    }
