"""Tests for histogram-based forest training on large inputs, with the size threshold lowered to a few hundred rows."""

from dataclasses import replace
from functools import partial
from unittest.mock import Mock

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions.vectors import input_columns
from cohortwise.models import histograms, tuning
from cohortwise.models.forest import (
    FOREST_SEED,
    Forest,
    ForestSettings,
    TrainingSpec,
    fit_forest,
    fit_forests,
)
from cohortwise.runtime import run_concurrently
from tests.support import frame

PROBLEM = TrainingSpec(["id"], ["signal", "mostly_zero", "steps", "constant"], "y")
INPUTS = input_columns(PROBLEM.features)
RANDOMISED_SETTINGS = ForestSettings(max_depth=4, min_split_rows=2, n_trees=12)
DETERMINISTIC_SETTINGS = ForestSettings(
    bootstrap=False, max_depth=4, feature_subset="all", min_split_rows=30, n_trees=1
)


@pytest.fixture(scope="module")
def rows() -> pd.DataFrame:
    rng, n = np.random.default_rng(5), 901
    columns = [
        rng.normal(size=n),
        rng.normal(size=n).clip(0),
        rng.integers(0, 3, n) * 1.0,
        1.0,
    ]
    pdf = pd.DataFrame(dict(zip(INPUTS, columns)))
    return pdf.assign(id=range(n), y=pdf.sum(axis=1) + rng.normal(size=n) / 2)


def predictions(forest: Forest, pdf: pd.DataFrame) -> np.ndarray:
    return forest.predict(pdf[INPUTS].to_numpy(), [forest.settings])[:, 0]


def test_deterministic_tree_matches_mllib(spark, rows, request):
    df = spark.createDataFrame(rows)
    expected = fit_forest(df, PROBLEM, DETERMINISTIC_SETTINGS)
    request.getfixturevalue("many_rows")
    actual = fit_forest(df, PROBLEM, DETERMINISTIC_SETTINGS)
    assert predictions(actual, rows) == pytest.approx(predictions(expected, rows))
    assert actual.importances() == pytest.approx(expected.importances())
    assert sorted(actual.threshold) == sorted(expected.threshold) and sorted(
        actual.n_rows
    ) == sorted(expected.n_rows)


def test_leaf_counts_and_means_match_rows_within_leaf_bounds(spark, rows, many_rows):
    forest = fit_forest(
        spark.createDataFrame(rows),
        PROBLEM,
        replace(RANDOMISED_SETTINGS, bootstrap=False, max_depth=9),
    )
    leaves = forest.leaves()
    matrix = rows[INPUTS].to_numpy()[:, None]
    is_leaf = np.isinf(forest.threshold)
    in_leaf = ((matrix > leaves.above) & (matrix <= leaves.at_most)).all(axis=2)
    assert (
        forest.depth.max() == 9
        and (in_leaf.sum(axis=1) == RANDOMISED_SETTINGS.n_trees).all()
    )
    assert np.array_equal(forest.n_rows[is_leaf], in_leaf.sum(axis=0))
    assert forest.value[is_leaf] == pytest.approx(
        rows.y.to_numpy() @ in_leaf / in_leaf.sum(axis=0)
    )


def test_forest_is_independent_of_partitioning_and_batch_sizes(
    spark, rows, many_rows, monkeypatch
):
    expected = fit_forest(spark.createDataFrame(rows), PROBLEM, RANDOMISED_SETTINGS)
    for name, size in {
        "MIN_ROWS_PER_TASK": 100,
        "MAX_TALLIES": 4_000,
        "CACHED_ROWS": 50,
        "TREES_PER_SWEEP": 3,
    }.items():
        monkeypatch.setattr(f"cohortwise.models.histograms.{name}", size)
    actual = fit_forest(
        spark.createDataFrame(rows[::-1]).repartition(5), PROBLEM, RANDOMISED_SETTINGS
    )
    assert np.array_equal(actual.threshold, expected.threshold) and np.array_equal(
        actual.n_rows, expected.n_rows
    )
    assert actual.value == pytest.approx(expected.value, rel=1e-12)


def test_each_tree_samples_rows_and_features_independently(spark, rows, many_rows):
    stump_settings = ForestSettings(max_depth=1, feature_subset="third", n_trees=600)
    forest = fit_forest(spark.createDataFrame(rows), PROBLEM, stump_settings)
    sample_sizes = forest.n_rows[forest.depth == 0]
    assert sample_sizes.mean() == pytest.approx(
        len(rows), rel=0.01
    ) and sample_sizes.var() == pytest.approx(len(rows), rel=0.2)
    assert np.bincount(forest.feature[forest.gain > 0]) == pytest.approx(
        [150] * 3, abs=40
    )


@pytest.mark.parametrize(("label", "max_depth"), [("0.1", 4), ("y", 0)])
def test_predicts_mean_for_constant_labels_or_zero_depth(
    spark, rows, many_rows, label, max_depth
):
    pdf = rows.eval(f"y = {label}")
    forest = fit_forest(
        spark.createDataFrame(pdf),
        PROBLEM,
        replace(DETERMINISTIC_SETTINGS, max_depth=max_depth),
    )
    assert forest.value == pytest.approx([pdf.y.mean()])


@pytest.mark.parametrize("max_bins", [32, 200])
def test_out_of_fold_bins_once_and_matches_separate_fits(
    spark, rows, binnings, monkeypatch, max_bins
):
    monkeypatch.setattr("cohortwise.runtime.ROWS_PER_TASK", 900)
    rows = rows.assign(fold=rows.id % 2)
    settings = replace(RANDOMISED_SETTINGS, max_depth=2, max_bins=max_bins)
    df = spark.createDataFrame(rows).coalesce(2)
    actual = (
        frame(tuning.out_of_fold(df, PROBLEM, [settings], 2), ["id"])
        .predictions.str[0]
        .to_numpy()
    )
    assert len(binnings) == 1
    for fold, held_out in rows.groupby("fold"):
        fold_forest = fit_forest(df.where(f"fold != {fold}"), PROBLEM, settings)
        assert actual[held_out.id] == pytest.approx(
            predictions(fold_forest, held_out), rel=1e-12
        )


def get_training_set_sizes(pdf: pd.DataFrame, n_folds: int) -> dict[str, int]:
    return {f"fold != {fold}": int((pdf.fold != fold).sum()) for fold in range(n_folds)}


def test_histogram_aggregation_is_shared_across_folds(
    spark, rows, many_rows, monkeypatch
):
    rows_aggregated = spark.sparkContext.accumulator(0)
    sum_by_bin = histograms._sum_by_bin

    def sum_by_bin_spy(nodes, *args):
        rows_aggregated.add(len(nodes))
        return sum_by_bin(nodes, *args)

    monkeypatch.setattr(histograms, "_sum_by_bin", sum_by_bin_spy)
    rows = rows.assign(fold=rows.id % 5, y=(rows.y > 2) * 1)
    settings = replace(RANDOMISED_SETTINGS, max_depth=2)
    fit_forests(
        spark.createDataFrame(rows).coalesce(8),
        PROBLEM,
        get_training_set_sizes(rows, 5),
        [settings],
        at_once=5,
    )
    assert (
        1
        <= rows_aggregated.value / (len(rows) * settings.n_trees * settings.max_depth)
        < 1.5
    )


@pytest.mark.parametrize(
    ("change", "settings"),
    [
        ("y = (y > 2) * 1", RANDOMISED_SETTINGS),
        (
            "y = y // 1 - 3",
            replace(
                RANDOMISED_SETTINGS,
                bootstrap=False,
                max_depth=6,
                max_bins=200,
                n_trees=3,
            ),
        ),
        ("y = y / 3", replace(RANDOMISED_SETTINGS, max_depth=2, n_trees=1)),
        (
            "y = y // 1\nfold = id % 9",
            replace(RANDOMISED_SETTINGS, max_depth=2, n_trees=1),
        ),
    ],
    ids=["classes", "wide_levels", "fractions", "rows_outside_the_folds"],
)
def test_jointly_fitted_folds_match_separate_fits(
    spark, rows, many_rows, change, settings
):
    rows = rows.assign(fold=rows.id % 4).eval(change)
    df = spark.createDataFrame(rows).coalesce(2)
    subsets = get_training_set_sizes(rows, 4)
    joint_fits = fit_forests(df, PROBLEM, subsets, [settings], at_once=4)
    separate_fits = run_concurrently(
        spark,
        [
            partial(fit_forest, df.where(predicate), PROBLEM, settings)
            for predicate in subsets
        ],
    )
    for actual, expected in zip(joint_fits, separate_fits, strict=True):
        assert np.array_equal(actual.feature, expected.feature) and np.array_equal(
            actual.threshold, expected.threshold
        )
        assert np.array_equal(
            actual.n_rows, expected.n_rows
        ) and actual.value == pytest.approx(expected.value, rel=1e-12)


def test_duplicate_feature_rows_are_grouped_but_bootstrapped_independently(
    spark, rows, many_rows
):
    order, is_first = histograms._group_duplicate_rows(
        np.array([[1, 2, 1, 1, 2], [0, 0, 0, 3, 0]], np.uint8)
    )
    assert order.tolist() == [0, 2, 1, 4, 3] and is_first.tolist() == [
        True,
        False,
        True,
        False,
        True,
    ]
    df = spark.createDataFrame(rows.round(dict.fromkeys(INPUTS, 0))).coalesce(2)
    forest = fit_forest(
        df, PROBLEM, replace(RANDOMISED_SETTINGS, max_depth=2, n_trees=1)
    )
    hashed_pdf = df.selectExpr("*", "xxhash64(id) AS hash").toPandas()
    multiplier = (
        np.random.default_rng([FOREST_SEED, 0]).integers(2**64, dtype=np.uint64) | 1
    )
    weights = histograms._poisson_quantiles()[
        hashed_pdf.hash.to_numpy().view(np.uint64) * multiplier >> 48
    ].astype(int)
    leaves = forest.leaves()
    matrix = hashed_pdf[INPUTS].to_numpy()[:, None]
    in_leaf = ((matrix > leaves.above) & (matrix <= leaves.at_most)).all(axis=2)
    assert np.array_equal(forest.n_rows[np.isinf(forest.threshold)], weights @ in_leaf)
    assert leaves.value == pytest.approx(
        weights * hashed_pdf.y.to_numpy() @ in_leaf / (weights @ in_leaf)
    )


@pytest.mark.parametrize("depth", [0, 2, 5])
@pytest.mark.parametrize(
    ("values", "n_sums"),
    [([0, 1], 1), ([-70, 3, 100], 1), ([0.1, 2.5], 2), ([1, 2**33], 2)],
)
def test_histograms_are_exact_and_small_integer_labels_need_fewer_passes(
    monkeypatch, depth, values, n_sums
):
    rng = np.random.default_rng(depth)
    n = 3_000
    n_bins = 8
    bins = rng.integers(n_bins, size=(6, n), dtype=np.uint8)
    labels = rng.choice(values, n).astype(float)
    block = histograms.BinnedBlock(
        bins, np.arange(n), labels, rng.integers(2**64, size=n, dtype=np.uint64)
    )
    feature, last_left_bin = rng.integers(6, size=(2, 2**depth - 1))
    candidate_features = rng.random((2**depth, 6)).argsort()[:, :3]
    nodes = np.zeros(n, int)
    for _ in range(depth):
        nodes = (
            2 * nodes + 1 + (bins[feature[nodes], block.points] > last_left_bin[nodes])
        )
    nodes = nodes - len(feature)
    expected = np.zeros((3, 2**depth, n_bins), complex)
    weighted_stats = histograms._poisson_quantiles()[block.hashes >> 48] * (
        1 + 1j * labels
    )
    for histogram, features in zip(expected, candidate_features[nodes].T):
        np.add.at(histogram, (nodes, bins[features, block.points]), weighted_stats)

    actual = np.zeros_like(expected)
    splits = feature * histograms.MAX_BINS + last_left_bin
    monkeypatch.setattr(np, "bincount", Mock(wraps=np.bincount))
    histograms._accumulate_block(
        actual[None],
        block,
        splits[None],
        candidate_features[None],
        np.ones(1, np.uint64),
    )
    assert actual == pytest.approx(expected, rel=1e-13) and np.array_equal(
        actual.real, expected.real
    )
    assert np.bincount.call_count == 2 * n_sums
