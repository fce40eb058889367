import itertools
import math

import numpy as np
import pandas as pd
import pytest

from cohortwise.functions.vectors import input_columns
from cohortwise.models import leaves, shapley
from cohortwise.models.leaves import StoredForest
from cohortwise.plans import risk
from cohortwise.plans.risk_sql import SHAPLEY_VALUES
from cohortwise.schemas import ENROLMENT_KEY
from tests.support import (
    assert_rows,
    frame,
    get_query_plan,
    run_sql,
    make_result_fixture,
    get_schema_ddl,
)

FEATURES = ["a", "b", "c", "d", "constant", "unused"]


def make_random_leaves(rng: np.random.Generator) -> list[tuple]:
    def make_bound(feature):
        return str(feature), rng.choice([None, 0.0, 1.0]), rng.choice([None, 1.0, 2.0])

    bounds = [
        [make_bound(feature) for feature in rng.choice(FEATURES[:-1], size % 7)]
        for size in range(21)
    ]
    bounds.append([(feature, 0.0, None) for feature in FEATURES[:-1]])
    return [
        (leaf_id, leaf_id % 3, leaf_bounds, int(rng.integers(1000)))
        for leaf_id, leaf_bounds in enumerate(bounds)
    ]


def predict_probabilities(leaf_rows: list[tuple], rows: np.ndarray) -> np.ndarray:
    total = np.zeros(len(rows))
    for _, _, bounds, permille in leaf_rows:
        in_leaf = np.ones(len(rows), bool)
        for feature, lower, upper in bounds:
            values = rows[:, FEATURES.index(feature)]
            in_leaf &= (lower is None or values > lower) & (
                upper is None or values <= upper
            )
        total += in_leaf * permille
    return total / 3000


def brute_force_shapley_values(
    leaf_rows: list[tuple], row: np.ndarray, background: np.ndarray
) -> list[float]:
    """Compute exact Shapley values by evaluating every feature coalition."""
    n = len(FEATURES)
    coalitions = list(itertools.product([False, True], repeat=n))
    payoffs = {
        mask: predict_probabilities(leaf_rows, np.where(mask, row, background)).mean()
        for mask in coalitions
    }
    return [
        sum(
            (payoffs[(*mask[:j], True, *mask[j + 1 :])] - payoffs[mask])
            / (n * math.comb(n - 1, sum(mask)))
            for mask in coalitions
            if not mask[j]
        )
        for j in range(n)
    ]


@pytest.mark.parametrize("sharded", [False, True])
def test_shap_values_match_brute_force(spark, monkeypatch, sharded):
    if sharded:
        monkeypatch.setattr(leaves, "LEAVES_PER_FETCH", 15)
        monkeypatch.setattr(leaves, "CELLS_PER_SHARD", 50)
    rng = np.random.default_rng(4)
    leaf_rows = make_random_leaves(rng)
    matrix = rng.integers(0, 4, (30, len(FEATURES))).astype(float)
    matrix[:, FEATURES.index("constant")] = 1.0
    df = spark.createDataFrame(
        pd.DataFrame(matrix, columns=input_columns(FEATURES)).reset_index(names="id")
    )
    forest = StoredForest(
        spark.createDataFrame(leaf_rows, get_schema_ddl("forest_leaves")), FEATURES
    )
    assert (len(list(forest.shards())) > 2) == sharded

    scored = forest.score(df.where("id < 8"))
    background = df.where("id >= 5")
    actual = frame(
        shapley.explain(
            scored,
            background,
            FEATURES,
            forest.probability_shards(),
            ["id"],
            ["probability"],
        )
    )
    assert actual.base_value.to_numpy() == pytest.approx(
        predict_probabilities(leaf_rows, matrix[5:]).mean()
    )
    assert actual.probability.to_numpy() == pytest.approx(
        predict_probabilities(leaf_rows, matrix[actual.id])
    )
    shap_values = actual.pivot(index="id", columns="feature", values="shap")[FEATURES]
    expected = [
        brute_force_shapley_values(leaf_rows, row, matrix[5:]) for row in matrix[:8]
    ]
    assert shap_values.to_numpy() == pytest.approx(np.array(expected), abs=1e-13)
    assert not shap_values[["constant", "unused"]].any(axis=None)


def test_single_leaf_matches_hand_computed_values(spark):
    leaf = spark.createDataFrame(
        [(1, 1, [("a", 0.5, None), ("b", 0.5, None)], 1000)],
        get_schema_ddl("forest_leaves"),
    )
    df = spark.createDataFrame(
        [(0, 1.0, 1.0), (1, 0.0, 0.0), (2, 1.0, 0.0)], "id int, x_a double, x_b double"
    )
    shards = StoredForest(leaf, ["a", "b"]).probability_shards()
    shap_values = shapley.explain(
        df.where("id = 0"), df.where("id > 0"), ["a", "b"], shards, ["id"]
    )
    assert_rows(shap_values, [(0, "a", 1.0, 0.25, 0.0), (0, "b", 1.0, 0.75, 0.0)])
    expected_steps = [
        (0, "a", 1, 1.0, -0.25, 1.0, 0.75),
        (0, "b", 2, 1.0, -0.75, 0.75, 0.0),
    ]
    assert_rows(shapley.waterfall(shap_values, ["id"]), expected_steps)


def test_shap_plan_has_one_udf_pass_and_no_background_join(spark, sources):
    plan = get_query_plan(risk.shap_values(spark, sources["small"]))
    assert plan.count("ArrowEvalPython") == 1 and "Join" not in plan


@make_result_fixture(risk.approx_shap_values, "medium", "awkward")
def test_sampled_background_approximates_exact_shap_values(
    job, source, result, sources
):
    key = [*ENROLMENT_KEY, "feature"]
    actual = frame(result, key)
    exact = frame(run_sql(SHAPLEY_VALUES, sources[source]), key)
    is_sampled = len(exact.groupby(ENROLMENT_KEY)) > 1500
    tolerance = (
        1e-4 + 0.15 * exact.shap.abs().groupby("feature").transform("max")
        if is_sampled
        else 1e-9
    )
    assert ((actual.shap - exact.shap).abs() <= tolerance).all()
    total = actual.base_value + actual.shap.groupby(ENROLMENT_KEY).transform("sum")
    assert total.to_numpy() == pytest.approx(actual.probability.to_numpy(), abs=1e-12)
