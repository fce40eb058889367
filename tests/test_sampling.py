import math

import pandas as pd
import pytest

from cohortwise.operators import sampling
from cohortwise.plans import outcomes
from cohortwise.plans.cleaning_sql import FEATURE_MATRIX
from cohortwise.schemas import ENROLMENT_KEY
from tests.support import (
    assert_rows,
    frame,
    get_query_plan,
    run_sql,
    make_result_fixture,
)

SAMPLERS = {
    "split": lambda df, seed: sampling.with_split(df, ["id"], seed=seed),
    "random folds": lambda df, seed: sampling.with_random_folds(df, ["id"], seed=seed),
    "stratified folds": lambda df, seed: sampling.with_stratified_folds(
        df, ["id"], "label", seed=seed
    ),
    "sample": lambda df, seed: sampling.uniform_sample(df, ["id"], 50, seed),
}


@pytest.fixture
def rows(spark):
    return spark.range(203).selectExpr("id", "int(id < 3) AS label")


@pytest.mark.parametrize("draw", SAMPLERS.values(), ids=SAMPLERS)
def test_sampling_depends_on_seed_but_not_partitioning(rows, draw):
    baseline = draw(rows, 1).collect()
    assert_rows(draw(rows.repartition(7), 1), baseline)
    assert sorted(draw(rows, 2).collect()) != sorted(baseline)


def test_stratified_folds_are_unchanged_when_label_spans_partitions(request, rows):
    single_task_folds = sampling.with_stratified_folds(rows, ["id"], "label").collect()
    request.getfixturevalue("small_tasks")
    assert_rows(
        sampling.with_stratified_folds(rows, ["id"], "label"), single_task_folds
    )


def test_uniform_sample_avoids_global_sort(rows):
    assert "TakeOrderedAndProject" in get_query_plan(
        sampling.uniform_sample(rows, ["id"], 50)
    )


@make_result_fixture(outcomes.train_test_split, "medium", "awkward", "empty")
def test_split_holds_out_about_20_percent_of_each_group(job, source, result, sources):
    actual = frame(result, ENROLMENT_KEY)
    matrix = frame(run_sql(FEATURE_MATRIX, sources[source]), ENROLMENT_KEY)
    assert actual.dv.equals(matrix.dv)
    for _, group in [
        ("all", actual),
        *actual.groupby("dv"),
        *actual.groupby("code_module"),
    ]:
        assert abs((group.split == "test").sum() - 0.2 * len(group)) <= 2 * math.sqrt(
            len(group)
        )


@make_result_fixture(outcomes.stratified_folds, "medium", "five", "empty")
def test_fold_sizes_differ_by_at_most_one_per_label(job, source, result, sources):
    actual = frame(result, ENROLMENT_KEY)
    matrix = frame(run_sql(FEATURE_MATRIX, sources[source]), ENROLMENT_KEY)
    assert actual.dv.equals(matrix.dv)
    for _, folds in actual.groupby("dv").fold:
        sizes = [(folds == fold).sum() for fold in range(5)]
        assert sum(sizes) == len(folds) and max(sizes) - min(sizes) <= 1


@make_result_fixture(outcomes.fixed_size_sample, "medium", "awkward")
def test_fixed_size_sample_preserves_row_values_and_class_balance(
    job, source, result, sources
):
    actual = frame(result, ENROLMENT_KEY)
    matrix = frame(run_sql(FEATURE_MATRIX, sources[source]), ENROLMENT_KEY)
    assert len(actual) == min(1500, len(matrix))
    pd.testing.assert_frame_equal(actual, matrix.loc[actual.index])
    assert actual.dv.mean() == pytest.approx(matrix.dv.mean(), abs=0.06)
