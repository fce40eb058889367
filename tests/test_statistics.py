import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cohortwise.operators import describe, quantiles
from cohortwise.operators.correlation import correlations
from cohortwise.operators.ordering import add_rank, add_running_totals
from cohortwise.runtime import session_settings
from tests.support import assert_rows, frame, get_query_plan


@pytest.fixture
def skewed_values(spark):
    """Skewed data with one dominant group: a third of its rows share a value and the rest are tightly clustered."""
    rng = np.random.default_rng(3)
    large_group = [*(1e9 + rng.random(200) * 1e-3), *[0.0] * 100]
    groups = {
        "large": large_group,
        "single": [7.0],
        "pair": [1.0, 2.0],
        None: [-3.0, 5.0, 5.0, 9.0],
    }
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    return groups, spark.createDataFrame(
        [*rows, ("pair", None)], "name string, value double"
    )


@pytest.mark.parametrize("in_ranges", [False, True])
def test_quantiles_match_numpy(request, skewed_values, in_ranges):
    if in_ranges:
        request.getfixturevalue("small_tasks")
    groups, df = skewed_values
    levels = {"first": 0.0, "low": 0.25, "middle": 0.5, "cap": 0.98, "last": 1.0}
    actual = quantiles.exact_quantiles(
        quantiles.value_counts(df, ["name"]), ["name"], levels
    )
    expected = [
        (name, len(vals), *np.quantile(vals, [0, *levels.values(), 1]).tolist())
        for name, vals in groups.items()
    ]
    assert ("_range" in get_query_plan(actual)) == in_ranges
    assert_rows(actual, expected, tolerance=1e-15)


def test_ungrouped_running_totals_accumulate_across_range_partitions(
    spark, small_tasks
):
    totals = add_running_totals(
        spark.range(100).withColumn("w", F.col("id")), [], [F.desc("id")], ["w"]
    )
    assert_rows(totals, [(n, n, sum(range(n + 1, 100)), 4950) for n in range(100)])


def test_rank_skips_range_partitioning_when_max_group_rows_is_small(spark, small_tasks):
    ranks = add_rank(
        spark.range(100).selectExpr("id % 10 AS digit", "id"),
        ["digit"],
        ["id"],
        max_group_rows=10,
    )
    assert "_range" not in get_query_plan(ranks)
    assert_rows(ranks, [(n % 10, n, n // 10 + 1) for n in range(100)])


def test_whiskers_end_at_observed_values_but_never_inside_iqr(spark):
    groups = {"outlier": [1, 2, 3, 4, 100], "hollow": [0, 100, 100, 100], "single": [5]}
    rows = [(name, float(value)) for name, values in groups.items() for value in values]
    counts = quantiles.value_counts(
        spark.createDataFrame(rows, "name string, value double"), ["name"]
    )
    assert_rows(
        quantiles.box_statistics(counts, ["name"]),
        [
            ("outlier", 5, 2.0, 3.0, 4.0, 1.0, 4.0, 1),
            ("hollow", 4, 75.0, 100.0, 100.0, 75.0, 100.0, 1),
            ("single", 1, 5.0, 5.0, 5.0, 5.0, 5.0, 0),
        ],
    )


def test_histograms_match_numpy_at_bin_edges(spark):
    pdf = pd.DataFrame(
        {
            "tenths": np.arange(11) / 10,
            "constant": 3.0,
            "sparse": [0, 1, 5, 10, *[None] * 7],
            "empty": np.nan,
        }
    )
    expected = []
    for name in ["tenths", "constant", "sparse"]:
        counts, edges = (
            array.tolist() for array in np.histogram(pdf[name].dropna(), 10)
        )
        expected += [
            (name, index, edges[index], edges[index + 1], counts[index])
            for index in range(10)
        ]
    df = spark.createDataFrame(pdf).replace(float("nan"), None)
    assert_rows(describe.histograms(df, df.columns), expected, tolerance=0)


@pytest.mark.parametrize("with_gaps", [False, True])
def test_correlations_match_pandas_across_partitions_and_batches(spark, with_gaps):
    rng = np.random.default_rng(5)
    base = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "a": base,
            "b": base + rng.normal(size=300),
            "far": 1e6 - base,
            "constant": 0.1,
        }
    )
    if with_gaps:
        pdf = pdf.mask(rng.random(pdf.shape) < 0.3).assign(empty=np.nan)
        pdf["constant_beside_a"] = np.where(pdf.a.notna(), 0.3, base)
    df = spark.createDataFrame(pdf).replace(float("nan"), None).repartition(5)
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 17}):
        actual = frame(correlations(df, df.columns), ["x", "y"])

    assert len(actual) == len(pdf.columns) ** 2
    for (x, y), row in actual.iterrows():
        non_null = pdf[pdf[x].notna() & pdf[y].notna()]
        has_variance = non_null[x].nunique() > 1 and non_null[y].nunique() > 1
        assert row.n == len(non_null)
        assert row.r == pytest.approx(
            non_null[x].corr(non_null[y]) if has_variance else np.nan,
            abs=1e-9,
            nan_ok=True,
        )


@pytest.mark.parametrize("sql_width", [0, 8], ids=["numpy", "sql"])
def test_infinite_value_yields_null_correlation(spark, monkeypatch, sql_width):
    monkeypatch.setattr("cohortwise.operators.correlation.MAX_SQL_WIDTH", sql_width)
    df = spark.range(9).selectExpr("id AS a", "if(id = 4, double('inf'), -id) AS b")
    actual = correlations(df, ["a", "b"]).where("x <= y").select("x", "y", "r")
    assert_rows(actual, [("a", "a", 1.0), ("a", "b", None), ("b", "b", None)])
