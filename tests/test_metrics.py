import numpy as np
import pandas as pd
import pytest

from cohortwise.operators import metrics
from tests.support import assert_rows, frame, pairwise_auc


def test_classification_metrics_for_known_confusion_matrix(spark):
    counts_df = spark.createDataFrame(
        [(0, 0, 2535), (0, 1, 380), (1, 0, 612), (1, 1, 2108)],
        "y int, guess int, n int",
    )
    predictions_df = counts_df.selectExpr("y", "guess", "explode(sequence(1, n))")
    summary = metrics.classification_summary(predictions_df, "y", "guess").select(
        "accuracy", "f1_score", "label_auc"
    )
    assert_rows(summary, [(4643 / 5635, 0.8095238095238095, 0.8223198970840478)])


def test_missing_class_yields_zero_counts_and_null_auc(spark):
    df = spark.createDataFrame([(0, 0), (0, 0)], "y int, guess int")
    expected_cells = [
        (0, 0, "tn", 2),
        (0, 1, "fp", 0),
        (1, 0, "fn", 0),
        (1, 1, "tp", 0),
    ]
    assert_rows(metrics.confusion_cells(df, "y", "guess"), expected_cells)
    assert_rows(
        metrics.classification_summary(df, "y", "guess").select(
            "f1_score", "label_auc"
        ),
        [(0.0, None)],
    )
    assert_rows(metrics.roc_auc(df, "y", "guess"), [(0, 2, None)])
    assert_rows(metrics.roc_points(df, "y", "guess"), [(0, 0, 2, None, 1.0)])


def test_auc_and_roc_curve_are_exact_across_partitions(spark, small_tasks):
    rng = np.random.default_rng(2)
    pdf = pd.DataFrame(
        {"part": rng.choice(["a", "a", "b"], 400), "score": rng.random(400).round(2)}
    )
    pdf.loc[:130, "score"] = 0.5
    pdf["y"] = (rng.random(400) < pdf.score).astype(int)
    df = spark.createDataFrame(pdf)

    actual = frame(metrics.probability_summary(df, "y", "score", ["part"]), ["part"])
    for part, group in pdf.groupby("part"):
        assert actual.auc[part] == pytest.approx(pairwise_auc(group.y, group.score))
        assert actual.accuracy[part] == pytest.approx(
            ((group.score > 0.5) == group.y).mean()
        )

    labels_by_threshold = {
        float(threshold): pdf.y[pdf.score >= threshold] for threshold in pdf.score
    }
    expected = [
        (threshold, int(y.sum()), int((1 - y).sum()))
        for threshold, y in labels_by_threshold.items()
    ]
    assert_rows(
        metrics.roc_points(df, "y", "score").select("score", "tp", "fp"), expected
    )


def test_r2_can_be_negative_and_is_null_for_constant_labels(spark):
    rows = [
        ("poor", 1.0, 5.0),
        ("poor", 3.0, 1.0),
        ("flat", 0.1, 1.1),
        ("flat", 0.1, 1.1),
        ("flat", 0.1, 1.1),
    ]
    df = spark.createDataFrame(rows, "part string, y double, guess double")
    summary = metrics.regression_summary(df, "y", "guess", ["part"]).select(
        "part", "mse", "r2"
    )
    assert_rows(summary, [("poor", 10.0, -9.0), ("flat", 1.0, None)])


def test_calibration_bins_are_left_closed_and_clamp_out_of_range_scores(spark):
    df = spark.createDataFrame(
        [(0, -30), (0, 899), (1, 900), (1, 3_000), (0, 3_300)], "y int, points bigint"
    )
    bins_df = metrics.calibration(df, "y", "points", full_marks=3_000)
    expected = [(0, 1, 0.01), (2, 1, -899 / 3_000), (3, 1, 0.7), (9, 2, -0.55)]
    assert_rows(
        bins_df.select("band", "n", "gap"),
        expected + [(band, 0, None) for band in (1, 4, 5, 6, 7, 8)],
    )
