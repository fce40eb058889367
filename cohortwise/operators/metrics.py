"""Model evaluation metrics, overall or per group. Class labels are 0 and 1, with 1 as the positive class."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.operators.ordering import add_running_totals

# Maps each confusion matrix cell to its (actual, predicted) classes.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}

_ACCURACY = "try_divide(tp + tn, tn + fp + fn + tp) AS accuracy"
_F1_SCORE = "coalesce(try_divide(2 * tp, 2 * tp + fp + fn), 0) AS f1_score"


def classification_summary(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute the confusion matrix, ``n``, accuracy, positive-class F1 and ROC AUC of the predicted classes."""
    cell_exprs = [
        F.expr(f"count_if({label} = {actual} AND {prediction} = {predicted}) AS {cell}")
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    auc_sql = "(try_divide(tp, tp + fn) + try_divide(tn, tn + fp)) / 2 AS label_auc"
    return (
        df.groupBy(*by)
        .agg(*cell_exprs)
        .selectExpr("*", "tn + fp + fn + tp AS n", _ACCURACY, _F1_SCORE, auc_sql)
    )


def confusion_cells(df: DataFrame, label: str, prediction: str) -> DataFrame:
    """Return the confusion matrix as four rows, including zero counts."""
    rows = ", ".join(
        f"{actual}, {predicted}, '{cell}', {cell}"
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    )
    summary = classification_summary(df, label, prediction)
    return summary.selectExpr(
        f"stack({len(CONFUSION_CELLS)}, {rows}) AS ({label}, {prediction}, cell, n)"
    )


def _class_counts_by_score(
    df: DataFrame, label: str, score: str, by: Sequence[str], max_group_rows: int | None
) -> DataFrame:
    """Count ``positives`` and ``negatives`` at each distinct score, above that score and in total."""
    counts = df.groupBy(*by, score).agg(
        F.expr(f"count_if({label} = 1) AS positives"),
        F.expr(f"count_if({label} = 0) AS negatives"),
    )
    return add_running_totals(
        counts, by, [F.desc(score)], ["positives", "negatives"], max_group_rows
    )


def _area_under_curve() -> Column:
    u_statistic = "sum(negatives * (positives_before + positives / 2))"
    return F.expr(
        f"try_divide({u_statistic}, double(sum(positives)) * sum(negatives)) AS auc"
    )


def roc_auc(
    df: DataFrame,
    label: str,
    score: str,
    by: Sequence[str] = (),
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute the exact ROC AUC, counting tied pairs as half. The AUC is null unless both classes are present."""
    return (
        _class_counts_by_score(df, label, score, by, max_group_rows)
        .groupBy(*by)
        .agg(
            F.sum("positives").alias("n_positive"),
            F.sum("negatives").alias("n_negative"),
            _area_under_curve(),
        )
    )


def roc_points(
    df: DataFrame, label: str, score: str, max_rows: int | None = None
) -> DataFrame:
    """Compute true and false positive counts and rates, using each distinct score as an inclusive threshold."""
    return _class_counts_by_score(df, label, score, (), max_rows).selectExpr(
        score,
        "positives_before + positives AS tp",
        "negatives_before + negatives AS fp",
        "try_divide(positives_before + positives, positives_total) AS tpr",
        "try_divide(negatives_before + negatives, negatives_total) AS fpr",
    )


def probability_summary(
    df: DataFrame,
    label: str,
    probability: str,
    by: Sequence[str],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Compute ROC AUC, the confusion matrix, ``n``, accuracy and F1 in one pass, predicting 1 above 0.5."""
    prediction = f"if({probability} > 0.5, 1, 0)"
    count_columns = ["negatives", "positives"]
    cell_exprs = [
        F.expr(
            f"sum(if({prediction} = {predicted}, {count_columns[actual]}, 0)) AS {cell}"
        )
        for cell, (actual, predicted) in CONFUSION_CELLS.items()
    ]
    summary = (
        _class_counts_by_score(df, label, probability, by, max_group_rows)
        .groupBy(*by)
        .agg(*cell_exprs, _area_under_curve())
    )
    return summary.selectExpr(
        *by, "tn + fp + fn + tp AS n", *CONFUSION_CELLS, _ACCURACY, _F1_SCORE, "auc"
    )


def calibration(
    df: DataFrame, label: str, score: str, full_marks: int, n_bins: int = 10
) -> DataFrame:
    """Compare predicted and observed rates in equal-width bins of ``score / full_marks``, including empty bins.

    Integer scores make binning exact: edge values go to the higher bin, and out-of-range values to the outer bins.
    ``gap`` is positive where the predicted probabilities underestimate the observed rate.
    """
    bin_sql = f"int(greatest(0, least({n_bins - 1}, {score} * {n_bins} div {max(full_marks, 1)}))) AS band"
    bin_stats = df.groupBy(F.expr(bin_sql)).agg(
        F.expr("count(*) AS n"),
        F.expr(f"count_if({label} = 1) AS n_positive"),
        F.expr(f"try_divide(avg({score}), {full_marks}) AS mean_probability"),
    )
    bins = df.sparkSession.range(n_bins, numPartitions=1)
    bins = bins.selectExpr(
        "int(id) AS band", f"id / {n_bins} AS lo", f"(id + 1) / {n_bins} AS hi"
    )
    rates = bin_stats.selectExpr(
        "*",
        "n_positive / n AS observed_rate",
        "n_positive / n - mean_probability AS gap",
    )
    return bins.join(rates, "band", "left").fillna(0, ["n", "n_positive"])


def regression_summary(
    df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n``, the label's mean and variance, the mean prediction and residual, ``mse`` and ``r2``."""
    mse = f"avg(({label} - {prediction}) * ({label} - {prediction}))"
    return df.groupBy(*by).agg(
        F.expr("count(*) AS n"),
        F.expr(f"avg({label}) AS mean_{label}"),
        F.expr(f"var_pop({label}) AS {label}_variance"),
        F.expr(f"avg({prediction}) AS mean_prediction"),
        F.expr(f"avg({label} - {prediction}) AS mean_residual"),
        F.expr(f"{mse} AS mse"),
        F.expr(
            f"if(min({label}) < max({label}), 1 - try_divide({mse}, var_pop({label})), NULL) AS r2"
        ),
    )
