"""Feature importance and metric reports for a fitted forest."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from cohortwise.models.forest import Forest
from cohortwise.runtime import create_local_df


def importance_ranking(spark: SparkSession, forest: Forest) -> DataFrame:
    """Return one row per feature, ranked from 1 by descending importance with ties broken by name."""
    sorted_importances = sorted(
        forest.importances().items(), key=lambda entry: (-entry[1], entry[0])
    )
    rows = [
        (feature, importance, rank)
        for rank, (feature, importance) in enumerate(sorted_importances, start=1)
    ]
    return create_local_df(spark, rows, "feature string, importance double, rank int")


def model_report(
    forest: Forest,
    summary_df: DataFrame,
    metrics_by_column: Mapping[str, tuple[str, str]],
) -> DataFrame:
    """Return feature importances followed by summary metrics, as rows of ``metric``, ``item`` and ``value``.

    ``metrics_by_column`` maps columns of the single-row ``summary_df`` to the (metric, item) they are reported under.
    """
    values = summary_df.selectExpr(
        *[f"double({column})" for column in metrics_by_column]
    ).first()
    rows = [
        ("importance", feature, importance)
        for feature, importance in forest.importances().items()
    ]
    rows += [
        (metric, item, value)
        for (metric, item), value in zip(metrics_by_column.values(), values)
    ]
    return create_local_df(
        summary_df.sparkSession, rows, "metric string, item string, value double"
    )
