"""Running totals and ranks over groups of any size.

Exact quantiles, ROC curves, fold assignment and ordinal encoding all depend on cumulative sums.
A plain window sorts each group in a single task, and a group here often spans an entire column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import runtime
from cohortwise.operators.reshape import join_group_summary


def add_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    weights: Sequence[str],
    max_group_rows: int | None = None,
    only: str = "true",
) -> DataFrame:
    """Add ``<weight>_before``, the sum over the group's preceding rows, and ``<weight>_total``.

    Input too large for one task is range-partitioned on the sort order, whatever its distribution.
    Each partition is summed independently, then offset by the totals of the preceding partitions. The
    input is counted to choose the strategy, unless ``max_group_rows`` shows that every group is small.

    ``only`` is a SQL predicate on the weights and totals. It must hold for a partition's sums whenever
    it holds for any of its rows, because partitions that fail it are pruned before sorting.
    """
    if max_group_rows is None or max_group_rows > runtime.ROWS_PER_TASK:
        df = runtime.materialise(df)
        n_rows = df.count()
        if n_rows > runtime.ROWS_PER_TASK:
            n_partitions = runtime.choose_task_count(
                df.sparkSession, n_rows, min_rows=1
            )
            return _sum_in_ranges(df, by, order_by, weights, n_partitions, only).filter(
                only
            )
    return _add_window_sums(df, by, order_by, weights).filter(only)


def add_rank(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str | Column],
    max_group_rows: int | None = None,
) -> DataFrame:
    """Add ``rank``, the 1-based row number within each group. ``order_by`` should break all ties."""
    numbered = add_running_totals(
        df.withColumn("_one", F.lit(1)), by, order_by, ["_one"], max_group_rows
    )
    return numbered.withColumn("rank", F.expr("_one_before + 1")).drop(
        "_one", "_one_before", "_one_total"
    )


def _add_window_sums(
    df: DataFrame, by: Sequence[str], order_by: Sequence, weights: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    prefix_sums = {
        f"{weight}_before": F.sum(weight).over(running_window) - F.col(weight)
        for weight in weights
    }
    return df.withColumns(
        prefix_sums
        | {f"{weight}_total": F.sum(weight).over(full_window) for weight in weights}
    )


def _sum_in_ranges(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence,
    weights: Sequence[str],
    n_partitions: int,
    only: str,
) -> DataFrame:
    # Spark picks range boundaries by sampling, so materialise to give both uses the same partitioning.
    partitioned = df.repartitionByRange(n_partitions, *by, *order_by).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = runtime.materialise(partitioned)
    keys = [*by, "_range"]

    subtotals = partitioned.groupBy(keys).agg(
        *[F.sum(weight).alias(weight) for weight in weights]
    )
    offsets = (
        _add_window_sums(subtotals, by, ["_range"], weights).filter(only).drop(*weights)
    )

    window = (
        Window.partitionBy(keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    prefix_sums = {
        f"{weight}_before": F.col(f"{weight}_before")
        + F.sum(weight).over(window)
        - F.col(weight)
        for weight in weights
    }
    return (
        join_group_summary(partitioned, offsets, keys)
        .withColumns(prefix_sums)
        .drop("_range")
    )
