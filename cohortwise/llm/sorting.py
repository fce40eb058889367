"""Partitioned and batched scans over sorted rows, so that a table never has to fit in a single task."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise import runtime
from cohortwise.llm.arrays import mark_group_starts
from cohortwise.llm.steps import CheckpointManager


def running_sums(
    checkpoints: CheckpointManager,
    df: DataFrame,
    order_by: Sequence[str],
    columns: Sequence[str],
) -> DataFrame:
    """Replace ``columns`` with their inclusive cumulative sums. The first ``order_by`` column must not be null."""
    input_df = checkpoints.write(df)
    n_partitions = runtime.choose_task_count(
        checkpoints.spark, input_df.count(), min_rows=1
    )
    # Spark samples the range boundaries, so checkpoint the partition ids to keep them consistent across both uses.
    partitioned = checkpoints.write(
        input_df.repartitionByRange(n_partitions, *order_by).withColumn(
            "range", F.spark_partition_id()
        )
    )
    checkpoints.drop(input_df)

    preceding_window = Window.orderBy("range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    totals = partitioned.groupBy("range").agg(
        *[F.sum(name).alias(name) for name in columns]
    )
    preceding_totals = totals.select(
        "range", *[F.sum(name).over(preceding_window).alias(name) for name in columns]
    )

    # Each partition gets an extra row with the totals of all preceding partitions. Its null sort keys place it first.
    running_window = (
        Window.partitionBy("range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    summed = partitioned.unionByName(preceding_totals, allowMissingColumns=True)
    summed = summed.withColumns(
        {name: F.sum(name).over(running_window) for name in columns}
    )
    return summed.filter(F.col(order_by[0]).isNotNull()).drop("range")


def align_batches_to_groups(
    batches: Iterable[pa.RecordBatch], keys: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Adjust batch boundaries so that no group is split across batches. Rows with equal keys must be adjacent."""
    pending: list[pa.RecordBatch] = []
    for batch in batches:
        last_group_start = np.flatnonzero(
            mark_group_starts(*[batch[key].to_numpy() for key in keys])
        )[-1]
        if last_group_start > 0 or (
            pending and any(pending[0][key][0] != batch[key][0] for key in keys)
        ):
            yield pa.concat_batches([*pending, batch[:last_group_start]])
            pending = []
        pending.append(batch[last_group_start:])
    if pending:
        yield pa.concat_batches(pending)
