"""Large-star/small-star algorithm (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.steps import CheckpointManager


def connected_components(checkpoints: CheckpointManager, edges: DataFrame) -> DataFrame:
    """Map each node of a two-column edge list to the smallest node in its component, as ``(node, root)``.

    Root nodes are omitted. Neighbours are never collected into a list: each pass uses a partially
    aggregated minimum and a join, both of which tolerate skew from a node that has most of the edges.
    """
    src_col, dst_col = edges.columns
    edges = edges.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = checkpoints.write(edges.filter("node != root").distinct())
    while not _is_star_forest(edges):
        for star_fn in (_large_star, _small_star):
            lowest = checkpoints.write(
                edges.groupBy("node").agg(F.min("root").alias("lowest"))
            )
            previous_edges = edges
            edges = checkpoints.write(star_fn(edges, lowest))
            checkpoints.drop(previous_edges, lowest)
    return edges


def _large_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood, including itself."""
    joined_df = edges.join(lowest.withColumnRenamed("node", "root"), "root", "left")
    return joined_df.selectExpr("node", "coalesce(lowest, root) AS root")


def _small_star(edges: DataFrame, lowest: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its smallest neighbour."""
    return (
        edges.join(lowest, "node")
        .selectExpr("if(root = lowest, node, root) AS node", "lowest AS root")
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints_df = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, has_root)"
    )
    return (
        endpoints_df.groupBy("end")
        .agg(F.expr("any(has_root) AND count(*) > 1").alias("open"))
        .filter("open")
        .count()
        == 0
    )
