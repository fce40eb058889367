"""Cluster similar items using blocking keys, without materializing all pairs in a cluster.

Items that share a key are candidate pairs. A key's leader is its smallest item, and keys with the same leader are
merged into a *block*, so near-duplicates that share many keys end up in only a few blocks. A large block is
partitioned into slices, and each pair of slices forms a *tile* for one task. A candidate pair is compared only in its
first shared block to avoid double counting. Each tile emits only link counts and a spanning forest.

The number of tiles is quadratic in the block size, so items in a large block are first compared with its leader.
Those close to it form a *core*. By the triangle inequality, all core members are linked, so their links are counted
without pairwise comparison and a dense cluster of near-duplicates is processed in linear time.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import mark_group_starts, lengths_to_row_indices
from cohortwise.llm.components import connected_components
from cohortwise.llm.steps import CheckpointManager

# Approximate limits on the number of items and payload values per slice.
SLICE_ITEMS = 768
VALUES_PER_SLICE = 500_000
TILE_KEYS = ["block", "low_slice", "high_slice"]

# Takes two payload arrays and a boolean matrix of candidate pairs. Returns a boolean matrix of matching pairs.
CompareFn = Callable[[pa.Array, pa.Array, np.ndarray], np.ndarray]


def similarity_groups(
    checkpoints: CheckpointManager,
    items: DataFrame,
    keys: DataFrame,
    are_linked: CompareFn,
    are_close: CompareFn,
) -> DataFrame:
    """Cluster ``items (node, first_id, copies, payload)`` by comparing those that share ``keys (node, key)``.

    Each item represents ``copies`` duplicate rows whose minimum id is ``first_id``. Returns one row per linked
    item: ``node``, ``n_linked`` (the total row count of the other items linked to it), ``component_id`` (the
    minimum id in its cluster) and ``leads`` (whether it is the cluster's single representative).

    Link counts are correct if ``are_linked`` holds for any two items that satisfy ``are_close`` with the same
    third item. Clusters are correct as long as ``are_close`` implies ``are_linked``.
    """
    members = _with_blocks(checkpoints, items, keys)
    large_blocks = (
        members.selectExpr("explode(blocks) AS block", "load")
        .groupBy("block")
        .agg(F.sum("load").alias("total"))
    )
    large_blocks = checkpoints.write(
        large_blocks.filter("total > 1").selectExpr("block", "ceil(total) AS n_slices")
    )
    if large_blocks.isEmpty():
        links = _compare_tiles(
            _assign_tiles(checkpoints, members.selectExpr("*", "bigint(NULL) AS core")),
            are_linked,
        )
    else:
        cores = checkpoints.write(_find_cores(members, large_blocks, are_close))
        core_sizes = cores.groupBy("core").agg(F.sum("copies").alias("n_rows"))
        core_links = cores.join(checkpoints.write(core_sizes), "core").selectExpr(
            "node", "core", "n_rows - copies"
        )
        links = _compare_tiles(
            _assign_tiles(
                checkpoints, members.join(cores.drop("copies"), "node", "left")
            ),
            are_linked,
        ).union(core_links)
    links = checkpoints.write(links)
    roots = connected_components(checkpoints, links.select("node", "neighbour"))

    linked_items = links.groupBy("node").agg(F.sum("n_linked").alias("n_linked"))
    linked_items = linked_items.join(items.select("node", "first_id"), "node").join(
        roots, "node", "left"
    )
    linked_items = checkpoints.write(
        linked_items.withColumn("root", F.coalesce("root", "node"))
    )
    representatives = linked_items.groupBy("root").agg(
        F.expr("min(struct(isnull(first_id), first_id, node)) AS head")
    )
    output_columns = [
        "node",
        "n_linked",
        "head.first_id AS component_id",
        "head.node = node AS leads",
    ]
    return linked_items.join(checkpoints.write(representatives), "root").selectExpr(
        *output_columns
    )


def with_groups(items: DataFrame, groups: DataFrame) -> DataFrame:
    """Add ``n_links`` (including the item's own duplicates), ``component_id`` and ``leads`` to every item."""
    output_columns = {
        "n_links": F.expr("copies - 1 + coalesce(n_linked, 0)"),
        "component_id": F.coalesce("component_id", "first_id"),
        "leads": F.coalesce("leads", F.lit(True)),
    }
    return (
        items.join(groups, "node", "left").withColumns(output_columns).drop("n_linked")
    )


def _with_blocks(
    checkpoints: CheckpointManager, items: DataFrame, keys: DataFrame
) -> DataFrame:
    """Return items that share a key, with their sorted ``blocks`` and ``load`` (fraction of a slice's capacity)."""
    keys = checkpoints.write(keys)
    leaders = (
        keys.groupBy("key")
        .agg(F.min("node").alias("block"), F.count("*").alias("n"))
        .filter("n > 1")
    )
    blocks = (
        keys.join(checkpoints.write(leaders), "key")
        .groupBy("node")
        .agg(F.expr("sort_array(collect_set(block)) blocks"))
    )
    load = F.greatest(
        F.lit(1 / SLICE_ITEMS), F.size("payload") / VALUES_PER_SLICE
    ).alias("load")
    members = checkpoints.write(
        items.select("node", "copies", "payload", load).join(blocks, "node")
    )
    checkpoints.drop(keys)
    return members


def _find_cores(
    members: DataFrame, large_blocks: DataFrame, are_close: CompareFn
) -> DataFrame:
    """Return ``(node, core, copies)`` for items close to the leader of their first block, if that block is large."""
    candidates = (
        members.withColumn("block", F.col("blocks")[0])
        .join(large_blocks, "block")
        .filter("node != block")
    )
    candidates = candidates.selectExpr(
        "*", "pmod(xxhash64(node), n_slices) AS low_slice", "true AS is_left"
    )
    leaders = members.withColumn("block", F.col("node")).join(large_blocks, "block")
    leaders = leaders.selectExpr(
        "*", "explode(sequence(0, n_slices - 1)) AS low_slice", "false AS is_left"
    )
    tiles = candidates.union(leaders).withColumn("earlier", F.slice("blocks", 1, 0))
    matches = _compare_tiles(
        tiles.selectExpr("*", "n_slices AS high_slice", "NOT is_left AS is_right"),
        are_close,
    )
    return (
        matches.filter("node != neighbour")
        .join(members, "node")
        .selectExpr("node", "neighbour AS core", "copies")
    )


def _assign_tiles(checkpoints: CheckpointManager, members: DataFrame) -> DataFrame:
    """Replicate members across tiles. A block's largest core gets the last slices, which are never paired together."""
    members = members.select("*", F.posexplode("blocks").alias("n_earlier", "block"))
    load_by_core = members.groupBy("block", "core").agg(F.sum("load").alias("load"))
    max_core_load_sql = "coalesce(max(load) FILTER (WHERE core IS NOT NULL), 0)"
    block_layouts = load_by_core.groupBy("block").agg(
        F.expr(
            "max_by(core, struct(load, core)) FILTER (WHERE core IS NOT NULL) AS main_core"
        ),
        F.expr(f"ceil({max_core_load_sql}) AS n_inner"),
        F.expr(f"ceil(sum(load) - {max_core_load_sql}) AS n_outer"),
    )
    own_slice_sql = "if(core = main_core, n_outer + pmod(xxhash64(node), n_inner), pmod(xxhash64(node), n_outer)) AS own"
    other_slice_sql = (
        "explode(sequence(0, n_outer - 1 + if(core = main_core, 0, n_inner))) AS other"
    )
    return (
        members.join(checkpoints.write(block_layouts.filter("n_outer > 0")), "block")
        .selectExpr("*", own_slice_sql, other_slice_sql)
        .selectExpr(
            "*", "least(own, other) AS low_slice", "greatest(own, other) AS high_slice"
        )
        .selectExpr("*", "own <= other AS is_left", "own >= other AS is_right")
        # Treat the core as an extra earlier block, with a negative id that cannot collide with a real block.
        .withColumn(
            "earlier",
            F.expr(
                "array_compact(array_append(slice(blocks, 1, n_earlier), -1 - core))"
            ),
        )
    )


def _compare_tiles(tiles: DataFrame, compare: CompareFn) -> DataFrame:
    """For each linked item in a tile, return its link count and the smallest node reachable within that tile."""

    def process_tile(tile: pa.Table) -> pa.Table:
        return _compare_tile(tile, compare)

    # Repartition explicitly, or Spark would reuse the partitioning by block and run all of a block's tiles in one task.
    tiles = tiles.select(
        *TILE_KEYS, "is_left", "is_right", "node", "copies", "payload", "earlier"
    ).repartition(*TILE_KEYS)
    return tiles.groupBy(*TILE_KEYS).applyInArrow(
        process_tile, "node bigint, neighbour bigint, n_linked bigint"
    )


def _compare_tile(tile: pa.Table, compare: CompareFn) -> pa.Table:
    tile = tile.sort_by("node").combine_chunks().to_batches()[0]
    nodes = tile["node"].to_numpy()
    copies = tile["copies"].to_numpy()
    left, right = (
        np.flatnonzero(tile[side].to_numpy(zero_copy_only=False))
        for side in ("is_left", "is_right")
    )

    pair_mask = ~_shares_earlier_block(tile["earlier"])[np.ix_(left, right)]
    if tile["low_slice"][0] == tile["high_slice"][0]:
        pair_mask = np.triu(pair_mask, 1)
    if pair_mask.any():
        pair_mask &= compare(
            tile["payload"].take(left), tile["payload"].take(right), pair_mask
        )

    rows, columns = np.nonzero(pair_mask)
    src = np.concatenate([left[rows], right[columns]])
    dst = np.concatenate([right[columns], left[rows]])
    n_linked = np.bincount(src, copies[dst], len(nodes)).astype(np.int64)
    result = pa.table(
        {
            "node": nodes,
            "neighbour": nodes[_local_roots(len(nodes), src, dst)],
            "n_linked": n_linked,
        }
    )
    return result.filter(n_linked > 0)


def _shares_earlier_block(earlier_blocks: pa.Array) -> np.ndarray:
    """Return a boolean matrix marking the item pairs that share an earlier block."""
    shares_block = np.zeros((len(earlier_blocks), len(earlier_blocks)), bool)
    blocks = earlier_blocks.flatten().to_numpy()
    order = np.argsort(blocks)
    item_indices = lengths_to_row_indices(earlier_blocks.value_lengths().to_numpy())[
        order
    ]
    for block_members in np.split(
        item_indices, np.flatnonzero(mark_group_starts(blocks[order]))[1:]
    ):
        if len(block_members) > 1:
            shares_block[np.ix_(block_members, block_members)] = True
    return shares_block


def _local_roots(n_items: int, one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Return the smallest index in each item's connected component. Edges must be given in both directions."""
    roots = np.arange(n_items)
    while (roots[one] != roots[other]).any():
        np.minimum.at(roots, roots[one], roots[other])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
