"""Run-length encoded suffix ranking by distributed prefix doubling (Manber and Myers, "Suffix arrays", 1993).

All texts share a global address space: a text starts at its ``origin``, and a position is an origin plus an
``offset``. At depth h, two suffixes have the same rank if their first h bytes are equal. Sorting and reranking
the pairs of ranks at positions p and p + s, for a step s of up to h, gives depth h + s.

The rank of a suffix is the position of the first occurrence of its prefix, rather than its index in
lexicographic order. This keeps the tables small:

- A first occurrence keeps its own position as its rank at every greater depth, so it needs no row.
- Within a repeat, rank and position increase together. One row ``(origin, offset, length, shift)`` encodes a
  run of ``length`` consecutive positions, each with the rank ``position - shift``.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortwise.llm.arrays import (
    binary_array,
    mark_group_starts,
    flatten_bytes,
    lengths_to_offsets,
    slice_by_size,
    concat_ranges,
    lengths_to_row_indices,
)
from cohortwise.llm.frames import MAX_CHUNK_BYTES, split_batches
from cohortwise.llm.minimizers import minimizer_runs
from cohortwise.llm.sorting import align_batches_to_groups
from cohortwise.llm.steps import CheckpointManager

RUN_COLUMNS = ["origin", "offset", "length"]
RUN_SCHEMA = "origin bigint, offset bigint, length bigint"
POSITION_SQL = "origin + offset"

# A task ranks groups of up to about this many positions in memory. Larger groups are ranked with joins.
GROUP_POSITIONS = 1 << 19
# Sets the sampling rate for skew detection: the expected number of samples from a group at the size limit.
SAMPLES_AT_SKEW_LIMIT = 64
# Runs of pairs are split where the left rank reaches a multiple of this, so that equal pairs share a small group.
RANK_BLOCK = 1 << 10


def rank_suffixes(
    checkpoints: CheckpointManager, passages: DataFrame, depth: int, first_depth: int
) -> DataFrame:
    """Rank the suffixes of disjoint ``passages (origin, offset, text)`` by their first ``depth`` bytes.

    Returns the runs of positions whose prefix has an earlier occurrence. Each passage must have at least ``depth``
    bytes, and there must be a gap between any two texts. Doubling stops early once all suffixes are unique.
    """
    current_depth = min(first_depth, depth)
    ranks = _rank_by_bytes(checkpoints, passages, current_depth)
    tables = [ranks]
    while current_depth < depth and not ranks.isEmpty():
        step = min(current_depth, depth - current_depth)
        pairs = checkpoints.write(
            map_runs_by_text(
                ranks,
                partial(_pair_ranks, step),
                f"{RUN_SCHEMA}, left bigint, right bigint",
            )
        )
        checkpoints.drop(*tables)
        # If the first occurrences of both halves are also `step` apart, they form the first occurrence of the pair.
        is_resolved = F.col("right") - F.col("left") == step
        reranked = _rank_by_pairs(checkpoints, pairs.filter(~is_resolved))
        ranks = reranked.union(
            pairs.filter(is_resolved).selectExpr(
                *RUN_COLUMNS, f"{POSITION_SQL} - left AS shift"
            )
        )
        tables = [pairs, reranked]
        current_depth = current_depth + step
    return ranks


def map_runs_by_text(
    runs: DataFrame, batch_fn: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply ``batch_fn`` to batches of runs sorted by position, keeping all runs of a text in the same batch."""
    sorted_runs = runs.repartition("origin").sortWithinPartitions(F.expr(POSITION_SQL))
    return sorted_runs.mapInArrow(
        lambda batches: map(batch_fn, align_batches_to_groups(batches, ["origin"])),
        schema,
    )


def columns_to_numpy(batch: pa.RecordBatch, *names: str) -> list[np.ndarray]:
    return [batch[name].to_numpy() for name in names]


def _rank_by_bytes(
    checkpoints: CheckpointManager, passages: DataFrame, depth: int
) -> DataFrame:
    """Compute the initial ranks from raw bytes, partitioning by minimizer to colocate equal prefixes."""

    def split_into_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches):
            data, offsets = flatten_bytes(batch["text"])
            runs = minimizer_runs(data, offsets, depth)
            origins, starts = (
                values[runs.text]
                for values in columns_to_numpy(batch, "origin", "offset")
            )
            keyed_runs = pa.record_batch(
                [origins, starts + runs.offset, runs.length, runs.minimizer],
                [*RUN_COLUMNS, "key"],
            )
            byte_starts = offsets[runs.text] + runs.offset
            sizes = runs.length + depth - 1
            for rows in slice_by_size(sizes, MAX_CHUNK_BYTES):
                texts = binary_array(
                    data[concat_ranges(byte_starts[rows], sizes[rows])],
                    lengths_to_offsets(sizes[rows]),
                )
                yield keyed_runs[rows].append_column("text", texts)

    def extract_prefixes(batch: pa.RecordBatch) -> np.ndarray:
        data, offsets = flatten_bytes(batch["text"])
        return sliding_window_view(data, depth)[
            concat_ranges(offsets[:-1], batch["length"].to_numpy())
        ]

    runs = passages.mapInArrow(
        split_into_runs, f"{RUN_SCHEMA}, key bigint, text binary"
    )
    return _rank(
        checkpoints,
        runs,
        ["key"],
        extract_prefixes,
        f"substring(text, int(i) + 1, {depth})",
    )


def _rank_by_pairs(checkpoints: CheckpointManager, pairs: DataFrame) -> DataFrame:
    def expand_pairs(batch: pa.RecordBatch) -> np.ndarray:
        left, right, lengths = columns_to_numpy(batch, "left", "right", "length")
        return np.stack(
            [concat_ranges(left, lengths), concat_ranges(right, lengths)], 1
        )

    keyed_pairs = pairs.selectExpr(
        "*", f"left div {RANK_BLOCK} AS block", "right - left AS distance"
    )
    return _rank(
        checkpoints,
        keyed_pairs,
        ["block", "distance"],
        expand_pairs,
        "struct(left + i, right + i)",
    )


def _rank(
    checkpoints: CheckpointManager,
    runs: DataFrame,
    keys: list[str],
    value_fn: Callable,
    value_sql: str,
) -> DataFrame:
    """Sort runs and rank each position by the first occurrence of its value.

    Equal values must have equal ``keys``. ``value_fn`` returns a matrix with one row per position in a batch, and
    ``value_sql`` is the equivalent SQL expression for position ``i`` of a run.
    """

    def rank_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[rows]
            for batch in batches
            for rows in slice_by_size(batch["length"].to_numpy(), GROUP_POSITIONS)
        )
        return (
            _first_occurrences(batch, value_fn(batch))
            for batch in align_batches_to_groups(chunks, keys)
        )

    skewed_keys = checkpoints.write(_find_skewed_keys(runs, keys))
    sorted_runs = (
        runs.join(skewed_keys, keys, "anti")
        .repartition(*keys)
        .sortWithinPartitions(*keys, F.expr(POSITION_SQL))
    )
    ranks = sorted_runs.mapInArrow(rank_groups, f"{RUN_SCHEMA}, shift bigint")
    if not skewed_keys.isEmpty():
        ranks = ranks.union(
            _rank_by_joins(
                checkpoints,
                checkpoints.write(runs.join(skewed_keys, keys, "semi")),
                value_sql,
            )
        )
    return checkpoints.write(ranks)


def _find_skewed_keys(runs: DataFrame, keys: list[str]) -> DataFrame:
    """Estimate which keys have too many positions for one task. This affects the ranking strategy, not the result."""
    sample_interval = max(1, GROUP_POSITIONS // SAMPLES_AT_SKEW_LIMIT)
    sampled = runs.filter(f"pmod(xxhash64({POSITION_SQL}), {sample_interval}) < length")
    sizes = sampled.groupBy(keys).agg(
        F.expr(f"sum(greatest(length, {sample_interval})) AS n_positions")
    )
    return sizes.filter(F.col("n_positions") > GROUP_POSITIONS).select(keys)


def _rank_by_joins(
    checkpoints: CheckpointManager, runs: DataFrame, value_sql: str
) -> DataFrame:
    """Rank groups of any size. Runs are deduplicated before exploding, then the ranks are joined back to all runs."""
    content_cols = [name for name in runs.columns if name not in ("origin", "offset")]
    distinct_runs = checkpoints.write(
        runs.groupBy(content_cols).agg(F.expr(f"min({POSITION_SQL}) AS first"))
    )
    exploded = distinct_runs.selectExpr("*", "explode(sequence(0, length - 1)) AS i")
    exploded = exploded.selectExpr("first", "i", f"{value_sql} AS value")
    ranked = exploded.join(
        checkpoints.write(
            exploded.groupBy("value").agg(F.expr("min(first + i) AS rank"))
        ),
        "value",
    )

    # Gaps and islands: merge consecutive positions with consecutive ranks into one segment.
    partition_cols = ["first", F.expr("rank - i")]
    ranked = ranked.withColumn(
        "stretch",
        F.col("i")
        - F.row_number().over(Window.partitionBy(partition_cols).orderBy("i")),
    )
    segment_aggs = [
        F.min("i").alias("i"),
        F.count("*").alias("n"),
        F.min("rank").alias("rank"),
    ]
    segments = ranked.groupBy(*partition_cols, "stretch").agg(*segment_aggs)
    run_segments = runs.join(distinct_runs, content_cols).join(
        checkpoints.write(segments.select("first", "i", "n", "rank")), "first"
    )
    return run_segments.selectExpr(
        "origin", "offset + i", "n", f"{POSITION_SQL} + i - rank AS shift"
    ).filter("shift > 0")


def _first_occurrences(batch: pa.RecordBatch, values: np.ndarray) -> pa.RecordBatch:
    """Rank a batch of complete groups in memory. Runs must be sorted by position within each group."""
    origins, offsets, lengths = columns_to_numpy(batch, *RUN_COLUMNS)
    values = pa.Array.from_buffers(
        pa.binary(values[0].nbytes), len(values), [None, pa.py_buffer(values)]
    )
    # Arrow assigns dictionary codes in order of first occurrence.
    codes = values.dictionary_encode().indices.to_numpy()
    positions = concat_ranges(origins + offsets, lengths)
    rows = lengths_to_row_indices(lengths)
    shifts = (
        positions - positions[mark_group_starts(np.maximum.accumulate(codes))][codes]
    )

    run_starts = np.flatnonzero(mark_group_starts(shifts, rows))
    origins = origins[rows[run_starts]]
    runs = [
        origins,
        positions[run_starts] - origins,
        np.diff(run_starts, append=len(shifts)),
        shifts[run_starts],
    ]
    return pa.record_batch(runs, [*RUN_COLUMNS, "shift"]).filter(shifts[run_starts] > 0)


def _pair_ranks(step: int, batch: pa.RecordBatch) -> pa.RecordBatch:
    """Pair the ranks at p and p + step wherever at least one of them differs from its own position."""
    origins, offsets, lengths, shifts = columns_to_numpy(batch, *RUN_COLUMNS, "shift")
    # Merge contiguous runs with equal shifts. A gap shows up as a change in start minus the sum of preceding lengths.
    group_starts = np.flatnonzero(
        mark_group_starts(shifts, origins + offsets - lengths_to_offsets(lengths)[:-1])
    )
    starts, origins, shifts = (
        (origins + offsets)[group_starts],
        origins[group_starts],
        shifts[group_starts],
    )
    stops = starts + np.add.reduceat(lengths, group_starts)

    def look_up_shifts(positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        runs = np.maximum(np.searchsorted(starts, positions, "right") - 1, 0)
        return runs, np.where(
            (starts[runs] <= positions) & (positions < stops[runs]), shifts[runs], 0
        )

    boundaries = np.concatenate([starts, stops])
    split_points = np.sort(
        np.concatenate([boundaries, np.maximum(boundaries - step, np.tile(origins, 2))])
    )
    positions = split_points[:-1]
    lengths = np.diff(split_points)
    (left_runs, left_shifts), (right_runs, right_shifts) = look_up_shifts(
        positions
    ), look_up_shifts(positions + step)
    origins = origins[np.where(left_shifts > 0, left_runs, right_runs)]
    left, right = positions - left_shifts, positions + step - right_shifts

    is_needed = (
        (lengths > 0) & (left_shifts + right_shifts > 0) & (positions >= origins)
    )
    n_blocks = np.where(
        is_needed, (left + lengths - 1) // RANK_BLOCK - left // RANK_BLOCK + 1, 0
    )
    rows = lengths_to_row_indices(n_blocks)
    block_starts = concat_ranges(left // RANK_BLOCK, n_blocks) * RANK_BLOCK
    split_offsets = np.maximum(block_starts - left[rows], 0)
    lengths = (
        np.minimum(block_starts + RANK_BLOCK - left[rows], lengths[rows])
        - split_offsets
    )
    offsets, left, right = (
        values[rows] + split_offsets for values in (positions - origins, left, right)
    )
    return pa.record_batch(
        [origins[rows], offsets, lengths, left, right], [*RUN_COLUMNS, "left", "right"]
    )
