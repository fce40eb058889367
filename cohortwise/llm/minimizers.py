"""Minimizers of byte windows (Roberts et al., "Reducing storage requirements for sequence comparison", 2004).

A window's minimizer is its n-gram with the lowest hash. Identical windows always share a minimizer and adjacent
windows usually do, so it serves as a partition key that co-locates a whole run of windows with their duplicates.
"""

from typing import NamedTuple

import numpy as np

from cohortwise.llm.arrays import HASH_MULTIPLIER, mark_group_starts, mix64

# Number of windows hashed per chunk, sized to fit in the CPU cache.
CHUNK_SIZE = 1 << 15


class MinimizerRuns(NamedTuple):
    """Runs of consecutive windows that share a minimizer. ``recurs`` is set if the minimizer repeats within the run."""

    text: np.ndarray
    offset: np.ndarray
    length: np.ndarray
    minimizer: np.ndarray
    recurs: np.ndarray


def minimizer_runs(
    data: np.ndarray, offsets: np.ndarray, window_size: int
) -> MinimizerRuns:
    """Group the windows of each text ``data[offsets[i]:offsets[i + 1]]`` into runs. Each text needs at least one window."""
    starts, hashes = [], []
    for chunk_offset in range(0, len(data) - window_size + 1, CHUNK_SIZE):
        chunk_starts, chunk_hashes = _minimizers(
            data[chunk_offset : chunk_offset + CHUNK_SIZE + window_size - 1],
            window_size,
            gram=(window_size + 4) // 3,
        )
        starts.append(chunk_offset + chunk_starts)
        hashes.append(chunk_hashes)
    starts = np.concatenate(starts)
    hashes = np.concatenate(hashes)

    stops = offsets[1:] - window_size + 1
    boundaries = np.sort(np.concatenate([starts, offsets[:-1], stops]))
    boundaries = boundaries[mark_group_starts(boundaries)]
    text_indices = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    valid_segments = np.flatnonzero(boundaries[:-1] < stops[text_indices])
    segment_starts = boundaries[valid_segments]
    text_indices = text_indices[valid_segments]
    hashes = hashes[np.searchsorted(starts, segment_starts, "right") - 1]

    run_starts = np.flatnonzero(
        mark_group_starts(hashes, text_indices, segment_starts // CHUNK_SIZE)
    )
    lengths = np.add.reduceat(
        boundaries[valid_segments + 1] - segment_starts, run_starts
    )
    recurs = np.diff(run_starts, append=len(segment_starts)) > 1
    minimizers = mix64(hashes[run_starts]).view(np.int64)
    return MinimizerRuns(
        text_indices[run_starts],
        segment_starts[run_starts] - offsets[text_indices[run_starts]],
        lengths,
        minimizers,
        recurs,
    )


def _minimizers(
    data: np.ndarray, window_size: int, gram: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the window offsets where the minimizer position changes, and the hashes. Ties use the leftmost n-gram."""
    gram = min(gram, window_size)
    padded = np.concatenate([data, np.zeros(7, np.uint8)])
    packed_bytes = np.ndarray(len(data), "<u8", padded, strides=(1,)) & np.uint64(
        (1 << 8 * min(gram, 8)) - 1
    )
    hashes = np.ones(len(data) - gram + 1, np.uint64)
    for offset in [*range(0, gram - 8, 8), max(gram - 8, 0)]:
        hashes += packed_bytes[offset : offset + len(hashes)]
        hashes *= HASH_MULTIPLIER

    # Pack the position into the low bits so that one sliding minimum finds both the hash and its position.
    position_mask = np.uint64((1 << (CHUNK_SIZE + window_size).bit_length()) - 1)
    minima = (hashes & ~position_mask) | np.arange(len(hashes), dtype=np.uint64)
    width = 1
    while step := min(width, window_size - gram + 1 - width):
        minima = np.minimum(minima[:-step], minima[step:])
        width = width + step
    starts = np.flatnonzero(mark_group_starts(minima))
    return starts, hashes[minima[starts] & position_mask]
