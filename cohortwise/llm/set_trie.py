"""A trie of sorted sets for batched Jaccard similarity search."""

from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np
import pyarrow as pa

from cohortwise.llm.arrays import lengths_to_offsets, lengths_to_row_indices

# Memory budget for the element-by-probe membership matrix.
MEMBERSHIP_BYTES = 32 << 20


@dataclass
class Node:
    """A trie node for sets with a common prefix. ``edge`` is the part of that prefix following the parent's prefix."""

    edge: np.ndarray
    longest_rest: int
    smallest_size: int
    ending_here: list[int] = field(default_factory=list)
    children: list["Node"] = field(default_factory=list)


class SetTrie:
    """A path-compressed trie. Paths may omit elements that no probe contains, so ``sizes`` is passed separately."""

    def __init__(self, paths: dict[int, np.ndarray], sizes: np.ndarray):
        self.sizes = sizes
        self.roots: list[Node] = []
        stack = [
            (
                self.roots,
                sorted(paths, key=lambda set_id: paths[set_id].astype(">u4").tobytes()),
                0,
            )
        ]
        while stack:
            siblings, set_ids, start = stack.pop()
            first = paths[set_ids[0]][start:]
            last = paths[set_ids[-1]][start:]
            n = min(len(first), len(last))
            edge = first[: np.argmax(np.append(first[:n] != last[:n], True))]
            depth = start + len(edge)
            node = Node(
                edge,
                max(len(paths[set_id]) for set_id in set_ids) - depth,
                sizes[set_ids].min(),
            )
            siblings.append(node)
            branches: dict[int, list[int]] = {}
            for set_id in set_ids:
                if len(paths[set_id]) == depth:
                    node.ending_here.append(set_id)
                else:
                    branches.setdefault(paths[set_id][depth], []).append(set_id)
            stack += [(node.children, branch, depth) for branch in branches.values()]

    def search(
        self, membership: np.ndarray, probe_sizes: np.ndarray, threshold: Fraction
    ) -> np.ndarray:
        """Return a boolean matrix of the (probe, stored set) pairs whose Jaccard similarity meets ``threshold``.

        ``membership[element, probe]`` is true if the probe contains the element. All probes traverse the trie
        together, and the overlap with an edge is computed once and shared by all sets below it. A subtree is pruned
        for a probe if even a full match on its longest remaining path could not reach the threshold.
        """

        def meets_threshold(overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
            return (
                overlap * threshold.denominator
                >= (total_size - overlap) * threshold.numerator
            )

        is_similar = np.zeros((len(probe_sizes), len(self.sizes)), bool)
        path_lengths = membership.sum(0)
        stack = [
            (root, np.arange(len(probe_sizes)), np.zeros(len(probe_sizes), np.int64))
            for root in self.roots
        ]
        while stack:
            node, probes, overlap = stack.pop()
            overlap = overlap + membership[node.edge].sum(0, dtype=np.int32)[probes]
            max_overlap = np.minimum(overlap + node.longest_rest, path_lengths[probes])
            is_candidate = meets_threshold(
                max_overlap,
                probe_sizes[probes] + np.maximum(node.smallest_size, max_overlap),
            )
            probes, overlap = probes[is_candidate], overlap[is_candidate]
            if len(probes):
                for set_id in node.ending_here:
                    is_similar[probes, set_id] = meets_threshold(
                        overlap, probe_sizes[probes] + self.sizes[set_id]
                    )
                stack += [(child, probes, overlap) for child in node.children]
        return is_similar


def similar_sets(
    threshold: Fraction, probes: pa.Array, stored: pa.Array, wanted: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of similar (probe, stored set) pairs, evaluating at least the ``wanted`` pairs.

    Each set must be a sorted list of distinct integers.
    """
    sets = pa.concat_arrays([probes, stored])
    sizes = sets.value_lengths().to_numpy().astype(np.int64)
    _, codes, counts = np.unique(
        sets.flatten().to_numpy(), return_inverse=True, return_counts=True
    )
    # Map elements to dense, order-preserving ids. Drop those found in only one set, as they never add to an overlap.
    is_shared = (counts > 1)[codes]
    elements = lengths_to_offsets(counts > 1)[codes[is_shared]]
    set_ids = lengths_to_row_indices(sizes)[is_shared]
    n_elements = int((counts > 1).sum())
    offsets = np.searchsorted(set_ids, np.arange(len(sets) + 1))

    paths = np.split(elements, offsets[1:-1])[len(probes) :]
    trie = SetTrie(
        {set_id: paths[set_id] for set_id in np.flatnonzero(wanted.any(0))},
        sizes[len(probes) :],
    )
    results = []
    batch_size = max(1, MEMBERSHIP_BYTES // max(n_elements, 1))
    for start in range(0, len(probes), batch_size):
        stop = min(start + batch_size, len(probes))
        membership = np.zeros((n_elements, stop - start), bool)
        membership[
            elements[offsets[start] : offsets[stop]],
            set_ids[offsets[start] : offsets[stop]] - start,
        ] = True
        results.append(trie.search(membership, sizes[start:stop], threshold))
    return np.concatenate(results)
