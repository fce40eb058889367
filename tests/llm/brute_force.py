"""Brute-force reference implementations of the corpus operators."""

import re
import string
from collections import defaultdict
from collections.abc import Iterable, Mapping
from fractions import Fraction

import numpy as np

ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def components(ids: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each id to its degree and the smallest id in its connected component."""
    neighbours = {node: set() for node in sorted(ids)}
    for src, dst in edges:
        neighbours[src].add(dst)
        neighbours[dst].add(src)
    roots = {}
    for root in neighbours:
        stack = [root]
        while stack:
            if (node := stack.pop()) not in roots:
                roots[node] = root
                stack += neighbours[node]
    return {node: (len(neighbours[node]), roots[node]) for node in neighbours}


def shingles(text: str | None, size: int) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate(ASCII_LOWER))
    return {
        tuple(words[i : i + size]) for i in range(max(len(words) - size + 1, 1))
    } - {()}


def near_duplicates(
    texts: Mapping[int, str | None], threshold: str, shingle_size: int
) -> list[tuple]:
    """Return (id, shingle count, component, degree) rows from all-pairs Jaccard similarity."""
    shingle_sets = {
        doc_id: shingles(text, shingle_size) for doc_id, text in texts.items()
    }
    min_jaccard = Fraction(threshold)
    edges = [
        (a, b)
        for a, set_a in shingle_sets.items()
        for b, set_b in shingle_sets.items()
        if a < b
        and set_a
        and min(len(set_a), len(set_b)) >= min_jaccard * max(len(set_a), len(set_b))
        if len(set_a & set_b) >= min_jaccard * len(set_a | set_b)
    ]
    return [
        (doc_id, len(shingle_sets[doc_id]), root, degree)
        for doc_id, (degree, root) in components(shingle_sets, edges).items()
    ]


def remove_repeated_spans(
    texts: Mapping[int, str | None], length: int
) -> dict[int, tuple[list[tuple], bytes]]:
    """Map each id to its removed spans and remaining bytes."""
    seen, results = set(), {}
    for doc_id in sorted(texts):
        data = (texts[doc_id] or "").encode()
        removed = np.zeros(len(data), bool)
        for start in range(len(data) - length + 1):
            if data[start : start + length] in seen:
                removed[start : start + length] = True
            seen.add(data[start : start + length])
        boundaries = np.flatnonzero(
            np.diff(removed, prepend=False, append=False)
        ).tolist()
        results[doc_id] = (
            list(zip(boundaries[::2], boundaries[1::2])),
            np.frombuffer(data, np.uint8)[~removed].tobytes(),
        )
    return results


def find_similar_vectors(
    ids: list, vectors: np.ndarray, labels: np.ndarray, threshold: float
) -> list[tuple]:
    """Return (id, degree, component, keep flag) rows from all-pairs cosine similarity within each label."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    pairs = np.argwhere(
        np.triu(
            (unit_vectors @ unit_vectors.T >= threshold) & (labels[:, None] == labels),
            1,
        )
    )
    components_by_id = components(ids, [(ids[a], ids[b]) for a, b in pairs])
    return [
        (vector_id, degree, root, vector_id == root)
        for vector_id, (degree, root) in components_by_id.items()
    ]


def has_overlap(
    text: str | None, item: str | None, window: int = 16, min_matches: int = 13
) -> bool:
    """Return whether any alignment of ``text`` and ``item`` has enough matching words within one window."""
    words, item_words = (
        re.findall(r"[^\W_]+", (value or "").lower()) for value in (text, item)
    )
    item_positions = defaultdict(list)
    matches_by_offset = defaultdict(list)
    for item_position, word in enumerate(item_words):
        item_positions[word].append(item_position)
    for position, word in enumerate(words):
        for item_position in item_positions.get(word, []):
            matches_by_offset[position - item_position].append(position)
    n_required = min(min_matches, len(item_words))
    distances = (
        last - first
        for matches in matches_by_offset.values()
        for first, last in zip(matches, matches[n_required - 1 :])
    )
    return len(item_words) >= 7 and any(distance < window for distance in distances)
