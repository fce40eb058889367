"""Language-agnostic, document-level text features."""

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cohortwise.llm.arrays import (
    byte_lengths,
    mark_group_starts,
    flatten_bytes,
    concat_ranges,
    reduce_rows,
    lengths_to_row_indices,
)
from cohortwise.llm.words import TokenizedTexts, hash_at_offsets

BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+<=>@[\\]^_`{|}~",
    "line_ends": b"\n",
    "beyond_ascii": bytes(range(128, 256)),
}


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Return features by name, with one finite value per text. Most are ratios, and all are 0 for an empty text."""
    words = TokenizedTexts.split(texts)
    return (
        _byte_features(texts)
        | _word_features(words)
        | _repetition_features(texts, words)
    )


def _byte_features(texts: pa.Array) -> dict[str, np.ndarray]:
    data, offsets = flatten_bytes(texts)
    counts = np.stack(
        [np.bincount(text, minlength=256) for text in np.split(data, offsets[1:-1])]
    )
    frequencies = counts / np.maximum(np.diff(offsets), 1)[:, None]
    features = {
        name: frequencies[:, list(byte_values)].sum(1)
        for name, byte_values in BYTE_CLASSES.items()
    }
    return features | {
        "byte_entropy": -(
            frequencies * np.log2(np.where(counts > 0, frequencies, 1))
        ).sum(1)
    }


def _word_features(words: TokenizedTexts) -> dict[str, np.ndarray]:
    def mean_per_text(vocab_values: pa.Array) -> np.ndarray:
        word_values = vocab_values.to_numpy(zero_copy_only=False)[words.codes]
        return reduce_rows(np.add, word_values, words.offsets, float) / np.maximum(
            words.lengths, 1
        )

    lengths = pc.utf8_length(words.vocabulary)
    return {
        "log_words": np.log1p(words.lengths),
        "mean_word_length": mean_per_text(lengths),
        "short_words": mean_per_text(pc.less_equal(lengths, 3)),
        "long_words": mean_per_text(pc.greater(lengths, 20)),
        "plain_words": mean_per_text(pc.utf8_is_alpha(words.vocabulary)),
        "shouted_words": mean_per_text(pc.utf8_is_upper(words.vocabulary)),
    }


def _repetition_features(
    texts: pa.Array, words: TokenizedTexts
) -> dict[str, np.ndarray]:
    features = {}
    for n in (1, 2, 5):
        counts = np.maximum(words.lengths - n + 1, 0)
        ngram_hashes = hash_at_offsets(
            words.codes.view(np.uint32),
            concat_ranges(words.offsets[:-1], counts),
            range(n),
            n,
        )
        features[f"repeated_{n}_grams"], features[f"top_{n}_gram"] = _repetition_ratios(
            lengths_to_row_indices(counts), ngram_hashes, len(texts)
        )

    lines = pc.split_pattern(texts.fill_null(""), "\n")
    is_nonempty = byte_lengths(lines.flatten()) > 0
    codes = lines.flatten().filter(is_nonempty).dictionary_encode().indices.to_numpy()
    features["repeated_lines"], _ = _repetition_ratios(
        lengths_to_row_indices(lines.value_lengths().to_numpy())[is_nonempty],
        codes,
        len(texts),
    )
    return features


def _repetition_ratios(
    text_indices: np.ndarray, values: np.ndarray, n_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of values that duplicate an earlier one and the fraction equal to the mode."""
    keys = np.sort((text_indices << 40) | (values.astype(np.int64) & ((1 << 40) - 1)))
    group_starts = np.flatnonzero(mark_group_starts(keys))
    counts = np.diff(group_starts, append=len(keys))
    offsets = np.searchsorted(text_indices[group_starts], np.arange(n_texts + 1))
    totals = np.maximum(reduce_rows(np.add, counts, offsets), 1)
    return (
        reduce_rows(np.add, counts - 1, offsets) / totals,
        reduce_rows(np.maximum, counts, offsets) / totals,
    )
