"""Batch tokenization with dictionary encoding, so string operations run once per distinct word."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from cohortwise.llm.arrays import (
    HASH_MULTIPLIER,
    byte_lengths,
    lengths_to_offsets,
    concat_ranges,
    mix64,
)

# Word separator patterns. Combining marks stay attached to the preceding letter.
NOT_LETTER = r"^\pM+|[^\pL\pM]\pM*"
NOT_LETTER_OR_DIGIT = r"^\pM+|[^\pL\pM\pN]\pM*"


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded texts. Text ``i`` consists of the words ``vocabulary[codes[offsets[i]:offsets[i + 1]]]``."""

    vocabulary: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Tokenize on ASCII whitespace. A null text has no tokens."""
        token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
        tokens = token_lists.flatten()
        is_nonempty = byte_lengths(tokens) > 0
        encoded = tokens.filter(is_nonempty).dictionary_encode()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            lengths_to_offsets(is_nonempty)[token_lists.offsets.to_numpy()],
        )

    @classmethod
    def folded(
        cls, texts: pa.Array, separator: str = NOT_LETTER_OR_DIGIT, form: str = "NFKD"
    ) -> Self:
        """Lowercase, Unicode-normalize and tokenize on the ``separator`` regex, so typographic variants match."""
        raw = cls.split(pc.ascii_lower(texts))
        normalized = _transform_unless(
            raw.vocabulary,
            pc.string_is_ascii,
            lambda s: pc.utf8_lower(pc.utf8_normalize(s, form)),
        )
        subtokens = cls.split(
            _transform_unless(
                normalized,
                pc.utf8_is_alpha,
                lambda s: pc.replace_substring_regex(s, separator, " "),
            )
        )
        n_subtokens = subtokens.lengths[raw.codes]
        codes = subtokens.codes[
            concat_ranges(subtokens.offsets[raw.codes], n_subtokens)
        ]
        return cls(
            subtokens.vocabulary, codes, lengths_to_offsets(n_subtokens)[raw.offsets]
        )

    @classmethod
    def joined(cls, batches: Sequence[Self]) -> Self:
        """Concatenate batches and re-encode them with a shared vocabulary."""
        batches = [cls.split(pa.array([], pa.string())), *batches]
        merged = pa.concat_arrays(
            [batch.vocabulary for batch in batches]
        ).dictionary_encode()
        code_maps = np.split(
            merged.indices.to_numpy(),
            np.cumsum([len(batch.vocabulary) for batch in batches]),
        )
        codes = np.concatenate(
            [code_map[batch.codes] for code_map, batch in zip(code_maps, batches)]
        )
        return cls(
            merged.dictionary,
            codes,
            lengths_to_offsets(np.concatenate([batch.lengths for batch in batches])),
        )

    @property
    def lengths(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word in the texts."""
        return hash_strings(self.vocabulary)[self.codes]


def hash_strings(strings: pa.Array) -> np.ndarray:
    encoded = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, encoded), np.uint64, len(strings))


def hash_character_ngrams(
    words: pa.Array, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return character n-gram hashes and per-word n-gram counts, padding each word with a space on both sides."""
    padded = " " + "  ".join(words.to_numpy(zero_copy_only=False)) + " "
    code_points = np.frombuffer(padded.encode("utf-32-le"), np.uint32)
    lengths = pc.utf8_length(words).to_numpy() + 2
    counts = np.maximum(lengths - ngram_size + 1, 0)
    starts = concat_ranges(lengths_to_offsets(lengths)[:-1], counts)
    return hash_at_offsets(code_points, starts, range(ngram_size), ngram_size), counts


def hash_at_offsets(
    values: np.ndarray, starts: np.ndarray, offsets: Sequence[int], salt: int
) -> np.ndarray:
    """For each start index, hash the sequence ``values[start + offset]`` over the given offsets."""
    n = max(len(values) - max(offsets), 0)
    hashes = np.full(n, salt, np.uint64)
    for offset in offsets:
        hashes *= HASH_MULTIPLIER
        hashes += values[offset : offset + n]
    return mix64(hashes[starts])


def _transform_unless(
    strings: pa.Array, should_skip: Callable, transform: Callable
) -> pa.Array:
    """Apply an expensive transform only to the strings for which ``should_skip`` is false."""
    mask = pc.invert(should_skip(strings))
    return pc.replace_with_mask(strings, mask, transform(strings.filter(mask)))
