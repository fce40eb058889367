"""Byte-pair encoding and decoding. Long texts are encoded in parallel chunks and merged by tree concatenation.

Token ids are stored as little-endian unsigned 32-bit integers in one binary value, the format that
training code memory-maps: ``numpy.frombuffer(token_ids, "<u4")``.
"""

import itertools
from collections.abc import Iterator, Sequence
from functools import cached_property, partial
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from cohortwise.llm.arrays import (
    binary_array,
    byte_lengths,
    flatten_bytes,
    list_array,
    lengths_to_offsets,
)
from cohortwise.llm.frames import (
    left_join_results,
    column,
    text_digest,
    split_batches,
    share,
    sanitize_text,
    with_computed_columns,
)
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.words import TokenizedTexts

TOKEN_DTYPE = np.dtype("<u4")
ENCODED_SCHEMA = "token_ids binary, n_tokens bigint"
DECODED_SCHEMA = "decoded string"
LEAF_SIZE = 32_768

# How many characters to re-encode initially on each side of a chunk boundary, and how many tokens must then match.
INITIAL_RADIUS = 64
MIN_MATCHING_TOKENS = 4
# A worker clears its word cache above this size, assuming about CACHE_ENTRY_BYTES of overhead per entry.
MAX_CACHE_BYTES = 64 << 20
CACHE_ENTRY_BYTES = 130


def encode(
    docs: DataFrame, tokenizer_file: str, text: str = "text", leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens`` columns that match the tokenizer's output for each full text.

    ``tokenizer_file`` is a ``tokenizers`` JSON file. No special tokens are added, and nothing is truncated
    or padded. A null or empty text has no tokens. All rows are preserved, including duplicates, as are all
    columns not replaced by a result column. Empty input produces an empty result.

    Texts of up to ``leaf_size`` bytes are encoded without a shuffle. Longer texts are recursively split at the
    midpoint into chunks of at most ``leaf_size`` characters. These leaves are encoded in separate tasks
    and then merged pairwise (see ``Codec.join``). Long texts are deduplicated before encoding.
    """
    return _encode(docs, Codec.load(tokenizer_file), text, leaf_size, also_decode=False)


def decode(
    docs: DataFrame, tokenizer_file: str, token_ids: str = "token_ids"
) -> DataFrame:
    """Add a ``decoded`` column with the text decoded from the token ids, including special tokens.

    Null ids decode to an empty string, and out-of-vocabulary ids are skipped. A tokenizer that folds case
    or drops whitespace does not reproduce the original text.
    """
    return with_computed_columns(
        docs, column(token_ids), Codec.load(tokenizer_file).decode_texts, DECODED_SCHEMA
    )


def round_trip(
    docs: DataFrame, tokenizer_file: str, text: str = "text", leaf_size: int = LEAF_SIZE
) -> DataFrame:
    """Run ``encode`` and ``decode`` in one pass, using one Python worker per task instead of two."""
    return _encode(docs, Codec.load(tokenizer_file), text, leaf_size, also_decode=True)


def _encode(
    docs: DataFrame, codec: "Codec", text: str, leaf_size: int, also_decode: bool
) -> DataFrame:
    if leaf_size < 1:
        raise ValueError("leaf_size must be positive")
    schema = f"{ENCODED_SCHEMA}, {DECODED_SCHEMA}" if also_decode else ENCODED_SCHEMA
    broadcast_codec = share(docs.sparkSession, codec)
    result_cols = StructType.fromDDL(schema).names

    def build_results(codec: Codec, token_ids: pa.Array) -> list:
        n_tokens = byte_lengths(token_ids) // TOKEN_DTYPE.itemsize
        return [
            token_ids,
            n_tokens,
            *(codec.decode_texts(token_ids) if also_decode else []),
        ]

    def merge_leaves(leaves: pa.Table) -> pa.Table:
        chunks = [
            (leaf["text"], np.frombuffer(leaf["ids"], TOKEN_DTYPE))
            for leaf in leaves.sort_by("leaf").to_pylist()
        ]
        _, ids = broadcast_codec.value.concatenate(chunks)
        return pa.table(
            [
                leaves["digest"][:1],
                *build_results(broadcast_codec.value, pa.array([ids.tobytes()])),
            ],
            ["digest", *result_cols],
        )

    is_long = (
        F.coalesce(F.octet_length(column(text).cast("string")), F.lit(0)) > leaf_size
    )
    with CheckpointManager(docs.sparkSession) as checkpoints:
        long_df = checkpoints.keep(docs.filter(is_long))
        distinct_df = (
            long_df.select(sanitize_text(text).alias("text"))
            .distinct()
            .withColumn("digest", text_digest(F.col("text")))
        )
        leaves_df = distinct_df.mapInArrow(
            partial(_split_into_leaves, leaf_size),
            "digest binary, leaf bigint, text string",
        )
        leaves_df = leaves_df.repartition("digest", "leaf")
        leaves_df = with_computed_columns(
            leaves_df,
            F.col("text"),
            lambda texts: [codec.encode_texts(texts)],
            "ids binary",
        )
        merged_df = checkpoints.keep(
            leaves_df.groupBy("digest").applyInArrow(
                merge_leaves, f"digest binary, {schema}"
            )
        )

    short_df = docs.filter(~is_long)
    short_df = with_computed_columns(
        short_df,
        sanitize_text(text),
        lambda texts: build_results(codec, codec.encode_texts(texts)),
        schema,
    )
    return short_df.union(
        left_join_results(
            long_df, text_digest(sanitize_text(text)), merged_df, "digest"
        )
    )


# A text chunk and its token ids.
EncodedChunk = tuple[str, np.ndarray]


class Codec:
    """A tokenizer wrapper that is serialised as its JSON definition and initialised lazily on first use."""

    def __init__(self, definition: str):
        self.definition = definition
        self._memo: dict[str, bytes] = {}
        self._memo_bytes = 0

    @classmethod
    def load(cls, tokenizer_file: str) -> Self:
        return cls(Path(tokenizer_file).read_text(encoding="utf-8"))

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode_text(self, text: str) -> np.ndarray:
        return np.array(
            self.tokenizer.encode(text, add_special_tokens=False).ids, TOKEN_DTYPE
        )

    def encode_texts(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a binary value of packed token ids."""
        if self._keeps_words_apart:
            words = TokenizedTexts.split(texts)
            data, word_offsets = flatten_bytes(
                self._encode_words(words.vocabulary).take(words.codes)
            )
            offsets = word_offsets[words.offsets]
        else:
            data, offsets = flatten_bytes(
                pa.array(
                    [self.encode_text(text).tobytes() for text in texts.to_pylist()]
                )
            )
        return binary_array(data, offsets)

    def decode_texts(self, packed_ids: pa.Array) -> tuple[pa.Array]:
        data, offsets = flatten_bytes(packed_ids)
        if (offsets % TOKEN_DTYPE.itemsize).any():
            raise ValueError(f"Token ids must take {TOKEN_DTYPE.itemsize} bytes each")
        ids = data.view(TOKEN_DTYPE)
        offsets = offsets // TOKEN_DTYPE.itemsize
        if (
            self.tokenizer.decoder is None
            and not self._tokens.null_count
            and ids.max(initial=0) < len(self._tokens)
        ):
            # Without a decoder the library just joins the tokens with spaces, which Arrow does much faster.
            return (pc.binary_join(list_array(self._tokens.take(ids), offsets), " "),)
        rows = np.split(ids, offsets[1:-1])
        return (
            pa.array(
                [
                    self.tokenizer.decode(row.tolist(), skip_special_tokens=False)
                    for row in rows
                ]
            ),
        )

    def concatenate(self, chunks: Sequence[EncodedChunk]) -> EncodedChunk:
        """Merge consecutive encoded chunks pairwise in a balanced tree."""
        if len(chunks) == 1:
            return chunks[0]
        middle = len(chunks) // 2
        return self.join(
            self.concatenate(chunks[:middle]), self.concatenate(chunks[middle:])
        )

    def join(self, left: EncodedChunk, right: EncodedChunk) -> EncodedChunk:
        """Merge two chunks by re-encoding a window across their boundary, doubling it until it matches both.

        The window's edges also split the text, so its outermost tokens can be wrong. Encoding each side of
        the window separately identifies them as the tokens that differ from the chunk's. The next tokens must
        match in the chunk and the window. No BPE merge then crosses them, so the window can be spliced in.
        """
        (left_text, left_ids), (right_text, right_ids) = left, right
        radius = self._first_radius
        while True:
            suffix = left_text[-radius:]
            prefix = right_text[:radius]
            window_ids, suffix_ids, prefix_ids = map(
                self.encode_text, (suffix + prefix, suffix, prefix)
            )
            left_trim = (
                0
                if radius >= len(left_text)
                else _count_boundary_tokens(left_ids, suffix_ids, window_ids)
            )
            right_trim = (
                0
                if radius >= len(right_text)
                else _count_boundary_tokens(
                    right_ids[::-1], prefix_ids[::-1], window_ids[::-1]
                )
            )
            if left_trim is not None and right_trim is not None:
                leading_ids = left_ids[: len(left_ids) - len(suffix_ids) + left_trim]
                trailing_ids = right_ids[len(prefix_ids) - right_trim :]
                merged_ids = np.concatenate(
                    [
                        leading_ids,
                        window_ids[left_trim : len(window_ids) - right_trim],
                        trailing_ids,
                    ]
                )
                return left_text + right_text, merged_ids
            radius *= 2

    @cached_property
    def _added_tokens(self) -> list[str]:
        return [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    @cached_property
    def _first_radius(self) -> int:
        """The initial window radius, large enough to cover any special token that spans a chunk boundary."""
        return max([INITIAL_RADIUS, *(2 * len(token) for token in self._added_tokens)])

    @cached_property
    def _keeps_words_apart(self) -> bool:
        """Whether whitespace acts only as a word delimiter, so that words can be encoded independently."""
        has_word_suffix = bool(
            getattr(self.tokenizer.model, "end_of_word_suffix", None)
        )
        drops_whitespace = np.array_equal(
            self.encode_text("a \t\n\v\f\ra"), np.tile(self.encode_text("a"), 2)
        )
        return (
            has_word_suffix
            and drops_whitespace
            and all(token.split() == [token] for token in self._added_tokens)
        )

    @cached_property
    def _tokens(self) -> pa.Array:
        return pa.array(
            map(self.tokenizer.id_to_token, range(self.tokenizer.get_vocab_size())),
            pa.string(),
        )

    def _encode_words(self, vocabulary: pa.Array) -> pa.Array:
        if self._memo_bytes > MAX_CACHE_BYTES:
            self._memo, self._memo_bytes = {}, 0
        words = vocabulary.to_numpy(zero_copy_only=False).tolist()
        for uncached_words in itertools.batched(
            [word for word in words if word not in self._memo], 500
        ):
            encoding = self.tokenizer.encode(
                uncached_words, is_pretokenized=True, add_special_tokens=False
            )
            packed_ids = np.array(encoding.ids, TOKEN_DTYPE).tobytes()
            token_counts = np.bincount(
                np.array(encoding.word_ids, np.int64), minlength=len(uncached_words)
            )
            byte_ranges = itertools.pairwise(
                (TOKEN_DTYPE.itemsize * lengths_to_offsets(token_counts)).tolist()
            )
            self._memo.update(
                zip(
                    uncached_words,
                    [packed_ids[start:stop] for start, stop in byte_ranges],
                )
            )
            self._memo_bytes += (
                sum(map(len, uncached_words))
                + len(packed_ids)
                + CACHE_ENTRY_BYTES * len(uncached_words)
            )
        return pa.array(list(map(self._memo.get, words)), pa.large_binary())


def _count_boundary_tokens(
    chunk_ids: np.ndarray, overlap_ids: np.ndarray, window_ids: np.ndarray
) -> int | None:
    """Count the leading tokens altered by the window's edge. Return None if the next ones do not match the chunk."""
    n_changed = len(overlap_ids) - _common_prefix_length(
        overlap_ids[::-1], chunk_ids[::-1]
    )
    return (
        n_changed
        if _common_prefix_length(overlap_ids, window_ids)
        >= n_changed + MIN_MATCHING_TOKENS
        else None
    )


def _common_prefix_length(a: np.ndarray, b: np.ndarray) -> int:
    n = min(len(a), len(b))
    return int(np.argmax(np.append(a[:n] != b[:n], True)))


def _bisect_text(text: str, leaf_size: int) -> list[str]:
    if len(text) <= leaf_size:
        return [text]
    return _bisect_text(text[: len(text) // 2], leaf_size) + _bisect_text(
        text[len(text) // 2 :], leaf_size
    )


def _split_into_leaves(
    leaf_size: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        leaves = [
            {"digest": row["digest"], "leaf": leaf_index, "text": chunk}
            for row in batch.to_pylist()
            for leaf_index, chunk in enumerate(_bisect_text(row["text"], leaf_size))
        ]
        yield pa.RecordBatch.from_pylist(leaves)
