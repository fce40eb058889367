"""Benchmark contamination detection using spaced-seed hashing (Ma, Tromp and Li, "PatternHunter", 2002).

A seed is the hash of the words selected by a mask. Because the other words are ignored, a passage still shares
seeds with its source after some word substitutions. Documents and benchmark items are joined on their seeds, and
each candidate match is verified by comparing the surrounding words.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortwise.llm.arrays import list_array, concat_ranges
from cohortwise.llm.frames import (
    left_join_results,
    column,
    text_digest,
    split_batches,
    share,
    sanitize_text,
)
from cohortwise.llm.key_filter import KeyFilter
from cohortwise.llm.steps import CheckpointManager
from cohortwise.llm.words import TokenizedTexts, hash_at_offsets

SEED_SCHEMA = "digest binary, n_words bigint, seed bigint, first_word bigint, last_word bigint, context array<int>"
OVERLAP_COLUMNS = ["first_word", "last_word", "agreeing"]
# Padding sentinels for positions outside a text. They never match each other or any word hash.
BEYOND_DOCUMENT, BEYOND_ITEM = 0, 1


@dataclass(frozen=True)
class OverlapRule:
    """Two texts overlap if at least ``min_agreeing`` of ``window`` consecutive words match by position.

    Each 1 in a mask selects a word. For any 3 substitutions in 16 words, one of the two default masks can avoid
    them all, so there are no false negatives. Other settings need different masks to preserve that guarantee.
    """

    window: int = 16
    min_agreeing: int = 13
    masks: tuple[str, ...] = ("1110111", "111000001011")

    def __post_init__(self):
        if not max(self.min_agreeing, *map(len, self.masks)) <= self.window <= 31:
            raise ValueError(
                "The window must hold every mask and the agreeing words, and have 31 words at most"
            )

    @property
    def shortest_mask(self) -> int:
        return min(map(len, self.masks))

    @property
    def context(self) -> np.ndarray:
        """Word offsets, relative to a seed's first word, spanning every window that can contain the seed."""
        return np.arange(self.shortest_mask - self.window, self.window)


def flag_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    rule: OverlapRule = OverlapRule(),
    text: str = "text",
    item_id: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Add a ``contaminated`` flag and an ``overlaps`` array with one entry per overlapping benchmark item.

    Each entry holds the ``item_id``, the zero-based ``first_word`` and ``last_word`` of its verified seeds in the text,
    and ``agreeing``, the maximum number of matching words in a window. Words are case-insensitive alphanumeric runs.

    Items with fewer than ``rule.min_agreeing`` words must match in full. Null items and items shorter than every mask
    are not evidence of leakage and never match. Duplicate items count once. Null and empty texts are never flagged,
    and an empty benchmark flags nothing. Each row is evaluated independently on its full text, and its other columns
    are preserved. Empty input produces empty output.
    """
    with CheckpointManager(docs.sparkSession) as checkpoints:
        items = benchmark.select(
            column(item_id).alias("item_id"), sanitize_text(item_text).alias("text")
        ).distinct()
        items = items.withColumn("digest", text_digest(F.col("text")))
        item_seeds = items.select("digest", "text").mapInArrow(
            partial(_extract_seeds, rule, BEYOND_ITEM, None), SEED_SCHEMA
        )
        seed_exprs = [
            "item_id",
            "seed",
            "context AS original",
            f"least(n_words, {rule.min_agreeing}) AS needed",
        ]
        item_seeds = checkpoints.write(
            item_seeds.join(items, "digest").selectExpr(*seed_exprs).distinct()
        )

        seed_filter = share(
            docs.sparkSession, KeyFilter.build(item_seeds, F.col("seed"))
        )
        texts = docs.select(
            text_digest(sanitize_text(text)).alias("digest"),
            sanitize_text(text).alias("text"),
        )
        candidates = texts.mapInArrow(
            partial(_extract_seeds, rule, BEYOND_DOCUMENT, seed_filter), SEED_SCHEMA
        )
        # Deduplicate so that identical texts and repeated passages within a text are verified only once.
        candidates = candidates.groupBy("digest", "seed", "context").agg(
            *_min_max_aggregates("first_word", "last_word")
        )
        candidates = candidates.join(item_seeds, "seed").withColumn(
            "agreeing", _max_matching_words(rule)
        )

        matches = (
            candidates.filter("agreeing >= needed")
            .groupBy("digest", "item_id")
            .agg(*_min_max_aggregates(*OVERLAP_COLUMNS))
        )
        overlaps = F.sort_array(
            F.collect_list(F.struct("item_id", *OVERLAP_COLUMNS))
        ).alias("overlaps")
        matches = checkpoints.keep(matches.groupBy("digest").agg(overlaps))
        seed_filter.destroy()

    result_columns = {
        "contaminated": F.col("overlaps").isNotNull(),
        "overlaps": F.coalesce("overlaps", F.array()),
    }
    return left_join_results(
        docs, text_digest(sanitize_text(text)), matches, "digest"
    ).withColumns(result_columns)


def _min_max_aggregates(min_column: str, *max_columns: str) -> list[Column]:
    return [
        F.min(min_column).alias(min_column),
        *(F.max(name).alias(name) for name in max_columns),
    ]


def _extract_seeds(
    rule: OverlapRule,
    beyond: int,
    wanted: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the seed and context for each mask at every position, applying the Bloom filter ``wanted`` if given."""
    for batch in split_batches(batches):
        words = TokenizedTexts.folded(batch["text"])
        hashes = words.hashes()
        for mask_index, mask in enumerate(rule.masks):
            starts = concat_ranges(
                words.offsets[:-1], np.maximum(words.lengths - len(mask) + 1, 0)
            )
            seeds = hash_at_offsets(
                hashes,
                starts,
                [offset for offset, bit in enumerate(mask) if bit == "1"],
                mask_index,
            )
            if wanted is not None:
                selected = wanted.value.select(seeds)
                starts, seeds = starts[selected], seeds[selected]
            rows = np.searchsorted(words.offsets, starts, "right") - 1
            context_indices = starts[:, None] + rule.context
            in_bounds = (context_indices >= words.offsets[rows, None]) & (
                context_indices < words.offsets[rows + 1, None]
            )
            context = np.where(
                in_bounds,
                (hashes.astype(np.int32) | 2)[context_indices * in_bounds],
                beyond,
            )
            first_words = starts - words.offsets[rows]
            yield pa.record_batch(
                {
                    "digest": batch["digest"].take(rows),
                    "n_words": words.lengths[rows],
                    "seed": seeds.view(np.int64),
                    "first_word": first_words,
                    "last_word": first_words + len(mask) - 1,
                    "context": list_array(
                        context.ravel(), np.arange(len(rows) + 1) * len(rule.context)
                    ),
                }
            )


def _max_matching_words(rule: OverlapRule) -> Column:
    """Return the maximum number of matching words in any window around a candidate match."""
    match_flags = F.zip_with(
        "context",
        "original",
        lambda doc_word, item_word: (doc_word == item_word).cast("bigint"),
    )
    window_masks = [
        ((1 << rule.window) - 1) << shift
        for shift in range(len(rule.context) - rule.window + 1)
    ]

    def max_window_matches(bits: Column) -> Column:
        return F.array_max(
            F.array(*[F.bit_count(bits.bitwiseAND(mask)) for mask in window_masks])
        )

    return F.aggregate(
        match_flags,
        F.lit(0).cast("bigint"),
        lambda acc, bit: 2 * acc + bit,
        max_window_matches,
    )
