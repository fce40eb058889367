"""A size-bounded Bloom filter for dropping rows with no join match before the shuffle."""

from dataclasses import dataclass
from typing import Self

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# 32 MB. An overfull filter lets more false positives through to the join but does not change the result.
MAX_WORDS = 1 << 22
# Offsets of the 6-bit fields in a key. Each field selects one bit to set in the key's 64-bit word.
SHIFTS = (40, 46, 52, 58)


@dataclass(frozen=True)
class KeyFilter:
    words: np.ndarray

    @classmethod
    def build(cls, df: DataFrame, key: Column) -> Self:
        """Build a filter from a column of 64-bit hashes. ``df`` is scanned twice."""
        words = np.zeros(min(MAX_WORDS, 1 << df.count().bit_length()), np.int64)
        bitmask_expr = " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned(key, {shift}) & 63))"
            for shift in SHIFTS
        )
        word_index = F.col("key").bitwiseAND(len(words) - 1).alias("place")
        bitmasks = (
            df.select(key.alias("key"))
            .groupBy(word_index)
            .agg(F.bit_or(F.expr(bitmask_expr)).alias("bits"))
            .toArrow()
        )
        words[bitmasks["place"].to_numpy()] = bitmasks["bits"].to_numpy()
        return cls(words)

    def select(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of keys that may be in the filter. False positives are possible; false negatives are not."""
        keys = keys.view(np.int64)
        words = self.words[keys & (len(self.words) - 1)]
        indices = np.flatnonzero((words >> ((keys >> SHIFTS[0]) & 63)) & 1)
        for shift in SHIFTS[1:]:
            indices = indices[
                (words[indices] >> ((keys[indices] >> shift) & 63)) & 1 == 1
            ]
        return indices
