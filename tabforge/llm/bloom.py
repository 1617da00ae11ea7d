"""A size-bounded Bloom filter, built with Spark and probed with NumPy inside tasks.

All bits of a key lie in one 64-bit word (Putze, Sanders and Singler 2007), so a probe is one read.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabforge.runtime import checkpoint

KEYS_PER_WORD = 2
# Offsets of the 6-bit hash fields that each select a bit. The remaining bits select the word.
BIT_OFFSETS = (0, 6, 12, 18)
WORD_OFFSET = 24


@dataclass(frozen=True)
class BloomFilter:
    """An approximate set of hashes, with possible false positives but no false negatives."""

    words: np.ndarray

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return a mask of the unsigned hashes that may be in the filter."""
        masks = np.zeros_like(hashes)
        for offset in BIT_OFFSETS:
            masks |= np.uint64(1) << (hashes >> offset & 63)
        return self.words[(hashes >> WORD_OFFSET) % len(self.words)] & masks == masks


def build_bloom_filter(hashes: DataFrame, max_bytes: int) -> BloomFilter:
    """Build a filter from a well-mixed 64-bit ``hash`` column, collecting only the bit array."""
    checkpointed = checkpoint(hashes.select("hash"))
    words = np.zeros(
        max(min(checkpointed.count() // KEYS_PER_WORD, max_bytes // 8), 1), np.int64
    )
    word_index = F.shiftrightunsigned("hash", WORD_OFFSET) % len(words)
    mask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(hash, {n}) & 63))" for n in BIT_OFFSETS
    )
    masks = (
        checkpointed.groupBy(word_index.cast("int"))
        .agg(F.bit_or(F.expr(mask_sql)))
        .toArrow()
    )
    words[masks[0].to_numpy()] = masks[1].to_numpy()
    return BloomFilter(words.view(np.uint64))
