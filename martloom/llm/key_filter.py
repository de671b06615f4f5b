"""A Bloom filter for dropping non-matching keys before a join."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The filter is capped at 16 MiB. Exceeding its capacity adds false positives but never causes false negatives.
_LEAST_WORDS, _MOST_WORDS = 2**15, 2**21
# Each key sets three bits in one word. The bit indices and the word index are read from these offsets in the key.
_BIT_PLACES, _WORD_PLACE = (8, 14, 20), 32


@dataclass(frozen=True)
class KeyFilter:
    words: np.ndarray

    def passing(self, keys: np.ndarray) -> np.ndarray:
        """Return the indices of the keys that may be in the set."""
        words = self.words[(keys >> _WORD_PLACE) & (len(self.words) - 1)]
        indices = np.flatnonzero(words)
        for shift in _BIT_PLACES:
            indices = indices[
                ((words[indices] >> ((keys[indices] >> shift) & 63)) & 1).astype(bool)
            ]
        return indices

    def passes(self, key: Column) -> Column:
        """Return a boolean column that is true if ``key`` may be in the set. Keys must not be null."""

        @F.arrow_udf("boolean")
        def might_contain(keys: pa.Array) -> pa.Array:
            mask = np.zeros(len(keys), bool)
            mask[self.passing(keys.to_numpy())] = True
            return pa.array(mask)

        return might_contain(key)


def key_filter(keys: DataFrame) -> KeyFilter:
    """Build a filter from a single column of 64-bit hashes. Bits are set on executors; only words are collected."""
    num_words = min(max(1 << keys.count().bit_length(), _LEAST_WORDS), _MOST_WORDS)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in _BIT_PLACES
    )
    by_word = keys.toDF("key").groupBy(
        F.shiftright("key", _WORD_PLACE).bitwiseAND(num_words - 1).alias("word")
    )
    nonzero_words = by_word.agg(F.bit_or(F.expr(bitmask_sql)).alias("bits")).toArrow()
    words = np.zeros(num_words, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return KeyFilter(words)
