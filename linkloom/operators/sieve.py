"""Bloom filter for dropping unmatched rows before a join shuffles them.

A key table grows with the data, so it can't be broadcast, but its Bloom filter can. Each key sets
three bits of one 64-bit word. There are no false negatives, and the false positive rate is about
1%. The filter is capped at ``MAX_WORDS``, beyond which that rate rises. It is only an optimization
and must be followed by an exact join or filter.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linkloom.operators.lineage import staged

KEYS_PER_WORD = 4
# Each word is stored as two longs (index and bits), so a filter never exceeds 32 MB.
MAX_WORDS = 1 << 21


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``n_words`` words; ``words`` stores only the nonzero ones."""

    words: DataFrame
    n_words: int

    @classmethod
    def of(cls, df: DataFrame, key: Column | str) -> BloomFilter:
        """Build a filter from a materialized table's keys. Probe keys must have the same type."""
        n_words = min(df.count() // KEYS_PER_WORD + 1, MAX_WORDS)
        hashed = df.select(F.xxhash64(key).alias("sieve_hash"))
        by_word = hashed.groupBy(_word_index(n_words).alias("sieve_word"))
        return cls(
            staged(by_word.agg(F.bit_or(_bit_mask()).alias("sieve_bits"))), n_words
        )

    def marked(self, df: DataFrame, key: Column | str, output_col: str) -> DataFrame:
        """Add a boolean ``output_col`` that is false only if the row's key is definitely absent."""
        hashed = df.withColumn("sieve_hash", F.xxhash64(key))
        join_condition = _word_index(self.n_words) == F.col("sieve_word")
        might_contain = (
            _bit_mask().bitwiseAND(F.col("sieve_bits")).eqNullSafe(_bit_mask())
        )
        joined = hashed.join(F.broadcast(self.words), join_condition, "left")
        return joined.withColumn(output_col, might_contain).drop(
            "sieve_hash", "sieve_word", "sieve_bits"
        )

    def passing(self, df: DataFrame, key: Column | str) -> DataFrame:
        """Keep the rows whose key may be in the filter, including false positives."""
        return (
            self.marked(df, key, "sieve_passes")
            .filter("sieve_passes")
            .drop("sieve_passes")
        )


def _word_index(n_words: int) -> Column:
    return F.shiftrightunsigned("sieve_hash", 18) % n_words


def _bit_mask() -> Column:
    bits = (
        F.expr(f"shiftleft(1L, int((sieve_hash >> {shift}) & 63))")
        for shift in (0, 6, 12)
    )
    return reduce(lambda acc, bit: acc.bitwiseOR(bit), bits)
