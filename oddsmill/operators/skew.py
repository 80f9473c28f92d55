"""Lookup joins for skewed keys, using broadcasting, salting and Bloom filters."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftrightunsigned,
    xxhash64,
)

from oddsmill.sources.scratch import stage, stage_with_size

BROADCAST_BYTES = 16 << 20

# Number of salt buckets per join key, used when the lookup exceeds the broadcast threshold.
SLICES = 16_384

# Bloom filter size in 64-bit words: 8 MB including word indexes, regardless of the key count.
SIEVE_WORDS = 1 << 19

# With more keys per word, the Bloom filter's false positive rate would exceed 50%.
MOST_KEYS_PER_WORD = 32


class Lookup:
    """A lookup table with few rows per join key, eagerly staged and measured on creation."""

    def __init__(self, rows: DataFrame, *keys: str):
        self.keys = list(keys)
        self.rows, size = stage_with_size(rows)
        self.is_small = size <= BROADCAST_BYTES

    def attach(self, rows: DataFrame, spread_by: str, how: str = "left") -> DataFrame:
        """Join the lookup onto ``rows`` without sending all rows of a key to one task.

        A small lookup is broadcast. Otherwise rows are salted by ``spread_by``, which should vary
        within a key. Lookup rows are replicated only for the salts that occur, so rare keys add
        no overhead. The salted join reads ``rows`` twice, once for its keys only.
        """
        if self.is_small:
            return rows.join(broadcast(self.rows), self.keys, how)
        salted = rows.withColumn("_slice", pmod(xxhash64(spread_by), lit(SLICES)))
        replicated = (
            salted.select(*self.keys, "_slice").distinct().join(self.rows, self.keys)
        )
        return salted.join(replicated, [*self.keys, "_slice"], how).drop("_slice")

    def attach_to_few(self, rows: DataFrame, spread_by: str) -> DataFrame:
        """Run ``attach`` with Bloom prefiltering, for wide rows that mostly have no match."""
        return self.through_sieve(
            rows, lambda candidates: self.attach(candidates, spread_by)
        )

    def through_sieve(
        self, rows: DataFrame, join: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Apply ``join``, a left join with the lookup, bypassing it for rows that cannot match.

        If the lookup is too large to broadcast, a Bloom filter of its keys is broadcast instead.
        Only rows that pass the filter are shuffled, at the cost of an extra scan of ``rows``.
        """
        if self.is_small or self.rows.count() > SIEVE_WORDS * MOST_KEYS_PER_WORD:
            return join(rows)
        word, mask = self._place_in_sieve()
        bloom_filter = stage(
            self.rows.groupBy(word.alias("_word")).agg(bit_or(mask).alias("_bits"))
        )
        probed = rows.withColumn("_word", word).join(
            broadcast(bloom_filter), "_word", "left"
        )
        may_match = col("_bits").bitwiseAND(mask).eqNullSafe(mask)
        candidates, unmatched = (
            probed.filter(cond).drop("_word", "_bits")
            for cond in (may_match, ~may_match)
        )
        return join(candidates).unionByName(unmatched, allowMissingColumns=True)

    def _place_in_sieve(self) -> tuple[Column, Column]:
        """Return a key's Bloom filter word index and three-bit mask.

        Keys are cast to the lookup's types, as equal values of different types hash differently.
        """
        key_hash = xxhash64(
            *(col(k).try_cast(self.rows.schema[k].dataType) for k in self.keys)
        )
        positions = (
            shiftrightunsigned(key_hash, shift).bitwiseAND(63) for shift in (46, 52, 58)
        )
        one = lit(1).cast("long")
        a, b, c = (
            call_function("shiftleft", one, pos.cast("int")) for pos in positions
        )
        return pmod(key_hash, lit(SIEVE_WORDS)), a.bitwiseOR(b).bitwiseOR(c)
