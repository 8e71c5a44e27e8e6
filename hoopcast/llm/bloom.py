"""Bloom filter prefiltering, to reduce the shuffle in joins where few rows have a match."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hoopcast.functions.expressions import to_columns
from hoopcast.operators.skew import BROADCAST_BYTES, HotKeys, Lookup, join_lookups

# This density gives a false positive rate of about 0.5%.
KEYS_PER_WORD = 4
# A word and its index take 16 bytes. Exceeding the capacity only raises the false positive rate.
MAX_WORDS = BROADCAST_BYTES // 16

# The four bits that a key sets, all within one word.
_BIT_MASK = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {6 * n}) & 63))" for n in range(4)
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter, stored as a table of 64-bit words that is always small enough to broadcast.

    ``scope`` is a SQL predicate that all its keys satisfy. Other rows are rejected without hashing.
    """

    words: DataFrame
    n_words: int
    keys: tuple[str, ...]
    scope: str = "true"

    @classmethod
    def of(
        cls, table: DataFrame, keys: Sequence[str], n_keys: int, scope: str = "true"
    ) -> BloomFilter:
        """Build a filter from a materialised table with at most ``n_keys`` keys."""
        n_words = min(n_keys // KEYS_PER_WORD + 1, MAX_WORDS)
        grouped = _with_word_index(table, keys, n_words).groupBy("bloom_word")
        words = grouped.agg(*to_columns(f"bit_or({_BIT_MASK}) AS bloom_bits"))
        return cls(words, n_words, tuple(keys), scope)

    def admitted(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the table. Key column types must match the table's."""
        return self._tested(rows.where(self.scope), True)

    def refused(self, rows: DataFrame) -> DataFrame:
        """Return the remaining rows, whose key is definitely not in the table."""
        return self._tested(rows, False)

    def _tested(self, rows: DataFrame, might_contain: bool) -> DataFrame:
        return (
            _with_word_index(rows, self.keys, self.n_words, self.scope)
            .join(F.broadcast(self.words), "bloom_word", "left")
            .where(
                f"coalesce(({_BIT_MASK}) & ~bloom_bits = 0, false) = {might_contain}"
            )
            .select(*rows.columns)
        )


def attach_to_few(
    rows: DataFrame,
    lookup: Lookup,
    how: str = "left",
    find_hot: Callable[[], HotKeys] | None = None,
) -> DataFrame:
    """Run a ``left`` or ``left_anti`` join of wide rows, most of which have no match in the lookup.

    The lookup is broadcast if its measured size allows. Otherwise the rows are scanned twice: those
    rejected by a Bloom filter on the lookup keys skip the shuffle, and the rest use a salted join.
    """
    if lookup.fits_broadcast:
        return join_lookups(rows, lookup, how=how)
    bloom_filter = BloomFilter.of(lookup.table, lookup.keys, lookup.table.count())
    joined = join_lookups(
        bloom_filter.admitted(rows), lookup, how=how, find_hot=find_hot
    )
    return joined.unionByName(bloom_filter.refused(rows), allowMissingColumns=True)


def _with_word_index(
    rows: DataFrame, keys: Sequence[str], n_words: int, scope: str = "true"
) -> DataFrame:
    hashed = rows.withColumn("key_hash", F.when(F.expr(scope), F.xxhash64(*keys)))
    return hashed.selectExpr(
        "*", f"pmod(shiftright(key_hash, 24), {n_words}) AS bloom_word"
    )
