"""A Bloom filter on join keys, used to drop non-matching rows before a shuffle.

This is a blocked Bloom filter: all bits for a key fall in one 64-bit word, and the non-zero words are stored as a
DataFrame. It is built by partial aggregation and probed by a broadcast join, both inside the JVM. Its size is bounded
regardless of the keys. The false positive rate is about 3% for up to 16 million keys and rises beyond that, but there
are no false negatives.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**21
# Above this many keys, the false positive rate exceeds 50%.
MAX_USEFUL_KEYS = 32 * MAX_WORDS

# Offsets of the hash segments that select a key's four bits. The lowest hash bits select its word.
_BIT_SHIFTS = (40, 46, 52, 58)


class KeyBloomFilter:
    """A Bloom filter over the ``keys`` columns of ``wanted``. Each plan that uses the filter scans ``wanted`` once."""

    def __init__(self, wanted: DataFrame, keys: Sequence[str]) -> None:
        self._keys = keys
        self._types = wanted.select(*keys).dtypes
        hash_sql = f"xxhash64({', '.join(keys)})"
        self._word = f"pmod({hash_sql}, {MAX_WORDS})"
        self._mask = " | ".join(
            f"shiftleft(1L, int(shiftright({hash_sql}, {shift}) & 63))"
            for shift in _BIT_SHIFTS
        )
        self._words = wanted.groupBy(F.expr(f"{self._word} AS _word")).agg(
            F.expr(f"bit_or({self._mask}) AS _bits")
        )

    def narrow(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter, including false positives.

        Keys of a different data type hash differently, so all rows are kept on a type mismatch.
        """
        return self._probe(rows, "left_semi") if self._fits(rows) else rows

    def rest(self, rows: DataFrame) -> DataFrame:
        """Return the rows that ``narrow`` drops, whose keys are definitely not in the filter."""
        return self._probe(rows, "left_anti") if self._fits(rows) else rows.limit(0)

    def _fits(self, rows: DataFrame) -> bool:
        return rows.select(*self._keys).dtypes == self._types

    def _probe(self, rows: DataFrame, how: str) -> DataFrame:
        may_match = F.expr(f"{self._word} = _word AND (({self._mask}) & ~_bits) = 0")
        return rows.join(F.broadcast(self._words), may_match, how)


def is_large(rows: DataFrame) -> bool:
    """Return whether the estimated size exceeds the broadcast threshold. Below it, filtering costs more than it saves."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        > threshold
    )


def bloom_prefilter(
    rows: DataFrame, wanted: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Drop most non-matching ``rows`` before a join with ``wanted``. Small inputs are returned unchanged."""
    return KeyBloomFilter(wanted, keys).narrow(rows) if is_large(rows) else rows
