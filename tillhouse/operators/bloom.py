"""A Bloom filter built from Spark expressions, used to prefilter a large table during the scan.

This is a split-block filter: each key hashes to a block of eight 64-bit words and sets one bit per
word. The blocks are stored as rows of a size-bounded broadcast table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At 32 keys per block, the false positive rate is 0.1%. At MAX_BLOCKS the broadcast is about
# 400 MB; beyond 130 million keys the filter stops growing and the false positive rate rises.
MAX_BLOCKS = 1 << 22
_KEYS_PER_BLOCK = 32
_WORDS = range(8)


class BloomFilter:
    """A Bloom filter over column ``key`` of ``keys``, sized for about ``n_keys`` rows."""

    def __init__(self, keys: DataFrame, key: str, n_keys: int):
        block_id = f"pmod(xxhash64({key}, 1), {min(n_keys // _KEYS_PER_BLOCK + 1, MAX_BLOCKS)})"
        masks = [
            f"shiftleft(1L, int(shiftright(xxhash64({key}), {6 * n}) & 63))"
            for n in _WORDS
        ]
        blocks = keys.groupBy(F.expr(f"{block_id} AS _block")).agg(
            *[F.expr(f"bit_or({masks[n]}) AS _word{n}") for n in _WORDS]
        )
        self._blocks = F.broadcast(blocks)
        bit_checks = [f"(_word{n} & {masks[n]}) != 0" for n in _WORDS]
        self._passes = F.expr(" AND ".join([f"_block = {block_id}", *bit_checks]))

    def possible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key may be in the filter: all matches, plus any false positives."""
        return df.join(self._blocks, self._passes, "left_semi")

    def impossible(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is definitely absent, the complement of ``possible``."""
        return df.join(self._blocks, self._passes, "left_anti")
