"""Deterministic, size-bounded sampling for the steps that fit on a sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: str, size: int, population: int) -> DataFrame:
    """Sample up to ``size`` of roughly ``population`` rows, taking the smallest ``key`` hashes."""
    key_hash = F.xxhash64(key)
    return (
        df.filter(is_sample_candidate(key_hash, size, population))
        .orderBy(key_hash)
        .limit(size)
    )


def is_sample_candidate(
    key_hash: Column, size: int, population: Column | int
) -> Column:
    """Check whether a 64-bit hash is low enough to be among a population's ``size`` smallest.

    About ``2 * size`` rows pass, so the single task that sorts them does the same amount of work
    regardless of table size.
    """
    return (key_hash / 2.0**64 + 0.5) * population <= 2 * size + 64
