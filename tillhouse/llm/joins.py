"""Join helpers that avoid shuffling text where the measured size of the lookup side allows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.bloom import BloomFilter
from tillhouse.sources.scratch import materialize

BROADCAST_BYTES = 32 << 20

_NARROW_ROW_BYTES = 64


def materialize_lookup(
    rows: DataFrame, row_bytes: int = _NARROW_ROW_BYTES
) -> DataFrame:
    """Materialize rows of at most ``row_bytes`` each, with a broadcast hint if they fit the limit.

    Larger tables use a shuffle join. Once materialized, they feed that join through a plain
    exchange, which lets adaptive query execution (AQE) split a skewed key on the other side.
    """
    materialized = materialize(rows)
    return (
        F.broadcast(materialized)
        if materialized.count() * row_bytes <= BROADCAST_BYTES
        else materialized
    )


class DocumentIdSet:
    """A set of ``doc_id`` values for filtering wide rows, using null-safe equality.

    Sets too large to broadcast use a shuffle join, restricted to rows that pass a bounded-size
    Bloom filter. This avoids shuffling the text of nearly all non-matching rows.
    """

    def __init__(self, rows: DataFrame):
        doc_ids = materialize(rows.select("doc_id"))
        n_ids = doc_ids.count()
        can_broadcast = n_ids * _NARROW_ROW_BYTES <= BROADCAST_BYTES
        self._ids = F.broadcast(doc_ids) if can_broadcast else doc_ids
        self._filter = (
            None if can_broadcast else BloomFilter(doc_ids, "bigint(doc_id)", n_ids)
        )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id is in the set."""
        return self._joined(docs, "semi")

    def exclude(self, docs: DataFrame) -> DataFrame:
        """Return the rows whose id is not in the set."""
        unmatched = self._joined(docs, "anti")
        return (
            self._filter.impossible(docs).union(unmatched)
            if self._filter
            else unmatched
        )

    def _joined(self, docs: DataFrame, how: str) -> DataFrame:
        candidates = self._filter.possible(docs) if self._filter else docs
        join_condition = F.expr("docs.doc_id <=> ids.doc_id")
        return candidates.alias("docs").join(
            self._ids.alias("ids"), join_condition, how
        )
