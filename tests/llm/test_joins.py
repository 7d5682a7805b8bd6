"""Tests for filtering documents by id, below and above the broadcast limit, on synthetic rows."""

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table
from tests.support import to_multiset
from tillhouse.llm import joins


@pytest.mark.parametrize(
    "limit", [joins.BROADCAST_BYTES, -1], ids=["broadcast", "filtered"]
)
@pytest.mark.parametrize(
    "ids", [[], [2, 2, 9], [None, 1]], ids=["empty", "repeated", "null"]
)
def test_every_row_is_either_selected_or_excluded(spark, monkeypatch, limit, ids):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", limit)
    rows = [(1, "a"), (2, "b"), (2, "b"), (3, None), (None, "c")]
    docs = table(spark, rows, "doc_id int, text string")
    id_set = joins.DocumentIdSet(table(spark, [(n,) for n in ids], "doc_id long"))

    assert id_set.exclude(docs).columns == id_set.select(docs).columns == docs.columns
    assert to_multiset(id_set.select(docs)["doc_id", "text"]) == to_multiset(
        r for r in rows if r[0] in ids
    )
    assert to_multiset(id_set.exclude(docs)["doc_id", "text"]) == to_multiset(
        r for r in rows if r[0] not in ids
    )


def test_large_id_set_avoids_shuffling_unmatched_rows(spark, shuffled_joins):
    docs = spark.range(0, 50_000, 1, 5).selectExpr(
        "id AS doc_id", "id div 10000 AS home"
    )
    unmatched_docs = joins.DocumentIdSet(docs.filter("doc_id % 5 = 0")).exclude(docs)
    partition_changes = to_multiset(
        unmatched_docs.select(F.spark_partition_id() != F.col("home"))
    )
    assert partition_changes.total() == 40_000
    assert partition_changes[(True,)] < 400
