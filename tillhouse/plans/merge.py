"""Upsert a batch into a stored table with minimal shuffling and write amplification."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.upsert import UpsertRule, get_upsert_changes
from tillhouse.sources.keyed_table import KeyedTable, MergeCounts, as_inserts
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Marks


def merge_into(
    table: KeyedTable,
    source_df: DataFrame,
    rule: UpsertRule,
    marks: Marks | None = None,
) -> MergeCounts:
    """Upsert ``source_df`` according to ``rule`` and atomically commit any accepted rows.

    ``source_df`` is computed once. Only the target columns that the rule needs are scanned, and
    target rows are pruned with a Bloom filter of the source keys before the join.
    """
    if table.is_empty:
        return table.apply(
            as_inserts(source_df.alias("source").filter(rule.insert_if)), marks
        )
    with staged_with_filter(source_df, rule.key) as (batch_df, key_filter):
        return table.apply(
            get_upsert_changes(table.look_up(key_filter), batch_df, rule, "ym"), marks
        )


@contextmanager
def staged_with_filter(
    rows: DataFrame, key: str
) -> Iterator[tuple[DataFrame, BloomFilter]]:
    """Stage ``rows`` temporarily and yield them with a key Bloom filter sized to the row count."""
    metrics = Observation()
    with staged(rows.observe(metrics, F.expr("count(*) AS rows"))) as batch_df:
        yield batch_df, BloomFilter(batch_df, key, metrics.get["rows"])
