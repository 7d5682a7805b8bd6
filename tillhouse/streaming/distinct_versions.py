"""Emit each receipt line version exactly once, regardless of duplicate or late delivery."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.conform import conform_to_schema
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.memory import rows_new_to
from tillhouse.streaming.runner import MicroBatch, run_stream


def collect_line_versions(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Append previously unseen line versions to ``live.line_versions``.

    Rows are deduplicated on the key and all typed values, so reloading a record or changing its
    JSON formatting does not create a new version.
    """
    table = warehouse.table("live.line_versions")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_pending(table):
            return
        keyed_df = conform_to_schema(batch.rows, TRANSACTIONS, table.columns).dropna(
            subset=TRANSACTIONS.key
        )
        with rows_new_to(table, keyed_df) as new_df:
            table.append(table.clustered(new_df), marks=batch.marks)

    run_stream(bronze, table, "line_versions", process_batch)
    return table
