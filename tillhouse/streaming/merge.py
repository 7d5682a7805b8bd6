"""Streaming upserts from Bronze to Silver. Only a strictly newer version replaces a row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.operators.changes import filter_inserts
from tillhouse.operators.versions import parse_versions
from tillhouse.plans.migration import get_stored_collection
from tillhouse.plans.silver import merge_batch, merge_loads
from tillhouse.schemas import Collection
from tillhouse.sources.keyed_table import MergeCounts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, appended_rows, run_stream


def merge_new_loads(
    warehouse: Warehouse,
    collection: Collection,
    bronze: DataFrame | None = None,
    consumer: str = "bronze_loads",
) -> MergeCounts:
    """Merge unprocessed loads into Silver in order. Nothing is written if there are none.

    ``bronze`` defaults to a stream over the collection's Bronze table. A custom stream must also
    deliver complete loads in order, and needs its own ``consumer`` name if both are used.
    """
    silver_table = warehouse.stream.silver(collection)
    merge_counts = []

    def process_batch(batch: MicroBatch) -> None:
        versions = parse_versions(
            batch.rows, get_stored_collection(collection, silver_table)
        )
        merge_counts.append(merge_loads(silver_table, versions, collection.key))

    stream_df = (
        appended_rows(warehouse.bronze(collection)) if bronze is None else bronze
    )
    run_stream(stream_df, silver_table, consumer, process_batch)
    return sum(merge_counts, MergeCounts())


def merge_change_feed(
    warehouse: Warehouse, collection: Collection, feed_df: DataFrame
) -> None:
    """Merge unprocessed change feed rows (Bronze rows with a ``change_action``) into Silver.

    Only inserts are applied, including those from in-place corrections, so purging Bronze never
    deletes a Silver row. Inserts keep their original load timestamps, so they are merged as one
    batch.
    """
    silver_table = warehouse.stream.silver(collection)

    def process_batch(batch: MicroBatch) -> None:
        if batch.is_pending(silver_table):
            versions = parse_versions(
                batch.rows, get_stored_collection(collection, silver_table)
            )
            merge_batch(silver_table, versions, collection.key, batch.marks)

    run_stream(filter_inserts(feed_df), silver_table, "change_feed", process_batch)
