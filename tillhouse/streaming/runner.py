"""Run streaming queries over all available data with exactly-once micro-batch semantics."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table import Marks, Table


@dataclass(frozen=True)
class MicroBatch:
    """The rows of one micro-batch, with its consumer name and batch ID.

    Spark may replay the last batch after a restart. To stay idempotent, a sink commits ``marks``
    with each table write and skips tables for which the batch is no longer pending.
    """

    rows: DataFrame
    consumer: str
    number: int

    @property
    def marks(self) -> Marks:
        return {self.consumer: self.number}

    def is_pending(self, table: Table | KeyedTable) -> bool:
        return table.marks.get(self.consumer) != self.number


def appended_rows(table: Table) -> DataFrame:
    """Read an append-only table as a file stream. Each write arrives in a single micro-batch.

    If the table has been fully overwritten, the stream starts from that write.
    """
    table.create()
    first_write_id = min(
        (write_id for write_id, _ in table.folders), default=table.writes
    )
    # By default Spark ignores files that are a week older than the newest one it has seen.
    reader = table.spark.readStream.options(maxFileAge="36500d", basePath=table.path)
    stream_df = reader.schema(table.layout).parquet(
        f"{escape_glob(table.path)}/write=*"
    )
    return stream_df.filter(f"write >= {first_write_id}").select(*table.columns)


def run_stream(
    stream_df: DataFrame,
    target: Table | KeyedTable,
    consumer: str,
    process_batch: Callable[[MicroBatch], object],
    trigger_interval: str | None = None,
) -> None:
    """Pass all rows that ``consumer`` has not yet processed to ``process_batch``, then stop.

    ``process_batch`` is not called if there are no new rows. If ``trigger_interval`` is set, e.g.
    to ``"1 minute"``, keep polling for new rows until the query is stopped.

    The checkpoint is stored in the ``target`` table's directory, so the table and its stream
    offsets are moved, restored or dropped together.
    """

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        process_batch(MicroBatch(batch_df, consumer, batch_id))

    writer = stream_df.writeStream.foreachBatch(handle_batch)
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    query = writer.start(checkpointLocation=f"{target.path}/_checkpoints/{consumer}")
    try:
        query.awaitTermination()
    finally:
        query.stop()
