"""Continuously ingest export files from the landing folder and quarantine malformed lines."""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import resolve_now, scheduled_run_time_column
from tillhouse.functions.fields import is_json_value
from tillhouse.operators.changes import union_all
from tillhouse.parallel import run_together
from tillhouse.schemas import COLLECTIONS, MEMBERS
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import MEMBER_EXPORTS, QUARANTINE, Warehouse
from tillhouse.streaming.runner import MicroBatch, run_stream


def ingest_landing(
    warehouse: Warehouse,
    landing: LandingFolder,
    max_files_per_batch: int | None = None,
    now: datetime | None = None,
    every: str | None = None,
) -> None:
    """Append the lines of all unprocessed export files, including member exports, to Bronze.

    Unlike the nightly load, this never rejects a file: malformed lines are quarantined with their
    source file path. Use either this job or the nightly load for a warehouse, not both. The job
    stops once it has caught up, unless ``every`` sets a trigger interval to poll for new files.
    """

    def process_batch(batch: MicroBatch) -> None:
        bronze_table_name = F.concat(F.lit("bronze."), "collection_name")
        routed_df = batch.rows.withColumns(
            {
                "loaded_at": F.lit(resolve_now(now)),
                "target": F.when(
                    is_json_value("line_text"), bronze_table_name
                ).otherwise(QUARANTINE),
            }
        )
        with staged(routed_df, ["target"]) as lines_df:
            targets = [
                row.target for row in lines_df.select("target").distinct().collect()
            ]
            run_together(
                warehouse.spark,
                [partial(write_to_target, batch, lines_df, name) for name in targets],
            )

    def write_to_target(batch: MicroBatch, lines_df: DataFrame, target: str) -> None:
        target_df = lines_df.filter(F.col("target") == target).selectExpr(
            "*", "line_text AS raw_data"
        )
        dfs_by_table = {target: target_df}
        if target == f"bronze.{MEMBERS.name}":
            # Use the scheduled run time so an export split across micro-batches stays one load.
            dfs_by_table[MEMBER_EXPORTS] = target_df.withColumn(
                "loaded_at", scheduled_run_time_column("load_date")
            )
        for name, df in dfs_by_table.items():
            if batch.is_pending(warehouse.table(name)):
                warehouse.table(name).append(df, marks=batch.marks)

    exports_df = landing.stream_exports(max_files_per_batch)
    run_stream(
        exports_df, warehouse.table(QUARANTINE), "landing_ingest", process_batch, every
    )


def count_ingested_rows(warehouse: Warehouse) -> DataFrame:
    """Count Bronze ``documents`` and ``quarantined`` lines per collection and load date."""
    bronze_dfs = [
        warehouse.bronze(collection).read().withColumn("collection_name", F.lit(name))
        for name, collection in COLLECTIONS.items()
    ]
    lines_df = union_all([*bronze_dfs, warehouse.read(QUARANTINE)])
    return lines_df.groupBy("collection_name", "load_date").agg(
        F.count_if(F.isnull("file_path")).alias("documents"),
        F.count("file_path").alias("quarantined"),
    )
