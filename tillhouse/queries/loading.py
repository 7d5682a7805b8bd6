"""Landing folder ingestion queries: individual loads, nightly runs and pre-load checks."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS
from tillhouse.functions.dates import get_scheduled_run_time
from tillhouse.operators.changes import union_all
from tillhouse.plans import bronze, nightly
from tillhouse.plans.snapshots import run_snapshot
from tillhouse.quality.documents import find_invalid_lines
from tillhouse.quality.monitoring import count_rows_by_layer
from tillhouse.schemas import MEMBERS
from tillhouse.sources.archive import open_archive
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import BUILD_LOG, LOAD_LOG, SNAPSHOT_LOG, Warehouse
from tillhouse.streaming.ingest import count_ingested_rows, ingest_landing

_OUTCOME_COLUMNS = ("status", "rows_loaded", "table_rows")


def nightly_stream_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly streaming job for each landing date and return the union of the marts."""
    layers = _run_every_night(spark, data_dir, nightly.run_stream_night).stream
    marts_df = union_all(
        layers.gold(mart).read().withColumn("mart", F.lit(name))
        for name, mart in MARTS.items()
    )
    measures = [measure for mart in MARTS.values() for measure in mart.measures]
    return marts_df.select("mart", "ym", "member_id", "member_name", *measures)


def nightly_batch_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly batch job for each landing date and return the model build log."""
    warehouse = _run_every_night(spark, data_dir, nightly.run_batch_night)
    return warehouse.read(BUILD_LOG).drop("executed_at")


def initial_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the earliest landing date into an empty warehouse and return row counts per table."""
    landing = open_archive(spark, data_dir).restore_landing()
    warehouse = Warehouse.temporary(spark)
    if first_day := min(landing.days(), default=None):
        nightly.run_initial_load(
            warehouse, landing, first_day, get_scheduled_run_time(first_day)
        )
    return count_rows_by_layer(warehouse)


def bronze_load_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load every landing date into Bronze and return the load log."""
    log_df = _run_every_night(spark, data_dir, bronze.load_all).read(LOAD_LOG)
    return log_df.select(
        "load_date", "collection_name", "load_type", *_OUTCOME_COLUMNS, "executed_at"
    )


def snapshot_only_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and snapshot only the members for each landing date and return the snapshot log."""

    def load_and_snapshot(
        warehouse: Warehouse, landing: LandingFolder, day: date, now: datetime
    ) -> None:
        bronze.load_collection(
            warehouse, landing, MEMBERS.name, bronze.FULL, day, now=now
        )
        run_snapshot(warehouse, day)

    return _run_every_night(spark, data_dir, load_and_snapshot).read(SNAPSHOT_LOG)


def bronze_load_collection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process manual load requests and return the result of each."""
    archive = open_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bronze.process_load_requests(
        warehouse, archive.restore_landing(), archive.table("load_calls")
    )
    return warehouse.read(LOAD_LOG).select("call_id", *_OUTCOME_COLUMNS, "message")


def stream_landing_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the landing folder as a stream and count stored and quarantined lines per file."""
    warehouse = Warehouse.temporary(spark)
    ingest_landing(warehouse, open_archive(spark, data_dir).restore_landing())
    return count_ingested_rows(warehouse)


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the files in the landing folder and whether each would be loaded."""
    return open_archive(spark, data_dir).restore_landing().inventory()


def landing_malformed_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lines in landing files that would abort a load or reach Silver without a key."""
    return find_invalid_lines(open_archive(spark, data_dir).landing_lines())


def _run_every_night(spark: SparkSession, data_dir: str, job: Callable) -> Warehouse:
    landing = open_archive(spark, data_dir).restore_landing()
    warehouse = Warehouse.temporary(spark)
    for day in landing.days():
        job(warehouse, landing, day, get_scheduled_run_time(day))
    return warehouse
