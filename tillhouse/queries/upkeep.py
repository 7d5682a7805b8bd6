"""Warehouse maintenance: backfills, erasure, schema migration, time zone rebuilds, SQL models."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS, MEMBER_PURCHASES
from tillhouse.functions.dates import get_scheduled_run_time
from tillhouse.operators.changes import union_all
from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.versions import get_latest_load
from tillhouse.parallel import run_together
from tillhouse.plans import silver
from tillhouse.plans.erasure import erase_members
from tillhouse.plans.gold import rebuild_mart
from tillhouse.plans.migration import add_columns
from tillhouse.plans.models import read_stored_models
from tillhouse.plans.nightly import load_into_both_paths
from tillhouse.plans.snapshots import snapshot_members
from tillhouse.plans.sql_models import build_sql_models
from tillhouse.plans.zones import count_period_shifts, rebuild_in_time_zone
from tillhouse.quality.reconcile import flag_version_regressions
from tillhouse.queries.inputs import union_table_reports
from tillhouse.schemas import (
    COLLECTIONS,
    MEMBERS,
    TRANSACTIONS,
    Collection,
    Field,
    FieldType,
)
from tillhouse.sources.archive import Archive, open_archive
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import MEMBER_EXPORTS, MEMBER_HISTORY, Warehouse
from tillhouse.streaming.merge import merge_new_loads

PAYMENT_FIELDS = (
    Field("payment_type", FieldType.TEXT, 1000),
    Field("coupon_code", FieldType.TEXT, 1000, exported_as="coupon.code"),
)

REBUILD_TIME_ZONES = ("UTC", "America/New_York")

TAX_MODELS = {
    "monthly_tax": """
        SELECT ym, store_code, tax_rate, count(DISTINCT transaction_id) AS receipts,
               sum(line_count) AS line_count, sum(net_sales) AS net_sales, sum(tax) AS tax
        FROM receipt_tax
        GROUP BY ym, store_code, tax_rate
    """,
    "receipt_tax": """
        SELECT ym, store_code, tax_rate, transaction_id, count(*) AS line_count,
               sum(amount_exclude_tax) AS net_sales,
               sum(amount_include_tax - amount_exclude_tax) AS tax
        FROM batch_silver_transactions
        WHERE amount_exclude_tax IS NOT NULL AND amount_include_tax IS NOT NULL
        GROUP BY ym, store_code, tax_rate, transaction_id
    """,
}


def bronze_backfill_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill the second-to-last day after the last and return both paths' Silver rows."""
    landing = open_archive(spark, data_dir).restore_landing()
    warehouse = Warehouse.temporary(spark)
    days = landing.days()
    backfill_day = days.pop(-2) if len(days) > 1 else None
    for day in days:
        load_into_both_paths(warehouse, landing, day, get_scheduled_run_time(day))

    paths = {"stream": warehouse.stream, "batch": warehouse.batch}
    tables = {
        (path, c): paths[path].silver(c) for path in paths for c in COLLECTIONS.values()
    }
    before_backfill = {
        key: table.read().filter(F.lit(bool(backfill_day)))
        for key, table in tables.items()
    }
    if backfill_day:
        load_into_both_paths(
            warehouse,
            landing,
            backfill_day,
            get_scheduled_run_time(days[-1]) + timedelta(hours=1),
        )
    return union_all(
        flag_version_regressions(
            table.read(), before_backfill[path, collection], collection
        ).select(
            F.lit(path).alias("path"), F.lit(collection.name).alias("table_name"), "*"
        )
        for (path, collection), table in tables.items()
    )


def closed_account_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Populate a warehouse, erase closed accounts and return before and after counts per table."""
    warehouse = _build_populated_warehouse(open_archive(spark, data_dir))
    before_df = materialize(_count_identifiers(warehouse)).alias("before")
    erase_members(warehouse)
    after_df = _count_identifiers(warehouse).alias("after")
    return before_df.join(after_df, ["layer", "table_name"]).selectExpr(
        "layer",
        "table_name",
        "before.rows AS rows_before",
        "after.rows AS rows_after",
        "IF(table_name = 'transactions', before.identified - after.identified, 0) AS rows_blanked",
        "after.ids AS ids_after",
    )


def silver_schema_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add payment type and coupon code columns before the last load and return the Silver lines."""
    archive = open_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    table = warehouse.stream.silver(TRANSACTIONS)
    stream_df = archive.bronze_stream(TRANSACTIONS)
    is_earlier_load = F.col("loaded_at") < max(
        archive.load_times(TRANSACTIONS), default=None
    )

    merge_new_loads(
        warehouse, TRANSACTIONS, stream_df.filter(is_earlier_load), "earlier_loads"
    )
    add_columns(
        table,
        archive.bronze(TRANSACTIONS).filter(is_earlier_load),
        TRANSACTIONS,
        PAYMENT_FIELDS,
    )
    merge_new_loads(
        warehouse, TRANSACTIONS, stream_df.filter(~is_earlier_load), "last_load"
    )
    return table.read()


def time_zone_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows whose day or month changes when rebuilt in UTC or New York time."""
    bronze_tables = open_archive(spark, data_dir).bronze_tables()
    warehouse = Warehouse.temporary(spark)

    def build_shift_report(zone: str) -> DataFrame:
        tables = rebuild_in_time_zone(warehouse, bronze_tables, zone)
        report_df = union_table_reports(
            lambda collection: count_period_shifts(tables[collection.name], collection)
        )
        return report_df.select(F.lit(zone).alias("zone"), "*")

    return union_all(
        run_together(
            spark, [partial(build_shift_report, zone) for zone in REBUILD_TIME_ZONES]
        )
    )


def user_sql_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Materialize and rebuild two SQL models; return consumption tax by month, store and rate."""
    archive = open_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    bronze_df = archive.bronze(TRANSACTIONS)
    silver_table = warehouse.batch.silver(TRANSACTIONS)
    is_first_load = archive.first_and_later_loads(TRANSACTIONS)["first_load"]
    for source_df in (bronze_df.filter(is_first_load), bronze_df):
        silver.full_refresh(silver_table, source_df, TRANSACTIONS)
        build_sql_models(warehouse, TAX_MODELS)
    return Warehouse(spark, warehouse.root).read("models.monthly_tax")


def _build_populated_warehouse(archive: Archive) -> Warehouse:
    """Create a temporary warehouse from all archived loads and build its batch tables."""
    warehouse = Warehouse.temporary(archive.spark)

    def populate_tables(collection: Collection) -> None:
        loads_df = archive.bronze(collection)
        bronze_table = warehouse.bronze(collection)
        if collection.full_export:
            warehouse.table(MEMBER_EXPORTS).append(bronze_table.clustered(loads_df))
            bronze_table.overwrite(get_latest_load(loads_df))
            silver.refresh_members(warehouse.batch)
            snapshot_members(warehouse, loads_df)
        else:
            bronze_table.append(loads_df)
            silver.update_batch_silver(warehouse, collection, rebuild=True)

    run_together(
        archive.spark,
        [partial(populate_tables, collection) for collection in COLLECTIONS.values()],
    )
    build_mart = partial(
        rebuild_mart, warehouse.batch, silver=read_stored_models(warehouse.batch)
    )
    run_together(archive.spark, [partial(build_mart, mart) for mart in MARTS.values()])
    return warehouse


def _count_identifiers(warehouse: Warehouse) -> DataFrame:
    """Count total rows, non-null member or card IDs, and distinct IDs per table."""
    dfs_by_table = {
        ("HISTORY", "member_history"): warehouse.read(MEMBER_HISTORY).select(
            "member_id"
        ),
        ("GOLD", MEMBER_PURCHASES.name): warehouse.batch.gold(MEMBER_PURCHASES).read(),
    }
    for name, collection in COLLECTIONS.items():
        id_column = "card_number" if collection is TRANSACTIONS else "member_id"
        raw_df = warehouse.read(
            MEMBER_EXPORTS if collection is MEMBERS else f"bronze.{name}"
        )
        dfs_by_table["BRONZE", name] = conform_to_schema(
            raw_df, collection, [id_column]
        )
        dfs_by_table["SILVER", name] = (
            warehouse.batch.silver(collection).read().select(id_column)
        )
    return union_all(
        df.agg(
            F.lit(layer).alias("layer"),
            F.lit(name).alias("table_name"),
            F.count("*").alias("rows"),
            F.count(df[0]).alias("identified"),
            F.count_distinct(df[0]).alias("ids"),
        )
        for (layer, name), df in dfs_by_table.items()
    )
