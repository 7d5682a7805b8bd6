"""Queries for the three Gold marts, using a full rebuild or an incremental refresh per load."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import (
    MEMBER_PURCHASES,
    MONTHLY_ACTIVE,
    MONTHLY_SALES,
    Mart,
)
from tillhouse.operators.changes import build_before_after_images, union_all
from tillhouse.plans.gold import rebuild_mart
from tillhouse.plans.replay import replay_loads
from tillhouse.queries.inputs import read_mart_sources
from tillhouse.sources.archive import open_archive
from tillhouse.sources.scratch import create_local_df
from tillhouse.sources.warehouse import Warehouse


def gold_monthly_sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buyer count, receipt line count and total sales per month."""
    return _rebuild(spark, data_dir, MONTHLY_SALES)


def gold_monthly_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchasing members per month."""
    return _rebuild(spark, data_dir, MONTHLY_ACTIVE)


def gold_member_purchase_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count recorded days, purchase days and return days per member."""
    return _rebuild(spark, data_dir, MEMBER_PURCHASES)


def gold_refresh_monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the monthly sales mart after each load is merged."""
    return _union_mart_snapshots(
        spark, _replay(spark, data_dir, MONTHLY_SALES), MONTHLY_SALES
    )


def gold_refresh_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of the monthly active member mart after each load is merged."""
    return _union_mart_snapshots(
        spark, _replay(spark, data_dir, MONTHLY_ACTIVE), MONTHLY_ACTIVE
    )


def gold_refresh_member_purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the member mart rows inserted, updated or deleted by each member or summary load."""
    mart = MEMBER_PURCHASES
    snapshots = _replay(spark, data_dir, mart)
    before_after_df = build_before_after_images(
        _union_mart_snapshots(spark, snapshots, mart), list(snapshots), list(mart.keys)
    )
    return before_after_df.filter("NOT before <=> after").selectExpr(
        "loaded_at",
        *mart.keys,
        "CASE WHEN before IS NULL THEN 'ADDED' WHEN after IS NULL THEN 'REMOVED' ELSE 'CHANGED' END"
        " AS change",
        "after.*",
    )


def _rebuild(spark: SparkSession, data_dir: str, mart: Mart) -> DataFrame:
    return rebuild_mart(
        Warehouse.temporary(spark).batch, mart, read_mart_sources(spark, data_dir, mart)
    )


def _replay(
    spark: SparkSession, data_dir: str, mart: Mart
) -> dict[datetime, DataFrame]:
    return dict(
        replay_loads(spark, mart, open_archive(spark, data_dir).bronze_tables())
    )


def _union_mart_snapshots(
    spark: SparkSession, states: dict[datetime, DataFrame], mart: Mart
) -> DataFrame:
    snapshot_dfs = [
        df.withColumn("loaded_at", F.lit(loaded_at)) for loaded_at, df in states.items()
    ]
    return union_all(
        [
            create_local_df(spark, [], f"loaded_at timestamp, {mart.schema}"),
            *snapshot_dfs,
        ]
    )
