"""Rebuild Silver and Gold for another business time zone, alongside the Tokyo-time tables."""

from __future__ import annotations

import re
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS
from tillhouse.functions.dates import BUSINESS_TIMEZONE, ym_sql, ymd_sql, timezone_sql
from tillhouse.operators.versions import get_current_rows
from tillhouse.parallel import run_together
from tillhouse.schemas import COLLECTIONS, Collection, FieldType
from tillhouse.sources.warehouse import Warehouse


def rebuild_in_time_zone(
    warehouse: Warehouse, bronze_tables: Mapping[str, DataFrame], time_zone: str
) -> dict[str, DataFrame]:
    """Write the current Bronze rows to Silver in ``time_zone`` local time, then build the marts.

    Each zone has its own layers, e.g. ``america_new_york_silver`` and ``america_new_york_gold``,
    so the nightly merges never mix time zones in one table. Silver rows also keep ``tokyo_ym`` and
    ``tokyo_ymd``. Returns the stored Silver tables, keyed by collection name.
    """
    prefix = re.sub("[^a-z0-9]+", "_", time_zone.lower().replace("+", "_plus_"))

    def build_silver_table(collection: Collection) -> DataFrame:
        df = _get_current_rows_in_time_zone(
            bronze_tables[collection.name], collection, time_zone
        )
        return warehouse.store(f"{prefix}_silver.{collection.name}", df).read()

    silver_tasks = [
        partial(build_silver_table, collection) for collection in COLLECTIONS.values()
    ]
    silver_tables = dict(
        zip(COLLECTIONS, run_together(warehouse.spark, silver_tasks), strict=True)
    )
    mart_tasks = [
        partial(warehouse.store, f"{prefix}_gold.{name}", mart.build(silver_tables))
        for name, mart in MARTS.items()
    ]
    run_together(warehouse.spark, mart_tasks)
    return silver_tables


def count_period_shifts(silver: DataFrame, collection: Collection) -> DataFrame:
    """Count a rebuilt table's rows and date changes, grouped by Tokyo month and local month."""
    return silver.groupBy("tokyo_ym", "ym").agg(
        F.count("*").alias("row_count"),
        F.expr("count_if(ymd != tokyo_ymd) AS day_changed"),
        F.min(collection.period_field).alias("first_time"),
        F.max(collection.period_field).alias("last_time"),
    )


def _get_current_rows_in_time_zone(
    bronze_df: DataFrame, collection: Collection, time_zone: str
) -> DataFrame:
    """Return the current rows with their timestamps converted to ``time_zone``.

    Versions are selected in UTC because local time moves backwards when daylight saving ends.
    """

    def local_time_sql(column: str, target_zone: str = time_zone) -> str:
        return f"convert_timezone('UTC', {timezone_sql(target_zone)}, {column})"

    period_col = collection.period_field
    exprs = {
        f.name: local_time_sql(f.name)
        for f in collection.fields
        if f.kind is FieldType.TIME
    }
    exprs |= {"ym": ym_sql(exprs[period_col]), "ymd": ymd_sql(exprs[period_col])}
    return get_current_rows(bronze_df, collection.in_zone("UTC")).selectExpr(
        *[f"{exprs.get(name, name)} AS {name}" for name in collection.columns],
        f"{ym_sql(local_time_sql(period_col, BUSINESS_TIMEZONE))} AS tokyo_ym",
        f"{ymd_sql(local_time_sql(period_col, BUSINESS_TIMEZONE))} AS tokyo_ymd",
    )
