"""Ingestion monitoring: row counts, empty-table alerts, freshness checks and the load log audit."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS
from tillhouse.functions.dates import resolve_now
from tillhouse.functions.measures import total
from tillhouse.operators.changes import union_all
from tillhouse.plans.bronze import count_bronze_rows
from tillhouse.schemas import COLLECTIONS
from tillhouse.sources.scratch import create_local_df
from tillhouse.sources.warehouse import QUALITY_LOG, Warehouse

# Warning and error thresholds, in hours since a Bronze table's latest load.
STALE_WARN_HOURS = 36
STALE_ERROR_HOURS = 48


def row_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``table_name`` and ``row_count`` of each table, including empty ones."""
    return union_all(
        df.agg(F.lit(name).alias("table_name"), F.count("*").alias("row_count"))
        for name, df in tables.items()
    )


def count_rows_by_layer(warehouse: Warehouse) -> DataFrame:
    """Return the row count of every Bronze, Silver and Gold table on the stream path."""
    layers = {"BRONZE": COLLECTIONS, "SILVER": COLLECTIONS, "GOLD": MARTS}
    names = [f"{layer}.{name}" for layer, tables in layers.items() for name in tables]
    return row_counts(
        {name: warehouse.read(name.lower()) for name in names}
    ).selectExpr(
        "split_part(table_name, '.', 1) AS layer",
        "split_part(table_name, '.', 2) AS table_name",
        "row_count",
    )


def check_volumes(warehouse: Warehouse, now: datetime | None = None) -> None:
    """Log each Bronze table's row count. An empty table logs an ALERT but does not fail the run."""
    counts = [
        (name, count_bronze_rows(warehouse.bronze(c)))
        for name, c in COLLECTIONS.items()
    ]
    counts_df = create_local_df(
        warehouse.spark, counts, "table_name string, row_count bigint"
    ).coalesce(1)
    _log_volumes(warehouse, counts_df.withColumn("checked_at", F.lit(resolve_now(now))))


def check_past_volumes(
    warehouse: Warehouse,
    loads: Mapping[str, DataFrame],
    check_times: Sequence[datetime],
) -> None:
    """Backfill the ``check_volumes`` log as of each check time, using the rows of all loads."""
    full_exports = [
        name for name, collection in COLLECTIONS.items() if collection.full_export
    ]
    is_full_export = F.col("table_name").isin(full_exports)
    row_count = F.when(is_full_export, F.col("last_rows")).otherwise(F.col("all_rows"))
    _log_volumes(
        warehouse,
        _get_load_stats_as_of(loads, check_times).withColumn("row_count", row_count),
    )


def check_freshness(
    loads: Mapping[str, DataFrame],
    check_times: Sequence[datetime] | None = None,
    warn_hours: float = STALE_WARN_HOURS,
    error_hours: float = STALE_ERROR_HOURS,
) -> DataFrame:
    """Check the age of each table's latest load as of each check time (default: now).

    Thresholds are inclusive. A table that was never loaded gets the ``error`` status.
    """
    ages_df = _get_load_stats_as_of(
        loads, [resolve_now()] if check_times is None else check_times
    ).selectExpr(
        "table_name",
        "checked_at",
        "last_loaded_at",
        "(unix_micros(checked_at) - unix_micros(last_loaded_at)) / 3.6e9 AS age_hours",
    )
    age = F.col("age_hours")
    status = (
        F.when(age < warn_hours, "pass")
        .when(age < error_hours, "warn")
        .otherwise("error")
    )
    return ages_df.withColumn("status", status)


def audit_load_log(
    log_df: DataFrame, loads: Mapping[str, DataFrame], expected_days: Iterable[date]
) -> DataFrame:
    """Reconcile the load log with Bronze for the expected days and any day found in either."""
    expected = [(name, day) for day in expected_days for name in loads]
    combined_df = union_all(
        [
            create_local_df(
                log_df.sparkSession, expected, "collection_name string, load_date date"
            ),
            log_df.filter(F.col("collection_name").isin(*loads)).selectExpr(
                "collection_name",
                "load_date",
                "IF(status = 'SUCCESS', 1, 0) AS successes",
            ),
            _union_load_metadata(loads).selectExpr(
                "table_name AS collection_name", "load_date", "1 AS rows"
            ),
        ]
    )
    daily_df = combined_df.groupBy("collection_name", "load_date").agg(
        total("successes").alias("successes"), total("rows").alias("bronze_rows")
    )
    return daily_df.selectExpr(
        "*",
        """CASE WHEN successes = 0 AND bronze_rows = 0 THEN 'missed'
                WHEN bronze_rows = 0 THEN 'empty_success'
                WHEN successes = 0 THEN 'unlogged'
                WHEN successes > 1 THEN 'repeated'
                ELSE 'ok' END AS finding""",
    )


def _log_volumes(warehouse: Warehouse, counts_df: DataFrame) -> None:
    status_df = counts_df.selectExpr("*", "IF(row_count = 0, 'ALERT', 'OK') AS status")
    log_df = status_df.withColumn(
        "table_name", F.expr("concat('BRONZE.', upper(table_name))")
    )
    warehouse.table(QUALITY_LOG).append(log_df)


def _union_load_metadata(loads: Mapping[str, DataFrame]) -> DataFrame:
    return union_all(
        df.select(F.lit(name).alias("table_name"), "load_date", "loaded_at")
        for name, df in loads.items()
    )


def _get_load_stats_as_of(
    loads: Mapping[str, DataFrame], check_times: Sequence[datetime]
) -> DataFrame:
    """Return each table's latest load time and size, and cumulative row count, per check time.

    Loads are pre-aggregated, so the window processes only one row per load and one per check time.
    """
    counts_df = _union_load_metadata(loads).groupBy("table_name", "loaded_at").count()
    checks = [
        (name, resolve_now(check_time)) for name in loads for check_time in check_times
    ]
    checks = create_local_df(
        counts_df.sparkSession, checks, "table_name string, checked_at timestamp"
    )
    window = Window.partitionBy("table_name").orderBy(
        F.coalesce("loaded_at", "checked_at")
    )
    stats_df = union_all([counts_df, checks]).select(
        "table_name",
        "checked_at",
        F.max("loaded_at").over(window).alias("last_loaded_at"),
        F.max_by("count", "loaded_at").over(window).alias("last_rows"),
        F.sum("count").over(window).alias("all_rows"),
    )
    return stats_df.filter("checked_at IS NOT NULL").fillna(
        0, ["last_rows", "all_rows"]
    )
