"""Incrementally aggregate sales by store and hour, retracting the old values of corrected lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_amount, total
from tillhouse.operators.conform import DOCUMENT_HASH
from tillhouse.operators.upsert import UpsertRule, get_upsert_changes
from tillhouse.operators.versions import get_current_rows
from tillhouse.plans.merge import staged_with_filter
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Marks, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, run_stream

# The ordering that selects a line's current version, with ties broken by the lower hash. It is a
# total order, so the result is independent of arrival order, duplicates and batch boundaries.
_LATEST_VERSION_RULE = UpsertRule(
    "line_key",
    update_if=(
        "(source.loaded_at, source.updated_at, target.document_hash)"
        " > (target.loaded_at, target.updated_at, source.document_hash)"
    ),
)


def track_hourly_sales(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Update ``live.store_hourly_sales`` from a stream of Bronze transactions.

    A narrow state table stores each line's current contribution. Each micro-batch adds its new
    contributions and subtracts the superseded ones, rewriting only the affected month partitions.
    """
    state_table = warehouse.table("state.line_contributions")
    sales_table = warehouse.table("live.store_hourly_sales")

    def process_batch(batch: MicroBatch) -> None:
        with staged_with_filter(_get_sales_contributions(batch.rows), "line_key") as (
            source_df,
            key_filter,
        ):
            upserts_df = get_upsert_changes(
                state_table.look_up(key_filter), source_df, _LATEST_VERSION_RULE, "ym"
            )
            with staged(upserts_df) as changes_df:
                # The deltas depend on the previous contributions, so update the state last.
                if batch.is_pending(sales_table):
                    _apply_sales_deltas(sales_table, changes_df, batch.marks)
                state_table.apply(changes_df)

    run_stream(bronze, sales_table, "hourly_sales", process_batch)
    return sales_table


def _get_sales_contributions(bronze: DataFrame) -> DataFrame:
    passthrough_cols = ["loaded_at", "updated_at", DOCUMENT_HASH, "store_code", "ym"]
    required_cols = [
        *passthrough_cols,
        "_id_str",
        "transaction_date",
        "unit_price",
        "quantity",
    ]
    day_start_sql = "CAST(CAST(transaction_date AS DATE) AS TIMESTAMP_NTZ)"
    return get_current_rows(bronze, TRANSACTIONS, required_cols).select(
        *passthrough_cols,
        # Null keys share one sentinel, which must match itself and never collide with a real key.
        F.expr("coalesce(concat('#', _id_str), '') AS line_key"),
        F.expr(
            f"{day_start_sql} + make_dt_interval(0, hour(transaction_date)) AS hour_start"
        ),
        line_amount().alias("amount"),
    )


def _apply_sales_deltas(
    sales_table: Table, changes_df: DataFrame, marks: Marks
) -> None:
    group_cols = ["ym", "store_code", "hour_start"]
    additions_df = changes_df.selectExpr(
        *group_cols, "1 AS line_count", "amount AS sales"
    )
    retractions_df = changes_df.select("replaced.*").selectExpr(
        *group_cols, "-1", "-amount"
    )
    deltas_df = additions_df.union(retractions_df).dropna(subset="hour_start")
    if months := {row.ym for row in deltas_df.select("ym").distinct().collect()}:
        grouped = sales_table.read(months).unionByName(deltas_df).groupBy(*group_cols)
        totals_df = grouped.agg(
            F.sum("line_count").alias("line_count"), total("sales").alias("sales")
        )
        sales_table.write(
            sales_table.clustered(totals_df.filter("line_count > 0")),
            replace=months,
            marks=marks,
        )
