"""Detect cards in the transaction stream that do not belong to a current member."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.versions import high_water
from tillhouse.schemas import MEMBERS, TRANSACTIONS
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, run_stream


def track_unknown_cards(
    warehouse: Warehouse, bronze: DataFrame, member_loads: DataFrame
) -> Table:
    """Keep ``live.unknown_cards`` current with a stream of Bronze transactions.

    ``member_loads`` is a fixed table of raw member exports. Its last load says which cards are
    known; the earlier ones tell a replaced card from one that was never registered. A card that
    has been registered since an earlier run drops out with the next batch.
    """
    table = warehouse.table("live.unknown_cards")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_pending(table):
            return
        cards_df = _merge_card_usage(table.read(), batch.rows).join(
            member_cards_df, "card_number", "left"
        )
        unknown_df = cards_df.filter("is_current IS NOT TRUE")
        unknown_df = unknown_df.withColumn("formerly_listed", F.isnotnull("is_current"))
        table.overwrite(unknown_df, marks=batch.marks)

    with staged(_get_member_cards(member_loads)) as member_cards_df:
        run_stream(bronze, table, "unknown_cards", process_batch)
    return table


def _merge_card_usage(existing_usage_df: DataFrame, bronze: DataFrame) -> DataFrame:
    lines_df = conform_to_schema(
        bronze, TRANSACTIONS, ["card_number", "transaction_date"]
    )
    new_usage_df = lines_df.dropna(subset="card_number").selectExpr(
        "card_number",
        "1 AS sightings",
        "transaction_date AS first_used",
        "transaction_date AS last_used",
    )
    return (
        new_usage_df.unionByName(existing_usage_df.select(*new_usage_df.columns))
        .groupBy("card_number")
        .agg(
            F.sum("sightings").alias("sightings"),
            F.min("first_used").alias("first_used"),
            F.max("last_used").alias("last_used"),
        )
    )


def _get_member_cards(member_loads: DataFrame) -> DataFrame:
    grouped = conform_to_schema(
        member_loads, MEMBERS, ["card_number", "loaded_at"]
    ).groupBy("card_number")
    return grouped.agg(
        (F.max("loaded_at") == F.lit(high_water(member_loads))).alias("is_current")
    )
