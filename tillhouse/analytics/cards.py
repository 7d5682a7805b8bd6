"""Loyalty card reports.

To avoid skew, no window is partitioned by card alone: a house card can be on a third of all lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.entities import aggregate_receipts
from tillhouse.functions.measures import line_amount
from tillhouse.operators.ordered import as_of_join, with_running_totals
from tillhouse.operators.versions import first_per_key
from tillhouse.sources.scratch import materialize


def build_points_ledger(lines_df: DataFrame) -> DataFrame:
    """Compute each card's running points balance, with one row per receipt."""
    receipts_df = aggregate_receipts(
        lines_df, "card_number", "receipt_time", "points"
    ).dropna()
    order_by = ["receipt_time", "transaction_id"]
    ledger_df = with_running_totals(
        receipts_df, ["card_number"], order_by, entry_no=F.lit(1), balance="points"
    )
    return ledger_df.select(
        "transaction_id", "card_number", "receipt_time", "entry_no", "points", "balance"
    )


def match_returns(lines_df: DataFrame) -> DataFrame:
    """Match each return to the card's latest purchase of that product at or before the return."""
    join_keys = ["card_number", "jan_code"]
    movements_df = materialize(
        lines_df.filter("_id_str IS NOT NULL AND quantity != 0").selectExpr(
            "_id_str",
            *join_keys,
            "transaction_date",
            "unit_price",
            "quantity < 0 AS is_return",
        )
    )
    returns_df = movements_df.filter("is_return").drop("is_return")
    # Returns are rare, so the semi join filters out most purchases before any sorting.
    return_keys_df = materialize(returns_df.select(*join_keys).distinct())
    purchases_df = movements_df.filter("NOT is_return").join(
        return_keys_df, join_keys, "left_semi"
    )
    deduped_df = first_per_key(
        purchases_df, [*join_keys, "transaction_date"], ["_id_str"]
    )
    return as_of_join(
        returns_df, deduped_df, join_keys, "transaction_date", ["_id_str"]
    ).selectExpr(
        "_id_str AS return_id",
        *join_keys,
        "matched._id_str AS purchase_id",
        "CAST(datediff(transaction_date, matched.transaction_date) AS BIGINT) AS days_held",
        "try_subtract(unit_price, matched.unit_price) AS price_difference",
    )


def compute_spend_deciles(lines_df: DataFrame) -> DataFrame:
    """Compute each spend decile's share of monthly card sales; decile 1 holds the top spenders."""
    monthly_spend_df = (
        lines_df.dropna(subset=["ym", "card_number"])
        .groupBy("ym", "card_number")
        .agg(F.sum(line_amount()).alias("spend"))
        .filter("spend > 0")
    )
    order_by = [F.desc("spend"), "card_number"]
    ranked_df = with_running_totals(
        monthly_spend_df, ["ym"], order_by, position=F.lit(1)
    )
    # Small enough to broadcast: one row per calendar month.
    card_counts_df = F.broadcast(ranked_df.groupBy("ym").count())
    deciles_df = (
        ranked_df.join(card_counts_df, "ym")
        .groupBy(
            "ym", F.expr("CAST(1 + 10 * (position - 1) div count AS INT) AS decile")
        )
        .agg(
            F.count("*").alias("cards"),
            F.sum("spend").alias("sales"),
            F.min("spend").alias("least_spend"),
        )
    )
    monthly_sales = F.sum("sales").over(Window.partitionBy("ym"))
    return deciles_df.withColumn("sales_share", F.col("sales") / monthly_sales)
