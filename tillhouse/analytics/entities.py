"""Business entities shared across reports: receipts, card holders and purchase days."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_amount, total
from tillhouse.operators.versions import first_per_key


def _receipt_aggregations() -> dict[str, Column]:
    return {
        "receipt_time": F.min("transaction_date"),
        "store_code": F.min("store_code"),
        "card_number": F.min("card_number"),
        "line_count": F.count("*"),
        "product_count": F.count_distinct("jan_code"),
        "units": total("quantity"),
        "sales": total(line_amount()),
        "discount": total("discount_amount"),
        "paid": total("amount_include_tax"),
        "points": total("points_earned"),
        "has_return": F.expr("count_if(quantity < 0) > 0"),
    }


def aggregate_receipts(lines: DataFrame, *columns: str) -> DataFrame:
    """Aggregate lines to one row per non-null ``transaction_id`` with the requested columns.

    If a receipt's lines conflict, its time, store and card each take the minimum non-null value.
    """
    aggregations = _receipt_aggregations()
    by_receipt = lines.dropna(subset="transaction_id").groupBy("transaction_id")
    return by_receipt.agg(*[aggregations[name].alias(name) for name in columns])


def resolve_card_holders(members: DataFrame) -> DataFrame:
    """Deduplicate members by card, preferring the latest update, then the lowest ``member_id``."""
    candidates = members.dropna(subset=["card_number", "member_id"])
    order_by = [F.desc("updated_at"), "member_id", *members.columns]
    return first_per_key(candidates, ["card_number"], order_by)


def purchase_days(summaries: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate summaries with a purchase to one row per ``member_id`` and ``day``.

    The daily grain bounds the size of any window partitioned by member.
    """
    purchases = summaries.filter("has_purchased").dropna(
        subset=["member_id", "summary_date"]
    )
    by_member_day = purchases.groupBy(
        "member_id", F.expr("CAST(summary_date AS DATE) AS day")
    )
    return by_member_day.agg(*aggregates) if aggregates else by_member_day.agg({})
