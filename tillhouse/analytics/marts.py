"""Queries and table definitions for the three Gold marts."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_amount, member_number
from tillhouse.schemas import MEMBERS, SUMMARIES, TRANSACTIONS, Collection


def monthly_sales_summary(lines: DataFrame) -> DataFrame:
    """Aggregate monthly buyers, lines and sales (net of returns, ignoring discounts and tax)."""
    return lines.groupBy("ym").agg(
        F.count_distinct("card_number").alias("buyer_count"),
        F.count("*").alias("transaction_count"),
        F.sum(line_amount()).alias("total_sales"),
    )


def monthly_active_members(summaries: DataFrame) -> DataFrame:
    """Count distinct purchasing members by the month their summary was created."""
    purchases = summaries.filter("has_purchased")
    return purchases.groupBy("ym").agg(
        F.count_distinct("member_id").alias("active_member_count")
    )


def member_purchase_summary(summaries: DataFrame, members: DataFrame) -> DataFrame:
    """Count recorded, purchase and return days for each member in ``members``.

    A member listed twice with the same name is counted twice. To avoid join skew, both sides are
    pre-aggregated and their counts multiplied, which reduces a hot key to a single row.
    """
    day_counts = summaries.groupBy("member_id").agg(
        F.count("*").alias("total_days"),
        F.count_if("has_purchased").alias("purchase_days"),
        F.count_if("has_returned").alias("return_days"),
    )
    member_counts = members.groupBy(
        member_number().alias("member_id"), "member_name"
    ).count()
    return day_counts.join(member_counts, "member_id").selectExpr(
        "member_id",
        "member_name",
        *[f"{name} * count AS {name}" for name in day_counts.columns[1:]],
    )


@dataclass(frozen=True)
class Mart:
    """A Gold table definition: its query, Silver input columns and output columns.

    ``control_total`` is the measure whose sum is recorded in the build log.
    """

    name: str
    query: Callable[..., DataFrame]
    reads: Mapping[Collection, tuple[str, ...]]
    keys: Mapping[str, str]
    measures: tuple[str, ...]
    control_total: str

    @property
    def schema(self) -> str:
        types = {**self.keys, **dict.fromkeys(self.measures, "bigint")}
        return ", ".join(f"{name} {sql_type}" for name, sql_type in types.items())

    @property
    def is_monthly(self) -> bool:
        return list(self.keys) == ["ym"]

    def build(self, silver: Mapping[str, DataFrame]) -> DataFrame:
        """Build the mart from Silver DataFrames keyed by collection name."""
        return self.query(*[silver[collection.name] for collection in self.reads])

    def in_key_order(self, df: DataFrame, limit: int | None = None) -> DataFrame:
        """Sort by the mart's key columns. Pass ``limit`` for a deterministic preview."""
        ordered = df.orderBy(*self.keys)
        return ordered if limit is None else ordered.limit(limit)


MONTHLY_SALES = Mart(
    name="monthly_sales_summary",
    query=monthly_sales_summary,
    reads={TRANSACTIONS: ("ym", "card_number", "unit_price", "quantity")},
    keys={"ym": "string"},
    measures=("buyer_count", "transaction_count", "total_sales"),
    control_total="total_sales",
)

MONTHLY_ACTIVE = Mart(
    name="monthly_active_members",
    query=monthly_active_members,
    reads={SUMMARIES: ("ym", "member_id", "has_purchased")},
    keys={"ym": "string"},
    measures=("active_member_count",),
    control_total="active_member_count",
)

MEMBER_PURCHASES = Mart(
    name="member_purchase_summary",
    query=member_purchase_summary,
    reads={
        SUMMARIES: ("member_id", "has_purchased", "has_returned"),
        MEMBERS: ("member_id", "member_name"),
    },
    keys={"member_id": "bigint", "member_name": "string"},
    measures=("total_days", "purchase_days", "return_days"),
    control_total="purchase_days",
)

MARTS = {mart.name: mart for mart in (MONTHLY_SALES, MONTHLY_ACTIVE, MEMBER_PURCHASES)}


def get_required_columns(collection: Collection) -> list[str]:
    """Return the columns of a Silver table that are read by at least one mart."""
    return sorted(
        {name for mart in MARTS.values() for name in mart.reads.get(collection, ())}
    )
