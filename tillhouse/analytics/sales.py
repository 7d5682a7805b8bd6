"""Sales reports by period, store, product category and customer segment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.entities import resolve_card_holders, aggregate_receipts
from tillhouse.functions.dates import ym_to_index
from tillhouse.functions.measures import line_amount, sale_date, total
from tillhouse.operators.intervals import build_validity_timeline
from tillhouse.operators.ordered import as_of_join

CATEGORY_HIERARCHY = ("department_code", "category_code", "subcategory_code")


def receipt_mart(lines: DataFrame) -> DataFrame:
    """Build a mart at receipt grain, complementing the monthly mart, which counts lines."""
    header = ["receipt_time", "store_code", "card_number"]
    measures = [
        "line_count",
        "product_count",
        "units",
        "sales",
        "discount",
        "paid",
        "has_return",
    ]
    return aggregate_receipts(lines, *header, *measures)


def compute_monthly_trend(
    monthly_sales: DataFrame, monthly_active: DataFrame
) -> DataFrame:
    """Join the two monthly marts and add month-over-month and year-over-year sales ratios.

    A ratio is null if its comparison month is missing; there is no fallback to an earlier month.
    """
    months = monthly_sales.join(monthly_active, "ym", "full").dropna(subset="ym")
    month_window = Window.orderBy(ym_to_index("ym"))

    def growth_ratio(lag_months: int) -> Column:
        prior_sales = F.max("total_sales").over(
            month_window.rangeBetween(-lag_months, -lag_months)
        )
        return F.try_divide("total_sales", prior_sales)

    return months.select(
        "ym",
        F.row_number().over(month_window).cast("bigint").alias("position"),
        "total_sales",
        "active_member_count",
        F.sum(F.zeroifnull("total_sales")).over(month_window).alias("running_sales"),
        growth_ratio(1).alias("month_ratio"),
        growth_ratio(12).alias("year_ratio"),
    )


def store_daily_sales(lines: DataFrame) -> DataFrame:
    """Compute daily sales per store, zero-filling missing dates in months where it has activity.

    Adds rolling 7-day and month-to-date totals. The windows run over one row per calendar day.
    """
    daily_sales = (
        lines.dropna(subset=["store_code", "transaction_date"])
        .groupBy("store_code", sale_date().alias("day"))
        .agg(
            total(line_amount()).alias("sales"),
            F.count_distinct("transaction_id").alias("receipts"),
        )
    )
    filled_sales = (
        daily_sales.groupBy("store_code", F.trunc("day", "month").alias("month"))
        .agg(
            F.expr("map_from_entries(collect_list((day, (sales, receipts)))) AS traded")
        )
        .selectExpr("*", "explode(sequence(month, last_day(month))) AS day")
        .selectExpr(
            "*", "traded[day].sales AS sales", "traded[day].receipts AS receipts"
        )
        .fillna(0, ["sales", "receipts"])
    )
    day_window = Window.orderBy(F.unix_date("day"))
    week_window = day_window.partitionBy("store_code").rangeBetween(-6, 0)
    mtd_window = day_window.partitionBy("store_code", "month")
    return filled_sales.withColumns(
        {
            "sales_7d": F.sum("sales").over(week_window),
            "sales_month_to_date": F.sum("sales").over(mtd_window),
        }
    ).drop("month", "traded")


def build_category_rollup(lines: DataFrame) -> DataFrame:
    """Roll up sales, discounts and exact buyer counts at every level of the category hierarchy.

    ``depth`` distinguishes subtotals from null codes. ``parent_share`` is a group's share of its
    parent's sales.
    """
    per_card = lines.groupBy(*CATEGORY_HIERARCHY, "card_number").agg(
        F.count("*").alias("line_count"),
        F.sum(line_amount()).alias("sales"),
        F.sum("discount_amount").alias("discount"),
    )
    rollup = per_card.rollup(*CATEGORY_HIERARCHY).agg(
        (len(CATEGORY_HIERARCHY) - F.bit_count(F.grouping_id())).alias("depth"),
        F.sum("line_count").alias("line_count"),
        F.count_distinct("card_number").alias("buyer_count"),
        total("sales").alias("sales"),
        total("discount").alias("discount"),
    )
    # A parent's sales equal the sum of its children's, so a window avoids a self-join.
    parent_keys = [
        F.when(F.col("depth") > i + 1, F.col(name))
        for i, name in enumerate(CATEGORY_HIERARCHY[:-1])
    ]
    parent_sales = F.sum("sales").over(Window.partitionBy("depth", *parent_keys))
    share = F.when(F.col("depth") > 0, F.try_divide("sales", parent_sales)).alias(
        "parent_share"
    )
    measures = ["line_count", "buyer_count", "sales", "discount"]
    return rollup.select("depth", *CATEGORY_HIERARCHY, *measures, share)


def sales_by_demographics(lines: DataFrame, members: DataFrame, year: int) -> DataFrame:
    """Aggregate department sales by card holder gender and age band as of ``year``."""
    per_card = lines.groupBy("card_number", "department_code").agg(
        F.count("*").alias("line_count"), F.sum(line_amount()).alias("sales")
    )
    is_valid_age = f"birth_year BETWEEN {year} - 119 AND {year}"
    holders = resolve_card_holders(members).selectExpr(
        "card_number",
        "gender",
        f"IF({is_valid_age}, CAST(({year} - birth_year) div 10 * 10 AS INT), NULL) AS age_band",
    )
    return (
        per_card.join(holders, "card_number")
        .groupBy("department_code", "gender", "age_band")
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count("*").alias("buyer_count"),
            total("sales").alias("sales"),
        )
    )


def home_store_loyalty(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Compute total member spend by home store, and the share spent at that store.

    ``rival_store`` is the non-home store with the highest spend; ties go to the lowest store code.
    """
    per_card = (
        lines.dropna(subset=["card_number", "store_code"])
        .groupBy("card_number", "store_code")
        .agg(total(line_amount()).alias("sales"))
    )
    holders = resolve_card_holders(members).dropna(subset="home_store_id")
    store_pair_sales = (
        per_card.join(holders, "card_number")
        .groupBy("home_store_id", "store_code")
        .agg(F.sum("sales").alias("sales"))
    )
    non_home_filter = "FILTER (WHERE store_code != home_store_id)"
    store_totals = store_pair_sales.groupBy("home_store_id").agg(
        F.expr("sum(sales) AS member_sales"),
        F.expr("sum(IF(store_code = home_store_id, sales, 0)) AS home_sales"),
        F.expr(
            f"max_by(store_code, (sales, ~store_code)) {non_home_filter} AS rival_store"
        ),
        F.expr(f"max(sales) {non_home_filter} AS rival_sales"),
    )
    return store_totals.withColumn(
        "home_share", F.try_divide("home_sales", "member_sales")
    )


def sales_by_rank_at_purchase(lines: DataFrame, history: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the card holder's rank at the time of purchase.

    ``link`` is the match status: no card, no member version valid at that time, or matched. Shared
    cards use the valid version with the latest start, so each dated line is counted exactly once.
    """
    checkouts = (
        lines.dropna(subset="transaction_date")
        .groupBy("card_number", F.col("transaction_date").alias("time"), "ym")
        .agg(F.count("*").alias("line_count"), F.sum(line_amount()).alias("sales"))
    )
    versions = history.selectExpr(
        "card_number",
        "member_id",
        "valid_from",
        "valid_to",
        "struct(member_rank) AS version",
    )
    timeline = build_validity_timeline(
        versions, key="card_number", owner="member_id", value="version"
    )
    status_sql = """CASE WHEN card_number IS NULL THEN 'no_card'
                   WHEN matched.version IS NULL THEN 'no_version'
                   ELSE 'matched' END AS link"""
    return (
        as_of_join(checkouts, timeline, ["card_number"], "time")
        .groupBy(
            "ym",
            F.expr(status_sql),
            F.expr("matched.version.member_rank AS member_rank"),
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            F.count_distinct("card_number").alias("buyer_count"),
            total("sales").alias("total_sales"),
        )
    )
