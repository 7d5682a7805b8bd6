"""Business reports on sales, products, cards and member activity."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import activity, cards, products, sales
from tillhouse.analytics.marts import MEMBER_PURCHASES, MONTHLY_ACTIVE, MONTHLY_SALES
from tillhouse.queries.inputs import (
    AMOUNT_COLUMNS,
    lines,
    read_mart_sources,
    member_history,
    members,
    summaries,
)
from tillhouse.queries.reporting_period import REPORTING_DAY
from tillhouse.sources.warehouse import Warehouse

_BASKET_COLUMNS = ("transaction_id", "jan_code", "quantity")
_CHECKOUT_COLUMNS = ("transaction_id", "transaction_date", "card_number")


def monthly_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly sales and active members, with month-over-month and year-over-year growth."""
    return sales.compute_monthly_trend(
        MONTHLY_SALES.build(read_mart_sources(spark, data_dir, MONTHLY_SALES)),
        MONTHLY_ACTIVE.build(read_mart_sources(spark, data_dir, MONTHLY_ACTIVE)),
    )


def receipt_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build, store and return the receipt mart, with one row per receipt."""
    columns = ("store_code", "jan_code", "discount_amount", "amount_include_tax")
    receipts_df = sales.receipt_mart(
        lines(spark, data_dir, *columns, *_CHECKOUT_COLUMNS, *AMOUNT_COLUMNS)
    )
    return Warehouse.temporary(spark).store("models.receipts", receipts_df).read()


def store_daily_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily sales per store, with a rolling 7-day window and a month-to-date total."""
    columns = ("store_code", "transaction_id", "transaction_date", *AMOUNT_COLUMNS)
    return sales.store_daily_sales(lines(spark, data_dir, *columns))


def category_sales_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, discounts and buyers at every level of the merchandise hierarchy."""
    columns = (
        "card_number",
        "discount_amount",
        *sales.CATEGORY_HIERARCHY,
        *AMOUNT_COLUMNS,
    )
    return sales.build_category_rollup(lines(spark, data_dir, *columns))


def sales_by_demographics(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Aggregate department sales by cardholder gender and age band in the year of ``day``."""
    return sales.sales_by_demographics(
        lines(spark, data_dir, "card_number", "department_code", *AMOUNT_COLUMNS),
        members(spark, data_dir, "gender", "birth_year"),
        day.year,
    )


def sales_by_rank_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly sales by member rank at the time of purchase."""
    return sales.sales_by_rank_at_purchase(
        lines(
            spark, data_dir, "card_number", "transaction_date", "ym", *AMOUNT_COLUMNS
        ),
        member_history(spark, data_dir, "card_number", "member_rank"),
    )


def home_store_loyalty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each home store's share of its members' spend and its top competing store."""
    return sales.home_store_loyalty(
        lines(spark, data_dir, "card_number", "store_code", *AMOUNT_COLUMNS),
        members(spark, data_dir, "home_store_id"),
    )


def top_products_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per store and month."""
    columns = ("ym", "store_code", "jan_code", "product_name", *AMOUNT_COLUMNS)
    return products.top_products_by_month(lines(spark, data_dir, *columns))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign ABC classes to each store's products by cumulative share of store sales."""
    return products.assign_abc_classes(
        lines(spark, data_dir, "store_code", "jan_code", *AMOUNT_COLUMNS)
    )


def product_repeat_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's repeat purchase rate and time to repurchase, based on card number."""
    columns = ("jan_code", "card_number", "transaction_date", "quantity")
    return products.compute_repeat_purchase_rates(lines(spark, data_dir, *columns))


def price_elasticity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each product's price elasticity from weekly unit sales."""
    columns = ("jan_code", "transaction_date", *AMOUNT_COLUMNS)
    return products.price_elasticity(lines(spark, data_dir, *columns))


def promotion_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each product's sales lift on promotion days and the cost of its promotions."""
    columns = (
        "jan_code",
        "store_code",
        "transaction_date",
        "original_price",
        *AMOUNT_COLUMNS,
    )
    return products.promotion_lift(lines(spark, data_dir, *columns))


def product_pair_affinity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute confidence and lift for pairs of products bought together."""
    return products.compute_pair_affinity(lines(spark, data_dir, *_BASKET_COLUMNS))


def frequent_baskets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of products bought on the same receipt."""
    return products.frequent_baskets(lines(spark, data_dir, *_BASKET_COLUMNS))


def card_points_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the running points balance per card after each receipt."""
    return cards.build_points_ledger(
        lines(spark, data_dir, "points_earned", *_CHECKOUT_COLUMNS)
    )


def return_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each return line to the latest prior purchase of that product on the same card."""
    columns = (
        "_id_str",
        "card_number",
        "jan_code",
        "transaction_date",
        *AMOUNT_COLUMNS,
    )
    return cards.match_returns(lines(spark, data_dir, *columns))


def card_spend_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each month's card sales by customer spend decile."""
    return cards.compute_spend_deciles(
        lines(spark, data_dir, "ym", "card_number", *AMOUNT_COLUMNS)
    )


def top_members_by_purchase_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten members with the most purchase days."""
    sources = read_mart_sources(spark, data_dir, MEMBER_PURCHASES)
    return activity.get_top_members(MEMBER_PURCHASES.build(sources))


def member_rfm_scores(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Score each purchasing member on recency, frequency and monetary value (RFM) as of ``day``."""
    return activity.compute_rfm_scores(
        summaries(spark, data_dir, "purchase_amount"), day
    )


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each monthly registration cohort that purchases in each later month."""
    registrations_df = members(spark, data_dir, "registered_at")
    return activity.cohort_retention(summaries(spark, data_dir), registrations_df)


def monthly_member_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new, retained, reactivated and lapsed members per month."""
    return activity.compute_monthly_growth_accounting(summaries(spark, data_dir))


def rolling_active_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count purchasing members per day and over rolling 7-day and 30-day windows."""
    return activity.rolling_active_members(summaries(spark, data_dir))


def member_purchase_rhythm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each member's typical purchase interval, longest gap and longest daily streak."""
    return activity.compute_purchase_cadence(summaries(spark, data_dir))
