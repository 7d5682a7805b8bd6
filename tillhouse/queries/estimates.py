"""Approximate and machine learning queries, which have no exact expected result."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import sketches
from tillhouse.learning.forecast import forecast_store_sales
from tillhouse.learning.lapse import predict_lapses
from tillhouse.learning.misuse import compute_misuse_scores
from tillhouse.learning.recommendations import recommend_products
from tillhouse.learning.segments import segment_cards
from tillhouse.queries.inputs import (
    AMOUNT_COLUMNS,
    lines,
    members,
    union_table_reports,
    summaries,
)
from tillhouse.queries.reporting_period import FORECAST_START, LAPSE_CUTOFF, NEW_YEAR
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.archive import open_archive
from tillhouse.sources.warehouse import Warehouse

_RECEIPT_COLUMNS = ("transaction_id", "transaction_date", "store_code", *AMOUNT_COLUMNS)


def approx_buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct buyers by month, by store, by both and overall, from stored sketches."""
    sketches_df = sketches.build_buyer_sketches(
        lines(spark, data_dir, "ym", "store_code", "card_number")
    )
    stored_df = (
        Warehouse.temporary(spark).store("models.buyer_sketches", sketches_df).read()
    )
    return sketches.build_buyer_rollup(stored_df)


def approx_receipt_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of receipt value per store and month."""
    return sketches.estimate_receipt_quantiles(
        lines(spark, data_dir, *_RECEIPT_COLUMNS)
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most frequent cards and products (heavy hitters) in the incoming rows."""
    versions_df = open_archive(spark, data_dir).typed(
        TRANSACTIONS, "card_number", "jan_code"
    )
    return sketches.find_heavy_hitters(versions_df)


def approx_store_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of customers shared by each pair of stores."""
    return sketches.estimate_store_overlap(
        lines(spark, data_dir, "store_code", "card_number")
    )


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls and distinct values of every Silver column."""
    archive = open_archive(spark, data_dir)
    return union_table_reports(
        lambda collection: sketches.profile_columns(archive.current(collection))
    )


def member_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cards into six customer segments by their share of spend in each department."""
    return segment_cards(
        lines(spark, data_dir, "card_number", "department_code", *AMOUNT_COLUMNS)
    )


def member_lapse_prediction(
    spark: SparkSession, data_dir: str, day: date = LAPSE_CUTOFF
) -> DataFrame:
    """Predict each member's risk of not purchasing in the 60 days after ``day``, with actuals."""
    return predict_lapses(summaries(spark, data_dir), day)


def product_recommendations(
    spark: SparkSession, data_dir: str, day: date = NEW_YEAR
) -> DataFrame:
    """Recommend ten products per card, using a model trained on purchases before ``day``."""
    columns = (
        "card_number",
        "jan_code",
        "department_code",
        "transaction_date",
        "quantity",
    )
    return recommend_products(lines(spark, data_dir, *columns), day)


def store_sales_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_START
) -> DataFrame:
    """Forecast each store's sales for the two weeks starting on ``day``, with actuals."""
    history_df = lines(
        spark, data_dir, "store_code", "transaction_date", *AMOUNT_COLUMNS
    )
    return forecast_store_sales(history_df, day)


def card_misuse_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all cards by an anomaly score based on their checkouts, stores, points and returns."""
    lines_df = lines(spark, data_dir, "card_number", "points_earned", *_RECEIPT_COLUMNS)
    return compute_misuse_scores(lines_df, members(spark, data_dir, "is_active"))
