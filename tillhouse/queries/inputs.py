"""Shared query inputs. Each reader parses and casts only the columns that are needed."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import Mart
from tillhouse.operators.changes import union_all
from tillhouse.operators.history import ChangeRule, build_versions
from tillhouse.schemas import COLLECTIONS, MEMBERS, SUMMARIES, TRANSACTIONS, Collection
from tillhouse.sources.archive import open_archive

# Columns required to compute a receipt line's amount.
AMOUNT_COLUMNS = ("unit_price", "quantity")


def lines(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the current receipt lines."""
    return open_archive(spark, data_dir).current(TRANSACTIONS, *columns)


def summaries(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the current summaries, always including the member ID, date and purchase flag."""
    required_columns = ("member_id", "summary_date", "has_purchased")
    return open_archive(spark, data_dir).current(SUMMARIES, *required_columns, *columns)


def members(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Read the current members, always including the columns needed for cardholder lookups."""
    required_columns = ("member_id", "card_number", "updated_at")
    return open_archive(spark, data_dir).current(MEMBERS, *required_columns, *columns)


def member_history(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    """Build the SCD Type 2 member history, with a validity interval for each version."""
    exports_df = open_archive(spark, data_dir).winners(MEMBERS, *columns)
    return build_versions(exports_df, ChangeRule.by_timestamp(MEMBERS.key))


def read_mart_sources(
    spark: SparkSession, data_dir: str, mart: Mart
) -> dict[str, DataFrame]:
    """Read the current rows of a mart's source tables, keyed by table name."""
    archive = open_archive(spark, data_dir)
    return {
        source.name: archive.current(source, *columns)
        for source, columns in mart.reads.items()
    }


def union_table_reports(
    build_report: Callable[[Collection], DataFrame],
    collections: Iterable[Collection] = COLLECTIONS.values(),
) -> DataFrame:
    """Union one report per collection, adding ``table_name`` as the first column."""
    return union_all(
        build_report(c).select(F.lit(c.name).alias("table_name"), "*")
        for c in collections
    )
