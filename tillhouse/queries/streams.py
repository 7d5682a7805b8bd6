"""Queries that run the streaming jobs over all of Bronze and return their output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.schemas import MEMBERS, TRANSACTIONS
from tillhouse.sources.archive import open_archive
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.distinct_versions import collect_line_versions
from tillhouse.streaming.hourly_sales import track_hourly_sales
from tillhouse.streaming.rank_changes import track_rank_changes
from tillhouse.streaming.trips import track_trips
from tillhouse.streaming.unknown_cards import track_unknown_cards


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated versions of each receipt line."""
    stream_df = open_archive(spark, data_dir).bronze_stream(TRANSACTIONS)
    return (
        collect_line_versions(Warehouse.temporary(spark), stream_df).read().drop("ym")
    )


def stream_store_hourly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return line counts and sales per store and hour, net of corrections."""
    stream_df = open_archive(spark, data_dir).bronze_stream(TRANSACTIONS)
    return track_hourly_sales(Warehouse.temporary(spark), stream_df).read().drop("ym")


def stream_member_rank_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an event for each change in a member's rank between exports."""
    stream_df = open_archive(spark, data_dir).bronze_stream(MEMBERS)
    return track_rank_changes(Warehouse.temporary(spark), stream_df).read()


def stream_card_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each card's checkouts into shopping trips."""
    stream_df = open_archive(spark, data_dir).bronze_stream(TRANSACTIONS)
    return (
        track_trips(Warehouse.temporary(spark), stream_df).read().drop("ym", "trip_id")
    )


def stream_unknown_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find card numbers on receipts that match no current member."""
    archive = open_archive(spark, data_dir)
    stream_df = archive.bronze_stream(TRANSACTIONS)
    return track_unknown_cards(
        Warehouse.temporary(spark), stream_df, archive.bronze(MEMBERS)
    ).read()
