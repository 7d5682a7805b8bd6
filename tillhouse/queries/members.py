"""Queries that build and analyze member history."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics import membership
from tillhouse.functions.dates import start_of_day
from tillhouse.operators.changes import diff_full_loads
from tillhouse.plans.snapshots import snapshot_member_columns, snapshot_members
from tillhouse.queries.inputs import member_history, members
from tillhouse.queries.reporting_period import NEW_YEAR
from tillhouse.schemas import MEMBERS
from tillhouse.sources.archive import open_archive
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

TRACKED_COLUMNS = ("member_name", "zip_code", "member_rank")


def member_history_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 member table, adding a version whenever ``updated_at`` advances."""
    return _build_stored_history(spark, data_dir, snapshot_members)


def member_history_by_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 member table, tracking changes to name, postal code and rank."""
    snapshot = partial(snapshot_member_columns, compared=TRACKED_COLUMNS)
    return _build_stored_history(spark, data_dir, snapshot)


def member_reload_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inserts and deletes between consecutive full member exports."""
    archive = open_archive(spark, data_dir)
    exports_df = archive.typed(MEMBERS, "loaded_at", *MEMBERS.content_columns)
    return diff_full_loads(exports_df, archive.load_times(MEMBERS), MEMBERS.key)


def member_versions_as_of(
    spark: SparkSession, data_dir: str, day: date = NEW_YEAR
) -> DataFrame:
    """Return each member's current version alongside the version as of the start of ``day``."""
    history_df = member_history(spark, data_dir, "member_rank", "zip_code")
    return membership.get_versions_as_of(
        history_df, members(spark, data_dir), start_of_day(day)
    )


def member_reached_gold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return when each member first reached GOLD rank."""
    return membership.compute_rank_attainment(
        member_history(spark, data_dir, "member_rank"), "GOLD"
    )


def member_address_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each member's postal code changes over time."""
    return membership.get_address_changes(member_history(spark, data_dir, "zip_code"))


def member_rank_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the members who changed rank, joined or left in each export."""
    archive = open_archive(spark, data_dir)
    ranks_df = archive.winners(MEMBERS, "member_rank")
    return membership.compute_rank_migration(ranks_df, archive.load_times(MEMBERS))


def member_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster accounts that belong to the same person or household."""
    members_df = open_archive(spark, data_dir).typed(
        MEMBERS, "member_id", "email", "card_number"
    )
    return membership.find_identity_clusters(members_df)


def _build_stored_history(
    spark: SparkSession,
    data_dir: str,
    snapshot: Callable[[Warehouse, DataFrame], Table],
) -> DataFrame:
    """Initialize the history table from the first export, then merge later ones as SCD Type 2."""
    archive = open_archive(spark, data_dir)
    warehouse = Warehouse.temporary(spark)
    for load_filter in archive.first_and_later_loads(MEMBERS).values():
        history_table = snapshot(warehouse, archive.bronze(MEMBERS).filter(load_filter))
    return history_table.read().drop("is_open")
