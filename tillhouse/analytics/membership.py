"""Membership reports: rank changes, address changes and identity resolution."""

from __future__ import annotations

import string
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import local_timestamp_literal
from tillhouse.operators.changes import build_before_after_images
from tillhouse.operators.components import connected_components
from tillhouse.operators.history import get_attribute_changes, valid_at
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.sources.scratch import materialize


def get_versions_as_of(
    history: DataFrame, members: DataFrame, as_of: datetime
) -> DataFrame:
    """Return each member's current version alongside the version valid at ``as_of``."""
    is_current = F.isnull("valid_to")
    was_valid = valid_at(local_timestamp_literal(as_of))

    def get_version_value(condition: Column, column: str) -> Column:
        return F.max(F.when(condition, F.col(column)))

    comparison = history.groupBy("member_id").agg(
        F.count("*").alias("version_count"),
        get_version_value(is_current, "member_rank").alias("member_rank"),
        get_version_value(is_current, "zip_code").alias("zip_code"),
        get_version_value(is_current, "valid_from").alias("valid_from"),
        F.max(was_valid).alias("known_then"),
        get_version_value(was_valid, "member_rank").alias("rank_then"),
        get_version_value(was_valid, "zip_code").alias("zip_then"),
    )
    current_members = members.selectExpr("member_id", "true AS still_listed").distinct()
    return comparison.join(current_members, "member_id", "left").fillna(
        {"still_listed": False}
    )


def compute_rank_attainment(history: DataFrame, rank: str) -> DataFrame:
    """Return when and from which rank each member first reached ``rank``, and the times reached."""
    changes = get_attribute_changes(history, "member_id", "member_rank")
    changes_to_rank = changes.filter(F.col("member_rank") == rank)
    return changes_to_rank.groupBy("member_id").agg(
        F.min("valid_from").alias("reached_at"),
        F.min_by("previous", "valid_from").alias("previous_rank"),
        (F.min("change_no") == 0).alias(f"{rank.lower()}_from_start"),
        F.count("*").alias("times_reached"),
    )


def get_address_changes(history: DataFrame) -> DataFrame:
    """Return each member's postal code changes, numbered chronologically."""
    zip_changes = get_attribute_changes(history, "member_id", "zip_code").filter(
        "change_no > 0"
    )
    return zip_changes.selectExpr(
        "member_id",
        "change_no",
        "valid_from AS changed_at",
        "previous AS old_zip",
        "zip_code AS new_zip",
    )


def compute_rank_migration(
    snapshots: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Count members who joined, left or stayed between consecutive full exports, by rank."""
    ranks = snapshots.select("loaded_at", "member_id", "member_rank")
    change_images = build_before_after_images(ranks, load_times, ["member_id"])
    transitions = change_images.filter(
        F.col("loaded_at").isin(load_times[1:])
    ).selectExpr(
        "loaded_at",
        "CASE WHEN before IS NULL THEN 'joined' WHEN after IS NULL THEN 'left' ELSE 'stayed' END"
        " AS movement",
        "before.member_rank AS from_rank",
        "after.member_rank AS to_rank",
    )
    return transitions.groupBy(*transitions.columns).agg(F.count("*").alias("members"))


def find_identity_clusters(documents: DataFrame) -> DataFrame:
    """Cluster accounts that are transitively linked by a shared email address or card number.

    Email matching ignores surrounding spaces and ASCII case. Accounts that share an identifier are
    linked to their lowest ``member_id`` rather than pairwise, so the edge count grows linearly.
    """
    normalized_email = F.translate(
        F.trim("email"), string.ascii_uppercase, string.ascii_lowercase
    )
    identifiers = materialize(
        documents.dropna(subset="member_id")
        .withColumn("email", normalized_email)
        .unpivot("member_id", ["email", "card_number"], "kind", "value")
        .distinct()
    )
    min_id_agg = {"least": (F.min, "member_id")}
    edges = with_group_aggregates(
        identifiers.filter("value != ''"), ["kind", "value"], min_id_agg
    )
    components = connected_components(edges.select("member_id", "least"))

    accounts = identifiers.selectExpr("member_id AS node").distinct()
    clusters = accounts.join(components, "node", "left").selectExpr(
        "node AS member_id", "coalesce(component, node) AS cluster_id"
    )
    return with_group_aggregates(
        clusters, ["cluster_id"], {"cluster_size": (F.sum, F.lit(1))}
    )
