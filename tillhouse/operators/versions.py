"""Deduplicate and merge document versions.

A *load* is the set of rows with the same ``loaded_at``. A key's *latest version* within a load is
the document with the greatest ``updated_at``, with nulls ranked lowest.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import from_micros
from tillhouse.operators.conform import DOCUMENT_HASH, conform_to_schema
from tillhouse.operators.upsert import UpsertRule
from tillhouse.schemas import Collection


def first_per_key(
    df: DataFrame, key: Sequence[str], order_cols: Sequence[Column | str]
) -> DataFrame:
    """Return the first row per key, ordered by ``order_cols``. Null is treated as a single key.

    Spark plans this pattern with a group limit before the shuffle, so each task sends only one row
    per key regardless of the number of duplicates.
    """
    row_number = F.row_number().over(Window.partitionBy(*key).orderBy(*order_cols))
    return (
        df.withColumn("_position", row_number).filter("_position = 1").drop("_position")
    )


def order_by_latest_update() -> list[Column]:
    """Order versions by ``updated_at`` descending, breaking ties by earliest load."""
    return [F.desc("updated_at"), F.asc("loaded_at"), F.asc(DOCUMENT_HASH)]


def order_by_latest_load() -> list[Column]:
    """Order versions by load, ranking a later load first even with an older ``updated_at``."""
    return [F.desc("loaded_at"), F.desc("updated_at"), F.asc(DOCUMENT_HASH)]


def parse_versions(
    bronze: DataFrame, collection: Collection, columns: Sequence[str] = ()
) -> DataFrame:
    """Parse Bronze rows into ``columns`` (default: all), plus the key and version sort columns."""
    ordering_cols = [collection.key, "updated_at", "loaded_at", DOCUMENT_HASH]
    return conform_to_schema(
        bronze, collection, [*(columns or collection.columns), *ordering_cols]
    )


def load_times(df: DataFrame) -> list[datetime]:
    """Return the distinct load timestamps in ascending order."""
    loads = df.selectExpr("unix_micros(loaded_at) AS micros").distinct().collect()
    return sorted(from_micros(load.micros) for load in loads)


def high_water(df: DataFrame) -> datetime | None:
    """Return the maximum ``loaded_at``, or None if there are no rows."""
    micros = df.selectExpr("unix_micros(max(loaded_at))").collect()[0][0]
    return None if micros is None else from_micros(micros)


def filter_after_high_water_mark(
    source: DataFrame, high_water_mark: datetime | None
) -> DataFrame:
    """Return the source rows loaded after the target's high-water mark, or all rows if it is None.

    The mark is passed as a literal so that Parquet predicate pushdown can skip older loads.
    """
    return (
        source
        if high_water_mark is None
        else source.filter(F.col("loaded_at") > high_water_mark)
    )


def get_latest_load(bronze: DataFrame) -> DataFrame:
    """Return the rows of the most recent load."""
    return bronze.filter(F.col("loaded_at") == F.lit(high_water(bronze)))


def get_current_rows(
    bronze: DataFrame, collection: Collection, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the current state of a collection as typed rows.

    For a full export, this is the latest load, including duplicates. Otherwise it is each key's
    latest version in the last load containing that key, with null treated as a single key.
    """
    columns = list(columns or collection.columns)
    if collection.full_export:
        return conform_to_schema(get_latest_load(bronze), collection, columns)
    versions = parse_versions(bronze, collection, columns)
    return first_per_key(versions, [collection.key], order_by_latest_load()).selectExpr(
        *columns
    )


def get_current_rows_where(
    bronze: DataFrame,
    collection: Collection,
    condition: Column,
    condition_cols: Sequence[str],
) -> DataFrame:
    """Filter a merged collection's current rows by a selective ``condition`` on ``condition_cols``.

    Only matching rows carry their raw document through the shuffle and are fully parsed.
    """
    versions = parse_versions(
        bronze, collection, [*condition_cols, "raw_data", "load_date"]
    )
    versions = versions.withColumn("raw_data", F.when(condition, F.col("raw_data")))
    current = first_per_key(versions, [collection.key], order_by_latest_load())
    return conform_to_schema(
        current.select("raw_data", "load_date", "loaded_at").dropna(), collection
    )


def deduplicate_bronze_per_load(
    bronze: DataFrame, collection: Collection, columns: Sequence[str] = ()
) -> DataFrame:
    """Return the latest version per non-null key and load, with the columns of ``parse_versions``.

    Each key then has at most one row per load, so per-key windows stay small regardless of skew.
    """
    return deduplicate_versions_per_load(
        parse_versions(bronze, collection, columns), collection.key
    )


def deduplicate_versions_per_load(versions: DataFrame, key: str) -> DataFrame:
    """Like ``deduplicate_bronze_per_load``, for rows already parsed by ``parse_versions``."""
    return first_per_key(
        versions.filter(f"{key} IS NOT NULL"),
        [key, "loaded_at"],
        order_by_latest_update(),
    )


def with_merge_outcome(deduplicated: DataFrame, key: str) -> DataFrame:
    """Add each row's ``outcome`` when loads are merged sequentially: inserted, updated or ignored.

    Updates need a strictly greater ``updated_at``, so a row stored without one is never replaced.
    """
    load_window = Window.partitionBy(key).orderBy("loaded_at")
    preceding_window = load_window.rowsBetween(Window.unboundedPreceding, -1)
    is_first = F.count("*").over(preceding_window) == 0
    is_replaceable = F.first("updated_at").over(preceding_window).isNotNull()
    is_newer = F.col("updated_at") > F.max("updated_at").over(preceding_window)
    outcome = (
        F.when(is_first, "inserted")
        .when(is_replaceable & is_newer, "updated")
        .otherwise("ignored")
    )
    return deduplicated.withColumn("outcome", outcome)


def select_merge_candidates(
    versions: DataFrame, key: str, in_turn: bool = True
) -> DataFrame:
    """Reduce any number of loads to the versions that could remain after merging them all.

    Only a key's latest version can update a target row. It is also the one inserted for a new key,
    unless loads are applied sequentially (``in_turn``) and the key first arrives with a null
    ``updated_at``: that version can never be replaced. ``stands_alone`` flags the candidate to
    insert when the target has no match. All null-key rows are kept, including duplicates. Merge
    the result using ``build_candidate_upsert_rule``.

    Rows are shuffled by ``slot``, which is derived from the key. For null keys it is derived from
    the row content and input partition instead, which avoids skew.
    """
    null_key_salt_sql = (
        f"concat_ws(':', spark_partition_id(), {DOCUMENT_HASH}, xxhash64(*))"
    )
    shuffle_key_sql = f"coalesce(concat('#', {key}), {null_key_salt_sql}) AS slot"
    update_order_sql = f"(updated_at, -unix_micros(loaded_at), ~{DOCUMENT_HASH})"
    load_order_sql = f"(loaded_at, {DOCUMENT_HASH})"
    aggregated = (
        versions.selectExpr("*", "struct(*) AS version", shuffle_key_sql)
        .groupBy("slot")
        .agg(
            F.expr(f"max_by(version, {update_order_sql}) AS newest"),
            F.expr(
                f"min_by(version, {load_order_sql}) FILTER (WHERE updated_at IS NULL) AS undated"
            ),
            F.expr(
                "min(loaded_at) FILTER (WHERE updated_at IS NOT NULL) AS dated_since"
            ),
            F.expr(f"count_if({key} IS NULL) AS keyless"),
        )
    )
    undated_first_sql = f"{in_turn} AND undated.loaded_at < dated_since"
    explode_sql = (
        f"explode(sequence(1, IF({undated_first_sql}, 2, greatest(keyless, 1)))) AS n"
    )
    candidates = aggregated.selectExpr("*", explode_sql).selectExpr(
        f"IF(n = 1 AND {undated_first_sql}, undated, newest) AS version",
        "n = 1 OR keyless > 0 AS stands_alone",
        "slot",
    )
    return candidates.selectExpr("version.*", "stands_alone", "slot")


def build_candidate_upsert_rule(key: str) -> UpsertRule:
    """Build the rule for ``select_merge_candidates``, joining on ``slot`` to avoid a reshuffle."""
    return UpsertRule.newer(
        key,
        insert_if="source.stands_alone",
        match_if=f"source.slot = concat('#', target.{key})",
    )


def get_merged_rows(versions: DataFrame, key: str) -> DataFrame:
    """Return the result of merging all loads sequentially into an empty table."""
    return (
        select_merge_candidates(versions, key)
        .filter("stands_alone")
        .drop("stands_alone", "slot")
    )


def overlay_loads(versions: DataFrame, key: str, columns: Sequence[str]) -> DataFrame:
    """Return each key's latest version in its first load, with ``columns`` from its last load's."""
    update_order_sql = f"updated_at, ~{DOCUMENT_HASH}"
    first_and_last = versions.groupBy(key).agg(
        F.expr(
            f"max_by(struct(*), (-unix_micros(loaded_at), {update_order_sql})) AS first"
        ),
        F.expr(f"max_by(struct(*), (loaded_at, {update_order_sql})) AS last"),
    )
    return first_and_last.selectExpr(
        *[f"{'last' if c in columns else 'first'}.{c}" for c in versions.columns]
    )
