"""Bronze to Silver: parse documents into typed columns and deduplicate by key."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.conform import FAULTS, conform_to_schema
from tillhouse.operators.upsert import UpsertRule
from tillhouse.operators.versions import (
    filter_after_high_water_mark,
    build_candidate_upsert_rule,
    parse_versions,
    get_current_rows,
    select_merge_candidates,
    overlay_loads,
)
from tillhouse.parallel import run_together
from tillhouse.plans.merge import merge_into
from tillhouse.plans.migration import get_stored_collection
from tillhouse.plans.refresh import refresh
from tillhouse.schemas import COLLECTIONS, MEMBERS, Collection
from tillhouse.sources.keyed_table import KeyedTable, MergeCounts
from tillhouse.sources.scratch import create_local_df, staged
from tillhouse.sources.table import Marks
from tillhouse.sources.warehouse import Layers, Warehouse

MEMBERS_VIEW = "current_members"

_BRONZE_WRITES = "bronze_writes"


def typed_members(warehouse: Warehouse, columns: Sequence[str] = ()) -> DataFrame:
    """Parse the latest member export into the Silver schema, without filtering or merging rows."""
    return conform_to_schema(warehouse.latest_member_export(), MEMBERS, columns)


def refresh_members(layers: Layers) -> bool:
    """Refresh a path's Silver members table from Bronze if Bronze has changed."""
    bronze = layers.warehouse.bronze(MEMBERS)
    return refresh(
        layers.silver(MEMBERS), [bronze], partial(typed_members, layers.warehouse)
    )


def register_members_view(warehouse: Warehouse, view: str = MEMBERS_VIEW) -> None:
    """Register a non-materialized SQL view of parsed Bronze members; loads appear immediately."""
    warehouse.bronze(MEMBERS).expose(view, partial(typed_members, warehouse))


def merge_loads(silver: KeyedTable, versions_df: DataFrame, key: str) -> MergeCounts:
    """Merge the ``parse_versions`` output of complete loads, accepting only strictly newer versions.

    This is equivalent to merging the loads sequentially, but needs only one Silver lookup for a
    backlog of any size. The merge is idempotent: a repeated load's versions are no longer newer,
    and its null-key rows are recognized by their ``load_date`` and ``loaded_at``.
    """
    if not silver.is_empty:
        load_id_expr = (
            f"IF({key} IS NULL, (load_date, loaded_at), NULL) AS keyless_load"
        )
        # Small enough to broadcast: one row per load.
        merged_loads_df = F.broadcast(
            silver.read_keyless().selectExpr(load_id_expr).distinct()
        )
        versions_df = versions_df.selectExpr("*", load_id_expr).join(
            merged_loads_df, "keyless_load", "left_anti"
        )
        versions_df = versions_df.drop("keyless_load")
    return merge_into(
        silver,
        select_merge_candidates(versions_df, key),
        build_candidate_upsert_rule(key),
    )


def merge_batch(
    silver: KeyedTable, versions_df: DataFrame, key: str, marks: Marks
) -> MergeCounts:
    """Like ``merge_loads``, but treat all rows as one batch regardless of their load metadata."""
    latest_df = select_merge_candidates(versions_df, key, in_turn=False)
    return merge_into(silver, latest_df, build_candidate_upsert_rule(key), marks)


def full_refresh(
    silver: KeyedTable,
    bronze_df: DataFrame,
    collection: Collection,
    marks: Marks | None = None,
) -> None:
    """Overwrite Silver with the most recently loaded version of each key."""
    silver.overwrite(
        get_current_rows(bronze_df, get_stored_collection(collection, silver)), marks
    )


def merge_incremental(
    silver: KeyedTable,
    bronze_df: DataFrame,
    collection: Collection,
    marks: Marks | None = None,
) -> MergeCounts:
    """Upsert Bronze rows above Silver's high-water mark; the latest load always takes precedence.

    The high-water mark is committed atomically with the rows, so it stays in sync and needs no scan.
    """
    updates_df = get_current_rows(
        filter_after_high_water_mark(bronze_df, silver.high_water),
        get_stored_collection(collection, silver),
    )
    return merge_into(silver, updates_df, UpsertRule(collection.key), marks)


def update_batch_silver(
    warehouse: Warehouse, collection: Collection, rebuild: bool
) -> KeyedTable:
    """Incrementally update the batch path's Silver table from Bronze, or ``rebuild`` it in full.

    Bronze writes processed by an earlier run contain no rows above the high-water mark, so an
    incremental update skips their files.
    """
    silver = warehouse.batch.silver(collection)
    bronze = warehouse.bronze(collection)
    processed_writes = 0 if silver.is_empty else silver.marks.get(_BRONZE_WRITES, 0)
    marks = {_BRONZE_WRITES: bronze.writes}
    if rebuild:
        full_refresh(silver, bronze.read(), collection, marks)
    elif marks[_BRONZE_WRITES] > processed_writes:
        merge_incremental(
            silver, bronze.read(after=processed_writes), collection, marks
        )
    return silver


def upsert_columns(
    table: KeyedTable,
    bronze_df: DataFrame,
    collection: Collection,
    key: str,
    columns: Sequence[str],
) -> MergeCounts:
    """Upsert in load order, updating only ``columns`` for existing keys; skip null-key rows."""
    keyed_df = parse_versions(bronze_df, collection).filter(F.isnotnull(key))
    rule = UpsertRule(key, update_columns=columns)
    return merge_into(table, overlay_loads(keyed_df, key, columns), rule)


@dataclass(frozen=True)
class StrictPublishResult:
    """Tables rejected by strict validation, and invalid document counts per column and reason."""

    refused: list[str]
    faults: DataFrame


def validate_and_publish(
    layers: Layers, bronze: Mapping[str, DataFrame]
) -> StrictPublishResult:
    """Rebuild each Silver table, unless one of its current documents has an invalid value.

    Non-strict loads silently convert invalid values to null. A rejected table is left unchanged.
    """

    def publish_if_valid(name: str) -> list[tuple]:
        table = layers.silver(COLLECTIONS[name])
        collection = get_stored_collection(COLLECTIONS[name], table)
        with staged(
            get_current_rows(bronze[name], collection, [*collection.columns, FAULTS])
        ) as df:
            counts_df = (
                df.select(F.inline(FAULTS)).groupBy("column_name", "reason").count()
            )
            errors = [(name, *row) for row in counts_df.collect()]
            if not errors:
                table.overwrite(df)
        return errors

    spark = layers.warehouse.spark
    table_errors = run_together(
        spark, [partial(publish_if_valid, name) for name in bronze]
    )
    rejected_tables = [
        name for name, errors in zip(bronze, table_errors, strict=True) if errors
    ]
    schema = "table_name string, column_name string, reason string, documents bigint"
    return StrictPublishResult(
        rejected_tables, create_local_df(spark, chain(*table_errors), schema)
    )
