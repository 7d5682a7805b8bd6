"""Erase members from every warehouse table, retaining their sales with the card number removed.

Loads and merges do not propagate deletes, so this job rewrites the tables directly. It persists the
identifiers to erase first and clears that list last. The next run can therefore complete an
interrupted erasure, even if the original member rows have already been deleted.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from itertools import chain, compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS
from tillhouse.functions.fields import with_null_field
from tillhouse.functions.measures import member_number
from tillhouse.operators.changes import union_all
from tillhouse.operators.conform import conform_to_schema
from tillhouse.parallel import run_together
from tillhouse.plans.silver import typed_members
from tillhouse.schemas import COLLECTIONS, MEMBERS, SUMMARIES, TRANSACTIONS
from tillhouse.sources.scratch import create_local_df, staged
from tillhouse.sources.warehouse import ERASURE_LIST, MEMBER_EXPORTS, Warehouse

_RAW_TABLES = {
    MEMBER_EXPORTS: MEMBERS,
    **{f"bronze.{n}": c for n, c in COLLECTIONS.items()},
}

# Streams reprocess a rewritten table in full. These downstream tables would double-count its rows,
# so they are truncated and then rebuilt by their next run.
_TABLES_TO_RECOMPUTE = {
    "bronze.transactions": ["live.unknown_cards"],
    MEMBER_EXPORTS: ["live.rank_changes", "state.last_ranks"],
}


@dataclass(frozen=True)
class ErasureResult:
    """The rewritten tables, and path patterns for obsolete files that still need to be deleted."""

    rewritten: list[str]
    files_to_expire: list[str]


def erase_members(
    warehouse: Warehouse, member_ids: Sequence[str] | None = None
) -> ErasureResult:
    """Erase the given members, by default those whose current rows are all marked inactive.

    Their member numbers and all current and past cards are erased too, unless shared with another
    current member. Receipt lines only have the card number set to null; all other rows with an
    erased ID, number or card are deleted from every table with such a column. The marts are then
    rebuilt.

    Superseded files written by this process are deleted. The library does not delete files from
    earlier runs, so the erasure is complete only once ``files_to_expire`` have been removed. The
    landing folder and the quarantine of malformed lines are not scanned.
    """
    pending_table = warehouse.table(ERASURE_LIST)
    with staged(
        typed_members(warehouse, ["member_id", "card_number", "is_active"])
    ) as members_df:
        pending_table.overwrite(
            _find_identifiers_to_erase(warehouse, members_df, member_ids).union(
                pending_table.read()
            )
        )
    identifiers_df = pending_table.read().distinct()

    table_names = warehouse.stored_names()
    marts = [name for name in table_names if _get_mart_source_layer(name) is not None]
    to_recompute = [
        name for name in chain(*_TABLES_TO_RECOMPUTE.values()) if name in table_names
    ]
    other_tables = [
        name
        for name in table_names
        if name not in (*marts, *to_recompute, ERASURE_LIST)
    ]
    rewritten = []
    for names in (other_tables, to_recompute):
        tasks = [
            partial(_erase_from_table, warehouse, name, identifiers_df)
            for name in names
        ]
        rewritten += compress(names, run_together(warehouse.spark, tasks))
    if not identifiers_df.isEmpty():
        run_together(
            warehouse.spark, [partial(_rebuild_mart, warehouse, name) for name in marts]
        )

    _truncate_table(warehouse, ERASURE_LIST)
    files_to_expire = [warehouse.table(name).discard_replaced() for name in table_names]
    return ErasureResult(rewritten, list(chain(*files_to_expire)))


def _find_identifiers_to_erase(
    warehouse: Warehouse, members_df: DataFrame, member_ids: Sequence[str] | None
) -> DataFrame:
    """Return the IDs, member numbers and card numbers to erase as (``kind``, ``value``) rows."""
    if member_ids is None:
        accounts_df = members_df.groupBy("member_id").agg(
            F.expr("every(is_active <=> false) AS closed")
        )
        ids_df = accounts_df.filter("closed").select("member_id")
    else:
        ids_df = create_local_df(
            warehouse.spark, [(i,) for i in member_ids], "member_id string"
        )

    def select_identifiers(kind: str, df: DataFrame, value: Column) -> DataFrame:
        return df.select(
            F.lit(kind).alias("kind"), value.cast("string").alias("value")
        ).dropna()

    card = F.col("card_number")
    columns = ["member_id", "card_number"]
    card_history_df = conform_to_schema(
        warehouse.read(MEMBER_EXPORTS), MEMBERS, columns
    ).union(members_df.select(*columns))
    target_cards_df = card_history_df.join(ids_df, "member_id", "semi")
    retained_df = members_df.join(ids_df, "member_id", "anti")
    candidates_df = select_identifiers("number", ids_df, member_number()).union(
        select_identifiers("card", target_cards_df, card)
    )
    in_use_df = select_identifiers("number", retained_df, member_number()).union(
        select_identifiers("card", retained_df, card)
    )
    return union_all(
        [
            select_identifiers("id", ids_df, F.col("member_id")),
            candidates_df.subtract(in_use_df),
        ]
    )


def _erase_from_table(warehouse: Warehouse, name: str, erased: DataFrame) -> bool:
    """Rewrite a table if any row matches an erased identifier; return whether it was rewritten."""
    table = warehouse.table(name)
    df = table.read()
    if raw_collection := _RAW_TABLES.get(name):
        id_fields = {raw_collection.key, "member_id", "card_number"}.intersection(
            raw_collection.field_names
        )
        df = conform_to_schema(df, raw_collection, [*df.columns, *sorted(id_fields)])

    flagged_df = df.withColumn("_is_hit", F.lit(False))
    for kind, id_column in _get_identifier_columns(dict(df.dtypes)):
        values_df = erased.filter(F.col("kind") == kind).select(
            F.col("value").alias("_erased")
        )
        flagged_df = flagged_df.join(
            values_df, id_column.cast("string") == F.col("_erased"), "left"
        )
        flagged_df = flagged_df.withColumn(
            "_is_hit", F.expr("_is_hit OR _erased IS NOT NULL")
        )
        flagged_df = flagged_df.drop("_erased")
    if flagged_df.filter("_is_hit").isEmpty():
        return False

    for dependent in _TABLES_TO_RECOMPUTE.get(name, []):
        _truncate_table(warehouse, dependent)
    if TRANSACTIONS.key not in df.columns:
        return table.overwrite(flagged_df.filter("NOT _is_hit"))
    column = "raw_data" if raw_collection else "card_number"
    redacted = with_null_field("raw_data", "card_number") if raw_collection else None
    return table.overwrite(
        flagged_df.withColumn(
            column, F.when(F.col("_is_hit"), redacted).otherwise(F.col(column))
        )
    )


def _get_identifier_columns(dtypes: dict[str, str]) -> list[tuple[str, Column]]:
    """Return the (identifier kind, column) pairs to match on for a table with this schema."""
    card, id_columns = F.col("card_number"), []
    if dtypes.get("member_id") == "string":
        id_columns.append(("id", F.col("member_id")))
        card = F.when(F.isnull("member_id"), card)
    elif "member_id" in dtypes:
        id_columns.append(("number", F.col("member_id")))
    if SUMMARIES.key in dtypes:
        prefix = F.regexp_extract(SUMMARIES.key, "^([0-9]+)-", 1)
        id_columns.append(("number", prefix.try_cast("bigint")))
    return id_columns + [("card", card)] if "card_number" in dtypes else id_columns


def _get_mart_source_layer(name: str) -> str | None:
    """Return the Silver layer that a mart is built from, or None if the table is not a mart."""
    layer, _, table = name.partition(".")
    is_mart = layer.endswith("gold") and table in MARTS
    return f"{layer.removesuffix('gold')}silver" if is_mart else None


def _rebuild_mart(warehouse: Warehouse, name: str) -> None:
    mart = MARTS[name.partition(".")[2]]
    layer = _get_mart_source_layer(name)
    silver = {
        source.name: warehouse.read(f"{layer}.{source.name}") for source in mart.reads
    }
    warehouse.table(name).overwrite(
        mart.build(silver | {MEMBERS.name: typed_members(warehouse)})
    )


def _truncate_table(warehouse: Warehouse, name: str) -> None:
    table = warehouse.table(name)
    if table.writes:
        table.overwrite(table.read().limit(0))
