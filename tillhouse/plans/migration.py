"""Schema evolution: add columns to a populated Silver table and backfill them from Bronze."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.changes import union_all
from tillhouse.operators.conform import DOCUMENT_HASH, conform_to_schema
from tillhouse.operators.skew import repeat_rows
from tillhouse.operators.versions import first_per_key
from tillhouse.schemas import Collection, Field, FieldType
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table import Table

_ADDED_FIELDS = "added_fields"


def add_columns(
    silver: KeyedTable,
    bronze_df: DataFrame,
    collection: Collection,
    fields: Sequence[Field],
) -> list[Field]:
    """Add any ``fields`` missing from ``silver`` and return the ones added.

    Each existing row is backfilled from its source document in ``bronze_df``, or with nulls if that
    document no longer exists. Existing values are unchanged. The backfilled rows and the field
    definitions are committed atomically, and later merges populate the new columns automatically.
    """
    current_collection = get_stored_collection(collection, silver)
    new_fields = [field for field in fields if field not in current_collection.fields]
    if new_fields:
        evolved_collection = current_collection.with_fields(new_fields)
        new_columns = [field.name for field in new_fields]
        all_added_fields = evolved_collection.fields[len(collection.fields) :]
        silver.overwrite(
            _backfill_columns(silver, bronze_df, evolved_collection, new_columns),
            marks={
                _ADDED_FIELDS: [
                    asdict(field) | {"kind": field.kind.name}
                    for field in all_added_fields
                ]
            },
            schema=f"{silver.schema}, {evolved_collection.schema(new_columns)}",
            clustered=True,
        )
    return new_fields


def get_stored_collection(
    collection: Collection, silver: Table | KeyedTable
) -> Collection:
    """Return the collection extended with the fields that were added to this Silver table."""
    return collection.with_fields(
        Field(**entry | {"kind": FieldType[entry["kind"]]})
        for entry in silver.marks.get(_ADDED_FIELDS, [])
    )


def _backfill_columns(
    silver: KeyedTable,
    bronze_df: DataFrame,
    collection: Collection,
    new_columns: list[str],
) -> DataFrame:
    """Backfill each stored row from a document that matches it on all existing columns.

    The result is clustered by month, so it can be written without another shuffle.
    """
    key = silver.key
    columns = [*silver.columns, *new_columns, DOCUMENT_HASH]
    documents_df = conform_to_schema(bronze_df, collection, columns).filter(
        F.isnotnull(key)
    )
    keyed_df = _backfill_by_key(
        silver.read().filter(F.isnotnull(key)), documents_df, key, new_columns
    )
    null_key_df = silver.read_keyless()
    if null_key_df.isEmpty():
        return keyed_df
    # Parse only the key first, to avoid fully parsing documents with a non-null key again.
    raw_df = conform_to_schema(
        bronze_df, collection, [key, "raw_data", "load_date", "loaded_at"]
    ).filter(F.isnull(key))
    null_key_df = _backfill_by_occurrence(
        null_key_df,
        conform_to_schema(raw_df.drop(key), collection, columns),
        new_columns,
    )
    return keyed_df.unionByName(null_key_df.hint("rebalance", "ym"))


def _backfill_by_key(
    existing_df: DataFrame, documents_df: DataFrame, key: str, new_columns: list[str]
) -> DataFrame:
    """Backfill rows with a non-null key, breaking ties between documents as a merge would.

    A hash of the existing columns identifies each version of a key, so documents are shuffled
    without those columns. Existing rows are shuffled once: they are unioned with the new values and
    range-partitioned by month and key, whereas a join would spread each month across all tasks.
    """
    existing_columns = [
        F.col(name).cast(sql_type) for name, sql_type in existing_df.dtypes
    ]
    # Spark's hash skips nulls, so add null flags to distinguish the same value in adjacent columns.
    content_hash = F.xxhash64(
        *existing_columns, *map(F.isnull, existing_columns)
    ).alias("_content")
    version_keys = ["ym", key, "_content"]
    candidates_df = documents_df.select(
        "ym", key, content_hash, *new_columns, DOCUMENT_HASH
    )
    deduplicated_df = first_per_key(candidates_df, version_keys, [DOCUMENT_HASH])
    has_value = " OR ".join(f"{name} IS NOT NULL" for name in new_columns)
    values_df = deduplicated_df.filter(has_value).select(
        *version_keys, F.struct(*new_columns).alias("_offered")
    )
    combined_df = union_all(
        [existing_df.select("*", content_hash), values_df]
    ).repartitionByRange(*version_keys)
    matched_values = F.first("_offered", ignorenulls=True).over(
        Window.partitionBy(*version_keys)
    )
    backfilled_df = combined_df.withColumn("_found", matched_values).filter(
        "_offered IS NULL"
    )
    return backfilled_df.select(*existing_df.columns, "_found.*")


def _backfill_by_occurrence(
    existing_df: DataFrame, documents_df: DataFrame, new_columns: list[str]
) -> DataFrame:
    """Backfill rows that may have duplicates, such as null-key rows, from one document each.

    Matching documents are selected in merge tie-break order, up to the number of stored copies of
    the row. The existing rows sort last, so any copies without a document get nulls in the new
    columns.
    """
    candidates_df = (
        union_all([documents_df, existing_df])
        .groupBy(
            *existing_df.columns,
            *new_columns,
            F.isnull(DOCUMENT_HASH).alias("_is_stored"),
        )
        .agg(F.count("*").alias("_copies"), F.min(DOCUMENT_HASH).alias("_first"))
    )
    match_window = Window.partitionBy(*existing_df.columns).orderBy(
        "_is_stored", "_first"
    )
    preceding_window = match_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = match_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    required_count = F.expr("sum(IF(_is_stored, _copies, 0))").over(full_window)
    selected_count = F.least(
        "_copies",
        required_count - F.zeroifnull(F.sum("_copies").over(preceding_window)),
    )
    selected_df = candidates_df.select(
        *existing_df.columns, *new_columns, selected_count.alias("_taken")
    )
    return repeat_rows(selected_df.filter("_taken > 0"), "_taken")
