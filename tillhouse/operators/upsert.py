"""Two-step upserts: determine which source rows to insert or update, then apply them.

The first step reads only the target's key, version and partition columns, so the changes can be
applied to a stored table without rewriting any other rows.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class UpsertRule:
    """Merge conditions for an upsert. Rows are never deleted, and null keys never match.

    Conditions are SQL over ``source`` and ``target``, as in a MERGE statement. ``match_if`` is an
    optional join condition equivalent to key equality. ``update_if`` and ``insert_if`` filter matched
    and unmatched rows. ``update_columns`` limits the columns an update overwrites, even with nulls.
    """

    key: str
    update_if: str = "true"
    insert_if: str = "true"
    update_columns: Sequence[str] | None = None
    match_if: str | None = None

    @classmethod
    def newer(
        cls, key: str, version_col: str = "updated_at", **conditions: str
    ) -> UpsertRule:
        """Update only to a strictly greater version; a null on either side keeps the target."""
        return cls(
            key, update_if=f"source.{version_col} > target.{version_col}", **conditions
        )


def get_upsert_changes(
    target: DataFrame,
    source: DataFrame,
    rule: UpsertRule,
    partition_by: str | None = None,
) -> DataFrame:
    """Return the rows to insert or update. The rule must accept at most one per non-null key.

    ``is_update`` flags rows that replace a target row. The ``replaced`` struct holds that target
    row, and ``old_partition`` holds its partition value.
    """
    key, columns = rule.key, target.columns
    update_cols = set(columns if rule.update_columns is None else rule.update_columns)
    if unknown_cols := update_cols - set(columns):
        raise ValueError(f"the target has no columns {sorted(unknown_cols)}")

    is_update = f"target.{key} IS NOT NULL"
    join_condition = F.expr(rule.match_if or f"source.{key} = target.{key}")
    joined = source.alias("source").join(
        target.alias("target").filter(is_update), join_condition, "left"
    )

    def build_column_sql(name: str) -> str:
        if name in update_cols:
            return f"source.{name}"
        return f"IF({is_update}, target.{name}, source.{name}) AS {name}"

    old_partition = f"target.{partition_by}" if partition_by else "NULL"
    return joined.filter(
        f"IF({is_update}, {rule.update_if}, {rule.insert_if})"
    ).selectExpr(
        *map(build_column_sql, columns),
        f"{is_update} AS is_update",
        f"CAST({old_partition} AS STRING) AS old_partition",
        "struct(target.*) AS replaced",
    )


def upsert(target: DataFrame, source: DataFrame, rule: UpsertRule) -> DataFrame:
    """Return the result of upserting ``source`` into ``target``."""
    changes = get_upsert_changes(target, source, rule)
    unchanged = target.join(
        changes.filter("is_update").select(rule.key), rule.key, "left_anti"
    )
    return changes.selectExpr(*target.columns).unionByName(unchanged)
