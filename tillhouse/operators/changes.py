"""Filter change data capture (CDC) feeds, or derive them from successive table snapshots."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.skew import repeat_rows, with_group_aggregates
from tillhouse.sources.scratch import create_local_df, materialize


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def filter_inserts(
    change_feed: DataFrame, action_col: str = "change_action"
) -> DataFrame:
    """Return only the inserts of a change feed, so upstream purges do not propagate downstream."""
    return change_feed.filter(F.col(action_col) == "INSERT")


def with_previous_load(
    snapshots: DataFrame, load_times: Sequence[datetime]
) -> DataFrame:
    """Add the previous load's rows to each load, flagged with ``is_previous``.

    ``load_times`` must list every ``loaded_at`` in order, including loads with no rows here.
    """
    load_mapping = [(load, load, False) for load in load_times]
    load_mapping += [
        (previous, current, True) for previous, current in pairwise(load_times)
    ]
    schema = "own_load timestamp, loaded_at timestamp, is_previous boolean"
    load_mapping_df = F.broadcast(
        create_local_df(snapshots.sparkSession, load_mapping, schema)
    )
    renamed = snapshots.withColumnRenamed("loaded_at", "own_load")
    return renamed.join(load_mapping_df, "own_load").drop("own_load")


def build_before_after_images(
    snapshots: DataFrame, load_times: Sequence[datetime], key: Sequence[str]
) -> DataFrame:
    """Return ``before`` and ``after`` structs of the non-key columns for each load and key.

    A struct is null where the key is absent. ``snapshots`` must have one row per load and key.
    """
    value_cols_sql = ", ".join(
        name for name in snapshots.columns if name not in (*key, "loaded_at")
    )
    return (
        with_previous_load(snapshots, load_times)
        .groupBy("loaded_at", *key)
        .agg(
            F.expr(f"max(IF(is_previous, struct({value_cols_sql}), NULL)) AS before"),
            F.expr(f"max(IF(is_previous, NULL, struct({value_cols_sql}))) AS after"),
        )
    )


def diff_full_loads(
    snapshots: DataFrame, load_times: Sequence[datetime], key: str
) -> DataFrame:
    """Return the inserts and deletes between consecutive full loads of a table.

    Rows are compared on all columns, and duplicates are counted. An update is a DELETE and an
    INSERT with the same non-null ``key``; both have ``is_update`` set.
    """
    value_cols = [name for name in snapshots.columns if name != "loaded_at"]
    count_deltas = (
        with_previous_load(snapshots, load_times)
        .groupBy("loaded_at", *value_cols)
        .agg(F.expr("sum(IF(is_previous, -1, 1)) AS surplus"))
        .filter("surplus != 0")
    )
    delta_bounds = {"least": (F.min, "surplus"), "greatest": (F.max, "surplus")}
    changes = with_group_aggregates(
        materialize(count_deltas), ["loaded_at", key], delta_bounds
    ).selectExpr(
        "loaded_at",
        "IF(surplus > 0, 'INSERT', 'DELETE') AS change_action",
        f"{key} IS NOT NULL AND least < 0 AND greatest > 0 AS is_update",
        *value_cols,
        "abs(surplus) AS copies",
    )
    return repeat_rows(changes, "copies")


def find_new_rows(incoming: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the distinct ``incoming`` rows not in ``existing``, using null-safe equality.

    ``existing`` is prefiltered by row hash to limit full comparisons. ``incoming`` is read twice.
    """
    row_hash_sql = f"xxhash64({', '.join(incoming.columns)}) AS _fingerprint"
    incoming_hashes = incoming.selectExpr(row_hash_sql).distinct()
    hash_matches = existing.selectExpr("*", row_hash_sql).join(
        incoming_hashes, "_fingerprint", "left_semi"
    )
    grouped = union_all([incoming, hash_matches]).groupBy(*incoming.columns)
    return (
        grouped.agg(F.count("_fingerprint").alias("_seen"))
        .filter("_seen = 0")
        .drop("_seen")
    )
