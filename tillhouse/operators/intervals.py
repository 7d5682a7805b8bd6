"""Flatten overlapping validity intervals into a timeline without pairwise comparisons."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_local_micros
from tillhouse.operators.skew import fan_out, with_group_aggregates
from tillhouse.operators.versions import first_per_key
from tillhouse.sources.scratch import materialize

# Epoch microseconds plus this offset lie between 0 and 2 ** _LEVELS for the years 0 to 10000.
_OFFSET = 1 << 57
_LEVELS = 59

_EXPLODE_LEVELS_SQL = f"explode(sequence(0, {_LEVELS - 1})) AS level"


def build_validity_timeline(
    versions: DataFrame, key: str, owner: str, value: str
) -> DataFrame:
    """Return the ``value`` effective from each ``time`` per non-null ``key``, or null in gaps.

    Versions of one ``owner`` must not overlap, but several owners may share a key. When versions
    overlap, the one with the latest start takes precedence, with ties broken by the lowest owner.
    """
    owner_bounds = {"first_owner": (F.min, owner), "last_owner": (F.max, owner)}
    versions = materialize(versions.dropna(subset=key))
    versions = materialize(with_group_aggregates(versions, [key], owner_bounds))
    single_owner = _build_disjoint_timeline(
        versions.filter("first_owner = last_owner"), key, value
    )
    multi_owner = _build_overlapping_timeline(
        versions.filter("first_owner != last_owner"), key, owner, value
    )
    return single_owner.unionByName(multi_owner)


def _build_disjoint_timeline(versions: DataFrame, key: str, value: str) -> DataFrame:
    """Emit the value at each interval start, and null at each end where no other version starts."""
    events = versions.selectExpr(
        key, f"stack(2, valid_from, {value}, valid_to, NULL) AS (time, {value})"
    )
    return (
        events.filter("time IS NOT NULL")
        .groupBy(key, "time")
        .agg(F.max(value).alias(value))
    )


def _build_overlapping_timeline(
    versions: DataFrame, key: str, owner: str, value: str
) -> DataFrame:
    """Find the effective version at every interval boundary.

    Comparing every boundary with every version of its key would be quadratic for a hot key.
    Instead, intervals are split into power-of-two time blocks, as in a segment tree. Each block
    keeps its top-priority version, and each boundary joins to its enclosing block at every level.
    """
    intervals = fan_out(versions, key, owner).withColumns(
        {
            "lo": _to_offset_micros("valid_from"),
            "hi": F.coalesce(_to_offset_micros("valid_to"), F.lit(1 << _LEVELS)),
        }
    )
    # At each level, only the first and last full blocks of an interval can lack their sibling.
    blocks = (
        intervals.selectExpr("*", _EXPLODE_LEVELS_SQL)
        .selectExpr("*", "((lo - 1) >> level) + 1 AS head", "(hi >> level) - 1 AS tail")
        .filter("head <= tail")
        .selectExpr(
            key,
            "level",
            "lo",
            owner,
            value,
            "stack(2, head, 1, tail, 0) AS (block, odd)",
        )
        .filter("(block & 1) = odd")
    )
    priority_order = [F.desc("lo"), F.asc(owner)]
    top_per_block = first_per_key(blocks, [key, "level", "block"], priority_order)

    boundaries = versions.selectExpr(
        key, "explode(array(valid_from, valid_to)) AS time"
    ).dropna()
    boundaries = fan_out(boundaries.distinct(), key, "time")
    matches = (
        boundaries.withColumn("tick", _to_offset_micros("time"))
        .selectExpr("*", _EXPLODE_LEVELS_SQL)
        .selectExpr("*", "tick >> level AS block")
        .join(materialize(top_per_block), [key, "level", "block"])
    )
    # A boundary that matches no block still needs a row to end the previous value.
    timeline = first_per_key(
        matches.unionByName(boundaries, True), [key, "time"], priority_order
    )
    return timeline.select(key, "time", value)


def _to_offset_micros(time_col: str) -> Column:
    return to_local_micros(time_col) + _OFFSET
