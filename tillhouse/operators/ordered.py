"""Running aggregates and as-of joins over groups too large for one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.sources.scratch import materialize


def with_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    **totals: Column | str,
) -> DataFrame:
    """Add a per-group cumulative sum, including the current row, for each keyword argument.

    Values must be non-null; summing ``lit(1)`` numbers the rows. ``order_cols`` must be unique
    within a group. If ``group_cols`` is empty, the whole table is one group.
    """
    running = _with_running_aggregates(df, group_cols, order_cols, totals, F.sum)
    total_exprs = {
        name: F.expr(f"{name} + coalesce(_before_{name}, 0)") for name in totals
    }
    return running.withColumns(total_exprs).drop(
        *[f"_before_{name}" for name in totals]
    )


def as_of_join(
    probes: DataFrame,
    timeline: DataFrame,
    key: Sequence[str],
    time_col: str,
    tiebreak_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each probe row to its key's latest ``timeline`` row at or before its ``time_col``.

    The match is returned as the struct ``matched``, or null if there is none. Null keys and times
    never match. ``timeline`` must have one row per key and time. If many probes can share a key and
    time, pass ``tiebreak_cols`` that distinguish them so they can be spread across tasks.

    Both sides are unioned and sorted, and the latest timeline row is forward-filled, so a probe is
    never paired with more than one row.
    """
    valid_timeline = timeline.dropna(subset=[*key, time_col])
    # Time is the struct's first field, so the running max is the latest row.
    struct_cols = [
        time_col,
        *[name for name in timeline.columns if name not in (*key, time_col)],
    ]
    row_struct = F.struct(*struct_cols).alias("_row")
    events = valid_timeline.select(
        *key, time_col, row_struct, F.lit(False).alias("_probe")
    )
    combined = probes.withColumn("_probe", F.lit(True)).unionByName(
        events, allowMissingColumns=True
    )

    running = _with_running_aggregates(
        combined, key, [time_col, "_probe", *tiebreak_cols], {"matched": "_row"}, F.max
    )
    matched = F.coalesce("matched", "_before_matched").alias("matched")
    return running.filter("_probe").select(*probes.columns, matched)


def _with_running_aggregates(
    df: DataFrame, group_cols, order_cols, values, agg_func
) -> DataFrame:
    """Add per-group running aggregates within each range partition, and totals of earlier ones.

    Range partitioning splits a skewed group in proportion to its size. The partitioned data is
    materialized because recomputing it would sample different range boundaries.
    """
    partitioned = df.repartitionByRange(*group_cols, *order_cols).withColumn(
        "_range", F.spark_partition_id()
    )
    partitioned = materialize(
        partitioned.withColumn(
            "_group", F.struct(*group_cols) if group_cols else F.lit(0)
        )
    )

    partial_aggs = partitioned.groupBy("_group", "_range").agg(
        *[agg_func(value).alias(name) for name, value in values.items()]
    )
    range_window = Window.partitionBy("_group").orderBy("_range")
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    preceding_aggs = partial_aggs.select(
        "_group",
        "_range",
        F.row_number().over(range_window).alias("_piece"),
        *[
            agg_func(name).over(preceding_window).alias(f"_before_{name}")
            for name in values
        ],
    )
    # Only the first group in a partition can continue from the previous one, so the broadcast has
    # at most one row per shuffle partition.
    preceding_aggs = F.broadcast(preceding_aggs.filter("_piece > 1").drop("_piece"))

    running_window = Window.partitionBy("_group", "_range").orderBy(*order_cols)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    local_aggs = partitioned.withColumns(
        {name: agg_func(v).over(running_window) for name, v in values.items()}
    )
    return local_aggs.join(preceding_aggs, ["_group", "_range"], "left").drop(
        "_group", "_range"
    )
