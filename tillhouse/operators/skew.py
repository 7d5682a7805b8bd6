"""Operators that preserve parallelism on heavily skewed data."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# An aggregate function that can merge its own partial results, such as sum, min or max,
# paired with its input column.
MergeableAggregate = tuple[Callable[[Column | str], Column], Column | str]

_SALT_BUCKETS = 1024
_COPIES_PER_ROW = 10_000


def with_group_aggregates(
    rows: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, MergeableAggregate],
) -> DataFrame:
    """Add group-level aggregates to each row, equivalent to an unordered window.

    A plain window shuffles a whole group to one task. Instead, each group is salted into buckets,
    the window runs over their partial aggregates, and the result is joined back on group and salt.
    ``rows`` is read twice, and identical rows share a bucket.
    """
    salted = rows.withColumns(
        {
            "_group": F.struct(*group_cols),
            "_salt": F.expr(f"pmod(xxhash64(*), {_SALT_BUCKETS})"),
        }
    )
    partial_aggs = salted.groupBy("_group", "_salt").agg(
        *[agg_func(value).alias(name) for name, (agg_func, value) in aggregates.items()]
    )
    group_window = Window.partitionBy("_group")
    group_aggs = partial_aggs.withColumns(
        {
            name: agg_func(name).over(group_window)
            for name, (agg_func, _) in aggregates.items()
        }
    )
    return salted.join(group_aggs, ["_group", "_salt"]).drop("_group", "_salt")


def fan_out(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition to the default parallelism, so that exploding a small input uses all cores."""
    return rows.repartition(rows.sparkSession.sparkContext.defaultParallelism, *by)


def repeat_rows(rows: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row by its ``count_col`` value, which must be positive, and drop that column.

    Large counts are first split into batches, which are distributed across tasks.
    """
    batches = rows.selectExpr(
        "*", f"explode(sequence({count_col}, 1, -{_COPIES_PER_ROW})) AS _left"
    )
    repartitioned = fan_out(batches, *batches.columns)
    explode_sql = f"explode(sequence(1, least(_left, {_COPIES_PER_ROW}))) AS _n"
    return repartitioned.selectExpr("*", explode_sql).drop(count_col, "_left", "_n")
