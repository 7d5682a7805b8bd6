"""Bounded-size, mergeable sketches for aggregates that would need all rows to compute exactly."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.entities import aggregate_receipts
from tillhouse.functions.dates import ym_sql
from tillhouse.functions.measures import total
from tillhouse.sources.scratch import create_local_df, materialize

# At most 16 KB per sketch, with a standard error of 0.8%.
_HLL_LOG_BUCKETS = 14
# At most 512 KB per sketch, with a standard error of 0.55% of the union.
_THETA_LOG_ENTRIES = 15
# Count error is less than 0.03% of the total row count.
_MAX_ITEMS_TRACKED = 12_000
# Quantile rank error is at most 0.05%.
_QUANTILE_ACCURACY = 2000
# Whole-table sketches are pre-merged in this many groups so that no single task receives them all.
_NUM_MERGE_GROUPS = 64


def build_buyer_sketches(lines: DataFrame) -> DataFrame:
    """Build an HLL sketch of card numbers and an exact line count per month and store."""
    valid_lines = lines.dropna(subset=["ym", "store_code", "card_number"])
    return valid_lines.groupBy("ym", "store_code").agg(
        F.count("*").alias("line_count"),
        F.expr(_hll_sketch_sql("card_number")).alias("buyers"),
    )


def build_buyer_rollup(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct buyers by month and store, month, store and overall."""
    grain_names = F.lit(["month_store", "month", "store", "total"])
    cube = sketches.cube("ym", "store_code").agg(
        grain_names[F.grouping_id().cast("int")].alias("grain"),
        F.sum("line_count").alias("line_count"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("buyer_estimate"),
    )
    return cube.select("grain", "ym", "store_code", "line_count", "buyer_estimate")


def estimate_receipt_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 of positive receipt totals per store and month."""
    receipts = (
        aggregate_receipts(lines, "receipt_time", "store_code", "sales")
        .dropna()
        .filter("sales > 0")
    )
    quantiles = receipts.groupBy(
        "store_code", F.expr(f"{ym_sql('receipt_time')} AS ym")
    ).agg(
        F.count("*").alias("receipts"),
        F.percentile_approx("sales", [0.5, 0.9, 0.99], _QUANTILE_ACCURACY).alias("p"),
    )
    return quantiles.selectExpr(
        "* EXCEPT (p)", "p[0] AS p50", "p[1] AS p90", "p[2] AS p99"
    )


def find_heavy_hitters(df: DataFrame, min_share: float = 0.0045) -> DataFrame:
    """Find values estimated to make up at least ``min_share`` of their column's non-null rows."""
    string_df = df.selectExpr(
        *[f"CAST({name} AS STRING) AS {name}" for name in df.columns]
    )
    values = string_df.unpivot([], None, "column_name", "value").dropna()
    partial_sketches = values.groupBy("column_name", _merge_group_id()).agg(
        F.count("*").alias("rows"),
        F.expr(f"approx_top_k_accumulate(value, {_MAX_ITEMS_TRACKED}) AS sketch"),
    )
    merged_sketches = partial_sketches.groupBy("column_name").agg(
        F.sum("rows").alias("total_rows"),
        F.expr(f"approx_top_k_combine(sketch, {_MAX_ITEMS_TRACKED}) AS sketch"),
    )
    # Upper bound on the number of values that can reach min_share, even with overestimated counts.
    top_k = min(math.ceil(2 / min_share), _MAX_ITEMS_TRACKED)
    estimates = merged_sketches.selectExpr(
        "column_name",
        f"inline(approx_top_k_estimate(sketch, {top_k})) AS (key_value, row_estimate)",
        "total_rows",
    )
    return estimates.filter(F.col("row_estimate") >= min_share * F.col("total_rows"))


def estimate_store_overlap(lines: DataFrame) -> DataFrame:
    """Estimate the size of the card intersection and union for every pair of stores.

    Joins one sketch per store instead of customer rows. Stores are hashed into blocks and each task
    compares two blocks, so a sketch is shuffled once per block instead of once per store.
    """
    sketches = materialize(
        lines.dropna(subset=["store_code", "card_number"])
        .groupBy("store_code")
        .agg(
            F.theta_sketch_agg(F.xxhash64("card_number"), _THETA_LOG_ENTRIES).alias(
                "cards"
            )
        )
    )
    num_blocks = math.isqrt(lines.sparkSession.sparkContext.defaultParallelism) + 1

    def build_join_side(suffix: str, other_suffix: str) -> DataFrame:
        return sketches.selectExpr(
            f"store_code AS store_{suffix}",
            f"cards AS cards_{suffix}",
            f"pmod(hash(store_code), {num_blocks}) AS block_{suffix}",
            f"explode(sequence(0, {num_blocks - 1})) AS block_{other_suffix}",
        )

    pairs = (
        build_join_side("a", "b")
        .join(build_join_side("b", "a"), ["block_a", "block_b"])
        .filter("store_a < store_b")
    )
    intersection = F.theta_intersection("cards_a", "cards_b")
    union = F.theta_union("cards_a", "cards_b", _THETA_LOG_ENTRIES)
    return pairs.select(
        "store_a",
        "store_b",
        F.theta_sketch_estimate(intersection).alias("shared_estimate"),
        F.theta_sketch_estimate(union).alias("union_estimate"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return exact row and null counts and an approximate distinct count for each column."""
    profiles_sql = ", ".join(
        f"('{name}' AS column_name, count({name}) AS filled, {_hll_sketch_sql(name)} AS sketch)"
        for name in df.columns
    )
    partial_profiles = (
        df.groupBy(_merge_group_id())
        .agg(F.expr("count(*) AS rows"), F.expr(f"array({profiles_sql}) AS profiles"))
        .selectExpr("rows", "inline(profiles)")
    )
    # An empty table yields no partial profiles, but each column still needs an output row.
    names_df = create_local_df(df.sparkSession, zip(df.columns), "column_name string")
    by_column = partial_profiles.unionByName(
        names_df, allowMissingColumns=True
    ).groupBy("column_name")
    return by_column.agg(
        total("rows").alias("row_count"),
        total(F.expr("rows - filled")).alias("null_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("distinct_estimate"),
    )


def _merge_group_id() -> Column:
    return F.pmod(F.spark_partition_id(), F.lit(_NUM_MERGE_GROUPS))


def _hll_sketch_sql(column: str) -> str:
    # Hash first to support all data types and to count empty strings, which the sketch would skip.
    hash_sql = f"IF({column} IS NULL, NULL, xxhash64({column}))"
    return f"hll_sketch_agg({hash_sql}, {_HLL_LOG_BUCKETS})"
