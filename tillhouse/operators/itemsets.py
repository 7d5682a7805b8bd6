"""Frequent itemset mining with exact support counts.

The input has one row per distinct ``basket`` and ``item``. Items below the minimum support are
pruned before candidate generation, identical baskets are merged into one weighted basket, and
counts are aggregated map-side, so combinations are never stored or shuffled individually. A basket
contains each item once, so its array is bounded by the catalogue size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.changes import union_all
from tillhouse.operators.skew import fan_out
from tillhouse.sources.scratch import materialize

_ITEMS_PER_STRIPE = 64
_MAX_DEFERRED_BASKETS = 16


def find_frequent_pairs(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Find the pairs ``item_a < item_b`` that occur in at least ``min_baskets`` baskets.

    Returns the pair's support as ``pair_baskets``, and each item's as ``baskets_a``/``baskets_b``.

    Fewer than ``min_baskets`` baskets cannot make a pair frequent by themselves, so the largest
    ones skip candidate generation and only add support to pairs generated from the other baskets.
    """
    basket_sizes = (
        basket_items.groupBy("basket").count().orderBy(F.desc("count"), "basket")
    )
    largest_baskets = [
        row.basket
        for row in basket_sizes.take(min(min_baskets - 1, _MAX_DEFERRED_BASKETS))
    ]
    is_deferred = F.col("basket").isin(largest_baskets)

    item_counts = basket_items.groupBy("item").agg(
        F.count("*").alias("baskets"),
        F.collect_list(F.when(is_deferred, F.col("basket"))).alias("large"),
    )
    item_counts = materialize(item_counts.filter(f"baskets >= {min_baskets}"))

    candidate_pairs = (
        _explode_items(
            _build_weighted_baskets(basket_items.filter(~is_deferred), item_counts)
        )
        .selectExpr("item AS item_a", "explode(items) AS item_b", "weight")
        .groupBy("item_a", "item_b")
        .agg(F.sum("weight").alias("weight"))
    )
    for side in "ab":
        side_counts = item_counts.toDF(
            f"item_{side}", f"baskets_{side}", f"large_{side}"
        )
        candidate_pairs = candidate_pairs.join(side_counts, f"item_{side}")
    pairs = candidate_pairs.selectExpr(
        "item_a",
        "item_b",
        "weight + size(array_intersect(large_a, large_b)) AS pair_baskets",
        "baskets_a",
        "baskets_b",
    )
    return pairs.filter(f"pair_baskets >= {min_baskets}")


def frequent_itemsets(basket_items: DataFrame, min_baskets: int) -> DataFrame:
    """Return each ``itemset`` (a sorted array) whose ``baskets`` count is at least ``min_baskets``.

    Itemsets grow by one item per iteration. Each frequent itemset keeps only the suffixes of the
    baskets containing it, pruned to the items that extend it to another frequent itemset. Each
    iteration reads the previous one's materialized output, so the work shrinks as itemsets grow.
    """
    item_counts = basket_items.groupBy("item").agg(F.count("*").alias("baskets"))
    item_counts = materialize(item_counts.filter(f"baskets >= {min_baskets}"))
    itemset_dfs = [item_counts.selectExpr("array(item) AS itemset", "baskets")]
    suffixes = _build_weighted_baskets(basket_items, item_counts).withColumn(
        "prefix", F.slice("items", 1, 0)
    )
    k_itemsets = find_frequent_pairs(basket_items, min_baskets).selectExpr(
        "array(item_a) AS prefix", "item_b AS item", "pair_baskets AS baskets"
    )
    while not (k_itemsets := materialize(k_itemsets)).isEmpty():
        itemset_dfs.append(
            k_itemsets.selectExpr("array_append(prefix, item) AS itemset", "baskets")
        )
        suffixes = materialize(
            _prune_infrequent_items(_extend_prefixes(suffixes), k_itemsets)
        )
        k_itemsets = (
            _extend_prefixes(suffixes)
            .selectExpr("prefix", "explode(items) AS item", "weight")
            .groupBy("prefix", "item")
            .agg(F.sum("weight").alias("baskets"))
            .filter(f"baskets >= {min_baskets}")
        )
    return union_all(itemset_dfs)


def _build_weighted_baskets(
    basket_items: DataFrame, frequent_items: DataFrame
) -> DataFrame:
    """Return distinct sorted arrays of two or more frequent ``items``, counted in ``weight``."""
    filtered = basket_items.join(frequent_items.select("item"), "item", "left_semi")
    baskets = filtered.groupBy("basket").agg(
        F.expr("sort_array(collect_list(item)) AS items")
    )
    return (
        baskets.filter("size(items) > 1")
        .groupBy("items")
        .agg(F.count("*").alias("weight"))
    )


def _explode_items(baskets: DataFrame) -> DataFrame:
    """Explode sorted arrays into one row per ``item`` except the last, with its suffix ``items``.

    The arrays are first split into stripes and repartitioned to spread long ones across tasks.
    """
    stripes = (
        baskets.selectExpr(
            "*", f"explode(sequence(1, size(items) - 1, {_ITEMS_PER_STRIPE})) AS at"
        )
        .withColumn("items", F.expr("slice(items, at, size(items))"))
        .drop("at")
        .transform(fan_out, "items")
    )
    exploded = stripes.selectExpr(
        "*", f"posexplode(slice(items, 1, {_ITEMS_PER_STRIPE})) (at, item)"
    )
    suffixes = exploded.withColumn("items", F.expr("slice(items, at + 2, size(items))"))
    return suffixes.filter("size(items) > 0").drop("at")


def _extend_prefixes(suffixes: DataFrame) -> DataFrame:
    """Extend each prefix with each non-final suffix item, keeping the later items as the suffix."""
    exploded = _explode_items(suffixes)
    return exploded.selectExpr(
        "array_append(prefix, item) AS prefix", "items", "weight"
    )


def _prune_infrequent_items(suffixes: DataFrame, k_itemsets: DataFrame) -> DataFrame:
    """Keep the items that are frequent with their prefix, and merge identical suffixes."""
    extensions = materialize(
        k_itemsets.groupBy("prefix").agg(F.collect_list("item").alias("frequent"))
    )
    pruned = suffixes.join(extensions, "prefix").selectExpr(
        "prefix", "array_intersect(items, frequent) AS items", "weight"
    )
    grouped = pruned.filter("size(items) > 1").groupBy("prefix", "items")
    return grouped.agg(F.sum("weight").alias("weight"))
