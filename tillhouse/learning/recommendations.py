"""Recommend products that each card has not purchased yet.

A product's score is the number of cards that bought it, times the card's affinity for the product's
department relative to the average card. Affinity is shrunk towards the average, so cards with
little history fall back to popular products.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import sale_date
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.skew import with_group_aggregates
from tillhouse.sources.scratch import materialize

# Smoothing prior: a pseudocount of products added to every card in the average department mix.
PRIOR_PRODUCTS = 20

_ALL_DEPARTMENTS = "all"


def recommend_products(lines: DataFrame, before: date, top: int = 10) -> DataFrame:
    """Return each card's ``top`` unpurchased products, based on purchases ``before`` a date.

    The result is exact without scoring every card-product pair. Within a department, score is
    proportional to popularity, so only its ``top`` most popular unpurchased products are
    candidates. The overall ranking covers departments that the card has never purchased from.
    """
    purchases = materialize(
        lines.filter((F.col("quantity") > 0) & (sale_date() < before))
        .dropna(subset=["card_number", "jan_code"])
        .groupBy("card_number", "jan_code")
        .agg(F.min("department_code").alias("department_code"))
    )
    product_ranks = materialize(_rank_products_by_popularity(purchases))

    purchased_ranks = (
        purchases.join(product_ranks, "jan_code")
        .groupBy("card_number", "shelf", "shelf_share")
        .agg(F.collect_list("rank").alias("taken"))
    )
    num_purchased = F.max(F.size("taken")).over(Window.partitionBy("card_number"))
    raw_affinity = F.expr(
        f"IF(shelf = '{_ALL_DEPARTMENTS}', 0, size(taken)) / shelf_share"
    )
    candidate_ranks = (
        f"slice(array_except(sequence(1, size(taken) + {top}), taken), 1, {top})"
    )
    candidates = purchased_ranks.withColumn(
        "taste", (raw_affinity + PRIOR_PRODUCTS) / (num_purchased + PRIOR_PRODUCTS)
    ).selectExpr("card_number", "shelf", "taste", f"explode({candidate_ranks}) AS rank")

    score_window = Window.partitionBy("card_number").orderBy(
        F.desc("score"), "jan_code"
    )
    return (
        candidates.join(product_ranks, ["shelf", "rank"])
        .groupBy("card_number", "jan_code")
        .agg(F.expr("max(buyers * taste) AS score"))
        .select(
            "card_number",
            F.row_number().over(score_window).alias("position"),
            "jan_code",
            "score",
        )
        .filter(F.col("position") <= top)
    )


def _rank_products_by_popularity(purchases: DataFrame) -> DataFrame:
    """Rank products by buyer count, both within each department and overall."""
    products = purchases.groupBy("jan_code").agg(
        F.count("*").alias("buyers"),
        F.mode("department_code", True).alias("department_code"),
    )
    department = "coalesce(CAST(department_code AS STRING), 'none')"
    product_groups = products.selectExpr(
        "jan_code",
        "buyers",
        f"explode(array({department}, '{_ALL_DEPARTMENTS}')) AS shelf",
    )
    ranked = with_running_totals(
        product_groups, ["shelf"], [F.desc("buyers"), "jan_code"], rank=F.lit(1)
    )
    with_totals = with_group_aggregates(
        materialize(ranked), ["shelf"], {"bought": (F.sum, "buyers")}
    )
    return with_totals.withColumn(
        "shelf_share", F.try_divide("bought", F.lit(purchases.count()))
    )
