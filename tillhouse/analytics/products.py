"""Product reports: best sellers, ABC analysis, repeat purchases, baskets, pricing and promotions.

Lines are pre-aggregated by product, so catalogue size bounds the input to ranking and regression.
"""

from __future__ import annotations

import math
from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_amount, sale_date, total
from tillhouse.operators.itemsets import frequent_itemsets, find_frequent_pairs
from tillhouse.operators.ordered import with_running_totals
from tillhouse.operators.versions import first_per_key
from tillhouse.sources.scratch import materialize


def top_products_by_month(lines: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the best sellers per store and month, using each product's most frequent name."""
    sales_by_name = materialize(
        lines.dropna(subset=["ym", "store_code", "jan_code"])
        .groupBy("ym", "store_code", "jan_code", "product_name")
        .agg(
            F.count("*").alias("line_count"),
            F.sum(line_amount()).alias("sales"),
            F.sum("quantity").alias("units"),
        )
    )
    name_variants = sales_by_name.dropna(subset="product_name").groupBy(
        "jan_code", "product_name"
    )
    name_variants = name_variants.agg(F.sum("line_count").alias("uses"))
    canonical_names = first_per_key(
        name_variants, ["jan_code"], [F.desc("uses"), "product_name"]
    )

    rank_window = Window.partitionBy("ym", "store_code").orderBy(
        F.desc("sales"), "jan_code"
    )
    top_products = (
        sales_by_name.groupBy("ym", "store_code", "jan_code")
        .agg(total("sales").alias("sales"), total("units").alias("units"))
        .withColumn("position", F.row_number().over(rank_window))
        .filter(F.col("position") <= top_n)
    )
    return top_products.join(canonical_names, "jan_code", "left").select(
        "ym", "store_code", "position", "jan_code", "product_name", "sales", "units"
    )


def assign_abc_classes(
    lines: DataFrame, a_percent: int = 70, b_percent: int = 90
) -> DataFrame:
    """Assign ABC classes per store by the cumulative sales share of higher-ranked products."""
    product_sales = (
        lines.dropna(subset=["store_code", "jan_code"])
        .groupBy("store_code", "jan_code")
        .agg(F.sum(line_amount()).alias("sales"))
        .filter("sales > 0")
    )
    decimal_sales = F.col("sales").cast("decimal(20, 0)")
    order_by = [F.desc("sales"), "jan_code"]
    ranked = with_running_totals(
        product_sales, ["store_code"], order_by, position=F.lit(1), so_far=decimal_sales
    )
    store_totals = ranked.groupBy("store_code").agg(F.sum(decimal_sales).alias("whole"))
    return ranked.join(store_totals, "store_code").selectExpr(
        "store_code",
        "jan_code",
        "position",
        "sales",
        "CAST(so_far AS DOUBLE) / whole AS cumulative_share",
        f"""CASE WHEN (so_far - sales) * 100 < whole * {a_percent} THEN 'A'
                 WHEN (so_far - sales) * 100 < whole * {b_percent} THEN 'B'
                 ELSE 'C' END AS abc_class""",
    )


def compute_repeat_purchase_rates(lines: DataFrame) -> DataFrame:
    """Compute each product's repeat rate by card and mean time to the second purchase day."""
    # The set is bounded to one entry per calendar day, even for a high-volume house card.
    purchase_days = (
        lines.filter("quantity > 0")
        .dropna(subset=["jan_code", "card_number", "transaction_date"])
        .groupBy("jan_code", "card_number")
        .agg(F.sort_array(F.collect_set(sale_date())).alias("days"))
    )
    trials = purchase_days.selectExpr(
        "jan_code", "datediff(get(days, 1), days[0]) AS days_to_repeat"
    )
    return trials.groupBy("jan_code").agg(
        F.count("*").alias("trial_cards"),
        F.count("days_to_repeat").alias("repeat_cards"),
        (F.count("days_to_repeat") / F.count("*")).alias("repeat_rate"),
        F.avg("days_to_repeat").alias("mean_days_to_repeat"),
    )


def price_elasticity(lines: DataFrame, min_weeks: int = 8) -> DataFrame:
    """Fit a least-squares regression of log weekly units on log average price per product.

    Products need at least ``min_weeks`` weeks of positive net sales, and prices that vary when
    truncated to whole yen.
    """
    weekly_sales = (
        lines.withColumns(
            {"amount": line_amount(), "week": F.trunc(sale_date(), "week")}
        )
        .dropna(subset=["jan_code", "amount", "week"])
        .groupBy("jan_code", "week")
        .agg(F.sum("quantity").alias("units"), F.sum("amount").alias("sales"))
        .filter("units > 0 AND sales > 0")
    )
    fits = weekly_sales.groupBy("jan_code").agg(
        F.expr("count(*) AS weeks"),
        F.expr("regr_slope(ln(units), ln(sales / units)) AS elasticity"),
        F.expr("regr_intercept(ln(units), ln(sales / units)) AS intercept"),
        F.expr("min(sales div units) < max(sales div units) AS price_varies"),
    )
    return fits.filter(F.col("price_varies") & (F.col("weeks") >= min_weeks)).drop(
        "price_varies"
    )


def promotion_lift(lines: DataFrame) -> DataFrame:
    """Compare average units per selling day on and off promotion for each promoted product.

    A selling day is a store and date with a purchase of the product. It is an offer day if most
    units sold below their original price. ``markdown`` is the total reduction in yen on offer days.
    """
    markdown_sql = (
        "greatest(try_multiply(try_subtract(original_price, unit_price), quantity), 0)"
    )
    selling_days = (
        lines.filter("quantity > 0")
        .dropna(subset=["jan_code", "store_code", "transaction_date"])
        .groupBy("jan_code", "store_code", sale_date())
        .agg(
            F.expr("sum(quantity) AS units"),
            F.expr(
                "sum(IF(unit_price < original_price, quantity, -quantity)) > 0 AS on_offer"
            ),
            F.expr(f"sum({markdown_sql}) AS markdown"),
        )
    )
    products = selling_days.groupBy("jan_code").agg(
        F.expr("count_if(on_offer) AS offer_days"),
        F.expr("count_if(NOT on_offer) AS regular_days"),
        F.expr("sum(markdown) FILTER (WHERE on_offer) AS markdown"),
        F.expr("avg(units) FILTER (WHERE on_offer) AS offer_units"),
        F.expr("avg(units) FILTER (WHERE NOT on_offer) AS regular_units"),
    )
    return products.filter("offer_days > 0").selectExpr(
        "*", "offer_units / regular_units AS lift"
    )


def compute_pair_affinity(lines: DataFrame, min_baskets: int = 5) -> DataFrame:
    """Compute confidence and lift for product pairs found in at least ``min_baskets`` baskets."""
    basket_items, basket_count = _get_basket_items(lines)
    return find_frequent_pairs(basket_items, min_baskets).selectExpr(
        "item_a AS jan_a",
        "item_b AS jan_b",
        "pair_baskets",
        "baskets_a",
        "baskets_b",
        "pair_baskets / baskets_a AS confidence",
        f"pair_baskets * {basket_count}D / (CAST(baskets_a AS DOUBLE) * baskets_b) AS lift",
    )


def frequent_baskets(
    lines: DataFrame, min_baskets: int = 5, min_support: Fraction = Fraction(1, 1000)
) -> DataFrame:
    """Find all itemsets that meet both the ``min_baskets`` and ``min_support`` thresholds."""
    basket_items, basket_count = _get_basket_items(lines)
    threshold = max(min_baskets, math.ceil(basket_count * min_support))
    return frequent_itemsets(basket_items, threshold).selectExpr(
        "itemset AS products",
        "size(itemset) AS set_size",
        "baskets",
        f"try_divide(baskets, {basket_count}) AS support",
    )


def _get_basket_items(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the distinct products purchased per basket (receipt), and the basket count."""
    purchases = lines.filter("quantity > 0").selectExpr(
        "transaction_id AS basket", "jan_code AS item"
    )
    basket_items = materialize(purchases.dropna().distinct())
    return basket_items, basket_items.select("basket").distinct().count()
