"""Rank cards by anomaly score for manual review of possible misuse.

Each signal is centered on its median and scaled by the distance from the median to the 90th
percentile, so outliers cannot mask themselves by inflating the variance. A high score is not proof
of misuse: a store's own card that is scanned for every guest will also rank high.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.entities import resolve_card_holders, aggregate_receipts
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

# Minimum spread for each signal, on a log scale. Without this floor, a signal with near-zero
# variance would flag even the smallest deviation as an anomaly.
SIGNALS = {
    "checkouts": 0.5,
    "busiest_day_checkouts": 0.3,
    "most_stores_in_a_day": 0.3,
    "points_per_1000_yen": 0.2,
    "return_percent": 0.5,
    "refund_percent": 0.5,
}

# Added to the score of any card that does not belong to an active member.
UNREGISTERED_CARD_PENALTY = 0.5


def compute_misuse_scores(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Return one row per card with its holder, signals, ``score`` and top contributing signal."""
    holders = resolve_card_holders(members).select(
        "card_number", "member_id", "is_active"
    )
    cards = materialize(
        _compute_card_signals(lines).join(holders, "card_number", "left")
    )

    z_scores = F.array(*_robust_z_scores(cards))
    l2_norm = F.aggregate(z_scores.excess, F.lit(0.0), F.hypot)
    max_z_score = F.array_max(z_scores)
    scored = cards.select(
        "card_number",
        "member_id",
        F.expr(
            "CASE WHEN member_id IS NULL THEN 'unlisted' WHEN is_active THEN 'active' "
            "ELSE 'inactive' END AS holder_status"
        ),
        *SIGNALS,
        (
            l2_norm + F.when(F.col("is_active"), 0).otherwise(UNREGISTERED_CARD_PENALTY)
        ).alias("score"),
        F.when(max_z_score.excess > 0, max_z_score.signal).alias("main_signal"),
    )
    return with_running_totals(
        scored, [], [F.desc("score"), "card_number"], position=F.lit(1)
    )


def _compute_card_signals(lines: DataFrame) -> DataFrame:
    header_cols = ("card_number", "store_code", "receipt_time")
    checkouts = aggregate_receipts(lines, *header_cols, "sales", "points", "has_return")
    daily_stats = (
        checkouts.dropna(subset="card_number")
        .groupBy("card_number", F.to_date("receipt_time").alias("day"))
        .agg(
            F.expr("count(*) AS checkouts"),
            F.expr("count(DISTINCT store_code) AS stores"),
            F.expr("count_if(has_return) AS returns"),
            F.expr("sum(CAST(greatest(sales, 0) AS DOUBLE)) AS bought"),
            F.expr("-sum(CAST(least(sales, 0) AS DOUBLE)) AS refunded"),
            F.expr("sum(CAST(points AS DOUBLE)) AS points"),
        )
    )
    # Smoothing constants in the denominators prevent extreme ratios for cards with few receipts.
    return daily_stats.groupBy("card_number").agg(
        F.expr("sum(checkouts) AS checkouts"),
        F.expr("max(IF(day IS NULL, 1, checkouts)) AS busiest_day_checkouts"),
        F.expr("max(IF(day IS NULL, 1, stores)) AS most_stores_in_a_day"),
        F.expr(
            "1000 * greatest(sum(points), 0) / (sum(bought) + 1000) AS points_per_1000_yen"
        ),
        F.expr("100 * sum(returns) / (sum(checkouts) + 5) AS return_percent"),
        F.expr(
            "100 * sum(refunded) / (sum(bought) + sum(refunded) + 5000) AS refund_percent"
        ),
    )


def _robust_z_scores(cards: DataFrame) -> list[Column]:
    """Return a struct per signal with its name and log-scale robust z-score, floored at zero."""
    signal_quantiles = cards.agg(
        *[F.percentile_approx(F.log1p(name), [0.5, 0.9]) for name in SIGNALS]
    ).first()
    z_scores = []
    for name, quantiles in zip(SIGNALS, signal_quantiles, strict=True):
        median, p90 = quantiles or (0.0, 0.0)
        spread = max(p90 - median, SIGNALS[name])
        z_score = F.greatest((F.log1p(name) - median) / spread, F.lit(0.0))
        z_scores.append(F.struct(z_score.alias("excess"), F.lit(name).alias("signal")))
    return z_scores
