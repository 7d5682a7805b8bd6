"""Predict which members will stop purchasing.

The model is trained by going back in time: at two earlier dates, the outcome that followed is
already known by the cutoff. Nothing after the cutoff reaches the features or the training labels.
"""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.entities import purchase_days
from tillhouse.sources.scratch import materialize

# Thirty days are added to each span, so that a newcomer's first purchase is not a daily habit.
_FEATURES = (
    "log1p(recency_days)",
    "log1p(purchases_60d)",
    "log1p(purchases_180d)",
    "ln(purchases / (tenure_days + 30))",
    "log1p(recency_days * purchases / (tenure_days - recency_days + 30))",
)


def predict_lapses(
    summaries: DataFrame, cutoff: date, horizon_days: int = 60
) -> DataFrame:
    """For members with a purchase by ``cutoff``, the probability of none in the days after it.

    ``lapsed`` is what really happened, for judging the prediction.
    """
    rewinds = [0, horizon_days, horizon_days * 3 // 2]
    states = materialize(
        _build_member_snapshots(summaries, cutoff, horizon_days, rewinds)
    )
    probability = _fit_lapse_probability(states.filter("rewind > 0")).alias(
        "lapse_probability"
    )
    return states.filter("rewind = 0").select(
        "member_id", "recency_days", "lapsed", probability
    )


def _fit_lapse_probability(past: DataFrame) -> Column:
    """Fit a logistic regression; with only one outcome to learn from, give its smoothed rate."""
    [(examples, lapses)] = past.selectExpr("count(*)", "count_if(lapsed)").collect()
    if lapses in (0, examples):
        return F.lit((lapses + 1) / (examples + 2))

    features = [F.expr(feature) for feature in _FEATURES]
    training = past.select(
        array_to_vector(F.array(*features)).alias("features"),
        F.expr("DOUBLE(lapsed) AS label"),
    )
    model = LogisticRegression(regParam=0.001, tol=1e-4, maxIter=50).fit(training)
    weights = model.coefficients.toArray().tolist()
    terms = (
        feature * weight for feature, weight in zip(features, weights, strict=True)
    )
    return 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))


def _build_member_snapshots(
    summaries: DataFrame, cutoff: date, horizon_days: int, rewinds: list[int]
) -> DataFrame:
    """Each member's history and outcome as seen from ``rewind`` days before the cutoff."""
    days = (
        purchase_days(summaries)
        .withColumn("rewind", F.explode(F.lit(rewinds)))
        .withColumn(
            "age", (F.datediff(F.lit(cutoff), "day") - F.col("rewind")).cast("bigint")
        )
    )
    states = days.groupBy("member_id", "rewind").agg(
        F.expr("min(age) FILTER (WHERE age >= 0) AS recency_days"),
        F.expr("max(age) AS tenure_days"),
        F.expr("count_if(age >= 0) AS purchases"),
        F.expr("count_if(age BETWEEN 0 AND 59) AS purchases_60d"),
        F.expr("count_if(age BETWEEN 0 AND 179) AS purchases_180d"),
        F.expr(f"count_if(age BETWEEN -{horizon_days} AND -1) = 0 AS lapsed"),
    )
    return states.filter("purchases > 0")
