"""Forecast each store's daily sales from its level and day-of-week seasonality.

Daily sales are volatile and one bulk order can dominate a month, so the model uses recency-weighted
medians, which also minimize absolute error. Seasonality is noisy for small stores, so each store's
estimate is blended with the chain-wide estimate.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.measures import line_amount, sale_date, total

# Age at which an observation has half the weight of yesterday's. Weights never decay to zero.
HALF_LIFE_WEEKS = 26
STORE_SEASONALITY_WEIGHT = 0.25


def forecast_store_sales(lines: DataFrame, start: date, days: int = 14) -> DataFrame:
    """Forecast ``days`` days beginning at ``start``, using only the lines before that date.

    Each row has the ``forecast``, the ``actual`` sales and a seasonal ``naive`` baseline: sales on
    the same weekday in the last week of history.
    """
    calendar = _build_sales_calendar(lines, start, days).withColumn(
        "weekday", F.expr("pmod(offset, 7)")
    )
    weight = f"ceil(1000 / (1 - least(offset, 0) / {7 * HALF_LIFE_WEEKS}))"
    weighted_median = f"percentile(sales, 0.5, {weight}) FILTER (WHERE offset < 0)"
    weekday_stats = calendar.groupBy("store_code", "weekday").agg(
        F.expr(f"greatest({weighted_median}, 0) AS typical"),
        F.expr("max(sales) FILTER (WHERE offset BETWEEN -7 AND -1) AS naive"),
        F.expr(
            "collect_list((offset, sales AS actual)) FILTER (WHERE offset >= 0) AS ahead"
        ),
    )
    return (
        _with_forecast(weekday_stats)
        .select("*", F.inline("ahead"))
        .withColumn("day", F.date_add(F.lit(start), "offset"))
        .select("store_code", "day", "actual", "naive", "forecast")
    )


def _build_sales_calendar(lines: DataFrame, start: date, days: int) -> DataFrame:
    """Return each store's ``sales`` by day ``offset`` from ``start``, zero-filling missing days.

    The date spine covers the last week of history, the forecast horizon, and every earlier month
    in which the store had sales, starting at its first sale. An outlier date therefore adds only
    a month of zero-filled days rather than decades.
    """
    start_sql = f"DATE '{start}'"
    stores = (
        lines.dropna(subset=["store_code", "transaction_date"])
        .groupBy("store_code", sale_date().alias("day"))
        .agg(total(line_amount()).alias("sales"))
        .filter(f"day < {start_sql} + {days}")
        .groupBy("store_code")
        .agg(
            F.min("day").alias("opened"),
            F.expr(
                f"collect_set(trunc(day, 'month')) FILTER (WHERE day < {start_sql}) AS months"
            ),
            F.expr("map_from_entries(collect_list((day, sales))) AS traded"),
        )
        .filter(f"opened < {start_sql}")
    )
    month_to_days = f"month -> sequence(greatest(month, opened), least(last_day(month), {start_sql} - 1))"
    last_week_and_horizon = f"sequence({start_sql} - 7, {start_sql} + {days - 1})"
    date_spine = f"array_union(flatten(transform(months, {month_to_days})), {last_week_and_horizon})"
    return stores.selectExpr("*", f"explode({date_spine}) AS day").selectExpr(
        "store_code",
        f"datediff(day, {start_sql}) AS offset",
        "zeroifnull(traded[day]) AS sales",
    )


def _with_forecast(weekday_stats: DataFrame) -> DataFrame:
    """Blend each store's weekday median with its level times the chain-wide seasonal index."""
    with_level = weekday_stats.withColumn(
        "level", F.avg("typical").over(Window.partitionBy("store_code"))
    )
    window = Window.partitionBy("weekday")
    seasonal_index = F.zeroifnull(
        F.try_divide(F.sum("typical").over(window), F.sum("level").over(window))
    )
    store_estimate = F.col("typical")
    pooled_estimate = F.col("level") * seasonal_index
    forecast = (
        STORE_SEASONALITY_WEIGHT * store_estimate
        + (1 - STORE_SEASONALITY_WEIGHT) * pooled_estimate
    )
    return with_level.withColumn("forecast", forecast)
