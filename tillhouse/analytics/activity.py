"""Member purchase analytics: rankings, RFM scores, retention, growth accounting and cadence.

Window functions run over a single member's distinct days or over pre-aggregated calendar periods,
so window partition size does not grow with the number of members.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.analytics.entities import purchase_days
from tillhouse.functions.dates import index_to_ym, month_index
from tillhouse.functions.measures import member_number, total
from tillhouse.operators.ordered import with_running_totals
from tillhouse.sources.scratch import materialize

ROLLING_WINDOW_DAYS = (1, 7, 30)

# Maps each RFM score to its metric expression, signed so that higher is better.
_RFM_METRICS = {
    "r_score": "-recency_days",
    "f_score": "frequency",
    "m_score": "monetary",
}
_RFM_MAX_SCORE = 5


def get_top_members(member_purchases_df: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the top ``top_n`` rows of the member mart, ranked by purchase days."""
    order_by = [F.desc("purchase_days"), "member_id", F.asc_nulls_last("member_name")]
    top_df = member_purchases_df.orderBy(*order_by).limit(top_n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("position"), "*"
    )


def compute_rfm_scores(summaries_df: DataFrame, as_of_date: date) -> DataFrame:
    """Score each purchasing member from 1 to 5 on recency, frequency and monetary value.

    Scores use the exact share of members ranked strictly lower, so equal values get the same score.
    """
    purchase_days_df = purchase_days(
        summaries_df, F.sum("purchase_amount").alias("amount")
    )
    members_df = materialize(
        purchase_days_df.filter(F.col("day") <= as_of_date)
        .groupBy("member_id")
        .agg(
            F.datediff(F.lit(as_of_date), F.max("day"))
            .cast("bigint")
            .alias("recency_days"),
            F.count("*").alias("frequency"),
            total("amount").alias("monetary"),
        )
    )
    metrics_df = members_df.selectExpr(
        *[f"{metric} AS {score}" for score, metric in _RFM_METRICS.items()]
    )
    histogram_df = (
        metrics_df.unpivot([], None, "score", "merit").groupBy("score", "merit").count()
    )
    ranked_df = with_running_totals(histogram_df, ["score"], ["merit"], so_far="count")
    quintile = F.expr(
        f"1 + {_RFM_MAX_SCORE} * (so_far - count) div {members_df.count() or 1} AS grade"
    )
    thresholds = (
        ranked_df.groupBy("score", quintile)
        .agg(F.min("merit").alias("merit"))
        .collect()
    )

    scores = dict.fromkeys(_RFM_METRICS, F.lit(1))
    for threshold in sorted(thresholds, key=lambda row: row.grade):
        meets_threshold = F.expr(_RFM_METRICS[threshold.score]) >= threshold.merit
        scores[threshold.score] = F.when(meets_threshold, threshold.grade).otherwise(
            scores[threshold.score]
        )
    return members_df.withColumns(scores)


def cohort_retention(summaries_df: DataFrame, members_df: DataFrame) -> DataFrame:
    """Compute the share of each monthly registration cohort that purchases in each month since."""
    cohorts_df = materialize(
        members_df.groupBy(member_number().alias("member_id"))
        .agg(F.min(month_index("registered_at")).alias("cohort"))
        .dropna()
    )
    cohort_sizes_df = cohorts_df.groupBy("cohort").agg(
        F.count("*").alias("cohort_size")
    )
    active_counts_df = (
        _get_active_months(summaries_df)
        .join(cohorts_df, "member_id")
        .filter("month >= cohort")
        .groupBy("cohort", F.expr("month - cohort AS months_since"))
        .agg(F.count("*").alias("active_members"))
    )
    return active_counts_df.join(cohort_sizes_df, "cohort").select(
        index_to_ym("cohort").alias("cohort_ym"),
        "months_since",
        "cohort_size",
        "active_members",
        F.expr("active_members / cohort_size AS retention"),
    )


def compute_monthly_growth_accounting(summaries_df: DataFrame) -> DataFrame:
    """Count new, retained, reactivated and lapsed purchasing members per month."""
    prev_active_month = F.lag("month").over(
        Window.partitionBy("member_id").orderBy("month")
    )
    counts_df = (
        _get_active_months(summaries_df)
        .withColumn("pause", F.col("month") - prev_active_month)
        .groupBy("month")
        .agg(
            F.expr("count(*) AS active_members"),
            F.expr("count_if(pause IS NULL) AS new_members"),
            F.expr("count_if(pause = 1) AS retained"),
            F.expr("count_if(pause > 1) AS reactivated"),
        )
    )
    prev_active_count = F.lag("active_members", default=0).over(Window.orderBy("month"))
    return _fill_missing_periods(counts_df, "month").select(
        index_to_ym("month").alias("ym"),
        *counts_df.columns[1:],
        (prev_active_count - F.col("retained")).alias("lapsed"),
    )


def rolling_active_members(summaries_df: DataFrame) -> DataFrame:
    """Return exact daily counts of purchasing members over trailing 1-, 7- and 30-day windows.

    A member enters the N-day count on their first purchase or after a gap longer than N days, and
    exits N days after the last purchase before the next such gap. Cumulative sums of entries and
    exits avoid exploding each purchase into 30 rows.
    """
    member_window = Window.partitionBy("member_id").orderBy("day")
    gaps_df = purchase_days(summaries_df).select(
        F.unix_date("day").alias("day_number"),
        F.datediff("day", F.lag("day").over(member_window)).alias("before"),
        F.datediff(F.lead("day").over(member_window), "day").alias("after"),
    )
    transitions_df = gaps_df.groupBy("day_number").agg(
        *[
            F.expr(
                f"count_if({side} IS NULL OR {side} > {window_days}) AS pause_{side}_{window_days}"
            )
            for window_days in ROLLING_WINDOW_DAYS
            for side in ("before", "after")
        ]
    )
    day_window = Window.orderBy("day_number")

    def count_active(window_days: int) -> Column:
        expired_window = day_window.rangeBetween(
            Window.unboundedPreceding, -window_days
        )
        entries = F.sum(f"pause_before_{window_days}").over(day_window)
        exits = F.sum(f"pause_after_{window_days}").over(expired_window)
        return (entries - F.zeroifnull(exits)).alias(f"active_{window_days}d")

    day = F.date_from_unix_date("day_number").alias("day")
    return _fill_missing_periods(transitions_df, "day_number").select(
        day, *map(count_active, ROLLING_WINDOW_DAYS)
    )


def compute_purchase_cadence(summaries_df: DataFrame) -> DataFrame:
    """Compute each member's median and longest purchase gap and longest consecutive-day streak."""
    member_window = Window.partitionBy("member_id").orderBy("day")
    gap = F.datediff("day", F.lag("day").over(member_window))
    gaps_df = purchase_days(summaries_df).withColumn("gap", gap)
    run_start = F.max(F.expr("IF(gap = 1, NULL, day)")).over(member_window)
    streaks_df = gaps_df.withColumn("run_start", run_start).withColumn(
        "streak", F.expr("CAST(datediff(day, run_start) + 1 AS BIGINT)")
    )
    return streaks_df.groupBy("member_id").agg(
        F.count("*").alias("purchase_days"),
        F.min("day").alias("first_day"),
        F.max("day").alias("last_day"),
        F.median("gap").alias("median_gap"),
        F.max("gap").cast("bigint").alias("longest_gap"),
        F.max("streak").alias("longest_streak"),
        F.expr("min_by(run_start, (-streak, run_start)) AS streak_start"),
    )


def _get_active_months(summaries_df: DataFrame) -> DataFrame:
    month = month_index("day").alias("month")
    return purchase_days(summaries_df).select("member_id", month).distinct()


def _fill_missing_periods(counts_df: DataFrame, period_col: str) -> DataFrame:
    """Add a zero-filled row for each missing day or month index between the first and the last."""
    range_end = F.coalesce(
        F.lead(period_col).over(Window.orderBy(period_col)) - 1, period_col
    )
    ranges_df = counts_df.withColumn("until", range_end)
    filled_df = ranges_df.selectExpr(
        "*", f"explode(sequence({period_col}, until)) AS at"
    )
    measure_cols = [name for name in counts_df.columns if name != period_col]
    return filled_df.selectExpr(
        f"at AS {period_col}",
        *[f"IF(at = {period_col}, {name}, 0) AS {name}" for name in measure_cols],
    )
