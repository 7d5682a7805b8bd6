"""Tests for the machine learning models, evaluated on held-out data."""

import math
from collections import Counter, defaultdict
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, run_reference_query, collect_tuples
from tillhouse.learning.forecast import forecast_store_sales
from tillhouse.learning.lapse import predict_lapses
from tillhouse.learning.misuse import compute_misuse_scores
from tillhouse.learning.recommendations import PRIOR_PRODUCTS, recommend_products
from tillhouse.queries import estimates, inputs
from tillhouse.queries.catalog import QUERIES
from tillhouse.sources.scratch import create_local_df

_PURCHASES_SQL = """
    SELECT card_number, jan_code, min(department_code) FROM sold_lines
    WHERE quantity > 0 AND card_number IS NOT NULL AND jan_code IS NOT NULL
      AND sale_day {} DATE '2026-01-01' GROUP BY ALL"""


@pytest.fixture
def large_archive(data_root) -> str:
    return str(data_root / "sf0.1")


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / negatives
    )


def test_lapse_prediction_beats_recency_baseline_and_is_calibrated(
    spark, large_archive
):
    result = estimates.member_lapse_prediction(spark, large_archive).toArrow()
    expected = run_reference_query(
        large_archive,
        """SELECT member_id,
                  DATE '2025-12-15' - max(day) FILTER (day <= DATE '2025-12-15') AS recency,
                  NOT bool_or(day - DATE '2025-12-15' BETWEEN 1 AND 60)
           FROM purchase_dates GROUP BY member_id HAVING recency IS NOT NULL""",
    )
    assert_same_rows([row[:3] for row in collect_tuples(result)], expected)

    members = result.to_pandas()
    baseline_auc = compute_roc_auc(members.recency_days, members.lapsed)
    assert compute_roc_auc(members.lapse_probability, members.lapsed) > baseline_auc
    assert members.lapse_probability.mean() == pytest.approx(
        members.lapsed.mean(), abs=0.05
    )


def test_forecast_beats_seasonal_naive_baseline(spark, large_archive):
    result = collect_tuples(estimates.store_sales_forecast(spark, large_archive))
    daily_sales_sql = """SELECT store_code, sale_day, coalesce(sum(amount), 0)::BIGINT
               FROM sold_lines GROUP BY ALL"""
    sales = defaultdict(
        int,
        {
            row[:2]: row[2]
            for row in run_reference_query(large_archive, daily_sales_sql)
        },
    )

    assert len(result) == 14 * len({store for store, _ in sales} - {None})
    for store, day, actual, naive, forecast in result:
        baseline_date = date(2026, 1, 25) + timedelta(days=(day.day - 1) % 7)
        assert (actual, naive) == (
            sales[store, day],
            sales[store, baseline_date],
        ) and forecast >= 0
    _, _, actual, naive, forecast = map(np.array, zip(*result))
    assert np.abs(forecast - actual).mean() < 0.9 * np.abs(naive - actual).mean()


def test_forecast_uses_older_history_but_ignores_outlier_date(spark):
    start = date(2026, 2, 1)

    def forecast(sales_by_days_ago: dict[int, int]) -> set[float]:
        rows = [
            (1, datetime(2026, 2, 1) - timedelta(days_ago), amount, 1)
            for days_ago, amount in sales_by_days_ago.items()
        ]
        schema = "store_code long, transaction_date timestamp_ntz, unit_price long, quantity long"
        forecast_df = forecast_store_sales(create_local_df(spark, rows, schema), start)
        return {round(value) for (value,) in collect_tuples(forecast_df, "forecast")}

    last_26_weeks = dict.fromkeys(range(1, 183), 100)
    assert forecast(last_26_weeks | {40_000: 5}) == {100}
    assert forecast(last_26_weeks | dict.fromkeys(range(183, 1000), 300)) == {300}


def test_recommendations_beat_popularity_baseline(spark, large_archive):
    train_purchases = {
        row[:2]
        for row in run_reference_query(large_archive, _PURCHASES_SQL.format("<"))
    }
    holdout_purchases = {
        row[:2]
        for row in run_reference_query(large_archive, _PURCHASES_SQL.format(">="))
    }
    buyer_counts = Counter(product for _, product in train_purchases)
    popular_products = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        (card, product)
        for card in {card for card, _ in train_purchases}
        for product in [
            p for p in popular_products if (card, p) not in train_purchases
        ][:10]
    }
    recommendations = set(
        collect_tuples(
            estimates.product_recommendations(spark, large_archive),
            "card_number",
            "jan_code",
        )
    )

    assert not recommendations & train_purchases and len(recommendations) == len(
        baseline
    )
    assert len(recommendations & holdout_purchases) > 1.2 * len(
        baseline & holdout_purchases
    )


def test_recommendations_match_brute_force_scoring(spark, awkward_archive):
    purchases = run_reference_query(awkward_archive, _PURCHASES_SQL.format("<"))
    buyer_counts = Counter(product for _, product, _ in purchases)
    dept_counts_by_product = {
        p: Counter(d for _, q, d in purchases if q == p and d is not None)
        for p in buyer_counts
    }
    dept_by_product = {
        p: min(counts, key=lambda d: (-counts[d], d), default=None)
        for p, counts in dept_counts_by_product.items()
    }
    global_dept_counts = Counter(
        dept_by_product[product] for _, product, _ in purchases
    )

    expected = []
    for card in {card for card, _, _ in purchases}:
        card_products = {product for c, product, _ in purchases if c == card}
        card_dept_counts = Counter(
            dept_by_product[product] for product in card_products
        )
        affinity = {
            d: (card_dept_counts[d] * len(purchases) / n + PRIOR_PRODUCTS)
            / (len(card_products) + PRIOR_PRODUCTS)
            for d, n in global_dept_counts.items()
        }
        scores = sorted(
            (
                buyer_counts[p] * affinity[dept_by_product[p]]
                for p in buyer_counts.keys() - card_products
            ),
            reverse=True,
        )
        expected += [
            (card, position, score) for position, score in enumerate(scores[:2], 1)
        ]

    recommendations_df = recommend_products(
        inputs.lines(spark, awkward_archive), date(2026, 1, 1), top=2
    )
    assert_same_rows(
        collect_tuples(recommendations_df, "card_number", "position", "score"), expected
    )


@pytest.mark.parametrize(
    ("model", "source", "time", "outcome"),
    [
        (forecast_store_sales, inputs.lines, "transaction_date", "actual"),
        (recommend_products, inputs.lines, "transaction_date", None),
        (predict_lapses, inputs.summaries, "summary_date", "lapsed"),
    ],
)
def test_future_data_does_not_leak_into_models(
    spark, data_root, model, source, time, outcome
):
    full_df = source(spark, str(data_root / "sf0.01"))
    cutoff = date(2025, 11, 1)
    last_train_date = cutoff if model is predict_lapses else cutoff - timedelta(days=1)
    train_df = full_df.where(F.col(time).cast("date") <= last_train_date)
    assert_same_rows(
        *[
            collect_tuples(model(df, cutoff).drop(outcome or ""))
            for df in (full_df, train_df)
        ]
    )


def test_segments_cover_all_cards_and_converge(spark, large_archive):
    spend_rows = run_reference_query(
        large_archive,
        """SELECT card_number, department_code, sum(amount)::BIGINT AS spend FROM sold_lines
           WHERE card_number IS NOT NULL AND department_code IS NOT NULL
           GROUP BY ALL HAVING spend > 0""",
    )
    spend_matrix = (
        pd.DataFrame(spend_rows).pivot(index=0, columns=1, values=2).fillna(0)
    )
    cards = (
        estimates.member_segments(spark, large_archive)
        .toPandas()
        .set_index("card_number")
    )
    assert sorted(cards.index) == sorted(spend_matrix.index)
    cards = cards.loc[spend_matrix.index]

    spend_shares = spend_matrix.div(spend_matrix.sum(axis=1), axis=0)
    centroids = spend_shares.groupby(cards.segment).mean()
    distances = ((spend_shares.values[:, None] - centroids.values[None]) ** 2).sum(
        axis=2
    )
    assigned_distances = distances[np.arange(len(cards)), cards.segment]

    assert (
        list(centroids.index) == list(range(6))
        and (cards.spend == spend_matrix.sum(axis=1)).all()
    )
    assert np.allclose(cards.distance, assigned_distances, atol=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-6).mean() >= 0.99


def test_injected_misuse_cases_rank_highest(spark):
    start = datetime(2026, 1, 1, 12)
    receipts = [
        (f"usual{n}", day, 1, 1, 10)
        for n in range(60)
        for day in range(0, 30, 3 + n % 5)
    ]
    receipts += [("roaming", 1, store, 1, 10) for store in range(8)]
    receipts += [("points", day, 1, 1, 900) for day in range(6)]
    receipts += [("refunds", day, 1, -1, -10) for day in range(6)]
    lines_df = create_local_df(
        spark,
        [
            (n, card, start + timedelta(days=day), 1000, *rest)
            for n, (card, day, *rest) in enumerate(receipts)
        ],
        "transaction_id bigint, card_number string, transaction_date timestamp_ntz, "
        "unit_price bigint, store_code bigint, quantity bigint, points_earned bigint",
    )
    members_df = create_local_df(
        spark,
        [("1", "points", start, True), ("2", "refunds", start, False)],
        "member_id string, card_number string, updated_at timestamp_ntz, is_active boolean",
    )
    scores_df = compute_misuse_scores(lines_df, members_df).orderBy("position")
    ranked = collect_tuples(
        scores_df, "card_number", "holder_status", "main_signal", "position", "score"
    )

    assert {row[:3] for row in ranked[:3]} == {
        ("roaming", "unlisted", "most_stores_in_a_day"),
        ("points", "active", "points_per_1000_yen"),
        ("refunds", "inactive", "return_percent"),
    }
    assert [row[3] for row in ranked] == list(range(1, 64))
    assert all(math.isfinite(row[4]) for row in ranked)


@pytest.mark.parametrize(
    "name",
    [n for n, query in QUERIES.items() if query.__module__ == estimates.__name__],
)
def test_estimates_handle_small_and_empty_datasets(
    spark, awkward_archive, empty_archive, name
):
    assert collect_tuples(QUERIES[name](spark, awkward_archive))
    assert len(collect_tuples(QUERIES[name](spark, empty_archive))) == (
        61 if "profile" in name else 0
    )
