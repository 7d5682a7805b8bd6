"""Tests that compare sketch estimates with exact results."""

import math

import pytest

from tests.support import run_reference_query, collect_tuples
from tillhouse.analytics import sketches
from tillhouse.queries import estimates


@pytest.fixture(params=["generated", "awkward"])
def archive(request, data_root, awkward_archive) -> str:
    return awkward_archive if request.param == "awkward" else str(data_root / "sf0.01")


def approx_count(count: int):
    return pytest.approx(count, rel=0.05, abs=3)


def test_buyer_rollup(spark, archive):
    expected = run_reference_query(
        archive,
        """SELECT ['month_store', 'month', 'store', 'total'][1 + grouping(ym, store_code)],
                  ym, store_code, count(*), count(DISTINCT card_number)
           FROM current_lines WHERE ym || store_code || card_number IS NOT NULL
           GROUP BY CUBE (ym, store_code)""",
    )
    actual = collect_tuples(estimates.approx_buyer_rollup(spark, archive))
    assert {row[:4]: row[4] for row in actual} == {
        row[:4]: approx_count(row[4]) for row in expected
    }


def test_receipt_quantiles(spark, archive):
    groups = run_reference_query(
        archive,
        """SELECT store_code, strftime(receipt_time, '%Y%m') AS ym, list(sales ORDER BY sales)
           FROM whole_receipts WHERE sales > 0 AND store_code IS NOT NULL AND ym IS NOT NULL
           GROUP BY ALL""",
    )
    actual = {
        row[:2]: row[2:]
        for row in collect_tuples(estimates.approx_receipt_quantiles(spark, archive))
    }
    assert len(actual) == len(groups)
    for store, month, amounts in groups:
        n, *quantiles = actual[store, month]
        assert n == len(amounts)
        for q, value in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = math.floor((q - 0.005) * n)
            max_rank = math.ceil((q + 0.005) * n)
            assert value in amounts[max(min_rank - 1, 0) : max_rank]


@pytest.mark.parametrize("column", ["card_number", "jan_code"])
def test_heavy_hitters(spark, archive, column):
    sql = f"SELECT {column}::VARCHAR AS v, count(*) FROM typed_lines WHERE v IS NOT NULL GROUP BY v"
    counts = dict(run_reference_query(archive, sql))
    n = sum(counts.values())
    actual = [
        row[1:]
        for row in collect_tuples(estimates.approx_heavy_keys(spark, archive))
        if row[0] == column
    ]

    heavy_hitters = {value for value, count in counts.items() if count >= 0.005 * n}
    assert heavy_hitters <= {row[0] for row in actual}
    for value, estimate, total in actual:
        assert counts[value] >= 0.004 * n and total == n
        assert abs(estimate - counts[value]) <= 0.001 * n


def test_store_overlap(spark, archive):
    stores = run_reference_query(
        archive,
        """SELECT store_code, list(card_number) FROM current_lines
           WHERE store_code IS NOT NULL AND card_number IS NOT NULL GROUP BY ALL""",
    )
    expected = [
        (
            a,
            b,
            approx_count(len({*cards_a} & {*cards_b})),
            approx_count(len({*cards_a, *cards_b})),
        )
        for a, cards_a in sorted(stores)
        for b, cards_b in sorted(stores)
        if a < b
    ]
    assert (
        sorted(collect_tuples(estimates.approx_store_overlap(spark, archive)))
        == expected
    )


def test_estimates_stay_within_tolerance_at_high_cardinality(spark):
    cards_df = spark.range(400_000, numPartitions=16)
    visits_df = cards_df.selectExpr(
        "'202602' AS ym",
        "CAST(id AS STRING) AS card_number",
        "explode(filter(array(1, 2), s -> IF(s = 1, id < 300000, id >= 100000))) AS store_code",
    )
    [(_, _, intersection_size, union_size)] = collect_tuples(
        sketches.estimate_store_overlap(visits_df)
    )
    assert abs(
        intersection_size - 200_000
    ) <= 0.03 * 400_000 and union_size == approx_count(400_000)

    rollup_df = sketches.build_buyer_rollup(
        sketches.build_buyer_sketches(visits_df)
    ).filter("grain = 'total'")
    assert collect_tuples(rollup_df, "line_count", "buyer_estimate") == [
        (600_000, approx_count(400_000))
    ]

    values_df = cards_df.selectExpr(
        "CASE WHEN id % 1000 < 5 THEN -1 WHEN id % 1000 < 8 THEN -2 ELSE id END AS v"
    )
    assert collect_tuples(sketches.find_heavy_hitters(values_df)) == [
        ("v", "-1", pytest.approx(2000, abs=400), 400_000)
    ]
