"""Report tests on small inputs with hand-computed results, covering nulls, ties and boundaries."""

import math
from datetime import date, datetime, timedelta

import pytest

from tests.support import (
    assert_same_rows,
    feb,
    line,
    member,
    nightly_run_time,
    summary,
    collect_tuples,
    write_archive,
)
from tillhouse.queries.catalog import QUERIES
from tillhouse.sources.landing import export_path


def jan(day: int) -> date:
    return date(2026, 1, day)


def morning(day: date) -> datetime:
    """Return midnight UTC on the given day as a naive Tokyo timestamp (09:00)."""
    return datetime(day.year, day.month, day.day, 9)


def make_sale_line(
    key, receipt_id, day, card, store, product, price, quantity, department, **fields
) -> str:
    return line(
        key,
        day,
        card=card,
        price=price,
        quantity=quantity,
        transaction_id=receipt_id,
        store_code=store,
        jan_code={"$numberLong": product},
        department_code=department,
        **fields,
    )


def make_bronze_rows(docs_by_day: dict[int, list[str]]) -> list[tuple]:
    return [
        (doc, feb(day), nightly_run_time(day))
        for day, docs in docs_by_day.items()
        for doc in docs
    ]


_NEW_YEAR_TIMESTAMP = {"$date": "2025-12-31T15:00:00Z"}
_AOI_FIELDS = dict(card_number="C1", gender="F", birth_year=1907)
_REN_FIELDS = dict(card_number="C2", birth_year=1906)
_FIRST_LINE_FIELDS = dict(
    points_earned=7, discount_amount=5, amount_include_tax=770, product_name="b"
)

SALES_INPUT = dict(
    raw_transactions={
        15: [
            make_sale_line(
                "a",
                1,
                "01-31",
                "C1",
                1,
                1,
                100,
                7,
                1,
                category_code=1,
                **_FIRST_LINE_FIELDS,
            ),
            make_sale_line("b", 1, "01-31", "C1", 1, 2, 200, 1, 1, points_earned=2),
            make_sale_line(
                "c",
                2,
                "02-06",
                "C1",
                1,
                1,
                100,
                1,
                1,
                category_code=1,
                product_name="a",
            ),
            make_sale_line(
                "d",
                3,
                "02-06",
                "C1",
                1,
                1,
                100,
                -1,
                1,
                category_code=1,
                points_earned=-1,
            ),
            make_sale_line("e", 4, "02-07", "C2", 1, 3, 100, 1, None),
            make_sale_line("f", None, "04-01", None, 2, 1, None, -1, 2),
            make_sale_line("g", 5, None, "C2", None, None, 50, 1, 2),
        ]
    },
    raw_members={
        15: [
            member("1", updated="01-01", zip_code="A", **_AOI_FIELDS),
            member("2", "Ren", "GOLD", "02-08", **_REN_FIELDS),
            member("3", email=" MEMBER1@mail.example", updated_at=_NEW_YEAR_TIMESTAMP),
        ],
        16: [
            member("1", rank="GOLD", updated="02-06", **_AOI_FIELDS),
            member(
                "2", "Ren", "GOLD", "02-08", zip_code="edited silently", **_REN_FIELDS
            ),
            *[member("04", card_number="C2", updated="01-01", is_active=False)] * 2,
        ],
    },
    raw_daily_summaries={
        15: [
            *[
                summary(1, day, purchase_amount=10)
                for day in ("01-30", "01-31", "02-02", "02-03")
            ],
            *[summary(2, day) for day in ("01-31", "04-01")],
            summary(3, "02-10", purchased=False),
            summary(9, "02-21", purchase_amount=40),
        ]
    },
)

SALES_EXPECTED = {
    "receipt_mart": [
        (1, morning(jan(31)), 1, "C1", 2, 2, 8, 900, 5, 770, False),
        (2, morning(feb(6)), 1, "C1", 1, 1, 1, 100, 0, 0, False),
        (3, morning(feb(6)), 1, "C1", 1, 1, -1, -100, 0, 0, True),
        (4, morning(feb(7)), 1, "C2", 1, 1, 1, 100, 0, 0, False),
        (5, None, None, "C2", 1, 0, 1, 50, 0, 0, False),
    ],
    "monthly_sales_trend": [
        ("202601", 1, 900, 1, 900, None, None),
        ("202602", 2, 100, 3, 1000, 1 / 9, None),
        ("202604", 3, None, 1, 1000, None, None),
    ],
    "store_daily_sales WHERE day BETWEEN '2026-02-06' AND '2026-02-08' OR month(day) = 3": [
        (1, feb(6), 0, 2, 900, 0),
        (1, feb(7), 100, 1, 100, 100),
        (1, feb(8), 0, 0, 100, 100),
    ],
    "category_sales_rollup WHERE depth < 2 OR (depth = 2 AND department_code = 1)": [
        (0, None, None, None, 7, 2, 1050, 5, None),
        (1, 1, None, None, 4, 1, 900, 5, 900 / 1050),
        (1, 2, None, None, 2, 1, 50, 0, 50 / 1050),
        (1, None, None, None, 1, 1, 100, 0, 100 / 1050),
        (2, 1, 1, None, 3, 1, 700, 5, 7 / 9),
        (2, 1, None, None, 1, 1, 200, 0, 2 / 9),
    ],
    "sales_by_demographics": [
        (1, "F", 110, 4, 1, 900),
        (2, None, None, 1, 1, 50),
        (None, None, None, 1, 1, 100),
    ],
    "sales_by_rank_at_purchase": [
        ("202601", "matched", "REGULAR", 2, 1, 900),
        ("202602", "matched", "GOLD", 2, 1, 0),
        ("202602", "matched", "REGULAR", 1, 1, 100),
        ("202604", "no_card", None, 1, 0, 0),
    ],
    "top_products_by_month": [
        ("202601", 1, 1, 1, "a", 700, 7),
        ("202601", 1, 2, 2, None, 200, 1),
        ("202602", 1, 1, 3, None, 100, 1),
        ("202602", 1, 2, 1, "a", 0, 0),
        ("202604", 2, 1, 1, "a", 0, -1),
    ],
    "product_abc_classes": [
        (1, 1, 1, 700, 0.7, "A"),
        (1, 2, 2, 200, 0.9, "B"),
        (1, 3, 3, 100, 1.0, "C"),
    ],
    "product_repeat_rate": [
        (1, 1, 1, 1.0, 6.0),
        (2, 1, 0, 0.0, None),
        (3, 1, 0, 0.0, None),
    ],
    "card_points_ledger": [
        (1, "C1", morning(jan(31)), 1, 9, 9),
        (2, "C1", morning(feb(6)), 2, 0, 9),
        (3, "C1", morning(feb(6)), 3, -1, 8),
        (4, "C2", morning(feb(7)), 1, 0, 0),
    ],
    "return_matching": [("d", "C1", 1, "c", 0, 0), ("f", None, 1, None, None, None)],
    "card_spend_deciles": [
        ("202601", 1, 1, 900, 900, 1.0),
        ("202602", 1, 1, 100, 100, 1.0),
    ],
    "top_members_by_purchase_days": [(1, 1, "Aoi", 4, 4, 0), (2, 2, "Ren", 2, 2, 0)],
    "member_rfm_scores": [
        (1, 18, 4, 40, 2, 4, 2),
        (2, 21, 1, 0, 1, 1, 1),
        (9, 0, 1, 40, 4, 1, 2),
    ],
    "cohort_retention": [
        ("202601", 0, 3, 2, 2 / 3),
        ("202601", 1, 3, 1, 1 / 3),
        ("202601", 3, 3, 1, 1 / 3),
    ],
    "monthly_member_flows": [
        ("202601", 2, 2, 0, 0, 0),
        ("202602", 2, 1, 1, 0, 1),
        ("202603", 0, 0, 0, 0, 2),
        ("202604", 1, 0, 0, 1, 0),
    ],
    "rolling_active_members WHERE date_format(day, 'M-d') IN ('2-6', '2-7', '3-1', '3-2', '4-2')": [
        (feb(6), 0, 2, 2),
        (feb(7), 0, 1, 2),
        (date(2026, 3, 1), 0, 0, 3),
        (date(2026, 3, 2), 0, 0, 2),
    ],
    "member_purchase_rhythm": [
        (1, 4, jan(30), feb(3), 1.0, 2, 2, jan(30)),
        (2, 2, jan(31), date(2026, 4, 1), 60.0, 60, 1, jan(31)),
        (9, 1, feb(21), feb(21), None, None, 1, feb(21)),
    ],
    "member_reached_gold": [
        ("1", morning(feb(6)), "REGULAR", False, 1),
        ("2", morning(feb(8)), None, True, 1),
    ],
    "member_address_changes": [("1", 1, morning(feb(6)), "A", None)],
    "member_versions_as_of WHERE member_id IN ('1', '3')": [
        ("1", 2, "GOLD", None, morning(feb(6)), False, None, None, True),
        ("3", 1, "REGULAR", None, datetime(2026, 1, 1), True, "REGULAR", None, False),
    ],
    "member_rank_migration": [
        (nightly_run_time(16), "stayed", "REGULAR", "GOLD", 1),
        (nightly_run_time(16), "stayed", "GOLD", "GOLD", 1),
        (nightly_run_time(16), "left", "REGULAR", None, 1),
        (nightly_run_time(16), "joined", None, "REGULAR", 1),
    ],
    "member_identity_clusters": [
        ("1", "1", 2),
        ("3", "1", 2),
        ("2", "04", 2),
        ("04", "04", 2),
    ],
    "member_reload_changes": [
        *[(nightly_run_time(15), "INSERT", False, key) for key in "123"],
        *[
            (nightly_run_time(16), action, True, key)
            for key in "12"
            for action in ("DELETE", "INSERT")
        ],
        (nightly_run_time(16), "DELETE", False, "3"),
        *[(nightly_run_time(16), "INSERT", False, "04")] * 2,
    ],
    "orphan_summaries": [
        ("3-2026-02-10", 3, morning(feb(10)), None, nightly_run_time(15)),
        ("9-2026-02-21", 9, morning(feb(21)), 40, None),
    ],
    "summary_receipt_reconciliation": [
        (1, jan(31), 10, 770, "differs"),
        *[(1, day, 10, None, "only_summary") for day in (jan(30), feb(2), feb(3))],
        (9, feb(21), 40, None, "only_summary"),
        (1, feb(6), None, 0, "only_lines"),
        (2, feb(7), None, 0, "only_lines"),
    ],
}

# Line a moves to February, leaving January empty; b is first loaded with a null updated_at;
# c is redelivered unchanged; d arrives late.
# Both summaries have their purchase flag cleared: one by a newer version, one by a stale version.
REDELIVERY_INPUT = dict(
    raw_transactions={
        15: [
            *[line("a", "01-10", updated) for updated in ("02-13", "02-14")],
            line("b", updated=None, price=10),
            line("c", price=20),
            *[line(None, price=1)] * 2,
        ],
        16: [
            line("a", updated="02-15"),
            line("b", updated="02-15", price=11),
            line("c", price=20),
            line("d", "02-01", price=5),
            line("e", "02-15 15:00:00", price=1000),
            line(None, price=1),
        ],
    },
    raw_members={
        15: [member("1"), member("2", "Ren")],
        16: [member("1"), member("2", "Renn")],
    },
    raw_daily_summaries={
        15: [summary(1, "01-10"), summary(2, "01-10")],
        16: [
            summary(1, "01-10", purchased=None, updated="02-15"),
            summary(2, "01-10", purchased=False, updated="02-13"),
        ],
    },
)

_LINES = "transactions"
_SUMMARIES = "daily_member_summary"

REDELIVERY_EXPECTED = {
    "gold_refresh_monthly_sales": [
        (nightly_run_time(15), "202601", 1, 1, 100),
        (nightly_run_time(15), "202602", 1, 4, 32),
        (nightly_run_time(16), "202602", 1, 8, 1138),
    ],
    "gold_refresh_active_members": [
        (nightly_run_time(15), "202601", 2),
        (nightly_run_time(16), "202601", 1),
    ],
    "gold_refresh_member_purchases": [
        (nightly_run_time(15), 1, "Aoi", "ADDED", 1, 1, 0),
        (nightly_run_time(15), 2, "Ren", "ADDED", 1, 1, 0),
        (nightly_run_time(16), 1, "Aoi", "CHANGED", 1, 0, 0),
        (nightly_run_time(16), 2, "Ren", "REMOVED", None, None, None),
        (nightly_run_time(16), 2, "Renn", "ADDED", 1, 1, 0),
    ],
    "merge_outcome_counts": [
        (_LINES, nightly_run_time(15), 6, 2, 1, 3, 0, 0),
        (_LINES, nightly_run_time(16), 6, 1, 0, 2, 1, 2),
        (_SUMMARIES, nightly_run_time(15), 2, 0, 0, 2, 0, 0),
        (_SUMMARIES, nightly_run_time(16), 2, 0, 0, 0, 1, 1),
    ],
    "duplicate_keys": [(_LINES, nightly_run_time(15), "a", 2, 2)],
    "late_arrival_report": [(nightly_run_time(16), "202602", None, 1, 5, 15)],
    "schema_drift_report WHERE table_name = 'transactions' AND field_name = 'updated_at'": [
        (_LINES, "updated_at", "object", 11, feb(15), feb(16), True),
        (_LINES, "updated_at", "null", 1, feb(15), feb(15), True),
    ],
    "silver_path_row_counts": [
        (_LINES, "stream", 8),
        (_LINES, "batch", 7),
        (_LINES, "full_refresh", 6),
        *[(_SUMMARIES, path, 2) for path in ("stream", "batch", "full_refresh")],
    ],
    "reconcile_silver_paths": [
        (_LINES, "b", "unit_price,updated_at", None, morning(feb(15))),
        (
            _SUMMARIES,
            "2-2026-01-10",
            "has_purchased,updated_at",
            *map(morning, [feb(14), feb(13)]),
        ),
    ],
    "reconcile_gold_paths": [
        ("monthly_sales_summary", "202602", None, None, "transaction_count", 8, 6),
        ("monthly_sales_summary", "202602", None, None, "total_sales", 1138, 1137),
        (
            "monthly_active_members",
            "202601",
            None,
            None,
            "active_member_count",
            1,
            None,
        ),
        ("member_purchase_summary", None, 2, "Renn", "purchase_days", 1, 0),
    ],
}


def basket(
    receipt_id: int | None, *products: int | None, returned: int | None = None
) -> list[str]:
    items = [
        *((product, 1) for product in products),
        *([(returned, -1)] if returned else []),
    ]
    return [
        make_sale_line(
            f"{receipt_id}/{n}", receipt_id, "02-10", None, 1, product, 100, quantity, 1
        )
        for n, (product, quantity) in enumerate(items)
    ]


def make_weekly_sales(
    product: int, prices_and_units: list[tuple[int, int]]
) -> list[str]:
    """Build one sale line with no receipt ID for each Monday, starting on 5 January."""
    mondays = (
        f"{jan(5) + timedelta(weeks=n):%m-%d}" for n in range(len(prices_and_units))
    )
    return [
        make_sale_line(f"{product}@{day}", None, day, None, 1, product, price, units, 1)
        for day, (price, units) in zip(mondays, prices_and_units)
    ]


_PROMOTION_SALES = [
    ("02-01", 80, 3),
    ("02-01", 100, 1),
    ("02-02", 80, 1),
    ("02-02", 100, 1),
]
_STORE_VISITS = [
    ("H1", 1, 100),
    ("H1", 3, 150),
    ("H1", 2, 150),
    ("H1", None, 999),
    ("H2", 2, 50),
]
_LANDING_LINES = [line("a"), '{"cut', " \t", "[1]", line(None), '{"cut', "{} {}"]

# Products 1 and 2 co-occur in five baskets; product 3 appears with them in only four. Product 7
# sells a quarter of the units at twice the price; 8 has too few weeks and 9 has no price variation.
# Card H1's spend is tied between its non-home stores.
SHOPPING_INPUT = dict(
    raw_transactions={
        15: [
            *basket(1, 1, 1, 2, 3),
            *[doc for receipt_id in (2, 3, 4) for doc in basket(receipt_id, 1, 2, 3)],
            *basket(5, 1, 2, returned=3),
            *basket(6, 3),
            *basket(7, 1, None),
            *basket(8, returned=1),
            *basket(None, 1, 3),
            *make_weekly_sales(
                7, [(100, 3), *[(200, 1), (100, 4)] * 3, (200, 1), (300, -1)]
            ),
            make_sale_line(
                "late on Sunday", None, "01-11 14:59:59", None, 1, 7, 100, 1, 1
            ),
            *make_weekly_sales(8, [(100 + n, 1) for n in range(7)]),
            *make_weekly_sales(9, [(100, 1 + n) for n in range(8)]),
            *[
                make_sale_line(
                    f"offer {n}",
                    None,
                    day,
                    None,
                    1,
                    20,
                    price,
                    units,
                    1,
                    original_price=100,
                )
                for n, (day, price, units) in enumerate(_PROMOTION_SALES)
            ],
            *[
                make_sale_line(
                    f"visit {n}", None, "02-10", card, store, None, price, 1, 1
                )
                for n, (card, store, price) in enumerate(_STORE_VISITS)
            ],
            line("unfit", price="free"),
            line("mended", price="free"),
            line("wiped"),
        ],
        16: [
            line("mended", updated="02-15"),
            line("wiped", updated="02-15", card=None),
        ],
    },
    raw_members={
        15: [member(str(n), card_number=f"H{n}", home_store_id=n) for n in (1, 2)]
    },
    raw_daily_summaries={
        15: [
            *[summary(member_id, "01-31") for member_id in (1, 2)],
            summary(2, "01-10"),
            summary(3, "01-10", purchased=False),
        ]
    },
    landing_lines=[
        *[
            (n, export_path(_LINES, feb(15)), text)
            for n, text in enumerate(_LANDING_LINES)
        ],
        (99, "notes.txt", '{"cut'),
    ],
)

SHOPPING_EXPECTED = {
    "product_pair_affinity": [(1, 2, 5, 6, 5, 5 / 6, 7 / 6)],
    "frequent_baskets": [
        ((1,), 1, 6, 6 / 7),
        ((2,), 1, 5, 5 / 7),
        ((3,), 1, 5, 5 / 7),
        ((1, 2), 2, 5, 5 / 7),
    ],
    "price_elasticity": [(7, 8, -2.0, math.log(40_000))],
    "promotion_lift": [(20, 1, 1, 60, 4.0, 2.0, 2.0)],
    "home_store_loyalty": [(1, 400, 100, 2, 150, 0.25), (2, 50, 50, None, None, 1.0)],
    "active_month_shift": [("202601", 1, 2, 0, 1), ("202602", 2, 0, 2, 0)],
    "unfit_values_report": [
        (_LINES, "unfit", "unit_price", "not_convertible", feb(15))
    ],
    "line_correction_report": [
        (nightly_run_time(16), "unit_price", 2, 1, 0),
        (nightly_run_time(16), "card_number", 2, 1, 1),
        (nightly_run_time(16), "updated_at", 2, 2, 0),
    ],
    "landing_malformed_lines": [
        *[(n, _LINES, feb(15), "malformed", True) for n in (1, 5, 6)],
        (3, _LINES, feb(15), "not_object", False),
        (4, _LINES, feb(15), "no_key", False),
    ],
}

CASES = [
    (SALES_INPUT, SALES_EXPECTED),
    (REDELIVERY_INPUT, REDELIVERY_EXPECTED),
    (SHOPPING_INPUT, SHOPPING_EXPECTED),
]
EXPECTED = SALES_EXPECTED | REDELIVERY_EXPECTED | SHOPPING_EXPECTED


@pytest.fixture(scope="module")
def results(run_ahead, tmp_path_factory) -> dict:
    archive_by_query = {}
    for tables, queries in CASES:
        rows = {
            name: make_bronze_rows(t) if isinstance(t, dict) else t
            for name, t in tables.items()
        }
        archive_path = write_archive(tmp_path_factory.mktemp("by-hand"), **rows)
        archive_by_query |= dict.fromkeys(queries, archive_path)

    def run_query(spark, query: str) -> list[tuple]:
        name, _, condition = query.partition(" WHERE ")
        return collect_tuples(
            QUERIES[name](spark, archive_by_query[query]).filter(condition or "true")
        )

    return run_ahead(run_query)


@pytest.mark.parametrize("query", EXPECTED, ids=lambda query: query.split()[0])
def test_leading_columns_match_hand_computed_results(request, results, query):
    expected = EXPECTED[query]
    rows = results[request.node.name].result()
    assert_same_rows([row[: len(expected[0])] for row in rows], expected)
