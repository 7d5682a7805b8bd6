"""Tests for data quality assertions and monitoring."""

from datetime import timedelta

from tests.support import (
    bronze,
    line,
    member,
    nightly_run_time,
    summary,
    collect_tuples,
)
from tillhouse.operators.conform import conform_to_schema
from tillhouse.quality.assertions import overall_status
from tillhouse.quality.monitoring import check_freshness
from tillhouse.quality.receipts import find_invalid_receipts
from tillhouse.quality.suite import SUITE, check_tables, find_future_dated_lines
from tillhouse.schemas import COLLECTIONS, TRANSACTIONS


def silver(spark, **documents_by_collection):
    return {
        name: conform_to_schema(bronze(spark, {15: documents}), COLLECTIONS[name])
        for name, documents in documents_by_collection.items()
    }


def test_each_assertion_type_counts_failures(spark):
    tables = silver(
        spark,
        members=[
            member("007"),
            member("007"),
            member("007"),
            member("c0de", rank="gold", email=None),
        ],
        transactions=[line(None), line(None), line("a", sold="02-15 16:00:01")],
        daily_member_summary=[
            summary(7, "02-01"),
            summary(8, "02-01"),
            summary(8, "02-02"),
        ],
    )
    results = check_tables(tables, now=nightly_run_time(15))

    failed = [result for result in results if result.failures]
    assert {(r.table_name, r.column_name, r.assertion): r.failures for r in failed} == {
        ("members", "member_id", "unique"): 1,
        ("members", "email", "not_null"): 1,
        ("members", "member_rank", "accepted_values"): 1,
        ("transactions", "_id_str", "not_null"): 2,
        ("transactions", "transaction_date", "no_future_dates"): 1,
        ("daily_member_summary", "member_id", "relationships"): 2,
    }
    assert overall_status(results) == "error"
    assert overall_status(check_tables(tables, only=["daily_member_summary"])) == "warn"
    assert sum(map(len, SUITE.values())) == 32


def test_future_date_check_flags_only_current_versions_strictly_after_now(spark):
    loads = {
        15: [
            line("now", "02-15 16:00"),
            line("later", "02-15 16:00:01"),
            line("fixed", "12-31"),
        ],
        16: [line("fixed", "01-31"), line("undated", None)],
    }
    assert collect_tuples(
        find_future_dated_lines(bronze(spark, loads), nightly_run_time(15)), "_id_str"
    ) == [("later",)]


def test_freshness_thresholds_are_inclusive(spark):
    ages = [
        timedelta(hours=-1),
        timedelta(0),
        timedelta(hours=35, minutes=59),
        timedelta(hours=36),
        timedelta(hours=48),
    ]
    freshness_df = check_freshness(
        {"members": bronze(spark, {15: ["{}"]})},
        [nightly_run_time(15) + age for age in ages],
    )
    assert [
        status
        for (status,) in collect_tuples(freshness_df.orderBy("checked_at"), "status")
    ] == [
        "error",
        "pass",
        "pass",
        "warn",
        "error",
    ]


def test_tax_check_preserves_precision_for_large_amounts(spark):
    cases = {
        1: (100, 10, 111),
        2: (100, 10, 112),
        3: (2**62, 0, 2**62 + 1),
        4: (2**62, 0, 2**62 + 2),
        5: (2**62, 2**62, 1),
    }
    documents = [
        line(
            str(transaction_id),
            transaction_id=transaction_id,
            item_index=1,
            amount_exclude_tax=net,
            tax_rate=rate,
            amount_include_tax=gross,
        )
        for transaction_id, (net, rate, gross) in cases.items()
    ]
    invalid_df = find_invalid_receipts(
        conform_to_schema(bronze(spark, {15: documents}), TRANSACTIONS)
    )
    assert sorted(collect_tuples(invalid_df, "transaction_id")) == [(2,), (4,), (5,)]
