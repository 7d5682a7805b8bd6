"""End-to-end tests of two nightly runs with real files, checkpoints and hand-computed results."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    feb,
    write_landing_files,
    line,
    member,
    nightly_run_time,
    summary,
    collect_tuples,
)
from tillhouse.analytics.marts import MEMBER_PURCHASES, MONTHLY_ACTIVE, MONTHLY_SALES
from tillhouse.cli import main
from tillhouse.plans.nightly import run_batch_night, run_initial_load, run_stream_night
from tillhouse.quality.monitoring import count_rows_by_layer
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import MEMBER_HISTORY, QUALITY_LOG, Warehouse

FIRST_NIGHT_EXPORTS = dict(
    members=[
        member("1", "Aoi"),
        member("2", "Ren", "GOLD"),
        member("3", "Sora", "SILVER"),
    ],
    transactions=[
        line("a", "01-31 14:59:59", price=100, quantity=2),
        line("b", "01-31 15:00:00", price=200),
        line("c", "01-31 15:00:00", price=50, quantity=4),
        line("d", card=None, price=300),
        line("e", updated=None, card="C2", price=80),
    ],
    daily_member_summary=[
        summary(1, "01-30"),
        summary(1, "01-31", returned=True),
        summary(2, "02-10", purchased=False, returned=None),
        summary(3, "02-10"),
        summary(9, "02-10"),
    ],
)
# Line a is newer and moves January's only sale to February. Line b is stale, c ties on
# updated_at, and e was stored with a null updated_at.
SECOND_NIGHT_EXPORTS = dict(
    members=[
        member("1", "Aoi", "GOLD", "02-15"),
        member("2", "Renn", "GOLD"),
        member("4", "Yui", "TRIAL"),
    ],
    transactions=[
        line("a", "02-01", "02-15", price=100, quantity=3),
        line("b", "01-31 15:00:00", "02-13", price=200, quantity=9),
        line("c", "01-31 15:00:00", price=50, quantity=5),
        line("e", updated="02-15", card="C2", price=80, quantity=2),
        line("f", "02-15", "02-15", card="C2", price=500, quantity=-1),
    ],
    daily_member_summary=[summary(2, "02-10", returned=None, updated="02-15")],
)


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder) -> LandingFolder:
    write_landing_files(folder, 15, **FIRST_NIGHT_EXPORTS)
    write_landing_files(folder, 16, **SECOND_NIGHT_EXPORTS)
    return LandingFolder(spark, str(folder))


def assert_marts_after_two_nights(layers, sales: int) -> None:
    assert collect_tuples(layers.gold(MONTHLY_SALES).read()) == [
        ("202602", 2, 6, sales)
    ]
    assert to_multiset(layers.gold(MONTHLY_ACTIVE).read()) == to_multiset(
        [("202601", 1), ("202602", 4)]
    )
    assert to_multiset(layers.gold(MEMBER_PURCHASES).read()) == to_multiset(
        [(1, "Aoi", 2, 2, 1), (2, "Renn", 1, 1, 0)]
    )


def get_statuses(results) -> list[str]:
    return [result.status for result in results]


def test_initial_load_is_idempotent(warehouse, landing):
    for _ in range(2):
        run_initial_load(warehouse, landing, feb(15))
        counts = [
            count for _, _, count in collect_tuples(count_rows_by_layer(warehouse))
        ]
        assert counts == [3, 5, 5, 3, 5, 5, 2, 2, 3]
    sales_df = warehouse.stream.gold(MONTHLY_SALES).read()
    assert collect_tuples(MONTHLY_SALES.in_key_order(sales_df)) == [
        ("202601", 1, 1, 200),
        ("202602", 2, 4, 780),
    ]


def test_stream_pipeline_recovers_from_crash_after_each_write(
    spark, warehouse, landing, with_stops
):
    run_stream_night(warehouse, landing, now=nightly_run_time(15))
    crash_count = with_stops(
        lambda: run_stream_night(
            Warehouse(spark, warehouse.root), landing, now=nightly_run_time(16)
        )
    )
    assert crash_count == 12
    assert_marts_after_two_nights(warehouse.stream, sales=580)


def test_batch_pipeline_recovers_from_crash_after_each_write(
    spark, warehouse, landing, with_stops
):
    first_run_results = run_batch_night(warehouse, landing, now=nightly_run_time(15))
    assert get_statuses(first_run_results) == ["pass", "pass", "warn"] + ["pass"] * 4
    crash_count = with_stops(
        lambda: run_batch_night(
            Warehouse(spark, warehouse.root), landing, now=nightly_run_time(16)
        )
    )
    assert crash_count == 12
    assert_marts_after_two_nights(warehouse.batch, sales=2310)
    assert to_multiset(warehouse.read(MEMBER_HISTORY), "is_open") == {
        (True,): 4,
        (False,): 1,
    }


def test_nightly_batch_parses_each_member_once(spark, warehouse, landing, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def count_parse(document: str) -> str:
        parse_count.add(1)
        return document

    def with_parse_counter(bronze_df):
        return bronze_df.withColumn(
            "raw_data", F.udf(count_parse, useArrow=False)("raw_data")
        )

    original_export = Warehouse.latest_member_export
    monkeypatch.setattr(
        Warehouse,
        "latest_member_export",
        lambda self: with_parse_counter(original_export(self)),
    )
    run_batch_night(warehouse, landing, now=nightly_run_time(15))
    assert parse_count.value == len(FIRST_NIGHT_EXPORTS["members"])


def test_future_dated_query_on_live_warehouse_uses_now_option(spark, warehouse, folder):
    write_landing_files(
        folder,
        15,
        members=[],
        transactions=[line("june", "06-01"), line("july", "07-01")],
    )
    run_initial_load(warehouse, LandingFolder(spark, str(folder)), feb(15))
    query_args = [
        "query",
        "future_dated_transactions",
        "--data",
        warehouse.root,
        "--store",
        "future",
    ]
    assert main([*query_args, "--now", "2026-06-15T00:00Z"]) == 0
    assert collect_tuples(warehouse.read("models.future"), "_id_str") == [("july",)]


def test_merges_are_deferred_until_a_run_has_no_failed_loads(
    warehouse, landing, folder
):
    write_landing_files(folder, 14, members=[member("1")], transactions=[line("early")])
    assert (
        get_statuses(
            run_stream_night(warehouse, landing, feb(14), nightly_run_time(14))
        )[-1]
        == "FAILED"
    )
    assert warehouse.stream.silver(TRANSACTIONS).writes == 0
    assert to_multiset(
        warehouse.read(QUALITY_LOG), "table_name", "status"
    ) == to_multiset(
        [
            ("BRONZE.MEMBERS", "OK"),
            ("BRONZE.TRANSACTIONS", "OK"),
            ("BRONZE.DAILY_MEMBER_SUMMARY", "ALERT"),
        ]
    )
    run_stream_night(warehouse, landing, feb(15), nightly_run_time(15))
    assert warehouse.stream.silver(TRANSACTIONS).read().count() == 6


def test_failed_assertion_skips_only_downstream_models(warehouse, landing, folder):
    run_batch_night(warehouse, landing, now=nightly_run_time(15))
    write_landing_files(folder, 16, transactions=[line("z", sold="02-16 16:00:01")])
    results = run_batch_night(
        warehouse, landing, now=nightly_run_time(16), full_refresh=True
    )

    assert {result.model: result.status for result in results} == {
        "members": "warn",
        "transactions": "error",
        "daily_member_summary": "warn",
        "member_history": "pass",
        "monthly_sales_summary": "skipped",
        "monthly_active_members": "pass",
        "member_purchase_summary": "pass",
    }
    assert warehouse.batch.gold(MONTHLY_SALES).writes == 1


def test_cli_runs_stream_and_batch_pipelines(warehouse, landing, capsys):
    def run_cli(*argv: str, expected_code: int = 0) -> str:
        assert main([*argv, "--warehouse", warehouse.root]) == expected_code
        return capsys.readouterr().out

    def args_for_day(day: int) -> list[str]:
        return ["--landing", landing.root, "--now", nightly_run_time(day).isoformat()]

    assert "never loaded" in run_cli("freshness", expected_code=1)
    assert "OK: members (FULL) for 2026-02-15" in run_cli(
        "initial-load", *args_for_day(15)
    )
    assert "OK: transactions (DAILY) for 2026-02-16" in run_cli(
        "stream-night", *args_for_day(16)
    )
    assert "members: warn" in run_cli("batch-night", *args_for_day(16))
    assert "no export" in run_cli(
        "load", "--collection", "members", *args_for_day(17), expected_code=1
    )
    assert "24.0 hours old" in run_cli(
        "freshness", "--now", nightly_run_time(17).isoformat()
    )
    assert "relationships" in run_cli(
        "check", "--path", "batch", "--table", "daily_member_summary"
    )
    assert "2310" in run_cli("reconcile")
    assert "580" in run_cli("mart", "monthly_sales_summary")
    assert "Renn" in run_cli("history", "--member", "2", "--open-only")
    assert "Yui" in run_cli("sql", "SELECT member_name FROM current_members")
    assert "202601" in run_cli(
        "sql", "SELECT ym_key(registered_at) FROM silver_members"
    )
    assert "unchanged=3" in run_cli("snapshot")
    assert "refreshed: member_purchase_summary" in run_cli("merge")
    assert "refreshed: nothing" in run_cli("merge")
    assert "folded: silver.transactions" in run_cli("fold")
    assert "OK: members (FULL) for 2026-02-16" in run_cli("backfill", *args_for_day(16))
    assert "refused: nothing" in run_cli("strict-refresh")
    assert "monthly_sales_summary: pass" in run_cli(
        "build", "--now", nightly_run_time(16).isoformat()
    )
    assert "live/card_trips" in run_cli("live")
    assert "|up" in run_cli(
        "sql", "SELECT direction AS d FROM live_rank_changes"
    ).replace(" ", "")


def test_cli_writes_query_result(spark, awkward_archive, tmp_path):
    output_path = str(tmp_path / "result")
    query_args = ["query", "top_members_by_purchase_days", "--data", awkward_archive]
    assert main([*query_args, "--output", output_path]) == 0
    assert spark.read.parquet(output_path).count() == 10
    with pytest.raises(SystemExit, match="does not depend on a day"):
        main([*query_args, "--day", "2026-02-01"])


def test_cli_lists_queries_and_forwards_day_option(spark, awkward_archive, capsys):
    assert main(["queries"]) == 0
    assert "load_log_audit" in capsys.readouterr().out
    assert (
        main(
            [
                "query",
                "load_log_audit",
                "--data",
                awkward_archive,
                "--day",
                "2030-01-07",
            ]
        )
        == 0
    )
    assert "2030-01-01" in capsys.readouterr().out
