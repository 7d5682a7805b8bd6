"""Handwritten test cases for backfills, erasure, schema evolution, time zones, SQL models and snapshots."""

from datetime import datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    to_multiset,
    bronze,
    feb,
    write_landing_files,
    line,
    member,
    nightly_run_time,
    summary,
    collect_tuples,
)
from tillhouse.analytics.marts import MEMBER_PURCHASES, MONTHLY_SALES
from tillhouse.cli import main
from tillhouse.plans.erasure import erase_members
from tillhouse.plans.migration import add_columns
from tillhouse.plans.nightly import (
    advance_stream_path,
    load_into_both_paths,
    run_stream_night,
)
from tillhouse.plans.silver import full_refresh, update_batch_silver
from tillhouse.plans.snapshots import SnapshotCounts, run_snapshot
from tillhouse.plans.sql_models import build_sql_models
from tillhouse.quality.reconcile import flag_version_regressions
from tillhouse.queries.upkeep import PAYMENT_FIELDS
from tillhouse.schemas import MEMBERS, TRANSACTIONS, Field, FieldType
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import MEMBER_EXPORTS, Warehouse
from tillhouse.streaming.live import update_live_tables
from tillhouse.streaming.merge import merge_new_loads


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "landing"


@pytest.fixture
def landing(spark, folder) -> LandingFolder:
    return LandingFolder(spark, str(folder))


def test_backfilling_old_export_regresses_only_batch_path(warehouse, landing, folder):
    for day in (15, 16):
        lines = [
            line("a", updated=f"02-{day}", price=day),
            line(f"own {day}"),
            line(None),
        ]
        write_landing_files(
            folder, day, members=[], transactions=lines, daily_member_summary=[]
        )
    load_into_both_paths(warehouse, landing, feb(16), nightly_run_time(16))
    tables = [path.silver(TRANSACTIONS) for path in (warehouse.stream, warehouse.batch)]
    snapshots = [table.read() for table in tables]
    for day in (17, 18):
        load_into_both_paths(warehouse, landing, feb(15), nightly_run_time(day))

    other_rows = [(key, 100, False) for key in ("own 15", "own 16", None, None)]
    for table, snapshot_df, expected_row in zip(
        tables, snapshots, [("a", 16, False), ("a", 15, True)]
    ):
        flagged_df = flag_version_regressions(table.read(), snapshot_df, TRANSACTIONS)
        assert to_multiset(flagged_df, "row_key", "amount", "went_back") == to_multiset(
            [expected_row, *other_rows]
        )
    assert warehouse.bronze(TRANSACTIONS).read().count() == 6


@pytest.fixture
def with_closed_account(warehouse, landing, folder) -> Warehouse:
    """Close accounts 1 and 07; 07 shares its member number and card with active account 7."""
    retained_members = [
        member("7", card_number="shared"),
        member("2", is_active=False),
        member("2"),
    ]
    write_landing_files(
        folder,
        15,
        members=[member("1", "Gone", card_number="Gone old"), *retained_members],
        transactions=[
            line("a", card="Gone old", transaction_id=1).replace(
                "card_", "\\u0063ard_"
            ),
            line("b", card="shared", transaction_id=2),
            line("c", card="unlisted"),
            line(None, card="Gone new", transaction_id=3),
        ],
        daily_member_summary=[
            summary(1, "02-10", note="Gone"),
            summary(None, "02-11", _id="1-2026-02-11", note="Gone"),
            summary(7, "02-10"),
        ],
    )
    closed_members = [
        member("1", "Gone", updated="02-15", card_number="Gone new", is_active=False),
        member(None, "Gone", card_number="Gone old"),
        member("07", "Gone", card_number="shared", is_active=False),
    ]
    write_landing_files(
        folder,
        16,
        members=[*closed_members, *retained_members],
        transactions=[],
        daily_member_summary=[],
    )
    write_landing_files(
        folder,
        17,
        members=[*closed_members[::2], *retained_members],
        transactions=[],
        daily_member_summary=[],
    )
    for day in (15, 16, 17):
        run_stream_night(warehouse, landing, now=nightly_run_time(day))
    run_snapshot(warehouse, feb(17))
    return warehouse


def find_files_containing(warehouse: Warehouse, text: str) -> list[Path]:
    files = Path(warehouse.root).rglob("part-*")
    return [
        file for file in files if text in str(pq.ParquetFile(file).read().to_pylist())
    ]


def test_erasure_removes_personal_data_and_preserves_sales(
    with_closed_account, with_stops
):
    warehouse = with_closed_account
    update_live_tables(warehouse)
    assert with_stops(lambda: erase_members(warehouse)) > 10

    assert find_files_containing(warehouse, "Gone") == []
    assert erase_members(warehouse).rewritten == []
    advance_stream_path(warehouse)
    update_live_tables(warehouse)
    assert find_files_containing(warehouse, "Gone") == []
    assert collect_tuples(warehouse.stream.gold(MONTHLY_SALES).read()) == [
        ("202602", 2, 4, 400)
    ]
    assert collect_tuples(warehouse.stream.gold(MEMBER_PURCHASES).read()) == [
        (7, "Aoi", 1, 1, 0)
    ]
    assert to_multiset(warehouse.read(MEMBER_EXPORTS), "load_date") == {
        (feb(d),): 3 for d in (15, 16, 17)
    }
    unknown_cards_df = warehouse.read("live.unknown_cards")
    assert collect_tuples(unknown_cards_df, "card_number", "sightings") == [
        ("unlisted", 1)
    ]


def test_erase_command_removes_given_members_and_lists_stale_files(
    spark, warehouse, capsys
):
    warehouse.bronze(MEMBERS).overwrite(bronze(spark, {15: [member("1"), member("2")]}))
    assert main(["erase", "2", "--warehouse", warehouse.root]) == 1
    assert "still to remove: file:" in capsys.readouterr().out
    assert collect_tuples(warehouse.bronze(MEMBERS).read(), "raw_data") == [
        (member("1"),)
    ]


def test_new_columns_are_backfilled_from_source_documents(spark, warehouse, with_stops):
    initial_loads = {
        15: [
            line("kept", payment_type="first", coupon={"code": 7}),
            line("replaced", payment_type="old", coupon={"code": "old"}),
            *[
                line(None, payment_type=payment, coupon="bare")
                for payment in ("cash", "cash", "card")
            ],
        ],
        16: [line("kept", payment_type="not newer")],
    }
    bronze_table = warehouse.bronze(TRANSACTIONS)
    bronze_table.append(
        bronze(spark, initial_loads | {14: [line("purged", payment_type="lost")]})
    )
    merge_new_loads(warehouse, TRANSACTIONS)
    table = warehouse.stream.silver(TRANSACTIONS)
    before = to_multiset(table.read())

    def migrate() -> None:
        add_columns(table, bronze(spark, initial_loads), TRANSACTIONS, PAYMENT_FIELDS)

    assert with_stops(migrate) == 1 and table.writes == 2
    assert to_multiset(table.read(), *TRANSACTIONS.columns) == before

    bronze_table.append(
        bronze(spark, {17: [line("replaced", updated="02-15", payment_type="new")]})
    )
    reopened = Warehouse(spark, warehouse.root)
    assert merge_new_loads(reopened, TRANSACTIONS).updated == 1
    assert to_multiset(
        reopened.read("silver.transactions"), "_id_str", "payment_type", "coupon_code"
    ) == {
        ("kept", "first", "7"): 1,
        ("replaced", "new", None): 1,
        ("purged", None, None): 1,
        (None, "cash", None): 2,
        (None, "card", None): 1,
    }
    with pytest.raises(ValueError, match="already has a column"):
        add_columns(
            table,
            bronze_table.read(),
            TRANSACTIONS,
            [Field("payment_type", FieldType.INT)],
        )


def test_adding_columns_before_or_after_load_gives_same_result(
    spark, warehouse, many_partitions
):
    # Each pair ties on update time and differs only in which column is null or whether a value is set.
    tied_versions = [
        document
        for n in range(12)
        for document in (
            line(f"shifted {n}", tax_category=8, payment_type="category"),
            line(f"shifted {n}", tax_rate=8, payment_type="rate"),
            line(f"bare {n}", sold=None),
            line(f"bare {n}", sold=None, coupon={"code": n}),
        )
    ]
    loads = {
        15: [
            *tied_versions,
            line("moved", "01-10", payment_type="old"),
            line(None, payment_type="cash"),
        ],
        16: [
            *tied_versions,
            line("moved", updated="02-15", payment_type="new"),
            line(None),
        ],
    }
    baseline = Warehouse(spark, f"{warehouse.root}-early")
    baseline_table, migrated_table = (
        wh.stream.silver(TRANSACTIONS) for wh in (baseline, warehouse)
    )
    add_columns(baseline_table, bronze(spark, {}), TRANSACTIONS, PAYMENT_FIELDS)
    for wh in (baseline, warehouse):
        for day, documents in loads.items():
            wh.bronze(TRANSACTIONS).append(bronze(spark, {day: documents}))
            merge_new_loads(wh, TRANSACTIONS)
    assert migrated_table.pending_corrections == 1

    for field in PAYMENT_FIELDS:
        add_columns(migrated_table, bronze(spark, loads), TRANSACTIONS, [field])
    assert to_multiset(migrated_table.read()) == to_multiset(baseline_table.read())


def test_backfill_ignores_similar_documents_when_source_is_missing(spark, warehouse):
    table = warehouse.batch.silver(TRANSACTIONS)
    full_refresh(table, bronze(spark, {15: [line("a", tax_category=8)]}), TRANSACTIONS)
    unmatched_loads = {
        15: [line("a", tax_rate=8, payment_type="other column")],
        16: [line("a", tax_category=8, payment_type="other load")],
    }
    add_columns(table, bronze(spark, unmatched_loads), TRANSACTIONS, PAYMENT_FIELDS)
    assert collect_tuples(table.read(), "_id_str", "payment_type") == [("a", None)]


def test_add_columns_command_breaks_ties_like_full_rebuild(spark, warehouse):
    tied_versions = [
        line(key, coupon={"code": n, "yen": n}) for key in ("a", None) for n in range(9)
    ]
    warehouse.bronze(TRANSACTIONS).append(bronze(spark, {15: tied_versions}))
    table = update_batch_silver(warehouse, TRANSACTIONS, rebuild=False)
    columns = ["code=coupon.code:text:9", "yen=coupon.yen:int"]
    assert (
        main(["add-columns", "transactions", *columns, "--warehouse", warehouse.root])
        == 0
    )

    migrated = to_multiset(table.read().filter("code = string(yen)"))
    assert migrated == to_multiset(
        update_batch_silver(warehouse, TRANSACTIONS, rebuild=True).read()
    )


def test_time_zone_rebuild_shifts_dates_but_preserves_current_versions(
    spark, warehouse
):
    # DST ends between these updates, so their New York local times are 01:50 and then 01:10.
    versions = [
        line("a", "02-01 04:00", f"11-01 {utc_time}") for utc_time in ("05:50", "06:10")
    ]
    warehouse.bronze(TRANSACTIONS).append(bronze(spark, {15: versions}))
    assert (
        main(["rebuild-zone", "America/New_York", "--warehouse", warehouse.root]) == 0
    )

    lines_df = warehouse.read("america_new_york_silver.transactions")
    assert collect_tuples(lines_df, "updated_at", "ymd", "tokyo_ymd") == [
        (datetime(2026, 11, 1, 1, 10), "20260131", "20260201")
    ]
    sales_df = warehouse.read("america_new_york_gold.monthly_sales_summary")
    assert collect_tuples(sales_df) == [("202601", 1, 1, 100)]


def test_models_build_in_dependency_order_without_stale_inputs(warehouse, tmp_path):
    models = {"doubled": "SELECT 2 * n AS n FROM lines", "lines": "SELECT 1 AS n"}
    assert build_sql_models(warehouse, models) == ["lines", "doubled"]

    models["lines"] = "SELECT count(*) + 5 AS n FROM silver_transactions"
    for name, sql in models.items():
        (tmp_path / f"{name}.sql").write_text(sql)
    files = map(str, sorted(tmp_path.glob("*.sql")))
    assert main(["models", *files, "--warehouse", warehouse.root]) == 0
    assert collect_tuples(warehouse.read("models.doubled")) == [(10,)]

    with pytest.raises(Exception, match="TABLE_OR_VIEW_NOT_FOUND"):
        build_sql_models(warehouse, models | {"lines": "SELECT * FROM doubled"})
    with pytest.raises(ValueError, match="free names"):
        build_sql_models(warehouse, {"silver_members": "SELECT 1"})


def test_snapshot_reports_row_counts(spark, warehouse):
    exports = {
        15: [member(key) for key in "1234"],
        16: [
            member("1", updated="02-15"),
            *[member("2", "Silently renamed")] * 2,
            member("3", updated=None),
            member("01"),
            member(None),
        ],
    }
    counts = []
    for day in (15, 16, 16):
        warehouse.bronze(MEMBERS).overwrite(bronze(spark, {day: exports[day]}))
        counts.append(run_snapshot(warehouse, feb(day)))
    assert counts == [
        SnapshotCounts(4, 0, 4, 0, 0, 0, 4, 4),
        SnapshotCounts(6, 2, 1, 1, 1, 1, 6, 5),
        SnapshotCounts(6, 2, 0, 0, 3, 1, 6, 5),
    ]
