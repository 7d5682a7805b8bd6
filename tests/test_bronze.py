"""Tests for the landing folder and Bronze loads. The truncated lines are synthetic."""

import time
from pathlib import Path

import pytest

from tests.support import (
    to_multiset,
    run_reference_query,
    feb,
    write_landing_files,
    line,
    member,
    nightly_run_time,
    summary,
    collect_tuples,
    write_archive,
    write_gzip,
)
from tillhouse.analytics.marts import MEMBER_PURCHASES
from tillhouse.parallel import side_by_side
from tillhouse.plans.bronze import load_all, load_collection
from tillhouse.plans.models import build_models
from tillhouse.plans.nightly import advance_stream_path
from tillhouse.plans.silver import MEMBERS_VIEW, register_members_view, refresh_members
from tillhouse.quality.monitoring import check_volumes
from tillhouse.queries.loading import landing_file_inventory
from tillhouse.queries.members import member_history_snapshot
from tillhouse.schemas import BRONZE_SCHEMA, MEMBERS, SUMMARIES, TRANSACTIONS
from tillhouse.sources.archive import Archive
from tillhouse.sources.landing import LandingFolder, export_path
from tillhouse.sources.warehouse import (
    LOAD_LOG,
    MEMBER_EXPORTS,
    QUALITY_LOG,
    QUARANTINE,
    plain_table,
)
from tillhouse.streaming.ingest import count_ingested_rows, ingest_landing

TRUNCATED_JSON = '{"_id": "cut'


@pytest.fixture
def folder(tmp_path):
    return tmp_path / "landing zone"


@pytest.fixture
def landing(spark, folder) -> LandingFolder:
    write_landing_files(
        folder,
        15,
        members=[member("1"), "", member("2")],
        transactions=[line("a", unknown_field=1), " \t", "[1, 2]"],
        daily_member_summary=[summary(1, "02-10")],
    )
    write_landing_files(
        folder,
        16,
        members=[member("3")],
        transactions=[line("b"), TRUNCATED_JSON],
        daily_member_summary=[],
    )
    return LandingFolder(spark, str(folder))


def test_load_stores_raw_lines_unchanged(warehouse, landing):
    load_all(warehouse, landing, feb(15), nightly_run_time(15))
    expected = [
        (text, feb(15), nightly_run_time(15))
        for text in (line("a", unknown_field=1), "[1, 2]")
    ]
    assert to_multiset(warehouse.bronze(TRANSACTIONS).read()) == to_multiset(expected)


def test_reloading_a_day_is_idempotent(warehouse, landing):
    load_all(warehouse, landing, feb(15))
    reload_results = load_all(warehouse, landing, feb(15))
    assert [(r.status, r.rows_loaded, r.table_rows) for r in reload_results] == [
        ("SUCCESS", 2, 2),
        ("SUCCESS", 0, 2),
        ("SUCCESS", 0, 1),
    ]


def test_malformed_line_fails_load_and_skips_remaining_collections(warehouse, landing):
    load_all(warehouse, landing, feb(16), nightly_run_time(16))
    assert to_multiset(
        warehouse.read(LOAD_LOG), "collection_name", "status", "table_rows"
    ) == to_multiset([("members", "SUCCESS", 1), ("transactions", "FAILED", 0)])
    assert (
        warehouse.bronze(TRANSACTIONS).writes == warehouse.bronze(SUMMARIES).writes == 0
    )


def test_failed_full_load_preserves_existing_rows(warehouse, landing):
    results = [
        load_collection(warehouse, landing, "transactions", "FULL", feb(d))
        for d in (15, 16, 17)
    ]
    assert [(r.message, r.table_rows) for r in results] == [
        ("OK: transactions (FULL) for 2026-02-15", 2),
        (None, 2),
        (None, 2),
    ]


def test_unreadable_file_logs_failure_and_raises(warehouse, landing, folder):
    (folder / export_path("members", feb(15))).write_text("not gzip")
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        load_all(warehouse, landing, feb(15))
    assert collect_tuples(warehouse.read(LOAD_LOG), "status") == [("FAILED",)]


def test_files_after_a_failure_are_not_loaded_or_logged(warehouse, landing, folder):
    write_landing_files(folder, 15, members=[TRUNCATED_JSON])
    (folder / export_path("daily_member_summary", feb(15))).write_text("not gzip")

    assert [result.status for result in load_all(warehouse, landing, feb(15))] == [
        "FAILED"
    ]
    assert collect_tuples(warehouse.read(LOAD_LOG), "collection_name") == [("members",)]
    assert warehouse.bronze(TRANSACTIONS).writes == 0


def test_loads_multipart_export_into_custom_target(warehouse, landing, folder):
    for n in range(3):
        write_gzip(
            folder / export_path("members", feb(17)) / f"part-{n}.gz", [member(str(n))]
        )
    target = warehouse.declare("bronze.trial", plain_table(BRONZE_SCHEMA, "load_date"))

    assert (
        load_collection(
            warehouse, landing, "members", "DAILY", feb(17), target
        ).table_rows
        == 3
    )
    assert warehouse.bronze(MEMBERS).writes == 0


def test_members_view_and_silver_reflect_latest_load(spark, warehouse, landing):
    register_members_view(warehouse)
    for day, expected in ((15, [("1",), ("2",)]), (16, [("3",)])):
        load_collection(warehouse, landing, "members", "FULL", feb(day))
        assert to_multiset(spark.table(MEMBERS_VIEW), "member_id") == to_multiset(
            expected
        )
        assert refresh_members(warehouse.stream) and not refresh_members(
            warehouse.stream
        )
        assert to_multiset(
            warehouse.stream.silver(MEMBERS).read(), "member_id"
        ) == to_multiset(expected)


def test_inventory_filters_by_day(landing):
    assert landing.days() == [feb(15), feb(16)]
    assert landing.inventory(feb(1)).count() == 0
    assert to_multiset(
        landing.inventory(feb(16)), "collection_name", "line_count"
    ) == to_multiset([("members", 1), ("transactions", 2), ("daily_member_summary", 0)])


def test_inventory_counts_lines_in_hidden_non_export_files(landing, folder):
    (folder / "_manifest.txt").write_text("one\ntwo\n")
    (folder / "ym=202602/.hidden").write_text("one\n\nthree")
    (folder / "transactions.json.gz._COPYING_").write_text("one")
    write_gzip(folder / "_old.gz", "1234")
    assert dict(
        collect_tuples(
            landing.inventory().filter("NOT is_export"), "file_path", "line_count"
        )
    ) == {
        "_manifest.txt": 2,
        "ym=202602/.hidden": 3,
        "transactions.json.gz._COPYING_": 1,
        "_old.gz": 4,
    }


def test_member_exports_are_stored_once_and_do_not_depend_on_replaced_files(
    spark, warehouse, landing
):
    for day in (15, 15, 16):
        load_collection(
            warehouse, landing, "members", "FULL", feb(day), now=nightly_run_time(day)
        )
    assert warehouse.bronze(MEMBERS).discard_replaced() == []

    assert to_multiset(warehouse.read(MEMBER_EXPORTS), "load_date") == {
        (feb(15),): 2,
        (feb(16),): 1,
    }
    assert member_history_snapshot(spark, warehouse.root).count() == 3


def test_nightly_row_counts_do_not_scan_existing_bronze_files(
    warehouse, landing, folder
):
    load_all(warehouse, landing, feb(15), nightly_run_time(15))
    for data_file in Path(warehouse.bronze(TRANSACTIONS).path).rglob("part-*"):
        data_file.write_text("made unreadable by the test")
    write_landing_files(folder, 16, transactions=[line("b")])

    assert (
        load_all(warehouse, landing, feb(16), nightly_run_time(16))[1].table_rows == 3
    )
    check_volumes(warehouse)
    assert to_multiset(warehouse.read(QUALITY_LOG), "row_count") == to_multiset(
        [(1,), (3,), (1,)]
    )


def test_stream_and_batch_use_only_latest_member_export_after_ingestion(
    spark, warehouse, folder
):
    for day in (15, 16, 17):
        write_landing_files(folder, day, members=[member("1", updated=f"02-{day}")])
    write_landing_files(folder, 15, daily_member_summary=[summary(1, "02-10")])
    ingest_landing(warehouse, LandingFolder(spark, str(folder)))
    advance_stream_path(warehouse)
    build_models(warehouse)

    for path in (warehouse.stream, warehouse.batch):
        assert collect_tuples(path.gold(MEMBER_PURCHASES).read(), "total_days") == [
            (1,)
        ]
    load_times = collect_tuples(warehouse.read(MEMBER_EXPORTS), "loaded_at")
    assert sorted(load_times) == [(nightly_run_time(day),) for day in (15, 16, 17)]


def test_restored_landing_inventory_matches_archived_files_and_line_counts(
    spark, awkward_archive
):
    expected = run_reference_query(
        awkward_archive,
        """SELECT l.file_path, load_date IS NOT NULL, collection_name, load_date, count(*)
           FROM landing_lines l LEFT JOIN export_lines USING (line_id) GROUP BY ALL""",
    )
    inventory_df = landing_file_inventory(spark, awkward_archive).filter(
        "size_bytes > 0"
    )
    assert to_multiset(inventory_df.drop("size_bytes")) == to_multiset(expected)


def test_restore_landing_rejects_path_traversal(spark, tmp_path):
    archive_path = write_archive(
        tmp_path, landing_lines=[(1, "../outside.txt", "text")]
    )
    with pytest.raises(ValueError, match="outside.txt"):
        Archive(spark, archive_path).restore_landing()


def test_streaming_ingestion_recovers_from_interruptions(
    warehouse, landing, folder, with_stops
):
    write_gzip(folder / "ym=202603/ymd=20260216/members.json.gz", [member("stray")])
    (folder / "ym=202602/ymd=20260216/copy of 12:30.gz").write_text("not gzip")
    assert (
        with_stops(lambda: ingest_landing(warehouse, landing, max_files_per_batch=4))
        == 5
    )
    write_landing_files(folder, 14, members=[member("late")])
    ingest_landing(warehouse, landing)

    assert to_multiset(count_ingested_rows(warehouse)) == to_multiset(
        [
            ("members", feb(14), 1, 0),
            ("members", feb(15), 2, 0),
            ("members", feb(16), 1, 0),
            ("transactions", feb(15), 2, 0),
            ("transactions", feb(16), 1, 1),
            ("daily_member_summary", feb(15), 1, 0),
        ]
    )
    quarantined = collect_tuples(warehouse.read(QUARANTINE), "file_path", "line_text")
    assert quarantined == [(export_path("transactions", feb(16)), TRUNCATED_JSON)]


def test_running_stream_ingests_new_files(spark, warehouse, landing, folder, tmp_path):
    write_landing_files(tmp_path / "upload", 17, members=[member("late")])
    late_partition = export_path("members", feb(17)).removesuffix("/members.json.gz")

    with side_by_side(spark) as submit:
        future = submit(lambda: ingest_landing(warehouse, landing, every="1 second"))
        while not spark.streams.active and not future.done():
            time.sleep(0.1)
        [query] = spark.streams.active
        try:
            query.processAllAvailable()
            (tmp_path / "upload" / late_partition).rename(folder / late_partition)
            query.processAllAvailable()
            query.processAllAvailable()
        finally:
            query.stop()

    future.result()
    assert warehouse.bronze(MEMBERS).read().count() == 4
