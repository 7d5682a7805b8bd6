"""Tests that streaming results are independent of batch boundaries and restarts."""

import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    to_multiset,
    bronze,
    connect_duckdb,
    line,
    member,
    collect_tuples,
)
from tillhouse.queries.cross_check import statement
from tillhouse.schemas import MEMBERS, TRANSACTIONS
from tillhouse.sources.archive import Archive
from tillhouse.streaming.distinct_versions import collect_line_versions
from tillhouse.streaming.hourly_sales import track_hourly_sales
from tillhouse.streaming.rank_changes import track_rank_changes
from tillhouse.streaming.runner import appended_rows
from tillhouse.streaming.trips import track_trips
from tillhouse.streaming.unknown_cards import track_unknown_cards


@pytest.fixture
def archive(spark, awkward_archive) -> Archive:
    return Archive(spark, awkward_archive)


@pytest.fixture
def shuffled_lines(archive):
    """Split lines into three random batches across loads and keys, so versions arrive out of order."""
    return archive.bronze(TRANSACTIONS).randomSplit([1.0, 1.0, 1.0], seed=5)


@pytest.fixture
def check(warehouse, archive, with_stops):
    def run_and_compare(job, collection, batches, query: str, *job_args) -> None:
        source = warehouse.bronze(collection)
        for batch_df in batches:
            source.append(batch_df)
            assert with_stops(lambda: job(warehouse, appended_rows(source), *job_args))
        result_df = (
            job(warehouse, appended_rows(source), *job_args)
            .read()
            .drop("ym", "trip_id")
        )
        expected = connect_duckdb(archive.folder).sql(statement(query)).to_arrow_table()
        assert_same_rows(collect_tuples(result_df), collect_tuples(expected))

    return run_and_compare


def test_distinct_versions(check, shuffled_lines):
    check(
        collect_line_versions, TRANSACTIONS, shuffled_lines, "stream_distinct_versions"
    )


def test_hourly_sales(check, shuffled_lines):
    check(track_hourly_sales, TRANSACTIONS, shuffled_lines, "stream_store_hourly_sales")


def test_trips(check, shuffled_lines):
    check(track_trips, TRANSACTIONS, shuffled_lines, "stream_card_trips")


def test_rank_changes(check, archive):
    exports_df = archive.bronze(MEMBERS)
    loads = archive.load_times(MEMBERS)
    batches = [
        exports_df.filter(F.col("loaded_at").isin(times))
        for times in (loads[:1], loads[1:3], loads[3:])
    ]
    check(track_rank_changes, MEMBERS, batches, "stream_member_rank_changes")


def test_late_receipt_merges_two_trips_across_month_boundary(spark, warehouse):
    source = warehouse.bronze(TRANSACTIONS)
    batches = {
        15: ["01-31 14:40", "01-31 15:40", "01-31 16:10:01"],
        16: ["01-31 15:10"],
    }
    trip_sizes = []
    for day, times in batches.items():
        source.append(
            bronze(spark, {day: [line(ts, ts, transaction_id=1) for ts in times]})
        )
        trips_df = (
            track_trips(warehouse, appended_rows(source)).read().orderBy("trip_start")
        )
        trip_sizes.append(
            [checkouts for (checkouts,) in collect_tuples(trips_df, "checkouts")]
        )
    assert trip_sizes == [[1, 1, 1], [3, 1]]


def test_very_late_receipt_rewrites_only_adjacent_trips_for_same_card(spark, warehouse):
    source = warehouse.bronze(TRANSACTIONS)
    history = [
        (card, f"{month:02}-10 03:00")
        for card in ("C1", "C2")
        for month in range(1, 13)
    ]
    for day, checkouts in {
        15: [*history, ("C1", "01-10 05:00")],
        16: [("C1", "01-10 02:30")],
    }.items():
        lines = [
            line(card + ts, ts, card=card, transaction_id=1) for card, ts in checkouts
        ]
        source.append(bronze(spark, {day: lines}))
        trips = track_trips(warehouse, appended_rows(source))

    written_df = trips.stored.read(after=1).withColumn("minute", F.minute("trip_start"))
    assert to_multiset(written_df, "card_number", "minute", "checkouts") == to_multiset(
        [("C1", 30, 2), ("C1", 0, 0)]
    )
    assert to_multiset(trips.read(), "checkouts") == {(1,): 24, (2,): 1}
    assert trips.fold() == {"202601"} and to_multiset(trips.read(), "checkouts") == {
        (1,): 24,
        (2,): 1,
    }


def test_hourly_sales_rewrites_only_affected_partitions(spark, warehouse):
    source = warehouse.bronze(TRANSACTIONS)
    loads = {
        15: [line("moves", "01-10"), line("stays", "03-10")],
        16: [line("moves", price=7)],
    }
    for day, lines in loads.items():
        source.append(bronze(spark, {day: lines}))
        sales = track_hourly_sales(warehouse, appended_rows(source))

    assert sorted(sales.folders) == [(1, "202603"), (2, "202602")]
    assert to_multiset(sales.read(), "line_count", "sales") == to_multiset(
        [(1, 100), (1, 7)]
    )


def test_unknown_card_is_resolved_once_assigned_to_member(spark, warehouse):
    source = warehouse.bronze(TRANSACTIONS)
    exports = {}
    unknown_cards = []
    for day, member_card in ((15, "old"), (16, "new")):
        exports[day] = [member("1", card_number=member_card)]
        source.append(
            bronze(spark, {day: [line("a", card="new" if day == 15 else "old")]})
        )
        cards = track_unknown_cards(
            warehouse, appended_rows(source), bronze(spark, exports)
        )
        unknown_cards.append(
            collect_tuples(cards.read(), "card_number", "formerly_listed")
        )
    assert unknown_cards == [[("new", False)], [("old", True)]]
