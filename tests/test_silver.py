"""Tests for upserts and the jobs that maintain Silver tables."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.support import (
    to_multiset,
    bronze,
    feb,
    line,
    member,
    nightly_run_time,
    summary,
    collect_tuples,
)
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.upsert import UpsertRule, upsert
from tillhouse.operators.versions import parse_versions, select_merge_candidates
from tillhouse.plans import silver
from tillhouse.queries.catalog import QUERIES
from tillhouse.schemas import (
    BRONZE_SCHEMA,
    MEMBERS,
    MERGED_COLLECTIONS,
    SUMMARIES,
    TRANSACTIONS,
)
from tillhouse.sources.archive import Archive
from tillhouse.sources.keyed_table import MergeCounts
from tillhouse.sources.scratch import create_local_df
from tillhouse.sources.warehouse import plain_table
from tillhouse.streaming.merge import merge_change_feed, merge_new_loads
from tillhouse.streaming.runner import appended_rows

SCHEMA = "id string, updated_at bigint, value string"
TARGET_ROWS = [
    (key, 5, "old") for key in ("newer", "equal", "older", "to_null", "kept", None)
]
TARGET_ROWS += [("from_null", None, "old")]
SOURCE_ROWS = [
    ("newer", 6, None),
    ("equal", 5, "new"),
    ("older", 4, "new"),
    ("to_null", None, "new"),
]
SOURCE_ROWS += [("from_null", 6, "new"), ("added", None, "new"), (None, 6, "new")]


def run_upsert(spark, rule: UpsertRule):
    return to_multiset(
        upsert(
            create_local_df(spark, TARGET_ROWS, SCHEMA),
            create_local_df(spark, SOURCE_ROWS, SCHEMA),
            rule,
        )
    )


def test_upsert_newer_updates_only_on_strictly_greater_version(spark):
    expected = [
        *TARGET_ROWS[1:],
        ("newer", 6, None),
        ("added", None, "new"),
        (None, 6, "new"),
    ]
    assert run_upsert(spark, UpsertRule.newer("id")) == to_multiset(expected)


def test_unconditional_upsert_overwrites_matched_rows(spark):
    assert run_upsert(spark, UpsertRule("id")) == to_multiset(
        [*SOURCE_ROWS, ("kept", 5, "old"), (None, 5, "old")]
    )


def test_upsert_overwrites_only_listed_columns(spark):
    result = run_upsert(spark, UpsertRule("id", update_columns=["value"]))
    assert {
        ("newer", 5, None),
        ("from_null", None, "new"),
        ("added", None, "new"),
    } <= set(result)
    with pytest.raises(ValueError, match="valeu"):
        run_upsert(spark, UpsertRule("id", update_columns=["valeu"]))


@pytest.fixture(params=["roomy filter", "overfull filter"])
def any_size(request, monkeypatch):
    """Also simulate a very large batch, whose saturated Bloom filter matches every stored row."""
    if request.param == "overfull filter":
        monkeypatch.setattr(BloomFilter, "possible", lambda _, df: df)
        monkeypatch.setattr(BloomFilter, "impossible", lambda _, df: df.limit(0))


def compute_expected_merge(loads: dict[int, list[tuple]]) -> list[tuple]:
    stored, null_key_rows = {}, []
    for day, versions in loads.items():
        null_key_rows += [
            (key, price, feb(day)) for key, _, price in versions if key is None
        ]
        latest_by_key = {
            key: (ts, price)
            for key, ts, price in sorted(versions, key=lambda v: v[1] or "")
            if key
        }
        for key, (ts, price) in latest_by_key.items():
            if key not in stored or (ts and stored[key][0] and ts > stored[key][0]):
                stored[key] = (ts, price, feb(day))
    return [
        (key, price, day) for key, (_, price, day) in stored.items()
    ] + null_key_rows


@pytest.mark.parametrize("runs_after", [(18,), (15, 18), (15, 16, 17, 18)])
def test_stream_merge_is_independent_of_run_schedule(
    spark, warehouse, many_partitions, any_size, runs_after
):
    rng = random.Random(3)
    all_versions = [
        (key, ts)
        for key in [None, *"abcdefghijklmnop"]
        for ts in (None, "02-01", "02-02", "02-03")
    ]
    loads = {
        day: [(*v, rng.randrange(999)) for v in rng.sample(all_versions, 16)]
        for day in range(15, 19)
    }

    for day, versions in loads.items():
        documents = [
            line(key, f"0{1 + price % 3}-10", ts, price=price)
            for key, ts, price in versions
        ]
        warehouse.bronze(TRANSACTIONS).append(bronze(spark, {day: documents}))
        if day in runs_after:
            merge_new_loads(warehouse, TRANSACTIONS)

    silver_df = warehouse.stream.silver(TRANSACTIONS).read()
    assert to_multiset(silver_df, "_id_str", "unit_price", "load_date") == to_multiset(
        compute_expected_merge(loads)
    )


def test_merge_skips_write_on_empty_input_or_replay(spark, warehouse):
    bronze_df = bronze(spark, {15: [line("a"), line(None), line(None)]})
    table = warehouse.stream.silver(TRANSACTIONS)
    assert merge_new_loads(warehouse, TRANSACTIONS) == MergeCounts()
    warehouse.bronze(TRANSACTIONS).append(bronze_df)

    assert merge_new_loads(warehouse, TRANSACTIONS) == MergeCounts(inserted=3)
    assert merge_new_loads(warehouse, TRANSACTIONS) == MergeCounts()
    replayed_df = parse_versions(bronze_df, TRANSACTIONS)
    assert silver.merge_loads(table, replayed_df, "_id_str") == MergeCounts()
    assert (table.writes, table.read().count()) == (1, 3)


def test_merge_appends_and_compaction_rewrites_only_affected_partitions(
    spark, warehouse
):
    table = warehouse.batch.silver(TRANSACTIONS)
    loads = {15: [line("moves", "01-10"), line("stays", "03-10")]}
    silver.merge_incremental(table, bronze(spark, loads), TRANSACTIONS)
    initial_files = set(table.read().inputFiles())

    loads[16] = [line("moves", "04-11"), line("late", "02-01")]
    assert silver.merge_incremental(
        table, bronze(spark, loads), TRANSACTIONS
    ) == MergeCounts(1, 1)
    loads[17] = [line("moves", "02-11")]
    assert silver.merge_incremental(
        table, bronze(spark, loads), TRANSACTIONS
    ) == MergeCounts(0, 1)
    assert initial_files < set(table.read().inputFiles())
    assert (
        table.read({"202601", "202604"}).isEmpty()
        and table.read({"202602"}).count() == 2
    )

    before = to_multiset(table.read())
    assert table.fold() == {"202601", "202602", "202604"} and table.fold() == set()
    assert to_multiset(table.read()) == before and table.stored.partitions == {
        "202602",
        "202603",
    }
    assert set(table.read({"202603"}).inputFiles()) < initial_files
    assert table.high_water == nightly_run_time(17)


@pytest.mark.parametrize("collection", MERGED_COLLECTIONS, ids=lambda c: c.name)
def test_daily_load_writes_only_inserted_and_updated_rows(
    spark, warehouse, data_root, collection
):
    archive = Archive(spark, data_root / "sf0.1")
    table = warehouse.batch.silver(collection)
    for write_id, loaded_at in enumerate(archive.load_times(collection), 1):
        bronze_df = archive.bronze(collection).filter(F.col("loaded_at") <= loaded_at)
        counts = silver.merge_incremental(table, bronze_df, collection)
        files = Path(table.path, f"write={write_id}").rglob("part-*")
        rows_written = sum(pq.read_metadata(file).num_rows for file in files)
        assert rows_written == counts.inserted + counts.updated
        assert counts.updated or write_id == 1


@pytest.mark.parametrize(
    ("name", "folder"),
    [
        ("member_history_snapshot", "is_open=false"),
        ("member_history_by_columns", "is_open=false"),
    ],
)
def test_replayed_merge_updates_existing_rows(spark, data_root, name, folder):
    files = QUERIES[name](spark, str(data_root / "sf0.001")).inputFiles()
    assert any(f"write=2/{folder}" in file for file in files)


def test_updates_move_rows_across_partitions_at_any_batch_size(
    spark, warehouse, many_partitions, any_size
):
    table = warehouse.batch.silver(TRANSACTIONS)
    loads = {
        15: [
            line("moves", "01-10"),
            line("stays", "01-10"),
            line(None),
            line("dated", None),
        ]
    }
    silver.merge_incremental(table, bronze(spark, loads), TRANSACTIONS)
    loads[16] = [line("moves", "02-11"), line("dated", "02-01")]
    silver.merge_incremental(table, bronze(spark, loads), TRANSACTIONS)

    assert to_multiset(table.read(), "_id_str", "ym") == to_multiset(
        [
            ("moves", "202602"),
            ("stays", "202601"),
            (None, "202602"),
            ("dated", "202602"),
        ]
    )


def test_duplicate_null_key_rows_are_preserved_without_skew(spark, many_partitions):
    duplicates_df = bronze(
        spark, {15: [line(None)] * 800 + [line("hot")] * 800}
    ).repartition(16)
    candidates_df = select_merge_candidates(
        parse_versions(duplicates_df, TRANSACTIONS), "_id_str"
    )

    assert to_multiset(candidates_df, "_id_str", "stands_alone") == {
        (None, True): 800,
        ("hot", True): 1,
    }
    assert (
        max(to_multiset(candidates_df.select(F.spark_partition_id())).values()) <= 400
    )


def test_incremental_merge_resumes_after_full_refresh_and_from_empty_table(
    spark, warehouse
):
    table = warehouse.batch.silver(TRANSACTIONS)
    loads = {
        15: [line("a", price=1), line("b", price=1)],
        16: [line("a", updated="01-01", price=2)],
    }
    expected = to_multiset([("a", 2), ("b", 1)])

    silver.full_refresh(table, bronze(spark, {15: loads[15]}), TRANSACTIONS)
    assert silver.merge_incremental(
        table, bronze(spark, loads), TRANSACTIONS
    ) == MergeCounts(updated=1)
    assert (
        silver.merge_incremental(table, bronze(spark, loads), TRANSACTIONS)
        == MergeCounts()
    )
    assert (table.writes, to_multiset(table.read(), "_id_str", "unit_price")) == (
        2,
        expected,
    )

    silver.full_refresh(table, bronze(spark, {}), TRANSACTIONS)
    silver.merge_incremental(table, bronze(spark, loads), TRANSACTIONS)
    assert to_multiset(table.read(), "_id_str", "unit_price") == expected


def test_nightly_incremental_load_reads_only_new_bronze_files(spark, warehouse):
    bronze_table = warehouse.bronze(TRANSACTIONS)
    bronze_table.append(bronze(spark, {15: [line("a")]}))
    silver.update_batch_silver(warehouse, TRANSACTIONS, rebuild=False)
    for processed_file in Path(bronze_table.path).rglob("part-*"):
        processed_file.write_text("made unreadable by the test")

    bronze_table.append(bronze(spark, {14: [line("below the mark")], 16: [line("b")]}))
    for _ in range(2):
        table = silver.update_batch_silver(warehouse, TRANSACTIONS, rebuild=False)
    assert (table.writes, to_multiset(table.read(), "_id_str")) == (
        2,
        to_multiset([("a",), ("b",)]),
    )


def test_version_tie_breaking_is_independent_of_input_order(spark, warehouse):
    tied_versions = [line("a", price=n) for n in range(9)]
    table = warehouse.batch.silver(TRANSACTIONS)
    results = []
    for documents in (tied_versions, tied_versions[::-1]):
        silver.full_refresh(table, bronze(spark, {15: documents}), TRANSACTIONS)
        results.append(collect_tuples(table.read()))
    assert results[0] == results[1] and len(results[0]) == 1


def test_upsert_columns_updates_only_listed_columns_of_existing_row(spark, warehouse):
    table = warehouse.batch.silver(SUMMARIES)
    initial_load = {15: [summary(1, "01-10", visit_count=1)]}
    updates = {
        day: [summary(2, "02-10", _id="1-2026-01-10", visit_count=day)]
        for day in (16, 17)
    }
    for loads in (initial_load, updates):
        silver.upsert_columns(
            table, bronze(spark, loads), SUMMARIES, "_id", ["visit_count"]
        )
    assert collect_tuples(table.read(), "member_id", "ym", "visit_count") == [
        (1, "202601", 17)
    ]


def test_change_feed_ignores_deletes_and_is_applied_exactly_once(
    spark, warehouse, with_stops
):
    feed = warehouse.declare(
        "bronze.feed", plain_table(f"{BRONZE_SCHEMA}, change_action string")
    )
    warehouse.bronze(TRANSACTIONS).append(
        bronze(spark, {15: [line("purged"), line("fixed"), line(None)]})
    )
    merge_new_loads(warehouse, TRANSACTIONS)
    changes = {
        "DELETE": [line("purged")],
        "INSERT": [line("fixed", updated="02-15", price=5), line(None)],
    }
    for action, documents in changes.items():
        feed.append(
            bronze(spark, {15: documents}).withColumn("change_action", F.lit(action))
        )

    assert (
        with_stops(
            lambda: merge_change_feed(warehouse, TRANSACTIONS, appended_rows(feed))
        )
        == 1
    )
    assert to_multiset(
        warehouse.stream.silver(TRANSACTIONS).read(), "_id_str", "unit_price"
    ) == to_multiset([("purged", 100), ("fixed", 5), (None, 100), (None, 100)])


def test_validation_rejects_only_tables_with_invalid_current_values(spark, warehouse):
    layers = warehouse.batch
    valid_sources = {"members": bronze(spark, {15: [member("1")]})}
    assert silver.validate_and_publish(layers, valid_sources).refused == []
    sources = {
        "members": bronze(spark, {16: [member("2", gender="not answered")]}),
        "transactions": bronze(spark, {15: [line("a", quantity="x")], 16: [line("a")]}),
    }
    result = silver.validate_and_publish(layers, sources)

    assert result.refused == ["members"]
    assert collect_tuples(result.faults) == [("members", "gender", "too_long", 1)]
    assert collect_tuples(layers.silver(MEMBERS).read(), "member_id") == [("1",)]
    assert collect_tuples(layers.silver(TRANSACTIONS).read(), "quantity") == [(1,)]
