"""Tests for persisted SCD Type 2 member history."""

from datetime import datetime

import pytest

from tests.support import to_multiset, bronze, member, nightly_run_time
from tillhouse.operators.history import select_versions
from tillhouse.plans.snapshots import snapshot_member_columns, snapshot_members

MEMBER_EXPORTS = {
    15: [member("1"), member("2", "Ren"), member("3", "Sora"), member(None)],
    16: [
        member("1", rank="GOLD", updated="02-15"),
        member("2", "Renn"),
        member("4", updated=None),
    ],
    17: [member("1", updated="02-13"), member("2", None), member("2", None)],
}


@pytest.fixture(params=[[[15, 16, 17]], [[15], [16, 17]], [[15], [16], [17]]], ids=str)
def deliveries(spark, request):
    return [
        bronze(spark, {day: MEMBER_EXPORTS[day] for day in days})
        for days in request.param
    ]


def test_snapshot_detects_changes_by_timestamp(spark, warehouse, deliveries):
    for batch_df in deliveries:
        history = snapshot_members(warehouse, batch_df)
    started_at = datetime(2026, 2, 14, 9)
    changed_at = datetime(2026, 2, 15, 9)

    assert to_multiset(
        history.read(), "member_id", "member_name", "valid_from", "valid_to"
    ) == to_multiset(
        [
            ("1", "Aoi", started_at, changed_at),
            ("1", "Aoi", changed_at, None),
            ("2", "Ren", started_at, None),
            ("3", "Sora", started_at, None),
        ]
    )
    assert len(to_multiset(history.read(), "scd_id")) == 4
    assert select_versions(history.read(), "member_id", "1").count() == 2
    assert select_versions(history.read(), "member_id", open_only=True).count() == 3

    writes_before = history.writes
    assert (
        snapshot_members(warehouse, bronze(spark, MEMBER_EXPORTS)).writes
        == writes_before
    )


def test_snapshot_detects_changes_in_tracked_columns(spark, warehouse, deliveries):
    tracked_columns = ["member_name", "member_rank"]
    for batch_df in deliveries:
        history = snapshot_member_columns(warehouse, batch_df, tracked_columns)

    assert to_multiset(history.read().drop("is_open")) == to_multiset(
        [
            ("1", "Aoi", "REGULAR", nightly_run_time(15), nightly_run_time(16)),
            ("1", "Aoi", "GOLD", nightly_run_time(16), nightly_run_time(17)),
            ("1", "Aoi", "REGULAR", nightly_run_time(17), None),
            ("2", "Ren", "REGULAR", nightly_run_time(15), nightly_run_time(16)),
            ("2", "Renn", "REGULAR", nightly_run_time(16), nightly_run_time(17)),
            ("2", None, "REGULAR", nightly_run_time(17), None),
            ("3", "Sora", "REGULAR", nightly_run_time(15), None),
            ("4", "Aoi", "REGULAR", nightly_run_time(16), None),
        ]
    )
    writes_before = history.writes
    assert (
        snapshot_member_columns(
            warehouse, bronze(spark, MEMBER_EXPORTS), tracked_columns
        ).writes
        == writes_before
    )
