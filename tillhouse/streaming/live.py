"""Run all live jobs against a warehouse's Bronze tables."""

from __future__ import annotations

from functools import partial

from tillhouse.parallel import run_together
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import MEMBER_EXPORTS, Warehouse
from tillhouse.streaming.distinct_versions import collect_line_versions
from tillhouse.streaming.hourly_sales import track_hourly_sales
from tillhouse.streaming.rank_changes import track_rank_changes
from tillhouse.streaming.runner import appended_rows
from tillhouse.streaming.trips import track_trips
from tillhouse.streaming.unknown_cards import track_unknown_cards


def update_live_tables(warehouse: Warehouse) -> list[Table | KeyedTable]:
    """Update every ``live`` table. Each job maintains its own checkpoint."""
    transactions_table = warehouse.bronze(TRANSACTIONS)
    members_table = warehouse.table(MEMBER_EXPORTS)
    jobs = [
        partial(collect_line_versions, warehouse, appended_rows(transactions_table)),
        partial(track_hourly_sales, warehouse, appended_rows(transactions_table)),
        partial(track_trips, warehouse, appended_rows(transactions_table)),
        partial(
            track_unknown_cards,
            warehouse,
            appended_rows(transactions_table),
            members_table.read(),
        ),
        partial(track_rank_changes, warehouse, appended_rows(members_table)),
    ]
    return run_together(warehouse.spark, jobs)
