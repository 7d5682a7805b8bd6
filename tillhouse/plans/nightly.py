"""Scheduler entry points: the initial load, nightly stream and batch runs, and maintenance.

Every step commits atomically and tracks its own progress, so an interrupted nightly job can safely
be rerun.
"""

from __future__ import annotations

from dataclasses import astuple
from datetime import date, datetime
from functools import partial

from tillhouse.functions.dates import previous_day, resolve_now
from tillhouse.parallel import run_together
from tillhouse.plans.bronze import LoadResult, load_all
from tillhouse.plans.gold import refresh_marts
from tillhouse.plans.models import MODELS, SKIPPED, ModelResult, build_models
from tillhouse.plans.silver import refresh_members, update_batch_silver
from tillhouse.quality.monitoring import check_volumes
from tillhouse.schemas import MERGED_COLLECTIONS
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import BUILD_LOG, TABLES, Warehouse
from tillhouse.streaming.merge import merge_new_loads


def run_initial_load(
    warehouse: Warehouse, landing: LandingFolder, day: date, now: datetime | None = None
) -> list[LoadResult]:
    """Create the tables and process the first export through all layers of the stream path.

    If a load fails, downstream layers are built from the loads that succeeded.
    """
    warehouse.create_tables()
    loads = load_all(warehouse, landing, day, now)
    advance_stream_path(warehouse)
    warehouse.expose_tables()
    return loads


def run_stream_night(
    warehouse: Warehouse,
    landing: LandingFolder,
    day: date | None = None,
    now: datetime | None = None,
) -> list[LoadResult]:
    """Load ``day``, by default yesterday, merge new loads into Silver and refresh the marts.

    If a load fails, merges are deferred to the next nightly run, but members and marts are still
    refreshed. The volume check runs concurrently and does not block the refresh.
    """
    now = resolve_now(now)
    loads = load_all(warehouse, landing, day or previous_day(now), now)
    refresh_layers = partial(advance_stream_path, warehouse, merge=loads[-1].succeeded)
    run_together(
        warehouse.spark, [refresh_layers, partial(check_volumes, warehouse, now)]
    )
    return loads


def advance_stream_path(warehouse: Warehouse, merge: bool = True) -> list[str]:
    """Refresh Silver from Bronze, then refresh Gold; return the marts that were stale.

    If ``merge`` is false, the only Silver table refreshed is members.
    """
    tasks = [partial(refresh_members, warehouse.stream)]
    if merge:
        tasks += [
            partial(merge_new_loads, warehouse, source) for source in MERGED_COLLECTIONS
        ]
    run_together(warehouse.spark, tasks)
    return refresh_marts(warehouse.stream)


def run_batch_night(
    warehouse: Warehouse,
    landing: LandingFolder,
    day: date | None = None,
    now: datetime | None = None,
    full_refresh: bool = False,
) -> list[ModelResult]:
    """Load ``day``, by default yesterday, then build the batch path and log each model's result.

    If a load fails, all models are skipped.
    """
    now = resolve_now(now)
    day = day or previous_day(now)
    if load_all(warehouse, landing, day, now)[-1].succeeded:
        results = build_models(warehouse, now, full_refresh)
    else:
        results = [ModelResult(model, SKIPPED) for model in MODELS]
    warehouse.log(BUILD_LOG, [(day, now, *astuple(result)) for result in results])
    return results


def load_into_both_paths(
    warehouse: Warehouse, landing: LandingFolder, day: date, now: datetime | None = None
) -> list[LoadResult]:
    """Load or backfill any day and propagate the loaded data to Silver on both paths.

    No assertions run, and marts are not refreshed until the next nightly run. A late-arriving older
    export reverts the batch path to that export's stale versions and overwrites members on both
    paths.
    """
    loads = load_all(warehouse, landing, day, now)
    tasks = [
        partial(refresh_members, layers)
        for layers in (warehouse.stream, warehouse.batch)
    ]
    for source in MERGED_COLLECTIONS:
        tasks.append(partial(merge_new_loads, warehouse, source))
        tasks.append(partial(update_batch_silver, warehouse, source, rebuild=False))
    run_together(warehouse.spark, tasks)
    return loads


def compact_corrections(warehouse: Warehouse) -> list[str]:
    """Compact pending merge corrections into their monthly partitions to speed up reads.

    Run this periodically between nightly runs. Returns the names of the compacted tables.
    """
    keyed_tables = [
        name for name in TABLES if isinstance(warehouse.table(name), KeyedTable)
    ]
    return [name for name in keyed_tables if warehouse.table(name).fold()]
