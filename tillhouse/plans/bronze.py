"""Load export files into Bronze atomically and log every attempt."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from concurrent.futures import Future
from dataclasses import dataclass, replace
from datetime import date, datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import from_micros, resolve_now
from tillhouse.functions.fields import is_json_value
from tillhouse.parallel import run_together, side_by_side
from tillhouse.schemas import COLLECTIONS, MEMBERS
from tillhouse.sources.landing import LandingFolder, export_path
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import LOAD_LOG, MEMBER_EXPORTS, Warehouse

FULL = "FULL"
DAILY = "DAILY"


class LoadRejectedError(Exception):
    """The export file is missing or has a malformed line."""


@dataclass(frozen=True)
class LoadRequest:
    """Parameters for loading one export. Manual requests may omit any of the first three values."""

    collection_name: str | None
    load_type: str | None
    day: date | None
    now: datetime
    call_id: int | None = None


@dataclass(frozen=True)
class LoadResult:
    """The outcome of a load: rows written, the table's resulting row count, and any failure."""

    request: LoadRequest
    rows_loaded: int = 0
    table_rows: int | None = None
    failure: Exception | None = None

    @property
    def succeeded(self) -> bool:
        return self.failure is None

    @property
    def status(self) -> str:
        return "SUCCESS" if self.succeeded else "FAILED"

    @property
    def error(self) -> str | None:
        """The failure reason. Spark error messages are omitted as they may contain source data."""
        if isinstance(self.failure, LoadRejectedError):
            return str(self.failure)
        return None if self.succeeded else type(self.failure).__name__

    @property
    def message(self) -> str | None:
        """The confirmation message for the operator; None if the load failed or has no type."""
        request = self.request
        if not self.succeeded or request.load_type is None:
            return None
        return f"OK: {request.collection_name} ({request.load_type}) for {request.day}"

    def log_entry(self) -> tuple:
        """Return this result as a load log row."""
        request = self.request
        attempt = (
            request.collection_name,
            request.load_type,
            request.day,
            self.status,
            request.now,
        )
        row_counts = (self.rows_loaded, self.table_rows)
        return (*attempt, *row_counts, self.error, request.call_id, self.message)


def load_collection(
    warehouse: Warehouse,
    landing: LandingFolder,
    collection_name: str | None,
    load_type: str | None,
    day: date | None,
    target: Table | None = None,
    now: datetime | None = None,
) -> LoadResult:
    """Load a collection's export for ``day`` into ``target``, by default its Bronze table.

    ``FULL`` overwrites the table. Any other load type appends, unless that day's partition already
    exists, which makes retries idempotent. A missing file or a malformed line fails the load and
    leaves the table unchanged. Any other error is also logged as a failure, and then re-raised.
    """
    request = LoadRequest(collection_name, load_type, day, resolve_now(now))
    table = target or _get_default_table(warehouse, collection_name)
    result = _finalize_load(warehouse, _attempt_load(landing, request, table), table)
    _log_results_and_raise(warehouse, [result])
    return result


def load_all(
    warehouse: Warehouse, landing: LandingFolder, day: date, now: datetime | None = None
) -> list[LoadResult]:
    """Run a full load of a day's members, then append its transactions and summaries.

    Loading stops at the first failure, so the last result indicates whether the day is complete.
    Files are read concurrently, but each load commits only after the preceding ones have succeeded.
    """
    now = resolve_now(now)
    futures: list[Future[LoadResult]] = []
    results = []
    with side_by_side(warehouse.spark) as submit:
        for name, collection in COLLECTIONS.items():
            request = LoadRequest(
                name, FULL if collection.full_export else DAILY, day, now
            )
            may_publish = partial(_all_succeed, tuple(futures))
            table = warehouse.bronze(collection)
            futures.append(
                submit(partial(_attempt_load, landing, request, table, may_publish))
            )
        for future, collection in zip(futures, COLLECTIONS.values(), strict=True):
            results.append(
                _finalize_load(warehouse, future.result(), warehouse.bronze(collection))
            )
            if not results[-1].succeeded:
                break
    _log_results_and_raise(warehouse, results)
    return results


def process_load_requests(
    warehouse: Warehouse, landing: LandingFolder, requests_df: DataFrame
) -> None:
    """Process manual load requests, in submission order for each table."""
    queues: dict[Table | None, list[LoadRequest]] = {}
    with_micros_df = requests_df.withColumn("called_at", F.unix_micros("called_at"))
    for row in sorted(
        with_micros_df.collect(), key=lambda row: (row.called_at, row.call_id)
    ):
        name = row.collection_name
        now = from_micros(row.called_at)
        request = LoadRequest(name, row.load_type, row.load_date, now, row.call_id)
        queues.setdefault(_get_default_table(warehouse, name), []).append(request)

    def process_queue(table: Table | None) -> list[LoadResult]:
        attempts = (_attempt_load(landing, request, table) for request in queues[table])
        return [_finalize_load(warehouse, attempt, table) for attempt in attempts]

    table_results = run_together(
        warehouse.spark, [partial(process_queue, table) for table in queues]
    )
    _log_results_and_raise(warehouse, list(chain(*table_results)))


def add_load_metadata(lines_df: DataFrame, day: date, now: datetime) -> DataFrame:
    """Build Bronze rows from raw export lines, adding the requested date and the load timestamp."""
    return lines_df.select(
        F.col("line_text").alias("raw_data"),
        F.lit(day).alias("load_date"),
        F.lit(now).alias("loaded_at"),
    )


def count_bronze_rows(table: Table) -> int:
    """Return the row count cached by the last load, or recount if other writes have made it stale."""
    if table.marks.get("counted_writes", 0) == table.writes:
        return table.marks.get("rows", 0)
    return table.read().count()


def _get_default_table(
    warehouse: Warehouse, collection_name: str | None
) -> Table | None:
    collection = COLLECTIONS.get(collection_name)
    return collection and warehouse.bronze(collection)


def _all_succeed(attempts: Sequence[Future[LoadResult]]) -> bool:
    return all(attempt.result().succeeded for attempt in attempts)


def _log_results_and_raise(warehouse: Warehouse, results: Sequence[LoadResult]) -> None:
    """Append results to the load log, then raise any failure other than ``LoadRejectedError``."""
    warehouse.log(LOAD_LOG, [result.log_entry() for result in results])
    for result in results:
        if not result.succeeded and not isinstance(result.failure, LoadRejectedError):
            raise result.failure


def _attempt_load(
    landing: LandingFolder,
    request: LoadRequest,
    target: Table | None,
    may_publish: Callable[[], bool] = lambda: True,
) -> LoadResult:
    try:
        return LoadResult(request, _copy_export(landing, request, target, may_publish))
    except Exception as exc:
        return LoadResult(request, failure=exc)


def _finalize_load(
    warehouse: Warehouse, result: LoadResult, table: Table | None
) -> LoadResult:
    """Archive any new member export and add the table's row count to the result."""
    if result.succeeded and table is warehouse.bronze(MEMBERS):
        archive = warehouse.table(MEMBER_EXPORTS)
        day = result.request.day.isoformat()
        now = result.request.now.isoformat()
        archived_timestamps = archive.marks.get(day, [])
        if not archived_timestamps or (
            result.rows_loaded and now not in archived_timestamps
        ):
            archive.append(table.read({day}), marks={day: [*archived_timestamps, now]})
    return replace(result, table_rows=table and count_bronze_rows(table))


def _copy_export(
    landing: LandingFolder,
    request: LoadRequest,
    target: Table | None,
    may_publish: Callable[[], bool],
) -> int:
    """Validate and write the file in a single pass; return the number of rows committed."""
    name = request.collection_name
    day = request.day
    is_full_load = request.load_type == FULL
    if name not in COLLECTIONS or not day or not landing.has_export(name, day):
        raise LoadRejectedError(f"there is no export of {name} for {day}")
    if not is_full_load and day.isoformat() in target.partitions:
        return 0

    metrics = Observation()
    bronze_df = add_load_metadata(
        landing.read_export(name, day), day, request.now
    ).observe(
        metrics,
        F.count("*").alias("lines"),
        F.count_if(~is_json_value("raw_data")).alias("malformed"),
    )
    existing_count = 0 if is_full_load else count_bronze_rows(target)
    committed = (target.overwrite if is_full_load else target.append)(
        bronze_df,
        marks=lambda: {
            "rows": existing_count + metrics.get["lines"],
            "counted_writes": target.writes + 1,
        },
        audit=lambda: not metrics.get["malformed"] and may_publish(),
    )
    if malformed_count := metrics.get["malformed"]:
        raise LoadRejectedError(
            f"{export_path(name, day)} has {malformed_count} malformed lines"
        )
    return metrics.get["lines"] if committed else 0
