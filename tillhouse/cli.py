"""Command-line interface. A command exits with 1 if a load, an assertion or a check fails."""

from __future__ import annotations

import argparse
from collections.abc import Callable, Sequence
from datetime import date, datetime
from inspect import signature
from pathlib import Path

from pyspark.sql import DataFrame

from tillhouse.analytics.marts import MARTS
from tillhouse.functions.dates import previous_day, resolve_now
from tillhouse.operators.history import select_versions
from tillhouse.plans import bronze, models, nightly
from tillhouse.plans.erasure import erase_members
from tillhouse.plans.migration import add_columns
from tillhouse.plans.silver import validate_and_publish
from tillhouse.plans.snapshots import run_snapshot
from tillhouse.plans.sql_models import build_sql_models, prepare_sql_session
from tillhouse.plans.zones import count_period_shifts, rebuild_in_time_zone
from tillhouse.quality.assertions import ERROR, assertion_results_to_df, overall_status
from tillhouse.quality.monitoring import check_freshness, count_rows_by_layer
from tillhouse.quality.reconcile import SilverPaths, diff_marts
from tillhouse.quality.suite import SUITE, check_tables
from tillhouse.queries.catalog import QUERIES
from tillhouse.schemas import COLLECTIONS, MEMBERS, MERGED_COLLECTIONS, Field, FieldType
from tillhouse.session import build_session
from tillhouse.sources.archive import is_warehouse
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.warehouse import MEMBER_HISTORY, MODELS_LAYER, Warehouse
from tillhouse.streaming.ingest import count_ingested_rows, ingest_landing
from tillhouse.streaming.live import update_live_tables

Arguments = argparse.Namespace


def zoned_time(text: str) -> datetime:
    """Parse an ISO timestamp, which must include a time zone."""
    return resolve_now(datetime.fromisoformat(text))


def new_column(text: str) -> Field:
    """Parse a column spec: ``NAME:KIND``, or in full ``NAME=FIELD.INNER:KIND:MAX_LENGTH``."""
    name_spec, kind, *length_args = text.split(":")
    name, _, exported_as = name_spec.partition("=")
    if kind.upper() not in FieldType.__members__:
        raise ValueError(f"there is no kind {kind}")
    return Field(
        name,
        FieldType[kind.upper()],
        *map(int, length_args),
        exported_as=exported_as or None,
    )


_OPTIONS: dict[str, dict] = {
    "--warehouse": dict(required=True, help="the warehouse's root folder"),
    "--landing": dict(required=True, help="the folder in which exports land"),
    "--day": dict(type=date.fromisoformat, help="a business day, as YYYY-MM-DD"),
    "--now": dict(type=zoned_time, help="a time with a zone, in place of the clock"),
    "--collection": dict(required=True, choices=list(COLLECTIONS)),
    "--load-type": dict(
        default=bronze.DAILY, help="FULL replaces; anything else appends"
    ),
    "--target": dict(choices=[f"bronze.{name}" for name in COLLECTIONS]),
    "--full-refresh": dict(
        action="store_true", help="rebuild Silver from all of Bronze"
    ),
    "--path": dict(choices=["stream", "batch"], default="stream"),
    "--table": dict(action="append", choices=list(SUITE), help="check only this table"),
    "--member": dict(help="a member id"),
    "--open-only": dict(action="store_true", help="leave out the closed versions"),
    "--store": dict(
        metavar="NAME", help="keep the result in the warehouse as the model NAME"
    ),
    "--rows": dict(type=int, default=50, help="how many rows to print"),
    "--data": dict(required=True, help="a warehouse's root folder, or an archive"),
    "--every": dict(
        help="keep running, and look for new files at an interval such as '1 minute'"
    ),
    "--output": dict(
        help="write the result to this new Parquet folder instead of printing it"
    ),
    "mart": dict(choices=list(MARTS)),
    "name": dict(choices=list(QUERIES), metavar="QUERY"),
    "members": dict(
        nargs="*", metavar="MEMBER_ID", help="by default, the closed accounts"
    ),
    "table": dict(choices=[collection.name for collection in MERGED_COLLECTIONS]),
    "columns": dict(
        nargs="+", type=new_column, help="such as coupon_code=coupon.code:text:1000"
    ),
    "zone": dict(help="a time zone such as America/New_York"),
    "files": dict(nargs="+", type=Path, metavar="NAME.sql"),
    "statement": dict(help="SQL over tables such as silver_transactions"),
}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    if args.run is not _cmd_list_queries:
        args.spark = build_session()
    if "warehouse" in args:
        args.warehouse = Warehouse(args.spark, args.warehouse)
    if "landing" in args:
        args.landing = LandingFolder(args.spark, args.landing)
    return 0 if args.run(args) else 1


def _cmd_initial_load(args: Arguments) -> bool:
    """Create the tables and load the initial export, by default the earliest, into all layers."""
    day = args.day or min(args.landing.days(), default=previous_day(args.now))
    results = nightly.run_initial_load(args.warehouse, args.landing, day, args.now)
    _show(count_rows_by_layer(args.warehouse))
    return _report_loads(results)


def _cmd_load_day(args: Arguments) -> bool:
    """Load a day's three exports into Bronze, by default yesterday's."""
    day = args.day or previous_day(args.now)
    return _report_loads(bronze.load_all(args.warehouse, args.landing, day, args.now))


def _cmd_load(args: Arguments) -> bool:
    """Load one collection's export, for a backfill or a retry."""
    day = args.day or previous_day(args.now)
    target = args.target and args.warehouse.table(args.target)
    result = bronze.load_collection(
        args.warehouse,
        args.landing,
        args.collection,
        args.load_type,
        day,
        target,
        args.now,
    )
    return _report_loads([result])


def _cmd_backfill(args: Arguments) -> bool:
    """Backfill a missed day into Bronze and the stream and batch Silver tables."""
    day = args.day or previous_day(args.now)
    return _report_loads(
        nightly.load_into_both_paths(args.warehouse, args.landing, day, args.now)
    )


def _cmd_ingest(args: Arguments) -> bool:
    """Append new export files to Bronze and quarantine malformed lines."""
    ingest_landing(args.warehouse, args.landing, every=args.every)
    return _show(
        count_ingested_rows(args.warehouse).orderBy("load_date", ascending=False),
        args.rows,
    )


def _cmd_stream_night(args: Arguments) -> bool:
    """Run the stream path's nightly job, by default for yesterday."""
    return _report_loads(
        nightly.run_stream_night(args.warehouse, args.landing, args.day, args.now)
    )


def _cmd_batch_night(args: Arguments) -> bool:
    """Run the batch path's nightly job, by default for yesterday."""
    results = nightly.run_batch_night(
        args.warehouse, args.landing, args.day, args.now, args.full_refresh
    )
    return _report_models(results)


def _cmd_merge(args: Arguments) -> bool:
    """Merge new Bronze rows into the stream path, for example after a backfill."""
    refreshed = nightly.advance_stream_path(args.warehouse)
    print(f"refreshed: {', '.join(refreshed) or 'nothing'}")
    return _show(count_rows_by_layer(args.warehouse))


def _cmd_build(args: Arguments) -> bool:
    """Build the batch path's models from the current Bronze data and run their assertions."""
    return _report_models(
        models.build_models(args.warehouse, args.now, args.full_refresh)
    )


def _cmd_snapshot(args: Arguments) -> bool:
    """Update only the member history from Bronze."""
    print(run_snapshot(args.warehouse, args.day or previous_day(args.now)))
    return True


def _cmd_strict_refresh(args: Arguments) -> bool:
    """Rebuild the batch path's Silver tables, rejecting any table with an invalid value."""
    validation = validate_and_publish(
        args.warehouse.batch, _read_bronze_tables(args.warehouse)
    )
    print(f"refused: {', '.join(validation.refused) or 'nothing'}")
    return _show(validation.faults, args.rows) and not validation.refused


def _cmd_live(args: Arguments) -> bool:
    """Update line versions, hourly sales, trips, unknown cards and rank changes from Bronze."""
    for table in update_live_tables(args.warehouse):
        print(f"{table.path}: {table.writes} writes")
    return True


def _files(args: Arguments) -> bool:
    """List the files in the landing folder, optionally for a single day."""
    return _show(args.landing.inventory(args.day).orderBy("file_path"), args.rows)


def _cmd_check(args: Arguments) -> bool:
    """Run the assertions on one path's Silver and Gold tables."""
    tables = models.read_stored_models(getattr(args.warehouse, args.path))
    results = check_tables(tables, args.table, args.now)
    _show(assertion_results_to_df(args.spark, results), len(results))
    return overall_status(results) != ERROR


def _cmd_freshness(args: Arguments) -> bool:
    """Check each Bronze table's freshness based on its last load."""
    results = check_freshness(
        _read_bronze_tables(args.warehouse), args.now and [args.now]
    ).collect()
    for result in results:
        age = (
            "never loaded"
            if result.age_hours is None
            else f"{result.age_hours:.1f} hours old"
        )
        print(f"{result.table_name}: {result.status}, {age}")
    return all(result.status != ERROR for result in results)


def _cmd_reconcile(args: Arguments) -> bool:
    """Show the differences between the stored tables of the stream and batch paths."""
    paths = (args.warehouse.stream, args.warehouse.batch)
    for collection in MERGED_COLLECTIONS:
        print(collection.name)
        silver = SilverPaths(
            collection, *[path.silver(collection).read() for path in paths]
        )
        _show(silver.row_counts())
        _show(silver.differences(), args.rows)
    for mart in MARTS.values():
        print(mart.name)
        _show(diff_marts(*[path.gold(mart).read() for path in paths], mart), args.rows)
    return True


def _cmd_mart(args: Arguments) -> bool:
    """Show the first rows of a mart, ordered by month or by member."""
    mart = MARTS[args.mart]
    mart_df = getattr(args.warehouse, args.path).gold(mart).read()
    return _show(mart.in_key_order(mart_df, args.rows), args.rows)


def _cmd_history(args: Arguments) -> bool:
    """Show the member history, optionally filtered to one member or to open versions."""
    history = args.warehouse.read(MEMBER_HISTORY)
    versions = select_versions(history, MEMBERS.key, args.member, args.open_only)
    return _show(versions.orderBy(MEMBERS.key, "valid_from"), args.rows)


def _cmd_sql(args: Arguments) -> bool:
    """Run a SQL statement over the warehouse's tables."""
    prepare_sql_session(args.warehouse)
    return _output_results(args.spark.sql(args.statement), args)


def _cmd_models(args: Arguments) -> bool:
    """Rebuild user-defined SQL models, storing each as a table named after its file."""
    queries = {file.stem: file.read_text(encoding="utf-8") for file in args.files}
    print(f"built: {', '.join(build_sql_models(args.warehouse, queries))}")
    return True


def _cmd_compact(args: Arguments) -> bool:
    """Compact the corrections deferred by merges into their monthly partitions."""
    print(
        f"folded: {', '.join(nightly.compact_corrections(args.warehouse)) or 'nothing'}"
    )
    return True


def _cmd_add_columns(args: Arguments) -> bool:
    """Add columns to a Silver table on both paths and backfill them from Bronze."""
    collection = COLLECTIONS[args.table]
    documents = args.warehouse.bronze(collection).read()
    for path in (args.warehouse.stream, args.warehouse.batch):
        added = add_columns(
            path.silver(collection), documents, collection, args.columns
        )
        print(f"{path.prefix}silver.{args.table}: {len(added)} columns added")
    return True


def _cmd_rebuild_zone(args: Arguments) -> bool:
    """Rebuild Silver and the marts in another time zone and count the rows whose date changes."""
    tables = rebuild_in_time_zone(
        args.warehouse, _read_bronze_tables(args.warehouse), args.zone
    )
    for name, collection in COLLECTIONS.items():
        print(name)
        _show(
            count_period_shifts(tables[name], collection).orderBy("tokyo_ym", "ym"),
            args.rows,
        )
    return True


def _cmd_erase(args: Arguments) -> bool:
    """Erase members from all tables. Fails until the superseded files it lists are removed."""
    erasure = erase_members(args.warehouse, args.members or None)
    print(f"rewritten: {', '.join(erasure.rewritten) or 'nothing'}")
    for pattern in erasure.files_to_expire:
        print(f"still to remove: {pattern}")
    return not erasure.files_to_expire


def _cmd_query(args: Arguments) -> bool:
    """Run a report or replay a job, on an archive or on a warehouse as of yesterday."""
    query = QUERIES[args.name]
    is_live = is_warehouse(args.spark, args.data)
    accepts_day = "day" in signature(query).parameters
    if args.day and not accepts_day:
        raise SystemExit(f"{args.name} does not depend on a day")
    if args.store and not is_live:
        raise SystemExit("only a warehouse can store a result")
    day = args.day or (previous_day(args.now) if accepts_day and is_live else None)
    df = query(args.spark, args.data, **({"day": day} if day else {}))
    if args.store:
        df = (
            Warehouse(args.spark, args.data)
            .store(f"{MODELS_LAYER}.{args.store}", df)
            .read()
        )
    return _output_results(df, args)


def _cmd_list_queries(args: Arguments) -> bool:
    """List the available queries and their descriptions."""
    for name, query in QUERIES.items():
        print(f"{name:32}{query.__doc__}")
    return True


_LOAD_OPTIONS = ("--warehouse", "--landing", "--day", "--now")

_COMMANDS: dict[str, tuple[Callable[[Arguments], bool], tuple[str, ...]]] = {
    "initial-load": (_cmd_initial_load, _LOAD_OPTIONS),
    "stream-night": (_cmd_stream_night, _LOAD_OPTIONS),
    "batch-night": (_cmd_batch_night, (*_LOAD_OPTIONS, "--full-refresh")),
    "load-day": (_cmd_load_day, _LOAD_OPTIONS),
    "load": (_cmd_load, (*_LOAD_OPTIONS, "--collection", "--load-type", "--target")),
    "backfill": (_cmd_backfill, _LOAD_OPTIONS),
    "ingest": (_cmd_ingest, ("--warehouse", "--landing", "--every", "--rows")),
    "merge": (_cmd_merge, ("--warehouse",)),
    "build": (_cmd_build, ("--warehouse", "--now", "--full-refresh")),
    "snapshot": (_cmd_snapshot, ("--warehouse", "--day", "--now")),
    "strict-refresh": (_cmd_strict_refresh, ("--warehouse", "--rows")),
    "live": (_cmd_live, ("--warehouse",)),
    "files": (_files, ("--landing", "--day", "--rows")),
    "check": (_cmd_check, ("--warehouse", "--path", "--table", "--now")),
    "freshness": (_cmd_freshness, ("--warehouse", "--now")),
    "reconcile": (_cmd_reconcile, ("--warehouse", "--rows")),
    "mart": (_cmd_mart, ("mart", "--warehouse", "--path", "--rows")),
    "history": (_cmd_history, ("--warehouse", "--member", "--open-only", "--rows")),
    "sql": (_cmd_sql, ("statement", "--warehouse", "--output", "--rows")),
    "models": (_cmd_models, ("files", "--warehouse")),
    "fold": (_cmd_compact, ("--warehouse",)),
    "add-columns": (_cmd_add_columns, ("table", "columns", "--warehouse")),
    "rebuild-zone": (_cmd_rebuild_zone, ("zone", "--warehouse", "--rows")),
    "erase": (_cmd_erase, ("members", "--warehouse")),
    "query": (
        _cmd_query,
        ("name", "--data", "--day", "--now", "--store", "--output", "--rows"),
    ),
    "queries": (_cmd_list_queries, ()),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def _report_loads(results: Sequence[bronze.LoadResult]) -> bool:
    for result in results:
        print(result.message or f"{result.status}: {result.error}")
    return all(result.succeeded for result in results)


def _report_models(results: Sequence[models.ModelResult]) -> bool:
    for result in results:
        print(f"{result.model}: {result.status}")
    return all(result.status not in (ERROR, models.SKIPPED) for result in results)


def _read_bronze_tables(warehouse: Warehouse) -> dict[str, DataFrame]:
    merged = {
        source.name: warehouse.bronze(source).read() for source in MERGED_COLLECTIONS
    }
    return {MEMBERS.name: warehouse.latest_member_export(), **merged}


def _output_results(df: DataFrame, args: Arguments) -> bool:
    if not args.output:
        return _show(df, args.rows)
    df.write.parquet(args.output)
    return True


def _show(df: DataFrame, limit: int = 50) -> bool:
    df.show(limit, truncate=60)
    return True
