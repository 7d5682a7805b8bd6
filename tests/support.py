"""Test data builders and row comparison helpers. All member and card data is synthetic."""

from __future__ import annotations

import gzip
import json
from collections import Counter
from collections.abc import Iterable
from datetime import UTC, date, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame

from tillhouse.queries.cross_check import expand_sql
from tillhouse.schemas import BRONZE_SCHEMA
from tillhouse.sources.archive import SCHEMAS
from tillhouse.sources.landing import export_path
from tillhouse.sources.scratch import create_local_df

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def feb(day: int) -> date:
    return date(2026, 2, day)


def nightly_run_time(day: int) -> datetime:
    """Return 01:00 Tokyo time following the given day of February 2026, as a UTC timestamp."""
    return datetime(2026, 2, day, 16, tzinfo=UTC)


def to_export_timestamp(timestamp: str | None) -> dict | None:
    """``02-14`` or ``01-31 15:00:00``, in UTC in 2026, as the source exports it."""
    return timestamp and {
        "$date": f"{datetime.fromisoformat(f'2026-{timestamp}').isoformat()}Z"
    }


def line(
    key, sold="02-10", updated="02-14", card="C1", price=100, quantity=1, **fields
) -> str:
    return json.dumps(
        {
            "_id": key and {"$binary": {"base64": key}},
            "card_number": card,
            "transaction_date": to_export_timestamp(sold),
            "unit_price": price,
            "quantity": quantity,
            "updated_at": to_export_timestamp(updated),
            **fields,
        }
    )


def member(key, name="Aoi", rank="REGULAR", updated="02-14", **fields) -> str:
    return json.dumps(
        {
            "_id": key,
            "email": f"member{key}@mail.example",
            "member_name": name,
            "member_rank": rank,
            "is_active": True,
            "registered_at": to_export_timestamp("01-01"),
            "updated_at": to_export_timestamp(updated),
            **fields,
        }
    )


def summary(
    member_id, day, purchased=True, returned=False, updated="02-14", **fields
) -> str:
    return json.dumps(
        {
            "_id": f"{member_id}-2026-{day}",
            "member_id": member_id,
            "summary_date": to_export_timestamp(day),
            "has_purchased": purchased,
            "has_returned": returned,
            "created_at": to_export_timestamp(f"{day} 16:00"),
            "updated_at": to_export_timestamp(updated),
            **fields,
        }
    )


def bronze(spark, docs_by_day: dict[int, list[str]]) -> DataFrame:
    """Build a Bronze DataFrame from documents keyed by load day in February 2026."""
    rows = [
        (doc, feb(day), nightly_run_time(day))
        for day, docs in docs_by_day.items()
        for doc in docs
    ]
    return create_local_df(spark, rows, BRONZE_SCHEMA)


def write_gzip(path: Path, lines: Iterable[str]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(gzip.compress("".join(f"{text}\n" for text in lines).encode()))


def write_landing_files(root: Path, day: int, **exports: list[str]) -> None:
    """Write one export file per named collection for the given day of February 2026."""
    for name, lines in exports.items():
        write_gzip(root / export_path(name, feb(day)), lines)


def write_archive(folder: Path, **tables: list[tuple]) -> str:
    """Write a Parquet archive, creating empty tables for any that are omitted."""
    for name, ddl in SCHEMAS.items():
        columns = [column.split() for column in ddl.split(", ")]
        schema = pa.schema(
            [(column, _ARROW_TYPES[sql_type]) for column, sql_type in columns]
        )
        records = [
            dict(zip(schema.names, row, strict=True)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(records, schema), folder / f"{name}.parquet"
        )
    return str(folder)


def connect_duckdb(archive_path: str | Path) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in SCHEMAS:
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{archive_path}/{name}.parquet'"
        )
    return connection


def run_reference_query(archive_path: str | Path, sql: str) -> list[tuple]:
    """Run DuckDB SQL that may use the shared cross-check relations."""
    return collect_tuples(
        connect_duckdb(archive_path).sql(expand_sql(sql)).to_arrow_table()
    )


def collect_tuples(data: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    table = (
        data
        if isinstance(data, pa.Table)
        else data.select(*(columns or ["*"])).toArrow()
    )
    return list(
        zip(*[map(_normalize_value, column.to_pylist()) for column in table.columns])
    )


def to_multiset(data: DataFrame | Iterable[tuple], *columns: str) -> Counter:
    """Return the rows as a multiset, ignoring order but preserving duplicate counts."""
    return Counter(
        collect_tuples(data, *columns) if isinstance(data, DataFrame) else data
    )


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    """Assert that rows match in any order, allowing for floating-point rounding error."""

    def sort_key(row: tuple) -> str:
        return repr([value for value in row if not isinstance(value, float)])

    def to_approx_row(row: tuple) -> tuple:
        return tuple(
            pytest.approx(v, rel=1e-9, abs=1e-7) if isinstance(v, float) else v
            for v in row
        )

    assert sorted(actual, key=sort_key) == [
        to_approx_row(row) for row in sorted(expected, key=sort_key)
    ]


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC)
    return tuple(value) if isinstance(value, list) else value
