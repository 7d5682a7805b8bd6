"""Warehouse catalog that resolves table names to tables stored under one root directory.

Silver and Gold each have a streaming and a batch variant. The streaming pipeline merges each load
on arrival and accepts only newer versions. The batch pipeline gives precedence to the latest load,
and also keeps history and runs assertions. Both read the same Bronze tables, so they can run side
by side and be reconciled.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillhouse.analytics.marts import MARTS, Mart
from tillhouse.parallel import run_together
from tillhouse.schemas import (
    BRONZE_SCHEMA,
    COLLECTIONS,
    MEMBERS,
    TRANSACTIONS,
    Collection,
)
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import create_local_df, create_scratch_folder
from tillhouse.sources.table import Table

MEMBER_EXPORTS = "bronze.member_exports"
QUARANTINE = "bronze.quarantine"
MEMBER_HISTORY = "snapshots.member_history"
LOAD_LOG = "monitoring.load_log"
QUALITY_LOG = "monitoring.quality_log"
BUILD_LOG = "monitoring.build_log"
SNAPSHOT_LOG = "monitoring.snapshot_log"
ERASURE_LIST = "state.erasure_list"
MODELS_LAYER = "models"

_PATH_PREFIXES = ("", "batch_")

# Opens a table given a Spark session and the table path.
TableFactory = Callable[[SparkSession, str], Table | KeyedTable]


def plain_table(schema: str | None, partition_by: str | None = None) -> TableFactory:
    return partial(Table, schema=schema, partition_by=partition_by)


def silver_table(
    collection: Collection, columns: list[str] | None = None
) -> TableFactory:
    """Return a Silver table factory. Full exports are overwritten; others are upserted by key."""
    if collection.full_export:
        return plain_table(collection.schema(columns))
    return partial(KeyedTable, schema=collection.schema(columns), key=collection.key)


TABLES: dict[str, TableFactory] = {
    **{
        f"bronze.{name}": plain_table(BRONZE_SCHEMA, "load_date")
        for name in COLLECTIONS
    },
    **{
        f"{prefix}silver.{name}": silver_table(collection)
        for prefix in _PATH_PREFIXES
        for name, collection in COLLECTIONS.items()
    },
    **{
        f"{prefix}gold.{name}": plain_table(mart.schema)
        for prefix in _PATH_PREFIXES
        for name, mart in MARTS.items()
    },
    # The Bronze members table is overwritten nightly; this table retains every export.
    MEMBER_EXPORTS: plain_table(BRONZE_SCHEMA, "load_date"),
    QUARANTINE: plain_table(
        "file_path string, line_text string, collection_name string, load_date date, "
        "loaded_at timestamp",
        "load_date",
    ),
    MEMBER_HISTORY: plain_table(
        f"{MEMBERS.schema()}, scd_id string, scd_updated_at timestamp_ntz, "
        "valid_from timestamp_ntz, valid_to timestamp_ntz, is_open boolean",
        "is_open",
    ),
    LOAD_LOG: plain_table(
        "collection_name string, load_type string, load_date date, status string, "
        "executed_at timestamp, rows_loaded bigint, table_rows bigint, error string, "
        "call_id bigint, message string"
    ),
    QUALITY_LOG: plain_table(
        "table_name string, row_count bigint, status string, checked_at timestamp"
    ),
    BUILD_LOG: plain_table(
        "load_date date, executed_at timestamp, model string, status string, row_count bigint, "
        "total bigint"
    ),
    SNAPSHOT_LOG: plain_table(
        "load_date date, rows_in bigint, unusable bigint, added bigint, changed bigint, "
        "unchanged bigint, absent bigint, versions bigint, open_versions bigint"
    ),
    ERASURE_LIST: plain_table("kind string, value string", "kind"),
    # Output tables of the live jobs, and the state they persist between micro-batches.
    "live.line_versions": plain_table(
        TRANSACTIONS.schema([*TRANSACTIONS.field_names, "ym"]), "ym"
    ),
    "live.store_hourly_sales": plain_table(
        "ym string, store_code bigint, hour_start timestamp_ntz, line_count bigint, sales bigint",
        "ym",
    ),
    "live.card_trips": partial(
        KeyedTable,
        schema="card_number string, trip_start timestamp_ntz, trip_end timestamp_ntz, "
        "checkouts bigint, ym string, trip_id string",
        key="trip_id",
        removed_if="checkouts = 0",
    ),
    "live.unknown_cards": plain_table(
        "card_number string, sightings bigint, first_used timestamp_ntz, last_used timestamp_ntz, "
        "formerly_listed boolean"
    ),
    "live.rank_changes": plain_table(
        "member_id string, loaded_at timestamp, old_rank string, new_rank string, direction string"
    ),
    "state.line_contributions": partial(
        KeyedTable,
        schema="line_key string, loaded_at timestamp, updated_at timestamp_ntz, "
        "document_hash bigint, store_code bigint, hour_start timestamp_ntz, amount bigint, "
        "ym string",
        key="line_key",
    ),
    "state.checkouts": plain_table(
        TRANSACTIONS.schema(
            ["card_number", "transaction_id", "transaction_date", "ym"]
        ),
        "ym",
    ),
    "state.last_ranks": plain_table(
        "member_id string, loaded_at timestamp, member_rank string"
    ),
}


def view_name(table: str) -> str:
    """How SQL names a table: ``silver.members`` as ``silver_members``, a model by its own name."""
    return table.removeprefix(f"{MODELS_LAYER}.").replace(".", "_")


class Warehouse:
    """Catalog of the tables under ``root``, which can be any URI accessible to the executors."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.stream, self.batch = (Layers(self, prefix) for prefix in _PATH_PREFIXES)
        self._tables: dict[str, Table | KeyedTable] = {}

    @classmethod
    def temporary(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in a scratch directory, for replays and trial runs."""
        return cls(spark, create_scratch_folder(spark, "warehouse"))

    def table(self, name: str) -> Table | KeyedTable:
        """A standard table such as ``silver.transactions``, or any that ``store`` has made.

        A standard table is empty until it is written to.
        """
        table = self.declare(name, TABLES.get(name, plain_table(None)))
        if table.schema is None:
            raise LookupError(f"the warehouse has no table {name}")
        return table

    def declare(self, name: str, factory: TableFactory) -> Table | KeyedTable:
        """Open a table with ``factory``, or return the cached instance if it is already open."""
        if name not in self._tables:
            path = f"{self.root}/{name.replace('.', '/')}"
            self._tables.setdefault(name, factory(self.spark, path))
        return self._tables[name]

    def store(self, name: str, df: DataFrame) -> Table:
        """Create or overwrite a custom table ``LAYER.NAME`` that later processes can read."""
        if name in TABLES or not re.fullmatch(r"[a-z]\w*\.[a-z]\w*", name):
            raise ValueError(f"{name!r} is no free table name of the form LAYER.NAME")
        table = self.declare(name, plain_table(None))
        table.overwrite(df, schema=df.schema.toNullable().toDDL())
        return table

    def stored_names(self) -> list[str]:
        """Return the names of all tables that have been written to."""
        fs = FileSystem(self.spark, self.root)
        first_write_paths = fs.glob(f"{escape_glob(self.root)}/*/*/write=1")
        return sorted(".".join(path.split("/")[-3:-1]) for path in first_write_paths)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def log(self, name: str, entries: Iterable[tuple]) -> None:
        """Append a small number of entries to a monitoring table as a single file."""
        table = self.table(name)
        table.append(create_local_df(self.spark, entries, table.schema).coalesce(1))

    def bronze(self, collection: Collection) -> Table:
        return self.table(f"bronze.{collection.name}")

    def latest_member_export(self) -> DataFrame:
        """Read the latest Bronze members partition, since ingestion can append multiple exports."""
        bronze = self.bronze(MEMBERS)
        return bronze.read(sorted(bronze.partitions)[-1:])

    def create_tables(self) -> None:
        """Create every built-in table that does not exist yet."""
        run_together(self.spark, [self.table(name).create for name in TABLES])

    def expose_tables(self) -> None:
        """Register every table except the state tables as a SQL view under its ``view_name``."""
        names = [
            n for n in {*TABLES, *self.stored_names()} if not n.startswith("state.")
        ]
        run_together(
            self.spark, [partial(self.table(n).expose, view_name(n)) for n in names]
        )


@dataclass(frozen=True)
class Layers:
    """The Silver and Gold tables of either the streaming or the batch pipeline."""

    warehouse: Warehouse
    prefix: str

    def silver(self, collection: Collection) -> Table | KeyedTable:
        return self.warehouse.table(f"{self.prefix}silver.{collection.name}")

    def gold(self, mart: Mart) -> Table:
        return self.warehouse.table(f"{self.prefix}gold.{mart.name}")
