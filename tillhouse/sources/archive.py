"""Read archives: folders of Parquet tables with the full Bronze load history and related data.

Reports run directly on an archive, and the stateful jobs can replay it into an empty warehouse.
An archive contains these tables, each stored as ``NAME.parquet``:

* ``raw_members``, ``raw_transactions``, ``raw_daily_summaries``: the Bronze rows of all loads;
* ``transaction_feed``: the change feed for Bronze transactions, with a ``change_action``;
* ``landing_lines``: landing folder contents, as ``line_id``, ``file_path`` and ``line_text``;
* ``load_calls``, ``load_log``: operators' load requests and the loader's log entries.

A live warehouse can also be read as an archive, but only for Bronze and the load log.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.conform import conform_to_schema
from tillhouse.operators.versions import (
    get_current_rows,
    load_times,
    deduplicate_bronze_per_load,
)
from tillhouse.parallel import run_together
from tillhouse.schemas import BRONZE_SCHEMA, COLLECTIONS, Collection
from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.landing import LandingFolder
from tillhouse.sources.scratch import create_scratch_folder
from tillhouse.sources.splits import repartition_if_needed
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import LOAD_LOG, MEMBER_EXPORTS, Warehouse
from tillhouse.streaming.runner import appended_rows

RAW_TABLES = {
    "members": "raw_members",
    "transactions": "raw_transactions",
    "daily_member_summary": "raw_daily_summaries",
}

SCHEMAS = {
    **dict.fromkeys(RAW_TABLES.values(), BRONZE_SCHEMA),
    "transaction_feed": f"{BRONZE_SCHEMA}, change_action string, is_update boolean",
    "landing_lines": "line_id bigint, file_path string, line_text string",
    "load_calls": (
        "call_id bigint, collection_name string, load_type string, load_date date, "
        "called_at timestamp"
    ),
    "load_log": (
        "collection_name string, load_type string, load_date date, status string, "
        "executed_at timestamp"
    ),
}

# Spark's default minimum input split size.
_SMALLEST_SPLIT_BYTES = 4 * 1024 * 1024


def is_warehouse(spark: SparkSession, folder: str) -> bool:
    return FileSystem(spark, str(folder)).exists(f"{folder}/bronze")


def open_archive(spark: SparkSession, folder: str) -> Archive:
    """Open the archive in ``folder``, which may also be the root of a warehouse."""
    return (WarehouseArchive if is_warehouse(spark, folder) else Archive)(spark, folder)


class Archive:
    """Reader for the archive tables in ``folder``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(
            escape_glob(self._path(name))
        )

    def table_stream(self, name: str) -> DataFrame:
        # Streaming sources need a folder or a glob. A glob matches either a file or a folder.
        pattern = f"{escape_glob(self.folder)}/{{{name}.parquet}}"
        return self._spread(
            self.spark.readStream.schema(SCHEMAS[name]).parquet(pattern), name
        )

    def bronze(self, collection: Collection) -> DataFrame:
        """Return a collection's raw rows from all loads."""
        name = RAW_TABLES[collection.name]
        return self._spread(self.table(name), name)

    def bronze_stream(self, collection: Collection) -> DataFrame:
        return self.table_stream(RAW_TABLES[collection.name])

    def bronze_tables(self) -> dict[str, DataFrame]:
        """Return the raw rows of all three collections, keyed by collection name."""
        return {
            name: self.bronze(collection) for name, collection in COLLECTIONS.items()
        }

    def load_stamps(self) -> dict[str, DataFrame]:
        """Return the ``load_date`` and ``loaded_at`` of every raw row, keyed by collection name."""
        return {
            name: self.table(table).drop("raw_data")
            for name, table in RAW_TABLES.items()
        }

    def load_times(self, collection: Collection) -> list[datetime]:
        return load_times(self.table(RAW_TABLES[collection.name]))

    def first_and_later_loads(self, collection: Collection) -> dict[str, Column]:
        """Return filters that split a replay into an initial load and an incremental merge."""
        loaded_at = F.col("loaded_at")
        earliest = min(self.load_times(collection), default=None)
        return {
            "first_load": loaded_at == earliest,
            "later_loads": loaded_at > earliest,
        }

    def typed(self, collection: Collection, *columns: str) -> DataFrame:
        """Return every version of every document, conformed to the collection's schema."""
        return conform_to_schema(self.bronze(collection), collection, columns)

    def current(self, collection: Collection, *columns: str) -> DataFrame:
        """Return the rows that a full rebuild of Silver would produce."""
        return get_current_rows(self.bronze(collection), collection, columns)

    def winners(self, collection: Collection, *columns: str) -> DataFrame:
        """Deduplicate each load, keeping the latest document per key."""
        return deduplicate_bronze_per_load(self.bronze(collection), collection, columns)

    def landing_lines(self) -> DataFrame:
        return self._spread(self.table("landing_lines"), "landing_lines")

    def restore_landing(self) -> LandingFolder:
        """Rebuild a landing folder in scratch space from ``landing_lines``.

        Each file is written as a folder of part files, which avoids both a shuffle and writing a
        whole file from a single task.
        """
        root = create_scratch_folder(self.spark, "landing")
        lines = self.table("landing_lines")
        is_gzipped = F.col("file_path").endswith(".gz")
        write_tasks = [
            partial(_write_partition_files, lines.filter(is_gzipped), root, "gzip"),
            partial(_write_partition_files, lines.filter(~is_gzipped), root, "none"),
        ]
        run_together(self.spark, write_tasks)
        return LandingFolder(self.spark, root)

    def _path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def _spread(self, df: DataFrame, name: str) -> DataFrame:
        size_bytes = FileSystem(self.spark, self.folder).size(self._path(name))
        return repartition_if_needed(
            df, size_bytes, splits=1 + size_bytes // _SMALLEST_SPLIT_BYTES
        )


class WarehouseArchive(Archive):
    """Adapter that reads a live warehouse as an archive.

    Current transaction lines and summaries are read from Silver, so reports skip document parsing.
    The batch Silver table is used if it has been built, with the streaming one as a fallback.
    """

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self._warehouse = Warehouse(spark, self.folder)

    def table(self, name: str) -> DataFrame:
        if name == "load_log":
            return self._warehouse.read(LOAD_LOG)
        return self._all_loads(name).read()

    def table_stream(self, name: str) -> DataFrame:
        return appended_rows(self._all_loads(name))

    def bronze(self, collection: Collection) -> DataFrame:
        return self.table(RAW_TABLES[collection.name])

    def current(self, collection: Collection, *columns: str) -> DataFrame:
        if collection.full_export:
            return conform_to_schema(
                self._warehouse.latest_member_export(), collection, columns
            )
        for layers in (self._warehouse.batch, self._warehouse.stream):
            if layers.silver(collection).writes:
                return (
                    layers.silver(collection)
                    .read()
                    .select(*columns or collection.columns)
                )
        return super().current(collection, *columns)

    def _all_loads(self, table: str) -> Table:
        for name, collection in COLLECTIONS.items():
            if RAW_TABLES[name] == table:
                warehouse_table = (
                    MEMBER_EXPORTS if collection.full_export else f"bronze.{name}"
                )
                return self._warehouse.table(warehouse_table)
        raise LookupError(f"a warehouse has no {table}; this query needs an archive")


def _write_partition_files(lines: DataFrame, root: str, codec: str) -> None:
    """Write lines partitioned by ``file_path``, then move each partition there under ``root``."""
    fs = FileSystem(lines.sparkSession, root)
    sorted_lines = lines.sortWithinPartitions("file_path", "line_id").drop("line_id")
    with fs.working_folder(root, "_pieces-") as staging:
        sorted_lines.write.partitionBy("file_path").text(staging, compression=codec)
        for folder in fs.names(staging):
            column, _, path = unquote(folder).partition("=")
            if column != "file_path":
                continue
            if {"", ".", ".."} & set(path.split("/")):
                raise ValueError(
                    f"{path!r} is not a plain path inside the landing folder"
                )
            fs.rename(f"{staging}/{folder}", f"{root}/{path}")
