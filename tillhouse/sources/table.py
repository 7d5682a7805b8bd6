"""A Parquet table with atomic commits, implemented as a staged write and a single rename.

Overwriting Parquet in place destroys the table if the job fails or reads the data it replaces.
Instead, Spark writes to a hidden staging folder, which is then renamed to ``write=N``. A pointer
file in the latest such folder lists the table's current folders and records the job's progress.

This requires a single writer per table and a file system with atomic folder renames.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructField, StructType

from tillhouse.sources.filesystem import FileSystem, escape_glob
from tillhouse.sources.scratch import (
    create_local_df,
    parse_schema,
    write_without_success_marker,
)

Partition = str | None
Marks = Mapping[str, Any]

_POINTER_FILE = "_current.json"
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class Table:
    """A Parquet table, optionally partitioned by one column.

    The declared schema applies until a write supplies a new one, which is persisted with the table.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str | None,
        partition_by: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self._declared = (schema, partition_by)
        self._files = FileSystem(spark, path)
        self._views: dict[str, Callable[[], DataFrame]] = {}
        self._last_pointer = {"writes": 0, "folders": [], "marks": {}, "shape": None}

    @property
    def schema(self) -> str:
        return (self._pointer()["shape"] or self._declared)[0]

    @property
    def partition_by(self) -> str | None:
        return (self._last_pointer["shape"] or self._declared)[1]

    @property
    def columns(self) -> list[str]:
        return list(parse_schema(self.schema).names)

    @property
    def writes(self) -> int:
        """The number of writes committed so far by any process."""
        return self._pointer()["writes"]

    @property
    def marks(self) -> Marks:
        """Checkpoint metadata that tells a restarted job what has already been committed."""
        return self._pointer()["marks"]

    @property
    def folders(self) -> list[tuple[int, Partition]]:
        """The current data folders, as (write number, partition value) pairs."""
        return [tuple(folder) for folder in self._pointer()["folders"]]

    @property
    def partitions(self) -> set[Partition]:
        """The values of the non-empty partitions, as strings."""
        return {partition for _, partition in self.folders}

    @property
    def layout(self) -> StructType:
        """The schema as Spark discovers it under ``path``, with the partition columns last."""
        struct = parse_schema(self.schema)
        data_fields = [field for field in struct if field.name != self.partition_by]
        partition_fields = [
            field for field in struct if field.name == self.partition_by
        ]
        return StructType(
            [*data_fields, StructField("write", LongType()), *partition_fields]
        )

    def create(self) -> None:
        """Create the table's folder and schema file if they do not already exist."""
        if not self._files.exists(f"{self.path}/_schema.json"):
            self._files.write_text(
                f"{self.path}/_schema.json", parse_schema(self.schema).json()
            )

    def read(
        self, partitions: Collection[Partition] | None = None, after: int = 0
    ) -> DataFrame:
        """Read current rows, optionally only from ``partitions`` or since write number ``after``.

        Other folders are pruned before file listing.
        """
        paths = sorted(
            escape_glob(self._folder_path(write_number, partition))
            for write_number, partition in self.folders
            if write_number > after and (partitions is None or partition in partitions)
        )
        if not paths:
            return create_local_df(self.spark, [], self.schema)
        df = self.spark.read.load(paths, "parquet", self.layout, basePath=self.path)
        return df.to(parse_schema(self.schema))

    def expose(self, view: str, query: Callable[[], DataFrame] | None = None) -> None:
        """Register the table or a query as a temp view, refreshed whenever this instance writes."""
        self._views[view] = query or self.read
        self._views[view]().createOrReplaceTempView(view)

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the schema and rebalance to get few, well-sized files per partition.

        A partition that is too large for one task is split across several.
        """
        return self._fitted(rows, self.schema).hint(
            "rebalance", *filter(None, [self.partition_by])
        )

    def append(self, rows: DataFrame, **options) -> bool:
        """Append rows. See ``write`` for the options and return value."""
        return self.write(rows, replace=(), **options)

    def overwrite(self, rows: DataFrame, **options) -> bool:
        """Replace all rows; ``rows`` may be computed from the table itself."""
        return self.write(rows, replace=self.partitions, **options)

    def write(
        self,
        rows: DataFrame,
        replace: Collection[Partition],
        marks: Marks | Callable[[], Marks] | None = None,
        audit: Callable[[], bool] = lambda: True,
        schema: str | None = None,
    ) -> bool:
        """Atomically drop the partitions in ``replace``, append ``rows`` and record ``marks``.

        ``audit`` runs after the files are staged and before they are visible to readers, as does
        ``marks`` if it is callable. If the audit returns False or the write fails, the table is
        unchanged. Returns whether the write was committed.
        """
        previous = self._pointer()
        write_number = previous["writes"] + 1
        conformed_df = self._fitted(rows, schema or self.schema)
        with self._files.working_folder(self.path, "_staging-") as staging:
            write_without_success_marker(conformed_df, staging, self.partition_by)
            if not audit():
                return False
            retained = [
                folder for folder in previous["folders"] if folder[1] not in replace
            ]
            pointer = {
                "writes": write_number,
                "folders": retained
                + [(write_number, value) for value in self._partitions_in(staging)],
                "marks": {
                    **previous["marks"],
                    **(marks() if callable(marks) else marks or {}),
                },
                "shape": (schema, self.partition_by) if schema else previous["shape"],
            }
            self._files.write_text(f"{staging}/{_POINTER_FILE}", json.dumps(pointer))
            self._files.rename(staging, f"{self.path}/write={write_number}")
        self._last_pointer = pointer
        for view, query in list(self._views.items()):
            self.expose(view, query)
        return True

    def discard_replaced(self) -> list[str]:
        """Delete the superseded data files that this instance wrote.

        Files from earlier runs are never deleted. Returns globs for the superseded files that remain.
        """
        current_folders = {
            self._files.qualify(self._folder_path(*folder)) for folder in self.folders
        }
        folder_glob = f"{escape_glob(self.path)}/write=*" + (
            "/*" if self.partition_by else ""
        )
        remaining_globs = set()
        for file in self._files.glob(f"{folder_glob}/part-*"):
            folder = file.rpartition("/")[0]
            if folder not in current_folders and not self._files.remove_own(file):
                remaining_globs.add(f"{folder}/part-*")
        return sorted(remaining_globs)

    def _pointer(self) -> dict:
        if self._files.exists(f"{self.path}/write={self._last_pointer['writes'] + 1}"):
            names = [
                name
                for name in self._files.names(self.path)
                if name.startswith("write=")
            ]
            latest = max(names, key=lambda name: int(name.removeprefix("write=")))
            self._last_pointer = json.loads(
                self._files.read_text(f"{self.path}/{latest}/{_POINTER_FILE}")
            )
        return self._last_pointer

    def _fitted(self, rows: DataFrame, schema: str) -> DataFrame:
        struct = parse_schema(schema)
        if missing := set(struct.names) - set(rows.columns):
            raise ValueError(
                f"the rows for {self.path} lack the columns {sorted(missing)}"
            )
        return rows.to(struct)

    def _partitions_in(self, folder: str) -> list[Partition]:
        if not self.partition_by:
            return [None]
        prefix = f"{self.partition_by}="
        values = [
            n.removeprefix(prefix)
            for n in self._files.names(folder)
            if n.startswith(prefix)
        ]
        return [None if value == _NULL_PARTITION else value for value in values]

    def _folder_path(self, write_number: int, partition: Partition) -> str:
        suffix = (
            f"/{self.partition_by}={partition or _NULL_PARTITION}"
            if self.partition_by
            else ""
        )
        return f"{self.path}/write={write_number}{suffix}"
