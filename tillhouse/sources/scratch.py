"""Materialize intermediate results to shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.sources.filesystem import FileSystem, escape_glob


def scratch_root(spark: SparkSession) -> str:
    """The folder that ``spark.checkpoint.dir`` names. Only local sessions may leave it unset."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _local_temp_folder()


def create_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    path = f"{scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"
    FileSystem(spark, path).make_temporary_folder(path)
    return path


def materialize(rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to scratch space and return a DataFrame that reads them back.

    Use it where a plan branches, to avoid recomputing upstream stages; in loops, to truncate the
    lineage; and before joining an aggregate to skewed data, because AQE only splits a skewed
    partition when both join inputs are plain shuffles. It also gives the planner accurate size
    statistics for choosing broadcast joins.
    """
    folder = create_scratch_folder(rows.sparkSession, "result")
    return _write_and_read(rows, f"{folder}/rows", partition_by)


@contextmanager
def staged(rows: DataFrame, partition_by: Sequence[str] = ()) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the files when the ``with`` block exits."""
    root = scratch_root(rows.sparkSession)
    with FileSystem(rows.sparkSession, root).working_folder(root, "staged-") as path:
        yield _write_and_read(rows, path, partition_by)


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows, such as log entries, without a Python worker."""
    struct = parse_schema(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    if not records:
        return spark.sql(
            f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0"
        )
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def write_without_success_marker(
    rows: DataFrame, path: str, partition_by: str | list[str] | None
) -> None:
    """Write Parquet without a ``_SUCCESS`` marker, for folders that no other process monitors."""
    writer = rows.write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", False
    )
    writer.parquet(path, partitionBy=partition_by)


@cache
def parse_schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


@cache
def _local_temp_folder() -> str:
    """Return a temp folder for local mode, where the only executor shares the driver's disk."""
    return tempfile.mkdtemp(prefix="tillhouse-")


def _write_and_read(
    rows: DataFrame, path: str, partition_by: Sequence[str]
) -> DataFrame:
    write_without_success_marker(rows, path, list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))
