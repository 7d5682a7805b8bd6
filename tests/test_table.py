"""Tests for table storage and scratch space."""

import glob
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.sql import functions as F

from tests.support import to_multiset
from tillhouse.sources.scratch import create_local_df, materialize, scratch_root, staged
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import TABLES, Warehouse

SCHEMA = "ym string, n bigint"


@pytest.fixture
def rows(spark):
    return lambda *values: create_local_df(spark, values, SCHEMA)


@pytest.fixture
def table(spark, tmp_path, rows) -> Table:
    table = Table(spark, str(tmp_path / "table"), SCHEMA, partition_by="ym")
    table.append(rows(("000101", 1), ("202602", 2), (None, 3)), marks={"batch": 4})
    return table


def test_reopened_table_has_same_rows_and_metadata(spark, table):
    reopened = Table(spark, table.path, SCHEMA, partition_by="ym")
    assert to_multiset(reopened.read()) == to_multiset(
        [("000101", 1), ("202602", 2), (None, 3)]
    )
    assert reopened.marks == {"batch": 4}


def test_partition_overwrite_preserves_files_in_other_partitions(table, rows):
    original_files = table.read({"000101"}).inputFiles()
    table.write(rows(("202603", 5)), replace={"202602", None})

    assert to_multiset(table.read()) == to_multiset([("000101", 1), ("202603", 5)])
    assert table.read({"000101"}).inputFiles() == original_files
    assert to_multiset(table.read(after=1)) == to_multiset([("202603", 5)])


def test_self_overwrite_preserves_reader_snapshot(table):
    snapshot_df = table.read()
    table.overwrite(table.read().filter("n > 1").withColumn("n", F.col("n") * 10))
    assert to_multiset(table.read()) == to_multiset([("202602", 20), (None, 30)])
    assert snapshot_df.count() == 3


def test_only_first_concurrent_commit_succeeds(spark, table, rows):
    other_writer = Table(spark, table.path, SCHEMA, partition_by="ym")
    with pytest.raises(FileExistsError):
        table.overwrite(rows(), audit=lambda: other_writer.append(rows(("202603", 5))))
    assert table.read().count() == 4


def test_failed_or_rejected_write_is_rolled_back(table, rows):
    with pytest.raises(Exception, match="broken row"):
        table.overwrite(table.read().withColumn("n", F.raise_error("broken row")))
    assert not table.overwrite(
        rows(("202603", 5)), marks={"batch": 5}, audit=lambda: False
    )

    assert (table.writes, table.marks, table.read().count()) == (1, {"batch": 4}, 3)
    assert [entry.name for entry in Path(table.path).iterdir()] == ["write=1"]


def test_append_rejects_missing_columns(table, rows):
    with pytest.raises(ValueError, match="lack the columns"):
        table.append(rows(("202603", 5)).drop("n"))


def test_cleanup_deletes_only_replaced_files_written_by_same_run(spark, table, rows):
    reopened = Table(spark, table.path, SCHEMA, partition_by="ym")
    for n in (8, 9):
        reopened.write(rows(("202602", n)), replace={"202602"})

    [remaining_glob] = reopened.discard_replaced()
    assert remaining_glob.endswith("write=1/ym=202602/part-*")
    assert len(glob.glob(f"{table.path}/write=*/ym=202602/part-*")) == 2
    assert to_multiset(table.read()) == to_multiset(
        [("000101", 1), ("202602", 9), (None, 3)]
    )


def test_reopened_warehouse_reads_stored_result_by_name(spark, warehouse, rows):
    warehouse.store("models.numbers", rows(("202602", 1)))
    warehouse.store("models.numbers", rows(("202603", 2)).selectExpr("n AS `new name`"))

    reopened = Warehouse(spark, warehouse.root)
    reopened.expose_tables()
    assert to_multiset(spark.sql("SELECT `new name` FROM numbers")) == to_multiset(
        [(2,)]
    )
    with pytest.raises(LookupError):
        reopened.read("models.unknown")
    with pytest.raises(ValueError, match="no free table name"):
        reopened.store("silver.members", rows())


def test_registered_view_reflects_new_writes(spark, table, rows):
    table.expose("large_numbers", lambda: table.read().filter("n > 2"))
    table.append(rows(("202602", 7)))
    assert to_multiset(spark.table("large_numbers"), "n") == to_multiset([(3,), (7,)])


def test_new_warehouse_has_empty_tables_with_schemas(spark, warehouse):
    warehouse.create_tables()
    warehouse.expose_tables()
    assert spark.sql("SELECT _id_str, ym FROM silver_transactions").count() == 0
    assert all(
        Path(warehouse.table(name).path, "_schema.json").exists() for name in TABLES
    )


def test_intermediate_results_are_written_to_checkpoint_dir(spark, rows):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert checkpoint_dir in materialize(rows(("202602", 1))).inputFiles()[0]
    with staged(rows(("202602", 1))) as staged_df:
        file = Path(staged_df.inputFiles()[0].removeprefix("file://"))
        assert file.is_relative_to(checkpoint_dir) and file.exists()
    assert not file.exists()


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_root(mock_spark)
