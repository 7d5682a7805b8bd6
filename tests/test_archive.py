"""Tests that queries return the same rows from a warehouse and an archive of the same loads."""

import pytest
from pyspark.sql import functions as F

from tests.support import assert_same_rows, connect_duckdb, collect_tuples
from tillhouse.plans.silver import full_refresh
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.cross_check import statement
from tillhouse.schemas import MEMBERS, MERGED_COLLECTIONS
from tillhouse.sources.archive import Archive
from tillhouse.sources.warehouse import MEMBER_EXPORTS, Warehouse


@pytest.fixture(scope="module")
def root(spark, awkward_archive, tmp_path_factory) -> str:
    archive = Archive(spark, awkward_archive)
    warehouse = Warehouse(spark, str(tmp_path_factory.mktemp("warehouse")))
    for loaded_at in archive.load_times(MEMBERS):
        export_df = archive.bronze(MEMBERS).filter(F.col("loaded_at") == loaded_at)
        warehouse.bronze(MEMBERS).overwrite(export_df)
        warehouse.table(MEMBER_EXPORTS).append(export_df)
    for collection in MERGED_COLLECTIONS:
        warehouse.bronze(collection).append(archive.bronze(collection))
        full_refresh(
            warehouse.batch.silver(collection), archive.bronze(collection), collection
        )
    return warehouse.root


@pytest.mark.parametrize(
    "name",
    [
        "receipt_mart",
        "orphan_summaries",
        "bronze_volume_check",
        "stream_member_rank_changes",
    ],
)
def test_warehouse_query_matches_archive_reference(spark, root, awkward_archive, name):
    expected = connect_duckdb(awkward_archive).sql(statement(name)).to_arrow_table()
    assert_same_rows(
        collect_tuples(QUERIES[name](spark, root)), collect_tuples(expected)
    )


def test_warehouse_reports_read_silver_without_parsing_json(spark, root, capsys):
    report_df = QUERIES["price_elasticity"](spark, root)
    report_df.explain()
    assert "from_json" not in capsys.readouterr().out
    assert all("/batch_silver/transactions/" in file for file in report_df.inputFiles())


def test_query_raises_when_warehouse_lacks_required_table(spark, root):
    with pytest.raises(LookupError, match="landing_lines"):
        QUERIES["initial_load"](spark, root)
