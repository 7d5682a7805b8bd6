"""Tests for physical plan properties that matter only at scale."""

import re

import pytest

from tests.support import bronze, line, collect_tuples
from tillhouse.analytics.marts import monthly_sales_summary
from tillhouse.operators.bloom import MAX_BLOCKS, BloomFilter
from tillhouse.operators.versions import filter_after_high_water_mark
from tillhouse.plans.migration import add_columns
from tillhouse.plans.silver import full_refresh, merge_incremental
from tillhouse.queries.catalog import QUERIES
from tillhouse.queries.upkeep import PAYMENT_FIELDS
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.archive import Archive


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "store_daily_sales",
        "category_sales_rollup",
        "price_elasticity",
        "rolling_active_members",
    ],
)
def test_json_is_parsed_once_with_unused_fields_pruned(
    spark, awkward_archive, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_archive))
    assert plan.count("from_json(") == 1
    assert "points_earned" not in plan


def test_partial_deduplication_runs_before_shuffle(spark, awkward_archive, plan_of):
    plan = plan_of(Archive(spark, awkward_archive).current(TRANSACTIONS, "quantity"))
    assert "row_number(), 1, Partial" in plan
    assert plan.count("hashpartitioning") == 1


def test_monitoring_queries_do_not_read_raw_data(spark, awkward_archive, plan_of):
    for name in ("source_freshness", "load_log_audit"):
        assert "raw_data" not in plan_of(QUERIES[name](spark, awkward_archive))


def test_table_scans_use_predicate_pushdown_and_column_pruning(
    spark, warehouse, plan_of
):
    bronze_table = warehouse.bronze(TRANSACTIONS)
    silver_table = warehouse.batch.silver(TRANSACTIONS)
    bronze_table.append(bronze(spark, {15: [line("a")]}))
    full_refresh(silver_table, bronze_table.read(), TRANSACTIONS)

    assert "GreaterThan(loaded_at" in plan_of(
        filter_after_high_water_mark(bronze_table.read(), silver_table.high_water)
    )
    mart_plan = plan_of(
        monthly_sales_summary(silver_table.read()).filter("ym = '202602'")
    )
    assert "PartitionFilters: [isnotnull(folder" in mart_plan
    assert (
        "ReadSchema: struct<card_number:string,unit_price:bigint,quantity:bigint>"
        in mart_plan
    )


def test_key_lookup_applies_size_capped_bloom_filter_before_shuffle(
    spark, warehouse, capsys
):
    silver_table = warehouse.batch.silver(TRANSACTIONS)
    for day in (15, 16):
        merge_incremental(
            silver_table,
            bronze(spark, {day: [line("a"), line(f"own {day}")]}),
            TRANSACTIONS,
        )
    large_batch_filter = BloomFilter(
        spark.range(9).selectExpr("string(id) _id_str"), "_id_str", 10**12
    )

    silver_table.look_up(large_batch_filter).select("_id_str", "updated_at").explain()
    plan = capsys.readouterr().out
    plan_nodes = re.findall(
        r"Exchange hashpartitioning|BroadcastHashJoin|FileScan", plan
    )
    assert plan_nodes[:3] == [
        "Exchange hashpartitioning",
        "BroadcastHashJoin",
        "FileScan",
    ]
    assert str(MAX_BLOCKS) in plan and "product_name" not in plan


def test_add_columns_shuffles_existing_columns_once(
    spark, warehouse, plan_of, monkeypatch
):
    bronze_df = bronze(spark, {15: [line("a", payment_type="cash")]})
    silver_table = warehouse.batch.silver(TRANSACTIONS)
    full_refresh(silver_table, bronze_df, TRANSACTIONS)
    original_write = silver_table.stored.write
    shuffle_inputs = []

    def explain_and_write(df, **options) -> bool:
        shuffle_inputs.extend(re.findall(r"\) Exchange\nInput (.*)", plan_of(df)))
        return original_write(df, **options)

    monkeypatch.setattr(silver_table.stored, "write", explain_and_write)
    add_columns(silver_table, bronze_df, TRANSACTIONS, PAYMENT_FIELDS)
    assert collect_tuples(silver_table.read(), "_id_str", "payment_type") == [
        ("a", "cash")
    ]
    assert sum("product_name" in columns for columns in shuffle_inputs) == 1
    assert not any("raw_data" in columns for columns in shuffle_inputs)
