"""Replay historical loads through the stream path to reconstruct a mart's state after each one."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import Mart
from tillhouse.functions.dates import from_micros
from tillhouse.operators.versions import parse_versions
from tillhouse.parallel import run_together
from tillhouse.plans.gold import refresh_mart
from tillhouse.plans.silver import merge_loads
from tillhouse.schemas import Collection
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import Warehouse, silver_table

_MERGE_COLUMNS = ("updated_at", "ym", "load_date", "loaded_at")


def replay_loads(
    spark: SparkSession, mart: Mart, bronze: Mapping[str, DataFrame]
) -> dict[datetime, DataFrame]:
    """Return a snapshot of the mart after each source load, keyed and ordered by ``loaded_at``.

    The replay uses a temporary warehouse whose Silver tables contain only the columns required by
    the merge and the mart.
    """
    warehouse = Warehouse.temporary(spark)
    layers = warehouse.stream

    def prepare_loads(source: Collection) -> dict[datetime, DataFrame]:
        required_columns = (source.key, *mart.reads[source], *_MERGE_COLUMNS)
        columns = [column for column in source.columns if column in required_columns]
        warehouse.declare(f"silver.{source.name}", silver_table(source, columns))
        return _split_by_load(parse_versions(bronze[source.name], source, columns))

    source_loads = run_together(
        spark, [partial(prepare_loads, source) for source in mart.reads]
    )
    snapshots = {}
    for loaded_at in sorted(set().union(*source_loads)):
        for source, loads in zip(mart.reads, source_loads, strict=True):
            if loaded_at in loads and source.full_export:
                layers.silver(source).overwrite(loads[loaded_at])
            elif loaded_at in loads:
                merge_loads(layers.silver(source), loads[loaded_at], source.key)
        refresh_mart(layers, mart)
        snapshots[loaded_at] = layers.gold(mart).read()
    return snapshots


def _split_by_load(df: DataFrame) -> dict[datetime, DataFrame]:
    """Materialize ``df`` once and split it by ``loaded_at``."""
    metrics = Observation()
    tagged_df = df.withColumn("load", F.unix_micros("loaded_at"))
    materialized_df = materialize(
        tagged_df.observe(metrics, F.collect_set("load").alias("loads")), ["load"]
    )
    return {
        from_micros(micros): materialized_df.filter(f"load = {micros}").drop("load")
        for micros in metrics.get["loads"]
    }
