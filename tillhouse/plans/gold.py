"""Silver to Gold: rebuild marts in full or refresh them incrementally."""

from __future__ import annotations

from collections.abc import Mapping
from functools import partial
from itertools import compress

from pyspark.sql import DataFrame

from tillhouse.analytics.marts import MARTS, Mart
from tillhouse.parallel import run_together
from tillhouse.plans.refresh import refresh, refresh_by_month
from tillhouse.sources.warehouse import Layers


def rebuild_mart(
    layers: Layers, mart: Mart, silver: Mapping[str, DataFrame]
) -> DataFrame:
    """Overwrite the mart with the result of its query over ``silver``; return the stored rows."""
    layers.gold(mart).overwrite(mart.build(silver))
    return layers.gold(mart).read()


def refresh_mart(layers: Layers, mart: Mart) -> bool:
    """Refresh a stored mart from its path's Silver tables; return whether it was stale."""
    sources = [layers.silver(collection) for collection in mart.reads]
    if mart.is_monthly:
        return refresh_by_month(layers.gold(mart), *sources, mart.query)
    return refresh(
        layers.gold(mart), sources, lambda: mart.query(*[s.read() for s in sources])
    )


def refresh_marts(layers: Layers) -> list[str]:
    """Refresh all marts concurrently; return the names of those that were stale."""
    tasks = [partial(refresh_mart, layers, mart) for mart in MARTS.values()]
    return list(compress(MARTS, run_together(layers.warehouse.spark, tasks)))
