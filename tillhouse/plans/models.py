"""Build and validate the batch path's models in dependency order."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS
from tillhouse.operators.versions import parse_versions
from tillhouse.parallel import run_together
from tillhouse.plans import silver
from tillhouse.plans.gold import rebuild_mart
from tillhouse.plans.snapshots import snapshot_typed_members
from tillhouse.quality.assertions import (
    ERROR,
    AssertionContext,
    validate_table,
    overall_status,
)
from tillhouse.quality.suite import SUITE
from tillhouse.schemas import COLLECTIONS, MEMBERS, Collection
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import MEMBER_HISTORY, Layers, Warehouse

SKIPPED = "skipped"
HISTORY_MODEL = "member_history"

# Maps each downstream model to the Silver models it depends on.
MODEL_DEPENDENCIES = {
    HISTORY_MODEL: [MEMBERS.name],
    **{
        name: [collection.name for collection in mart.reads]
        for name, mart in MARTS.items()
    },
}
MODELS = (*COLLECTIONS, *MODEL_DEPENDENCIES)


@dataclass(frozen=True)
class ModelResult:
    """The outcome of building one model; ``total`` is a mart's control total."""

    model: str
    status: str
    row_count: int | None = None
    total: int | None = None


def build_models(
    warehouse: Warehouse, now: datetime | None = None, full_refresh: bool = False
) -> list[ModelResult]:
    """Build and validate Silver from Bronze, followed by the member history and the marts.

    A model is skipped and left unchanged if an upstream model fails an error-level assertion.
    ``full_refresh`` rebuilds Silver from all of Bronze instead of upserting new loads.
    """
    silver.register_members_view(warehouse)
    models: dict[str, DataFrame] = {}

    def build_silver(collection: Collection, stack: ExitStack) -> None:
        if collection.full_export:
            # Stage members so they are parsed only once for the checks, the history and a mart.
            parsed_df = parse_versions(warehouse.latest_member_export(), collection)
            models[collection.name] = stack.enter_context(staged(parsed_df))
        else:
            table = silver.update_batch_silver(warehouse, collection, full_refresh)
            models[collection.name] = table.read()

    def build_downstream(name: str, failed: set[str]) -> ModelResult:
        if failed.intersection(MODEL_DEPENDENCIES[name]):
            return ModelResult(name, SKIPPED)
        if name == HISTORY_MODEL:
            snapshot_typed_members(warehouse, models[MEMBERS.name])
            models[name] = warehouse.read(MEMBER_HISTORY)
        else:
            models[name] = rebuild_mart(warehouse.batch, MARTS[name], models)
        return _validate_model(name, models, now)

    run_parallel = partial(run_together, warehouse.spark)
    with ExitStack() as stack:
        run_parallel(
            [partial(build_silver, source, stack) for source in COLLECTIONS.values()]
        )
        results = run_parallel(
            [partial(_validate_model, name, models, now) for name in COLLECTIONS]
        )
        failed = {result.model for result in results if result.status == ERROR}
        return results + run_parallel(
            [partial(build_downstream, name, failed) for name in MODEL_DEPENDENCIES]
        )


def read_stored_models(layers: Layers) -> dict[str, DataFrame]:
    """Read a path's current Silver and Gold tables, keyed by the model names used in assertions."""
    models = {
        name: layers.silver(collection).read()
        for name, collection in COLLECTIONS.items()
    }
    if layers is layers.warehouse.batch:
        models[MEMBERS.name] = silver.typed_members(layers.warehouse)
    return models | {name: layers.gold(mart).read() for name, mart in MARTS.items()}


def _validate_model(
    name: str, models: Mapping[str, DataFrame], now: datetime | None
) -> ModelResult:
    control_total = (
        f"sum({MARTS[name].control_total})" if name in MARTS else "bigint(NULL)"
    )
    outcomes, (row_count, total) = validate_table(
        name,
        SUITE.get(name, []),
        AssertionContext(models, now),
        [F.count("*"), F.expr(control_total)],
    )
    return ModelResult(name, overall_status(outcomes), row_count, total)
