"""User-defined SQL models: queries that are stored as named tables and rebuilt on every run."""

from __future__ import annotations

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.sql_helpers import register_sql_functions
from tillhouse.plans.silver import MEMBERS_VIEW, register_members_view
from tillhouse.sources.warehouse import MODELS_LAYER, TABLES, Warehouse, view_name


def prepare_sql_session(warehouse: Warehouse) -> None:
    """Register all stored tables, the members view and the time functions for use in Spark SQL."""
    warehouse.expose_tables()
    register_members_view(warehouse)
    register_sql_functions(warehouse.spark)


def build_sql_models(warehouse: Warehouse, models: Mapping[str, str]) -> list[str]:
    """Materialize each query as the table ``models.NAME`` and return the names in build order.

    A query may reference anything registered by ``prepare_sql_session``, and other models by name.
    Each model is built once Spark can resolve it, so it runs after its dependencies and never reads
    their stale data. An unknown table or a circular dependency raises ``AnalysisException``.
    """
    reserved = {MEMBERS_VIEW, *map(view_name, TABLES)}
    if invalid := [
        n for n in models if n in reserved or not re.fullmatch("[a-z][a-z0-9_]*", n)
    ]:
        raise ValueError(f"models need free names in lower case, unlike {invalid}")
    prepare_sql_session(warehouse)
    for name in models:
        warehouse.spark.catalog.dropTempView(name)

    built: list[str] = []
    while pending := {name: sql for name, sql in models.items() if name not in built}:
        name, model_df = _find_resolvable_model(warehouse.spark, pending)
        warehouse.store(f"{MODELS_LAYER}.{name}", model_df).expose(name)
        built.append(name)
    return built


def _find_resolvable_model(
    spark: SparkSession, pending: Mapping[str, str]
) -> tuple[str, DataFrame]:
    """Return the name and DataFrame of the first pending model that Spark can resolve.

    Spark logs each failed attempt, so queries that mention the fewest pending models go first.
    """
    errors = []
    for name in sorted(
        pending, key=lambda name: sum(other in pending[name] for other in pending)
    ):
        try:
            return name, spark.sql(pending[name])
        except AnalysisException as error:
            if error.getCondition() != "TABLE_OR_VIEW_NOT_FOUND":
                raise
            errors.append(error)
    raise errors[0]
