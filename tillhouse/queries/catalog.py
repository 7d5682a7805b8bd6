"""Registry of queries by name, built from the public functions of this package's topic modules."""

from __future__ import annotations

from collections.abc import Callable
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

from tillhouse.queries import (
    estimates,
    gold,
    loading,
    members,
    quality,
    reports,
    silver,
    streams,
    upkeep,
)

QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: query
    for module in (
        loading,
        silver,
        gold,
        members,
        upkeep,
        quality,
        reports,
        streams,
        estimates,
    )
    for name, query in getmembers(module, isfunction)
    if query.__module__ == module.__name__ and not name.startswith("_")
}
