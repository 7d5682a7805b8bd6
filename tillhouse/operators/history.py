"""SCD Type 2 history: one row per version of a key, valid from ``valid_from`` until ``valid_to``.

The start is inclusive and the end exclusive; ``valid_to`` is null while a version is open. Deleting
a key from the source does not close its open version.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ChangeRule:
    """Change detection rule that determines when a row creates a new version.

    The version starts at the row's ``time_column``, which must be later than the start of the open
    version. If ``compared`` columns are given, at least one must also differ (null-safe).
    """

    key: str
    time_column: str
    compared: Sequence[str] = ()

    @classmethod
    def by_timestamp(cls, key: str) -> ChangeRule:
        """Detect changes by timestamp only: each increase in ``updated_at`` creates a version."""
        return cls(key, "updated_at")

    @classmethod
    def by_columns(cls, key: str, compared: Sequence[str]) -> ChangeRule:
        """Detect changes by column values, including updates that left ``updated_at`` unchanged."""
        if not compared:
            raise ValueError("name at least one column to compare")
        return cls(key, "loaded_at", tuple(compared))


def build_versions(
    exports: DataFrame, rule: ChangeRule, open_versions: DataFrame | None = None
) -> DataFrame:
    """Build SCD Type 2 versions from ``exports`` (one row per key and load) in load order.

    To extend an existing history, pass its ``open_versions``. They are returned with ``is_new``
    set to false, and closed if superseded. Previously closed versions are not considered.
    """
    candidates = exports.withColumns(
        {"valid_from": F.col(rule.time_column), "is_new": F.lit(True)}
    )
    candidates = candidates.dropna(subset=[rule.key, "valid_from"])
    if open_versions is not None:
        candidates = candidates.unionByName(
            open_versions.withColumn("is_new", F.lit(False)), True
        )

    load_window = Window.partitionBy(rule.key).orderBy("is_new", "loaded_at")
    max_prior_start = F.max("valid_from").over(
        load_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    versions = _filter_by_window(
        candidates, F.coalesce(F.col("valid_from") > max_prior_start, F.lit(True))
    )
    if rule.compared:
        values = F.struct(*rule.compared)
        versions = _filter_by_window(
            versions, ~values.eqNullSafe(F.lag(values).over(load_window))
        )
    return versions.withColumn("valid_to", F.lead("valid_from").over(load_window))


def select_versions(
    history: DataFrame, key: str, key_value: object = None, open_only: bool = False
) -> DataFrame:
    """Filter the history to one key value, to open versions, or both."""
    if key_value is not None:
        history = history.filter(F.col(key) == key_value)
    return history.filter("valid_to IS NULL") if open_only else history


def valid_at(timestamp: Column) -> Column:
    """Return a predicate that is true for versions valid at ``timestamp``."""
    return (F.col("valid_from") <= timestamp) & (
        F.isnull("valid_to") | (timestamp < F.col("valid_to"))
    )


def get_attribute_changes(history: DataFrame, key: str, column: str) -> DataFrame:
    """Return each key's first version and every later version in which ``column`` changed.

    Adds the ``previous`` value and ``change_no``, which is 0 for the first version.
    """
    version_window = Window.partitionBy(key).orderBy("valid_from")
    with_previous = history.withColumns(
        {
            "previous": F.lag(column).over(version_window),
            "change_no": F.row_number().over(version_window),
        }
    )
    changes = with_previous.filter(f"change_no = 1 OR NOT {column} <=> previous")
    return changes.withColumn(
        "change_no", F.row_number().over(version_window).cast("bigint") - 1
    )


def _filter_by_window(df: DataFrame, window_condition: Column) -> DataFrame:
    return df.withColumn("_kept", window_condition).filter("_kept").drop("_kept")
