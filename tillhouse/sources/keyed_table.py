"""A merge-on-read table with one row per key, where upsert cost scales with the batch size.

Inserts are appended to their month's partition. Updates are appended to a separate corrections
partition and supersede the existing rows at read time. ``fold`` is the separate compaction job
that merges the corrections into the monthly partitions.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import from_micros
from tillhouse.operators.bloom import BloomFilter
from tillhouse.operators.versions import first_per_key
from tillhouse.sources.scratch import parse_schema
from tillhouse.sources.table import Marks, Partition, Table

_CORRECTIONS = "corrections"
_LOCATION_SCHEMA = "written_by bigint, folder string"


@dataclass(frozen=True)
class MergeCounts:
    """The number of rows inserted and updated by a merge."""

    inserted: int = 0
    updated: int = 0

    def __add__(self, other: MergeCounts) -> MergeCounts:
        return MergeCounts(self.inserted + other.inserted, self.updated + other.updated)


def in_months(months: Collection[Partition]) -> Column:
    """Return a null-safe predicate for ``ym`` being in ``months``, which may include None."""
    return F.coalesce("ym", F.lit("")).isin([month or "" for month in months])


class KeyedTable:
    """A table partitioned by month (``ym``) whose non-null ``key`` values are unique.

    A correction that matches the SQL predicate ``removed_if`` is a tombstone that deletes its row.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: str,
        removed_if: str = "false",
    ):
        self.spark = spark
        self.path = path
        self.key = key
        self.stored = Table(
            spark, path, f"{schema}, {_LOCATION_SCHEMA}", partition_by="folder"
        )
        self._removed_if = removed_if

    @property
    def schema(self) -> str:
        return self.stored.schema.removesuffix(f", {_LOCATION_SCHEMA}")

    @property
    def columns(self) -> list[str]:
        return self.stored.columns[:-2]

    @property
    def writes(self) -> int:
        return self.stored.writes

    @property
    def marks(self) -> Marks:
        return self.stored.marks

    @property
    def is_empty(self) -> bool:
        return not self.stored.partitions

    @property
    def pending_corrections(self) -> int:
        """The number of correction rows awaiting compaction by ``fold``."""
        return self.marks.get("pending_corrections", 0)

    @property
    def high_water(self) -> datetime | None:
        """The high-water mark: the maximum ``loaded_at`` written, if the table has that column."""
        micros = self.marks.get("high_water")
        return None if micros is None else from_micros(micros)

    def months_changed(self, after: int) -> set[Partition]:
        """Return the months with inserts, updates or deletes since write number ``after``."""
        last_write_by_month = self.marks.get("months", {})
        return {
            month or None
            for month, write in last_write_by_month.items()
            if write > after
        }

    def read(self, months: Collection[Partition] | None = None) -> DataFrame:
        """Read current rows, optionally by month. Only possibly corrected rows are shuffled."""
        base_df = self._in_own_folders(months)
        if not self.pending_corrections:
            return base_df
        corrections_df = self.stored.read({_CORRECTIONS})
        key_filter = BloomFilter(corrections_df, self.key, self.pending_corrections)
        unmatched_df = key_filter.possible(base_df).join(
            corrections_df, self.key, "left_anti"
        )
        latest_df = self._latest(corrections_df)
        if months is not None:
            latest_df = latest_df.filter(in_months(months))
        return (
            key_filter.impossible(base_df)
            .unionByName(unmatched_df)
            .unionByName(latest_df)
        )

    def read_keyless(self) -> DataFrame:
        return self._in_own_folders().filter(F.isnull(self.key))

    def look_up(self, key_filter: BloomFilter) -> DataFrame:
        """Return the current rows whose keys pass the Bloom filter. No other rows are shuffled."""
        return self._latest(
            key_filter.possible(self.stored.read().filter(F.isnotnull(self.key)))
        )

    def create(self) -> None:
        self.stored.create()

    def expose(self, view: str) -> None:
        self.stored.expose(view, self.read)

    def discard_replaced(self) -> list[str]:
        return self.stored.discard_replaced()

    def apply(self, changes: DataFrame, marks: Marks | None = None) -> MergeCounts:
        """Upsert ``changes`` and commit them with ``marks``. An empty batch commits nothing.

        If ``is_update`` is true, the row replaces the existing row with the same key, whose month
        is given by ``old_partition``. Existing data is neither read nor rewritten.
        """
        metrics = Observation()
        self.stored.append(
            self._placed(changes, self.columns, metrics),
            marks=lambda: {
                **self._position(metrics.get, continued=True),
                **(marks or {}),
            },
            audit=lambda: metrics.get["rows"] > 0,
        )
        return MergeCounts(
            metrics.get["rows"] - metrics.get["updated"], metrics.get["updated"]
        )

    def overwrite(
        self,
        df: DataFrame,
        marks: Marks | None = None,
        audit: Callable[[], bool] = lambda: True,
        schema: str | None = None,
        clustered: bool = False,
    ) -> bool:
        """Replace all rows and corrections.

        Set ``clustered`` to skip the shuffle if ``df`` is already clustered by month. See
        ``Table.write`` for the other options.
        """
        metrics = Observation()
        columns = parse_schema(schema or self.schema).names
        return self.stored.overwrite(
            self._placed(as_inserts(df), columns, metrics, clustered),
            marks=lambda: {
                **self._position(metrics.get, continued=False),
                **(marks or {}),
            },
            audit=audit,
            schema=schema and f"{schema}, {_LOCATION_SCHEMA}",
        )

    def fold(self) -> set[Partition]:
        """Compact pending corrections and return the rewritten months. Read results are unchanged."""
        months = {month or None for month in self.marks.get("corrected_months", [])}
        if months:
            location_columns = {
                "written_by": F.lit(self.writes + 1),
                "folder": F.col("ym"),
            }
            self.stored.write(
                self.stored.clustered(self.read(months).withColumns(location_columns)),
                replace={*months, _CORRECTIONS},
                marks={"pending_corrections": 0, "corrected_months": []},
            )
        return months

    def _in_own_folders(self, months: Collection[Partition] | None = None) -> DataFrame:
        """Read the monthly partitions, deriving ``ym`` from ``folder`` for partition pruning."""
        partitions = (
            self.stored.partitions - {_CORRECTIONS} if months is None else months
        )
        columns = ["folder AS ym" if name == "ym" else name for name in self.columns]
        return self.stored.read(partitions).selectExpr(*columns)

    def _latest(self, df: DataFrame) -> DataFrame:
        latest_df = first_per_key(df, [self.key], [F.desc("written_by")])
        return latest_df.filter(f"NOT ({self._removed_if})").selectExpr(*self.columns)

    def _placed(
        self,
        changes: DataFrame,
        columns: list[str],
        metrics: Observation,
        clustered: bool = False,
    ) -> DataFrame:
        """Assign each row to its target partition and attach an observation for write metrics."""
        output_df = changes.selectExpr(
            *columns,
            "old_partition",
            f"{self.writes + 1} AS written_by",
            f"IF(is_update, '{_CORRECTIONS}', ym) AS folder",
        )
        is_update = f"folder = '{_CORRECTIONS}'"
        loaded_at_expr = (
            "unix_micros(loaded_at)" if "loaded_at" in columns else "bigint(NULL)"
        )
        return (
            output_df if clustered else output_df.hint("rebalance", "folder")
        ).observe(
            metrics,
            F.expr("count(*) AS rows"),
            F.expr(f"count_if({is_update}) AS updated"),
            F.expr(f"max({loaded_at_expr}) AS high_water"),
            F.expr("collect_set(coalesce(ym, '')) AS months"),
            F.expr(f"collect_set(IF({is_update}, coalesce(ym, ''), NULL)) AS entered"),
            F.expr(
                f"collect_set(IF({is_update}, coalesce(old_partition, ''), NULL)) AS left"
            ),
        )

    def _position(self, metrics: dict, continued: bool) -> Marks:
        """Compute the table's own marks after an append (if ``continued``) or an overwrite."""
        previous = self.marks if continued else {}
        last_write_by_month = self.marks.get("months", {})
        changed = [
            *metrics["months"],
            *metrics["left"],
            *([] if continued else last_write_by_month),
        ]
        corrected = {
            *previous.get("corrected_months", []),
            *metrics["entered"],
            *metrics["left"],
        }
        high_water_marks = {previous.get("high_water"), metrics["high_water"]} - {None}
        return {
            "months": last_write_by_month | dict.fromkeys(changed, self.writes + 1),
            "corrected_months": sorted(corrected),
            "pending_corrections": previous.get("pending_corrections", 0)
            + metrics["updated"],
            "high_water": max(high_water_marks, default=None),
        }


def as_inserts(df: DataFrame) -> DataFrame:
    """Flag every row as an insert for ``KeyedTable.apply``."""
    return df.withColumns(
        {"is_update": F.lit(False), "old_partition": F.expr("string(NULL)")}
    )
