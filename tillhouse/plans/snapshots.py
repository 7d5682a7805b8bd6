"""Maintain member history as a Type 2 slowly changing dimension (SCD) table.

The table is partitioned by ``is_open``. Applying an export overwrites the open versions and appends
the newly closed ones, so the cost does not grow with the length of the history.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from datetime import date

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_local_micros
from tillhouse.functions.measures import total
from tillhouse.operators.changes import union_all
from tillhouse.operators.history import ChangeRule, build_versions
from tillhouse.operators.versions import (
    parse_versions,
    deduplicate_bronze_per_load,
    deduplicate_versions_per_load,
)
from tillhouse.schemas import MEMBERS
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import (
    MEMBER_HISTORY,
    SNAPSHOT_LOG,
    Warehouse,
    plain_table,
)

_OPEN_PARTITIONS = {"true"}


def apply_exports(history: Table, exports_df: DataFrame, rule: ChangeRule) -> int:
    """Apply exports with one row per key and load; return the number of versions opened.

    This is idempotent: reapplying an export opens no versions and commits nothing.
    """
    metrics = Observation()
    versions_df = build_versions(exports_df, rule, history.read(_OPEN_PARTITIONS))
    versions_df = versions_df.withColumn("is_open", F.isnull("valid_to"))
    versions_df = versions_df.observe(metrics, F.count_if("is_new").alias("opened"))
    history.write(
        versions_df,
        _OPEN_PARTITIONS,
        audit=lambda: metrics.get["opened"] > 0,
        schema=history.schema,
    )
    return metrics.get["opened"]


def snapshot_members(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Apply the member exports in ``bronze`` in order, opening a version per newer ``updated_at``."""
    snapshot_typed_members(warehouse, parse_versions(bronze, MEMBERS))
    return warehouse.table(MEMBER_HISTORY)


def snapshot_typed_members(warehouse: Warehouse, members_df: DataFrame) -> int:
    """Snapshot members already parsed by ``parse_versions``; return the number of versions opened."""
    version_id = F.sha2(
        F.concat_ws("|", MEMBERS.key, to_local_micros("updated_at")), 256
    )
    exports_df = deduplicate_versions_per_load(members_df, MEMBERS.key).withColumns(
        {"scd_id": version_id, "scd_updated_at": F.col("updated_at")}
    )
    history = warehouse.table(MEMBER_HISTORY)
    return apply_exports(history, exports_df, ChangeRule.by_timestamp(MEMBERS.key))


@dataclass(frozen=True)
class SnapshotCounts:
    """Metrics for one snapshot run.

    ``rows_in`` counts input rows, of which ``unusable`` lack an ID or update timestamp. Members in
    the remaining rows are counted as ``added``, ``changed`` or ``unchanged``; ``absent`` members
    appear only in the history. ``versions`` and ``open_versions`` count history rows after the run.
    """

    rows_in: int
    unusable: int
    added: int
    changed: int
    unchanged: int
    absent: int
    versions: int
    open_versions: int


def run_snapshot(warehouse: Warehouse, day: date) -> SnapshotCounts:
    """Update only the member history from Bronze and log the run's metrics for ``day``.

    The update is not gated by assertions, and the history table is shared with the batch path.
    """
    history = warehouse.table(MEMBER_HISTORY)
    existing_df = history.read(_OPEN_PARTITIONS).selectExpr(
        MEMBERS.key, "true AS is_known"
    )
    with staged(
        parse_versions(warehouse.latest_member_export(), MEMBERS)
    ) as members_df:
        is_usable = "member_id IS NOT NULL AND updated_at IS NOT NULL AS is_usable"
        combined_df = union_all(
            [members_df.selectExpr(MEMBERS.key, is_usable), existing_df]
        )
        member_counts_df = combined_df.groupBy(MEMBERS.key).agg(
            F.expr("count(is_usable) AS listed"),
            F.expr("count_if(is_usable) AS usable"),
            F.expr("count(is_known) > 0 AS is_known"),
        )
        rows_in, unusable, usable_members, added, absent = member_counts_df.agg(
            total("listed"),
            total(F.expr("listed - usable")),
            F.expr("count_if(usable > 0)"),
            F.expr("count_if(usable > 0 AND NOT is_known)"),
            F.expr("count_if(listed = 0)"),
        ).first()
        opened = snapshot_typed_members(warehouse, members_df)

    history_counts = history.read().selectExpr("count(*)", "count_if(is_open)").first()
    counts = SnapshotCounts(
        rows_in,
        unusable,
        added,
        opened - added,
        usable_members - opened,
        absent,
        *history_counts,
    )
    warehouse.log(SNAPSHOT_LOG, [(day, *astuple(counts))])
    return counts


def snapshot_member_columns(
    warehouse: Warehouse, bronze: DataFrame, compared: Sequence[str]
) -> Table:
    """Like ``snapshot_members``, but open a version whenever a ``compared`` column changes.

    Each list of tracked columns has its own history table. Versions are valid from the load time.
    """
    rule = ChangeRule.by_columns(MEMBERS.key, compared)
    member_schema = MEMBERS.schema([MEMBERS.key, *compared])
    schema = (
        f"{member_schema}, valid_from timestamp, valid_to timestamp, is_open boolean"
    )
    name = f"snapshots.members_by_{'_'.join(compared)}"
    history = warehouse.declare(name, plain_table(schema, partition_by="is_open"))
    apply_exports(history, deduplicate_bronze_per_load(bronze, MEMBERS, compared), rule)
    return history
