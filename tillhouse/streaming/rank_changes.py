"""Emit an event whenever a member's rank in an export differs from their last known rank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.versions import first_per_key, deduplicate_bronze_per_load
from tillhouse.schemas import MEMBER_RANKS, MEMBERS
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import MicroBatch, run_stream


def track_rank_changes(warehouse: Warehouse, bronze: DataFrame) -> Table:
    """Append rank changes to ``live.rank_changes``.

    The stream must deliver complete exports in order; a micro-batch may contain any number of them.
    """
    state_table = warehouse.table("state.last_ranks")
    events_table = warehouse.table("live.rank_changes")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_pending(state_table):
            return
        ranks_df = deduplicate_bronze_per_load(
            batch.rows, MEMBERS, ["member_rank"]
        ).dropna(subset="member_rank")
        with staged(ranks_df.select(*state_table.columns)) as new_df:
            history_df = state_table.read().unionByName(new_df)
            # The events are derived from the previous state, so they must be committed first.
            if batch.is_pending(events_table):
                events_table.append(_detect_rank_changes(history_df), marks=batch.marks)
            latest_df = first_per_key(history_df, ["member_id"], [F.desc("loaded_at")])
            state_table.overwrite(latest_df, marks=batch.marks)

    run_stream(bronze, events_table, "rank_changes", process_batch)
    return events_table


def _detect_rank_changes(history_df: DataFrame) -> DataFrame:
    previous_rank = F.lag("member_rank").over(
        Window.partitionBy("member_id").orderBy("loaded_at")
    )
    transitions_df = history_df.withColumns(
        {"old_rank": previous_rank, "new_rank": F.col("member_rank")}
    )
    rank_order = F.lit(list(MEMBER_RANKS))
    old_pos, new_pos = (
        F.array_position(rank_order, F.col(name)) for name in ("old_rank", "new_rank")
    )
    direction = (
        F.when(F.least(old_pos, new_pos) == 0, "other")
        .when(new_pos > old_pos, "up")
        .otherwise("down")
    )
    return transitions_df.filter("old_rank != new_rank").withColumn(
        "direction", direction
    )
