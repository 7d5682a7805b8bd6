"""Sessionize each card's checkouts into shopping trips, with a maximum gap of 30 minutes.

Spark's built-in session windows require a watermark, which would drop late receipts. Here a late
receipt can still be added to an existing trip or merge two trips.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.dates import to_local_micros, ym_sql
from tillhouse.operators.conform import conform_to_schema
from tillhouse.plans.merge import staged_with_filter
from tillhouse.schemas import TRANSACTIONS
from tillhouse.sources.keyed_table import KeyedTable
from tillhouse.sources.scratch import staged
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.memory import rows_new_to
from tillhouse.streaming.runner import MicroBatch, run_stream

TRIP_GAP_MINUTES = 30

_GAP = f"INTERVAL {TRIP_GAP_MINUTES} MINUTES"


def track_trips(warehouse: Warehouse, bronze: DataFrame) -> KeyedTable:
    """Update ``live.card_trips``, which is partitioned by trip end month.

    Each micro-batch recomputes and writes only the trips within 30 minutes of its checkouts.
    """
    state_table = warehouse.table("state.checkouts")
    trips_table = warehouse.table("live.card_trips")

    def process_batch(batch: MicroBatch) -> None:
        if not batch.is_pending(state_table):
            return
        checkouts_df = conform_to_schema(
            batch.rows, TRANSACTIONS, state_table.columns
        ).dropna()
        with (
            rows_new_to(state_table, checkouts_df) as deduplicated_df,
            staged_with_filter(deduplicated_df, "card_number") as (new_df, card_filter),
        ):
            # Deduplication depends on the previously processed checkouts, so commit the state last.
            if batch.is_pending(trips_table):
                candidates_df = card_filter.possible(
                    trips_table.read(_get_candidate_months(trips_table, new_df))
                )
                with staged(_find_affected_trips(candidates_df, new_df)) as affected_df:
                    trips_table.apply(
                        _build_trip_changes(
                            affected_df, merge_checkouts_into_trips(affected_df, new_df)
                        ),
                        batch.marks,
                    )
            state_table.append(state_table.clustered(new_df), marks=batch.marks)

    run_stream(bronze, trips_table, "card_trips", process_batch)
    return trips_table


def merge_checkouts_into_trips(
    trips_df: DataFrame, checkouts_df: DataFrame
) -> DataFrame:
    """Merge checkouts not yet counted in any trip into the existing trips.

    Intervals that start in the same 30-minute bucket belong to the same trip, so buckets are
    pre-aggregated. This limits the window to 48 rows per card and day, even for a hot key such as
    a house card.
    """
    intervals_df = trips_df.drop("ym", "trip_id").union(
        checkouts_df.selectExpr(
            "card_number", "transaction_date", "transaction_date", "1"
        )
    )
    buckets_df = _sessionize_intervals(
        intervals_df.withColumn("part", _time_bucket("trip_start"))
    )

    card_window = Window.partitionBy("card_number").orderBy("trip_start")
    max_previous_end = F.max("trip_end").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = buckets_df.withColumn(
        "starts_trip", F.col("trip_start") > max_previous_end + F.expr(_GAP)
    )
    merged_df = _sessionize_intervals(
        flagged_df.withColumn("part", F.count_if("starts_trip").over(card_window))
    )
    trip_id = F.concat_ws("@", "card_number", to_local_micros("trip_start"))
    return merged_df.withColumns({"ym": F.expr(ym_sql("trip_end")), "trip_id": trip_id})


def _time_bucket(timestamp_col: str) -> Column:
    return F.floor(to_local_micros(timestamp_col) / (TRIP_GAP_MINUTES * 60_000_000))


def _sessionize_intervals(intervals_df: DataFrame) -> DataFrame:
    merged_df = intervals_df.groupBy("card_number", "part").agg(
        F.min("trip_start").alias("trip_start"),
        F.max("trip_end").alias("trip_end"),
        F.sum("checkouts").alias("checkouts"),
    )
    return merged_df.drop("part")


def _get_candidate_months(trips_table: KeyedTable, checkouts_df: DataFrame) -> set[str]:
    """Return the month partitions to scan, starting at the earliest checkout minus the trip gap."""
    if trips_table.is_empty:
        return set()
    [(min_month,)] = checkouts_df.selectExpr(
        ym_sql(f"min(transaction_date) - {_GAP}")
    ).collect()
    return {
        month
        for month in trips_table.months_changed(after=0)
        if min_month and int(month) >= int(min_month)
    }


def _find_affected_trips(trips_df: DataFrame, checkouts_df: DataFrame) -> DataFrame:
    """Return the trips within the trip gap of a checkout.

    The join key is card and day, with at most 48 rows per key on each side.
    """
    day = F.expr("CAST(transaction_date AS DATE) AS day")
    buckets_df = checkouts_df.groupBy(
        "card_number", day, _time_bucket("transaction_date")
    ).agg(
        F.expr("min(transaction_date) AS earliest"),
        F.expr("max(transaction_date) AS latest"),
    )
    start_sql = f"trip_start - {_GAP}"
    end_sql = f"trip_end + {_GAP}"
    days_sql = (
        f"explode(sequence(CAST({start_sql} AS DATE), CAST({end_sql} AS DATE))) AS day"
    )
    joined_df = trips_df.selectExpr("*", days_sql).join(
        buckets_df, ["card_number", "day"]
    )
    return (
        joined_df.filter(f"latest >= {start_sql} AND earliest <= {end_sql}")
        .select(*trips_df.columns)
        .distinct()
    )


def _build_trip_changes(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Build the change set from old to new trips. Deleted trips are marked ``checkouts = 0``."""
    tombstones_df = old_df.withColumns(
        {"checkouts": F.lit(0), "old_partition": F.col("ym")}
    )
    grouped = new_df.unionByName(tombstones_df, allowMissingColumns=True).groupBy(
        "trip_id"
    )
    return grouped.agg(
        F.max_by(F.struct(*new_df.columns), "checkouts").alias("trip"),
        F.max("old_partition").alias("old_partition"),
    ).selectExpr("trip.*", "old_partition IS NOT NULL AS is_update", "old_partition")
