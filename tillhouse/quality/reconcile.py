"""Reconciliation checks: stream vs. batch, summaries vs. receipts, and summaries vs. members."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.entities import resolve_card_holders
from tillhouse.analytics.marts import Mart
from tillhouse.functions.dates import ym_sql
from tillhouse.functions.measures import line_amount, member_number, sale_date, total
from tillhouse.operators.changes import union_all
from tillhouse.operators.conform import DOCUMENT_HASH, conform_to_schema
from tillhouse.operators.versions import (
    parse_versions,
    first_per_key,
    order_by_latest_load,
    deduplicate_bronze_per_load,
    get_merged_rows,
    with_merge_outcome,
)
from tillhouse.quality.monitoring import row_counts
from tillhouse.schemas import SUMMARIES, TRANSACTIONS, Collection
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SilverPaths:
    """One collection's Silver rows on the stream path and on the batch path."""

    collection: Collection
    stream: DataFrame
    batch: DataFrame

    @classmethod
    def replayed(
        cls, bronze_df: DataFrame, collection: Collection, columns: Sequence[str] = ()
    ) -> SilverPaths:
        """Replay all loads in ``bronze_df`` through both paths, parsing the data only once."""
        versions_df = materialize(parse_versions(bronze_df, collection, columns))
        batch_df = first_per_key(versions_df, [collection.key], order_by_latest_load())
        return cls(collection, get_merged_rows(versions_df, collection.key), batch_df)

    @classmethod
    def disputed(cls, bronze_df: DataFrame, collection: Collection) -> SilverPaths:
        """Like ``replayed``, but only for keys where the paths select rows from different loads.

        These few rows are identified from keys and timestamps alone; only they are fully parsed.
        """
        key = collection.key
        version_cols = ["loaded_at", DOCUMENT_HASH]
        latest_sql = f"max(struct({', '.join(version_cols)}))"
        conflicts_df = materialize(
            with_merge_outcome(
                deduplicate_bronze_per_load(bronze_df, collection, [key]), key
            )
            .groupBy(key)
            .agg(
                F.expr(f"{latest_sql} FILTER (WHERE outcome != 'ignored') AS stream"),
                F.expr(f"{latest_sql} AS batch"),
            )
            .filter("stream != batch")
            .unpivot(key, None, "path", "pick")
            .select(key, "path", "pick.*")
        )
        hashed_df = conform_to_schema(
            bronze_df, collection, [*bronze_df.columns, DOCUMENT_HASH]
        )
        deduplicated_df = deduplicate_bronze_per_load(
            hashed_df.join(conflicts_df, version_cols, "left_semi"), collection
        )
        df = materialize(deduplicated_df.join(conflicts_df, [key, *version_cols]))
        return cls(
            collection, df.filter("path = 'stream'"), df.filter("path = 'batch'")
        )

    def row_counts(self) -> DataFrame:
        """Return each path's row count. Only the stream path keeps every null-key row."""
        return row_counts({"stream": self.stream, "batch": self.batch}).toDF(
            "path", "row_count"
        )

    def differences(self) -> DataFrame:
        """Return the keys whose content differs between the paths, with the differing columns."""
        key_sql = f"{self.collection.key} AS row_key"
        joined_df = self.stream.selectExpr(key_sql, "struct(*) AS stream").join(
            self.batch.selectExpr(key_sql, "struct(*) AS batch"), "row_key"
        )
        comparisons_sql = ", ".join(
            f"IF(stream.{name} <=> batch.{name}, NULL, '{name}')"
            for name in self.collection.content_columns
        )
        diff_df = joined_df.selectExpr(
            "row_key",
            f"concat_ws(',', {comparisons_sql}) AS differing_columns",
            "stream.updated_at AS stream_updated_at",
            "batch.updated_at AS batch_updated_at",
            "stream.loaded_at AS stream_loaded_at",
            "batch.loaded_at AS batch_loaded_at",
        )
        return diff_df.filter("differing_columns != ''")


def count_rows_by_path(bronze_df: DataFrame, collection: Collection) -> DataFrame:
    """Return the Silver ``row_count`` for each ``path``. Counts differ only in null-key rows.

    ``stream`` keeps all of them, ``batch`` keeps one per load, and ``full_refresh`` one in total.
    """
    key = collection.key
    grouped = conform_to_schema(bronze_df, collection, [key, "loaded_at"]).groupBy(
        key, F.when(F.isnull(key), F.col("loaded_at"))
    )
    counts_df = grouped.count().selectExpr(
        f"zeroifnull(sum(IF({key} IS NULL, count, 1))) AS stream",
        "count(*) AS batch",
        f"count({key}) + least(count_if({key} IS NULL), 1) AS full_refresh",
    )
    return counts_df.unpivot([], None, "path", "row_count")


def flag_version_regressions(
    after_df: DataFrame, before_df: DataFrame, collection: Collection
) -> DataFrame:
    """Select audit columns from Silver and flag rows whose key had a later ``updated_at`` before."""
    key = F.col(collection.key).alias("row_key")
    amount_exprs = {TRANSACTIONS: line_amount(), SUMMARIES: F.col("purchase_amount")}
    amount = amount_exprs.get(collection, F.expr("bigint(NULL)")).alias("amount")
    df = after_df.select(key, "ym", "updated_at", "load_date", amount)
    previous_max_df = before_df.groupBy(key).agg(F.max("updated_at").alias("newest"))
    regression_sql = "coalesce(newest > updated_at, newest IS NOT NULL) AS went_back"
    return df.join(previous_max_df, "row_key", "left").selectExpr(
        *df.columns, regression_sql
    )


def diff_marts(stream_df: DataFrame, batch_df: DataFrame, mart: Mart) -> DataFrame:
    """Return one row per mart key and ``measure`` that differs between the paths.

    A row missing from one path has null values on that side.
    """
    unpivoted_dfs = [
        df.unpivot(list(mart.keys), list(mart.measures), "measure", value_col)
        for df, value_col in ((stream_df, "stream_value"), (batch_df, "batch_value"))
    ]
    combined_df = (
        union_all(unpivoted_dfs)
        .groupBy(*mart.keys, "measure")
        .agg(
            F.max("stream_value").alias("stream_value"),
            F.max("batch_value").alias("batch_value"),
        )
    )
    return combined_df.filter("NOT stream_value <=> batch_value")


def active_month_shift(summaries_df: DataFrame) -> DataFrame:
    """Compare the active member mart's monthly counts with the members who purchased that month.

    The mart groups by the month a summary was created, and most are created the day after the
    purchase. Purchases on a month's last day, and restated summaries, thus count in a later month.
    """
    purchases_df = summaries_df.filter("has_purchased AND member_id IS NOT NULL")
    stack_months_sql = (
        f"stack(2, ym, true, {ym_sql('summary_date')}, false) AS (ym, by_mart)"
    )
    member_months_df = (
        purchases_df.selectExpr("member_id", stack_months_sql)
        .dropna(subset="ym")
        .groupBy("ym", "member_id")
        .agg(F.expr("any(by_mart) AS counted"), F.expr("any(NOT by_mart) AS purchased"))
    )
    return member_months_df.groupBy("ym").agg(
        F.expr("count_if(counted) AS counted_members"),
        F.expr("count_if(purchased) AS purchasing_members"),
        F.expr("count_if(NOT purchased) AS counted_without_purchase"),
        F.expr("count_if(NOT counted) AS purchased_uncounted"),
    )


def reconcile_summaries_with_receipts(
    summaries_df: DataFrame, lines_df: DataFrame, members_df: DataFrame
) -> DataFrame:
    """Return the member-days where the summary amount differs from the card's receipt line total."""
    summary_amounts_df = summaries_df.selectExpr(
        "member_id",
        "CAST(summary_date AS DATE) AS day",
        "zeroifnull(purchase_amount) AS summary_amount",
    )
    holders_df = resolve_card_holders(members_df).select(
        "card_number", member_number().alias("member_id")
    )
    line_totals_df = (
        lines_df.groupBy("card_number", sale_date().alias("day"))
        .agg(total("amount_include_tax").alias("line_amount"))
        .join(holders_df, "card_number")
    )
    daily_df = (
        union_all([summary_amounts_df, line_totals_df])
        .dropna(subset=["member_id", "day"])
        .groupBy("member_id", "day")
        .agg(
            *[
                F.sum(column).alias(column)
                for column in ("summary_amount", "line_amount")
            ]
        )
    )
    finding_sql = """CASE WHEN summary_amount IS NULL THEN 'only_lines'
                      WHEN line_amount IS NULL AND summary_amount != 0 THEN 'only_summary'
                      WHEN summary_amount != line_amount THEN 'differs' END AS finding"""
    return daily_df.selectExpr("*", finding_sql).dropna(subset="finding")


def orphan_summaries(
    summaries_df: DataFrame, member_exports_df: DataFrame
) -> DataFrame:
    """Return the summaries whose member is missing from the latest member export.

    ``member_exports_df`` holds ``member_id`` and ``loaded_at`` for all exports, so
    ``last_listed_at`` distinguishes a former member from an ID that was never seen.
    """
    last_seen_df = materialize(
        member_exports_df.groupBy(member_number().alias("member_id")).agg(
            F.max("loaded_at").alias("last_listed_at")
        )
    )
    latest_export_time = last_seen_df.agg(F.max("last_listed_at")).scalar()
    return (
        summaries_df.dropna(subset="member_id")
        .join(last_seen_df, "member_id", "left")
        .filter(
            F.isnull("last_listed_at") | (F.col("last_listed_at") < latest_export_time)
        )
        .select("_id", "member_id", "summary_date", "purchase_amount", "last_listed_at")
    )
