"""Data quality queries: assertions, monitoring, source audits and reconciliation."""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS, get_required_columns
from tillhouse.functions.dates import get_scheduled_run_time
from tillhouse.operators.changes import union_all
from tillhouse.operators.versions import parse_versions
from tillhouse.parallel import run_together
from tillhouse.quality import documents, monitoring, reconcile, suite
from tillhouse.quality.assertions import assertion_results_to_df
from tillhouse.quality.receipts import find_invalid_receipts
from tillhouse.queries.inputs import (
    AMOUNT_COLUMNS,
    lines,
    members,
    union_table_reports,
    summaries,
)
from tillhouse.queries.reporting_period import REPORTING_DAY
from tillhouse.schemas import (
    COLLECTIONS,
    MEMBERS,
    MERGED_COLLECTIONS,
    TRANSACTIONS,
    Collection,
)
from tillhouse.sources.archive import open_archive
from tillhouse.sources.scratch import materialize
from tillhouse.sources.warehouse import QUALITY_LOG, Warehouse

# Delay between the nightly run and the Bronze volume check.
VOLUME_CHECK_DELAY = timedelta(hours=1)

# The audit window ends on the reporting day. The freshness window extends a few days further so
# that it covers the last load going stale.
AUDITED_DAYS = 7
FRESHNESS_DAYS = 10


def assertion_suite(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Run all assertions on current Silver and Gold, using the nightly run time for ``day``."""
    archive = open_archive(spark, data_dir)

    def materialize_silver(collection: Collection) -> DataFrame:
        columns = sorted(
            {*suite.asserted_columns(collection), *get_required_columns(collection)}
        )
        return materialize(archive.current(collection, *columns))

    steps = [
        partial(materialize_silver, collection) for collection in COLLECTIONS.values()
    ]
    tables = dict(zip(COLLECTIONS, run_together(spark, steps)))
    tables |= {name: mart.build(tables) for name, mart in MARTS.items()}
    return assertion_results_to_df(
        spark, suite.check_tables(tables, now=get_scheduled_run_time(day))
    )


def failing_rows_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows that fail a not-null or accepted-values check."""
    archive = open_archive(spark, data_dir)
    return union_all(
        suite.find_failing_rows(
            archive.current(c, *suite.asserted_columns(c), "load_date"), c
        )
        for c in COLLECTIONS.values()
    )


def unfit_values_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current documents that fail strict validation so they can be fixed at the source."""
    archive = open_archive(spark, data_dir)
    return union_table_reports(
        lambda c: documents.find_invalid_values(archive.bronze(c), c)
    )


def future_dated_transactions(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Find current receipt lines that are future-dated as of the nightly run for ``day``."""
    bronze_df = open_archive(spark, data_dir).bronze(TRANSACTIONS)
    return suite.find_future_dated_lines(bronze_df, get_scheduled_run_time(day))


def receipt_integrity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find receipts with missing or duplicate lines, conflicting headers or wrong tax totals."""
    header_columns = ("transaction_id", "store_code", "card_number", "transaction_date")
    tax_columns = ("tax_rate", "amount_exclude_tax", "amount_include_tax")
    return find_invalid_receipts(
        lines(spark, data_dir, "item_index", *header_columns, *tax_columns)
    )


def bronze_volume_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check Bronze volumes after each load date's nightly run and return the quality log."""
    loads = open_archive(spark, data_dir).load_stamps()
    warehouse = Warehouse.temporary(spark)
    date_rows = union_all(loads.values()).select("load_date").distinct().collect()
    check_times = [
        get_scheduled_run_time(row.load_date) + VOLUME_CHECK_DELAY for row in date_rows
    ]
    monitoring.check_past_volumes(warehouse, loads, check_times)
    return warehouse.read(QUALITY_LOG)


def source_freshness(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Report hourly freshness per Bronze table for the week ending ``day`` and a few days after."""
    start = datetime.combine(day - timedelta(days=AUDITED_DAYS - 1), time(), UTC)
    check_times = [start + timedelta(hours=n) for n in range(FRESHNESS_DAYS * 24 + 1)]
    return monitoring.check_freshness(
        open_archive(spark, data_dir).load_stamps(), check_times
    )


def load_log_audit(
    spark: SparkSession, data_dir: str, day: date = REPORTING_DAY
) -> DataFrame:
    """Report missing dates in the week ending ``day``, and empty, unlogged or duplicate loads."""
    archive = open_archive(spark, data_dir)
    expected_dates = [day - timedelta(days=n) for n in range(AUDITED_DAYS)]
    return monitoring.audit_load_log(
        archive.table("load_log"), archive.load_stamps(), expected_dates
    )


def schema_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields and JSON types in the source with the Silver schema."""
    archive = open_archive(spark, data_dir)
    return union_table_reports(
        lambda c: documents.detect_schema_drift(archive.bronze(c), c)
    )


def duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find keys that are duplicated within a single load."""
    archive = open_archive(spark, data_dir)
    return union_table_reports(lambda c: documents.duplicate_keys(archive.bronze(c), c))


def merge_outcome_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each load by streaming merge outcome."""
    archive = open_archive(spark, data_dir)
    return union_table_reports(
        lambda c: documents.count_merge_outcomes(archive.bronze(c), c),
        MERGED_COLLECTIONS,
    )


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report late-arriving lines by store and how much each load restates earlier months."""
    archive = open_archive(spark, data_dir)
    columns = ["load_date", "transaction_date", "ym", "store_code", *AMOUNT_COLUMNS]
    versions_df = parse_versions(archive.bronze(TRANSACTIONS), TRANSACTIONS, columns)
    return documents.find_late_arrivals(
        versions_df, min(archive.load_times(TRANSACTIONS), default=None)
    )


def line_correction_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count corrections to re-sent receipt lines by load and column."""
    deduplicated_df = open_archive(spark, data_dir).winners(
        TRANSACTIONS, *TRANSACTIONS.field_names
    )
    return documents.count_column_corrections(deduplicated_df, TRANSACTIONS)


def active_month_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the active member mart against members' actual purchase months."""
    return reconcile.active_month_shift(summaries(spark, data_dir, "ym"))


def orphan_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find current summaries with no matching member."""
    archive = open_archive(spark, data_dir)
    return reconcile.orphan_summaries(
        summaries(spark, data_dir, "_id", "purchase_amount"),
        archive.typed(MEMBERS, "member_id", "loaded_at"),
    )


def summary_receipt_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mismatches between summaries and receipt lines by member and date."""
    return reconcile.reconcile_summaries_with_receipts(
        summaries(spark, data_dir, "purchase_amount"),
        lines(spark, data_dir, "card_number", "transaction_date", "amount_include_tax"),
        members(spark, data_dir),
    )


def reconcile_silver_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find Silver rows that differ between the stream and batch paths."""
    archive = open_archive(spark, data_dir)

    def diff_paths(collection: Collection) -> DataFrame:
        return reconcile.SilverPaths.disputed(
            archive.bronze(collection), collection
        ).differences()

    return union_table_reports(diff_paths, MERGED_COLLECTIONS)


def silver_path_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count Silver rows per table for the stream path, the batch path and a full refresh."""
    archive = open_archive(spark, data_dir)
    return union_table_reports(
        lambda c: reconcile.count_rows_by_path(archive.bronze(c), c), MERGED_COLLECTIONS
    )


def reconcile_gold_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find mart values that differ between the stream and batch paths."""
    archive = open_archive(spark, data_dir)
    stream_tables = {
        MEMBERS.name: archive.current(MEMBERS, *get_required_columns(MEMBERS))
    }
    batch_tables = dict(stream_tables)
    for c in MERGED_COLLECTIONS:
        paths = reconcile.SilverPaths.replayed(
            archive.bronze(c), c, get_required_columns(c)
        )
        stream_tables[c.name], batch_tables[c.name] = paths.stream, paths.batch
    diff_df = union_all(
        reconcile.diff_marts(
            mart.build(stream_tables), mart.build(batch_tables), mart
        ).withColumn("mart", F.lit(name))
        for name, mart in MARTS.items()
    )
    return diff_df.select(
        "mart",
        "ym",
        "member_id",
        "member_name",
        "measure",
        "stream_value",
        "batch_value",
    )
