"""Date helpers. The business day starts at midnight in Tokyo, regardless of session time zone.

Business times are local ``timestamp_ntz`` values. Audit timestamps, such as ``loaded_at``, are
instants and are always passed to Python as timezone-aware datetimes.
"""

from __future__ import annotations

from datetime import UTC, date, datetime, time, timedelta
from zoneinfo import ZoneInfo

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TIMEZONE = "Asia/Tokyo"
NIGHTLY_RUN_AT = time(1, 0)

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def resolve_now(now: datetime | None = None) -> datetime:
    """Return ``now``, or the current time, in UTC. Naive datetimes are rejected as ambiguous."""
    if now is None:
        return datetime.now(UTC)
    if now.tzinfo is None:
        raise ValueError(f"{now} has no time zone")
    return now.astimezone(UTC)


def from_micros(micros: int) -> datetime:
    """Convert a ``unix_micros`` value to a UTC datetime."""
    return _EPOCH + timedelta(microseconds=micros)


def previous_day(now: datetime | None = None) -> date:
    """Return yesterday in the business time zone, the default load date for a nightly run."""
    return resolve_now(now).astimezone(ZoneInfo(BUSINESS_TIMEZONE)).date() - timedelta(
        days=1
    )


def get_scheduled_run_time(day: date) -> datetime:
    """Return the UTC time of the nightly run for ``day``, scheduled early the next local day."""
    run_at = datetime.combine(
        day + timedelta(days=1), NIGHTLY_RUN_AT, ZoneInfo(BUSINESS_TIMEZONE)
    )
    return run_at.astimezone(UTC)


def scheduled_run_time_column(date_col: str) -> Column:
    """Return the equivalent of ``get_scheduled_run_time`` for a date column."""
    return F.expr(
        f"timestamp(concat(date_add({date_col}, 1), ' {NIGHTLY_RUN_AT} {BUSINESS_TIMEZONE}'))"
    )


def start_of_day(day: date) -> datetime:
    """Return the start of ``day`` in the business time zone."""
    return datetime.combine(day, time(), ZoneInfo(BUSINESS_TIMEZONE))


def local_timestamp_literal(now: datetime | None = None) -> Column:
    """Return ``now`` as a business-time literal, for comparison with ``timestamp_ntz`` columns."""
    local_time = (
        resolve_now(now).astimezone(ZoneInfo(BUSINESS_TIMEZONE)).replace(tzinfo=None)
    )
    return F.lit(local_time.isoformat()).cast("timestamp_ntz")


def to_local_micros(column: str) -> Column:
    """Convert a local timestamp to microseconds since 1970, ignoring session time zone DST gaps."""
    seconds = f"CAST({column} - TIMESTAMP_NTZ '1970-01-01' AS DECIMAL(18, 6))"
    return F.expr(f"CAST({seconds} * 1000000 AS BIGINT)")


def timezone_sql(zone: str) -> str:
    """Return a time zone name as a SQL literal, raising an error if the zone is unknown."""
    return f"'{ZoneInfo(zone).key}'"


def ym_sql(timestamp: str) -> str:
    """Build SQL for the month key (YYYYMM) of a local timestamp or date."""
    return f"date_format(CAST({timestamp} AS DATE), 'yyyyMM')"


def ymd_sql(timestamp: str) -> str:
    """Build SQL for the day key (YYYYMMDD) of a local timestamp or date."""
    return f"date_format(CAST({timestamp} AS DATE), 'yyyyMMdd')"


def month_index(date_col: str) -> Column:
    """Convert a date to a month index in which consecutive months differ by one."""
    return F.expr(f"year({date_col}) * 12 + month({date_col}) - 1")


def ym_to_index(ym: str) -> Column:
    """Convert a month key to a ``month_index``."""
    return F.expr(
        f"CAST(CAST({ym} AS INT) div 100 * 12 + CAST({ym} AS INT) % 100 - 1 AS INT)"
    )


def index_to_ym(index: str) -> Column:
    """Convert a ``month_index`` to a month key."""
    return F.expr(f"format_string('%04d%02d', {index} div 12, {index} % 12 + 1)")
