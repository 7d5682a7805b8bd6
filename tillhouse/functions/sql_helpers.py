"""SQL functions that expose the local-time and period-key conversions to plain SQL models."""

from __future__ import annotations

from pyspark.sql import SparkSession

from tillhouse.functions.dates import BUSINESS_TIMEZONE, ym_sql, ymd_sql, timezone_sql
from tillhouse.functions.fields import local_time_sql

_EXPORT_TIMESTAMP_SQL = (
    """try_variant_get(document, concat('$["', field, '"]["$date"]'), 'string')"""
)
_TIMEZONE_PARAM = f"zone STRING DEFAULT {timezone_sql(BUSINESS_TIMEZONE)}"
_FIELD_PARAMS = f"document VARIANT, field STRING, {_TIMEZONE_PARAM}"

_FUNCTION_DEFINITIONS = (
    f"business_time(utc_text STRING, {_TIMEZONE_PARAM}) RETURNS TIMESTAMP_NTZ "
    f"RETURN {local_time_sql('utc_text', 'zone')}",
    f"local_time({_FIELD_PARAMS}) RETURNS TIMESTAMP_NTZ RETURN business_time({_EXPORT_TIMESTAMP_SQL}, zone)",
    f"ym_key(moment TIMESTAMP_NTZ) RETURNS STRING RETURN {ym_sql('moment')}",
    f"ymd_key(moment TIMESTAMP_NTZ) RETURNS STRING RETURN {ymd_sql('moment')}",
    f"local_ym({_FIELD_PARAMS}) RETURNS STRING RETURN ym_key(local_time(document, field, zone))",
    f"local_ymd({_FIELD_PARAMS}) RETURNS STRING RETURN ymd_key(local_time(document, field, zone))",
)


def register_sql_functions(spark: SparkSession) -> None:
    """Register session-scoped SQL UDFs. They are inlined into the query plan, so no Python runs.

    * ``local_time(try_parse_json(raw_data), 'created_at')``: a timestamp field in local time;
    * ``business_time('2026-01-31T15:00:00Z')``: a UTC timestamp string in local time;
    * ``ym_key(time)`` and ``ymd_key(time)``: the month and day keys of a local timestamp;
    * ``local_ym(document, field)`` and ``local_ymd(document, field)``: the same keys for a field.

    Functions that parse exported timestamps take a time zone last, defaulting to ``Asia/Tokyo``.
    """
    for definition in _FUNCTION_DEFINITIONS:
        spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {definition}")
