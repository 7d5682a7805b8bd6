"""A plain SQL model built on the local-time and period-key helpers."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.functions.sql_helpers import register_sql_functions
from tillhouse.schemas import Collection, FieldType

TIME_FIELDS_BY_DAY_SQL = """
WITH documents AS (
    SELECT try_parse_json(raw_data) AS document FROM {bronze}
), times AS (
    SELECT field_name, local_time(document, field_name) AS moment
    FROM documents LATERAL VIEW explode(split({fields}, ',')) AS field_name
), days AS (
    SELECT field_name, count(*) AS documents, min(moment) AS first_time, max(moment) AS last_time
    FROM times
    GROUP BY field_name, CAST(moment AS DATE)
)
SELECT field_name, ym_key(first_time) AS ym, ymd_key(first_time) AS ymd,
       documents, first_time, last_time
FROM days
"""


def count_time_fields_by_day(bronze: DataFrame, collection: Collection) -> DataFrame:
    """Count documents per time field and local date; missing and invalid timestamps share a row."""
    register_sql_functions(bronze.sparkSession)
    fields = ",".join(
        field.name for field in collection.fields if field.kind is FieldType.TIME
    )
    return bronze.sparkSession.sql(TIME_FIELDS_BY_DAY_SQL, bronze=bronze, fields=fields)
