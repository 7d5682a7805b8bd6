"""Source data audits: invalid lines, schema drift, duplicates and late-arriving data."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions.fields import (
    extract_field,
    is_blank,
    is_json_object,
    is_json_value,
)
from tillhouse.functions.measures import line_amount, sale_date, total
from tillhouse.operators.conform import DOCUMENT_HASH, FAULTS, conform_to_schema
from tillhouse.operators.versions import (
    parse_versions,
    first_per_key,
    get_latest_load,
    order_by_latest_load,
    with_merge_outcome,
)
from tillhouse.schemas import COLLECTIONS, Collection
from tillhouse.sources.landing import with_export_columns

_JSON_KIND = """CASE substring(type, 1, 2)
    WHEN 'ST' THEN 'string' WHEN 'BO' THEN 'boolean' WHEN 'VO' THEN 'null'
    WHEN 'OB' THEN 'object' WHEN 'AR' THEN 'array' ELSE 'number' END"""


def find_invalid_lines(lines_df: DataFrame) -> DataFrame:
    """Return the export file lines that would abort a load or reach Silver with a null key."""
    export_df = (
        with_export_columns(lines_df)
        .dropna(subset="load_date")
        .filter(~is_blank("line_text"))
    )
    key_exprs = [
        F.when(
            F.col("collection_name") == name,
            extract_field("line_text", collection.key_field),
        )
        for name, collection in COLLECTIONS.items()
    ]
    problem = (
        F.when(~is_json_value("line_text"), "malformed")
        .when(~is_json_object("line_text"), "not_object")
        .when(F.coalesce(*key_exprs).isNull(), "no_key")
    )
    # Explode prevents filter pushdown, which would parse each line a second time.
    invalid_df = export_df.withColumn("problem", F.explode(F.array(problem))).dropna(
        subset="problem"
    )
    return invalid_df.selectExpr(
        "line_id",
        "collection_name",
        "load_date",
        "problem",
        "problem = 'malformed' AS aborts_load",
    )


def detect_schema_drift(bronze_df: DataFrame, collection: Collection) -> DataFrame:
    """Profile top-level fields and their JSON types to reveal new, renamed and retyped fields."""
    exploded_df = bronze_df.lateralJoin(
        bronze_df.sparkSession.tvf.variant_explode(
            F.try_parse_json(F.col("raw_data").outer())
        )
    )
    fields_df = exploded_df.dropna(subset="key").selectExpr(
        "key AS field_name", "schema_of_variant(value) AS type", "load_date"
    )
    usage_df = fields_df.groupBy(
        "field_name", F.expr(f"{_JSON_KIND} AS json_kind")
    ).agg(
        F.count("*").alias("documents"),
        F.min("load_date").alias("first_load_date"),
        F.max("load_date").alias("last_load_date"),
    )
    known_fields = [field.path[0] for field in collection.fields]
    return usage_df.withColumn("is_known", F.col("field_name").isin(known_fields))


def find_invalid_values(bronze_df: DataFrame, collection: Collection) -> DataFrame:
    """Return one row per invalid value in a current document, along with the raw document."""
    key = collection.key
    source_df = get_latest_load(bronze_df) if collection.full_export else bronze_df
    parsed_df = parse_versions(
        source_df, collection, [*collection.columns, FAULTS, "raw_data"]
    )
    # Keep the raw text only for the few invalid documents to reduce shuffle size.
    df = parsed_df.withColumn("raw_data", F.when(F.size(FAULTS) > 0, F.col("raw_data")))
    if not collection.full_export:
        df = first_per_key(df, [key], order_by_latest_load())
    return df.selectExpr(
        f"{key} AS row_key", f"inline({FAULTS})", "load_date", "raw_data"
    )


def duplicate_keys(bronze_df: DataFrame, collection: Collection) -> DataFrame:
    """Return keys duplicated within a load, with counts of their rows and distinct update times."""
    df = conform_to_schema(
        bronze_df, collection, ["loaded_at", collection.key, "updated_at"]
    )
    counts_df = df.groupBy("loaded_at", F.col(collection.key).alias("row_key")).agg(
        F.count("*").alias("copies"),
        F.count_distinct(F.struct("updated_at")).alias("versions"),
    )
    return counts_df.filter("row_key IS NOT NULL AND copies > 1")


def count_merge_outcomes(bronze_df: DataFrame, collection: Collection) -> DataFrame:
    """Count the rows in each load that the stream merge inserts, updates or ignores."""
    key = collection.key
    deduplicated_df = (
        conform_to_schema(bronze_df, collection, ["loaded_at", key, "updated_at"])
        .groupBy("loaded_at", key)
        .agg(F.count("*").alias("copies"), F.max("updated_at").alias("updated_at"))
    )
    return (
        with_merge_outcome(deduplicated_df, key)
        .groupBy("loaded_at")
        .agg(
            F.expr("sum(copies) AS rows_in"),
            F.expr(f"sum(IF({key} IS NULL, copies, 0)) AS keyless"),
            F.expr(f"sum(IF({key} IS NULL, 0, copies - 1)) AS duplicates"),
            *[
                F.expr(
                    f"count_if({key} IS NOT NULL AND outcome = '{outcome}') AS {outcome}"
                )
                for outcome in ("inserted", "updated", "ignored")
            ],
        )
    )


def count_column_corrections(
    deduplicated_df: DataFrame, collection: Collection
) -> DataFrame:
    """Count, per load and column, the existing documents whose value was changed or set to null.

    ``deduplicated_df`` has one row per key and load. Each is compared with the key's previous row.
    """
    value_columns = collection.field_names[1:]
    window = Window.partitionBy(collection.key).orderBy("loaded_at")
    lagged_df = deduplicated_df.withColumn(
        "before", F.lag(F.struct(*value_columns)).over(window)
    )
    comparisons_sql = ", ".join(
        f"('{name}' AS column_name, {name} <=> before.{name} AS same, {name} IS NULL AS gone)"
        for name in value_columns
    )
    return (
        lagged_df.filter("before IS NOT NULL")
        .selectExpr("loaded_at", f"inline(array({comparisons_sql}))")
        .groupBy("loaded_at", "column_name")
        .agg(
            F.expr("count(*) AS resent"),
            F.expr("count_if(NOT same) AS changed"),
            F.expr("count_if(NOT same AND gone) AS wiped"),
        )
        .filter("changed > 0")
    )


def find_late_arrivals(
    versions_df: DataFrame, backfill_loaded_at: datetime | None
) -> DataFrame:
    """Summarize the lines that first arrived after their sale date, by load, month and store.

    ``versions_df`` holds all versions of the receipt lines. Lines from the historical load at
    ``backfill_loaded_at`` are expected to be old and are excluded.
    """
    arrival_order = ["loaded_at", F.desc("updated_at"), DOCUMENT_HASH]
    arrivals_df = first_per_key(
        versions_df.dropna(subset="_id_str"), ["_id_str"], arrival_order
    )
    return (
        arrivals_df.withColumn(
            "days_late", F.datediff("load_date", sale_date()).cast("bigint")
        )
        .filter(
            ~F.col("loaded_at").eqNullSafe(backfill_loaded_at)
            & (F.col("days_late") > 0)
        )
        .groupBy("loaded_at", "ym", "store_code")
        .agg(
            F.count("*").alias("late_lines"),
            total(line_amount()).alias("late_sales"),
            F.max("days_late").alias("max_days_late"),
        )
    )
