"""Parse Bronze documents into typed columns. Supports both batch and streaming DataFrames."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from tillhouse.functions.dates import ym_sql, ymd_sql
from tillhouse.functions.fields import (
    conversion_error_sql,
    parse_json_sql,
    typed_value_sql,
)
from tillhouse.schemas import Collection, Field

DOCUMENT_HASH = "document_hash"
FAULTS = "faults"


def conform_to_schema(
    bronze: DataFrame, collection: Collection, columns: Iterable[str] | None = None
) -> DataFrame:
    """Return one typed row per Bronze row, with missing and invalid values set to null.

    ``columns`` defaults to the collection's Silver columns. Parsing dominates the cost of most
    jobs and Catalyst cannot prune inside it, so request only the columns you need. In addition to
    the Bronze columns, two derived columns are available:

    * ``document_hash``, a hash of the raw document used as a deterministic tiebreaker;
    * ``faults``, an array with the ``column_name`` and ``reason`` of each invalid value.
    """
    output_cols = list(dict.fromkeys(columns or collection.columns))
    required_cols = (
        {*output_cols, collection.period_field}
        if {"ym", "ymd"} & set(output_cols)
        else set(output_cols)
    )
    fields = [field for field in collection.fields if field.name in required_cols]
    parsed = (
        bronze.selectExpr("*", _build_parse_sql(fields, FAULTS in required_cols))
        if fields
        else bronze
    )
    derived_exprs = {
        "ym": ym_sql(collection.period_field),
        "ymd": ymd_sql(collection.period_field),
        DOCUMENT_HASH: "xxhash64(raw_data)",
    }
    return parsed.selectExpr(
        *[f"{derived_exprs.get(name, name)} AS {name}" for name in output_cols]
    )


def _build_parse_sql(fields: list[Field], include_errors: bool) -> str:
    """Build a generator expression that parses ``raw_data`` once into a row of typed fields.

    Predicates are never pushed below a generator, so none is rewritten to reparse the document.
    The lambda keeps the conversion rules out of the whole-stage codegen method, which would
    otherwise exceed the JVM's method size limit for compilation.
    """
    values_sql = ", ".join(
        f"{typed_value_sql(f, 'parsed', 'raw_data')} AS {f.name}" for f in fields
    )
    row_sql = f"struct({values_sql})"
    if include_errors:
        checks_sql = ", ".join(
            f"IF(typed.{f.name} IS NULL, named_struct("
            f"'column_name', '{f.name}', 'reason', {conversion_error_sql(f, 'parsed', 'raw_data')}), NULL)"
            for f in fields
        )
        errors_sql = f"filter(array({checks_sql}), fault -> fault.reason IS NOT NULL) AS {FAULTS}"
        typed_fields_sql = ", ".join(f"typed.{f.name} AS {f.name}" for f in fields)
        row_sql = f"transform(array({row_sql}), typed -> struct({typed_fields_sql}, {errors_sql}))[0]"
    return f"inline(transform(array({parse_json_sql('raw_data', fields)}), parsed -> {row_sql}))"
