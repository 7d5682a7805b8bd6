"""DuckDB reference SQL for every query that has an exact result.

The statements favour readability over speed and share no logic with the Spark code, so comparing
results tests both. They read the archive's tables by name. ``sql/NAME.sql`` implements the query
``NAME``. It may reference any CTE in ``sql/shared`` by file name, and use the
``TYPED(collection)`` macro to extract that collection's typed columns from ``raw_data``.
"""

from __future__ import annotations

import re
from importlib.resources import files

from tillhouse.schemas import COLLECTIONS, Collection, Field

_SQL_DIR = files("tillhouse.queries") / "sql"

_IS_NUMBER = (
    "({kind} IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
    r"OR {kind} = 'VARCHAR' AND regexp_full_match({text}, '[+-]?[0-9]+(\.[0-9]+)?'))"
)

# Maps each column type to the validity predicate and cast expression for a JSON value.
TYPING_SQL = {
    "string": (
        "{kind} NOT IN ('OBJECT', 'ARRAY') AND length({text}) <= {bound}",
        "{text}",
    ),
    "bigint": (
        _IS_NUMBER,
        "TRY_CAST(round(TRY_CAST({text} AS DECIMAL(38, 12))) AS BIGINT)",
    ),
    "double": (_IS_NUMBER, "TRY_CAST({text} AS DOUBLE)"),
    "boolean": ("{text} IN ('true', 'false')", "{text} = 'true'"),
    "timestamp_ntz": (
        r"regexp_full_match({text}, '\d{{4}}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d(\.\d+)?Z')",
        "TRY_CAST({text} AS TIMESTAMPTZ) AT TIME ZONE 'Asia/Tokyo'",
    ),
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return _list_sql_names(_SQL_DIR)


def statement(query_name: str) -> str:
    """Return the self-contained SQL statement for a query."""
    return expand_sql((_SQL_DIR / f"{query_name}.sql").read_text())


def expand_sql(sql: str) -> str:
    """Prepend the shared CTEs that ``sql`` references and expand the ``TYPED`` macros."""
    ctes: dict[str, str] = {}
    _collect_shared_ctes(sql, ctes)
    if ctes:
        definitions = ",\n".join(
            f"{name} AS MATERIALIZED (\n{body})" for name, body in ctes.items()
        )
        sql = f"WITH {definitions}\nSELECT * FROM (\n{sql}\n)"
    return re.sub(
        r"TYPED\((\w+)\)", lambda match: _typed_columns_sql(COLLECTIONS[match[1]]), sql
    )


def _list_sql_names(directory) -> list[str]:
    return sorted(
        file.name.removesuffix(".sql") for file in directory.iterdir() if file.is_file()
    )


def _collect_shared_ctes(sql: str, ctes: dict[str, str]) -> None:
    for name in _list_sql_names(_SQL_DIR / "shared"):
        if name not in ctes and re.search(rf"(FROM|JOIN) {name}\b", sql):
            body = (_SQL_DIR / "shared" / f"{name}.sql").read_text()
            _collect_shared_ctes(body, ctes)
            ctes[name] = body


def _typed_columns_sql(collection: Collection) -> str:
    period_exprs = [
        f"strftime({collection.period_field}, '%Y%m') AS ym",
        f"strftime({collection.period_field}, '%Y%m%d') AS ymd",
    ]
    return ",\n".join([*map(_typed_column_sql, collection.fields), *period_exprs])


def _typed_column_sql(field: Field) -> str:
    path = "/" + "/".join(field.path)
    is_valid_sql, cast_sql = TYPING_SQL[field.kind.sql_type]
    return f"CASE WHEN {is_valid_sql} THEN {cast_sql} END AS {field.name}".format(
        kind=f"json_type(TRY_CAST(raw_data AS JSON), '{path}')",
        text=f"json_extract_string(TRY_CAST(raw_data AS JSON), '{path}')",
        bound=field.max_length,
    )
