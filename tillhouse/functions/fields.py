"""Extract typed values from exported JSON documents.

Each document is parsed once, reading every requested leaf as a string, and a per-type rule then
converts that string. A missing field or parent object yields null. So does an *invalid* value, one
that is present but fails its rule; ``conversion_error_sql`` distinguishes the two cases.

Reading leaves as strings loses two things: whether the JSON value was a string, and the exact
digits of a number with a fraction or exponent. The document is reparsed only for the rare leaves
where these matter.

The rules are SQL strings so that DataFrame jobs and the SQL helper functions can share them.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillhouse.functions.dates import BUSINESS_TIMEZONE, ym_sql, ymd_sql, timezone_sql
from tillhouse.schemas import Field, FieldType

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

_INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"
# Matches the JSON reader's output for numbers that it normalizes rather than preserves verbatim.
_NORMALIZED_NUMBER_PATTERN = r'^(?:0|-?[0-9]+\.[0-9]+(?:E-?[0-9]+)?|"-?Infinity")\z'
_STRING_CONTENT_PATTERN = r'(?:[^"\\]++|\\.)*+'
_UTC_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]+)?Z\z"
)


def is_blank(line: str) -> Column:
    """Check whether a line is empty or contains only spaces and tabs."""
    return F.expr(rf"{line} RLIKE r'^[ \t]*\z'")


def is_json_value(line: str) -> Column:
    """Check whether a line is exactly one JSON value.

    Spark's parsers ignore anything after the first value. To detect trailing content, the line is
    parsed as the first element of an array whose second element must be a sentinel. The sentinel
    is the line's own hash, so the input cannot spoof it.
    """
    sentinel = f"CAST(xxhash64({line}) AS STRING)"
    items = f"from_json(concat('[', {line}, ',', {sentinel}, ']'), 'array<string>', {_STRICT_JSON_OPTIONS})"
    return F.expr(f"get({items}, 1) <=> {sentinel}")


def is_json_object(value: str) -> Column:
    """Check whether a string already known to be valid JSON is an object."""
    return F.expr(rf"{value} RLIKE r'^\s*\{{'")


def parse_json_sql(document: str, fields: Iterable[Field]) -> str:
    """Build SQL that parses only ``fields`` from a JSON string, without decoding other fields."""
    return f"from_json({document}, '{_build_leaf_schema([f.path for f in fields])}', {_STRICT_JSON_OPTIONS})"


def typed_value_sql(field: Field, parsed: str, document: str) -> str:
    """Build SQL for the typed ``field``, given the result of ``parse_json_sql`` on ``document``."""
    return _CONVERSIONS[field.kind.sql_type](field, _leaf_sql(field, parsed), document)


def conversion_error_sql(field: Field, parsed: str, document: str) -> str:
    """Build SQL for a null value's error: ``too_long``, ``not_convertible``, or null if absent."""
    text = _leaf_sql(field, parsed)
    reason = "'not_convertible'"
    if field.kind.sql_type == "string":
        reason = f"IF({_is_scalar_sql(field, text, document)}, 'too_long', {reason})"
    return f"IF({text} IS NULL, NULL, {reason})"


def extract_field(document: str, field: Field) -> Column:
    """Extract one typed JSON field. For several fields, ``conform_to_schema`` parses only once."""
    return F.expr(
        typed_value_sql(field, parse_json_sql(document, [field]), document)
    ).alias(field.name)


def period_keys(
    document: str, field_name: str, zone: str = BUSINESS_TIMEZONE
) -> list[Column]:
    """Return the ``ym`` and ``ymd`` keys of a document's timestamp field in ``zone``."""
    field = Field(field_name, FieldType.TIME, zone=zone)
    timestamp = typed_value_sql(field, parse_json_sql(document, [field]), document)
    return [
        F.expr(f"{ym_sql(timestamp)} AS ym"),
        F.expr(f"{ymd_sql(timestamp)} AS ymd"),
    ]


def local_time_sql(text: str, zone: str) -> str:
    """Build SQL that converts an ISO UTC timestamp to local time; ``zone`` is also SQL."""
    timestamp = f"try_cast(substring_index({text}, 'Z', 1) AS TIMESTAMP_NTZ)"
    return f"IF({text} RLIKE r'{_UTC_TIMESTAMP_PATTERN}', convert_timezone('UTC', {zone}, {timestamp}), NULL)"


def with_null_field(document: str, field_name: str) -> Column:
    """Set the JSON scalar under ``field_name`` to null, even if the key uses Unicode escapes."""
    key_pattern = "".join(
        rf"(?:{re.escape(c)}|(?i:\\u{ord(c):04x}))" for c in field_name
    )
    field_pattern = (
        rf'([{{,]\s*"{key_pattern}"\s*:\s*)(?:"{_STRING_CONTENT_PATTERN}"|[\w.+-]++)'
    )
    return F.regexp_replace(document, field_pattern, "$1null")


def _text_sql(field: Field, text: str, document: str) -> str:
    exact_text = f"IF({text} RLIKE r'{_NORMALIZED_NUMBER_PATTERN}', {_token_sql(field, document)}, {text})"
    length_check = (
        "true" if field.max_length is None else f"length(exact) <= {field.max_length}"
    )
    valid_text = f"get(filter(array({exact_text}), exact -> {length_check}), 0)"
    return f"IF({_is_scalar_sql(field, text, document)}, {valid_text}, NULL)"


def _integer_sql(field: Field, text: str, document: str) -> str:
    # DECIMAL rounds half away from zero. Tiny values are zeroed first: their exponent can be huge.
    digits = f"IF(try_cast({text} AS DOUBLE) = 0D, '0', {_token_sql(field, document)})"
    rounded = f"try_cast(try_cast({digits} AS DECIMAL(19, 0)) AS BIGINT)"
    rounded_or_null = f"IF({_is_number_sql(field, text, document)}, {rounded}, NULL)"
    return f"IF({text} RLIKE r'{_INTEGER_PATTERN}', try_cast({text} AS BIGINT), {rounded_or_null})"


def _double_sql(field: Field, text: str, document: str) -> str:
    return (
        f"IF({_is_number_sql(field, text, document)}, try_cast({text} AS DOUBLE), NULL)"
    )


def _boolean_sql(field: Field, text: str, document: str) -> str:
    return f"CASE {text} WHEN 'true' THEN true WHEN 'false' THEN false END"


def _time_sql(field: Field, text: str, document: str) -> str:
    return local_time_sql(text, timezone_sql(field.zone))


_CONVERSIONS = {
    "string": _text_sql,
    "bigint": _integer_sql,
    "double": _double_sql,
    "boolean": _boolean_sql,
    "timestamp_ntz": _time_sql,
}


def _is_number_sql(field: Field, text: str, document: str) -> str:
    """Build a numeric check that allows exponents in JSON numbers but not in strings."""
    is_decimal = f"{text} RLIKE r'{_DECIMAL_PATTERN}'"
    return f"IF(contains({text}, 'E'), NOT {_is_string_sql(field, document)}, {is_decimal})"


def _is_scalar_sql(field: Field, text: str, document: str) -> str:
    """Build a scalar check. Text starting with a bracket may be a string or a nested value."""
    starts_with_bracket = f"startswith({text}, '{{') OR startswith({text}, '[')"
    return f"IF({starts_with_bracket}, {_is_string_sql(field, document)}, true)"


def _is_string_sql(field: Field, document: str) -> str:
    path = "$" + "".join(f'["{key}"]' for key in field.path)
    return f"(schema_of_variant(try_variant_get(try_parse_json({document}), '{path}')) = 'STRING')"


def _token_sql(field: Field, document: str) -> str:
    """Build SQL that extracts a leaf verbatim by first quoting every number in the document."""
    string_or_number = f'"({_STRING_CONTENT_PATTERN})"|(-?[0-9][0-9.eE+-]*+)'
    quoted = f"""regexp_replace({document}, r'{string_or_number}', '"$1$2"')"""
    path = "$" + "".join(f"['{key}']" for key in field.path)
    return f'get_json_object({quoted}, "{path}")'


def _build_leaf_schema(paths: list[tuple[str, ...]]) -> str:
    """Build a nested DDL schema with a string leaf at each path."""
    if not all(paths):
        if any(paths):
            raise ValueError("a field cannot be read both as a value and as an object")
        return "string"
    keys = dict.fromkeys(path[0] for path in paths)
    fields = [
        f"`{k}`: {_build_leaf_schema([path[1:] for path in paths if path[0] == k])}"
        for k in keys
    ]
    return f"struct<{', '.join(fields)}>"


def _leaf_sql(field: Field, parsed: str) -> str:
    return parsed + "".join(f".`{key}`" for key in field.path)
