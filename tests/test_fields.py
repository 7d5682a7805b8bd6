"""Tests for field type conversion. The malformed JSON here is synthetic test data."""

import json
from datetime import UTC, date, datetime

import pytest
from pyspark.sql import functions as F

from tests.support import bronze, line, member, collect_tuples
from tillhouse.functions.dates import previous_day, resolve_now, get_scheduled_run_time
from tillhouse.functions.fields import (
    extract_field,
    is_blank,
    is_json_value,
    period_keys,
)
from tillhouse.functions.measures import line_amount, member_number
from tillhouse.functions.sql_helpers import register_sql_functions
from tillhouse.operators.conform import FAULTS, conform_to_schema
from tillhouse.schemas import MEMBERS, TRANSACTIONS, Field, FieldType
from tillhouse.sources.scratch import create_local_df

CONVERSION_CASES = {
    FieldType.INT: {
        "7": 7,
        '"007"': 7,
        "2.5": 3,
        "-1.5": -2,
        '"2.49"': 2,
        "1e3": 1000,
        "12345678.5": 12345679,
        "0.00001": 0,
        "1e-999999999": 0,
        "9007199254740993.0": 2**53 + 1,
        "9.007199254740993e15": 2**53 + 1,
        "2.49999999999999999": 2,
        '"2.49999999999999999"': 2,
        "1.0E3": 1000,
        **dict.fromkeys(['"1.0E3"', '"1E3"', '{"E": 1}', "1e999999999"]),
        "9223372036854775807": 2**63 - 1,
        "-9223372036854775808": -(2**63),
        **dict.fromkeys(
            [
                "9223372036854775808",
                "1e400",
                '" 5"',
                '"5\\n"',
                '"２"',
                '""',
                "true",
                "[1]",
                "null",
            ]
        ),
    },
    FieldType.DOUBLE: {
        **{"0.25": 0.25, "3": 3.0, '"-1.5"': -1.5, "1e-7": 1e-7},
        **dict.fromkeys(['"NaN"', '"1d"', '"1.0E3"']),
    },
    FieldType.BOOL: {
        "true": True,
        '"false"': False,
        '"TRUE"': None,
        "1": None,
        '"yes"': None,
    },
    FieldType.TEXT: {
        '" Ａb "': " Ａb ",
        '"😀😀😀😀😀"': "😀😀😀😀😀",
        '"\\u00e9"': "é",
        '""': "",
        "12": "12",
        "false": "false",
        '"{}"': "{}",
        **dict.fromkeys(['"123456"', "{}", "[1]", "null"]),
    },
    FieldType.TIME: {
        '{"$date": "2026-01-31T14:59:59Z"}': datetime(2026, 1, 31, 23, 59, 59),
        '{"$date": "2026-01-31T15:00:00.25Z"}': datetime(2026, 2, 1, 0, 0, 0, 250000),
        '{"$date": "2026-03-07T17:30:00Z"}': datetime(2026, 3, 8, 2, 30),
        '{"$date": "2026-02-30T00:00:00Z"}': None,
        '{"$date": "2026-01-31T24:00:00Z"}': None,
        '{"$date": "2026-01-31T15:00:00+09:00"}': None,
        '{"$date": "2026-01-31"}': None,
        '{"$date": {"$numberLong": "0"}}': None,
        '"2026-01-31T15:00:00Z"': None,
    },
    FieldType.LONG: {
        '{"$numberLong": "4900000000017"}': 4900000000017,
        "4900000000017": None,
    },
    FieldType.BINARY: {
        '{"$binary": {"base64": "YQ=="}}': "YQ==",
        '{"$binary": "YQ=="}': None,
    },
}


@pytest.mark.parametrize("kind", FieldType)
def test_converts_values_by_field_type(spark, kind):
    cases = CONVERSION_CASES[kind]
    documents_df = create_local_df(
        spark, [(v, f'{{"x": {v}}}') for v in cases], "value string, doc string"
    )
    typed_df = documents_df.select(
        "value", extract_field("doc", Field("x", kind, max_length=5))
    )
    assert dict(collect_tuples(typed_df)) == cases


def test_text_field_preserves_number_formatting(spark):
    numbers = [
        "12345678.5",
        "0.0001",
        "1.50",
        "1e3",
        "-0",
        "1e400",
        "2E+2",
        "1.0000000000",
    ]
    documents = [
        (n, rf'{{"a": "\\\" 1.5", "x": {{"in": {n}}}, "y": "{n}"}}') for n in numbers
    ]
    typed_df = create_local_df(spark, documents, "number string, doc string").select(
        "number",
        extract_field("doc", Field("x", FieldType.TEXT, 10, exported_as="x.in")),
        extract_field("doc", Field("y", FieldType.TEXT)),
    )
    assert collect_tuples(typed_df) == [
        (n, n if len(n) <= 10 else None, n) for n in numbers
    ]


def test_malformed_field_does_not_affect_other_fields(spark):
    documents = [
        line(
            "a",
            _id={"$binary": "a"},
            transaction_date=[{"$date": 1}],
            jan_code=4,
            quantity=2,
        ),
        line("b", Quantity=5, quantity=None),
        f"[{line('c')}]",
    ]
    typed_df = conform_to_schema(bronze(spark, {15: documents}), TRANSACTIONS)
    assert collect_tuples(typed_df, "_id_str", "unit_price", "quantity", "ymd") == [
        (None, 100, 2, None),
        ("b", 100, None, "20260210"),
        (None, None, None, None),
    ]


def test_faults_report_invalid_values_but_not_missing_values(spark):
    document = member(
        "1",
        gender="not answered",
        email={"at": 1},
        birth_year="x",
        total_points="1.0E3",
        zip_code=None,
        last_visit_at="bare",
    )
    typed_df = conform_to_schema(
        bronze(spark, {15: [document]}), MEMBERS, [*MEMBERS.columns, FAULTS]
    )
    assert dict(typed_df.first().faults) == {
        "email": "not_convertible",
        "gender": "too_long",
        "birth_year": "not_convertible",
        "total_points": "not_convertible",
    }


def test_line_must_contain_exactly_one_json_value(spark):
    valid = ["{}", " [1, {}] ", '"text"', "-1.5", "null", '{"a": 1, "a": 2}', "{}\r"]
    invalid = [
        '{"a": 1',
        "{} {}",
        "{} x",
        "1,2",
        "{}]",
        "{'a': 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '"\t"',
        "　",
    ]
    lines_df = create_local_df(
        spark, [(text,) for text in (*valid, *invalid, "", " \t")], "text string"
    )
    result_df = lines_df.filter(~is_blank("text")).select("text", is_json_value("text"))
    assert dict(collect_tuples(result_df)) == dict.fromkeys(
        valid, True
    ) | dict.fromkeys(invalid, False)


def test_amount_and_member_number_are_null_on_bigint_overflow(spark):
    schema = "unit_price bigint, quantity bigint, member_id string"
    df = create_local_df(
        spark, [(2**40, -4, "007"), (2**62, 2, "9" * 20), (None, 1, "+7")], schema
    )
    assert collect_tuples(df.select(line_amount(), member_number())) == [
        (-(2**42), 7),
        (None, None),
        (None, None),
    ]


def test_sql_helpers_work_on_any_column_and_field(spark):
    register_sql_functions(spark)
    document = json.dumps({"paid at": {"$date": "2026-01-31T15:00:00Z"}})
    subquery = "SELECT local_time(parse_json(:doc), 'paid at') AS t"
    result_df = spark.sql(
        f"SELECT t, ym_key(t), ymd_key(t) FROM ({subquery})", args={"doc": document}
    )
    assert collect_tuples(result_df) == [(datetime(2026, 2, 1), "202602", "20260201")]


def test_time_helpers_accept_time_zone(spark):
    register_sql_functions(spark)
    document = json.dumps({"at": {"$date": "2026-07-01T03:59:59Z"}})
    zone = "America/New_York"
    result_df = create_local_df(spark, [(document,)], "doc string").select(
        extract_field("doc", Field("at", FieldType.TIME, zone=zone)),
        F.expr(f"local_time(parse_json(doc), 'at', '{zone}')"),
        *period_keys("doc", "at", zone),
        F.expr(f"local_ym(parse_json(doc), 'at', '{zone}')"),
        F.expr("local_ymd(parse_json(doc), 'at')"),
    )
    edt_time = datetime(2026, 6, 30, 23, 59, 59)
    assert collect_tuples(result_df) == [
        (edt_time, edt_time, "202606", "20260630", "202606", "20260701")
    ]


def test_previous_day_uses_business_time_zone():
    assert previous_day(datetime(2026, 2, 15, 14, 59, tzinfo=UTC)) == date(2026, 2, 14)
    assert previous_day(get_scheduled_run_time(date(2026, 2, 15))) == date(2026, 2, 15)
    with pytest.raises(ValueError, match="no time zone"):
        resolve_now(datetime(2026, 2, 15))
