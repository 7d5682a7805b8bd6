"""The assertion suite for Silver and Gold, and queries for inspecting failing rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.analytics.marts import MARTS, Mart
from tillhouse.functions.measures import member_number
from tillhouse.operators.versions import get_current_rows_where
from tillhouse.quality.assertions import (
    WARN,
    AcceptedValues,
    Assertion,
    NoFutureDates,
    NotNull,
    AssertionResult,
    Relationship,
    AssertionContext,
    Unique,
    run_assertions,
)
from tillhouse.schemas import MEMBER_RANKS, MEMBERS, SUMMARIES, TRANSACTIONS, Collection


def _key_assertions(key: str, *required_columns: str) -> list[Assertion]:
    return [Unique(key), *[NotNull(column) for column in (key, *required_columns)]]


def _mart_assertions(mart: Mart) -> list[Assertion]:
    return _key_assertions(next(iter(mart.keys)), *mart.measures)


SUITE: dict[str, list[Assertion]] = {
    MEMBERS.name: [
        *_key_assertions(
            MEMBERS.key, "email", "is_active", "registered_at", "updated_at"
        ),
        AcceptedValues("is_active", (True, False)),
        AcceptedValues("member_rank", MEMBER_RANKS, severity=WARN),
    ],
    TRANSACTIONS.name: [
        *_key_assertions(TRANSACTIONS.key, "transaction_date"),
        NoFutureDates("transaction_date"),
    ],
    SUMMARIES.name: [
        *_key_assertions(SUMMARIES.key, "member_id", "summary_date"),
        AcceptedValues("has_purchased", (True, False)),
        AcceptedValues("has_returned", (True, False)),
        Relationship("member_id", MEMBERS.name, member_number, severity=WARN),
    ],
    **{name: _mart_assertions(mart) for name, mart in MARTS.items()},
}


def check_tables(
    tables: Mapping[str, DataFrame],
    only: Iterable[str] | None = None,
    now: datetime | None = None,
) -> list[AssertionResult]:
    """Run the suite on all ``tables``, or on those named in ``only``.

    Unselected tables remain available as parents for relationship checks.
    """
    selected_suite = {name: SUITE.get(name, []) for name in only or tables}
    return run_assertions(selected_suite, AssertionContext(tables, now))


def asserted_columns(collection: Collection) -> list[str]:
    """Return the Silver columns that the suite validates."""
    return list(dict.fromkeys(assertion.column for assertion in SUITE[collection.name]))


def find_failing_rows(df: DataFrame, collection: Collection) -> DataFrame:
    """Return one row per ``NotNull`` or ``AcceptedValues`` violation in a Silver table."""
    violations = [
        F.when(
            rule.is_broken(AssertionContext()),
            F.expr(
                f"struct('{rule.column}' AS column_name, '{rule.name}' AS assertion, "
                f"CAST({rule.column} AS STRING) AS bad_value)"
            ),
        )
        for rule in SUITE[collection.name]
        if isinstance(rule, NotNull | AcceptedValues)
    ]
    return df.select(
        F.lit(collection.name).alias("table_name"),
        F.col(collection.key).alias("row_key"),
        F.inline(F.array_compact(F.array(*violations))),
        "load_date",
    )


def find_future_dated_lines(
    bronze_df: DataFrame, now: datetime | None = None
) -> DataFrame:
    """Return the current receipt lines dated after ``now`` (default: the current time)."""
    rule = NoFutureDates("transaction_date")
    return get_current_rows_where(
        bronze_df,
        TRANSACTIONS,
        rule.is_broken(AssertionContext(now=now)),
        [rule.column],
    )
