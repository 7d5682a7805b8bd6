"""Declarative data quality assertions. Each selects failing rows and passes if there are none.

To add a check, subclass ``RowAssertion`` for a row-level rule and ``Assertion`` otherwise.
Null values fail only ``NotNull``.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import astuple, dataclass, field
from datetime import datetime
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.dates import local_timestamp_literal
from tillhouse.functions.measures import total
from tillhouse.operators.changes import union_all
from tillhouse.sources.scratch import create_local_df

PASS, WARN, ERROR = "pass", "warn", "error"


@dataclass(frozen=True)
class AssertionContext:
    """The tables available to assertions, by name, and the reference time (default: now)."""

    tables: Mapping[str, DataFrame] = field(default_factory=dict)
    now: datetime | None = None


@dataclass(frozen=True)
class Assertion(ABC):
    """A rule on one column. On failure, ``error`` blocks dependents; ``warn`` only reports."""

    name: ClassVar[str]
    column: str
    severity: str = field(default=ERROR, kw_only=True)

    @abstractmethod
    def offenders(self, df: DataFrame, context: AssertionContext) -> DataFrame:
        """Return the rows or values that violate the rule."""

    def failure_count(self, df: DataFrame, context: AssertionContext) -> DataFrame:
        """Return the number of failures as a single-row, single-column DataFrame."""
        return self.offenders(df, context).groupBy().count()


class RowAssertion(Assertion):
    """A row-level rule. All row-level rules on a table are evaluated in a single scan."""

    @abstractmethod
    def is_broken(self, context: AssertionContext) -> Column:
        """Return a predicate that is true for rows that violate the rule."""

    def offenders(self, df: DataFrame, context: AssertionContext) -> DataFrame:
        return df.filter(self.is_broken(context))


class NotNull(RowAssertion):
    name = "not_null"

    def is_broken(self, context: AssertionContext) -> Column:
        return F.isnull(self.column)


@dataclass(frozen=True)
class AcceptedValues(RowAssertion):
    name = "accepted_values"
    values: tuple

    def is_broken(self, context: AssertionContext) -> Column:
        return ~F.col(self.column).isin(*self.values)


class NoFutureDates(RowAssertion):
    name = "no_future_dates"

    def is_broken(self, context: AssertionContext) -> Column:
        return F.col(self.column) > local_timestamp_literal(context.now)


class Unique(Assertion):
    """Uniqueness check. Reports each duplicated value with its ``count``."""

    name = "unique"

    def offenders(self, df: DataFrame, context: AssertionContext) -> DataFrame:
        return (
            df.dropna(subset=self.column)
            .groupBy(self.column)
            .count()
            .filter("count > 1")
        )


@dataclass(frozen=True)
class Relationship(Assertion):
    """Foreign key check. Reports each value with no key in ``parent``, along with its ``count``."""

    name = "relationships"
    parent: str
    parent_key: Callable[[], Column]

    def offenders(self, df: DataFrame, context: AssertionContext) -> DataFrame:
        parent_keys = (
            context.tables[self.parent]
            .select(self.parent_key().alias(self.column))
            .distinct()
        )
        foreign_keys = df.dropna(subset=self.column).groupBy(self.column).count()
        return foreign_keys.join(parent_keys, self.column, "left_anti")

    def failure_count(self, df: DataFrame, context: AssertionContext) -> DataFrame:
        return self.offenders(df, context).agg(total("count"))


@dataclass(frozen=True)
class AssertionResult:
    """The result of one assertion."""

    table_name: str
    column_name: str
    assertion: str
    failures: int
    severity: str

    @property
    def status(self) -> str:
        return self.severity if self.failures else PASS


def run_assertions(
    suite: Mapping[str, Sequence[Assertion]], context: AssertionContext
) -> list[AssertionResult]:
    """Run all assertions in ``suite`` as one query. A failing assertion does not stop the rest."""
    queries = [
        query.withColumn("table", F.lit(table))
        for table, assertions in suite.items()
        for query in _build_failure_count_queries(
            context.tables[table], assertions, context
        )
    ]
    rows = union_all(queries).collect() if queries else []
    failures = {(row.table, row.number): row.failures for row in rows}
    return [
        AssertionResult(
            table, rule.column, rule.name, failures[table, index], rule.severity
        )
        for table, assertions in suite.items()
        for index, rule in enumerate(assertions)
    ]


def validate_table(
    table: str,
    assertions: Sequence[Assertion],
    context: AssertionContext,
    metrics: Sequence[Column],
) -> tuple[list[AssertionResult], list[int | None]]:
    """Return one table's assertion results and the values of ``metrics``.

    ``metrics`` are integer aggregates, computed in the same scan as the row-level assertions.
    """
    queries = _build_failure_count_queries(
        context.tables[table], assertions, context, metrics
    )
    values = [value for _, value in sorted(union_all(queries).collect())]
    results = [
        AssertionResult(table, rule.column, rule.name, failures, rule.severity)
        for rule, failures in zip(assertions, values)
    ]
    return results, values[len(assertions) :]


def overall_status(results: Iterable[AssertionResult]) -> str:
    """Return the most severe status: ``error``, then ``warn``, otherwise ``pass``."""
    statuses = (result.status for result in results)
    return max(statuses, key=(PASS, WARN, ERROR).index, default=PASS)


def assertion_results_to_df(
    spark: SparkSession, results: Iterable[AssertionResult]
) -> DataFrame:
    """Convert assertion results to a DataFrame with a ``status`` column."""
    schema = (
        "table_name string, column_name string, assertion string, failures bigint, "
        "severity string, status string"
    )
    rows = [(*astuple(result), result.status) for result in results]
    return create_local_df(spark, rows, schema)


def _build_failure_count_queries(
    df: DataFrame,
    assertions: Sequence[Assertion],
    context: AssertionContext,
    metrics: Sequence[Column] = (),
) -> list[DataFrame]:
    """Build queries that together return each assertion's index (``number``) and ``failures``.

    Any ``metrics`` are indexed after the assertions.
    """
    queries = []
    shared_aggs = [
        F.struct(F.lit(index).alias("number"), metric.alias("failures"))
        for index, metric in enumerate(metrics, len(assertions))
    ]
    for index, assertion in enumerate(assertions):
        index_col = F.lit(index).alias("number")
        if isinstance(assertion, RowAssertion):
            failures = F.count_if(assertion.is_broken(context)).alias("failures")
            shared_aggs.append(F.struct(index_col, failures))
        else:
            count_df = assertion.failure_count(df, context).toDF("failures")
            queries.append(count_df.select(index_col, "failures"))
    if shared_aggs:
        queries.append(
            df.agg(F.array(*shared_aggs).alias("counts")).select(F.inline("counts"))
        )
    return queries
