"""Column expressions over typed rows, shared by marts and reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def line_amount() -> Column:
    """Return a receipt line's price times quantity; null on null input or 64-bit overflow."""
    return F.expr("try_multiply(unit_price, quantity)")


def sale_date() -> Column:
    """Return the business date of a receipt line."""
    return F.expr("CAST(transaction_date AS DATE)")


def member_number() -> Column:
    """Cast ``member_id`` to the numeric join key for summaries: ``007`` is 7, ``c0de`` is null."""
    return F.expr(
        r"IF(member_id RLIKE r'^[0-9]+\z', try_cast(member_id AS BIGINT), NULL)"
    )


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 if it has no non-null values."""
    return F.coalesce(F.sum(column), F.lit(0))
