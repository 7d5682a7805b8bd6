"""Receipt-level validation across line items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HEADER_COLUMNS = ("store_code", "card_number", "transaction_date")

# Compare in hundredths of a yen to keep the arithmetic exact. Decimal overflow counts as a
# mismatch, since a product that large cannot be close to a 64-bit amount.
_TAX_MISMATCH_SQL = """
    amount_include_tax IS NOT NULL AND amount_exclude_tax IS NOT NULL AND tax_rate IS NOT NULL
    AND (abs(try_multiply(CAST(amount_exclude_tax AS DECIMAL(19, 0)), tax_rate + 100BD)
             - amount_include_tax * 100BD) <= 100) IS NOT TRUE
"""


def find_invalid_receipts(lines_df: DataFrame) -> DataFrame:
    """Return receipts with misnumbered lines, conflicting headers or a tax mismatch over 1 yen."""
    valid_numbering_sql = (
        "min(item_index) = 1 AND max(item_index) = count(*) "
        "AND count(DISTINCT item_index) = count(*)"
    )
    header_conflict_sql = " OR ".join(
        f"min({name}) != max({name})" for name in HEADER_COLUMNS
    )
    return (
        lines_df.dropna(subset="transaction_id")
        .groupBy("transaction_id")
        .agg(
            F.expr("count(*) AS line_count"),
            F.expr(f"({valid_numbering_sql}) IS NOT TRUE AS bad_numbering"),
            F.expr(f"({header_conflict_sql}) IS TRUE AS mixed_header"),
            F.expr(f"count_if({_TAX_MISMATCH_SQL}) AS bad_tax_lines"),
        )
        .filter("bad_numbering OR mixed_header OR bad_tax_lines > 0")
    )
