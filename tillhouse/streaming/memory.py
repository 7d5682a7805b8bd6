"""Deduplicate a stream against its full history.

Previously seen rows are stored in a table. Executor state could never be expired and would have to
be loaded in full, whereas a table lets each micro-batch read only the month partitions it touches.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame

from tillhouse.operators.changes import find_new_rows
from tillhouse.sources.scratch import staged
from tillhouse.sources.table import Table


@contextmanager
def rows_new_to(memory: Table, rows: DataFrame) -> Iterator[DataFrame]:
    """Yield the distinct ``rows`` not already in ``memory``, a table partitioned by ``ym``.

    The result is only valid inside the ``with`` block.
    """
    if not memory.partitions:
        yield rows.distinct()
        return
    with staged(rows) as staged_df:
        months = {row.ym for row in staged_df.select("ym").distinct().collect()}
        yield find_new_rows(staged_df, memory.read(months))
