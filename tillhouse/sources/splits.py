"""Tune parallelism for compressed JSON, which takes far longer to parse than its size suggests."""

from __future__ import annotations

from pyspark.sql import DataFrame

# Compressed bytes per task: the minimum that justifies the task overhead, and the target maximum.
_MIN_BYTES_PER_TASK = 128 * 1024
_MAX_BYTES_PER_TASK = 64 * 1024 * 1024


def repartition_if_needed(df: DataFrame, size_bytes: int, splits: int) -> DataFrame:
    """Repartition a scan if it has far too few input ``splits`` for its size.

    This applies to a single large gzip file, or a table too small to give every core a split. A
    large table stored in splittable files is returned unchanged.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(
        min(cores, size_bytes // _MIN_BYTES_PER_TASK), size_bytes // _MAX_BYTES_PER_TASK
    )
    return df.repartition(num_tasks) if num_tasks >= 2 * max(splits, 1) else df
