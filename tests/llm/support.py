"""Helpers for building small test DataFrames. All text in these tests is synthetic."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.sources.scratch import create_local_df

# Column names the operators use internally that may also appear in a caller's DataFrame.
CONFLICTING_COLUMNS = (
    "score",
    "count",
    "node",
    "size",
    "term",
    "row_id",
    "label",
    "kept",
    "copies",
    "id",
    "seed",
    "rank",
    "shard",
    "payload",
    "content",
    "section",
    "length",
    "draw",
    "held_out",
    "a.b",
)


def table(spark, rows, schema: str) -> DataFrame:
    """Create a DataFrame coalesced to two partitions, with extra columns to test name conflicts."""
    extra_columns = dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra"))
    return create_local_df(spark, rows, schema).coalesce(2).withColumns(extra_columns)


def create_documents_df(spark, rows) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def generate_words(
    rng: random.Random, n_words: int, syllables: str = "ka lo mi nu pe ra so"
) -> list[str]:
    """Generate random words of one to four syllables."""
    choices = syllables.split()
    return ["".join(rng.choices(choices, k=rng.randint(1, 4))) for _ in range(n_words)]


def replace_random_words(
    rng: random.Random, words: list[str], n_edits: int
) -> list[str]:
    """Return a copy of ``words`` with ``n_edits`` randomly chosen words replaced."""
    edit_positions = set(rng.sample(range(len(words)), n_edits))
    return [
        f"x{rng.randrange(3)}" if i in edit_positions else word
        for i, word in enumerate(words)
    ]
