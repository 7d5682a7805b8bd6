"""Join each document's terms to a vocabulary table of arbitrary size.

Term frequencies are so skewed that a plain join would send a large share of the corpus to a few
tasks. Instead, a bounded set of the most frequent terms is looked up map-side. Only the remaining
terms are shuffled, once per document that contains them. A term that is too long for the frequent
set may still be a hot key, in which case adaptive query execution splits the skewed partition.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, to_list_array, map_texts
from tillhouse.llm.terms import Terms
from tillhouse.sources.scratch import materialize

MAX_FREQUENT_TERMS = 500_000
RARE_TERMS_SCHEMA = "rare_terms array<struct<term: string, frequency: long>>"

_MAX_FREQUENT_TERM_BYTES = 64


def count_terms(docs: DataFrame, tokenize: Callable[[pa.Array], Terms]) -> DataFrame:
    """Count the ``occurrences`` of each distinct ``term`` across all documents."""

    def count_batch(batch: pa.RecordBatch) -> Columns:
        terms = tokenize(batch["text"])
        return {"term": terms.distinct, "occurrences": np.bincount(terms.codes)}

    counts = map_texts(
        docs.select("text"), count_batch, "term string, occurrences long"
    )
    return counts.groupBy("term").agg(F.sum("occurrences").alias("occurrences"))


def collect_frequent_terms(vocabulary: DataFrame, limit: int) -> pa.RecordBatch:
    """Collect the rows of up to ``limit`` short, frequent terms in descending frequency order.

    The cutoff is a bucket of a log-scale histogram, which avoids sorting the full vocabulary.
    """
    short_terms = vocabulary.filter(F.octet_length("term") <= _MAX_FREQUENT_TERM_BYTES)
    bucket = F.floor(8 * F.log2("occurrences"))
    histogram = sorted(short_terms.groupBy(bucket).count().collect(), reverse=True)
    running_totals = accumulate(n_terms for _, n_terms in histogram)
    cutoff = next(
        (row[0] for row, total in zip(histogram, running_totals) if total > limit), -1
    )
    table = short_terms.filter(bucket > cutoff).toArrow()
    table = table.sort_by([("occurrences", "descending"), ("term", "ascending")])
    return pa.record_batch(
        {name: table[name].combine_chunks() for name in table.column_names}
    )


def look_up(
    terms: Terms, frequent_terms: pa.RecordBatch
) -> tuple[pa.RecordBatch, pa.Array]:
    """Look up each distinct term in ``frequent_terms``.

    Returns one row per distinct term (nulls if unmatched), and each text's unmatched terms in the
    ``RARE_TERMS_SCHEMA`` format.
    """
    indices = pc.index_in(terms.distinct, frequent_terms["term"])
    rare, counts = terms.only(
        indices.is_null().to_numpy(zero_copy_only=False)
    ).frequencies()
    entries = pa.StructArray.from_arrays(
        [rare.distinct.take(rare.codes), pa.array(counts)], ["term", "frequency"]
    )
    return frequent_terms.drop_columns(["term"]).take(indices), to_list_array(
        entries, rare.offsets
    )


def materialize_with_row_id(df: DataFrame) -> DataFrame:
    """Materialize ``df`` with a unique ``row_id`` that distinguishes duplicate rows."""
    return materialize(df.withColumn("row_id", F.monotonically_increasing_id()))


def add_rare_term_weights(
    df: DataFrame, vocabulary: DataFrame, **weights: Column
) -> DataFrame:
    """Add the weight of every rare term occurrence to each column named in ``weights``.

    ``df`` must have a ``row_id``. Each weight is an expression over the vocabulary's columns. Terms
    missing from the vocabulary contribute nothing.
    """
    weighted = vocabulary.select(
        "term", *[weight.alias(name) for name, weight in weights.items()]
    )
    matched = df.select("row_id", F.inline("rare_terms")).join(weighted, "term")
    sums = matched.groupBy("row_id").agg(
        *[F.sum(F.col("frequency") * F.col(name)).alias(f"_{name}") for name in weights]
    )
    totals = {name: F.col(name) + F.coalesce(f"_{name}", F.lit(0)) for name in weights}
    output_columns = [
        name for name in df.columns if name not in ("row_id", "rare_terms")
    ]
    return df.join(sums, "row_id", "left").withColumns(totals).select(*output_columns)
