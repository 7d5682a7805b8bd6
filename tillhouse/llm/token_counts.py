"""Count tokens without encoding the corpus by applying BPE merges once per distinct pre-token."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.normalizers import ByteLevel

from tillhouse.llm.batches import Columns, map_batches, map_texts
from tillhouse.llm.pre_tokens import parse_special_tokens, split_pre_tokens
from tillhouse.llm.vocabulary import (
    MAX_FREQUENT_TERMS,
    RARE_TERMS_SCHEMA,
    add_rare_term_weights,
    count_terms,
    collect_frequent_terms,
    look_up,
    materialize_with_row_id,
)
from tillhouse.sources.scratch import materialize


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str | Path,
    max_frequent_terms: int = MAX_FREQUENT_TERMS,
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` (UTF-8) and ``n_tokens`` for each (doc_id, text) row.

    Counts match the ``tokenizers`` library for a byte-level BPE file, which only needs to be
    readable by the submitting process. No special tokens are added, and one that appears literally
    in a text counts as a single token. ``max_frequent_terms`` limits the broadcast part of the join
    and does not affect the result.

    Null or empty text has zero bytes and tokens, and long text is not truncated. Rows are counted
    independently, including duplicates and rows with a null id. Other columns are ignored, and
    empty input produces an empty result.
    """
    sc = docs.sparkSession.sparkContext
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")
    pre_tokenize = partial(
        split_pre_tokens, special=parse_special_tokens(tokenizer_json)
    )
    pre_tokens = materialize(
        _with_subword_counts(count_terms(docs, pre_tokenize), tokenizer_json)
    )
    frequent_terms_bc = sc.broadcast(
        collect_frequent_terms(pre_tokens, max_frequent_terms)
    )

    def count_frequent_tokens(batch: pa.RecordBatch) -> Columns:
        terms = pre_tokenize(batch["text"])
        matched, rare_terms = look_up(terms, frequent_terms_bc.value)
        return {
            "doc_id": batch["doc_id"],
            "n_bytes": pc.binary_length(batch["text"]),
            "n_tokens": terms.total(matched["pieces"].fill_null(0).to_numpy()),
            "rare_terms": rare_terms,
        }

    schema = f"doc_id long, n_bytes long, n_tokens long, {RARE_TERMS_SCHEMA}"
    partial_counts = map_texts(
        docs.select("doc_id", "text"), count_frequent_tokens, schema
    )
    materialized_counts = materialize_with_row_id(partial_counts)
    return add_rare_term_weights(
        materialized_counts, pre_tokens, n_tokens=F.col("pieces")
    )


def _with_subword_counts(pre_tokens: DataFrame, tokenizer_json: str) -> DataFrame:
    """Add a ``pieces`` column with each pre-token's subword count after BPE merges."""
    tokenizer_json_bc = pre_tokens.sparkSession.sparkContext.broadcast(tokenizer_json)
    special_tokens = set(parse_special_tokens(tokenizer_json))

    def count_subwords(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        tokenize = Tokenizer.from_str(tokenizer_json_bc.value).model.tokenize
        normalize = ByteLevel().normalize_str
        for batch in batches:
            terms = batch["term"].to_numpy(zero_copy_only=False)
            counts = (
                1 if term in special_tokens else len(tokenize(normalize(term)))
                for term in terms
            )
            yield {
                "term": batch["term"],
                "occurrences": batch["occurrences"],
                "pieces": np.fromiter(counts, np.int64),
            }

    return map_batches(
        pre_tokens, count_subwords, "term string, occurrences long, pieces long"
    )
