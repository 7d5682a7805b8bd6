"""Score texts with a hidden Markov language model trained on the corpus itself.

Each frequent token has its own emission symbol, and all rare tokens share a single symbol. That
symbol's probability is distributed over the rare tokens using add-one smoothed counts from the full
vocabulary, with one pseudocount reserved for out-of-vocabulary (OOV) tokens. This bounds the size
of the broadcast model while still giving every token its own probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    to_byte_buffer,
    from_byte_buffer,
    map_batches,
    map_texts,
    lengths_to_offsets,
)
from tillhouse.llm.hidden_markov import HiddenMarkovModel
from tillhouse.llm.terms import Terms, split_words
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

# Words are never empty, so the empty string is a safe end-of-text token.
END_TOKEN = ""

_RARE_SYMBOL = 0
_SYMBOL_DTYPE = np.dtype("<u2")


@dataclass(frozen=True)
class TrainingConfig:
    """Training parameters for the language model.

    The ``max_symbols`` most frequent tokens that occur at least ``min_occurrences`` times get their
    own symbol. To bound memory, training splits long texts into sequences of up to ``span`` tokens;
    no tokens are dropped. ``max_frequent`` limits the broadcast part of the vocabulary.
    """

    n_states: int = 8
    iterations: int = 4
    max_symbols: int = 50_000
    min_occurrences: int = 3
    span: int = 4096
    seed: int = 0
    max_frequent: int = MAX_FREQUENT_TERMS

    def __post_init__(self) -> None:
        if self.max_symbols > np.iinfo(_SYMBOL_DTYPE).max:
            raise ValueError(
                f"max_symbols must not exceed {np.iinfo(_SYMBOL_DTYPE).max}"
            )


@dataclass(frozen=True)
class TokenCounts:
    """Training token counts: all in ``table``, the top ones in ``frequent`` with a ``symbol``."""

    table: DataFrame
    frequent: pa.RecordBatch
    n_tokens: int
    n_distinct: int

    def symbol_weights(self) -> np.ndarray:
        """Sum the add-one smoothed token counts per symbol, treating the OOV token as rare."""
        symbols, counts = (
            self.frequent[name].to_numpy() for name in ("symbol", "occurrences")
        )
        smoothed_counts = counts[symbols != _RARE_SYMBOL] + 1.0
        return np.concatenate(
            [
                [self.n_tokens + self.n_distinct + 1 - smoothed_counts.sum()],
                smoothed_counts,
            ]
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained language model for scoring documents."""

    counts: TokenCounts
    chain: HiddenMarkovModel

    def score(self, docs: DataFrame) -> DataFrame:
        """Score new documents as in ``train_and_score``, marking every row as ``held_out``."""
        input_df = docs.select("doc_id", "text", F.lit(True).alias("held_out"))
        return _score(self, _encode(input_df, self.counts))


def train_and_score(
    docs: DataFrame, held_out: Column, config: TrainingConfig = TrainingConfig()
) -> tuple[LanguageModel, DataFrame]:
    """Train with Baum-Welch on the (doc_id, text) rows not ``held_out``, then score all rows.

    Each text is tokenized into words plus one end token. The output columns are ``doc_id``,
    ``held_out``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
    ``base_score`` (log10 probability under an add-one smoothed unigram model) and ``score`` (exact
    log10 probability under the trained model).

    A null or empty text has only the end token. Long texts are scored in full without underflow.
    Duplicate rows and rows with null ids are trained on and scored individually, and a null
    ``held_out`` is treated as false. Other columns are ignored. Empty input produces no scores.
    With no training rows, every token maps to the OOV token and both scores are 0.
    """
    input_df = docs.select(
        "doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out")
    )
    counts = _count_tokens(input_df.filter("NOT held_out"), config)
    encoded_df = _encode(input_df, counts)

    weights = counts.symbol_weights()
    unigram = weights / weights.sum()
    hmm = HiddenMarkovModel.initial(config.n_states, unigram, config.seed)
    for _ in range(config.iterations):
        expected_counts = _compute_expected_counts(
            hmm, encoded_df.filter("NOT held_out"), config.span
        )
        hmm = HiddenMarkovModel.from_counts(
            expected_counts, emission_prior=unigram * len(unigram) / 10
        )
    model = LanguageModel(counts, hmm)
    return model, _score(model, encoded_df)


def _tokenize(texts: pa.Array) -> Terms:
    words = split_words(texts)
    return Terms(
        pa.concat_arrays([words.distinct, pa.array([END_TOKEN])]),
        np.insert(words.codes, words.offsets[1:], len(words.distinct)),
        lengths_to_offsets(words.lengths + 1),
    )


def _count_tokens(docs: DataFrame, config: TrainingConfig) -> TokenCounts:
    counts_df = materialize(count_terms(docs, _tokenize))
    n_tokens, n_distinct = counts_df.agg(F.sum("occurrences"), F.count("*")).first()
    frequent_terms = collect_frequent_terms(counts_df, config.max_frequent)
    rank = np.arange(1, len(frequent_terms) + 1)
    meets_min_count = frequent_terms["occurrences"].to_numpy() >= config.min_occurrences
    symbols = pa.array(
        np.where(meets_min_count & (rank <= config.max_symbols), rank, _RARE_SYMBOL)
    )
    return TokenCounts(
        counts_df,
        frequent_terms.append_column("symbol", symbols),
        n_tokens or 0,
        n_distinct,
    )


def _encode(docs: DataFrame, counts: TokenCounts) -> DataFrame:
    """Materialize texts as symbols to avoid repeating tokenization and lookup on every iteration.

    ``weight`` is the sum of log10(count + 1) over tokens found in the broadcast vocabulary.
    ``rare_weight`` is the same sum restricted to tokens that map to the rare symbol.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(counts.frequent)

    def encode_batch(batch: pa.RecordBatch) -> Columns:
        tokens = _tokenize(batch["text"])
        vocab_matches, rare_terms = look_up(tokens, broadcast_vocab.value)
        symbols = (
            vocab_matches["symbol"]
            .fill_null(_RARE_SYMBOL)
            .to_numpy()
            .astype(_SYMBOL_DTYPE)
        )
        weights = np.log10(vocab_matches["occurrences"].fill_null(0).to_numpy() + 1)
        return {
            "doc_id": batch["doc_id"],
            "held_out": batch["held_out"],
            "n_tokens": tokens.lengths,
            "n_known": tokens.total(weights > 0),
            "n_rare": tokens.total(symbols == _RARE_SYMBOL),
            "weight": tokens.total(weights),
            "rare_weight": tokens.total(weights * (symbols == _RARE_SYMBOL)),
            "symbols": from_byte_buffer(
                symbols[tokens.codes], tokens.offsets * _SYMBOL_DTYPE.itemsize
            ),
            "rare_terms": rare_terms,
        }

    schema = (
        "doc_id long, held_out boolean, n_tokens long, n_known long, n_rare long, weight double, "
        f"rare_weight double, symbols binary, {RARE_TERMS_SCHEMA}"
    )
    return materialize_with_row_id(map_texts(docs, encode_batch, schema))


def _compute_expected_counts(
    hmm: HiddenMarkovModel, encoded_df: DataFrame, span: int
) -> np.ndarray:
    """Run one E-step: compute expected counts per partition, then sum them by event."""
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(vars(hmm))
    state_cols = [f"state_{i}" for i in range(len(hmm.start))]

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        model = HiddenMarkovModel(**broadcast_params.value)
        counts = np.zeros(model.counts_shape)
        for batch in batches:
            symbols, offsets = _unpack_symbols(batch["symbols"])
            counts += model.expected_counts(symbols, *_split_sequences(offsets, span))
        events = np.flatnonzero(counts.any(axis=0))
        yield {"event": events, **dict(zip(state_cols, counts[:, events]))}

    schema = ", ".join(["event int", *[f"{name} double" for name in state_cols]])
    totals_df = (
        map_batches(encoded_df.select("symbols"), count_partition, schema)
        .groupBy("event")
        .sum(*state_cols)
    )
    events, *sums = (column.to_numpy() for column in totals_df.toArrow().columns)
    broadcast_params.unpersist()
    expected_counts = np.zeros(hmm.counts_shape)
    expected_counts[:, events] = sums
    return expected_counts


def _score(model: LanguageModel, encoded_df: DataFrame) -> DataFrame:
    broadcast_params = encoded_df.sparkSession.sparkContext.broadcast(vars(model.chain))

    @F.arrow_udf("double")
    def compute_log_likelihood(packed_symbols: pa.Array) -> pa.Array:
        symbols, offsets = _unpack_symbols(packed_symbols)
        hmm = HiddenMarkovModel(**broadcast_params.value)
        return pa.array(hmm.log10_likelihoods(symbols, offsets[:-1], np.diff(offsets)))

    scored_df = encoded_df.withColumn(
        "of_symbols", compute_log_likelihood("symbols")
    ).drop("symbols")
    weight = F.log10(F.col("occurrences") + 1)
    weighted_df = add_rare_term_weights(
        scored_df,
        model.counts.table,
        n_known=F.lit(1),
        weight=weight,
        rare_weight=weight,
    )
    weights = model.counts.symbol_weights()
    rare_token_log_prob = F.col("rare_weight") - F.col("n_rare") * math.log10(
        weights[_RARE_SYMBOL]
    )
    return weighted_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.counts.n_tokens).cast("long").alias("train_tokens"),
        (F.col("weight") - F.col("n_tokens") * math.log10(weights.sum())).alias(
            "base_score"
        ),
        (F.col("of_symbols") + rare_token_log_prob).alias("score"),
    )


def _unpack_symbols(packed_symbols: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = to_byte_buffer(packed_symbols)
    return data.view(_SYMBOL_DTYPE), offsets // _SYMBOL_DTYPE.itemsize


def _split_sequences(offsets: np.ndarray, span: int) -> tuple[np.ndarray, np.ndarray]:
    """Split sequences into chunks of up to ``span`` symbols and return their starts and lengths."""
    long_indices = np.flatnonzero(np.diff(offsets) > span)
    split_points = [
        np.arange(offsets[i] + span, offsets[i + 1], span) for i in long_indices
    ]
    boundaries = np.sort(np.concatenate([offsets, *split_points]))
    return boundaries[:-1], np.diff(boundaries)
