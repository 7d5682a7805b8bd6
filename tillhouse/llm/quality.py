"""Train a text quality classifier on labelled documents and use it to score or filter a corpus."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.additive_model import (
    AdditiveModel,
    BoostingConfig,
    fit_additive_model,
)
from tillhouse.llm.batches import (
    Columns,
    to_byte_buffer,
    map_texts,
    reduce_segments,
    matrix_to_list_array,
    apply_text_udf,
)
from tillhouse.llm.sampling import bounded_sample
from tillhouse.llm.terms import Terms, split_lines, split_words, window_hashes

QUALITY_THRESHOLD = 0.7

# Each byte class yields one feature: the fraction of a text's bytes that belong to it.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "stops_and_commas": b".,;:",
    "exclamations": b"!?",
    "symbols": b"#$%&*+/<=>@[\\]^_`{|}~",
}


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    boosting: BoostingConfig = BoostingConfig(),
) -> AdditiveModel:
    """Train a classifier on ``docs`` (doc_id, text) and 0/1 ``labels`` (doc_id, quality).

    At most ``max_examples`` labels are sampled by a hash of their id. Features are extracted on the
    executors, so the texts are never collected. The id is a join key, not a feature.

    Labels with a null id, a value other than 0 or 1, or no matching document are skipped. Examples
    are deduplicated by id, keeping the lowest label and one of the texts. Null text is treated as
    empty, and other columns are ignored. With no training examples, every text is assumed to be
    high quality and scores 0.75.
    """
    valid_labels = labels.filter(
        F.col("doc_id").isNotNull() & F.col("quality").isin(0, 1)
    )
    unique_labels = valid_labels.groupBy("doc_id").agg(F.min("quality").alias("label"))
    sampled_labels = bounded_sample(
        unique_labels, "doc_id", max_examples, valid_labels.count()
    )

    def featurize(batch: pa.RecordBatch) -> Columns:
        features = matrix_to_list_array(_feature_matrix(batch["text"]))
        return {
            "doc_id": batch["doc_id"],
            "label": batch["label"],
            "features": features,
        }

    labelled = docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    featurized = map_texts(
        labelled, featurize, "doc_id long, label int, features array<double>"
    )
    deduplicated = featurized.groupBy("doc_id", "label").agg(
        F.min("features").alias("features")
    )
    examples = deduplicated.toArrow().sort_by("doc_id")
    features = (
        pc.list_flatten(examples["features"])
        .to_numpy()
        .reshape(-1, len(feature_names()))
    )
    return fit_additive_model(features, examples["label"].to_numpy(), boosting)


def quality_score(model: AdditiveModel, text: Column | str = "text") -> Column:
    """Return the probability that the full text is high quality. Null text is scored as empty."""

    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.probabilities(_feature_matrix(texts)))

    return apply_text_udf(score, "double", text)


def drop_low_quality(
    docs: DataFrame, model: AdditiveModel, threshold: float = QUALITY_THRESHOLD
) -> DataFrame:
    """Keep the rows whose ``text`` scores at least ``threshold``, preserving all columns.

    The filter depends only on the text and needs no shuffle, so duplicates are either all kept or
    all dropped.
    """
    return docs.filter(quality_score(model) >= threshold)


def feature_names() -> list[str]:
    """Return the feature names in the order used to index the model's tables."""
    return list(text_features(pa.array([""])))


def text_features(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute length, character and repetition features for any space-delimited language."""
    data, offsets = to_byte_buffer(texts)
    words = split_words(texts)
    lines = split_lines(texts)
    n_bytes = np.maximum(np.diff(offsets), 1)
    n_words = np.maximum(words.lengths, 1)

    features = {
        "words": words.lengths,
        "words_per_line": n_words / np.maximum(lines.lengths, 1),
    }
    byte_to_class = np.zeros(256, np.uint8)
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values(), 1):
        byte_to_class[list(class_bytes)] = class_id
    class_ids = byte_to_class[data]
    for class_id, name in enumerate(_BYTE_CLASSES, 1):
        positions = np.flatnonzero(class_ids == class_id)
        features[name] = np.diff(np.searchsorted(positions, offsets)) / n_bytes

    word_lengths = pc.utf8_length(words.distinct).to_numpy()
    has_letter = pc.match_substring_regex(words.distinct, r"\pL").to_numpy(
        zero_copy_only=False
    )
    unique_words, word_counts = words.frequencies()
    word_hashes = words.hashes()
    return features | {
        "word_length": words.total(word_lengths) / n_words,
        "short_words": words.total(has_letter & (word_lengths <= 3)) / n_words,
        "words_without_letters": words.total(~has_letter) / n_words,
        "distinct_words": unique_words.lengths / n_words,
        "commonest_word": reduce_segments(np.maximum, word_counts, unique_words.offsets)
        / n_words,
        "repeated_word_pairs": _repeated_ngram_fraction(words, word_hashes, 2),
        "repeated_phrases": _repeated_ngram_fraction(words, word_hashes, 5),
        "repeated_lines": _repeated_ngram_fraction(lines, lines.hashes(), 1),
    }


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    return np.column_stack(list(text_features(texts).values()))


def _repeated_ngram_fraction(terms: Terms, hashes: np.ndarray, n: int) -> np.ndarray:
    """Return the fraction of each text's n-grams that duplicate an earlier one in that text."""
    text_ids = terms.owners()
    in_bounds = np.arange(len(text_ids)) + n <= terms.offsets[1:][text_ids]
    # Pack the text index into the high bits so a single sort groups n-grams by text and hash.
    shift = 64 - len(terms.offsets).bit_length()
    ngrams = text_ids.astype(np.uint64) << shift | window_hashes(hashes, range(n)) >> (
        64 - shift
    )
    ngrams = np.sort(ngrams[in_bounds])
    repeat_text_ids = (ngrams[1:][ngrams[1:] == ngrams[:-1]] >> shift).astype(np.intp)
    counts = np.bincount(repeat_text_ids, minlength=len(terms.lengths))
    return counts / np.maximum(terms.lengths - n + 1, 1)
