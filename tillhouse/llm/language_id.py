"""Identify a text's language as the one whose Zstandard dictionary compresses it best."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    apply_text_udf,
    sanitize_text,
)
from tillhouse.llm.joins import materialize_lookup
from tillhouse.llm.sampling import is_sample_candidate

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress blocks independently, or back-references in a long text would outweigh the dictionary.
_BLOCK_BYTES = 1024
# Zstandard stores poorly compressible blocks raw, which would hide matches in unpadded short texts.
_PADDING = bytes(64)
_MAX_MODEL_BYTES = 64 << 20


def train_dictionaries(
    docs: DataFrame, max_examples: int = 1000, dictionary_bytes: int = 32 << 10
) -> dict[str, bytes]:
    """Build a raw-content dictionary for each ``lang`` from (doc_id, text, lang) rows.

    Each dictionary concatenates the words with the highest document frequency in up to
    ``max_examples`` of the language's documents, sampled by id hash. The most frequent words come
    last, where matches are cheapest to encode; ties are broken lexicographically.

    Rows with a null language, null text or no letters contribute no words. Null ids count as one
    id, rows are not deduplicated, and extra columns are ignored. Empty input returns an empty dict.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        F.xxhash64("lang", "doc_id").alias("draw"), "lang", "text"
    )
    language_counts = materialize_lookup(labelled.groupBy("lang").count())
    if language_counts.count() * dictionary_bytes > _MAX_MODEL_BYTES:
        raise ValueError("too many languages for dictionaries of this size")
    candidates = labelled.join(language_counts, "lang").filter(
        is_sample_candidate(F.col("draw"), max_examples, F.col("count"))
    )
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked = candidates.select("draw", rank.alias("rank"))
    sampled_keys = materialize_lookup(ranked.filter(F.col("rank") <= max_examples))

    # Split long letter sequences into chunks to handle scripts written without spaces.
    tokens = F.regexp_extract_all(
        F.lower(sanitize_text()), F.lit(r"\p{L}[\p{L}\p{M}]{0,23}"), 0
    )
    examples = labelled.join(sampled_keys, "draw", "semi")
    words = examples.select("lang", F.explode(F.array_distinct(tokens)).alias("word"))
    frequency_window = Window.partitionBy("lang").orderBy(F.desc("count"), "word")
    cumulative_bytes = F.sum(F.octet_length("word") + 1).over(frequency_window)
    word_stats = (
        words.groupBy("lang", "word").count().withColumn("depth", cumulative_bytes)
    )
    sorted_words = F.sort_array(F.collect_list(F.struct("depth", "word")), asc=False)
    top_words = word_stats.filter(F.col("depth") <= dictionary_bytes)
    dict_contents = top_words.groupBy("lang").agg(
        F.array_join(sorted_words["word"], " ")
    )
    return {
        lang: f"{content} ".encode()
        for lang, content in sorted(dict_contents.collect())
    }


def identify_language(
    dictionaries: Mapping[str, bytes],
    text: Column | str = "text",
    min_margin: float = MIN_MARGIN,
) -> Column:
    """Return a struct of the predicted ``lang``, its ``margin`` and a ``rejected`` flag.

    All words of the text are compressed with every dictionary. The margin (0 to 1) is the fraction
    of bytes the best dictionary saves over the second best, or over no dictionary if there is only
    one. Predictions with a margin below ``min_margin`` are rejected; ties resolve alphabetically.

    If the text is null or has no letters, or there are no dictionaries, the result is ``und`` with
    margin 0 and is rejected.
    """
    languages = sorted(dictionaries)
    dict_contents = [dictionaries[lang] for lang in languages] + [b""] * (
        2 - len(languages)
    )

    def identify(texts: pa.Array) -> pa.Array:
        has_letter = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        is_scorable = has_letter & bool(languages)
        sizes = _compute_compressed_sizes(
            _normalize_words(texts.filter(is_scorable)), dict_contents
        )
        best_size, second_best_size = np.sort(sizes, axis=0)[:2]
        lang_idx = np.full(len(texts), len(languages))
        margin = np.zeros(len(texts))
        lang_idx[is_scorable] = sizes[: max(len(languages), 1)].argmin(axis=0)
        margin[is_scorable] = 1 - best_size / second_best_size
        lang = pa.array([*languages, UNDETERMINED]).take(lang_idx)
        rejected = ~is_scorable | (margin < min_margin)
        return pa.StructArray.from_arrays(
            [lang, margin, rejected], ["lang", "margin", "rejected"]
        )

    return apply_text_udf(
        identify, "struct<lang: string, margin: double, rejected: boolean>", text
    )


def drop_unidentified(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop rows whose language prediction is rejected, preserving all columns.

    The filter depends only on ``text`` and needs no shuffle, so duplicates get the same result.
    """
    return docs.filter(
        ~identify_language(dictionaries, min_margin=min_margin)["rejected"]
    )


def _normalize_words(texts: pa.Array) -> pa.Array:
    """Lowercase texts and remove punctuation, symbols, digits and consecutive duplicate words.

    These carry no information about the language.
    """
    cleaned = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\pL\pM ]+", " ")
    tokens = pc.ascii_split_whitespace(cleaned)
    words = tokens.flatten()
    offsets = tokens.offsets.to_numpy()
    keep_mask = np.ones(len(words), bool)
    keep_mask[1:] = pc.not_equal(words[1:], words[:-1]).to_numpy(zero_copy_only=False)
    keep_mask[offsets[:-1]] = True
    return pc.binary_join(
        to_list_array(words.filter(keep_mask), lengths_to_offsets(keep_mask)[offsets]),
        " ",
    )


def _compute_compressed_sizes(
    texts: pa.Array, dict_contents: list[bytes]
) -> np.ndarray:
    """Return each text's compressed byte size minus frame overhead, with one row per dictionary."""
    block_to_text, blocks = [], []
    for text_idx, words in enumerate(texts.cast(pa.binary()).to_pylist()):
        text = b" %b " % words.strip()
        for start in range(0, len(text), _BLOCK_BYTES):
            block_to_text.append(text_idx)
            blocks.append(text[start : start + _BLOCK_BYTES] + _PADDING)

    sizes = np.zeros((len(dict_contents), len(texts)))
    for row, dict_content in zip(sizes, dict_contents):
        compress = _create_compressor(dict_content).compress
        frame_overhead = len(compress(b" " + _PADDING)) - 1
        np.add.at(
            row,
            block_to_text,
            [len(compress(block)) - frame_overhead for block in blocks],
        )
    return np.maximum(sizes, 1)


def _create_compressor(dict_content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor for a raw-content dictionary.

    The negative compression level leaves literals uncompressed, so only matches reduce the size.
    """
    parameters = zstandard.ZstdCompressionParameters.from_level(
        -1,
        source_size=_BLOCK_BYTES,
        dict_size=len(dict_content),
        hash_log=16,
        min_match=5,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        dict_content, zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)
