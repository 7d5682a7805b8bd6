"""Detect benchmark passages in training documents, tolerating word substitutions.

A spaced seed hashes only the words at the 1 positions of a fixed mask, so substitutions at the 0
positions do not affect it. The benchmark and documents are joined on seed, and each candidate match
is verified by comparing the surrounding words. The corpus is scanned once and its text is never
shuffled: a bounded-size Bloom filter prunes nearly all non-matching seeds, with no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.batches import Columns, map_texts, matrix_to_list_array
from tillhouse.llm.joins import DocumentIdSet, materialize_lookup
from tillhouse.llm.terms import split_plain_words, window_hashes

# A seed's low bits select one 64-bit block of the Bloom filter. The six bits at each of these
# offsets select a bit within that block.
_FILTER_SHIFTS = (40, 46, 52, 58)
_MAX_FILTER_CELLS = 1 << 23

# When every seed is selected, the output rows are roughly 50 times the size of the input text.
_SLICE_BYTES = 1 << 20


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap as ``window`` aligned words with at most ``substitutions`` mismatches.

    ``masks`` is validated to guarantee that every such window contains at least one matching seed.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11111101", "11110111", "11001001111")

    def __post_init__(self) -> None:
        seeds = [
            {start + offset for offset in offsets}
            for offsets in self.places
            for start in range(self.window - offsets[-1])
        ]
        for replaced in combinations(range(self.window), self.substitutions):
            if not any(seed.isdisjoint(replaced) for seed in seeds):
                raise ValueError(f"no mask survives substitutions at {replaced}")

    @property
    def places(self) -> list[list[int]]:
        """The word offsets selected by each mask."""
        return [
            [i for i, bit in enumerate(mask.strip("0")) if bit == "1"]
            for mask in self.masks
        ]

    @property
    def reach(self) -> range:
        """The word offsets, relative to a seed, that a window containing it can cover."""
        min_span = min(offsets[-1] + 1 for offsets in self.places)
        return range(min_span - self.window, self.window)


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find every overlap between documents (doc_id, text) and benchmark items (item_id, text).

    Returns one row per ``doc_id``, ``item_id`` and alignment. The span of ``n_words`` starting at
    the zero-based ``doc_word`` and ``item_word`` covers all of its matching windows. Words are
    lowercased alphanumeric tokens, so case, punctuation and whitespace are ignored. An item with
    fewer words than a window requires must match in full; one shorter than every mask is skipped.

    Null and empty texts never match, and long texts are searched in full. Duplicate rows count
    once, null is treated as a regular id, and extra columns are ignored. The result is empty if
    either input is empty.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, rule)
    windows = doc_seeds.join(item_seeds, "seed").select(
        F.col("doc.id").alias("doc_id"),
        F.col("item.id").alias("item_id"),
        F.col("doc.word").alias("word"),
        (F.col("item.word") - F.col("doc.word")).alias("shift"),
        F.inline(_verify_windows(rule)),
    )
    spans = windows.groupBy("doc_id", "item_id", "shift").agg(
        F.expr("min(word + first) AS doc_word"), F.expr("max(word + last) AS last_word")
    )
    return spans.selectExpr(
        "doc_id",
        "item_id",
        "doc_word",
        "doc_word + shift AS item_word",
        "last_word - doc_word + 1 AS n_words",
    )


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Summarise the ``find_overlaps`` results for each input row.

    Returns ``doc_id``, ``contaminated``, ``n_items`` (distinct items matched) and
    ``longest_overlap`` (in words). Both metrics are 0 for clean rows. Rows with the same id get the
    same result.
    """
    overlaps_by_doc = find_overlaps(docs, benchmark, rule).groupBy(
        F.col("doc_id").alias("found_id")
    )
    summary = overlaps_by_doc.agg(
        F.count_distinct(F.struct("item_id")).alias("n_items"),
        F.max("n_words").alias("longest"),
    )
    joined = docs.select("doc_id").join(summary, F.expr("doc_id <=> found_id"), "left")
    return joined.selectExpr(
        "doc_id",
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
        "coalesce(longest, 0) AS longest_overlap",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop rows whose id has an overlap as defined by ``find_overlaps``, preserving all columns.

    The semi join stops at the first verified match for each seed, which avoids a many-to-many
    join explosion when many documents and items share a passage.
    """
    doc_seeds, item_seeds = _build_seed_tables(docs, benchmark, rule)
    is_overlap = F.expr("doc.seed = item.seed") & (F.size(_verify_windows(rule)) > 0)
    matched_seeds = doc_seeds.join(item_seeds, is_overlap, "semi")
    return DocumentIdSet(matched_seeds.selectExpr("id AS doc_id").distinct()).exclude(
        docs
    )


def _build_seed_tables(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule
) -> tuple[DataFrame, DataFrame]:
    """Return Bloom-filtered document seeds as ``doc`` and all benchmark seeds as ``item``."""
    item_texts = benchmark.select(F.col("item_id").alias("id"), "text")
    item_seeds = materialize_lookup(
        _extract_seeds(item_texts, rule, _select_all_seeds),
        row_bytes=64 + 4 * len(rule.reach),
    )
    bloom_filter = docs.sparkSession.sparkContext.broadcast(
        _build_bloom_filter(item_seeds)
    )
    doc_texts = docs.select(F.col("doc_id").alias("id"), "text")
    doc_seeds = _extract_seeds(
        doc_texts, rule, lambda seeds: _probe_bloom_filter(seeds, bloom_filter.value)
    )
    return doc_seeds.alias("doc"), item_seeds.alias("item")


def _verify_windows(rule: OverlapRule) -> Column:
    """Return the (first, last) offsets of each overlap around a ``doc``/``item`` seed match."""
    offsets = F.array(*map(F.lit, rule.reach))
    doc_context = F.col("doc.around")
    item_context = F.col("item.around")
    min_matches = F.least("item.n_words", F.lit(rule.window - rule.substitutions))

    def build_spans(match_offsets: Column) -> Column:
        def make_span(first: Column, i: Column) -> Column:
            return F.struct(
                first.alias("first"),
                F.get(match_offsets, i + min_matches - 1).alias("last"),
            )

        return F.transform(match_offsets, make_span)

    # Wrap in a single-element array so the words are compared once rather than once per span.
    match_offsets = F.array(
        F.filter(
            offsets,
            lambda _, i: (doc_context[i] == item_context[i]) & (doc_context[i] != 0),
        )
    )
    spans = F.transform(match_offsets, build_spans)[0]
    return F.filter(spans, lambda span: span["last"] - span["first"] < rule.window)


def _extract_seeds(
    texts: DataFrame,
    rule: OverlapRule,
    select_seeds: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Extract the selected seeds from (id, text) rows, with each start position in ``word``.

    ``around`` holds the context words as odd 32-bit hashes, zero-padded past the text boundaries.
    """

    def extract(batch: pa.RecordBatch) -> Columns:
        words = split_plain_words(batch["text"])
        hashes = words.hashes()
        word_to_row = words.owners()
        seeds_by_mask = []
        for mask_offsets in rule.places:
            seeds = window_hashes(hashes, mask_offsets).view(np.int64)
            selected = select_seeds(seeds)
            selected = selected[
                selected + mask_offsets[-1] < words.offsets[word_to_row[selected] + 1]
            ]
            seeds_by_mask.append((selected, seeds[selected]))
        starts, seeds = np.concatenate(seeds_by_mask, axis=1)

        row_idx = word_to_row[starts]
        word_idx = starts - words.offsets[row_idx]
        padded_hashes, text_starts = words.spaced(
            hashes.astype(np.int32) | 1, rule.window
        )
        windows = sliding_window_view(padded_hashes, len(rule.reach))
        return {
            "seed": seeds,
            "id": batch["id"].take(row_idx),
            "word": word_idx,
            "n_words": words.lengths[row_idx],
            "around": matrix_to_list_array(
                windows[text_starts[row_idx] + word_idx + rule.reach.start]
            ),
        }

    schema = "seed long, id long, word int, n_words int, around array<int>"
    return map_texts(texts, extract, schema, _SLICE_BYTES)


def _select_all_seeds(seeds: np.ndarray) -> np.ndarray:
    return np.arange(len(seeds))


def _build_bloom_filter(seeds: DataFrame) -> np.ndarray:
    """Build a blocked Bloom filter on the executors, collecting only its blocks to the driver."""
    blocks = np.zeros(min(4 << seeds.count().bit_length(), _MAX_FILTER_CELLS), np.int64)
    bitmask_sql = " | ".join(
        f"shiftleft(1L, int(shiftright(seed, {n}) & 63))" for n in _FILTER_SHIFTS
    )
    block_masks = (
        seeds.groupBy(F.pmod("seed", F.lit(len(blocks))))
        .agg(F.bit_or(F.expr(bitmask_sql)))
        .toArrow()
    )
    blocks[block_masks[0].to_numpy()] = block_masks[1].to_numpy()
    return blocks


def _probe_bloom_filter(seeds: np.ndarray, blocks: np.ndarray) -> np.ndarray:
    """Return the indices of the seeds that the Bloom filter might contain."""
    seed_blocks = blocks[seeds & (len(blocks) - 1)]
    candidates = np.flatnonzero(seed_blocks)
    for shift in _FILTER_SHIFTS:
        candidates = candidates[
            (seed_blocks[candidates] >> (seeds[candidates] >> shift & 63) & 1) == 1
        ]
    return candidates
