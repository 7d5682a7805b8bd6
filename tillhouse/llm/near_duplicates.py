"""Find near-duplicate documents using MinHash LSH with tensored banding, verifying every match.

Standard banding needs separate minhashes for every hash table. Here each document gets two small
groups of half keys, and each pair of a left and a right half forms the key of one table (Andoni and
Indyk, 2006). As a result, 256 tables of six minhashes need 96 minhashes instead of 1,536.

The algorithm has the same recall as an all-pairs comparison within every bucket, without generating
all of those pairs:

1. Deduplicate documents with identical shingle sets.
2. In a subset of the tables, compare each bucket member with the bucket's leader (its most typical
   member). This connects duplicate clusters of any size at a constant cost per member.
3. Treat components that still collide in any table as candidates. Compare their documents across
   components, pruning pairs whose shingle overlap cannot reach the similarity threshold.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    to_list_array,
    map_texts,
    lengths_to_offsets,
    reduce_segments,
    matrix_to_list_array,
)
from tillhouse.llm.joins import DocumentIdSet, materialize_lookup
from tillhouse.llm.terms import generate_hash_multipliers, split_words, window_hashes
from tillhouse.operators.components import connected_components
from tillhouse.sources.scratch import materialize


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents match if their word shingle sets have at least ``min_percent`` Jaccard similarity.

    The left and right groups each have ``halves`` half keys of ``hashes_per_half`` minhashes. The
    defaults miss two in 100,000 pairs at exactly 80 percent similarity, and fewer above it. Lower
    thresholds need more or shorter half keys (see ``miss_probability``).
    """

    shingle_words: int = 5
    min_percent: int = 80
    halves: int = 16
    hashes_per_half: int = 3

    def miss_probability(self, jaccard: float) -> float:
        """Return the probability that two documents with this similarity share no LSH bucket."""
        group_miss_prob = (1 - jaccard**self.hashes_per_half) ** self.halves
        return 1 - (1 - group_miss_prob) ** 2

    def is_met(self, overlap: Column, size: Column, other_size: Column) -> Column:
        """Check whether two sets with the given sizes and overlap meet the Jaccard threshold."""
        return 100 * overlap.cast("long") >= self.min_percent * (
            size + other_size - overlap
        )


def find_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each (doc_id, text) row.

    ``component_id`` is the smallest id in the connected component, and that document is kept. Texts
    of any length are represented by the 64-bit hashes of all their distinct shingles. A text shorter
    than the shingle width gets a single shingle containing all its words.

    Null texts and texts without words never match. Rows with a null id never match either; they get
    a null component and are kept. Duplicate rows get identical results. Ids should otherwise be
    unique, since different texts with the same id may be connected through it. Other columns are
    ignored, and empty input produces an empty result.
    """
    texts = docs.select("doc_id", "text")
    signatures = materialize(_compute_signatures(texts, config))
    is_eligible = F.expr("doc_id IS NOT NULL AND n_shingles > 0")
    digest_groups = signatures.filter(is_eligible).groupBy("digest")
    representatives = materialize(
        digest_groups.agg(
            F.min("doc_id").alias("node"), F.first("halves").alias("halves")
        )
    )

    shared_keys = _find_shared_half_keys(representatives)
    candidate_texts = DocumentIdSet(
        shared_keys.withColumnRenamed("node", "doc_id")
    ).select(texts)
    shingle_sets = materialize(_build_shingle_sets(candidate_texts, config).distinct())
    components = connected_components(
        _verify_candidate_pairs(_pairs_with_leaders(shared_keys), shingle_sets, config)
    )
    candidate_sets = shingle_sets.join(
        materialize_lookup(_find_colliding_nodes(shared_keys, components)), "node"
    )
    cross_component_pairs = _find_cross_component_candidates(candidate_sets, config)
    new_edges = materialize(
        _verify_candidate_pairs(cross_component_pairs, shingle_sets, config)
    )
    if not new_edges.isEmpty():
        components = connected_components(components.union(new_edges))

    component_by_digest = materialize(
        _with_component(representatives.select("digest", "node"), components)
    )
    joined_df = signatures.select("doc_id", "n_shingles", "digest").join(
        component_by_digest, "digest", "left"
    )
    component = F.when(is_eligible, F.col("component")).otherwise(F.col("doc_id"))
    is_kept = component.eqNullSafe(F.col("doc_id"))
    return joined_df.select(
        "doc_id", "n_shingles", component.alias("component_id"), is_kept.alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return the rows kept by ``find_near_duplicates``, preserving all input columns.

    Kept rows with a non-null id are also deduplicated on (doc_id, text).
    """
    id_groups = find_near_duplicates(docs, config).groupBy("doc_id")
    dedup_status = id_groups.agg(
        F.bool_or("kept").alias("kept"), F.count("*").alias("copies")
    )
    duplicate_ids = materialize(
        dedup_status.filter("doc_id IS NOT NULL AND (NOT kept OR copies > 1)")
    )
    deduplicated_df = (
        DocumentIdSet(duplicate_ids.filter("kept"))
        .select(docs)
        .dropDuplicates(["doc_id", "text"])
    )
    return DocumentIdSet(duplicate_ids).exclude(docs).union(deduplicated_df)


def _hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as a flat array with per-text offsets."""
    words = split_words(texts)
    # Zero-pad each text so that a short text's only shingle does not extend into the next text.
    padded_hashes, starts = words.spaced(words.hashes(), width - 1)
    windows = window_hashes(padded_hashes, range(width))
    counts = np.maximum(words.lengths - width + 1, words.lengths > 0)
    offsets = lengths_to_offsets(counts)
    shingles = np.concatenate(
        [np.sort(windows[i : i + n]) for i, n in zip(starts, counts)]
    )

    is_first = np.ones(len(shingles) + 1, bool)
    is_first[1:-1] = shingles[1:] != shingles[:-1]
    is_first[offsets] = True
    return shingles[is_first[:-1]], lengths_to_offsets(is_first)[offsets]


def _compute_signatures(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Compute each shingle set's size, digest and half keys (alternating left and right)."""
    n_halves = 2 * config.halves
    multipliers = generate_hash_multipliers(
        "minhash", n_halves * config.hashes_per_half
    ).reshape(n_halves, -1)

    def compute_batch_signatures(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = _hash_shingles(batch["text"], config.shingle_words)
        half_keys = np.zeros((n_halves, len(batch)), np.uint64)
        permuted = np.empty_like(shingles)
        for half_key, key_multipliers in zip(half_keys, multipliers):
            for multiplier in key_multipliers:
                minhash = reduce_segments(
                    np.minimum, np.multiply(shingles, multiplier, permuted), offsets
                )
                half_key[:] = (half_key ^ minhash) * multiplier
        return {
            "doc_id": batch["doc_id"],
            "n_shingles": np.diff(offsets),
            "digest": list(
                map(xxhash.xxh3_128_digest, np.split(shingles, offsets[1:-1]))
            ),
            "halves": matrix_to_list_array(half_keys.T.view(np.int64)),
        }

    schema = "doc_id long, n_shingles long, digest binary, halves array<long>"
    return map_texts(texts, compute_batch_signatures, schema)


def _build_shingle_sets(texts: DataFrame, config: SimilarityConfig) -> DataFrame:
    def shingle_batch(batch: pa.RecordBatch) -> Columns:
        shingles, offsets = _hash_shingles(batch["text"], config.shingle_words)
        shingle_sets = to_list_array(shingles.view(np.int64), offsets)
        return {
            "node": batch["doc_id"],
            "size": np.diff(offsets),
            "shingles": shingle_sets,
        }

    return map_texts(texts, shingle_batch, "node long, size long, shingles array<long>")


def _find_shared_half_keys(representatives: DataFrame) -> DataFrame:
    """Return the non-unique half keys of each ``node``, since only those can cause collisions.

    ``typicality`` measures how frequent a node's half keys are. In a cluster of edited copies, it
    is highest for the copy closest to the source document.
    """
    half_keys = representatives.selectExpr("node", "posexplode(halves) AS (slot, half)")
    shared_key_counts = materialize_lookup(
        half_keys.groupBy("half").count().filter("count > 1")
    )
    return materialize(
        half_keys.join(shared_key_counts, "half")
        .groupBy("node")
        .agg(
            F.expr("collect_list((slot, half)) FILTER (WHERE slot % 2 = 0) AS lefts"),
            F.expr("collect_list((slot, half)) FILTER (WHERE slot % 2 = 1) AS rights"),
            F.expr(
                "sum(count) + pmod(xxhash64(node), 1000000) / 1000000 AS typicality"
            ),
        )
        .filter("size(lefts) > 0 AND size(rights) > 0")
    )


def _build_lsh_buckets(shared_keys: DataFrame) -> DataFrame:
    """Return one ``bucket`` row per half-key pair. ``is_diagonal`` tables use disjoint half keys."""
    key_pairs = shared_keys.withColumn("l", F.explode("lefts")).withColumn(
        "r", F.explode("rights")
    )
    return key_pairs.selectExpr(
        *shared_keys.drop("lefts", "rights").columns,
        "xxhash64(l.half, r.half) AS bucket",
        "l.slot + 1 = r.slot AS is_diagonal",
    )


def _pairs_with_leaders(shared_keys: DataFrame) -> DataFrame:
    """Pair each ``node`` in a diagonal table's bucket with its most typical member, ``other``."""
    members = _build_lsh_buckets(shared_keys).filter("is_diagonal")
    buckets = members.groupBy("bucket").agg(
        F.max_by("node", "typicality").alias("other"), F.count("*").alias("size")
    )
    leaders = materialize_lookup(buckets.filter("size > 1").drop("size"))
    return (
        members.join(leaders, "bucket").filter("node != other").select("node", "other")
    )


def _verify_candidate_pairs(
    pairs: DataFrame, shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return the distinct (node, other) pairs whose full shingle sets meet the Jaccard threshold."""
    other_sets = shingle_sets.toDF("other", "other_size", "other_shingles")
    joined_df = pairs.distinct().join(shingle_sets, "node").join(other_sets, "other")
    overlap = F.size(F.array_intersect("shingles", "other_shingles"))
    is_match = config.is_met(overlap, F.col("size"), F.col("other_size"))
    return joined_df.filter(is_match).select("node", "other")


def _find_colliding_nodes(shared_keys: DataFrame, components: DataFrame) -> DataFrame:
    """Return (node, standing) for components that collide with another component in any table.

    ``standing`` is a sort key that orders components by log-scale size, with a hash as tiebreaker.
    """
    nodes = materialize(_with_component(shared_keys, components))
    bucket_components = materialize(
        _build_lsh_buckets(nodes).select("bucket", "component").distinct()
    )
    shared_buckets = materialize_lookup(
        bucket_components.groupBy("bucket").count().filter("count > 1")
    )
    colliding_components = (
        bucket_components.join(shared_buckets, "bucket", "semi")
        .select("component")
        .distinct()
    )
    sort_key_expr = (
        "shiftleft(ceil(log2(count)), 57) | shiftrightunsigned(xxhash64(component), 7)"
    )
    component_sizes = (
        nodes.groupBy("component").count().join(colliding_components, "component")
    )
    sort_keys = materialize_lookup(
        component_sizes.selectExpr("component", f"{sort_key_expr} AS standing")
    )
    return nodes.join(sort_keys, "component").select("node", "standing")


def _find_cross_component_candidates(
    shingle_sets: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return candidate (node, other) pairs from different components, using prefix filtering.

    A document only probes documents with a higher ``standing``, so large clusters avoid probing.
    The shingles it shares with those documents are ordered from rare to common. A pair's overlap is
    at most the number of shingles from its first shared one onward, a bound that quickly prunes even
    the smallest candidate (Xiao et al., 2008). Common shingles are therefore rarely join keys.
    """
    shingles = shingle_sets.select(
        "node", "size", "standing", F.explode("shingles").alias("shingle")
    )
    shingle_stats = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"),
        F.min("size").alias("smallest"),
        F.min("standing").alias("lowest"),
        F.max("standing").alias("highest"),
    )
    cross_component_shingles = materialize_lookup(
        shingle_stats.filter("lowest < highest").drop("lowest")
    )
    max_overlap = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "shingle")
    )
    best_case_size = F.greatest("smallest", "at_best")
    probes = materialize_lookup(
        shingles.join(cross_component_shingles, "shingle")
        .filter("standing < highest")
        .withColumn("at_best", max_overlap)
        .filter(config.is_met(F.col("at_best"), F.col("size"), best_case_size))
        .select("shingle", "at_best", "node", "size", "standing")
        .withColumnsRenamed(
            {"node": "other", "size": "other_size", "standing": "below"}
        )
    )
    can_match = config.is_met(
        F.least("at_best", "size"), F.col("size"), F.col("other_size")
    )
    candidate_pairs = shingles.join(probes, "shingle").filter(
        F.expr("standing > below") & can_match
    )
    return candidate_pairs.select("node", "other")


def _with_component(nodes: DataFrame, components: DataFrame) -> DataFrame:
    joined_df = nodes.join(components, "node", "left")
    return joined_df.withColumn("component", F.coalesce("component", "node"))
