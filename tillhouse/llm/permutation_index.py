"""Approximate maximum inner product search using a permutation index.

Vectors with similar directions rank a fixed set of pivots in nearly the same order. Each vector is
therefore represented by its ordered nearest pivots and added to their inverted files along with the
pivot's position (Amato and Savino, "Approximate Similarity Search in Metric Spaces Using Inverted
Files", 2008). A query reads only the inverted files of its nearest pivots, ranks the vectors by
Spearman's footrule distance, and reranks the top candidates by exact inner product.

The index is sharded by id rather than by pivot to avoid data skew from dense regions. Each task
searches one shard for one block of queries.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import (
    Columns,
    map_batches,
    lengths_to_offsets,
    matrix_to_list_array,
)
from tillhouse.llm.sampling import bounded_sample
from tillhouse.sources.scratch import materialize

# Per-task memory limits: array elements per shard, queries per block and pivot scores per batch.
SHARD_COMPONENTS = 1 << 22
_QUERIES_PER_BLOCK = 8192
_PIVOT_SCORES_PER_BATCH = 1 << 21

# Permutations encode only direction, so vectors are ranked within bands of similar norm.
_NORM_BAND_RATIO = 1.25


@dataclass(frozen=True)
class PermutationIndex:
    """An index of ``pivots`` and materialized ``entries`` (vec_id, embedding, permutation)."""

    pivots: np.ndarray
    permutation_length: int
    entries: DataFrame
    n_shards: int


def build_index(
    vectors: DataFrame,
    n_pivots: int = 2048,
    permutation_length: int = 96,
    shard_components: int = SHARD_COMPONENTS,
) -> PermutationIndex:
    """Build a permutation index over (vec_id, embedding) rows.

    The pivots are the distinct unit vectors from at most ``n_pivots`` rows, sampled by a hash of
    their id. A row is skipped if its id is null, or if its vector is null, zero or has a null or
    non-finite component. Shorter vectors are treated as zero-padded. Other columns are ignored,
    and empty input produces an empty index.
    """
    valid_df = _filter_valid_vectors(vectors)
    n_rows, n_components = valid_df.agg(
        F.count("*"), F.sum(F.size("embedding"))
    ).first()
    sample = bounded_sample(valid_df, "vec_id", n_pivots, n_rows).toArrow()
    pivots = np.unique(_normalize_vectors(_to_matrix(sample["embedding"]))[0], axis=0)
    length = min(permutation_length, len(pivots))
    entries = materialize(_with_permutations(valid_df, pivots, length))
    n_shards = (
        math.ceil((n_components + n_rows * length) / shard_components) if n_rows else 1
    )
    return PermutationIndex(pivots, length, entries, n_shards)


def find_nearest_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each valid (vec_id, embedding) query.

    The output columns are ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score`` (the exact
    double-precision inner product). Entries with the query's id are excluded, ties go to the smaller
    id, and both sides are deduplicated. If there are fewer than ``k`` entries, all are returned.

    The candidate count is unbounded: it doubles until the result stops improving.
    """
    return _search(index, queries, k, _search_by_footrule)


def find_exact_neighbours(
    index: PermutationIndex, queries: DataFrame, k: int
) -> DataFrame:
    """Compute the ground truth for ``find_nearest_neighbours`` by brute-force search."""
    return _search(index, queries, k, _search_by_brute_force)


def measure_recall(index: PermutationIndex, queries: DataFrame, k: int) -> float:
    """Return the fraction of true neighbours that the index finds, or 1 if there are none."""
    approximate_df = find_nearest_neighbours(index, queries, k).selectExpr(
        "query_id", "vec_id", "1 AS found"
    )
    joined_df = find_exact_neighbours(index, queries, k).join(
        approximate_df, ["query_id", "vec_id"], "left"
    )
    return joined_df.agg(F.expr("coalesce(avg(coalesce(found, 0)), 1)")).first()[0]


class InvertedFiles:
    """Posting lists mapping each pivot to (vector, position in that vector's permutation) pairs."""

    def __init__(self, permutations: np.ndarray, n_pivots: int):
        self.n_vectors, self.length = permutations.shape
        pivot_order = np.argsort(permutations, axis=None, kind="stable").astype(
            np.int32
        )
        self.vectors, self.positions = np.divmod(pivot_order, self.length)
        self.offsets = lengths_to_offsets(
            np.bincount(permutations.ravel(), minlength=n_pivots)
        )

    def footrule_distances(self, permutation: np.ndarray) -> np.ndarray:
        """Return the footrule distance to each vector, giving missing pivots position ``length``.

        This is a constant minus a gain per shared pivot, so only the query's posting lists are read.
        """
        sizes = self.offsets[permutation + 1] - self.offsets[permutation]
        offset_shifts = self.offsets[permutation] - lengths_to_offsets(sizes)[:-1]
        postings = np.arange(sizes.sum()) + np.repeat(offset_shifts, sizes)
        max_positions = np.maximum(
            self.positions[postings], np.repeat(np.arange(self.length), sizes)
        )
        gains = np.bincount(
            self.vectors[postings], self.length - max_positions, self.n_vectors
        )
        max_distance = self.length * (self.length + 1)
        return (max_distance - 2 * gains).astype(np.min_scalar_type(max_distance))


@dataclass(frozen=True)
class _VectorBatch:
    ids: np.ndarray
    vectors: np.ndarray
    permutations: np.ndarray

    @classmethod
    def of(cls, table: pa.Table, dimension: int | None = None) -> _VectorBatch:
        permutations = (
            pc.list_flatten(table["permutation"]).to_numpy().reshape(len(table), -1)
        )
        return cls(
            table["vec_id"].to_numpy(),
            _to_matrix(table["embedding"], dimension),
            permutations,
        )

    def take(self, indices: np.ndarray) -> _VectorBatch:
        return _VectorBatch(
            self.ids[indices], self.vectors[indices], self.permutations[indices]
        )

    def scores(self, indices: np.ndarray, query: np.ndarray) -> np.ndarray:
        """Compute inner products row by row, so equal vectors tie exactly regardless of position."""
        return (self.vectors[indices] * query).sum(axis=1)


# For each query, yields the indices of the scored shard rows and their scores.
_SearchStrategy = Callable[
    [_VectorBatch, _VectorBatch, int], Iterator[tuple[np.ndarray, np.ndarray]]
]


def _search_by_footrule(
    shard: _VectorBatch, queries: _VectorBatch, k: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rerank in footrule order, doubling the candidates until no new one reaches the top ``k``."""
    n_pivots = max(shard.permutations.max(), queries.permutations.max()) + 1
    inverted_files = InvertedFiles(shard.permutations, n_pivots)
    for vector, permutation in zip(queries.vectors, queries.permutations):
        order = np.argsort(
            inverted_files.footrule_distances(permutation), kind="stable"
        )
        scores = shard.scores(order[: max(8 * k, 128)], vector)
        while (n_scored := len(scores)) < len(order):
            scores = np.concatenate(
                [scores, shard.scores(order[n_scored : 2 * n_scored], vector)]
            )
            if scores[n_scored:].max() < np.partition(scores, -k)[-k]:
                break
        yield order[: len(scores)], scores


def _search_by_brute_force(
    shard: _VectorBatch, queries: _VectorBatch, _: int
) -> Iterator[tuple[np.ndarray, ...]]:
    all_indices = np.arange(len(shard.ids))
    return (
        (all_indices, shard.scores(all_indices, vector)) for vector in queries.vectors
    )


def _search(
    index: PermutationIndex, queries: DataFrame, k: int, strategy: _SearchStrategy
) -> DataFrame:
    if k < 1:
        raise ValueError("k must be positive")
    valid_df = _filter_valid_vectors(queries)
    encoded_queries = materialize(
        _with_permutations(valid_df, index.pivots, index.permutation_length)
    )
    n_queries = encoded_queries.count()
    parallelism = queries.sparkSession.sparkContext.defaultParallelism
    n_parallel_blocks = min(parallelism // index.n_shards, n_queries // 64)
    n_blocks = max(math.ceil(n_queries / _QUERIES_PER_BLOCK), n_parallel_blocks, 1)

    def group_by_tile(
        df: DataFrame,
        partition_col: str,
        n_partitions: int,
        replica_col: str,
        n_replicas: int,
    ):
        partitioned_df = df.withColumn(
            partition_col, F.pmod(F.xxhash64("vec_id"), F.lit(n_partitions)).cast("int")
        )
        replicated_df = partitioned_df.withColumn(
            replica_col, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        tile_id = F.col("shard").cast("long") * n_blocks + F.col("block")
        tiles = replicated_df.select(tile_id.alias("tile"), *df.columns)
        return tiles.repartition(
            min(4 * n_partitions * n_replicas, 1 << 16), "tile"
        ).groupBy("tile")

    def search_tile(entries: pa.Table, query_block: pa.Table) -> pa.Table:
        return _search_tile(entries, query_block, k, strategy)

    shards = group_by_tile(index.entries, "shard", index.n_shards, "block", n_blocks)
    query_blocks = group_by_tile(
        encoded_queries, "block", n_blocks, "shard", index.n_shards
    )
    candidates = shards.cogroup(query_blocks).applyInArrow(
        search_tile, "query_id long, vec_id long, score double"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates.select("query_id", rank.alias("rank"), "vec_id", "score")
    return ranked_df.filter(F.col("rank") <= k)


def _search_tile(
    entries: pa.Table, query_block: pa.Table, k: int, strategy: _SearchStrategy
) -> pa.Table:
    """Return the top ``k`` entries in one shard for each query in a block."""
    neighbours = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    if len(entries) and len(query_block):
        # Keep k + 1 candidates, since one may be the query itself.
        shard = _limit_duplicate_vectors(_VectorBatch.of(entries), k + 1)
        queries = _limit_duplicate_vectors(
            _VectorBatch.of(query_block, shard.vectors.shape[1]), len(query_block)
        )
        band_ids = np.rint(
            _normalize_vectors(shard.vectors)[1] / math.log(_NORM_BAND_RATIO)
        )
        bands = [
            shard.take(np.flatnonzero(band_ids == band_id))
            for band_id in np.unique(band_ids)
        ]
        results = zip(*[strategy(band, queries, k + 1) for band in bands])
        for query_id, band_results in zip(queries.ids, results):
            ids = np.concatenate(
                [band.ids[indices] for band, (indices, _) in zip(bands, band_results)]
            )
            scores = np.concatenate([scores for _, scores in band_results])
            top_indices = _select_top_k(ids, scores, k + 1)
            top_indices = top_indices[ids[top_indices] != query_id][:k]
            neighbours.append(
                (
                    np.full(len(top_indices), query_id),
                    ids[top_indices],
                    scores[top_indices],
                )
            )
    return pa.table(
        list(map(np.concatenate, zip(*neighbours))), ["query_id", "vec_id", "score"]
    )


def _select_top_k(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the top ``k`` scores, highest first, breaking ties by smaller id."""
    cutoff_index = max(len(scores) - k, 0)
    candidates = np.flatnonzero(
        scores >= np.partition(scores, cutoff_index)[cutoff_index]
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))][:k]


def _limit_duplicate_vectors(batch: _VectorBatch, max_copies: int) -> _VectorBatch:
    """Keep the ``max_copies`` smallest distinct ids per vector, since larger ids lose every tie."""
    ids_by_digest: dict[bytes, set[int]] = {}
    kept_indices = []
    for i in np.argsort(batch.ids, kind="stable"):
        seen_ids = ids_by_digest.setdefault(
            xxhash.xxh3_128_digest(batch.vectors[i]), set()
        )
        if len(seen_ids) < max_copies and batch.ids[i] not in seen_ids:
            seen_ids.add(batch.ids[i])
            kept_indices.append(i)
    return batch.take(np.array(kept_indices))


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('Infinity'), false))"
    is_finite_nonzero = f"{is_finite} AND exists(embedding, x -> x != 0)"
    return vectors.filter(f"vec_id IS NOT NULL AND {is_finite_nonzero}").select(
        "vec_id", "embedding"
    )


def _with_permutations(df: DataFrame, pivots: np.ndarray, length: int) -> DataFrame:
    broadcast_pivots = df.sparkSession.sparkContext.broadcast(pivots)
    chunk_size = max(_PIVOT_SCORES_PER_BATCH // max(len(pivots), 1), 1)

    def compute_permutations(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for start in range(0, len(batch), chunk_size):
                chunk = batch.slice(start, chunk_size)
                unit_vectors, _ = _normalize_vectors(
                    _to_matrix(chunk["embedding"], broadcast_pivots.value.shape[1])
                )
                distances = -unit_vectors @ broadcast_pivots.value.T
                nearest_pivots = np.argpartition(distances, length - 1, axis=1)[
                    :, :length
                ]
                order = np.argsort(
                    np.take_along_axis(distances, nearest_pivots, axis=1), axis=1
                )
                yield {
                    "vec_id": chunk["vec_id"],
                    "embedding": chunk["embedding"],
                    "permutation": matrix_to_list_array(
                        np.take_along_axis(nearest_pivots, order, axis=1)
                    ),
                }

    embedding_type = df.schema["embedding"].dataType.simpleString()
    return map_batches(
        df,
        compute_permutations,
        f"vec_id long, embedding {embedding_type}, permutation array<int>",
    )


def _to_matrix(
    embeddings: pa.Array | pa.ChunkedArray, dimension: int | None = None
) -> np.ndarray:
    """Convert embeddings to a zero-padded float64 matrix, truncated to ``dimension`` if given."""
    sizes = pc.list_value_length(embeddings).to_numpy()
    value_mask = np.arange(sizes.max(initial=dimension or 1)) < sizes[:, None]
    matrix = np.zeros(value_mask.shape)
    matrix[value_mask] = pc.list_flatten(embeddings).to_numpy()
    return np.ascontiguousarray(matrix[:, :dimension])


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unit vectors and the log of each L2 norm, avoiding overflow at any magnitude."""
    max_abs = np.abs(vectors).max(axis=1, initial=np.finfo(float).tiny)
    scaled = (vectors / max_abs[:, None]).astype(np.float32)
    norms = np.maximum(np.linalg.norm(scaled, axis=1), 1)
    return scaled / norms[:, None], np.log(max_abs) + np.log(norms)
