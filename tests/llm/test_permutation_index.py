"""Tests for the permutation index against brute-force nearest-neighbour search."""

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import collect_tuples
from tillhouse.llm.permutation_index import (
    InvertedFiles,
    build_index,
    measure_recall,
    find_nearest_neighbours,
)
from tillhouse.llm.queries import embedding_neighbours, read_table

SCHEMA = "vec_id long, embedding array<double>"


def compute_recall(neighbours: list[tuple], vectors: np.ndarray, k: int) -> float:
    """Return mean recall@k over every 20th vector, asserting that scores and ranks are exact."""
    recalls = []
    for query_id in range(0, len(vectors), 20):
        exact_scores = (vectors * vectors[query_id]).sum(axis=1)
        expected_ids = [
            n for n in np.argsort(-exact_scores, kind="stable") if n != query_id
        ][:k]
        ranks, ids, actual_scores = zip(
            *sorted(row[1:] for row in neighbours if row[0] == query_id)
        )
        assert ranks == tuple(range(1, k + 1))
        assert actual_scores == pytest.approx(exact_scores[list(ids)], rel=1e-12)
        assert (
            list(ids) == sorted(ids, key=lambda n: (-exact_scores[n], n))
            and query_id not in ids
        )
        recalls.append(len(set(ids) & set(expected_ids)) / k)
    return np.mean(recalls)


def test_inverted_files_compute_footrule_distance():
    rng = np.random.default_rng(0)
    permutations = np.array([rng.permutation(12)[:5] for _ in range(40)])
    positions = np.full((40, 12), 5)
    np.put_along_axis(positions, permutations, np.arange(5), axis=1)
    distances = InvertedFiles(permutations, 12).footrule_distances(permutations[3])
    assert distances.tolist() == np.abs(positions - positions[3]).sum(axis=1).tolist()


def test_recall_on_sample_embeddings(spark, data_root):
    sf_dir = str(data_root / "sf0.1")
    rows = sorted(
        collect_tuples(read_table(spark, sf_dir, "embeddings"), "vec_id", "embedding")
    )
    vectors = np.array([vector for _, vector in rows])
    assert (
        compute_recall(collect_tuples(embedding_neighbours(spark, sf_dir)), vectors, 20)
        >= 0.95
    )


def test_recall_with_varied_norms_duplicate_vectors_and_dense_cluster(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(6000, 24)) * rng.lognormal(0, 0.3, size=(6000, 1))
    vectors[::3] = vectors[0]
    vectors[1::6] = 2 * vectors[1] + rng.normal(0, 0.001, size=(1000, 24))
    embeddings = table(spark, enumerate(vectors.tolist()), SCHEMA)
    index = build_index(embeddings, shard_components=250_000)
    queries = embeddings.filter("vec_id % 20 = 0")

    recall = compute_recall(
        collect_tuples(find_nearest_neighbours(index, queries, 10)), vectors, 10
    )
    assert index.n_shards == 3 and recall >= 0.95
    assert measure_recall(index, queries, 10) == pytest.approx(recall)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid_rows = [(3, [1.0, 0.0]), (2, [1.0]), (1, [2.0, 5.0]), (1, [2.0, 5.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("inf"), 1.0],
    ]
    embeddings = table(
        spark,
        [*valid_rows, *enumerate(invalid_vectors, 10), (None, [9.0, 9.0])],
        SCHEMA,
    )
    assert sorted(
        collect_tuples(find_nearest_neighbours(build_index(embeddings), embeddings, 20))
    ) == [
        (1, 1, 2, 2.0),
        (1, 2, 3, 2.0),
        (2, 1, 1, 2.0),
        (2, 2, 3, 1.0),
        (3, 1, 1, 2.0),
        (3, 2, 2, 1.0),
    ]


def test_empty_index_or_query_set_returns_no_neighbours(spark):
    empty_df = table(spark, [], SCHEMA)
    single_row_df = table(spark, [(1, [1.0, 2.0])], SCHEMA)
    assert (
        collect_tuples(find_nearest_neighbours(build_index(empty_df), single_row_df, 3))
        == []
    )
    assert (
        collect_tuples(find_nearest_neighbours(build_index(single_row_df), empty_df, 3))
        == []
    )
