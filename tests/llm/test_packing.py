"""Tests for sequence packing against a brute-force best-fit reference and packing invariants."""

from collections import Counter, defaultdict

import pytest

from tests.llm.support import table
from tests.support import to_multiset, collect_tuples
from tillhouse.llm.packing import SEQUENCE_COSTS, pack_best_fit, pack_documents
from tillhouse.llm.queries import document_token_counts, packed_sequences

LENGTHS_SCHEMA = "doc_id long, n_tokens long"
COSTS = {4: 6.0, 10: 11.0, 16: 20.0}


def assert_valid_packing(placements: list[tuple], lengths: list[tuple], costs) -> float:
    """Assert that each token is placed exactly once and each bin has the smallest viable capacity.

    Return the fraction of the total bin capacity that is used.
    """
    bins, chunk_counts = defaultdict(list), Counter()
    for doc_id, doc_offset, n_tokens, bin_id, bin_offset, capacity in placements:
        bins[bin_id].append((bin_offset, n_tokens, capacity))
        chunk_counts[doc_id, doc_offset, n_tokens] += 1
    max_capacity = max(costs)
    assert chunk_counts == Counter(
        (n, offset, min(max_capacity, size - offset))
        for n, size in lengths
        for offset in range(0, size, max_capacity)
    )
    for chunks in bins.values():
        used_tokens = 0
        for bin_offset, n_tokens, _ in sorted(chunks):
            assert bin_offset == used_tokens
            used_tokens += n_tokens
        assert {capacity for *_, capacity in chunks} == {
            min(c for c in costs if c >= used_tokens)
        }
    return sum(size for _, size in lengths) / sum(
        chunks[0][2] for chunks in bins.values()
    )


def test_opens_lowest_cost_bins_and_shrinks_them_to_fit():
    # 11 needs the largest bin, 7 and 6 each open a lowest-cost bin, and 3 fills a bin exactly.
    assert pack_best_fit([11, 7, 6, 5, 3], COSTS) == (
        [0, 1, 2, 0, 1],
        [0, 0, 0, 11, 7],
        [16, 10, 10],
    )
    # The first 6 opens a bin of 10 to leave space for more items. The second does not fit, so the
    # bin shrinks to 6.
    assert pack_best_fit([6, 6], {6: 8.0, 10: 11.0}) == ([0, 1], [0, 0], [6, 6])


def test_single_capacity_matches_standard_best_fit(rng):
    sizes = sorted((rng.randint(1, 100) for _ in range(500)), reverse=True)
    free_space, expected = [], []
    for size in sizes:
        if all(free < size for free in free_space):
            free_space.append(100)
        expected.append(
            free_space.index(min(free for free in free_space if free >= size))
        )
        free_space[expected[-1]] -= size
    assert pack_best_fit(sizes, {100: 1.0})[0] == expected


def test_packing_edge_case_rows_is_order_independent(spark, rng, many_partitions):
    lengths = (
        [(n, rng.randint(1, 20)) for n in range(300)] + [(7, 3)] * 150 + [(None, 1001)]
    )
    empty_docs = [(-1, None), (-2, 0), (-3, -5)]
    rows = lengths + empty_docs
    packed = collect_tuples(
        pack_documents(table(spark, rows, LENGTHS_SCHEMA), COSTS, shard_pieces=100)
    )

    assert assert_valid_packing([row for row in packed if row[2]], lengths, COSTS) > 0.9
    assert {row for row in packed if not row[2]} == {
        (n, 0, 0, None, None, None) for n, _ in empty_docs
    }
    assert to_multiset(
        pack_documents(table(spark, rows[::-1], LENGTHS_SCHEMA), COSTS, 100)
    ) == to_multiset(packed)


def test_packs_sample_corpus_with_little_padding(spark, sample):
    token_counts = collect_tuples(
        document_token_counts(spark, sample), "doc_id", "n_tokens"
    )
    lengths_with_end_token = [
        (doc_id, n_tokens + 1) for doc_id, n_tokens in token_counts
    ]
    assert (
        assert_valid_packing(
            collect_tuples(packed_sequences(spark, sample)),
            lengths_with_end_token,
            SEQUENCE_COSTS,
        )
        > 0.99
    )


def test_empty_input_returns_no_bins_but_still_requires_capacities(spark):
    assert pack_documents(table(spark, [], LENGTHS_SCHEMA)).isEmpty()
    with pytest.raises(ValueError, match="capacity"):
        pack_documents(table(spark, [], LENGTHS_SCHEMA), {})
