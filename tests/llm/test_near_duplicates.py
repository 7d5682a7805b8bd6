"""Tests for near-duplicate detection against a brute-force pairwise comparison."""

import re
import string
from itertools import combinations

from tests.llm.support import create_documents_df, replace_random_words, generate_words
from tests.support import to_multiset, collect_tuples
from tillhouse.llm import near_duplicates
from tillhouse.llm.near_duplicates import (
    SimilarityConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tillhouse.llm.queries import near_duplicate_groups, read_table

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def build_shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = re.findall(
        r"[^\x20\x09-\x0D]+", (text or "").translate(_ASCII_LOWERCASE_TABLE)
    )
    return {
        tuple(words[i : i + shingle_size])
        for i in range(max(len(words) - shingle_size + 1, bool(words)))
    }


def find_duplicates_brute_force(rows: list[tuple], shingle_size: int) -> list[tuple]:
    shingles = {doc_id: build_shingle_set(text, shingle_size) for doc_id, text in rows}
    components = {doc_id: doc_id for doc_id in shingles}
    for a, b in combinations(shingles.keys() - {None}, 2):
        n_shared = len(shingles[a] & shingles[b])
        if n_shared and 100 * n_shared >= 80 * (
            len(shingles[a]) + len(shingles[b]) - n_shared
        ):
            low, high = sorted([components[a], components[b]])
            components = {
                n: low if label == high else label for n, label in components.items()
            }
    return [(n, len(shingles[n]), components[n], components[n] == n) for n, _ in rows]


def generate_borderline_corpus(rng) -> list[tuple]:
    """Generate near-threshold variants, a chain of successive edits and boilerplate-heavy texts."""
    base_words = generate_words(rng, 120)
    boilerplate = generate_words(rng, 80)
    edit_chain = [generate_words(rng, 100)]
    for _ in range(25):
        edit_chain.append(replace_random_words(rng, edit_chain[-1], 2))
    texts = [
        replace_random_words(rng, base_words, rng.randint(0, 5)) for _ in range(150)
    ] + edit_chain
    texts += [boilerplate + generate_words(rng, rng.randint(4, 30)) for _ in range(60)]
    return list(zip(rng.sample(range(-500, 500), len(texts)), map(" ".join, texts)))


def test_components_match_brute_force_on_sample_corpus(spark, sample):
    rows = collect_tuples(read_table(spark, sample, "documents"), "doc_id", "text")
    assert to_multiset(near_duplicate_groups(spark, sample)) == to_multiset(
        find_duplicates_brute_force(rows, 4)
    )


def test_components_match_brute_force_on_borderline_and_edge_cases(
    spark, rng, shuffled_joins
):
    long_doc = generate_words(rng, 700_000)
    edge_cases = [
        None,
        None,
        "",
        " \t\n",
        "One",
        "oNE\r",
        "É",
        "é",
        "a b",
        "a\xa0b",
        "a a a a a a a a",
    ]
    edge_cases += ["a a a a a", "1 2 3 4 5 6 7 8", "1 2 3 4 5 6 7 8 9", "1 2 3 4 5 6 7"]
    edge_cases += [" ".join(long_doc), " ".join(long_doc[:500_000])]
    rows = generate_borderline_corpus(rng) + list(enumerate(edge_cases, 1000))
    rows += [rows[0], rows[0], (None, "one")]
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(find_duplicates_brute_force(rows, 5))


def test_cross_component_search_is_correct_without_leader_pairs(
    spark, rng, monkeypatch
):
    def return_no_pairs(df):
        return df.selectExpr("node", "node AS other").limit(0)

    monkeypatch.setattr(near_duplicates, "_pairs_with_leaders", return_no_pairs)
    rows = generate_borderline_corpus(rng)
    assert to_multiset(
        find_near_duplicates(create_documents_df(spark, rows))
    ) == to_multiset(find_duplicates_brute_force(rows, 5))


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    expected_rows = [(1, "a b"), (3, ""), (4, None), (None, "a b")]
    docs = create_documents_df(spark, [*expected_rows, (1, "a b"), (2, "A  B")])
    assert to_multiset(drop_near_duplicates(docs)) == to_multiset(
        create_documents_df(spark, expected_rows)
    )


def test_empty_input_returns_no_components(spark):
    assert find_near_duplicates(create_documents_df(spark, [])).isEmpty()


def test_default_lsh_config_has_low_false_negative_and_false_positive_rates():
    assert SimilarityConfig().miss_probability(0.8) < 3e-5
    assert SimilarityConfig().miss_probability(0.1) > 0.999
