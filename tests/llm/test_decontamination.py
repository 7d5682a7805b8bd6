"""Tests for benchmark overlap detection against a brute-force search of all alignments."""

import re
from itertools import combinations

import pytest

from tests.llm.support import (
    create_documents_df,
    replace_random_words,
    generate_words,
    table,
)
from tests.support import to_multiset, collect_tuples
from tillhouse.llm.decontamination import (
    OverlapRule,
    drop_contaminated,
    find_overlaps,
    flag_contamination,
)
from tillhouse.llm.queries import benchmark_contamination, read_table

BENCHMARK_SCHEMA = "item_id long, text string"
PASSAGE = "one two three four five six seven eight nine ten eleven twelve thirteen"


def tokenize_words(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def find_overlaps_brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    overlaps = []
    for doc_id, doc in [(n, tokenize_words(text)) for n, text in docs]:
        for item_id, item in [(n, tokenize_words(text)) for n, text in items]:
            for shift in range(-len(doc), len(item)) if len(item) >= 8 else ():
                aligned_positions = range(
                    max(0, -shift), min(len(doc), len(item) - shift)
                )
                matches = [i for i in aligned_positions if doc[i] == item[i + shift]]
                windows = [
                    (a, b)
                    for a, b in zip(matches, matches[min(len(item), 11) - 1 :])
                    if b - a < 13
                ]
                if windows:
                    first, last = windows[0][0], windows[-1][1]
                    overlaps.append(
                        (doc_id, item_id, first, first + shift, last - first + 1)
                    )
    return overlaps


def test_overlaps_match_brute_force(spark, rng, shuffled_joins):
    items = [generate_words(rng, n) for n in (5, 8, 10, 11, 13, 30, 60)] + [["ha"] * 20]
    docs = []
    for item in items * 12:
        start = rng.choice([0, rng.randrange(len(item))])
        passage = replace_random_words(rng, item, rng.randint(0, len(item) // 4))[
            start:
        ]
        docs.append(
            generate_words(rng, rng.choice([0, 9]))
            + passage
            + generate_words(rng, rng.choice([0, 9]))
        )
    docs, items = (list(enumerate(map(" ".join, texts))) for texts in (docs, items))

    expected = find_overlaps_brute_force(docs, items)
    assert 20 < len({row[0] for row in expected}) < 80
    assert to_multiset(
        find_overlaps(
            create_documents_df(spark, docs), table(spark, items, BENCHMARK_SCHEMA)
        )
    ) == to_multiset(expected)

    clean_docs = drop_contaminated(
        create_documents_df(spark, docs), table(spark, items, BENCHMARK_SCHEMA)
    )
    contaminated_ids = {row[0] for row in expected}
    assert to_multiset(clean_docs["doc_id", "text"]) == to_multiset(
        row for row in docs if row[0] not in contaminated_ids
    )


def test_drops_documents_when_thousands_of_rows_share_a_passage(spark):
    def build_text_expr(tag: str) -> str:
        return f"concat('{tag}', id, IF(id < 5000, ' {PASSAGE} ', ' '), '{tag}', id) AS text"

    docs = spark.range(15_000).selectExpr("id AS doc_id", build_text_expr("doc"))
    items = spark.range(15_000).selectExpr("id AS item_id", build_text_expr("item"))
    clean_stats = drop_contaminated(docs, items).selectExpr("min(doc_id)", "count(*)")
    assert collect_tuples(clean_stats) == [(5000, 10_000)]


def test_matching_tolerates_two_substitutions_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = [
        (
            n,
            " ".join(
                "other" if i in positions else word
                for i, word in enumerate(PASSAGE.split())
            ),
        )
        for n, positions in enumerate(substitutions)
    ]
    flags = flag_contamination(
        create_documents_df(spark, docs), table(spark, [(1, PASSAGE)], BENCHMARK_SCHEMA)
    )
    expected = {n: len(positions) == 2 for n, positions in enumerate(substitutions)}
    assert dict(collect_tuples(flags, "doc_id", "contaminated")) == expected


def test_handles_edge_case_rows(spark, rng):
    clean_rows = [
        (1, None),
        (2, ""),
        (3, PASSAGE[:33]),
        (4, PASSAGE[33:]),
        (4, PASSAGE[33:]),
    ]
    long_text = f"{' '.join(generate_words(rng, 800_000))} {PASSAGE}"
    contaminated_rows = [
        (5, PASSAGE.upper().replace(" ", ",\n")),
        (6, long_text),
        *[(None, PASSAGE)] * 2,
    ]
    docs = create_documents_df(spark, clean_rows + contaminated_rows)
    items = table(
        spark,
        [(1, PASSAGE), (1, PASSAGE), (None, PASSAGE), (2, None), (3, "")],
        BENCHMARK_SCHEMA,
    )

    expected = [(n, False, 0, 0) for n, _ in clean_rows] + [
        (n, True, 2, 13) for n, _ in contaminated_rows
    ]
    assert to_multiset(flag_contamination(docs, items)) == to_multiset(expected)
    assert to_multiset(drop_contaminated(docs, items)) == to_multiset(
        create_documents_df(spark, clean_rows)
    )


def test_empty_input_returns_no_overlaps(spark):
    rows = [(1, PASSAGE)]
    assert find_overlaps(
        create_documents_df(spark, []), table(spark, rows, BENCHMARK_SCHEMA)
    ).isEmpty()
    assert (
        drop_contaminated(
            create_documents_df(spark, rows), table(spark, [], BENCHMARK_SCHEMA)
        ).count()
        == 1
    )


def test_flags_sample_documents_containing_a_benchmark_item(spark, sample):
    docs, items = (
        [
            (n, " ".join(tokenize_words(text)))
            for n, text, *_ in collect_tuples(read_table(spark, sample, name))
        ]
        for name in ("documents", "benchmark")
    )
    expected = {n: any(item in text for _, item in items) for n, text in docs}
    flags = benchmark_contamination(spark, sample)
    assert (
        any(expected.values())
        and dict(collect_tuples(flags, "doc_id", "contaminated")) == expected
    )


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="no mask survives"):
        OverlapRule(masks=("1111111",))
