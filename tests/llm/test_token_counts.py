"""Tests that token counts match encoding each text with the tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from tests.llm.support import create_documents_df, generate_words
from tests.support import to_multiset, collect_tuples
from tillhouse.llm.pre_tokens import split_pre_tokens
from tillhouse.llm.queries import document_token_counts, read_table, get_tokenizer_path
from tillhouse.llm.token_counts import count_tokens

SPECIAL_TOKEN = "<|endoftext|>"
TEXT_FRAGMENTS = [
    *" \n\t'\x1c\x85\xa0　.1²éあ😀sSt́\0",
    "  ",
    "'s",
    "'ll",
    "re",
    SPECIAL_TOKEN,
    "<|",
    "|>",
]
TEXT_STRATEGY = st.lists(
    st.sampled_from(TEXT_FRAGMENTS) | st.characters(codec="utf-8"), max_size=12
).map("".join)


def compute_expected_token_counts(rows: list[tuple]) -> list[tuple]:
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path()))
    texts = [text or "" for _, text in rows]
    encodings = tokenizer.encode_batch_fast(texts, add_special_tokens=False)
    return [
        (row[0], len(text.encode()), len(ids))
        for row, text, ids in zip(rows, texts, encodings)
    ]


@settings(max_examples=600, deadline=None, database=None, derandomize=True)
@given(st.lists(TEXT_STRATEGY, min_size=1, max_size=8))
def test_pre_tokens_match_byte_level_pre_tokenizer(texts):
    terms = split_pre_tokens(pa.array(["left out", *texts])[1:], [SPECIAL_TOKEN])
    pre_tokens = terms.distinct.take(terms.codes).to_pylist()
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for text, start, end in zip(texts, terms.offsets, terms.offsets[1:]):
        expected = []
        for part in text.split(SPECIAL_TOKEN):
            expected += [
                *(part[i:j] for _, (i, j) in pre_tokenize(part)),
                SPECIAL_TOKEN,
            ]
        assert pre_tokens[start:end] == expected[:-1]


def test_sample_corpus_counts_match_tokenizer(spark, sample):
    expected = compute_expected_token_counts(
        collect_tuples(read_table(spark, sample, "documents"), "doc_id", "text")
    )
    assert to_multiset(document_token_counts(spark, sample)) == to_multiset(
        (*r, r[2] > 512) for r in expected
    )


@pytest.mark.parametrize("max_frequent", [0, 20])
def test_edge_case_counts_match_tokenizer(spark, rng, shuffled_joins, max_frequent):
    texts = [
        None,
        "",
        "<|endof",
        "text|>",
        "z" * 20_000,
        " ".join(generate_words(rng, 200_000)),
    ]
    texts += ["".join(rng.choices(TEXT_FRAGMENTS, k=60)) for _ in range(200)]
    rows = [*enumerate(texts), (7, texts[7]), (7, "another"), (None, "no id")]
    assert to_multiset(
        count_tokens(
            create_documents_df(spark, rows), get_tokenizer_path(), max_frequent
        )
    ) == to_multiset(compute_expected_token_counts(rows))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_empty_table_or_null_text_has_no_tokens(spark, rows):
    assert collect_tuples(
        count_tokens(create_documents_df(spark, rows), get_tokenizer_path())
    ) == compute_expected_token_counts(rows)


def test_rejects_tokenizer_that_modifies_input(spark):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(
            create_documents_df(spark, []),
            get_tokenizer_path().with_name("word_bpe_49k.json"),
        )
