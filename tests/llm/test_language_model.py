"""Tests for the hidden Markov model against brute-force path enumeration, and corpus scoring."""

import zlib
from itertools import pairwise, product

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.support import create_documents_df, generate_words
from tests.support import assert_same_rows, collect_tuples
from tillhouse.llm.hidden_markov import HiddenMarkovModel
from tillhouse.llm.language_model import TrainingConfig, train_and_score
from tillhouse.llm.queries import UNIGRAM_SCORES_SQL, language_model_scores, read_table

SYMBOLS = np.array([0, 2, 1, 1, 0, 3, 3, 2, 0, 1])
STARTS = np.array([0, 1, 6])
LENGTHS = np.array([1, 5, 4])


@pytest.fixture
def chain() -> HiddenMarkovModel:
    return HiddenMarkovModel.from_counts(
        np.random.default_rng(0).random((3, 8)), np.zeros(4)
    )


def compute_expected_unigram_scores(rows: list[tuple], is_held_out) -> list[tuple]:
    ids, texts = zip(*rows)
    connection = duckdb.connect()
    connection.register("documents", pa.table({"doc_id": ids, "text": texts}))
    connection.register(
        "folds", pa.table({"doc_id": ids, "held_out": list(map(is_held_out, ids))})
    )
    return collect_tuples(connection.sql(UNIGRAM_SCORES_SQL).to_arrow_table())


def test_forward_backward_matches_brute_force(chain):
    likelihoods = []
    expected = np.zeros(chain.counts_shape)
    for symbols in np.split(SYMBOLS, STARTS[1:]):
        counts = np.zeros(chain.counts_shape)
        for path in product(range(3), repeat=len(symbols)):
            transition_prob = np.prod(
                [chain.transition[step] for step in pairwise(path)]
            )
            joint_prob = (
                chain.start[path[0]]
                * transition_prob
                * chain.emission[path, symbols].prod()
            )
            count_columns = [0, *(1 + state for state in path[1:]), *(4 + symbols)]
            np.add.at(counts, ([path[0], *path[:-1], *path], count_columns), joint_prob)
        likelihoods.append(counts[:, 0].sum())
        expected += counts / likelihoods[-1]

    assert chain.log10_likelihoods(SYMBOLS, STARTS, LENGTHS) == pytest.approx(
        np.log10(likelihoods)
    )
    assert chain.expected_counts(SYMBOLS, STARTS, LENGTHS) == pytest.approx(expected)


def test_sample_counts_match_reference_and_model_beats_unigram_baseline(spark, sample):
    rows = collect_tuples(read_table(spark, sample, "documents"), "doc_id", "text")
    scores = collect_tuples(language_model_scores(spark, sample))
    expected = compute_expected_unigram_scores(
        rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 7 == 2
    )
    assert_same_rows([row[:-1] for row in scores], expected)
    assert (
        np.mean(
            [
                score > baseline
                for _, held_out, *_, baseline, score in scores
                if held_out
            ]
        )
        > 0.9
    )


def test_scores_edge_case_texts_with_shuffle_join_for_most_words(
    spark, rng, shuffled_joins
):
    edge_cases = [
        None,
        "",
        "\t",
        "KA\x0bÉ é\xa0ka",
        "x" * 100,
        "never seen",
        " ".join(generate_words(rng, 30_000)),
    ]
    rows = list(
        enumerate(edge_cases + [" ".join(generate_words(rng, 50)) for _ in range(20)])
    )
    config = TrainingConfig(n_states=2, iterations=1, span=100, max_frequent=10)
    model, scores = train_and_score(
        create_documents_df(spark, rows), F.expr("doc_id = 5"), config
    )
    scores = sorted(collect_tuples(scores))
    assert_same_rows(
        [row[:-1] for row in scores],
        compute_expected_unigram_scores(rows, lambda n: n == 5),
    )
    assert all(-np.inf < row[-1] < 0 for row in scores)

    rescored = model.score(
        create_documents_df(spark, [rows[9], rows[9], (None, rows[9][1])])
    )
    assert collect_tuples(rescored, "score") == [(pytest.approx(scores[9][-1]),)] * 3


def test_single_state_model_token_probabilities_sum_to_one(spark, rng):
    words = generate_words(rng, 400)
    config = TrainingConfig(n_states=1, iterations=1, max_frequent=30)
    model, _ = train_and_score(
        create_documents_df(spark, [(1, " ".join(words))]), F.lit(None), config
    )
    texts = ["", "unseen", *set(words)]
    scores = dict(
        collect_tuples(
            model.score(create_documents_df(spark, enumerate(texts))), "doc_id", "score"
        )
    )
    end_token_score = scores.pop(0)
    assert 10**end_token_score + sum(
        10 ** (score - end_token_score) for score in scores.values()
    ) == pytest.approx(1)


@pytest.mark.parametrize("rows", [[], [(1, "a b")]])
def test_scores_are_zero_without_training_rows(spark, rows):
    _, scores = train_and_score(
        create_documents_df(spark, rows), F.lit(True), TrainingConfig(iterations=1)
    )
    assert_same_rows(collect_tuples(scores), [(1, True, 3, 0, 0, 0.0, 0.0)] * len(rows))
