"""Tests for the additive model and for the quality classifier on held-out documents."""

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.support import create_documents_df, generate_words, table
from tests.support import to_multiset, collect_tuples
from tillhouse.llm.additive_model import BoostingConfig, fit_additive_model
from tillhouse.llm.quality import (
    drop_low_quality,
    quality_score,
    text_features,
    train_quality_model,
)
from tillhouse.llm.queries import quality_scores, read_table

LABELS_SCHEMA = "doc_id long, quality int"


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(0).normal(size=(4000, 5))
    labels = (features[:, 1] * features[:, 3] > 0).astype(int)

    def fit_and_evaluate(n_pairs: int) -> tuple[list, float]:
        model = fit_additive_model(
            features[:3000], labels[:3000], BoostingConfig(n_pairs=n_pairs)
        )
        is_correct = (model.probabilities(features[3000:]) > 0.5) == labels[3000:]
        return [term for term in model.tables if len(term) == 2], is_correct.mean()

    assert fit_and_evaluate(0) == ([], pytest.approx(0.5, abs=0.06))
    assert fit_and_evaluate(1) == ([(1, 3)], pytest.approx(1, abs=0.05))


def test_features_are_computed_per_document():
    features = text_features(pa.array(["Go go go 42!\nGo go go 42!", "", "go go"]))
    assert features["words"].tolist() == [8, 0, 2]
    assert features["digits"].tolist() == [4 / 25, 0, 0]
    assert features["commonest_word"].tolist() == [6 / 8, 0, 1]
    assert features["repeated_word_pairs"].tolist() == [4 / 7, 0, 0]
    assert features["repeated_lines"].tolist() == [1 / 2, 0, 0]


def test_held_out_accuracy_meets_threshold(spark, sample):
    scored_df = quality_scores(spark, sample).join(
        read_table(spark, sample, "labels"), "doc_id"
    )
    rows = scored_df.toPandas()
    assert rows.held_out.tolist() == [
        zlib.crc32(b"%d" % n) % 4 == 2 for n in rows.doc_id
    ]
    assert (rows.predicted == (rows.score >= 0.7)).all() and rows.score.between(
        0, 1
    ).all()
    assert (rows.predicted == rows.quality)[rows.held_out].mean() >= 0.95


def test_edge_case_rows_are_scored_on_full_text(spark, rng):
    good_texts = [
        " ".join(generate_words(rng, rng.choice([50, 500, 5000]))) for _ in range(30)
    ]
    bad_texts = [text.replace(" ", "### ") for text in good_texts] + [None, ""] * 5
    docs = list(enumerate(good_texts + bad_texts))
    labels = [(n, int(n < 30)) for n, _ in docs] + [
        (None, 0),
        (1, None),
        (2, 7),
        (999, 0),
        (3, 1),
    ]
    model = train_quality_model(
        create_documents_df(spark, docs + docs[:5]), table(spark, labels, LABELS_SCHEMA)
    )

    expected = [(1, good_texts[0]), (1, good_texts[0]), (None, good_texts[1])]
    noisy_row = (2, good_texts[0] + " " + "### ".join(generate_words(rng, 500_000)))
    input_df = create_documents_df(spark, [*expected, noisy_row, (3, None), (4, "")])
    assert to_multiset(drop_low_quality(input_df, model)) == to_multiset(
        create_documents_df(spark, expected)
    )


def test_empty_training_set_gives_every_text_a_passing_score(spark):
    model = train_quality_model(
        create_documents_df(spark, []), table(spark, [], LABELS_SCHEMA)
    )
    texts_df = spark.sql(
        "SELECT explode(array('', NULL, 'some words', string(X'FF41'))) AS text"
    )
    assert (
        collect_tuples(texts_df.select(quality_score(model)))
        == [(pytest.approx(0.75),)] * 4
    )
    assert drop_low_quality(create_documents_df(spark, []), model).isEmpty()
