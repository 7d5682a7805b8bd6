"""Tests for language identification on held-out documents."""

from tests.llm.support import create_documents_df, generate_words, table
from tests.support import to_multiset, collect_tuples
from tillhouse.llm.language_id import (
    drop_unidentified,
    identify_language,
    train_dictionaries,
)
from tillhouse.llm.queries import predicted_languages, read_table

SCHEMA = "doc_id long, text string, lang string"
SYLLABLES = {"aa": "ka lo mi nu pe", "bb": "жи ра бо ту че"}


def predict_languages(spark, dictionaries, texts) -> list[tuple]:
    prediction_col = identify_language(dictionaries).alias("guess")
    predictions = create_documents_df(spark, enumerate(texts)).select(
        "doc_id", prediction_col
    )
    return [
        row[1:]
        for row in sorted(
            collect_tuples(predictions, "doc_id", "guess.lang", "guess.rejected")
        )
    ]


def test_identifies_language_of_held_out_documents(spark, sample):
    docs = read_table(spark, sample, "documents").select("doc_id", "lang")
    predictions = (
        predicted_languages(spark, sample)
        .where("held_out")
        .join(docs, "doc_id")
        .toPandas()
    )
    assert (predictions.lang_pred == predictions.lang).mean() >= 0.98
    assert predictions.rejected.mean() <= 0.02 and predictions.score.between(0, 1).all()


def test_handles_edge_case_texts_and_unknown_languages(spark, rng):
    def generate_text(lang: str, n_words: int = 200) -> str:
        return " ".join(generate_words(rng, n_words, SYLLABLES[lang]))

    rows = [(n, generate_text(lang), lang) for n in range(5) for lang in SYLLABLES]
    rows += [
        rows[0],
        (None, generate_text("aa"), "aa"),
        (7, generate_text("bb"), None),
        (8, None, "cc"),
    ]
    dictionaries = train_dictionaries(table(spark, rows, SCHEMA), dictionary_bytes=2000)
    assert list(dictionaries) == ["aa", "bb"] and all(
        len(d) <= 2000 for d in dictionaries.values()
    )

    cases = {
        generate_text("bb", 20).upper(): ("bb", False),
        f"{generate_text('aa', 2000)} {generate_text('bb', 400_000)}": ("bb", False),
        "これは別の言葉です": ("aa", True),
        **dict.fromkeys([None, "", "12 + 3!"], ("und", True)),
    }
    assert predict_languages(spark, dictionaries, cases) == list(cases.values())

    expected_rows = [(1, generate_text("aa"))] * 2
    docs = create_documents_df(spark, [*expected_rows, (2, None), (3, "wxyz qvw")])
    assert to_multiset(drop_unidentified(docs, dictionaries)) == to_multiset(
        create_documents_df(spark, expected_rows)
    )


def test_single_language_uses_no_dictionary_baseline_and_ties_are_rejected(spark):
    dictionary = b"kalomi nupera sotika "
    texts = ["nupera sotika", "wxyz qvw"]
    assert predict_languages(spark, {"aa": dictionary}, texts) == [
        ("aa", False),
        ("aa", True),
    ]
    assert (
        predict_languages(spark, {"bb": dictionary, "aa": dictionary}, texts)
        == [("aa", True)] * 2
    )


def test_empty_training_set_predicts_undetermined_language(spark):
    dictionaries = train_dictionaries(table(spark, [], SCHEMA))
    assert predict_languages(spark, dictionaries, ["some words"]) == [("und", True)]
