"""Tests that each pipeline stage drops the injected rows it targets and keeps clean documents."""

import corpus_pipeline
from tests.llm.support import replace_random_words, table
from tests.support import collect_tuples
from tillhouse.llm.queries import read_table
from tillhouse.sources.scratch import materialize

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_each_stage_drops_its_injected_documents(spark, sample, rng):
    rows = collect_tuples(read_table(spark, sample, "documents"))
    high_quality_labels = dict(
        collect_tuples(
            read_table(spark, sample, "labels").filter("quality = 1"), "doc_id", "toxic"
        )
    )
    [(_, benchmark_text), *_] = collect_tuples(read_table(spark, sample, "benchmark"))
    words = next(
        r[1].split(" ")
        for r in rows
        if r[0] in high_quality_labels and r[2] == "en" and r[4] > 3000
    )

    # Build synthetic texts by shuffling a high-quality document's words, then derive one variant
    # for each filter to drop.
    base_words = rng.sample(words, len(words))
    other_words = rng.sample(words, len(words))
    injected_texts = {
        "kept": " ".join(base_words),
        "quality": "### ".join(base_words),
        "language": " ".join(base_words).translate(
            str.maketrans("aehinorstd", "qzxjkvbpgc")
        ),
        "near_duplicates": " ".join(replace_random_words(rng, base_words, 2)),
        "decontamination": " ".join([*other_words, benchmark_text]),
    }
    injected_ids = {name: n for n, name in enumerate(injected_texts, 10**6)}
    rows += [
        (injected_ids[name], text, None, None, None)
        for name, text in injected_texts.items()
    ] * 2
    docs = table(
        spark, [*rows, (-1, None, "en", None, None), (-2, "", None, None, 0)], SCHEMA
    )

    *filter_stages, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        filtered_docs = materialize(stage(spark, docs, sample))
        dropped_ids = {n for (n,) in collect_tuples(docs, "doc_id")} - {
            n for (n,) in collect_tuples(filtered_docs, "doc_id")
        }
        assert dropped_ids & set(injected_ids.values()) == {injected_ids[name]}
        assert len(dropped_ids & high_quality_labels.keys()) < len(
            high_quality_labels
        ) * (0.1 if name == "near_duplicates" else 0.04)
        assert (
            filtered_docs.columns == docs.columns
            and filtered_docs.exceptAll(docs).isEmpty()
        )
        docs = filtered_docs

    first_chunks = pack(spark, docs, sample).filter("doc_offset = 0")
    assert sorted(collect_tuples(first_chunks, "doc_id")) == sorted(
        set(collect_tuples(docs, "doc_id"))
    )


def test_empty_corpus_returns_no_sequences(spark, sample, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        read_table(spark, sample, name).limit(0).write.parquet(
            f"{tmp_path}/{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
