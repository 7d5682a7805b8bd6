"""Queries that run each operator with its production settings, given ``(spark, data_dir)``.

``data_dir`` holds the Parquet tables ``documents``, ``labels``, ``benchmark``, ``embeddings`` and
``pages``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm import language_id, quality, warc
from tillhouse.llm.decontamination import flag_contamination
from tillhouse.llm.language_model import train_and_score
from tillhouse.llm.near_duplicates import SimilarityConfig, find_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.permutation_index import build_index, find_nearest_neighbours
from tillhouse.llm.token_counts import count_tokens
from tillhouse.sources.filesystem import escape_glob
from tillhouse.sources.scratch import create_scratch_folder

TOKENIZER = "byte_bpe_50k.json"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{data_dir}/{name}.parquet"))


def is_held_out(n_folds: int) -> Column:
    """Check whether a row's ``doc_id`` hashes to the fold held out from training."""
    return (F.crc32(F.col("doc_id").cast("string")) % n_folds).eqNullSafe(2)


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER)


def get_sequence_lengths(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return (doc_id, n_tokens), including the end-of-document token in each count."""
    counts = count_tokens(docs, get_tokenizer_path(tokenizer_dir))
    return counts.selectExpr("doc_id", "n_tokens + 1 AS n_tokens")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every 20th embedding."""
    vectors = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        build_index(vectors), vectors.filter("vec_id % 20 = 0"), k=20
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group using four-word shingles."""
    docs = read_table(spark, data_dir, "documents")
    return find_near_duplicates(docs, SimilarityConfig(shingle_words=4))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on 75% of the labels."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = is_held_out(4)
    score = quality.quality_score(
        quality.train_quality_model(docs, labels.filter(~held_out))
    )
    scored = docs.select("doc_id", held_out.alias("held_out"), score.alias("score"))
    return scored.withColumn(
        "predicted", (F.col("score") >= quality.QUALITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a language model trained on 6/7 of the corpus."""
    _, scores = train_and_score(
        read_table(spark, data_dir, "documents"), is_held_out(7)
    )
    return scores


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives in 16 KiB segments, read them back and resolve revisits."""
    folder = create_scratch_folder(spark, "archives")
    warc.write_archives(
        read_table(spark, data_dir, "pages"), folder, segment_bytes=16 << 10
    )
    return warc.resolve_revisits(warc.read_archives(spark, folder))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag and measure each document's overlap with the benchmark."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def packed_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack documents into sequences of 512 to 4,096 tokens and return their token positions."""
    return pack_documents(
        get_sequence_lengths(read_table(spark, data_dir, "documents"), tokenizer_dir)
    )


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with dictionaries trained on 75% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = is_held_out(4)
    prediction = language_id.identify_language(
        language_id.train_dictionaries(docs.filter(~held_out))
    )
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("guess")
    ).selectExpr(
        "doc_id",
        "held_out",
        "guess.lang AS lang_pred",
        "guess.margin AS score",
        "guess.rejected",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count bytes and tokens per document and flag those over a 512-token context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), get_tokenizer_path(tokenizer_dir)
    )
    return counts.withColumn("over_limit", F.col("n_tokens") > 512)


# Reference SQL for the queries above, limited to what plain DuckDB can compute on the same tables.

ARCHIVED_PAGES_SQL = """
WITH payloads AS (
    SELECT page_id, coalesce(html, '') AS payload, unhex(sha1(payload))::BIT::VARCHAR AS bits,
           min(page_id) OVER (PARTITION BY payload) AS original
    FROM pages
)
SELECT page_id, strlen(payload) AS payload_bytes,
       array_to_string([
           'ABCDEFGHIJKLMNOPQRSTUVWXYZ234567'[bits[i:i + 4]::BIT::INTEGER + 1]
           FOR i IN range(1, 161, 5)
       ], '') AS payload_digest,
       if(page_id = original, 'response', 'revisit') AS record_type,
       nullif(original, page_id) AS refers_to, NULL::VARCHAR AS fault
FROM payloads
"""

UNIGRAM_SCORES_SQL = r"""
WITH tokens AS (
    SELECT doc_id, held_out, unnest(list_append(regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x20\x09-\x0D]+'), '')) AS token
    FROM documents JOIN folds USING (doc_id)
), counts AS (
    SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token
), totals AS (
    SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts
)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY ALL
"""
