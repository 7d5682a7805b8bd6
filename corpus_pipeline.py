"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark`` tables. The filtering stages
return rows of ``docs`` unchanged, including any extra columns. Every stage reads the full text of
each document and returns no rows for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.llm.decontamination import drop_contaminated
from tillhouse.llm.language_id import drop_unidentified, train_dictionaries
from tillhouse.llm.near_duplicates import drop_near_duplicates
from tillhouse.llm.packing import pack_documents
from tillhouse.llm.quality import drop_low_quality, train_quality_model
from tillhouse.llm.queries import read_table, get_sequence_lengths
from tillhouse.sources.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality model on the labelled documents and drop rows that score below 0.7.

    If there are no labels, no rows are dropped. Null text is scored as an empty string, and
    duplicate rows are either all kept or all dropped.
    """
    return drop_low_quality(
        docs, train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents unless they match one of the corpus languages by a clear margin.

    Rows whose text is null or has no letters are dropped. Rows with a null ``lang`` are excluded
    from training but still classified. If ``lang`` is always null, no language is learned and all
    rows are dropped.
    """
    return drop_unidentified(docs, train_dictionaries(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping one row with the smallest id per near-duplicate group.

    Rows with no words or a null id are never grouped and are always kept.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop all rows for ids whose text overlaps the benchmark. Null or empty text never matches."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack each row's tokens into sequences. Null or empty text contributes only an end token."""
    return pack_documents(get_sequence_lengths(docs))


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_known_languages),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
