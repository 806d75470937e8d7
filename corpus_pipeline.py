"""Corpus preprocessing pipeline: quality and language filtering, deduplication, source mixing and tokenisation.

Each stage is a function of ``(spark, docs, sf_dir)``. All stages except the last preserve the input schema.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tallylake.llm import jaccard, language, quality, queries
from tallylake.storage import stage

MIN_LANGUAGE_PROBABILITY = 0.65


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score below 0.7 on a quality model trained on the ``labels`` table in ``sf_dir``.

    Null and blank texts are always dropped, and duplicate rows are kept or dropped together. If no document is
    labelled, every text with at least one word is kept.
    """
    score_col = f"_{uuid4().hex}"
    model = quality.fit_quality(docs, queries.read_table(spark, sf_dir, "labels"))
    return (
        quality.score_quality(docs, model, score=score_col)
        .filter(col(score_col) >= queries.MIN_QUALITY)
        .drop(score_col)
    )


def keep_identified_language(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain no letters or are not confidently classified as one of the corpus's languages.

    Prediction uses only the text, so ``lang`` may be null and duplicate rows are kept or dropped together. If no
    document has a language label, no model can be trained and every text with at least one letter is kept.
    """
    model = language.fit_languages(docs)
    if not model.trees:
        return docs.filter(col("text").rlike(r"\p{L}"))
    language_col = f"_{uuid4().hex}"
    score_col = f"_{uuid4().hex}"
    scored_df = language.identify_language(
        docs, model, language=language_col, score=score_col
    )
    return scored_df.filter(col(score_col) >= MIN_LANGUAGE_PROBABILITY).drop(
        language_col, score_col
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the lowest ``doc_id``, from each cluster of exact and near duplicates.

    Texts with no words never match other documents. Rows with a null id are dropped.
    """
    return jaccard.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Reweight the sources by sampling each whole document zero to three times, keeping its original id.

    Duplicate rows count once, a null source forms its own group, and rows with no words or a null id are dropped.
    """
    return queries.mix_by_rank(docs).whole_documents(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return token ids and checksums for each input row, including duplicates. A null text yields no tokens."""
    return queries.tokenize(docs)


STAGES = [
    ("quality", keep_good_quality),
    ("language", keep_identified_language),
    ("near_duplicates", drop_near_duplicates),
    ("mixing", mix_sources),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``, staging each result as Parquet in the shared scratch directory."""
    docs = queries.read_table(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
