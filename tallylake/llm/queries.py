"""Predefined queries that run the operators on a directory of ``documents``, ``labels`` and ``embeddings`` tables."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tallylake.llm import (
    bpe,
    jaccard,
    katz,
    language,
    mixing,
    quality,
    token_counts,
    vector_search,
)
from tallylake.llm.frames import in_fold
from tallylake.llm.pretokens import tokenizer_file
from tallylake.sources.folder import table_path

MIN_QUALITY = 0.7
CONTEXT_TOKENS = 1024


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, name))


def load_expected_sql(name: str) -> str:
    """Load the DuckDB query in ``sql/<name>.sql``, which computes the expected result by brute force."""
    return (Path(__file__).parent / "sql" / f"{name}.sql").read_text(encoding="utf-8")


def nearest_vectors(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    """For every 20th vector, find the top k others by inner product, with components quantized to steps of 1/64."""
    quantize_expr = "transform(embedding, x -> if(abs(double(x)) < double('inf'), floor(64 * double(x)), NULL))"
    vectors = read_table(spark, data_dir, "embeddings").selectExpr(
        "vec_id", f"{quantize_expr} AS embedding"
    )
    return vector_search.search(
        vector_search.build_index(vectors), vectors.filter("vec_id % 20 = 0"), k
    )


def mix_by_rank(docs: DataFrame) -> mixing.Mixture:
    """Build a corpus-sized mixture with sources weighted 1, 2, 3, 1, 2, ... in name order."""
    sizes = mixing.compute_document_sizes(docs)
    return mixing.mix_sources(sizes, mixing.cyclic_weights(sizes, (1, 2, 3)))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words that a weighted source mixture takes from each document."""
    usage = mix_by_rank(read_table(spark, data_dir, "documents")).usage()
    return usage.select("doc_id", "size", "source_size", "target", "taken", "source")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a trigram model trained on 6/7 of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(7, 2)
    model = katz.fit_katz(docs.filter(~held_out))
    metadata_columns = {
        "held_out": held_out,
        "train_tokens": lit(model.train_tokens).cast("long"),
    }
    scores = model.score(docs).withColumns(metadata_columns)
    return scores.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def tokenize(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Encode each document as multilingual BPE token ids, with checksums of the ids and the decoded text."""
    vocabulary = bpe.RankedVocabulary.read(
        tokenizer_file("byte_bpe_multi_50k.tiktoken", tokenizer_dir)
    )
    checksums = (
        "sha2(packed_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )
    encoded = bpe.round_trip(docs.select("doc_id", "text"), vocabulary)
    return encoded.selectExpr("doc_id", "n_tokens", *checksums, "packed_ids")


def bpe_checksums(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and the checksums of both results."""
    return tokenize(read_table(spark, data_dir, "documents"), tokenizer_dir).drop(
        "packed_ids"
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, training on 75% of the labels and holding out the rest for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    model = quality.fit_quality(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int").alias("predicted")
    return quality.score_quality(docs, model).select(
        "doc_id", held_out.alias("held_out"), "score", predicted
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on 80% of the documents and holding out the rest for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    predictions = language.identify_language(
        docs, language.fit_languages(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the 1024-token context window."""
    vocabulary = token_counts.CountingVocabulary.read(
        tokenizer_file("byte_bpe_50k.json", tokenizer_dir)
    )
    counts_df = token_counts.count_tokens(
        read_table(spark, data_dir, "documents"), vocabulary
    )
    n_bytes_expr = "bigint(coalesce(octet_length(text), 0)) AS n_bytes"
    return counts_df.selectExpr(
        "doc_id", n_bytes_expr, "n_tokens", f"n_tokens > {CONTEXT_TOKENS} AS over_limit"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with its connected component's minimum id, at 75% Jaccard similarity on 5-word shingles."""
    groups = jaccard.shingle_join(read_table(spark, data_dir, "documents")).components()
    return groups.withColumnRenamed("size", "n_shingles")
