"""Test the built-in queries and the corpus pipeline on sample, synthetic edge-case and empty tables."""

from __future__ import annotations

import random
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from hashlib import sha256

import duckdb
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tallylake.llm import queries
from tallylake.storage import stage
from tests.comparison import assert_same_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    generate_text,
    create_padded_df,
    add_conflicting_columns,
)

TABLES = ("documents", "labels", "embeddings")
QUERIES = (
    corpus_pipeline.run,
    queries.language_model_scores,
    queries.near_duplicate_groups,
    queries.source_mix,
    queries.nearest_vectors,
    queries.bpe_checksums,
    queries.quality_scores,
    queries.document_token_counts,
    queries.document_languages,
)


def _run_all(spark, folder):
    with ThreadPoolExecutor(5) as pool:
        return dict(
            zip(
                QUERIES,
                pool.map(
                    lambda query: query(spark.newSession(), folder).toArrow(), QUERIES
                ),
            )
        )


@pytest.fixture(scope="module")
def folder(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def results(spark, folder):
    return _run_all(spark, folder)


@pytest.fixture(scope="module")
def sql(folder, results):
    with duckdb.connect() as connection:
        for name in TABLES:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        for query, table in results.items():
            connection.register(query.__name__, table)
        yield connection.sql


@pytest.mark.parametrize(
    ("query", "stated_in"),
    [
        (queries.nearest_vectors, "nearest_vectors"),
        (queries.language_model_scores, "unigram_baseline"),
        (queries.near_duplicate_groups, "near_duplicate_groups"),
    ],
)
def test_query_matches_reference_sql(results, sql, query, stated_in):
    expected = sql(queries.load_expected_sql(stated_in)).to_arrow_table()
    assert_same_rows(results[query].select(expected.column_names), expected)


def test_models_meet_metric_thresholds_on_held_out_documents(sql):
    def compute_held_out_mean(metric, tables):
        return sql(
            f"SELECT avg(({metric})::DOUBLE) FROM {tables} WHERE held_out"
        ).fetchall()[0][0]

    assert (
        compute_held_out_mean(
            "predicted = quality", "quality_scores JOIN labels USING (doc_id)"
        )
        > 0.95
    )
    assert (
        compute_held_out_mean(
            "lang_pred = lang", "document_languages JOIN documents USING (doc_id)"
        )
        > 0.98
    )
    assert compute_held_out_mean("score > base_score", "language_model_scores") > 0.9


def test_pipeline_output_is_high_quality_deduplicated_and_decodable(sql):
    tables = "run JOIN documents USING (doc_id) JOIN near_duplicate_groups USING (doc_id) LEFT JOIN labels USING (doc_id)"
    metrics = "count(DISTINCT doc_id), count(DISTINCT component_id), avg(quality), min(decoded_sha256 = sha256(text))"
    [(doc_count, component_count, avg_quality, checksums_match)] = sql(
        f"SELECT {metrics} FROM {tables}"
    ).fetchall()
    assert doc_count == component_count > 500 and avg_quality > 0.98 and checksums_match


def test_empty_tables_produce_empty_results_with_same_schema(
    spark, folder, results, tmp_path
):
    for name in TABLES:
        pq.write_table(
            pq.read_schema(f"{folder}/{name}.parquet").empty_table(),
            tmp_path / f"{name}.parquet",
        )
    for query, table in _run_all(spark, str(tmp_path)).items():
        assert_same_rows(table, results[query][:0])


def test_language_stage_drops_languages_missing_from_corpus_labels(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        *((n, generate_text(rng, 50), "en") for n in range(10)),
        (10, "Это пример текста на другом языке."),
    ]
    filtered_df = corpus_pipeline.keep_identified_language(
        spark, create_padded_df(spark, DOCUMENT_SCHEMA, rows), str(tmp_path)
    )
    assert sorted(row.doc_id for row in filtered_df.collect()) == list(range(10))


def test_each_stage_handles_edge_cases_and_returns_expected_rows(spark, tmp_path):
    rng = random.Random(0)
    texts = [generate_text(rng, length) for length in [200] * 29 + [30_000]]
    clean = [
        (n, text, "en" if n % 4 else None, "web" if n % 2 else None)
        for n, text in enumerate(texts)
    ]
    spam = [
        (n, generate_text(rng, 50).upper().replace(" ", "!! "), "en", "web")
        for n in range(30, 40)
    ]
    edge_cases = [
        clean[0],
        (40, f"{texts[1]} again"),
        (41, None),
        (42, ""),
        (43, "1 2 3"),
        (None, "the ka of lo"),
    ]
    labels = create_padded_df(
        spark, "doc_id long, quality int", [(n, int(n < 30)) for n in range(5, 38)]
    )
    labels.write.parquet(str(tmp_path / "labels.parquet"))
    docs = stage(
        add_conflicting_columns(
            create_padded_df(spark, DOCUMENT_SCHEMA, clean + spam + edge_cases),
            "score",
            "size",
            "lang_pred",
            "docs",
        )
    )

    with ThreadPoolExecutor(5) as pool:
        outputs = list(
            pool.map(
                lambda step: step[1](spark, docs, str(tmp_path)).toArrow(),
                corpus_pipeline.STAGES,
            )
        )
    assert all(table.column_names == docs.columns for table in outputs[:-1])
    input_ids = Counter(row[0] for row in clean + spam + edge_cases)
    quality_ids, language_ids, dedup_ids, mixed_ids, tokenized_ids = (
        Counter(table["doc_id"].to_pylist()) for table in outputs
    )
    assert set(input_ids - quality_ids) - {43} == {*range(30, 40), 41, 42}
    assert input_ids - language_ids == Counter([41, 42, 43])
    assert input_ids - dedup_ids == Counter([0, 40, None])
    assert (
        mixed_ids
        and max(mixed_ids.values()) <= 3
        and not {41, 42, None} & set(mixed_ids)
    )
    assert (
        tokenized_ids == input_ids
        and sha256(b"").hexdigest() in outputs[-1]["decoded_sha256"].to_pylist()
    )
