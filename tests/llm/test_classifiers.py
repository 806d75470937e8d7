"""Tests for the quality and language classifiers. All texts are synthetic, including the spam-like ones."""

from __future__ import annotations

import math
import random
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import language
from tallylake.llm.language import fit_languages, identify_language
from tallylake.llm.quality import fit_quality, score_quality, term_frequencies
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_padded_df,
    add_conflicting_columns,
)

LABEL_SCHEMA = "doc_id long, quality int"
SYLLABLES = {
    "north": ("sk", "ør", "en", "vik", "å"),
    "south": ("la", "ñe", "qui", "o", "en"),
}


def _corrupt_text(rng, text):
    words = text.split()
    return rng.choice(
        ["!! ".join(words).upper(), " | ".join(words), " ".join(sorted(words[:3] * 30))]
    )


def test_quality_score_is_weighted_knn_vote(spark):
    rng = random.Random(0)
    clean_texts = [generate_text(rng, rng.randint(20, 200)) for _ in range(300)]
    texts = [
        text if n % 3 else _corrupt_text(rng, text)
        for n, text in enumerate(clean_texts)
    ]
    rows = [
        *enumerate(texts),
        (1, texts[1]),
        (None, texts[1]),
        (300, generate_text(rng, 100_000)),
        *enumerate(EDGE_CASE_TEXTS, 301),
    ]
    labels = [
        *((n, int(n % 3 > 0)) for n in range(200)),
        (1, 1),
        (200, None),
        (201, 7),
        (None, 0),
        (999, 0),
    ]
    docs_df = add_conflicting_columns(
        create_padded_df(spark, DOCUMENT_SCHEMA, rows),
        "score",
        "label",
        "quality",
        "terms",
    )
    model = fit_quality(
        docs_df, create_padded_df(spark, LABEL_SCHEMA, labels), max_examples=150
    )
    scored = score_quality(docs_df, model, neighbours=9).collect()
    assert len(model.labels) == 150 and len(scored) == len(rows)

    scores = {row.doc_id: row.score for row in scored}
    assert [scores[n] >= 0.7 for n in range(200, 300)] == [
        n % 3 > 0 for n in range(200, 300)
    ]
    assert scores[None] == scores[1] and [scores[n] for n in (301, 302, 303)] == [
        0,
        0,
        0,
    ]
    for row in (row for row in scored if (row.text or "").split()):
        vector = term_frequencies(pa.array([row.text]))[0] @ model.projection
        nearest = sorted(
            zip(model.vectors @ vector / np.linalg.norm(vector), model.labels)
        )[-9:]
        votes = [(max(cosine, 0) ** 4, label) for cosine, label in nearest]
        assert row.score == pytest.approx(
            sum(w * label for w, label in votes) / sum(w for w, _ in votes), abs=1e-6
        )


def test_quality_score_includes_tied_neighbours_and_defaults_to_one_without_examples(
    spark,
):
    docs_df = documents(spark, ["the same text"] * 4 + [None])
    for labels, expected in (([1, 0, 1, 1, 0], 0.75), ([], 1)):
        model = fit_quality(
            docs_df, create_padded_df(spark, LABEL_SCHEMA, enumerate(labels))
        )
        assert [
            row.score for row in score_quality(docs_df, model, neighbours=1).collect()
        ] == [expected] * 4 + [0]


def _reference_ppm_code_length(training, text, order):
    """Return the PPM-C code length in bits, backing off to shorter contexts and excluding bytes seen in longer ones."""
    context_counts = defaultdict(Counter)
    for padded in (b"\xff" * order + example.encode() for example in training):
        for end in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[end - depth : end]][padded[end]] += 1
    bits, padded = 0.0, b"\xff" * order + text.encode()
    for end in range(order, len(padded)):
        excluded = set()
        for byte_counts in filter(
            None,
            (
                context_counts[padded[end - depth : end]]
                for depth in range(order, -1, -1)
            ),
        ):
            denominator = sum(
                count for byte, count in byte_counts.items() if byte not in excluded
            ) + len(byte_counts)
            bits -= math.log2(
                byte_counts.get(padded[end], len(byte_counts)) / denominator
            )
            if padded[end] in byte_counts:
                break
            excluded |= set(byte_counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return {
        lang: [generate_text(rng, 40, syllables) for _ in range(15)]
        for lang, syllables in SYLLABLES.items()
    }


@pytest.fixture(scope="module")
def languages(spark, training):
    rows = [(text, lang) for lang, texts in training.items() for text in texts] + [
        (None, "mute"),
        ("stray", None),
    ]
    rows_with_ids = [(doc_id, *row) for doc_id, row in enumerate(rows)]
    return fit_languages(
        add_conflicting_columns(
            create_padded_df(spark, DOCUMENT_SCHEMA, rows_with_ids + rows_with_ids[:3]),
            "gram",
            "count",
        )
    )


@pytest.mark.parametrize("window", [7, 1 << 20])
def test_code_lengths_match_reference_ppm(languages, training, monkeypatch, window):
    monkeypatch.setattr(language, "_WINDOW_BYTES", window)
    texts = [
        *EDGE_CASE_TEXTS,
        training["north"][0],
        generate_text(random.Random(2), 30, SYLLABLES["south"]),
    ]
    expected = [
        [
            _reference_ppm_code_length(training[lang], text or "", 3)
            for lang in sorted(training)
        ]
        for text in texts
    ]
    assert languages.code_lengths(pa.array(texts)) == pytest.approx(
        np.array(expected), rel=1e-9
    )


def test_identifies_language_of_unseen_documents_from_full_text(spark, languages):
    rng = random.Random(3)
    cases = [
        (generate_text(rng, 12, syllables), lang)
        for lang, syllables in SYLLABLES.items()
        for _ in range(20)
    ]
    cases += [
        (
            generate_text(rng, 20_000, SYLLABLES["north"])
            + generate_text(rng, 100_000, SYLLABLES["south"]),
            "south",
        )
    ]
    cases += [(text, "und") for text in (None, "", "12 ½ 😀 ...")] * 2
    docs_df = add_conflicting_columns(
        create_padded_df(spark, "text string, expected string", cases),
        "lang_pred",
        "score",
    )
    rows = identify_language(docs_df, languages).drop("text").collect()
    assert [row.lang_pred for row in rows] == [lang for _, lang in cases]
    assert all(
        row.score == 0 if row.expected == "und" else 0.9 < row.score <= 1
        for row in rows
    )


def test_unknown_language_scores_zero_but_short_foreign_quote_is_tolerated(
    spark, languages
):
    foreign_texts = [
        "Это пример текста на другом языке.",
        "これは別の言語で書かれた文章です。",
    ]
    text_with_quote = (
        f"{generate_text(random.Random(4), 200, SYLLABLES['south'])} {foreign_texts[0]}"
    )
    *unknown, known = (
        identify_language(
            documents(spark, [*foreign_texts, text_with_quote]), languages
        )
        .orderBy("doc_id")
        .collect()
    )
    assert all(row.lang_pred in SYLLABLES and row.score == 0 for row in unknown)
    assert known.lang_pred == "south" and known.score > 0.9


def test_language_model_breaks_ties_alphabetically_caps_sample_and_returns_und_when_untrained(
    spark,
):
    docs_df = create_padded_df(
        spark, DOCUMENT_SCHEMA, [(n, "same", "b" if n < 9 else "a") for n in range(12)]
    )
    for training, expected in ((docs_df, ("a", 0.5)), (docs_df.limit(0), ("und", 0))):
        predictions_df = identify_language(
            docs_df, fit_languages(training, max_documents=3)
        )
        assert {(row.lang_pred, row.score) for row in predictions_df.collect()} == {
            expected
        }
