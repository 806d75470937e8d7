from __future__ import annotations

import math
import random
from collections import Counter, defaultdict
from functools import cache

import pytest

from tallylake.llm import katz
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_padded_df,
    add_conflicting_columns,
    split_words,
)

START, END, UNSEEN = "start", "end", "unseen"


class ReferenceKatz:
    """Dictionary-based reference implementation of the Katz backoff model."""

    def __init__(self, texts, order):
        self.order = order
        self.followers = defaultdict(Counter)
        for text in texts:
            for *context, word in self.grams(text):
                for start in range(order):
                    self.followers[tuple(context[start:])][word] += 1
        self.types = Counter(
            (len(context), n)
            for context, counts in self.followers.items()
            for n in counts.values()
        )
        self.probability, self.weight = cache(self.probability), cache(self.weight)

    def grams(self, text):
        tokens = [START] * (self.order - 1) + split_words(text) + [END]
        return list(zip(*(tokens[offset:] for offset in range(self.order))))

    def discount(self, context_length, count):
        if count > 5:
            return 1
        n = [self.types[context_length, r] for r in range(7)]
        if n[1] and n[1] != 6 * n[6]:
            estimate = (
                (count + 1) * n[count + 1] / (count * n[count]) - 6 * n[6] / n[1]
            ) / (1 - 6 * n[6] / n[1])
            if 0 < estimate < 1:
                return estimate
        return 1 - 0.5 / count

    def probability(self, context, word):
        counts = self.followers[context]
        if word in counts:
            return (
                self.discount(len(context), counts[word])
                * counts[word]
                / (counts.total() + (min(counts.values()) > 5))
            )
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def weight(self, context):
        counts = self.followers[context]
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in counts)
            if context
            else 0
        )
        return (1 - sum(self.probability(context, word) for word in counts)) / (
            1 - lower_order_mass
        )

    def row(self, text):
        unigrams = self.followers[()]
        ngrams = self.grams(text)
        base_score = sum(
            math.log10(
                (unigrams[ngram[-1]] + 1) / (unigrams.total() + len(unigrams) + 1)
            )
            for ngram in ngrams
        )
        score = sum(
            math.log10(self.probability(ngram[:-1], ngram[-1])) for ngram in ngrams
        )
        return pytest.approx(
            (
                len(ngrams),
                sum(ngram[-1] in unigrams for ngram in ngrams),
                base_score,
                score,
            ),
            rel=1e-9,
            abs=1e-9,
        )


def _collect_scores(model, docs, **options):
    return {
        doc_id: tuple(metrics)
        for doc_id, *metrics in model.score(docs, **options).collect()
    }


@pytest.fixture(scope="module")
def training():
    rng = random.Random(1)
    return [
        *(generate_text(rng, rng.randint(1, 80)) for _ in range(120)),
        *EDGE_CASE_TEXTS,
        *["always the same"] * 60,
    ]


@pytest.mark.parametrize(
    ("order", "heavy_count"), [(1, 10**6), (3, 10**6), (3, 20), (4, 3)]
)
def test_scores_match_reference_regardless_of_sharding(
    spark, training, monkeypatch, order, heavy_count
):
    monkeypatch.setattr(katz, "HEAVY_COUNT", heavy_count)
    monkeypatch.setattr(katz, "SHARD_TEXT_BYTES", 40_000)
    rng = random.Random(2)
    texts = [
        *training[::5],
        *EDGE_CASE_TEXTS,
        generate_text(rng, 3000),
        "always the other",
        *["never seen before"] * 40,
    ]
    model = katz.fit_katz(documents(spark, training), order)
    assert model.layout.shards > 1 and (
        heavy_count > 100 or len(model.layout.heavy[order]) > 1
    )
    reference = ReferenceKatz(training, order)
    assert _collect_scores(model, documents(spark, texts), waves=1) == {
        n: reference.row(text) for n, text in enumerate(texts)
    }


def test_reference_probabilities_sum_to_one_per_context(training):
    model = ReferenceKatz(training, 3)
    vocabulary = [*model.followers[()], UNSEEN]
    for context in [
        (START, START),
        (b"always", b"the"),
        (b"of", b"the"),
        (UNSEEN, b"the"),
        (UNSEEN, UNSEEN),
    ]:
        assert sum(
            model.probability(context, word) for word in vocabulary
        ) == pytest.approx(1, abs=1e-12)


def test_saved_model_scores_edge_case_rows_and_long_text(spark, training, tmp_path):
    long_text = " ".join(training[:120]) * 60
    katz.fit_katz(
        add_conflicting_columns(documents(spark, training), "shard", "kind"),
        2,
        str(tmp_path / "model"),
    )
    rows = [
        (-(2**63), long_text),
        (2**63 - 1, None),
        (7, "the ka"),
        (7, "the ka"),
        (None, "the ka"),
    ]
    docs = add_conflicting_columns(
        create_padded_df(spark, DOCUMENT_SCHEMA, rows), "score", "owner", "n_tokens"
    )
    scores = _collect_scores(katz.KatzModel.read(spark, str(tmp_path / "model")), docs)
    reference = ReferenceKatz(training, 2)
    assert tuple(value / 2 for value in scores.pop(7)) == reference.row("the ka")
    assert scores == {-(2**63): reference.row(long_text), 2**63 - 1: reference.row("")}


def test_empty_tables(spark):
    model = katz.fit_katz(documents(spark, []), 2)
    assert _collect_scores(model, documents(spark, ["two words"]), waves=1) == {
        0: (3, 0, 0, 0)
    }
    assert _collect_scores(model, documents(spark, []), waves=1) == {}
