"""Text quality scoring with k-nearest neighbours in a latent semantic analysis (LSA) space.

Features are hashed words and word shapes: case, punctuation, length and repetition. TF-IDF vectors of a bounded
labelled sample are reduced by a truncated SVD and broadcast. Every document is projected into the same space and
compared with every labelled vector, in batches.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col

from tallylake.llm.arrays import (
    RaggedArray,
    binary_array,
    to_byte_arrays,
    combine_hashes,
    find_words,
    run_start_mask,
)
from tallylake.llm.frames import (
    with_arrow_columns,
    bounded_sample,
    dedupe_by_doc_id,
    share,
)

_WORD_TERMS = 256
_SHAPE_TERMS = 768
_TERMS = _WORD_TERMS + _SHAPE_TERMS
_MATMUL_BATCH_SIZE = 128
# Cosine similarities are rounded to this precision so that identical texts tie regardless of their batch.
_DECIMAL_PLACES = 9

# Character classes for word shapes: lowercase and non-ASCII letters, uppercase letters, digits, full stops and commas.
_CHAR_CLASSES = (
    [*range(0x61, 0x7B), *range(0x80, 0x100)],
    range(0x41, 0x5B),
    b"0123456789",
    b".,",
)
_CHAR_CLASS_BY_BYTE = np.select(
    [np.isin(range(256), list(char_class)) for char_class in _CHAR_CLASSES],
    [1, 2, 3, 4],
).astype(np.uint64)


@dataclass(frozen=True)
class QualityModel:
    """A ``projection`` from term frequencies to the latent space, with unit training ``vectors`` and their ``labels``."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray

    def vote(self, frequencies: np.ndarray, neighbours: int) -> np.ndarray:
        scores = np.full(
            len(frequencies), self.labels.mean() if len(self.labels) else 1.0
        )
        if neighbours := min(neighbours, len(self.labels)):
            latent = _l2_normalize(frequencies @ self.projection)
            for start in range(0, len(latent), _MATMUL_BATCH_SIZE):
                batch = slice(start, start + _MATMUL_BATCH_SIZE)
                similarities = latent[batch] @ self.vectors.T
                thresholds = (
                    np.partition(similarities, -neighbours, axis=1)[:, -neighbours]
                    - 10.0**-_DECIMAL_PLACES
                )
                rows, neighbour_indices = np.nonzero(
                    similarities > np.maximum(thresholds, 0)[:, None]
                )
                weights = _vote_weights(
                    similarities[rows, neighbour_indices].round(_DECIMAL_PLACES)
                )
                total_weight = np.bincount(rows, weights, len(similarities))
                positive_weight = np.bincount(
                    rows, weights * self.labels[neighbour_indices], len(similarities)
                )
                np.divide(
                    positive_weight,
                    total_weight,
                    out=scores[batch],
                    where=total_weight > 0,
                )
        return np.where(frequencies.any(axis=1), scores, 0.0)


def _vote_weights(similarities: np.ndarray) -> np.ndarray:
    """Raise similarities to the fourth power so that a few close neighbours outweigh many distant ones."""
    return similarities**4


def fit_quality(
    docs: DataFrame, labels: DataFrame, max_examples: int = 8192, dimensions: int = 48
) -> QualityModel:
    """Fit a model on up to ``max_examples`` documents whose ``labels.quality`` is 0 or 1, sampled by id hash.

    Labels without a matching document and texts without words are ignored. Multiple labels for one id are averaged,
    and documents are deduplicated by id. Fitting holds 4 KB per example in memory.
    """
    mean_labels = (
        labels.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("quality").alias("label"))
    )
    sampled_labels = bounded_sample(
        mean_labels.join(docs.select("doc_id").distinct(), "doc_id"), max_examples
    )
    examples = dedupe_by_doc_id(
        docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    )

    def extract_features(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        for texts in batches:
            yield [
                binary_array(
                    RaggedArray(
                        term_frequencies(texts).ravel(),
                        np.arange(len(texts) + 1) * _TERMS,
                    )
                )
            ]

    sample = (
        with_arrow_columns(examples, col("text"), extract_features, "terms binary")
        .drop("text")
        .toArrow()
        .sort_by("doc_id")
    )
    frequencies = (
        to_byte_arrays(sample["terms"].combine_chunks())
        .values.view(np.float32)
        .reshape(-1, _TERMS)
    )
    has_words = frequencies.any(axis=1)
    frequencies = frequencies[has_words]

    idf = 1 + np.log(
        (1 + len(frequencies)) / (1 + np.count_nonzero(frequencies, axis=0))
    )
    tfidf = _l2_normalize(frequencies * idf.astype(np.float32))
    _, eigenvectors = np.linalg.eigh((tfidf.T @ tfidf).astype(float))
    projection = (
        idf[:, None] * eigenvectors[:, ::-1][:, : min(dimensions, len(frequencies))]
    )
    return QualityModel(
        projection,
        _l2_normalize(frequencies @ projection),
        sample["label"].to_numpy()[has_words],
    )


def score_quality(
    docs: DataFrame,
    model: QualityModel,
    neighbours: int = 25,
    text: str = "text",
    score: str = "score",
) -> DataFrame:
    """Add a ``score`` column with the similarity-weighted mean label of each full text's nearest training examples.

    All examples tied with the k-th neighbour are included. Null texts and texts without words score 0. A text with no
    similar example gets the mean training label, or 1 if there are no examples. All rows, including duplicates, and
    all other columns are preserved; an existing ``score`` column is replaced. Requires no shuffle.
    """
    get_model = share(docs.sparkSession, model)

    def score_batches(batches: Iterator[pa.Array]) -> Iterator[Sequence]:
        local_model = get_model()
        for texts in batches:
            yield [local_model.vote(term_frequencies(texts), neighbours)]

    return with_arrow_columns(docs, col(text), score_batches, f"`{score}` double")


def term_frequencies(texts: pa.Array) -> np.ndarray:
    """Return one row of term counts per text, square-root scaled so that frequent terms do not dominate."""
    data, (words, starts, ends) = to_byte_arrays(texts).values, find_words(texts)
    rows, hashes = words.rows, words.values
    is_first_word = run_start_mask(rows)
    prev_hashes = np.where(is_first_word, 0, np.roll(hashes, 1))
    is_repeated_bigram = pd.Index(
        combine_hashes(prev_hashes, hashes) + rows.view(np.uint64)
    ).duplicated()

    shapes = np.minimum((ends - starts) // 3, 3).view(np.uint64)
    for positions in (starts, np.minimum(starts + 1, ends - 1), ends - 1):
        shapes = shapes << 3 | _CHAR_CLASS_BY_BYTE[data[positions]]
    shapes = shapes << 2 | (hashes == prev_hashes) * np.uint64(2) | is_repeated_bigram

    counts = np.zeros(len(texts) * _TERMS, np.float32)
    for term_ids in (
        hashes % _WORD_TERMS,
        _WORD_TERMS + combine_hashes(shapes, 0) % _SHAPE_TERMS,
    ):
        counts += np.bincount(
            rows * _TERMS + term_ids.view(np.int64), minlength=len(counts)
        )
    return np.sqrt(counts).reshape(-1, _TERMS)


def _l2_normalize(vectors: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(norms > 0, norms, 1)
