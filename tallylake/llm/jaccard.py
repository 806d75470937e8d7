"""Near-duplicate document detection using the exact Jaccard similarity of word shingles."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tallylake.llm.arrays import (
    RaggedArray,
    combine_hashes,
    find_words,
    lengths_to_offsets,
)
from tallylake.llm.frames import dedupe_by_doc_id
from tallylake.llm.set_join import SetJoin, prepare_join


def shingle_join(docs: DataFrame, words: int = 5, percent: int = 75) -> SetJoin:
    """Build a similarity self-join of ``docs`` on each full text's distinct shingles of ``words`` words.

    ASCII letters are lowercased. A text with fewer words forms a single shingle. A null text, or one without words,
    has no shingles and matches nothing. The threshold is inclusive. Rows with a null id are ignored; rows with the
    same id keep their own set sizes and belong to the same component. Empty input gives empty results, and other
    columns are ignored.
    """
    return prepare_join(docs, partial(shingles, words=words), percent)


def drop_near_duplicates(
    docs: DataFrame, words: int = 5, percent: int = 75
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each connected component of near-duplicates, with all its columns."""
    canonical_ids = (
        shingle_join(docs, words, percent)
        .components()
        .filter("doc_id = component_id")
        .select("doc_id")
    )
    return (
        dedupe_by_doc_id(docs)
        .alias("docs")
        .join(canonical_ids.distinct(), "doc_id")
        .select("docs.*")
    )


def shingles(texts: pa.Array, words: int) -> RaggedArray:
    """Return the hash of every word shingle in each text."""
    word_hashes = find_words(texts).hashes
    # Zero padding between texts completes the single shingle of a short text.
    positions = np.arange(len(word_hashes.values)) + word_hashes.rows * (words - 1)
    padded = np.zeros(len(positions) + (len(texts) + 1) * (words - 1), np.uint64)
    padded[positions] = word_hashes.values
    hashes = padded[: len(padded) - words + 1]
    for offset in range(1, words):
        hashes = combine_hashes(hashes, padded[offset : offset + len(hashes)])
    counts = np.maximum(word_hashes.lengths - words + 1, word_hashes.lengths > 0)
    is_start = np.arange(len(positions)) < np.repeat(
        word_hashes.offsets[:-1] + counts, word_hashes.lengths
    )
    return RaggedArray(hashes[positions[is_start]], lengths_to_offsets(counts))
