"""SpotSigs fingerprints (Theobald, Siddharth and Paepcke, 2008).

Stopwords such as articles are frequent in prose and rare in menus and advertisements. A signature is a stopword (the
anchor) followed by the next few content words, and a text's fingerprint is its set of signatures. Two fingerprints
are compared only if they fall in the same or adjacent length partitions, and the comparison exits early once it
cannot reach the threshold.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf

from tallylake.llm.arrays import (
    SPLIT_AT_PUNCTUATION,
    RaggedArray,
    block_slices,
    combine_hashes,
    find_words,
)
from tallylake.llm.set_join import SetJoin, length_partition, prepare_join, similarity

# Stopwords: articles, auxiliaries and the most common particles in English, German, French and Spanish.
ANCHORS = tuple("""
    the a an of and to in is are was be that it
    der die das den dem des ein eine und ist von zu
    le la les un une de du et est que
    el los las una del en y es se
    """.split())


@dataclass(frozen=True)
class SpotSigs:
    """Signature extractor: combines an anchor with the next ``chain`` content words, taking every ``distance``-th."""

    anchors: Sequence[str] = ANCHORS
    chain: int = 2
    distance: int = 1

    def signatures(self, texts: pa.Array) -> RaggedArray:
        """Return the signature hashes of each text, ignoring case (A-Z), ASCII punctuation and spacing.

        The first word of a text is always an anchor. In a text without stopwords, every word is an anchor. Chains are
        truncated at the end of the text.
        """
        words = find_words(texts, SPLIT_AT_PUNCTUATION).hashes
        stopword_hashes = find_words(
            pa.array(self.anchors, pa.string()), SPLIT_AT_PUNCTUATION
        ).hashes.values
        is_stopword = pd.Index(words.values).isin(stopword_hashes)
        content = np.append(words.values[~is_stopword], np.uint64(0))
        content_cumsum = np.append(0, np.cumsum(~is_stopword))
        content_offsets = content_cumsum[words.offsets]

        is_anchor = is_stopword | np.repeat(
            np.diff(content_offsets) == words.lengths, words.lengths
        )
        is_anchor[words.offsets[:-1][words.lengths > 0]] = True
        anchor_indices = np.flatnonzero(is_anchor)
        hashes = words.values[anchor_indices]
        text_ends = content_offsets[1:][words.rows[anchor_indices]]
        for step in range(1, self.chain + 1):
            content_indices = (
                content_cumsum[anchor_indices + 1] + step * self.distance - 1
            )
            hashes = combine_hashes(
                hashes,
                content[np.where(content_indices < text_ends, content_indices, -1)],
            )
        return RaggedArray(hashes, np.searchsorted(anchor_indices, words.offsets))


def fingerprint(text: Column | str, extractor: SpotSigs = SpotSigs()) -> Column:
    """Encode the sorted, distinct signatures of the full text as 16 hex digits each. Requires no shuffle.

    Identical texts have identical fingerprints. A null text, or one without words, returns the empty string.
    """

    @arrow_udf("string")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        blocks = (
            extractor.signatures(texts[row_slice]) for row_slice in block_slices(texts)
        )
        sets = (
            np.unique(row)
            for block in blocks
            for row in np.split(block.values, block.offsets[1:-1])
        )
        return pa.array(
            [signatures.astype(">u8").tobytes().hex() for signatures in sets],
            pa.string(),
        )

    return fingerprint_udf(text)


def likeness(
    left_col: Column | str, right_col: Column | str, min_percent: int = 10
) -> Column:
    """Return the Jaccard similarity of two fingerprints, or 0 if it is below ``min_percent``.

    Identical fingerprints score 1, even if both are empty. Nulls are treated as empty.
    """

    def score_pair(left: str, right: str) -> float:
        if not (left and right):
            return float(left == right)
        x, y = (
            np.frombuffer(bytes.fromhex(side), ">u8").astype(np.uint64)
            for side in (left, right)
        )
        if (
            abs(
                length_partition(len(x), min_percent)
                - length_partition(len(y), min_percent)
            )
            > 1
        ):
            return 0.0
        return similarity(x, y, len(x) + len(y), min_percent) or 0.0

    @arrow_udf("double")
    def similarity_udf(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        return pa.array(
            [
                score_pair(x.as_py() or "", y.as_py() or "")
                for x, y in zip(lefts, rights)
            ],
            pa.float64(),
        )

    return similarity_udf(left_col, right_col)


def signature_join(
    docs: DataFrame, percent: int = 75, extractor: SpotSigs = SpotSigs()
) -> SetJoin:
    """Prepare a self-join of ``docs`` on fingerprint similarity, using an inverted index partitioned by set length.

    Texts without words never match. Ids, duplicate rows and other columns are handled as in ``shingle_join``.
    """
    return prepare_join(docs, extractor.signatures, percent)
