"""Language identification using prediction by partial matching (PPM, escape method C, with exclusions).

Each language has a byte-level context tree with static counts. A byte is encoded using the longest context in the
tree. If it was never seen after that context, an escape is encoded and the next shorter context is tried, excluding
the bytes already ruled out. The predicted language is the one with the shortest code length for the full text.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tallylake.llm.arrays import RaggedArray, to_byte_arrays
from tallylake.llm.frames import (
    with_arrow_columns,
    bounded_sample,
    dedupe_by_doc_id,
    share,
)
from tallylake.operators.skew import broadcast_if_small
from tallylake.storage import stage_with_counts

UNDETERMINED = "und"
MAX_ORDER = 6
MAX_GRAMS = 3_000_000
# Pads the start of each text. This byte never occurs in UTF-8.
_PADDING = b"\xff"
_BLOCK_BYTES = 2 << 20
_WINDOW_BYTES = 4 << 20


class _TreeLevel(NamedTuple):
    """One tree level, as sorted arrays. Each n-gram packs a context and its next byte into a big-endian integer."""

    grams: np.ndarray
    gram_bits: np.ndarray
    contexts: np.ndarray
    escape_bits: np.ndarray


@dataclass(frozen=True)
class ContextTree:
    """The PPM context tree for one language. ``depths`` holds its levels, from the empty context to the longest."""

    depths: list[_TreeLevel]

    @classmethod
    def grow(
        cls, longest_grams: np.ndarray, counts: np.ndarray, order: int
    ) -> ContextTree:
        """Build a tree from the highest-order n-gram counts, which determine all lower-order counts."""
        levels: list[_TreeLevel] = []
        for length in range(1, order + 2):
            grams, gram_indices = np.unique(
                longest_grams & _low_byte_mask(length), return_inverse=True
            )
            contexts, context_indices, num_successors = np.unique(
                grams >> 8, return_inverse=True, return_counts=True
            )
            gram_counts = np.bincount(gram_indices, counts)
            denominators = np.bincount(context_indices, gram_counts) + num_successors
            lower_order_bits = np.full(len(grams), 8.0)
            if levels:
                lower_order_bits = levels[-1].gram_bits[
                    np.searchsorted(
                        levels[-1].grams, grams & _low_byte_mask(length - 1)
                    )
                ]
            # Exclusion rescales the shorter context by a factor that depends only on the context escaped from.
            remaining_mass = 1 - np.bincount(
                context_indices, np.exp2(-lower_order_bits)
            )
            escape_bits = np.log2(denominators * remaining_mass / num_successors)
            levels.append(
                _TreeLevel(
                    grams,
                    np.log2(denominators[context_indices] / gram_counts),
                    contexts,
                    escape_bits,
                )
            )
        return cls(levels)

    def code_lengths(self, grams: np.ndarray) -> np.ndarray:
        """Return the code length in bits of each n-gram's last byte, given the preceding bytes."""
        bits = np.zeros(len(grams))
        pending = np.arange(len(grams))
        for length, level in reversed(list(enumerate(self.depths, 1))):
            suffixes = grams[pending] & _low_byte_mask(length)
            indices, found = _search_sorted(level.grams, suffixes)
            bits[pending[found]] += level.gram_bits[indices[found]]
            pending = pending[~found]
            indices, found = _search_sorted(level.contexts, suffixes[~found] >> 8)
            bits[pending[found]] += level.escape_bits[indices[found]]
        bits[pending] += 8
        return bits


@dataclass(frozen=True)
class LanguageModel:
    order: int
    trees: dict[str, ContextTree]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Return a matrix of code lengths in bits, with one row per text and one column per language."""
        bits = np.zeros((len(texts), len(self.trees)))
        for window in _ngram_windows(texts, self.order):
            gram_indices, unique_grams = pd.factorize(window.values, size_hint=1 << 16)
            for lang_index, tree in enumerate(self.trees.values()):
                gram_bits = np.where(
                    _is_padding(unique_grams), 0, tree.code_lengths(unique_grams)
                )
                bits[:, lang_index] += RaggedArray(
                    gram_bits.take(gram_indices), window.offsets
                ).sums()
        return bits


def fit_languages(
    docs: DataFrame, order: int = 3, max_documents: int = 5000
) -> LanguageModel:
    """Fit a tree per ``lang``, with contexts of up to ``order`` bytes, on at most ``max_documents`` full texts each.

    Documents are sampled by a hash of their id. Rows with a null id, language or text are ignored, and rows are
    deduplicated by id. Raises ``ValueError`` instead of pruning if the trees exceed ``MAX_GRAMS`` leaves in total.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"contexts hold 0 to {MAX_ORDER} bytes")
    labelled = docs.select("doc_id", "lang", "text").where(
        "doc_id IS NOT NULL AND lang IS NOT NULL"
    )
    sampled_keys = bounded_sample(labelled.drop("text"), max_documents, per="lang")
    train_df = dedupe_by_doc_id(
        labelled.join(broadcast_if_small(sampled_keys), ["doc_id", "lang"])
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in batch["lang"].unique():
                for window in _ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    grams, counts = pc.value_counts(
                        window.values[~_is_padding(window.values)]
                    ).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(grams)),
                            "gram": grams,
                            "count": counts,
                        }
                    )

    partial_counts = train_df.mapInArrow(
        count_ngrams, "lang string, gram long, count long"
    )
    totals, metrics = stage_with_counts(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count")),
        grams="true",
    )
    if metrics["grams"] > MAX_GRAMS:
        raise ValueError(
            f"{metrics['grams']} grams are too many to broadcast; lower order or max_documents"
        )
    by_language = totals.toArrow().to_pandas().groupby("lang")
    trees = {
        lang: ContextTree.grow(group["gram"].values, group["count"].values, order)
        for lang, group in by_language
    }
    return LanguageModel(order, trees)


def identify_language(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    language: str = "lang_pred",
    score: str = "score",
) -> DataFrame:
    """Add each full text's predicted ``language`` and, as ``score``, its probability among the trained languages.

    A text that no tree encodes in under eight bits per byte, such as one in an unseen script, is treated as out of
    distribution: it gets the closest language and a score of 0.

    A null text, a text without letters, or an empty model gives ``und`` and 0. Ties resolve to the first language by
    name. There is one output row per input row, including duplicates. Existing columns are preserved, except that
    those named like the two output columns are replaced. No shuffle is required.
    """
    if not model.trees:
        return docs.withColumns({language: lit(UNDETERMINED), score: lit(0.0)})
    get_model = share(docs.sparkSession, model)

    def predict(blocks: Iterator[pa.Array]) -> Iterator[Sequence]:
        local_model = get_model()
        labels = pa.array([*local_model.trees, UNDETERMINED])
        for texts in blocks:
            bits = local_model.code_lengths(texts)
            has_letter = (
                pc.match_substring_regex(texts, r"\pL").fill_null(False).to_numpy(False)
            )
            min_bits = bits.min(axis=1)
            is_compressible = (
                min_bits < 8.0 * pc.binary_length(texts).fill_null(0).to_numpy()
            )
            probability = is_compressible / np.exp2(min_bits[:, None] - bits).sum(
                axis=1
            )
            yield labels.take(
                np.where(has_letter, bits.argmin(axis=1), len(local_model.trees))
            ), probability * has_letter

    return with_arrow_columns(
        docs, col(text), predict, f"`{language}` string, `{score}` double", _BLOCK_BYTES
    )


def _ngram_windows(texts: pa.Array, order: int) -> Iterator[RaggedArray]:
    """Yield the n-gram ending at each byte, grouped by text, in windows of bounded size regardless of text length."""
    data, offsets = to_byte_arrays(
        pc.binary_join_element_wise(_PADDING * order, texts.cast(pa.binary()), b"")
    )
    sliding_view = np.ndarray(
        len(data), ">i8", bytes(7) + data.tobytes() + bytes(1), strides=1
    )
    for start in range(0, len(data), _WINDOW_BYTES):
        grams = sliding_view[start : start + _WINDOW_BYTES] & _low_byte_mask(order + 1)
        yield RaggedArray(grams, np.clip(offsets - start, 0, len(grams)))


def _low_byte_mask(count: int) -> int:
    return (1 << 8 * count) - 1


def _is_padding(grams: np.ndarray) -> np.ndarray:
    return grams & 0xFF == _PADDING[0]


def _search_sorted(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    indices = np.minimum(np.searchsorted(keys, wanted), len(keys) - 1)
    return indices, keys[indices] == wanted
