"""Per-task operations on a batch of texts or a shard of an n-gram table, orchestrated by ``katz``.

N-grams are partitioned by context, so per-context aggregation is local to a shard. The few skewed contexts that would
overload a shard are *heavy*: their n-grams are spread over all shards, and their partial sums are merged and broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tallylake.llm.arrays import (
    HashIndex,
    RaggedArray,
    find_words,
    lengths_to_offsets,
    run_start_mask,
)
from tallylake.llm.parcels import RecordCodec, assign_shards

# Counts above this are considered reliable and are not discounted.
MAX_DISCOUNTED_COUNT = 5
_START = np.uint64(2**64 - 1)
_END = np.uint64(2**64 - 2)

# Partial sums as (key, double) records. The key is a document id, a heavy context index or, for "types", a count.
PARTIAL_SUM_CODECS = {
    name: RecordCodec(kind, 2, ascending=True)
    for kind, name in enumerate(
        (
            "types",
            "total",
            "discounted",
            "kept",
            "covered",
            "tokens",
            "known",
            "base",
            "score",
        )
    )
}
RESPONSE_CODEC = RecordCodec(20, 2)  # n-gram count, context denominator
WEIGHT_CODEC = RecordCodec(21, 1)  # log10 backoff weight of a context
SUCCESSOR_CODEC = RecordCodec(22, 2)  # last word of an n-gram, n-gram count minus one
WORD_REQUEST_CODEC = RecordCodec(200, 2, ascending=True)  # document id, word


def context_codec(length: int) -> RecordCodec:
    """Return the codec for a context's words and its number of ``SUCCESSOR_CODEC`` records minus one."""
    return RecordCodec(50 + length, length)


def count_codec(length: int) -> RecordCodec:
    """Return the codec for an n-gram's words and its count minus one."""
    return RecordCodec(100 + length, length + 1)


def request_codec(length: int) -> RecordCodec:
    """Return the codec for a lookup request: a document id and the words of one of its n-grams."""
    return RecordCodec(WORD_REQUEST_CODEC.kind + length, 1 + length, ascending=True)


class NGrams(NamedTuple):
    """Columnar n-grams: one array of codes per word position, plus context hashes and full n-gram hashes."""

    words: Sequence[np.ndarray]
    contexts: np.ndarray
    keys: np.ndarray

    @classmethod
    def of(cls, words: Sequence[np.ndarray]) -> NGrams:
        contexts = _hash_ngrams(words[:-1], len(words[0]))
        return cls(words, contexts, _extend_hashes(contexts, words[-1]))

    def take(self, indices: np.ndarray) -> NGrams:
        return NGrams(
            [column.take(indices) for column in self.words],
            self.contexts.take(indices),
            self.keys.take(indices),
        )

    def distinct(self) -> tuple[NGrams, np.ndarray]:
        """Return the deduplicated n-grams and the inverse indices that map each input row to them."""
        representatives = HashIndex(self.keys).examples
        is_representative = representatives == np.arange(len(representatives))
        return self.take(np.flatnonzero(is_representative)), (
            np.cumsum(is_representative) - 1
        ).take(representatives)


def _extend_hashes(hashes: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Extend each sequence hash by one word. One multiplication is enough because words are ranks or hashes."""
    mixed = hashes + words
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    mixed ^= mixed >> 29
    return mixed


def _hash_ngrams(words: Sequence[np.ndarray], num_rows: int) -> np.ndarray:
    return reduce(_extend_hashes, words, np.ones(num_rows, np.uint64))


@dataclass(frozen=True)
class ShardLayout:
    """Encoding and partitioning scheme for n-grams. It affects data size and shard balance, never results.

    A word in ``vocabulary`` is encoded as its index, which takes fewer bytes than the hash used for any other word.
    ``heavy[n]`` holds the heavy contexts of the n-grams of length n.
    """

    shards: int
    vocabulary: HashIndex
    heavy: Mapping[int, HashIndex]

    def encode(self, hashes: np.ndarray) -> np.ndarray:
        indices = self.vocabulary.find(hashes)
        return np.where(indices < 0, hashes, indices.view(np.uint64))

    def homes(self, ngrams: NGrams) -> np.ndarray:
        is_heavy = self.heavy[len(ngrams.words)].find(ngrams.contexts) >= 0
        return assign_shards(
            np.where(is_heavy, ngrams.keys, ngrams.contexts), self.shards
        )

    def grams(self, texts: pa.Array) -> tuple[NGrams, np.ndarray]:
        """Return the highest-order n-gram ending at each token, and the token count of each text."""
        order = len(self.heavy)
        stream, positions = token_stream(texts, order)
        codes = self.encode(stream)
        return (
            NGrams.of(
                [codes[positions.values - lag] for lag in reversed(range(order))]
            ),
            positions.lengths,
        )


class LevelStats(NamedTuple):
    """Statistics shared by all shards of one n-gram length: ``discounts`` by count, and values for heavy contexts."""

    discounts: np.ndarray
    denominators: np.ndarray
    backoffs: np.ndarray

    def discounted(self, counts: np.ndarray) -> np.ndarray:
        return counts * self.discounts[np.minimum(counts, MAX_DISCOUNTED_COUNT + 1)]


def token_stream(texts: pa.Array, order: int) -> tuple[np.ndarray, RaggedArray]:
    """Return word hashes padded with start and end markers per text, and the positions of words and end markers."""
    words = find_words(texts).hashes
    tokens = RaggedArray(
        np.arange(len(words.values) + len(texts)), lengths_to_offsets(words.lengths + 1)
    )
    positions = tokens.values + (tokens.rows + 1) * (order - 1)
    stream = np.full(len(positions) + len(texts) * (order - 1), _START)
    stream[positions] = np.insert(words.values, words.offsets[1:], _END)
    return stream, RaggedArray(positions, tokens.offsets)


def good_turing_discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Compute the Katz discount for each count from the number of n-grams with each count.

    Falls back to an absolute discount of 0.5 where the estimate is undefined or outside (0, 1), as in a tiny corpus.
    """
    counts = np.arange(1, MAX_DISCOUNTED_COUNT + 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        cutoff_ratio = (
            (MAX_DISCOUNTED_COUNT + 1)
            * count_of_counts[MAX_DISCOUNTED_COUNT + 1]
            / count_of_counts[1]
        )
        estimates = (
            (counts + 1)
            * count_of_counts[counts + 1]
            / (counts * count_of_counts[counts])
            - cutoff_ratio
        ) / (1 - cutoff_ratio)
    return np.array(
        [
            1,
            *np.where((estimates > 0) & (estimates < 1), estimates, 1 - 0.5 / counts),
            1,
        ]
    )


def denominators(totals: np.ndarray, num_discounted: np.ndarray) -> np.ndarray:
    """Return each context's count, plus one if none of its n-grams is discounted, to reserve mass for unseen words."""
    return totals + (num_discounted == 0)


def backoffs(kept: np.ndarray, covered: np.ndarray) -> np.ndarray:
    """Return log10 backoff weights from seen words' mass at this order (``kept``) and one order lower (``covered``)."""
    return np.log10((1 - kept) / (1 - covered))


def sums(
    name: str, keys: np.ndarray, values: np.ndarray | None, shard: int
) -> pa.RecordBatch:
    """Pack a message with the sum of ``values`` per key, or the row count per key if ``values`` is None."""
    unique_keys, totals = sum_by_key(keys, values)
    return PARTIAL_SUM_CODECS[name].pack(shard, [unique_keys, totals.view(np.uint64)])


def sum_by_key(
    keys: np.ndarray, values: np.ndarray | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and their totals. Runs of equal keys are common, so they are pre-aggregated."""
    run_starts = np.flatnonzero(run_start_mask(keys))
    run_sums = np.add.reduceat(
        np.ones(len(keys)) if values is None else values, run_starts, dtype=float
    )
    unique_keys, inverse = np.unique(
        keys.take(run_starts), return_index=True, return_inverse=True
    )[::2]
    return unique_keys, np.bincount(inverse, run_sums, len(unique_keys)).astype(float)


class NGramShard:
    """The distinct n-grams of one length assigned to one shard, grouped by context."""

    def __init__(
        self,
        contexts: Sequence[np.ndarray],
        successors: Sequence[np.ndarray],
        layout: ShardLayout,
    ) -> None:
        *self.context_words, num_successors_minus_one = contexts
        self.words = successors[0]
        self.counts = successors[1].astype(np.int64) + 1
        self.contexts = _hash_ngrams(self.context_words, len(num_successors_minus_one))
        self.context_of = np.repeat(
            np.arange(len(self.contexts)), num_successors_minus_one.astype(np.int64) + 1
        )
        self.heavy_places = layout.heavy[len(contexts)].find(self.contexts)
        self.totals = self.per_context(self.counts)
        self.discounted = self.per_context(self.counts <= MAX_DISCOUNTED_COUNT)

    @classmethod
    def read(cls, messages: pa.Table, length: int, layout: ShardLayout) -> NGramShard:
        return cls(
            context_codec(length).unpack(messages),
            SUCCESSOR_CODEC.unpack(messages),
            layout,
        )

    def keys(self) -> np.ndarray:
        return _extend_hashes(self.contexts.take(self.context_of), self.words)

    def suffixes(self) -> NGrams:
        return NGrams.of(
            [
                *(column.take(self.context_of) for column in self.context_words[1:]),
                self.words,
            ]
        )

    def per_context(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.context_of, values, len(self.contexts))

    def heavy_sums(self, shard: int, **per_context: np.ndarray) -> list[pa.RecordBatch]:
        is_heavy = self.heavy_places >= 0
        return [
            sums(name, self.heavy_places[is_heavy], values[is_heavy], shard)
            for name, values in per_context.items()
        ]

    def probabilities(self, stats: LevelStats) -> np.ndarray:
        divisors = _override_heavy_values(
            denominators(self.totals, self.discounted),
            self.heavy_places,
            stats.denominators,
        )
        return stats.discounted(self.counts) / divisors[self.context_of]


def _override_heavy_values(
    local_values: np.ndarray, heavy_indices: np.ndarray, global_values: np.ndarray
) -> np.ndarray:
    return np.where(
        heavy_indices < 0, local_values, np.append(global_values, 0)[heavy_indices]
    )


def pack_ngram_counts(
    ngrams: NGrams, counts: np.ndarray | None, layout: ShardLayout, sender: int = 0
) -> pa.RecordBatch:
    """Pre-aggregate counts per distinct n-gram and pack them for their target shards."""
    unique_ngrams, inverse = ngrams.distinct()
    counts_minus_one = np.bincount(inverse, counts, len(unique_ngrams.keys)) - 1
    return count_codec(len(ngrams.words)).pack(
        layout.homes(unique_ngrams), [*unique_ngrams.words, counts_minus_one], sender
    )


def tally_suffixes(
    shard: int, stored: pa.Table, length: int, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Emit partial (n-1)-gram counts from one stored shard. Each also serves as a lookup request for that suffix."""
    local_shard = NGramShard.read(stored, length, layout)
    yield pack_ngram_counts(local_shard.suffixes(), local_shard.counts, layout, shard)


def merge(
    shard: int, tallies: pa.Table, length: int, layout: ShardLayout
) -> Iterator[pa.RecordBatch]:
    """Merge the partial counts for one shard and respond to the higher-order shards that sent them."""
    *words, counts_minus_one = count_codec(length).unpack(tallies)
    ngrams, inverse = NGrams.of(words).distinct()
    sort_order = np.argsort(HashIndex(ngrams.contexts).examples, kind="stable")
    ranks = np.empty_like(sort_order)
    ranks[sort_order] = np.arange(len(sort_order))
    ngrams, inverse = ngrams.take(sort_order), ranks.take(inverse)

    context_starts = np.flatnonzero(run_start_mask(ngrams.contexts))
    contexts = [
        *(column.take(context_starts) for column in ngrams.words[:-1]),
        np.diff(context_starts, append=len(sort_order)) - 1,
    ]
    successors = [ngrams.words[-1], np.bincount(inverse, counts_minus_one + 1.0) - 1]
    yield context_codec(length).pack(shard, contexts)
    yield SUCCESSOR_CODEC.pack(shard, successors)

    merged = NGramShard(contexts, successors, layout)
    yield sums(
        "types", np.minimum(merged.counts, MAX_DISCOUNTED_COUNT + 2), None, shard
    )
    yield from merged.heavy_sums(
        shard, total=merged.totals, discounted=merged.discounted
    )
    if length < len(layout.heavy):
        divisors = denominators(merged.totals, merged.discounted)[merged.context_of]
        yield RESPONSE_CODEC.pack(
            count_codec(length).senders(tallies),
            [merged.counts[inverse], divisors[inverse]],
            shard,
        )


def compute_backoff_weights(
    shard: int,
    responses: pa.Table,
    stored: pa.Table,
    length: int,
    layout: ShardLayout,
    level_stats: Mapping[int, LevelStats],
) -> Iterator[pa.RecordBatch]:
    """Compute the backoff weight of each context in a shard from the responses to its suffix lookups."""
    local_shard = NGramShard.read(stored, length, layout)
    seen_mass = local_shard.per_context(local_shard.probabilities(level_stats[length]))
    lower_order_mass = np.zeros(len(local_shard.contexts))
    if length > 1:
        suffixes, inverse = local_shard.suffixes().distinct()
        counts, divisors = response_columns = np.empty(
            (2, len(suffixes.keys)), np.int64
        )
        response_columns[:, np.argsort(layout.homes(suffixes), kind="stable")] = (
            RESPONSE_CODEC.unpack(responses.sort_by("sender"))
        )
        heavy_indices = layout.heavy[length - 1].find(suffixes.contexts)
        lower_stats = level_stats[length - 1]
        probabilities = lower_stats.discounted(counts) / _override_heavy_values(
            divisors, heavy_indices, lower_stats.denominators
        )
        lower_order_mass = local_shard.per_context(probabilities[inverse])
    yield WEIGHT_CODEC.pack(
        shard, [backoffs(seen_mass, lower_order_mass).view(np.uint64)]
    )
    yield from local_shard.heavy_sums(shard, kept=seen_mass, covered=lower_order_mass)


@dataclass(frozen=True)
class Scorer:
    """Issues and serves lookup requests. ``hot[n]`` caches results by key for n-grams too frequent to shuffle."""

    layout: ShardLayout
    levels: Mapping[int, LevelStats]
    hot: Mapping[int, tuple[HashIndex, Mapping[str, np.ndarray]]]

    def ask_about_texts(
        self, doc_ids: np.ndarray, texts: pa.Array
    ) -> Iterator[pa.RecordBatch]:
        ngrams, token_counts = self.layout.grams(texts)
        token_doc_ids = np.repeat(doc_ids, token_counts)
        arbitrary_shard = int(doc_ids[0] % self.layout.shards)
        yield sums("tokens", doc_ids, token_counts, arbitrary_shard)
        yield from self.ask(token_doc_ids, ngrams, arbitrary_shard)
        yield from self.ask(
            token_doc_ids,
            NGrams.of(ngrams.words[-1:]),
            arbitrary_shard,
            about_words=True,
        )

    def ask(
        self, doc_ids: np.ndarray, ngrams: NGrams, shard: int, about_words: bool = False
    ) -> Iterator[pa.RecordBatch]:
        """Request each n-gram's score or, if ``about_words`` is set, each word's unigram baseline statistics."""
        length, pending = len(ngrams.words), np.arange(len(doc_ids))
        if length in self.hot:
            cached_keys, cached_results = self.hot[length]
            cache_indices = cached_keys.find(ngrams.keys)
            hits, pending = np.flatnonzero(cache_indices >= 0), np.flatnonzero(
                cache_indices < 0
            )
            for name in ("known", "base") if about_words else ("score",):
                yield sums(
                    name,
                    doc_ids.take(hits),
                    cached_results[name].take(cache_indices.take(hits)),
                    shard,
                )
        codec = WORD_REQUEST_CODEC if about_words else request_codec(length)
        target_shards = self.layout.homes(ngrams)
        pending = pending.take(np.argsort(target_shards.take(pending), kind="stable"))
        yield codec.pack(
            target_shards.take(pending),
            [column.take(pending) for column in (doc_ids, *ngrams.words)],
        )

    def answer(
        self, shard: int, requests: pa.Table, stored: pa.Table, length: int
    ) -> Iterator[pa.RecordBatch]:
        """Run one backoff step: score seen n-grams by their probability and back off unseen ones to their suffixes."""
        if not len(requests):
            return
        local_shard = NGramShard.read(stored, length, self.layout)
        stats = self.levels[length]
        seen_keys = HashIndex(local_shard.keys())
        handled_kinds = [request_codec(length).kind]
        doc_ids, *words = request_codec(length).unpack(requests)
        ngrams = NGrams.of(words)
        indices = seen_keys.find(ngrams.keys)
        scores = np.append(np.log10(local_shard.probabilities(stats)), 0)[indices]

        unseen = np.flatnonzero(indices < 0)
        contexts = ngrams.contexts[unseen]
        weights = np.append(WEIGHT_CODEC.unpack(stored)[0].view(float), 0)[
            HashIndex(local_shard.contexts).find(contexts)
        ]
        scores[unseen] = _override_heavy_values(
            weights, self.layout.heavy[length].find(contexts), stats.backoffs
        )
        yield sums("score", doc_ids, scores, shard)
        if length > 1:
            yield from self.ask(
                doc_ids[unseen],
                NGrams.of([column[unseen] for column in words[1:]]),
                shard,
            )
        else:
            doc_ids, *words = WORD_REQUEST_CODEC.unpack(requests)
            counts = np.append(local_shard.counts, 0)[
                seen_keys.find(NGrams.of(words).keys)
            ]
            yield sums("known", doc_ids, counts > 0, shard)
            yield sums("base", doc_ids, np.log10(counts + 1), shard)
            handled_kinds.append(WORD_REQUEST_CODEC.kind)
        yield from requests.filter(
            ~np.isin(requests["kind"].to_numpy(), handled_kinds)
        ).to_batches()
