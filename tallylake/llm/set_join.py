"""Exact Jaccard set-similarity self-join using prefix filtering (PPJoin+: Xiao, Wang, Lin and Yu, 2008).

1. Compute the document frequency of each element and sort each set by ascending frequency. Elements that occur
   only once can never match, so only their count is kept.
2. Deduplicate identical sets, keeping one representative.
3. Join representatives on their prefix tokens and apply the length and positional filters.
4. Apply the suffix filter to each distinct candidate pair and verify it once.

Elements are 64-bit hashes, so two different elements collide with probability 2**-64.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import posexplode

from tallylake.functions.sql import Sql, with_columns, named_columns, total
from tallylake.llm.arrays import (
    RaggedArray,
    binary_array,
    block_slices,
    lengths_to_offsets,
    run_start_mask,
)
from tallylake.llm.frames import shuffles_released
from tallylake.llm.parcels import MESSAGE_DDL, RecordCodec, assign_shards
from tallylake.operators.graph import connected_components
from tallylake.operators.skew import lookup_join, salted_join, shuffle_partitions
from tallylake.storage import stage, stage_with_counts

# Returns the hashed elements of each text. They may be unsorted and contain duplicates.
ElementFinder = Callable[[pa.Array], RaggedArray]

_BLOCK_BYTES = 4 << 20
_TEXT_BYTES_PER_SHARD = 6 << 20
_ENTRIES_PER_LANE = 4096
_SUFFIX_FILTER_DEPTH = 2
# A token packs an element's serial number into the low bits and its quantized log frequency into the high bits.
_SERIAL_BITS = 49
_STEPS_PER_DOUBLING = 256

# Each block of documents emits one record per distinct element. The owner id is the index of the row containing the
# element or, if several rows do, a group id above the row indices that the block maps back to those rows.
_COUNT_CODEC = RecordCodec(
    kind=0, fields=3, ascending=True
)  # element, row count - 1, owner id
_TOKEN_CODEC = RecordCodec(kind=1, fields=2)  # owner id, token
_GROUP_CODEC = RecordCodec(kind=2, fields=2, ascending=True)  # owner id, row
_ROW_CODEC = RecordCodec(kind=3, fields=2, ascending=True)  # doc_id, set size


@dataclass(frozen=True)
class SetJoin:
    """Sets prepared for a similarity join. Two sets match if 100 * intersection >= ``percent`` * union.

    ``members`` holds each document's ``doc_id``, set ``size`` and ``representative``, the smallest id with an
    identical non-empty set. ``sets`` holds the representatives with enough shared elements to possibly match.
    """

    members: DataFrame
    sets: DataFrame
    percent: int

    def links(self) -> DataFrame:
        """Return every matching pair of representatives ``a`` < ``b`` with its ``similarity``.

        A cluster of m near-duplicates produces about m * m / 2 pairs. ``components`` avoids computing them all.
        """
        postings = stage(self._postings(with_columns(self.sets, component="node")))
        return self._verify(self._pairs_across_components(postings)).filter(
            "similarity IS NOT NULL"
        )

    def components(self) -> DataFrame:
        """Return each document's ``doc_id``, ``size`` and ``component_id`` (the smallest id in its component).

        The first pass compares each set only with the pivot (most central set) of each of its prefix tokens, which
        connects a cluster of near-duplicates in linear time. The second pass verifies all candidate pairs that still
        span different components, so no edge that affects the result is missed.
        """
        with shuffles_released(self.sets.sparkSession):
            duplicate_edges = self.members.selectExpr(
                "representative AS a", "doc_id AS b"
            )
            scored_pairs = stage(
                self._verify(self._pairs_with_pivots(stage(self._postings(self.sets))))
            )
            labels = stage(
                connected_components(
                    duplicate_edges.union(scored_pairs.dropna().select("a", "b"))
                )
            )

            labelled_sets = with_columns(
                self.sets.join(labels, "node", "left"),
                component="coalesce(component, node)",
            )
            candidates = self._pairs_across_components(
                stage(self._postings(labelled_sets))
            )
            new_edges = (
                self._verify(candidates.join(scored_pairs, ["a", "b"], "left_anti"))
                .dropna()
                .select("a", "b")
            )
            new_edges, counts = stage_with_counts(new_edges, links="true")
            if counts["links"]:
                labels = connected_components(
                    new_edges.union(labels.select("node", "component"))
                )
        labelled_docs = self.members.join(
            labels.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        return labelled_docs.selectExpr(
            "doc_id", "size", "coalesce(component, doc_id) AS component_id"
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Explode each prefix into one row per ``token``. ``left`` counts the elements from that token onwards."""
        exploded = sets.select("*", posexplode("prefix").alias("place", "token"))
        return with_columns(exploded, left="shared - place").drop(
            "prefix", "tokens", "shared", "place"
        )

    def _pairs_with_pivots(self, postings: DataFrame) -> DataFrame:
        pivot_sql = "min(struct(-left / size, node AS other, size AS other_size, left AS other_left))"
        pivots = (
            postings.groupBy("token")
            .agg(*named_columns(pivot=pivot_sql, holders="count(*)"))
            .filter("holders > 1")
        )
        pivots = pivots.select(
            "token", "pivot.other", "pivot.other_size", "pivot.other_left"
        )
        return self._filtered(
            salted_join(postings, pivots, ["token"], "inner", ["node"])
        )

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Return candidate pairs that span different components. Pairs within a component are never generated.

        The smaller set of a matching pair must contain the token in a shorter prefix, so only that prefix is indexed.
        The index is partitioned by set length, so a set's smaller matches are in the same or the previous partition.
        """
        postings = with_columns(
            postings,
            length_partition=f"floor(log({_partition_growth(self.percent)}D, size))",
        )
        index = postings.filter(
            f"left * {100 + self.percent} >= size * {2 * self.percent}"
        ).selectExpr(
            "token",
            "node AS other",
            *(
                f"{name} AS other_{name}"
                for name in ("size", "left", "component", "length_partition")
            ),
        )
        join_keys = ["token", "other_component", "other_length_partition"]
        bounds = named_columns(
            other_size="min(other_size)", other_left="max(other_left)"
        )
        list_stats = stage(
            index.groupBy(*join_keys).agg(
                *bounds, *named_columns(lanes=f"ceil(count(*) / {_ENTRIES_PER_LANE})")
            )
        )

        # Join on posting list statistics first, to prune lists whose best-case entry would fail the filters.
        probes = salted_join(postings, list_stats, ["token"], "inner", ["node"]).filter(
            self._may_link()
        )
        probes = probes.filter(
            "component != other_component AND length_partition - other_length_partition IN (0, 1)"
        )
        probes = probes.select(
            *join_keys,
            "node",
            "size",
            "left",
            *named_columns(lane="explode(sequence(0, lanes - 1))"),
        )
        skewed_lists = list_stats.filter("lanes > 1").select(*join_keys, "lanes")
        index = lookup_join(index, skewed_lists, join_keys, spread_by=["other"])
        index = with_columns(index, lane="pmod(xxhash64(other), coalesce(lanes, 1))")
        return self._filtered(
            probes.join(index, [*join_keys, "lane"]).filter("other_size <= size")
        )

    def _may_link(self) -> Sql:
        """Build the positional filter: both sets must have enough elements remaining from the token onwards."""
        return f"least(left, other_left) * {100 + self.percent} >= {self.percent} * (size + other_size)"

    def _filtered(self, token_matches: DataFrame) -> DataFrame:
        length_filter = f"100 * least(size, other_size) >= {self.percent} * greatest(size, other_size)"
        candidates = token_matches.filter(
            f"node != other AND {length_filter} AND {self._may_link()}"
        )
        return candidates.selectExpr(
            "least(node, other) AS a", "greatest(node, other) AS b"
        ).distinct()

    def _verify(self, pairs: DataFrame) -> DataFrame:
        """Add ``similarity`` to each candidate pair. It is null for pairs below the threshold."""
        pairs, counts = stage_with_counts(pairs, pairs="true")
        if not counts["pairs"]:
            return with_columns(pairs, similarity="double(NULL)")
        percent, joined = self.percent, pairs
        for side, other in ("ab", "ba"):
            # One set may appear in a large share of the pairs, so salt the join key and replicate the set per salt.
            salt = {"lane": f"pmod(xxhash64({other}), {shuffle_partitions(pairs)})"}
            sets = self.sets.selectExpr(
                f"node AS {side}", f"size AS {side}_size", f"tokens AS {side}_tokens"
            )
            replicated_sets = (
                with_columns(pairs, **salt)
                .select(side, "lane")
                .distinct()
                .join(sets, side)
            )
            joined = with_columns(joined, **salt).join(replicated_sets, [side, "lane"])

        def score_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                sides = (
                    (
                        np.frombuffer(row.as_buffer(), np.int64)
                        for row in batch[f"{side}_tokens"]
                    )
                    for side in "ab"
                )
                scores = [
                    similarity(x, y, size_sum, percent)
                    for x, y, size_sum in zip(*sides, batch["sizes"].to_pylist())
                ]
                yield batch.select(["a", "b"]).append_column(
                    "similarity", pa.array(scores, pa.float64())
                )

        pair_tokens = joined.selectExpr(
            "a", "b", "a_size + b_size AS sizes", "a_tokens", "b_tokens"
        )
        return pair_tokens.mapInArrow(score_pairs, "a long, b long, similarity double")


def length_partition(size: int, percent: int) -> int:
    """Return the partition for a set size. Sets that are ``percent`` similar are in the same or adjacent partitions."""
    return math.floor(math.log(size, _partition_growth(percent)))


def _partition_growth(percent: int) -> float:
    """Return the maximum size ratio of two matching sets, plus a margin so that rounding cannot separate them."""
    return 100 / (percent - 0.5)


def similarity(
    x: np.ndarray, y: np.ndarray, size_sum: int, percent: int
) -> float | None:
    """Compute the Jaccard similarity of two sets, returning None as soon as it cannot reach ``percent``.

    ``x`` and ``y`` are the sorted elements and may omit any that cannot match. ``size_sum`` is the sum of both set sizes.
    """
    min_overlap = max(1, -(-percent * size_sum // (100 + percent)))
    if min(len(x), len(y)) < min_overlap:
        return None
    prefix_end = min(x[-min_overlap], y[-min_overlap])
    x_split = x.searchsorted(prefix_end, "right")
    y_split = y.searchsorted(prefix_end, "right")
    overlap = _intersection_size(x[:x_split], y[:y_split])
    x, y = x[x_split:], y[y_split:]
    if len(x) + len(y) - _suffix_filter_bound(x, y, _SUFFIX_FILTER_DEPTH) < 2 * (
        min_overlap - overlap
    ):
        return None
    overlap += _intersection_size(x, y)
    return overlap / (size_sum - overlap) if overlap >= min_overlap else None


def _intersection_size(x: np.ndarray, y: np.ndarray) -> int:
    return (
        int(np.count_nonzero(x.take(x.searchsorted(y), mode="clip") == y))
        if len(x)
        else 0
    )


def _suffix_filter_bound(x: np.ndarray, y: np.ndarray, depth: int) -> int:
    """Return a lower bound on the size of the symmetric difference by recursively splitting both sets at y's median."""
    if not (depth and len(x) and len(y)):
        return abs(len(x) - len(y))
    mid = len(y) // 2
    split = int(x.searchsorted(y[mid]))
    matched = int(split < len(x) and x[split] == y[mid])
    left = (x[:split], y[:mid])
    right = (x[split + matched :], y[mid + 1 :])
    return (
        1
        - matched
        + _suffix_filter_bound(*left, depth - 1)
        + _suffix_filter_bound(*right, depth - 1)
    )


def prepare_join(
    docs: DataFrame, extract_elements: ElementFinder, percent: int
) -> SetJoin:
    """Build each document's set once from ``doc_id`` and ``text``, sorted by ascending frequency. Null ids are dropped.

    Element counts are pre-aggregated per block of documents and the global frequencies are shuffled back to that
    block, so an element that appears in every document costs only one record per block.
    """
    if not 1 <= percent <= 100:
        raise ValueError("the threshold is a percentage from 1 to 100")
    texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").filter(
        "doc_id IS NOT NULL"
    )
    text_bytes = texts.selectExpr(total("octet_length(text)")).first()[0]
    shards = max(
        shuffle_partitions(docs), math.ceil(text_bytes / _TEXT_BYTES_PER_SHARD)
    )

    def count_elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = (
            batch[row_slice]
            for batch in batches
            for row_slice in block_slices(batch["text"], _BLOCK_BYTES)
        )
        for block_id, block in enumerate(blocks, TaskContext.get().partitionId() << 32):
            yield from _count_block_elements(
                block["doc_id"].to_numpy(),
                extract_elements(block["text"]),
                ~block_id,
                shards,
            )

    def rank_shard(messages: pa.Table) -> pa.Table:
        shard = messages["shard"][0].as_py()
        return (
            messages if shard < 0 else pa.table(_rank_elements(messages, shard, shards))
        )

    def assemble_sets(messages: pa.Table) -> pa.Table:
        return _assemble_block(messages, percent)

    # Sort so that block boundaries are deterministic across task retries.
    count_messages = texts.sortWithinPartitions("doc_id", "text").mapInArrow(
        count_elements, MESSAGE_DDL
    )
    token_messages = count_messages.groupBy("shard").applyInArrow(
        rank_shard, MESSAGE_DDL
    )
    schema = "doc_id long, size long, shared long, digest binary, prefix array<long>, tokens binary"
    with shuffles_released(docs.sparkSession):
        ranked = stage(
            token_messages.groupBy("shard").applyInArrow(assemble_sets, schema)
        )
        dedup_candidates = ranked.select("doc_id", "size", "digest").filter(
            "digest IS NOT NULL"
        )
        min_ids = dedup_candidates.groupBy("digest").agg(
            *named_columns(representative="min(doc_id)")
        )
        singletons = ranked.filter("digest IS NULL").selectExpr(
            "doc_id", "size", "digest", "doc_id AS representative"
        )
        members = stage(
            salted_join(
                dedup_candidates, min_ids, ["digest"], "inner", ["doc_id"]
            ).unionByName(singletons)
        )
        duplicates = members.filter("doc_id != representative").select(
            "doc_id", "digest"
        )
        sets = ranked.filter("size(prefix) > 0").join(
            duplicates, ["doc_id", "digest"], "left_anti"
        )
        sets = stage(
            sets.dropDuplicates(["doc_id", "digest"])
            .drop("digest")
            .withColumnRenamed("doc_id", "node")
        )
    return SetJoin(members.drop("digest"), sets, percent)


def _count_block_elements(
    doc_ids: np.ndarray, sets: RaggedArray, block_key: int, shards: int
) -> Iterator[pa.RecordBatch]:
    order = np.argsort(sets.values, kind="stable")
    elements = sets.values[order]
    rows = sets.rows[order]
    is_distinct = run_start_mask(elements, rows)
    elements = elements[is_distinct]
    rows = rows[is_distinct]
    starts = np.flatnonzero(run_start_mask(elements))
    counts = np.diff(starts, append=len(elements))
    is_group = counts > 1
    owner_ids = np.where(is_group, len(doc_ids) + np.cumsum(is_group), rows[starts])
    yield _COUNT_CODEC.pack(
        assign_shards(elements[starts], shards),
        [elements[starts], counts - 1, owner_ids],
        block_key,
    )
    yield _GROUP_CODEC.pack(
        block_key,
        [
            np.repeat(owner_ids[is_group], counts[is_group]),
            rows[np.repeat(is_group, counts)],
        ],
    )
    yield _ROW_CODEC.pack(
        block_key, [doc_ids, np.bincount(rows, minlength=len(doc_ids))]
    )


def _rank_elements(messages: pa.Table, shard: int, shards: int) -> pa.RecordBatch:
    """Assign a token to each element that occurs in multiple documents, and route it back to the source blocks."""
    elements, extra_counts, owner_ids = _COUNT_CODEC.unpack(messages)
    order = np.argsort(elements, kind="stable")
    element_ids = np.empty_like(order)
    element_ids[order] = np.cumsum(run_start_mask(elements[order])) - 1
    frequency = np.bincount(element_ids, extra_counts + 1.0)
    serials = (np.cumsum(frequency > 1) - 1) * shards + shard
    tokens = (np.log2(frequency) * _STEPS_PER_DOUBLING).astype(
        np.int64
    ) << _SERIAL_BITS | serials
    is_shared = frequency[element_ids] > 1
    return _TOKEN_CODEC.pack(
        _COUNT_CODEC.senders(messages)[is_shared],
        [owner_ids[is_shared], tokens[element_ids[is_shared]]],
    )


def _assemble_block(messages: pa.Table, percent: int) -> pa.Table:
    (doc_ids, sizes), (owner_ids, tokens), (group_ids, group_rows) = (
        codec.unpack(messages).view(np.int64)
        for codec in (_ROW_CODEC, _TOKEN_CODEC, _GROUP_CODEC)
    )
    token_by_owner = np.zeros(owner_ids.max(initial=0) + 1, np.int64)
    token_by_owner[owner_ids] = tokens
    is_row = owner_ids < len(doc_ids)
    rows = np.append(owner_ids[is_row], group_rows)
    tokens = np.append(tokens[is_row], token_by_owner[group_ids])

    # Elements unique to a set sort first, so they count towards its prefix length.
    shared_counts = np.bincount(rows, minlength=len(doc_ids))
    prefix_lengths = np.clip(
        shared_counts + (-percent * sizes) // 100 + 1, 0, shared_counts
    )
    can_match = prefix_lengths[rows] > 0
    rows, tokens = rows[can_match], tokens[can_match]
    sets = RaggedArray(
        tokens[np.lexsort((tokens, rows))],
        lengths_to_offsets(shared_counts * (prefix_lengths > 0)),
    )
    in_prefix = np.arange(len(tokens)) < np.repeat(
        sets.offsets[:-1] + prefix_lengths, sets.lengths
    )
    prefixes = pa.ListArray.from_arrays(
        lengths_to_offsets(prefix_lengths), sets.values[in_prefix]
    )
    packed = binary_array(sets)
    dedup_mask = (shared_counts == sizes) & (sizes > 0)
    digests = [
        xxhash.xxh3_128_digest(row.as_buffer()) if needs_digest else None
        for row, needs_digest in zip(packed, dedup_mask)
    ]
    columns = (
        doc_ids,
        sizes,
        shared_counts,
        pa.array(digests, pa.binary()),
        prefixes,
        packed,
    )
    return pa.table(
        list(columns), ["doc_id", "size", "shared", "digest", "prefix", "tokens"]
    )
