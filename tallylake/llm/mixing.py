"""Mix sources to target weights in fixed-length blocks of words, using only DataFrame operations.

1. Each source's documents are randomly ordered, concatenated and split into blocks.
2. Each output shard gets a multinomial count of blocks from each source. Sampling is conditioned on the per-source
   totals, so shards vary like independent draws while the overall mixture meets its target word counts exactly.
3. A source's n-th slot is mapped to a block by a pseudorandom permutation that changes every epoch.
4. Slots are joined to blocks by index.

No step collects a source's documents, or the list of sources, into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    get,
    lit,
    regexp_count,
    regexp_extract_all,
    try_divide,
    xxhash64,
)

from tallylake.functions.sql import Sql, with_columns, named_columns, total
from tallylake.llm.frames import dedupe_by_doc_id, running_totals
from tallylake.operators.skew import lookup_join, shuffle_partitions
from tallylake.storage import stage

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_PERMUTATION_STEPS = 24
_DRAWS_PER_ROW = 4096
# Null-safe join key, so that documents with a null source are treated as a separate source.
_SOURCE_KEY = "coalesce('=' || source, '')"


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings. The output has ``share`` times the corpus's words, each used at most ``max_epochs`` times."""

    share: float = 1.0
    max_epochs: int = 3
    block_words: int = 1024
    shard_blocks: int = 1024
    seed: int = 0


@dataclass(frozen=True)
class Mixture:
    """A sampled mixture of sources.

    ``documents`` has ``doc_id``, ``source``, ``size``, ``source_size`` and ``target``. ``spans`` describes the block in
    each ``shard`` and ``slot``: a row puts ``length`` words of ``doc_id``, beginning at word ``start``, at word offset
    ``place`` in the block.
    """

    documents: DataFrame
    spans: DataFrame

    def usage(self) -> DataFrame:
        """Return ``documents`` with a ``taken`` column counting the words sampled from each, including repeats."""
        word_counts = self.spans.groupBy("doc_id").agg(
            *named_columns(taken="sum(length)")
        )
        return self.documents.join(word_counts, "doc_id", "left").fillna({"taken": 0})

    def blocks(self, docs: DataFrame) -> DataFrame:
        """Return the ``words`` of each ``shard`` and ``slot``. A source's last block and last draw may be partial."""
        spans_by_doc = self.spans.groupBy("doc_id").agg(
            *named_columns(spans="collect_list(struct(*))")
        )
        texts = spans_by_doc.join(dedupe_by_doc_id(docs, "doc_id", "text"), "doc_id")
        tokenized = texts.select(
            "spans", regexp_extract_all("text", lit(WORD_PATTERN), 0).alias("words")
        )
        span_words = tokenized.selectExpr("inline(spans)", "words").selectExpr(
            "shard",
            "slot",
            "source",
            "struct(place, slice(words, int(start) + 1, int(length)) AS words) AS piece",
        )
        ordered_words = "flatten(sort_array(collect_list(piece)).words)"
        return span_words.groupBy("shard", "slot", "source").agg(
            *named_columns(words=ordered_words)
        )

    def whole_documents(self, docs: DataFrame) -> DataFrame:
        """Return the mixture as unsplit documents, with one row for each time a document's middle word is sampled."""
        sampled_ids = self.spans.filter(
            "size DIV 2 BETWEEN start AND start + length - 1"
        ).select("doc_id")
        return (
            dedupe_by_doc_id(docs)
            .alias("docs")
            .join(sampled_ids, "doc_id")
            .select("docs.*")
        )


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each document's ``doc_id``, ``source`` and ``size`` in words, in a single pass over the texts.

    A null text has size 0. Rows with a null id are dropped, rows are deduplicated by id, and other columns are
    ignored.
    """
    word_count = coalesce(regexp_count("text", lit(WORD_PATTERN)), lit(0)).cast("long")
    return stage(dedupe_by_doc_id(docs, "doc_id", "source", word_count.alias("size")))


def cyclic_weights(sizes: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` by repeating ``cycle`` over the sources in code-point order, nulls last."""
    ranked = running_totals(
        sizes.select("source").distinct(), [asc_nulls_last("source")], rank="1"
    )
    return ranked.select(
        "source",
        get(lit(list(cycle)), (col("rank") % len(cycle)).cast("int")).alias("weight"),
    )


def mix_sources(
    sizes: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> Mixture:
    """Sample a mixture, given the output of ``compute_document_sizes`` and one ``weight`` per ``source``.

    A null source is treated like any other. Sources without a positive weight, or without words, contribute nothing.
    Each source contributes its target word count, rounded. The result depends only on the rows and the seed, not on
    row order or partitioning. Empty input gives an empty mixture.
    """
    sizes = with_columns(sizes, key=_SOURCE_KEY)
    sources = _compute_source_targets(
        sizes, with_columns(weights, key=_SOURCE_KEY), config
    )
    offsets = running_totals(
        sizes, ["key", xxhash64("doc_id", lit(config.seed)), "doc_id"], offset="size"
    )
    source_stats = sources.select("key", "source_size", "source_offset", "target")
    documents = stage(
        with_columns(
            lookup_join(offsets, source_stats, ["key"], "inner", ["doc_id"]),
            offset="offset - source_offset",
        )
    )

    slots = _assign_blocks_to_slots(
        _draw_shard_counts(sources, config), sources, config
    )
    spans = slots.join(
        _pack_blocks(documents, config.block_words), ["key", "block"]
    ).filter("place < room")
    spans = with_columns(spans, length="least(length, room - place)")
    return Mixture(
        documents.select("doc_id", "source", "size", "source_size", "target"),
        spans.select(
            "shard",
            "slot",
            "place",
            "source",
            "epoch",
            "doc_id",
            "size",
            "start",
            "length",
        ),
    )


def permute_index(index: Sql, size: Sql, seed: Sql) -> Sql:
    """Return SQL for a pseudorandom permutation of [0, ``size``): the Hoang-Morris-Rogaway swap-or-not shuffle."""
    partner = f"pmod((xxhash64({seed}, step) >>> 1) - x, {size})"
    swap = f"if(xxhash64({seed}, step, greatest(x, {partner})) < 0, {partner}, x)"
    return f"aggregate(sequence(1, {_PERMUTATION_STEPS}), bigint({index}), (x, step) -> {swap})"


def _compute_source_targets(
    sizes: DataFrame, weights: DataFrame, config: MixConfig
) -> DataFrame:
    """Allocate the word budget by weight, redistributing any excess over a source's cap to the others (water-filling).

    Sources reach their caps in order of cap-to-weight ratio. Assuming that a prefix of that order is capped gives a
    candidate number of words per unit of weight, and the true value is the maximum over all prefixes.
    """
    deduped_weights = weights.groupBy("key").agg(*named_columns(weight="max(weight)"))
    weighted = (
        sizes.groupBy("key")
        .agg(*named_columns(source_size="sum(size)"))
        .join(deduped_weights, "key", "left")
    )
    weighted = with_columns(
        weighted,
        weight="greatest(double(weight), 0D)",
        most=f"source_size * {config.max_epochs}",
    )
    order_by = [try_divide("most", "weight"), "key"]
    cumulative = running_totals(
        weighted, order_by, full="if(weight > 0, most, 0)", spent="weight"
    )
    total_words, total_weight = cumulative.selectExpr(
        total("source_size"), total("weight")
    ).first()
    candidate_rate = f"({total_words * config.share}D - full) / greatest({total_weight}D - spent, weight)"
    words_per_weight = (
        cumulative.filter("weight > 0")
        .selectExpr(f"coalesce(max({candidate_rate}), 0D)")
        .first()[0]
    )

    sources = cumulative.selectExpr(
        "key",
        "source_size",
        f"least(double(most), weight * {words_per_weight}D) AS target",
    )
    sources = with_columns(
        sources,
        wanted="bigint(round(target))",
        blocks=_num_blocks("source_size", config),
    )
    partial_epoch_blocks = _num_blocks("wanted % source_size", config)
    sources = with_columns(
        sources,
        draws=f"if(wanted = 0, 0, wanted DIV source_size * blocks + {partial_epoch_blocks})",
    )
    return stage(
        running_totals(
            sources, ["key"], source_offset="source_size", first_ticket="draws"
        )
    )


def _num_blocks(words: Sql, config: MixConfig) -> Sql:
    return f"({words} + {config.block_words - 1}) DIV {config.block_words}"


def _pack_blocks(documents: DataFrame, block_words: int) -> DataFrame:
    """Split documents into spans, with one row for each block that a document overlaps."""
    block_indices = f"explode(sequence(offset DIV {block_words}, (offset + size - 1) DIV {block_words}))"
    spans = with_columns(documents.filter("size > 0"), block=block_indices)
    relative_offset = f"offset - block * {block_words}"
    spans = with_columns(
        spans,
        start=f"-least({relative_offset}, 0)",
        place=f"greatest({relative_offset}, 0)",
    )
    spans = with_columns(spans, length=f"least(size - start, {block_words} - place)")
    return spans.select(
        "key", "block", "place", "source", "doc_id", "size", "start", "length"
    )


def _draw_shard_counts(sources: DataFrame, config: MixConfig) -> DataFrame:
    """Return the block ``count`` per source and shard, by randomly permuting each draw's global index (``ticket``)."""
    total_draws = sources.selectExpr(total("draws")).first()[0]
    draw_ranges = sources.filter("draws > 0").selectExpr(
        "key",
        f"explode(sequence(first_ticket, first_ticket + draws - 1, {_DRAWS_PER_ROW})) AS low",
        "first_ticket + draws AS end",
    )
    repartitioned = draw_ranges.repartition(shuffle_partitions(sources), "low")
    draws = with_columns(
        repartitioned,
        ticket=f"explode(sequence(low, least(low + {_DRAWS_PER_ROW}, end) - 1))",
    )
    position = permute_index("ticket", f"{max(total_draws, 1)}L", str(config.seed))
    return stage(
        with_columns(draws, shard=f"{position} DIV {config.shard_blocks}")
        .groupBy("key", "shard")
        .count()
    )


def _assign_blocks_to_slots(
    counts: DataFrame, sources: DataFrame, config: MixConfig
) -> DataFrame:
    """Assign a ``block`` to each ``shard`` and ``slot``, with its source's remaining word budget as ``room``."""
    source_stats = sources.select(
        "key", "source_size", "wanted", "blocks", "first_ticket"
    )
    offsets = lookup_join(
        running_totals(counts, ["key", "shard"], earlier="count"),
        source_stats,
        ["key"],
        "inner",
        ["shard"],
    )
    draws = with_columns(
        offsets,
        draw="explode(sequence(earlier - first_ticket, earlier - first_ticket + count - 1))",
    )
    draws = with_columns(
        draws,
        epoch="draw DIV blocks",
        turn="draw % blocks",
        full_blocks=f"source_size DIV {config.block_words}",
        slot=f"row_number() OVER (PARTITION BY shard ORDER BY xxhash64({config.seed}, key, draw), key, draw) - 1",
    )
    draws = with_columns(draws, seed=f"xxhash64({config.seed}, key, epoch)")
    # A source's only partial block comes last in each epoch, so a draw's word offset can be derived from its index.
    assignments = with_columns(
        draws,
        block=f"if(turn < full_blocks, {permute_index('turn', 'full_blocks', 'seed')}, turn)",
        room=f"wanted - epoch * source_size - turn * {config.block_words}",
    )
    return stage(assignments.select("shard", "slot", "key", "epoch", "block", "room"))
