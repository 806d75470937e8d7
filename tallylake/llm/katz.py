"""A Katz backoff n-gram language model, trained on a full corpus and stored in tables bucketed by shard.

    P(word | context) = discounted count(context, word) / count(context)      if that n-gram was seen
                      = weight(context) * P(word | context without its first word)   otherwise

Discounts are Good-Turing estimates. Each backoff weight normalizes its context's probabilities to sum to exactly 1 over
the training vocabulary plus one out-of-vocabulary outcome. No word or n-gram is pruned. Words are whitespace-delimited
with ASCII letters lowercased, and every text ends with an end token. Words and n-grams are identified by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from tallylake.functions.sql import named_columns, total, union_all
from tallylake.llm import ngram_shards as shards
from tallylake.llm.arrays import BLOCK_BYTES, HashIndex, block_slices
from tallylake.llm.frames import (
    read_bucketed,
    share,
    shuffles_released,
    limit_arrow_batch_size,
    write_bucketed,
)
from tallylake.llm.ngram_shards import (
    RESPONSE_CODEC,
    PARTIAL_SUM_CODECS,
    WORD_REQUEST_CODEC,
    NGrams,
    ShardLayout,
    LevelStats,
    Scorer,
)
from tallylake.llm.parcels import MESSAGE_DDL, MESSAGE_SCHEMA
from tallylake.operators.skew import shuffle_partitions
from tallylake.storage import (
    qualify_path,
    create_scratch_folder,
    stage,
    stage_briefly,
    stage_with_metrics,
)

# A shard holds the n-grams of about this much text. A context with about a quarter as many tokens is a heavy hitter.
SHARD_TEXT_BYTES = 3 << 20
HEAVY_COUNT = 1 << 17
# To count as frequent, an n-gram must make up at least 1 / MAX_FREQUENT_NGRAMS of a sample, which bounds their number.
MAX_FREQUENT_NGRAMS = 1 << 22
_MAX_SHORT_CODES = 1 << 20
_VOCABULARY_SAMPLE_BYTES = 96 << 20
# Expected hits for an n-gram at the heavy-hitter threshold: in the sampled texts, and in the positions sampled from them.
_TEXT_HITS, _PLACE_HITS = 1024, 32
_MAX_BUCKETS = 100_000
_SHARDS_PER_BUCKET = 16
_COUNTS, _WEIGHTS = "counts", "weights"
_RESPONSE_SUM_NAMES = ("known", "base", "score")


@dataclass(frozen=True)
class KatzModel:
    """A fitted model, stored under ``path`` as a count table and a backoff weight table for each n-gram length."""

    spark: SparkSession
    path: str
    buckets: int
    layout: ShardLayout
    levels: Mapping[int, LevelStats]
    train_tokens: int
    distinct_tokens: int

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> KatzModel:
        """Load the model that ``fit_katz`` wrote to ``path``."""
        summary = (
            spark.read.parquet(f"{path}/summary")
            .toArrow()
            .to_pandas()
            .set_index("length")
        )
        heavy_contexts = {
            length: HashIndex(keys.view(np.uint64))
            for length, keys in summary["heavy"].items()
        }
        levels = {
            length: LevelStats(*row)
            for length, row in summary[list(LevelStats._fields)].iterrows()
        }
        metadata = summary.loc[1]
        layout = ShardLayout(
            int(metadata["shards"]),
            HashIndex(metadata["vocabulary"].view(np.uint64)),
            heavy_contexts,
        )
        token_counts = int(metadata["tokens"]), int(metadata["distinct"])
        return cls(
            spark,
            qualify_path(spark, path),
            int(metadata["buckets"]),
            layout,
            levels,
            *token_counts,
        )

    def score(self, docs: DataFrame, waves: int = 3) -> DataFrame:
        """Return ``n_tokens``, ``n_known`` (in-vocabulary tokens) and the log10 probability of ``text`` per ``doc_id``.

        ``score`` comes from this model, and ``base_score`` from an add-one unigram baseline. A null or empty text
        consists of just the end token. Rows with a null id are ignored, and rows with the same id are summed. Empty
        input gives no rows, a model trained on no texts scores 0, and other columns are ignored.

        Documents are split across ``waves`` sequential passes to reduce peak scratch space.
        """
        texts = docs.selectExpr("bigint(doc_id) AS doc_id", "text").where(
            "doc_id IS NOT NULL"
        )
        limit_arrow_batch_size(self.spark)
        with shuffles_released(self.spark):
            scorer = share(
                self.spark,
                Scorer(self.layout, self.levels, self._answer_frequent(texts)),
            )

            def build_requests(
                batches: Iterator[pa.RecordBatch],
            ) -> Iterator[pa.RecordBatch]:
                for block in _split_batches(
                    batch.sort_by("doc_id") for batch in batches
                ):
                    yield from scorer().ask_about_texts(
                        block["doc_id"].to_numpy(), block["text"]
                    )

            wave_dfs = (
                texts.where(f"pmod(xxhash64(doc_id), {waves}) = {wave}")
                for wave in range(waves)
            )
            sums = union_all(
                [
                    self._evaluate(df.mapInArrow(build_requests, MESSAGE_DDL), scorer)
                    for df in wave_dfs
                ]
            )
        denominator = self.train_tokens + self.distinct_tokens + 1
        count_exprs = "bigint(tokens) AS n_tokens", "bigint(known) AS n_known"
        return sums.selectExpr(
            "owner AS doc_id",
            *count_exprs,
            f"base - tokens * log10({denominator}) AS base_score",
            "score",
        )

    def _answer_frequent(
        self, texts: DataFrame
    ) -> dict[int, tuple[HashIndex, dict[str, np.ndarray]]]:
        """Precompute lookups for the most frequent n-grams, so that their occurrences do not skew a few shards."""
        sampled = _estimate_frequent_ngrams(
            texts, len(self.levels), _TEXT_HITS / HEAVY_COUNT, with_light_words=False
        )
        frequent = {length: words for length, (words, _) in sampled.items()}
        frequent[1] = [np.union1d(frequent[1], self.layout.vocabulary.keys)]
        ngrams = {
            length: NGrams.of([*map(self.layout.encode, words)])
            for length, words in frequent.items()
        }
        request_ids = {
            length: np.arange(len(grams.keys)) + (length << 32)
            for length, grams in ngrams.items()
        }
        uncached_scorer = Scorer(self.layout, self.levels, {})
        requests = [
            batch
            for length in ngrams
            for batch in uncached_scorer.ask(request_ids[length], ngrams[length], 0)
        ]
        requests += uncached_scorer.ask(request_ids[1], ngrams[1], 0, about_words=True)
        requests_df = self.spark.createDataFrame(
            pa.Table.from_batches(requests).combine_chunks(), MESSAGE_DDL
        )
        target_shards = np.unique(self.layout.homes(ngrams[len(ngrams)])).tolist()
        responses = (
            self._evaluate(
                requests_df, share(self.spark, uncached_scorer), target_shards
            )
            .toArrow()
            .sort_by("owner")
        )
        columns = {name: responses[name].to_numpy() for name in responses.column_names}
        length_masks = {length: columns["owner"] >> 32 == length for length in ngrams}
        return {
            length: (
                HashIndex(grams.keys),
                {
                    name: columns[name][length_masks[length]]
                    for name in _RESPONSE_SUM_NAMES
                },
            )
            for length, grams in ngrams.items()
        }

    def _evaluate(
        self,
        requests: DataFrame,
        scorer: Callable[[], Scorer],
        target_shards: list | None = None,
    ) -> DataFrame:
        """Resolve lookup requests against each table, longest n-grams first, and sum the responses by owner.

        ``target_shards`` restricts the first table to the shards being queried, when those are known in advance.
        """
        with ExitStack() as stack:
            level_outputs = []
            for length in sorted(self.levels, reverse=True):
                stored = self._shards(length)
                if target_shards is not None and not level_outputs:
                    stored = stored.where(col("shard").isin(target_shards))
                output = _cogroup_with_table(
                    requests,
                    stored,
                    self.buckets,
                    partial(_serve_shard_lookups, scorer, length),
                )
                level_outputs.append(stack.enter_context(stage_briefly(output)))
                requests = level_outputs[-1].where(
                    col("kind") >= WORD_REQUEST_CODEC.kind
                )
            return stage(
                _sum_by_owner(union_all(level_outputs), "tokens", *_RESPONSE_SUM_NAMES)
            )

    def _shards(self, length: int) -> DataFrame:
        """Return each shard's count messages and its weight message, preserving the bucketing."""
        counts, weights = (
            _table(self.spark, self.path, part, length, self.buckets).selectExpr(
                "shard", f"struct(kind, sender, widths, digits) AS {part}"
            )
            for part in (_COUNTS, _WEIGHTS)
        )
        weights = weights.where(
            f"weights.kind = {shards.WEIGHT_CODEC.kind}"
        ).withColumnRenamed("shard", "weighed")
        join_condition = expr(
            f"shard = weighed AND counts.kind = {shards.SUCCESSOR_CODEC.kind}"
        )
        joined = counts.join(weights.hint("merge"), join_condition, "left")
        return joined.selectExpr(
            "shard",
            "inline(if(weights IS NULL, array(counts), array(counts, weights)))",
        )


def fit_katz(docs: DataFrame, order: int = 3, path: str | None = None) -> KatzModel:
    """Fit a model on the n-grams of up to ``order`` tokens in each full ``text``, and write it to a new directory.

    Without a ``path``, the model lasts for the lifetime of the application. Null texts are treated as empty, and rows
    are not deduplicated. Only the highest order is counted from the texts; each lower order is aggregated from the
    one above it.
    """
    spark = docs.sparkSession
    texts = docs.select("text")
    path = qualify_path(spark, path or create_scratch_folder(spark, "katz"))
    limit_arrow_batch_size(spark)
    with shuffles_released(spark):
        layout = _plan_layout(texts, order)
        get_layout = share(spark, layout)
        buckets = min(
            layout.shards,
            max(_num_tasks(docs), layout.shards // _SHARDS_PER_BUCKET),
            _MAX_BUCKETS,
        )
        levels: dict[int, LevelStats] = {}
        summaries: dict[int, dict] = {}

        def write_table(rows: DataFrame, part: str, length: int) -> DataFrame:
            write_bucketed(rows, f"{path}/{part}/length={length}", "shard", buckets)
            return _table(spark, path, part, length, buckets)

        def write_counts(merged: DataFrame, length: int) -> DataFrame:
            counts = write_table(merged, _COUNTS, length)
            num_heavy = len(layout.heavy[length])
            sums = _collect_sums(
                counts,
                num_heavy + shards.MAX_DISCOUNTED_COUNT + 3,
                "types",
                "total",
                "discounted",
            )
            denominators = shards.denominators(
                sums["total"][:num_heavy], sums["discounted"][:num_heavy]
            )
            levels[length] = LevelStats(
                shards.good_turing_discounts(sums["types"]),
                denominators,
                np.zeros(num_heavy),
            )
            summaries[length] = {
                "tokens": int(sums["total"].sum()),
                "distinct": int(sums["types"].sum()),
            }
            return counts

        def write_weights(counts: DataFrame, responses: DataFrame, length: int) -> None:
            compute_weights = partial(
                _compute_shard_weights, share(spark, (layout, levels)), length
            )
            weights = write_table(
                _cogroup_with_table(responses, counts, buckets, compute_weights),
                _WEIGHTS,
                length,
            )
            sums = _collect_sums(weights, len(layout.heavy[length]), "kept", "covered")
            levels[length] = levels[length]._replace(backoffs=shards.backoffs(**sums))

        def merge_counts(partial_counts: DataFrame, length: int) -> DataFrame:
            return _apply_per_shard(
                partial_counts.repartition(buckets, "shard"),
                shards.merge,
                length,
                get_layout,
            )

        counts = write_counts(
            merge_counts(_count_ngrams(texts, get_layout), order), order
        )
        for length in range(order, 1, -1):
            with stage_briefly(
                merge_counts(
                    _apply_per_shard(counts, shards.tally_suffixes, length, get_layout),
                    length - 1,
                )
            ) as merged:
                is_response = col("kind") == RESPONSE_CODEC.kind
                lower_order_counts = write_counts(
                    merged.where(~is_response).repartition(buckets, "shard"), length - 1
                )
                write_weights(counts, merged.where(is_response), length)
            counts = lower_order_counts
        write_weights(counts, spark.createDataFrame([], MESSAGE_DDL).where("false"), 1)
    _write_summary(spark, path, buckets, layout, levels, summaries[1])
    return KatzModel.read(spark, path)


def _write_summary(
    spark: SparkSession,
    path: str,
    buckets: int,
    layout: ShardLayout,
    levels: Mapping[int, LevelStats],
    sizes: Mapping[str, int],
) -> None:
    """Write one summary row per n-gram length. The unigram row also holds the model-level metadata."""
    rows = [
        {
            "length": length,
            "heavy": layout.heavy[length].keys.view(np.int64),
            **levels[length]._asdict(),
        }
        for length in sorted(levels)
    ]
    vocabulary = layout.vocabulary.keys.view(np.int64)
    rows[0] |= {
        "shards": layout.shards,
        "buckets": buckets,
        "vocabulary": vocabulary,
        **sizes,
    }
    spark.createDataFrame(pa.Table.from_pylist(rows)).write.parquet(f"{path}/summary")


def _table(
    spark: SparkSession, path: str, part: str, length: int, buckets: int
) -> DataFrame:
    return read_bucketed(
        spark, f"{path}/{part}/length={length}", MESSAGE_DDL, "shard", buckets
    )


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    return (
        batch[block_slice]
        for batch in batches
        for block_slice in block_slices(batch["text"])
    )


def _num_tasks(rows: DataFrame) -> int:
    """Return a task count that saturates the cluster. More would only add startup cost, as shards bound memory use."""
    return min(
        shuffle_partitions(rows), 3 * rows.sparkSession.sparkContext.defaultParallelism
    )


def _plan_layout(texts: DataFrame, order: int) -> ShardLayout:
    total_bytes = texts.selectExpr(
        total("coalesce(octet_length(text), 0) + 1")
    ).first()[0]
    min_shards = total_bytes / SHARD_TEXT_BYTES
    num_shards = max(
        1, math.ceil(min_shards), min(_num_tasks(texts), math.ceil(4 * min_shards))
    )
    text_fraction = max(
        _VOCABULARY_SAMPLE_BYTES / max(total_bytes, 1), _TEXT_HITS / HEAVY_COUNT
    )
    frequent = _estimate_frequent_ngrams(
        texts, order, text_fraction, with_light_words=True
    )
    (top_words,), _ = frequent[1]
    base_layout = ShardLayout(num_shards, HashIndex(top_words[:_MAX_SHORT_CODES]), {})
    heavy_contexts = {1: HashIndex(NGrams.of([np.zeros(1, np.uint64)]).contexts)}
    for length in range(1, order):
        words, estimates = frequent[length]
        heavy_contexts[length + 1] = HashIndex(
            NGrams.of(
                [*map(base_layout.encode, words[:, estimates >= HEAVY_COUNT])]
            ).keys
        )
    return ShardLayout(num_shards, base_layout.vocabulary, heavy_contexts)


def _estimate_frequent_ngrams(
    texts: DataFrame, order: int, text_fraction: float, with_light_words: bool
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Return the word hashes and estimated counts of heavy-hitter n-grams by length, most frequent first.

    ``with_light_words`` also includes frequent words below the heavy-hitter threshold. A sample is sufficient because
    the estimates only affect how the work is partitioned.
    """
    text_fraction = min(1.0, text_fraction)
    position_fraction = min(1.0, _PLACE_HITS / HEAVY_COUNT / text_fraction)

    def sample_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rng = np.random.default_rng(0)
        for block in _split_batches(batches):
            tokens, _ = shards.token_stream(block["text"], order)
            for length in range(1, order + 1):
                rate = 1.0 if length == 1 and with_light_words else position_fraction
                starts = np.flatnonzero(rng.random(len(tokens) - length + 1) < rate)
                grams, inverse = NGrams.of(
                    [tokens[starts + offset] for offset in range(length)]
                ).distinct()
                columns = [
                    *grams.words,
                    *[np.zeros_like(grams.keys)] * (order - length),
                ]
                estimates = np.bincount(inverse) / rate / text_fraction
                lengths = np.full(len(grams.keys), length)
                yield pa.record_batch(
                    [
                        estimates,
                        lengths,
                        *(column.view(np.int64) for column in columns),
                    ],
                    column_names,
                )

    word_cols = [f"word_{position}" for position in range(order)]
    column_names = ["estimate", "length", *word_cols]
    schema = ", ".join(
        ["estimate double", *(f"{name} long" for name in column_names[1:])]
    )
    sampled = (
        texts.select("text")
        .sample(fraction=text_fraction, seed=0)
        .mapInArrow(sample_ngrams, schema)
    )
    estimates = sampled.groupBy(*column_names[1:]).agg(
        *named_columns(estimate="sum(estimate)")
    )
    estimates, metrics = stage_with_metrics(
        estimates, tokens=total("if(length = 1, estimate, 0)")
    )
    threshold = f"greatest({metrics['tokens'] / MAX_FREQUENT_NGRAMS}D, if(length = 1 AND {with_light_words}, 0, {HEAVY_COUNT}))"
    frequent = estimates.where(f"estimate >= {threshold}").toArrow()
    frequent = frequent.sort_by(
        [("estimate", "descending"), *((name, "ascending") for name in word_cols)]
    )
    by_length = {
        length: frequent.filter(pc.field("length") == length)
        for length in range(1, order + 1)
    }
    return {
        length: (
            np.array([table[name] for name in word_cols[:length]]).view(np.uint64),
            table["estimate"].to_numpy(),
        )
        for length, table in by_length.items()
    }


def _count_ngrams(texts: DataFrame, shared: Callable[[], ShardLayout]) -> DataFrame:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            shards.pack_ngram_counts(shared().grams(block["text"])[0], None, shared())
            for block in _split_batches(batches)
        )

    return texts.mapInArrow(count_partition, MESSAGE_DDL)


def _apply_per_shard(
    messages: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    length: int,
    shared: Callable[[], ShardLayout],
) -> DataFrame:
    def process_shard(key: tuple[pa.Scalar], rows: pa.Table) -> pa.Table:
        return pa.Table.from_batches(func(key[0].as_py(), rows, length, shared()))

    return messages.groupBy("shard").applyInArrow(process_shard, MESSAGE_DDL)


def _compute_shard_weights(
    shared: Callable[[], tuple], length: int, *shard_and_parcels: object
) -> Iterator[pa.RecordBatch]:
    return shards.compute_backoff_weights(*shard_and_parcels, length, *shared())


def _serve_shard_lookups(
    scorer: Callable[[], Scorer], length: int, *shard_and_parcels: object
) -> Iterator[pa.RecordBatch]:
    return scorer().answer(*shard_and_parcels, length)


def _cogroup_with_table(
    messages: DataFrame,
    stored: DataFrame,
    buckets: int,
    func: Callable[..., Iterator[pa.RecordBatch]],
) -> DataFrame:
    """Cogroup messages with a bucketed table and apply ``func`` to each shard. Only the messages are shuffled."""

    def process_shard(
        key: tuple[pa.Scalar], shard_messages: pa.Table, rows: pa.Table
    ) -> pa.Table:
        return pa.Table.from_batches(
            func(key[0].as_py(), shard_messages, rows), MESSAGE_SCHEMA
        )

    grouped_messages = messages.repartition(buckets, "shard").groupBy("shard")
    return grouped_messages.cogroup(stored.groupBy("shard")).applyInArrow(
        process_shard, MESSAGE_DDL
    )


def _sum_by_owner(messages: DataFrame, *names: str) -> DataFrame:
    """Aggregate the named partial sums by ``owner``, with one output column per name."""

    def unpack_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (
            batch[block_slice]
            for batch in batches
            for block_slice in block_slices(batch["digits"], 4 * BLOCK_BYTES)
        ):
            for i, name in enumerate(names):
                owners, values = PARTIAL_SUM_CODECS[name].unpack(block)
                owners, values = shards.sum_by_key(
                    owners.view(np.int64), values.view(float)
                )
                columns = [owners, np.full(len(owners), i, np.int8), values]
                yield pa.record_batch(columns, ["owner", "name", "value"])

    sum_messages = messages.where(
        col("kind").isin([PARTIAL_SUM_CODECS[name].kind for name in names])
    ).coalesce(_num_tasks(messages))
    sums = sum_messages.mapInArrow(unpack_sums, "owner long, name byte, value double")
    return sums.groupBy("owner").agg(
        *named_columns(
            **{name: total("value", f"name = {i}") for i, name in enumerate(names)}
        )
    )


def _collect_sums(
    messages: DataFrame, num_owners: int, *names: str
) -> dict[str, np.ndarray]:
    """Collect each named sum to the driver as an array of length ``num_owners``, indexed by zero-based owner id."""
    sums = (
        _sum_by_owner(messages, *names)
        .toArrow()
        .to_pandas()
        .set_index("owner")
        .reindex(range(num_owners), fill_value=0.0)
    )
    return {name: sums[name].to_numpy(float) for name in names}
