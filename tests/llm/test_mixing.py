from __future__ import annotations

import random
import statistics
from collections import Counter

import pytest

from tallylake.llm.mixing import (
    MixConfig,
    cyclic_weights,
    compute_document_sizes,
    mix_sources,
    permute_index,
)
from tests.llm.corpus import DOCUMENT_SCHEMA, create_padded_df, add_conflicting_columns

RECIPE = MixConfig(block_words=8, shard_blocks=50)
# (word count, weight) per source. The two small sources are capped at three epochs; the two large ones share the rest.
SOURCES = {
    "large": (12000, 1),
    "": (4003, 3),
    None: (101, 5),
    "tiny": (3, 1),
    "unnamed": (50, None),
    "blank": (0, 9),
}
TARGETS = {
    "large": 3961.25,
    "": 11883.75,
    None: 303,
    "tiny": 9,
    "unnamed": 0,
    "blank": 0,
}


@pytest.fixture(scope="module")
def rows():
    """Generate document rows in which each word encodes its document ID and position."""
    rng, rows = random.Random(0), []
    for source, (remaining, _) in SOURCES.items():
        rows += [(len(rows), None, "en", source), (len(rows) + 1, " \n", None, source)]
        while remaining:
            size = min(
                remaining,
                rng.choice([1, 5, 8, 40, 90, 1500 if remaining > 11000 else 20]),
            )
            rows.append(
                (
                    len(rows),
                    "\t".join(f"{len(rows)}:{pos}" for pos in range(size)),
                    "en",
                    source,
                )
            )
            remaining -= size
    return rows


def _run_mix(spark, docs):
    weights = create_padded_df(
        spark,
        "source string, weight double",
        [(name, weight) for name, (_, weight) in SOURCES.items()],
    )
    return mix_sources(compute_document_sizes(docs), weights, RECIPE)


@pytest.fixture(scope="module")
def docs(spark, rows):
    df = create_padded_df(
        spark,
        DOCUMENT_SCHEMA,
        [*rows, rows[5], rows[5], (None, "no id", "en", "large")],
    )
    return add_conflicting_columns(df, "size", "key", "words", "start")


@pytest.fixture(scope="module")
def mixture(spark, docs):
    return _run_mix(spark, docs)


@pytest.fixture(scope="module")
def usage(mixture):
    return sorted(mixture.usage().collect())


@pytest.fixture(scope="module")
def blocks(mixture, docs):
    return mixture.blocks(docs).collect()


def test_sources_meet_targets_within_three_epochs(rows, usage):
    assert [row.doc_id for row in usage] == list(range(len(rows)))
    assert {row.source: row.target for row in usage} == pytest.approx(TARGETS)
    for source, target in TARGETS.items():
        source_rows = [row for row in usage if row.source == source]
        assert sum(row.taken for row in source_rows) == round(target)
        assert (
            {row.source_size for row in source_rows}
            == {sum(row.size for row in source_rows)}
            == {SOURCES[source][0]}
        )
    assert all(row.taken <= 3 * row.size for row in usage)


def test_blocks_contain_sampled_words_without_repeats_within_an_epoch(usage, blocks):
    assert Counter(
        int(word.split(":")[0]) for block in blocks for word in block.words
    ) == Counter({row.doc_id: row.taken for row in usage})
    assert sorted(
        block.shard * RECIPE.shard_blocks + block.slot for block in blocks
    ) == list(range(len(blocks)))
    assert sum(len(block.words) != RECIPE.block_words for block in blocks) <= 10
    for source, expected_counts in (("large", {1}), ("", {2, 3}), (None, {3})):
        word_counts = Counter(
            word for block in blocks if block.source == source for word in block.words
        )
        assert set(word_counts.values()) == expected_counts


def test_counts_per_shard_have_multinomial_variance(blocks):
    fraction = statistics.mean(block.source == "large" for block in blocks)
    counts = Counter(block.shard for block in blocks if block.source == "large")
    variance = statistics.variance(
        counts[shard] for shard in range(len(blocks) // RECIPE.shard_blocks)
    )
    assert 0.5 < variance / (RECIPE.shard_blocks * fraction * (1 - fraction)) < 2


def test_mix_is_independent_of_row_order_and_partitioning(spark, rows, usage):
    assert (
        sorted(
            _run_mix(
                spark,
                create_padded_df(spark, DOCUMENT_SCHEMA, rows[::-1]).repartition(5),
            )
            .usage()
            .collect()
        )
        == usage
    )


def test_whole_documents_are_selected_when_middle_word_is_sampled(
    mixture, docs, usage, blocks
):
    word_counts = Counter(word for block in blocks for word in block.words)
    whole_docs = mixture.whole_documents(docs)
    assert whole_docs.columns == docs.columns
    assert Counter(row.doc_id for row in whole_docs.collect()) == Counter(
        {row.doc_id: word_counts[f"{row.doc_id}:{row.size // 2}"] for row in usage}
    )
    assert "Python" not in whole_docs._jdf.queryExecution().toString()


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    names = ["", "B", "a", "Ａ", "\U0001f600", None]
    weights = cyclic_weights(
        create_padded_df(spark, "source string", zip(names[::-1] * 2)), (1, 2, 3, 4)
    )
    assert dict(weights.collect()) == dict(zip(names, [1, 2, 3, 4, 1, 2]))


@pytest.mark.parametrize("size", [1, 2, 97])
def test_different_seeds_produce_uncorrelated_permutations(spark, size):
    first, second = zip(
        *spark.range(size)
        .selectExpr(*(permute_index("id", str(size), seed) for seed in "12"))
        .collect()
    )
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 10
        or max(
            abs(statistics.correlation(first, other)) for other in (second, range(size))
        )
        < 0.3
    )
