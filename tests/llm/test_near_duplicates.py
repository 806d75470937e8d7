from __future__ import annotations

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm import set_join
from tallylake.llm.jaccard import shingle_join
from tallylake.llm.set_join import SetJoin, similarity
from tallylake.llm.spotsigs import (
    ANCHORS,
    SpotSigs,
    fingerprint,
    likeness,
    signature_join,
)
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_padded_df,
    add_conflicting_columns,
    split_words,
)


def _shingles(text, length=5):
    words = split_words(text)
    return {
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, bool(words)))
    }


def _signatures(text):
    words = re.findall(rb"[a-z0-9\x80-\xff]+", (text or "").encode().lower())
    anchors = {anchor.encode() for anchor in ANCHORS}
    positions = [
        pos
        for pos, word in enumerate(words)
        if word in anchors or not pos or anchors.isdisjoint(words)
    ]
    return {
        (words[pos], *[word for word in words[pos + 1 :] if word not in anchors][:2])
        for pos in positions
    }


def _find_similar_pairs(sets, threshold_pct):
    pairs = (
        (a, b, len(x & y), len(x | y))
        for (a, x), (b, y) in combinations(sorted(sets.items()), 2)
        if x and y
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pairs
        if 100 * overlap >= threshold_pct * union
    }


def _find_connected_components(sets, threshold_pct):
    components = {doc_id: {doc_id} for doc_id in sets}
    for a, b in _find_similar_pairs(sets, threshold_pct):
        components |= dict.fromkeys(
            components[a] | components[b], components[a] | components[b]
        )
    return [
        (doc_id, len(sets[doc_id]), min(components[doc_id])) for doc_id in sorted(sets)
    ]


def _find_similar_pairs_after_dedup(sets, threshold_pct):
    min_id_by_set = {
        frozenset(members): doc_id
        for doc_id, members in sorted(sets.items(), reverse=True)
    }
    return _find_similar_pairs(
        {doc_id: members for members, doc_id in min_id_by_set.items()}, threshold_pct
    )


@pytest.fixture(scope="module")
def texts():
    """Generate near-duplicate clusters by making small edits to earlier members, so that links form chains."""
    rng, texts = random.Random(0), EDGE_CASE_TEXTS * 2
    for length in (12, 30, 60, 60, 150, 400):
        cluster = [generate_text(rng, length).split()]
        for _ in range(25):
            words, pos = list(rng.choice(cluster[-3:])), rng.randrange(length)
            words[pos : pos + rng.randint(0, 2)] = generate_text(
                rng, rng.randint(0, 2)
            ).split()
            cluster.append(words)
        texts += [" ".join(words) for words in cluster]
    texts += ["a b c d e f g", "A b c d e f g h", "a b c d e f g h i j"]
    rng.shuffle(texts)
    return texts


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.sets(st.integers(0, 25)),
    st.sets(st.integers(0, 25), max_size=9),
    st.integers(0, 3),
    st.integers(1, 100),
)
def test_pruning_does_not_change_similarity(x, changes, unshared_count, threshold_pct):
    y = x ^ changes
    overlap = len(x & y)
    union = len(x | y) + unshared_count
    expected = (
        overlap / union if overlap and 100 * overlap >= threshold_pct * union else None
    )
    assert (
        similarity(
            np.array(sorted(x)),
            np.array(sorted(y)),
            len(x) + len(y) + unshared_count,
            threshold_pct,
        )
        == expected
    )


def test_links_and_components_match_brute_force(spark, texts, monkeypatch):
    monkeypatch.setattr(set_join, "_BLOCK_BYTES", 8000)
    long_text = generate_text(random.Random(1), 60_000)
    rows = [
        *enumerate(texts, -50),
        (2**63 - 1, long_text),
        (-(2**63), f"{long_text} and a new ending"),
    ]
    docs = add_conflicting_columns(
        create_padded_df(spark, DOCUMENT_SCHEMA, [*rows, rows[0], (None, texts[0])]),
        "size",
        "node",
        "shard",
    )
    joined = shingle_join(docs)
    sets = {doc_id: _shingles(text) for doc_id, text in rows}
    assert {
        (a, b): score for a, b, score in joined.links().collect()
    } == _find_similar_pairs_after_dedup(sets, 75)
    expected = _find_connected_components(sets, 75)
    assert sorted(map(tuple, joined.components().collect())) == sorted(
        [*expected, expected[1]]
    )


def test_finds_non_pivot_links_in_posting_lists_split_across_lanes(spark, monkeypatch):
    monkeypatch.setattr(set_join, "_ENTRIES_PER_LANE", 2)
    rng = random.Random(2)
    texts = [" ".join(rng.sample("abcdefghijkl", rng.randint(2, 7))) for _ in range(90)]
    components_df = shingle_join(
        documents(spark, texts), words=1, percent=70
    ).components()
    assert sorted(map(tuple, components_df.collect())) == _find_connected_components(
        {n: _shingles(t, 1) for n, t in enumerate(texts)}, 70
    )


def test_verification_is_linear_for_large_clusters_and_shared_boilerplate(
    spark, monkeypatch
):
    verified, verify = [], SetJoin._verify
    monkeypatch.setattr(
        SetJoin,
        "_verify",
        lambda self, pairs: verified.extend(pairs.collect()) or verify(self, pairs),
    )
    page, boilerplate = (generate_text(random.Random(seed), 100) for seed in (3, 4))
    texts = [page] * 500 + [f"{page} visitor{n}" for n in range(500)]
    texts += [
        " ".join([boilerplate, *(f"own{n}-{pos}" for pos in range(25))])
        for n in range(500)
    ]
    components_df = (
        shingle_join(documents(spark, texts))
        .components()
        .select("doc_id", "component_id")
    )
    assert dict(components_df.collect()) == {
        n: 0 if n < 1000 else n for n in range(1500)
    }
    assert len(verified) == len(set(verified)) == 500


def test_fingerprints_and_similarity_match_brute_force(spark, texts):
    pairs = [
        *zip(texts, sorted(texts, key=str)),
        *zip(sorted(texts, key=str), sorted(texts, key=str)[1:]),
    ]
    pairs_df = add_conflicting_columns(
        create_padded_df(spark, "a string, b string", pairs), "fingerprint"
    )
    fingerprints_df = pairs_df.withColumns(
        {"fingerprint": fingerprint("a"), "other": fingerprint("b")}
    )
    rows = fingerprints_df.withColumn(
        "likeness", likeness("fingerprint", "other", 60)
    ).collect()
    assert len(rows) == len(pairs) and any(0 < row.likeness < 1 for row in rows)
    for row in rows:
        x, y = _signatures(row.a), _signatures(row.b)
        assert len(row.fingerprint) == 16 * len(x) and (
            row.fingerprint == row.other
        ) == (x == y)
        assert row.likeness == _find_similar_pairs({0: x, 1: y}, 60).get((0, 1), x == y)


def test_signature_join_matches_brute_force(spark, texts):
    links_df = signature_join(documents(spark, texts), percent=50).links()
    expected = _find_similar_pairs_after_dedup(
        dict(enumerate(map(_signatures, texts))), 50
    )
    assert {(a, b): score for a, b, score in links_df.collect()} == expected


def test_signatures_ignore_navigation_menus_and_do_not_truncate_long_text():
    article = generate_text(random.Random(5), 200_000) + " last words"
    texts = [
        article,
        f"{article.upper()} | Home | Contact | Login",
        f"{article} and one more",
    ]
    signatures = SpotSigs().signatures(pa.array(texts))
    original, with_menu, extended = map(
        set, np.split(signatures.values, signatures.offsets[1:-1])
    )
    assert original == with_menu < extended
