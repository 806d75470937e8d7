from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tallylake.llm import vector_search
from tallylake.llm.vector_search import build_index, search
from tests.llm.corpus import create_padded_df, add_conflicting_columns


def _brute_force_top_k(vectors, query_ids, k):
    rows = []
    for query_id in query_ids:
        products = (
            (sum(x * y for x, y in zip(vectors[query_id], vector)), n)
            for n, vector in vectors.items()
        )
        scores = [
            (-max(min(score, 2**63 - 1), -(2**63)), n)
            for score, n in products
            if n != query_id
        ]
        rows += [
            (query_id, rank, n, -score)
            for rank, (score, n) in enumerate(sorted(scores)[:k], 1)
        ]
    return sorted(rows)


@pytest.mark.parametrize(("element", "scale"), [("long", 1), ("float", 0.25)])
def test_search_matches_brute_force_across_pages_with_ties_and_edge_cases(
    spark, element, scale
):
    rng = random.Random(0)
    vectors = {
        n: [rng.randint(-9, 9) * scale for _ in range(6)] for n in range(-20, 300)
    }
    vectors |= dict.fromkeys(range(300, 450), vectors[0]) | {
        450: [],
        455: [3 * scale],
        460: [0] * 9,
    }
    invalid_rows = [(500, None), (505, [1, None]), (None, [9] * 6)]
    if element == "float":
        invalid_rows += [(510, [float("nan")] * 6), (515, [float("inf")] * 6)]
    df = create_padded_df(
        spark,
        f"vec_id long, embedding array<{element}>",
        [*vectors.items(), (5, vectors[5]), *invalid_rows],
    )
    df = add_conflicting_columns(df, "group", "page", "score", "rank")
    neighbors_df = search(
        build_index(df, bits=2, page_rows=100),
        df.filter("vec_id % 5 = 0"),
        k=7,
        block_rows=40,
    )
    assert sorted(map(tuple, neighbors_df.collect())) == _brute_force_top_k(
        vectors, [n for n in vectors if n % 5 == 0], 7
    )


def test_extreme_scores_are_exact_or_clamped_and_large_k_returns_all_candidates(spark):
    vectors = {
        0: [2**62, 2**62],
        1: [1, 0],
        2: [5, 5],
        3: [9, 9],
        4: [-9, -9],
        5: [2**61, 1 - 2**61],
        6: [-5, -5],
    }
    df = create_padded_df(spark, "vec_id long, embedding array<long>", vectors.items())
    index = build_index(df)
    for k in (1, 20):
        assert sorted(map(tuple, search(index, df, k).collect())) == _brute_force_top_k(
            vectors, vectors, k
        )
    assert (
        search(index, df.limit(0), 3).isEmpty()
        and search(build_index(df.limit(0)), df, 3).isEmpty()
    )


@pytest.fixture(scope="module")
def tile(spark):
    """Return an index page of 3000 random vectors, and ten of those vectors as queries."""
    vectors = np.random.default_rng(0).normal(size=(3000, 16)).tolist()
    df = create_padded_df(
        spark, "vec_id long, embedding array<double>", enumerate(vectors)
    )
    return build_index(df).toArrow(), df.limit(10).toArrow()


@pytest.fixture
def reads(monkeypatch):
    """Record the vectors read for exact scoring during a test."""
    vectors = []
    original = vector_search._inner_products
    monkeypatch.setattr(
        vector_search,
        "_inner_products",
        lambda rows, q: vectors.extend(rows) or original(rows, q),
    )
    return vectors


def _search_tile(page, queries, kth=None, kth_id=None):
    threshold_columns = {
        "kth": pa.scalar(kth, pa.float64()),
        "kth_id": pa.scalar(kth_id, pa.int64()),
    }
    for name, value in threshold_columns.items():
        queries = queries.append_column(name, pa.repeat(value, len(queries)))
    return vector_search._search_page(page, queries, 10, True, np.float64)


def test_score_bounds_prune_most_vectors(tile, reads):
    assert len(_search_tile(*tile)) == 100
    assert len(reads) < 0.05 * 10 * 3000


def test_page_search_applies_top_k_threshold_and_skips_fully_pruned_page(tile, reads):
    assert len(_search_tile(*tile, kth=60.0, kth_id=0)) == 0 and not reads
    all_results = _search_tile(*tile).to_pylist()
    kth = all_results[4]
    above_threshold = [row for row in all_results if row["score"] > kth["score"]]
    assert (
        _search_tile(*tile, kth["score"], kth["vec_id"] - 1).to_pylist()
        == above_threshold
    )
    assert kth in _search_tile(*tile, kth["score"], kth["vec_id"] + 1).to_pylist()


def test_search_rounds_grow_to_limit_and_cover_every_page_once():
    assert list(vector_search._round_page_ranges(200, 100)) == [
        (0, 0),
        (1, 8),
        (9, 72),
        (73, 172),
        (173, 199),
    ]
    assert list(vector_search._round_page_ranges(3, 1)) == [(0, 0), (1, 1), (2, 2)]
