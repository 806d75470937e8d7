"""Exact top-k inner-product search over vector-approximation files (Weber, Schek and Blott, 1998).

The index is a table of pages. Each page stores a few thousand vectors and the quantile cell index of each component.
A search scans the cells to bound every score, then scores the exact vectors in descending order of upper bound until
no remaining candidate can enter the top k. With the negated inner product as the distance, the highest upper bound
on the score is the smallest lower bound on the distance.

Pages are searched in rounds of increasing size, and each query's current kth result is its pruning threshold for the
next round. The larger the index, the more pages are therefore pruned using their cells alone.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.types import IntegralType

from tallylake.functions.sql import with_columns
from tallylake.llm.frames import shuffles_released
from tallylake.storage import create_empty_df, stage

_QUERIES_PER_SCAN = 128
_INITIAL_READ_SIZE = 32
_ROUND_GROWTH_FACTOR = 8
# A tile is one page paired with one query block (a few megabytes). This limits the shuffle files that exist at once.
_TILES_PER_CORE = 256
# Bounds are widened by this fraction of the largest possible score to absorb rounding errors.
_SCORE_TOLERANCE = 1e-12
_INT64_INFO = np.iinfo(np.int64)


def _partition_valid_vectors(
    vectors: DataFrame, rows_per_group: int
) -> tuple[DataFrame, int]:
    """Return the distinct valid rows, hash-partitioned by id into a ``group``, and the number of groups."""
    is_integral = isinstance(
        vectors.schema["embedding"].dataType.elementType, IntegralType
    )
    df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id",
        f"cast(embedding AS array<{'long' if is_integral else 'double'}>)",
    )
    df = df.filter(
        "vec_id IS NOT NULL AND forall(embedding, x -> abs(double(x)) < double('inf'))"
    )
    num_groups = max(1, math.ceil(vectors.count() / rows_per_group))
    return (
        with_columns(df.distinct(), group=f"int(pmod(xxhash64(vec_id), {num_groups}))"),
        num_groups,
    )


def build_index(vectors: DataFrame, bits: int = 5, page_rows: int = 8192) -> DataFrame:
    """Build and materialize the index pages from ``vec_id`` and ``embedding``, with 2**``bits`` cells per dimension."""
    if not 1 <= bits <= 8:
        raise ValueError("a cell number takes 1 to 8 bits")
    valid_vectors, _ = _partition_valid_vectors(vectors, page_rows)

    def build_page(group: pa.Table) -> pa.Table:
        exact = _to_matrix(group["embedding"])
        quantiles = np.sort(exact, axis=0)[
            np.linspace(0, len(exact) - 1, 2**bits + 1).round().astype(int)
        ].T
        cells = np.stack(
            [
                np.searchsorted(edges[1:-1], values, "right")
                for edges, values in zip(quantiles, exact.T)
            ],
            1,
        )
        page = {
            "ids": group["vec_id"].to_numpy(),
            "marks": quantiles.astype(float).ravel(),
            "exact": exact.ravel(),
        }
        list_columns = {
            name: pa.ListArray.from_arrays([0, len(values)], values)
            for name, values in page.items()
        }
        return pa.table(
            {
                "page": group["group"][:1],
                "cells": [cells.astype(np.uint8).tobytes()],
                **list_columns,
            }
        )

    schema = f"page int, cells binary, ids array<long>, marks array<double>, exact {dict(valid_vectors.dtypes)['embedding']}"
    return stage(valid_vectors.groupBy("group").applyInArrow(build_page, schema))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int,
    exclude_self: bool = True,
    block_rows: int = 4096,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Each query block is searched against each page in a task of bounded size. The task emits at most k rows per query,
    and only those that outrank the query's kth result from earlier rounds.

    Ties go to the smaller ``vec_id``. With ``exclude_self``, a query never matches its own id. Rows with a null id, a
    null vector or a null or non-finite component are dropped, rows are deduplicated, and shorter vectors are
    zero-padded. Integer vectors produce exact long scores, clamped to the range of that type, and other vectors
    produce doubles. An empty index or query table returns no rows. Other columns are ignored.
    """
    valid_queries, num_blocks = _partition_valid_vectors(queries, block_rows)
    is_integral = (
        dict(index.dtypes)["exact"]
        == dict(valid_queries.dtypes)["embedding"]
        == "array<bigint>"
    )
    spark = index.sparkSession
    num_pages = (index.agg(F.max("page")).first()[0] or 0) + 1
    columns = {
        "query_id": "long",
        "rank": "int",
        "vec_id": "long",
        "score": "long" if is_integral else "double",
    }

    def search_tile(page: pa.Table, block: pa.Table) -> pa.Table:
        return _search_page(
            page, block, k, exclude_self, np.int64 if is_integral else np.float64
        )

    with shuffles_released(spark):
        valid_queries, top_k = stage(valid_queries), create_empty_df(spark, columns)
        for first, last in _round_page_ranges(
            num_pages,
            math.ceil(
                _TILES_PER_CORE * spark.sparkContext.defaultParallelism / num_blocks
            ),
        ):
            kth = top_k.filter(col("rank") == k).selectExpr(
                "query_id AS vec_id", "score AS kth", "vec_id AS kth_id"
            )
            round_queries = with_columns(
                valid_queries.join(kth, "vec_id", "left"),
                page=f"explode(sequence({first}, {last}))",
            )
            round_pages = with_columns(
                index.filter(col("page").between(first, last)),
                group=f"explode(sequence(0, {num_blocks - 1}))",
            )
            tiles, prev_top_k = round_pages.groupBy("page", "group").cogroup(
                round_queries.groupBy("page", "group")
            ), top_k.drop("rank")
            candidates = tiles.applyInArrow(search_tile, prev_top_k.schema).union(
                prev_top_k
            )
            ranked = with_columns(
                candidates,
                rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)",
            )
            top_k = stage(ranked.filter(col("rank") <= k).select(*columns))
    return top_k


def _round_page_ranges(pages: int, most: int) -> Iterator[tuple[int, int]]:
    """Yield the first and last page of each round. Rounds grow geometrically, up to ``most`` pages each."""
    first = 0
    while first < pages:
        last = min(first * _ROUND_GROWTH_FACTOR, first + most - 1, pages - 1)
        yield first, last
        first = last + 1


def _to_matrix(vectors: pa.ChunkedArray, min_width: int = 1) -> np.ndarray:
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(lengths), lengths.max(initial=min_width)), values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix


def _search_page(
    page: pa.Table, block: pa.Table, k: int, exclude_self: bool, score_type: type
) -> pa.Table:
    """Return each query's top k vectors in a page, dropping any ranked below its ``kth`` and ``kth_id``, if set."""
    results = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, score_type))]
    if len(page) and len(block):
        ids, exact = (
            pc.list_flatten(page[name]).to_numpy() for name in ("ids", "exact")
        )
        exact = exact.reshape(len(ids), -1).astype(score_type)
        dim = exact.shape[1]
        queries = _to_matrix(block["embedding"], dim)[:, :dim].astype(score_type)
        score_limits = (
            (_INT64_INFO.min, _INT64_INFO.max)
            if score_type is np.int64
            else (-np.inf, np.inf)
        )
        query_ids = block["vec_id"].to_numpy()
        kth_ids = block["kth_id"].fill_null(_INT64_INFO.max).to_numpy()
        kth = block["kth"].fill_null(score_limits[0]).to_numpy()
        for row, indices, lower, upper in _scan_cells(page, queries, kth, score_limits):
            eligible = ids[indices] != query_ids[row] if exclude_self else slice(None)
            candidates = _prune_and_sort_candidates(
                indices[eligible], lower[eligible], upper[eligible], k
            )
            top_ids, scores = _refine_top_k(queries[row], exact, ids, *candidates, k)
            meets_cutoff = ~(
                (scores < kth[row]) | (scores == kth[row]) & (top_ids > kth_ids[row])
            )
            results.append(
                (
                    np.full(np.count_nonzero(meets_cutoff), query_ids[row]),
                    top_ids[meets_cutoff],
                    scores[meets_cutoff],
                )
            )
    return pa.table(
        [np.concatenate(column) for column in zip(*results)],
        ["query_id", "vec_id", "score"],
    )


def _scan_cells(
    page: pa.Table,
    queries: np.ndarray,
    kth: np.ndarray,
    score_limits: tuple[float, float],
) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the query row, candidate indices and score bounds for each query whose ``kth`` score may be reached."""
    dim = queries.shape[1]
    quantiles = pc.list_flatten(page["marks"]).to_numpy().reshape(dim, -1)
    cells = (
        np.frombuffer(page["cells"][0].as_buffer(), np.uint8)
        .reshape(-1, dim)
        .astype(np.intp)
    )
    low, high = (quantiles[np.arange(dim), edge] for edge in (cells, cells + 1))
    centre = (low + high) / 2
    radius = (high - low) / 2 + _SCORE_TOLERANCE * np.maximum(abs(low), abs(high))
    for start in range(0, len(queries), _QUERIES_PER_SCAN):
        batch_slice = slice(start, start + _QUERIES_PER_SCAN)
        query_batch = queries[batch_slice].astype(float)
        approx_scores = query_batch @ centre.T
        error_bounds = abs(query_batch) @ radius.T
        upper = np.maximum(approx_scores + error_bounds, score_limits[0])
        is_pruned = upper < kth[batch_slice, None].astype(float)
        for row in np.flatnonzero(~is_pruned.all(axis=1)):
            indices = np.flatnonzero(~is_pruned[row])
            lower = np.minimum(
                approx_scores[row, indices] - error_bounds[row, indices],
                score_limits[1],
            )
            yield start + row, indices, lower, upper[row, indices]


def _prune_and_sort_candidates(
    indices: np.ndarray, lower: np.ndarray, upper: np.ndarray, k: int
) -> tuple[np.ndarray, ...]:
    """Return the indices and upper bounds of candidates that can still reach the top k, highest upper bound first."""
    kth_lower_bound = np.partition(lower, -k)[-k] if len(indices) > k else -np.inf
    candidates = np.flatnonzero(~(upper < kth_lower_bound))
    order = candidates[np.argsort(-upper[candidates])]
    return indices[order], upper[order]


def _refine_top_k(
    query: np.ndarray,
    exact: np.ndarray,
    ids: np.ndarray,
    indices: np.ndarray,
    upper: np.ndarray,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top k ids and exact scores. Batches double in size, so many duplicates need only a few iterations."""
    top_ids = ids[:0]
    scores = np.empty(0, exact.dtype)
    offset = 0
    while offset < len(indices) and (len(top_ids) < k or upper[offset] >= scores[-1]):
        batch = indices[offset : max(2 * offset, _INITIAL_READ_SIZE)]
        top_ids = np.append(top_ids, ids[batch])
        scores = np.append(scores, _inner_products(exact[batch], query))
        top_indices = np.lexsort((~top_ids, scores))[::-1][:k]
        top_ids = top_ids[top_indices]
        scores = scores[top_indices]
        offset = offset + len(batch)
    return top_ids, scores


def _inner_products(vectors: np.ndarray, query: np.ndarray) -> np.ndarray:
    if (
        vectors.dtype == np.int64
        and (abs(vectors.astype(float)) @ abs(query.astype(float))).max()
        > _INT64_INFO.max / 2
    ):
        return np.clip(
            vectors.astype(object) @ query.astype(object),
            _INT64_INFO.min,
            _INT64_INFO.max,
        ).astype(np.int64)
    return (vectors * query).sum(axis=1)
