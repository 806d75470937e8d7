"""Ordered window calculations per key that stay parallel under data skew.

A regular window sends all rows of a key to one task. This module detects hot keys by sampling and uses their sampled
rows as split points to divide their timelines into segments. The window then runs per segment, and a small table
carries each segment's aggregate forward to later segments. Sampling affects load balancing but never the result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from tallylake.functions.sql import Sql, with_columns, named_columns, quote_columns
from tallylake.operators.skew import broadcast_if_small, shuffle_partitions
from tallylake.storage import stage, stage_with_counts

SAMPLES_PER_PARTITION = 16
MIN_ROWS_PER_SAMPLE = 2000
# Keeps the split points small enough to broadcast, so rows are never shuffled on the hot key alone.
MAX_SAMPLES = 100_000
# A key is split once it would fill about half of an average partition.
MIN_SPLIT_POINTS = SAMPLES_PER_PARTITION // 2

_PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"


class Timelines:
    """Skew-resistant windows per ``key``, sorted by ``order_by``, which must have no ties. Null is a valid key value.

    ``profile_df`` is sampled to detect hot keys. It needs only the key and order columns, with roughly the same
    distribution as the rows to be processed, so a raw log can be used when those rows are expensive to derive.
    """

    def __init__(
        self, profile_df: DataFrame, key: Sequence[str], order_by: Sequence[str]
    ) -> None:
        self._key = quote_columns(key)
        self._order = quote_columns(order_by)
        self._cuts: DataFrame | None = None
        row_count = profile_df.count()
        sample_size = min(
            SAMPLES_PER_PARTITION * shuffle_partitions(profile_df),
            row_count // MIN_ROWS_PER_SAMPLE,
            MAX_SAMPLES,
        )
        self._search_steps = (2 * sample_size).bit_length()
        if sample_size >= MIN_SPLIT_POINTS:
            sample = profile_df.select(*key, *order_by).sample(
                sample_size / row_count, seed=1
            )
            split_points = sample.groupBy(
                *named_columns(_key=f"struct({self._key})")
            ).agg(
                *named_columns(_cuts=f"sort_array(collect_set(struct({self._order})))")
            )
            split_points, counts = stage_with_counts(
                split_points.filter(f"size(_cuts) >= {MIN_SPLIT_POINTS}"), keys="true"
            )
            self._cuts = broadcast_if_small(split_points) if counts["keys"] else None

    def with_previous(self, rows: DataFrame, name: str, value: Sql) -> DataFrame:
        """Add the last non-null ``value`` from the preceding rows with the same key."""
        return self._fold(
            rows,
            name,
            value,
            fold=lambda column: f"last({column}, true)",
            outcome=f"max_by({value}, struct({self._order})) FILTER (WHERE {value} IS NOT NULL)",
            combined=f"coalesce({name}, _carried)",
        )

    def with_earlier_count(
        self, rows: DataFrame, name: str, condition: Sql
    ) -> DataFrame:
        """Add the count of preceding rows with the same key that satisfy ``condition``."""
        return self._fold(
            rows,
            name,
            f"if({condition}, 1, 0)",
            fold=lambda column: f"sum({column})",
            outcome=f"count_if({condition})",
            combined=f"coalesce({name}, 0) + coalesce(_carried, 0)",
        )

    def _fold(
        self,
        rows: DataFrame,
        name: str,
        value: Sql,
        fold: Callable[[Sql], Sql],
        outcome: Sql,
        combined: Sql,
    ) -> DataFrame:
        if self._cuts is None:
            running_agg = f"{fold(value)} OVER (PARTITION BY {self._key} ORDER BY {self._order} {_PRECEDING_ROWS_FRAME})"
            return with_columns(
                with_columns(rows, **{name: running_agg}, _carried="NULL"),
                **{name: combined},
            ).drop("_carried")
        segmented = self._with_segments(rows)
        segment_aggs = (
            segmented.filter("_split")
            .groupBy("_key", "_segment")
            .agg(*named_columns(_outcome=outcome))
        )
        prefix_expr = f"{fold('_outcome')} OVER (PARTITION BY _key ORDER BY _segment {_PRECEDING_ROWS_FRAME})"
        prefix_aggs = stage(
            segment_aggs.select(
                "_key", "_segment", *named_columns(_carried=prefix_expr)
            )
        )
        running_agg = f"{fold(value)} OVER (PARTITION BY {self._key}, _segment ORDER BY {self._order} {_PRECEDING_ROWS_FRAME})"
        joined = with_columns(segmented, **{name: running_agg}).join(
            broadcast_if_small(prefix_aggs), ["_key", "_segment"], "left"
        )
        return with_columns(joined, **{name: combined}).select(*rows.columns, name)

    def _with_segments(self, rows: DataFrame) -> DataFrame:
        """Add each row's segment index, the number of split points at or before it, using an unrolled binary search."""
        keyed = with_columns(rows, _key=f"struct({self._key})").join(
            self._cuts, "_key", "left"
        )
        keyed = with_columns(
            keyed,
            _split="_cuts IS NOT NULL",
            _place=f"struct({self._order})",
            _segment="0",
        )
        for step in (1 << bit for bit in reversed(range(self._search_steps))):
            keyed = with_columns(
                keyed,
                _segment=f"_segment + if(get(_cuts, _segment + {step - 1}) <= _place, {step}, 0)",
            )
        return keyed.drop("_cuts", "_place")
