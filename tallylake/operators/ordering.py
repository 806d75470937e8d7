"""Global row numbering and order statistics for data too large to sort in a single task."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame

from tallylake.functions.sql import with_columns, named_columns, quote_columns
from tallylake.storage import get_shared_folder

# monotonically_increasing_id() stores the per-partition row index in this many low bits, and the partition id above.
_ROW_BITS = 33
_BAND_BITS = 12


def with_row_number(
    df: DataFrame, order_by: Sequence[Column], output_column: str = "position"
) -> DataFrame:
    """Sort globally and add consecutive row numbers starting at 1. ``order_by`` must not produce ties.

    The sort is range-partitioned, and only per-partition row counts are collected to compute partition offsets.
    The result preserves its partitioning, so output files retain the sort order when read in file name order.
    """
    get_shared_folder(df.sparkSession)
    indexed = with_columns(
        df.orderBy(*order_by), _place="monotonically_increasing_id()"
    ).checkpoint()
    indexed = with_columns(
        indexed,
        _partition=f"int(_place >> {_ROW_BITS})",
        _place=f"_place & {(1 << _ROW_BITS) - 1}",
    )
    partition_sizes = dict(indexed.groupBy("_partition").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=1,
    )
    row_number_expr = (
        f"from_json('{list(offsets)}', 'array<bigint>')[_partition] + _place"
    )
    return indexed.select(
        *named_columns(**{output_column: row_number_expr}), *df.columns
    )


def exact_percentile(
    histogram: DataFrame,
    key: Sequence[str],
    value_column: str,
    count_column: str,
    percentile: int,
) -> DataFrame:
    """Return the value at rank ceil(percentile * n / 100) for each key, from a histogram of integer values.

    The first pass finds the 4096-value band containing the target rank and the second searches within that band, so
    no task has to sort an entire group.
    """
    partition_by = quote_columns(key)
    banded = with_columns(histogram, _band=f"{value_column} >> {_BAND_BITS}")
    bands = with_columns(
        banded.groupBy(*key, "_band").agg(*named_columns(_rows=f"sum({count_column})")),
        _wanted=f"(sum(_rows) OVER (PARTITION BY {partition_by}) * {percentile} + 99) DIV 100"
        f" - sum(_rows) OVER (PARTITION BY {partition_by} ORDER BY _band) + _rows",
    )
    candidates = banded.join(
        bands.filter("_wanted BETWEEN 1 AND _rows"), [*key, "_band"]
    )
    flagged = with_columns(
        candidates,
        _reached=f"sum({count_column}) OVER (PARTITION BY {partition_by} ORDER BY {value_column}) >= _wanted",
    )
    return (
        flagged.filter("_reached")
        .groupBy(*key)
        .agg(*named_columns(**{value_column: f"min({value_column})"}))
    )
