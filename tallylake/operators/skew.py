"""Skew-resistant joins for data where a hot key, such as a reseller or a currency, has a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, expr, lit, struct
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from tallylake.functions.sql import (
    Sql,
    with_columns,
    named_columns,
    quote_columns,
    total,
)

MAX_BROADCAST_BYTES = 32 << 20
MIN_SALTS = 64
SALT_COLUMN = "_salt"
# The Bloom filter uses 16 bits per key, capped at this many 64-bit words.
MAX_FILTER_WORDS = 1 << 22
_KEYS_PER_WORD = 4
_SATURATION_KEYS_PER_WORD = 32


def shuffle_partitions(rows: DataFrame) -> int:
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _total_bytes(df: DataFrame) -> Sql:
    variable_width_types = (StringType, ArrayType, MapType, StructType)
    lengths = [
        f"coalesce(octet_length(cast(`{field.name}` AS string)), 0)"
        for field in df.schema
        if isinstance(field.dataType, variable_width_types)
    ]
    return total(" + ".join([f"{16 * len(df.columns)}L", *lengths]))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Triggers one Spark job."""
    return df.selectExpr(_total_bytes(df)).first()[0] <= MAX_BROADCAST_BYTES


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint if ``df`` is small enough; otherwise return it unchanged for a shuffle join."""
    return broadcast(df) if fits_broadcast(df) else df


def with_salt(
    rows: DataFrame, spread_by: Sequence[str], num_salts: int | None = None
) -> DataFrame:
    """Add a salt column that splits any group evenly. It is hash-based, so it is deterministic across task retries."""
    num_salts = num_salts or max(MIN_SALTS, shuffle_partitions(rows))
    return with_columns(
        rows,
        **{SALT_COLUMN: f"pmod(xxhash64({quote_columns(spread_by)}), {num_salts})"},
    )


def salted_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a large lookup table that is unique on ``key``, salting the join key with a hash of ``spread_by``.

    Lookup rows are replicated only for the salts that occur with their key, so non-skewed keys add no overhead.
    ``rows`` is evaluated twice, so the ``spread_by`` columns (all columns by default) must be deterministic.
    """
    salted = with_salt(rows, spread_by or rows.columns)
    salted_lookup = salted.select(*key, SALT_COLUMN).distinct().join(lookup, list(key))
    return salted.join(salted_lookup, [*key, SALT_COLUMN], how).drop(SALT_COLUMN)


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    key: Sequence[str],
    how: str = "left",
    spread_by: Sequence[str] | None = None,
) -> DataFrame:
    """Join to a lookup table that is unique on ``key``, using a broadcast join if it fits and a salted join if not."""
    if fits_broadcast(lookup):
        return rows.join(broadcast(lookup), list(key), how)
    return salted_join(rows, lookup, key, how, spread_by)


def partitioned_left_join(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], partition_by: Sequence[str]
) -> DataFrame:
    """Left join to a table that is unique on ``key``, partitioning the output by ``partition_by``, a subset of ``key``.

    A regular join shuffles on the full key, so repartitioning would need a second shuffle. Instead, both sides are
    unioned, each lookup row is sorted before its matching rows, and a window forward-fills its values.
    """
    left = rows.select(*key, struct(*rows.drop(*key).columns).alias("_row"))
    right = lookup.dropna(subset=list(key)).select(
        *key, struct(*lookup.drop(*key).columns).alias("_match")
    )
    unioned = left.unionByName(right, allowMissingColumns=True).repartition(
        *partition_by
    )
    window = f"OVER (PARTITION BY {quote_columns(key)} ORDER BY _match IS NULL ROWS UNBOUNDED PRECEDING)"
    return (
        with_columns(unioned, _match=f"first(_match) {window}")
        .filter("_row IS NOT NULL")
        .select(*key, "_row.*", "_match.*")
    )


def apply_bloom_filter(rows: DataFrame, keys: DataFrame, count: int) -> DataFrame:
    """Filter ``rows`` against ``count`` keys during the scan, without a shuffle. May return false positives.

    Each key sets four bits in one word of a size-capped Bloom filter. If the keys would saturate the filter,
    ``rows`` is returned unfiltered.
    """
    num_words = min(count // _KEYS_PER_WORD + 1, MAX_FILTER_WORDS)
    if count > num_words * _SATURATION_KEYS_PER_WORD:
        return rows
    key_hash = f"xxhash64({quote_columns(keys.columns)})"
    word_index = f"({key_hash} >>> 24) % {num_words}"
    bitmask = " | ".join(
        f"shiftleft(1L, int(({key_hash} >> {6 * i}) & 63))" for i in range(4)
    )
    bloom_filter = broadcast(
        keys.groupBy(*named_columns(_word=word_index)).agg(
            *named_columns(_bits=f"bit_or({bitmask})")
        )
    )
    return rows.join(
        bloom_filter,
        expr(f"_word = {word_index} AND (~_bits & ({bitmask})) = 0"),
        "left_semi",
    )


class KeyFilter:
    """Filters a large stored table at scan time to the rows matching a much smaller batch of distinct keys.

    The keys are broadcast when small enough, to avoid shuffling the table. If the first key column is temporal or
    numeric, its range is also pushed down to the scan, which skips the files of unrelated periods.
    """

    def __init__(self, keys: DataFrame) -> None:
        first_column, data_type = keys.dtypes[0]
        bound_exprs = f"string(min({first_column}))", f"string(max({first_column}))"
        size_bytes, self._count, lower, upper = keys.selectExpr(
            _total_bytes(keys), "count(*)", *bound_exprs
        ).first()
        self.is_broadcast = size_bytes <= MAX_BROADCAST_BYTES
        self._keys = broadcast(keys) if self.is_broadcast else keys
        self._in_range = lit(True)
        if data_type != "string":
            self._in_range = col(first_column).between(
                lit(lower).cast(data_type), lit(upper).cast(data_type)
            )

    def exactly(self, rows: DataFrame) -> DataFrame:
        """Return only the matching rows, using a semi join. Intended for tables with few rows per key."""
        return rows.filter(self._in_range).join(
            self._keys, self._keys.columns, "left_semi"
        )

    def at_least(self, rows: DataFrame) -> DataFrame:
        """Prefilter without a shuffle, allowing false positives. Intended for raw logs that are aggregated next."""
        if self.is_broadcast:
            return self.exactly(rows)
        return apply_bloom_filter(rows.filter(self._in_range), self._keys, self._count)
