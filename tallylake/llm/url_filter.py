"""URL filtering by host and path rules and a blocklist of any size, implemented entirely with the DataFrame API.

The blocklist is summarised in a size-bounded blocked Bloom filter, which is broadcast and rules out most URLs during
the scan. Only possible matches are shuffled for an exact hash join against the blocklist.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from typing import Literal, NamedTuple
from uuid import uuid4

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    lit,
    nullif,
    pmod,
    regexp_extract,
    regexp_replace,
    rtrim,
    shiftright,
    sort_array,
    split,
    struct,
    translate,
    when,
    xxhash64,
)

from tallylake.operators.skew import MIN_SALTS, shuffle_partitions
from tallylake.storage import stage_with_counts

_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for referral tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|ref|fbclid|gclid)(=|$)"
# A block is one cache line of eight 64-bit words, and a key sets one bit in each word.
_BLOCK_WORDS = 8


class UrlRule(NamedTuple):
    """An allow or block rule matching URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path

    def fits(self) -> Column:
        return concat(lit("."), "host").endswith(f".{self.host}") & col(
            "path"
        ).startswith(self.path)


def extract_host(url: Column) -> Column:
    """Extract the host (after the first ``://``, up to ``/``, ``?`` or ``#``) and lowercase A-Z. Empty if missing."""
    return translate(
        _extract_url_part(url, 1), string.ascii_uppercase, string.ascii_lowercase
    )


def extract_path(url: Column) -> Column:
    """Extract the path (after the host, up to ``?`` or ``#``)."""
    return _extract_url_part(url, 2)


def canonicalize_url(url: Column) -> Column:
    """Return the canonical form of a URL, or null if it has no host.

    Strips the scheme, user info, ``www.``, default port, trailing slash, fragment and tracking parameters, and sorts
    the remaining query parameters.
    """
    host = regexp_replace(extract_host(url), r"^([^@]*@)?(www\.)?|\.?(:80|:443)?\z", "")
    params = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = nullif(array_join(sort_array(params), "&"), lit(""))
    return when(
        host != "",
        concat_ws("?", concat(host, rtrim(extract_path(url), lit("/"))), query),
    )


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)


class BlockedBloomFilter(NamedTuple):
    """A Bloom filter split into ``blocks`` blocks. ``rows`` stores the ``words`` of each non-empty ``block``."""

    rows: DataFrame
    blocks: int

    @classmethod
    def of(cls, keys: DataFrame, blocks: int) -> BlockedBloomFilter:
        """Build a filter from the ``key`` column. Map-side aggregation limits each task's output to ``blocks`` rows."""
        words = array(*map(bit_or, _bit_masks(col("key"))))
        return cls(
            keys.groupBy(_block_index(col("key"), blocks).alias("block")).agg(
                words.alias("words")
            ),
            blocks,
        )

    def probe(self, df: DataFrame, key: Column, output_column: str) -> DataFrame:
        """Add a boolean ``output_column`` that is false if the key is null or definitely not in the filter."""
        filter_df = broadcast(
            self.rows.select(struct("block", "words").alias(output_column))
        )
        joined = df.join(
            filter_df,
            _block_index(key, self.blocks) == col(output_column)["block"],
            "left",
        )
        might_contain = key.isNotNull() & col(output_column).isNotNull()
        for word, mask in enumerate(_bit_masks(key)):
            might_contain &= col(output_column)["words"][word].bitwiseAND(mask) != 0
        return joined.withColumn(output_column, might_contain)


def _block_index(key: Column, blocks: int) -> Column:
    return pmod(xxhash64(key), lit(blocks))


def _bit_masks(key: Column) -> list[Column]:
    """Return a single-bit mask per word, each selected by six bits of a second hash. Shift distances wrap modulo 64."""
    bit_offsets = (
        shiftright(xxhash64(key, lit(1)), 6 * word) % 64 for word in range(_BLOCK_WORDS)
    )
    return [
        call_function("shiftleft", lit(1).cast("long"), offset.cast("int"))
        for offset in bit_offsets
    ]


def classify_urls(
    pages: DataFrame,
    blocklist: DataFrame,
    rules: Sequence[UrlRule] = (),
    id_column: str = "page_id",
    bits_per_url: int = 16,
    max_blocks: int = 1 << 19,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule``, ``listed`` and ``verdict`` for each ``url``.

    The longest matching rule takes precedence, with ties broken by input order. If no rule matches, a URL is blocked
    when its canonical form equals that of a ``url`` in ``blocklist``. A null URL, or one without ``://``, has an empty
    host and path and is allowed. All rows are preserved, including duplicates, and duplicate blocklist entries have no
    effect. Other columns are kept, and existing columns with the output names are overwritten.

    The Bloom filter is capped at ``max_blocks`` blocks of 64 bytes. A larger blocklist only sends more false positives
    to the exact join.
    """
    keys = (
        blocklist.select(canonicalize_url(col("url")).alias("key")).distinct().dropna()
    )
    keys, counts = stage_with_counts(keys, keys="true")
    blocks = min(
        max_blocks,
        max(1, math.ceil(counts["keys"] * bits_per_url / (64 * _BLOCK_WORDS))),
    )

    key_col = f"_{uuid4().hex}"
    salt_col = f"_{uuid4().hex}"
    # Exploding a one-element array makes Catalyst compute the key once instead of inlining it into each filter.
    keyed = pages.withColumn(key_col, explode(array(canonicalize_url(col("url")))))
    probed = BlockedBloomFilter.of(keys, blocks).probe(
        keyed.drop("listed"), col(key_col), "listed"
    )

    # One URL may account for a large share of the table, so salt its rows by id and look it up once per salt.
    salt = pmod(xxhash64(id_column), lit(max(MIN_SALTS, shuffle_partitions(pages))))
    candidates = probed.filter("listed").drop("listed").withColumn(salt_col, salt)
    matches = (
        candidates.select(key_col, salt_col)
        .distinct()
        .join(keys.toDF(key_col).hint("shuffle_hash"), key_col)
    )
    checked = candidates.join(
        matches.withColumn("listed", lit(True)).hint("shuffle_hash"),
        [key_col, salt_col],
        "left",
    )
    flagged = (
        probed.filter("NOT listed")
        .unionByName(checked.drop(salt_col).fillna({"listed": False}))
        .drop(key_col)
    )

    sorted_rules = sorted(rules, key=lambda rule: -len(rule.name))
    matched_rule = coalesce(
        *(when(rule.fits(), rule.name) for rule in sorted_rules),
        lit(None).cast("string"),
    )
    blocklist_verdict = when(col("listed"), "block").otherwise("allow")
    verdict = coalesce(
        *(when(rule.fits(), rule.verdict) for rule in sorted_rules), blocklist_verdict
    )
    parsed = flagged.withColumns(
        {"host": extract_host(col("url")), "path": extract_path(col("url"))}
    )
    return parsed.withColumns({"rule": matched_rule, "verdict": verdict})
