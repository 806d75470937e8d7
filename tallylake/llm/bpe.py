"""Byte-level BPE encoding and decoding, run as DuckDB queries inside each Spark task without a shuffle.

Each task pre-tokenises its texts and applies BPE merges once per distinct pre-token, using a recursive CTE with one
row per token position. Decoding joins ids to their bytes and concatenates them with an ordered aggregate.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.llm.arrays import (
    RaggedArray,
    binary_array,
    block_slices,
    to_byte_arrays,
    interleave,
    lengths_to_offsets,
)
from tallylake.llm.frames import with_arrow_columns, share
from tallylake.llm.pretokens import (
    SPLIT_PATTERN,
    PreTokenCache,
    Merges,
    merge_tokens,
    pre_tokenize,
)

# The query runs one iteration per merge, so its cost is quadratic in word length. Longer words use a heap-based merge.
MAX_SQL_WORD_BYTES = 256
_BLOCK_BYTES = 4 << 20
_IDS_PER_QUERY = 1 << 18

# Each row is a token spanning bytes [start, stop). A merge extends the right token's row and drops the left one.
BPE_MERGE_SQL = """
WITH RECURSIVE state(word, start, stop, token, next_token, is_final) AS (
    SELECT word, start, start + 1, token, next_token, false FROM positions
    UNION ALL
    SELECT
        state.word,
        CASE WHEN state.start = pair.stop THEN pair.start ELSE state.start END,
        state.stop,
        CASE WHEN state.start = pair.stop THEN pair.rank ELSE state.token END,
        CASE WHEN state.stop = pair.start THEN pair.rank ELSE state.next_token END,
        pair.word IS NULL
    FROM state
    LEFT JOIN (
        SELECT word, (best >> 32)::INT AS rank, (best >> 16 & 65535)::INT AS start, (best & 65535)::INT AS stop
        FROM (
            SELECT word, min((rank::BIGINT << 32) + (start << 16) + stop) AS best
            FROM state JOIN merges USING (token, next_token)
            WHERE NOT is_final
            GROUP BY word
        )
    ) AS pair ON pair.word = state.word
    WHERE NOT state.is_final AND state.start IS DISTINCT FROM pair.start
)
SELECT word, token FROM state WHERE is_final ORDER BY word, start
"""

DECODE_SQL = """
SELECT text, unhex(string_agg(piece, '' ORDER BY position)) AS decoded, count(*) AS known
FROM ids JOIN pieces USING (token)
GROUP BY text
"""


@dataclass(frozen=True)
class RankedVocabulary:
    """A BPE vocabulary: token bytes mapped to ranks, which are also the token ids, and the pre-tokenisation regex."""

    ranks: dict[bytes, int]
    pattern: str = SPLIT_PATTERN

    @classmethod
    def read(cls, path: str | Path, pattern: str = SPLIT_PATTERN) -> RankedVocabulary:
        """Load a ``.tiktoken`` file, which has one base64-encoded token and its rank per line."""
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        return cls(
            {base64.b64decode(piece): int(rank) for piece, rank in filter(None, lines)},
            pattern,
        )


def encode(
    docs: DataFrame, vocabulary: RankedVocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode each text into a ``token_ids`` column, without truncation or special tokens.

    A null or empty text yields an empty array. Returns one row per input row, including duplicates. Other columns are
    preserved, and an existing ``token_ids`` column is replaced.
    """
    schema = "token_ids array<int>"
    return _with_codec(
        docs,
        text_col,
        vocabulary,
        lambda codec, texts: [_to_list_array(codec.encode(texts))],
        schema,
    )


def decode(
    df: DataFrame, vocabulary: RankedVocabulary, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode token ids to bytes, adding or replacing ``decoded``. A null array or a null or unknown id yields null."""
    return _with_codec(
        df,
        ids_col,
        vocabulary,
        lambda codec, id_lists: [codec.decode(id_lists)],
        "decoded binary",
    )


def round_trip(
    docs: DataFrame, vocabulary: RankedVocabulary, text_col: str = "text"
) -> DataFrame:
    """Encode and decode in one pass, adding or replacing ``n_tokens``, ``packed_ids`` and ``decoded``.

    ``packed_ids`` holds the ids as little-endian unsigned 32-bit integers, ready to be written to a training file.
    """

    def encode_and_decode(codec: _Codec, texts: pa.Array) -> Sequence:
        ids = codec.encode(texts)
        return (
            ids.lengths,
            binary_array(RaggedArray(ids.values.astype("<u4"), ids.offsets)),
            codec.decode(_to_list_array(ids)),
        )

    return _with_codec(
        docs,
        text_col,
        vocabulary,
        encode_and_decode,
        "n_tokens long, packed_ids binary, decoded binary",
    )


def _with_codec(
    df: DataFrame,
    input_col: str,
    vocabulary: RankedVocabulary,
    block_fn: Callable[[_Codec, pa.Array], Sequence],
    schema: str,
) -> DataFrame:
    get_codec_args = share(
        df.sparkSession, (vocabulary, _merge_table(vocabulary.ranks))
    )

    def process_blocks(blocks: Iterator[pa.Array]) -> Iterator[Sequence]:
        with closing(_Codec(*get_codec_args())) as codec:
            for block in blocks:
                yield block_fn(codec, block)

    return with_arrow_columns(df, col(input_col), process_blocks, schema, _BLOCK_BYTES)


def _merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Build the BPE merge table: each token pair whose concatenation is also a token, with the merged token's rank."""
    splits = (
        (piece[:i], piece[i:], rank)
        for piece, rank in ranks.items()
        for i in range(1, len(piece))
    )
    merges = [
        (ranks[left], ranks[right], rank)
        for left, right, rank in splits
        if left in ranks and right in ranks
    ]
    return pa.table(
        list(np.array(merges, np.int32).reshape(-1, 3).T),
        ["token", "next_token", "rank"],
    )


def _to_list_array(ids: RaggedArray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(ids.offsets, pa.int32()), pa.array(ids.values, pa.int32())
    )


class _Codec:
    """A per-task BPE codec that holds the vocabulary in an in-memory DuckDB, with one thread and no disk spill."""

    def __init__(self, vocabulary: RankedVocabulary, merge_table: pa.Table) -> None:
        ranks = vocabulary.ranks
        self._pattern = vocabulary.pattern
        self._merge_table = merge_table
        self._byte_tokens = np.array(
            [ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._tokens_of = PreTokenCache(self._merge, pa.list_(pa.int32()))
        self._connection = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        pieces = pa.table(
            {
                "token": pa.array(ranks.values(), pa.int32()),
                "piece": [piece.hex() for piece in ranks],
            }
        )
        for name, table in (("merges", merge_table), ("pieces", pieces)):
            self._connection.register("given", table)
            self._connection.execute(f"CREATE TABLE {name} AS FROM given")

    def close(self) -> None:
        self._connection.close()
        self._tokens_of = None

    def encode(self, texts: pa.Array) -> RaggedArray:
        unique_words, word_indices = pre_tokenize(texts, self._pattern)
        tokens = self._tokens_of(unique_words).take(word_indices.values)
        return RaggedArray(
            tokens.values.to_numpy(), tokens.offsets.to_numpy()[word_indices.offsets]
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                self._concatenate(id_lists[block])
                for block in block_slices(id_lists, _IDS_PER_QUERY)
            ]
        )

    def _concatenate(self, id_lists: pa.Array) -> pa.Array:
        tokens = id_lists.flatten()
        lengths = pc.list_value_length(id_lists)
        text_indices = np.arange(len(id_lists), dtype=np.int32)
        token_to_text = np.repeat(text_indices, lengths.fill_null(0).to_numpy())
        ids = pa.table(
            {
                "text": token_to_text,
                "position": np.arange(len(tokens), dtype=np.int32),
                "token": tokens,
            }
        )
        joined = self._query(DECODE_SQL, "ids", ids)
        joined = joined.take(pc.index_in(text_indices, joined["text"].combine_chunks()))
        is_complete = pc.equal(joined["known"].fill_null(0), lengths)
        return pc.if_else(
            is_complete, joined["decoded"].cast(pa.binary()).fill_null(b""), None
        ).combine_chunks()

    def _merge(self, words: pa.Array) -> pa.Array:
        is_long = pc.binary_length(words).to_numpy() > MAX_SQL_WORD_BYTES
        short_words = to_byte_arrays(words.filter(~is_long))
        token_to_word = short_words.rows.astype(np.int32)
        tokens = self._byte_tokens[short_words.values]
        next_tokens = np.roll(tokens, -1)
        next_tokens[short_words.offsets[1:] - 1] = -1
        starts = (np.arange(len(tokens)) - short_words.offsets[token_to_word]).astype(
            np.int32
        )
        positions = pa.table(
            {
                "word": token_to_word,
                "start": starts,
                "token": tokens,
                "next_token": next_tokens,
            }
        )
        sql_merged = self._query(BPE_MERGE_SQL, "positions", positions)
        token_counts = np.bincount(
            sql_merged["word"].to_numpy(), minlength=len(short_words.lengths)
        )

        long_words = (
            self._byte_tokens[list(word)].tolist()
            for word in words.filter(is_long).to_pylist()
        )
        heap_merged = pa.array(
            [merge_tokens(word, self._merges) for word in long_words],
            pa.list_(pa.int32()),
        )
        return interleave(
            is_long,
            heap_merged,
            _to_list_array(
                RaggedArray(
                    sql_merged["token"].to_numpy(), lengths_to_offsets(token_counts)
                )
            ),
        )

    @cached_property
    def _merges(self) -> Merges:
        columns = (column.to_numpy().tolist() for column in self._merge_table.columns)
        return {(left, right): (rank, rank) for left, right, rank in zip(*columns)}

    def _query(self, sql: str, view_name: str, table: pa.Table) -> pa.Table:
        self._connection.register(view_name, table)
        return self._connection.sql(sql).to_arrow_table()
