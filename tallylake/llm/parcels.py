"""Compact shuffle encoding for operators that emit a record for every word of a corpus.

One Spark row per record would be several times larger than the text. Instead, each task packs all records for a shard
into a single row (a message) and strips the leading zero bytes of every integer. Spark groups the messages by shard.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallylake.llm.arrays import (
    LOW_BYTE_MASKS,
    RaggedArray,
    binary_array,
    to_byte_arrays,
    sliding_uint64_view,
    lengths_to_offsets,
    run_start_mask,
)

MESSAGE_DDL = "shard long, kind long, sender long, widths binary, digits binary"
MESSAGE_SCHEMA = pa.schema(
    {
        "shard": pa.int64(),
        "kind": pa.int64(),
        "sender": pa.int64(),
        "widths": pa.binary(),
        "digits": pa.binary(),
    }
)
# Bytes needed to store an integer, indexed by its float32 exponent.
_BYTE_WIDTH_BY_EXPONENT = np.clip((np.arange(256) - 119) // 8, 0, 8).astype(np.uint8)


def assign_shards(hashes: np.ndarray, num_shards: int) -> np.ndarray:
    """Partition 64-bit hashes into equal ranges, so sorted hashes map to sorted shard ids."""
    return (((hashes >> 32) * np.uint64(num_shards)) >> 32).astype(
        np.min_scalar_type(num_shards)
    )


class RecordCodec(NamedTuple):
    """Codec for one kind of record, consisting of ``fields`` unsigned 64-bit integers.

    If ``ascending``, the first field is delta-encoded, which is compact when it is sorted.
    """

    kind: int
    fields: int
    ascending: bool = False

    def pack(
        self,
        shard_ids: np.ndarray | int,
        columns: Sequence[np.ndarray],
        sender: int = 0,
    ) -> pa.RecordBatch:
        """Encode records as one message per non-empty shard, preserving their order within each message."""
        shard_ids = np.broadcast_to(shard_ids, len(columns[0]))
        sort_order = (
            np.argsort(shard_ids, kind="stable")
            if np.any(shard_ids[1:] < shard_ids[:-1])
            else slice(None)
        )
        shard_ids = shard_ids[sort_order]
        message_starts = np.flatnonzero(run_start_mask(shard_ids))
        values = np.empty((len(shard_ids), self.fields), "<u8")
        for field, column in enumerate(columns):
            values[:, field] = column[sort_order]
        if self.ascending:
            base_values = values[message_starts, 0]
            values[1:, 0] = np.diff(values[:, 0])
            values[message_starts, 0] = base_values

        widths = _BYTE_WIDTH_BY_EXPONENT.take(
            values.astype(np.float32).view(np.int32) >> 23
        )
        byte_offsets = lengths_to_offsets(widths.ravel())
        value_bytes = np.empty(byte_offsets[-1] + 8, np.uint8)
        # Each value is written as a full 8 bytes; the next value then overwrites its leading zero bytes.
        sliding_uint64_view(value_bytes)[byte_offsets[:-1]] = values.ravel()
        width_pairs = np.pad(widths, [(0, 0), (0, self.fields % 2)]).view("<u2")
        nibbles = (width_pairs | width_pairs >> 4).astype(np.uint8)
        bounds = np.append(message_starts, len(shard_ids))
        payloads = RaggedArray(nibbles.ravel(), bounds * nibbles.shape[1]), RaggedArray(
            value_bytes, byte_offsets[bounds * self.fields]
        )
        headers = (
            shard_ids[message_starts].astype(np.int64),
            np.full(len(message_starts), self.kind),
            np.full(len(message_starts), sender),
        )
        return pa.record_batch(
            [*headers, *map(binary_array, payloads)], schema=MESSAGE_SCHEMA
        )

    def unpack(self, messages: pa.Table | pa.RecordBatch) -> np.ndarray:
        """Decode the messages of this kind into one array per field."""
        messages = self.among(messages)
        nibbles, value_bytes = (
            to_byte_arrays(messages[name].combine_chunks()).values
            for name in ("widths", "digits")
        )
        width_pairs = nibbles.reshape(-1, (self.fields + 1) // 2)
        widths = [
            width_pairs[:, field // 2] >> field % 2 * 4 & 15
            for field in range(self.fields)
        ]
        byte_offsets = lengths_to_offsets(sum(widths))[:-1]
        values = sliding_uint64_view(np.pad(value_bytes, (0, 8)))
        columns = np.empty((self.fields, len(width_pairs)), np.uint64)
        for column, width in zip(columns, widths):
            np.bitwise_and(values[byte_offsets], LOW_BYTE_MASKS.take(width), out=column)
            byte_offsets += width
        if self.ascending:
            record_counts = self._sizes(messages)
            message_starts = lengths_to_offsets(record_counts)[:-1]
            prefix_sums = np.cumsum(columns[0])
            columns[0] = prefix_sums - np.repeat(
                prefix_sums[message_starts] - columns[0, message_starts], record_counts
            )
        return columns

    def senders(self, messages: pa.Table) -> np.ndarray:
        """Return the sender of each record, aligned with the output of ``unpack``."""
        messages = self.among(messages)
        return np.repeat(messages["sender"].to_numpy(), self._sizes(messages))

    def among(self, messages: pa.Table | pa.RecordBatch) -> pa.Table:
        return pa.table(messages).filter(pc.equal(messages["kind"], self.kind))

    def _sizes(self, messages: pa.Table) -> np.ndarray:
        return pc.binary_length(messages["widths"]).to_numpy() // (
            (self.fields + 1) // 2
        )
