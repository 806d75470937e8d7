"""Views of an Arrow batch as flat numpy arrays, for the work that operators do inside a task."""

from __future__ import annotations

from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

BLOCK_BYTES = 1 << 20
_ROW_OVERHEAD_BYTES = 256
_MIN_SLOTS = 1 << 12

_SPACE = 0x20
_LOWER_CASE = bytes(range(256)).lower()
# Byte translations that lower-case A-Z and turn whatever separates words into a space.
SPLIT_AT_SPACES = bytes(
    _SPACE if 0x09 <= byte <= 0x0D else byte for byte in _LOWER_CASE
)
SPLIT_AT_PUNCTUATION = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else _SPACE for byte in _LOWER_CASE
)

LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class RaggedArray(NamedTuple):
    """Rows of different lengths: row i is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row of each value."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.lengths)

    def sums(self) -> np.ndarray:
        """The sum of each row, 0 for an empty one."""
        totals = np.zeros(len(self.offsets) - 1, self.values.dtype)
        filled = self.lengths > 0
        totals[filled] = np.add.reduceat(self.values, self.offsets[:-1][filled])
        return totals


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    offsets[1:] = lengths
    return np.cumsum(offsets, out=offsets)


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """True where any of the columns differs from the position before."""
    starts = np.ones(len(columns[0]), bool)
    starts[1:] = np.logical_or.reduce([column[1:] != column[:-1] for column in columns])
    return starts


def block_slices(values: pa.Array, block_bytes: int = BLOCK_BYTES) -> list[slice]:
    """Even runs of whole texts or lists, each at most ``block_bytes`` plus the size of its last value."""
    measure = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    starts = lengths_to_offsets(
        measure(values).fill_null(0).to_numpy().astype(np.int64) + _ROW_OVERHEAD_BYTES
    )[:-1]
    total = starts.max(initial=0) + 1
    cuts = np.flatnonzero(
        run_start_mask(starts * -(-total // block_bytes) // total)
    ).tolist()
    return [slice(*ends) for ends in pairwise([*cuts, len(values)])]


def to_byte_arrays(texts: pa.Array) -> RaggedArray:
    """The bytes of each string or binary value; none for a null."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return RaggedArray(
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(data: RaggedArray) -> pa.Array:
    """Each row's memory as one binary value."""
    offsets = data.offsets.astype(np.int64) * data.values.itemsize
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.ascontiguousarray(data.values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def sliding_uint64_view(
    padded: bytes | np.ndarray, byte_order: str = "<u8"
) -> np.ndarray:
    """The 64-bit number that starts at each byte but the last seven. The numbers overlap, and nothing is copied."""
    return np.ndarray(len(padded) - 7, byte_order, padded, strides=1)


def interleave(choice: np.ndarray, if_true: pa.Array, if_false: pa.Array) -> pa.Array:
    """Put back in order the results for the two parts into which ``choice`` split an array."""
    places = np.where(choice, np.cumsum(choice), len(if_true) + np.cumsum(~choice)) - 1
    return pa.concat_arrays([if_true, if_false]).take(places)


def combine_hashes(hashes: np.ndarray, values: np.ndarray | int) -> np.ndarray:
    """Fold one more value into each 64-bit hash. The multipliers are those of the SplitMix64 generator."""
    mixed = hashes * np.uint64(0x9E3779B97F4A7C15)
    mixed += values
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= np.uint64(multiplier)
    mixed ^= mixed >> 31
    return mixed


class HashIndex:
    """Finds 64-bit hashes among ``keys``, all at once. ``examples`` has for each key one place that holds its value.

    Every key is written to a slot of a table, and those that lose theirs to another go to a further, smaller one.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.keys, self._tables = keys, []
        self.examples = places = np.arange(len(keys))
        while len(places):
            table = np.full(
                max(1 << (2 * len(places)).bit_length(), _MIN_SLOTS), -1, np.int32
            )
            slots = _probe_slots(keys, table, len(self._tables))
            table[slots] = places
            winners = table.take(slots)
            losers = np.flatnonzero(self.keys.take(winners) != keys)
            settled = places
            places = places.take(losers)
            keys = keys.take(losers)
            self.examples[settled if self._tables else slice(None)] = winners
            self._tables.append(table)

    def __len__(self) -> int:
        return len(self.keys)

    def __reduce__(self) -> tuple:
        """Only the keys are broadcast. The tables are several times larger, and quickly rebuilt."""
        return HashIndex, (self.keys,)

    def find(self, wanted: np.ndarray, attempt: int = 0) -> np.ndarray:
        """A place of each wanted hash among the keys, or -1."""
        if attempt == len(self._tables) or not len(wanted):
            return np.full(len(wanted), -1)
        places = (
            self._tables[attempt]
            .take(_probe_slots(wanted, self._tables[attempt], attempt))
            .astype(np.intp)
        )
        displaced = np.flatnonzero((self.keys.take(places) != wanted) & (places >= 0))
        places[displaced] = self.find(wanted.take(displaced), attempt + 1)
        return places


def _probe_slots(hashes: np.ndarray, table: np.ndarray, attempt: int) -> np.ndarray:
    return (combine_hashes(hashes, attempt) if attempt else hashes).view(
        np.int64
    ) & len(table) - 1


class HashedWords(NamedTuple):
    """A 64-bit hash of each lower-cased word, by text, and where the word lies in the texts' bytes."""

    hashes: RaggedArray
    starts: np.ndarray
    ends: np.ndarray


def find_words(texts: pa.Array, splitting: bytes = SPLIT_AT_SPACES) -> HashedWords:
    data, offsets = to_byte_arrays(texts)
    folded = data.tobytes().translate(splitting) + b" " * 8
    in_word = np.frombuffer(folded, np.uint8, len(data) + 1) != _SPACE
    continues = in_word.copy()
    continues[1:] &= in_word[:-1]
    continues[offsets] = False
    starts = np.flatnonzero(in_word > continues)
    ends = np.flatnonzero(in_word[:-1] > continues[1:]) + 1
    return HashedWords(
        RaggedArray(
            _hash_spans(folded, starts, ends - starts), np.searchsorted(starts, offsets)
        ),
        starts,
        ends,
    )


def _hash_spans(padded: bytes, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Hash all words at once, eight bytes per step. The few long ones are hashed singly."""
    eight_bytes = sliding_uint64_view(padded)
    hashes = combine_hashes(
        lengths.view(np.uint64),
        eight_bytes[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)],
    )
    longer = np.flatnonzero(lengths > 8)
    for done in range(8, _LONG_WORD_BYTES, 8):
        left = lengths[longer] - done
        hashes[longer] = combine_hashes(
            hashes[longer],
            eight_bytes[starts[longer] + done] & LOW_BYTE_MASKS[np.minimum(left, 8)],
        )
        longer = longer[left > 8]
    for word in longer:
        hashes[word] = xxhash.xxh3_64_intdigest(
            padded[starts[word] : starts[word] + lengths[word]]
        )
    return hashes
