"""Pre-tokenization for byte-level BPE vocabularies, with a cache of results per pre-token."""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Mapping
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from tallylake.llm.arrays import RaggedArray, binary_array, to_byte_arrays, interleave

# The pre-tokenization pattern used to train the public byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# Letters and numbers assigned after Unicode 16. The regex package recognizes them, but the reference tokenizers treat
# them as unassigned and split them like punctuation.
_POST_UNICODE_16_RANGES = """
    0558 058B-058C 088F 0C5C 0CDC 208F 209D-209F A7CE-A7CF A7D2 A7D4 A7DD A7E2 A7F1 AB6C-AB6D 107BB-107BF 10940-10959
    10EC5-10EC7 10ED9-10EEE 11B0A 11DB0-11DDB 11DE0-11DE9 11DF1 1246F 12475-1247F 12550-12686 16EA0-16EB8 16EBB-16ED3
    16FF2-16FF6 187F8-187FF 18CD6-18CDA 18D09-18D20 18D80-18DF2 18E00-19191 191A0-191D2 1B123-1B128 1B168 1D6A6
    1DF1F-1DF24 1DF2B-1DF81 1DF90-1DF96 1DFCD-1DFFF 1E6C0-1E6DE 1E6E0-1E6E2 1E6E4-1E6E5 1E6E7-1E6ED 1E6F0-1E6F4
    1E6FE-1E6FF 2B73A-2B73F 2B81E 2CEA2-2CEAD 323B0-33479 3D000-3FC3F
"""
_POST_UNICODE_16_CLASS = (
    "["
    + regex.sub(
        r"\s*(\w+)\s*", lambda match: chr(int(match[1], 16)), _POST_UNICODE_16_RANGES
    )
    + "]"
)
_UNICODE_16_SPLIT_PATTERN = "(?V1)" + regex.sub(
    r"\\p\{[LN]\}",
    lambda match: f"[{match[0]}--{_POST_UNICODE_16_CLASS}]",
    SPLIT_PATTERN,
)
_BINARY_LIST_TYPE = pa.list_(pa.binary())

# Maps a pair of adjacent tokens to (merge rank, merged token).
Merges = Mapping[tuple[int, int], tuple[int, int]]


def tokenizer_file(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: the TOKENIZER_DIR environment variable)."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


class PreTokens(NamedTuple):
    """Dictionary-encoded pre-tokens: the ``distinct`` values, and each text as indices into that array."""

    distinct: pa.Array
    texts: RaggedArray


def pre_tokenize(texts: pa.Array, pattern: str = SPLIT_PATTERN) -> PreTokens:
    """Split each text into the matches of ``pattern``. Null texts produce no pre-tokens.

    With the default pattern, a match starts at every space before a visible ASCII character, and at every ASCII
    non-letter after an ASCII letter. Texts are split at those boundaries first, so the pattern runs only once per
    distinct segment and is skipped for segments that are a single ASCII word.
    """
    data, offsets = to_byte_arrays(texts)
    is_default_pattern = pattern == SPLIT_PATTERN
    is_boundary = np.zeros(len(data) + 1, bool)
    if is_default_pattern:
        is_letter = (data | 0x20) - np.uint8(0x61) < 26
        is_boundary[:-2] = (data[:-1] == 0x20) & (data[1:] > 0x20) & (data[1:] < 0x7F)
        is_boundary[offsets - 1] = (
            False  # The byte after a text's last byte belongs to the next text.
        )
        is_boundary[1:-1] |= is_letter[:-1] & ~is_letter[1:] & (data[1:] < 0x80)
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    segments = binary_array(RaggedArray(data, boundaries)).dictionary_encode()

    is_word = (
        pc.match_substring_regex(segments.dictionary, "^ ?[A-Za-z]+$").to_numpy(False)
        & is_default_pattern
    )
    words = segments.dictionary.filter(is_word)
    other_segments = segments.dictionary.filter(~is_word)
    has_post_unicode_16 = (
        is_default_pattern
        and pc.any(
            pc.match_substring_regex(
                other_segments.view(pa.string()), _POST_UNICODE_16_CLASS
            )
        ).as_py()
    )
    find_all = regex.compile(
        _UNICODE_16_SPLIT_PATTERN if has_post_unicode_16 else pattern
    ).findall
    regex_matches = pa.array(
        [
            find_all(segment.decode(errors="replace"))
            for segment in other_segments.to_numpy(False)
        ],
        _BINARY_LIST_TYPE,
    )
    matches = interleave(
        is_word,
        pa.ListArray.from_arrays(np.arange(len(words) + 1), words),
        regex_matches,
    )
    encoded = matches.values.dictionary_encode()
    segment_codes = pa.ListArray.from_arrays(matches.offsets, encoded.indices).take(
        segments.indices
    )
    text_offsets = segment_codes.offsets.to_numpy()[
        np.searchsorted(boundaries, offsets)
    ]
    return PreTokens(
        encoded.dictionary, RaggedArray(segment_codes.values.to_numpy(), text_offsets)
    )


class PreTokenCache:
    """Size-bounded cache of ``compute`` results. Never evicts, as the first pre-tokens seen include the common ones."""

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        result_type: pa.DataType,
        max_bytes: int = 16 << 20,
    ) -> None:
        self._compute = compute
        self._max_bytes = max_bytes
        self._known = pa.array([], pa.binary())
        self._results = pa.array([], result_type)

    def __call__(self, distinct: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._known, distinct).fill_null(-1).to_numpy()
        hits = np.flatnonzero(input_indices >= 0)
        result_indices = np.full(len(distinct), -1)
        result_indices[input_indices[hits]] = hits
        misses = np.flatnonzero(result_indices < 0)
        result_indices[misses] = len(self._known) + np.arange(len(misses))
        results = self._results
        if len(misses):
            new_keys = distinct.take(misses)
            results = pa.concat_arrays([results, self._compute(new_keys)])
            if self._known.nbytes + new_keys.nbytes + results.nbytes <= self._max_bytes:
                self._known, self._results = (
                    pa.concat_arrays([self._known, new_keys]),
                    results,
                )
        return results.take(result_indices)


def merge_tokens(tokens: list[int], merges: Merges) -> list[int]:
    """Merge the leftmost lowest-rank pair until no merge applies. Runs in O(n log n) for a pre-token of any length."""
    nodes: list[int | None] = [*tokens, None]
    next_index = list(range(1, len(nodes) + 1))
    prev_index = list(range(-1, len(nodes)))
    heap = [
        (merge, left)
        for left, pair in enumerate(zip(tokens, tokens[1:]))
        if (merge := merges.get(pair))
    ]
    heapq.heapify(heap)
    while heap:
        merge, left = heapq.heappop(heap)
        right = next_index[left]
        if merges.get((nodes[left], nodes[right])) != merge:
            continue
        nodes[left], nodes[right] = merge[1], None
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if candidate := merges.get((nodes[before], merge[1])):
            heapq.heappush(heap, (candidate, before))
        if candidate := merges.get((merge[1], nodes[after])):
            heapq.heappush(heap, (candidate, left))
    return [token for token in nodes if token is not None]
