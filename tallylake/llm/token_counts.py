"""Exact token counts for a byte-level BPE vocabulary, skipping merges for strings known to be a single token.

A string in the vocabulary does not necessarily encode as one token, because its merges may apply in a different order.
Each vocabulary entry is therefore encoded once up front, and only those that yield one token are counted by lookup.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tallylake.llm.arrays import RaggedArray
from tallylake.llm.frames import with_arrow_columns, share
from tallylake.llm.pretokens import PreTokenCache, Merges, merge_tokens, pre_tokenize

_BLOCK_BYTES = 4 << 20
# Tokenizer files encode these bytes as their Latin-1 characters, and all other bytes as U+0100 onwards.
_VISIBLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


@dataclass(frozen=True)
class CountingVocabulary:
    """A BPE vocabulary's merge rules, verified single-token strings (``whole``) and special tokens (``added``)."""

    byte_tokens: list[int]
    merges: Merges
    whole: pa.Array
    added: list[str]

    @classmethod
    def read(cls, path: str | Path) -> CountingVocabulary:
        """Load a byte-level BPE tokenizer's JSON file, rejecting options that would change the token counts."""
        config = json.loads(Path(path).read_bytes())
        _validate_byte_level_bpe(config)
        vocab, pairs = config["model"]["vocab"], config["model"]["merges"]
        remapped = sorted(set(range(256)) - set(_VISIBLE_BYTES))
        byte_decoder = {chr(byte): byte for byte in _VISIBLE_BYTES} | {
            chr(256 + n): byte for n, byte in enumerate(remapped)
        }
        pairs = (pair.split(" ") if isinstance(pair, str) else pair for pair in pairs)
        merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(pairs)
        }
        single_tokens = [
            bytes(map(byte_decoder.get, piece))
            for piece in vocab
            if set(piece) <= byte_decoder.keys()
            and len(merge_tokens([vocab[symbol] for symbol in piece], merges)) == 1
        ]
        added_tokens = [token["content"] for token in config["added_tokens"]]
        byte_tokens = [
            vocab[symbol] for symbol in sorted(byte_decoder, key=byte_decoder.get)
        ]
        return cls(
            byte_tokens,
            merges,
            pa.array(single_tokens, pa.binary()),
            sorted(added_tokens, key=len, reverse=True),
        )

    def count(self, pre_tokens: pa.Array) -> pa.Array:
        """Count the tokens in each pre-token, applying BPE merges only to those not known to be a single token."""
        counts = np.ones(len(pre_tokens), np.int64)
        miss_indices = np.flatnonzero(~pc.is_in(pre_tokens, self.whole).to_numpy(False))
        byte_ids = (
            [self.byte_tokens[byte] for byte in word]
            for word in pre_tokens.take(miss_indices).to_numpy(False)
        )
        counts[miss_indices] = [
            len(merge_tokens(word, self.merges)) for word in byte_ids
        ]
        return pa.array(counts)

    def between_added(self, texts: pa.Array) -> pa.Array:
        """Split each text on special tokens and return the list of segments around them."""
        if not self.added:
            return pa.ListArray.from_arrays(np.arange(len(texts) + 1), texts)
        return pc.split_pattern_regex(
            texts.cast(pa.string()).fill_null(""), "|".join(map(re.escape, self.added))
        )


def _validate_byte_level_bpe(config: dict) -> None:
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "ignore_merges",
                "continuing_subword_prefix",
                "end_of_word_suffix",
            )
        ),
        *(
            token.get(name)
            for token in config["added_tokens"]
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or model.get("type") != "BPE"
        or any(unsupported_options)
    ):
        raise ValueError("only a plain byte-level BPE tokenizer can be counted")


def count_tokens(
    docs: DataFrame, vocabulary: CountingVocabulary, text_column: str = "text"
) -> DataFrame:
    """Add ``n_tokens``, the token count of the full text excluding BOS and EOS tokens. Requires no shuffle.

    A special token within a text counts as one token. Null and empty texts count as 0. All rows are preserved,
    including duplicates. Other columns are kept, and an existing ``n_tokens`` column is overwritten.
    """
    get_vocabulary = share(docs.sparkSession, vocabulary)

    def count_block_tokens(blocks: Iterator[pa.Array]) -> Iterator[Sequence]:
        vocab = get_vocabulary()
        count_cache = PreTokenCache(vocab.count, pa.int64())
        for texts in blocks:
            segments = vocab.between_added(texts)
            unique_pre_tokens, indices = pre_tokenize(segments.values)
            segment_counts = RaggedArray(
                count_cache(unique_pre_tokens).to_numpy()[indices.values],
                indices.offsets,
            ).sums()
            counts_by_text = RaggedArray(segment_counts, segments.offsets.to_numpy())
            yield [counts_by_text.sums() + counts_by_text.lengths - 1]

    return with_arrow_columns(
        docs, col(text_column), count_block_tokens, "n_tokens long", _BLOCK_BYTES
    )
