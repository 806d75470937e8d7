from __future__ import annotations

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallylake.llm.arrays import HashIndex, block_slices, find_words
from tallylake.llm.parcels import RecordCodec
from tests.llm.corpus import split_words

property_test_settings = settings(database=None, deadline=None)
TEXTS = st.lists(
    st.none()
    | st.text("aAb \n\x00é", max_size=60)
    | st.text("ab", min_size=30, max_size=40)
)
NUMBERS = st.sampled_from(
    [0, 1, 255, 256, 2**32 - 1, 2**32, 2**56 - 1, 2**63, 2**64 - 1]
)


@property_test_settings
@given(TEXTS)
def test_word_hashes_are_equal_iff_words_are_equal(texts):
    hashes = find_words(pa.array(["sliced off", *texts], pa.string())[1:]).hashes
    words = [word for text in texts for word in split_words(text)]
    assert hashes.lengths.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(words))
        == len(set(hashes.values))
        == len(set(zip(words, hashes.values)))
    )


@property_test_settings
@given(TEXTS)
def test_block_slices_cover_each_row_exactly_once(texts):
    blocks = block_slices(pa.array(texts, pa.string()), 600)
    assert [text for block in blocks for text in texts[block]] == texts
    assert all(1 <= block.stop - block.start <= 3 for block in blocks)


@property_test_settings
@given(*[st.lists(st.integers(0, 40).map(lambda number: number << 50))] * 2)
def test_hash_index_lookup_handles_slot_collisions(keys, lookup_keys):
    index = HashIndex(np.array(keys, np.uint64))
    assert index.keys[index.examples].tolist() == keys and len(
        set(index.examples)
    ) == len(set(keys))
    matches = [
        keys[position] if position >= 0 else None
        for position in index.find(np.array(lookup_keys, np.uint64))
    ]
    assert matches == [key if key in keys else None for key in lookup_keys]


@property_test_settings
@given(
    st.lists(st.tuples(st.integers(-2, 2), NUMBERS, NUMBERS, NUMBERS)),
    st.integers(1, 3),
    st.booleans(),
)
def test_record_codec_round_trip_preserves_order_within_shards(
    rows, num_fields, ascending
):
    codec = RecordCodec(1, num_fields, ascending)
    other_codec = RecordCodec(2, 1)
    shards = np.array([row[0] for row in rows], np.int64)
    columns = [
        np.array([row[1 + field] for row in rows], np.uint64)
        for field in range(num_fields)
    ]
    packed = pa.Table.from_batches(
        [other_codec.pack(0, columns[:1]), codec.pack(shards, columns, sender=9)]
    )
    expected = [
        list(row[1 : 1 + num_fields]) for row in sorted(rows, key=lambda row: row[0])
    ]
    assert codec.unpack(packed).T.tolist() == expected
    assert codec.senders(packed).tolist() == [9] * len(rows)
