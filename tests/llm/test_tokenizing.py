"""Validate encoding and token counts against tiktoken and tokenizers, the libraries the vocabulary files target."""

from __future__ import annotations

import json
import random
import unicodedata

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallylake.llm import bpe
from tallylake.llm.pretokens import (
    SPLIT_PATTERN,
    PreTokenCache,
    pre_tokenize,
    tokenizer_file,
)
from tallylake.llm.token_counts import CountingVocabulary, count_tokens
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    create_padded_df,
    add_conflicting_columns,
)


def _letters_and_numbers_unknown_to_python():
    """Return recently added Unicode letters and numbers, which regex engines may split differently."""
    unassigned = "".join(
        chr(cp) for cp in range(0x110000) if unicodedata.category(chr(cp)) == "Cn"
    )
    return regex.findall(r"[\p{L}\p{N}]", unassigned)


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(0)
    characters = [
        chr(cp)
        for cp in range(0x20000)
        if unicodedata.category(chr(cp)) not in ("Cn", "Cs", "Co")
    ]
    return [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            "<|endoftext|>",
            "a  <|endoftext|><|endoftext|> b\n <|endoftext|",
            "'s's''t '",
        ),
        *("a" * length for length in (2, 3, 255, 256, 257, 20001)),
        *(" " * 1000 + "x", "=-" * 300, "ab" * 100),
        "".join(
            f"a{char}1{char} {char}{char} .{char}"
            for char in characters[:700] + characters[700::13]
        ),
        "".join(
            f"a {space} {space}b{space}'s" for space in characters if space.isspace()
        ),
        "".join(
            f"{char}'s {char}a{char}1"
            for char in _letters_and_numbers_unknown_to_python()
        ),
        generate_text(rng, 200_000),
    ]


@pytest.fixture(scope="module")
def ranked():
    return bpe.RankedVocabulary.read(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture(scope="module")
def counting():
    return CountingVocabulary.read(tokenizer_file("byte_bpe_50k.json"))


def test_token_ids_match_tiktoken_and_round_trip(spark, texts, ranked):
    reference = tiktoken.Encoding(
        "own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranked.ranks, special_tokens={}
    )
    docs = add_conflicting_columns(
        documents(spark, texts), "decoded", "n_tokens", "kept"
    )
    rows = bpe.round_trip(docs, ranked).toArrow().sort_by("doc_id").to_pylist()
    assert [(row["text"], row["kept"]) for row in rows] == [
        (text, "in the way") for text in texts
    ]
    for row in rows:
        ids = reference.encode_ordinary(row["text"] or "")
        assert np.frombuffer(row["packed_ids"], "<u4").tolist() == ids
        assert (row["n_tokens"], row["decoded"]) == (
            len(ids),
            (row["text"] or "").encode(),
        )


def test_newly_enabled_higher_priority_merge_is_applied_immediately(spark):
    vocabulary = bpe.RankedVocabulary(
        {bytes([byte]): byte for byte in range(256)} | {b"aba": 256, b"ab": 257}, r"\S+"
    )
    rows = bpe.encode(
        create_padded_df(spark, DOCUMENT_SCHEMA, [(None, "abab " + "abab" * 100)]),
        vocabulary,
    ).collect()
    assert [row.token_ids for row in rows] == [[256, ord("b")] * 101]


def test_invalid_token_ids_decode_to_null(spark, ranked):
    word_id = ranked.ranks[b" the"]
    lead_byte_id = ranked.ranks[b"\xc3"]
    cases = [
        ([word_id, lead_byte_id], b" the\xc3"),
        ([], b""),
        (None, None),
        ([word_id, None], None),
        ([10**6], None),
    ]
    decoded = bpe.decode(
        create_padded_df(spark, "token_ids array<int>, expected binary", cases), ranked
    ).collect()
    assert len(decoded) == len(cases) and all(
        row.decoded == row.expected for row in decoded
    )


def test_token_counts_match_huggingface_tokenizer(spark, texts, counting):
    reference = Tokenizer.from_file(str(tokenizer_file("byte_bpe_50k.json")))
    counts_df = count_tokens(
        add_conflicting_columns(documents(spark, texts), "n_tokens"), counting
    )
    expected = [
        len(reference.encode(text or "", add_special_tokens=False)) for text in texts
    ]
    assert sorted(map(tuple, counts_df.select("doc_id", "n_tokens").collect())) == list(
        enumerate(expected)
    )


def test_vocabulary_entry_unreachable_by_merges_is_not_counted_as_one_token(tmp_path):
    config = json.loads(tokenizer_file("byte_bpe_50k.json").read_bytes())
    byte_vocab = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    config["model"] |= {
        "vocab": byte_vocab | {"bc": 256, "ab": 257, "abc": 258},
        "merges": ["b c", "a b", "ab c"],
    }
    (tmp_path / "made_up.json").write_text(json.dumps(config))
    vocabulary = CountingVocabulary.read(tmp_path / "made_up.json")
    assert vocabulary.whole.to_pylist()[256:] == [b"bc", b"ab"]
    assert vocabulary.count(pa.array([b"ab", b"abc"])).to_pylist() == [1, 2]


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        CountingVocabulary.read(tokenizer_file("word_bpe_49k.json"))


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.none() | st.text("ast'  \n\xa0é1.`{")))
@example(["ends in spaces  ", "next"])
def test_pre_tokenize_matches_split_pattern(texts):
    distinct, indices = pre_tokenize(pa.array(texts, pa.string()))
    actual = pa.ListArray.from_arrays(
        indices.offsets, distinct.take(indices.values).cast(pa.string())
    )
    assert actual.to_pylist() == [
        regex.findall(SPLIT_PATTERN, text or "") for text in texts
    ]


@pytest.mark.parametrize(("max_bytes", "computed"), [(1000, 3), (0, 4)])
def test_full_cache_recomputes_without_changing_results(max_bytes, computed):
    misses = []
    cache = PreTokenCache(
        lambda words: misses.extend(words) or words.cast(pa.string()),
        pa.string(),
        max_bytes,
    )
    assert [
        cache(pa.array([*words], pa.binary())).to_pylist() for words in ("ab", "ca")
    ] == [["a", "b"], ["c", "a"]]
    assert len(misses) == computed
