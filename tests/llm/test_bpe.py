"""Test that applying BPE merges to a table of words gives the same token IDs as encoding each word separately."""

import random
import struct
import sys
import unicodedata

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from stridelake.llm.bpe import decode, encode
from stridelake.llm.merge_replay import Merges, apply_merges
from tests.building import make_df
from tests.comparing import assert_rows

BYTE_TOKENS = [bytes([byte]) for byte in range(256)]


def pack_ids(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


def naive_bpe_encode(word: bytes, tokens: list[bytes]) -> list[int]:
    parts = [bytes([byte]) for byte in word]
    while pairs := [
        (tokens.index(a + b), pos)
        for pos, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in tokens
    ]:
        rank, pos = min(pairs)
        parts[pos : pos + 2] = [tokens[rank]]
    return list(map(tokens.index, parts))


@settings(max_examples=400, deadline=None)
@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True, min_size=8),
    st.lists(st.text("ab", max_size=30)),
)
def test_apply_merges_matches_naive_bpe_for_arbitrary_rank_order(
    multibyte_tokens, words
):
    tokens = BYTE_TOKENS + [token.encode() for token in multibyte_tokens]
    token_ids = apply_merges(pa.array(words, pa.string()), Merges.of(tokens))
    assert token_ids.to_pylist() == [
        naive_bpe_encode(word.encode(), tokens) for word in words
    ]


def test_invalid_token_ids_decode_to_null(spark):
    expected_by_ids = {
        pack_ids([104, 257]): b"hi!",
        b"": b"",
        None: None,
        pack_ids([256]): None,
        pack_ids([2**31]): None,
        b"h": None,
    }
    decoded_df = decode(
        make_df(spark, "token_ids binary", zip(expected_by_ids)),
        Merges.of([*BYTE_TOKENS, None, b"i!"]),
    )
    assert_rows(decoded_df, list(expected_by_ids.items()))


def test_rejects_vocabulary_with_missing_byte_token():
    with pytest.raises(ValueError, match="256 bytes"):
        Merges.of(BYTE_TOKENS[1:])
