"""Byte-level BPE encoding and decoding of a corpus, applying the merges to distinct words only.

Spark counts words across the corpus, and the frequent ones are encoded once into a lexicon. Each task looks words
up in the lexicon and applies the merges to its remaining distinct words. Document text is never shuffled.

Token ids are stored as binary values of little-endian uint32, the format training jobs read. There are no
special tokens. Null text is encoded as an empty string, and all rows are encoded, including duplicates.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, length, when

from stridelake.limits import repartition_small_input
from stridelake.llm.arrays import to_byte_buffers, from_byte_buffers
from stridelake.llm.blocks import add_columns, map_blocks
from stridelake.llm.columns import text_or_empty
from stridelake.llm.counting import select_most_frequent
from stridelake.llm.merge_replay import Merges, apply_merges

# Pre-tokenises into contractions, words, numbers, punctuation and whitespace. Merges never cross these pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

ID_BYTES = 4
MAX_LEXICON_WORDS = 1 << 18
MAX_LEXICON_WORD_BYTES = 32
_BLOCK_BYTES = 4 << 20


class Lexicon(NamedTuple):
    """Lookup table from words, including their leading space, to token ids."""

    words: pa.Array
    token_ids: pa.Array


def build_lexicon(
    docs: DataFrame, merges: Merges, max_words: int = MAX_LEXICON_WORDS
) -> Lexicon:
    """Encode the corpus's most frequent words. Word length is capped, so each entry takes under 170 bytes."""

    def count_words(texts: pa.Array) -> dict:
        counts = _split_words(texts)[0].value_counts()
        return {"word": counts.field("values"), "uses": counts.field("counts")}

    def encode_words(words: pa.Array) -> dict:
        return {"word": words, "token_ids": _encode_words(words, merges)}

    counts_df = map_blocks(
        docs,
        count_words,
        [text_or_empty()],
        {"word": "binary", "uses": "bigint"},
        _BLOCK_BYTES,
    )
    totals_df = (
        counts_df.where(length("word") <= MAX_LEXICON_WORD_BYTES)
        .groupBy("word")
        .agg(F.sum("uses").alias("uses"))
    )
    frequent_df = repartition_small_input(
        select_most_frequent(totals_df.where(col("uses") > 1), max_words)
    )
    encoded_df = map_blocks(
        frequent_df,
        encode_words,
        [col("word")],
        {"word": "binary", "token_ids": "binary"},
    )
    return Lexicon(*(column.combine_chunks() for column in encoded_df.toArrow()))


def encode(
    docs: DataFrame,
    merges: Merges,
    lexicon: Lexicon | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Add `token_ids` and `n_tokens`. The lexicon is a cache that never affects results, and is built if omitted.

    With `round_trip`, also add `decoded` as `decode` would, without a second Python worker per task.
    """
    lexicon = lexicon or build_lexicon(docs, merges)
    tables_bc = docs.sparkSession.sparkContext.broadcast(
        (tuple(merges), tuple(lexicon))
    )

    def encode_texts(texts: pa.Array) -> dict:
        local_merges = Merges(*tables_bc.value[0])
        local_lexicon = Lexicon(*tables_bc.value[1])
        token_ids = _encode_texts(texts, local_merges, local_lexicon)
        return {
            "token_ids": token_ids,
            "decoded": (
                _decode_token_ids(token_ids, local_merges.tokens)
                if round_trip
                else None
            ),
        }

    fields = dict.fromkeys(
        ["token_ids", "decoded"] if round_trip else ["token_ids"], "binary"
    )
    encoded_df = add_columns(
        docs, encode_texts, [text_or_empty()], fields, _BLOCK_BYTES
    )
    return encoded_df.withColumn(
        "n_tokens", (length("token_ids") / ID_BYTES).cast("long")
    )


def decode(encoded_df: DataFrame, merges: Merges) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Null, truncated or out-of-vocabulary ids yield null."""
    vocabulary_bc = encoded_df.sparkSession.sparkContext.broadcast(merges.tokens)

    def decode_ids(token_ids: pa.Array) -> dict:
        return {"decoded": _decode_token_ids(token_ids, vocabulary_bc.value)}

    aligned_ids = when(length("token_ids") % ID_BYTES == 0, col("token_ids"))
    return add_columns(encoded_df, decode_ids, [aligned_ids], {"decoded": "binary"})


def _encode_texts(texts: pa.Array, merges: Merges, lexicon: Lexicon) -> pa.Array:
    words, word_offsets = _split_words(texts)
    distinct = words.dictionary_encode()
    encodings = lexicon.token_ids.take(
        pc.index_in(distinct.dictionary, value_set=lexicon.words)
    )
    is_miss = encodings.is_null()
    encodings = pc.replace_with_mask(
        encodings, is_miss, _encode_words(distinct.dictionary.filter(is_miss), merges)
    )
    return _concat_binary_groups(encodings.take(distinct.indices), word_offsets)


def _decode_token_ids(token_ids: pa.Array, vocabulary: pa.Array) -> pa.Array:
    data, offsets = to_byte_buffers(token_ids)
    ids = data.view("<u4")
    tokens = vocabulary.take(pa.array(ids, mask=ids >= len(vocabulary)))
    token_lists = pa.ListArray.from_arrays(
        pa.array(offsets // ID_BYTES, pa.int32()), tokens, mask=token_ids.is_null()
    )
    return pc.binary_join(token_lists, b"")


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split before each space next to a visible ASCII character. Return the words and each text's word offset.

    No `SPLIT_PATTERN` match crosses such a boundary, so each distinct word only needs to be matched once.
    """
    data, offsets = to_byte_buffers(texts)
    is_visible = np.pad((data > ord(" ")) & (data <= ord("~")), 1)
    is_boundary = np.append(
        (data == ord(" ")) & (is_visible[:-2] | is_visible[2:]), True
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return from_byte_buffers(data, boundaries), boundaries.searchsorted(offsets)


def _encode_words(words: pa.Array, merges: Merges) -> pa.Array:
    """Encode words, looking up pieces that are already tokens and merging the other distinct pieces in one batch."""
    pretokenise = regex.compile(SPLIT_PATTERN).findall
    matches = []
    piece_offsets = [0]
    for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
        matches += pretokenise(word)
        piece_offsets.append(len(matches))
    pieces = pa.array(matches, pa.binary()).dictionary_encode()
    ranks = pc.index_in(pieces.dictionary, value_set=merges.tokens)
    merged_ids = apply_merges(pieces.dictionary.filter(ranks.is_null()), merges)
    encodings = pc.replace_with_mask(
        _pack_token_ids(ranks.fill_null(0), np.arange(len(ranks) + 1)),
        ranks.is_null(),
        _pack_token_ids(merged_ids.values, merged_ids.offsets.to_numpy()),
    )
    return _concat_binary_groups(
        encodings.take(pieces.indices), np.array(piece_offsets)
    )


def _pack_token_ids(ids: pa.Array, offsets: np.ndarray) -> pa.Array:
    return from_byte_buffers(
        ids.to_numpy().astype("<u4").view(np.uint8), offsets.astype(np.int64) * ID_BYTES
    )


def _concat_binary_groups(values: pa.Array, group_offsets: np.ndarray) -> pa.Array:
    """Concatenate the binary values within each group delimited by `group_offsets`."""
    data, offsets = to_byte_buffers(values)
    return from_byte_buffers(data, offsets[group_offsets])
