"""Vectorized word and line operations on a block of texts. Words are delimited by ASCII whitespace."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from stridelake.llm.arrays import (
    to_byte_buffers,
    lengths_to_offsets,
    run_start_mask,
    mix_hash64,
    count_unique_values,
)

WHITE_SPACE = " \t\n\v\f\r"


class Words(NamedTuple):
    """Dictionary-encoded words in text order: `ids` indexes `vocabulary`, and `owners` holds each word's text index."""

    vocabulary: pa.Array
    ids: np.ndarray
    owners: np.ndarray
    per_text: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        ids = encoded.indices.to_numpy()
        text_indices = pc.list_parent_indices(word_lists).to_numpy()
        if (empty_id := encoded.dictionary.index("").as_py()) >= 0:
            ids, text_indices = ids[ids != empty_id], text_indices[ids != empty_id]
        return cls(
            encoded.dictionary,
            ids,
            text_indices,
            np.bincount(text_indices, minlength=len(texts)),
        )

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and start index of each `width`-word shingle. A shorter text yields a single shingle."""
        # Zero-pad between texts so that a window never crosses a text boundary.
        positions = np.arange(len(self.ids)) + (width - 1) * self.owners
        num_windows = len(self.ids) + (width - 1) * len(self.per_text)
        padded = np.zeros(num_windows + width, np.uint64)
        padded[positions] = hash_words(self.vocabulary)[self.ids]
        hashes = padded[:num_windows]
        for offset in range(1, width):
            hashes = mix_hash64(hashes)
            hashes += padded[offset : offset + num_windows]
        last_starts = lengths_to_offsets(self.per_text)[:-1] + np.maximum(
            self.per_text - width, 0
        )
        starts = np.flatnonzero(np.arange(len(self.ids)) <= last_starts[self.owners])
        return hashes[positions[starts]], starts

    def in_repeated_runs(self, width: int) -> np.ndarray:
        """Count the words in each text that are covered by a `width`-word shingle repeated within that text."""
        hashes, starts = self.shingles(width)
        keys = hashes + mix_hash64(self.owners[starts])
        order = np.argsort(keys)
        is_run_start = run_start_mask(keys[order])
        duplicate_starts = starts[order[~(is_run_start & np.roll(is_run_start, -1))]]
        is_covered = np.zeros(len(self.ids), bool)
        for offset in range(width):
            is_covered[duplicate_starts + offset] = True
        return np.bincount(self.owners[is_covered], minlength=len(self.per_text))


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word that is stable across blocks."""
    word_bytes = words.cast(pa.binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes))


def count_ids_per_text(
    text_indices: np.ndarray, ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (text index, id) pairs in ascending order, with their counts."""
    pairs, counts = count_unique_values(text_indices.astype(np.int64) << 32 | ids)
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def count_lines(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Count each text's non-blank lines, and how many of them duplicate an earlier line."""
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    is_non_blank = pc.binary_length(pc.ascii_trim_whitespace(lines)).to_numpy() > 0
    text_indices = pc.list_parent_indices(line_lists).to_numpy()[is_non_blank]
    distinct_line_text_indices, _, _ = count_ids_per_text(
        text_indices, lines.dictionary_encode().indices.to_numpy()[is_non_blank]
    )
    line_counts = np.bincount(text_indices, minlength=len(texts))
    return line_counts, line_counts - np.bincount(
        distinct_line_text_indices, minlength=len(texts)
    )


def count_characters(texts: pa.Array, characters: str) -> np.ndarray:
    """Count occurrences of the given ASCII characters in each text."""
    byte_mask = np.zeros(256, bool)
    byte_mask[list(characters.encode("ascii"))] = True
    data, offsets = to_byte_buffers(texts)
    return np.diff(np.searchsorted(np.flatnonzero(byte_mask[data]), offsets))
