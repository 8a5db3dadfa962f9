"""Vectorized byte-level BPE that applies each merge to a whole table of words instead of encoding word by word."""

import base64
from collections import defaultdict
from collections.abc import Sequence
from heapq import heappop, heappush
from itertools import pairwise
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from stridelake.llm.arrays import to_list_array, to_byte_buffers, run_start_mask

_NONE = -1


class Merges(NamedTuple):
    """A ranked BPE vocabulary. A token's id is its rank, and two tokens merge if their concatenation is a token."""

    tokens: pa.Array
    byte_ids: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray

    @classmethod
    def of(cls, tokens: Sequence[bytes | None]) -> "Merges":
        """Build a vocabulary from tokens in rank order, with None for unused ranks. Every byte must be a token."""
        ranks = {token: rank for rank, token in enumerate(tokens) if token}
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "A byte-level vocabulary needs a token for each of the 256 bytes."
            )
        merges = sorted(
            (ranks[token[:split]] << 32 | ranks[token[split:]], rank)
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        )
        # A sentinel larger than any real pair keeps binary search results in bounds.
        pairs, pair_ranks = np.array([*merges, (np.iinfo(np.int64).max, _NONE)]).T
        byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)], np.int32)
        return cls(
            pa.array(tokens, pa.binary()),
            byte_ids,
            pairs.copy(),
            pair_ranks.astype(np.int32),
        )

    @classmethod
    def read(cls, path: str) -> "Merges":
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = filter(None, map(bytes.split, Path(path).read_bytes().splitlines()))
        tokens_by_rank = {int(rank): base64.b64decode(token) for token, rank in lines}
        return cls.of(
            [
                tokens_by_rank.get(rank)
                for rank in range(max(tokens_by_rank, default=0) + 1)
            ]
        )

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the merged token's rank for each pair of ids, or -1 if the pair does not merge."""
        pair_keys = left.astype(np.int64) << 32 | right
        indices = self.pairs.searchsorted(pair_keys)
        return np.where(
            self.pairs[indices] == pair_keys, self.pair_ranks[indices], _NONE
        )


def apply_merges(words: pa.Array, merges: Merges) -> pa.ListArray:
    """Encode each word as token ids. Equivalent to repeatedly merging its lowest-ranked pair, leftmost on ties."""
    table = _WordTable(words, merges)
    while table.pending:
        table.merge(heappop(table.pending))
    return table.token_lists()


class _WordTable:
    """All words as one linked list of tokens, with an inverted index from merge rank to pair positions.

    Words are separated by a position with no token. The index uses lazy deletion: entries remain when their
    pair is invalidated, and are checked against `ranks` when their merge is applied.
    """

    def __init__(self, words: pa.Array, merges: Merges):
        data, offsets = to_byte_buffers(words)
        self.merges = merges
        self.gaps = offsets + np.arange(len(offsets))
        self.tokens = np.insert(merges.byte_ids[data], offsets, _NONE)
        positions = np.arange(len(self.tokens), dtype=np.int32)
        self.before = positions - 1
        self.after = positions + 1
        # Initially every pair is two single bytes, so a small lookup table covers all ranks.
        ids = np.append(merges.byte_ids, _NONE)
        symbols = np.insert(data.astype(np.int16), offsets, len(merges.byte_ids))
        self.ranks = merges.rank_of(ids[:, None], ids)[symbols, np.roll(symbols, -1)]
        self.index: dict[int, list[np.ndarray]] = defaultdict(list)
        self.pending: list[int] = []
        self._post(positions)

    def merge(self, rank: int) -> None:
        """Apply one merge across all words, and index the pairs that the merged tokens form with their neighbours."""
        postings = np.concatenate(self.index.pop(rank))
        positions = np.sort(postings[self.ranks[postings] == rank])
        if not len(positions):
            return
        positions = positions[run_start_mask(positions)]
        left = self._in_turn(self._without_overlaps(positions), rank)
        right = self.after[left]
        self.tokens[left], self.tokens[right], self.ranks[right] = rank, _NONE, _NONE
        self.after[left] = self.after[right]
        self.before[self.after[left]] = left
        affected = np.concatenate(
            [self.before[left], positions[self.tokens[positions] != _NONE]]
        )
        self.ranks[affected] = self.merges.rank_of(
            self.tokens[affected], self.tokens[self.after[affected]]
        )
        self._post(affected)

    def token_lists(self) -> pa.ListArray:
        token_positions = np.flatnonzero(self.tokens != _NONE)
        return to_list_array(
            self.tokens[token_positions],
            np.diff(token_positions.searchsorted(self.gaps)),
        )

    def _post(self, positions: np.ndarray) -> None:
        """Index the pairs that start at these positions."""
        entries = self.ranks[positions].astype(np.int64) << 32 | positions
        entries = np.sort(entries[entries >= 0])
        positions = entries.astype(np.int32)
        ranks = entries >> 32
        starts = np.flatnonzero(run_start_mask(ranks))
        for rank, (start, stop) in zip(
            ranks[starts].tolist(), pairwise([*starts.tolist(), len(ranks)])
        ):
            if rank not in self.index:
                heappush(self.pending, rank)
            self.index[rank].append(positions[start:stop])

    def _without_overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Keep every other pair in each run of overlapping pairs, as in `aaaaa`, starting with the leftmost."""
        overlaps_next = self.after[positions[:-1]] == positions[1:]
        if not overlaps_next.any():
            return positions
        indices = np.arange(len(positions))
        run_starts = np.maximum.accumulate(
            np.where(np.insert(overlaps_next, 0, False), 0, indices)
        )
        return positions[(indices - run_starts) % 2 == 0]

    def _in_turn(self, left: np.ndarray, rank: int) -> np.ndarray:
        """Exclude pairs that must be deferred because an earlier merge in their word creates a lower-ranked pair."""
        is_first_in_word = run_start_mask(self.gaps.searchsorted(left))
        if is_first_in_word.all():
            return left
        merged = np.full(len(left), rank)
        follows_merge = self.before[left] == np.roll(self.after[left], 1)
        preceding = np.where(follows_merge, rank, self.tokens[self.before[left]])
        following = self.tokens[self.after[self.after[left]]]
        new_ranks = np.stack(
            [
                self.merges.rank_of(preceding, merged),
                self.merges.rank_of(merged, following),
            ]
        )
        creates_lower_rank = ((new_ranks != _NONE) & (new_ranks < rank)).any(axis=0)
        prefix_counts = np.cumsum(creates_lower_rank) - creates_lower_rank
        return left[
            prefix_counts
            == np.maximum.accumulate(np.where(is_first_in_word, prefix_counts, 0))
        ]
