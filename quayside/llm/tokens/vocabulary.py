"""A byte-level vocabulary of ranked tokens, and byte pair encoding (BPE) with it."""

from __future__ import annotations

import base64
import heapq
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import (
    run_start_mask,
    to_list_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)
from quayside.llm.texts import TextArray
from quayside.llm.tokens.piece_cache import PieceCache

# Pieces up to this length use the vectorized merge, one pair per piece per iteration. Longer ones use a heap.
_SHORT_PIECE_BYTES = 96

_NO_MERGE = np.iinfo(np.int32).max


class Vocabulary:
    """A mapping of tokens to ids. An id is also the token's merge rank: lower ids are merged first."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks = dict(ranks)

    @classmethod
    def read(cls, path: str | Path) -> Vocabulary:
        """Load a vocabulary from a file with one Base64-encoded token and its rank per line."""
        lines = (
            line.split()
            for line in Path(path).read_bytes().splitlines()
            if line.strip()
        )
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def __reduce__(self) -> tuple:
        return Vocabulary, (self.ranks,)

    @cached_property
    def tokens(self) -> pa.BinaryArray:
        """The token bytes indexed by id, with null for unused ids."""
        tokens_by_id = {rank: token for token, rank in self.ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.binary()
        )

    @cached_property
    def cache(self) -> PieceCache:
        return PieceCache(self.merge)

    def merge(self, pieces: pa.BinaryArray) -> pa.ListArray:
        """Encode each piece as a list of token ids.

        A piece that is already a token maps directly to its id. Otherwise the lowest-ranked pair is
        merged first, with ties going to the leftmost pair.
        """
        exact_match_ids = pc.index_in(pieces, self.tokens).fill_null(-1).to_numpy()
        is_long = TextArray.of(pieces).lengths > _SHORT_PIECE_BYTES
        results = [
            (
                np.flatnonzero(exact_match_ids >= 0),
                exact_match_ids[exact_match_ids >= 0],
            )
        ]
        short_indices = np.flatnonzero((exact_match_ids < 0) & ~is_long)
        results += [
            (short_indices[piece_indices], ids)
            for piece_indices, ids in self._merge_side_by_side(
                TextArray.of(pieces.take(short_indices))
            )
        ]
        for index in np.flatnonzero((exact_match_ids < 0) & is_long):
            ids = self._merge_by_heap(pieces[index].as_py())
            results.append((np.full(len(ids), index), ids))

        piece_indices, ids = map(np.concatenate, zip(*results))
        ordered_ids = ids[np.argsort(piece_indices, kind="stable")].astype(np.int32)
        return to_list_array(
            ordered_ids,
            lengths_to_offsets(np.bincount(piece_indices, minlength=len(pieces))),
        )

    def _merge_side_by_side(
        self, pieces: TextArray
    ) -> list[tuple[np.ndarray, np.ndarray]]:
        """Run vectorized BPE, returning the piece indices and token ids of the pieces finished in each iteration."""
        ids = np.array([self.ranks[bytes([byte])] for byte in range(256)])[pieces.data]
        piece_indices = offsets_to_parent_indices(pieces.offsets)
        finished = []
        ranks = np.empty_like(ids)
        is_stale = np.ones(len(ids), bool)
        while len(ids):
            offsets = run_offsets(run_start_mask(piece_indices))
            left_indices = np.flatnonzero(is_stale[:-1])
            ranks[left_indices] = self._pair_ranks(
                ids[left_indices], ids[left_indices + 1]
            )
            ranks[offsets[1:] - 1] = _NO_MERGE
            best_pairs = np.minimum.reduceat(
                ranks << 32 | np.arange(len(ids)), offsets[:-1]
            )
            can_merge = best_pairs >> 32 < _NO_MERGE
            is_active = np.repeat(can_merge, np.diff(offsets))
            finished.append((piece_indices[~is_active], ids[~is_active]))

            merge_indices = best_pairs[can_merge] & 0xFFFFFFFF
            ids[merge_indices] = ranks[merge_indices]
            is_stale = np.zeros(len(ids), bool)
            is_stale[merge_indices] = is_stale[merge_indices - 1] = True
            is_active[merge_indices + 1] = False
            active_indices = np.flatnonzero(is_active)
            ids = ids[active_indices]
            piece_indices = piece_indices[active_indices]
            ranks = ranks[active_indices]
            is_stale = is_stale[active_indices]
        return finished

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pair_keys, ranks = self._pairs
        lookup_keys = left << 32 | right
        indices = np.searchsorted(pair_keys, lookup_keys)
        return np.where(pair_keys[indices] == lookup_keys, ranks[indices], _NO_MERGE)

    @cached_property
    def _pairs(self) -> np.ndarray:
        """The merge table: mergeable id pairs packed into sorted int64 keys, and the token id each one produces."""
        pairs = [(np.iinfo(np.int64).max, _NO_MERGE)]
        for token, rank in self.ranks.items():
            candidates = (
                (self.ranks.get(token[:split]), self.ranks.get(token[split:]))
                for split in range(1, len(token))
            )
            pairs += [
                (left << 32 | right, rank)
                for left, right in candidates
                if None not in (left, right)
            ]
        return np.array(sorted(pairs)).T.copy()

    def _merge_by_heap(self, piece: bytes) -> np.ndarray:
        """Run BPE on one piece using a min-heap and a doubly linked list of tokens. Stale heap entries are skipped."""
        size, heap = len(piece), []
        next_offset = [*range(1, size + 1), None]
        prev_offset = [None, *range(size)]

        def push_candidate(start: int | None, middle: int, end: int | None) -> None:
            if (
                start is not None
                and end is not None
                and (rank := self.ranks.get(piece[start:end])) is not None
            ):
                heapq.heappush(heap, (rank, start, middle, end))

        for middle in range(1, size):
            push_candidate(middle - 1, middle, middle + 1)
        while heap:
            _, start, middle, end = heapq.heappop(heap)
            if next_offset[start] == middle and next_offset[middle] == end:
                next_offset[start], next_offset[middle], prev_offset[end] = (
                    end,
                    None,
                    start,
                )
                push_candidate(prev_offset[start], start, end)
                push_candidate(start, end, next_offset[end])
        return np.array(
            [
                self.ranks[piece[start:end]]
                for start, end in enumerate(next_offset)
                if end is not None
            ]
        )
