"""Bit-sliced arithmetic and top-k selection (Rinfret, O'Neil and O'Neil, 2001).

A numeric column is stored as one bitmap (slice) per bit position, least significant first, with one bit
per row. A single 64-bit word operation then adds or compares one bit position across 64 rows.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

# Queries are processed in chunks, sized so that one slice of all their terms takes about this many words.
_WORDS_PER_CHUNK = 1 << 16


@dataclass(frozen=True)
class BitSlicedBlock:
    """Integer vectors sorted by ``ids``. ``slices[bit, dimension]`` stores their offsets from the minimums ``lows``."""

    ids: np.ndarray
    lows: np.ndarray
    slices: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> BitSlicedBlock:
        order = np.argsort(ids, kind="stable")
        lows = vectors.min(axis=0)
        deltas = np.ascontiguousarray((vectors[order] - lows).T)
        bit_width = max(1, int(deltas.max()).bit_length())
        return cls(
            ids[order],
            lows,
            np.stack(
                [_pack_bitmaps(deltas >> bit & 1 > 0) for bit in range(bit_width)]
            ),
        )

    @classmethod
    def from_bytes(cls, ids: bytes, lows: bytes, slices: bytes) -> BitSlicedBlock:
        ids = np.frombuffer(ids, np.int64)
        lows = np.frombuffer(lows, np.int64)
        return cls(
            ids,
            lows,
            np.frombuffer(slices, np.uint64).reshape(-1, len(lows), -(-len(ids) // 64)),
        )

    def top_k(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return query indices, ids and scores of each query's top ``k`` inner products, excluding its own id."""
        num_dims, num_words = self.slices.shape[1:]
        queries = np.pad(queries, ((0, 0), (0, num_dims)))[:, :num_dims]
        highs = self.lows + ((1 << len(self.slices)) - 1)
        if (
            np.abs(queries) @ np.maximum(np.abs(self.lows), np.abs(highs)).astype(float)
            >= 2.0**62
        ).any():
            raise OverflowError(
                "the components are too large for scores of 64 bits; use a smaller scale"
            )
        baselines = (queries * np.where(queries < 0, highs, self.lows)).sum(axis=1)

        results = []
        chunk_size = max(1, _WORDS_PER_CHUNK // (num_dims * num_words))
        for start in range(0, len(queries), chunk_size):
            totals = self._weighted_sums(queries[start : start + chunk_size])
            query_idx, row_idx = _select_top_k(
                totals,
                _pack_bitmaps(self.ids != query_ids[start : start + chunk_size, None]),
                k,
            )
            score_bits = (
                totals[:, query_idx, row_idx >> 6] >> (row_idx & 63).view(np.uint64) & 1
            ).view(np.int64)
            scores = (
                baselines[start + query_idx]
                + (1 << np.arange(len(totals))) @ score_bits
            )
            results.append((start + query_idx, self.ids[row_idx], scores))
        return tuple(map(np.concatenate, zip(*results)))

    def _weighted_sums(self, queries: np.ndarray) -> np.ndarray:
        """Compute each row's score minus the query's baseline by shift-and-add, as slices indexed by bit and query."""
        num_dims, num_words = self.slices.shape[1:]
        weights, zero_idx = np.abs(queries), 2 * num_dims
        operand_idx = np.arange(num_dims) + num_dims * (queries < 0)
        result_slices = []
        acc = np.zeros((0, len(queries), num_words), np.uint64)
        for bit in range(int(weights.max()).bit_length()):
            is_set = weights >> bit & 1 > 0
            term_idx = np.sort(np.where(is_set, operand_idx, zero_idx), axis=1)[
                :, : max(1, is_set.sum(axis=1).max())
            ]
            partial_sum = _adder_tree_sum(self._operands[:, term_idx.T])
            acc = _ripple_carry_add(*sorted((acc, partial_sum), key=len, reverse=True))
            result_slices.append(acc[:1])
            acc = acc[1:]
        return np.concatenate([*result_slices, acc])

    @cached_property
    def _operands(self) -> np.ndarray:
        """The slices of each dimension, followed by their complements (for negative weights) and a zero operand."""
        return np.concatenate(
            [self.slices, ~self.slices, np.zeros_like(self.slices[:, :1])], axis=1
        )


def _ripple_carry_add(longer: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Add two bit-sliced operands with a ripple-carry adder along the first axis."""
    total = np.empty((len(longer) + 1, *longer.shape[1:]), np.uint64)
    carry = total[-1]
    carry[:] = 0
    for bit, a in enumerate(longer):
        b = shorter[bit] if bit < len(shorter) else np.uint64(0)
        half_sum = a ^ b
        np.bitwise_xor(half_sum, carry, out=total[bit])
        carry &= half_sum
        carry |= a & b
    return total


def _adder_tree_sum(terms: np.ndarray) -> np.ndarray:
    """Sum along the second axis using an adder tree."""
    while terms.shape[1] > 1:
        half = terms.shape[1] // 2
        pair_sums = _ripple_carry_add(terms[:, :half], terms[:, half : 2 * half])
        unpaired = terms[:, 2 * half :]
        terms = (
            np.hstack([pair_sums, np.vstack([unpaired, np.zeros_like(unpaired[:1])])])
            if unpaired.size
            else pair_sums
        )
    return terms[:, 0]


def _select_top_k(
    totals: np.ndarray, eligible: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of each query's ``k`` largest totals.

    Slices are scanned from the most significant bit down. Candidates with the bit set are all selected
    if they fit within ``k``; otherwise they become the new candidate set. The final candidates are tied
    and fill the remaining slots in row order.
    """
    selected = np.zeros_like(eligible)
    candidates = eligible
    for bit_slice in totals[::-1]:
        higher = candidates & bit_slice
        within_k = _popcount(selected | higher) <= k
        selected = np.where(within_k, selected | higher, selected)
        candidates = np.where(within_k, candidates & ~bit_slice, higher)
    tied = _unpack_bitmaps(candidates)
    return (
        _unpack_bitmaps(selected)
        | tied & (tied.cumsum(axis=1) <= k - _popcount(selected))
    ).nonzero()


def _popcount(bitmaps: np.ndarray) -> np.ndarray:
    return np.bitwise_count(bitmaps).sum(axis=1, keepdims=True, dtype=np.int64)


def _pack_bitmaps(flags: np.ndarray) -> np.ndarray:
    padded = np.pad(flags, ((0, 0), (0, -flags.shape[1] % 64)))
    return np.ascontiguousarray(np.packbits(padded, axis=1, bitorder="little")).view(
        np.uint64
    )


def _unpack_bitmaps(bitmaps: np.ndarray) -> np.ndarray:
    return np.unpackbits(bitmaps.view(np.uint8), axis=1, bitorder="little").view(bool)
