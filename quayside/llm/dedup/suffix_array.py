"""Suffix array construction by induced sorting (SA-IS; Nong, Zhang and Chan, 2009), and permuted LCP arrays.

A suffix is *S-type* if it sorts before the next suffix, and *L-type* otherwise. The order of the leftmost
S-type (LMS) suffixes induces the order of the L-type suffixes, which in turn induces that of all S-type suffixes.
"""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import (
    run_start_mask,
    sliding_uint64_view,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)

# Minimum and maximum lookahead, in slots, for each step of an induced sorting pass.
_MIN_REACH, _MAX_REACH = 1 << 10, 1 << 15


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Return the start positions of the sorted suffixes of ``text``, an array of small non-negative integers."""
    if len(text) < 2:
        return np.arange(len(text))
    # Append a sentinel smaller than every symbol. Its suffix sorts first and counts as LMS.
    symbols = np.append(text.astype(np.int32) + 1, np.int32(0))
    is_l_type = _is_l_type(symbols)
    is_s_type = np.append(~is_l_type[:-1], False)
    l_sorter = _InducedSorter(symbols, is_l_type)
    s_sorter = _InducedSorter(symbols.max() - symbols, is_s_type)

    def induce(seeds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        sorted_l = l_sorter.induce(seeds)
        return sorted_l, s_sorter.induce(s_sorter.seeds_among(sorted_l)[::-1])[::-1]

    lms_positions = np.flatnonzero(l_sorter.is_seed)
    lms_by_symbol = (
        np.sort(symbols[lms_positions].astype(np.int64) << 32 | lms_positions)
        & 0xFFFFFFFF
    )
    sorted_lms = np.append(len(text), l_sorter.seeds_among(induce(lms_by_symbol)[1]))
    names = _rank_lms_substrings(symbols, lms_positions, sorted_lms)
    name_counts = np.bincount(names)
    sorted_lms[np.repeat(name_counts > 1, name_counts)] = lms_positions[
        _sort_tied_suffixes(names, name_counts[names] > 1)
    ]

    l_suffixes, s_suffixes = induce(sorted_lms)
    bucket_sizes = np.column_stack([l_sorter.sizes, s_sorter.sizes[::-1]]).ravel()
    is_l_slot = np.repeat(np.arange(len(bucket_sizes)) % 2 == 0, bucket_sizes)
    suffix_array = np.empty(len(text), np.int64)
    suffix_array[is_l_slot], suffix_array[~is_l_slot] = l_suffixes, s_suffixes
    return suffix_array


def compute_permuted_lcp(data: np.ndarray, suffix_array: np.ndarray) -> np.ndarray:
    """Return, for each byte position, the longest common prefix (LCP) length of its suffix and the one sorted before it.

    Only irreducible values, where the two suffixes are preceded by different bytes, need a comparison. Every
    other value is one less than at the previous position (Kärkkäinen, Manzini and Puglisi, 2009).
    """
    size = len(data)
    is_irreducible = run_start_mask(data[suffix_array - 1]) | (suffix_array == 0)
    is_irreducible[1:] |= suffix_array[:-1] == 0
    ranks = np.flatnonzero(is_irreducible)[1:]
    positions = suffix_array[ranks]
    distances = suffix_array[ranks - 1] - positions

    match_ends = np.arange(size)
    windows = sliding_uint64_view(data)
    cursors, limits = positions, size - np.maximum(distances, 0)
    while len(positions):
        diff_bits = windows[cursors] ^ windows[cursors + distances]
        equal_bytes = np.bitwise_count(~diff_bits & (diff_bits - 1)) >> 3
        match_ends[positions] = cursors = np.minimum(cursors + equal_bytes, limits)
        active = np.flatnonzero((equal_bytes == 8) & (cursors < limits))
        positions, distances, cursors, limits = (
            array[active] for array in (positions, distances, cursors, limits)
        )
    return np.maximum.accumulate(match_ends) - np.arange(size)


class _InducedSorter:
    """Induces the order of the ``is_target`` suffixes from the *seeds*: non-target suffixes that directly follow a target.

    Each symbol's bucket holds slots for its target suffixes, followed by its seeds. As the slots are scanned,
    each suffix places the target starting one position earlier in the next free slot of that target's bucket.
    All slots up to the first free one are processed in a single vectorised step.
    """

    def __init__(self, symbols: np.ndarray, is_target: np.ndarray):
        self._symbols = symbols
        self._bucket_before = np.append(
            np.int32(-1), (symbols[:-1] + 1) * is_target[:-1] - 1
        )
        self.sizes = np.bincount(
            symbols.compress(is_target), minlength=symbols.max() + 1
        )
        self.is_seed = np.append(False, is_target[:-1] & ~is_target[1:])

    def seeds_among(self, suffixes: np.ndarray) -> np.ndarray:
        return suffixes.compress(self.is_seed.take(suffixes))

    def induce(self, seeds: np.ndarray) -> np.ndarray:
        seed_buckets = self._symbols[seeds]
        next_free = lengths_to_offsets(
            self.sizes + np.bincount(seed_buckets, minlength=len(self.sizes))
        )
        slots = np.full(next_free[-1], -1)
        seed_slots = np.cumsum(self.sizes)[seed_buckets] + np.arange(len(seeds))
        slots[seed_slots] = seeds

        cursor = 0
        lookahead = _MIN_REACH
        index_range = np.arange(_MAX_REACH)
        while cursor < len(slots):
            ready = slots[cursor : cursor + lookahead]
            if ready[first_free := ready.argmin()] < 0:
                ready = ready[:first_free]
            cursor = cursor + len(ready)
            lookahead = min(_MAX_REACH, _MIN_REACH + 2 * len(ready))

            buckets = self._bucket_before.take(ready)
            (sources,) = (buckets >= 0).nonzero()
            sort_keys = buckets.take(sources).astype(np.int64) << 32 | sources
            sort_keys.sort()
            buckets = sort_keys >> 32
            indices = index_range[: len(sort_keys)]
            destinations = (
                next_free.take(buckets)
                + indices
                - np.maximum.accumulate(indices * run_start_mask(buckets))
            )
            slots[destinations] = ready.take(sort_keys & 0xFFFFFFFF) - 1
            next_free[buckets] = destinations + 1
        return np.delete(slots, seed_slots)


def _is_l_type(symbols: np.ndarray) -> np.ndarray:
    run_bounds = run_offsets(run_start_mask(symbols))
    run_symbols = symbols[run_bounds[:-1]]
    return np.repeat(
        np.append(run_symbols[:-1] > run_symbols[1:], False), np.diff(run_bounds)
    )


def _rank_lms_substrings(
    symbols: np.ndarray, lms_positions: np.ndarray, sorted_lms: np.ndarray
) -> np.ndarray:
    """Return the rank of each LMS substring (from one LMS position to the next), in text order."""
    # LMS positions are never adjacent, so halving them cannot cause collisions.
    by_position = np.zeros(len(symbols) // 2 + 1, np.int32)
    by_position[lms_positions >> 1] = (
        np.diff(lms_positions, append=lms_positions[-1]) + 1
    )
    lengths = by_position[sorted_lms >> 1]
    substrings = symbols.take(concat_ranges(sorted_lms, lengths))
    mismatches = substrings != substrings.take(
        np.arange(len(substrings)) - np.repeat(lengths, lengths)
    )
    is_new_rank = run_start_mask(lengths) | (
        np.diff(lengths_to_offsets(mismatches)[lengths_to_offsets(lengths)]) > 0
    )
    by_position[sorted_lms >> 1] = np.cumsum(is_new_rank) - 1
    return by_position[lms_positions >> 1]


def _sort_tied_suffixes(names: np.ndarray, is_tied: np.ndarray) -> np.ndarray:
    """Return the positions with a non-unique name (LMS substring rank), sorted by their suffixes of ``names``.

    Every comparison ends at the first unique name, so the unique names after it are left out of the recursion.
    """
    required_positions = np.flatnonzero(is_tied | np.roll(is_tied, 1))
    dense_ranks = np.cumsum(np.bincount(names[required_positions]) > 0) - 1
    sorted_positions = required_positions[
        build_suffix_array(dense_ranks[names[required_positions]])
    ]
    return sorted_positions[is_tied[sorted_positions]]
