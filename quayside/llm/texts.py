"""Flat array representations of a batch of texts and their words."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    GOLDEN_RATIO_64,
    sliding_uint64_view,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)


@dataclass(frozen=True)
class TextArray:
    """Byte strings stored in one contiguous buffer and delimited by ``offsets``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> TextArray:
        """Build from the UTF-8 bytes of a string or binary column. Nulls become empty strings."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def slices(self, starts: np.ndarray, lengths: np.ndarray) -> TextArray:
        """Copy the given byte ranges of ``data`` into a new array."""
        return TextArray(
            self.data[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def lower(self) -> TextArray:
        """Return a copy with ASCII letters lowercased."""
        return TextArray(
            self.data | (self.data - ord("A") < 26).view(np.uint8) * np.uint8(32),
            self.offsets,
        )

    def to_arrow(self) -> pa.BinaryArray:
        buffers = [
            None,
            pa.array(self.offsets, pa.int32()).buffers()[1],
            pa.py_buffer(self.data),
        ]
        return pa.Array.from_buffers(pa.binary(), len(self), buffers)


@dataclass(frozen=True)
class WordSpans:
    """Byte spans of words delimited by ASCII whitespace. ``offsets`` gives each text's range of word indices."""

    data: np.ndarray
    starts: np.ndarray
    lengths: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: TextArray) -> WordSpans:
        in_word = ~is_space(texts.data)
        continues_word = np.zeros(len(in_word) + 1, bool)
        continues_word[1:-1] = in_word[1:] & in_word[:-1]
        continues_word[texts.offsets] = False
        starts = np.flatnonzero(in_word & ~continues_word[:-1])
        ends = np.flatnonzero(in_word & ~continues_word[1:]) + 1
        return cls(
            texts.data, starts, ends - starts, np.searchsorted(starts, texts.offsets)
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each full word, processing it in 8-byte chunks."""
        chunk_counts = (self.lengths + 7) >> 3
        chunk_offsets = 8 * concat_ranges(0, chunk_counts)
        remaining_bytes = (np.repeat(self.lengths, chunk_counts) - chunk_offsets).view(
            np.uint64
        )
        chunks = sliding_uint64_view(self.data)[
            np.repeat(self.starts, chunk_counts) + chunk_offsets
        ]
        chunks <<= 64 - 8 * np.minimum(remaining_bytes, 8)
        return segment_sums(
            mix64(chunks ^ remaining_bytes * GOLDEN_RATIO_64),
            lengths_to_offsets(chunk_counts),
            np.uint64,
        )

    def to_arrow(self) -> pa.BinaryArray:
        return TextArray(
            self.data[~is_space(self.data)], lengths_to_offsets(self.lengths)
        ).to_arrow()


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of the ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == ord(" ")) | (data - ord("\t") < 5)


def ngram_hashes(
    hashes: np.ndarray, offsets: np.ndarray, size: int, keep_short: bool = False
) -> tuple[np.ndarray, np.ndarray]:
    """Hash every n-gram of ``size`` consecutive values in each sequence, returning the hashes and their offsets.

    With ``keep_short``, a non-empty sequence shorter than ``size`` counts as one n-gram.
    """
    lengths, padding = np.diff(offsets), size - 1
    padded = np.zeros(len(hashes) + padding * len(offsets), np.uint64)
    padded[np.arange(len(hashes)) + padding * offsets_to_parent_indices(offsets)] = (
        hashes
    )
    rolling_hashes = np.zeros(len(padded) - padding, np.uint64)
    for shift in range(size):
        rolling_hashes *= GOLDEN_RATIO_64
        rolling_hashes += padded[shift : shift + len(rolling_hashes)]
    counts = np.maximum(lengths - padding, keep_short & (lengths > 0))
    return mix64(
        rolling_hashes[
            concat_ranges(offsets[:-1] + padding * np.arange(len(lengths)), counts)
        ]
    ), lengths_to_offsets(counts)
