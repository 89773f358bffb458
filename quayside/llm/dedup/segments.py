"""Content-defined segmentation: identical byte windows get the same anchor, regardless of their position.

A window's *anchor* is the minimum hash of its shorter substrings (a minimizer; Roberts et al.,
2004). It depends only on the window's content, and adjacent windows usually share it. A
*segment* is a run of consecutive windows with the same anchor.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    sliding_uint64_view,
    concat_ranges,
)
from quayside.llm.texts import TextArray

# The anchor never changes in periodic text, so runs are split after this many windows.
MAX_WINDOWS = 128

# Longer anchors produce fewer chance matches, but more and shorter segments.
_ANCHOR_LENGTH_RATIO = 0.52

# Bytes are hashed in blocks that fit in the CPU cache.
_BLOCK_BYTES = 1 << 15


@dataclass(frozen=True)
class Segments:
    """Parallel arrays of each segment's batch row index, start offset in that row's text, length and anchor."""

    row: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray

    @classmethod
    def of(cls, texts: TextArray, window: int) -> Segments:
        """Split ``texts`` into segments so that each window of ``window`` bytes belongs to exactly one segment."""
        words = sliding_uint64_view(texts.data, padding=window)
        is_text_start = np.zeros(len(texts.data) + 1, bool)
        is_text_start[texts.offsets] = True
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        previous_anchor = None
        for block_start in range(0, len(texts.data), _BLOCK_BYTES):
            block_size = min(_BLOCK_BYTES, len(texts.data) - block_start)
            block_anchors = _compute_anchor_hashes(
                words[block_start : block_start + block_size + window], window
            )[:block_size]
            is_run_start = run_start_mask(block_anchors)
            is_run_start[0] = block_anchors[0] != previous_anchor
            run_starts = np.flatnonzero(
                is_run_start | is_text_start[block_start : block_start + block_size]
            )
            previous_anchor = block_anchors[-1]
            starts.append(block_start + run_starts)
            anchors.append(block_anchors[run_starts])

        start = np.concatenate(starts)
        anchor = np.concatenate(anchors)
        row = np.repeat(
            np.arange(len(texts)), np.diff(np.searchsorted(start, texts.offsets))
        )
        window_counts = np.minimum(
            np.diff(start, append=len(texts.data)),
            texts.offsets[row + 1] - window + 1 - start,
        )
        segment_counts = -(-np.maximum(window_counts, 0) // MAX_WINDOWS)
        run = np.repeat(np.arange(len(start)), segment_counts)
        offset_in_run = MAX_WINDOWS * concat_ranges(0, segment_counts)
        length = (
            np.minimum(window_counts[run] - offset_in_run, MAX_WINDOWS) + window - 1
        )
        return cls(
            row[run],
            (start - texts.offsets[row])[run] + offset_in_run,
            length,
            anchor[run],
        )

    def where(self, condition: np.ndarray) -> Segments:
        return Segments(
            self.row[condition],
            self.start[condition],
            self.length[condition],
            self.anchor[condition],
        )


def _compute_anchor_hashes(words: np.ndarray, window: int) -> np.ndarray:
    anchor_length = max(8, int(window * _ANCHOR_LENGTH_RATIO))
    hashes = np.zeros(len(words) - anchor_length + 1, np.uint64)
    for offset in (*range(0, anchor_length - 8, 8), anchor_length - 8):
        hashes ^= words[offset : offset + len(hashes)]
        hashes *= GOLDEN_RATIO_64
        hashes ^= hashes >> 32
    num_covered = 1
    num_substrings = window - anchor_length + 1
    while step := min(num_covered, num_substrings - num_covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        num_covered += step
    return hashes
