"""Sparse text features from hashed word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import (
    run_start_mask,
    mix64,
    offsets_to_parent_indices,
    run_offsets,
)
from quayside.llm.texts import TextArray, WordSpans, ngram_hashes

# Character class of each byte: lowercase (including non-ASCII), uppercase or digit. Punctuation maps to itself.
_BYTE_CLASSES = np.arange(256, dtype=np.uint64)
_BYTE_CLASSES[ord("a") : ord("z") + 1] = _BYTE_CLASSES[0x80:] = ord("a")
_BYTE_CLASSES[ord("A") : ord("Z") + 1] = ord("A")
_BYTE_CLASSES[ord("0") : ord("9") + 1] = ord("0")


@dataclass(frozen=True)
class NgramFeatures:
    """N-grams of up to ``order`` words, hashed to ``bits`` bits.

    Each word contributes both its lowercased form and its word shape, so that the model
    generalises to words and languages not seen in training.
    """

    order: int = 2
    bits: int = 18

    @property
    def size(self) -> int:
        return 1 << self.bits

    def of(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the feature indices, values and row offsets of all texts, in CSR layout.

        Each value is the square root of the feature's relative frequency in the text, so vectors have unit L2 norm.
        """
        words = WordSpans.of(texts.lower())
        word_hashes, keys = words.hashes(), []
        for tokens in (word_hashes, _compute_word_shapes(texts, words, word_hashes)):
            for n in range(1, self.order + 1):
                hashes, offsets = ngram_hashes(tokens, words.offsets, n)
                keys.append(
                    offsets_to_parent_indices(offsets) << self.bits
                    | (hashes >> 64 - self.bits).view(np.int64)
                )
        keys = np.sort(np.concatenate(keys))
        run_bounds = run_offsets(run_start_mask(keys))
        row_start_keys = np.arange(len(texts) + 1) << self.bits
        distinct_keys = keys[run_bounds[:-1]]
        ngram_counts = np.diff(np.searchsorted(keys, row_start_keys))
        values = np.sqrt(
            np.diff(run_bounds) / ngram_counts[distinct_keys >> self.bits],
            dtype=np.float32,
        )
        return (
            (distinct_keys & self.size - 1).astype(np.int32),
            values,
            np.searchsorted(distinct_keys, row_start_keys),
        )


def _compute_word_shapes(
    texts: TextArray, words: WordSpans, word_hashes: np.ndarray
) -> np.ndarray:
    """Hash each word's first and last character class, its bucketed length, and whether it repeats the previous word."""
    repeats_previous = ~run_start_mask(word_hashes) & ~run_start_mask(
        offsets_to_parent_indices(words.offsets)
    )
    first_class = _BYTE_CLASSES[texts.data[words.starts]]
    last_class = _BYTE_CLASSES[texts.data[words.starts + words.lengths - 1]]
    return mix64(
        first_class << 24
        | last_class << 16
        | np.minimum(words.lengths >> 2, 7).view(np.uint64) << 8
        | repeats_previous
    )
