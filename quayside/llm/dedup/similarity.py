"""Jaccard similarity for near-duplicate detection, with per-task pair search over a few hundred texts."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from quayside.llm.arrays import (
    run_start_mask,
    to_list_array,
    mix64,
    lengths_to_offsets,
    run_offsets,
    segment_sums,
)
from quayside.llm.dedup.set_sketch import SetSketch
from quayside.llm.texts import TextArray, WordSpans, ngram_hashes


@dataclass(frozen=True)
class JaccardSimilarity:
    """Matches texts whose shingle sets have a Jaccard similarity of at least ``percent`` percent.

    Words are split on ASCII whitespace and ASCII-lowercased. A text with fewer than ``shingle_words`` words
    forms a single shingle, and a text with no words never matches. LSH banding and the sketch estimate each
    have a false negative rate of at most ``miss`` at the threshold, and far lower for more similar pairs.
    """

    percent: int = 80
    shingle_words: int = 5
    miss: float = 1e-6
    sketch: SetSketch = SetSketch()

    SKETCHED = "doc_id bigint, text_key bigint, n_shingles bigint, set_key binary, bands array<bigint>"

    def __post_init__(self) -> None:
        if not 20 <= self.percent <= 100:
            raise ValueError("percent must be from 20 to 100")

    @cached_property
    def banding(self) -> tuple[int, int]:
        """LSH ``(bands, registers per band)``, using the longest bands that fit the sketch and satisfy ``miss``."""
        for band_size in range(self.sketch.registers, 0, -1):
            for num_bands in range(1, self.sketch.registers // band_size + 1):
                if (1 - (self.percent / 100) ** band_size) ** num_bands <= self.miss:
                    return num_bands, band_size
        raise ValueError(
            "the sketch has too few registers for so small a chance of a miss"
        )

    @cached_property
    def least_estimate(self) -> float:
        """Minimum estimated similarity for a pair to be verified, from the binomial tail of matching registers."""
        num_registers = self.sketch.registers
        match_prob = min(self.percent, 99) / 100
        tail_prob = 0.0
        for matches in range(num_registers + 1):
            tail_prob += (
                math.comb(num_registers, matches)
                * match_prob**matches
                * (1 - match_prob) ** (num_registers - matches)
            )
            if tail_prob > self.miss:
                break
        return (matches - 2) / num_registers

    def sketched(self, batch: pa.RecordBatch) -> dict:
        """Compute the size, 128-bit digest and LSH band keys of each text's shingle set."""
        shingles, offsets = self._sets(TextArray.of(batch["text"]))
        band_keys = self._band_keys(self.sketch.of_sets(shingles, offsets))
        digests = np.column_stack(
            [
                segment_sums(shingles, offsets, np.uint64),
                segment_sums(mix64(~shingles), offsets, np.uint64),
            ]
        )
        row_offsets = np.arange(len(batch) + 1)
        return {
            "doc_id": batch["doc_id"],
            "text_key": batch["text_key"],
            "n_shingles": np.diff(offsets),
            "set_key": TextArray(
                digests.ravel().view(np.uint8), 16 * row_offsets
            ).to_arrow(),
            "bands": to_list_array(band_keys.ravel(), band_keys.shape[1] * row_offsets),
        }

    def links(self, batch: pa.RecordBatch) -> dict:
        """Return edges ``(a, b)`` that connect the ``label`` values of matching texts within each ``tile``."""
        shingles, offsets = self._sets(TextArray.of(batch["text"]))
        registers = self.sketch.of_sets(shingles, offsets)
        sizes = np.diff(offsets)
        band_keys = self._band_keys(registers)
        labels = batch["label"].to_numpy()
        edges = []
        for tile in (
            slice(*bounds)
            for bounds in pairwise(
                run_offsets(run_start_mask(batch["tile"].to_numpy()))
            )
        ):
            candidates = self._likely_pairs(
                band_keys[tile], registers[tile], sizes[tile], labels[tile]
            )
            edges += self._spanning_links(
                candidates, batch["text"][tile].cast(pa.binary()), labels[tile].tolist()
            )
        return dict(zip("ab", np.array(edges, np.int64).reshape(-1, 2).T))

    def _sets(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        words = WordSpans.of(texts.lower())
        shingles, offsets = ngram_hashes(
            words.hashes(), words.offsets, self.shingle_words, keep_short=True
        )
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[offsets < len(shingles)]] = True
        return shingles[is_first], lengths_to_offsets(segment_sums(is_first, offsets))

    def _band_keys(self, registers: np.ndarray) -> np.ndarray:
        num_bands, band_size = self.banding
        keys = mix64(np.arange(num_bands, dtype=np.uint64))
        for row in range(band_size):
            keys = mix64(keys + registers[:, row * num_bands : (row + 1) * num_bands])
        return keys.view(np.int64)

    def _likely_pairs(
        self,
        band_keys: np.ndarray,
        registers: np.ndarray,
        sizes: np.ndarray,
        labels: np.ndarray,
    ) -> list:
        """Return row pairs with different labels that share a band and reach ``least_estimate``, most similar first."""
        is_candidate = (
            (band_keys[:, None] == band_keys).any(axis=2)
            & (labels[:, None] < labels)
            & (sizes[:, None] * sizes > 0)
        )
        left, right = is_candidate.nonzero()
        estimates = self.sketch.similarity(
            registers[left], registers[right], sizes[left], sizes[right]
        )
        order = np.argsort(-estimates, kind="stable")[
            : np.count_nonzero(estimates >= self.least_estimate)
        ]
        return list(zip(left[order].tolist(), right[order].tolist()))

    def _spanning_links(
        self, candidates: list, texts: pa.BinaryArray, labels: list[int]
    ) -> Iterator[tuple[int, int]]:
        """Yield an edge for each candidate that passes the exact Jaccard check, skipping pairs already connected."""
        shingle_ids: dict[bytes, int] = {}

        @cache
        def build_bitset(row: int) -> int:
            words = texts[row].as_py().lower().split()
            size = self.shingle_words
            shingles = (
                b" ".join(words[start : start + size])
                for start in range(max(len(words) - size + 1, 1))
            )
            present = (
                np.bincount(
                    [
                        shingle_ids.setdefault(shingle, len(shingle_ids))
                        for shingle in shingles
                    ]
                )
                > 0
            )
            return int.from_bytes(
                np.packbits(present, bitorder="little").tobytes(), "little"
            )

        for left, right in candidates:
            if labels[left] != labels[right]:
                intersection = (build_bitset(left) & build_bitset(right)).bit_count()
                union = (build_bitset(left) | build_bitset(right)).bit_count()
                if 100 * intersection >= self.percent * union:
                    min_label, max_label = sorted((labels[left], labels[right]))
                    labels = [
                        min_label if label == max_label else label for label in labels
                    ]
                    yield min_label, max_label
