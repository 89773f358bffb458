"""SetSketch (Ertl, 2021): a sketch that is mergeable like HyperLogLog and locality-sensitive like MinHash."""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

from quayside.llm.arrays import GOLDEN_RATIO_64, mix64, offsets_to_parent_indices

# Similarities at which the likelihood is evaluated, as fractions of the maximum possible for the two set sizes.
_GRID = np.linspace(0, 1, 51)


@dataclass(frozen=True)
class SetSketch:
    """Each 16-bit register stores ``floor(1 - log(x, base))``, where ``x`` is the elements' minimum exponential draw."""

    registers: int = 128
    base: float = 1.001
    rate: float = 20.0

    def of_sets(self, elements: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return one row of registers for each set of 64-bit hashes. An empty set yields all zeros.

        Each element generates ascending draws from a Poisson process and assigns them to random registers.
        It stops once it can no longer update any register of its set, usually after the first draw.
        """
        minima = np.full((len(offsets) - 1, self.registers), np.inf)
        set_index = offsets_to_parent_indices(offsets)
        last_point = np.zeros(len(elements))
        num_draws = 0
        while len(elements):
            draw_indices = np.arange(
                num_draws + 1, num_draws + 2 + num_draws // 2, dtype=np.uint64
            )
            bits = mix64(elements + GOLDEN_RATIO_64 * draw_indices[:, None])
            points = last_point - np.log(((bits >> 32) + 0.5) / 2**32).cumsum(axis=0)
            register = ((bits & 0xFFFFFFFF) * self.registers >> 32).view(np.int64)
            np.minimum.at(
                minima.ravel(),
                (set_index * self.registers + register).ravel(),
                points.ravel(),
            )
            active = np.flatnonzero(points[-1] < minima.max(axis=1)[set_index])
            elements = elements[active]
            set_index = set_index[active]
            last_point = points[-1, active]
            num_draws = int(draw_indices[-1])
        values = np.floor(
            1 - np.log(minima / (self.registers * self.rate)) / math.log(self.base)
        )
        return values.clip(0, np.iinfo(np.uint16).max).astype(np.uint16)

    @staticmethod
    def merge(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the sketch of the union of two sets."""
        return np.maximum(left, right)

    def similarity(
        self,
        left: np.ndarray,
        right: np.ndarray,
        left_sizes: np.ndarray,
        right_sizes: np.ndarray,
    ) -> np.ndarray:
        """Return the maximum likelihood estimate of the Jaccard similarity for pairs of sets with known sizes."""
        left_fraction = (left_sizes / (left_sizes + right_sizes))[:, None]
        candidates = _GRID * np.minimum(
            left_fraction / (1 - left_fraction), (1 - left_fraction) / left_fraction
        )
        p_greater = self._chance_of_greater(
            left_fraction - (1 - left_fraction) * candidates
        )
        p_less = self._chance_of_greater(1 - left_fraction - left_fraction * candidates)
        outcomes = (
            (left > right, p_greater),
            (left < right, p_less),
            (left == right, 1 - p_greater - p_less),
        )
        log_likelihood = sum(
            observed.sum(axis=1)[:, None] * np.log(np.maximum(prob, 1e-12))
            for observed, prob in outcomes
        )
        return candidates[np.arange(len(left_fraction)), log_likelihood.argmax(axis=1)]

    def _chance_of_greater(self, exclusive_fraction: np.ndarray) -> np.ndarray:
        """Return the probability that a set's register is greater, given the fraction of the union exclusive to it."""
        return -np.log1p(-exclusive_fraction * (self.base - 1) / self.base) / math.log(
            self.base
        )
