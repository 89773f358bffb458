"""A vectorized cuckoo filter (Fan, Andersen, Kaminsky and Mitzenmacher, 2014) over arrays of keys."""

from __future__ import annotations

import numpy as np

from quayside.llm.arrays import mix64

_SLOTS_PER_BUCKET = 4
_MAX_EVICTION_ROUNDS = 500


class FilterFullError(Exception):
    """Raised when the keys do not fit. Existing keys may have been evicted, so the filter must be rebuilt."""


class CuckooFilter:
    """An approximate set of 64-bit hashes, with about four bytes per key and a false positive rate of about 1e-4.

    Each key is stored as a 16-bit fingerprint in one of its two candidate buckets; 0 marks an empty slot.
    """

    def __init__(self, slots: bytes):
        self._slots = np.frombuffer(slots, "<u2").reshape(-1, _SLOTS_PER_BUCKET).copy()

    @classmethod
    def of(cls, keys: np.ndarray) -> CuckooFilter:
        """Build a filter from distinct ``keys``, with spare capacity for at least a third more."""
        num_buckets = 1 << (len(keys) * 3 // (2 * _SLOTS_PER_BUCKET)).bit_length()
        while True:
            cuckoo_filter = cls(bytes(2 * _SLOTS_PER_BUCKET * num_buckets))
            try:
                cuckoo_filter.insert(keys)
                return cuckoo_filter
            except FilterFullError:
                num_buckets *= 2

    def to_bytes(self) -> bytes:
        return self._slots.tobytes()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        buckets, fingerprints = self._place(keys)
        return self._holds(buckets, fingerprints) | self._holds(
            self._other(buckets, fingerprints), fingerprints
        )

    def insert(self, keys: np.ndarray) -> None:
        """Insert keys in rounds. Each round, a bucket accepts one pending fingerprint and evicts another if it is full."""
        (buckets, fingerprints), rng = self._place(keys), np.random.default_rng(0)
        for _ in range(_MAX_EVICTION_ROUNDS):
            if not len(fingerprints):
                return
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            is_empty = self._slots[target_buckets] == 0
            slot_idx = np.where(
                is_empty.any(axis=1),
                is_empty.argmax(axis=1),
                rng.integers(_SLOTS_PER_BUCKET, size=len(target_buckets)),
            )
            fingerprints[first_idx], self._slots[target_buckets, slot_idx] = (
                self._slots[target_buckets, slot_idx],
                fingerprints[first_idx],
            )
            buckets = self._other(buckets, fingerprints)[fingerprints != 0]
            fingerprints = fingerprints[fingerprints != 0]
        raise FilterFullError

    def delete(self, keys: np.ndarray) -> None:
        """Delete previously inserted keys."""
        buckets, fingerprints = self._place(keys)
        while len(fingerprints):
            buckets = np.where(
                self._holds(buckets, fingerprints),
                buckets,
                self._other(buckets, fingerprints),
            )
            if not self._holds(buckets, fingerprints).all():
                raise KeyError("a key to delete is not in the filter")
            target_buckets, first_idx = np.unique(buckets, return_index=True)
            self._slots[
                target_buckets,
                (self._slots[target_buckets] == fingerprints[first_idx, None]).argmax(
                    axis=1
                ),
            ] = 0
            buckets = np.delete(buckets, first_idx)
            fingerprints = np.delete(fingerprints, first_idx)

    def _place(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        hashes = keys.view(np.uint64)
        return hashes & (len(self._slots) - 1), np.maximum(hashes >> 48, 1).astype(
            np.uint16
        )

    def _other(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return buckets ^ mix64(fingerprints.astype(np.uint64)) & (len(self._slots) - 1)

    def _holds(self, buckets: np.ndarray, fingerprints: np.ndarray) -> np.ndarray:
        return (self._slots[buckets] == fingerprints[:, None]).any(axis=1)
