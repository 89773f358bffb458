"""Token id cache that avoids re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable
from weakref import WeakMethod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CACHE_BYTES = 48 << 20


class PieceCache:
    """Caches the token ids of pieces in two Arrow arrays. When full, evicts everything but the latest batch.

    ``encode`` is a bound method of the cache's owner. It is held by weak reference to avoid a reference
    cycle, so both objects are freed as soon as their job ends.
    """

    def __init__(
        self,
        encode: Callable[[pa.BinaryArray], pa.ListArray],
        max_bytes: int = CACHE_BYTES,
    ):
        self._encode = WeakMethod(encode)
        self._max_bytes = max_bytes
        self._pieces = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.int32()))

    def ids_of(self, pieces: pa.BinaryArray) -> pa.ListArray:
        dict_encoded = pieces.dictionary_encode()
        distinct_pieces = dict_encoded.dictionary
        match_idx = pc.index_in(self._pieces, distinct_pieces)
        cache_idx = np.full(len(distinct_pieces), -1)
        cache_idx[match_idx.drop_null().to_numpy()] = np.flatnonzero(
            match_idx.is_valid()
        )

        miss_idx = np.flatnonzero(cache_idx < 0)
        if len(miss_idx):
            cache_idx[miss_idx] = len(self._pieces) + np.arange(len(miss_idx))
            uncached_pieces = distinct_pieces.take(miss_idx)
            self._ids = pa.concat_arrays([self._ids, self._encode()(uncached_pieces)])
            self._pieces = pa.concat_arrays([self._pieces, uncached_pieces])
        ids = self._ids.take(cache_idx)
        if self._pieces.nbytes + self._ids.nbytes > self._max_bytes:
            self._pieces, self._ids = distinct_pieces, ids
        return ids.take(dict_encoded.indices)
