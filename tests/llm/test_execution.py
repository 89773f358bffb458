"""Test that splitting and rebatching Arrow batches preserves all rows and their order."""

from __future__ import annotations

import pyarrow as pa
import pytest

from quayside.llm.execution import CHUNK_BYTES, split_batches, rebatch_by_key


@pytest.mark.parametrize(
    ("rows", "row_bytes"), [(0, 1), (3, 0), (2, 3 * CHUNK_BYTES), (5_000, 1_000)]
)
def test_chunks_respect_size_limit_except_for_oversized_rows(rows, row_bytes):
    texts = pa.array([str(row).zfill(row_bytes) for row in range(rows)], pa.string())
    chunks = list(split_batches([texts]))
    assert pa.concat_arrays(chunks).equals(texts)
    assert all(len(chunk) == 1 or chunk.nbytes <= CHUNK_BYTES for chunk in chunks)


def test_rebatch_keeps_rows_with_same_key_in_one_batch():
    rows = pa.record_batch({"key": [1, 1, 2, 2, 2, 2, 2, 3, 4, 4, 5]})
    batches = list(
        rebatch_by_key(
            (rows[start : start + 3] for start in range(0, len(rows), 3)),
            "key",
            min_bytes=1,
        )
    )
    assert [batch["key"].to_pylist() for batch in batches] == [
        [1, 1],
        [2, 2, 2, 2, 2, 3],
        [4, 4],
        [5],
    ]
