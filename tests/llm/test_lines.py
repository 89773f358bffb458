"""Test the cuckoo filter against exact set membership, and the line index against a full recount."""

from __future__ import annotations

import numpy as np
import pytest

from quayside.llm import queries, sql
from quayside.llm.arrays import mix64
from quayside.llm.dedup import sharded_filter
from quayside.llm.dedup.cuckoo import CuckooFilter, FilterFullError
from quayside.llm.dedup.lines import FrequentLineIndex
from quayside.session import overriding
from tests.builders import rows_of
from tests.comparison import assert_matches_sql
from tests.llm.brute_force import remove_frequent_lines
from tests.llm.corpus import documents, fail_first_task_attempt

KEYS = mix64(np.arange(1, 200_000, dtype=np.uint64))

EARLY_DOCS = [
    (doc_id, f"Menu\nown {doc_id}\n\n pair {doc_id // 2}\r\nÉ {doc_id % 4}\nMENU\t")
    for doc_id in range(12)
]
LATE_DOCS = [
    (doc_id, "\n".join(f"pair {line}" for line in range(400)) + "\né 1")
    for doc_id in range(12, 15)
]


def assert_matches_brute_force(spark, index, indexed_rows, rows):
    expected = remove_frequent_lines(
        (text for _, text in rows), (text for _, text in indexed_rows), index.min_docs
    )
    assert rows_of(index.report(documents(spark, rows))) == rows_of(
        (doc_id, *result) for (doc_id, _), result in zip(rows, expected)
    )


def count_keys_per_shard(index):
    return [
        np.count_nonzero(np.frombuffer(row.slots, "<u2"))
        for row in index.filters.table.collect()
    ]


def test_filter_membership_after_insert_and_delete():
    cuckoo_filter = CuckooFilter.of(KEYS[:10_000])
    cuckoo_filter.insert(KEYS[10_000:14_000])
    cuckoo_filter.delete(KEYS[:7_000])
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert cuckoo_filter.contains(KEYS[7_000:14_000]).all()
    assert cuckoo_filter.contains(np.delete(KEYS, slice(7_000, 14_000))).mean() < 2e-4
    cuckoo_filter.delete(KEYS[7_000:14_000])
    assert not any(cuckoo_filter.to_bytes())


def test_keys_with_same_fingerprint_are_deleted_independently():
    colliding_keys = np.array([5 << 48, 5 << 48 | 1 << 40], np.uint64)
    cuckoo_filter = CuckooFilter.of(colliding_keys)
    cuckoo_filter.delete(colliding_keys[:1])
    assert cuckoo_filter.contains(colliding_keys[1:]).all()
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(KEYS[:100])


def test_edge_case_documents(spark, odd_rows):
    assert_matches_brute_force(
        spark,
        FrequentLineIndex.of(documents(spark, odd_rows), min_docs=2),
        odd_rows,
        odd_rows,
    )


@pytest.mark.parametrize(
    "keys_per_shard", [100, 10_000], ids=["more shards", "a larger filter"]
)
def test_remove_reverts_add_after_save_and_load(
    spark, tmp_path, monkeypatch, keys_per_shard
):
    monkeypatch.setattr(sharded_filter, "MAX_KEYS_PER_SHARD", keys_per_shard)
    initial_index = FrequentLineIndex.of(documents(spark, EARLY_DOCS), min_docs=3)
    updated_index = initial_index.add(
        fail_first_task_attempt(documents(spark, LATE_DOCS))
    )
    assert_matches_brute_force(
        spark, updated_index, EARLY_DOCS + LATE_DOCS, EARLY_DOCS + LATE_DOCS
    )
    assert (
        sum(count_keys_per_shard(updated_index)) == 406
        and max(count_keys_per_shard(updated_index)) <= keys_per_shard
    )
    assert set(initial_index.counts.inputFiles()) < set(
        updated_index.counts.inputFiles()
    )

    updated_index.save(str(tmp_path))
    reverted_index = FrequentLineIndex.load(spark, str(tmp_path)).remove(
        documents(spark, LATE_DOCS)
    )
    assert_matches_brute_force(
        spark, reverted_index, EARLY_DOCS, EARLY_DOCS + LATE_DOCS
    )
    assert sum(count_keys_per_shard(reverted_index)) == 5
    assert rows_of(reverted_index.compacted().counts) == rows_of(initial_index.counts)
    with pytest.raises(ValueError, match="not in the index"):
        reverted_index.remove(documents(spark, LATE_DOCS))


def test_filters_above_broadcast_threshold_match_brute_force(
    spark, large_data, monkeypatch
):
    monkeypatch.setattr(sharded_filter, "BROADCAST_BYTES", 0)
    monkeypatch.setattr(sharded_filter, "MAX_KEYS_PER_SHARD", 300)
    index = FrequentLineIndex.of(documents(spark, EARLY_DOCS + LATE_DOCS), min_docs=3)
    assert index.filters.shards == 3
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        assert_matches_brute_force(
            spark, index, EARLY_DOCS + LATE_DOCS, EARLY_DOCS + LATE_DOCS
        )


def test_strip_handles_long_documents_and_changes_only_text_column(spark):
    docs = documents(spark, [(1, "menu\nown\n" * 100_000), (2, "menu"), (3, None)])
    stripped_df = FrequentLineIndex.of(docs, min_docs=2).strip(docs)
    assert rows_of(stripped_df, "doc_id", "text") == [
        (1, "own\n" * 100_000),
        (2, ""),
        (3, None),
    ]
    assert stripped_df.columns == docs.columns and rows_of(
        stripped_df.drop("text")
    ) == rows_of(docs.drop("text"))


def test_corpus_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.line_dedup(spark, corpus_dir),
        sql.TEXTS_WITHOUT_FREQUENT_LINES_SQL,
        corpus_dir,
    )
