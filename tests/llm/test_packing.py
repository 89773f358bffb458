"""Test best-fit packing against a list-based reference, and token chunks against the tokenizers library."""

from __future__ import annotations

import struct
import zlib
from collections import Counter
from math import ceil

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from quayside.llm import queries
from quayside.llm.tokens import packing
from quayside.llm.tokens.packing import (
    BestFitPacker,
    pack_documents,
    assemble_sequences,
)
from quayside.llm.tokens.pieces import WordTokenizer
from tests.builders import rows_of
from tests.llm.corpus import documents, fail_first_task_attempt, random_prose


@pytest.fixture(scope="module")
def tokenizer():
    return WordTokenizer.read(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))


def compute_expected_chunks(rows, capacity):
    reference_tokenizer = Tokenizer.from_file(
        str(queries.resolve_tokenizer_path(queries.WORD_TOKENIZER))
    )
    for doc_id, text in rows:
        ids = [*reference_tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for chunk_index, start in enumerate(range(0, len(ids), capacity)):
            chunk = ids[start : start + capacity]
            yield doc_id, chunk_index, start, len(chunk), zlib.crc32(
                struct.pack(f"<{len(chunk)}I", *chunk)
            )


def validate_and_get_sequence_lengths(packed_df, rows, capacity):
    """Assert that every chunk is packed without gaps or overflow, and return the length of each sequence."""
    packed_rows = packed_df.collect()
    lengths = Counter()
    assert rows_of(row[:5] for row in packed_rows) == rows_of(
        compute_expected_chunks(rows, capacity)
    )
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == lengths[row.sequence_id] <= capacity - row.length
        lengths[row.sequence_id] += row.length
    return lengths


@settings(max_examples=200)
@given(st.lists(st.integers(1, 20)), st.integers(1, 5))
def test_packer_selects_best_fit_bin_and_closes_fullest(lengths, max_open_bins):
    packer, free_spaces = BestFitPacker(20, max_open_bins), []
    for length in lengths:
        space = min((space for space in free_spaces if space >= length), default=20)
        assert packer.place(length)[1] == 20 - space
        if space < 20:
            free_spaces.remove(space)
        if space > length:
            free_spaces = [
                *sorted(free_spaces)[len(free_spaces) == max_open_bins :],
                space - length,
            ]


def test_packs_edge_case_documents_without_losing_tokens(spark, tokenizer, odd_rows):
    validate_and_get_sequence_lengths(
        pack_documents(fail_first_task_attempt(documents(spark, odd_rows)), tokenizer),
        odd_rows,
        2048,
    )


def test_sharded_packing_is_independent_of_input_partitioning(spark, tokenizer):
    rows = [
        *((doc_id, random_prose(doc_id % 40, doc_id)) for doc_id in range(300)),
        (300, "a " * 63),
        (301, "a " * 64),
    ]
    packed_df, other_df = (
        pack_documents(
            documents(spark, rows, num_partitions), tokenizer, 64, open_bins=8
        )
        for num_partitions in (1, 5)
    )
    assert rows_of(packed_df) == rows_of(other_df)

    lengths = validate_and_get_sequence_lengths(packed_df, rows, 64)
    ids_by_chunk = {(row.doc_id, row.piece): row.ids for row in packed_df.collect()}
    for sequence in assemble_sequences(packed_df).collect():
        assert sequence.length == lengths.pop(sequence.sequence_id)
        assert sequence.ids == b"".join(
            ids_by_chunk[chunk.doc_id, chunk.piece] for chunk in sequence.pieces
        )
    assert not lengths


def test_long_documents_are_balanced_across_partitions(spark, tokenizer, monkeypatch):
    rows = [(doc_id, random_prose(15_000, doc_id)) for doc_id in range(2)]
    monkeypatch.setattr(
        packing, "SHARD_TEXT_BYTES", sum(len(text.encode()) for _, text in rows) // 5
    )
    packed_df = pack_documents(documents(spark, rows), tokenizer, 64)
    partition_sizes = [
        row["count"]
        for row in packed_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert len(partition_sizes) == 6 and max(partition_sizes) < 1.5 * min(
        partition_sizes
    )

    lengths = validate_and_get_sequence_lengths(packed_df, rows, 64)
    assert len(lengths) <= ceil(lengths.total() / 64) + 1


def test_rejects_tokenizer_that_preserves_whitespace():
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer.read(queries.resolve_tokenizer_path("byte_bpe_50k.json"))


def test_corpus_sequence_count_is_near_optimal(spark, corpus_dir, corpus_texts):
    lengths = validate_and_get_sequence_lengths(
        queries.best_fit_packing(spark, corpus_dir), corpus_texts.items(), 2048
    )
    assert len(lengths) <= 1.005 * ceil(lengths.total() / 2048)
