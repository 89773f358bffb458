"""Test suffix arrays against naive sorting, and passage deduplication against a brute-force index of all windows."""

from __future__ import annotations

from hashlib import sha256
from itertools import pairwise
from os.path import commonprefix
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside.llm import queries
from quayside.llm.dedup import passages
from quayside.llm.dedup.segments import Segments
from quayside.llm.dedup.suffix_array import compute_permuted_lcp, build_suffix_array
from quayside.llm.texts import TextArray
from quayside.session import overriding
from tests.builders import rows_of
from tests.llm.brute_force import remove_repeated_passages
from tests.llm.corpus import (
    documents,
    replace_random_words,
    fail_first_task_attempt,
    random_prose,
)


def removed(spark, rows, window=50):
    result = passages.remove_repeated_passages(
        fail_first_task_attempt(documents(spark, rows)), window
    ).collect()
    return rows_of(
        (row.doc_id, row.n_bytes, tuple(map(tuple, row.removed)), row.kept)
        for row in result
    )


@settings(max_examples=200)
@given(
    st.binary()
    | st.lists(
        st.sampled_from([b"\0", b"a", b"ab", b"abaab", b"\xff"]), min_size=5
    ).map(b"".join)
)
@example(bytes(Random(0).choices(b"ab", k=3000)) * 2)
def test_suffix_array_and_lcp_match_brute_force(text):
    data = np.frombuffer(text, np.uint8)
    suffixes = build_suffix_array(data)
    assert suffixes.tolist() == sorted(range(len(text)), key=lambda start: text[start:])
    expected_lcp = [
        len(commonprefix([text[left:], text[right:]]))
        for left, right in pairwise([len(text), *suffixes])
    ]
    assert compute_permuted_lcp(data, suffixes)[suffixes].tolist() == expected_lcp


def test_segments_cover_each_window_once_and_equal_windows_share_anchor():
    texts = [
        random_prose(7000, 1).encode(),
        b"short",
        b"",
        b"a" * 999,
        b"x" + random_prose(7000, 1).encode(),
    ]
    segments = Segments.of(TextArray.of(pa.array(texts)), 50)
    anchor_by_window = {}
    positions = []
    for row, start, length, anchor in zip(
        segments.row, segments.start, segments.length, segments.anchor
    ):
        for offset in range(start, start + length - 49):
            assert (
                anchor_by_window.setdefault(texts[row][offset : offset + 50], anchor)
                == anchor
            )
            positions.append((row, offset))
    assert positions == [
        (row, offset)
        for row, text in enumerate(texts)
        for offset in range(len(text) - 49)
    ]


def test_removes_only_full_windows_seen_in_earlier_documents(spark):
    rows = [
        (1, "abcdefgh--abcdefgh"),
        (2, "_abcdefgh_"),
        (3, "abcdefg"),
        (4, "_abcdefg|bcdefgh_"),
        (5, "efgh_abcd"),
    ]
    expected = [b"abcdefgh--abcdefgh", b"__", b"abcdefg", b"|", b"efgh_abcd"]
    assert [row[-1] for row in removed(spark, rows, window=8)] == expected


def test_edge_case_documents(spark, odd_rows):
    assert removed(spark, odd_rows) == rows_of(remove_repeated_passages(odd_rows, 50))


@pytest.mark.parametrize("hot_segments", [5, 10**6])
def test_hot_passage_across_many_small_shards(
    spark, large_data, monkeypatch, hot_segments
):
    for name, value in {
        "HOT_ANCHOR_SEGMENTS": hot_segments,
        "SHARD_BYTES": 1,
        "BYTES_PER_BUCKET": 999,
    }.items():
        monkeypatch.setattr(passages, name, value)
    texts = [
        f"{random_prose(9, seed)} {random_prose(12, 0)} {random_prose(9, -seed - 500)}"
        for seed in range(50)
    ]
    texts += [
        replace_random_words(random_prose(60, seed % 30), 3, seed)
        for seed in range(100)
    ]
    rows = list(enumerate(Random(0).sample(texts, len(texts))))
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
        assert removed(spark, rows) == rows_of(remove_repeated_passages(rows, 50))


def test_skewed_doc_ids(spark, large_data):
    rows = [
        (i if i % 3 else 50, replace_random_words(random_prose(60, i % 40), 2, i))
        for i in range(120)
    ]
    rows += [rows[3]] * 40
    assert removed(spark, rows) == rows_of(remove_repeated_passages(rows, 50))


def test_distinguishes_texts_with_same_id_and_hash_collision(spark):
    candidates_df = spark.range(300_000).selectExpr("sha2(string(id), 256) AS text")
    collisions_df = (
        candidates_df.groupBy(F.hash("text"))
        .agg(F.collect_list("text").alias("texts"))
        .where("size(texts) = 2")
    )
    text_a, text_b = collisions_df.first().texts
    assert [
        row[-1] for row in removed(spark, [(1, text_a), (2, text_a), (2, text_b)])
    ] == [text_a.encode(), text_b.encode(), b""]


def test_corpus_matches_brute_force(spark, corpus_dir, corpus_texts):
    assert rows_of(queries.suffix_array_dedup(spark, corpus_dir)) == rows_of(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in remove_repeated_passages(
            list(corpus_texts.items()), 50
        )
    )
