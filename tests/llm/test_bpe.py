"""Test byte-level BPE against tiktoken, and pre-tokenization against the reference regex."""

from __future__ import annotations

import sys
from hashlib import sha256
from itertools import pairwise

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries
from quayside.llm.texts import TextArray
from quayside.llm.tokens import bpe
from quayside.llm.tokens.piece_cache import PieceCache
from quayside.llm.tokens.pretokenize import split_into_pieces
from quayside.llm.tokens.vocabulary import Vocabulary
from tests.builders import physical_plan, rows_of
from tests.llm.brute_force import SPLIT_PATTERN, utf8
from tests.llm.corpus import documents

EDGE_CASE_FRAGMENTS = [
    "'",
    "s",
    "t",
    "re",
    "ll",
    "l",
    "S",
    " ",
    "  ",
    "\n",
    "\xa0",
    "\x1c",
    "1",
    "½",
    "é",
    "场",
    "!",
    "\U0001f600",
]


@pytest.fixture(scope="module")
def vocabulary():
    return Vocabulary.read(queries.resolve_tokenizer_path(queries.BYTE_VOCABULARY))


@pytest.fixture(scope="module")
def library(vocabulary):
    return tiktoken.Encoding(
        "test",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )


@settings(max_examples=300)
@given(st.lists(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)))
def test_pretokenization_matches_split_pattern(texts):
    pieces = (
        split_into_pieces(TextArray.of(pa.array(texts, pa.string())))
        .to_arrow()
        .to_pylist()
    )
    assert pieces == [
        match.encode() for text in texts for match in regex.findall(SPLIT_PATTERN, text)
    ]


def test_code_point_classification_matches_tiktoken(vocabulary, library):
    code_points = [*range(0xD800), *range(0xE000, 0x34000), sys.maxunicode]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    ids = vocabulary.merge(split_into_pieces(TextArray.of(pa.array([text]))).to_arrow())
    assert ids.flatten().to_pylist() == library.encode_ordinary(text)


def test_cache_resets_when_full_and_returns_correct_ids(vocabulary):
    cache_misses = []

    class SpyEncoder:
        def encode(self, pieces):
            cache_misses.extend(pieces.to_pylist())
            return vocabulary.merge(pieces)

    encoder = SpyEncoder()
    cache = PieceCache(encoder.encode, max_bytes=70)
    for pieces in (
        [b"kalomi", b" tu", b"kalomi"],
        [b" tu"],
        [b"berandolpraix" * 3],
        [b" tu"],
    ):
        assert cache.ids_of(pa.array(pieces)) == vocabulary.merge(pa.array(pieces))
    assert cache_misses == [b"kalomi", b" tu", b"berandolpraix" * 3, b" tu"]


def test_edge_case_documents_round_trip(spark, vocabulary, library, odd_rows):
    encoded_df = bpe.encode(documents(spark, odd_rows), vocabulary)
    expected = [
        (doc_id, library.encode_ordinary(text or ""), utf8(text))
        for doc_id, text in odd_rows
    ]
    assert rows_of(bpe.decode(encoded_df, vocabulary)) == rows_of(expected)
    for _, ids, offsets in encoded_df.collect():
        data = library.decode_bytes(ids)
        assert [
            data[start:end] for start, end in pairwise([*offsets, len(data)])
        ] == library.decode_tokens_bytes(ids)


def test_invalid_utf8_round_trips(spark, vocabulary):
    # Deliberately corrupted text.
    docs = spark.sql("SELECT 1 AS doc_id, string(X'80E961FFF0') AS text")
    assert rows_of(bpe.decode(bpe.encode(docs, vocabulary), vocabulary), "decoded") == [
        (b"\x80\xe9a\xff\xf0",)
    ]


def test_decode_skips_unknown_token_ids(spark, vocabulary):
    token_id = vocabulary.ranks[b"a"]
    encoded_df = spark.sql(
        f"VALUES (1, array({token_id}, NULL, -1, 999999, {token_id})), (2, NULL) AS ids (doc_id, ids)"
    )
    assert rows_of(bpe.decode(encoded_df, vocabulary), "doc_id", "decoded") == [
        (1, b"aa"),
        (2, b""),
    ]


def test_corpus_round_trips_without_shuffle(spark, corpus_dir, corpus_texts, library):
    def compute_digests(text):
        ids = library.encode_ordinary(text)
        return (
            len(ids),
            sha256(",".join(map(str, ids)).encode()).hexdigest(),
            sha256(utf8(text)).hexdigest(),
        )

    result = queries.bpe_round_trip(spark, corpus_dir)
    assert rows_of(result) == rows_of(
        (doc_id, *compute_digests(text)) for doc_id, text in corpus_texts.items()
    )
    assert "Exchange" not in physical_plan(result)
