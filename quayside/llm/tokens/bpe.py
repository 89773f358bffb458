"""Byte-level BPE encoding and decoding of whole documents. Neither needs a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import flatten_list_array, to_list_array, lengths_to_offsets
from quayside.llm.documents import select_texts
from quayside.llm.execution import map_batches
from quayside.llm.texts import TextArray
from quayside.llm.tokens.pretokenize import split_into_pieces
from quayside.llm.tokens.vocabulary import Vocabulary

_DECODED_SCHEMA = "doc_id bigint, ids array<int>, decoded binary"


def encode(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Tokenize each document, returning ``doc_id``, token ``ids`` and their starting UTF-8 byte ``offsets``.

    Decoding ``ids[i:j]`` gives the text's bytes from ``offsets[i]`` up to ``offsets[j]``. No special
    tokens are added. Each input row produces one output row regardless of its id; null or empty text
    produces no tokens. Other columns are ignored.
    """
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    schema = "doc_id bigint, ids array<int>, offsets array<int>"
    return map_batches(
        select_texts(docs), lambda batch: _encode_batch(batch, vocab_bc.value), schema
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode token ids, returning ``doc_id``, ``ids`` and the ``decoded`` bytes.

    The output is binary because a slice of ids may end mid-character. Null or empty ``ids`` decode to no
    bytes, as do individual ids that are null or out of vocabulary. Other columns are ignored.
    """
    vocab_bc = encoded_df.sparkSession.sparkContext.broadcast(vocabulary)
    ids_df = encoded_df.selectExpr(
        "bigint(doc_id) AS doc_id", "cast(ids AS array<int>) AS ids"
    )
    return map_batches(
        ids_df, lambda batch: _decode_batch(batch, vocab_bc.value), _DECODED_SCHEMA
    )


def round_trip(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Run ``encode`` then ``decode``, using one Python worker per task instead of two."""
    vocab_bc = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return map_batches(
        select_texts(docs),
        lambda batch: _decode_batch(
            _encode_batch(batch, vocab_bc.value), vocab_bc.value
        ),
        _DECODED_SCHEMA,
    )


def _encode_batch(batch: pa.RecordBatch, vocabulary: Vocabulary) -> dict:
    texts = TextArray.of(batch["text"])
    pieces = split_into_pieces(texts)
    ids, piece_offsets = flatten_list_array(vocabulary.cache.ids_of(pieces.to_arrow()))
    doc_offsets = piece_offsets[np.searchsorted(pieces.offsets, texts.offsets)]
    token_starts = lengths_to_offsets(TextArray.of(vocabulary.tokens).lengths[ids])[:-1]
    token_starts -= np.repeat(texts.offsets[:-1], np.diff(doc_offsets))
    byte_offsets = to_list_array(token_starts.astype(np.int32), doc_offsets)
    return {
        "doc_id": batch["doc_id"],
        "ids": to_list_array(ids, doc_offsets),
        "offsets": byte_offsets,
    }


def _decode_batch(batch: pa.RecordBatch | dict, vocabulary: Vocabulary) -> dict:
    ids, doc_offsets = flatten_list_array(batch["ids"])
    in_vocab = (ids >= 0) & (ids < len(vocabulary.tokens))
    tokens = TextArray.of(
        vocabulary.tokens.take(pa.array(ids, pa.int32(), mask=~in_vocab))
    )
    decoded = TextArray(tokens.data, tokens.offsets[doc_offsets])
    return {
        "doc_id": batch["doc_id"],
        "ids": batch["ids"],
        "decoded": decoded.to_arrow(),
    }
