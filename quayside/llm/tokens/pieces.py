"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from quayside.llm.arrays import (
    flatten_list_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
)
from quayside.llm.documents import select_texts
from quayside.llm.execution import map_chunks
from quayside.llm.texts import TextArray, WordSpans
from quayside.llm.tokens.piece_cache import PieceCache

_WORDS_PER_CALL = 256


class WordTokenizer:
    """Wraps a Hugging Face tokenizer that discards whitespace, so each word can be encoded independently."""

    def __init__(self, definition: str):
        self._definition = definition

    @classmethod
    def read(cls, path: str | Path) -> WordTokenizer:
        tokenizer = cls(Path(path).read_text(encoding="utf-8"))
        sample_text = " One word,\n\tthen  more. "
        per_word_ids = (
            tokenizer._encode_words(pa.array(sample_text.encode().split()))
            .flatten()
            .to_pylist()
        )
        if (
            per_word_ids
            != tokenizer._library.encode(sample_text, add_special_tokens=False).ids
        ):
            raise ValueError(
                f"the tokens of {path} depend on the white space between words"
            )
        return tokenizer

    def __reduce__(self) -> tuple:
        return WordTokenizer, (self._definition,)

    def encode(self, texts: TextArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids of all texts and the offsets that delimit each text."""
        words = WordSpans.of(texts)
        ids, word_offsets = flatten_list_array(self._cache.ids_of(words.to_arrow()))
        return ids, word_offsets[words.offsets]

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        decoded_words = [
            word.decode(errors="replace")
            for word in words.to_numpy(zero_copy_only=False)
        ]
        ids, counts = [], []
        for start in range(0, len(decoded_words), _WORDS_PER_CALL):
            chunk = decoded_words[start : start + _WORDS_PER_CALL]
            encoding = self._library.encode(
                chunk, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(encoding.ids)
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(chunk))
            )
        return to_list_array(
            np.fromiter(chain.from_iterable(ids), np.int32),
            lengths_to_offsets(np.concatenate(counts)),
        )

    @cached_property
    def _library(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _cache(self) -> PieceCache:
        return PieceCache(self._encode_words)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer: WordTokenizer, max_length: int = 2048, end_id: int = 0
) -> DataFrame:
    """Tokenize each document, append ``end_id`` and split into pieces of ``max_length``. Only the last may be shorter.

    Returns ``doc_id``, ``piece`` (0-based), ``start`` (token offset within the document), ``length`` and
    ``ids``, packed as little-endian uint32. Null or empty text produces only ``end_id``. Every row is
    treated as a separate document regardless of its id. Other columns are ignored.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def tokenize_and_split(batch: pa.RecordBatch) -> dict:
        ids, doc_offsets = tokenizer_bc.value.encode(TextArray.of(batch["text"]))
        ids_with_eos = np.insert(ids, doc_offsets[1:], end_id).astype("<u4")
        doc_lengths = np.diff(doc_offsets) + 1
        piece_counts = -(-doc_lengths // max_length)
        doc_idx = np.repeat(np.arange(len(batch)), piece_counts)
        piece_idx = concat_ranges(0, piece_counts)
        piece_lengths = np.minimum(
            doc_lengths[doc_idx] - piece_idx * max_length, max_length
        )
        return {
            "doc_id": batch["doc_id"].take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": piece_idx * max_length,
            "length": piece_lengths,
            "ids": TextArray(
                ids_with_eos.view(np.uint8),
                ids_with_eos.itemsize * lengths_to_offsets(piece_lengths),
            ).to_arrow(),
        }

    return map_chunks(
        select_texts(docs),
        tokenize_and_split,
        "doc_id bigint, piece int, start bigint, length bigint, ids binary",
    )
