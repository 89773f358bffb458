"""Statistics used by the quality rules, computed over the full text of each document."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from quayside.llm.arrays import (
    run_start_mask,
    mix64,
    offsets_to_parent_indices,
    concat_ranges,
    segment_sums,
)
from quayside.llm.documents import select_texts
from quayside.llm.execution import map_batches
from quayside.llm.texts import TextArray, WordSpans, ngram_hashes

WINDOW_WORDS = 5

# Byte values included in each count. A non-ASCII code point is detected by its UTF-8 lead byte and counts as a letter.
_UTF8_LEAD_BYTES = bytes(range(0xC0, 0x100))
_LETTERS = string.ascii_letters.encode() + _UTF8_LEAD_BYTES
_CHARACTER_COUNTS = {
    "word_chars": bytes(byte for byte in range(0x80) if not bytes([byte]).isspace())
    + _UTF8_LEAD_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": _LETTERS,
    "n_capitals": string.ascii_uppercase.encode(),
    "n_punctuation": string.punctuation.encode(),
}
_WORD_COUNT_COLUMNS = (
    "n_words",
    "n_letter_words",
    "n_short_words",
    "n_echo_words",
    "n_repeat_words",
)
_LINE_COUNT_COLUMNS = ("n_lines", "n_dup_lines", "n_closed_lines")

_SENTENCE_ENDS = tuple(mark.encode() for mark in '.!?"”»。！？')


def compute_text_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and the following counts for each row. Words are split on ASCII whitespace; null text has none.

    - ``word_chars``, ``n_symbols``, ``n_letters``, ``n_capitals``, ``n_punctuation``: code point counts.
    - ``n_words``; ``n_letter_words`` (contain a letter); ``n_short_words`` (letter words of up to three bytes);
      ``n_echo_words`` (equal to the previous word); ``n_repeat_words`` (part of a 5-gram that occurs more
      than once in the text).
    - ``n_lines`` (non-blank); ``n_dup_lines`` (duplicate an earlier line); ``n_closed_lines`` (end in terminal punctuation).
    """
    columns = ("doc_id", *_CHARACTER_COUNTS, *_WORD_COUNT_COLUMNS, *_LINE_COUNT_COLUMNS)
    return map_batches(
        select_texts(docs),
        _compute_batch_statistics,
        ", ".join(f"{name} bigint" for name in columns),
    )


def _compute_batch_statistics(batch: pa.RecordBatch) -> dict:
    texts = TextArray.of(batch["text"])
    byte_counts = np.bincount(
        offsets_to_parent_indices(texts.offsets) << 8 | texts.data,
        minlength=256 * len(texts),
    ).reshape(-1, 256)
    return {
        "doc_id": batch["doc_id"],
        **{
            name: byte_counts[:, list(byte_values)].sum(axis=1)
            for name, byte_values in _CHARACTER_COUNTS.items()
        },
        **dict(zip(_WORD_COUNT_COLUMNS, _count_words(WordSpans.of(texts)))),
        **dict(
            zip(
                _LINE_COUNT_COLUMNS,
                np.array(
                    [_count_lines(text) for text in texts.to_arrow().to_pylist()]
                ).T,
            )
        ),
    }


def _count_words(words: WordSpans) -> list[np.ndarray]:
    is_letter = np.bincount(list(_LETTERS), minlength=256).astype(bool).take(words.data)
    has_letter = np.logical_or.reduceat(is_letter, words.starts)
    # Salt the hashes with the row index so that words and windows only match within the same text.
    hashes = mix64(
        words.hashes() + offsets_to_parent_indices(words.offsets).view(np.uint64)
    )
    masks = (
        has_letter,
        has_letter & (words.lengths <= 3),
        ~run_start_mask(hashes),
        _repeated_window_mask(hashes, words.offsets),
    )
    return [words.counts, *(segment_sums(mask, words.offsets) for mask in masks)]


def _repeated_window_mask(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    window_hashes, window_offsets = ngram_hashes(hashes, offsets, WINDOW_WORDS)
    order = np.argsort(window_hashes)
    equals_previous = ~run_start_mask(window_hashes[order])
    repeat_starts = concat_ranges(offsets[:-1], np.diff(window_offsets))[
        order[equals_previous | np.roll(equals_previous, -1)]
    ]
    is_repeated = np.zeros(len(hashes), bool)
    for i in range(WINDOW_WORDS):
        is_repeated[repeat_starts + i] = True
    return is_repeated


def _count_lines(text: bytes) -> tuple[int, int, int]:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return (
        len(lines),
        len(lines) - len(set(lines)),
        sum(line.rstrip().endswith(_SENTENCE_ENDS) for line in lines),
    )
