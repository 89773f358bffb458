r"""Regex-free pre-tokenization: split texts into the pieces within which BPE merges apply.

The pieces are the matches of the standard byte-level pattern::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Each code point is assigned a character class that also encodes the pattern's lookahead. Each class defines
a transition function of a small finite automaton. Function composition is associative, so a vectorized
prefix scan (recursive doubling) gives the state at every code point.
"""

from __future__ import annotations

import sys
from enum import IntEnum
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from quayside.llm.arrays import lengths_to_offsets
from quayside.llm.texts import TextArray

# Code points with the Unicode White_Space property.
_WHITE_SPACE = [*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B)]
_WHITE_SPACE += [0x2028, 0x2029, 0x202F, 0x205F, 0x3000]

# Contraction suffixes that form a single piece with the preceding apostrophe.
_CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")


class _CharClass(IntEnum):
    LETTER = 0
    NUMBER = 1
    OTHER = 2
    BLANK = 3  # whitespace followed by more whitespace or the end of the text
    LAST_SPACE = 4  # U+0020 followed by non-whitespace
    LAST_BLANK = 5  # any other whitespace followed by non-whitespace
    SHORT_APOSTROPHE = 6  # apostrophe followed by a one-letter contraction suffix
    LONG_APOSTROPHE = 7  # apostrophe followed by a two-letter contraction suffix


class _State(IntEnum):
    BETWEEN = 0
    LETTERS = 1
    NUMBERS = 2
    OTHERS = 3
    BLANKS = 4
    AFTER_SPACE = 5
    ONE_LETTER_LEFT = 6
    TWO_LETTERS_LEFT = 7


# Next state when a code point starts a new piece.
_START_STATES = {
    _CharClass.LETTER: _State.LETTERS,
    _CharClass.NUMBER: _State.NUMBERS,
    _CharClass.OTHER: _State.OTHERS,
    _CharClass.BLANK: _State.BLANKS,
    _CharClass.LAST_SPACE: _State.AFTER_SPACE,
    _CharClass.LAST_BLANK: _State.BETWEEN,
    _CharClass.SHORT_APOSTROPHE: _State.ONE_LETTER_LEFT,
    _CharClass.LONG_APOSTROPHE: _State.TWO_LETTERS_LEFT,
}

# Transitions that continue the current piece. Any other (state, class) pair starts a new one.
_CONTINUE_TRANSITIONS = {
    (_State.LETTERS, _CharClass.LETTER): _State.LETTERS,
    (_State.NUMBERS, _CharClass.NUMBER): _State.NUMBERS,
    (_State.OTHERS, _CharClass.OTHER): _State.OTHERS,
    (_State.OTHERS, _CharClass.SHORT_APOSTROPHE): _State.OTHERS,
    (_State.OTHERS, _CharClass.LONG_APOSTROPHE): _State.OTHERS,
    (_State.BLANKS, _CharClass.BLANK): _State.BLANKS,
    (_State.AFTER_SPACE, _CharClass.LETTER): _State.LETTERS,
    (_State.AFTER_SPACE, _CharClass.NUMBER): _State.NUMBERS,
    (_State.AFTER_SPACE, _CharClass.OTHER): _State.OTHERS,
    (_State.AFTER_SPACE, _CharClass.SHORT_APOSTROPHE): _State.OTHERS,
    (_State.AFTER_SPACE, _CharClass.LONG_APOSTROPHE): _State.OTHERS,
    (_State.ONE_LETTER_LEFT, _CharClass.LETTER): _State.BETWEEN,
    (_State.TWO_LETTERS_LEFT, _CharClass.LETTER): _State.ONE_LETTER_LEFT,
}


def split_into_pieces(texts: TextArray) -> TextArray:
    """Split texts into pieces that share the same byte buffer. Every non-empty text starts a new piece."""
    is_lead_byte = np.append(texts.data & 0xC0 != 0x80, True)
    is_lead_byte[texts.offsets] = True
    positions = np.flatnonzero(is_lead_byte)
    is_text_start = np.zeros(len(positions), bool)
    is_text_start[np.searchsorted(positions, texts.offsets)] = True
    classes = _classify_code_points(
        _decode_code_points(texts.data, positions[:-1]), is_text_start
    )
    is_piece_start = _get_automaton().piece_starts(classes, is_text_start)
    return TextArray(texts.data, positions[np.append(is_piece_start, True)])


def _decode_code_points(data: np.ndarray, positions: np.ndarray) -> np.ndarray:
    code_points = data[positions].astype(np.int32)
    multibyte_idx = np.flatnonzero(code_points >= 0xC0)
    lead_bytes = code_points[multibyte_idx]
    num_continuation_bytes = 1 + (lead_bytes >= 0xE0) + (lead_bytes >= 0xF0)
    decoded = lead_bytes & (0x3F >> num_continuation_bytes)
    for offset in (1, 2, 3):
        continuation_bits = (
            data.take(positions[multibyte_idx] + offset, mode="clip") & 0x3F
        )
        decoded = np.where(
            offset <= num_continuation_bytes, decoded << 6 | continuation_bits, decoded
        )
    code_points[multibyte_idx] = decoded
    return code_points


def _classify_code_points(
    code_points: np.ndarray, is_text_start: np.ndarray
) -> np.ndarray:
    classes = _build_char_class_table().take(code_points, mode="clip")
    is_blank = classes == _CharClass.BLANK.value
    last_blank_idx = np.flatnonzero(
        is_blank[:-1] & ~is_blank[1:] & ~is_text_start[1:-1]
    )
    classes[last_blank_idx] = np.where(
        code_points[last_blank_idx] == ord(" "),
        _CharClass.LAST_SPACE,
        _CharClass.LAST_BLANK,
    )

    apostrophes = np.flatnonzero(code_points == ord("'"))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction, 1):
            matches = matches[~is_text_start[matches + offset]]
            matches = matches[code_points[matches + offset] == ord(letter)]
        classes[matches] = (
            _CharClass.SHORT_APOSTROPHE
            if len(contraction) == 1
            else _CharClass.LONG_APOSTROPHE
        )
    return classes


@cache
def _build_char_class_table() -> np.ndarray:
    """Build the lookup table from code point to character class (without lookahead) using Arrow's Unicode data."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    encoded = np.frombuffer(
        code_points.tobytes().decode("utf-32-le").encode(), np.uint8
    )
    byte_lengths = 1 + np.searchsorted(
        [0x80, 0x800, 0x10000], code_points, side="right"
    )
    characters = (
        TextArray(encoded, lengths_to_offsets(byte_lengths))
        .to_arrow()
        .cast(pa.string())
    )

    classes = np.full(sys.maxunicode + 1, _CharClass.OTHER, np.uint8)
    classes[code_points[np.asarray(pc.utf8_is_alpha(characters))]] = _CharClass.LETTER
    classes[code_points[np.asarray(pc.utf8_is_numeric(characters))]] = _CharClass.NUMBER
    classes[_WHITE_SPACE] = _CharClass.BLANK
    return classes


class _Automaton:
    """Enumerates the transition functions of all character class sequences, so composition is a table lookup."""

    def __init__(self) -> None:
        functions = [
            tuple(
                _CONTINUE_TRANSITIONS.get(
                    (state, char_class), _START_STATES[char_class]
                )
                for state in _State
            )
            for char_class in _CharClass
        ]
        self._reset = len(functions)
        functions.append((_State.BETWEEN,) * len(_State))
        generators = list(functions)
        for first in functions:
            products = dict.fromkeys(self._then(first, second) for second in generators)
            functions.extend(
                [product for product in products if product not in functions]
            )

        composition_table = [
            [functions.index(self._then(first, second)) for second in functions]
            for first in functions
        ]
        self._composed = np.zeros((256, 256), np.uint8)
        self._composed[: len(functions), : len(functions)] = composition_table
        self._varies = np.array([len(set(function)) > 1 for function in functions])
        self._opens = np.zeros((256, 256), bool)
        self._opens[: len(functions), : len(_CharClass)] = [
            [
                (function[_State.BETWEEN], char_class) not in _CONTINUE_TRANSITIONS
                for char_class in _CharClass
            ]
            for function in functions
        ]

    def piece_starts(
        self, classes: np.ndarray, is_text_start: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the code points that start a piece.

        ``prefix`` holds the composed transition function of the code points before each position, over a window
        that doubles with ``stride``. Once that function is constant, earlier input cannot affect it, so the
        position is dropped from the scan.
        """
        prefix = np.append(np.uint8(self._reset), classes)
        prefix[is_text_start] = self._reset
        for stride in (1, 2):
            prefix[stride:] = self._look_up(
                self._composed, prefix[:-stride], prefix[stride:]
            )
        unresolved = np.flatnonzero(self._varies.take(prefix))
        while len(unresolved):
            stride *= 2
            prefix[unresolved] = self._look_up(
                self._composed, prefix[unresolved - stride], prefix[unresolved]
            )
            unresolved = unresolved[self._varies[prefix[unresolved]]]
        return self._look_up(self._opens, prefix[:-1], classes)

    @staticmethod
    def _then(first: tuple, second: tuple) -> tuple:
        return tuple(second[state] for state in first)

    @staticmethod
    def _look_up(
        table: np.ndarray, rows: np.ndarray, columns: np.ndarray
    ) -> np.ndarray:
        return table.take(rows.astype(np.uint16) << 8 | columns)


_get_automaton = cache(_Automaton)
