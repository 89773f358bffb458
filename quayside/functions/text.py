"""Text normalization and fuzzy matching for names and contact details."""

from __future__ import annotations

import string
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

_LATIN_LETTERS = map(chr, range(0xC0, 0x180))
_BASE_LETTERS = {
    letter: base
    for letter in _LATIN_LETTERS
    if (base := unicodedata.normalize("NFD", letter)[0]) != letter
}


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters only, so the result is locale-independent."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_digits(text: Column | str) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def normalize_text(text: Column | str) -> Column:
    """Tokenize ``text`` into lowercase words, removing accents and punctuation."""
    unaccented = F.translate(
        F.lower(text), "".join(_BASE_LETTERS), "".join(_BASE_LETTERS.values())
    )
    cleaned = F.regexp_replace(unaccented, r"[\p{M}'’]", "")
    return F.regexp_extract_all(cleaned, F.lit(r"[\p{L}\p{N}]+"), 0)


def fuzzy_match_keys(text: str) -> Column:
    """Return blocking keys: ``text`` and its single-character deletions, each with its words sorted.

    Two strings share a key if they differ by one insertion, deletion, substitution or adjacent
    transposition, so fuzzy matches can be found by grouping instead of pairwise comparison.
    """
    words_sql = f"split(left({text}, at) || substr({text}, at + 2), ' ')"
    key_sql = f"trim(array_join(sort_array({words_sql}), ' '))"
    return F.expr(
        f"array_distinct(transform(sequence(0, length({text})), at -> {key_sql}))"
    )
