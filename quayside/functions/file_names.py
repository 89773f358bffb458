"""Parsing and encoding of file names relative to the landing area."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from quayside.functions.sql_text import quoted_list
from quayside.schema import ENTITIES, FILE_EXTENSION

_TABLES_BY_STEM = f"map({quoted_list(name for entity in ENTITIES for name in (entity.name, entity.table))})"

# Extensions that Hadoop maps to compression codecs, although only .gz files are actually stored compressed.
_UNSUPPORTED_CODEC_PATTERN = (
    r"\.(?!gz\z)(?=(?i:gz|gzip|bz2|deflate|lz4|snappy|zst|zstd)\z)"
)

# Hadoop hides, rejects or misreads some valid file names, so the offending characters are percent-encoded.
# Each entry is (character, regex matching where to encode it, escape sequence). Other names are unchanged.
_ENCODED_CHARACTERS = (
    ("%", r"%(?=25|2E|3A|5F)", "%25"),
    (".", rf"(?<![^/])\.|\.(?=_COPYING_)|{_UNSUPPORTED_CODEC_PATTERN}", "%2E"),
    (":", r":", "%3A"),
    ("_", r"(?<![^/])_", "%5F"),
)


def extract_folder(file_name: str) -> Column:
    """Return the path before the last slash, or an empty string if there is no slash."""
    return F.regexp_extract(file_name, r"(?s)\A(.*)/", 1)


def resolve_table_name(file_name: str) -> Column:
    """Return the staging table whose file prefix matches the base name, or null if none matches."""
    # A base name without the extension keeps the appended slash, so it matches no table.
    stem = f"substring_index(substring_index({file_name}, '/', -1) || '/', '{FILE_EXTENSION}', 1)"
    return F.expr(f"try_element_at({_TABLES_BY_STEM}, {stem})")


def stored_name(file_name: Column | str) -> Column:
    """Percent-encode the original ``file_name`` so that Hadoop can list and read the stored copy."""
    for _, pattern, escape_sequence in _ENCODED_CHARACTERS:
        file_name = F.regexp_replace(file_name, pattern, escape_sequence)
    return file_name


def decode_stored_name(name: Column | str) -> Column:
    """Recover the original file name from one encoded by ``stored_name``."""
    for character, _, escape_sequence in reversed(_ENCODED_CHARACTERS):
        name = F.regexp_replace(name, escape_sequence, character)
    return name
