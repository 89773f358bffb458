"""Brute-force reference implementations of the operators in pure Python."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from itertools import combinations

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

Documents = Sequence[tuple[int | None, str | None]]


def utf8(text: str | None) -> bytes:
    return (text or "").encode()


def remove_repeated_passages(docs: Documents, window: int) -> list[tuple]:
    """Return (id, size in bytes, removed spans, remaining bytes) for each document."""
    min_id_by_window: dict[bytes, int] = {}
    for doc_id, data in sorted(
        (doc_id, utf8(text)) for doc_id, text in docs if doc_id is not None
    ):
        for start in range(len(data) - window + 1):
            min_id_by_window.setdefault(data[start : start + window], doc_id)
    results = []
    for doc_id, text in docs:
        data = utf8(text)
        removal_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[data[start : start + window]] < doc_id
            ):
                removal_mask[start : start + window] = b"\1" * window
        kept_bytes = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                tuple(run.span() for run in re.finditer(b"\1+", removal_mask)),
                kept_bytes,
            )
        )
    return results


def shingles(text: str | None, size: int = 5) -> frozenset:
    words = utf8(text).lower().split()
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def near_duplicate_groups(docs: Documents, threshold_percent: int) -> dict[int, int]:
    """Map each document id to the smallest id in its connected component of near duplicates."""
    shingle_sets = [
        (doc_id, shingles(text)) for doc_id, text in docs if doc_id is not None
    ]
    labels = {doc_id: doc_id for doc_id, _ in shingle_sets}
    for (id_a, set_a), (id_b, set_b) in combinations(shingle_sets, 2):
        overlap = len(set_a & set_b)
        if (
            overlap
            and 100 * overlap >= threshold_percent * (len(set_a) + len(set_b) - overlap)
            and labels[id_a] != labels[id_b]
        ):
            min_label, max_label = sorted((labels[id_a], labels[id_b]))
            labels = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in labels.items()
            }
    return labels


def remove_frequent_lines(
    texts: Iterable[str | None], indexed_texts: Iterable[str | None], min_docs: int
) -> list[tuple]:
    """Return (line count, dropped line count, remaining text) for each text."""
    doc_counts = Counter(
        key
        for text in indexed_texts
        for key in {line.strip().lower() for line in utf8(text).split(b"\n")}
    )
    results = []
    for text in texts:
        lines = utf8(text).split(b"\n")
        kept_lines = [
            line
            for line in lines
            if not line.strip() or doc_counts[line.strip().lower()] < min_docs
        ]
        results.append(
            (len(lines), len(lines) - len(kept_lines), b"\n".join(kept_lines).decode())
        )
    return results


def text_statistics(text: str | None) -> tuple[int, ...]:
    """Count words, characters in words, symbols, duplicate lines and words covered by repeated 5-grams."""
    words = utf8(text).split()
    lines = [line for line in utf8(text).split(b"\n") if line.split()]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    counts = Counter(ngrams)
    repeated = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len(b"".join(words).decode()),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def passes_luhn(digits: str) -> bool:
    return (
        sum(
            sum(divmod(int(digit) << i % 2, 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


def find_high_confidence_pii(text: str | None) -> list[tuple[str, int, int]]:
    def get_digits(value: str) -> str:
        return re.sub("[^0-9]", "", value)

    def is_octet(part: str) -> bool:
        return int(part.lstrip("0")[:4] or 0) <= 255

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda value: all(map(is_octet, value.split("."))),
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda value: 14 <= len(get_digits(value)) <= 19
            and passes_luhn(get_digits(value)),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda value: 10 <= len(get_digits(value)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def top_k(
    vectors: Sequence[tuple], queries: Sequence[tuple], k: int
) -> list[tuple[int, int, int, int]]:
    def quantise(rows: Sequence[tuple]) -> list[tuple[int, list[int]]]:
        return [
            (vec_id, [math.floor(1024 * x) for x in vector])
            for vec_id, vector in rows
            if vec_id is not None
            and vector is not None
            and all(x is not None and math.isfinite(x) for x in vector)
        ]

    results, candidates = [], quantise(vectors)
    for query_id, query in quantise(queries):
        scored = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return results
