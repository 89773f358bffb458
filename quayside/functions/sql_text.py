"""Quoting and escaping of literals for generated Spark SQL."""

from __future__ import annotations

from collections.abc import Iterable


def quoted(value: str) -> str:
    """Return ``value`` as an escaped SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def quoted_list(values: Iterable[str]) -> str:
    """Return ``values`` as comma-separated SQL string literals."""
    return ", ".join(map(quoted, values))
