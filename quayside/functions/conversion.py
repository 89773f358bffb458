"""Strict casting of string fields to their column types.

Spark's casts are too lenient for a loader: they accept whitespace, exponents and dates without a
day. Values are therefore validated against a regex before casting. The expressions are SQL strings,
so all casts for a record can be passed to Spark in a single ``selectExpr``.
"""

from __future__ import annotations

from collections.abc import Iterable

from quayside.functions.sql_text import quoted

_NUMBER_PATTERN = quoted(r"\A[+-]?[0-9]+(?:\.[0-9]+)?\z")
_DATE_PATTERN = quoted(r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z")


def cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that casts the already validated string ``expr`` to ``sql_type``, rounding half away from zero."""
    cast_expr = f"try_cast({expr} AS {sql_type})"
    if sql_type == "bigint":
        return f"if(contains({expr}, '.'), try_cast(try_cast({expr} AS decimal(19,0)) AS bigint), {cast_expr})"
    return cast_expr


def try_cast_sql(expr: str, sql_type: str) -> str:
    """Build SQL that parses ``expr`` as a number or date, yielding null if it is malformed or out of range."""
    pattern = _DATE_PATTERN if sql_type == "date" else _NUMBER_PATTERN
    return f"if({expr} RLIKE {pattern}, {cast_sql(expr, sql_type)}, NULL)"


def try_cast_by_type_sql(
    expr: str, type_name: str, sql_types: Iterable[str], result_type: str
) -> str:
    """Build SQL that applies ``try_cast_sql`` for each row's ``type_name`` and casts the value to ``result_type``.

    The result is null for rows whose ``type_name`` is not in ``sql_types``.
    """
    cases = (
        f"WHEN '{sql_type}' THEN CAST({try_cast_sql(expr, sql_type)} AS {result_type})"
        for sql_type in sql_types
    )
    return f"CASE {type_name} {' '.join(cases)} END"
