"""The CSV dialect shared by all readers and writers of landing files."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql_text import quoted, quoted_list


@dataclass(frozen=True)
class CsvFormat:
    """A UTF-8 CSV dialect with optional quoting. Quotes are escaped by doubling, and whitespace is preserved."""

    delimiter: str = ","
    quote: str = '"'
    header: bool = True
    null_tokens: tuple[str, ...] = ("", "null", "NULL")

    def __post_init__(self) -> None:
        reserved_chars = "+-.\r\n" + "".join(self.null_tokens)
        special_chars = {
            char for char in (self.delimiter, self.quote) if len(char) == 1
        }
        if len(special_chars) != 2 or any(
            char.isalnum() or char in reserved_chars for char in special_chars
        ):
            raise ValueError(
                "the delimiter and the quote must be two characters that no number or null token holds"
            )

    @property
    def spark_options(self) -> dict[str, str | bool]:
        """The equivalent options for Spark's built-in CSV reader and writer."""
        return {
            "sep": self.delimiter,
            "quote": self.quote,
            "escape": self.quote,
            "header": self.header,
            "encoding": "UTF-8",
            "lineSep": "\n",
            "dateFormat": "yyyy-MM-dd",
            "emptyValue": "",
            "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False,
        }

    def split(self, lines_df: DataFrame, names: Sequence[str]) -> DataFrame:
        """Parse ``line_text`` into string columns, mapped to ``names`` by position, and add ``well_formed``.

        Missing fields and null tokens become null, and extra fields are ignored. All fields of a
        malformed line are null.
        """
        field_exprs = (
            f"get(_fields, {index}) AS {name}" for index, name in enumerate(names)
        )
        parsed_df = lines_df.selectExpr(
            "*", f"{self.fields_sql(len(names))} AS _fields"
        )
        return parsed_df.selectExpr(
            "* EXCEPT (_fields)", "_fields IS NOT NULL AS well_formed", *field_exprs
        )

    def fields_sql(self, num_fields: int) -> str:
        """Build SQL that parses ``line_text`` into an array starting with its first ``num_fields`` fields.

        Null tokens become null. The array itself is null if a quoted field is unterminated or has
        characters after its closing quote. Spark's CSV reader silently accepts such lines, which is
        why they are parsed here instead.
        """
        delimiter = re.escape(self.delimiter)
        quote = re.escape(self.quote)
        quoted_prefix = f"{quote}(?:[^{quote}]++|{quote}{quote})*+"
        unquoted_field = f"(?!{quote})[^{delimiter}]*+"
        line_pattern = quoted(
            rf"\A(?:(?:{quoted_prefix}{quote}|{unquoted_field}){delimiter})++\z"
        )
        field_pattern = quoted(
            rf"\G({quoted_prefix}|{unquoted_field}){quote}?{delimiter}"
        )
        terminated_line = f"(line_text || {quoted(self.delimiter)})"
        quote_sql = quoted(self.quote)
        unquote_sql = f"if(startswith(piece, {quote_sql}), replace(substr(piece, 2), {quote_sql} || {quote_sql}, {quote_sql}), piece)"
        split_sql = f"""CASE
            WHEN NOT contains(line_text, {quote_sql}) THEN split(line_text, {quoted(delimiter)}, {num_fields + 1})
            WHEN {terminated_line} RLIKE {line_pattern}
            THEN transform(regexp_extract_all({terminated_line}, {field_pattern}), piece -> {unquote_sql})
        END"""
        return f"transform({split_sql}, piece -> {self.null_if_token_sql('piece')})"

    def null_if_token_sql(self, expr: str) -> str:
        """Build SQL that returns null if ``expr`` is a null token, and ``expr`` otherwise."""
        return (
            f"if({expr} IN ({quoted_list(self.null_tokens)}), NULL, {expr})"
            if self.null_tokens
            else expr
        )


STANDARD_CSV = CsvFormat()


def strip_carriage_return(column: str) -> Column:
    """Remove the trailing carriage return left by a CRLF line ending."""
    return F.expr(
        rf"if(endswith({column}, '\r'), left({column}, length({column}) - 1), {column})"
    )


def is_non_blank(column: str) -> Column:
    """Return false for empty or space-only lines, which do not count as records."""
    return F.expr(f"ltrim({column}) != ''")
