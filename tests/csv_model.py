"""Pure-Python, character-by-character reference CSV parser used to verify the Spark expressions."""

from __future__ import annotations

import zlib
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal

from quayside import CsvFormat
from quayside.schema import Entity, Field


class ConversionFault(Exception):
    pass


def split(line: str, csv_format: CsvFormat) -> list[str | None] | None:
    """Split a line into fields, or return None if its quoting is malformed."""
    fields, field, state = [], "", "start"
    for character in line + csv_format.delimiter:
        is_quote = character == csv_format.quote
        if state == "quoted":
            state, field = ("closed", field) if is_quote else (state, field + character)
        elif character == csv_format.delimiter:
            fields.append(None if field in csv_format.null_tokens else field)
            field, state = "", "start"
        elif state == "closed":
            if not is_quote:
                return None
            state, field = "quoted", field + character
        elif state == "start" and is_quote:
            state = "quoted"
        else:
            state, field = "bare", field + character
    return fields if state == "start" else None


def convert_field(text: str | None, field: Field) -> object:
    if text is None:
        return None
    if field.is_number:
        return _number(text, field)
    if field.is_date:
        return _parse_date(text)
    if len(text) > field.limit:
        raise ConversionFault("length")
    if "\N{REPLACEMENT CHARACTER}" in text:
        raise ConversionFault("encoding")
    return text


def parse_record(
    line: str, entity: Entity, csv_format: CsvFormat
) -> tuple[list, list[tuple]]:
    """Return a record's parsed values and its errors as (position, column, reason, text) tuples."""
    raw_values = split(line, csv_format)
    if raw_values is None:
        return [], [(0, None, "quoting", None)]
    values, errors = [], []
    for position, (field, text) in enumerate(
        zip(entity.fields, raw_values + [None] * len(entity.fields)), start=1
    ):
        try:
            values.append(convert_field(text, field))
        except ConversionFault as error:
            errors.append((position, field.name, str(error), text))
    return values, errors


def read_records(name: str, content: bytes) -> list[str] | None:
    """Return the non-blank lines after the header, or None if the file cannot be decompressed."""
    compressed, content = (content, b"") if name.endswith(".gz") else (b"", content)
    while compressed:
        decompressor = zlib.decompressobj(16 + zlib.MAX_WBITS)
        try:
            content, compressed = (
                content + decompressor.decompress(compressed),
                decompressor.unused_data,
            )
        except zlib.error:
            return None
        if not decompressor.eof:
            return None
    lines = (
        line.removesuffix("\r")
        for line in content.decode(errors="replace").split("\n")[1:]
    )
    return [line for line in lines if line.strip(" ")]


def _number(text: str, field: Field) -> int | Decimal:
    parts = (text[1:] if text.startswith(("+", "-")) else text).split(".")
    if len(parts) > 2 or not all(part.isascii() and part.isdigit() for part in parts):
        raise ConversionFault("number")
    is_integer = field.sql_type == "bigint"
    value = Decimal(text).quantize(
        Decimal("1" if is_integer else "0.01"), ROUND_HALF_UP, Context(prec=200)
    )
    if not (
        -(2**63) <= value < 2**63
        if is_integer
        else abs(value) < 10 ** (field.data_type.precision - 2)
    ):
        raise ConversionFault("number")
    return int(value) if is_integer else value


def _parse_date(text: str) -> date:
    try:
        value = date.fromisoformat(text)
    except ValueError:
        raise ConversionFault("date") from None
    if value.isoformat() != text:
        raise ConversionFault("date")
    return value
