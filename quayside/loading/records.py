"""Parse lines of text into an entity's typed columns and report validation errors.

Validation takes rows of ``table_name`` and ``line_text`` and looks up each table's schema as data, so
the lines of all seven tables are validated in a single pass with one small query plan.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.conversion import cast_sql, try_cast_by_type_sql
from quayside.functions.sql_text import quoted, quoted_list
from quayside.schema import ENTITIES, Entity, Field
from quayside.sources.csv_format import CsvFormat

QUOTING = "quoting"
NUMBER = "number"
DATE = "date"
LENGTH = "length"
ENCODING = "encoding"

NUMBER_TYPES = sorted(
    {
        field.sql_type
        for entity in ENTITIES
        for field in entity.fields
        if field.is_number
    }
)

# The decoder substitutes this character for invalid UTF-8 bytes.
_REPLACEMENT_CHAR = "\N{REPLACEMENT CHARACTER}"

# Matches valid dates in the years 1000 to 2999, excluding leap days.
_COMMON_DATE_PATTERN = r"[12]\d{3}-(?!02-29|02-30|0[2469]-31|11-31)(?:0[1-9]|1[0-2])-(?:0[1-9]|[12]\d|3[01])"

_VALIDATION_ERROR_TYPE = (
    "struct<column_position int, column_name string, reason string, raw_value string>"
)


def with_typed_columns(
    lines_df: DataFrame, entity: Entity, csv_format: CsvFormat
) -> DataFrame:
    """Add the entity's typed columns. Their values are only meaningful for lines without validation errors."""
    cast_exprs = (
        f"{cast_sql(field.name, field.sql_type)} AS {field.name}"
        for field in entity.fields
    )
    return csv_format.split(lines_df, entity.columns).selectExpr(
        *lines_df.columns, *cast_exprs
    )


def with_slot_columns(
    lines_df: DataFrame, entities: Sequence[Entity], csv_format: CsvFormat
) -> DataFrame:
    """Add typed columns like ``with_typed_columns``, but for several entities at once.

    Fields with the same position and type share one slot column.
    """
    tables_by_slot = defaultdict(list)
    for entity in entities:
        for position, field in enumerate(entity.fields):
            tables_by_slot[position, field.sql_type].append(entity.table)
    slot_exprs = (
        f"if(table_name IN ({quoted_list(table_names)}), {cast_sql(f'get(_fields, {position})', sql_type)}, NULL)"
        f" AS {_slot_column_name(position, sql_type)}"
        for (position, sql_type), table_names in tables_by_slot.items()
    )
    fields_sql = csv_format.fields_sql(max(len(entity.fields) for entity in entities))
    return lines_df.selectExpr("*", f"{fields_sql} AS _fields").selectExpr(
        *lines_df.columns, *slot_exprs
    )


def slots_to_columns_sql(entity: Entity) -> list[str]:
    """Return SQL expressions that select the entity's columns from the output of ``with_slot_columns``."""
    return [
        f"{_slot_column_name(position, field.sql_type)} AS {field.name}"
        for position, field in enumerate(entity.fields)
    ]


def faults(csv_format: CsvFormat) -> Column:
    """Return an array of the line's validation errors, in column order.

    Each error has ``column_position``, ``column_name``, ``reason`` and ``raw_value``. A line with
    malformed quoting gets a single error at position 0. As a fast path, one regex per table accepts
    the clearly valid lines, and only the rest are validated field by field.
    """
    fast_path_cases = " ".join(
        f"WHEN '{entity.table}' THEN line_text RLIKE {quoted(build_fast_path_pattern(entity, csv_format))}"
        for entity in ENTITIES
    )
    error_sql = f"struct(cell.spec.column_position, cell.spec.column_name, {_error_reason_sql()} AS reason, cell.raw_value)"
    field_errors_sql = f"filter(transform({cells_sql(csv_format)}, cell -> {error_sql}), found -> found.reason IS NOT NULL)"
    quoting_error_sql = (
        f"array(CAST((0, NULL, '{QUOTING}', NULL) AS {_VALIDATION_ERROR_TYPE}))"
    )
    return F.expr(
        f"if(CASE table_name {fast_path_cases} END, array(), coalesce({field_errors_sql}, {quoting_error_sql}))"
    )


def cells_sql(csv_format: CsvFormat) -> str:
    """Return SQL for an array with one cell per column of the line's table, or null if quoting is malformed.

    A cell has the field's ``raw_value`` and the column's ``spec``: its ``column_position``,
    ``column_name``, ``sql_type`` and ``char_limit``.
    """
    fields_sql = csv_format.fields_sql(max(len(entity.fields) for entity in ENTITIES))
    zipped_sql = f"zip_with({_column_specs_sql()}[table_name], {fields_sql}, (spec, raw_value) -> struct(spec, raw_value))"
    return f"filter({zipped_sql}, cell -> cell.spec IS NOT NULL)"


def build_fast_path_pattern(entity: Entity, csv_format: CsvFormat) -> str:
    """Build a regex that matches nearly all valid records of ``entity`` and never an invalid one."""
    delimiter = re.escape(csv_format.delimiter)
    quote = re.escape(csv_format.quote)
    first_field, *remaining_fields = (
        _build_field_pattern(field, csv_format) for field in entity.fields
    )
    optional_fields = "".join(
        rf"(?:{delimiter}{field}|\z)" for field in remaining_fields
    )
    extra_field = f"{delimiter}(?:{quote}[^{quote}]*+{quote}|[^{delimiter}{quote}]*+)"
    return rf"\A{first_field}{optional_fields}(?:{extra_field})*+\z"


def _slot_column_name(position: int, sql_type: str) -> str:
    return re.sub(r"\W+", "_", f"{sql_type} {position}")


def _build_field_pattern(field: Field, csv_format: CsvFormat) -> str:
    delimiter = re.escape(csv_format.delimiter)
    quote = re.escape(csv_format.quote)
    null_tokens = csv_format.null_tokens
    if field.is_text:
        unquoted_pattern = (
            f"(?!{quote})[^{delimiter}{_REPLACEMENT_CHAR}]{{0,{field.limit}}}+"
        )
        quoted_pattern = (
            f"(?:[^{quote}{_REPLACEMENT_CHAR}]|{quote}{quote}){{0,{field.limit}}}+"
        )
        null_tokens = [token for token in null_tokens if len(token) > field.limit]
    elif field.is_date:
        unquoted_pattern = quoted_pattern = _COMMON_DATE_PATTERN
    else:
        # Allow one integer digit fewer than the type holds, so rounding cannot cause an overflow.
        unquoted_pattern = quoted_pattern = (
            rf"[+-]?+\d{{1,{field.whole_digits - 1}}}+(?:\.\d+)?+"
        )
    null_alternatives = "".join(f"|{re.escape(token)}" for token in null_tokens)
    return f"(?:{unquoted_pattern}|{quote}(?:{quoted_pattern}{null_alternatives}){quote}{null_alternatives})"


def _error_reason_sql() -> str:
    """Return SQL for the reason a ``cell`` fails validation, or null if it is valid."""
    raw_value = "cell.raw_value"
    sql_type = "cell.spec.sql_type"
    cast_value = try_cast_by_type_sql(
        raw_value, sql_type, [*NUMBER_TYPES, "date"], "string"
    )
    return f"""CASE
        WHEN length({raw_value}) > cell.spec.char_limit THEN '{LENGTH}'
        WHEN {sql_type} = 'string' THEN if(contains({raw_value}, '{_REPLACEMENT_CHAR}'), '{ENCODING}', NULL)
        WHEN {raw_value} IS NOT NULL AND {cast_value} IS NULL THEN if({sql_type} = 'date', '{DATE}', '{NUMBER}')
    END"""


def _column_specs_sql() -> str:
    def map_entry_sql(entity: Entity) -> str:
        column_specs = (
            f"({position}, '{field.name}', '{field.sql_type}', int({field.limit or 'NULL'}))"
            for position, field in enumerate(entity.fields, start=1)
        )
        return f"'{entity.table}', array({', '.join(column_specs)})"

    spec_type = "struct<column_position int, column_name string, sql_type string, char_limit int>"
    return f"CAST(map({', '.join(map(map_entry_sql, ENTITIES))}) AS map<string, array<{spec_type}>>)"
