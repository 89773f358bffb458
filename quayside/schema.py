"""Schemas for the seven source entities and the load audit tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``limit`` is the maximum string length in characters. ``default`` is the SQL expression used when
    the input omits the column.
    """

    name: str
    data_type: DataType
    limit: int | None = None
    default: str | None = None

    @property
    def sql_type(self) -> str:
        return self.data_type.simpleString()

    @property
    def is_text(self) -> bool:
        return isinstance(self.data_type, StringType)

    @property
    def is_date(self) -> bool:
        return isinstance(self.data_type, DateType)

    @property
    def is_number(self) -> bool:
        return isinstance(self.data_type, (LongType, DecimalType))

    @property
    def whole_digits(self) -> int:
        """The maximum number of digits before the decimal point."""
        dtype = self.data_type
        return (
            dtype.precision - dtype.scale
            if isinstance(dtype, DecimalType)
            else len(str(2**63))
        )

    @property
    def ddl(self) -> str:
        column_ddl = (
            f"`{self.name}` {f'varchar({self.limit})' if self.limit else self.sql_type}"
        )
        return f"{column_ddl} DEFAULT {self.default}" if self.default else column_ddl


def whole(name: str) -> Field:
    return Field(name, LongType())


def money_field(name: str, precision: int) -> Field:
    return Field(name, DecimalType(precision, 2))


def text(name: str, max_length: int | None = None) -> Field:
    return Field(name, StringType(), max_length)


def day(name: str) -> Field:
    return Field(name, DateType())


def moment(name: str, default: str | None = None) -> Field:
    return Field(name, TimestampNTZType(), default=default)


def to_struct_type(fields: Iterable[Field]) -> StructType:
    return StructType([StructField(field.name, field.data_type) for field in fields])


def conform_to_schema(df: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Select and cast exactly ``fields``, in order, filling missing columns with their default or null."""
    input_columns = set(df.columns)
    exprs = (
        field.name if field.name in input_columns else field.default or "NULL"
        for field in fields
    )
    return df.selectExpr(
        *(
            f"CAST({expr} AS {field.sql_type}) AS {field.name}"
            for expr, field in zip(exprs, fields)
        )
    )


AUDIT_FIELDS = (
    text("stg_file_name", 500),
    whole("stg_row_number"),
    moment("stg_load_ts", default="localtimestamp()"),
)
AUDIT_COLUMNS = tuple(field.name for field in AUDIT_FIELDS)

# Staging is append-only. These columns sort the versions of a key in arrival order.
LOAD_ORDER = ("stg_load_ts", "stg_file_name", "stg_row_number")

FILE_EXTENSION = ".csv"


@dataclass(frozen=True)
class Entity:
    """A source file type and its staging table. ``fields`` are in file order, with the key column first."""

    name: str
    fields: tuple[Field, ...]

    @property
    def table(self) -> str:
        return f"stg_{self.name}"

    @property
    def file_prefix(self) -> str:
        return self.name + FILE_EXTENSION

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def staged_fields(self) -> tuple[Field, ...]:
        return self.fields + AUDIT_FIELDS


class Staging(Protocol):
    """Read access to the seven staging tables, provided by a warehouse or a snapshot."""

    def staged(self, entity: Entity) -> DataFrame: ...


# Source file schemas.
REGIONS = Entity(
    "regions", (whole("region_id"), text("region_name", 100), text("region_code", 10))
)
CATEGORIES = Entity(
    "categories",
    (
        whole("category_id"),
        text("category_name", 100),
        text("category_description", 1000),
    ),
)
SUPPLIERS = Entity(
    "suppliers",
    (
        whole("supplier_id"),
        text("supplier_name", 200),
        text("contact_email", 200),
        text("phone", 50),
    ),
)
PRODUCTS = Entity(
    "products",
    (
        whole("product_id"),
        text("product_name", 200),
        whole("category_id"),
        whole("supplier_id"),
        money_field("price", 12),
        money_field("cost", 12),
        whole("stock_quantity"),
        day("created_date"),
    ),
)
CUSTOMERS = Entity(
    "customers",
    (
        whole("customer_id"),
        text("first_name", 100),
        text("last_name", 100),
        text("email", 200),
        text("phone", 50),
        day("birth_date"),
        text("gender", 1),
        text("city", 150),
        text("state", 2),
        whole("region_id"),
        day("registration_date"),
        text("customer_segment", 50),
    ),
)
ORDERS = Entity(
    "orders",
    (
        whole("order_id"),
        whole("customer_id"),
        day("order_date"),
        text("status", 50),
        text("channel", 50),
        money_field("total_amount", 14),
        money_field("shipping_cost", 10),
    ),
)
ORDER_ITEMS = Entity(
    "order_items",
    (
        whole("item_id"),
        whole("order_id"),
        whole("product_id"),
        whole("quantity"),
        money_field("unit_price", 12),
        money_field("total_price", 14),
    ),
)

# Entities are loaded in this order: parent tables before their children.
ENTITIES = (REGIONS, CATEGORIES, SUPPLIERS, PRODUCTS, CUSTOMERS, ORDERS, ORDER_ITEMS)

LOADED = "LOADED"
FAILED = "FAILED"

HISTORY_TABLE = "copy_history"
HISTORY_FIELDS = (
    text("file_name", 500),
    text("table_name", 100),
    text("stage_location", 500),
    moment("file_modified"),
    moment("load_time"),
    text("status", 50),
    whole("row_count"),
    whole("row_parsed"),
    text("first_error_message", 2000),
    text("error_file", 500),
    whole("error_row"),
    text("error_column", 100),
    text("error_reason", 50),
)

LOG_TABLE = "stg_load_log"
LOG_FIELDS = (
    whole("log_id"),
    text("table_name", 100),
    text("stage_path", 500),
    whole("rows_loaded"),
    whole("rows_parsed"),
    text("status", 50),
    text("error_message", 2000),
    moment("load_start_ts"),
    moment("load_end_ts", default="localtimestamp()"),
    text("file_name", 500),
)

# Monitoring view over the load log (last load, rows loaded, last status). Dashboards depend on these names.
LAST_LOAD_VIEW = "vw_ultima_carga"
LAST_LOAD_COLUMNS = (
    "max(load_end_ts) AS ultima_carga",
    "sum(rows_loaded) AS total_linhas_carregadas_execucao",
    "max(status) AS ultimo_status",
)
LAST_LOAD_SQL = f"""
    SELECT table_name, {", ".join(LAST_LOAD_COLUMNS)}
    FROM {{log}} GROUP BY table_name ORDER BY ultima_carga DESC, table_name
"""

UPLOAD_TABLE = "stage_uploads"
UPLOAD_FIELDS = (
    text("file_name", 500),
    moment("modified_at"),
    Field("content", BinaryType()),
)

ARCHIVE_TABLE = "stage_lines"
ARCHIVE_FIELDS = (
    text("file_name", 500),
    whole("line_no"),
    text("line_text"),
    moment("modified_at"),
)

QUARANTINE_TABLE = "stg_quarantine"
QUARANTINE_FIELDS = (
    text("table_name", 100),
    text("raw_line"),
    text("column_name", 100),
    text("reason", 50),
    *AUDIT_FIELDS,
)
