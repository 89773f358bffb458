"""Data profiling for staging tables: column statistics, duplicate keys and id gaps."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.amounts import sum_units
from quayside.operators.joins import filter_duplicate_keys
from quayside.operators.sequences import SkewSafeWindow
from quayside.operators.unions import union_all
from quayside.schema import ENTITIES, Entity, Field, Staging
from quayside.storage.scratch import pin

# Columns are profiled by type family, each cast to a common type wide enough for the whole family.
_TYPE_FAMILIES: dict[str, Callable[[Field], bool]] = {
    "bigint": lambda field: field.sql_type == "bigint",
    "decimal(18,2)": lambda field: field.sql_type.startswith("decimal"),
    "date": lambda field: field.is_date,
    "string": lambda field: field.is_text,
}

# Number the columns, since grouping by an integer is faster than grouping by table and column name.
_COLUMN_NUMBERS = {
    column: number
    for number, column in enumerate(
        (entity.table, name) for entity in ENTITIES for name in entity.columns
    )
}


def profile_columns(staging: Staging) -> DataFrame:
    """Compute the null count, exact distinct count, range and maximum text length of each source column.

    Each column is scanned once, and its values are pre-aggregated before the shuffle.
    """
    tables = {entity: staging.staged(entity) for entity in ENTITIES}
    profiles = union_all(
        _profile_type_family(tables, sql_type) for sql_type in _TYPE_FAMILIES
    )
    values_sql = ", ".join(
        f"({number}, '{table}', '{column}')"
        for (table, column), number in _COLUMN_NUMBERS.items()
    )
    return (
        profiles.sparkSession.sql(
            f"VALUES {values_sql} AS columns (number, table_name, column_name)"
        )
        .join(profiles, "number", "left")
        .fillna(0, ["total_rows", "null_rows", "distinct_values"])
        .drop("number")
    )


def _profile_type_family(tables: dict[Entity, DataFrame], sql_type: str) -> DataFrame:
    def unpivot_columns(entity: Entity, names: list[str]) -> DataFrame:
        cast_columns = (
            F.col(name).cast(sql_type).alias(str(_COLUMN_NUMBERS[entity.table, name]))
            for name in names
        )
        unpivoted = (
            tables[entity].select(*cast_columns).unpivot([], None, "number", "value")
        )
        return unpivoted.selectExpr("int(number) AS number", "value")

    is_in_family = _TYPE_FAMILIES[sql_type]
    columns_by_entity = {
        entity: [field.name for field in entity.fields if is_in_family(field)]
        for entity in tables
    }
    length = F.length("value") if sql_type == "string" else F.lit(None).cast("int")
    return (
        union_all(
            unpivot_columns(entity, names)
            for entity, names in columns_by_entity.items()
            if names
        )
        .groupBy("number", "value")
        .count()
        .groupBy("number")
        .agg(
            F.sum("count").alias("total_rows"),
            sum_units(F.when(F.isnull("value"), F.col("count"))).alias("null_rows"),
            F.count("value").alias("distinct_values"),
            F.min("value").cast("string").alias("min_value"),
            F.max("value").cast("string").alias("max_value"),
            F.max(length).alias("max_length"),
        )
    )


def find_duplicate_keys(staging: Staging) -> DataFrame:
    """Find ids with more than one row. ``versions`` is 1 if the rows have identical source values."""

    def find_entity_duplicates(entity: Entity) -> DataFrame:
        return (
            filter_duplicate_keys(staging.staged(entity), [entity.key])
            .groupBy(F.col(entity.key).alias("entity_id"))
            .agg(
                F.count("*").alias("copies"),
                F.expr(
                    f"count(DISTINCT struct({', '.join(entity.columns[1:])})) AS versions"
                ),
                F.count_distinct("stg_file_name").alias("files"),
                F.min("stg_load_ts").alias("first_load"),
                F.max("stg_load_ts").alias("last_load"),
            )
            .where("copies > 1")
            .selectExpr(f"'{entity.table}' AS table_name", "*")
        )

    return union_all(map(find_entity_duplicates, ENTITIES))


def find_missing_id_ranges(staging: Staging) -> DataFrame:
    """Find gaps between each table's ids, as inclusive ranges from ``first_missing`` to ``last_missing``.

    Each block of 64 consecutive ids is packed into one bitmask before any shuffle or sort.
    """
    ids = union_all(
        staging.staged(entity).selectExpr(
            f"'{entity.table}' AS table_name", f"{entity.key} AS id"
        )
        for entity in ENTITIES
    )
    bitmasks = pin(
        ids.dropna()
        .groupBy("table_name", F.expr("id & ~63 AS base"))
        .agg(
            F.expr("bit_or(shiftleft(1L, int(id & 63))) AS mask"),
            F.max("id").alias("last_id"),
        )
    )
    lagged = SkewSafeWindow.of(bitmasks, ["table_name"], ["base"]).with_previous(
        "id_before", F.col("last_id")
    )
    present_ids_sql = (
        "filter(sequence(base, last_id), id -> bit_get(mask, int(id - base)) = 1)"
    )
    adjacent_pairs_sql = "zip_with(array_prepend(ids, id_before), ids, (lower, upper) -> struct(lower, upper))"
    return (
        lagged.rows.where("mask != -1 OR id_before + 1 < base")
        .withColumn("ids", F.expr(present_ids_sql))
        .selectExpr("table_name", f"inline({adjacent_pairs_sql})")
        .where("try_add(lower, 1) < upper")
        .selectExpr(
            "table_name", "lower + 1 AS first_missing", "upper - 1 AS last_missing"
        )
    )
