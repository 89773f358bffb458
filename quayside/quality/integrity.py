"""Checks for foreign keys, order totals and value rules, which are not enforced at load time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside import rules
from quayside.functions.amounts import MONEY_TOTAL_TYPE, sum_money
from quayside.functions.sql_text import quoted_list
from quayside.operators.unions import union_all
from quayside.operators.versions import get_latest_records
from quayside.schema import (
    AUDIT_COLUMNS,
    CATEGORIES,
    CUSTOMERS,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    REGIONS,
    SUPPLIERS,
    Entity,
    Staging,
)

# (child, parent) pairs. The child's foreign key column has the same name as the parent's key.
FOREIGN_KEYS = (
    (PRODUCTS, CATEGORIES),
    (PRODUCTS, SUPPLIERS),
    (CUSTOMERS, REGIONS),
    (ORDERS, CUSTOMERS),
    (ORDER_ITEMS, ORDERS),
    (ORDER_ITEMS, PRODUCTS),
)


def _in_list_sql(column: str, codes: Sequence[str]) -> str:
    return f"{column} IN ({quoted_list(codes)})"


def _between_sql(column: str, bounds: tuple[int, int]) -> str:
    return f"{column} BETWEEN {bounds[0]} AND {bounds[1]}"


# SQL conditions that each row should satisfy. A null result from a missing value is not a violation.
VALUE_RULES = {
    PRODUCTS: {
        "cost_share": f"abs(cost - {rules.COST_RATIO} * price) <= 0.01",
        "stock_range": _between_sql("stock_quantity", rules.STOCK_UNITS_RANGE),
    },
    CUSTOMERS: {
        "gender_code": _in_list_sql("gender", rules.GENDERS),
        "segment_code": _in_list_sql("customer_segment", rules.SEGMENTS),
    },
    ORDERS: {
        "status_code": _in_list_sql("status", rules.ORDER_STATUSES),
        "channel_code": _in_list_sql("channel", rules.CHANNELS),
        "shipping_range": _between_sql("shipping_cost", rules.SHIPPING_COST_RANGE),
    },
    ORDER_ITEMS: {
        "quantity_range": _between_sql("quantity", rules.UNITS_PER_ITEM_RANGE),
        "line_total": "abs(total_price - quantity * unit_price) "
        f"<= {rules.HALF_CENT} * (abs(CAST(quantity AS decimal(19,0))) + 1)",
    },
}


def find_rule_violations(staging: Staging) -> DataFrame:
    """Return one row per staged row and violated value rule, with audit columns for lineage."""

    def find_entity_violations(entity: Entity) -> DataFrame:
        conditions = VALUE_RULES[entity]
        violated_rules = ", ".join(
            f"if(NOT ({condition}), '{name}', NULL)"
            for name, condition in conditions.items()
        )
        return (
            staging.staged(entity)
            .where(
                " OR ".join(f"NOT ({condition})" for condition in conditions.values())
            )
            .selectExpr(
                f"'{entity.table}' AS table_name",
                *AUDIT_COLUMNS,
                f"explode(array_compact(array({violated_rules}))) AS rule_name",
                f"{entity.key} AS entity_id",
            )
        )

    return union_all(map(find_entity_violations, VALUE_RULES))


def find_orphan_references(staging: Staging) -> DataFrame:
    """Find foreign key values whose parent is missing or was loaded after the child rows.

    Child rows are pre-aggregated by parent id and load, so a hot key joins only one row per load.
    """

    def find_orphans(child: Entity, parent: Entity) -> DataFrame:
        parent_id = F.col(parent.key).alias("parent_id")
        children = (
            staging.staged(child)
            .where(f"{parent.key} IS NOT NULL")
            .groupBy(parent_id, "stg_load_ts")
        )
        parents = (
            staging.staged(parent)
            .groupBy(parent_id)
            .agg(F.min("stg_load_ts").alias("parent_load"))
        )
        return (
            children.count()
            .join(parents, "parent_id", "left")
            .where("parent_load IS NULL OR stg_load_ts < parent_load")
            .groupBy("parent_id")
            .agg(
                F.sum("count").alias("orphan_rows"),
                F.min("stg_load_ts").alias("first_orphan_load"),
                F.min("parent_load").alias("parent_first_load"),
            )
            .selectExpr(
                f"'{child.table}' AS table_name", f"'{parent.key}' AS column_name", "*"
            )
        )

    return union_all(find_orphans(child, parent) for child, parent in FOREIGN_KEYS)


def order_total_problems(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Find orders whose stored total cannot be reconciled with their items and shipping cost.

    ``problem`` is ``no_order``, ``no_items``, ``incomplete`` or ``mismatch``. The source rounds each
    line and the total separately, so the tolerance is half a cent for each of them.
    """
    headers = get_latest_records(
        orders, "order_id", ["total_amount", "shipping_cost"], has_header=F.lit(True)
    )
    item_totals = (
        get_latest_records(items, "item_id", ["order_id", "total_price"])
        .where("order_id IS NOT NULL")
        .groupBy("order_id")
        .agg(
            F.count("*").alias("item_count"),
            F.count("total_price").alias("priced_items"),
            sum_money("total_price").alias("items_total"),
        )
    )
    problem_sql = f"""CASE
        WHEN has_header IS NULL THEN 'no_order'
        WHEN item_count = 0 THEN 'no_items'
        WHEN difference IS NULL OR priced_items < item_count THEN 'incomplete'
        WHEN abs(difference) > floor({rules.HALF_CENT} * (item_count + 1), 2) THEN 'mismatch'
    END"""
    return (
        headers.join(item_totals, "order_id", "full")
        .fillna(0, ["item_count", "items_total"])
        .withColumn(
            "difference",
            F.expr("total_amount - shipping_cost - items_total").cast(MONEY_TOTAL_TYPE),
        )
        .selectExpr(
            "order_id",
            f"{problem_sql} AS problem",
            "item_count",
            "items_total",
            "difference",
        )
        .where("problem IS NOT NULL")
    )
