"""Tests that partition counts scale with input size, keeping partition sizes bounded and results unchanged."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.loading import validation
from quayside.loading.pending import filter_entity_files
from quayside.marts.products import top_products
from quayside.marts.sales import category_sales
from quayside.operators import skew
from quayside.operators.versions import get_latest_records
from quayside.schema import ORDERS
from quayside.storage.scratch import pin
from tests.builders import physical_plan, rows_of

TASK_ROWS = 200
LINEAGE_EXPRS = (
    "TIMESTAMP_NTZ '2025-03-01' AS stg_load_ts",
    "'sent.csv' AS stg_file_name",
    "id AS stg_row_number",
)


@pytest.fixture
def small_tasks(large_data, monkeypatch) -> None:
    monkeypatch.setattr(skew, "TASK_ROWS", TASK_ROWS)


def make_sales_dfs(spark, size: int) -> Iterator[DataFrame]:
    """Yield the items, orders and products DataFrames.

    There are ``size`` items, two per order, spread over two quarters and ten products, each priced at its ID.
    """
    item_exprs = (
        "id AS item_id",
        "id DIV 2 AS order_id",
        "id % 10 AS product_id",
        "1L AS quantity",
    )
    yield spark.range(size).selectExpr(
        *item_exprs, "CAST(id % 10 AS decimal(14,2)) AS total_price", *LINEAGE_EXPRS
    )
    order_exprs = (
        "id AS order_id",
        f"make_date(2025, if(id < {size // 4}, 1, 4), 1) AS order_date",
    )
    yield spark.range(size // 2).selectExpr(*order_exprs, *LINEAGE_EXPRS)
    yield spark.range(10).selectExpr(
        "id AS product_id",
        "1L AS category_id",
        "string(id) AS product_name",
        *LINEAGE_EXPRS,
    )


def max_partition_rows(df: DataFrame) -> int:
    return df.groupBy(F.spark_partition_id()).count().agg(F.max("count")).first()[0]


def max_fixed_shuffle_partitions(df: DataFrame, key: str) -> int:
    """Return the largest partition count among the shuffles on ``key`` that AQE cannot coalesce."""
    partition_counts = re.findall(
        rf"hashpartitioning\({key}#[^)]*, (\d+)\), REPARTITION_BY_NUM",
        physical_plan(df),
    )
    return max(map(int, partition_counts), default=0)


def max_unscaled_shuffle_rows(df: DataFrame) -> float:
    """Return the largest row count among the shuffles whose partition count does not scale with input size."""
    df.collect()
    plan = df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )
    unscaled_ids = re.findall(r"\((\d+)\) Exchange\n.*\n.*ENSURE_REQUIREMENTS", plan)
    row_counts = re.findall(r"rowCount=([^)]+)\)\n.*- Exchange \((\d+)\)", plan)
    return max(
        float(count) for count, exchange_id in row_counts if exchange_id in unscaled_ids
    )


@pytest.mark.parametrize("size", [4000, 12000])
def test_get_latest_records_bounds_partition_size(spark, small_tasks, size):
    latest = get_latest_records(
        spark.range(size).selectExpr("id DIV 2 AS key", "id", *LINEAGE_EXPRS),
        "key",
        ["id"],
    )
    assert max_partition_rows(latest) < TASK_ROWS
    assert rows_of(latest) == [(key, 2 * key + 1) for key in range(size // 2)]


def test_salting_bounds_partition_size_for_hot_key(spark, small_tasks):
    skewed_df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id", *LINEAGE_EXPRS
    )
    assert (
        max_partition_rows(skew.repartition_with_salt(skewed_df, ["key"], ["id"]))
        < 4 * TASK_ROWS
    )
    latest = get_latest_records(skewed_df, "key", ["id"], versions=F.count("*"))
    assert rows_of(latest) == [
        (0, 5998, 3000),
        *((key, key, 1) for key in range(1, 6000, 2)),
    ]


@pytest.mark.parametrize("size", [2000, 6000])
def test_category_sales_partitions_scale_with_item_count(spark, small_tasks, size):
    sales = category_sales(*make_sales_dfs(spark, size))
    assert max_fixed_shuffle_partitions(sales, "order_id") >= size / TASK_ROWS
    assert (
        rows_of(sales, "item_count", "orders", "revenue")
        == [(size // 2, size // 4, 45 * size // 20)] * 2
    )


def test_validation_finds_first_error_without_sorting_lines(sender, landing):
    # These records and their errors are synthetic.
    sender.send("orders.csv", "1", "2,x", "x", "4,x", "5,5,x")
    files = pin(filter_entity_files(landing.files(), [ORDERS])).withColumn(
        "unreadable", F.lit(False)
    )
    results = validation._with_validation_results(
        landing, validation._parse_lines(landing, files, [ORDERS]), files
    )

    nodes = re.findall(
        r"HashAggregate|Sort\b|FileScan parquet \[_file", physical_plan(results)
    )
    assert {
        parent
        for parent, child in zip(nodes, nodes[1:])
        if child.startswith("FileScan")
    } == {"HashAggregate"}
    file_summary = results.where("_split IS NULL")
    assert rows_of(
        file_summary, "bad_records", "error.record_number", "error.column_name"
    ) == [(4, 2, "customer_id")]


@pytest.mark.parametrize("size", [2000, 6000])
def test_top_products_partitions_scale_with_item_count(spark, small_tasks, size):
    ranked_df = top_products(*make_sales_dfs(spark, size))
    assert max_fixed_shuffle_partitions(ranked_df, "order_id") >= size / TASK_ROWS
    expected_per_quarter = [
        (rank, 10 - rank, (10 - rank) * size // 20, size // 20) for rank in range(1, 6)
    ]
    assert rows_of(
        ranked_df, "sales_rank", "product_id", "revenue", "orders"
    ) == sorted(expected_per_quarter * 2)


@pytest.mark.parametrize("size", [2000, 6000])
def test_top_products_counts_orders_in_bounded_partitions_with_skewed_order(
    spark, small_tasks, size
):
    items, orders, products = make_sales_dfs(spark, size)
    # Q1 is a single order containing products 8 and 9. In Q2, every order contains product 9 twice.
    is_first_quarter = f"item_id < {size // 2}"
    items = items.withColumn("order_id", F.expr(f"if({is_first_quarter}, 0, order_id)"))
    items = items.withColumn(
        "product_id", F.expr(f"if({is_first_quarter}, 8 + item_id % 2, 9)")
    )
    ranked_df = top_products(items, orders, products)
    assert max_unscaled_shuffle_rows(ranked_df) < TASK_ROWS
    assert max_fixed_shuffle_partitions(ranked_df, "product_id") >= size / TASK_ROWS
    expected = [
        (1, 9, 25 * size // 20, 1),
        (1, 9, 45 * size // 20, size // 4),
        (2, 8, size, 1),
    ]
    assert (
        rows_of(ranked_df, "sales_rank", "product_id", "revenue", "orders") == expected
    )


@pytest.mark.parametrize("hot_id, early_orders", [("0", 1), ("NULL", 0)])
def test_category_sales_counts_orders_in_bounded_partitions_with_hot_key(
    spark, small_tasks, hot_id, early_orders
):
    items, orders, products = make_sales_dfs(spark, 2000)
    items = items.withColumn(
        "order_id", F.expr(f"if(item_id < 1000, {hot_id}, order_id)")
    )
    sales = category_sales(items, orders, products)
    assert max_unscaled_shuffle_rows(sales) < TASK_ROWS
    expected = [(early_orders, 1000, 1000, 4500), (500, 1000, 1000, 4500)]
    assert rows_of(sales, "orders", "item_count", "units", "revenue") == expected


def test_preaggregation_bounds_partition_size_for_hot_key(spark, small_tasks):
    df = spark.range(6000).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "id % 4 AS kind", "2L AS amount"
    )
    repartitioned = skew.repartition_by_keys(
        skew.preaggregate_hot_keys(df, ["key"], ["amount"], keys_like=df), ["key"]
    )
    assert max_partition_rows(repartitioned) < TASK_ROWS
    assert rows_of(repartitioned) == [
        (0, 0, 3000),
        (0, 2, 3000),
        *((key, key % 4, 2) for key in range(1, 6000, 2)),
    ]
