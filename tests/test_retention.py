"""Tests for PII erasure and finding expired table versions. All customer data is synthetic."""

from __future__ import annotations

from datetime import timedelta

import pytest
from pyarrow import parquet

from quayside import Warehouse
from quayside.functions.times import utc_now
from quayside.loading.retention import erase_customer_pii, find_expired_versions
from quayside.schema import CUSTOMERS
from quayside.storage.warehouse import CORE
from tests.builders import rows_of, staged, stopped_after

ERASED_ROWS = [(None, "Ulmi"), (1, None), (1, None), (2, "Pelmo")]


@pytest.fixture
def first_customer(spark, warehouse):
    customers = [(1, "Zóra"), (1, "Zora"), (2, "Pelmo"), (None, "Ulmi")]
    rows = [{"customer_id": key, "first_name": name} for key, name in customers]
    warehouse.staging(CUSTOMERS).append(staged(spark, CUSTOMERS, rows))
    return spark.range(1, 2).toDF("customer_id")


def test_erasure_removes_pii_from_all_files_and_is_idempotent(
    warehouse, tmp_path, first_customer
):
    for _ in range(2):
        assert erase_customer_pii(warehouse, first_customer) == []
        assert warehouse.staging(CUSTOMERS).version == 2
    assert (
        rows_of(warehouse.staged(CUSTOMERS), "customer_id", "first_name") == ERASED_ROWS
    )
    rows_per_file = (
        parquet.read_table(path).to_pylist() for path in tmp_path.rglob("*.parquet")
    )
    assert {row["first_name"] for file_rows in rows_per_file for row in file_rows} == {
        None,
        "Ulmi",
        "Pelmo",
    }


def test_rerun_completes_interrupted_erasure_and_reports_leftover_folders(
    warehouse, first_customer
):
    with stopped_after(0):
        erase_customer_pii(warehouse, first_customer)
    restarted = Warehouse(warehouse.spark, warehouse.root, warehouse.prefix)
    old_version_path, uncommitted_path = erase_customer_pii(restarted, first_customer)
    assert (
        rows_of(restarted.staged(CUSTOMERS), "customer_id", "first_name") == ERASED_ROWS
    )
    assert (
        old_version_path.endswith("stg_customers/v000001")
        and "stg_customers/writing/" in uncommitted_path
    )
    assert (
        warehouse.spark.read.parquet(old_version_path, recursiveFileLookup=True).count()
        == 4
    )


def test_only_superseded_versions_past_retention_expire(spark, warehouse):
    table = warehouse.table(CORE, "numbers")
    for size in range(3):
        table.replace(spark.range(size))
    assert find_expired_versions(warehouse) == []
    expired_folders = find_expired_versions(
        warehouse, clock=lambda: utc_now() + timedelta(days=30)
    )
    assert [folder[-15:] for folder in expired_folders] == [
        "numbers/v000001",
        "numbers/v000002",
    ]
