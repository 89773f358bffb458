"""Tests for predicate pushdown, column pruning, partial aggregation and shuffle counts in physical plans."""

from __future__ import annotations

import pytest

from quayside.plans.catalog import PLANS
from quayside.session import overriding
from tests.builders import physical_plan


@pytest.fixture
def explained(spark, snapshot):
    def explain(name):
        with overriding(spark, {"spark.sql.maxMetadataStringLength": 1000}):
            return physical_plan(PLANS[name](spark, snapshot.folder))

    return explain


@pytest.mark.parametrize(
    ("name", "detail"),
    [
        ("staging_row_counts", "ReadSchema: struct<>"),
        (
            "copy_history_since",
            "EqualTo(table_name,stg_orders), GreaterThanOrEqual(load_time,",
        ),
        ("orders_as_of", "LessThanOrEqual(stg_load_ts,"),
        (
            "pending_files",
            "ReadSchema: struct<file_name:string,modified_at:timestamp_ntz>",
        ),
        ("orders_as_of", "partial_max_by"),
    ],
)
def test_plan_applies_pushdown(explained, name, detail):
    assert detail in explained(name)


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("history_union_all", 0),
        ("source_rule_violations", 0),
        ("validate_landed_records", 0),
        ("header_drift", 1),
        ("order_status_milestones", 1),
        ("order_totals", 3),
    ],
)
def test_plan_has_expected_shuffle_count(explained, name, shuffles):
    assert explained(name).count("Exchange hashpartitioning") == shuffles
