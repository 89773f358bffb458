"""Data quality checks on a snapshot's staging tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.plans.sandbox import Sandbox
from quayside.quality import identity, integrity, profile, sketches
from quayside.schema import CUSTOMERS, ORDER_ITEMS, ORDERS
from quayside.sources.snapshot import Snapshot
from quayside.storage.warehouse import MARTS


def column_profile(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Profile every source column: nulls, distinct values, value range and maximum string length."""
    return profile.profile_columns(Snapshot(spark, snapshot_dir))


def duplicate_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the ids that appear more than once in staging."""
    return profile.find_duplicate_keys(Snapshot(spark, snapshot_dir))


def missing_id_ranges(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the id ranges missing from staging. The source assigns ids sequentially, without gaps."""
    return profile.find_missing_id_ranges(Snapshot(spark, snapshot_dir))


def orphan_references(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the foreign keys whose parent row is missing or was loaded after its child rows."""
    return integrity.find_orphan_references(Snapshot(spark, snapshot_dir))


def order_total_reconciliation(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the orders whose total does not match their items plus shipping."""
    snapshot = Snapshot(spark, snapshot_dir)
    return integrity.order_total_problems(
        snapshot.staged(ORDERS), snapshot.staged(ORDER_ITEMS)
    )


def source_rule_violations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the staged rows that violate the source system's business rules."""
    return integrity.find_rule_violations(Snapshot(spark, snapshot_dir))


def approx_hot_keys(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find the hot keys in the join columns of orders and order items."""
    return sketches.find_hot_keys(Snapshot(spark, snapshot_dir))


def approx_distinct_buyers(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Store a sketch of each month's buyers, then estimate monthly and cumulative distinct buyers from them."""
    sandbox = Sandbox(spark, snapshot_dir)
    monthly_sketches = sketches.build_monthly_buyer_sketches(
        sandbox.snapshot.staged(ORDERS)
    )
    return sketches.estimate_distinct_buyers(
        sandbox.warehouse.table(MARTS, "buyer_sketches").replace(monthly_sketches)
    )


def approx_order_value_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compute approximate quantiles of order totals per load month and channel."""
    return sketches.order_value_quantiles(Snapshot(spark, snapshot_dir).staged(ORDERS))


def customer_identity_groups(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Group the accounts linked by shared email addresses or phone numbers."""
    return identity.identity_groups(Snapshot(spark, snapshot_dir).staged(CUSTOMERS))


def fuzzy_customer_matching(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Fuzzy-match accounts that likely belong to the same person despite spelling differences."""
    return identity.probable_persons(Snapshot(spark, snapshot_dir).staged(CUSTOMERS))
