"""Plans that fit models to a snapshot."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from quayside.models.load_volume import estimate_expected_volumes
from quayside.models.recommendations import recommendations
from quayside.models.repeat_purchase import predict_repeat_probabilities
from quayside.models.segments import cluster_customers_by_rfm
from quayside.plans.sandbox import TODAY
from quayside.schema import ORDER_ITEMS, ORDERS
from quayside.sources.snapshot import Snapshot

LAST_QUARTER_START = date(2025, 10, 1)


def load_volume_model(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate each table's expected daily row count and flag anomalous days."""
    return estimate_expected_volumes(Snapshot(spark, snapshot_dir).log())


def customer_value_clusters(
    spark: SparkSession, snapshot_dir: str, as_of: date = TODAY
) -> DataFrame:
    """Cluster customers into four segments by purchase behaviour."""
    return cluster_customers_by_rfm(Snapshot(spark, snapshot_dir).staged(ORDERS), as_of)


def repeat_purchase_model(
    spark: SparkSession,
    snapshot_dir: str,
    train_at: date = LAST_QUARTER_START,
    score_at: date = TODAY,
) -> DataFrame:
    """Predict each buyer's probability of ordering again within 90 days."""
    return predict_repeat_probabilities(
        Snapshot(spark, snapshot_dir).staged(ORDERS), train_at, score_at
    )


def product_recommendations(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the top five product recommendations for each buyer."""
    snapshot = Snapshot(spark, snapshot_dir)
    return recommendations(snapshot.staged(ORDERS), snapshot.staged(ORDER_ITEMS))
