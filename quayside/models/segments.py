"""Customer segmentation using k-means on RFM features."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.marts.customers import compute_rfm_metrics
from quayside.operators.kmeans import fit_centroids, nearest_centroid
from quayside.storage.scratch import pin

_FEATURES = {
    "log_recency": "log1p(recency_days)",
    "log_orders": "log1p(orders)",
    "log_spend": "log1p(greatest(double(spend), 0))",
}


def cluster_customers_by_rfm(
    orders: DataFrame, as_of: date, num_clusters: int = 4, seed: int = 0
) -> DataFrame:
    """Cluster customers by recency, frequency and spend. ``cluster_id`` starts at 1, in ascending order of mean spend."""
    rfm_metrics = compute_rfm_metrics(orders, as_of)
    features = pin(
        rfm_metrics.withColumns({name: F.expr(sql) for name, sql in _FEATURES.items()})
    )
    scaled_features = _standardize(features, list(_FEATURES))
    cluster = nearest_centroid(
        list(_FEATURES),
        fit_centroids(scaled_features, list(_FEATURES), num_clusters, seed),
    )

    mean_spends = (
        scaled_features.groupBy(cluster.alias("cluster"))
        .agg(F.avg("spend").alias("spend"))
        .collect()
    )
    clusters_by_spend = [
        row.cluster
        for row in sorted(mean_spends, key=lambda row: (row.spend, row.cluster))
    ]
    cluster_id = F.array_position(
        F.lit(clusters_by_spend).cast("array<int>"), cluster
    ).cast("int")
    return scaled_features.select(*rfm_metrics.columns, cluster_id.alias("cluster_id"))


def _standardize(df: DataFrame, columns: list[str]) -> DataFrame:
    """Scale ``columns`` to mean 0 and variance 1. A constant column becomes 0."""
    stats = df.selectExpr(
        *(
            f"struct(avg({name}), if(min({name}) < max({name}), stddev_pop({name}), 0))"
            for name in columns
        )
    ).first()
    return df.withColumns(
        {
            name: (F.col(name) - mean) / stddev if stddev else F.lit(0.0)
            for name, (mean, stddev) in zip(columns, stats)
        }
    )
