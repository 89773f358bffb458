"""Test the models against NumPy reference implementations and held-out orders."""

from __future__ import annotations

from datetime import date, timedelta
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from quayside.models.load_volume import estimate_expected_volumes
from quayside.models.recommendations import recommendations
from quayside.models.repeat_purchase import predict_repeat_probabilities
from quayside.models.segments import cluster_customers_by_rfm
from quayside.operators import kmeans
from quayside.operators.versions import get_latest_records
from quayside.schema import LOG_FIELDS, ORDER_ITEMS, ORDERS
from tests.builders import NOON, make_df, rows_of, staged

TODAY = date(2026, 1, 1)
LAST_QUARTER = date(2025, 10, 1)


def test_expected_volumes_match_least_squares_fit(spark, snapshot):
    loads = [
        ("one day", 0, None),
        ("under a week", 0, 5),
        ("under a week", 4, 9),
        ("a week", 0, 3),
        ("a week", 7, 1),
    ]
    rows = [
        {"table_name": name, "load_end_ts": NOON + timedelta(day), "rows_loaded": n}
        for name, day, n in loads
    ]
    log_df = snapshot.log().union(make_df(spark, LOG_FIELDS, rows))
    fitted_pdf = estimate_expected_volumes(log_df).toPandas()
    assert fitted_pdf.rows_loaded.sum() == log_df.agg(F.sum("rows_loaded")).first()[0]

    for _, table_pdf in fitted_pdf.groupby("table_name"):
        days = np.array(
            [(day - table_pdf.load_day.min()).days for day in table_pdf.load_day]
        )
        assert sorted(days) == list(range(len(days)))
        design_matrix = np.column_stack([np.eye(7)[days % 7], days])
        expected = (
            design_matrix @ np.linalg.lstsq(design_matrix, table_pdf.rows_loaded)[0]
        )
        np.testing.assert_allclose(table_pdf.expected_rows, expected, atol=1e-7)
        abs_residuals = np.abs(table_pdf.rows_loaded - expected)
        assert list(table_pdf.unusual) == list(
            abs_residuals > 0.001 + 3 * np.sqrt(np.mean(abs_residuals**2))
        )


def test_repeat_probabilities_match_l2_logistic_regression(snapshot):
    orders = (
        get_latest_records(
            snapshot.staged(ORDERS), "order_id", ["customer_id", "order_date"]
        )
        .dropna()
        .toPandas()
    )

    def build_features(as_of_date):
        prior_dates = (
            orders[orders.order_date < as_of_date].groupby("customer_id").order_date
        )
        recency = prior_dates.max().map(
            lambda last_order_date: (as_of_date - last_order_date).days
        )
        return pd.DataFrame(
            {
                "one": 1.0,
                "orders": np.log1p(prior_dates.size()),
                "recency": np.log1p(recency),
            }
        )

    train_pdf = build_features(LAST_QUARTER)
    weights = np.zeros(3)
    penalty = np.diag([0, 0.01, 0.01])
    repeat_buyer_ids = orders[
        orders.order_date.between(LAST_QUARTER, LAST_QUARTER + timedelta(89))
    ].customer_id
    x = train_pdf.to_numpy()
    labels = train_pdf.index.isin(repeat_buyer_ids)
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-x @ weights))
        hessian = x.T * probabilities * (1 - probabilities) @ x / len(x) + penalty
        weights -= np.linalg.solve(
            hessian, x.T @ (probabilities - labels) / len(x) + penalty @ weights
        )
    expected = 1 / (1 + np.exp(-build_features(TODAY) @ weights))

    actual_df = predict_repeat_probabilities(
        snapshot.staged(ORDERS), LAST_QUARTER, TODAY
    )
    assert dict(rows_of(actual_df, "customer_id", "probability")) == pytest.approx(
        expected.to_dict(), rel=1e-11
    )


@pytest.mark.parametrize(
    ("months", "probability"), [((1,), 0.0), ((1, 11), 1.0), ((11,), None)]
)
def test_repeat_probabilities_with_single_class_or_empty_training_set(
    spark, months, probability
):
    orders = [
        {"order_id": month, "customer_id": 1, "order_date": date(2025, month, 1)}
        for month in months
    ]
    actual_df = predict_repeat_probabilities(
        staged(spark, ORDERS, orders), LAST_QUARTER, TODAY
    )
    assert rows_of(actual_df, "probability") == [(probability,)]


def squared_distances_to_centroids(points, labels):
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - centroids) ** 2).sum(axis=2)


def test_clusters_are_compact_ordered_by_spend_and_deterministic(snapshot):
    orders_df = snapshot.staged(ORDERS)
    clustered_df = cluster_customers_by_rfm(orders_df, TODAY)
    assert rows_of(clustered_df) == rows_of(
        cluster_customers_by_rfm(orders_df.repartition(5), TODAY)
    )

    buyers_pdf = clustered_df.toPandas().astype({"spend": float})
    mean_spend = buyers_pdf.groupby("cluster_id").spend.mean()
    assert list(mean_spend.index) == [1, 2, 3, 4] and mean_spend.is_monotonic_increasing

    points = np.log1p(
        buyers_pdf[["recency_days", "orders", "spend"]].clip(lower=0).to_numpy()
    )
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = buyers_pdf.cluster_id.to_numpy() - 1
    distances = squared_distances_to_centroids(points, labels)
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.98

    costs = []
    for seed in range(10):
        reference_labels = np.random.default_rng(seed).integers(4, size=len(points))
        for _ in range(40):
            reference_labels = squared_distances_to_centroids(
                points, reference_labels
            ).argmin(axis=1)
        costs.append(
            squared_distances_to_centroids(points, reference_labels).min(axis=1).sum()
        )
    assert distances[np.arange(len(points)), labels].sum() <= 1.03 * min(costs)


@pytest.mark.parametrize(
    ("spends", "clusters"),
    [
        ([5, 5], [1, 1]),
        ([-9, 0, 70, 70], [1, 1, 2, 2]),
        (
            [0, 100_000, 100_001, 100_100, 100_101, 100_200, 100_201],
            [1, 2, 2, 3, 3, 4, 4],
        ),
    ],
)
def test_clustering_handles_few_or_nearly_identical_points(spark, spends, clusters):
    orders = [
        {
            "order_id": key,
            "customer_id": key,
            "order_date": LAST_QUARTER,
            "total_amount": Decimal(spend),
        }
        for key, spend in enumerate(spends)
    ]
    actual_df = cluster_customers_by_rfm(staged(spark, ORDERS, orders), TODAY)
    assert rows_of(actual_df, "customer_id", "cluster_id") == list(enumerate(clusters))


def test_recommendations_beat_best_seller_baseline_on_holdout(snapshot):
    orders_df = snapshot.staged(ORDERS)
    headers_df = get_latest_records(
        orders_df, "order_id", ["customer_id", "order_date"]
    )
    df = snapshot.staged(ORDER_ITEMS).join(headers_df, "order_id")
    train_df = df.where(F.col("order_date") < LAST_QUARTER)
    test_df = df.where(F.col("order_date") >= LAST_QUARTER)
    train_purchases, test_purchases = (
        set(rows_of(split, "customer_id", "product_id"))
        for split in (train_df, test_df)
    )

    offers = set(
        rows_of(recommendations(orders_df, train_df), "customer_id", "product_id")
    )
    best_sellers = set(
        rows_of(
            recommendations(orders_df, train_df, min_gain=1),
            "customer_id",
            "product_id",
        )
    )
    assert not offers & train_purchases
    assert (
        len(offers)
        == len(best_sellers)
        == 5 * len({customer for customer, _ in offers})
    )
    assert len(offers & test_purchases) > len(best_sellers & test_purchases)


def test_recommendation_includes_antecedent_product(spark, any_data_size):
    baskets = [[1, 2]] * 3 + [[9]] * 5 + [[1], [1, 2, 9]]
    orders_df = staged(
        spark,
        ORDERS,
        [{"order_id": key, "customer_id": key} for key in range(len(baskets))],
    )
    lines = [
        {"order_id": key, "product_id": item}
        for key, basket in enumerate(baskets)
        for item in [*basket, None]
    ]
    items_df = staged(
        spark,
        ORDER_ITEMS,
        [{"item_id": item_id, **line} for item_id, line in enumerate(lines)],
    )
    offers_df = recommendations(orders_df, items_df).where("customer_id >= 8")
    assert rows_of(
        offers_df, "customer_id", "offer_rank", "product_id", "because_of"
    ) == [(8, 1, 2, 1), (8, 2, 9, None)]


def test_kmeans_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "MAX_STEPS", 1)
    with pytest.raises(RuntimeError, match="did not settle"):
        kmeans.fit_centroids(
            spark.range(100).selectExpr("id / 30 AS x"), ["x"], k=3, seed=0
        )
