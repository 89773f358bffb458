"""Repeat purchase propensity model."""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.versions import get_latest_records
from quayside.storage.scratch import pin

HORIZON_DAYS = 90

# L2 regularization strength: the weight of the sum of squared coefficients added to the mean log loss.
REG_PARAM = 0.005


def predict_repeat_probabilities(
    orders: DataFrame, train_at: date, score_at: date
) -> DataFrame:
    """Predict each customer's probability, as of ``score_at``, of ordering within the horizon.

    Trains a logistic regression on order count and recency as of ``train_at``, labeled by whether the customer
    then ordered within the horizon. Features for both dates are computed in a single pass over the orders.
    """
    in_horizon = F.col("order_date").between(
        train_at, train_at + timedelta(HORIZON_DAYS - 1)
    )
    customer_features = pin(
        get_latest_records(orders, "order_id", ["customer_id", "order_date"])
        .dropna()
        .groupBy("customer_id")
        .agg(
            _activity_before(train_at).alias("then"),
            _activity_before(score_at).alias("now"),
            F.bool_or(in_horizon).cast("double").alias("label"),
        )
    )
    # Collapse identical features and labels into one weighted example, so training stays cheap at any scale.
    examples = (
        customer_features.where("then.orders > 0")
        .groupBy("then.orders", "then.recency_days", "label")
        .count()
    )
    scoring_df = customer_features.where("now.orders > 0").select(
        "customer_id", "now.*"
    )
    return scoring_df.withColumn("probability", _fit_logistic_regression(pin(examples)))


def _activity_before(cutoff: date) -> Column:
    prior_order_date = F.when(F.col("order_date") < cutoff, F.col("order_date"))
    return F.struct(
        F.count(prior_order_date).alias("orders"),
        F.datediff(F.lit(cutoff), F.max(prior_order_date)).alias("recency_days"),
    )


def _fit_logistic_regression(examples: DataFrame) -> Column:
    min_label, max_label = examples.agg(F.min("label"), F.max("label")).first()
    if min_label == max_label:
        return F.lit(min_label).cast("double")

    # Double regParam because MLlib scales its L2 penalty by 1/2.
    estimator = LogisticRegression(
        weightCol="count", regParam=2 * REG_PARAM, standardization=False, tol=1e-12
    )
    model = estimator.fit(
        examples.withColumn(
            "features", array_to_vector(F.array(*_feature_columns()[1:]))
        )
    )
    return _predict_probability(
        _refine_weights(examples, np.array([model.intercept, *model.coefficients]))
    )


def _refine_weights(examples: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Apply one Newton step to refine MLlib's weights from about seven significant digits to full precision."""
    probability = _predict_probability(weights)
    count = F.col("count")
    features = _feature_columns()
    sample_count, gradient, hessian = examples.agg(
        F.sum(count),
        F.array(
            *(
                F.sum(count * (probability - F.col("label")) * feature)
                for feature in features
            )
        ),
        F.array(
            *(
                F.sum(count * probability * (1 - probability) * x_i * x_j)
                for x_i in features
                for x_j in features
            )
        ),
    ).first()
    penalty = 2 * REG_PARAM * sample_count * np.diag([0, 1, 1])
    return weights - np.linalg.solve(
        np.reshape(hessian, (3, 3)) + penalty, gradient + penalty @ weights
    )


def _feature_columns() -> list[Column]:
    """Return the constant intercept term followed by the two features."""
    return [F.lit(1.0), F.log1p("orders"), F.log1p("recency_days")]


def _predict_probability(weights: np.ndarray) -> Column:
    return 1 / (
        1
        + F.exp(
            -sum(
                float(weight) * feature
                for weight, feature in zip(weights, _feature_columns())
            )
        )
    )
