"""Repeatable k-means for a few standardised columns.

MLlib's seeding samples each partition, so its clusters change with the size of the cluster, and one
unlucky start stays unlucky. Here the starts are tried on a small grid summary of all the points, and
the best one is then refined on the points themselves.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The grid reaches this many cells from the mean along each axis, so three columns have at most 61³ cells.
_CELL_WIDTH = 0.2
_MAX_CELL_INDEX = 30

_NUM_RESTARTS = 10
MAX_STEPS = 1000

# Refinement ends when no more than this share of the points would still change cluster.
_CONVERGENCE_TOLERANCE = 0.005


def fit_centroids(
    points: DataFrame, columns: Sequence[str], k: int, seed: int
) -> np.ndarray:
    """The centres of ``k`` non-empty clusters, or one per distinct point if there are fewer of those.

    Raises ``RuntimeError`` rather than return centres that have not settled.
    """
    points = points.select(*columns)
    means, weights = _summarize_grid(points)
    if len(means) < k:
        centres = _add_farthest_points(points, np.empty((0, len(columns))), k)
    else:
        random = np.random.default_rng(seed)
        fits = (
            _fit_weighted_kmeans(means, weights, k, random)
            for _ in range(_NUM_RESTARTS)
        )
        centres = min(
            fits,
            key=lambda fit: round(
                _squared_distances(means, fit).min(axis=1) @ weights, 6
            ),
        )
    return _refine_centroids(points, centres) if len(centres) == k else centres


def nearest_centroid(columns: Sequence[str], centres: np.ndarray) -> Column:
    """The index of the centre nearest to each row."""
    if not len(centres):
        return F.lit(None).cast("int")
    distances = _squared_distances_sql(columns, centres)
    return F.expr(f"int(array_position({distances}, array_min({distances}))) - 1")


def _squared_distances_sql(columns: Sequence[str], centres: np.ndarray) -> str:
    squares = (
        " + ".join(
            f"pow({name} - ({float(value)!r}D), 2)"
            for name, value in zip(columns, centre)
        )
        for centre in centres
    )
    return f"CAST(array({', '.join(squares)}) AS array<double>)"


def _add_farthest_points(points: DataFrame, centres: np.ndarray, k: int) -> np.ndarray:
    """Add points until there are ``k`` centres or no different ones left, each the farthest from those before."""
    while len(centres) < k:
        gap = F.expr(f"array_min({_squared_distances_sql(points.columns, centres)})")
        farthest = (
            points.where(~gap.eqNullSafe(0))
            .orderBy(gap.desc(), *points.columns)
            .first()
        )
        if farthest is None:
            break
        centres = np.vstack([centres, farthest])
    return centres


def _summarize_grid(points: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The mean and the number of the points in each occupied cell."""
    cell = (
        F.expr(
            f"least(greatest(round({name} / {_CELL_WIDTH}), -{_MAX_CELL_INDEX}), {_MAX_CELL_INDEX}) AS {name}_cell"
        )
        for name in points.columns
    )
    cells = points.groupBy(*cell).agg(
        F.array(*map(F.avg, points.columns)).alias("mean"), F.count("*").alias("n")
    )
    cells = sorted(cells.collect())
    return np.array([row.mean for row in cells]), np.array(
        [row.n for row in cells], dtype=float
    )


def _squared_distances(means: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((means[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def _fit_weighted_kmeans(
    means: np.ndarray, weights: np.ndarray, k: int, random: np.random.Generator
) -> np.ndarray:
    """Weighted k-means++ (Arthur and Vassilvitskii, 2007) on the grid's cells."""
    centres, odds = means[:0], weights
    for _ in range(k):
        centres = np.vstack(
            [centres, means[random.choice(len(means), p=odds / odds.sum())]]
        )
        odds = weights * _squared_distances(means, centres).min(axis=1)
    cluster = _squared_distances(means, centres).argmin(axis=1)
    for _ in range(MAX_STEPS):
        membership = (cluster == np.arange(k)[:, None]) * weights
        moved = membership @ means / membership.sum(axis=1, keepdims=True)
        regrouped = _squared_distances(means, moved).argmin(axis=1)
        if len(np.unique(regrouped)) < k:
            break
        centres = moved
        settled = np.array_equal(regrouped, cluster)
        cluster = regrouped
        if settled:
            break
    return centres


def _refine_centroids(points: DataFrame, centres: np.ndarray) -> np.ndarray:
    """Lloyd's steps over all points, each one aggregation that returns a row per cluster."""
    previous, refilled = centres, False
    for step in range(MAX_STEPS):
        cluster = nearest_centroid(points.columns, centres)
        clusters = points.groupBy(cluster.alias("cluster")).agg(
            F.array(*map(F.avg, points.columns)).alias("mean"),
            F.count("*").alias("n"),
            F.count_if(cluster != nearest_centroid(points.columns, previous)).alias(
                "moved"
            ),
        )
        clusters = sorted(clusters.collect())
        settled = (
            step > 0
            and sum(row.moved - _CONVERGENCE_TOLERANCE * row.n for row in clusters) <= 0
        )
        if settled and len(clusters) == len(centres) and not refilled:
            return previous
        means = np.array([row.mean for row in clusters])
        refilled = len(clusters) < len(centres)
        previous = centres
        centres = _add_farthest_points(points, means, len(centres))
    raise RuntimeError(f"the clusters did not settle in {MAX_STEPS} steps")
