"""Connected components of an undirected graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.joins import lookup_join
from quayside.storage.scratch import pin

# Target number of edges per task, so the task count decreases as the graph contracts.
EDGES_PER_TASK = 100_000


def group_by_shared_keys(node_keys: DataFrame) -> DataFrame:
    """Group the ``node`` values that share a ``key``, directly or transitively.

    Returns the output of ``connected_components``. Nodes sharing a key are linked to the smallest of them
    instead of pairwise, so there are never more edges than input rows, even for hot keys.
    """
    shared_keys = pin(
        node_keys.groupBy("key")
        .agg(F.min("node").alias("hub"), F.max("node").alias("last"))
        .where("hub < last")
        .drop("last")
    )
    return connected_components(
        lookup_join(node_keys, shared_keys, "key", "inner").selectExpr(
            "hub AS a", "node AS b"
        )
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``node``, ``group_id`` (its component's smallest node) and ``group_size`` for each non-isolated node."""
    labels = label_components(edges)
    components = labels.groupBy("label").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_size")
    )
    return lookup_join(labels, components, "label", "inner").drop("label")


def label_components(edges: DataFrame) -> DataFrame:
    """Assign a ``label`` to each ``node`` of the edges (``a``, ``b``). Nodes share a label if and only if connected.

    Uses randomized contraction (Bögeholz, Brand and Todor, 2020): each node merges into the neighbor with
    the lowest hash until no edges remain. Each iteration removes a constant fraction of the nodes, so even
    a long chain needs only a logarithmic number of iterations, each cheaper than the last.
    """
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    edges = pin(_normalize_edges(edges))
    contractions = []
    while edge_count := edges.count():
        num_partitions = max(parallelism, edge_count // EDGES_PER_TASK)
        representatives = pin(
            _pick_representatives(edges, seed=len(contractions)).coalesce(
                num_partitions
            )
        )
        contractions.append((representatives, num_partitions))
        for endpoint in ("a", "b"):
            relabeled = lookup_join(
                edges,
                representatives.withColumnRenamed("node", endpoint),
                endpoint,
                "inner",
            )
            edges = relabeled.drop(endpoint).withColumnRenamed("leader", endpoint)
        edges = pin(_normalize_edges(edges).coalesce(num_partitions))

    labels = (contractions.pop()[0] if contractions else edges).toDF("node", "label")
    for representatives, num_partitions in reversed(contractions):
        propagated = lookup_join(
            representatives, labels.withColumnRenamed("node", "leader"), "leader"
        )
        labels = pin(
            propagated.selectExpr("node", "coalesce(label, leader) AS label").coalesce(
                num_partitions
            )
        )
    return labels


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.where("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _pick_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Pick each ``node``'s representative (``leader``): the node with the lowest hash among it and its neighbors."""
    min_hash_endpoint = (
        f"if(xxhash64({seed}, a) < xxhash64({seed}, b), a, b) AS candidate"
    )
    return (
        edges.selectExpr("explode(array(a, b)) AS node", min_hash_endpoint)
        .groupBy("node")
        .agg(F.expr(f"min_by(candidate, xxhash64({seed}, candidate)) AS leader"))
    )
