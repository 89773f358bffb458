"""A quality classifier: logistic regression on hashed word n-grams, trained by follow-the-regularised-leader.

In each epoch, every shard of the examples runs FTRL-Proximal updates (McMahan et al., 2013) in its own
task. The shard states are averaged before the next epoch (McDonald, Hall and Mann, 2010).
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.arrays import segment_sums
from quayside.llm.documents import select_texts
from quayside.llm.execution import (
    Batches,
    split_batches,
    map_partitions,
    prepare_executors,
    working_tables,
)
from quayside.llm.quality.ngram_features import NgramFeatures
from quayside.llm.texts import TextArray
from quayside.storage.scratch import pin

MAX_EXAMPLES = 20_000
MIN_SCORE = 0.3

EXAMPLES_PER_SHARD = 2_500


@dataclass(frozen=True)
class FtrlOptimizer:
    """FTRL-Proximal updates. The state has two rows: adjusted (``z``) and squared (``n``) gradient sums per weight."""

    alpha: float = 1.0
    beta: float = 0.02
    l1: float = 0.01
    l2: float = 0.01

    def weights(self, state: np.ndarray) -> np.ndarray:
        z, n = state
        return (z.clip(-self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )

    def learn(
        self, state: np.ndarray, features: np.ndarray, values: np.ndarray, label: int
    ) -> None:
        active_state = state[:, features]
        weights = self.weights(active_state)
        gradient = (_sigmoid(weights @ values) - label) * values
        n = active_state[1] + gradient**2
        state[:, features] = (
            active_state[0]
            + gradient
            - (np.sqrt(n) - np.sqrt(active_state[1])) / self.alpha * weights,
            n,
        )


@dataclass(frozen=True)
class QualityClassifier:
    """A linear model with one weight per hashed feature, followed by the intercept. Scores depend only on the text."""

    weights: np.ndarray
    features: NgramFeatures

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        max_examples: int = MAX_EXAMPLES,
        passes: int = 3,
        features: NgramFeatures = NgramFeatures(),
        optimizer: FtrlOptimizer = FtrlOptimizer(),
    ) -> QualityClassifier:
        """Train on the binary ``label`` (0 or 1) in ``labels``, joined to ``docs`` on ``doc_id``.

        At most ``max_examples`` labels are sampled by a hash of the id. Invalid and null labels, and those
        with no matching document, are ignored, and duplicate rows count once. If several texts share an id,
        one is selected by hash. With no training examples, every score is 0.5. The model does not depend on
        the row order or partitioning of either table.
        """
        valid_labels = labels.where("label IN (0, 1) AND doc_id IS NOT NULL")
        valid_labels = valid_labels.selectExpr(
            "bigint(doc_id) AS doc_id", "int(label) AS label"
        ).distinct()
        sampled_labels = valid_labels.orderBy(F.xxhash64("doc_id"), "label").limit(
            max_examples
        )
        state = np.zeros((2, features.size + 1), np.float32)
        with working_tables(docs.sparkSession):
            grouped = (
                select_texts(docs)
                .join(F.broadcast(sampled_labels), "doc_id")
                .groupBy("doc_id", "label")
            )
            shards = _shuffle_into_shards(
                pin(grouped.agg(F.min_by("text", F.xxhash64("text")).alias("text")))
            )
            for _ in range(passes):
                state = _train_epoch(shards, state, features, optimizer)
        return cls(optimizer.weights(state), features)

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> QualityClassifier:
        weights, order, bits = (
            spark.read.parquet(folder).select("weights", "order", "bits").first()
        )
        return cls(np.array(weights, np.float32), NgramFeatures(order, bits))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the model to a new folder, so that later corpora can be scored consistently without labels."""
        model = pa.table(
            {
                "weights": [self.weights],
                "order": [self.features.order],
                "bits": [self.features.bits],
            }
        )
        spark.createDataFrame(model).write.parquet(folder)

    def scores(self, texts: TextArray) -> np.ndarray:
        """Return each text's probability of label 1, from the sparse dot product of its features and the weights."""
        indices, values, offsets = self.features.of(texts)
        return _sigmoid(
            segment_sums(self.weights[indices] * values, offsets, np.float64)
            + self.weights[-1]
        )

    def score(self, spark: SparkSession, text: str = "text") -> Column:
        """Apply ``scores`` to a column as an Arrow UDF. Null or empty text is scored by the intercept alone."""
        prepare_executors(spark)
        broadcast_model = spark.sparkContext.broadcast(self)

        def quality_score(texts: pa.Array) -> pa.Array:
            return pa.array(
                np.concatenate(
                    [
                        broadcast_model.value.scores(TextArray.of(chunk))
                        for chunk in split_batches([texts])
                    ]
                )
            )

        return F.arrow_udf(quality_score, "double")(F.col(text).cast("string"))

    def accepted(self, docs: DataFrame, min_score: float = MIN_SCORE) -> DataFrame:
        """Return the rows whose text scores at least ``min_score``, preserving all columns."""
        return docs.where(self.score(docs.sparkSession) >= min_score)


def _shuffle_into_shards(examples: DataFrame) -> DataFrame:
    """Repartition the examples into one partition per shard, each in a deterministic pseudo-random order."""
    num_shards = max(1, -(-examples.count() // EXAMPLES_PER_SHARD))
    return (
        examples.select(
            "text", "label", F.pmod(F.hash("text"), F.lit(num_shards)).alias("shard")
        )
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions(F.xxhash64("text"), "label")
    )


def _train_epoch(
    shards: DataFrame,
    state: np.ndarray,
    features: NgramFeatures,
    optimizer: FtrlOptimizer,
) -> np.ndarray:
    """Train each shard for one epoch starting from ``state``, and return the mean of the resulting states."""
    broadcast_state = shards.sparkSession.sparkContext.broadcast(state)

    def train_partition(batches: Batches) -> Iterator[dict]:
        states = defaultdict(broadcast_state.value.copy)
        for batch in split_batches(batches):
            indices, values, offsets = features.of(TextArray.of(batch["text"]))
            for shard, label, bounds in zip(
                batch["shard"].to_pylist(),
                batch["label"].to_pylist(),
                pairwise(offsets),
            ):
                span = slice(*bounds)
                optimizer.learn(
                    states[shard],
                    np.append(indices[span], features.size),
                    np.append(values[span], 1),
                    label,
                )
        return (
            {"shard": [shard], "state": [shard_state.tobytes()]}
            for shard, shard_state in states.items()
        )

    state_rows = sorted(
        map_partitions(shards, train_partition, "shard bigint, state binary").collect()
    )
    broadcast_state.destroy()
    states = [
        np.frombuffer(row.state, state.dtype).reshape(state.shape) for row in state_rows
    ]
    return np.mean(states or [state], axis=0)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
