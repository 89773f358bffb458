"""Test rule statistics against a Python reference, and rule and classifier predictions against unseen labels."""

from __future__ import annotations

import zlib

import numpy as np
import pytest
from pyarrow import parquet

from quayside.llm import queries
from quayside.llm.quality import classifier
from quayside.llm.quality.classifier import FtrlOptimizer, QualityClassifier
from quayside.llm.quality.label_model import LabelModel
from quayside.llm.quality.ngram_features import NgramFeatures
from quayside.llm.quality.rules import apply_quality_rules
from tests.builders import rows_of
from tests.llm.brute_force import text_statistics
from tests.llm.corpus import documents, random_prose, random_words

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def junk(seed):
    words = random_words(60, seed)
    return [
        " | ".join(words),
        "!! ".join(words).upper(),
        " ".join(sorted(words[:5] * 12)),
    ][seed % 3]


def make_labelled_documents(spark, seeds, partitions=3):
    """Return documents and their labels, with every fourth document being junk."""
    docs = documents(
        spark,
        [(seed, random_prose(60, seed) if seed % 4 else junk(seed)) for seed in seeds],
        partitions,
    )
    return docs, docs.selectExpr("doc_id", "int(doc_id % 4 > 0) AS label")


def test_rules_handle_edge_case_documents(spark, odd_rows):
    result_df = apply_quality_rules(documents(spark, odd_rows))
    assert rows_of(result_df, "doc_id", *COUNT_COLUMNS) == rows_of(
        (doc_id, *text_statistics(text)) for doc_id, text in odd_rows
    )
    assert all(
        row.kept == (row.n_words >= 60 and row.doc_id != 12)
        for row in result_df.collect()
    )


def test_base_rules_fail_only_beyond_thresholds(spark):
    unique_words = [f"w{i}" for i in range(40)]
    repeated_words = ["a", "b", "c", "d", "e"] * 2
    texts = map(
        " ".join,
        (
            unique_words[:9],
            unique_words[:10],
            repeated_words + unique_words,
            repeated_words + unique_words[1:],
        ),
    )
    result_df = apply_quality_rules(documents(spark, enumerate(texts)))
    assert rows_of(result_df, "doc_id", "base_failed") == list(
        enumerate([True, False, False, True])
    )


def test_label_model_estimates_accuracies_without_labels():
    rng = np.random.default_rng(0)
    good_accuracy = np.array([0.99, 0.96, 0.98, 0.97])
    bad_accuracy = np.array([0.9, 0.5, 0.7, 0.8])
    true_labels = np.where(rng.random((100_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((100_000, 4)) < np.where(
        true_labels > 0, good_accuracy, bad_accuracy
    )
    votes = np.where(is_correct, true_labels, -true_labels) * (
        rng.random((100_000, 4)) < 0.8
    )
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    assert [model.good_share, *model.on_good, *model.on_bad] == pytest.approx(
        [0.7, *good_accuracy, *bad_accuracy], abs=0.015
    )


@pytest.mark.parametrize("junk_texts", [0, 60])
def test_single_negative_vote_does_not_reject_good_document(spark, junk_texts):
    good_texts = [
        random_prose(12 if seed % 10 == 0 else 90, seed) for seed in range(300)
    ]
    results = apply_quality_rules(
        documents(spark, enumerate([*good_texts, *map(junk, range(junk_texts))]))
    ).collect()
    assert any(row.objections and row.kept for row in results)
    assert all(row.kept == (row.doc_id < 300) for row in results)


def test_rules_match_corpus_labels(spark, corpus_dir, corpus_texts, corpus_labels):
    results = queries.quality_rules(spark, corpus_dir).collect()
    expected = {doc_id: text_statistics(text) for doc_id, text in corpus_texts.items()}
    assert {row.doc_id: row[1:6] for row in results} == expected
    evaluated_rows = [
        row for row in results if row.doc_id in corpus_labels and not row.base_failed
    ]
    assert (
        np.mean([row.kept == corpus_labels[row.doc_id] for row in evaluated_rows])
        >= 0.99
    )


def test_ftrl_without_regularisation_matches_adagrad():
    rng = np.random.default_rng(0)
    optimizer = FtrlOptimizer(alpha=0.5, beta=1.0, l1=0.0, l2=0.0)
    state = np.zeros((2, 6))
    weights = np.zeros(6)
    squared_gradients = np.zeros(6)
    for label in rng.integers(2, size=50):
        features = rng.permutation(6)[:3]
        values = rng.random(3)
        optimizer.learn(state, features, values, label)
        gradient = (1 / (1 + np.exp(-weights[features] @ values)) - label) * values
        squared_gradients[features] += gradient**2
        weights[features] -= (
            optimizer.alpha
            / (optimizer.beta + np.sqrt(squared_gradients[features]))
            * gradient
        )
    assert optimizer.weights(state) == pytest.approx(weights)
    assert not FtrlOptimizer(l1=np.abs(state[0]).max()).weights(state).any()


def test_sharded_training_is_independent_of_partitioning(spark, monkeypatch):
    monkeypatch.setattr(classifier, "EXAMPLES_PER_SHARD", 80)
    model_a, model_b = (
        QualityClassifier.fit(
            *make_labelled_documents(spark, range(300), partitions), max_examples=240
        )
        for partitions in (1, 4)
    )
    assert (model_a.weights == model_b.weights).all()
    test_df, _ = make_labelled_documents(spark, range(300, 400))
    assert rows_of(model_a.accepted(test_df)) == rows_of(
        test_df.where("doc_id % 4 > 0")
    )


def test_training_deduplicates_examples_by_doc_id(spark):
    docs = documents(
        spark, [(1, "!! " * 9), *((2, random_prose(30, seed)) for seed in range(200))]
    )
    labels = spark.range(1, 3).selectExpr("id AS doc_id", "id - 1 AS label")
    deduplicated_docs = (
        docs.selectExpr("*", "xxhash64(text) AS draw")
        .orderBy("doc_id", "draw")
        .limit(2)
    )
    model, baseline = (
        QualityClassifier.fit(df, labels, max_examples=2, passes=1)
        for df in (docs, deduplicated_docs)
    )
    assert baseline.weights.any() and (model.weights == baseline.weights).all()


def test_classifier_fits_and_scores_edge_case_documents(spark, odd_rows):
    docs = documents(spark, odd_rows)
    model = QualityClassifier.fit(
        docs, docs.selectExpr("doc_id", "nullif(pmod(doc_id, 4), 3) AS label")
    )
    scores = [score for (score,) in docs.select(model.score(spark)).collect()]
    assert len(scores) == len(odd_rows) and all(0 <= score <= 1 for score in scores)
    assert model.weights.any() == bool(odd_rows)


def test_held_out_labels_are_predicted_without_leakage(
    spark, corpus_dir, corpus_labels, tmp_path
):
    scored = queries.quality_classifier(spark, corpus_dir).collect()
    held_out = {row.doc_id: row.predicted for row in scored if row.held_out}
    assert held_out.keys() == {
        row.doc_id for row in scored if zlib.crc32(b"%d" % row.doc_id) % 5 == 0
    }
    assert (
        np.mean(
            [
                held_out[doc_id] == corpus_labels[doc_id]
                for doc_id in held_out.keys() & corpus_labels.keys()
            ]
        )
        >= 0.97
    )

    flipped_labels = [
        (doc_id, label ^ (doc_id in held_out))
        for doc_id, label in corpus_labels.items()
    ]
    spark.createDataFrame(flipped_labels, "doc_id long, quality int").write.parquet(
        str(tmp_path / "labels.parquet")
    )
    unlabelled_docs = parquet.read_table(
        f"{corpus_dir}/documents.parquet", columns=["doc_id", "text"]
    )
    parquet.write_table(unlabelled_docs, tmp_path / "documents.parquet")
    assert rows_of(queries.quality_classifier(spark, str(tmp_path))) == rows_of(scored)


def test_classifier_save_and_load_preserves_scores(spark, tmp_path):
    docs = documents(
        spark,
        [
            (doc_id, random_prose(30, doc_id) if doc_id % 2 else "!! " * doc_id)
            for doc_id in range(20)
        ],
    )
    labels = docs.selectExpr("doc_id", "doc_id % 2 AS label")
    model = QualityClassifier.fit(docs, labels, features=NgramFeatures(3, 10))
    model_dir = str(tmp_path / "model")
    model.save(spark, model_dir)
    scores = rows_of(
        docs.select(
            model.score(spark), QualityClassifier.load(spark, model_dir).score(spark)
        )
    )
    assert (
        all(before == after for before, after in scores)
        and scores[0] < (0.5,) < scores[-1]
    )
