"""Test bit-sliced top-k search against a brute-force inner product search."""

from __future__ import annotations

from math import inf, nan

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quayside.llm import queries, sql
from quayside.llm.search import top_k
from quayside.llm.search.bit_slices import BitSlicedBlock
from quayside.llm.search.top_k import BitSlicedIndex
from quayside.session import overriding
from tests.builders import assert_scalable_plan, rows_of
from tests.comparison import assert_matches_sql
from tests.llm import brute_force

EDGE_CASE_VECTORS = [
    (1, None),
    (2, [1.0, None]),
    (3, [nan]),
    (4, [inf, 0.0]),
    (None, [9.0]),
    (5, []),
    (6, [0.0, -0.0]),
]
EDGE_CASE_VECTORS += [
    (7, [-1e-9, 0.5]),
    (8, [0.25, 0.5, 3.0]),
    (9, [0.25, 0.5, 3.0]),
    (-(2**63), [-2e5]),
    (2**63 - 1, [2.0]),
]


def run_top_k_search(spark, vectors, k):
    vectors_df = spark.createDataFrame(vectors, "vec_id long, embedding array<double>")
    vectors_df = vectors_df.selectExpr("*", "0 AS score", "0 AS ids")
    result = BitSlicedIndex.of(vectors_df).search(vectors_df, k)
    assert_scalable_plan(result)
    return rows_of(result)


@settings(max_examples=150)
@given(
    st.integers(1, 140),
    st.integers(1, 9),
    st.sampled_from([0, 1, 2, 1000, 10**8]),
    st.integers(1, 12),
)
def test_block_returns_top_inner_products_and_breaks_ties_by_id(
    num_rows, dimensions, max_abs, k
):
    rng = np.random.default_rng(num_rows)
    ids = rng.permutation(num_rows)
    vectors = rng.integers(-max_abs, max_abs + 1, (num_rows, dimensions))
    actual = sorted(
        zip(*BitSlicedBlock.of(ids, vectors).top_k(ids[:5], vectors[:5], k))
    )
    assert actual == sorted(
        (query, vec_id, -score)
        for query, products in enumerate(vectors[:5] @ vectors.T)
        for score, vec_id in sorted(
            zip(-np.delete(products, query), np.delete(ids, query))
        )[:k]
    )


def test_raises_when_scores_could_overflow():
    ids = np.arange(2)
    vectors = np.full((2, 2), 2**40)
    with pytest.raises(OverflowError):
        BitSlicedBlock.of(ids, vectors).top_k(ids, vectors, 1)


@pytest.mark.parametrize(
    "vectors",
    [EDGE_CASE_VECTORS, EDGE_CASE_VECTORS[:5], []],
    ids=["odd", "unusable", "empty"],
)
def test_edge_case_vectors_match_brute_force(spark, vectors):
    assert run_top_k_search(spark, vectors, 10) == rows_of(
        brute_force.top_k(vectors, vectors, 10)
    )


def test_deduplicates_queries_but_not_indexed_vectors(spark):
    vectors = [(1, [1.0]), (1, [1.0]), (2, [1.0])]
    assert run_top_k_search(spark, vectors, 10) == rows_of(
        brute_force.top_k(vectors, vectors[1:], 10)
    )


def test_multi_block_search_with_many_identical_vectors(spark, large_data, monkeypatch):
    monkeypatch.setattr(top_k, "QUERIES_PER_BLOCK", 70)
    embeddings = np.random.default_rng(0).normal(size=(300, 6)).tolist()
    vectors = [
        (vec_id, embeddings[vec_id if vec_id % 3 else 0]) for vec_id in range(300)
    ]
    with overriding(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 30}):
        assert run_top_k_search(spark, vectors, 4) == rows_of(
            brute_force.top_k(vectors, vectors, 4)
        )


def test_saved_index_preserves_scale_and_supports_appends(spark, tmp_path):
    embeddings = np.random.default_rng(1).normal(size=(40, 5)).tolist()
    vectors_df = spark.createDataFrame(
        list(enumerate(embeddings)), "vec_id long, embedding array<double>"
    )
    BitSlicedIndex.of(vectors_df.where("vec_id < 25"), scale=16).save(str(tmp_path))
    updated_index = BitSlicedIndex.load(spark, str(tmp_path)).add(
        vectors_df.where("vec_id >= 25")
    )
    assert rows_of(updated_index.search(vectors_df, 3)) == rows_of(
        BitSlicedIndex.of(vectors_df, scale=16).search(vectors_df, 3)
    )


def test_exact_top_k_matches_sql_on_corpus(spark, corpus_dir):
    assert_matches_sql(
        queries.exact_top_k(spark, corpus_dir),
        sql.GREATEST_INNER_PRODUCTS_SQL,
        corpus_dir,
    )
