"""Test SetSketch against exact sets, and near-duplicate grouping against an all-pairs comparison."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from quayside.llm import queries, sql
from quayside.llm.arrays import mix64, lengths_to_offsets
from quayside.llm.dedup import near_duplicates
from quayside.llm.dedup.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
)
from quayside.llm.dedup.set_sketch import SetSketch
from quayside.llm.dedup.similarity import JaccardSimilarity
from quayside.llm.key_filter import BlockedBloomFilter
from tests.builders import rows_of
from tests.comparison import assert_matches_sql
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    fail_first_task_attempt,
    random_prose,
)

SKETCH = SetSketch()


def build_sketches(*sets):
    elements = mix64(np.concatenate([np.array(values, np.uint64) for values in sets]))
    return SKETCH.of_sets(
        elements, lengths_to_offsets([len(values) for values in sets])
    )


def assert_groups_match_brute_force(spark, rows, threshold_percent):
    group_by_id = brute_force.near_duplicate_groups(rows, threshold_percent)
    assert rows_of(
        near_duplicate_groups(
            fail_first_task_attempt(documents(spark, rows)),
            JaccardSimilarity(threshold_percent),
        )
    ) == rows_of(
        (
            doc_id,
            len(brute_force.shingles(text)),
            group_by_id.get(doc_id),
            group_by_id.get(doc_id) == doc_id,
        )
        for doc_id, text in rows
    )
    return group_by_id


def test_merged_sketches_equal_sketch_of_union():
    empty, singleton, left, right, union = build_sketches(
        [], [700], range(500), range(300, 700), range(701)
    )
    assert not empty.any() and singleton.all()
    assert (SKETCH.merge(SKETCH.merge(left, right), singleton) == union).all()


@pytest.mark.parametrize(
    ("size", "other_size", "shared"),
    [(10, 10, 9), (900, 1000, 850), (50, 400, 40), (30, 30, 0)],
)
def test_register_collision_rate_and_estimate_error_match_theory(
    size, other_size, shared
):
    starts = range(0, 10**6, 2500)
    jaccard = shared / (size + other_size - shared)
    left = build_sketches(*(range(start, start + size) for start in starts))
    right = build_sketches(
        *(
            range(start + size - shared, start + size - shared + other_size)
            for start in starts
        )
    )
    estimates = SKETCH.similarity(
        left, right, np.full(len(starts), size), np.full(len(starts), other_size)
    )
    assert [(left == right).mean(), estimates.mean()] == pytest.approx(
        [jaccard] * 2, abs=0.01
    )
    assert (
        estimates.std() <= 0.005 + (jaccard * (1 - jaccard) / SKETCH.registers) ** 0.5
    )


@pytest.mark.parametrize("percent", [20, 50, 80, 85, 100])
def test_lsh_false_negative_rate_is_bounded_at_threshold(percent):
    bands, rows_per_band = JaccardSimilarity(percent).banding
    assert (
        bands * rows_per_band <= SKETCH.registers
        and (1 - (percent / 100) ** rows_per_band) ** bands <= 1e-6
    )


def test_edge_case_documents(spark, odd_rows):
    assert_groups_match_brute_force(spark, odd_rows, 80)


def test_groups_pairs_transitively_at_threshold_but_not_below(spark):
    def make_text(prefix, start, num_shingles):
        return " ".join(f"{prefix}{i}" for i in range(start, start + num_shingles + 4))

    chain = [make_text("a", 3 * step, 37) for step in range(30)]
    pairs = [
        make_text(f"b{pair}_", 0, size)
        for pair in range(50)
        for size in (100, 85 - pair % 2)
    ]
    group_by_id = assert_groups_match_brute_force(
        spark, list(enumerate(chain[::-1] + pairs)), 85
    )
    assert len(set(group_by_id.values())) == 1 + 25 + 50


def test_splitting_large_bucket_into_tiles_preserves_matches(
    spark, large_data, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "TILE_TEXTS", 6)
    monkeypatch.setattr(near_duplicates, "COPIES_PER_RUN", 3)
    variants = [
        replace_random_words(random_prose(150, 1), 1 + seed % 4, seed)
        for seed in range(70)
    ]
    texts = [
        *variants,
        random_prose(150, 1),
        *[random_prose(40, 2)] * 50,
        *(random_prose(40, seed) for seed in range(3, 30)),
    ]
    assert_groups_match_brute_force(spark, list(enumerate(texts)), 85)


def test_variants_similar_only_to_original_skip_pairwise_comparison(spark, monkeypatch):
    original = [f"word{i}" for i in range(204)]
    variants = [
        " ".join([*original, *(f"tail{seed}_{i}" for i in range(30))])
        for seed in range(600)
    ]
    real_outsider_tiles = near_duplicates._outsider_tiles
    row_counts = []

    def spy_outsider_tiles(*args):
        row_counts.append(real_outsider_tiles(*args).count())
        return real_outsider_tiles(*args)

    monkeypatch.setattr(near_duplicates, "_outsider_tiles", spy_outsider_tiles)
    groups_df = near_duplicate_groups(
        documents(spark, enumerate([*variants, " ".join(original)])),
        JaccardSimilarity(85),
    )
    assert rows_of(groups_df.where("kept"), "doc_id") == [(0,)] and row_counts == [0]


def test_duplicate_ids_do_not_fan_out_across_buckets(spark, monkeypatch):
    rows = [(0, random_prose(100, seed)) for seed in range(100)]
    rows += [
        (
            doc_id,
            replace_random_words(
                random_prose(100, doc_id % 100), 1 + doc_id % 3, doc_id
            ),
        )
        for doc_id in range(1, 201)
    ]
    real_crowds = near_duplicates._crowds
    member_counts = []
    monkeypatch.setattr(
        near_duplicates,
        "_crowds",
        lambda df: member_counts.append(df.count()) or real_crowds(df),
    )
    assert_groups_match_brute_force(spark, rows, 85)
    assert member_counts[0] < 2 * len(rows)


def test_replication_of_high_fanout_text_is_spread_across_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(near_duplicates, "COPIES_PER_RUN", 10)
    tile_counts = {1: 1, 2: 10, 3: 11, 4: 2_005}
    members_df = spark.createDataFrame(
        list(tile_counts.items()), "text_key bigint, tiles bigint"
    )
    replicas = (
        near_duplicates._replicate_members(members_df, "tiles")
        .select("text_key", "copy", F.spark_partition_id())
        .collect()
    )
    assert rows_of(row[:2] for row in replicas) == [
        (key, copy) for key, count in tile_counts.items() for copy in range(count)
    ]
    assert (
        np.bincount([partition_id for *_, partition_id in replicas]).max()
        < len(replicas) / 4
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(20_000)
    bloom_filter = BlockedBloomFilter.of(spark.range(0, 20_000, 10), "id")
    matched_ids = {row.id for row in bloom_filter.passed(df, "id").collect()}
    assert matched_ids >= set(range(0, 20_000, 10)) and len(matched_ids) < 2_300
    assert bloom_filter.turned_away(df, "id").count() == 20_000 - len(matched_ids)


def test_keeps_one_row_per_group_and_preserves_columns(spark):
    text = random_prose(200, 1)
    docs = documents(
        spark,
        [
            (3, replace_random_words(text, 1, 0)),
            (2, text),
            (2, text),
            (4, None),
            (5, ""),
            (None, text),
        ],
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows_of(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (None, 2, 4, 5)
    ]


def test_corpus_matches_reference_sql(spark, corpus_dir):
    assert_matches_sql(
        queries.minhash_near_dedup(spark, corpus_dir),
        sql.NEAR_DUPLICATE_GROUPS_SQL,
        corpus_dir,
    )
