"""Test the generic operators against brute-force results, with a hot key in a third of the rows."""

from __future__ import annotations

from collections import Counter
from datetime import timedelta
from itertools import combinations
from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators.components import group_by_shared_keys
from quayside.operators.cooccurrence import frequent_pairs
from quayside.operators.joins import as_of_join, lookup_join, filter_duplicate_keys
from quayside.operators.sequences import SkewSafeWindow, assign_ids
from quayside.operators.skew import salt_for_join
from quayside.operators.versions import get_latest_records
from quayside.schema import CUSTOMERS, ORDERS, day, whole
from quayside.session import overriding
from quayside.storage.scratch import pin
from tests.builders import NOON, make_df, physical_plan, rows_of, staged


def make_skewed_df(spark, num_rows=3000):
    """Build a DataFrame whose ``key`` is 1 in a third of the rows and null in a sixth."""
    key_expr = "CASE WHEN id % 3 = 0 THEN 1 WHEN id % 6 != 1 THEN pmod(xxhash64(id), 400) END AS key"
    return spark.range(num_rows).selectExpr(
        "id", key_expr, "nullif(id % 5, 0) AS value"
    )


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_lookup_join_matches_plain_join(spark, any_data_size, how):
    df = make_skewed_df(spark)
    lookup_df = spark.range(600).selectExpr("nullif(id DIV 2, 5) AS key", "id AS found")
    assert rows_of(lookup_join(df, lookup_df, "key", how)) == rows_of(
        df.join(lookup_df, "key", how)
    )


def test_lookup_is_broadcast_only_within_threshold(spark):
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "16k"}):
        for num_rows, is_broadcast in ((100, True), (100_000, False)):
            joined_df = lookup_join(
                make_skewed_df(spark), spark.range(num_rows).toDF("key"), "key"
            )
            assert ("Broadcast" in physical_plan(joined_df)) == is_broadcast


def test_salting_reduces_skew_and_replicates_few_lookup_rows(spark):
    num_rows = 1_000_000
    lookup_df = spark.range(400).toDF("key")
    with overriding(spark, {"spark.sql.autoBroadcastJoinThreshold": "1m"}):
        salted_df, replicated_df, join_keys = salt_for_join(
            make_skewed_df(spark, num_rows), lookup_df, ["key"]
        )
    assert (
        salted_df.groupBy(join_keys).count().agg(F.max("count")).first()[0]
        < num_rows / 25
    )
    assert 400 < replicated_df.count() < 420


def test_uniformly_distributed_keys_are_not_salted(spark, large_data):
    df = spark.range(1000).toDF("key")
    assert salt_for_join(df, df, ["key"])[2] == ["key"]


def test_filter_duplicate_keys_returns_rows_sharing_a_non_null_key(
    spark, any_data_size
):
    df = make_df(
        spark, [whole("key")], [(key,) for key in (1, 1, 1, 2, 3, 3, None, None)]
    )
    assert rows_of(filter_duplicate_keys(df, ["key"])) == [(1,)] * 3 + [(3,)] * 2


@pytest.mark.parametrize("or_first", [False, True])
def test_as_of_join_returns_version_effective_on_date(spark, any_data_size, or_first):
    rng = Random(2)
    keys = [1] * 8 + [None, *range(2, 17)]
    versions = sorted(
        (NOON + timedelta(hours=rng.randrange(0, 240, 12)), n) for n in range(40)
    )
    versions = [
        {"customer_id": rng.choice(keys), "region_id": n, "stg_load_ts": load_ts}
        for load_ts, n in versions
    ]
    days = [None, *(NOON.date() + timedelta(offset) for offset in range(-1, 12))]
    left_rows = [(row_id, rng.choice(keys), rng.choice(days)) for row_id in range(400)]

    def get_expected_region(key, as_of_date):
        key_versions = [
            row for row in versions if key is not None and row["customer_id"] == key
        ]
        prior_versions = [
            row
            for row in key_versions
            if as_of_date and row["stg_load_ts"].date() <= as_of_date
        ]
        return next(
            (
                row["region_id"]
                for row in prior_versions[-1:] + (key_versions if or_first else [])
            ),
            None,
        )

    df = make_df(spark, [whole("id"), whole("customer_id"), day("day")], left_rows)
    joined_df = as_of_join(
        df,
        staged(spark, CUSTOMERS, versions),
        "customer_id",
        "day",
        ["region_id"],
        or_first,
    )
    assert rows_of(joined_df) == [
        (*row, get_expected_region(*row[1:])) for row in left_rows
    ]


def test_latest_record_follows_load_order_without_merging_versions(spark):
    versions = [
        {
            "order_id": 1,
            "status": "earlier",
            "stg_file_name": "z",
            "stg_load_ts": NOON - timedelta(microseconds=1),
        },
        {"order_id": 1, "channel": "last", "stg_file_name": "\U0001f600"},
        {"order_id": 1, "status": "lesser code point", "stg_file_name": "\uff5e"},
        {"order_id": None},
    ]
    assert rows_of(
        get_latest_records(
            staged(spark, ORDERS, versions), "order_id", ["status", "channel"]
        )
    ) == [(1, None, "last")]


def test_assigned_ids_are_consecutive_in_sort_order(spark, any_data_size):
    numbered_df = assign_ids(
        make_skewed_df(spark).repartition(5), "number", ["key", "id"], start=2**40
    )
    assert [row[2] for row in rows_of(numbered_df, "key", "id", "number")] == list(
        range(2**40, 2**40 + 3000)
    )


def test_skew_safe_window_matches_plain_window(spark, any_data_size):
    df = make_skewed_df(spark)
    window = Window.partitionBy("key").orderBy("id")
    condition = F.expr("id NOT BETWEEN 100 AND 2500")
    actual = (
        SkewSafeWindow.of(df, ["key"], ["id"])
        .with_previous("previous", F.col("value"))
        .where(condition)
        .with_next("next", F.col("value"))
        .with_running_total("total", F.col("id"))
    )
    expected_df = (
        df.withColumn("previous", F.lag("value").over(window))
        .where(condition)
        .withColumns(
            {"next": F.lead("value").over(window), "total": F.sum("id").over(window)}
        )
    )
    assert rows_of(actual.rows) == rows_of(expected_df)


def test_skew_safe_window_splits_hot_key_across_tasks(spark, large_data):
    running_count = SkewSafeWindow.of(
        make_skewed_df(spark), ["key"], ["id"]
    ).with_running_total("total", F.lit(1))
    assert "_slice" in physical_plan(running_count.rows)


def test_connected_components_follow_chains_of_any_length(spark, any_data_size):
    nodes = Random(3).sample(range(-500, 500), 240)
    chain = nodes[:150]
    star = nodes[150:230]
    pair = nodes[230:232]
    node_keys = [
        (node, key) for index, node in enumerate(chain) for key in (index, index + 1)
    ]
    node_keys += [(node, -1) for node in star] + [(node, -2) for node in pair * 2]
    node_keys += [(node, 2000 + node) for node in nodes[232:] * 2]

    groups_df = group_by_shared_keys(
        make_df(spark, [whole("node"), whole("key")], node_keys)
    )
    assert rows_of(groups_df) == sorted(
        (node, min(group), len(group))
        for group in (chain, star, pair)
        for node in group
    )


@pytest.mark.parametrize("min_baskets", [1, 3])
def test_frequent_pairs_are_exact_for_all_basket_sizes(
    spark, any_data_size, min_baskets
):
    rng = Random(4)
    baskets = [
        sorted(rng.sample(range(40), size))
        for size in [40, 30, 30, 17, 9, 5, *[1, 2, 3, 4] * 15]
    ]
    pair_counts = Counter(pair for items in baskets for pair in combinations(items, 2))

    basket_items = [
        (basket, item) for basket, items in enumerate(baskets) for item in items
    ]
    pairs_df = frequent_pairs(
        pin(make_df(spark, [whole("basket"), whole("item")], basket_items)), min_baskets
    )
    assert rows_of(pairs_df) == sorted(
        (*pair, count) for pair, count in pair_counts.items() if count >= min_baskets
    )


def test_large_basket_is_counted_without_pair_explosion(spark):
    large_df = spark.range(300_000).selectExpr("0L AS basket", "id AS item")
    small_df = make_df(
        spark,
        [whole("basket"), whole("item")],
        [(basket, item) for basket in (1, 2) for item in (7, 8)],
    )
    assert rows_of(frequent_pairs(pin(large_df.union(small_df)), 3)) == [(7, 8, 3)]
