"""Test approximate aggregates against exact values, and fuzzy matching against injected duplicates."""

from __future__ import annotations

from collections import defaultdict
from datetime import date
from math import ceil, floor
from random import Random

import pytest
from pyspark.sql import functions as F

from quayside.functions.times import timestamp_literal
from quayside.plans import quality as plans
from quayside.quality.identity import identity_groups, probable_persons
from quayside.quality.sketches import (
    estimate_distinct_buyers,
    build_monthly_buyer_sketches,
    order_value_quantiles,
)
from quayside.sample.customers import sample_customers
from quayside.sample.pools import IdPool
from quayside.schema import CUSTOMERS, ORDERS
from tests.builders import NOON, rows_of, staged


def test_buyer_estimates_approximate_exact_counts_on_snapshot(spark, snapshot):
    buyers_by_month = defaultdict(list)
    for day, buyer in rows_of(
        snapshot.staged(ORDERS).select("order_date", "customer_id").dropna()
    ):
        buyers_by_month[day.replace(day=1)].append(buyer)

    estimates = rows_of(plans.approx_distinct_buyers(spark, snapshot.folder))
    buyers_to_date = set()
    assert [row[:2] for row in estimates] == [
        (month, len(buyers)) for month, buyers in buyers_by_month.items()
    ]
    for month, _, *estimated_counts in estimates:
        buyers_to_date |= set(buyers_by_month[month])
        assert estimated_counts == pytest.approx(
            [len(set(buyers_by_month[month])), len(buyers_to_date)], rel=0.02
        )


def test_buyer_sketches_stay_small_and_ignore_duplicates(spark):
    month_expr = "add_months(DATE '2025-01-01', id DIV 200000) AS order_date"
    orders_df = spark.range(600_000).selectExpr(
        "id - id DIV 200000 * 100000 AS customer_id", month_expr
    )
    sketches_df = build_monthly_buyer_sketches(orders_df)
    estimates = rows_of(
        estimate_distinct_buyers(sketches_df), "buyers_to_date", "buyers"
    )
    assert estimates == [
        pytest.approx((total, 200_000), rel=0.02)
        for total in (200_000, 300_000, 400_000)
    ]
    assert sketches_df.agg(F.max(F.length("sketch"))).first()[0] < 300_000

    duplicated_sketches_df = build_monthly_buyer_sketches(
        orders_df.union(orders_df).repartition(3)
    )
    assert (
        rows_of(
            estimate_distinct_buyers(duplicated_sketches_df), "buyers_to_date", "buyers"
        )
        == estimates
    )


def test_quantiles_are_within_rank_error(spark, snapshot):
    amount = F.expr(
        "CAST(pow(pmod(hash(id), 9999), 2) AS decimal(14,2)) AS total_amount"
    )
    synthetic_df = spark.range(50_000).select(
        amount, timestamp_literal(NOON).alias("stg_load_ts")
    )
    orders_df = snapshot.staged(ORDERS).unionByName(
        synthetic_df, allowMissingColumns=True
    )
    totals_by_group = defaultdict(list)
    for total, ts, channel in rows_of(
        orders_df.dropna(subset="total_amount"),
        "total_amount",
        "stg_load_ts",
        "channel",
    ):
        totals_by_group[ts.date().replace(day=1), channel].append(total)

    for month, channel, size, *estimates in rows_of(order_value_quantiles(orders_df)):
        totals = totals_by_group.pop((month, channel))
        assert size == len(totals)
        for quantile, estimate in zip((0.05, 0.5, 0.95, 0.99), estimates):
            assert (
                estimate
                in totals[
                    max(floor((quantile - 0.005) * size) - 1, 0) : ceil(
                        (quantile + 0.005) * size
                    )
                ]
            )
    assert not totals_by_group


def resolve_person_ids(spark, accounts):
    customers = [
        {**account, "customer_id": customer_id}
        for customer_id, account in enumerate(accounts)
    ]
    return dict(
        rows_of(
            probable_persons(staged(spark, CUSTOMERS, customers)),
            "customer_id",
            "person_id",
        )
    )


def test_matches_spelling_variants_but_not_namesakes_relatives_or_placeholders(
    spark, any_data_size
):
    # All names and contact details are synthetic.
    birth_date = date(1980, 5, 6)
    placeholder_date = date(1900, 1, 1)
    accounts = [
        {"first_name": "Zóra", "last_name": "D'Belnu", "phone": "(00) 91234-5678"},
        {
            "first_name": "DBELNU",
            "last_name": 'zora "Zo"',
            "phone": "+55 00912345678",
            "email": "z.b@example.com",
        },
        {"first_name": "Zroa", "last_name": "Dbelnu", "email": " ZB+shop@Example.com"},
        {"first_name": "Quintavo", "last_name": "D'Belnu", "phone": "(00) 91234-5678"},
        {"first_name": "Zóra", "last_name": "D'Belnu"},
        {
            "first_name": "Pelmo",
            "last_name": "Varsu",
            "birth_date": birth_date,
            "city": "Vila Gônev",
        },
        {
            "first_name": "Pelmo",
            "last_name": "Varsu",
            "birth_date": birth_date,
            "city": "vila gonef",
        },
        *[
            {
                "first_name": "Ulmi",
                "birth_date": placeholder_date,
                "city": "Tavpal",
                "phone": "00000000000",
            }
        ]
        * 2,
        *[{"email": "nameless@example.com"}] * 2,
    ]
    assert resolve_person_ids(spark, accounts) == {0: 0, 1: 0, 2: 0, 5: 5, 6: 5}


def test_matching_rejects_partial_contact_matches_and_allows_missing_middle_name(spark):
    # All names and contact details are synthetic.
    older_dob = date(1950, 1, 2)
    younger_dob = date(1999, 3, 4)
    shared_fields = {
        "email": "jl77@example.com",
        "phone": "00 3000-0001",
        "birth_date": older_dob,
        "city": "Tavpal",
    }
    accounts = [
        {
            "first_name": "Maria",
            "last_name": "Silva",
            "email": "maria.silva@example.com",
            "birth_date": older_dob,
        },
        {
            "first_name": "Maria",
            "last_name": "Silva",
            "email": "maria.silva@example.org",
            "birth_date": younger_dob,
        },
        {
            "first_name": "Mario",
            "last_name": "Souza",
            "phone": "11 3222-1234",
            "birth_date": older_dob,
        },
        {
            "first_name": "Maria",
            "last_name": "Souza",
            "phone": "85 3222-1234",
            "birth_date": younger_dob,
        },
        {
            "first_name": "Maria",
            "last_name": "Souza",
            "phone": "11 3222-1234",
            "birth_date": date(1952, 5, 6),
        },
        {"first_name": "Joao Pedro", "last_name": "Lima", **shared_fields},
        {"first_name": "Joao", "last_name": "Lima", **shared_fields},
        {"first_name": "Ana Clara", "last_name": "Reis", "phone": "00 3000-0002"},
        {"first_name": "Ana Luiza", "last_name": "Reis", "phone": "00 3000-0002"},
        {"first_name": "Li", "last_name": "Wu", "phone": "4321"},
        {"first_name": "Lu", "last_name": "Wu", "phone": "43-21"},
    ]
    assert resolve_person_ids(spark, accounts) == {5: 5, 6: 5, 9: 9, 10: 9}


def test_precision_and_recall_with_many_name_collisions(spark):
    # Synthetic people who share 100 distinct names, with email addresses derived from those names.
    rng, owners, accounts = Random(3), [], []
    for owner in range(3000):
        first = f"Mari{rng.choice('aoeuiknlst')}"
        last = f"Silv{rng.choice('aoeuiknlst')}"
        contacts = {
            "email": f"{first}.{last}@mail{owner}.example",
            "phone": f"{11 + owner % 80} 3222-{owner // 80:04}",
        }
        profile = {
            "birth_date": date.fromordinal(710_000 + rng.randrange(25_000)),
            "city": f"Vila {owner**3}",
        }
        accounts.append(
            {"first_name": f"{first} Bel", "last_name": last, **contacts, **profile}
        )
        owners.append(owner)
        if owner % 10 == 0:
            shared = rng.choice(
                [
                    {"email": contacts["email"].upper()},
                    {"phone": f"+55 {contacts['phone']}"},
                    profile,
                ]
            )
            accounts.append(
                {
                    "first_name": rng.choice([first, f"{first}h Bel"]),
                    "last_name": last,
                    **shared,
                }
            )
            owners.append(owner)

    is_correct = [
        owners[a] == owners[b]
        for a, b in resolve_person_ids(spark, accounts).items()
        if a != b
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct) and sum(is_correct) >= 0.99 * 300


def test_most_accounts_in_small_identity_groups_are_matched(snapshot):
    customers_df = snapshot.staged(CUSTOMERS)
    linked_ids = set(
        rows_of(
            identity_groups(customers_df).where("group_size BETWEEN 2 AND 4"),
            "customer_id",
        )
    )
    assert (
        len(linked_ids & set(rows_of(probable_persons(customers_df), "customer_id")))
        >= 0.9 * len(linked_ids)
        > 0
    )


def test_injected_duplicate_accounts_are_detected(spark):
    accounts = [
        row.asDict()
        for row in sample_customers(
            spark, 3000, IdPool("region_id", 1), 7, NOON.date()
        ).collect()
    ]
    rng, injected = Random(7), {}
    for original_id in rng.sample(range(len(accounts)), 300):
        shared_cols = rng.choice([["phone"], ["email"], ["birth_date", "city"]])
        name = accounts[original_id]["last_name"]
        typo_index = rng.randrange(6)
        typo = (
            name[:typo_index]
            + rng.choice(["", "x", name[typo_index] * 2])
            + name[typo_index + 1 :]
        )
        injected[len(accounts)] = original_id
        accounts.append(
            {
                "last_name": typo,
                **{
                    key: accounts[original_id][key]
                    for key in ["first_name", *shared_cols]
                },
            }
        )

    detected = {
        account: person
        for account, person in resolve_person_ids(spark, accounts).items()
        if account != person
    }
    assert detected.items() <= injected.items()
    assert len(detected) >= 0.98 * len(injected)
