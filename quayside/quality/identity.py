"""Identity resolution for customer accounts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.text import (
    ascii_lower,
    extract_digits,
    fuzzy_match_keys,
    normalize_text,
)
from quayside.operators.components import group_by_shared_keys
from quayside.operators.joins import lookup_join, semi_join, filter_duplicate_keys
from quayside.operators.versions import get_latest_records
from quayside.storage.scratch import pin

# Each rule is an (exact match, fuzzy match) pair of SQL expressions. Partial contact details (a phone
# without its area code or an email without its domain) only count in combination with a birth date.
MATCH_RULES = {
    "same_phone": ("phone", "name"),
    "same_email": ("mailbox || '@' || domain", "name"),
    "same_birth_date_and_local_phone": ("birth_date || right(phone, 8)", "name"),
    "same_birth_date_and_mailbox": ("birth_date || chosen_mailbox", "name"),
    "same_birth_date_and_city": ("birth_date || city", "name"),
    "same_birth_date_and_name": ("birth_date || name", "city"),
}

# Optional prefixes before the area code: leading zeros and the shop's country code.
_DIALLING_PREFIX_PATTERN = "^0*(?:55(?=[0-9]{10}))?0*"

# Dates up to and including this one are placeholders that forms use for an unknown birth date.
_LAST_PLACEHOLDER_BIRTH_DATE = "1900-01-01"


def identity_groups(customers: DataFrame) -> DataFrame:
    """Group accounts linked directly or transitively by an email address or phone number."""
    accounts = pin(get_latest_records(customers, "customer_id", ["email", "phone"]))
    email = F.when(F.col("email").contains("@"), ascii_lower(F.trim("email")))
    # Email keys contain an @ and phone keys contain only digits, so they cannot collide.
    contact_key = F.explode(F.array(email, extract_digits("phone")))
    contact_keys = accounts.select(
        F.col("customer_id").alias("node"), contact_key.alias("key")
    )
    groups = group_by_shared_keys(contact_keys.where("key != ''")).withColumnRenamed(
        "node", "customer_id"
    )
    return accounts.join(groups, "customer_id", "left").selectExpr(
        "customer_id",
        "coalesce(group_id, customer_id) AS group_id",
        "coalesce(group_size, 1) AS group_size",
    )


def probable_persons(customers: DataFrame) -> DataFrame:
    """Use fuzzy matching to find accounts that probably belong to the same person as another account.

    ``person_id`` is the person's lowest customer id, and ``accounts`` is their account count.
    ``matched_by`` lists the ``MATCH_RULES`` that link the account, and ``name_similarity`` (0 to 1)
    compares its name with that of the lowest-id account. Accounts are never linked by name alone, or
    by contact details shared by people with different names. Names may differ by a typo or a missing
    middle name unless the birth dates also differ, as for Mario and Maria in the same household.
    """
    accounts = pin(_normalize_accounts(customers))
    blocking_keys = pin(
        _filter_shared_blocking_keys(pin(_build_blocking_keys(accounts)))
    )
    matched_rules = blocking_keys.groupBy("node").agg(
        F.array_join(F.sort_array(F.collect_set("rule")), ",").alias("matched_by")
    )
    names = accounts.select("node", "name")
    members = (
        group_by_shared_keys(blocking_keys.select("node", "key"))
        .join(matched_rules, "node")
        .join(names, "node")
    )
    similarity_sql = (
        "1 - levenshtein(name, first_name) / greatest(length(name), length(first_name))"
    )
    return lookup_join(
        members, names.toDF("group_id", "first_name"), "group_id", "inner"
    ).selectExpr(
        "node AS customer_id",
        "group_id AS person_id",
        "group_size AS accounts",
        "matched_by",
        f"round({similarity_sql}, 4) AS name_similarity",
    )


def _normalize_accounts(customers: DataFrame) -> DataFrame:
    """Normalize accents, case, punctuation and name order in each account's latest record.

    Placeholder values become null. ``chosen_mailbox`` is null if the email's local part is just the
    customer's name, since different people with that name could share it.
    """
    columns = ["first_name", "last_name", "email", "phone", "birth_date", "city"]
    full_name = F.concat_ws(" ", "first_name", "last_name")
    normalized = get_latest_records(customers, "customer_id", columns).select(
        F.col("customer_id").alias("node"),
        normalize_text(F.regexp_replace(full_name, r'"[^"]*"|\([^)]*\)', " ")).alias(
            "words"
        ),
        F.array_join(normalize_text("city"), "").alias("city"),
        F.array_join(
            normalize_text(F.regexp_extract("email", r"^([^@+]*)[^@]*@", 1)), ""
        ).alias("mailbox"),
        F.lower(F.trim(F.substring_index("email", "@", -1))).alias("domain"),
        F.regexp_replace(extract_digits("phone"), _DIALLING_PREFIX_PATTERN, "").alias(
            "phone"
        ),
        "birth_date",
    )
    name_without_middle = (
        "array_join(sort_array(filter(words, (word, place) -> place != middle)), ' ')"
    )
    middle_indexes = "if(size(words) > 2, sequence(1, size(words) - 2), array())"
    mailbox_without_name = (
        "aggregate(words, mailbox, (rest, word) -> replace(rest, word))"
    )
    return normalized.where("size(words) > 0").selectExpr(
        "node",
        "array_join(sort_array(words), ' ') AS name",
        f"transform({middle_indexes}, middle -> {name_without_middle}) AS shorter_names",
        "nullif(city, '') AS city",
        "nullif(mailbox, '') AS mailbox",
        f"if(length({mailbox_without_name}) > 1, mailbox, NULL) AS chosen_mailbox",
        "domain",
        "if(replace(phone, left(phone, 1)) != '', phone, NULL) AS phone",
        f"if(birth_date > '{_LAST_PLACEHOLDER_BIRTH_DATE}', string(birth_date), NULL) AS birth_date",
    )


def _build_blocking_keys(accounts: DataFrame) -> DataFrame:
    """Build blocking keys so that accounts matching under a rule share a key.

    Spelling variants are generated only for the few accounts that share a rule's exact value, and only
    once per set of identical candidates. ``invite`` is false for a key that omits the account's birth
    date or middle name, so that key only links when another account actually lacks that value.
    """
    rule_structs = ", ".join(
        f"struct('{rule}' AS rule, '{rule_index}:' || {exact} AS exact, {fuzzy} AS near,"
        f" {'shorter_names' if fuzzy == 'name' else 'array()'} AS shorter)"
        for rule_index, (rule, (exact, fuzzy)) in enumerate(MATCH_RULES.items())
    )
    rule_values = accounts.selectExpr(
        "node", "birth_date", f"inline(array({rule_structs}))"
    ).dropna(subset=["exact", "near"])
    candidates = pin(filter_duplicate_keys(rule_values, ["exact"]))
    deduplicated = candidates.groupBy(
        "rule", "exact", "near", "shorter", "birth_date"
    ).agg(F.min("node").alias("node"))
    fuzzy_keys = (
        deduplicated.withColumn(
            "spelling", F.explode(F.concat(fuzzy_match_keys("near"), "shorter"))
        )
        .selectExpr("*", "explode(array_compact(array(birth_date, ''))) AS born")
        .selectExpr(
            "node",
            "rule",
            "exact || '~' || spelling || '~' || born AS key",
            "born = coalesce(birth_date, '') AND NOT array_contains(shorter, spelling) AS invite",
        )
    )
    return fuzzy_keys.union(
        candidates.selectExpr("node", "rule", "exact || '=' || near AS key", "true")
    )


def _filter_shared_blocking_keys(blocking_keys: DataFrame) -> DataFrame:
    """Keep rows whose key is shared by multiple accounts, at least one of which has ``invite`` set."""
    key_flags = blocking_keys.groupBy("key").agg(
        F.expr("min(node) < max(node) AND bool_or(invite) AS links")
    )
    return semi_join(blocking_keys, key_flags.where("links").select("key"))
