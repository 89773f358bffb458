"""Sample customers with names built from random syllables and fake contact details."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside import rules
from quayside.functions.draws import RowRandomGenerator
from quayside.sample.pools import IdPool
from quayside.schema import CUSTOMERS

_SYLLABLES = [consonant + vowel for consonant in "bcdfglmnprstvz" for vowel in "aeiou"]
_CITY_PREFIXES = ("", "Vila ", "Porto ", "São ", "Nova ")

# Domains reserved for examples.
_DOMAINS = ("example.com", "example.net", "example.org")

# Brazilian state codes.
_STATES = "AC AL AM AP BA CE DF ES GO MA MG MS MT PA PB PE PI PR RJ RN RO RR RS SC SE SP TO".split()


def sample_customers(
    spark: SparkSession, count: int, region_pool: IdPool, seed: int, as_of: date
) -> DataFrame:
    """Generate adult customers with ids from 1 to ``count``, registered 1 to 36 months before ``as_of``."""
    rng = RowRandomGenerator(seed, "customer_id")
    as_of_date = F.lit(as_of)
    min_age, max_age = rules.CUSTOMER_AGE_YEARS_RANGE
    min_birth_date = F.add_months(as_of_date, -12 * (max_age + 1)) + 1
    customers = region_pool.drawn_for(
        spark.range(1, count + 1).toDF("customer_id"), rng
    ).withColumns(
        {
            "first_name": _random_word(rng, "first_name", 2),
            "last_name": _random_word(rng, "last_name", 3),
            "phone": F.concat(F.lit("(00) "), rng.whole("phone", 10**8, 10**9 - 1)),
            "birth_date": rng.day(
                "birth_date", min_birth_date, F.add_months(as_of_date, -12 * min_age)
            ),
            "gender": rng.choice("gender", rules.GENDERS),
            "city": F.concat(
                rng.choice("city_kind", _CITY_PREFIXES), _random_word(rng, "city", 3)
            ),
            "state": rng.choice("state", _STATES),
            "registration_date": rng.day(
                "registration",
                F.add_months(as_of_date, -36),
                F.add_months(as_of_date, -1),
            ),
            "customer_segment": rng.choice("customer_segment", rules.SEGMENTS),
        }
    )
    email_prefix = F.expr("lower(first_name || '.' || last_name) || customer_id || '@'")
    return customers.withColumn(
        "email", F.concat(email_prefix, rng.choice("domain", _DOMAINS))
    ).select(CUSTOMERS.columns)


def _random_word(rng: RowRandomGenerator, name: str, syllable_count: int) -> Column:
    return F.initcap(
        F.concat(
            *(rng.choice(f"{name}/{i}", _SYLLABLES) for i in range(syllable_count))
        )
    )
