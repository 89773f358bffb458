"""Helpers for building small test corpora. All words are synthetic."""

from __future__ import annotations

from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CLASHING_COLUMNS = "row text_key spans lines dropped kept label shard score ids length start count _salt".split()

_SYLLABLES = "ka lo mi tu ber an osh ré vu zi ñe dol pra ix".split()


def random_words(count: int, seed: int) -> list[str]:
    rng = Random(seed)
    return [
        "".join(rng.choices(_SYLLABLES, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(count)
    ]


def random_prose(num_words: int, seed: int) -> str:
    """Generate random text with twelve words per sentence and three sentences per line."""
    words = random_words(num_words, seed)
    sentences = [
        " ".join(words[start : start + 12]).capitalize() + "."
        for start in range(0, num_words, 12)
    ]
    return "\n".join(
        " ".join(sentences[start : start + 3]) for start in range(0, len(sentences), 3)
    )


def replace_random_words(text: str, num_replacements: int, seed: int) -> str:
    """Return ``text`` with ``num_replacements`` randomly chosen words replaced."""
    rng, words = Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


EDGE_CASE_DOCUMENTS = [
    (1, None),
    (2, ""),
    (3, " \t\n\r\x0b\x0c "),
    (4, "one"),
    (5, "ONE"),
    (6, "\ufeff\0 场景 \U0001f600\xa0é İ <|endoftext|> it's\r\n\n"),
    (7, random_prose(80, 7)),
    (7, random_prose(80, 7)),
    (8, random_prose(80, 8)),
    (8, random_prose(90, 88)),
    (None, random_prose(80, 7)),
    (None, None),
    (-(2**63), random_prose(60, 9)),
    (2**63 - 1, random_prose(60, 9)),
    (10, random_prose(60_000, 10)),
    (11, "a" * 30_000),
    (12, "ab " * 5_000 + "a" * 60),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a DataFrame from (doc_id, text) rows, with extra columns to expose column name collisions."""
    ids, texts = list(zip(*rows)) or ((), ())
    df = spark.createDataFrame(
        pa.table(
            {"text": pa.array(texts, pa.string()), "doc_id": pa.array(ids, pa.int64())}
        )
    )
    return df.repartition(num_partitions).withColumns(
        dict.fromkeys(CLASHING_COLUMNS, F.lit("extra"))
    )


def fail_first_task_attempt(docs: DataFrame) -> DataFrame:
    """Pass rows through unchanged, failing each task's first attempt after one batch to force a retry."""

    def inject_failure(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    return docs.mapInArrow(inject_failure, docs.schema)
