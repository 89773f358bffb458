"""Detect license texts and notices in documents using Spark SQL functions only.

A license is a small part of a document, so whole-document similarity is too low to detect it. Instead,
documents are split into overlapping windows of shingles, and templates into chunks short enough that any
copy of a chunk fits within one window. MinHash LSH matches windows to chunks to retrieve candidate
templates, which are then verified by exact containment. Only the matches are shuffled, not the documents.
"""

from __future__ import annotations

import math
import random
from collections.abc import Sequence
from dataclasses import asdict

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.llm.compliance.license_templates import TEMPLATES, LicenseTemplate
from quayside.llm.documents import select_texts
from quayside.llm.expressions import let, create_literal_table

SHINGLE_WORDS = 3

# Measured in shingles.
WINDOW, STRIDE = 8, 4
CHUNK_SHINGLES = WINDOW - STRIDE + 1

# Hash budget per template. Each template uses the most rows per band that fit, to minimize false positives.
_HASHES_PER_TEMPLATE = 32
_MAX_ROWS_PER_BAND = 3

# The templates are broadcast, so their total size is capped.
MAX_TEMPLATE_CHARS = 2_000_000

_TEMPLATE_SCHEMA = "template int, license string, family string, form string, shingles array<bigint>, n_rows int, n_bands int"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    percent: int = 80,
    max_miss_rate: float = 1e-4,
) -> DataFrame:
    """Match each document to the templates for which it contains at least ``percent`` of the distinct shingles.

    Returns one row per match with ``doc_id``, ``license``, ``form``, ``n_shared`` (shared shingle count),
    ``containment`` (shared fraction) and ``is_best``, which flags the closest match within a license family.
    Words are lowercased alphanumeric runs, so line breaks and comment markers are ignored. A copy with
    word substitutions up to the threshold is missed with probability at most ``max_miss_rate``.

    Null, empty and unlicensed texts produce no rows. Rows with the same id, or a null id, are reported as
    one document. Other columns are ignored.
    """
    if (
        not 60 <= percent <= 100
        or sum(len(template.text) for template in templates) > MAX_TEMPLATE_CHARS
    ):
        raise ValueError(
            f"percent must be from 60 to 100, and the templates within {MAX_TEMPLATE_CHARS} characters"
        )
    spark = docs.sparkSession
    template_texts_df = create_literal_table(
        spark, [asdict(template) for template in templates], "text: string"
    )
    template_shingles = [
        row.shingles
        for row in template_texts_df.selectExpr(
            f"{_shingles_sql()} AS shingles"
        ).collect()
    ]
    if not template_shingles or not all(template_shingles):
        raise ValueError(
            f"there must be templates, each of at least {SHINGLE_WORDS} words"
        )

    lsh_params = [
        choose_lsh_params(len(shingles), percent, max_miss_rate)
        for shingles in template_shingles
    ]
    template_records = [
        {
            **asdict(template),
            "template": template_id,
            "shingles": shingles,
            "n_rows": num_rows,
            "n_bands": num_bands,
        }
        for template_id, (template, shingles, (num_rows, num_bands)) in enumerate(
            zip(templates, template_shingles, lsh_params)
        )
    ]
    templates_df = create_literal_table(spark, template_records, _TEMPLATE_SCHEMA)
    max_bands_by_rows = dict(sorted(lsh_params))
    last_start_sql = f"greatest(size(shingles) - {CHUNK_SHINGLES}, 0)"
    chunks_df = templates_df.selectExpr(
        "*",
        f"explode(array_append(sequence(0, {last_start_sql}, {CHUNK_SHINGLES}), {last_start_sql})) AS first",
    )
    index_df = _compute_band_keys(chunks_df, CHUNK_SHINGLES, max_bands_by_rows).where(
        "size(seeds) = n_rows AND band < n_bands"
    )

    # A document that shares no shingle with any template cannot collide with one, so skip hashing its windows.
    vocabulary_sql = ", ".join(
        f"{shingle}L"
        for shingle in sorted(
            {shingle for shingles in template_shingles for shingle in shingles}
        )
    )
    windows_df = (
        select_texts(docs)
        .selectExpr("doc_id", f"{_shingles_sql()} AS shingles")
        .selectExpr(
            "*",
            f"array_distinct(filter(shingles, shingle -> shingle IN ({vocabulary_sql}))) AS held",
        )
        .selectExpr(
            "*",
            f"explode(if(size(held) > 0, sequence(0, size(shingles) - 1, {STRIDE}), array())) AS first",
        )
    )
    candidates_df = _compute_band_keys(windows_df, WINDOW, max_bands_by_rows).join(
        F.broadcast(index_df.select("key", "template")), "key"
    )
    shingle_sets_df = templates_df.selectExpr(
        "template", "license", "family", "form", "array_distinct(shingles) AS wanted"
    )
    matches_df = (
        candidates_df.join(F.broadcast(shingle_sets_df), "template")
        .selectExpr("*", "size(array_intersect(held, wanted)) AS n_shared")
        .where(f"100 * n_shared >= {percent} * size(wanted)")
        .groupBy("doc_id", "template", "license", "family", "form")
        .agg(
            F.max("n_shared").alias("n_shared"),
            F.expr("max(n_shared / size(wanted)) AS containment"),
        )
    )
    rank_window = Window.partitionBy("doc_id", "family").orderBy(
        F.desc("containment"), F.desc("n_shared")
    )
    is_best = (F.rank().over(rank_window) == 1).alias("is_best")
    return matches_df.select(
        "doc_id", "license", "form", "n_shared", "containment", is_best
    )


def choose_lsh_params(
    num_shingles: int, percent: int, max_miss_rate: float
) -> tuple[int, int]:
    """Return the rows per band and number of bands that keep a template's miss rate within ``max_miss_rate``.

    In the worst case, a copy's missing shingles are spread evenly across the template's chunks. Each band
    of a chunk then collides with its window with probability ``similarity ** num_rows``. Every third chunk
    falls in a separate window, so those chunks are independent trials.
    """
    num_chunks = max(1, num_shingles // CHUNK_SHINGLES)
    chunk_size = min(num_shingles, CHUNK_SHINGLES)
    shared_per_chunk = chunk_size - num_shingles * (100 - percent) // 100 / num_chunks
    similarity = shared_per_chunk / (WINDOW + chunk_size - shared_per_chunk)
    num_trials = max(1, num_chunks // 3)
    for num_rows in range(_MAX_ROWS_PER_BAND, 0, -1):
        num_bands = math.ceil(
            math.log(max_miss_rate) / math.log(1 - similarity**num_rows) / num_trials
        )
        if num_rows * num_bands <= _HASHES_PER_TEMPLATE:
            break
    return num_rows, num_bands


def _shingles_sql() -> str:
    hash_args_sql = ", ".join(
        f"words[place + {offset}]" for offset in range(SHINGLE_WORDS)
    )
    start_words_sql = f"slice(words, 1, greatest(size(words) - {SHINGLE_WORDS - 1}, 0))"
    words_sql = r"regexp_extract_all(lower(text), '[\\p{L}\\p{N}]+', 0)"
    return let(
        f"transform({start_words_sql}, (word, place) -> xxhash64({hash_args_sql}))",
        words=words_sql,
    )


def _compute_band_keys(
    df: DataFrame, num_shingles: int, max_bands_by_rows: dict[int, int]
) -> DataFrame:
    """Return one row per LSH band, with a ``key`` computed from the ``num_shingles`` shingles starting at ``first``.

    Shingles are laid out as columns and bands as rows, which keeps the hashing in a single codegen loop.
    """
    rng = random.Random(0)
    bands_sql = ", ".join(
        f"struct({band} AS band, array({', '.join(f'{rng.getrandbits(63)}L' for _ in range(num_rows))}) AS seeds)"
        for num_rows, num_bands in max_bands_by_rows.items()
        for band in range(num_bands)
    )
    shingle_exprs = {
        f"member_{offset}": f"shingles[least(first + {offset}, size(shingles) - 1)]"
        for offset in range(num_shingles)
    }
    minhashes_sql = ", ".join(
        f"if(size(seeds) > {row}, least({', '.join(f'xxhash64({name} ^ seeds[{row}])' for name in shingle_exprs)}), NULL)"
        for row in range(max(max_bands_by_rows))
    )
    return (
        df.selectExpr(
            "*", *(f"{expr} AS {name}" for name, expr in shingle_exprs.items())
        )
        .selectExpr("*", f"inline(array({bands_sql}))")
        .selectExpr("*", f"xxhash64({minhashes_sql}) AS key")
    )
