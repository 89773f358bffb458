"""Checks for file deliveries that would load without errors but produce incorrect data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.file_names import extract_folder
from quayside.functions.text import ascii_lower
from quayside.loading.pending import filter_entity_files
from quayside.operators.joins import lookup_join, semi_join, filter_duplicate_keys
from quayside.schema import ENTITIES
from quayside.sources.archive import archived_records
from quayside.sources.csv_format import is_non_blank, strip_carriage_return
from quayside.storage.scratch import pin

# Captures the optional export id and the part number, e.g. in orders.csv.0002.gz or orders.csv.3fa91c07-00002.
_PART_SUFFIX_PATTERN = r"\.csv\.(?:([0-9a-f]+)-)?0*([1-9][0-9]*)(?:\.gz)?\z"


def check_completeness(files: DataFrame) -> DataFrame:
    """Report delivery completeness for all seven tables in each folder that has a file for any of them.

    ``verdict`` is ``absent`` (no file), ``has_gaps`` or ``present``. Parts are numbered from 1 within each
    export, and ``missing_parts`` counts the numbers below an export's highest part that have no file.
    The count is null if it, or any part number, exceeds 38 digits.
    """
    part_number = F.nullif(
        F.regexp_extract("file_name", _PART_SUFFIX_PATTERN, 2), F.lit("")
    )
    max_part_number = F.max(part_number.try_cast("decimal(38,0)"))
    export_stats = (
        filter_entity_files(files)
        .groupBy(
            extract_folder("file_name").alias("folder"),
            "table_name",
            F.regexp_extract("file_name", _PART_SUFFIX_PATTERN, 1),
        )
        .agg(
            F.count("*").alias("files"),
            max_part_number.alias("last_part"),
            F.coalesce(
                F.try_subtract(max_part_number, F.count_distinct(part_number)), F.lit(0)
            ).alias("missing"),
            F.max(F.length(part_number)).alias("digits"),
        )
    )
    table_filter = "FILTER (WHERE table_name = expected)"
    missing_parts_expr = f"if(max(digits) {table_filter} > 38, NULL, try_sum(if(table_name = expected, missing, 0)))"
    verdict_expr = "CASE WHEN files = 0 THEN 'absent' WHEN missing_parts = 0 THEN 'present' ELSE 'has_gaps' END"
    return (
        export_stats.withColumn(
            "expected", F.explode(F.lit([entity.table for entity in ENTITIES]))
        )
        .groupBy("folder", "expected")
        .agg(
            F.expr(f"coalesce(sum(files) {table_filter}, 0) AS files"),
            F.expr(f"max(last_part) {table_filter} AS last_part"),
            F.expr(f"{missing_parts_expr} AS missing_parts"),
        )
        .withColumnRenamed("expected", "table_name")
        .withColumn("verdict", F.expr(verdict_expr))
    )


def header_drift(lines: DataFrame) -> DataFrame:
    """Compare each file's header with its table's schema. Loads map columns by position and ignore the header.

    ``verdict`` is ``ok``, ``extra_columns``, ``missing_columns``, ``reordered`` or ``unrecognized``.
    The comparison ignores quotes, spaces, byte-order marks and case.
    """
    headers = filter_entity_files(
        semi_join(
            lines, lines.groupBy("file_name").agg(F.min("line_no").alias("line_no"))
        )
    )
    normalized_header = ascii_lower(
        F.translate("line_text", '" \r\N{ZERO WIDTH NO-BREAK SPACE}', "")
    )
    expected_header_cases = " ".join(
        f"WHEN '{entity.table}' THEN '{','.join(entity.columns)}'"
        for entity in ENTITIES
    )
    column_matches_expr = "zip_with(found, expected, (one, other) -> one <=> other)"
    verdict_expr = """CASE
        WHEN first_mismatch IS NULL THEN 'ok'
        WHEN first_mismatch > size(expected) THEN 'extra_columns'
        WHEN first_mismatch > size(found) THEN 'missing_columns'
        WHEN sort_array(found) = sort_array(expected) THEN 'reordered'
        ELSE 'unrecognized'
    END"""
    return (
        headers.withColumn("found", F.split(normalized_header, ","))
        .withColumn(
            "expected",
            F.expr(f"split(CASE table_name {expected_header_cases} END, ',')"),
        )
        .withColumn(
            "first_mismatch",
            F.expr(f"int(nullif(array_position({column_matches_expr}, false), 0))"),
        )
        .selectExpr(
            "file_name",
            "table_name",
            "size(found) AS header_fields",
            "first_mismatch",
            f"{verdict_expr} AS verdict",
        )
    )


def find_duplicate_files(lines: DataFrame) -> DataFrame:
    """Map each file with records to the earliest file for the same table with identical records in the same order.

    Files are first compared by an order-independent checksum, which avoids shuffling the lines.
    Only the remaining candidates have their records numbered to compute an order-sensitive 128-bit digest.
    """
    match_keys = ["checksum", "records", "table_name"]
    files = pin(_unordered_checksums(lines))
    candidate_files = filter_duplicate_keys(files, match_keys).select("file_name")

    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({salt}, record_number, line_text))" for salt in (1, 2)
    )
    digests = (
        archived_records(semi_join(lines.drop("modified_at"), candidate_files))
        .groupBy("file_name")
        .agg(F.expr(f"array({hash_exprs}) AS digest"))
    )
    files = pin(
        files.join(digests, "file_name", "left").withColumn(
            "digest", F.expr("nvl(digest, array())")
        )
    )
    original_files = files.groupBy(*match_keys, "digest").agg(
        F.min_by("file_name", F.struct("modified_at", "file_name")).alias(
            "original_file"
        )
    )
    return lookup_join(files, original_files, [*match_keys, "digest"]).selectExpr(
        "file_name",
        "table_name",
        "records",
        "original_file",
        "original_file != file_name AS is_copy",
    )


def _unordered_checksums(lines: DataFrame) -> DataFrame:
    hashed_lines = lines.withColumn(
        "line_text", strip_carriage_return("line_text")
    ).withColumn("hash", F.when(is_non_blank("line_text"), F.xxhash64("line_text")))
    header_hash_expr = "min_by(hash, line_no)"
    file_checksums = hashed_lines.groupBy("file_name").agg(
        F.max("modified_at").alias("modified_at"),
        F.expr(f"count(hash) - int({header_hash_expr} IS NOT NULL) AS records"),
        F.expr(f"bit_xor(hash) ^ coalesce({header_hash_expr}, 0) AS checksum"),
    )
    return filter_entity_files(file_checksums.where("records > 0"))
