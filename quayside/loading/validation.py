"""Validate landed files against their declared schemas and decide which can be loaded."""

from __future__ import annotations

import logging
from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from enum import Enum

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from quayside.functions.file_names import extract_folder, resolve_table_name
from quayside.functions.times import to_epoch_micros
from quayside.loading.records import faults, slots_to_columns_sql, with_slot_columns
from quayside.schema import ENTITIES, Entity
from quayside.sources.landing import (
    LandingArea,
    FileScan,
    find_corrupt_gzip_files,
    file_fingerprint,
    with_record_offsets,
)
from quayside.storage.scratch import pin, materialize_union

logger = logging.getLogger(__name__)

# Error reason for a file that cannot be decompressed.
COMPRESSION = "compression"

# Parquet v2 delta-encodes the line counters, so they take almost no space.
_DELTA_ENCODING_OPTIONS = {"parquet.writer.version": "v2"}

_SPLIT_KEY_COLUMNS = ["_file", "_mark", "_split"]


class OnError(Enum):
    """Error handling policy for invalid records. An error never affects files in other folders."""

    ABORT_RUN = "abort_run"
    """Fail all of the table's files in that folder, and skip the folder's remaining tables."""
    ABORT_LOAD = "abort_load"
    """Fail all of the table's files in that folder."""
    SKIP_FILE = "skip_file"
    """Fail only the file that contains the record."""
    QUARANTINE = "quarantine"
    """Quarantine only the invalid record."""


@dataclass(frozen=True)
class ValidatedFiles:
    """Parsed records and validation results for the files of ``entities``."""

    entities: tuple[Entity, ...]
    _scan: FileScan

    def outcomes(self) -> DataFrame:
        """Return one row per attempted file.

        Columns include ``file_name``, ``folder``, ``table_name``, ``modified_at``, ``records``,
        ``bad_records``, the ``accepted`` flag and the file's first ``error``. A valid file that is
        rejected because of other files inherits their first error.
        """
        return self._scan.splits.where("_split IS NULL")

    def accepted_records(self, entity: Entity) -> DataFrame:
        """Return the typed records accepted for loading, with ``file_name``, ``modified_at`` and ``record_number``."""
        accepted_scan = self._scan.where(
            lines=f"table_name = '{entity.table}' AND fault IS NULL", files="accepted"
        )
        lineage_columns = ("table_name", "file_name", "modified_at", "record_number")
        return accepted_scan.records("modified_at").selectExpr(
            *lineage_columns, *slots_to_columns_sql(entity)
        )

    def bad_records(self) -> DataFrame:
        """Return each invalid record's table, lineage, ``raw_line``, and first error's ``column_name`` and ``reason``."""
        invalid_df = self._scan.where(lines="fault.reason IS NOT NULL").records()
        return invalid_df.select("table_name", "file_name", "record_number", "fault.*")


def validate_files(
    landing: LandingArea, files_df: DataFrame, on_error: OnError
) -> ValidatedFiles | None:
    """Read and validate the files in ``files_df``, a landing area listing with a ``table_name`` column.

    Each file is read and parsed once, then materialized, so the stored data is exactly what was validated
    even if a sender modifies the file in the meantime. The same few Spark jobs validate all tables and
    folders, however many there are. Returns None if there are no files.

    A truncated gzip file fails the initial read. It is then identified and treated like any invalid file.
    """
    observation = Observation()
    count_exprs = (
        F.count_if(F.col("table_name") == entity.table).alias(entity.name)
        for entity in ENTITIES
    )
    files_df = pin(files_df.observe(observation, *count_exprs))
    file_counts = observation.get
    logger.info("%d files to check in %s", sum(file_counts.values()), landing.root)
    if not (
        entities := tuple(entity for entity in ENTITIES if file_counts[entity.name])
    ):
        return None
    try:
        lines_df, listing_df = _parse_lines(
            landing, files_df, entities
        ), files_df.withColumn("unreadable", F.lit(False))
    except (Py4JJavaError, PySparkException):
        corrupt_df = pin(find_corrupt_gzip_files(files_df)).selectExpr(
            "uri", "true AS unreadable"
        )
        if corrupt_df.isEmpty():
            raise
        logger.warning(
            "reading the files again, without those that cannot be decompressed"
        )
        listing_df = pin(files_df.join(corrupt_df, "uri", "left"))
        lines_df = _parse_lines(
            landing, listing_df.where("unreadable IS NULL"), entities
        )
    return ValidatedFiles(
        entities,
        FileScan(
            lines_df,
            pin(
                _apply_error_policy(
                    _with_validation_results(landing, lines_df, listing_df), on_error
                )
            ),
        ),
    )


def find_validation_errors(landing: LandingArea) -> DataFrame:
    """Return all validation errors in the landed records as a dry run, so a sender can fix them all at once."""
    lines_df = (
        read_entity_lines(landing)
        .withColumn("faults", faults(landing.csv_format))
        .drop("line_text")
    )
    invalid_df = landing.scan(lines_df).where(lines="size(faults) > 0").records()
    return invalid_df.selectExpr("file_name", "record_number", "inline(faults)")


def read_raw_records(
    landing: LandingArea, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Read the ``line_text`` of each record in the files of ``entities``, with its table and lineage."""
    return landing.scan(read_entity_lines(landing, entities)).records()


def read_unnumbered_records(
    landing: LandingArea, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Read records like ``read_raw_records``, but directly from the files and without record numbers."""
    return landing.marked_lines([entity.file_prefix for entity in entities]).where(
        "is_record"
    )


def read_entity_lines(
    landing: LandingArea, entities: Iterable[Entity] = ENTITIES
) -> DataFrame:
    """Read the lines of the files of ``entities`` without opening any other file."""
    return landing.lines(prefixes=[entity.file_prefix for entity in entities])


def _parse_lines(
    landing: LandingArea, files_df: DataFrame, entities: Sequence[Entity]
) -> DataFrame:
    """Parse each line into typed values. Only lines with a ``fault`` keep their text and get a ``_faulty`` counter."""
    errors = F.transform(
        faults(landing.csv_format),
        lambda error: error.dropFields("column_position", "raw_value").withField(
            "raw_line", F.col("line_text")
        ),
    )
    batches = (
        with_slot_columns(
            lines_df.withColumn("fault", F.get(errors, 0)), entities, landing.csv_format
        )
        .withColumn(
            "_faulty",
            F.expr(
                "if(fault IS NULL OR _filled IS NULL, NULL, monotonically_increasing_id())"
            ),
        )
        .drop("line_text")
        for lines_df in landing.lines_in_rounds(files_df)
    )
    return materialize_union(batches, **_DELTA_ENCODING_OPTIONS)


def _with_validation_results(
    landing: LandingArea, lines_df: DataFrame, files_df: DataFrame
) -> DataFrame:
    """Return a row per split and a row per file (null ``_split``), each with the file's ``bad_records`` and ``error``."""
    splits_df = landing.splits(lines_df, F.count("_faulty").alias("faults")).join(
        _get_first_errors(lines_df), _SPLIT_KEY_COLUMNS, "left"
    )
    first_data_error_sql = "array_min(filter(firsts, found -> found._filled IS DISTINCT FROM header_counter))"
    header_error_count_sql = (
        "int(array_contains(firsts._filled, header_counter) IS TRUE)"
    )
    error_sql = f"""CASE
        WHEN own IS NOT NULL THEN struct(file_name, own._filled + _shift AS record_number, own.column_name, own.reason)
        WHEN unreadable THEN struct(file_name, NULL AS record_number, NULL AS column_name, '{COMPRESSION}' AS reason)
    END"""
    fingerprint = file_fingerprint(to_epoch_micros("modified_at"), F.col("size"))
    listing_df = files_df.select(
        "file_name",
        extract_folder("file_name").alias("folder"),
        "modified_at",
        "unreadable",
        fingerprint,
    )
    file_window = Window.partitionBy("folder", "file_name")
    return (
        with_record_offsets(
            splits_df.unionByName(listing_df, allowMissingColumns=True).repartition(
                "folder"
            )
        )
        .withColumn("own", F.expr(first_data_error_sql))
        .select(
            *("_file", "_split", "_shift", "file_name", "folder", "records"),
            F.max("modified_at").over(file_window).alias("modified_at"),
            F.sum(F.expr(f"coalesce(faults - {header_error_count_sql}, 0)"))
            .over(file_window)
            .alias("bad_records"),
            F.min(F.expr(error_sql)).over(file_window).alias("error"),
            (F.min("_mark").over(file_window) < F.max("_mark").over(file_window)).alias(
                "overwritten"
            ),
        )
        # Skip files overwritten since the listing, because a different version was read. They stay pending.
        .where("NOT overwritten")
    )


def _get_first_errors(lines_df: DataFrame) -> DataFrame:
    """Return the first errors of each split that has any, in the ``firsts`` column.

    Taking the minimum of a struct forces a sort-based aggregation, so the lines are first pre-aggregated
    to one row per error type, which only needs numeric comparisons.
    """
    # Header errors are ignored later, so keep each split's first two errors: one per parity of ``_faulty``.
    first_error_template = (
        "min(if(parity = {}, struct(_filled, column_name, reason), NULL))"
    )
    return (
        lines_df.where("_faulty IS NOT NULL")
        .groupBy(
            *_SPLIT_KEY_COLUMNS,
            F.expr("_faulty % 2 AS parity"),
            "fault.column_name",
            "fault.reason",
        )
        .agg(F.min("_filled").alias("_filled"))
        .groupBy(*_SPLIT_KEY_COLUMNS)
        .agg(
            F.expr(
                f"array({first_error_template.format(0)}, {first_error_template.format(1)}) AS firsts"
            )
        )
    )


def _apply_error_policy(splits_df: DataFrame, on_error: OnError) -> DataFrame:
    """Set ``accepted``, propagate a load's first error to the valid files that fail with it, and drop skipped files."""
    splits_df = splits_df.withColumn("table_name", resolve_table_name("file_name"))
    if on_error is OnError.QUARANTINE:
        return splits_df.withColumn(
            "accepted", ~F.col("error.reason").eqNullSafe(COMPRESSION)
        )
    if on_error is OnError.ABORT_RUN:
        load_position = F.array_position(
            F.lit([entity.table for entity in ENTITIES]), F.col("table_name")
        )
        first_failed_position = F.min(F.when(F.isnotnull("error"), load_position)).over(
            Window.partitionBy("folder")
        )
        splits_df = (
            splits_df.withColumn(
                "tried",
                load_position <= F.coalesce(first_failed_position, load_position),
            )
            .where("tried")
            .drop("tried")
        )
    if on_error is not OnError.SKIP_FILE:
        first_load_error = F.min("error").over(
            Window.partitionBy("folder", "table_name")
        )
        splits_df = splits_df.withColumn("error", F.coalesce("error", first_load_error))
    return splits_df.withColumn("accepted", F.isnull("error"))
