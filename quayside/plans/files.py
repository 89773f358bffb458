"""Plans that inspect landed files without loading them, or export files in a loadable format."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.times import truncate_to_second
from quayside.loading.pending import get_file_states
from quayside.loading.preview import preview_pending_changes
from quayside.loading.retention import check_file_removal_eligibility
from quayside.loading.validation import (
    find_validation_errors,
    read_raw_records,
    read_unnumbered_records,
)
from quayside.plans.sandbox import Sandbox, landed
from quayside.quality import deliveries, landed_fields
from quayside.schema import ENTITIES, ORDERS, Entity, text, whole
from quayside.sources.archive import (
    archived_files,
    archived_records,
    archive_files,
    restore_files,
)
from quayside.sources.csv_format import CsvFormat
from quayside.sources.export import (
    export_csv,
    export_entities,
    read_multiline,
    read_exported_records,
)
from quayside.sources.snapshot import Snapshot
from quayside.storage.scratch import pin

DOCUMENT_FIELDS = (
    whole("doc_id"),
    text("text"),
    text("lang"),
    text("source"),
    whole("n_chars"),
)


def stage_list(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """List the landed files, restored uncompressed, with their size, modification time and checksum."""
    sandbox = Sandbox(spark, snapshot_dir)
    restore_files(sandbox.snapshot.lines(), sandbox.landing, compress=False)
    files = sandbox.landing.files(checksum=True)
    last_modified = truncate_to_second("modified_at").alias("last_modified")
    return files.select(F.col("file_name").alias("name"), "size", last_modified, "md5")


def pending_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which files the next run will load, and why the others will be skipped."""
    snapshot = Snapshot(spark, snapshot_dir)
    return get_file_states(archived_files(snapshot.lines()), snapshot.history())


def removable_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report which landed files are verified as fully staged, and why each of the others must be retained."""
    snapshot = Snapshot(spark, snapshot_dir)
    return check_file_removal_eligibility(
        archived_files(snapshot.lines()), snapshot.history(), snapshot
    )


def pending_change_preview(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Count the new, changed and unchanged records in each pending file, compared with staging."""
    with landed(spark, snapshot_dir) as sandbox:
        return preview_pending_changes(
            sandbox.landing, sandbox.snapshot, sandbox.snapshot.history()
        )


def delivery_completeness(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report the tables and numbered parts missing from each delivery."""
    return deliveries.check_completeness(
        archived_files(Snapshot(spark, snapshot_dir).lines())
    )


def archive_landing_area(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Read the landed files, both plain and compressed, into a single table of numbered lines."""
    with landed(spark, snapshot_dir) as sandbox:
        return archive_files(sandbox.landing)


def csv_format_scan(
    spark: SparkSession, snapshot_dir: str, fields: int = 12
) -> DataFrame:
    """Parse every landed record into positional text fields, with lineage columns."""
    field_names = [f"field_{position}" for position in range(1, fields + 1)]
    with landed(spark, snapshot_dir) as sandbox:
        return sandbox.landing.text_fields(field_names)


def stage_prefix_scan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return every raw record in the shared landing area, with the target table derived from its file name."""
    with landed(spark, snapshot_dir) as sandbox:
        records = read_raw_records(sandbox.landing)
    return records.select("table_name", "file_name", "record_number", "line_text")


def gzip_csv_scan(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return the record count and uncompressed record bytes of each file."""
    with landed(spark, snapshot_dir) as sandbox:
        lines_by_file = sandbox.landing.marked_lines().groupBy("file_name")
        return pin(
            lines_by_file.agg(
                F.expr("endswith(file_name, '.gz') AS compressed"),
                F.count_if("is_record").alias("records"),
                F.expr(
                    "sum(if(is_record, octet_length(line_text), 0)) AS record_bytes"
                ),
            )
        )


def positional_projection(
    spark: SparkSession, snapshot_dir: str, entity: Entity = ORDERS
) -> DataFrame:
    """Map an entity's landed fields to its columns by position, leaving the values as text."""
    with landed(spark, snapshot_dir) as sandbox:
        return sandbox.landing.text_fields(entity.columns, [entity.file_prefix]).drop(
            "well_formed"
        )


def null_tokens(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize the tokens that source systems use for null in each column."""
    return _summary(spark, snapshot_dir, landed_fields.null_spellings)


def numeric_coercion(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize whether the landed numeric values cast exactly, are rounded, or fail to cast."""
    return _summary(spark, snapshot_dir, landed_fields.number_conversions)


def date_coercion(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Summarize the parsing results and date range of the landed date values."""
    return _summary(spark, snapshot_dir, landed_fields.date_conversions)


def varchar_bounds(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Compare the lengths of the landed text values with their column limits."""
    return _summary(spark, snapshot_dir, landed_fields.text_lengths)


def lineage_row_number(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Map record numbers to line numbers, to locate a staged or rejected record in its source file."""
    records = archived_records(
        Snapshot(spark, snapshot_dir).lines().drop("modified_at")
    )
    return records.select("file_name", "record_number", "line_no")


def validate_landed_records(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Return all validation errors in the landed files."""
    with landed(spark, snapshot_dir) as sandbox:
        return find_validation_errors(sandbox.landing)


def header_drift(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Report how each file's header differs from the columns of its target table."""
    return deliveries.header_drift(Snapshot(spark, snapshot_dir).lines())


def duplicate_files(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Find files that duplicate another file's records under a different name."""
    return deliveries.find_duplicate_files(Snapshot(spark, snapshot_dir).lines())


def csv_export(spark: SparkSession, snapshot_dir: str, gzip: bool = False) -> DataFrame:
    """Export all seven staging tables, and return each record as it was written."""
    sandbox = Sandbox(spark, snapshot_dir)
    export_entities(
        {entity: sandbox.snapshot.staged(entity) for entity in ENTITIES},
        sandbox.landing,
        gzip,
    )
    return read_exported_records(sandbox.landing)


def csv_multiline_round_trip(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Export the free text of the ``documents`` table as compressed CSV, and read it back."""
    sandbox = Sandbox(spark, snapshot_dir)
    prefix = "documents.csv"
    export_csv(
        sandbox.snapshot.table("documents", DOCUMENT_FIELDS),
        sandbox.landing,
        prefix,
        gzip=True,
    )
    return read_multiline(sandbox.landing, prefix, DOCUMENT_FIELDS)


def _summary(
    spark: SparkSession,
    folder: str,
    summarise: Callable[[DataFrame, CsvFormat], DataFrame],
) -> DataFrame:
    """Aggregate the landed records directly from the files, materializing the result before they are cleaned up."""
    with landed(spark, folder) as sandbox:
        return pin(
            summarise(
                read_unnumbered_records(sandbox.landing), sandbox.landing.csv_format
            )
        )
