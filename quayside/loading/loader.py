"""Load landed files into the staging tables, exactly once per file version."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime
from uuid import uuid4

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.times import Clock, timestamp_literal, utc_now
from quayside.loading.load_log import to_log_entries, finalize_log_entries
from quayside.loading.pending import filter_entity_files, get_pending_files
from quayside.loading.validation import ValidatedFiles, OnError, validate_files
from quayside.schema import ENTITIES, FAILED, LOADED, Entity
from quayside.session import run_concurrently
from quayside.sources.landing import LandingArea
from quayside.storage.scratch import pin_scope
from quayside.storage.warehouse import Warehouse


@dataclass(eq=False)
class LoadError(Exception):
    """The first validation error that caused a load to fail.

    ``column`` is None if a record has malformed quoting. Both ``column`` and ``record`` are None if
    the file is unreadable.
    """

    table: str
    file: str
    record: int | None
    column: str | None
    reason: str

    def __str__(self) -> str:
        location = "".join(
            f", {attr} {value}"
            for attr in ("record", "column")
            if (value := getattr(self, attr))
        )
        return (
            f"{self.table} was not loaded: bad {self.reason} in {self.file}{location}"
        )


class OverlappingLoadError(RuntimeError):
    """Raised when a load aborts because a concurrent load may have picked up the same files."""


def raise_if_failed(attempts_df: DataFrame) -> None:
    """Raise a ``LoadError`` for the first failure in the given copy history rows, if any."""
    failure = (
        attempts_df.where(F.col("status") == FAILED)
        .select("table_name", "error_file", "error_row", "error_column", "error_reason")
        .orderBy("error_file")
        .first()
    )
    if failure:
        raise LoadError(*failure)


@dataclass(frozen=True)
class Loader:
    """Appends landed records to their staging tables, with file name, record number and load time as lineage.

    Records are not deduplicated and key constraints are not checked. Every attempt is recorded in the
    copy history, and also in the load log if ``logged`` is true. If ``retry`` is false, file versions
    that previously failed are skipped.
    """

    warehouse: Warehouse
    landing: LandingArea
    on_error: OnError = OnError.ABORT_LOAD
    clock: Clock = utc_now
    logged: bool = False
    retry: bool = True

    def copy_into(self, entities: Iterable[Entity] = ENTITIES) -> DataFrame:
        """Load the pending files of ``entities`` and return the attempts as copy history rows."""
        self.warehouse.finish_interrupted_loads()
        load_id = self.prepare(entities)
        if load_id is None:
            return self.warehouse.history.read().limit(0)
        self.warehouse.finish_load(load_id)
        return self.warehouse.history.read(load_id)

    def prepare(self, entities: Iterable[Entity] = ENTITIES) -> str | None:
        """Write all output for the pending files of ``entities`` without making it visible to readers.

        Returns the load id to pass to ``Warehouse.finish_load``, or None if no files are pending.
        """
        entities = list(entities)
        history = self.warehouse.history
        start_time = self.clock()
        load_id = f"load-{uuid4().hex}"
        history_marker = history.change_mark()
        pending_df = get_pending_files(
            filter_entity_files(self.landing.files(), entities),
            self.warehouse.attempts(entities),
            self.retry,
        )
        with pin_scope(self.warehouse.spark):
            validated_files = validate_files(self.landing, pending_df, self.on_error)
            if validated_files is None:
                return None
            self._prepare_rows(validated_files, load_id, start_time)

            attempts_df = _build_attempt_records(validated_files.outcomes(), start_time)
            if self.logged:
                log = self.warehouse.log
                log.prepare(
                    finalize_log_entries(
                        to_log_entries(attempts_df, start_time),
                        log.read(),
                        self.clock(),
                    ),
                    load_id,
                )
            if history.change_mark() != history_marker:
                raise OverlappingLoadError(
                    "another load finished during this one, which has stored nothing"
                )
            history.prepare(attempts_df, load_id)
        return load_id

    def _prepare_rows(
        self, validated_files: ValidatedFiles, load_id: str, load_time: datetime
    ) -> None:
        dfs_by_table = {
            self.warehouse.staging(entity): validated_files.accepted_records(entity)
            for entity in validated_files.entities
        }
        if self.on_error is OnError.QUARANTINE:
            dfs_by_table[self.warehouse.quarantine] = validated_files.bad_records()
        run_concurrently(
            self.warehouse.spark,
            lambda table: table.prepare(
                _with_lineage(dfs_by_table[table], load_time), load_id
            ),
            dfs_by_table,
        )


def _with_lineage(records_df: DataFrame, load_time: datetime) -> DataFrame:
    renamed_df = records_df.withColumnsRenamed(
        {"file_name": "stg_file_name", "record_number": "stg_row_number"}
    )
    return renamed_df.withColumn("stg_load_ts", timestamp_literal(load_time))


def _build_attempt_records(outcomes_df: DataFrame, load_time: datetime) -> DataFrame:
    message_sql = """'bad ' || error.reason || ' in ' || error.file_name
        || coalesce(', record ' || error.record_number, '') || coalesce(', column ' || error.column_name, '')"""
    return outcomes_df.selectExpr(
        "file_name",
        "table_name",
        "folder AS stage_location",
        "modified_at AS file_modified",
        f"if(accepted, '{LOADED}', '{FAILED}') AS status",
        "if(accepted, records - bad_records, 0) AS row_count",
        "records AS row_parsed",
        f"{message_sql} AS first_error_message",
        "error.file_name AS error_file",
        "error.record_number AS error_row",
        "error.column_name AS error_column",
        "error.reason AS error_reason",
    ).withColumn("load_time", timestamp_literal(load_time))
