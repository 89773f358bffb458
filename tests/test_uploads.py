"""Tests for the plans that read raw uploads.

SQL cannot decompress the uploads, so expected results come from a pure-Python model of the file format.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from dataclasses import dataclass
from datetime import datetime, timedelta

import pytest
from pyarrow import parquet

from quayside.plans import loads, streams
from quayside.plans.sandbox import NOW
from quayside.schema import ENTITIES, Entity
from quayside.sources.csv_format import STANDARD_CSV
from tests import csv_model
from tests.builders import rows_of
from tests.odd_data import write_edge_case_snapshot


@dataclass(frozen=True)
class Upload:
    name: str
    modified: datetime
    entity: Entity
    ids: tuple
    is_good: bool


@pytest.fixture(params=["given", "odd"])
def folder(request, data_dir, tmp_path):
    if request.param == "given":
        return data_dir / "sf0.001"
    write_edge_case_snapshot(tmp_path)
    return tmp_path


@pytest.fixture
def uploads(folder):
    """Return the uploads that match an entity's file prefix, oldest first."""
    matched_uploads = []
    for row in (
        parquet.read_table(folder / "stage_uploads.parquet")
        .sort_by("modified_at")
        .to_pylist()
    ):
        name, records = row["file_name"], csv_model.read_records(
            row["file_name"], row["content"]
        )
        for entity in ENTITIES:
            if name.rpartition("/")[2].startswith(entity.file_prefix):
                parsed = [
                    csv_model.parse_record(record, entity, STANDARD_CSV)
                    for record in records or ()
                ]
                ids = tuple(None if errors else values[0] for values, errors in parsed)
                is_valid = records is not None and not any(
                    errors for _, errors in parsed
                )
                matched_uploads.append(
                    Upload(name, row["modified_at"], entity, ids, is_valid)
                )
    return matched_uploads


def test_each_file_version_is_attempted_once(spark, folder, uploads):
    expected = [
        (
            upload.name,
            upload.modified,
            upload.entity.table,
            "LOADED" if upload.is_good else "FAILED",
            len(upload.ids),
        )
        + (
            upload.is_good * len(upload.ids),
            upload.is_good * len(set(upload.ids) - {None}),
            1,
        )
        for upload in uploads
    ]
    assert rows_of(streams.continuous_reload_same_name(spark, str(folder))) == rows_of(
        expected
    )


def test_control_view_after_initial_load_and_two_incremental_runs(
    spark, folder, uploads
):
    loaded, log = set(), defaultdict(list)

    def simulate_load(landed_uploads, run_ts):
        latest_uploads = {upload.name: upload for upload in landed_uploads}.values()
        failed_deliveries = set()
        for entity in ENTITIES:
            deliveries = defaultdict(list)
            for upload in latest_uploads:
                if upload.entity is entity and upload not in loaded:
                    deliveries[upload.name.rpartition("/")[0]].append(upload)
            for delivery in deliveries.keys() - failed_deliveries:
                is_valid = all(upload.is_good for upload in deliveries[delivery])
                loaded.update(deliveries[delivery] if is_valid else ())
                if run_ts:
                    log[entity] += [
                        (run_ts, is_valid, is_valid * len(upload.ids))
                        for upload in deliveries[delivery]
                    ]
                    failed_deliveries.update(() if is_valid else [delivery])

    simulate_load(
        [upload for upload in uploads if upload.modified < datetime(2025, 12, 15)], None
    )
    simulate_load(uploads, NOW)
    simulate_load(uploads, NOW + timedelta(minutes=30))

    staged_counts = Counter(upload.entity for upload in loaded for _ in upload.ids)
    expected = []
    for entity in ENTITIES:
        times, outcomes, row_counts = zip(*log[entity]) if log[entity] else ((), (), ())
        view_values = (
            (max(times), sum(row_counts), "LOADED" if any(outcomes) else "FAILED")
            if times
            else (None,) * 3
        )
        expected.append(
            (
                entity.table,
                staged_counts[entity],
                len(outcomes),
                outcomes.count(False),
                *view_values,
            )
        )
    assert rows_of(loads.setup_to_control_view(spark, str(folder))) == rows_of(expected)
