"""Tests for listing, reading, archiving and exporting files.

All input files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

import csv
import gzip
import hashlib
from datetime import date, datetime
from decimal import Decimal
from random import Random

import pytest
from hypothesis import example, given
from hypothesis import strategies as st
from pyarrow import fs
from pyspark import SparkContext
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from quayside import CsvFormat, LandingArea
from quayside.loading.validation import find_validation_errors, read_raw_records
from quayside.quality.deliveries import check_completeness
from quayside.schema import ARCHIVE_FIELDS, ORDERS, PRODUCTS, REGIONS, text, whole
from quayside.session import overriding
from quayside.sources import task_files
from quayside.sources.archive import archive_files, restore_files
from quayside.sources.export import export_csv, export_entities, read_multiline
from tests.builders import LATER, NOON, make_df, physical_plan, rows_of, staged
from tests.odd_data import FOLDER_PREFIXES


@pytest.mark.parametrize("split_bytes", [97, 1024, 1 << 20])
def test_record_numbers_are_independent_of_split_size(
    spark, sender, landing, split_bytes
):
    rng = Random(split_bytes)
    lines = []
    records = [str(i) for i in range(1, 301)]
    records[150] += "x" * 500
    for record in records:
        lines += [
            record + rng.choice(["", "\r"]),
            *[rng.choice(["", "  ", "\r"])] * rng.choice([0, 0, 1, 9]),
        ]
    for name in ("orders.csv", "orders.csv.gz"):
        sender.send(name, *lines)

    with overriding(spark, {"spark.sql.files.maxPartitionBytes": split_bytes}):
        numbered_rows = rows_of(
            landing.text_fields(["first"]), "record_number", "first"
        )
        unnumbered_rows = rows_of(
            landing.marked_lines().where("is_record"), "line_text"
        )
    assert numbered_rows == sorted([*enumerate(records, start=1)] * 2)
    assert [line for (line,) in unnumbered_rows] == sorted(records * 2)


@pytest.mark.parametrize("others", [[], ["regions.csv", "regions.csv.gz"]])
def test_large_gzip_file_is_repartitioned_and_keeps_record_numbers(
    sender, landing, large_data, monkeypatch, others
):
    monkeypatch.setattr(SparkContext, "defaultParallelism", 8)
    sender.send(
        "orders.csv.gz", *(line for i in range(1, 30_001) for line in (str(i), ""))
    )
    for name in others:
        sender.send(name, "1")
    lines_df = landing.balanced_lines(dict(rows_of(landing.files(), "uri", "size")))
    records_df = landing.scan(
        lines_df.withColumn("task", F.spark_partition_id())
    ).records()

    assert records_df.where(
        "line_text = string(record_number)"
    ).count() == 30_000 + len(others)
    assert (
        records_df.where("table_name = 'stg_orders'").select("task").distinct().count()
        > 2
    )


def test_first_line_is_always_treated_as_header(sender, landing):
    sender.send_bytes("blank", b"\nfirst\n")
    sender.send_bytes("marked", b'\xef\xbb\xbf"open\nfirst')
    sender.send_bytes("only_header", b"id\n")
    assert rows_of(landing.text_fields(["a"]), "file_name", "record_number", "a") == [
        ("blank", 1, "first"),
        ("marked", 1, "first"),
    ]


def test_headerless_format_keeps_first_line(spark, sender):
    sender.send_bytes("regions.csv", b"1;Sul\n2;Norte\n")
    landing = LandingArea(
        spark, str(sender.folder), CsvFormat(delimiter=";", header=False)
    )
    assert rows_of(landing.text_fields(["id", "name"]), "record_number", "name") == [
        (1, "Sul"),
        (2, "Norte"),
    ]


def test_record_numbering_avoids_shuffle(sender, landing):
    sender.send("orders.csv", "1")
    assert "Exchange hashpartitioning" not in physical_plan(landing.text_fields(["a"]))


def test_prefix_scan_reads_only_matching_files(sender, landing):
    sender.send("a/orders.csv.gz", "1")
    # Deliberately invalid gzip content, so any task that tries to decompress it fails.
    (sender.folder / "a" / "order_items.csv.gz").write_bytes(b"not gzip")
    assert rows_of(read_raw_records(landing, [ORDERS]), "file_name", "line_text") == [
        ("a/orders.csv.gz", "1")
    ]
    assert landing.files().count() == 2


def test_invalid_utf8_is_reported_as_encoding_error(sender, landing):
    # Synthetic records encoded as Latin-1.
    sender.send_bytes(
        "regions.csv", 'id\n1,São,S\n2,"São",S\n3,Sul,S\n'.encode("latin-1")
    )
    assert rows_of(find_validation_errors(landing), "record_number", "reason") == [
        (1, "encoding"),
        (2, "encoding"),
    ]


def test_listing_returns_file_metadata(sender, landing):
    sender.send_bytes("day 1/a+b%41.csv", b"abc\n")
    sender.send_bytes("_uploading.csv", b"half")
    assert rows_of(landing.files(checksum=True).drop("uri")) == [
        ("day 1/a+b%41.csv", 4, NOON, hashlib.md5(b"abc\n").hexdigest())
    ]
    assert "content" not in physical_plan(landing.files())


def test_restore_reassembles_large_file_from_chunks_in_order(
    spark, sender, landing, large_data
):
    lines = [
        (name, 7 * i, f"ação {i}", NOON)
        for name in ("long", "long.gz")
        for i in range(5000)
    ]
    Random(0).shuffle(lines)
    restore_files(make_df(spark, ARCHIVE_FIELDS, lines), landing)

    content = "".join(f"ação {i}\n" for i in range(5000)).encode()
    assert (sender.folder / "long").read_bytes() == content
    assert gzip.decompress((sender.folder / "long.gz").read_bytes()) == content
    assert sorted(path.name for path in sender.folder.iterdir()) == ["long", "long.gz"]


def test_restore_does_not_overwrite_existing_files(spark, sender, landing):
    sender.send_bytes("there", b"sent\n")
    restore_files(
        make_df(
            spark,
            ARCHIVE_FIELDS,
            [(name, 1, "archived", LATER) for name in ("there", "new")],
        ),
        landing,
    )
    assert rows_of(archive_files(landing)) == [
        ("new", 1, "archived", LATER),
        ("there", 1, "sent", NOON),
    ]


@pytest.mark.parametrize("mounted", [True, False])
def test_restore_and_archive_round_trip(spark, sender, monkeypatch, mounted):
    landing = LandingArea(spark, str(sender.folder), encoded_names=True)
    if not mounted:
        remote_fs = fs.SubTreeFileSystem("/", fs.LocalFileSystem())
        monkeypatch.setattr(
            task_files, "_resolve", lambda uri: (remote_fs, uri.removeprefix("file:/"))
        )
    modified_at = datetime(2025, 3, 1, 1, 2, 3, 456789 if mounted else 456000)
    texts = ["id\r", "", "  ", '"x']
    lines = [
        (f"{folder}a.gz", line_no, line, modified_at)
        for folder in FOLDER_PREFIXES
        for line_no, line in enumerate(texts, start=1)
    ]
    restore_files(make_df(spark, ARCHIVE_FIELDS, lines), landing)
    assert rows_of(archive_files(landing)) == rows_of(lines)


@pytest.mark.parametrize("compressed", [False, True])
def test_export_writes_standard_csv(spark, sender, landing, compressed):
    product = {
        "product_id": 1,
        "product_name": ' a\\b, "c" ',
        "price": Decimal("0.5"),
        "created_date": date(1, 2, 3),
    }
    export_entities(
        {PRODUCTS: staged(spark, PRODUCTS, [product]).coalesce(1)}, landing, compressed
    )

    (path,) = sender.folder.glob("products.csv*")
    assert (path.suffix == ".gz") == compressed
    with (gzip.open if compressed else open)(
        path, "rt", encoding="utf-8", newline=""
    ) as file:
        assert list(csv.reader(file)) == [
            PRODUCTS.columns,
            ["1", ' a\\b, "c" ', "", "", "0.50", "", "", "0001-02-03"],
        ]


def test_export_does_not_overwrite_previous_export(spark, landing):
    for region_id in (1, 2):
        export_entities(
            {REGIONS: staged(spark, REGIONS, [{"region_id": region_id}])}, landing
        )
    assert rows_of(landing.text_fields(["id"]), "id") == [("1",), ("2",)]


def test_multiline_text_round_trips_with_special_characters_in_path(spark, tmp_path):
    landing = LandingArea(spark, str(tmp_path / "in [1]"))
    fields = [whole("id"), text("note")]
    export_csv(make_df(spark, fields, [(1, 'a\r\n"b",\n')]), landing, "notes.csv")
    assert rows_of(read_multiline(landing, "notes.csv", fields)) == [(1, 'a\r\n"b",\n')]


@given(
    st.lists(
        st.text(st.characters(codec="utf-8") | st.sampled_from('\0",\r\n\\ #')),
        min_size=200,
        max_size=200,
    )
)
@example(['a,\0"b', '"\0', "\0"])
def test_export_round_trips_arbitrary_text(spark, tmp_path_factory, notes):
    landing = LandingArea(spark, str(tmp_path_factory.mktemp("export")))
    fields = [whole("id"), text("note")]
    rows = [
        (i, note)
        for i, note in enumerate(notes)
        if note not in landing.csv_format.null_tokens
    ]
    export_csv(make_df(spark, fields, rows).coalesce(1), landing, "notes.csv")
    assert rows_of(read_multiline(landing, "notes.csv", fields)) == rows


def test_detects_missing_part_when_another_export_has_same_part_number(
    spark, sender, landing
):
    for _ in range(2):
        export_csv(spark.range(3, numPartitions=3), landing, "orders.csv")
    min(sender.folder.glob("orders.csv.*-00002")).unlink()
    sender.send("regions.csv.12345678901")
    sender.send(f"products.csv.{'9' * 50}")
    assert rows_of(
        check_completeness(landing.files()).where("files > 0"),
        "table_name",
        "missing_parts",
        "verdict",
    ) == [
        ("stg_orders", 1, "has_gaps"),
        ("stg_products", None, "has_gaps"),
        ("stg_regions", 12345678900, "has_gaps"),
    ]


def test_read_multiline_raises_on_invalid_number(sender, landing):
    sender.send("notes.csv", '"12,50",text')
    with pytest.raises(SparkRuntimeException, match="id is not a valid bigint"):
        read_multiline(landing, "notes.csv", [whole("id"), text("note")]).collect()
