"""Test CSV line splitting, type casting and validation. All malformed lines are synthetic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from itertools import product
from random import Random

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from quayside import CsvFormat
from quayside.functions.file_names import extract_folder, resolve_table_name
from quayside.loading.pending import filter_entity_files
from quayside.loading.records import faults, build_fast_path_pattern, with_typed_columns
from quayside.schema import (
    CUSTOMERS,
    ENTITIES,
    ORDERS,
    PRODUCTS,
    REGIONS,
    SUPPLIERS,
    text,
)
from quayside.sources.archive import archived_records
from quayside.sources.csv_format import STANDARD_CSV
from tests import csv_model
from tests.builders import make_df
from tests.odd_data import generate_fuzzed_line

PIPE_DELIMITED_FORMAT = CsvFormat(delimiter="|", quote="'", null_tokens=("\\N",))


def make_lines_df(spark, entity, lines):
    return make_df(
        spark,
        [text("table_name"), text("line_text")],
        [(entity.table, line) for line in lines],
    )


def parse_and_collect(spark, entity, lines, csv_format=STANDARD_CSV):
    df = make_lines_df(spark, entity, lines).withColumn("faults", faults(csv_format))
    valid_df = with_typed_columns(df.where("size(faults) = 0"), entity, csv_format)
    return valid_df.collect() + df.where("size(faults) > 0").collect()


def assert_matches_reference_parser(spark, entity, lines, csv_format=STANDARD_CSV):
    rows = parse_and_collect(spark, entity, lines, csv_format)
    assert len(rows) == len(lines)
    for row in rows:
        expected_values, expected_faults = csv_model.parse_record(
            row.line_text, entity, csv_format
        )
        assert list(map(tuple, row.faults)) == expected_faults, row.line_text
        assert (
            expected_faults or [row[name] for name in entity.columns] == expected_values
        ), row.line_text


@pytest.mark.parametrize("entity", ENTITIES, ids=lambda entity: entity.name)
def test_fuzzed_records_match_reference_parser(spark, entity):
    rng = Random(1)
    assert_matches_reference_parser(
        spark, entity, [generate_fuzzed_line(rng, entity, 0.08) for _ in range(3000)]
    )


@pytest.mark.parametrize(
    "csv_format", [STANDARD_CSV, PIPE_DELIMITED_FORMAT, CsvFormat("\t", null_tokens=())]
)
def test_all_short_quote_and_delimiter_sequences_match_reference_parser(
    spark, csv_format
):
    tokens = [
        csv_format.quote,
        csv_format.delimiter,
        "1",
        " ",
        *csv_format.null_tokens[-1:],
    ]
    lines = [
        "".join(sequence)
        for length in range(7)
        for sequence in product(tokens, repeat=length)
    ]
    assert_matches_reference_parser(spark, REGIONS, lines, csv_format)


def test_date_parsing_accepts_exactly_the_valid_calendar_dates(spark):
    dates = product(
        ("0000", "0001", "1582", "1900", "2000", "2023", "2024", "9999"),
        range(14),
        range(33),
    )
    assert_matches_reference_parser(
        spark, ORDERS, [f"1,1,{year}-{month:02}-{day:02}" for year, month, day in dates]
    )


@given(
    st.lists(
        st.text(
            st.characters(codec="utf-8", exclude_characters="\n")
            | st.sampled_from(',"')
        ),
        min_size=60,
    )
)
def test_splitting_arbitrary_text_matches_reference_parser(spark, lines):
    for row in STANDARD_CSV.split(
        make_lines_df(spark, REGIONS, lines), ["a", "b", "c"]
    ).collect():
        fields = csv_model.split(row.line_text, STANDARD_CSV)
        assert row.well_formed == (fields is not None)
        assert [row.a, row.b, row.c] == [*(fields or []), None, None, None][:3]


def test_product_record_parses_to_expected_values(spark):
    (row,) = parse_and_collect(
        spark,
        PRODUCTS,
        ['+07,"Cabo ""C"", 2 m",2.5,NULL,1.005,-1.005,"",2023-09-17,ignored'],
    )
    assert row.faults == []
    expected = [
        7,
        'Cabo "C", 2 m',
        3,
        None,
        Decimal("1.01"),
        Decimal("-1.01"),
        None,
        date(2023, 9, 17),
    ]
    assert [row[name] for name in PRODUCTS.columns] == expected


def test_text_fields_are_preserved_verbatim(spark):
    (row,) = parse_and_collect(spark, SUPPLIERS, ["1, a\\b ,Null,00000000007"])
    assert (row.supplier_name, row.contact_email, row.phone) == (
        " a\\b ",
        "Null",
        "00000000007",
    )


def test_validation_errors_are_reported_in_column_order(spark):
    (row,) = parse_and_collect(spark, CUSTOMERS, ['"1,5",,,,,2023-02-30,F,,abc'])
    assert [(fault.column_name, fault.reason) for fault in row.faults] == [
        ("customer_id", "number"),
        ("birth_date", "date"),
        ("state", "length"),
    ]


def test_fast_path_pattern_matches_nearly_all_valid_records(snapshot):
    valid_df = filter_entity_files(archived_records(snapshot.lines())).where(
        F.size(faults(STANDARD_CSV)) == 0
    )
    is_fast_path = F.lit(False)
    for entity in ENTITIES:
        matches = F.col("line_text").rlike(
            build_fast_path_pattern(entity, STANDARD_CSV)
        )
        is_fast_path |= (F.col("table_name") == entity.table) & matches
    assert valid_df.agg(F.avg(is_fast_path.cast("int"))).first()[0] > 0.99


@pytest.mark.parametrize(
    "marks",
    [{"delimiter": '"'}, {"delimiter": "."}, {"quote": "n"}, {"delimiter": "||"}],
)
def test_ambiguous_dialects_are_rejected(marks):
    with pytest.raises(ValueError):
        CsvFormat(**marks)


def test_table_name_is_resolved_from_basename_prefix(spark):
    expected = [
        ("orders.csv", "", "stg_orders"),
        ("a/b c/orders.csv.0001.gz", "a/b c", "stg_orders"),
        ("a/orders.csvx.csv", "a", "stg_orders"),
        ("orders.csv/order_items.csv", "orders.csv", "stg_order_items"),
        ("orders.csv/notes", "orders.csv", None),
        *(
            (name, "", None)
            for name in (
                "orders",
                "Orders.csv",
                "orders_2.csv",
                " orders.csv",
                "my_orders.csv",
            )
        ),
    ]
    df = make_df(spark, [text("name")], expected)
    assert (
        list(
            map(
                tuple,
                df.select(
                    "name", extract_folder("name"), resolve_table_name("name")
                ).collect(),
            )
        )
        == expected
    )
