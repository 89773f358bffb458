"""End-to-end CLI tests, from generating sample files to building marts and taking a snapshot.

All input files, including the malformed ones, are synthetic.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from datetime import timedelta
from pathlib import Path

import pytest

from quayside import LandingArea, Warehouse
from quayside.builds import BUILDS
from quayside.cli import main
from quayside.functions.times import utc_now
from quayside.plans import sql
from quayside.plans.catalog import PLANS
from quayside.reports import REPORTS
from quayside.schema import CUSTOMERS
from tests.builders import LATER, NOON, rows_of

PREFIX = "cli_"


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("cli")


@pytest.fixture(scope="module")
def run(spark, folder):
    """Return a function that runs CLI commands against a warehouse preloaded with a small sample."""

    def run_command(*args):
        common_args = [
            "--warehouse",
            folder / "warehouse",
            "--landing",
            folder / "landing",
            "--prefix",
            PREFIX,
        ]
        return main([str(arg) for arg in (*common_args, *args)])

    for command in (
        ["sample", "--customers", 20, "--orders", 60, "--gzip"],
        ["set-up"],
        ["load"],
    ):
        assert run_command(*command) == 0
    return run_command


def test_layers_are_queryable_with_sql_after_build(spark, run, folder):
    # The stock fact only includes rows loaded before the as-of date.
    assert run("build", "--as-of", utc_now().date() + timedelta(days=1)) == 0
    empty_tables = [
        build.name
        for build in BUILDS
        if spark.table(f"{PREFIX}{build.layer}.{build.name}").isEmpty()
    ]
    # All orders predate the first price list load, so none has a list price to compare against.
    assert empty_tables == ["discounts"]
    assert rows_of(
        spark.sql(f"SELECT sum(orders) FROM {PREFIX}dw_marts.daily_sales")
    ) == [(60,)]
    assert spark.table(f"{PREFIX}dw_core.dim_customer").count() == 20
    assert spark.table(f"{PREFIX}staging.vw_ultima_carga").count() == 7

    join_query = "SELECT * FROM new_dw_marts.customer_value JOIN new_dw_core.dim_customer USING (customer_id)"
    run(
        "--prefix",
        "new_",
        "--output",
        folder / "answer",
        "sql",
        f"SELECT sum(orders) AS orders FROM ({join_query})",
    )
    assert rows_of(spark.read.parquet(str(folder / "answer"))) == [(60,)]


def test_all_reports_run_and_quality_checks_pass(spark, run, folder):
    warehouse = Warehouse(spark, str(folder / "warehouse"), PREFIX).set_up()
    landing = LandingArea(spark, str(folder / "landing"))
    with ThreadPoolExecutor(6) as pool:
        results = dict(
            zip(
                REPORTS,
                pool.map(
                    lambda report: report(warehouse, landing).collect(),
                    REPORTS.values(),
                ),
            )
        )
    for name in (
        "faults",
        "preview",
        "unlogged",
        "duplicate-keys",
        "missing-ids",
        "orphans",
        "total-problems",
    ):
        assert results[name] == []
    for name, expected_status in {
        "header-drift": "ok",
        "reconciliation": "ok",
        "replica-check": "same",
    }.items():
        assert {row.verdict for row in results[name]} == {expected_status}


def test_plans_run_on_warehouse_snapshot(spark, run, folder):
    run("snapshot", folder / "snapshot")
    run(
        "--output",
        folder / "reloaded",
        "plan",
        "initial_staging_load",
        folder / "snapshot",
    )
    run("--output", folder / "counts", "report", "counts")
    assert rows_of(spark.read.parquet(str(folder / "reloaded"))) == rows_of(
        spark.read.parquet(str(folder / "counts"))
    )


def test_export_can_be_ingested_by_another_warehouse(spark, run, folder):
    run("export", folder / "export", "--only", "orders")
    other_warehouse_args = [
        "--warehouse",
        folder / "other",
        "--landing",
        folder / "export",
        "--prefix",
        "cli_other_",
    ]
    run(
        *other_warehouse_args,
        "watch",
        "--drain",
        "--live-tables",
        "--state-partitions",
        2,
    )
    assert spark.table("cli_other_dw_core.live_orders").count() == 60


def test_rejected_load_returns_nonzero_exit_code(warehouse, sender, capsys):
    sender.send("regions.csv", "x")
    common_args = [
        "--warehouse",
        warehouse.root.uri,
        "--landing",
        str(sender.folder),
        "--prefix",
        warehouse.prefix,
    ]
    assert main([*common_args, "load"]) == 1
    assert "bad number in regions.csv, record 1" in capsys.readouterr().err
    assert main([*common_args, "copy", "--on-error", "quarantine"]) == 0


def test_maintenance_commands_apply_expected_changes(warehouse, sender, capsys):
    common_args = [
        "--warehouse",
        warehouse.root.uri,
        "--landing",
        str(sender.folder),
        "--prefix",
        warehouse.prefix,
    ]
    for record, modified in (("1", NOON), ("2", LATER)):
        sender.send("customers.csv", record, modified=modified)
        main([*common_args, "first-load"])
    for command in (["purge", "customers"], ["compact"]):
        main([*common_args, *command])
    assert rows_of(warehouse.staged(CUSTOMERS), "customer_id") == [(2,)]
    assert (
        main([*common_args, "erase-inactive", "2100-01-01"])
        == main([*common_args, "expired", "--days", "0"])
        == 0
    )
    assert capsys.readouterr().out.count("stg_customers/v000001\n") == 2
    main([*common_args, "roll-back", "2000-01-01"])
    assert warehouse.staged(CUSTOMERS).isEmpty()


def test_plans_are_documented_and_sql_plans_are_registered(capsys):
    main(["plans"])
    assert ": None" not in capsys.readouterr().out
    plans_doc = (Path(__file__).parents[1] / "docs" / "plans.md").read_text(
        encoding="utf-8"
    )
    assert [name for name in PLANS if f"`{name}`" not in plans_doc] == []
    assert set(sql.list_sql_plans()) <= set(PLANS)
