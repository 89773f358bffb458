"""Run every plan on three snapshots and compare it with its SQL statement, if it has one.

The edge-case ("odd") snapshot uses the large-data code paths and a time zone far from UTC. Plans without
a statement are only smoke-tested here; their results are checked in their modules' tests. Every step that
a plan materializes or writes is also checked for operators that would not scale.
"""

from __future__ import annotations

from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack

import pytest

from quayside.plans import sql
from quayside.plans.catalog import PLANS
from quayside.session import overriding
from tests.builders import as_on_large_data, assert_scalable_plan, inspecting_writes
from tests.comparison import assert_matches_sql
from tests.odd_data import write_empty_snapshot, write_edge_case_snapshot


@pytest.fixture(scope="module", params=["given", "odd", "empty"])
def outcomes(request, spark, data_dir, tmp_path_factory) -> dict[str, Future]:
    """Check the selected plans concurrently, because a single plan leaves most cores idle."""
    folder = (
        data_dir / "sf0.001"
        if request.param == "given"
        else tmp_path_factory.mktemp(request.param)
    )
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]

    def check_plan(name: str) -> None:
        result_df = PLANS[name](spark, str(folder))
        assert_scalable_plan(result_df)
        if name in sql.list_sql_plans():
            assert_matches_sql(result_df, sql.get_plan_sql(name), str(folder))
        else:
            assert bool(result_df.collect()) or request.param != "given"

    with ExitStack() as stack:
        if request.param == "empty":
            write_empty_snapshot(folder)
        if request.param == "odd":
            write_edge_case_snapshot(folder)
            stack.enter_context(as_on_large_data(spark))
            stack.enter_context(
                overriding(spark, {"spark.sql.session.timeZone": "Pacific/Chatham"})
            )
        stack.enter_context(inspecting_writes())
        pool = stack.enter_context(ThreadPoolExecutor(6))
        return {
            case["name"]: pool.submit(check_plan, case["name"])
            for case in cases
            if case["outcomes"] == request.param
        }


@pytest.mark.parametrize("name", PLANS)
def test_plan(outcomes, name):
    outcomes[name].result()
