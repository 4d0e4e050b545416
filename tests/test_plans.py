"""Physical-plan checks: the jobs stay in the JVM, never pair all rows, and push filters down."""

from __future__ import annotations

import os
import re

import pytest

from tradelens.plans import market
from tradelens.plans.registry import JOBS

from conftest import data_dir

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF", "FlatMapCoGroupsInPandas")
PAIRING_NODES = ("CartesianProduct", "BroadcastNestedLoopJoin")
STREAMS = {"stream_market_history", "stream_order_snapshots", "stream_hourly_kills",
           "stream_activity_by_hour", "ingest_wallet_transactions", "startup_refresh",
           "refresh_due_datasets"}


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(set(JOBS) - STREAMS))
def test_no_python_and_no_pairing(spark, root, name):
    plan = plan_of(JOBS[name](spark, root))
    for node in PYTHON_NODES + PAIRING_NODES:
        assert node not in plan, f"{name} plans {node}"


def test_flagship_filters_reach_the_scans(spark, root):
    from tradelens.plans.common import AS_OF, as_of_and_today, tables
    t = tables(spark, root)
    route = market.resolve_route(t)
    _, today = as_of_and_today(AS_OF)
    plan = plan_of(market.opportunities_for_route(spark, t, route, today))
    scans = [line for line in plan.splitlines() if "FileScan parquet" in line]
    history = [s for s in scans if "market_history" in s]
    orders = [s for s in scans if "market_orders" in s]
    assert history and all(f"EqualTo(region_id,{route.destination_region_id})" in s for s in history)
    assert all("GreaterThanOrEqual(date," in s for s in history)
    assert any(f"EqualTo(region_id,{route.hub_region_id})" in s for s in orders)
    assert any(f"EqualTo(location_id,{route.destination_id})" in s for s in orders)
    for s in orders:
        schema = re.search(r"ReadSchema: struct<([^>]*)>", s).group(1)
        assert "issued" not in schema and "min_volume" not in schema and "range" not in schema


def test_route_fan_out_is_broadcast_not_shuffled_on_region(spark, root):
    plan = plan_of(market.opportunities_all_markets(spark, root))
    assert "BroadcastExchange" in plan
    assert not re.search(r"SortMergeJoin \[dest_region_id#\d+L?\], \[dest_region_id", plan)


def test_book_choice_never_shuffles_partials_by_location_alone(spark, root):
    from tradelens.operators.books import book_sell_summary
    from tradelens.plans.common import tables
    plan = plan_of(book_sell_summary(tables(spark, root).market_orders))
    assert "Window" not in plan
    shuffles = re.findall(r"Exchange hashpartitioning\(([^)]*)\)", plan)
    with_types = [k for k in shuffles if "type_id" in k]
    # the (location, book, type) partials cross one exchange: their own aggregation
    assert len(with_types) == 1 and "location_id" in with_types[0]


def test_one_portfolio_or_system_equals_the_full_report_filtered(spark, root):
    from tradelens.plans import activity, portfolio
    for job, column in ((portfolio.realized_pnl, "portfolio_id"), (portfolio.open_positions, "portfolio_id"),
                        (activity.activity_by_hour, "system_id")):
        full = job(spark, root)
        one = full.groupBy(column).count().orderBy("count", ascending=False).first()[column]
        part = job(spark, root, **{column: one})
        want = full.filter(full[column] == one)
        assert part.count() == want.count() > 0
        assert part.exceptAll(want).count() == 0
        assert "In(" in plan_of(part) or "EqualTo(" in plan_of(part)
