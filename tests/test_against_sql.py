"""Every job with reference SQL returns the same rows as DuckDB running that SQL.

Run on the smallest table set and on the odd set (nulls, repeated rows and
repeated keys).
"""

from __future__ import annotations

import os
from decimal import ROUND_HALF_UP, Decimal

import pytest

from tradelens.plans import hubs, streams
from tradelens.plans.registry import JOBS
from tradelens.plans.oracles import ACTIVITY_BY_HOUR_SQL, HOURLY_COUNTS_SQL, oracle_queries

from compare import compare, duck
from conftest import data_dir

ROOTS = ["sf0.001", "odd"]

def root_of(name: str) -> str:
    path = os.path.join(data_dir(), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


@pytest.fixture(scope="module", params=ROOTS)
def tables_at(request):
    root = root_of(request.param)
    return root, duck(root)


@pytest.mark.parametrize("name", sorted(oracle_queries()))
def test_job_equals_reference_sql(spark, tables_at, name):
    root, con = tables_at
    job = JOBS[name]
    ok, msg = compare(job(spark, root), con, oracle_queries()[name])
    assert ok, msg


def test_approximate_distinct_counts_within_ten_percent(spark, tables_at):
    root, con = tables_at
    exact = dict(((r[0], r[1]), r[2]) for r in con.execute(
        "SELECT region_id, location_id, count(DISTINCT type_id) FROM market_orders "
        "WHERE region_id IS NOT NULL AND NOT is_buy_order GROUP BY 1, 2").fetchall())
    rows = hubs.approx_hub_unique_items(spark, root).collect()
    assert 0 < len(rows) <= 10
    for r in rows:
        want = exact[(r["region_id"], r["location_id"])]
        assert abs(r["approx_unique_items"] - want) <= 0.1 * want
    sides = {r[0]: (r[1], r[2]) for r in con.execute(
        "SELECT region_id, count(DISTINCT CASE WHEN NOT is_buy_order THEN type_id END), "
        "count(DISTINCT CASE WHEN is_buy_order THEN type_id END) FROM market_orders "
        "WHERE region_id IS NOT NULL GROUP BY 1").fetchall()}
    got = hubs.approx_region_type_counts(spark, root).collect()
    assert len(got) == len(sides)
    for r in got:
        sell, buy = sides[r["region_id"]]
        assert abs(r["sell_types"] - sell) <= 0.1 * sell and abs(r["buy_types"] - buy) <= 0.1 * buy


def test_hub_table_matches_approximate_one(spark, tables_at):
    root, _ = tables_at
    exact = {r["region_id"]: (r["location_id"], r["hub_total_orders"])
             for r in hubs.regional_hubs(spark, root).collect()}
    approx = {r["region_id"]: (r["location_id"], r["hub_total_orders"])
              for r in hubs.approx_hub_unique_items(spark, root).collect()}
    assert approx == exact


def test_stream_hourly_kills_between_on_time_and_all_events(spark, tables_at):
    root, con = tables_at
    full = {(r[0], r[1].replace(tzinfo=None)): r[2] for r in con.execute(HOURLY_COUNTS_SQL).fetchall()}
    got = {(r["system_id"], r["hour_start"]): r["event_count"]
           for r in streams.stream_hourly_kills(spark, root).collect()}
    assert set(got) <= set(full)
    for key, n in got.items():
        assert 1 <= n <= full[key]
    # one batch carries everything: nothing is behind the watermark, so all events count
    assert got == full


def test_stream_activity_by_hour_equals_batch(spark, tables_at):
    root, con = tables_at
    ok, msg = compare(streams.stream_activity_by_hour(spark, root), con, ACTIVITY_BY_HOUR_SQL)
    assert ok, msg


def _js_like(x: float, places: int) -> str:
    q = Decimal(x).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_UP)
    return str(q)


def _money_text(v):
    if v is None:
        return None
    text = f"{Decimal(v).quantize(Decimal('0.001'), rounding=ROUND_HALF_UP):,f}"
    return text.rstrip("0").rstrip(".") if "." in text else text
