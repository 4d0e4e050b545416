"""Summaries kept by day: a new day reads its own rows, and any span is answered from what is stored."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradelens.operators import history as hist
from tradelens.plans import history
from tradelens.sources.store import PartedTable
from tradelens.sources.tables import MARKET_HISTORY, read_table

from compare import duck, normalized
from conftest import data_dir, frame

DAY = dt.date(2026, 10, 1)


def test_a_new_day_reads_only_its_own_rows(spark, scratch):
    """Days before the new one are wrecked in between, which changes nothing; one that is published anew is read again."""
    rows = lambda volume: frame(spark, MARKET_HISTORY, [
        {"date": DAY + dt.timedelta(days=i), "region_id": 1, "type_id": t, "volume": volume, "average": 1.5} for i in range(5) if i != 2 for t in (1, 2, 2)])
    table = PartedTable(spark, f"{scratch}/t", history.DAILY_TRADES)
    assert len(history.add_days(table, rows(10), hist.daily_trades, DAY, DAY + dt.timedelta(days=3))) == 4
    assert history.add_days(table, rows(99), hist.daily_trades, DAY, DAY + dt.timedelta(days=4), again=[DAY]) == [DAY, DAY + dt.timedelta(days=4)]
    got = {(r.date.day, r.type_id): (r.v, r.n) for r in table.read().filter("n > 0").collect()}
    assert got == {(d, t): (t * (99 if d in (1, 5) else 10), t) for d in (1, 2, 4, 5) for t in (1, 2)}
    assert history.add_days(table, rows(99), hist.daily_trades, DAY, DAY + dt.timedelta(days=4)) == []


def test_velocity_history_moves_on_by_a_day(spark, scratch):
    root = os.path.join(data_dir(), "sf0.001")
    for as_of in ("2026-11-01 12:00:00", "2026-11-02 12:00:00"):
        got = history.velocity_history(spark, root, as_of=as_of, days=3, store_root=scratch)
    want = history.market_velocity(spark, root)
    last = got.filter(F.col("day") == F.lit(dt.date(2026, 11, 2))).select(*want.columns)
    assert normalized(last.collect()) == normalized(want.collect())
    assert got.select("day").distinct().count() == 3


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_items_of_any_period_are_close(spark, name):
    """Every estimate within 5 % of the exact number or 1, and nine in ten within 2 % or 1."""
    root = os.path.join(data_dir(), name)
    exact = dict((r[:3], r[3]) for r in duck(root).execute("""
        WITH s AS (SELECT * FROM (SELECT DISTINCT region_id FROM market_history), range(DATE '2026-08-01', DATE '2026-11-02', INTERVAL 1 DAY) t(day), (VALUES (7), (30), (90)) l(n))
        SELECT s.region_id, CAST(day AS DATE), n, count(DISTINCT type_id) FROM s JOIN market_history h
          ON h.region_id = s.region_id AND h.date BETWEEN CAST(day AS DATE) - (n - 1) AND CAST(day AS DATE) GROUP BY ALL""").fetchall())
    got = {(r.region_id, r.last_day, r.days): r["items"] for r in history.items_traded_by_period(spark, root).collect()}
    assert set(got) == set(exact)
    far = [abs(got[k] - n) > max(1, 0.02 * n) for k, n in exact.items()]
    assert all(abs(got[k] - n) <= max(1, 0.05 * n) for k, n in exact.items()) and sum(far) <= 0.1 * len(far)


def test_read_tables_of_no_landing_are_plain(spark):
    root = os.path.join(data_dir(), "sf0.001")
    assert read_table(spark, root, "market_history").inputFiles()
