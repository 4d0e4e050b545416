"""Laws the reports obey on whole table sets, and independence from partitioning."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tradelens.operators import activity, history, portfolio
from tradelens.plans import activity as activity_jobs
from tradelens.plans import market, portfolio as portfolio_jobs
from tradelens.plans.common import catalog, tables

from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    path = os.path.join(data_dir(), request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def per_system(df, col="event_count"):
    return {r[0]: r[1] for r in df.groupBy("system_id").agg(F.sum(col)).collect()}


def test_histograms_and_series_add_up_to_the_span(spark, root):
    span = {r["system_id"]: r["event_count"] for r in activity_jobs.activity_span(spark, root).collect()}
    assert per_system(activity_jobs.activity_by_hour(spark, root)) == span
    assert per_system(activity_jobs.activity_by_weekday(spark, root)) == span
    assert per_system(activity_jobs.activity_by_weekday_hour(spark, root)) == span
    assert per_system(activity_jobs.hourly_series(spark, root)) == span


def test_snapshot_has_one_row_per_market_and_catalog_type(spark, root):
    snap = market.stock_snapshot(spark, root)
    n_types = catalog(tables(spark, root)).count()
    n_markets = snap.select("location_id").distinct().count()
    assert n_markets == 5
    assert snap.count() == n_types * n_markets
    assert snap.select("location_id", "type_id").distinct().count() == snap.count()


def test_position_and_exposure_totals_reconcile(spark, root):
    rec = portfolio_jobs.exposure_reconciliation(spark, root)
    total_positions = portfolio_jobs.open_positions(spark, root).agg(F.sum("remaining_order_value")).first()[0] or 0.0
    assert rec.agg(F.sum("positions_total")).first()[0] == pytest.approx(total_positions)
    t = tables(spark, root)
    unnamed = (t.locations.filter(F.col("name").isNull()).select("location_id").distinct().count())
    if unnamed == 0:
        assert all(r["agree"] for r in rec.collect())


def rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_repartitioning_inputs_changes_nothing(spark, root):
    t = tables(spark, root)
    today = dt.date(2026, 11, 2)
    first, last = portfolio.period_bounds(today, 30)
    cat = catalog(t)

    def pnl(tx, chars):
        return portfolio.realized_pnl(portfolio.daily_trade_totals(
            portfolio.trades_in_period(tx, first, last), chars), cat, today)

    assert rows(pnl(t.wallet_transactions, t.characters)) == rows(
        pnl(t.wallet_transactions.repartition(7, "character_id"), t.characters.repartition(3)))
    window = history.rebase_window(t.market_history, today)
    assert rows(history.market_velocity(window, today)) == rows(
        history.market_velocity(window.repartition(5, "date"), today))
    events = activity.enriched_kills(t.kill_index.repartition(6), t.kill_details.repartition(2))
    assert rows(activity.hourly_counts(events)) == rows(
        activity.hourly_counts(activity.enriched_kills(t.kill_index, t.kill_details)))
