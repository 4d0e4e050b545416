"""Portfolio jobs: wallets, realized profit, open positions, exposure, KPIs, inventory model.

With `portfolio_id`, a job covers that portfolio alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import exact_sum
from tradelens.operators import portfolio as pf
from tradelens.plans.common import AS_OF, as_of_and_today, catalog, markets, store_folder, tables
from tradelens.session import checkpoint_root
from tradelens.sources.tables import Tables

DEFAULT_DAYS = 30
INVENTORY_DAYS = 23
MONTH_AS_OF = "2026-10-31 12:00:00+00:00"   # an as_of late in a month, for month-to-date views


def pnl_report(t: Tables, as_of, days: int, include_first_day: bool = True,
               span: str = "to_today") -> DataFrame:
    """The realized-profit rows of every portfolio for the period `days` ending at `as_of`."""
    _, today = as_of_and_today(as_of)
    first, last = pf.period_bounds(today, days, include_first_day)
    trades = pf.trades_in_period(t.wallet_transactions, first, last)
    return pf.realized_pnl(pf.daily_trade_totals(trades, t.characters), catalog(t), today, span)


def _ordered_pnl(df: DataFrame) -> DataFrame:
    return df.orderBy(F.col("realized_ppd").desc_nulls_last(), F.col("type_id").asc(),
                      F.col("portfolio_id").asc())


def linked_wallets(spark: SparkSession, root: str,
                   portfolio_id: str | None = None) -> DataFrame:
    """Characters grouped into portfolios by link token, with wallet balances."""
    t = tables(spark, root, portfolio_id=portfolio_id)
    return pf.linked_wallets(t.characters, t.wallets)


def realized_pnl(spark: SparkSession, root: str, as_of=AS_OF, days: int = DEFAULT_DAYS,
                 include_first_day: bool = True,
                 portfolio_id: str | None = None) -> DataFrame:
    """Per portfolio and type: the period's buys and sells and realized profit.

    Ordered by realized_ppd descending with nulls last, ties by type_id.
    """
    return _ordered_pnl(pnl_report(tables(spark, root, portfolio_id=portfolio_id), as_of, days, include_first_day))


def realized_pnl_month_to_date(spark: SparkSession, root: str, as_of=MONTH_AS_OF,
                               include_first_day: bool = True,
                               portfolio_id: str | None = None) -> DataFrame:
    """Realized profit for the month to date (the period used beyond thirty days)."""
    return _ordered_pnl(pnl_report(tables(spark, root, portfolio_id=portfolio_id), as_of, 99, include_first_day))


def realized_pnl_plain_span(spark: SparkSession, root: str, as_of=MONTH_AS_OF,
                            portfolio_id: str | None = None) -> DataFrame:
    """Month-to-date realized profit with shelf life = last sell day - first sell day."""
    return _ordered_pnl(pnl_report(tables(spark, root, portfolio_id=portfolio_id), as_of, 99, span="plain"))


def _registered_orders(t: Tables) -> DataFrame:
    return pf.registered_catalog_orders(pf.own_order_totals(t.character_orders, t.characters),
                                        markets(t), catalog(t))


def order_exposure(spark: SparkSession, root: str, sell_only: bool = False,
                   portfolio_id: str | None = None) -> DataFrame:
    """Per portfolio and market name: open own orders and the value still listed."""
    return pf.order_exposure(_registered_orders(tables(spark, root, portfolio_id=portfolio_id)), sell_only)


def order_exposure_sell_only(spark: SparkSession, root: str) -> DataFrame:
    """Order exposure of sell orders only."""
    return order_exposure(spark, root, sell_only=True)


def _positions(t: Tables, as_of, days: int) -> DataFrame:
    return pf.open_positions(_registered_orders(t), pnl_report(t, as_of, days))


def open_positions(spark: SparkSession, root: str, as_of=AS_OF, days: int = DEFAULT_DAYS,
                   portfolio_id: str | None = None) -> DataFrame:
    """Per portfolio and type: units listed, their value, promised profit and return.

    Ordered by current_roi ascending with nulls last, ties by type_id.
    """
    return (_positions(tables(spark, root, portfolio_id=portfolio_id), as_of, days)
            .orderBy(F.col("current_roi").asc_nulls_last(), F.col("type_id").asc(),
                     F.col("portfolio_id").asc()))


def portfolio_kpis(spark: SparkSession, root: str, as_of=AS_OF, days: int = DEFAULT_DAYS,
                   portfolio_id: str | None = None) -> DataFrame:
    """One row of on-time and late, realized and unrealized figures per portfolio."""
    t = tables(spark, root, portfolio_id=portfolio_id)
    pnl = pnl_report(t, as_of, days)
    return pf.portfolio_kpis(pnl, pf.open_positions(_registered_orders(t), pnl))


def exposure_reconciliation(spark: SparkSession, root: str, as_of=AS_OF,
                            days: int = DEFAULT_DAYS,
                            portfolio_id: str | None = None) -> DataFrame:
    """Per portfolio: does open value by type equal open value by market?"""
    t = tables(spark, root, portfolio_id=portfolio_id)
    orders = _registered_orders(t)
    positions = pf.open_positions(orders, pnl_report(t, as_of, days))
    return pf.exposure_reconciliation(positions, pf.order_exposure(orders))


def positions_preview(spark: SparkSession, root: str, as_of=AS_OF, n: int = 5,
                      portfolio_id: str | None = None) -> DataFrame:
    """Each portfolio's five worst-return positions that have a cost basis."""
    return pf.positions_preview(_positions(tables(spark, root, portfolio_id=portfolio_id), as_of, DEFAULT_DAYS), n)


def _inventory(t: Tables, as_of, days: int) -> DataFrame:
    _, today = as_of_and_today(as_of)
    first, last = pf.period_bounds(today, days)
    trades = pf.trades_in_period(t.wallet_transactions, first, last)
    return pf.inventory_pnl(pf.daily_trade_totals(trades, t.characters),
                            pf.own_order_totals(t.character_orders, t.characters), catalog(t))


def inventory_pnl(spark: SparkSession, root: str, as_of=AS_OF, days: int = INVENTORY_DAYS,
                  portfolio_id: str | None = None) -> DataFrame:
    """The inventory model: stock bought, sold and on hand, realized and unrealized profit."""
    return _inventory(tables(spark, root, portfolio_id=portfolio_id), as_of, days)


def inventory_totals(spark: SparkSession, root: str, as_of=AS_OF,
                     days: int = INVENTORY_DAYS,
                     portfolio_id: str | None = None) -> DataFrame:
    """Per portfolio: total realized and unrealized profit of the inventory model."""
    return pf.inventory_totals(_inventory(tables(spark, root, portfolio_id=portfolio_id), as_of, days))


def inventory_exposure(spark: SparkSession, root: str,
                       portfolio_id: str | None = None) -> DataFrame:
    """Per portfolio and named market: catalog orders counted, all orders valued."""
    t = tables(spark, root, portfolio_id=portfolio_id)
    return pf.inventory_exposure(pf.own_order_totals(t.character_orders, t.characters),
                                 markets(t), catalog(t))


def portfolio_dashboard(spark: SparkSession, root: str, as_of=AS_OF, days: int = DEFAULT_DAYS,
                        store_root: str | None = None,
                        portfolio_id: str | None = None) -> DataFrame:
    """The dashboard entry point for every portfolio at once.

    Writes five JSON-record documents (wallets, realized profit, positions,
    exposure, KPIs) under the store folder, non-finite numbers as null, and
    returns the KPI rows joined with each portfolio's character count and
    total balance.
    """
    from tradelens.sources.sinks import export_records
    t = tables(spark, root, portfolio_id=portfolio_id)
    out = store_folder(spark, store_root, "dashboard")
    wallets = pf.linked_wallets(t.characters, t.wallets)
    # Each of these feeds several documents: cut the lineage once, in the shared
    # checkpoint folder, instead of recomputing it per document.
    checkpoint_root(spark)
    pnl = pnl_report(t, as_of, days).checkpoint()
    orders = _registered_orders(t).checkpoint()
    positions = pf.open_positions(orders, pnl)
    exposure = pf.order_exposure(orders)
    kpis = pf.portfolio_kpis(pnl, positions)
    for name, df in (("wallets", wallets), ("realized_pnl", pnl), ("open_positions", positions),
                     ("order_exposure", exposure), ("kpis", kpis)):
        export_records(df, f"{out}/{name}")
    members = wallets.groupBy("portfolio_id").agg(
        F.count(F.lit(1)).alias("characters"), exact_sum("balance").alias("total_balance"))
    return members.join(kpis, "portfolio_id", "left")
