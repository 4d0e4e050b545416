"""Portfolios: linked accounts, realized and unrealized profit, exposure and KPIs.

A portfolio is a link token shared by characters, or a lone character when
its token is null. Every job keys its rows by ``portfolio_id`` and computes all
portfolios in one pass. A few characters make most trades, so trades are
first reduced per (portfolio, type, side, day) with map-side partial
aggregation; the per-type figures are taken from that.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import exact_sum, no_negative_zero, ratio, round2, utc_day
from tradelens.functions.numeric import SUM_SCALE

DEC = f"decimal(38,{SUM_SCALE})"
from tradelens.functions.timeparts import in_days

PNL_COLUMNS = (
    "portfolio_id", "type_id", "type_name", "shelf_life", "buy_freq", "sell_freq",
    "buy_quantity", "sell_quantity", "buy_total_value", "sell_total_value", "buy_avg_price",
    "sell_avg_price", "profit_per_item", "realized_profit", "realized_velocity", "realized_ppd",
    "realized_roi",
)

POSITION_COLUMNS = (
    "portfolio_id", "type_id", "type_name", "buy_avg_price", "sell_avg_price",
    "current_profit_per_item", "unrealized_profit", "remaining_order_value", "volume_remain",
    "shelf_life", "current_roi",
)


def portfolio_of(characters: DataFrame) -> DataFrame:
    """character_id -> portfolio_id: the link token, or the id as text when it is null."""
    return characters.select(
        "character_id",
        F.coalesce(F.col("link_token"), F.col("character_id").cast("string")).alias("portfolio_id"))


def linked_wallets(characters: DataFrame, wallets: DataFrame) -> DataFrame:
    """One row per character with its portfolio and wallet balance (null without a wallet)."""
    return (characters.select(
        F.coalesce(F.col("link_token"), F.col("character_id").cast("string")).alias("portfolio_id"),
        "character_id", "character_name")
        .join(wallets.select("character_id", "balance"), "character_id", "left")
        .select("portfolio_id", "character_id", "character_name", "balance"))


def period_bounds(today: dt.date, days: int, include_first_day: bool = True) -> tuple[dt.date, dt.date]:
    """First and last UTC day of the period.

    Up to 30 days: the days after today - days. Longer: month to date, from the
    1st (or the 2nd with ``include_first_day=False``).
    """
    if days <= 30:
        return today - dt.timedelta(days=days - 1), today
    first = today.replace(day=1)
    return (first if include_first_day else first + dt.timedelta(days=1)), today


def trades_in_period(tx: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Trades in whole UTC days first..last, with their UTC day (copies still present).

    The day bounds are literals on the timestamp, so the scan filters them.
    """
    return tx.filter(in_days("date", first, last)).withColumn("day", utc_day("date"))


DAY_KEYS = ("character_id", "type_id", "is_buy", "day")


def daily_trade_totals(trades: DataFrame, characters: DataFrame) -> DataFrame:
    """Per (portfolio, type, side, day): trades, quantity and value of known characters.

    Copies of a transaction are identical, so they share character, type,
    side and day. One shuffle on those four keys therefore serves both the
    de-duplication by transaction_id and the per-character sums; a busy
    character's rows spread over its types and days. Only the reduced rows
    meet the (growing) character table; values stay exact decimals.
    """
    once = (trades.repartition(*DAY_KEYS)
            .groupBy(*DAY_KEYS, "transaction_id")
            .agg(F.max("quantity").alias("quantity"), F.max("unit_price").alias("unit_price")))
    per_char = (once.groupBy(*DAY_KEYS)
                .agg(F.count(F.lit(1)).alias("n"), F.sum("quantity").alias("q"),
                     F.sum((F.col("quantity") * F.col("unit_price")).cast(DEC)).alias("v")))
    return (per_char.join(portfolio_of(characters), "character_id")
            .groupBy("portfolio_id", "type_id", "is_buy", "day")
            .agg(F.sum("n").alias("n"), F.sum("q").alias("q"), F.sum("v").alias("v")))


def realized_pnl(daily: DataFrame, catalog: DataFrame, today: dt.date,
                 span: str = "to_today") -> DataFrame:
    """Per (portfolio, type) in the catalog: both sides of the period and realized profit.

    `daily` is :func:`daily_trade_totals`. shelf_life is the days from first to
    last sell day; with ``span='to_today'`` a single sell day counts to today
    instead, with ``span='plain'`` it is 0. A missing side is 0 before profit
    is derived; divisions by 0 give null.
    """
    buy = F.col("is_buy")
    per = daily.groupBy("portfolio_id", "type_id").agg(
        F.count(F.when(buy, F.lit(1))).alias("buy_freq"),
        F.count(F.when(~buy, F.lit(1))).alias("sell_freq"),
        F.coalesce(F.sum(F.when(buy, F.col("q"))), F.lit(0)).cast("long").alias("buy_quantity"),
        F.coalesce(F.sum(F.when(~buy, F.col("q"))), F.lit(0)).cast("long").alias("sell_quantity"),
        F.coalesce(F.sum(F.when(buy, F.col("v"))).cast("double"), F.lit(0.0)).alias("buy_total_value"),
        F.coalesce(F.sum(F.when(~buy, F.col("v"))).cast("double"), F.lit(0.0))
        .alias("sell_total_value"),
        F.min(F.when(~buy, F.col("day"))).alias("first_sell"),
        F.max(F.when(~buy, F.col("day"))).alias("last_sell"))
    spread = F.datediff("last_sell", "first_sell")
    if span == "plain":
        shelf = F.coalesce(spread, F.lit(0))
    else:
        shelf = (F.when(F.col("first_sell").isNull(), F.lit(0))
                 .when(spread == 0, F.datediff(F.lit(today), F.col("first_sell")))
                 .otherwise(spread))
    out = (per.withColumn("shelf_life", shelf.cast("int"))
           .withColumn("buy_avg_price", F.coalesce(ratio("buy_total_value", "buy_quantity"), F.lit(0.0)))
           .withColumn("sell_avg_price", F.coalesce(ratio("sell_total_value", "sell_quantity"), F.lit(0.0)))
           .withColumn("profit_per_item", no_negative_zero(F.col("sell_avg_price") - F.col("buy_avg_price")))
           .withColumn("realized_profit", no_negative_zero(F.col("profit_per_item") * F.col("sell_quantity")))
           .withColumn("realized_velocity", ratio("sell_quantity", "shelf_life"))
           .withColumn("realized_ppd", ratio("realized_profit", "shelf_life"))
           .withColumn("realized_roi", no_negative_zero(ratio("realized_profit", "buy_total_value"))))
    return out.join(catalog.select("type_id", "type_name"), "type_id").select(*PNL_COLUMNS)


def own_order_totals(orders: DataFrame, characters: DataFrame) -> DataFrame:
    """Per (portfolio, location, type, side) of known characters' open orders.

    Columns n (orders), volume_remain, volume_total, price_sum and value
    (price x volume_remain), the money ones as exact decimals. Summed per
    character first, then mapped to portfolios, so a busy character never
    sends all its orders through one join task. A missing side flag means a
    sell order.
    """
    is_buy = F.coalesce(F.col("is_buy_order"), F.lit(False)).alias("is_buy")
    per_char = (orders.groupBy("character_id", "location_id", "type_id", is_buy)
                .agg(F.count(F.lit(1)).alias("n"),
                     F.sum("volume_remain").alias("volume_remain"),
                     F.sum("volume_total").alias("volume_total"),
                     F.sum(F.col("price").cast(DEC)).alias("price_sum"),
                     F.sum((F.col("price") * F.col("volume_remain")).cast(DEC)).alias("value")))
    return (per_char.join(portfolio_of(characters), "character_id")
            .groupBy("portfolio_id", "location_id", "type_id", "is_buy")
            .agg(*[F.sum(c).alias(c) for c in ("n", "volume_remain", "volume_total",
                                                "price_sum", "value")]))


def registered_catalog_orders(totals: DataFrame, markets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Order totals at a registered market and of a catalog type, with market and type names.

    The market directory is a fixed-size map and is broadcast; the catalog
    grows with the data and is left to the planner's size check.
    """
    return (totals.join(F.broadcast(markets.select("location_id", F.col("name").alias("market_name"))),
                        "location_id")
            .join(catalog.select("type_id", "type_name"), "type_id"))


def order_exposure(orders: DataFrame, sell_only: bool = False) -> DataFrame:
    """Per (portfolio, market name): open orders and value still listed.

    `orders` comes from :func:`registered_catalog_orders`. Orders at markets
    with a null name drop out; markets sharing a name form one row.
    """
    rows = orders.filter(F.col("market_name").isNotNull())
    if sell_only:
        rows = rows.filter(~F.col("is_buy"))
    return (rows.groupBy("portfolio_id", "market_name")
            .agg(F.sum("n").cast("long").alias("order_count"),
                 F.sum("value").cast("double").alias("unrealized_revenue")))


def open_positions(orders: DataFrame, pnl: DataFrame) -> DataFrame:
    """Per (portfolio, type): units listed, their value, and promised profit and return.

    `orders` comes from :func:`registered_catalog_orders`. buy_avg_price and
    shelf_life come from the realized rows; without one all derived figures
    are 0. With a zero buy price the return is null (infinite) unless the
    profit per item is also 0.
    """
    per = (orders.groupBy("portfolio_id", "type_id", "type_name")
           .agg(F.sum("volume_remain").cast("long").alias("volume_remain"),
                F.sum("value").cast("double").alias("remaining_order_value")))
    joined = per.join(pnl.select("portfolio_id", "type_id", "buy_avg_price", "shelf_life",
                                 F.lit(True).alias("has_pnl")),
                      ["portfolio_id", "type_id"], "left")
    has = F.col("has_pnl").isNotNull()
    sell_avg = F.coalesce(ratio("remaining_order_value", "volume_remain"), F.lit(0.0))
    buy_avg = F.coalesce(F.col("buy_avg_price"), F.lit(0.0))
    cppi = F.when(has, no_negative_zero(F.col("sell_avg_price") - buy_avg)).otherwise(F.lit(0.0))
    out = (joined.withColumn("sell_avg_price", sell_avg)
           .withColumn("buy_avg_price", buy_avg)
           .withColumn("shelf_life", F.coalesce(F.col("shelf_life"), F.lit(0)).cast("int"))
           .withColumn("current_profit_per_item", cppi)
           .withColumn("unrealized_profit",
                       no_negative_zero(F.col("current_profit_per_item") * F.col("volume_remain")))
           .withColumn("current_roi",
                       F.when(~has, F.lit(0.0))
                       .when(F.col("buy_avg_price") == 0,
                             F.when(F.col("current_profit_per_item") == 0, F.lit(0.0)))
                       .otherwise(no_negative_zero(F.col("current_profit_per_item")
                                                   / F.col("buy_avg_price")))))
    return out.select(*POSITION_COLUMNS)


def portfolio_kpis(pnl: DataFrame, positions: DataFrame) -> DataFrame:
    """One row of headline figures per portfolio; "late" means no purchase in the period."""
    bought = F.col("buy_quantity") > 0
    r = pnl.groupBy("portfolio_id").agg(
        exact_sum(F.when(bought, F.col("realized_profit"))).alias("ontime_realized_profit"),
        exact_sum(F.when(~bought, F.col("sell_total_value"))).alias("late_realized_revenue"),
        exact_sum("sell_total_value").alias("total_realized_revenue"))
    has_basis = F.col("buy_avg_price") > 0
    u = positions.groupBy("portfolio_id").agg(
        exact_sum(F.when(has_basis, F.col("unrealized_profit"))).alias("ontime_unrealized_profit"),
        exact_sum(F.when(F.col("buy_avg_price") == 0, F.col("remaining_order_value")))
        .alias("late_unrealized_revenue"),
        exact_sum("remaining_order_value").alias("total_unrealized_revenue"))
    def z(c):
        return F.coalesce(F.col(c), F.lit(0.0))

    j = r.join(u, "portfolio_id", "full")
    ontime_rev = z("total_realized_revenue") - z("late_realized_revenue")
    return j.select(
        "portfolio_id", z("ontime_realized_profit").alias("ontime_realized_profit"),
        z("late_realized_revenue").alias("late_realized_revenue"),
        z("total_realized_revenue").alias("total_realized_revenue"),
        no_negative_zero(ontime_rev).alias("ontime_realized_revenue"),
        F.when(ontime_rev > 0, z("ontime_realized_profit") / ontime_rev).otherwise(F.lit(0.0))
        .alias("ontime_realized_roi"),
        z("ontime_unrealized_profit").alias("ontime_unrealized_profit"),
        z("late_unrealized_revenue").alias("late_unrealized_revenue"),
        z("total_unrealized_revenue").alias("total_unrealized_revenue"))


def exposure_reconciliation(positions: DataFrame, exposure: DataFrame) -> DataFrame:
    """Per portfolio: open value by type against open value by market, and whether they agree."""
    p = positions.groupBy("portfolio_id").agg(exact_sum("remaining_order_value").alias("positions_total"))
    e = exposure.groupBy("portfolio_id").agg(exact_sum("unrealized_revenue").alias("exposure_total"))
    j = p.join(e, "portfolio_id", "full")
    pt = F.coalesce(F.col("positions_total"), F.lit(0.0))
    et = F.coalesce(F.col("exposure_total"), F.lit(0.0))
    return j.select("portfolio_id", pt.alias("positions_total"), et.alias("exposure_total"),
                    (round2(pt) == round2(et)).alias("agree"))


def positions_preview(positions: DataFrame, n: int = 5) -> DataFrame:
    """Each portfolio's `n` worst-return positions that have a cost basis.

    The window runs over the per-type positions, not over orders.
    """
    w = Window.partitionBy("portfolio_id").orderBy(F.col("current_roi").asc_nulls_last(),
                                                   F.col("type_id").asc())
    return (positions.filter(F.col("buy_avg_price") > 0)
            .withColumn("rank", F.row_number().over(w).cast("int"))
            .filter(F.col("rank") <= n)
            .select("portfolio_id", "rank", "type_id", "type_name", "buy_avg_price",
                    "current_roi", "unrealized_profit"))


def inventory_pnl(daily: DataFrame, orders: DataFrame, catalog: DataFrame) -> DataFrame:
    """The inventory model: per (portfolio, type) bought in the period, stock and profit.

    `daily` is :func:`daily_trade_totals` and `orders` :func:`own_order_totals`.
    Sells are counted in trades (not days). Listings are the portfolio's own
    orders grouped by catalog name (mean price, summed volumes) and joined by
    name. ppi = asp - abp, or the listing price - abp without sales; anything
    still missing is 0.
    """
    buy = F.col("is_buy")
    per = daily.groupBy("portfolio_id", "type_id").agg(
        F.coalesce(F.sum(F.when(buy, F.col("n"))), F.lit(0)).cast("long").alias("stock_freq"),
        F.sum(F.when(buy, F.col("q"))).cast("long").alias("total_stock"),
        F.sum(F.when(buy, F.col("v"))).cast("double").alias("total_cost"),
        F.coalesce(F.sum(F.when(~buy, F.col("n"))), F.lit(0)).cast("long").alias("sell_freq"),
        F.coalesce(F.sum(F.when(~buy, F.col("q"))), F.lit(0)).cast("long").alias("stock_sold"),
        F.coalesce(F.sum(F.when(~buy, F.col("v"))).cast("double"), F.lit(0.0)).alias("total_revenue"))
    per = per.filter(F.col("stock_freq") > 0)
    names = catalog.select("type_id", "type_name")
    listings = (orders.join(names, "type_id")
                .groupBy("portfolio_id", "type_name")
                .agg((F.sum("price_sum").cast("double") / F.sum("n")).alias("price"),
                     F.sum("volume_remain").cast("long").alias("volume_remain"),
                     F.sum("volume_total").cast("long").alias("volume_total")))
    j = (per.join(names, "type_id", "left")
         .join(listings, ["portfolio_id", "type_name"], "left"))
    abp = ratio("total_cost", "total_stock")
    asp = F.when(F.col("stock_sold") != 0, F.col("total_revenue") / F.col("stock_sold"))
    sold_ppi = asp - abp
    ppi = F.coalesce(sold_ppi, F.col("price") - abp, F.lit(0.0))
    on_hand = F.col("total_stock") - F.col("stock_sold")
    return j.select(
        "portfolio_id", "type_id", "type_name", "stock_freq", "total_stock", "total_cost",
        "sell_freq", "stock_sold", "total_revenue", on_hand.alias("on_hand"),
        F.coalesce(abp, F.lit(0.0)).alias("abp"), F.coalesce(asp, F.lit(0.0)).alias("asp"),
        no_negative_zero(ppi).alias("ppi"),
        no_negative_zero(ppi * on_hand).alias("up"),
        no_negative_zero(F.coalesce(sold_ppi * F.col("stock_sold"), F.lit(0.0))).alias("rp"),
        F.coalesce("price", F.lit(0.0)).alias("price"),
        F.coalesce("volume_remain", F.lit(0)).cast("long").alias("volume_remain"),
        F.coalesce("volume_total", F.lit(0)).cast("long").alias("volume_total"))


def inventory_totals(inventory: DataFrame) -> DataFrame:
    """Per portfolio: total realized and unrealized profit of the inventory model."""
    return inventory.groupBy("portfolio_id").agg(exact_sum("rp").alias("total_rp"),
                                                 exact_sum("up").alias("total_up"))


def inventory_exposure(orders: DataFrame, markets: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per (portfolio, named market): catalog orders counted, all orders valued.

    `orders` is :func:`own_order_totals`.
    """
    named = markets.filter(F.col("name").isNotNull()).select("location_id",
                                                             F.col("name").alias("market_name"))
    known = catalog.select("type_id", F.lit(True).alias("in_catalog"))
    rows = (orders.join(F.broadcast(named), "location_id")
            .join(known, "type_id", "left"))
    return (rows.groupBy("portfolio_id", "market_name")
            .agg(F.coalesce(F.sum(F.when(F.col("in_catalog"), F.col("n"))), F.lit(0)).cast("long")
                 .alias("order_count"),
                 F.sum("value").cast("double").alias("unrealized_revenue")))
