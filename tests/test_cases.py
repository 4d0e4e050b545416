"""Hand-worked cases of the report rules, on small tables built here (made-up values)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tradelens.operators import activity, books, catalog, history, hubs, portfolio, refresh, routes
from tradelens.sources.tables import (
    CHARACTER_ORDERS, CHARACTERS, ITEM_TYPES, KILL_DETAILS, KILL_INDEX, MARKET_HISTORY, MARKET_ORDERS,
    PACKED_VOLUMES, WALLET_TRANSACTIONS,
)

from conftest import frame, ts

TODAY = dt.date(2024, 3, 15)
AS_OF = ts("2024-03-15 12:00")


def by(df, key):
    return {r[key]: r for r in df.collect()}


def test_c1_catalog_filter_and_packed_volume(spark):
    types = frame(spark, ITEM_TYPES, [
        dict(type_id=1, type_name="Widget", volume=100.0, published=True, market_group_id=5, group_id=1),
        dict(type_id=2, type_name="Widget Blueprint", volume=1.0, published=True, market_group_id=5, group_id=1),
        dict(type_id=3, type_name="Hunter Drone", volume=1.0, published=True, market_group_id=5, group_id=1),
        dict(type_id=4, type_name="skin cream", volume=1.0, published=True, market_group_id=5, group_id=1,
             description="None"),
        dict(type_id=5, type_name="Hidden", volume=1.0, published=False, market_group_id=5, group_id=1),
        dict(type_id=6, type_name="Loose", volume=1.0, published=True, market_group_id=None, group_id=1),
        dict(type_id=7, type_name="None", volume=1.0, published=True, market_group_id=5, group_id=1),
    ])
    packed = frame(spark, PACKED_VOLUMES, [dict(type_id=1, volume=10.0), dict(type_id=99, volume=3.0)])
    out = by(catalog.item_catalog(types, packed), "type_id")
    assert set(out) == {1, 4}
    assert out[1]["volume"] == 10.0
    assert out[4]["description"] is None and out[4]["type_name"] == "skin cream"


def history_rows(spark):
    return frame(spark, MARKET_HISTORY, [
        dict(date=dt.date(2024, 3, 7), region_id=10, type_id=1, average=100.0, volume=10),
        dict(date=dt.date(2024, 3, 13), region_id=10, type_id=1, average=120.0, volume=7),
    ])


def test_c2_velocity_divides_by_own_age(spark):
    v = history.market_velocity(history_rows(spark), TODAY).first()
    assert (v["agg_vol"], v["records"], v["list_date"]) == (17, 2, dt.date(2024, 3, 7))
    assert v["last_price_avg"] == 120.0
    assert v["velocity"] == 2.12          # 17 / 8 = 2.125, half to even
    assert v["sale_chance"] == 0.25


def test_last_average_skips_null_and_takes_largest_on_the_latest_day(spark):
    h = frame(spark, MARKET_HISTORY, [
        dict(date=dt.date(2024, 3, 7), region_id=10, type_id=1, average=100.0, volume=1),
        dict(date=dt.date(2024, 3, 9), region_id=10, type_id=1, average=90.0, volume=1),
        dict(date=dt.date(2024, 3, 9), region_id=10, type_id=1, average=95.0, volume=1),
        dict(date=dt.date(2024, 3, 10), region_id=10, type_id=1, average=None, volume=1),
    ])
    assert history.market_velocity(h, TODAY).first()["last_price_avg"] == 95.0


def order(**kw):
    base = dict(type_id=1, is_buy_order=False, volume_remain=1, volume_total=1, min_volume=1,
                duration=90, issued=ts("2024-03-01 00:00"), range="region", page=1)
    base.update(kw)
    return base


def route_inputs(spark, hub_orders, dest_orders, history_df):
    orders = frame(spark, MARKET_ORDERS, hub_orders + dest_orders)
    velocity = history.market_velocity(history_df, TODAY)
    prices = routes.hub_prices(orders.filter(F.col("region_id") == 20))
    stock = books.book_sell_summary(orders.filter(F.col("location_id") == 500))
    cat = spark.createDataFrame([(1, "Widget")], "type_id long, type_name string")
    route = spark.createDataFrame([(500, 10, 20)], "location_id long, dest_region_id long, hub_key long")
    return route, velocity, prices, stock, cat


def hub_and_dest(spark):
    hub = [order(order_id=1, region_id=20, system_id=2, location_id=900, price=80.0),
           order(order_id=2, region_id=20, system_id=2, location_id=900, price=90.0),
           order(order_id=3, region_id=20, system_id=2, location_id=900, price=50.0, is_buy_order=True)]
    dest = [order(order_id=4, location_id=500, price=150.0, volume_remain=4),
            order(order_id=5, location_id=500, price=160.0, volume_remain=6)]
    return hub, dest


def test_c3_import_opportunity_metrics(spark):
    hub, dest = hub_and_dest(spark)
    r, v, p, s, c = route_inputs(spark, hub, dest, history_rows(spark))
    row = routes.import_opportunities(r, v, p, s, c, max_dso=30, min_chance=0.03, min_records=1).first()
    assert row["hub_min_price"] == 80.0
    assert (row["stock_remaining"], row["order_count"]) == (10, 2)
    assert (row["dso"], row["ppi"], row["rr"], row["ppd"]) == (4.72, 40.0, 0.5, 84.8)


def test_c4_screen_with_zero_thresholds(spark):
    hub, dest = hub_and_dest(spark)
    empty = history_rows(spark).limit(0)
    # (a) hub stock and no history: kept with zero metrics
    r, v, p, s, c = route_inputs(spark, hub, [], empty)
    rows = routes.import_opportunities(r, v, p, s, c, max_dso=5, min_chance=0, min_records=0).collect()
    assert len(rows) == 1 and (rows[0]["dso"], rows[0]["ppi"], rows[0]["ppd"], rows[0]["velocity"]) == (0, 0, 0, 0)
    # (b) no hub stock: dropped
    r, v, p, s, c = route_inputs(spark, [], dest, history_rows(spark))
    assert routes.import_opportunities(r, v, p, s, c, max_dso=5, min_chance=0, min_records=0).count() == 0
    # (c) velocity 0 with local stock: infinite days of stock, dropped
    zero = frame(spark, MARKET_HISTORY, [dict(date=dt.date(2024, 3, 7), region_id=10, type_id=1,
                                             average=100.0, volume=0)])
    r, v, p, s, c = route_inputs(spark, hub, dest, zero)
    assert routes.import_opportunities(r, v, p, s, c, max_dso=5, min_chance=0, min_records=0).count() == 0


def trades_frame(spark, records):
    tx = frame(spark, WALLET_TRANSACTIONS, [
        dict(transaction_id=i, character_id=1, date=ts(d), type_id=t, location_id=1, client_id=1,
             is_buy=b, is_personal=False, quantity=q, unit_price=p, journal_ref_id=i)
        for i, (d, t, b, q, p) in enumerate(records)])
    chars = frame(spark, CHARACTERS, [dict(character_id=1, character_name="Trader", link_token="g1",
                                           created_date=ts("2020-01-01 00:00"))])
    trades = portfolio.trades_in_period(tx, dt.date(2024, 3, 1), TODAY)
    return portfolio.daily_trade_totals(trades, chars)


CAT3 = [(1, "Five"), (2, "Six A"), (3, "Six B"), (4, "Untraded")]

C5 = [("2024-03-02 10:00", 1, True, 10, 5.0), ("2024-03-02 11:00", 1, True, 10, 7.0),
      ("2024-03-05 10:00", 1, False, 5, 10.0), ("2024-03-10 10:00", 1, False, 5, 12.0)]
C6 = [("2024-03-12 10:00", 2, False, 2, 30.0), ("2024-03-12 10:00", 3, True, 3, 4.0)]


def pnl_rows(spark, records):
    cat = spark.createDataFrame(CAT3, "type_id long, type_name string")
    return portfolio.realized_pnl(trades_frame(spark, records), cat, TODAY)


def test_c5_realized_profit(spark):
    r = by(pnl_rows(spark, C5), "type_id")[1]
    assert (r["buy_freq"], r["sell_freq"], r["buy_avg_price"], r["sell_avg_price"]) == (1, 2, 6.0, 11.0)
    assert (r["shelf_life"], r["realized_profit"], r["realized_velocity"], r["realized_ppd"]) == (5, 50.0, 2.0, 10.0)
    assert r["realized_roi"] == pytest.approx(50 / 120)


def test_c6_one_sided_trades(spark):
    out = by(pnl_rows(spark, C6), "type_id")
    a, b = out[2], out[3]
    assert (a["shelf_life"], a["realized_profit"], a["realized_ppd"], a["realized_roi"]) == (3, 60.0, 20.0, None)
    assert (b["profit_per_item"], b["realized_profit"], b["realized_velocity"], b["realized_ppd"],
            b["realized_roi"]) == (-4.0, 0.0, None, None, 0.0)
    assert str(b["realized_profit"]) == "0.0"


def test_c7_positions_and_kpis(spark):
    pnl = pnl_rows(spark, C5 + C6)
    orders = spark.createDataFrame(
        [("g1", 1, "Five", 10, Decimal(90)), ("g1", 2, "Six A", 1, Decimal(40)),
         ("g1", 4, "Untraded", 2, Decimal(10))],
        "portfolio_id string, type_id long, type_name string, volume_remain long, value decimal(38,6)")
    pos = by(portfolio.open_positions(orders, pnl), "type_id")
    assert [pos[t]["unrealized_profit"] for t in (1, 2, 4)] == [30.0, 40.0, 0.0]
    assert [pos[t]["current_roi"] for t in (1, 2, 4)] == [0.5, None, 0.0]
    k = portfolio.portfolio_kpis(pnl, portfolio.open_positions(orders, pnl)).first()
    assert (k["ontime_realized_profit"], k["ontime_realized_revenue"]) == (50.0, 110.0)
    assert k["ontime_realized_roi"] == pytest.approx(50 / 110)
    assert (k["ontime_unrealized_profit"], k["late_realized_revenue"], k["late_unrealized_revenue"]) == (30.0, 60.0, 50.0)
    assert (k["total_realized_revenue"], k["total_unrealized_revenue"]) == (170.0, 140.0)


def test_c8_periods():
    assert portfolio.period_bounds(TODAY, 7) == (dt.date(2024, 3, 9), TODAY)
    assert portfolio.period_bounds(TODAY, 99) == (dt.date(2024, 3, 1), TODAY)
    assert portfolio.period_bounds(TODAY, 99, include_first_day=False) == (dt.date(2024, 3, 2), TODAY)


def test_c9_regional_hub_ties_go_to_lowest_id(spark):
    rows = [order(order_id=i, region_id=7, system_id=70 + loc, location_id=loc, price=1.0)
            for i, loc in enumerate([9, 9, 3, 3, 5])]
    orders = frame(spark, MARKET_ORDERS, rows)
    locs = spark.createDataFrame([(9, "Nine", 1, 79, True), (3, "Three", 1, 73, True), (5, "Five", 1, 75, True)],
                                 "location_id long, name string, type_id long, system_id long, is_station boolean")
    systems = spark.createDataFrame([(73, "S", 1, 7, "Region Seven", 0.5, None)],
                                    "system_id long, system_name string, constellation_id long, region_id long, "
                                    "region_name string, security double, security_class string")
    h = hubs.regional_hubs(orders, locs, systems).first()
    assert (h["location_id"], h["hub_regional_order_ratio"], h["hub_system_id"]) == (3, 40.0, 73)
    assert (h["regional_order_count"], h["hub_total_orders"], h["location_name"]) == (5, 2, "Three")


def test_c10_hourly_series_and_quiet_hours(spark):
    times = ["2024-03-11 08:10", "2024-03-11 08:50", "2024-03-11 11:05"]
    idx = spark.createDataFrame([(i, 1, 1, (f"h{i}", None, None, None, None, None, None)) for i in range(3)],
                                KILL_INDEX)
    det = frame(spark, KILL_DETAILS, [dict(killmail_id=i, hash=f"h{i}", killmail_time=ts(t),
                                           solar_system_id=1, victim_ship_type_id=1, attacker_count=1)
                                      for i, t in enumerate(times)])
    events = activity.enriched_kills(idx, det)
    series = activity.hourly_series(activity.hourly_counts(events))
    assert [r["event_count"] for r in series.orderBy("hour_start").collect()] == [2, 0, 0, 1]
    quiet = sorted((r["hour"], r["empty_hours"]) for r in activity.quiet_by_hour(series).collect())
    assert quiet == [(9, 1), (10, 1)]
    assert [r["weekday"] for r in activity.quiet_by_weekday(series).collect()] == [0]
    assert activity.matching_hours(series, 0, 9).count() == 1


def test_c11_shopping_list_and_basket(spark):
    opp = spark.createDataFrame([(1, 1, "Widget", 2.5, 120.9, 80.0, 10.0)],
                                "location_id long, type_id long, type_name string, velocity double, "
                                "last_price_avg double, hub_min_price double, volume double")
    line = routes.shopping_list(opp).first()
    assert (line["quantity"], line["line"]) == (3, "Widget 3")
    b = routes.basket_appraisal(opp).first()
    assert (b["cost"], b["revenue"], b["profit"], b["packed_volume"], b["freight"]) == (240.0, 240.0, 0.0, 30.0, 10502)
    assert b["rush_quote"] is None and b["roi_pct"] == 0
    single = routes.basket_appraisal(opp, single_quantity=True).first()
    assert single["revenue"] == 360.0
    quotes = spark.createDataFrame([(1, 1234.5)], "location_id long, rush_price double")
    assert routes.basket_appraisal(opp, quotes=quotes).first()["rush_quote"] == 1235


def test_c12_rebase_and_splice_windows(spark):
    days = [dt.date(2023, 12, 1) + dt.timedelta(days=i) for i in range(106)]
    raw = frame(spark, MARKET_HISTORY, [dict(date=d, region_id=1, type_id=1, average=1.0, volume=1)
                                        for d in days])
    rebased = history.rebase_window(raw, TODAY)
    got = sorted(r["date"] for r in rebased.collect())
    assert (got[0], got[-1], len(got)) == (dt.date(2023, 12, 16), dt.date(2024, 3, 13), 89)
    spliced = history.splice_history(rebased, raw, TODAY, dt.date(2024, 3, 13))
    got = sorted(r["date"] for r in spliced.collect())
    assert (got[0], got[-1], len(got)) == (dt.date(2023, 12, 17), dt.date(2024, 3, 14), 89)
    assert got.count(dt.date(2024, 3, 13)) == 1
    assert history.splice_history(rebased, raw, TODAY, TODAY).count() == rebased.count()


def test_c13_expiry_in_whole_seconds(spark):
    markets = spark.createDataFrame([(1,), (2,), (3,)], "location_id long")
    exp = spark.createDataFrame([(1, None), (2, ts("2024-03-15 12:00:00")), (3, ts("2024-03-15 12:00:01"))],
                                "location_id long, orders_expiry timestamp")
    out = by(refresh.stale_markets(markets, exp, AS_OF, None), "location_id")
    assert [out[i]["orders_due"] for i in (1, 2, 3)] == [True, True, False]
    assert all(out[i]["history_due"] for i in (1, 2, 3))


def test_book_choice_prefers_own_book(spark):
    rows = [order(order_id=1, region_id=5, system_id=1, location_id=7, price=10.0, volume_remain=3),
            order(order_id=1, location_id=7, price=10.0, volume_remain=2, page=2),
            order(order_id=2, region_id=5, system_id=1, location_id=8, price=11.0, volume_remain=4)]
    out = {r["location_id"]: r for r in books.book_sell_summary(frame(spark, MARKET_ORDERS, rows)).collect()}
    assert out[7]["stock_remaining"] == 2 and out[8]["stock_remaining"] == 4


def test_linked_wallets_never_group_null_tokens(spark):
    chars = frame(spark, CHARACTERS, [dict(character_id=1, character_name="A", link_token=None),
                                      dict(character_id=2, character_name="B", link_token=None),
                                      dict(character_id=3, character_name="C", link_token="t")])
    wallets = spark.createDataFrame([(3, 5.0)], "character_id long, balance double")
    out = by(portfolio.linked_wallets(chars, wallets), "character_id")
    assert [out[i]["portfolio_id"] for i in (1, 2, 3)] == ["1", "2", "t"]
    assert out[1]["balance"] is None and out[3]["balance"] == 5.0


def accounts(spark):
    return frame(spark, CHARACTERS, [{"character_id": 1, "character_name": "A", "link_token": "p"},
                                     {"character_id": 2, "character_name": "B", "link_token": "p"}])


def test_inventory_without_sales_negative_stock_and_shared_names(spark):
    names = spark.createDataFrame([(10, "Ore"), (11, "Ore"), (12, "Gas")], "type_id long, type_name string")
    day = ts("2026-10-20 08:00")
    trades = frame(spark, WALLET_TRANSACTIONS, [
        {"transaction_id": 1, "character_id": 1, "date": day, "type_id": 10, "is_buy": True, "quantity": 4, "unit_price": 5.0},
        {"transaction_id": 2, "character_id": 2, "date": day, "type_id": 11, "is_buy": True, "quantity": 2, "unit_price": 3.0},
        {"transaction_id": 3, "character_id": 1, "date": day, "type_id": 11, "is_buy": False, "quantity": 5, "unit_price": 7.0},
        {"transaction_id": 4, "character_id": 1, "date": day, "type_id": 12, "is_buy": False, "quantity": 1, "unit_price": 9.0}])
    orders = frame(spark, CHARACTER_ORDERS, [
        {"order_id": 1, "character_id": 1, "type_id": 10, "location_id": 9, "price": 8.0, "volume_remain": 1, "volume_total": 2},
        {"order_id": 2, "character_id": 2, "type_id": 11, "location_id": 9, "price": 10.0, "volume_remain": 3, "volume_total": 4}])
    people = accounts(spark)
    trades = portfolio.trades_in_period(trades, dt.date(2026, 10, 11), dt.date(2026, 11, 2))
    got = by(portfolio.inventory_pnl(portfolio.daily_trade_totals(trades, people),
                                     portfolio.own_order_totals(orders, people), names), "type_id")
    assert set(got) == {10, 11}  # gas was never bought
    ore, other = got[10], got[11]
    # No sales: the mean listing price of both ores, 9, stands in for the sale price.
    assert (ore["on_hand"], ore["abp"], ore["asp"], ore["ppi"], ore["up"], ore["rp"]) == (4, 5.0, 0.0, 4.0, 16.0, 0.0)
    # More sold than bought: the stock is negative, and so is the profit still to come.
    assert (other["on_hand"], other["ppi"], other["up"], other["rp"]) == (-3, 4.0, -12.0, 20.0)
    assert (ore["price"], ore["volume_remain"], ore["volume_total"]) == (other["price"], other["volume_remain"], 6) == (9.0, 4, 6)


def test_exposure_joins_markets_of_one_name_and_drops_unnamed_ones(spark):
    orders = frame(spark, CHARACTER_ORDERS, [
        {"order_id": i, "character_id": 1 + i % 2, "type_id": kind, "location_id": place, "price": 2.0, "volume_remain": i,
         "volume_total": 9, "is_buy_order": side}
        for i, kind, place, side in ((1, 10, 7, None), (2, 10, 8, True), (3, 10, 9, None), (4, 99, 7, None), (5, 10, 6, None))])
    places = spark.createDataFrame([(7, "Hub"), (8, "Hub"), (9, None)], "location_id long, name string")
    names = spark.createDataFrame([(10, "Ore")], "type_id long, type_name string")
    rows = portfolio.registered_catalog_orders(portfolio.own_order_totals(orders, accounts(spark)), places, names)
    assert [tuple(r) for r in portfolio.order_exposure(rows).collect()] == [("p", "Hub", 2, 6.0)]
    assert [tuple(r) for r in portfolio.order_exposure(rows, sell_only=True).collect()] == [("p", "Hub", 1, 2.0)]


def test_kept_order_row_has_lowest_page_then_volume_then_price(spark):
    rows = [{"order_id": 1, "region_id": 5, "page": page, "volume_remain": volume, "price": price}
            for page, volume, price in ((2, 1, 1.0), (1, 4, 9.0), (1, 3, 8.0), (1, 3, 7.0))]
    rows.append({"order_id": 1, "page": 3, "volume_remain": 9, "price": 9.0})
    kept, dropped = books.dedupe_order_book(frame(spark, MARKET_ORDERS, rows))
    assert {(r["book"], r["page"], r["volume_remain"], r["price"], r["copies"]) for r in kept.collect()} == {
        ("region", 1, 3, 7.0, 4), ("own", 3, 9, 9.0, 1)}
    assert dropped.count() == 3
