"""Trading jobs against plain replays of the same rules, row by row."""

from __future__ import annotations

import os
from collections import defaultdict

import pytest

from tradelens.operators.portfolio import portfolio_of
from tradelens.plans import market, trading
from tradelens.plans.common import tables

from conftest import data_dir


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def root(request):
    return os.path.join(data_dir(), request.param)


def rows(df):
    return [r.asDict() for r in df.collect()]


def test_lots_match_a_replay_of_the_trades(spark, root):
    t = tables(spark, root)
    owner = {r["character_id"]: r["portfolio_id"] for r in rows(portfolio_of(t.characters))}
    trades = {r["transaction_id"]: r for r in rows(t.wallet_transactions)}.values()
    stock, want = defaultdict(list), {}
    for r in sorted(trades, key=lambda r: (r["date"], not r["is_buy"], r["transaction_id"])):
        if r["character_id"] not in owner or r["quantity"] <= 0:
            continue
        queue, left = stock[owner[r["character_id"]], r["type_id"]], r["quantity"]
        if r["is_buy"]:
            queue.append([r, left])
            continue
        while left and queue:
            units = min(left, queue[0][1])
            want[queue[0][0]["transaction_id"], r["transaction_id"]] = units
            left -= units
            queue[0][1] -= units
            if not queue[0][1]:
                queue.pop(0)
    lots = rows(trading.trade_lots(spark, root))
    assert {(r["buy_transaction_id"], r["sell_transaction_id"]): r["quantity"] for r in lots} == want
    profits = sum(r["profit"] for r in rows(trading.haul_profits(spark, root)))
    assert profits == pytest.approx(sum(r["profit"] for r in lots))


def test_arbitrage_matches_selling_unit_by_unit(spark, root):
    t = tables(spark, root)
    hubs = {r["location_id"] for r in rows(trading._hubs(t))}
    orders = {}
    for r in rows(t.market_orders):
        if r["location_id"] in hubs and r["region_id"] is not None:
            key = r["location_id"], r["type_id"], r["is_buy_order"], r["order_id"]
            price, units = orders.get(key, (r["price"], r["volume_remain"]))
            orders[key] = min(price, r["price"]), min(units, r["volume_remain"])
    books = defaultdict(list)
    for (location, kind, buy, _), (price, units) in orders.items():
        if units >= 1:
            books[location, kind, buy].append([price, units])
    want = {}
    for (a, kind, buy), offers in books.items():
        for b in hubs - {a} if not buy else ():
            asks, bids = sorted(map(tuple, offers)), sorted(map(tuple, books.get((b, kind, True), [])), reverse=True)
            i = j = taken_i = taken_j = units = 0
            profit = 0.0
            while i < len(asks) and j < len(bids) and bids[j][0] > asks[i][0]:
                n = min(asks[i][1] - taken_i, bids[j][1] - taken_j)
                units, profit = units + n, profit + n * (bids[j][0] - asks[i][0])
                taken_i, taken_j = taken_i + n, taken_j + n
                if taken_i == asks[i][1]:
                    i, taken_i = i + 1, 0
                if taken_j == bids[j][1]:
                    j, taken_j = j + 1, 0
            if units:
                want[kind, a, b] = units, pytest.approx(profit, abs=0.01)
    got = {(r["type_id"], r["from_location_id"], r["to_location_id"]): (r["units"], r["profit"])
           for r in rows(trading.hub_arbitrage(spark, root))}
    assert got == want


def test_rivals_of_own_orders(spark, root):
    t = tables(spark, root)
    owner = {r["character_id"]: r["portfolio_id"] for r in rows(portfolio_of(t.characters))}
    own = [r for r in rows(t.character_orders) if r["character_id"] in owner]
    ids = defaultdict(set)
    for r in own:
        ids[owner[r["character_id"]]].add(r["order_id"])
    orders = rows(t.market_orders)
    has_own = {r["location_id"] for r in orders if r["region_id"] is None}
    book = defaultdict(dict)
    for r in orders:
        if not r["is_buy_order"] and (r["region_id"] is None) == (r["location_id"] in has_own):
            level = book[r["location_id"], r["type_id"]]
            price, units = level.get(r["order_id"], (r["price"], r["volume_remain"]))
            level[r["order_id"]] = min(price, r["price"]), min(units, r["volume_remain"])
    want = {}
    for r in own:
        if not r["is_buy_order"]:
            rivals = [v for k, v in book[r["location_id"], r["type_id"]].items() if k not in ids[owner[r["character_id"]]]]
            best = min((p for p, _ in rivals), default=None)
            want[r["order_id"]] = (len(rivals), best, best is not None and best < r["price"],
                                   sum(u for p, u in rivals if p < r["price"]))
    got = {r["order_id"]: (r["rivals"], r["best_rival_price"], r["undercut"], r["units_ahead"])
           for r in rows(trading.undercut_orders(spark, root))}
    assert got == want


def test_forecast_is_no_worse_than_the_latest_price(spark):
    root = os.path.join(data_dir(), "sf0.01")
    days = defaultdict(list)
    for r in rows(tables(spark, root).market_history.select("region_id", "type_id", "date", "average").filter("average is not null")):
        days[r["region_id"], r["type_id"], str(r["date"])].append(r["average"])
    price = {k: sum(v) / len(v) for k, v in days.items()}
    latest = {}
    for (region, kind, day), p in sorted(price.items(), key=lambda x: x[0][2]):
        if day <= trading.FORECAST_FROM:
            latest[region, kind] = p
    error = naive = 0.0
    forecasts = rows(trading.price_forecast(spark, root))
    for r in forecasts:
        key = r["region_id"], r["type_id"]
        if actual := price.get((*key, str(r["date"]))):
            error += abs(r["predicted_price"] - actual) / actual
            naive += abs(latest[key] - actual) / actual
    assert forecasts and error <= naive


def test_one_route_gives_the_rows_of_the_single_route_job(spark, root):
    routes = rows(spark.read.parquet(f"{root}/routes.parquet").orderBy("route_id").limit(3))
    many = rows(trading.import_opportunities_many_routes(spark, root))
    for route in routes:
        one = rows(market.import_opportunities(spark, root, hub_system_id=route["hub_system_id"], destination_id=route["location_id"]))
        assert ({(r["type_id"], r["hub_min_price"], r["ppd"], r["dso"]) for r in many if r["route_id"] == route["route_id"]}
                == {(r["type_id"], r["hub_min_price"], r["ppd"], r["dso"]) for r in one})


def test_best_hub_lies_outside_the_region_and_is_cheapest(spark, root):
    t = tables(spark, root)
    hubs = {r["location_id"]: r["region_id"] for r in rows(trading._hubs(t))}
    region = {r["location_id"]: r["region_id"] for r in rows(trading.markets(t))}
    price = {}
    for r in rows(t.market_orders):
        if r["location_id"] in hubs and r["region_id"] is not None and not r["is_buy_order"]:
            key = r["type_id"], r["location_id"]
            price[key] = min(price.get(key, r["price"]), r["price"])
    for r in rows(trading.import_best_hub(spark, root)):
        offers = [(p, hub) for (kind, hub), p in price.items() if kind == r["type_id"] and hubs[hub] != region[r["location_id"]]]
        assert min(offers) == (r["hub_min_price"], r["hub_location_id"])


def test_quotes_change_only_the_rush_quote(spark, root):
    quotes = {r["basket_id"]: r["rush_price"] for r in rows(spark.read.parquet(f"{root}/quotes.parquet"))}
    plain = {r["location_id"]: r for r in rows(market.basket_appraisal(spark, root))}
    for r in rows(trading.basket_appraisal_with_quotes(spark, root)):
        quote = quotes.get(r["location_id"])
        assert r == {**plain[r["location_id"]], "rush_quote": None if quote is None else int(quote + 0.5)}
