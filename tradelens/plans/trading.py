"""Trading jobs: lots and hauls of past trades, hub arbitrage, undercut orders, routes and forecasts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.operators import books, hubs, routes, trading
from tradelens.operators.history import market_velocity, rebase_window
from tradelens.operators.portfolio import portfolio_of
from tradelens.plans import market
from tradelens.plans.common import AS_OF, as_of_and_today, catalog, markets, tables
from tradelens.sources.tables import Tables

FORECAST_FROM = "2026-10-25"  # the last day whose prices the default forecast may use


def _hubs(t: Tables) -> DataFrame:
    return hubs.regional_hubs(t.market_orders, t.locations, t.solar_systems)


def _ids(rows: DataFrame, column: str) -> list[int]:
    """The distinct ids of a map table or hub list: a bounded parameter of the main plan."""
    return sorted(r[0] for r in rows.select(column).distinct().collect())


def _lots(t: Tables) -> DataFrame:
    return trading.trade_lots(t.wallet_transactions, portfolio_of(t.characters))


def trade_lots(spark: SparkSession, root: str) -> DataFrame:
    """Every sale matched to the purchases it was served from, oldest first."""
    return _lots(tables(spark, root)).drop("from_location_id", "to_location_id")


def haul_profits(spark: SparkSession, root: str) -> DataFrame:
    """What goods bought at one location and sold at another cost, brought in and how long they were held."""
    t = tables(spark, root)
    return trading.haul_profits(_lots(t), markets(t))


def hub_arbitrage(spark: SparkSession, root: str) -> DataFrame:
    """Goods that sell at once at another trade hub for more than they cost at this one."""
    t = tables(spark, root)
    return trading.hub_arbitrage(t.market_orders, _ids(_hubs(t), "location_id"))


def undercut_orders(spark: SparkSession, root: str, as_of=AS_OF) -> DataFrame:
    """Own sell orders with cheaper rivals at their market, and how long they need to sell."""
    t = tables(spark, root)
    _, today = as_of_and_today(as_of)
    return trading.undercut_orders(t.character_orders, portfolio_of(t.characters), t.market_orders,
                                   market_velocity(rebase_window(t.market_history, today), today))


def import_best_hub(spark: SparkSession, root: str, as_of=AS_OF, max_dso: float = 30, min_chance: float = 0.03,
                    min_records: int = 3) -> DataFrame:
    """For every market, what is worth importing from the cheapest trade hub outside its region."""
    t = tables(spark, root)
    _, today = as_of_and_today(as_of)
    destinations = markets(t).filter("region_id is not null").select(
        "location_id", F.col("region_id").alias("dest_region_id"), F.col("region_id").alias("hub_key"))
    prices = trading.cheapest_outside(t.market_orders, _hubs(t), _ids(destinations, "dest_region_id"))
    found = routes.import_opportunities(
        destinations, market_velocity(rebase_window(t.market_history, today), today), prices.drop("hub_location_id"),
        books.book_sell_summary(t.market_orders), catalog(t), max_dso, min_chance, min_records, keep=("hub_key",))
    return found.join(prices.select("hub_key", "type_id", "hub_location_id"), ["hub_key", "type_id"]).select(
        "location_id", "type_id", "hub_location_id", *routes.OPPORTUNITY_COLUMNS[1:])


def import_opportunities_many_routes(spark: SparkSession, root: str, as_of=AS_OF, max_dso: float = 30,
                                     min_chance: float = 0.03, min_records: int = 3) -> DataFrame:
    """Import opportunities of every route in the routes table, each with its own hub system and destination."""
    t = tables(spark, root)
    _, today = as_of_and_today(as_of)
    wanted = (spark.read.parquet(f"{root.rstrip('/')}/routes.parquet")
              .join(F.broadcast(markets(t).select("location_id", F.col("region_id").alias("dest_region_id"))), "location_id")
              .join(F.broadcast(t.solar_systems.select(F.col("system_id").alias("hub_system_id"), F.col("region_id").alias("hub_key"))),
                    "hub_system_id"))
    found = routes.import_opportunities(
        wanted.select("location_id", "dest_region_id", "hub_key").distinct(),
        market_velocity(rebase_window(t.market_history, today), today), routes.hub_prices(t.market_orders),
        books.book_sell_summary(t.market_orders), catalog(t), max_dso, min_chance, min_records, keep=("hub_key",))
    return found.join(F.broadcast(wanted.select("route_id", "location_id", "hub_system_id", "hub_key")), ["location_id", "hub_key"]).select(
        "route_id", "type_id", "location_id", "hub_system_id", *routes.OPPORTUNITY_COLUMNS[1:])


def basket_appraisal_with_quotes(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Basket appraisal with the courier's quote for each destination, from the quotes table."""
    quotes = spark.read.parquet(f"{root.rstrip('/')}/quotes.parquet").select(F.col("basket_id").alias("location_id"), "rush_price")
    return market.basket_appraisal(spark, root, quotes=quotes, **kwargs)


def price_forecast(spark: SparkSession, root: str, last_day: str = FORECAST_FROM, horizon: int = 7) -> DataFrame:
    """Each region's price of an item over the coming week, from prices up to `last_day`."""
    return trading.price_forecast(tables(spark, root).market_history, dt.date.fromisoformat(last_day), horizon)
