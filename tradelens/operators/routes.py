"""Import routes: what to buy at a hub and haul to a destination market.

A route is a destination market plus a hub. Many routes are computed in one
pass: ``routes`` is a DataFrame with one row per route, holding

* ``location_id``      the destination market,
* ``dest_region_id``   its region, whose history gives the sales figures,
* ``hub_key``          what the hub price is keyed on: the hub's region id
                       (prices anywhere in the hub's region) or the hub
                       station's location id (prices at the station only).

The number of routes is bounded by the number of markets, a fixed-size map
table, so the routes are broadcast; every fact table stays partitioned by its
own keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import (
    exact_sum, list_line, no_negative_zero, ratio, round2, round_half_up, trunc_toward_zero,
)
from tradelens.operators.books import region_book_sells

INF = float("inf")

OPPORTUNITY_COLUMNS = (
    "type_id", "type_name", "hub_min_price", "last_price_avg", "velocity", "sale_chance",
    "records", "stock_remaining", "order_count", "dso", "ppi", "rr", "ppd",
)


def hub_prices(orders: DataFrame, key: str = "region_id") -> DataFrame:
    """Lowest region-book sell price per (hub key, type); only positive prices are usable.

    `key` is ``region_id`` for region-wide hub prices or ``location_id`` for
    prices at one station.
    """
    return (region_book_sells(orders)
            .groupBy(F.col(key).alias("hub_key"), "type_id")
            .agg(F.min("price").alias("hub_min_price"))
            .filter(F.col("hub_min_price") > 0))


def import_opportunities(routes: DataFrame, velocity: DataFrame, prices: DataFrame,
                         stock: DataFrame, catalog: DataFrame, max_dso: float = 30,
                         min_chance: float = 0.03, min_records: int = 3,
                         keep: tuple[str, ...] = ()) -> DataFrame:
    """Per (route, catalog type) that passes the screen: prices, sales, stock and margins.

    * ``velocity``: region_id, type_id, records, last_price_avg, velocity, sale_chance
    * ``prices``:   hub_key, type_id, hub_min_price (from :func:`hub_prices`)
    * ``stock``:    location_id, type_id, stock_remaining, order_count (the destination's book)
    * ``catalog``:  type_id, type_name

    dso = round2(stock / velocity), ppi = round2(last_price_avg - hub_min_price),
    rr = round2(ppi / hub_min_price), ppd = round2(ppi * velocity), each from
    the rounded values before it. A metric with a missing input, or 0/0, is 0;
    stock over a zero velocity is infinite and fails the dso screen. Missing
    history values then show 0. Rows keep hub_min_price > 0, dso <= max_dso,
    sale_chance >= min_chance, records >= min_records and ppd >= 0.

    When either history threshold is positive, a row needs a history row, so
    the candidates are driven from the destination region's history (the
    screen pushed below the outer join). With both thresholds at 0, types with
    no history can pass, and the candidates are the hub's priced types.

    `keep` names route columns to return after location_id, where one destination
    has several hubs.
    """
    r = F.broadcast(routes.select("location_id", "dest_region_id", "hub_key"))
    v = velocity.select(F.col("region_id").alias("dest_region_id"), "type_id", "records",
                        "last_price_avg", "velocity", "sale_chance")
    if min_chance > 0 or min_records > 0:
        v = v.filter((F.col("records") >= min_records) & (F.col("sale_chance") >= min_chance))
        # Types with both local history and a hub price, per (region, hub) pair,
        # before fanning out to the destinations of each region.
        pairs = F.broadcast(routes.select("dest_region_id", "hub_key").distinct())
        priced = v.join(pairs, "dest_region_id").join(prices, ["hub_key", "type_id"])
        base = priced.join(r, ["dest_region_id", "hub_key"])
    else:
        base = (prices.join(r, "hub_key")
                .join(v, ["dest_region_id", "type_id"], "left"))
    base = (base.join(catalog.select("type_id", "type_name"), "type_id")
            .join(stock.select("location_id", "type_id", "stock_remaining", "order_count"),
                  ["location_id", "type_id"], "left"))

    stock_n = F.coalesce(F.col("stock_remaining"), F.lit(0)).cast("long")
    vel, lpa, hub = F.col("velocity"), F.col("last_price_avg"), F.col("hub_min_price")
    dso = (F.when(vel.isNull(), F.lit(0.0))
           .when(vel == 0, F.when(stock_n == 0, F.lit(0.0)).otherwise(F.lit(INF)))
           .otherwise(round2(stock_n / vel)))
    ppi = F.when(lpa.isNull() | hub.isNull(), F.lit(0.0)).otherwise(round2(lpa - hub))
    metrics = base.select(
        "location_id", *keep, "type_id", "type_name", "hub_min_price",
        F.coalesce(lpa, F.lit(0.0)).alias("last_price_avg"),
        F.coalesce(vel, F.lit(0.0)).alias("velocity"),
        F.coalesce("sale_chance", F.lit(0.0)).alias("sale_chance"),
        F.coalesce("records", F.lit(0)).cast("long").alias("records"),
        stock_n.alias("stock_remaining"),
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"),
        dso.alias("dso"), ppi.alias("ppi"),
        F.when(vel.isNull(), F.lit(0.0)).otherwise(F.lit(1.0)).alias("has_velocity"))
    metrics = metrics.withColumn(
        "rr", F.coalesce(round2(ratio("ppi", "hub_min_price")), F.lit(0.0))
    ).withColumn(
        "ppd", F.when(F.col("has_velocity") == 0, F.lit(0.0))
        .otherwise(round2(F.col("ppi") * F.col("velocity"))))
    screened = metrics.filter(
        (F.col("hub_min_price") > 0) & (F.col("dso") <= float(max_dso))
        & (F.col("sale_chance") >= float(min_chance)) & (F.col("records") >= int(min_records))
        & (F.col("ppd") >= 0))
    return screened.select("location_id", *keep, *OPPORTUNITY_COLUMNS)


def shopping_list(opportunities: DataFrame) -> DataFrame:
    """One line per chosen item: the name as stored and a day's sales, rounded half up."""
    q = round_half_up("velocity")
    keys = [c for c in ("location_id",) if c in opportunities.columns]
    return opportunities.select(
        *keys, "type_id", "type_name", q.alias("quantity"),
        list_line("type_name", q).alias("line"))


def basket_appraisal(basket: DataFrame, key: str = "location_id", freight_per_value: float = 0.01,
                     freight_per_volume: float = 350.0, single_quantity: bool = False,
                     quotes: DataFrame | None = None) -> DataFrame:
    """Per basket: items, revenue, cost, packed volume, profit, return and freight.

    `basket` rows hold `key`, hub_min_price (the buy price), last_price_avg,
    velocity and volume (the catalog's packed volume). Cost buys q = velocity
    rounded half up; revenue sells trunc(velocity) at trunc(last_price_avg),
    or q with `single_quantity`. `quotes` (key, rush_price) adds a courier
    quote, rounded half up; without one rush_quote is null.
    """
    q = round_half_up("velocity").cast("double")
    sold = q if single_quantity else trunc_toward_zero("velocity")
    agg = basket.groupBy(key).agg(
        F.count(F.lit(1)).alias("items"),
        exact_sum(trunc_toward_zero("last_price_avg") * sold).alias("revenue"),
        exact_sum(F.col("hub_min_price") * q).alias("cost"),
        exact_sum(F.coalesce(F.col("volume"), F.lit(0.0)) * q).alias("packed_volume"))
    agg = agg.withColumn("profit", no_negative_zero(F.col("revenue") - F.col("cost")))
    if quotes is not None:
        agg = agg.join(quotes.select(key, "rush_price"), key, "left")
    else:
        agg = agg.withColumn("rush_price", F.lit(None).cast("double"))
    return agg.select(
        key, "items", no_negative_zero("revenue").alias("revenue"),
        no_negative_zero("cost").alias("cost"),
        no_negative_zero("packed_volume").alias("packed_volume"), "profit",
        round_half_up(ratio("profit", "cost") * 100.0).alias("roi_pct"),
        round_half_up(F.lit(freight_per_value) * F.col("cost")
                      + F.lit(freight_per_volume) * F.col("packed_volume")).alias("freight"),
        round_half_up("rush_price").alias("rush_quote"))
