"""Trades matched unit by unit: purchases with their sales, hub stock with waiting buyers, rivals of own orders.

Goods are matched by place in a queue. Each side's rows take up stretches of unit numbers, and
where a stretch of one side overlaps one of the other, those units are matched. All borders in order
give every overlap in one pass, so the work grows with the rows, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import exact_sum, ratio, round2, utc_day
from tradelens.operators.books import region_book_sells


def match_units(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Overlaps of the stretches `lo` to `hi` of two sides: keys, `left`, `right` (structs of the rows), quantity.

    Per key, each side's stretches follow one another without a gap, from 0 on.
    """
    def side(df: DataFrame, name: str) -> DataFrame:
        row = F.struct(*[c for c in df.columns if c not in keys])
        return df.filter("hi > lo").select(*keys, "lo", row.alias(name))

    order = Window.partitionBy(*keys).orderBy("lo")
    rows = side(left, "left").unionByName(side(right, "right"), allowMissingColumns=True)
    upto = order.rowsBetween(Window.unboundedPreceding, 0)
    pairs = rows.select(*keys, "lo", F.last("left", ignorenulls=True).over(upto).alias("left"),
                        F.last("right", ignorenulls=True).over(upto).alias("right"), F.lead("lo").over(order).alias("next"))
    end = F.least("next", "left.hi", "right.hi")
    return pairs.filter("left is not null and right is not null").select(
        *keys, "left", "right", (end - F.col("lo")).alias("quantity")).filter("quantity > 0")


def trade_lots(trades: DataFrame, portfolios: DataFrame) -> DataFrame:
    """Each purchase and sale of a portfolio that share units, oldest purchases first, with locations.

    A sale of more than is in stock leaves its last units unmatched for good. Sold units up to a sale less
    the largest shortfall so far are the matched ones, so the queue needs no row-by-row replay.
    """
    t = (trades.dropDuplicates(["transaction_id"]).filter("quantity > 0")
         .join(portfolios, "character_id")
         .select("portfolio_id", "type_id", "transaction_id", "date", "is_buy", "quantity", "unit_price", "location_id"))
    keys = ["portfolio_id", "type_id"]
    so_far = (Window.partitionBy(*keys).orderBy("date", F.col("is_buy").desc(), "transaction_id")
              .rowsBetween(Window.unboundedPreceding, 0))
    bought, sold = F.when(F.col("is_buy"), F.col("quantity")).otherwise(0), F.when(F.col("is_buy"), 0).otherwise(F.col("quantity"))
    t = t.withColumn("bought", F.sum(bought).over(so_far)).withColumn("sold", F.sum(sold).over(so_far))
    t = t.withColumn("short", F.greatest(F.lit(0), F.max(F.col("sold") - F.col("bought")).over(so_far)))
    t = t.withColumn("matched", F.col("sold") - F.col("short"))
    before = F.lag("matched", 1, 0).over(Window.partitionBy(*keys).orderBy("date", F.col("is_buy").desc(), "transaction_id"))
    t = t.withColumn("matched_before", before)
    columns = ["transaction_id", "date", "unit_price", "location_id"]
    buys = t.filter("is_buy").select(*keys, *columns, (F.col("bought") - F.col("quantity")).alias("lo"), F.col("bought").alias("hi"))
    sales = t.filter("not is_buy").select(*keys, *columns, F.col("matched_before").alias("lo"), F.col("matched").alias("hi"))
    return match_units(buys, sales, keys).select(
        F.col("left.transaction_id").alias("buy_transaction_id"), F.col("right.transaction_id").alias("sell_transaction_id"),
        *keys, "quantity", F.col("left.unit_price").alias("buy_price"), F.col("right.unit_price").alias("sell_price"),
        (F.col("quantity") * (F.col("right.unit_price") - F.col("left.unit_price"))).alias("profit"),
        F.datediff(utc_day("right.date"), utc_day("left.date")).alias("days_held"),
        F.col("left.location_id").alias("from_location_id"), F.col("right.location_id").alias("to_location_id"))


def haul_profits(lots: DataFrame, markets: DataFrame) -> DataFrame:
    """Per portfolio and pair of locations: units hauled, cost, revenue, profit and mean days held."""
    cost, revenue = exact_sum(F.col("quantity") * F.col("buy_price")), exact_sum(F.col("quantity") * F.col("sell_price"))
    hauls = lots.groupBy("portfolio_id", "from_location_id", "to_location_id").agg(
        F.countDistinct("type_id").alias("types"), F.sum("quantity").alias("units"), cost.alias("cost"), revenue.alias("revenue"),
        ratio(F.sum(F.col("quantity") * F.col("days_held")), F.sum("quantity")).alias("days_held"))
    for end in ("from", "to"):  # the directory of markets is a fixed-size map
        names = F.broadcast(markets.select(F.col("location_id").alias(f"{end}_location_id"), F.col("name").alias(f"{end}_name")))
        hauls = hauls.join(names, f"{end}_location_id", "left")
    profit = F.col("revenue") - F.col("cost")
    return hauls.select("portfolio_id", "from_location_id", "to_location_id", "from_name", "to_name", "types", "units", "cost",
                        "revenue", profit.alias("profit"), ratio(profit, "cost").alias("roi"), "days_held")


def _each(ids: Sequence[int], name: str) -> Column:
    """A row for each id of a short list."""
    return F.explode(F.array(*[F.lit(i) for i in ids]).cast("array<bigint>")).alias(name)


def hub_arbitrage(orders: DataFrame, hubs: Sequence[int]) -> DataFrame:
    """What buyers at one hub pay above what sellers at another ask, unit by unit.

    `hubs` is the short list of the regional hubs' location ids. Orders are added up by price before each
    hub's book is laid beside every other hub's.
    """
    levels = (orders.filter(F.col("region_id").isNotNull() & F.col("location_id").isin(list(hubs)))
              .groupBy("location_id", "type_id", "is_buy_order", "order_id")
              .agg(F.min("price").alias("price"), F.min("volume_remain").alias("units")).filter("units >= 1")
              .groupBy("location_id", "type_id", "is_buy_order", "price").agg(F.sum("units").alias("units")))
    best_first = F.when(F.col("is_buy_order"), -F.col("price")).otherwise(F.col("price"))
    queue = Window.partitionBy("location_id", "type_id", "is_buy_order").orderBy(best_first).rowsBetween(Window.unboundedPreceding, 0)
    levels = levels.withColumn("hi", F.sum("units").over(queue)).withColumn("lo", F.col("hi") - F.col("units"))
    sellers, buyers = levels.filter("not is_buy_order"), levels.filter("is_buy_order")

    def beside(side: DataFrame, own: str, other: str) -> DataFrame:
        return (side.select("*", _each(hubs, other)).withColumnRenamed("location_id", own).filter(F.col(own) != F.col(other))
                .select("type_id", "from_location_id", "to_location_id", "price", "lo", "hi"))

    keys = ["type_id", "from_location_id", "to_location_id"]
    deals = match_units(beside(sellers, "from_location_id", "to_location_id"),
                        beside(buyers, "to_location_id", "from_location_id"), keys).filter("right.price > left.price")
    return deals.groupBy(*keys).agg(
        F.sum("quantity").alias("units"), exact_sum(F.col("quantity") * F.col("left.price")).alias("cost"),
        exact_sum(F.col("quantity") * F.col("right.price")).alias("revenue")).withColumn("profit", F.col("revenue") - F.col("cost"))


def undercut_orders(own_orders: DataFrame, portfolios: DataFrame, orders: DataFrame, velocity: DataFrame) -> DataFrame:
    """Own sell orders with their rivals: how many, the cheapest, the units priced below, and days to sell.

    Figures over a market's whole book less those of the portfolio's own orders give the rivals', so own
    orders and rivals are never paired up.
    """
    own = own_orders.join(portfolios, "character_id")
    mine = (own.filter(~F.coalesce("is_buy_order", F.lit(False)))
            .select("order_id", "portfolio_id", "character_id", "region_id", "location_id", "type_id", "price", "volume_remain"))
    # Locations are a fixed-size set; a location's own book stands in for its part of the region's.
    has_own = orders.groupBy("location_id").agg(F.max(F.col("region_id").isNull()).alias("has_own"))
    book = (orders.join(F.broadcast(has_own), "location_id").filter(~F.col("is_buy_order") & (F.col("region_id").isNull() == F.col("has_own")))
            .groupBy("location_id", "type_id", "order_id").agg(F.min("price").alias("price"), F.min("volume_remain").alias("units"))
            .join(own.select("order_id", F.col("portfolio_id").alias("owner")), "order_id", "left"))
    place = ["location_id", "type_id"]
    by_owner = book.groupBy(*place, "owner").agg(F.count("*").alias("n"), F.min("price").alias("best"))
    offers = F.array_sort(F.collect_list(F.struct("best", F.coalesce("owner", F.lit("")).alias("owner"))))
    market = by_owner.groupBy(*place).agg(F.sum("n").alias("all"), F.slice(offers, 1, 2).alias("cheapest"))
    rows = mine.select(*place, "price", F.col("portfolio_id").alias("owner"), "order_id", F.lit(0).alias("rival"),
                       F.lit(0).cast("long").alias("units")).union(
        book.select(*place, "price", "owner", F.lit(None).cast("long"), F.lit(1), "units"))

    def cheaper(*by: str) -> Column:
        """Units priced below a row: own orders come before the book's orders of the same price."""
        return F.sum("units").over(Window.partitionBy(*by).orderBy("price", "rival").rowsBetween(Window.unboundedPreceding, 0))

    ahead = (rows.withColumn("ahead", cheaper(*place) - cheaper(*place, "owner")).filter("rival = 0").select("order_id", "ahead"))
    own_n = by_owner.filter("owner is not null").select(*place, F.col("owner").alias("portfolio_id"), F.col("n").alias("own"))
    best = F.filter("cheapest", lambda c: c.owner != F.col("portfolio_id"))
    out = (mine.join(ahead, "order_id").join(market, place, "left").join(own_n, [*place, "portfolio_id"], "left")
           .join(velocity.select("region_id", "type_id", "velocity"), ["region_id", "type_id"], "left")
           .withColumn("best_rival_price", F.get(best, F.lit(0)).best))
    days = F.when(F.col("velocity") > 0, round2((F.col("ahead") + F.col("volume_remain")) / F.col("velocity")))
    return out.select("order_id", "portfolio_id", "character_id", "location_id", "type_id", "price", "volume_remain",
                      (F.coalesce("all", F.lit(0)) - F.coalesce("own", F.lit(0))).alias("rivals"), "best_rival_price",
                      F.coalesce(F.col("best_rival_price") < F.col("price"), F.lit(False)).alias("undercut"),
                      F.col("ahead").alias("units_ahead"), days.alias("days_to_sell"))


def cheapest_outside(orders: DataFrame, hubs: DataFrame, regions: Sequence[int]) -> DataFrame:
    """For each region and type the cheapest hub outside that region: hub_key (the region), type_id, hub_location_id, hub_min_price.

    Of a type's hubs, the two cheapest of different regions settle it for every region.
    """
    hubs = hubs.select("location_id", F.col("region_id").alias("hub_region_id")).distinct()
    by_hub = (region_book_sells(orders).join(F.broadcast(hubs), "location_id").groupBy("type_id", "hub_region_id", "location_id")
              .agg(F.min("price").alias("price")))
    offers = (by_hub.groupBy("type_id", "hub_region_id").agg(F.min(F.struct("price", "location_id")).alias("offer"))
              .groupBy("type_id").agg(F.slice(F.array_sort(F.collect_list(F.struct("offer", "hub_region_id"))), 1, 2).alias("offers")))
    outside = F.get(F.filter("offers", lambda o: o.hub_region_id != F.col("hub_key")), F.lit(0)).offer
    return (offers.select("*", _each(regions, "hub_key"))
            .select("hub_key", "type_id", outside.alias("offer")).filter("offer is not null")
            .select("hub_key", "type_id", F.col("offer.location_id").alias("hub_location_id"), F.col("offer.price").alias("hub_min_price")))


def price_forecast(history: DataFrame, last_day, horizon: int = 7, least_days: int = 30, fade: float = 0.6) -> DataFrame:
    """Each region's price of an item for the days after `last_day`: a mean of its past prices.

    A price's weight falls by `fade` with each day of age. Items need prices on `least_days` days.
    """
    days = (history.filter((F.col("date") <= F.lit(last_day)) & F.col("average").isNotNull())
            .groupBy("region_id", "type_id", "date").agg(F.avg("average").alias("price")))
    latest = days.groupBy("region_id", "type_id").agg(F.max("date").alias("latest"), F.count("*").alias("n")).filter(F.col("n") >= least_days)
    weight = F.pow(F.lit(fade), F.datediff("latest", "date"))
    mean = (days.join(latest, ["region_id", "type_id"]).groupBy("region_id", "type_id")
            .agg((F.sum(F.col("price") * weight) / F.sum(weight)).alias("predicted_price")))
    ahead = F.explode(F.sequence(F.lit(1), F.lit(horizon)))
    return mean.select("region_id", "type_id", "predicted_price", ahead.alias("ahead")).select(
        "region_id", "type_id", F.date_add(F.lit(last_day), F.col("ahead")).alias("date"), "predicted_price")
