"""Trading hubs: the busiest sell location of each region, and location rankings.

Figures start from a partial aggregate of region-book sell rows per (region,
location, type). A hub holds a large share of all rows, so counting per type
first spreads it over many tasks; the windows and joins afterwards see one row
per location. A hub's system is taken from its rows in a scan of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import round1
from tradelens.functions.numeric import SUM_SCALE
from tradelens.operators.books import region_book_sells

DEC = f"decimal(38,{SUM_SCALE})"


def _value():
    return F.col("price") * F.col("volume_remain")


def sell_location_stats(orders: DataFrame) -> DataFrame:
    """Per (region_id, location_id): order_count, sell_order_value, unique_items."""
    per_type = (region_book_sells(orders)
                .groupBy("region_id", "location_id", "type_id")
                .agg(F.count(F.lit(1)).alias("n"), F.sum(_value().cast(DEC)).alias("v")))
    return (per_type.groupBy("region_id", "location_id")
            .agg(F.sum("n").cast("long").alias("order_count"),
                 F.sum("v").cast("double").alias("sell_order_value"),
                 F.count(F.lit(1)).alias("unique_items")))


def hub_per_region(stats: DataFrame) -> DataFrame:
    """Per region: the location with most sell rows (ties lowest id) and the region's total."""
    pick = F.struct(F.col("order_count"), -F.col("location_id"))
    return (stats.groupBy("region_id")
            .agg(F.max_by(F.struct("location_id", "order_count", "sell_order_value",
                                   "unique_items"), pick).alias("hub"),
                 F.sum("order_count").cast("long").alias("regional_order_count"))
            .select("region_id", F.col("hub.location_id").alias("location_id"),
                    F.col("hub.order_count").alias("hub_total_orders"),
                    F.col("hub.sell_order_value").alias("hub_market_value"),
                    F.col("hub.unique_items").alias("unique_items"), "regional_order_count"))


def modal_system(orders: DataFrame, hubs: DataFrame) -> DataFrame:
    """Per hub: the system_id most frequent among its sell rows, ties lowest.

    `hubs` has one row per region, so it is broadcast to select the hubs' rows.
    """
    rows = region_book_sells(orders).join(F.broadcast(hubs.select("region_id", "location_id")),
                                          ["region_id", "location_id"], "left_semi")
    per = rows.groupBy("region_id", "location_id", "system_id").count()
    return (per.groupBy("region_id", "location_id")
            .agg(F.max_by("system_id", F.struct(F.col("count"), -F.col("system_id")))
                 .alias("hub_system_id")))


def location_names(locations: DataFrame) -> DataFrame:
    """One name per location id; the station row wins when an id was looked up both ways."""
    return (locations.groupBy("location_id")
            .agg(F.max_by("name", F.col("is_station")).alias("location_name")))


def regional_hubs(orders: DataFrame, locations: DataFrame, systems: DataFrame,
                  n: int = 10) -> DataFrame:
    """Each region's hub with its size and share, for the `n` largest hubs.

    The location and system tables are fixed-size maps and are broadcast.
    """
    hubs = hub_per_region(sell_location_stats(orders))
    region_names = systems.groupBy("region_id").agg(F.min("region_name").alias("region_name"))
    out = (hubs.join(modal_system(orders, hubs), ["region_id", "location_id"])
           .join(F.broadcast(location_names(locations)), "location_id")
           .join(F.broadcast(region_names), "region_id", "left"))
    ratio = round1(F.col("hub_total_orders") / F.col("regional_order_count") * 100.0)
    return (out.select("region_id", "region_name", "location_id", "location_name",
                       "hub_system_id", "unique_items", "regional_order_count",
                       "hub_total_orders", "hub_market_value",
                       ratio.alias("hub_regional_order_ratio"))
            .orderBy(F.col("hub_total_orders").desc(), F.col("region_id").asc()).limit(n))


def top_locations(orders: DataFrame, per_region: int = 3, n: int = 30,
                  by: str = "count") -> DataFrame:
    """The `per_region` top sell locations of each region, for the `n` rows of the top regions.

    `by` is ``count`` (order_count, region_total) or ``value``
    (sell_order_value, region_total_value). The windows run on the
    per-location aggregate.
    """
    metric, total = (("order_count", "region_total") if by == "count"
                     else ("sell_order_value", "region_total_value"))
    stats = sell_location_stats(orders)
    w = Window.partitionBy("region_id").orderBy(F.col(metric).desc(), F.col("location_id").asc())
    kept = stats.withColumn("rk", F.row_number().over(w)).filter(F.col("rk") <= per_region)
    region = Window.partitionBy("region_id")
    if by == "count":
        kept = kept.withColumn(total, F.sum(metric).over(region).cast("long"))
    else:
        kept = kept.withColumn(total, F.sum(F.col(metric).cast(DEC)).over(region).cast("double"))
    return (kept.select("region_id", "location_id", "order_count", "sell_order_value", total)
            .orderBy(F.col(total).desc(), F.col(metric).desc(), F.col("region_id").asc(),
                     F.col("location_id").asc())
            .limit(n))


def approx_hub_unique_items(orders: DataFrame, n: int = 10, rsd: float = 0.02) -> DataFrame:
    """The `n` largest hubs with their distinct items estimated by HyperLogLog++.

    Exact hub choice and counts; only the distinct count is approximate
    (relative standard deviation `rsd`), so the hub's rows are never grouped
    by type.
    """
    sells = region_book_sells(orders)
    per_loc = sells.groupBy("region_id", "location_id").agg(F.count(F.lit(1)).alias("order_count"))
    pick = F.struct(F.col("order_count"), -F.col("location_id"))
    hubs = (per_loc.groupBy("region_id")
            .agg(F.max_by(F.struct("location_id", "order_count"), pick).alias("h"))
            .select("region_id", F.col("h.location_id").alias("location_id"),
                    F.col("h.order_count").alias("hub_total_orders"))
            .orderBy(F.col("hub_total_orders").desc(), F.col("region_id").asc()).limit(n))
    approx = (sells.join(F.broadcast(hubs.select("region_id", "location_id")),
                         ["region_id", "location_id"], "left_semi")
              .groupBy("region_id", "location_id")
              .agg(F.approx_count_distinct("type_id", rsd).alias("approx_unique_items")))
    return (hubs.join(approx, ["region_id", "location_id"])
            .select("region_id", "location_id", "hub_total_orders", "approx_unique_items")
            .orderBy(F.col("hub_total_orders").desc(), F.col("region_id").asc()))


def approx_region_type_counts(orders: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Per region: estimated distinct types offered for sale and wanted by buyers."""
    rows = orders.filter(F.col("region_id").isNotNull())
    return (rows.groupBy("region_id")
            .agg(F.approx_count_distinct(F.when(~F.col("is_buy_order"), F.col("type_id")), rsd)
                 .alias("sell_types"),
                 F.approx_count_distinct(F.when(F.col("is_buy_order"), F.col("type_id")), rsd)
                 .alias("buy_types")))


def cheapest_hub_by_type(orders: DataFrame, hubs: DataFrame) -> DataFrame:
    """For every type sold at a hub: the cheapest hub, its price, and how many hubs list it.

    `hubs` (location_id) is the short list of regional hubs and is broadcast.
    """
    rows = region_book_sells(orders).join(F.broadcast(hubs.select("location_id")),
                                          "location_id", "left_semi")
    per = rows.groupBy("type_id", "location_id").agg(F.min("price").alias("p"))
    return (per.groupBy("type_id")
            .agg(F.min(F.struct("p", "location_id")).alias("best"),
                 F.count(F.lit(1)).alias("hubs_listing"))
            .select("type_id", F.col("best.location_id").alias("location_id"),
                    F.col("best.p").alias("min_price"), "hubs_listing"))
