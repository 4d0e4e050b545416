"""Market jobs: the market directory, stock snapshots, refresh decisions and import routes.

Each job reads the raw tables under `root` and returns a DataFrame. Route
parameters that default to "the busiest hub" or "the busiest structure" are
resolved first by a small aggregate that returns one row; the main plan then
filters the fact tables on those literal ids, so the filters reach the
Parquet scans.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators import books, refresh, routes
from tradelens.operators.history import market_velocity, rebase_window
from tradelens.plans.common import (
    AS_OF, as_of_and_today, catalog, first_row, markets, store_folder, tables,
)
from tradelens.plans.history import VELOCITY_SCHEMA, store_velocity
from tradelens.session import checkpoint_root
from tradelens.sources.store import VersionedTable, free_path, overwrite_partitions, read_partitioned, upsert
from tradelens.sources.tables import Tables

HISTORY_REFRESHED_AT = "2026-11-01 12:00:00+00:00"  # when the history summary was last rebuilt

SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("type_id", T.LongType()), T.StructField("type_name", T.StringType()),
    T.StructField("volume", T.DoubleType()), T.StructField("stock_remaining", T.LongType()),
    T.StructField("min_price", T.DoubleType()), T.StructField("expires", T.TimestampType()),
    T.StructField("order_count", T.LongType()), T.StructField("snapshot_expiry", T.TimestampType()),
    T.StructField("location_id", T.LongType()),
])


@dataclass(frozen=True)
class Route:
    """One import route: buy in the hub system's region (or at its station), sell at a market."""
    hub_system_id: int
    hub_region_id: int
    hub_location_id: int
    destination_id: int
    destination_region_id: int


# ---------------------------------------------------------------- resolving parameters

def _hub_location_in(orders: DataFrame, system_id: int | None) -> tuple[int, int] | None:
    """The location with most region-book sell rows (in `system_id` if given) and its system."""
    sells = books.region_book_sells(orders)
    if system_id is not None:
        sells = sells.filter(F.col("system_id") == int(system_id))
    per = sells.groupBy("location_id", "system_id").count()
    loc = (per.groupBy("location_id")
           .agg(F.sum("count").alias("n"),
                F.max_by("system_id", F.struct(F.col("count"), -F.col("system_id"))).alias("system_id"))
           .orderBy(F.col("n").desc(), F.col("location_id").asc()))
    row = first_row(loc)
    return (int(row["location_id"]), int(row["system_id"])) if row else None


def _region_of(t: Tables, system_id: int) -> int | None:
    row = first_row(t.solar_systems.filter(F.col("system_id") == int(system_id)).select("region_id"))
    return int(row["region_id"]) if row else None


def _default_destination(t: Tables, hub_region_id: int | None) -> tuple[int, int]:
    """The market structure outside the hub's region with most own-book sell rows."""
    own_sells = (t.market_orders.filter(F.col("region_id").isNull() & books.is_sell())
                 .groupBy("location_id").count())
    structures = markets(t).filter(~F.col("is_station"))
    if hub_region_id is not None:
        structures = structures.filter(~F.col("region_id").eqNullSafe(int(hub_region_id)))
    ranked = (structures.join(own_sells, "location_id", "left")
              .select("location_id", "region_id", F.coalesce("count", F.lit(0)).alias("n"))
              .orderBy(F.col("n").desc(), F.col("location_id").asc()))
    row = first_row(ranked)
    if row is None:
        raise ValueError("no market structure outside the hub's region")
    return int(row["location_id"]), row["region_id"]


def resolve_route(t: Tables, hub_system_id: int | None = None,
                  destination_id: int | None = None) -> Route:
    """Fill in the defaults of a route from the data (each a one-row aggregate)."""
    orders = t.market_orders
    if hub_system_id is None:
        # The busiest location overall is also the busiest in its own system,
        # so it is the hub station as well.
        station = _hub_location_in(orders, None)
        if station is None:
            raise ValueError("no region-book sell orders to choose a hub from")
        hub_system_id = station[1]
    else:
        station = _hub_location_in(orders, hub_system_id)
    hub_region = _region_of(t, hub_system_id)
    if destination_id is None:
        destination_id, dest_region = _default_destination(t, hub_region)
    else:
        row = first_row(markets(t).filter(F.col("location_id") == int(destination_id)))
        dest_region = row["region_id"] if row else None
    return Route(int(hub_system_id), hub_region, station[0] if station else None,
                 int(destination_id), dest_region)


# ---------------------------------------------------------------- directory and snapshots

def register_markets(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every location that can host a market, placed in its system and region.

    Upserted into the markets table by location_id (stored columns the update
    lacks, such as expiries, keep their values); returns the stored table.
    """
    t = tables(spark, root)
    table = VersionedTable(spark, store_folder(spark, store_root, "markets"))
    upsert(table, markets(t), ["location_id"])
    return table.read().select("location_id", "name", "type_id", "is_station", "system_id",
                               "region_id", "region_name")


def market_search(spark: SparkSession, root: str, text: str | None = None) -> DataFrame:
    """Registered markets whose name contains the typed text, ignoring case.

    Default text: the name of the default hub's system, so the search lists
    the markets of the busiest trade hub's system.
    """
    from tradelens.operators.catalog import market_search as search
    t = tables(spark, root)
    if text is None:
        hub = _hub_location_in(t.market_orders, None)
        row = first_row(t.solar_systems.filter(F.col("system_id") == hub[1]).select("system_name"))
        text = row["system_name"] if row else ""
    return search(markets(t), text)


def default_snapshot_locations(t: Tables, n: int = 5) -> list[int]:
    """The `n` busiest region-book sell locations (a bounded parameter list)."""
    return [int(r["location_id"]) for r in books.top_sell_locations(t.market_orders, n).collect()]


def store_snapshots(spark: SparkSession, snapshot: DataFrame, path: str) -> None:
    """Replace each written location's stored snapshot, stamped with its earliest expiry."""
    expiry = books.snapshot_expiry(snapshot).withColumnRenamed("orders_expiry", "snapshot_expiry")
    stamped = snapshot.join(F.broadcast(expiry), "location_id")
    overwrite_partitions(stamped.select(*[f.name for f in SNAPSHOT_SCHEMA.fields]), path,
                         ["location_id"])


def stock_snapshot(spark: SparkSession, root: str, location_ids: Sequence[int] | None = None,
                   store_root: str | None = None) -> DataFrame:
    """For each requested market, one row per catalog type; zeros where unstocked.

    Default markets: the five busiest region-book sell locations. Each
    location's snapshot is stored with its earliest expiry, replacing the
    previous one; the stored rows are returned.
    """
    t = tables(spark, root)
    ids = list(location_ids) if location_ids is not None else default_snapshot_locations(t)
    snap = books.stock_snapshot(t.market_orders, catalog(t), ids)
    path = store_folder(spark, store_root, "snapshots")
    store_snapshots(spark, snap, path)
    stored = read_partitioned(spark, path, SNAPSHOT_SCHEMA)
    return stored.filter(F.col("location_id").isin(ids)).select(
        "location_id", "type_id", "type_name", "volume", "stock_remaining", "min_price",
        "expires", "order_count")


def landed_expiries(orders: DataFrame) -> DataFrame:
    """Per location: the earliest non-null expiry among the sell rows of its book."""
    return (books.book_sell_summary(orders).groupBy("location_id")
            .agg(F.min("earliest_expiry").alias("orders_expiry")))


def stale_markets(spark: SparkSession, root: str, as_of=AS_OF,
                  history_refreshed_at=HISTORY_REFRESHED_AT, force: bool = False) -> DataFrame:
    """Per registered market: are its order snapshot and its history summary due?"""
    t = tables(spark, root)
    instant, _ = as_of_and_today(as_of)
    refreshed, _ = as_of_and_today(history_refreshed_at) if history_refreshed_at else (None, None)
    return refresh.stale_markets(markets(t), landed_expiries(t.market_orders), instant,
                                 refreshed, force)


def dedupe_order_book(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One row per (order_id, book); the dropped repeats go to a quarantine table."""
    t = tables(spark, root)
    kept, dropped = books.dedupe_order_book(t.market_orders)
    quarantine = VersionedTable(spark, store_folder(spark, store_root, "order_quarantine"))
    quarantine.write(dropped)
    return kept


def order_book_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per book page: rows, distinct orders, repeats, missing expiry headers, page expiry."""
    return books.order_book_audit(tables(spark, root).market_orders)


# ---------------------------------------------------------------- import routes

def _route_frame(spark: SparkSession, route: Route, hub_scope: str) -> DataFrame:
    hub_key = route.hub_region_id if hub_scope == "region" else route.hub_location_id
    return spark.createDataFrame(
        [(route.destination_id, route.destination_region_id, hub_key)],
        "location_id long, dest_region_id long, hub_key long")


def refresh_route_snapshots(spark: SparkSession, t: Tables, route: Route, instant: dt.datetime,
                            path: str, force: bool = False) -> DataFrame:
    """Refresh the destination's and hub station's snapshots when due; return the destination's.

    A snapshot is due when the store has none, or its earliest expiry is not
    after `as_of`, or `force`. Due snapshots are rebuilt from the landed books
    and stored, replacing the old ones.
    """
    ids = sorted({i for i in (route.destination_id, route.hub_location_id) if i is not None})
    stored = read_partitioned(spark, path, SNAPSHOT_SCHEMA)
    if stored is None or force:
        due_ids = ids
    else:
        expiries = (stored.filter(F.col("location_id").isin(ids)).groupBy("location_id")
                    .agg(F.min("snapshot_expiry").alias("orders_expiry")))
        wanted = spark.createDataFrame([(i,) for i in ids], "location_id long")
        status = refresh.stale_markets(wanted, expiries, instant, None, force)
        due_ids = [int(r["location_id"]) for r in status.filter("orders_due").collect()]
    if due_ids:
        store_snapshots(spark, books.stock_snapshot(t.market_orders, catalog(t), due_ids), path)
    snap = read_partitioned(spark, path, SNAPSHOT_SCHEMA)
    return snap.filter(F.col("location_id") == route.destination_id)


def opportunities_for_route(spark: SparkSession, t: Tables, route: Route, today: dt.date,
                            hub_scope: str = "region", max_dso: float = 30,
                            min_chance: float = 0.03, min_records: int = 3,
                            stock: DataFrame | None = None,
                            velocity: DataFrame | None = None) -> DataFrame:
    """The opportunity rows of one route, with its ids applied as scan filters."""
    in_region = F.col("region_id") == F.lit(route.destination_region_id)
    if velocity is None:
        velocity = market_velocity(rebase_window(t.market_history.filter(in_region), today), today)
    else:
        velocity = velocity.filter(in_region)
    orders = t.market_orders
    if hub_scope == "region":
        hub_rows = orders.filter(F.col("region_id") == F.lit(route.hub_region_id))
        prices = routes.hub_prices(hub_rows, "region_id")
    else:
        hub_rows = orders.filter(F.col("location_id") == F.lit(route.hub_location_id))
        prices = routes.hub_prices(hub_rows, "location_id")
    if stock is None:
        stock = books.book_sell_summary(
            orders.filter(F.col("location_id") == F.lit(route.destination_id)))
    return routes.import_opportunities(
        _route_frame(spark, route, hub_scope), velocity, prices, stock,
        catalog(t), max_dso, min_chance, min_records)


def import_opportunities(spark: SparkSession, root: str, as_of=AS_OF,
                         hub_system_id: int | None = None, destination_id: int | None = None,
                         hub_scope: str = "region", max_dso: float = 30,
                         min_chance: float = 0.03, min_records: int = 3,
                         store_root: str | None = None, force: bool = False,
                         velocity: DataFrame | None = None) -> DataFrame:
    """Which catalog types are worth buying at the hub and hauling to the destination.

    Defaults: the hub is the system of the busiest region-book sell location;
    the destination is the market structure outside the hub's region with the
    most own-book sell rows. The destination's and hub's snapshots are
    refreshed when due and stored; the destination's stored snapshot supplies
    the local stock. `velocity` is a stored summary to use in place of the raw
    history. Ordered by ppd descending, ties by type_id.
    """
    t = tables(spark, root)
    instant, today = as_of_and_today(as_of)
    route = resolve_route(t, hub_system_id, destination_id)
    snap_path = store_folder(spark, store_root, "snapshots")
    stock = refresh_route_snapshots(spark, t, route, instant, snap_path, force)
    out = opportunities_for_route(spark, t, route, today, hub_scope, max_dso,
                                  min_chance, min_records, stock, velocity)
    return out.drop("location_id").orderBy(F.col("ppd").desc(), F.col("type_id").asc())


def import_opportunities_station_hub(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Import opportunities priced at the hub station alone, not the hub's whole region."""
    return import_opportunities(spark, root, hub_scope="station", **kwargs)


def opportunities_all_markets(spark: SparkSession, root: str, as_of=AS_OF,
                              hub_system_id: int | None = None, max_dso: float = 30,
                              min_chance: float = 0.03, min_records: int = 3) -> DataFrame:
    """Opportunities from one hub to every registered market outside its region, in one pass.

    One route per destination; each uses its own region's history and its own
    book. The routes (bounded by the market directory) are broadcast.
    """
    t = tables(spark, root)
    _, today = as_of_and_today(as_of)
    if hub_system_id is None:
        hub_system_id = _hub_location_in(t.market_orders, None)[1]
    hub_region = _region_of(t, hub_system_id)
    dests = markets(t).filter(~F.col("region_id").eqNullSafe(F.lit(hub_region)))
    route_df = dests.select("location_id", F.col("region_id").alias("dest_region_id"),
                            F.lit(hub_region).cast("long").alias("hub_key"))
    velocity = market_velocity(rebase_window(t.market_history, today), today)
    prices = routes.hub_prices(t.market_orders.filter(F.col("region_id") == F.lit(hub_region)))
    stock = books.book_sell_summary(t.market_orders)
    return routes.import_opportunities(route_df, velocity, prices, stock, catalog(t),
                                       max_dso, min_chance, min_records)


def _chosen(opportunities: DataFrame, type_ids: Sequence[int] | None) -> DataFrame:
    """The items that were picked; all of them where none are named."""
    return opportunities if type_ids is None else opportunities.filter(F.col("type_id").isin(list(type_ids)))


def shopping_list(spark: SparkSession, root: str, store_root: str | None = None,
                  type_ids: Sequence[int] | None = None, **kwargs) -> DataFrame:
    """A buy list from the import opportunities: name and a day's sales per item.

    `type_ids` picks the items; the default is every one. The lines are also written
    as one CRLF-separated text file, next to those of earlier runs.
    """
    from tradelens.sources.sinks import write_lines
    opp = _chosen(import_opportunities(spark, root, store_root=store_root, **kwargs), type_ids)
    checkpoint_root(spark)
    out = routes.shopping_list(opp).select("type_id", "type_name", "quantity", "line").checkpoint()
    write_lines(out.orderBy("type_id"), "line", free_path(spark, store_folder(spark, store_root, "shopping_list")))
    return out


def _basket_rows(spark: SparkSession, root: str, type_ids: Sequence[int] | None = None,
                 **kwargs) -> DataFrame:
    t = tables(spark, root)
    opp = _chosen(opportunities_all_markets(spark, root, **kwargs), type_ids)
    return opp.join(catalog(t).select("type_id", "volume"), "type_id", "left")


def basket_appraisal(spark: SparkSession, root: str, quotes: DataFrame | None = None,
                     **kwargs) -> DataFrame:
    """Cost, revenue, profit, return and freight of each destination's full basket.

    `quotes` holds courier quotes (location_id, rush_price); without them every
    rush_quote is null. `type_ids` picks the items; the default is every one.
    """
    return routes.basket_appraisal(_basket_rows(spark, root, **kwargs), quotes=quotes)


def basket_appraisal_single_quantity(spark: SparkSession, root: str, **kwargs) -> DataFrame:
    """Basket appraisal with revenue on the same rounded quantity as cost."""
    return routes.basket_appraisal(_basket_rows(spark, root, **kwargs), single_quantity=True)


def refresh_velocity(spark: SparkSession, t: Tables, instant: dt.datetime, path: str,
                     force: bool = False) -> DataFrame:
    """The stored velocity summary, rebuilt first when there is none or it has expired."""
    stored = VersionedTable(spark, path).read(VELOCITY_SCHEMA)
    if stored is not None and not force and first_row(stored.filter(F.col("expires_at") > F.lit(instant))):
        return stored
    summary = market_velocity(rebase_window(t.market_history, instant.date()), instant.date())
    return store_velocity(spark, summary, path, instant + dt.timedelta(days=1))


def import_analysis(spark: SparkSession, root: str, as_of=AS_OF, store_root: str | None = None,
                    **kwargs) -> DataFrame:
    """The import entry point for one route.

    Registers the markets, refreshes stale snapshots and the stored history summary
    when it is due, computes the opportunities, writes the shopping list and stores the basket appraisal.
    Returns the opportunities with each item's quantity and list line, ordered
    by ppd descending.
    """
    from tradelens.sources.sinks import write_lines
    store_root = store_root or store_folder(spark, None, "import_analysis")
    checkpoint_root(spark)
    register_markets(spark, root, store_root)
    t = tables(spark, root)
    instant, _ = as_of_and_today(as_of)
    velocity = refresh_velocity(spark, t, instant, f"{store_root}/velocity", kwargs.get("force", False))
    opp = import_opportunities(spark, root, as_of=as_of, store_root=store_root, velocity=velocity, **kwargs).checkpoint()
    items = routes.shopping_list(opp)
    write_lines(items.orderBy("type_id"), "line", free_path(spark, f"{store_root}/shopping_list"))
    basket = (opp.join(catalog(t).select("type_id", "volume"), "type_id", "left")
              .withColumn("basket_id", F.lit(1)))
    VersionedTable(spark, f"{store_root}/basket_appraisal").write(
        routes.basket_appraisal(basket, key="basket_id"))
    return (opp.join(items.select("type_id", "quantity", "line"), "type_id")
            .orderBy(F.col("ppd").desc(), F.col("type_id").asc()))
