"""Order books: which book a location uses, stock snapshots, cleaning and auditing pages.

Order rows come from two kinds of book. Rows read from a region's book carry
``region_id``; rows read from a structure's own book carry none. A location's
book is its own book when it has any own-book rows, else its region-book rows.

Busy hubs hold a large share of all rows, so every step here aggregates to
(location, type) with map-side partial aggregation before anything is keyed
on the location alone.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ORDER_COLUMNS = (
    "order_id", "type_id", "region_id", "system_id", "location_id", "is_buy_order", "price",
    "volume_remain", "volume_total", "min_volume", "duration", "issued", "range", "expires",
    "page",
)

def is_sell():
    """True for sell orders."""
    return ~F.col("is_buy_order")


def region_book_sells(orders: DataFrame) -> DataFrame:
    """Sell rows read from region books; every row counts, repeats included."""
    return orders.filter(F.col("region_id").isNotNull() & is_sell())


def book_partials(orders: DataFrame) -> DataFrame:
    """Mergeable per-(location_id, own_book, type_id) figures of the sell rows.

    Rows of any side count toward the group's existence, which is what tells
    whether a location has an own book. Partials of different batches of rows
    combine with :func:`merge_book_partials`.
    """
    sell = is_sell()
    return (orders.withColumn("own_book", F.col("region_id").isNull())
            .groupBy("location_id", "own_book", "type_id")
            .agg(F.sum(F.when(sell, F.col("volume_remain"))).alias("stock_remaining"),
                 F.min(F.when(sell, F.col("price"))).alias("min_price"),
                 F.count(F.when(sell, F.lit(1))).alias("order_count"),
                 F.min(F.when(sell, F.struct("page", "order_id",
                                             F.col("expires").isNull().alias("no_expiry"),
                                             "expires"))).alias("first_row"),
                 F.min(F.when(sell, F.col("expires"))).alias("earliest_expiry")))


def merge_book_partials(partials: DataFrame) -> DataFrame:
    """Combine partials of the same (location_id, own_book, type_id)."""
    return (partials.groupBy("location_id", "own_book", "type_id")
            .agg(F.sum("stock_remaining").alias("stock_remaining"),
                 F.min("min_price").alias("min_price"),
                 F.sum("order_count").alias("order_count"),
                 F.min("first_row").alias("first_row"),
                 F.min("earliest_expiry").alias("earliest_expiry")))


def choose_book(partials: DataFrame, keep_empty: bool = False) -> DataFrame:
    """Each location's figures from its own book when it has one, else its region book.

    Types without a sell row there are left out, or kept with `keep_empty`.

    Whether a location has an own book is one row per trading location (a
    fixed-size set, the game's stations and structures), so that flag is
    broadcast back onto the partials instead of shuffling them by location,
    which would put a hub's whole book in one task.
    """
    flags = partials.groupBy("location_id").agg(F.max("own_book").alias("has_own"))
    return (partials.join(F.broadcast(flags), "location_id")
            .filter((F.col("own_book") == F.col("has_own")) & ((F.col("order_count") > 0) | F.lit(keep_empty)))
            .select("location_id", "type_id", F.col("stock_remaining").cast("long"), "min_price",
                    F.col("first_row.expires").alias("expires"),
                    F.col("order_count").cast("long").alias("order_count"), "earliest_expiry"))


def book_sell_summary(orders: DataFrame) -> DataFrame:
    """Per (location_id, type_id) with a sell row in the location's book.

    Columns stock_remaining, min_price, order_count, expires (of the row with the
    lowest page, then lowest order_id; copies of that row with different
    expiry headers give the earliest non-null one) and earliest_expiry (the
    earliest non-null expiry). Every row counts, repeats included.
    """
    return choose_book(book_partials(orders))


def top_sell_locations(orders: DataFrame, n: int) -> DataFrame:
    """The `n` locations with the most region-book sell rows, ties by lowest id."""
    return (region_book_sells(orders).groupBy("location_id").count()
            .orderBy(F.col("count").desc(), F.col("location_id").asc()).limit(n))


def stock_snapshot(orders: DataFrame, catalog: DataFrame, location_ids: Sequence[int]) -> DataFrame:
    """One row per (requested location, catalog type); zeros where a type is unstocked.

    The requested ids are a short parameter list, so they are applied as a
    literal filter that reaches the scan, and the (location x catalog) frame
    is built by exploding the id list onto the catalog rather than joining.
    """
    ids = [int(i) for i in location_ids]
    summary = book_sell_summary(orders.filter(F.col("location_id").isin(ids)))
    frame = catalog.select(
        F.explode(F.array(*[F.lit(i).cast("long") for i in ids])).alias("location_id"),
        "type_id", "type_name", "volume")
    joined = frame.join(summary, ["location_id", "type_id"], "left")
    return joined.select(
        "location_id", "type_id", "type_name", "volume",
        F.coalesce("stock_remaining", F.lit(0)).cast("long").alias("stock_remaining"),
        F.coalesce("min_price", F.lit(0.0)).alias("min_price"),
        "expires",
        F.coalesce("order_count", F.lit(0)).cast("long").alias("order_count"))


def snapshot_expiry(snapshot: DataFrame) -> DataFrame:
    """Per location: the earliest non-null expiry of its snapshot rows (null if none)."""
    return snapshot.groupBy("location_id").agg(F.min("expires").alias("orders_expiry"))


def with_book(orders: DataFrame) -> DataFrame:
    """Adds `book`: 'own' for a structure's own book (no region id), else 'region'."""
    return orders.withColumn("book", F.when(F.col("region_id").isNull(), F.lit("own"))
                             .otherwise(F.lit("region")))


def dedupe_order_book(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """One row per (order_id, book) and the repeats that were dropped.

    The kept row has the lowest page, then the smallest volume_remain, then the
    lowest price; `copies` counts all rows of the order in that book. Shuffled
    on (order_id, book), which has no hot key.
    """
    w = Window.partitionBy("order_id", "book").orderBy(
        "page", "volume_remain", "price", "location_id", "expires", "issued")
    ranked = (with_book(orders)
              .withColumn("rn", F.row_number().over(w))
              .withColumn("copies", F.count(F.lit(1)).over(Window.partitionBy("order_id", "book"))))
    kept = ranked.filter(F.col("rn") == 1).select(
        "order_id", "book", *[c for c in ORDER_COLUMNS if c != "order_id"], "copies")
    dropped = ranked.filter(F.col("rn") > 1).select(
        "order_id", "book", *[c for c in ORDER_COLUMNS if c != "order_id"])
    return kept, dropped


def order_book_audit(orders: DataFrame) -> DataFrame:
    """Per (book, book_id, page): rows, distinct orders, repeats, missing expiry, page expiry."""
    b = with_book(orders).withColumn(
        "book_id", F.when(F.col("region_id").isNull(), F.col("location_id"))
        .otherwise(F.col("region_id")))
    per_order = (b.groupBy("book", "book_id", "page", "order_id")
                 .agg(F.count(F.lit(1)).alias("n"),
                      F.count(F.when(F.col("expires").isNull(), F.lit(1))).alias("missing"),
                      F.min("expires").alias("first_expiry")))
    out = (per_order.groupBy("book", "book_id", "page")
           .agg(F.sum("n").cast("long").alias("row_count"),
                F.count(F.lit(1)).alias("distinct_orders"),
                F.sum("missing").cast("long").alias("missing_expiry"),
                F.min("first_expiry").alias("page_expires")))
    return out.select("book", "book_id", "page", "row_count", "distinct_orders",
                      (F.col("row_count") - F.col("distinct_orders")).alias("repeated_rows"),
                      "missing_expiry", "page_expires")
