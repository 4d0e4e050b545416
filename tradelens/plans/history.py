"""History jobs: rebuild and update the stored daily history, the velocity summary,
file audits, and the start-up refresh that ties the dimension and history loads together.

The history store is partitioned by date, so retention and the incremental
splice prune whole days; each rebuild or update is written as a new version.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.operators import history as hist
from tradelens.operators.refresh import due_datasets
from tradelens.plans.common import AS_OF, as_of_and_today, store_folder, tables
from tradelens.sources.store import PartedTable, VersionedTable, append_freshness, path_exists

# The update job starts from a store rebuilt at this earlier instant.
EARLIER_STORE_AS_OF = "2026-10-20 12:00:00+00:00"

STORED_HISTORY = T.StructType([
    T.StructField("region_id", T.LongType()), T.StructField("type_id", T.LongType()),
    T.StructField("average", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
])

VELOCITY_SCHEMA = T.StructType([
    T.StructField("type_id", T.LongType()), T.StructField("agg_vol", T.LongType()),
    T.StructField("list_date", T.DateType()), T.StructField("records", T.LongType()),
    T.StructField("last_price_avg", T.DoubleType()), T.StructField("velocity", T.DoubleType()),
    T.StructField("sale_chance", T.DoubleType()), T.StructField("expires_at", T.TimestampType()),
    T.StructField("region_id", T.LongType()),
])

DIMENSIONS = ("item_catalog", "system_directory", "market_history")


def write_history(store: VersionedTable, rows: DataFrame) -> str:
    """Write rows as the store's next version, partitioned by date and sorted within.

    A day goes to as many tasks and files as its size asks for.
    """
    ordered = (rows.hint("rebalance", "date").sortWithinPartitions("date", "region_id", "type_id")
               .select("region_id", "type_id", "average", "volume", "date"))
    return store.write(ordered, ["date"])


def read_history(store: VersionedTable) -> DataFrame | None:
    """The current history store in its five columns, or None before the first write."""
    df = store.read(STORED_HISTORY)
    return None if df is None else df.select(*hist.HISTORY_COLUMNS)


def rebase_market_history(spark: SparkSession, root: str, as_of=AS_OF,
                          store_root: str | None = None) -> DataFrame:
    """Rebuild the stored history for today-90 .. today-2 from the raw days and return it."""
    _, today = as_of_and_today(as_of)
    store = VersionedTable(spark, store_folder(spark, store_root, "market_history"))
    write_history(store, hist.rebase_window(tables(spark, root).market_history, today))
    return read_history(store)


def update_history_store(spark: SparkSession, store: VersionedTable, raw: DataFrame,
                         today: dt.date) -> DataFrame:
    """Splice new raw days onto the store and switch to the new version.

    The high-water mark m is the store's latest date; day m is replaced from
    the raw rows. With m on or after today nothing is written.
    """
    stored = read_history(store)
    m = None
    if stored is not None:
        m = stored.agg(F.max("date")).first()[0]
    if m is not None and m >= today:
        return stored
    write_history(store, hist.splice_history(stored, raw, today, m))
    return read_history(store)


def update_market_history(spark: SparkSession, root: str, as_of=AS_OF,
                          store_as_of=EARLIER_STORE_AS_OF, store_root: str | None = None) -> DataFrame:
    """Bring a history store up to yesterday.

    A store that does not exist yet is first rebuilt as of `store_as_of`;
    then it keeps today-89 .. m-1 and takes m .. today-1 from the raw days. A
    second run with the same inputs gives the same store.
    """
    _, today = as_of_and_today(as_of)
    raw = tables(spark, root).market_history
    store = VersionedTable(spark, store_folder(spark, store_root, "market_history"))
    if store.current_path() is None:
        _, earlier = as_of_and_today(store_as_of)
        write_history(store, hist.rebase_window(raw, earlier))
    return update_history_store(spark, store, raw, today)


def store_velocity(spark: SparkSession, velocity: DataFrame, path: str,
                   expires_at: dt.datetime) -> DataFrame:
    """Store the summary partitioned by region, stamped with its expiry; return it."""
    table = VersionedTable(spark, path)
    table.write(velocity.withColumn("expires_at", F.lit(expires_at))
                .select(*[f.name for f in VELOCITY_SCHEMA.fields]), ["region_id"])
    return table.read(VELOCITY_SCHEMA)


def market_velocity(spark: SparkSession, root: str, as_of=AS_OF,
                    store_root: str | None = None) -> DataFrame:
    """Per region and type: units sold per day and share of days traded, over the window.

    The summary is stored by region with an expiry one day after `as_of`.
    """
    instant, today = as_of_and_today(as_of)
    velocity = hist.market_velocity(hist.rebase_window(tables(spark, root).market_history, today),
                                    today)
    stored = store_velocity(spark, velocity, store_folder(spark, store_root, "velocity"),
                            instant + dt.timedelta(days=1))
    return stored.select("region_id", "type_id", "agg_vol", "list_date", "records",
                         "last_price_avg", "velocity", "sale_chance")


def _days(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


DAILY_TRADES = T.StructType([
    T.StructField("region_id", T.LongType()), T.StructField("type_id", T.LongType()), T.StructField("date", T.DateType()),
    T.StructField("v", T.LongType()), T.StructField("n", T.LongType()), T.StructField("a", T.DoubleType())])
DAILY_ITEMS = T.StructType([T.StructField("date", T.DateType()), T.StructField("region_id", T.LongType()), T.StructField("items", T.BinaryType())])
VELOCITY_BY_DAY = T.StructType([T.StructField("day", T.DateType()), *[VELOCITY_SCHEMA[c] for c in (
    "region_id", "type_id", "agg_vol", "list_date", "records", "last_price_avg", "velocity", "sale_chance")]])


def add_days(table: PartedTable, raw: DataFrame, summarize, first: dt.date, last: dt.date, again: Sequence[dt.date] = ()) -> list[dt.date]:
    """Summarize the days first..last of `raw` that `table` lacks, and those of `again`, which were published anew.

    Only the rows of these days are read. Returns the days added.
    """
    known = table.parts()
    new = [d for d in _days(first, last) if str(d) not in known or d in again]
    if new:
        rows = summarize(raw.filter(F.col("date").isin(new)))
        empty = table.spark.createDataFrame([(d,) for d in new], "date date")
        table.replace(rows.unionByName(empty, allowMissingColumns=True), F.col("date"), new)
    return new


def velocity_history(spark: SparkSession, root: str, as_of=AS_OF, days: int = 10, again: Sequence[dt.date] = (),
                     store_root: str | None = None) -> DataFrame:
    """The velocity summary as it stood on each of the last `days` days.

    Each history day is summarized once and stored. A further day reads its own rows and the stored summaries, and
    so does every day whose window holds one of `again`, the days that were published anew.
    """
    _, today = as_of_and_today(as_of)
    store = store_folder(spark, store_root, "velocity_history")
    trades, summaries = PartedTable(spark, f"{store}/trades", DAILY_TRADES), PartedTable(spark, f"{store}/summaries", VELOCITY_BY_DAY)
    wanted = _days(today - dt.timedelta(days=days - 1), today)
    first, last = wanted[0] - dt.timedelta(days=hist.REBASE_DAYS), today - dt.timedelta(days=hist.REBASE_END_LAG)
    add_days(trades, tables(spark, root).market_history, hist.daily_trades, first, last, again)
    known = summaries.parts()
    new = [t for t in wanted if str(t) not in known or any(hist.REBASE_END_LAG <= (t - d).days <= hist.REBASE_DAYS for d in again)]
    if new:
        window = _days(new[0] - dt.timedelta(days=hist.REBASE_DAYS), last)
        summaries.replace(hist.velocity_by_day(trades.read(window).filter("n > 0"), new), F.col("day"), new)
    return summaries.read(wanted)


def items_traded_by_period(spark: SparkSession, root: str, first: dt.date = dt.date(2026, 8, 1), last: dt.date = dt.date(2026, 11, 1),
                           lengths: tuple[int, ...] = (7, 30, 90), store_root: str | None = None) -> DataFrame:
    """Roughly how many different types each region traded in the spans of `lengths` days that end on first..last.

    The answer comes from one sketch per region and day. They are stored, so further spans read no history again.
    """
    sketches = PartedTable(spark, f"{store_folder(spark, store_root, 'items_traded')}/items", DAILY_ITEMS)
    start = first - dt.timedelta(days=max(lengths) - 1)
    add_days(sketches, tables(spark, root).market_history, hist.daily_items, start, last)
    return hist.items_by_period(sketches.read(_days(start, last)).filter("items is not null"), first, last, lengths)


def region_velocity_leaders(spark: SparkSession, root: str, as_of=AS_OF, n: int = 10) -> DataFrame:
    """The `n` fastest-selling types of every region by velocity."""
    _, today = as_of_and_today(as_of)
    velocity = hist.market_velocity(hist.rebase_window(tables(spark, root).market_history, today),
                                    today)
    return hist.velocity_leaders(velocity, n)


def history_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per landed day: rows, repeats, versions and how late its file was last published."""
    return hist.history_file_audit(tables(spark, root).market_history)


def history_missing_days(spark: SparkSession, root: str) -> DataFrame:
    """Days inside the history's span with no landed rows."""
    return hist.missing_days(tables(spark, root).market_history)


def _freshness(spark: SparkSession, store_root: str) -> DataFrame | None:
    path = f"{store_root}/freshness"
    if not path_exists(spark, path):
        return None
    return spark.read.schema("dataset string, refreshed_at timestamp, expires_at timestamp").parquet(path)


def refresh_due_datasets(spark: SparkSession, root: str, as_of=AS_OF, force: bool = False,
                         store_root: str | None = None) -> DataFrame:
    """Which reference datasets must be reloaded: never loaded, a calendar day old, or forced."""
    instant, _ = as_of_and_today(as_of)
    store_root = store_root or store_folder(spark, None, "startup")
    return due_datasets(spark, _freshness(spark, store_root), DIMENSIONS, instant, force)


def startup_refresh(spark: SparkSession, root: str, as_of=AS_OF, force: bool = False,
                    store_root: str | None = None) -> DataFrame:
    """Refresh the catalog, system directory and history when due; rebuild the summary.

    Returns one row per dataset: whether it was due, why, and the rows now
    stored. The velocity summary is rebuilt from the stored history.
    """
    from tradelens.plans.catalog import refresh_item_catalog, refresh_system_directory
    instant, today = as_of_and_today(as_of)
    store_root = store_root or store_folder(spark, None, "startup")
    status = due_datasets(spark, _freshness(spark, store_root), DIMENSIONS, instant, force).collect()
    stored_rows = {}
    for row in status:
        name = row["dataset"]
        if not row["due"]:
            continue
        if name == "item_catalog":
            out = refresh_item_catalog(spark, root, store_root)
        elif name == "system_directory":
            out = refresh_system_directory(spark, root, store_root=store_root)
        else:
            out = rebase_market_history(spark, root, as_of, store_root)
        stored_rows[name] = out.count()
        append_freshness(spark, f"{store_root}/freshness", name, instant,
                         instant + dt.timedelta(days=1))
    history = read_history(VersionedTable(spark, f"{store_root}/market_history"))
    if history is not None:
        store_velocity(spark, hist.market_velocity(history, today), f"{store_root}/velocity",
                       instant + dt.timedelta(days=1))
    return spark.createDataFrame(
        [(r["dataset"], bool(r["due"]), r["reason"], stored_rows.get(r["dataset"]))
         for r in status],
        "dataset string, due boolean, reason string, rows_loaded long")
