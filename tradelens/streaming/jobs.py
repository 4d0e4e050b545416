"""Structured Streaming forms of the incremental jobs.

Each stream reads landed Parquet files from a folder (``pathGlobFilter``
picks the files), runs with ``trigger(availableNow=True)`` by default and
keeps its progress in a checkpoint folder, so a stopped job resumes where it
left off.

Where a batch must replace earlier output (a day of history, a market's
snapshot), the state lives in the written table: ``foreachBatch`` overwrites
exactly the partitions the batch touches, so replaying a batch after a crash
rewrites the same partitions instead of adding rows. Kill counts are taken
from a stored event table in the same way, so no state grows in memory.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions import utc_day, utc_hour
from tradelens.operators import books
from tradelens.operators import history as hist
from tradelens.operators.activity import hourly_counts, index_first_rows, match_details
from tradelens.sources.store import (
    VersionedTable, list_dirs, overwrite_partitions, path_exists, read_partitioned, remove_written,
)
from tradelens.sources.tables import KILL_DETAILS, MARKET_HISTORY, MARKET_ORDERS, WALLET_TRANSACTIONS

STORE_HISTORY = T.StructType([
    T.StructField("region_id", T.LongType()), T.StructField("type_id", T.LongType()),
    T.StructField("average", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("date", T.DateType()),
])

SNAPSHOT_STORE = T.StructType([
    T.StructField("location_id", T.LongType()), T.StructField("type_id", T.LongType()),
    T.StructField("stock_remaining", T.LongType()), T.StructField("min_price", T.DoubleType()),
    T.StructField("expires", T.TimestampType()), T.StructField("order_count", T.LongType()),
    T.StructField("bucket", T.IntegerType()),
])

SNAPSHOT_BUCKETS = 64   # location hash buckets: the unit a batch rewrites


def file_stream(spark: SparkSession, folder: str, schema: T.StructType, glob: str = "*.parquet",
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files in `folder` matching `glob`, read with `schema`.

    What stands before the last slash of `glob` names a sub-folder, whose files alone are read.
    """
    within, _, files = glob.rpartition("/")
    reader = spark.readStream.schema(schema).option("pathGlobFilter", files)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(f"{folder.rstrip('/')}/{within}" if within else folder)


def run_stream(stream_writer, checkpoint: str, available_now: bool = True):
    writer = stream_writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


# ------------------------------------------------------------------ history store

def read_history_store(spark: SparkSession, store: str, today: dt.date,
                       retain_days: int = hist.RETAIN_DAYS) -> DataFrame | None:
    """The streamed history store within its retention window (today-89 .. today-1)."""
    df = read_partitioned(spark, store, STORE_HISTORY)
    if df is None:
        return None
    return hist.conform_history(df.filter(F.col("date").between(
        F.lit(today - dt.timedelta(days=retain_days)), F.lit(today - dt.timedelta(days=1)))))


def stream_market_history(spark: SparkSession, folder: str, store: str, checkpoint: str,
                          as_of: dt.datetime, glob: str = "*.parquet",
                          max_files_per_trigger: int | None = None,
                          available_now: bool = True):
    """Maintain the history store from daily files arriving in `folder`.

    Each batch keeps its rows dated today-89 .. today-1 and overwrites the days
    that it carries, so a day that lands again, in whatever file, replaces the
    stored one. The rows of a day must land in one batch, as daily files do. After
    each batch the velocity summary is rebuilt from the store as a new version.
    """
    today = as_of.date()
    lo, hi = today - dt.timedelta(days=hist.RETAIN_DAYS), today - dt.timedelta(days=1)
    stream = file_stream(spark, folder, MARKET_HISTORY, glob, max_files_per_trigger).select(*hist.HISTORY_COLUMNS)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.filter(F.col("date").between(F.lit(lo), F.lit(hi)))
        overwrite_partitions(rows.select(*[f.name for f in STORE_HISTORY.fields]), store, ["date"])
        stored = read_history_store(spark, store, today)
        if stored is not None:
            VersionedTable(spark, f"{store}_velocity").write(hist.market_velocity(stored, today))

    return run_stream(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


# ------------------------------------------------------------------ order snapshots

def read_snapshot_store(spark: SparkSession, store: str) -> DataFrame | None:
    """Current snapshot rows of every market."""
    df = read_partitioned(spark, store, SNAPSHOT_STORE)
    if df is None:
        return None
    return df.filter("order_count > 0").select(
        "location_id", "type_id", "stock_remaining", "min_price", "expires", "order_count")


def _bucket(col: str = "location_id"):
    return F.pmod(F.xxhash64(F.col(col)), F.lit(SNAPSHOT_BUCKETS)).cast("int")


def _generation(spark: SparkSession, merged: str, bucket: int, before: int) -> str | None:
    """The folder of a bucket's newest generation written for a batch before `before`."""
    ids = [int(name.split("=", 1)[1]) for name in list_dirs(spark, f"{merged}/bucket={bucket}")
           if name.startswith("upto=")]
    ids = [i for i in ids if i < before]
    return f"{merged}/bucket={bucket}/upto={max(ids)}" if ids else None


def stream_order_snapshots(spark: SparkSession, folder: str, store: str, checkpoint: str,
                           glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                           available_now: bool = True):
    """Keep every market's stock snapshot current as order pages arrive.

    A batch is reduced to mergeable per-(location, book, type) partials. Locations
    are hashed into buckets; every bucket the batch touches is merged with its
    latest generation into a new one, ``merged/bucket=<b>/upto=<id>``, and its
    snapshot is overwritten whole. Types whose orders are gone from the location's
    book stay there with no orders, and readers skip them, so an emptied market is
    overwritten too. A batch reads one generation per bucket, by its path. A
    replayed batch ignores generations at or after its own id, so nothing counts
    twice. Generations that no replay can need, those before the last two, are
    removed if this run wrote them.
    """
    merged_path = f"{store}_merged"
    stream = file_stream(spark, folder, MARKET_ORDERS, glob, max_files_per_trigger)
    written: dict[int, list[str]] = {}

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        part = books.book_partials(batch).withColumn("bucket", _bucket()).persist()
        buckets = sorted(r["bucket"] for r in part.select("bucket").distinct().collect())
        if buckets:
            earlier = [g for g in (_generation(spark, merged_path, b, batch_id) for b in buckets) if g]
            pieces = part.drop("bucket")
            if earlier:
                pieces = pieces.unionByName(spark.read.schema(pieces.schema).parquet(*earlier))
            merged = (books.merge_book_partials(pieces)
                      .withColumn("bucket", _bucket()).withColumn("upto", F.lit(batch_id).cast("long")))
            overwrite_partitions(merged, merged_path, ["bucket", "upto"])
            now = {b: f"{merged_path}/bucket={b}/upto={batch_id}" for b in buckets}
            snap = books.choose_book(spark.read.schema(pieces.schema).parquet(*now.values()), keep_empty=True)
            overwrite_partitions(snap.withColumn("bucket", _bucket())
                                 .select(*[f.name for f in SNAPSHOT_STORE.fields]), store, ["bucket"])
            for b, path in now.items():
                mine = written.setdefault(b, [])
                mine.append(path)
                while len(mine) > 2:
                    remove_written(spark, mine.pop(0))
        part.unpersist()

    return run_stream(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)


# ------------------------------------------------------------------ kill counts

EVENT_STORE = T.StructType([
    T.StructField("killmail_id", T.LongType()), T.StructField("system_id", T.LongType()),
    T.StructField("killmail_time", T.TimestampType()), T.StructField("day", T.DateType()),
])

HOURLY_STORE = T.StructType([
    T.StructField("system_id", T.LongType()), T.StructField("hour_start", T.TimestampType()),
    T.StructField("event_count", T.LongType()), T.StructField("day", T.DateType()),
])


def _count_kills(spark: SparkSession, batch: DataFrame, kill_index, out: str) -> None:
    """Add a batch of kill details to the event table and recount the days it touches.

    Details are matched to the index as it is now. Those without an index row wait in
    a table of their own and are tried again with every batch. An event is stored
    once: its day's stored ids are left out. A replayed batch finds its events stored
    and recounts the same days.
    """
    waiting, events_path = VersionedTable(spark, f"{out}_waiting"), f"{out}_events"
    details = batch.select("killmail_id", "hash", "killmail_time")
    before = waiting.read()
    if before is not None:
        details = details.unionByName(before)
    details = details.dropDuplicates(["killmail_id", "hash"]).persist()
    index = index_first_rows(kill_index() if callable(kill_index) else kill_index)
    events = (match_details(index, details).dropDuplicates(["killmail_id"])
              .select("killmail_id", "system_id", "killmail_time", utc_day("killmail_time").alias("day"))).persist()
    days = [r["day"] for r in events.select("day").distinct().collect()]
    if days:
        new = events
        if path_exists(spark, events_path):
            stored = read_partitioned(spark, events_path, EVENT_STORE).filter(F.col("day").isin(days))
            new = events.join(stored.select("day", "killmail_id"), ["day", "killmail_id"], "left_anti")
        new.select(*[f.name for f in EVENT_STORE.fields]).write.mode("append").partitionBy("day").parquet(events_path)
        counts = hourly_counts(read_partitioned(spark, events_path, EVENT_STORE).filter(F.col("day").isin(days)))
        overwrite_partitions(counts.withColumn("day", utc_day("hour_start"))
                             .select(*[f.name for f in HOURLY_STORE.fields]), out, ["day"])
    waiting.write(details.join(index.select("killmail_id", "hash"), ["killmail_id", "hash"], "left_anti"))
    details.unpersist()
    events.unpersist()


def read_hourly_kills(spark: SparkSession, out: str) -> DataFrame:
    """The count of every (system, hour) with events that a kill stream has stored."""
    counts = read_partitioned(spark, out, HOURLY_STORE)
    if counts is None:
        counts = spark.createDataFrame([], HOURLY_STORE)
    return counts.select("system_id", "hour_start", "event_count")


def read_activity_by_hour(spark: SparkSession, out: str) -> DataFrame:
    """Events by system and UTC hour of day, from the stored hourly counts."""
    return (read_hourly_kills(spark, out).groupBy("system_id", utc_hour("hour_start").alias("hour"))
            .agg(F.sum("event_count").alias("event_count")))


def stream_hourly_kills(spark: SparkSession, folder: str, kill_index, out: str, checkpoint: str,
                        glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                        available_now: bool = True):
    """Live one-hour kill counts per system, kept current as detail records arrive.

    `kill_index` is a DataFrame, or a function that returns one, called for every
    batch, where the index grows too. Each kill counts once, however late its detail
    or its index row arrives. Counts are stored by UTC day, and a batch
    rewrites only the days it touches. :func:`read_hourly_kills` and
    :func:`read_activity_by_hour` read them.
    """
    details = file_stream(spark, folder, KILL_DETAILS, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        _count_kills(spark, batch, kill_index, out)

    return run_stream(details.writeStream.foreachBatch(each_batch), checkpoint, available_now)


# ------------------------------------------------------------------ trades

TRADE_STORE = T.StructType([*WALLET_TRANSACTIONS.fields, T.StructField("day", T.DateType())])


def read_trade_table(spark: SparkSession, table: str) -> DataFrame | None:
    """The ingested trade table in its eleven columns, or None before the first batch."""
    df = read_partitioned(spark, table, TRADE_STORE)
    return None if df is None else df.select(*[f.name for f in WALLET_TRANSACTIONS.fields])


def ingest_wallet_transactions(spark: SparkSession, folder: str, table: str, checkpoint: str,
                               glob: str = "*.parquet", max_files_per_trigger: int | None = None,
                               available_now: bool = True):
    """Append account trade feeds to one trade table, each transaction once.

    The table is partitioned by UTC day. A batch is de-duplicated by id, then
    anti-joined with the stored rows of the days it carries (copies of a
    transaction share its day, so only those partitions are read), then
    appended. A replayed batch finds its rows already stored and adds none.
    """
    stream = file_stream(spark, folder, WALLET_TRANSACTIONS, glob, max_files_per_trigger)

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.dropDuplicates(["transaction_id"]).withColumn("day", utc_day("date"))
        if path_exists(spark, table):
            days = [r["day"] for r in rows.select("day").distinct().collect()]
            stored = (spark.read.schema(TRADE_STORE).option("basePath", table).parquet(table)
                      .filter(F.col("day").isin(days)).select("day", "transaction_id"))
            rows = rows.join(stored, ["day", "transaction_id"], "left_anti")
        rows.select(*[f.name for f in TRADE_STORE.fields]).write.mode("append") \
            .partitionBy("day").parquet(table)

    return run_stream(stream.writeStream.foreachBatch(each_batch), checkpoint, available_now)
