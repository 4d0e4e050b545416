"""Kill reports as two streams: what still has to be fetched, and hourly counts with a bound on lateness."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions import utc_day
from tradelens.sources.store import PartedTable
from tradelens.sources.tables import KILL_DETAILS, KILL_INDEX
from tradelens.streaming.jobs import file_stream, run_stream

#: Kills whose ids fall into one part. Ids ascend with time, so a batch touches the newest parts.
KILLS_PER_PART = 500_000

#: What is known of a kill: its index row with the lowest page, whether a detail came, and until one of them
#: matches the hashes on either side.
KILLS = T.StructType([
    T.StructField("killmail_id", T.LongType()),
    T.StructField("first", T.StructType([T.StructField("page", T.IntegerType()), T.StructField("system_id", T.LongType()), T.StructField("hash", T.StringType())])),
    T.StructField("detailed", T.BooleanType()), T.StructField("matched", T.BooleanType()),
    T.StructField("listed", T.ArrayType(T.StringType())), T.StructField("arrived", T.ArrayType(T.StringType())),
])

HOURS = T.StructType([T.StructField("system_id", T.LongType()), T.StructField("hour_start", T.TimestampType()), T.StructField("event_count", T.LongType())])


def _from_index(index: DataFrame) -> DataFrame:
    return index.select("killmail_id", F.struct("page", "system_id", F.col("zkb.hash").alias("hash")).alias("first"), F.lit(False).alias("detailed"),
                        F.lit(False).alias("matched"), F.array("zkb.hash").alias("listed"), F.array().cast("array<string>").alias("arrived"))


def _from_details(details: DataFrame) -> DataFrame:
    return details.select("killmail_id", F.lit(None).cast(KILLS["first"].dataType).alias("first"), F.lit(True).alias("detailed"),
                          F.lit(False).alias("matched"), F.array().cast("array<string>").alias("listed"), F.array("hash").alias("arrived"))


def _merged(kills: DataFrame) -> DataFrame:
    """One row for each kill. Rows may be merged in any order and any number of times."""
    hashes = {c: F.array_compact(F.array_distinct(F.flatten(F.collect_list(c)))) for c in ("listed", "arrived")}
    kills = kills.groupBy("killmail_id").agg(F.min("first").alias("first"), F.max("detailed").alias("detailed"), F.max("matched").alias("matched"),
                                             *[h.alias(c) for c, h in hashes.items()])
    matched = F.col("matched") | F.arrays_overlap("listed", "arrived")
    return kills.withColumn("matched", matched).withColumns(
        {c: F.when(F.col("matched"), F.array().cast("array<string>")).otherwise(F.col(c)) for c in hashes})


def update_kills(spark: SparkSession, folder: str, store: str, index_glob: str = "kill_index*.parquet",
                 details_glob: str = "kill_details*.parquet", max_files_per_trigger: int | None = None) -> None:
    """Join the kill index and the details that have landed in `folder` since the last call, whichever came first.

    A batch rewrites only the parts of the table that hold its kills, and a replayed one changes nothing. Matched
    kills stay known by their id, since their index rows are often read again.
    """
    kills = PartedTable(spark, f"{store}/kills", KILLS)
    part = F.floor(F.col("killmail_id") / KILLS_PER_PART)

    def merge(make):
        def each_batch(batch: DataFrame, batch_id: int) -> None:
            new = _merged(make(batch.filter("killmail_id is not null"))).persist()
            parts = [r.p for r in new.select(part.alias("p")).distinct().collect()]
            if parts:
                kills.replace(_merged(kills.read(parts).unionByName(new)), part, parts)
            new.unpersist()
        return each_batch

    for name, schema, glob, make in (("index", KILL_INDEX, index_glob, _from_index), ("details", KILL_DETAILS, details_glob, _from_details)):
        stream = file_stream(spark, folder, schema, glob, max_files_per_trigger)
        run_stream(stream.writeStream.foreachBatch(merge(make)), f"{store}/checkpoint-{name}")


def read_kills_to_refetch(spark: SparkSession, store: str) -> DataFrame:
    """The indexed kills without a matching detail, and why."""
    kills = PartedTable(spark, f"{store}/kills", KILLS).read().filter("first is not null and not matched")
    return kills.select("killmail_id", "first.system_id", "first.hash", F.when(F.col("detailed"), "hash differs").otherwise("no detail").alias("reason"))


def stream_hourly_counts(events: DataFrame, store: str, lateness: str = "2 hours", available_now: bool = True):
    """Count a stream of events (killmail_id, system_id, killmail_time) by system and UTC hour.

    An event counts once, and at least if it is no more than `lateness` behind the newest one of earlier batches;
    later ones may be dropped. Spark keeps the counts and ids of that span only, so memory does not grow with time.
    A batch rewrites the days whose counts it changes. :func:`read_hourly_counts` reads them.
    """
    hours = PartedTable(events.sparkSession, f"{store}/hours", HOURS)
    counts = (events.withWatermark("killmail_time", lateness).dropDuplicates(["killmail_id", "killmail_time"])
              .groupBy(F.window("killmail_time", "1 hour").alias("hour"), "system_id").agg(F.count("*").alias("event_count"))
              .select("system_id", F.col("hour.start").alias("hour_start"), "event_count"))

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        days = [r.d for r in batch.select(utc_day("hour_start").alias("d")).distinct().collect()]
        if days:
            kept = hours.read(days).join(batch, ["system_id", "hour_start"], "left_anti")
            hours.replace(kept.unionByName(batch), utc_day("hour_start"), days)
        batch.unpersist()

    return run_stream(counts.writeStream.outputMode("update").foreachBatch(each_batch), f"{store}/checkpoint", available_now)


def read_hourly_counts(spark: SparkSession, store: str) -> DataFrame:
    return PartedTable(spark, f"{store}/hours", HOURS).read()
