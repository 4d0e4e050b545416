"""Kill activity: clean events, histograms, gap-free hourly series and quiet hours.

An event is an indexed kill whose detail record arrived with the index's
hash. One system holds a large share of all kills, so every count is a
grouped aggregate with map-side partial aggregation, and the hourly spine is
generated per system from its first to its last hour (bounded by the
calendar, not by the number of events).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import utc_hour, utc_hour_start, utc_weekday


def index_first_rows(index: DataFrame) -> DataFrame:
    """One row per (killmail_id, hash) of the index: fields of its lowest-page row."""
    return (index.select("killmail_id", F.col("zkb.hash").alias("hash"), "page", "system_id",
                         F.col("zkb.total_value").alias("total_value"),
                         F.col("zkb.npc").alias("npc"), F.col("zkb.solo").alias("solo"))
            .filter(F.col("hash").isNotNull())
            .groupBy("killmail_id", "hash")
            .agg(*(F.min_by(c, "page").alias(c) for c in ("system_id", "total_value", "npc", "solo"))))


EVENT_COLUMNS = ("killmail_id", "system_id", "killmail_time", "total_value", "npc", "solo")


def match_details(first_rows: DataFrame, details: DataFrame) -> DataFrame:
    """Detail rows joined to the index rows with the same id and hash (no de-duplication).

    Stateless, so it also serves a stream of details joined to the static index.
    """
    return (details.select("killmail_id", "hash", "killmail_time")
            .join(first_rows, ["killmail_id", "hash"])
            .select(*EVENT_COLUMNS))


def enriched_kills(index: DataFrame, details: DataFrame) -> DataFrame:
    """One row per kill with a matching detail: system, time, value and flags.

    Index fields come from the matching index row with the lowest page. Both
    sides are first reduced to one row per (killmail_id, hash), which also
    partitions them for the join without a further shuffle.
    """
    det = (details.groupBy("killmail_id", "hash")
           .agg(F.min("killmail_time").alias("killmail_time")))
    return match_details(index_first_rows(index), det)


def activity_span(events: DataFrame) -> DataFrame:
    """Per system: event count, first and last time."""
    return (events.groupBy("system_id")
            .agg(F.count(F.lit(1)).alias("event_count"),
                 F.min("killmail_time").alias("first_time"),
                 F.max("killmail_time").alias("last_time")))


def activity_by_hour(events: DataFrame) -> DataFrame:
    """Per (system, UTC hour of day) with events: the count."""
    return (events.groupBy("system_id", utc_hour("killmail_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def activity_by_weekday(events: DataFrame) -> DataFrame:
    """Per (system, UTC weekday, Monday = 0) with events: the count."""
    return (events.groupBy("system_id", utc_weekday("killmail_time").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def activity_by_weekday_hour(events: DataFrame) -> DataFrame:
    """Per (system, weekday, hour) with events: the count (a heat map)."""
    return (events.groupBy("system_id", utc_weekday("killmail_time").alias("weekday"),
                           utc_hour("killmail_time").alias("hour"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def hourly_counts(events: DataFrame) -> DataFrame:
    """Per (system, clock hour) with events: the count."""
    return (events.groupBy("system_id", utc_hour_start("killmail_time").alias("hour_start"))
            .agg(F.count(F.lit(1)).alias("event_count")))


def hourly_series(counts: DataFrame) -> DataFrame:
    """Every clock hour of each system from its first to its last event hour; 0 for gaps.

    `counts` is :func:`hourly_counts`. The spine is built per system with
    ``sequence`` over its span and left-joined to the counts on both keys.
    """
    spans = counts.groupBy("system_id").agg(F.min("hour_start").alias("lo"),
                                            F.max("hour_start").alias("hi"))
    spine = spans.select("system_id", F.explode(
        F.sequence("lo", "hi", F.expr("INTERVAL 1 HOUR"))).alias("hour_start"))
    return (spine.join(counts, ["system_id", "hour_start"], "left")
            .select("system_id", "hour_start",
                    F.coalesce("event_count", F.lit(0)).cast("long").alias("event_count")))


def quiet_by_hour(series: DataFrame) -> DataFrame:
    """Per (system, hour of day): how many of its series hours were empty."""
    return (series.filter(F.col("event_count") == 0)
            .groupBy("system_id", utc_hour("hour_start").alias("hour"))
            .agg(F.count(F.lit(1)).alias("empty_hours")))


def quiet_by_weekday(series: DataFrame) -> DataFrame:
    """Per (system, weekday): how many of its series hours were empty."""
    return (series.filter(F.col("event_count") == 0)
            .groupBy("system_id", utc_weekday("hour_start").alias("weekday"))
            .agg(F.count(F.lit(1)).alias("empty_hours")))


def matching_hours(series: DataFrame, count: int = 1, hour: int | None = None) -> DataFrame:
    """Series hours with exactly `count` events, optionally at one hour of day."""
    cond = F.col("event_count") == int(count)
    if hour is not None:
        cond = cond & (utc_hour("hour_start") == int(hour))
    return series.filter(cond).select("system_id", "hour_start", "event_count")


def missing_kill_details(index: DataFrame, events: DataFrame) -> DataFrame:
    """Per indexed system: distinct indexed kills, those with a detail, and the rest."""
    indexed = index.select("system_id", "killmail_id").distinct()
    flagged = indexed.join(events.select("killmail_id", F.lit(1).alias("hit")), "killmail_id",
                           "left")
    return (flagged.groupBy("system_id")
            .agg(F.count(F.lit(1)).alias("indexed"), F.count("hit").alias("detailed"))
            .withColumn("missing", F.col("indexed") - F.col("detailed")))


def activity_by_region_hour(events: DataFrame, systems: DataFrame) -> DataFrame:
    """Per (region, hour of day): events and distinct active systems.

    The system map is fixed-size and broadcast; events in unknown systems drop out.
    """
    placed = events.join(F.broadcast(systems.select("system_id", "region_id")), "system_id")
    per_sys = (placed.groupBy("region_id", utc_hour("killmail_time").alias("hour"), "system_id")
               .agg(F.count(F.lit(1)).alias("n")))
    return (per_sys.groupBy("region_id", "hour")
            .agg(F.sum("n").cast("long").alias("event_count"),
                 F.count(F.lit(1)).alias("systems_active")))


def market_quiet_hours(markets: DataFrame, quiet: DataFrame) -> DataFrame:
    """Per (registered market, hour): its system's empty hours at that hour of day."""
    return (F.broadcast(markets.select("location_id", "system_id"))
            .join(quiet, "system_id")
            .select("location_id", "hour", "empty_hours"))
