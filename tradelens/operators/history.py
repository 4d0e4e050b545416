"""Daily price history: retention windows, incremental splice, velocity summary, audits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tradelens.functions import parse_http_date, round2, utc_day

HISTORY_COLUMNS = ("date", "region_id", "type_id", "average", "volume")

REBASE_DAYS = 90      # the rebuilt window starts this many days before today
REBASE_END_LAG = 2    # and ends this many days before today
RETAIN_DAYS = 89      # the incremental store keeps today-89 .. today-1


def conform_history(raw: DataFrame) -> DataFrame:
    """The five stored columns of a raw history table."""
    return raw.select(*HISTORY_COLUMNS)


def rebase_window(raw: DataFrame, today: dt.date, days: int = REBASE_DAYS,
                  end_lag: int = REBASE_END_LAG) -> DataFrame:
    """Rows dated today-days .. today-end_lag inclusive; repeats are kept.

    The date bounds are literals, so the filter reaches the scan (and prunes
    date partitions when the input is partitioned by date).
    """
    start, end = today - dt.timedelta(days=days), today - dt.timedelta(days=end_lag)
    return conform_history(raw.filter(F.col("date").between(F.lit(start), F.lit(end))))


def splice_history(stored: DataFrame, raw: DataFrame, today: dt.date, high_water: dt.date | None,
                   retain_days: int = RETAIN_DAYS) -> DataFrame:
    """Stored rows from today-retain_days to m-1 plus raw rows from m to today-1.

    `high_water` is the store's latest date m. Day m comes from the raw rows
    only, so it is replaced rather than doubled. With m on or after today the
    store is returned unchanged; with an empty store the raw window is used.
    """
    if high_water is None:
        return rebase_window(raw, today, retain_days, 1)
    if high_water >= today:
        return conform_history(stored)
    keep = stored.filter(F.col("date").between(F.lit(today - dt.timedelta(days=retain_days)),
                                               F.lit(high_water - dt.timedelta(days=1))))
    new = raw.filter(F.col("date").between(F.lit(high_water), F.lit(today - dt.timedelta(days=1))))
    return conform_history(keep).unionByName(conform_history(new))


def daily_trades(history: DataFrame) -> DataFrame:
    """Per day, region and type what a summary of any span of days needs: volume `v`, rows `n`, largest average `a`."""
    return history.groupBy("region_id", "type_id", "date").agg(
        F.sum("volume").alias("v"), F.count(F.lit(1)).alias("n"), F.max("average").alias("a"))


def velocity_of_days(days: DataFrame, today: Column, *keys: str) -> DataFrame:
    """The velocity summary of `daily_trades` rows, one row for each of `keys`; `today` is a date, or a key."""
    agg = (days.groupBy(*keys)
           .agg(F.sum("v").cast("long").alias("agg_vol"),
                F.min("date").alias("list_date"),
                F.sum("n").cast("long").alias("records"),
                F.max_by("a", F.when(F.col("a").isNotNull(), F.col("date"))).alias("last_avg")))
    age = F.datediff(today, F.col("list_date")).cast("double")
    return agg.select(
        *keys, "agg_vol", "list_date", "records",
        round2(F.col("last_avg")).alias("last_price_avg"),
        round2(F.try_divide(F.col("agg_vol").cast("double"), age)).alias("velocity"),
        round2(F.try_divide(F.col("records").cast("double"), age)).alias("sale_chance"))


def market_velocity(history: DataFrame, today: dt.date) -> DataFrame:
    """Per region and type: volume, first date, rows, last average, velocity, sale chance.

    The divisor is the item's own age in the window (days from its first date
    to today). The last average is that of the latest date with a non-null
    average (the largest if the date has several).

    One shuffle on (region, type) serves two hash aggregates: per day (sum,
    count, largest average), then per type with ``max_by`` over the dates. A
    (region, type) holds at most one row per day and copies, so no key is hot.
    """
    return velocity_of_days(daily_trades(history.repartition("region_id", "type_id")), F.lit(today), "region_id", "type_id")


def velocity_by_day(days: DataFrame, todays: list[dt.date]) -> DataFrame:
    """The velocity summary as of each of `todays` (`day`), from `daily_trades` rows in one pass."""
    window = F.filter(F.array(*map(F.lit, todays)), lambda t: F.datediff(t, F.col("date")).between(REBASE_END_LAG, REBASE_DAYS))
    return velocity_of_days(days.withColumn("day", F.explode(window)), F.col("day"), "day", "region_id", "type_id")


#: Registers of a sketch as a power of two: at 2^14 the standard error is under one percent.
SKETCH_SIZE = 14


def daily_items(history: DataFrame) -> DataFrame:
    """Per day and region a sketch (`items`) of the types traded, 16 KB at most, that merges with other days'."""
    return history.groupBy("date", "region_id").agg(F.hll_sketch_agg("type_id", SKETCH_SIZE).alias("items"))


def items_by_period(sketches: DataFrame, first: dt.date, last: dt.date, lengths: tuple[int, ...]) -> DataFrame:
    """Roughly how many types each region traded in the `days` days up to each `last_day` from `first` to `last`.

    A region has a row a day, whatever it trades, so its days fit in one window.
    """
    spine = sketches.select("region_id").distinct().select(
        "region_id", F.explode(F.sequence(F.lit(first - dt.timedelta(days=max(lengths))), F.lit(last))).alias("date"))
    by_day = Window.partitionBy("region_id").orderBy(F.unix_date("date"))
    merged = [F.hll_union_agg("items").over(by_day.rangeBetween(1 - n, 0)).alias(f"last_{n}") for n in lengths]
    wide = spine.join(sketches, ["region_id", "date"], "left").select("region_id", F.col("date").alias("last_day"), *merged)
    spans = F.array(*[F.struct(F.lit(n).alias("days"), F.hll_sketch_estimate(f"last_{n}").alias("items")) for n in lengths])
    return wide.filter(F.col("last_day") >= F.lit(first)).select("region_id", "last_day", F.inline(spans)).filter("items > 0")


def velocity_leaders(velocity: DataFrame, n: int = 10) -> DataFrame:
    """The `n` fastest-selling types of every region, ties by type id.

    The window runs over the per-(region, type) summary, never over raw rows,
    and Spark plans the rank filter as a per-partition group limit.
    """
    w = Window.partitionBy("region_id").orderBy(F.col("velocity").desc_nulls_last(),
                                                F.col("type_id").asc())
    return (velocity.withColumn("rank", F.row_number().over(w)).filter(F.col("rank") <= n)
            .select("region_id", F.col("rank").cast("int").alias("rank"), "type_id", "velocity",
                    "sale_chance"))


def history_file_audit(raw: DataFrame) -> DataFrame:
    """Per landed day: rows, distinct keys, repeats, versions and publication lag."""
    out = (raw.groupBy("date")
           .agg(F.count(F.lit(1)).alias("row_count"),
                F.count_distinct("region_id", "type_id").alias("distinct_keys"),
                F.count_distinct("http_last_modified").alias("versions"),
                F.max(parse_http_date("http_last_modified")).alias("last_modified")))
    lag = F.datediff(utc_day("last_modified"), F.col("date"))
    return out.select(
        "date", "row_count", "distinct_keys",
        (F.col("row_count") - F.col("distinct_keys")).alias("repeated_rows"), "versions",
        "last_modified",
        F.when(F.col("last_modified").isNotNull(), lag).cast("int").alias("lag_days"))


def missing_days(raw: DataFrame) -> DataFrame:
    """Calendar days between the first and last landed day that have no rows.

    The spine is one `sequence` over the span (one row per day, bounded by the
    calendar, not by the data); it is anti-joined with the distinct days.
    """
    present = raw.select("date").distinct()
    span = raw.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi")).alias("date"))
    return spine.join(present, "date", "left_anti").select("date")
