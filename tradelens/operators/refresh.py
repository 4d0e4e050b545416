"""Freshness rules: which snapshots and datasets are due for a refresh."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import utc_day, whole_seconds


def due(expiry, as_of: dt.datetime, force: bool = False):
    """Due when forced, when there is no expiry, or when the expiry in whole
    seconds is not after `as_of` (an expiry exactly at as_of is due)."""
    e = F.col(expiry) if isinstance(expiry, str) else expiry
    if force:
        return F.lit(True)
    return e.isNull() | (whole_seconds(e) <= F.lit(int(as_of.timestamp())))


def stale_markets(markets: DataFrame, expiries: DataFrame, as_of: dt.datetime,
                  history_refreshed_at: dt.datetime | None, force: bool = False,
                  history_lifetime: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Per market: order snapshot expiry, history expiry, and whether each is due.

    `expiries` has (location_id, orders_expiry); markets without a row have a
    null expiry and are due. The history summary expires `history_lifetime`
    after it was refreshed (never refreshed: null and due).
    """
    hist = (F.lit(history_refreshed_at + history_lifetime) if history_refreshed_at
            else F.lit(None).cast("timestamp"))
    return (markets.select("location_id")
            .join(expiries.select("location_id", "orders_expiry"), "location_id", "left")
            .select("location_id", "orders_expiry",
                    due("orders_expiry", as_of, force).alias("orders_due"),
                    hist.alias("history_expiry"))
            .withColumn("history_due", due("history_expiry", as_of, force)))


def due_datasets(spark: SparkSession, freshness: DataFrame | None, datasets,
                 as_of: dt.datetime, force: bool = False) -> DataFrame:
    """Which datasets must be reloaded: never loaded, loaded on an earlier
    calendar day (UTC), or forced.

    `freshness` holds (dataset, refreshed_at, expires_at) rows appended at each
    load; the latest load of each dataset decides.
    """
    names = spark.createDataFrame([(d,) for d in datasets], "dataset string")
    if freshness is None:
        last = names.withColumn("refreshed_at", F.lit(None).cast("timestamp"))
    else:
        last = names.join(freshness.groupBy("dataset").agg(F.max("refreshed_at").alias("refreshed_at")),
                          "dataset", "left")
    today = as_of.date()
    age_days = F.datediff(F.lit(today), utc_day("refreshed_at"))
    reason = (F.when(F.lit(force), F.lit("forced"))
              .when(F.col("refreshed_at").isNull(), F.lit("never loaded"))
              .when(age_days >= 1, F.lit("a calendar day old")))
    return last.select("dataset", "refreshed_at", reason.isNotNull().alias("due"),
                       reason.alias("reason"))
