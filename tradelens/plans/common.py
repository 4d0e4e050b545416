"""Shared inputs of the jobs: derived tables built the same way by every job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.functions import utc_instant
from tradelens.operators.catalog import item_catalog, market_directory
from tradelens.operators.portfolio import portfolio_of
from tradelens.session import scratch_path
from tradelens.sources.store import list_dirs
from tradelens.sources.tables import Tables

# The instant the landed order books describe: they were fetched on
# 2026-11-02 from 11:20 to about 12:10 UTC. Every job takes `as_of` as a
# parameter in place of reading the clock; this is its default.
AS_OF = "2026-11-02 12:00:00+00:00"


def as_of_and_today(as_of) -> tuple[dt.datetime, dt.date]:
    """The `as_of` parameter as a UTC instant, and its UTC calendar date (today)."""
    instant = utc_instant(as_of)
    return instant, instant.date()


def tables(spark: SparkSession, root: str, portfolio_id: str | None = None,
           system_id: int | None = None) -> Tables:
    """The raw tables under `root`, of one portfolio or one system's kills alone if given.

    A portfolio's characters are few; they are looked up first, so that the scans of trades and
    orders read only theirs.
    """
    only = {}
    if portfolio_id is not None:
        members = portfolio_of(Tables(spark, root).characters).filter(F.col("portfolio_id") == portfolio_id)
        ids = [r["character_id"] for r in members.collect()]
        only = {name: ("character_id", ids)
                for name in ("characters", "wallets", "wallet_transactions", "character_orders")}
    if system_id is not None:
        only["kill_index"] = ("system_id", [system_id])
    return Tables(spark, root, only)


def catalog(t: Tables) -> DataFrame:
    """The tradable catalog (published, market-grouped, no non-market words)."""
    return item_catalog(t.item_types, t.packed_volumes)


def markets(t: Tables) -> DataFrame:
    """The market directory: every location that can host a market."""
    return market_directory(t.locations, t.solar_systems)


def table_files(spark: SparkSession, root: str, name: str, single: str | None = None) -> str:
    """Which files under `root` a stream of table `name` reads: all in the table's folder, or those named like `single`.

    `single` is by default the table's one Parquet file.
    """
    file = f"{name}.parquet"
    return f"{file}/*" if file in list_dirs(spark, root) else single or file


def store_folder(spark: SparkSession, store_root: str | None, name: str) -> str:
    """`store_root`/name, or a fresh folder under the shared checkpoint root."""
    if store_root:
        return f"{store_root.rstrip('/')}/{name}"
    return scratch_path(spark, name)


def first_row(df: DataFrame):
    """The single row of a one-row result (a resolved parameter), or None."""
    rows = df.limit(1).collect()
    return rows[0] if rows else None
