"""Stream jobs over the landed tables: each runs its stream to the end of the
available files and returns the table the stream maintains.

The source is the table's own file or folder under `root`, picked by its name,
so the stream reads exactly the batch data; on a live landing folder the same
functions pick up new files as they arrive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.plans.common import AS_OF, as_of_and_today, store_folder, table_files, tables
from tradelens.streaming import jobs
from tradelens.streaming.kills import read_kills_to_refetch, update_kills


def stream_market_history(spark: SparkSession, root: str, as_of=AS_OF,
                          store_root: str | None = None) -> DataFrame:
    """The history store maintained by the stream of daily history files."""
    instant, today = as_of_and_today(as_of)
    base = store_folder(spark, store_root, "stream_history")
    jobs.stream_market_history(spark, root, f"{base}/store", f"{base}/checkpoint", instant,
                               glob=table_files(spark, root, "market_history"))
    return jobs.read_history_store(spark, f"{base}/store", today)


def stream_order_snapshots(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every market's stock snapshot, maintained by the stream of order pages."""
    base = store_folder(spark, store_root, "stream_snapshots")
    jobs.stream_order_snapshots(spark, root, f"{base}/store", f"{base}/checkpoint",
                                glob=table_files(spark, root, "market_orders"))
    return jobs.read_snapshot_store(spark, f"{base}/store")


def stream_hourly_kills(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """One-hour kill counts per system from the stream of detail records."""
    base = store_folder(spark, store_root, "stream_hourly_kills")
    jobs.stream_hourly_kills(spark, root, lambda: tables(spark, root).kill_index, f"{base}/out",
                             f"{base}/checkpoint", glob=table_files(spark, root, "kill_details"))
    return jobs.read_hourly_kills(spark, f"{base}/out")


def stream_activity_by_hour(spark: SparkSession, root: str,
                            store_root: str | None = None) -> DataFrame:
    """The running hour-of-day kill histogram per system."""
    base = store_folder(spark, store_root, "stream_activity_by_hour")
    jobs.stream_hourly_kills(spark, root, lambda: tables(spark, root).kill_index, f"{base}/out",
                             f"{base}/checkpoint", glob=table_files(spark, root, "kill_details"))
    return jobs.read_activity_by_hour(spark, f"{base}/out")


def ingest_wallet_transactions(spark: SparkSession, root: str,
                               store_root: str | None = None) -> DataFrame:
    """The trade table built by streaming the account trade feeds, each transaction once."""
    base = store_folder(spark, store_root, "trades")
    jobs.ingest_wallet_transactions(spark, root, f"{base}/table", f"{base}/checkpoint",
                                    glob=table_files(spark, root, "wallet_transactions"))
    return jobs.read_trade_table(spark, f"{base}/table")


def kills_to_refetch(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Indexed kills whose details never arrived or do not match, kept by streams of both."""
    store = store_folder(spark, store_root, "kills_to_refetch")
    update_kills(spark, root, store, table_files(spark, root, "kill_index", "kill_index*.parquet"),
                 table_files(spark, root, "kill_details", "kill_details*.parquet"))
    return read_kills_to_refetch(spark, store)
