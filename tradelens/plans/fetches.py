"""Jobs on the log of landed responses and the order books that it describes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import fetches
from tradelens.plans.common import store_folder, table_files, tables
from tradelens.sources.store import VersionedTable
from tradelens.streaming.order_books import read_order_books, update_order_books


def current_order_books(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Every order book as of its last complete fetch, kept by streams of the response log and the orders."""
    store = store_folder(spark, store_root, "order_books")
    update_order_books(spark, root, store, table_files(spark, root, "landed_responses", "landed_responses*.parquet"),
                       table_files(spark, root, "landed_orders", "landed_orders*.parquet"))
    return read_order_books(spark, store)


def landed_response_audit(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Per kind of response, how many were fetched, failed or are missing; the latter two are listed in a table."""
    states = fetches.response_states(tables(spark, root).landed_responses)
    VersionedTable(spark, store_folder(spark, store_root, "response_gaps")).write(states.filter("state <> 'fetched'"))
    return fetches.response_audit(states)


def player_market_sales(spark: SparkSession, root: str) -> DataFrame:
    """What sells at each player market, from how its order book changes between complete fetches."""
    t = tables(spark, root)
    return fetches.market_sales(t.landed_responses, t.landed_orders)
