"""Schemas of the raw tables and a reader that applies them.

Every table is read with an explicit schema, so a file whose columns drift
fails at once instead of silently changing a report. Names are snake_case.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.sources.ledger import Ledger

L, D, S, B, I = T.LongType(), T.DoubleType(), T.StringType(), T.BooleanType(), T.IntegerType()
TS, DATE = T.TimestampType(), T.DateType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


ITEM_TYPES = _schema(
    ("type_id", L), ("group_id", L), ("type_name", S), ("description", S), ("mass", D),
    ("volume", D), ("capacity", D), ("portion_size", L), ("race_id", L), ("base_price", D),
    ("published", B), ("market_group_id", L), ("icon_id", L), ("sound_id", L), ("graphic_id", L))

PACKED_VOLUMES = _schema(("type_id", L), ("volume", D))

SOLAR_SYSTEMS = _schema(
    ("system_id", L), ("system_name", S), ("constellation_id", L), ("region_id", L),
    ("region_name", S), ("security", D), ("security_class", S))

LOCATIONS = _schema(("location_id", L), ("name", S), ("type_id", L), ("system_id", L),
                    ("is_station", B))

MARKET_HISTORY = _schema(
    ("date", DATE), ("region_id", L), ("type_id", L), ("average", D), ("highest", D),
    ("lowest", D), ("order_count", L), ("volume", L), ("http_last_modified", S))

MARKET_ORDERS = _schema(
    ("order_id", L), ("type_id", L), ("region_id", L), ("system_id", L), ("location_id", L),
    ("is_buy_order", B), ("price", D), ("volume_remain", L), ("volume_total", L),
    ("min_volume", L), ("duration", I), ("issued", TS), ("range", S), ("expires", TS),
    ("page", I))

CHARACTERS = _schema(("character_id", L), ("character_name", S), ("link_token", S),
                     ("created_date", TS))

WALLETS = _schema(("character_id", L), ("balance", D))

WALLET_TRANSACTIONS = _schema(
    ("transaction_id", L), ("character_id", L), ("date", TS), ("type_id", L),
    ("location_id", L), ("client_id", L), ("is_buy", B), ("is_personal", B), ("quantity", L),
    ("unit_price", D), ("journal_ref_id", L))

CHARACTER_ORDERS = _schema(
    ("order_id", L), ("character_id", L), ("type_id", L), ("region_id", L), ("location_id", L),
    ("price", D), ("volume_remain", L), ("volume_total", L), ("is_buy_order", B),
    ("duration", I), ("is_corporation", B), ("range", S), ("issued", TS), ("escrow", D))

ZKB = _schema(("hash", S), ("location_id", L), ("total_value", D), ("points", L), ("npc", B),
              ("solo", B), ("awox", B))

KILL_INDEX = _schema(("killmail_id", L), ("system_id", L), ("page", I), ("zkb", ZKB))

KILL_DETAILS = _schema(
    ("killmail_id", L), ("hash", S), ("killmail_time", TS), ("solar_system_id", L),
    ("victim_ship_type_id", L), ("victim_character_id", L), ("attacker_count", I))

LANDED_RESPONSES = _schema(
    ("response_id", L), ("kind", S), ("resource_id", L), ("fetch_id", L), ("page", I), ("pages", I),
    ("status", I), ("fetched_at", TS))

LANDED_ORDERS = _schema(
    ("order_id", L), ("response_id", L), ("type_id", L), ("location_id", L), ("is_buy_order", B),
    ("price", D), ("volume_remain", L), ("volume_total", L), ("issued", TS))

SCHEMAS: dict[str, T.StructType] = {
    "item_types": ITEM_TYPES,
    "packed_volumes": PACKED_VOLUMES,
    "solar_systems": SOLAR_SYSTEMS,
    "locations": LOCATIONS,
    "market_history": MARKET_HISTORY,
    "market_orders": MARKET_ORDERS,
    "characters": CHARACTERS,
    "wallets": WALLETS,
    "wallet_transactions": WALLET_TRANSACTIONS,
    "character_orders": CHARACTER_ORDERS,
    "kill_index": KILL_INDEX,
    "kill_details": KILL_DETAILS,
    "landed_responses": LANDED_RESPONSES,
    "landed_orders": LANDED_ORDERS,
}


def table_path(root: str, name: str) -> str:
    """Where table `name` lies under a root folder: one Parquet file or folder per table."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one raw table under `root` with its declared schema; of a landed table, the current rows."""
    landed = Ledger(spark, root).visible_rows(name, table_path(root, name), SCHEMAS[name])
    return landed if landed is not None else spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


class Tables:
    """Lazy access to the raw tables under one root folder: ``Tables(spark, root).market_orders``.

    `only` maps a table to a column and the ids to keep of it, a short list that
    reaches the scan.
    """

    def __init__(self, spark: SparkSession, root: str, only: dict[str, tuple[str, list]] | None = None):
        self.spark = spark
        self.root = root
        self.only = only or {}

    def __getattr__(self, name: str) -> DataFrame:
        if name not in SCHEMAS:
            raise AttributeError(name)
        table = read_table(self.spark, self.root, name)
        if name in self.only:
            column, ids = self.only[name]
            table = table.filter(table[column].isin(ids))
        return table
