"""Readers of landed raw files: dimension dumps, daily history files, JSON pages.

Fetchers land each response body as a file and record its status and
headers in a manifest; these readers turn a whole landing folder into one
DataFrame in a single distributed read (one task per file), with an explicit
schema. Layout under a landing root:

* ``dimensions/invTypes.csv.bz2``, ``invVolumes.csv.bz2``, ``mapSolarSystems.csv.bz2``
* ``history/<year>/market-history-<YYYY-MM-DD>.csv.bz2``   one file per day
* ``region_orders/region_id=<r>/page=<p>/body.json``       array of orders
* ``structure_orders/location_id=<l>/page=<p>/body.json``  array of orders
* ``accounts/<resource>/character_id=<c>/body.json``       orders, trades, or a bare balance
* ``regions/region_id=<r>/body.json``                      one object with the region's name
* ``locations/kind=<station|structure>/location_id=<l>/body.json``  one object
* ``kill_index/system_id=<s>/page=<p>/body.json``           array of index records
* ``kill_details/hash=<h>/body.json``                       one object
* ``logins/*.json``  JSON lines: status, subject, name, link_token, logged_in_at
* ``manifest/``   JSON lines: path (relative to the root), status, pages, expires, fetched_at
"""

from __future__ import annotations

import datetime as dt
import re
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tradelens.functions import parse_http_date
from tradelens.operators.accounts import accounts_after
from tradelens.sources.ledger import Ledger
from tradelens.sources.store import path_exists
from tradelens.sources.tables import (
    CHARACTER_ORDERS, ITEM_TYPES, KILL_DETAILS, MARKET_HISTORY, MARKET_ORDERS, SCHEMAS, SOLAR_SYSTEMS,
    WALLET_TRANSACTIONS, ZKB, table_path,
)

# Header of each dump column -> our column, for the three dimension dumps.
TYPE_DUMP_COLUMNS = {
    "typeID": "type_id", "groupID": "group_id", "typeName": "type_name",
    "description": "description", "mass": "mass", "volume": "volume", "capacity": "capacity",
    "portionSize": "portion_size", "raceID": "race_id", "basePrice": "base_price",
    "published": "published", "marketGroupID": "market_group_id", "iconID": "icon_id",
    "soundID": "sound_id", "graphicID": "graphic_id",
}
VOLUME_DUMP_COLUMNS = {"typeID": "type_id", "volume": "volume"}
SYSTEM_DUMP_COLUMNS = {
    "regionID": "region_id", "constellationID": "constellation_id",
    "solarSystemID": "system_id", "solarSystemName": "system_name", "security": "security",
    "securityClass": "security_class",
}

MANIFEST = T.StructType([
    T.StructField("path", T.StringType()), T.StructField("status", T.IntegerType()),
    T.StructField("pages", T.IntegerType()), T.StructField("expires", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
])

ORDER_BODY = T.StructType([f for f in MARKET_ORDERS.fields
                           if f.name not in ("region_id", "expires", "page")])


def _field(schema: T.StructType, name: str) -> T.DataType:
    return schema[name].dataType


def read_csv_dump(spark: SparkSession, path: str, columns: dict[str, str],
                  target: T.StructType, none_is_null: bool = False) -> DataFrame:
    """Read a CSV dump with a header, selecting columns by header name.

    Quoted fields keep their commas and line breaks (``multiLine``). bz2 and
    gzip files are decoded by the reader. With `none_is_null` the exact text
    'None' is read as null. Booleans written as 1/0 are cast.
    """
    reader = (spark.read.option("header", True).option("multiLine", True)
              .option("escape", '"').option("mode", "FAILFAST"))
    if none_is_null:
        reader = reader.option("nullValue", "None")
    raw = reader.csv(path)
    missing = [h for h in columns if h not in raw.columns]
    if missing:
        raise ValueError(f"dump {path} lacks columns {missing}")
    cols = []
    for header, name in columns.items():
        dtype = _field(target, name)
        c = F.col(f"`{header}`")
        if isinstance(dtype, T.BooleanType):
            c = F.when(c.isin("1", "True", "true"), True).when(c.isin("0", "False", "false"), False)
        cols.append(c.cast(dtype).alias(name))
    return raw.select(*cols)


def read_type_dump(spark: SparkSession, path: str) -> DataFrame:
    """The type dump as an item_types table ('None' is null in this dump only)."""
    return read_csv_dump(spark, path, TYPE_DUMP_COLUMNS, ITEM_TYPES, none_is_null=True)


def read_volume_dump(spark: SparkSession, path: str) -> DataFrame:
    """The packaged-volume dump as (type_id, volume)."""
    return read_csv_dump(spark, path, VOLUME_DUMP_COLUMNS,
                         T.StructType([T.StructField("type_id", T.LongType()),
                                       T.StructField("volume", T.DoubleType())]))


def read_system_dump(spark: SparkSession, path: str) -> DataFrame:
    """The solar-system dump's six typed columns."""
    return read_csv_dump(spark, path, SYSTEM_DUMP_COLUMNS, SOLAR_SYSTEMS)


def history_file(root: str, day: dt.date) -> str:
    """Where the history file of one day lands under `root`."""
    return f"{root.rstrip('/')}/history/{day.year}/market-history-{day.isoformat()}.csv.bz2"


def read_history_files(spark: SparkSession, root: str, start: dt.date, end: dt.date) -> DataFrame:
    """The daily history files of days start..end-1 that exist, as one read.

    Days without a file are skipped. A file whose columns come in another order than
    the first one's fails the read.
    """
    days = [start + dt.timedelta(days=i) for i in range((end - start).days)]
    paths = [p for p in (history_file(root, d) for d in days) if path_exists(spark, p)]
    if not paths:
        return spark.createDataFrame([], MARKET_HISTORY)
    return _history_csv(spark, paths)


def _history_csv(spark: SparkSession, paths: str | list[str], root: str | None = None) -> DataFrame:
    """History files with one header; each file's own is compared with it. With `root`, each row names its file."""
    reader = spark.read.option("header", True).option("mode", "FAILFAST")
    raw = reader.option("enforceSchema", False).schema(reader.csv(paths).schema).csv(paths)
    file = [_relative_path(root).alias("landed_from")] if root else []
    return raw.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in MARKET_HISTORY.fields], *file)


def read_manifest(spark: SparkSession, root: str) -> DataFrame:
    """The manifest rows, with the expiry header parsed (null when missing or malformed)."""
    path = f"{root.rstrip('/')}/manifest"
    return (spark.read.schema(MANIFEST).json(path)
            .withColumn("expires_at", parse_http_date("expires")))


def _relative_path(root: str, file: str = "_metadata.file_path") -> Column:
    """A file's path relative to the landing root."""
    base = root.rstrip("/").split(":", 1)[-1].lstrip("/")
    return F.regexp_extract(file, rf"{re.escape(base)}/(.*)$", 1)


def latest_responses(spark: SparkSession, root: str) -> DataFrame:
    """What the manifest last says of each file: path, ok (fetched), pages and expires_at.

    A request that failed is often repeated. The row fetched last decides; of rows without a time, a success.
    """
    last = F.max(F.struct("fetched_at", F.coalesce(F.col("status") == 200, F.lit(False)).alias("ok"), "expires_at", "pages"))
    return read_manifest(spark, root).groupBy("path").agg(last.alias("last")).select("path", "last.ok", "last.expires_at", "last.pages")


def _bodies(spark: SparkSession, root: str, folder: str, schema: T.StructType, files: list[str] | None) -> DataFrame:
    """The JSON bodies in a landing folder, or of its `files` alone, with `path` and `expires_at`.

    Responses whose request failed for good are skipped; files that no manifest names count as fetched.
    """
    top = f"{root.rstrip('/')}/{folder}"
    rows = spark.read.schema(schema).option("multiLine", True).option("basePath", top).json(files or top)
    return _fetched(spark, rows.withColumn("path", _relative_path(root)), root)


def _fetched(spark: SparkSession, rows: DataFrame, root: str) -> DataFrame:
    if not path_exists(spark, f"{root.rstrip('/')}/manifest"):
        return rows.withColumn("expires_at", F.lit(None).cast("timestamp"))
    responses = latest_responses(spark, root).select("path", "ok", "expires_at")
    return rows.join(responses, "path", "left").filter(F.coalesce("ok", F.lit(True))).drop("ok")


def _shaped(rows: DataFrame, columns: list, files: list[str] | None) -> DataFrame:
    """`columns` of `rows`, and where single files were asked for, the file of each row."""
    return rows.select(*columns, *([F.col("path").alias("landed_from")] if files else []))


def failed_pages(spark: SparkSession, root: str) -> DataFrame:
    """Pages the manifest lists with a failed status, counted per landing folder."""
    return (latest_responses(spark, root).filter("not ok")
            .groupBy(F.split_part(F.col("path"), F.lit("/"), F.lit(1)).alias("folder"))
            .agg(F.count(F.lit(1)).alias("failed_pages")))


def complete_books(spark: SparkSession, root: str) -> DataFrame:
    """Books whose every page 1..pages the manifest lists as fetched (status 200).

    One row per (folder, book_key), e.g. ('region_orders', 'region_id=10000002'). A book
    is complete when its good pages number `pages` and cover 1..pages.
    """
    m = (latest_responses(spark, root)
         .withColumn("folder", F.split_part(F.col("path"), F.lit("/"), F.lit(1)))
         .withColumn("book_key", F.split_part(F.col("path"), F.lit("/"), F.lit(2)))
         .withColumn("page", F.regexp_extract(F.col("path"), r"page=(\d+)", 1).cast("int")))
    return (m.groupBy("folder", "book_key")
            .agg(F.max("pages").alias("pages"),
                 F.count_distinct(F.when(F.col("ok"), F.col("page"))).alias("good"),
                 F.max(F.when(F.col("ok"), F.col("page"))).alias("last_good"),
                 F.min(F.when(F.col("ok"), F.col("page"))).alias("first_good"))
            .filter((F.col("good") == F.col("pages")) & (F.col("first_good") == 1)
                    & (F.col("last_good") == F.col("pages")))
            .select("folder", "book_key"))


def read_order_pages(spark: SparkSession, root: str, book: str = "region",
                     complete_only: bool = False, files: list[str] | None = None) -> DataFrame:
    """All good pages of the region books (``book='region'``) or the structures' own
    books (``'structure'``) as market_orders rows, each stamped with its page's expiry.

    With `complete_only`, a book is read only once every one of its pages has
    landed; a snapshot built from a half-landed book would understate stock.
    The list of complete books has one row per book and is broadcast.
    """
    name = "region_orders" if book == "region" else "structure_orders"
    part = ([T.StructField("region_id", T.LongType())] if book == "region" else [])
    schema = T.StructType([*ORDER_BODY.fields, *part, T.StructField("page", T.IntegerType())])
    rows = _bodies(spark, root, name, schema, files)
    if complete_only:
        done = complete_books(spark, root).filter(F.col("folder") == name).select("book_key")
        rows = (rows.withColumn("book_key", F.split_part(F.col("path"), F.lit("/"), F.lit(2)))
                .join(F.broadcast(done), "book_key", "left_semi").drop("book_key"))
    if book != "region":
        rows = (rows.withColumn("region_id", F.lit(None).cast("long"))
                .withColumn("system_id", F.lit(None).cast("long")))
    return _shaped(rows, [F.col("expires_at").alias("expires") if f.name == "expires" else F.col(f.name)
                          for f in MARKET_ORDERS.fields], files)


FEEDS = {
    "wallet": T.StructType([T.StructField("character_id", T.LongType()), T.StructField("balance", T.DoubleType())]),
    "orders": CHARACTER_ORDERS,
    "wallet_transactions": WALLET_TRANSACTIONS,
}


def read_account_feed(spark: SparkSession, root: str, resource: str, files: list[str] | None = None) -> DataFrame:
    """One resource of all characters, with character_id from the path; failed requests are skipped.

    The wallet body is a bare number and is read as text.
    """
    schema, folder = FEEDS[resource], f"accounts/{resource}"
    if resource != "wallet":
        rows = _bodies(spark, root, folder, schema, files).filter(F.col(schema.fieldNames()[0]).isNotNull())
        return _shaped(rows, schema.fieldNames(), files)
    top = f"{root.rstrip('/')}/{folder}"
    text = spark.read.option("basePath", top).text(files or top).select(
        F.col("character_id").cast("long"), F.trim("value").try_cast("double").alias("balance"), _relative_path(root).alias("path"))
    return _shaped(_fetched(spark, text.filter("balance is not null"), root), schema.fieldNames(), files)


def read_account_feeds(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    """Each character's wallet, open orders and trades; a resource without a folder gives an empty table."""
    return {resource: read_account_feed(spark, root, resource) if path_exists(spark, f"{root.rstrip('/')}/accounts/{resource}")
            else spark.createDataFrame([], schema) for resource, schema in FEEDS.items()}


def read_locations(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Station and structure details as a locations table (kind from the path).

    Structures name their system ``solar_system_id``. Failed lookups are skipped.
    """
    schema = T.StructType([T.StructField("name", T.StringType()),
                           T.StructField("type_id", T.LongType()),
                           T.StructField("system_id", T.LongType()),
                           T.StructField("solar_system_id", T.LongType()),
                           T.StructField("kind", T.StringType()),
                           T.StructField("location_id", T.LongType())])
    rows = _bodies(spark, root, "locations", schema, files).filter("type_id is not null")
    return _shaped(rows, ["location_id", "name", "type_id", F.coalesce("system_id", "solar_system_id").alias("system_id"),
                          (F.col("kind") == "station").alias("is_station")], files)


def read_kill_index(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Kill index pages as (killmail_id, system_id, page, zkb).

    The value and the location may come as ``totalValue`` and ``locationID``. Failed pages are skipped.
    """
    zkb = T.StructType([*ZKB.fields, T.StructField("totalValue", T.DoubleType()), T.StructField("locationID", T.LongType())])
    schema = T.StructType([T.StructField("killmail_id", T.LongType()), T.StructField("zkb", zkb),
                           T.StructField("system_id", T.LongType()),
                           T.StructField("page", T.IntegerType())])
    rows = _bodies(spark, root, "kill_index", schema, files).filter("killmail_id is not null")
    other = {"total_value": "totalValue", "location_id": "locationID"}
    fields = [F.coalesce(f"zkb.{f.name}", f"zkb.{other.get(f.name, f.name)}").alias(f.name) for f in ZKB.fields]
    return _shaped(rows, ["killmail_id", "system_id", "page", F.struct(*fields).alias("zkb")], files)


def read_kill_details(spark: SparkSession, root: str, files: list[str] | None = None) -> DataFrame:
    """Kill detail records that arrived (one object per file); failed ones are skipped.

    Victim and attackers may come as objects of their own, as the public interface gives them.
    """
    body = T.StructType([f for f in KILL_DETAILS.fields if f.name != "hash"]
                        + [T.StructField("victim", T.StructType([T.StructField("ship_type_id", T.LongType()),
                                                                 T.StructField("character_id", T.LongType())])),
                           T.StructField("attackers", T.ArrayType(T.StructType([T.StructField("final_blow", T.BooleanType())]))),
                           T.StructField("hash", T.StringType())])
    rows = _bodies(spark, root, "kill_details", body, files).filter("killmail_id is not null")
    nested = {"victim_ship_type_id": F.col("victim.ship_type_id"), "victim_character_id": F.col("victim.character_id"),
              "attacker_count": F.size("attackers")}
    return _shaped(rows, [F.coalesce(f.name, nested.get(f.name, F.col(f.name))).alias(f.name) for f in KILL_DETAILS.fields], files)


def read_logins(spark: SparkSession, root: str) -> DataFrame:
    """Logins (character_id, character_name, link_token, logged_in_at); failed responses are skipped.

    A login's subject ends in the character's id, after a colon.
    """
    rows = spark.read.schema("status int, subject string, name string, link_token string, logged_in_at timestamp").json(f"{root.rstrip('/')}/logins")
    character = F.regexp_extract("subject", r"^[^:]*:[^:]*:(\d+)$", 1).try_cast("long")
    return rows.filter(F.coalesce("status", F.lit(200)) == 200).select(
        character.alias("character_id"), F.col("name").alias("character_name"), "link_token", "logged_in_at").filter("character_id is not null")


def read_all_history_files(spark: SparkSession, root: str) -> DataFrame:
    """Every landed daily history file, as one read."""
    pattern = f"{root.rstrip('/')}/history/*/market-history-*.csv.bz2"
    return _history_csv(spark, pattern)


def read_region_names(spark: SparkSession, root: str) -> DataFrame:
    """The names of regions (region_id, region_name); failed lookups are skipped."""
    if not path_exists(spark, f"{root.rstrip('/')}/regions"):
        return spark.createDataFrame([], "region_id long, region_name string")
    schema = T.StructType([T.StructField("region_id", T.LongType()), T.StructField("name", T.StringType())])
    return _bodies(spark, root, "regions", schema, None).filter("name is not null").groupBy("region_id").agg(F.max("name").alias("region_name"))


def _named_systems(spark: SparkSession, root: str) -> DataFrame:
    systems = read_system_dump(spark, f"{root}/dimensions/mapSolarSystems.csv.bz2")
    return systems.join(read_region_names(spark, root), "region_id", "left")


def _from_file(rows: DataFrame, file: str) -> DataFrame:
    return rows.withColumn("landed_from", F.lit(file))


#: For each table, the landing folders or files it comes from, and its reader of (spark, root, new files). Tables
#: in WHOLE depend on several files at once and are read anew from all of them.
SOURCES = {
    "item_types": (["dimensions/invTypes.csv.bz2"], lambda s, root, new: _from_file(read_type_dump(s, new[0]), "dimensions/invTypes.csv.bz2")),
    "packed_volumes": (["dimensions/invVolumes.csv.bz2"], lambda s, root, new: _from_file(read_volume_dump(s, new[0]), "dimensions/invVolumes.csv.bz2")),
    "solar_systems": (["dimensions/mapSolarSystems.csv.bz2", "regions"], lambda s, root, new: _from_file(_named_systems(s, root), "solar_systems")),
    "locations": (["locations"], read_locations),
    "market_history": (["history"], lambda s, root, new: _history_csv(s, new, root)),
    "market_orders": (["region_orders", "structure_orders"], lambda s, root, new: reduce(DataFrame.unionByName, [
        read_order_pages(s, root, book, files=pages) for book in ("region", "structure")
        if (pages := [f for f in new if f"/{book}_orders/" in f])])),
    "wallets": (["accounts/wallet"], lambda s, root, new: read_account_feed(s, root, "wallet", new)),
    "wallet_transactions": (["accounts/wallet_transactions"], lambda s, root, new: read_account_feed(s, root, "wallet_transactions", new)),
    "character_orders": (["accounts/orders"], lambda s, root, new: read_account_feed(s, root, "orders", new)),
    "characters": (["logins"], lambda s, root, new: _from_file(accounts_after(read_logins(s, root)), "characters")),
    "kill_index": (["kill_index"], read_kill_index),
    "kill_details": (["kill_details"], read_kill_details),
}
WHOLE = ("solar_systems", "characters")


def land_tables(spark: SparkSession, landing: str, tables_root: str) -> dict[str, str]:
    """Bring the tables under `tables_root` up to the files in a landing folder, reading only what is new.

    A file is new if no earlier run has read it, or if it was written again since; its rows then take the place of
    those of its earlier version. Each run adds to ``<name>.parquet`` and shows all of its rows at once, when it is
    done; a stopped run shows none and is done again. Without new files nothing is written. The paths of new files
    go through the driver, as any listing of files does. Returns table name -> path of the tables with new rows.
    """
    base, ledger = landing.rstrip("/"), Ledger(spark, tables_root)
    present = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(base).select(
        _relative_path(base, "path").alias("path"), F.col("modificationTime").alias("modified"), "length")
    read_before = ledger.files()
    new = present.join(read_before, ["path", "modified", "length"], "left_anti").persist()
    files = sorted(r.path for r in new.select("path").collect())
    run, written = ledger.next_landing(), {}
    for name, (sources, read) in SOURCES.items():
        found = [f"{base}/{f}" for f in files if any(f == s or f.startswith(f"{s}/") for s in sources)]
        if found and (name not in WHOLE or path_exists(spark, f"{base}/{sources[0]}")):
            rows = read(spark, base, found)
            path = table_path(tables_root, name)
            ledger.append_rows(path, rows.select(*[F.col(f.name).cast(f.dataType) for f in SCHEMAS[name].fields], "landed_from"), run)
            written[name] = path
    if files:
        again = read_before.join(new.select("path"), "path", "left_semi").select(F.col("path").alias("landed_from"), "landing")
        folders = reduce(lambda c, name: c.when(reduce(Column.__or__, [F.col("landed_from").startswith(s) for s in SOURCES[name][0]]), name),
                         written, F.when(F.lit(False), ""))
        whole = spark.createDataFrame([(name, name, old) for name in WHOLE if name in written for old in ledger.landings(name)],
                                      "table string, landed_from string, landing string")
        ledger.note(run, list(written), new, again.select(folders.alias("table"), "landed_from", "landing").unionByName(whole))
    new.unpersist()
    return written
