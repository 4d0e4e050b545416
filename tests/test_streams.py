"""Stream jobs: several batches, a restart from the checkpoint, and replays.

Each test lands a real table as several files in two waves, runs the stream
over the first wave, then again over the second with the same checkpoint
(a restart), and compares the maintained table with the batch result.
"""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradelens.functions import utc_instant
from tradelens.plans import fetches, streams
from tradelens.plans.oracles import (
    ACTIVITY_BY_HOUR_SQL, HOURLY_COUNTS_SQL, STREAM_MARKET_HISTORY_SQL, STREAM_ORDER_SNAPSHOTS_SQL,
)
from tradelens.sources.tables import (
    KILL_DETAILS, KILL_INDEX, LANDED_ORDERS, LANDED_RESPONSES, MARKET_HISTORY, MARKET_ORDERS, WALLET_TRANSACTIONS, table_path,
)
from tradelens.streaming import jobs

from compare import compare, duck
from conftest import data_dir, frame, ts

AS_OF = utc_instant("2026-11-02 12:00:00")


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def land(table, folder, groups):
    """Write each group of rows (a boolean mask) as its own Parquet file."""
    os.makedirs(folder, exist_ok=True)
    for i, mask in enumerate(groups):
        pq.write_table(table.filter(mask), os.path.join(folder, f"part-{i:04d}.parquet"))


def waves(table, column, n):
    """Split `table` into n groups by the rank of `column`'s distinct values."""
    values = sorted(v for v in pc.unique(table[column]).to_pylist() if v is not None)
    cuts = [values[i * len(values) // n:(i + 1) * len(values) // n] for i in range(n)]
    masks = [pc.is_in(table[column], value_set=pa.array(c)) for c in cuts]
    if table[column].null_count:
        masks[-1] = pc.or_(pc.fill_null(masks[-1], False), pc.is_null(table[column]))
    return [pc.fill_null(m, False) for m in masks]


def test_history_stream_resumes_and_replays_without_doubling(spark, root, scratch):
    raw = pq.read_table(table_path(root, "market_history"))
    groups = waves(raw, "date", 6)
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    land(raw, landing, groups[:3])
    jobs.stream_market_history(spark, landing, store, ck, AS_OF, max_files_per_trigger=2)
    land(raw, landing + "_2", groups[3:])
    for i, name in enumerate(sorted(os.listdir(landing + "_2"))):
        os.rename(os.path.join(landing + "_2", name), os.path.join(landing, f"late-{i}.parquet"))
    jobs.stream_market_history(spark, landing, store, ck, AS_OF, max_files_per_trigger=2)
    con = duck(root)
    ok, msg = compare(jobs.read_history_store(spark, store, AS_OF.date()), con, STREAM_MARKET_HISTORY_SQL)
    assert ok, msg
    # every file replayed from scratch: each day is replaced, nothing doubles
    jobs.stream_market_history(spark, landing, store, f"{scratch}/ck-replay", AS_OF)
    ok, msg = compare(jobs.read_history_store(spark, store, AS_OF.date()), con, STREAM_MARKET_HISTORY_SQL)
    assert ok, msg


def test_snapshot_stream_combines_pages_across_batches(spark, root, scratch):
    orders = pq.read_table(table_path(root, "market_orders"))
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    land(orders, landing, waves(orders, "page", 4)[:2])
    jobs.stream_order_snapshots(spark, landing, store, ck, max_files_per_trigger=1)
    land(orders, landing + "_2", waves(orders, "page", 4)[2:])
    for i, name in enumerate(sorted(os.listdir(landing + "_2"))):
        os.rename(os.path.join(landing + "_2", name), os.path.join(landing, f"late-{i}.parquet"))
    jobs.stream_order_snapshots(spark, landing, store, ck, max_files_per_trigger=1)
    ok, msg = compare(jobs.read_snapshot_store(spark, store), duck(root), STREAM_ORDER_SNAPSHOTS_SQL)
    assert ok, msg


def test_kill_stream_counts_every_event_once_over_a_restart(spark, root, scratch):
    details = pq.read_table(table_path(root, "kill_details"))
    n = details.num_rows
    idx = pa.array(range(n))
    groups = [pc.less(idx, n // 3), pc.and_(pc.greater_equal(idx, n // 3), pc.less(idx, 2 * n // 3)),
              pc.greater_equal(idx, 2 * n // 3)]
    landing, out, ck = f"{scratch}/landing", f"{scratch}/kills", f"{scratch}/ck"
    land(details, landing, groups[:2])
    kill_index = spark.read.parquet(table_path(root, "kill_index"))
    jobs.stream_hourly_kills(spark, landing, kill_index, out, ck, max_files_per_trigger=1)
    # a stop, one more file, and a restart from the same checkpoint
    land(details, landing + "_2", groups[2:])
    os.rename(f"{landing}_2/part-0000.parquet", f"{landing}/part-0099.parquet")
    jobs.stream_hourly_kills(spark, landing, kill_index, out, ck, max_files_per_trigger=1)
    uncommit_last_batch(ck)
    jobs.stream_hourly_kills(spark, landing, kill_index, out, ck, max_files_per_trigger=1)
    con = duck(root)
    for got, sql in ((jobs.read_hourly_kills(spark, out), HOURLY_COUNTS_SQL),
                     (jobs.read_activity_by_hour(spark, out), ACTIVITY_BY_HOUR_SQL)):
        ok, msg = compare(got, con, sql)
        assert ok, msg


def test_kill_detail_before_its_index_row_counts_once_the_row_is_there(spark, scratch):
    landing, out, ck = f"{scratch}/landing", f"{scratch}/kills", f"{scratch}/ck"
    details = frame(spark, KILL_DETAILS, [
        {"killmail_id": i, "hash": f"h{i}", "killmail_time": ts(f"2026-10-01 0{i}:30"), "solar_system_id": 7} for i in (1, 2, 3)])
    details.filter("killmail_id < 3").coalesce(1).write.parquet(f"{scratch}/first")
    details.filter("killmail_id = 3").coalesce(1).write.parquet(f"{scratch}/second")
    known = [1]

    def index():
        return spark.createDataFrame([(i, 7, 1, (f"h{i}",)) for i in known],
                                     "killmail_id long, system_id long, page int, zkb struct<hash: string>").select(
            "killmail_id", "system_id", "page", F.struct(
                "zkb.hash", F.lit(1.0).alias("total_value"), F.lit(False).alias("npc"), F.lit(False).alias("solo")).alias("zkb"))

    def total():
        return jobs.read_activity_by_hour(spark, out).agg(F.sum("event_count")).first()[0]

    os.makedirs(landing)
    for wave, expected in (("first", 1), ("second", 3)):
        name = next(n for n in os.listdir(f"{scratch}/{wave}") if n.endswith(".parquet"))
        os.rename(f"{scratch}/{wave}/{name}", f"{landing}/{wave}.parquet")
        jobs.stream_hourly_kills(spark, landing, index, out, ck)
        assert total() == expected
        known = [1, 2, 3]


def test_day_that_lands_again_replaces_the_stored_one(spark, scratch):
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    os.makedirs(landing)
    for name, volume in (("monday", 10), ("monday-again", 12)):
        day = frame(spark, MARKET_HISTORY, [{"date": ts("2026-10-05 00:00").date(), "region_id": 1, "type_id": 2,
                                             "average": 5.0, "volume": volume}])
        pq.write_table(day.toArrow(), f"{landing}/{name}.parquet")
        jobs.stream_market_history(spark, landing, store, ck, AS_OF)
    assert [r["volume"] for r in jobs.read_history_store(spark, store, AS_OF.date()).collect()] == [12]


def test_snapshot_of_a_book_that_empties_has_no_rows(spark, scratch):
    landing, store, ck = f"{scratch}/landing", f"{scratch}/store", f"{scratch}/ck"
    os.makedirs(landing)
    order = {"type_id": 2, "location_id": 9, "price": 5.0, "volume_remain": 3, "page": 1}
    for i, row in enumerate([{**order, "order_id": 1, "region_id": 4, "is_buy_order": False},
                             {**order, "order_id": 2, "is_buy_order": True}]):
        pq.write_table(frame(spark, MARKET_ORDERS, [row]).toArrow(), f"{landing}/{i}.parquet")
        jobs.stream_order_snapshots(spark, landing, store, ck)
        assert jobs.read_snapshot_store(spark, store).count() == 1 - i


def test_snapshot_stream_keeps_two_generations_a_bucket(spark, scratch):
    landing, store = f"{scratch}/landing", f"{scratch}/store"
    os.makedirs(landing)
    for i in range(10):
        row = {"order_id": i, "type_id": 2, "location_id": 9, "region_id": 4, "is_buy_order": False, "price": 5.0,
               "volume_remain": 1, "page": 1}
        pq.write_table(frame(spark, MARKET_ORDERS, [row]).toArrow(), f"{landing}/{i}.parquet")
    jobs.stream_order_snapshots(spark, landing, store, f"{scratch}/ck", max_files_per_trigger=1)
    assert jobs.read_snapshot_store(spark, store).first()["stock_remaining"] == 10
    bucket, = [n for n in os.listdir(f"{store}_merged") if n.startswith("bucket=")]
    assert len([n for n in os.listdir(f"{store}_merged/{bucket}") if n.startswith("upto=")]) == 2


def test_trade_ingest_keeps_each_transaction_once(spark, root, scratch):
    tx = pq.read_table(table_path(root, "wallet_transactions"))
    n = tx.num_rows
    idx = pa.array(range(n))
    # overlapping fetches: the middle third lands in both waves
    first = pc.less(idx, 2 * n // 3)
    second = pc.greater_equal(idx, n // 3)
    landing = f"{scratch}/landing"
    land(tx, landing, [first])
    table, ck = f"{scratch}/trades", f"{scratch}/ck"
    jobs.ingest_wallet_transactions(spark, landing, table, ck)
    land(tx, landing + "_2", [second])
    os.rename(f"{landing}_2/part-0000.parquet", f"{landing}/part-0001.parquet")
    jobs.ingest_wallet_transactions(spark, landing, table, ck)
    jobs.ingest_wallet_transactions(spark, landing, table, f"{scratch}/ck-replay")
    out = jobs.read_trade_table(spark, table)
    ok, msg = compare(out, duck(root), "SELECT DISTINCT * FROM wallet_transactions")
    assert ok, msg


def uncommit_last_batch(checkpoint: str) -> None:
    """Drop the newest commit marker, as if the job died after writing but before committing."""
    commits = [n for n in os.listdir(f"{checkpoint}/commits") if n.isdigit()]
    last = max(commits, key=int)
    for name in (last, f".{last}.crc"):
        if os.path.exists(f"{checkpoint}/commits/{name}"):
            os.remove(f"{checkpoint}/commits/{name}")


def test_replayed_batches_change_nothing(spark, root, scratch):
    con = duck(root)
    orders = pq.read_table(table_path(root, "market_orders"))
    land(orders, f"{scratch}/orders", waves(orders, "page", 3))
    jobs.stream_order_snapshots(spark, f"{scratch}/orders", f"{scratch}/snap", f"{scratch}/ck-o",
                                max_files_per_trigger=1)
    uncommit_last_batch(f"{scratch}/ck-o")
    jobs.stream_order_snapshots(spark, f"{scratch}/orders", f"{scratch}/snap", f"{scratch}/ck-o",
                                max_files_per_trigger=1)
    ok, msg = compare(jobs.read_snapshot_store(spark, f"{scratch}/snap"), con, STREAM_ORDER_SNAPSHOTS_SQL)
    assert ok, msg

    raw = pq.read_table(table_path(root, "market_history"))
    land(raw, f"{scratch}/history", waves(raw, "date", 3))
    jobs.stream_market_history(spark, f"{scratch}/history", f"{scratch}/hist", f"{scratch}/ck-h",
                               AS_OF, max_files_per_trigger=1)
    uncommit_last_batch(f"{scratch}/ck-h")
    jobs.stream_market_history(spark, f"{scratch}/history", f"{scratch}/hist", f"{scratch}/ck-h",
                               AS_OF, max_files_per_trigger=1)
    ok, msg = compare(jobs.read_history_store(spark, f"{scratch}/hist", AS_OF.date()), con,
                      STREAM_MARKET_HISTORY_SQL)
    assert ok, msg

    tx = pq.read_table(table_path(root, "wallet_transactions"))
    n = tx.num_rows
    idx = pa.array(range(n))
    land(tx, f"{scratch}/tx", [pc.less(idx, n // 2), pc.greater_equal(idx, n // 2)])
    jobs.ingest_wallet_transactions(spark, f"{scratch}/tx", f"{scratch}/trades", f"{scratch}/ck-t",
                                    max_files_per_trigger=1)
    uncommit_last_batch(f"{scratch}/ck-t")
    jobs.ingest_wallet_transactions(spark, f"{scratch}/tx", f"{scratch}/trades", f"{scratch}/ck-t",
                                    max_files_per_trigger=1)
    ok, msg = compare(jobs.read_trade_table(spark, f"{scratch}/trades"), con,
                      "SELECT DISTINCT * FROM wallet_transactions")
    assert ok, msg


def write_in_parts(spark, root, name, schema, *parts):
    """Write table `name` under `root` as a folder with one Parquet file for each list of rows."""
    os.makedirs(table_path(root, name))
    for i, rows in enumerate(parts):
        pq.write_table(frame(spark, schema, rows).toArrow(), f"{table_path(root, name)}/part-{i}.parquet")


def test_trades_of_a_table_in_several_files(spark, scratch):
    first, again, other = [{"transaction_id": i, "character_id": 5, "date": ts("2026-10-01 10:00"), "quantity": q}
                           for i, q in ((1, 3), (1, 3), (2, 4))]
    write_in_parts(spark, scratch, "wallet_transactions", WALLET_TRANSACTIONS, [first], [again, other])
    trades = streams.ingest_wallet_transactions(spark, scratch)
    assert sorted((r.transaction_id, r.quantity) for r in trades.collect()) == [(1, 3), (2, 4)]


def test_kills_of_tables_in_several_files(spark, scratch):
    write_in_parts(spark, scratch, "kill_index", KILL_INDEX, *[
        [{"killmail_id": i, "system_id": 7, "page": 1, "zkb": (f"h{i}", *[None] * 6)}] for i in (1, 2, 3)])
    write_in_parts(spark, scratch, "kill_details", KILL_DETAILS, *[
        [{"killmail_id": i, "hash": f"h{i}", "killmail_time": ts(f"2026-10-01 0{i}:30")}] for i in (1, 2)])
    assert sorted(r.hour_start.hour for r in streams.stream_hourly_kills(spark, scratch).collect()) == [1, 2]
    assert sorted(r.hour for r in streams.stream_activity_by_hour(spark, scratch).collect()) == [1, 2]
    assert [r.killmail_id for r in streams.kills_to_refetch(spark, scratch).collect()] == [3]


def test_order_books_of_tables_in_several_files(spark, scratch):
    write_in_parts(spark, scratch, "landed_responses", LANDED_RESPONSES, *[
        [{"response_id": i, "kind": "region_orders", "resource_id": 4, "fetch_id": 1, "page": i, "pages": 2, "status": 200,
          "fetched_at": ts("2026-10-01 10:00")}] for i in (1, 2)])
    write_in_parts(spark, scratch, "landed_orders", LANDED_ORDERS, *[
        [{"order_id": 10 + i, "response_id": i, "type_id": 2, "location_id": 9, "is_buy_order": False, "price": 5.0}] for i in (1, 2)])
    assert sorted(r.order_id for r in fetches.current_order_books(spark, scratch).collect()) == [11, 12]


def test_history_of_a_table_in_several_files(spark, scratch):
    day = {"date": ts("2026-10-05 00:00").date(), "region_id": 1, "average": 5.0, "volume": 10}
    write_in_parts(spark, scratch, "market_history", MARKET_HISTORY, [{**day, "type_id": 2}], [{**day, "type_id": 3}])
    assert sorted(r.type_id for r in streams.stream_market_history(spark, scratch).collect()) == [2, 3]


def test_snapshots_of_a_table_in_several_files(spark, scratch):
    order = {"type_id": 2, "location_id": 9, "region_id": 4, "is_buy_order": False, "price": 5.0, "volume_remain": 3, "page": 1}
    write_in_parts(spark, scratch, "market_orders", MARKET_ORDERS, [{**order, "order_id": 1}], [{**order, "order_id": 2}])
    assert [(r.stock_remaining, r.order_count) for r in streams.stream_order_snapshots(spark, scratch).collect()] == [(6, 2)]
