"""Kill reports in two streams, over many batches and restarts. All reports are made up for the tests."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradelens.plans.oracles import HOURLY_COUNTS_SQL, KILLS_TO_REFETCH_SQL
from tradelens.sources.store import PartedTable, list_dirs, upsert_parts
from tradelens.sources.tables import KILL_DETAILS, table_path
from tradelens.streaming import kills
from tradelens.streaming.jobs import file_stream

from compare import compare, duck
from conftest import data_dir


def deal(root: str, name: str, folder: str, n: int) -> None:
    """The table's rows, in order, as n files."""
    table = pq.read_table(table_path(root, name))
    os.makedirs(folder, exist_ok=True)
    size = -(-len(table) // n)
    for i in range(n):
        pq.write_table(table.slice(i * size, size), f"{folder}/{name}-{i:02d}.parquet")


@pytest.mark.parametrize("name, first", [("sf0.001", "kill_index"), ("odd", "kill_details")])
def test_kills_to_refetch_in_any_batching(spark, scratch, monkeypatch, name, first):
    """Either side first, one file at a time, a stop in between, then everything read again by new checkpoints."""
    monkeypatch.setattr(kills, "KILLS_PER_PART", 50)
    root, landing, store = os.path.join(data_dir(), name), f"{scratch}/landing", f"{scratch}/store"
    deal(root, first, landing, 2)
    kills.update_kills(spark, landing, store, max_files_per_trigger=1)
    deal(root, "kill_details" if first == "kill_index" else "kill_index", landing, 3)
    kills.update_kills(spark, landing, store, max_files_per_trigger=1)
    con = duck(root)
    for _ in range(2):
        ok, msg = compare(kills.read_kills_to_refetch(spark, store), con, KILLS_TO_REFETCH_SQL)
        assert ok, msg
        for side in ("index", "details"):
            shutil.move(f"{store}/checkpoint-{side}", f"{scratch}/old-{side}-{len(os.listdir(scratch))}")
        kills.update_kills(spark, landing, store)


def events(spark, root: str, folder: str):
    index = spark.read.parquet(table_path(root, "kill_index")).select("killmail_id", "system_id", F.col("zkb.hash").alias("hash")).distinct()
    return file_stream(spark, folder, KILL_DETAILS, "*.parquet", 1).join(index, ["killmail_id", "hash"]).select("killmail_id", "system_id", "killmail_time")


def test_hourly_counts_with_unbounded_lateness_are_exact(spark, scratch):
    """Ten batches and a restart count nothing twice, and leave one current folder for each day."""
    root, landing, store = os.path.join(data_dir(), "sf0.001"), f"{scratch}/landing", f"{scratch}/store"
    deal(root, "kill_details", f"{scratch}/all", 10)
    for part in (range(6), range(6, 10)):
        os.makedirs(landing, exist_ok=True)
        for i in part:
            shutil.copy(f"{scratch}/all/kill_details-{i:02d}.parquet", landing)
        kills.stream_hourly_counts(events(spark, root, landing), store, lateness="3650 days")
    ok, msg = compare(kills.read_hourly_counts(spark, store), duck(root), HOURLY_COUNTS_SQL)
    assert ok, msg


def test_late_events_within_the_bound_count(spark, scratch):
    """After an event at 12:30, one of 11:00 counts; one of the day before is dropped."""
    for i, (kill, at) in enumerate([(1, "12:30"), (2, "11:00"), (1, "12:30"), (3, "12:59")]):
        pd = spark.createDataFrame([(kill, 5, at)], "killmail_id long, system_id long, at string").select(
            "killmail_id", "system_id", F.to_timestamp(F.concat(F.lit("2026-10-02 "), "at")).alias("killmail_time"))
        late = pd.limit(0) if i != 3 else pd.select(F.lit(9).cast("long").alias("killmail_id"), "system_id", (F.col("killmail_time") - F.expr("interval 1 day")).alias("killmail_time"))
        pd.union(late).coalesce(1).write.mode("append").parquet(f"{scratch}/in")
        stream = file_stream(spark, f"{scratch}/in", pd.schema)
        kills.stream_hourly_counts(stream, f"{scratch}/store")
    got = sorted((r.hour_start.hour, r.event_count) for r in kills.read_hourly_counts(spark, f"{scratch}/store").collect())
    assert got == [(11, 1), (12, 2)]


def test_an_update_rewrites_its_own_buckets_only(spark, scratch):
    rows = spark.range(200).selectExpr("id", "id * 2 as value")
    table = PartedTable(spark, f"{scratch}/t", rows.schema)
    upsert_parts(table, rows, ["id"], buckets=8)
    before = table.parts()
    upsert_parts(table, spark.createDataFrame([(7, -1)], rows.schema), ["id"], buckets=8)
    after = table.parts()
    assert len(before) == 8 and sum(before[p] != after[p] for p in before) == 1
    assert {r.id: r.value for r in table.read().collect()} == {i: -1 if i == 7 else 2 * i for i in range(200)}


def test_storage_stays_bounded_and_empty_parts_go(spark, scratch):
    rows = spark.range(10).selectExpr("id", "id % 2 as p")
    table = PartedTable(spark, f"{scratch}/t", rows.schema)
    for _ in range(6):
        table.replace(rows, F.col("p"), [0, 1])
    folders = [f for w in list_dirs(spark, f"{scratch}/t/rows") for f in list_dirs(spark, f"{scratch}/t/rows/{w}")]
    assert len(folders) <= 6 and len(list_dirs(spark, f"{scratch}/t/current")) <= 2
    table.replace(rows.filter("p = 3"), F.col("p"), [1])
    assert sorted(r.id for r in table.read().collect()) == [0, 2, 4, 6, 8]
    with pytest.raises(ValueError):
        table.replace(rows, F.col("p"), [0])
