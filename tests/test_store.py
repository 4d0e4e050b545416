"""The written tables: versions, validation before replacing, upserts and reruns."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tradelens.plans import catalog, history, market
from tradelens.sources.store import VersionedTable, overwrite_partitions, read_partitioned, upsert
from tradelens.sources.tables import table_path

from conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def test_versions_switch_only_after_commit(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/t")
    assert t.read() is None
    t.write(spark.createDataFrame([(1,)], "x long"))
    t.write(spark.createDataFrame([(2,)], "x long"))
    os.makedirs(f"{scratch}/t/v=000009")  # a half-written version without its commit marker
    assert [r.x for r in t.read().collect()] == [2]
    assert t.committed_versions() == [1, 2]


def test_upsert_keeps_columns_the_update_lacks(spark, scratch):
    t = VersionedTable(spark, f"{scratch}/m")
    t.write(spark.createDataFrame([(1, "a", 10), (2, "b", 20)], "k long, name string, expiry long"))
    upsert(t, spark.createDataFrame([(2, "B"), (3, "c")], "k long, name string"), ["k"])
    got = sorted(tuple(r) for r in t.read().collect())
    assert got == [(1, "a", 10), (2, "B", 20), (3, "c", None)]


def test_partition_overwrite_replaces_only_written_partitions(spark, scratch):
    path = f"{scratch}/p"
    overwrite_partitions(spark.createDataFrame([(1, 1), (2, 2)], "v long, k long"), path, ["k"])
    overwrite_partitions(spark.createDataFrame([(5, 2)], "v long, k long"), path, ["k"])
    got = sorted(tuple(r) for r in read_partitioned(spark, path, "v long, k long").collect())
    assert got == [(1, 1), (5, 2)]


def test_catalog_refresh_validates_and_keeps_old_catalog(spark, root, scratch):
    store = f"{scratch}/store"
    first = catalog.refresh_item_catalog(spark, root, store).count()
    bad_root = f"{scratch}/bad"
    os.makedirs(bad_root)
    for name in ("packed_volumes",):
        shutil.copy(table_path(root, name), table_path(bad_root, name))
    types = pq.read_table(table_path(root, "item_types"))
    broken = types.set_column(0, "type_id", pa.array([str(v) for v in types["type_id"].to_pylist()]))
    pq.write_table(broken, table_path(bad_root, "item_types"))
    with pytest.raises(ValueError):
        catalog.refresh_item_catalog(spark, bad_root, store)
    table = VersionedTable(spark, f"{store}/item_catalog")
    assert table.committed_versions() == [1] and table.read().count() == first


def test_update_history_rerun_changes_nothing(spark, root, scratch):
    once = history.update_market_history(spark, root, store_root=scratch)
    rows1 = sorted(tuple(r) for r in once.collect())
    twice = history.update_market_history(spark, root, store_root=scratch)
    assert sorted(tuple(r) for r in twice.collect()) == rows1


def test_register_markets_rerun_keeps_stored_expiries(spark, root, scratch):
    first = market.register_markets(spark, root, scratch)
    table = VersionedTable(spark, f"{scratch}/markets")
    stamped = table.read().withColumn("orders_expiry", F.lit(None).cast("timestamp"))
    table.write(stamped)
    again = market.register_markets(spark, root, scratch)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, first.collect()))
    assert "orders_expiry" in table.read().columns


def _mtimes(folder):
    return {os.path.join(d, f): os.path.getmtime(os.path.join(d, f))
            for d, _, files in os.walk(folder) for f in files if f.endswith(".parquet")}


def test_snapshot_refresh_reuses_a_fresh_snapshot(spark, root, scratch):
    early = "2026-11-02 11:00:00+00:00"   # before every page's expiry: snapshots stay fresh
    first = market.import_opportunities(spark, root, as_of=early, store_root=scratch).collect()
    snaps = f"{scratch}/snapshots"
    before = _mtimes(snaps)
    again = market.import_opportunities(spark, root, as_of=early, store_root=scratch).collect()
    assert _mtimes(snaps) == before and again == first
    market.import_opportunities(spark, root, as_of=early, store_root=scratch, force=True).collect()
    assert _mtimes(snaps) != before


def test_startup_refresh_loads_only_what_is_due(spark, root, scratch):
    first = {r["dataset"]: r for r in history.startup_refresh(spark, root, store_root=scratch).collect()}
    assert all(r["due"] and r["reason"] == "never loaded" and r["rows_loaded"] > 0 for r in first.values())
    again = {r["dataset"]: r for r in history.startup_refresh(spark, root, store_root=scratch).collect()}
    assert not any(r["due"] for r in again.values())
    assert all(r["rows_loaded"] is None for r in again.values())
    later = history.refresh_due_datasets(spark, root, as_of="2026-11-03 08:00:00+00:00", store_root=scratch)
    assert {r["reason"] for r in later.collect()} == {"a calendar day old"}
    forced = history.refresh_due_datasets(spark, root, force=True, store_root=scratch)
    assert all(r["due"] for r in forced.collect())
    assert VersionedTable(spark, f"{scratch}/velocity").read().count() > 0


def test_import_analysis_reuses_a_fresh_history_summary(spark, root, scratch):
    for as_of, versions in (("2026-11-02 12:00:00+00:00", 1), ("2026-11-02 15:00:00+00:00", 1), ("2026-11-03 13:00:00+00:00", 2)):
        market.import_analysis(spark, root, as_of=as_of, store_root=scratch)
        assert len(VersionedTable(spark, f"{scratch}/velocity").committed_versions()) == versions


def test_chosen_items_alone_are_listed_and_appraised(spark, root):
    chosen = [r["type_id"] for r in market.import_opportunities(spark, root).limit(2).collect()]
    assert sorted(r["type_id"] for r in market.shopping_list(spark, root, type_ids=chosen).collect()) == sorted(chosen)
    full = market.opportunities_all_markets(spark, root).filter(F.col("type_id").isin(chosen)).groupBy("location_id").count()
    baskets = market.basket_appraisal(spark, root, type_ids=chosen).select("location_id", "items")
    assert baskets.exceptAll(full).count() == full.exceptAll(baskets).count() == 0
