"""Landing again and again: only new files are read, and newer answers take the place of older ones.

All bodies are made up for the tests.
"""

from __future__ import annotations

import json
import os

import pytest

from tradelens.sources import landed
from tradelens.sources.ledger import Ledger
from tradelens.sources.tables import read_table

from test_landed import order, write


@pytest.fixture
def folders(spark, scratch):
    """The landing folder, and what a table holds now."""
    return f"{scratch}/landing", lambda name, *columns: sorted(
        map(tuple, read_table(spark, f"{scratch}/tables", name).select(*columns).collect())), f"{scratch}/tables"


def say(landing: str, name: str, *rows: tuple) -> None:
    write(f"{landing}/manifest/{name}.json", "\n".join(
        json.dumps({"path": path, "status": status, "pages": 1, "fetched_at": at}) for path, status, at in rows))


def test_the_last_answer_decides(spark, scratch):
    """Of a wallet that failed and was then fetched there is a balance; of one that came twice, one; of one lost since, none."""
    path = "accounts/wallet/character_id={}/body.json".format
    for character in (1, 2, 3, 4):
        write(f"{scratch}/{path(character)}", "5.5")
    day = "2026-11-02T1{}:00:00Z".format
    say(scratch, "a", (path(1), 502, day(1)), (path(1), 200, day(2)), (path(2), 200, day(1)), (path(2), 200, day(2)),
        (path(3), 200, day(1)), (path(3), 502, day(2)), (path(4), None, day(1)))
    assert sorted(map(tuple, landed.read_account_feeds(spark, scratch)["wallet"].collect())) == [(1, 5.5), (2, 5.5)]
    page = "region_orders/region_id=1/page=1/body.json"
    write(f"{scratch}/{page}", json.dumps([order(1, 60003760)]))
    say(scratch, "b", (page, 200, day(1)), (page, 200, day(2)))
    assert landed.read_order_pages(spark, scratch, complete_only=True).count() == 1


def test_only_new_files_are_read(spark, folders, monkeypatch):
    landing, rows, tables = folders
    write(f"{landing}/kill_index/system_id=5/page=1/body.json", json.dumps([{"killmail_id": 1, "zkb": {"hash": "a"}}]))
    write(f"{landing}/accounts/wallet/character_id=7/body.json", "1.5")
    assert set(landed.land_tables(spark, landing, tables)) == {"kill_index", "wallets"}
    assert landed.land_tables(spark, landing, tables) == {}

    write(f"{landing}/kill_index/system_id=5/page=2/body.json", json.dumps([{"killmail_id": 2, "zkb": {"hash": "b"}}]))
    asked = []
    sources, read = landed.SOURCES["kill_index"]
    monkeypatch.setitem(landed.SOURCES, "kill_index", (sources, lambda s, root, new: asked.extend(new) or read(s, root, new)))
    assert set(landed.land_tables(spark, landing, tables)) == {"kill_index"}
    assert [os.path.relpath(f, landing) for f in asked] == ["kill_index/system_id=5/page=2/body.json"]
    assert rows("kill_index", "killmail_id", "page") == [(1, 1), (2, 2)] and rows("wallets", "balance") == [(1.5,)]


def test_a_file_that_lands_anew_replaces_its_rows(spark, folders):
    landing, rows, tables = folders
    page = f"{landing}/region_orders/region_id=1/page={{}}/body.json".format
    write(page(1), json.dumps([order(1, 60003760), order(2, 60003760)]))
    write(page(2), json.dumps([order(3, 60003760)]))
    landed.land_tables(spark, landing, tables)
    for price in (6.0, 7.5):
        write(page(1), json.dumps([order(2, 60003760, price=price)] + [order(9, 60003760)] * (price > 7)))
        landed.land_tables(spark, landing, tables)
    assert rows("market_orders", "order_id", "price") == [(2, 7.5), (3, 5.0), (9, 5.0)]


def test_a_stopped_run_shows_nothing_and_is_done_again(spark, folders, monkeypatch):
    landing, rows, tables = folders
    write(f"{landing}/accounts/wallet/character_id=7/body.json", "1.5")
    landed.land_tables(spark, landing, tables)
    write(f"{landing}/accounts/wallet/character_id=8/body.json", "2.5")

    def stop(*_):
        raise KeyboardInterrupt
    with monkeypatch.context() as m:
        m.setattr(Ledger, "note", stop)
        with pytest.raises(KeyboardInterrupt):
            landed.land_tables(spark, landing, tables)
    assert rows("wallets", "character_id") == [(7,)]
    landed.land_tables(spark, landing, tables)
    assert rows("wallets", "character_id") == [(7,), (8,)]


def test_region_names_and_accounts_follow_later_files(spark, folders):
    landing, rows, tables = folders
    header = "regionID,constellationID,solarSystemID,solarSystemName,security,securityClass"
    write(f"{landing}/dimensions/mapSolarSystems.csv.bz2", f"{header}\n1,2,3,Here,0.9,B\n4,5,6,There,0.1,None\n", compress=True)
    login = '{{"status": 200, "subject": "A:B:{0}", "name": "{0}", "logged_in_at": "2026-10-01T10:00:00Z"}}'.format
    write(f"{landing}/logins/a.json", login(7))
    landed.land_tables(spark, landing, tables)
    assert rows("solar_systems", "system_id", "region_id") == [(3, 1), (6, 4)]
    write(f"{landing}/regions/region_id=1/body.json", json.dumps({"region_id": 1, "name": "Made-up Reach"}))
    write(f"{landing}/logins/b.json", login(8))
    assert set(landed.land_tables(spark, landing, tables)) == {"solar_systems", "characters"}
    got = {r.system_id: r.region_name for r in read_table(spark, tables, "solar_systems").collect()}
    assert got == {3: "Made-up Reach", 6: None}
    assert rows("characters", "character_id") == [(7,), (8,)]


def test_tables_from_elsewhere_are_not_added_to(spark, folders, scratch):
    landing, _, tables = folders
    write(f"{landing}/accounts/wallet/character_id=7/body.json", "1.5")
    spark.createDataFrame([(1, 2.0)], "character_id long, balance double").write.parquet(f"{tables}/wallets.parquet")
    with pytest.raises(FileExistsError):
        landed.land_tables(spark, landing, tables)


def test_a_published_day_comes_again(spark, folders):
    landing, rows, tables = folders
    header = "date,region_id,type_id,average,highest,lowest,order_count,volume,http_last_modified"
    file = f"{landing}/history/2026/market-history-2026-10-01.csv.bz2"
    for volume in (100, 2000):
        write(file, f"{header}\n2026-10-01,10,34,5.5,6.0,5.0,3,{volume},x\n", compress=True)
        landed.land_tables(spark, landing, tables)
    assert rows("market_history", "type_id", "volume") == [(34, 2000)]
