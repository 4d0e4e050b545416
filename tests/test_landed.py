"""Landed raw files read back: dumps, daily history files, JSON pages with a manifest.

All bodies below are made up for the tests.
"""

from __future__ import annotations

import bz2
import datetime as dt
import json
import os

import pytest

from tradelens.operators.activity import enriched_kills
from tradelens.sources import landed


def write(path: str, text: str, compress: bool = False) -> None:
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    with open(path, "wb") as f:
        f.write(bz2.compress(data) if compress else data)


def test_type_dump_keeps_quoted_line_breaks_and_reads_none_as_null(spark, scratch):
    header = ("typeID,groupID,typeName,description,mass,volume,capacity,portionSize,raceID,"
              "basePrice,published,marketGroupID,iconID,soundID,graphicID")
    rows = ['34,18,Tritanium,"Made up, with a comma\r\nand a second line",0.0,0.01,0.0,1,None,2.0,1,1857,22,None,None',
            "35,18,None,None,0.0,0.01,0.0,1,None,None,0,None,None,None,None"]
    write(f"{scratch}/dimensions/invTypes.csv.bz2", "\n".join([header, *rows]) + "\n", compress=True)
    df = landed.read_type_dump(spark, f"{scratch}/dimensions/invTypes.csv.bz2")
    got = {r["type_id"]: r for r in df.collect()}
    assert got[34]["description"] == "Made up, with a comma\r\nand a second line"
    assert got[34]["published"] is True and got[34]["race_id"] is None and got[34]["market_group_id"] == 1857
    assert got[35]["type_name"] is None and got[35]["published"] is False
    assert df.schema["type_id"].dataType.simpleString() == "bigint"


def test_history_files_skip_missing_days(spark, scratch):
    header = "date,region_id,type_id,average,highest,lowest,order_count,volume,http_last_modified"
    for day in ("2026-10-01", "2026-10-03"):
        write(landed.history_file(scratch, dt.date.fromisoformat(day)),
              f"{header}\n{day},10,34,5.5,6.0,5.0,3,100,\"Fri, 02 Oct 2026 11:00:00 GMT\"\n", compress=True)
    df = landed.read_history_files(spark, scratch, dt.date(2026, 10, 1), dt.date(2026, 10, 5))
    assert sorted(r["date"] for r in df.collect()) == [dt.date(2026, 10, 1), dt.date(2026, 10, 3)]
    assert landed.read_history_files(spark, scratch, dt.date(2026, 9, 1), dt.date(2026, 9, 3)).count() == 0


def order(order_id, location_id, system_id=30000142, price=5.0):
    return {"order_id": order_id, "type_id": 34, "location_id": location_id, "system_id": system_id,
            "is_buy_order": False, "price": price, "volume_remain": 10, "volume_total": 10,
            "min_volume": 1, "duration": 90, "issued": "2026-11-01T10:00:00Z", "range": "region"}


def test_order_pages_skip_failed_pages_and_stamp_expiry(spark, scratch):
    write(f"{scratch}/region_orders/region_id=1/page=1/body.json", json.dumps([order(1, 60003760), order(2, 60003760)]))
    write(f"{scratch}/region_orders/region_id=1/page=2/body.json", json.dumps([order(3, 60003760)]))
    write(f"{scratch}/region_orders/region_id=2/page=1/body.json", json.dumps([order(4, 60008494)]))
    write(f"{scratch}/structure_orders/location_id=1030000000001/page=1/body.json",
          json.dumps([order(5, 1030000000001)]))
    manifest = [
        {"path": "region_orders/region_id=1/page=1/body.json", "status": 200, "pages": 2,
         "expires": "Mon, 02 Nov 2026 12:05:00 GMT"},
        {"path": "region_orders/region_id=1/page=2/body.json", "status": 502, "pages": 2},
        {"path": "region_orders/region_id=2/page=1/body.json", "status": 200, "pages": 1},
        {"path": "structure_orders/location_id=1030000000001/page=1/body.json", "status": 200,
         "pages": 1, "expires": "Mon, 02 Nov 2026 12:07:00 GMT"},
    ]
    write(f"{scratch}/manifest/part-0.json", "\n".join(json.dumps(m) for m in manifest) + "\n")
    region = {r["order_id"]: r for r in landed.read_order_pages(spark, scratch, "region").collect()}
    assert sorted(region) == [1, 2, 4]
    assert region[1]["region_id"] == 1 and region[1]["page"] == 1
    assert region[1]["expires"] == dt.datetime(2026, 11, 2, 12, 5) and region[4]["expires"] is None
    own = landed.read_order_pages(spark, scratch, "structure").collect()
    assert [(r["order_id"], r["region_id"], r["system_id"], r["location_id"]) for r in own] == [
        (5, None, None, 1030000000001)]
    assert [tuple(r) for r in landed.failed_pages(spark, scratch).collect()] == [("region_orders", 1)]
    # region 1's second page failed, so only region 2 and the structure are complete books
    complete = landed.read_order_pages(spark, scratch, "region", complete_only=True).collect()
    assert sorted(r["order_id"] for r in complete) == [4]
    books = sorted(tuple(r) for r in landed.complete_books(spark, scratch).collect())
    assert books == [("region_orders", "region_id=2"), ("structure_orders", "location_id=1030000000001")]


def test_account_feeds_read_bare_balances_and_skip_missing_feeds(spark, scratch):
    write(f"{scratch}/accounts/wallet/character_id=7/body.json", "1234.5")
    write(f"{scratch}/accounts/orders/character_id=7/body.json",
          json.dumps([{"order_id": 1, "type_id": 34, "region_id": 1, "location_id": 60003760,
                       "price": 5.0, "volume_remain": 3, "volume_total": 4, "duration": 90,
                       "is_corporation": False, "range": "station", "issued": "2026-11-01T10:00:00Z"}]))
    feeds = landed.read_account_feeds(spark, scratch)
    assert [tuple(r) for r in feeds["wallet"].collect()] == [(7, 1234.5)]
    o = feeds["orders"].first()
    assert (o["character_id"], o["is_buy_order"], o["volume_total"]) == (7, None, 4)
    assert feeds["wallet_transactions"].count() == 0


def test_kill_pages_join_to_events(spark, scratch):
    write(f"{scratch}/kill_index/system_id=5/page=1/body.json",
          json.dumps([{"killmail_id": 11, "zkb": {"hash": "ab", "totalValue": 1.0, "total_value": 9.5}},
                      {"killmail_id": 12, "zkb": {"hash": "cd"}}]))
    write(f"{scratch}/kill_details/hash=ab/body.json",
          json.dumps({"killmail_id": 11, "killmail_time": "2026-10-05T20:15:00.123Z", "solar_system_id": 5,
                      "victim_ship_type_id": 587, "attacker_count": 3}))
    events = enriched_kills(landed.read_kill_index(spark, scratch), landed.read_kill_details(spark, scratch))
    rows = events.collect()
    assert [(r["killmail_id"], r["system_id"], r["total_value"]) for r in rows] == [(11, 5, 9.5)]
    assert rows[0]["killmail_time"] == dt.datetime(2026, 10, 5, 20, 15, 0, 123000)


def test_locations_kind_from_path(spark, scratch):
    write(f"{scratch}/locations/kind=station/location_id=60003760/body.json",
          json.dumps({"name": "Made-up Station", "type_id": 1529, "system_id": 30000142}))
    write(f"{scratch}/locations/kind=structure/location_id=1030000000001/body.json",
          json.dumps({"name": None, "type_id": 35832, "system_id": 30000142}))
    got = {r["location_id"]: r for r in landed.read_locations(spark, scratch).collect()}
    assert got[60003760]["is_station"] is True and got[1030000000001]["is_station"] is False


def test_landing_becomes_tables_the_jobs_read(spark, scratch):
    from tradelens.plans import activity, market
    landing = f"{scratch}/landing"
    test_order_pages_skip_failed_pages_and_stamp_expiry(spark, landing)
    test_kill_pages_join_to_events(spark, landing)
    test_locations_kind_from_path(spark, landing)
    written = landed.land_tables(spark, landing, f"{scratch}/tables")
    assert set(written) == {"market_orders", "kill_index", "kill_details", "locations"}
    audit = {(r["book"], r["book_id"], r["page"]): r["row_count"]
             for r in market.order_book_audit(spark, f"{scratch}/tables").collect()}
    assert audit == {("region", 1, 1): 2, ("region", 2, 1): 1, ("own", 1030000000001, 1): 1}
    assert activity.enriched_kills(spark, f"{scratch}/tables").count() == 1


def test_failed_responses_give_no_rows(spark, scratch):
    good = {"wallet": "5.5", "orders": '[{"order_id": 1}]', "wallet_transactions": '[{"transaction_id": 1}]'}
    error = json.dumps({"error": "made-up failure"})
    manifest = []
    for resource, body in good.items():
        for character, text, status in ((7, body, 200), (8, error, 502), (9, body, 502), (10, error, None)):
            path = f"accounts/{resource}/character_id={character}/body.json"
            write(f"{scratch}/{path}", text)
            manifest += [{"path": path, "status": status}] if status else []
    for path, text in (("locations/kind=station/location_id=1/body.json", error), ("kill_index/system_id=5/page=1/body.json", error),
                       ("kill_details/hash=ab/body.json", error)):
        write(f"{scratch}/{path}", text)
    write(f"{scratch}/manifest/part-0.json", "\n".join(map(json.dumps, manifest)))
    for feed in landed.read_account_feeds(spark, scratch).values():
        assert [r["character_id"] for r in feed.collect()] == [7]
    for read in (landed.read_locations, landed.read_kill_index, landed.read_kill_details):
        assert read(spark, scratch).count() == 0


def test_history_file_with_columns_in_another_order_fails(spark, scratch):
    names = ["date", "region_id", "type_id", "average", "highest", "lowest", "order_count", "volume", "http_last_modified"]
    for day, order in (("2026-10-01", names), ("2026-10-02", [names[0], names[2], names[1], *names[3:]])):
        write(landed.history_file(scratch, dt.date.fromisoformat(day)), f"{','.join(order)}\n{day},10,34,5.5,6.0,5.0,3,100,x\n", compress=True)
    with pytest.raises(Exception, match="header"):
        landed.read_all_history_files(spark, scratch).collect()


def test_public_field_names(spark, scratch):
    write(f"{scratch}/locations/kind=structure/location_id=2/body.json", json.dumps({"name": "A", "type_id": 3, "solar_system_id": 4}))
    write(f"{scratch}/kill_index/system_id=5/page=1/body.json", json.dumps([{"killmail_id": 1, "zkb": {"hash": "ab", "totalValue": 2.5}}]))
    write(f"{scratch}/kill_details/hash=ab/body.json", json.dumps(
        {"killmail_id": 1, "killmail_time": "2026-10-05T20:15:00Z", "victim": {"ship_type_id": 6}, "attackers": [{}, {}]}))
    assert landed.read_locations(spark, scratch).first()["system_id"] == 4
    assert landed.read_kill_index(spark, scratch).first()["zkb"]["total_value"] == 2.5
    detail = landed.read_kill_details(spark, scratch).first()
    assert (detail["victim_ship_type_id"], detail["victim_character_id"], detail["attacker_count"]) == (6, None, 2)


def test_logins_become_accounts_in_any_order(spark, scratch):
    from tradelens.plans.accounts import register_characters
    day = "2026-10-0{}T10:00:00Z".format
    waves = [[{"status": 200, "subject": "A:B:7", "name": "New name ", "logged_in_at": day(3)}, {"status": 502, "error": "made up"}],
             [{"status": 200, "subject": "A:B:7", "name": "Old", "link_token": "t", "logged_in_at": day(1)},
              {"status": 200, "subject": "nobody", "name": "?", "logged_in_at": day(1)}]]
    for i in (0, 1, 0):
        write(f"{scratch}/{i}/logins/a.json", "\n".join(map(json.dumps, waves[i])))
        accounts = register_characters(spark, f"{scratch}/{i}", f"{scratch}/store").collect()
    assert [tuple(r) for r in accounts] == [(7, "New name ", "t", dt.datetime(2026, 10, 1, 10))]
