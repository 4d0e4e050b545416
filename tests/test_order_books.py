"""Order books over several fetches: replaced whole, or not at all. All orders are made up for the tests."""

from __future__ import annotations

import os

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tradelens.operators import fetches
from tradelens.plans.oracles import CURRENT_ORDER_BOOKS_SQL
from tradelens.sources.store import list_dirs
from tradelens.sources.tables import LANDED_ORDERS, LANDED_RESPONSES, table_path
from tradelens.streaming.order_books import read_order_books, update_order_books

from compare import compare, duck
from conftest import data_dir, frame, ts


@pytest.fixture
def books(spark, scratch):
    """Lands log rows (response, fetch, page, pages, status) and orders (response, order, volume); then says what the books hold."""
    landing, store, part = f"{scratch}/landing", f"{scratch}/store", iter(range(99))

    def land(responses, orders):
        n = next(part)
        rows = [{"response_id": r, "kind": "region_orders", "resource_id": 7, "fetch_id": f, "page": p, "pages": of, "status": s}
                for r, f, p, of, s in responses]
        frame(spark, LANDED_RESPONSES, rows).coalesce(1).write.parquet(f"{scratch}/r{n}")
        frame(spark, LANDED_ORDERS, [{"response_id": r, "order_id": o, "volume_remain": v} for r, o, v in orders]).coalesce(1).write.parquet(f"{scratch}/o{n}")
        os.makedirs(landing, exist_ok=True)
        for kind, name in (("r", "landed_responses"), ("o", "landed_orders")):
            file = next(f for f in os.listdir(f"{scratch}/{kind}{n}") if f.endswith(".parquet"))
            os.rename(f"{scratch}/{kind}{n}/{file}", f"{landing}/{name}-{n}.parquet")
        update_order_books(spark, landing, store)
        return sorted((r.fetch_id, r.order_id, r.volume_remain) for r in read_order_books(spark, store).collect())
    return land


def test_a_book_is_replaced_when_its_next_fetch_is_complete(books):
    first = [(1, 1, 10), (1, 2, 20), (1, 3, 30)]
    assert books([(1, 1, 1, 2, 200), (2, 1, 2, 2, 200)], [(1, 1, 10), (1, 2, 20), (2, 2, 99), (2, 3, 30)]) == first
    assert books([(3, 2, 1, 2, 200), (4, 2, 2, 2, 502)], [(3, 1, 5)]) == first
    assert books([(5, 2, 2, 2, 200)], [(5, 4, 40)]) == [(2, 1, 5), (2, 4, 40)]
    # a fetch that is complete and empty empties the book; an older one that ends late changes nothing
    assert books([(6, 4, 1, 1, 200)], []) == []
    assert books([(7, 3, 1, 1, 200)], [(7, 9, 9)]) == []


def test_an_answer_that_comes_twice_counts_once(books):
    assert books([(1, 1, 1, None, 200), (2, 1, 1, 1, 200)], [(1, 1, 10), (1, 2, 10), (2, 1, 9)]) == [(1, 1, 9)]


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_any_batching_gives_the_same_books(spark, scratch, name):
    """Orders and log in files that do not match, read one at a time, over two runs and a third without news."""
    root, landing, store = os.path.join(data_dir(), name), f"{scratch}/landing", f"{scratch}/store"
    os.makedirs(landing)
    log, orders = (pq.read_table(table_path(root, t)) for t in ("landed_responses", "landed_orders"))
    for table, kind, key, cuts in ((log, "landed_responses", "response_id", 3), (orders, "landed_orders", "order_id", 4)):
        for i in range(cuts):
            at = pc.equal(pc.subtract(table[key], pc.multiply(pc.divide(table[key], cuts), cuts)), i)
            pq.write_table(table.filter(at), f"{landing}/{'late-' if i == 2 else ''}{kind}-{i}.parquet")
    update_order_books(spark, landing, store, max_files_per_trigger=1)
    for f in os.listdir(landing):
        os.rename(f"{landing}/{f}", f"{landing}/{f.removeprefix('late-')}")
    update_order_books(spark, landing, store, max_files_per_trigger=1)
    ok, msg = compare(read_order_books(spark, store), duck(root), CURRENT_ORDER_BOOKS_SQL)
    assert ok, msg
    before = {t: list_dirs(spark, f"{store}/{t}") for t in ("log", "books", "orders")}
    update_order_books(spark, landing, store)
    assert before == {t: list_dirs(spark, f"{store}/{t}") for t in before}


def test_states_of_responses(spark):
    """A failure before a success is none; a page that was announced and never tried is missing."""
    rows = [(1, "a", 1, 3, 502), (2, "a", 1, 3, 200), (3, "a", 2, None, 504), (4, "a", 2, None, None), (5, "b", 1, None, None), (6, "b", 1, None, 500)]
    log = frame(spark, LANDED_RESPONSES, [{"response_id": r, "kind": k, "resource_id": 1, "fetch_id": 1, "page": p, "pages": n, "status": s}
                                          for r, k, p, n, s in rows])
    states = fetches.response_states(log)
    assert sorted((r.kind, r.page, r.status or 0, r.state) for r in states.collect()) == [
        ("a", 1, 200, "fetched"), ("a", 2, 0, "missing"), ("a", 3, 0, "missing"), ("b", 1, 500, "failed")]
    assert sorted(map(tuple, fetches.response_audit(states).collect())) == [("a", 1, 0, 2), ("b", 0, 1, 0)]


def test_sales_between_fetches(spark):
    """Order 1 sells 4 and then ends with 6; order 2 grows, which is no sale; the buy order does not count."""
    log = frame(spark, LANDED_RESPONSES, [
        {"response_id": i, "kind": "structure_orders", "resource_id": 5, "fetch_id": i, "page": 1, "pages": 1 if i != 2 else 2, "status": 200,
         "fetched_at": ts(f"2026-11-0{i} 12:00")} for i in (1, 2, 3, 5)])
    orders = frame(spark, LANDED_ORDERS, [
        {"response_id": r, "order_id": o, "type_id": 34, "is_buy_order": o == 3, "price": 2.0 * r, "volume_remain": v}
        for r, o, v in ((1, 1, 10), (1, 2, 5), (1, 3, 8), (2, 1, 7), (3, 1, 6), (3, 2, 9), (5, 2, 9))])
    assert [tuple(r) for r in fetches.market_sales(log, orders).collect()] == [(5, 34, 4, 8.0, 6, 4.0, 1.0)]
