"""Files the jobs write: the shopping list, JSON records, dashboard documents."""

from __future__ import annotations

import glob
import json
import os

import pytest
from pyspark.sql import functions as F

from tradelens.plans import market, portfolio

from conftest import data_dir


@pytest.fixture(scope="module")
def root():
    return os.path.join(data_dir(), "sf0.001")


def read_parts(folder, pattern):
    data = b""
    for path in sorted(glob.glob(os.path.join(folder, pattern))):
        with open(path, "rb") as f:
            data += f.read()
    return data


def test_shopping_list_is_one_crlf_file(spark, root, scratch):
    items = market.shopping_list(spark, root, store_root=scratch)
    files = glob.glob(os.path.join(scratch, "shopping_list", "part-*"))
    assert len(files) == 1
    text = read_parts(os.path.join(scratch, "shopping_list"), "part-*").decode("utf-8")
    lines = [line for line in text.split("\r\n") if line]
    assert "\n" not in text.replace("\r\n", "")
    want = [r["line"] for r in items.orderBy("type_id").collect()]
    assert lines == want


def test_dashboard_writes_five_documents(spark, root, scratch):
    out = portfolio.portfolio_dashboard(spark, root, store_root=scratch)
    for name in ("wallets", "realized_pnl", "open_positions", "order_exposure", "kpis"):
        assert glob.glob(os.path.join(scratch, "dashboard", name, "part-*"))
    assert out.filter(F.col("characters") > 0).count() == out.count()
