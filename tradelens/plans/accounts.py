"""The accounts table, kept from landed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators.accounts import accounts_after
from tradelens.plans.common import store_folder
from tradelens.sources.landed import read_logins
from tradelens.sources.store import VersionedTable, upsert


def register_characters(spark: SparkSession, landing: str, store_root: str | None = None) -> DataFrame:
    """Put the logins landed under `landing` into the accounts table and return it, one row per character.

    The same logins again, in any order, change nothing.
    """
    table = VersionedTable(spark, store_folder(spark, store_root, "accounts"))
    upsert(table, accounts_after(read_logins(spark, landing), table.read()), ["character_id"])
    return table.read().select("character_id", "character_name", "link_token", "created_date")
