"""Accounts of the characters that log in."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def accounts_after(logins: DataFrame, stored: DataFrame | None = None) -> DataFrame:
    """One account per character after `logins`, on top of the `stored` accounts.

    The name is that of the latest login, the link token that of the latest login that has one, and the
    account was created at the first. `named_at` and `linked_at` say when the name and the token
    were given, so logins may be read in any order, and again.
    """
    rows = logins.select("character_id", "character_name", "link_token", F.col("logged_in_at").alias("created_date"),
                         F.col("logged_in_at").alias("named_at"),
                         F.when(F.col("link_token").isNotNull(), F.col("logged_in_at")).alias("linked_at"))
    if stored is not None:
        rows = rows.unionByName(stored.select(*rows.columns))
    return rows.groupBy("character_id").agg(
        F.max_by("character_name", F.struct("named_at", "character_name")).alias("character_name"),
        F.max_by("link_token", F.when(F.col("linked_at").isNotNull(), F.struct("linked_at", "link_token"))).alias("link_token"),
        F.min("created_date").alias("created_date"), F.max("named_at").alias("named_at"), F.max("linked_at").alias("linked_at"))
