"""Checks that count what other jobs silently drop."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def uncatalogued_types(types: DataFrame, sources: dict[str, DataFrame]) -> DataFrame:
    """Per (source, type_id) missing from the type dump: how many rows use it.

    Each source is aggregated to (type_id, rows) first, so the anti-join sees
    one row per type, never the raw facts.
    """
    known = types.select("type_id").distinct()
    parts = []
    for name, df in sources.items():
        counts = df.groupBy("type_id").agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(counts.join(known, "type_id", "left_anti")
                     .select(F.lit(name).alias("source"), "type_id", "row_count"))
    return reduce(DataFrame.unionByName, parts)
