"""Hub jobs: where each region's trading hub lies, and the busiest sell locations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tradelens.operators import hubs
from tradelens.plans.common import tables


def regional_hubs(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Each region's hub (the location with most sell rows), its size and share; top `n`."""
    t = tables(spark, root)
    return hubs.regional_hubs(t.market_orders, t.locations, t.solar_systems, n)


def top_locations(spark: SparkSession, root: str, per_region: int = 3, n: int = 30) -> DataFrame:
    """The three busiest sell locations of each region, for the 30 rows of the busiest regions."""
    return hubs.top_locations(tables(spark, root).market_orders, per_region, n, by="count")


def top_locations_by_value(spark: SparkSession, root: str, per_region: int = 3,
                           n: int = 30) -> DataFrame:
    """The three richest sell locations of each region, for the 30 rows of the richest regions."""
    return hubs.top_locations(tables(spark, root).market_orders, per_region, n, by="value")


def approx_hub_unique_items(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """The largest hubs with their distinct items counted approximately."""
    return hubs.approx_hub_unique_items(tables(spark, root).market_orders, n)


def approx_region_type_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per region: approximately how many types are offered and wanted."""
    return hubs.approx_region_type_counts(tables(spark, root).market_orders)


def cheapest_hub_by_type(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """For every type sold at one of the `n` largest hubs: the cheapest hub and how many list it."""
    t = tables(spark, root)
    top = hubs.regional_hubs(t.market_orders, t.locations, t.solar_systems, n)
    return hubs.cheapest_hub_by_type(t.market_orders, top)
