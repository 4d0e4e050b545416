"""Dimension jobs: the tradable catalog, the system directory, hub candidates, search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tradelens.operators import catalog as cat
from tradelens.operators.validation import uncatalogued_types as uncatalogued
from tradelens.plans.common import catalog, store_folder, tables
from tradelens.sources.store import VersionedTable, replace_table, validate_file_schema
from tradelens.sources.tables import ITEM_TYPES, PACKED_VOLUMES, SOLAR_SYSTEMS, table_path

SYSTEM_DIRECTORY_SCHEMA = T.StructType([
    SOLAR_SYSTEMS["region_id"], SOLAR_SYSTEMS["constellation_id"], SOLAR_SYSTEMS["system_id"],
    SOLAR_SYSTEMS["system_name"], SOLAR_SYSTEMS["security"], SOLAR_SYSTEMS["security_class"],
])


def refresh_item_catalog(spark: SparkSession, root: str, store_root: str | None = None) -> DataFrame:
    """Load the type dump into the tradable catalog and replace the stored one.

    Both dumps are read with explicit schemas and validated before anything is
    written; a dump that fails validation raises and leaves the old catalog.
    """
    for name, schema in (("item_types", ITEM_TYPES), ("packed_volumes", PACKED_VOLUMES)):
        validate_file_schema(spark, table_path(root, name), schema)
    t = tables(spark, root)
    types, packed = t.item_types, t.packed_volumes
    table = VersionedTable(spark, store_folder(spark, store_root, "item_catalog"))
    replace_table(table, cat.item_catalog(types, packed), ITEM_TYPES)
    return table.read(ITEM_TYPES)


def refresh_system_directory(spark: SparkSession, root: str, min_security: float | None = None,
                             store_root: str | None = None) -> DataFrame:
    """Load the solar system dump into the typed system directory, replacing the stored one."""
    validate_file_schema(spark, table_path(root, "solar_systems"), SOLAR_SYSTEMS)
    t = tables(spark, root)
    table = VersionedTable(spark, store_folder(spark, store_root, "system_directory"))
    replace_table(table, cat.system_directory(t.solar_systems, min_security),
                  SYSTEM_DIRECTORY_SCHEMA)
    return table.read(SYSTEM_DIRECTORY_SCHEMA)


def candidate_hub_systems(spark: SparkSession, root: str) -> DataFrame:
    """The systems a user may pick as an import hub: security zero or higher."""
    return cat.candidate_hub_systems(tables(spark, root).solar_systems)


def name_search(spark: SparkSession, root: str, pattern: str = "Ore|Alloy") -> DataFrame:
    """Catalog types whose name matches a regular expression, as the market picker does."""
    return cat.name_search(catalog(tables(spark, root)), pattern)


def uncatalogued_types(spark: SparkSession, root: str) -> DataFrame:
    """Type ids used by orders, own orders and trades that the type dump lacks."""
    t = tables(spark, root)
    return uncatalogued(t.item_types, {
        "market_orders": t.market_orders,
        "character_orders": t.character_orders,
        "wallet_transactions": t.wallet_transactions,
    })
