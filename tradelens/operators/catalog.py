"""The tradable catalog, the system directory and the market directory."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tradelens.functions import contains_none_of, matches_pattern

# Words that mark a type as not traded on the market: blueprints, skins,
# apparel, event items and boosters. Matched case-sensitively as substrings.
NON_MARKET_WORDS = (
    "SKIN", "Blueprint", "Formula", "Men's", "Women's", "Proving",
    "Cerebral Accelerator", "skill accelerator", "Hunt",
)

# Structure types that host a market (stations always do).
MARKET_STRUCTURE_TYPES = tuple(range(91001, 91009))

CATALOG_COLUMNS = (
    "type_id", "group_id", "type_name", "description", "mass", "volume", "capacity",
    "portion_size", "race_id", "base_price", "published", "market_group_id", "icon_id",
    "sound_id", "graphic_id",
)

SYSTEM_COLUMNS = ("region_id", "constellation_id", "system_id", "system_name", "security",
                  "security_class")


def none_text_to_null(c: str):
    """The type dump writes the text 'None' for a missing value."""
    return F.when(F.col(c) == "None", F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)


def item_catalog(types: DataFrame, packed: DataFrame,
                 excluded_words=NON_MARKET_WORDS) -> DataFrame:
    """Published, market-grouped types whose name has no excluded word.

    The packed volume of a type replaces its volume. `packed` has columns
    (type_id, volume); ids absent from the kept types are ignored.
    """
    name = F.col("type_name")
    keep = (F.col("published") & F.col("market_group_id").isNotNull() & name.isNotNull()
            & (name != "None") & contains_none_of(name, excluded_words))
    kept = types.filter(keep).select(
        *[none_text_to_null(c) if c == "description" else F.col(c) for c in CATALOG_COLUMNS])
    pv = packed.select("type_id", F.col("volume").alias("packed_volume"))
    return (kept.join(pv, "type_id", "left")
            .withColumn("volume", F.coalesce("packed_volume", "volume"))
            .select(*CATALOG_COLUMNS))


def system_directory(systems: DataFrame, min_security: float | None = None) -> DataFrame:
    """The typed system columns; with `min_security`, only systems at least that secure."""
    out = systems.select(*SYSTEM_COLUMNS)
    if min_security is not None:
        out = out.filter(F.col("security") >= F.lit(float(min_security)))
    return out


def candidate_hub_systems(systems: DataFrame, min_security: float = 0.0) -> DataFrame:
    """Systems a user may pick as an import hub: security zero or higher."""
    return (systems.filter(F.col("security") >= F.lit(float(min_security)))
            .select("system_id", "system_name", "region_name"))


def market_directory(locations: DataFrame, systems: DataFrame,
                     structure_types=MARKET_STRUCTURE_TYPES) -> DataFrame:
    """Every location that can host a market, placed in its system and region.

    Stations always host one, structures only of a market type. An id looked
    up both ways keeps its station row. `locations` and `systems` are the
    fixed-size map tables, so both are broadcast.
    """
    capable = locations.filter(F.col("is_station") | F.col("type_id").isin(*structure_types))
    picked = (capable.groupBy("location_id")
              .agg(F.max_by(F.struct("name", "type_id", "is_station", "system_id"),
                            F.col("is_station")).alias("r"))
              .select("location_id", "r.*"))
    regions = F.broadcast(systems.select("system_id", "region_id", "region_name"))
    return (picked.join(regions, "system_id", "left")
            .select("location_id", "name", "type_id", "is_station", "system_id", "region_id",
                    "region_name"))


def name_search(catalog: DataFrame, pattern: str, column: str = "type_name") -> DataFrame:
    """Catalog rows whose name holds a match of `pattern` anywhere, case-sensitive."""
    return catalog.filter(matches_pattern(column, pattern)).select("type_id", column)


def market_search(markets: DataFrame, text: str) -> DataFrame:
    """Registered markets whose name contains `text`, ignoring case (as a location search does).

    Empty text matches nothing; null names never match.
    """
    if not text:
        return markets.filter(F.lit(False))
    return markets.filter(F.coalesce(F.lower(F.col("name")).contains(text.lower()), F.lit(False)))
