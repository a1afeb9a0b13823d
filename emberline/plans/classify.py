"""Burn-type classification and land-manager rules."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from emberline.functions.text import contains_any
from emberline.operators.relational import bounded_broadcast

# Substrings of a lower-cased burn name that mark pile burning.
PILE_KEYWORDS = ("pile",)
# Substrings of a lower-cased burn name that mark broadcast burning.
BROADCAST_KEYWORDS = ("broadcast", "natural fuel", "underburn", "understory",
                      "prescribed burn", "rx burn")
# Reported types whose pile-named burns are piles even though the crosswalk says Broadcast.
PILE_OVERRIDE_TYPES = ("Range", "Wildlife Habitat")
# Reported types that are agricultural burning, out of scope for the database.
AGRICULTURAL_TYPES = ("Field Burn", "Crop Residue Disposal and CRP on Reservations",
                      "Crop Residue, Pasture, and CRP burning")
# Idaho permit types that are residential burning.
RESIDENTIAL_TYPES = ("Yard Waste", "Burn Barrel", "Burn Barrel (residential solid waste disposal)",
                     "Residential yard waste/Orchard Clippings",
                     "Residential Yard Waste/Small Slash Piles (Max size 5 feet high 5 feet wide)")

UNKNOWN = "Unknown"


def keyword_columns(name: str | Column) -> dict[str, Column]:
    """``name_lower``, ``has_pile`` and ``has_broadcast`` for a burn name."""
    lower = F.lower(F.col(name) if isinstance(name, str) else name)
    return {"name_lower": lower,
            "has_pile": contains_any(lower, PILE_KEYWORDS),
            "has_broadcast": contains_any(lower, BROADCAST_KEYWORDS)}


def keyword_flags(df: DataFrame, name: str) -> DataFrame:
    return df.withColumns(keyword_columns(name))


def classify_expr(reported: Column, crosswalk_class: Column, name: Column) -> Column:
    """Crosswalk class refined by burn-name keywords (first rule wins)."""
    kw = keyword_columns(name)
    pile = F.coalesce(kw["has_pile"], F.lit(False))
    bcast = F.coalesce(kw["has_broadcast"], F.lit(False))
    base = F.coalesce(crosswalk_class, F.lit(UNKNOWN))
    return (F.when(F.coalesce(reported.isin(*PILE_OVERRIDE_TYPES), F.lit(False)) & pile, F.lit("Pile"))
             .when((base == UNKNOWN) & pile & ~bcast, F.lit("Pile"))
             .when((base == UNKNOWN) & bcast & ~pile, F.lit("Broadcast"))
             .otherwise(base))


def classify_burn_type(df: DataFrame, crosswalk: DataFrame, reported: str = "burntype_reported",
                       name: str = "burn_name", out: str = "burntype_classified") -> DataFrame:
    """Add ``out``: crosswalk on the exact reported type, then name keywords.

    The crosswalk is a fixed lookup; its size is checked before it is
    broadcast, so the classification adds no shuffle.
    """
    cw = bounded_broadcast(crosswalk.select(
        F.col("burntype_reported").alias("__cw_reported"),
        F.col("burntype_classified").alias("__cw_class")))
    joined = df.join(cw, df[reported] == cw["__cw_reported"], "left")
    return (joined.withColumn(out, classify_expr(F.col(reported), F.col("__cw_class"), F.col(name)))
                  .drop("__cw_reported", "__cw_class"))


# Federal land managers, by raster manager name.
FEDERAL_MANAGERS = ("Forest Service", "Bureau of Land Management", "Fish and Wildlife Service",
                    "National Park Service", "Department of Defense", "Other Federal")


def manager_columns(name: Column, code: Column) -> dict[str, Column]:
    """Manager name override, manager type and federal agency."""
    manager = (F.when((name == "Private") & (code == "DOD"), F.lit("Department of Defense"))
                .when((name == "Private") & (code == "TRIB"), F.lit("American Indian Lands"))
                .otherwise(name))
    mtype = (F.when(manager.isin("State", "Private"), manager)
              .when(manager.isin(*FEDERAL_MANAGERS), F.lit("Federal"))
              .otherwise(F.lit("Other")))
    fed = F.when(mtype == "Federal", manager).otherwise(F.lit("Not Federal"))
    return {"manager_name": manager, "manager_type": mtype, "manager_fed": fed}


def agricultural_expr(state: Column, lifeform: Column, manager: Column) -> Column:
    """Idaho or Washington burn on private agricultural land; NULL is false."""
    return F.coalesce(state.isin("ID", "WA") & (lifeform == "Agriculture") & (manager == "Private"),
                      F.lit(False))
