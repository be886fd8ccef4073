"""Fuel families and energy units."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import substring_index

# Maps the feed's fuel family codes to the names used in reports.
NAMED_FAMILIES = {
    "NG": "gas",
    "COL": "coal",
    "NUC": "nuclear",
    "WAT": "hydro",
    "WND": "wind",
    "SUN": "solar",
    "OIL": "oil",
    "GEO": "geothermal",
    "BAT": "battery",
}
OTHER_FAMILY = "OTH"
FAMILIES = (*NAMED_FAMILIES, OTHER_FAMILY)
RENEWABLE_FAMILIES = ("WAT", "WND", "SUN", "GEO")

MEGAWATTHOURS = "megawatthours"
KILOWATTHOURS = "kilowatthours"


def fuel_family(fuel_code: Column | str = "fuel_type_code") -> Column:
    """Strip the plant group suffix that large respondents add to a fuel code, e.g. ``NG-17`` becomes ``NG``."""
    return substring_index(fuel_code, "-", 1)
