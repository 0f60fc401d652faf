"""Column-level expressions; every function returns a ``pyspark.sql.Column``."""

from landledger.functions.text import strip_ws, tax_number, WHITE_SPACE
from landledger.functions.numeric import exact, round_half_even, nan_to_null
from landledger.functions.geo import (
    reproject_geom,
    centroid_lonlat,
    planar_area,
    TransverseMercator,
    PT_TM06,
)

__all__ = [
    "strip_ws",
    "tax_number",
    "WHITE_SPACE",
    "exact",
    "round_half_even",
    "nan_to_null",
    "reproject_geom",
    "centroid_lonlat",
    "planar_area",
    "TransverseMercator",
    "PT_TM06",
]
