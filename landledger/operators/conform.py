"""Bring raw registry rows to the working schema and classify land cover."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.functions.geo import PT_TM06, TransverseMercator, centroid_lonlat, reproject_geom
from landledger.functions.numeric import nan_to_null, round_half_even
from landledger.functions.text import strip_ws
from landledger.sources.tables import PARCELS, SUBPARCELS, require_columns

PARCEL_COLUMNS = [
    "object_id",
    "parcel_id",
    "holding_id",
    "holding_name",
    "parcel_name",
    "total_ha",
    "parish",
    "municipality",
    "lat",
    "lon",
]


def with_wgs84_geometry(parcels: DataFrame, projection: TransverseMercator = PT_TM06) -> DataFrame:
    """Add ``geom_wgs84``: every vertex of ``geom`` as WGS84 ``[lon, lat]``."""
    return parcels.withColumn("geom_wgs84", reproject_geom("geom", projection))


def parcel_centroids(parcels: DataFrame, projection: TransverseMercator = PT_TM06) -> DataFrame:
    """Add ``lat`` and ``lon``: the outline's centroid in degrees, 6 decimals.

    The geometry is reprojected first and the centroid is taken in degrees
    (the registry practice), then rounded half to even.  The reprojected
    geometry is projected into its own column so it is computed once.
    """
    from landledger.functions.geo import let

    def rounded(c):
        return F.struct(
            round_half_even(c["lat"], 6).alias("lat"), round_half_even(c["lon"], 6).alias("lon")
        )

    point = let(centroid_lonlat(reproject_geom("geom", projection)), rounded)
    return parcels.withColumn("_c", point).select(
        *parcels.columns, F.col("_c.lat").alias("lat"), F.col("_c.lon").alias("lon")
    )


def conform_parcels(
    parcels: DataFrame,
    projection: TransverseMercator = PT_TM06,
    keep: tuple[str, ...] = (),
) -> DataFrame:
    """Working schema of the parcel layer.

    ``parcel_id`` is the stripped key, attributes are renamed, NaN areas become
    null and ``lat``/``lon`` come from the geometry.  The geometry itself is
    dropped here, before any shuffle.  ``keep`` lists extra input columns to
    carry along.  Fails naming every missing required column.
    """
    require_columns(parcels, PARCELS.names, "parcels")
    located = parcel_centroids(parcels.select(*PARCELS.names, *keep), projection)
    return located.select(
        "object_id",
        strip_ws("parcel_ref").alias("parcel_id"),
        F.col("holder_tax_no").alias("holding_id"),
        F.col("holder_name").alias("holding_name"),
        F.col("parcel_no").alias("parcel_name"),
        nan_to_null("area_ha").alias("total_ha"),
        "parish",
        "municipality",
        "lat",
        "lon",
        *keep,
    )


def conform_subparcels(subparcels: DataFrame) -> DataFrame:
    """Working schema of the sub-parcel table: stripped parent key, NaN as null.

    Repeated rows stay repeated; class and number are kept as stored.
    """
    require_columns(subparcels, SUBPARCELS.names, "subparcels")
    return subparcels.select(
        strip_ws("parcel_ref").alias("parcel_id"),
        "subparcel_no",
        "cover_class",
        nan_to_null("area_ha").alias("sub_area_ha"),
    )


def eligible_class_names(cover_classes: DataFrame) -> DataFrame:
    """Distinct class names listed with ``eligible`` true (the allow-list)."""
    return (
        cover_classes.filter(F.col("eligible"))
        .select(F.col("class_name").alias("_eligible_class"))
        .distinct()
    )


def flag_eligible(subparcels: DataFrame, cover_classes: DataFrame) -> DataFrame:
    """Mark each patch eligible when its class equals an eligible class exactly.

    Matching is character for character (no trimming or case folding); a null
    class is not eligible.  ``eligible_ha`` is the patch area when eligible
    (null when that area is null), else 0.  The class list is a dimension
    table: Spark broadcasts it while its size stays under the broadcast
    threshold and falls back to a shuffle join beyond it.
    """
    names = eligible_class_names(cover_classes)
    joined = subparcels.join(
        names, subparcels["cover_class"] == names["_eligible_class"], "left"
    )
    eligible = F.col("_eligible_class").isNotNull()
    return joined.select(
        *[subparcels[c] for c in subparcels.columns],
        eligible.alias("eligible"),
        F.when(eligible, F.col("sub_area_ha")).otherwise(F.lit(0.0)).alias("eligible_ha"),
    )
