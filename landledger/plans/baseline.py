"""Holdings baseline and its stages as jobs over a data folder.

The baseline answers, per farm holding: how much eligible (utilised
agricultural) area does it have, and which single point represents it on a
map?  Stages: scan -> conform -> classify -> parcel roll-up -> dominant
parish -> seat parcel -> holding totals -> assembled result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.geo import planar_area
from landledger.functions.numeric import nan_to_null
from landledger.operators import conform as C
from landledger.operators import rollup as R
from landledger.operators import seat as S
from landledger.plans import inputs as I
from landledger.sources import sinks


def scan_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The parcel layer as stored, declared schema enforced."""
    return I.parcels(spark, data_dir)


def scan_subparcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sub-parcel table as stored, geometry dropped, schema enforced."""
    return I.subparcels(spark, data_dir)


def reproject(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel vertex converted to WGS84 ``[lon, lat]``."""
    p = I.geometry_parcels(spark, data_dir).filter(F.col("geom").isNotNull())
    return C.with_wgs84_geometry(p.select("object_id", "geom")).select("object_id", "geom_wgs84")


def centroid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each parcel's centroid in degrees (after reprojection), 6 decimals."""
    p = I.geometry_parcels(spark, data_dir).select("object_id", "geom")
    return C.parcel_centroids(p).select("object_id", "lat", "lon")


def parcel_geometry_area(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outline area against declared area, to find registry errors."""
    p = I.geometry_parcels(spark, data_dir).filter(
        F.col("geom").isNotNull() & (F.size("geom") > 0)
    )
    geom_ha = planar_area("geom") / F.lit(10000.0)
    declared = nan_to_null("area_ha")
    return p.select(
        "object_id", geom_ha.alias("geom_ha"), declared.alias("declared_ha")
    ).withColumn(
        "ratio",
        F.when(F.col("declared_ha") != 0, F.col("geom_ha") / F.col("declared_ha")),
    )


def conform_parcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels in the working schema with seat coordinates from the geometry."""
    return I.conformed_parcels(spark, data_dir)


def conform_subparcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sub-parcels in the working schema."""
    return C.conform_subparcels(I.subparcels(spark, data_dir))


def flag_eligible(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each patch flagged eligible or not by the class list."""
    return I.flagged_patches(spark, data_dir)


def join_subparcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every parcel row paired with its patches (parcels without patches kept)."""
    return R.join_subparcels(I.conformed_parcels(spark, data_dir), I.flagged_patches(spark, data_dir))


def parcel_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per parcel key with attributes, areas and patch counts."""
    return R.parcel_rollup_public(I.exact_rollup(spark, data_dir))


def holding_parish_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas and parcels per (holding, parish), ranked within the holding."""
    return S.holding_parish_rollup(I.exact_rollup(spark, data_dir))


def dominant_parish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each holding's seat parish."""
    return S.dominant_parish(I.exact_rollup(spark, data_dir))


def seat_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels in their holding's seat parish, ranked."""
    r = I.exact_rollup(spark, data_dir)
    return S.seat_candidates(r, S.dominant_parish(r))


def seat_parcel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat parcel and point, gaps filled from runners-up."""
    r = I.exact_rollup(spark, data_dir)
    return S.seat_parcel(r, S.dominant_parish(r), fill=True)


def seat_parcel_unfilled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seat parcel and point strictly from the winning parcel."""
    r = I.exact_rollup(spark, data_dir)
    return S.seat_parcel(r, S.dominant_parish(r), fill=False)


def holding_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holding: name, areas, residual, share and counts."""
    return R.holding_totals(I.exact_rollup(spark, data_dir))


def holdings_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per holding: totals, seat parish, seat parcel and seat point (20 columns)."""
    return S.holdings_from_rollup(I.exact_rollup(spark, data_dir))


def holdings_baseline_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The baseline with each repeated parcel key reduced to its lowest object_id row."""
    return S.holdings_from_rollup(I.exact_rollup(spark, data_dir, dedupe=True))


def point_features(holdings: DataFrame) -> DataFrame:
    """One GeoJSON Point Feature text per holding with both coordinates.

    Longitude first; the other 18 columns become properties with explicit
    nulls; non-ASCII text is written unescaped.
    """
    located = holdings.dropna(subset=["lat", "lon"])
    props = [c for c in S.BASELINE_COLUMNS if c not in ("lat", "lon")]
    feature = F.struct(
        F.lit("Feature").alias("type"),
        F.struct(
            F.lit("Point").alias("type"),
            F.array(F.col("lon"), F.col("lat")).alias("coordinates"),
        ).alias("geometry"),
        F.struct(*props).alias("properties"),
    )
    return located.select(
        "holding_id", F.to_json(feature, {"ignoreNullFields": "false"}).alias("feature")
    )


def seat_points_geojson(spark: SparkSession, data_dir: str) -> DataFrame:
    """GeoJSON Point features of the holdings' seats."""
    return point_features(holdings_baseline(spark, data_dir))


def write_holdings_outputs(
    spark: SparkSession,
    data_dir: str,
    out_dir: str,
    header_names: dict[str, str] | None = None,
) -> None:
    """Run the baseline once and write the holdings CSV and the seat GeoJSON.

    The result is written as a Parquet table first and both files are derived
    from it, so the baseline runs once and its lineage is cut.
    """
    base = out_dir.rstrip("/")
    holdings_baseline(spark, data_dir).write.mode("overwrite").parquet(f"{base}/holdings")
    table = spark.read.parquet(f"{base}/holdings")
    sinks.write_holdings_csv(table, f"{base}/holdings_csv", header_names=header_names)
    feats = point_features(table)
    sinks.write_geojson_features(feats, f"{base}/seat_points_geojsonl")
    sinks.write_feature_collections(feats, f"{base}/seat_points_geojson")
