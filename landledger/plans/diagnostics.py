"""Data-quality jobs over the registry inputs and the baseline."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger.operators import conform as C
from landledger.operators import quality as Q
from landledger.operators import rollup as R
from landledger.plans import baseline as B
from landledger.plans import inputs as I
from landledger.sources import sinks


def input_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row counts and key health of parcels and sub-parcels."""
    return Q.input_profile(I.parcels(spark, data_dir), I.subparcels(spark, data_dir))


def join_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well parcels and patches pair up."""
    from landledger.functions.text import strip_ws

    keys = I.parcels(spark, data_dir).select(strip_ws("parcel_ref").alias("parcel_id"))
    return Q.join_coverage(keys, I.flagged_patches(spark, data_dir))


def parcel_composition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcels fully, partly and not eligible by patch counts."""
    return Q.parcel_composition(R.parcel_rollup_public(I.exact_rollup(spark, data_dir)))


def stage_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts through the baseline's stages."""
    return Q.stage_counts(B.holdings_baseline(spark, data_dir))


def zone_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Zone-wide headline figures over all holdings."""
    return Q.zone_summary(B.holdings_baseline(spark, data_dir))


def unreviewed_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values awaiting a human decision."""
    patches = C.conform_subparcels(I.subparcels(spark, data_dir))
    return Q.unreviewed_classes(patches, I.cover_classes(spark, data_dir))


def class_area_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and area per class value, listed or not, eligible or not."""
    patches = C.conform_subparcels(I.subparcels(spark, data_dir))
    return Q.class_area_summary(patches, I.cover_classes(spark, data_dir))


def class_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class values that miss the list only by case or surrounding spaces."""
    return Q.class_near_misses(I.subparcels(spark, data_dir), I.cover_classes(spark, data_dir))


def duplicate_parcel_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel keys repeated over several parcel features."""
    return Q.duplicate_parcel_keys(I.parcels(spark, data_dir))


def holding_name_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings declared under more than one name."""
    return Q.holding_name_conflicts(I.parcels(spark, data_dir))


def parcel_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel rows that fail validation, with their reasons."""
    return Q.parcel_quarantine(I.parcels(spark, data_dir))


def orphan_subparcels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Patches that cannot reach any parcel."""
    return Q.orphan_subparcels(I.parcels(spark, data_dir), I.subparcels(spark, data_dir))


def write_quarantine(spark: SparkSession, data_dir: str, out_dir: str) -> None:
    """Write quarantined parcels and patches; pass clean parcels on unchanged."""
    base = out_dir.rstrip("/")
    bad, good = Q.split_quarantine(I.parcels(spark, data_dir))
    sinks.write_table(bad, f"{base}/parcel_quarantine")
    sinks.write_table(good, f"{base}/parcels_clean")
    sinks.write_table(
        Q.orphan_subparcels(I.parcels(spark, data_dir), I.subparcels(spark, data_dir)),
        f"{base}/orphan_subparcels",
    )
