"""Loading the registry tables of a data folder with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger.operators.conform import conform_parcels, conform_subparcels, flag_eligible
from landledger.operators.rollup import parcel_rollup_exact
from landledger.sources.tables import (
    COVER_CLASSES,
    FIELD_PLOTS,
    PARCEL_CHANGES,
    PARCELS,
    PARISHES,
    PLOT_OUTLINES,
    SUBPARCELS,
    read_table,
    table_path,
)


def load(spark: SparkSession, data_dir: str, spec) -> DataFrame:
    return read_table(spark, table_path(data_dir, spec.name), spec)


def require_tables(spark: SparkSession, data_dir: str, *specs) -> None:
    """Raise one ``ValueError`` naming every required column that any of the tables lacks."""
    missing = []
    for spec in specs:
        present = spark.read.parquet(table_path(data_dir, spec.name)).columns
        missing += [f"{spec.name}.{c}" for c in spec.names if c not in present]
    if missing:
        raise ValueError(f"missing required column(s): {', '.join(missing)}")


def parcels(spark, data_dir):
    return load(spark, data_dir, PARCELS)


def subparcels(spark, data_dir):
    return load(spark, data_dir, SUBPARCELS)


def cover_classes(spark, data_dir):
    return load(spark, data_dir, COVER_CLASSES)


def parishes(spark, data_dir):
    return load(spark, data_dir, PARISHES)


def parcel_changes(spark, data_dir):
    return load(spark, data_dir, PARCEL_CHANGES)


def field_plots(spark, data_dir):
    return load(spark, data_dir, FIELD_PLOTS)


def plot_outlines(spark, data_dir):
    return load(spark, data_dir, PLOT_OUTLINES)


def geometry_parcels(spark, data_dir):
    """The parcel table, dealt to ``spark.landledger.scanPartitions`` tasks when that is set.

    Geometry work is heavy per row.  Set it for a layer stored in few large row
    groups, which few tasks would otherwise read; it costs a shuffle of the outlines.
    """
    layer = parcels(spark, data_dir)
    count = spark.conf.get("spark.landledger.scanPartitions", None)
    return layer.repartition(int(count)) if count else layer


def conformed_parcels(spark, data_dir):
    return conform_parcels(geometry_parcels(spark, data_dir))


def flagged_patches(spark, data_dir):
    return flag_eligible(conform_subparcels(subparcels(spark, data_dir)), cover_classes(spark, data_dir))


def exact_rollup(spark, data_dir, dedupe: bool = False, conformed: DataFrame | None = None):
    """Exact parcel roll-up of the registry; ``dedupe`` keeps one row per key.

    A job that has the ``conformed`` parcels at hand can pass them.
    """
    require_tables(spark, data_dir, PARCELS, SUBPARCELS, COVER_CLASSES)
    return parcel_rollup_exact(
        conformed_parcels(spark, data_dir) if conformed is None else conformed,
        flagged_patches(spark, data_dir), dedupe=dedupe,
    )
