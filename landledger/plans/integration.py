"""Jobs over the second (field) registry and the merged universe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from landledger.operators import field as FR
from landledger.operators.survey import survey_sample as draw
from landledger.plans import inputs as I
from landledger.sources import sinks


def field_latest_plots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Most recent visit of each field plot."""
    return FR.field_latest_plots(I.field_plots(spark, data_dir))


def _harmonised(spark, data_dir):
    return FR.harmonise_source(
        field_latest_plots(spark, data_dir),
        I.parishes(spark, data_dir),
        I.cover_classes(spark, data_dir),
    )


def harmonise_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field plots in the parcel-rollup schema."""
    return _harmonised(spark, data_dir).drop("_eligible_dec", "_total_dec")


def _merged_exact(spark, data_dir):
    return FR.merge_sources(
        I.exact_rollup(spark, data_dir), _harmonised(spark, data_dir)
    )


def merge_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parcel-grain universe of both registries without double counting."""
    return _merged_exact(spark, data_dir).drop("_eligible_dec", "_total_dec")


def integrated_holdings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per holding of the merged universe with its source."""
    return FR.integrated_holdings(_merged_exact(spark, data_dir))


def source_contribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and eligible area per source, with shares."""
    return FR.source_contribution(integrated_holdings(spark, data_dir))


def source_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings in both registries or one only; unidentified field plots."""
    return FR.source_overlap(I.exact_rollup(spark, data_dir), _harmonised(spark, data_dir))


def municipality_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Holdings and eligible area by seat municipality and source."""
    return FR.municipality_by_source(FR.seated_holdings(_merged_exact(spark, data_dir)))


def survey_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Survey sampling strata by seat municipality and size band."""
    return FR.survey_strata(FR.seated_holdings(_merged_exact(spark, data_dir)))


def survey_sample(spark: SparkSession, data_dir: str, seed: str = "2026", one_in: int = 10) -> DataFrame:
    """The annual survey: a repeatable sample of each stratum, with weights and points to visit."""
    return draw(FR.seated_holdings(_merged_exact(spark, data_dir)), seed, one_in)


def field_farm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per field farm: plots, area, tax numbers and last visit."""
    return FR.field_farm_summary(field_latest_plots(spark, data_dir))


def holding_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Field farms grouped by chains of shared tax numbers."""
    return FR.holding_identity_clusters(I.field_plots(spark, data_dir))


def write_integrated_holdings(spark: SparkSession, data_dir: str, out_path: str) -> None:
    """Write the integrated holdings table."""
    sinks.write_table(integrated_holdings(spark, data_dir), out_path)
