"""The second registry (field visits) and its integration with the parcel registry.

The field registry has its own plot and farm codes and types tax numbers
free-form.  Its latest visit per plot is brought to the parcel-rollup
schema; the two registries are then merged at parcel grain without double
counting (the parcel registry wins per holding), so the same holding rules
serve both sources.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numeric import EXACT, exact, round_half_even
from landledger.functions.text import strip_ws, tax_number
from landledger.operators.conform import eligible_class_names
from landledger.operators.graph import connected_components
from landledger.operators.seat import holdings_from_rollup
from landledger.operators.territory import size_band

FIELD_COLUMNS = [
    "plot_code",
    "record_id",
    "farm_code",
    "tax_ref",
    "owner",
    "parish",
    "municipality",
    "crop",
    "area_m2",
    "lon",
    "lat",
    "recorded_at",
]

MERGED_COLUMNS = [
    "parcel_id",
    "source",
    "holding_id",
    "holding_name",
    "parcel_name",
    "total_ha",
    "parish",
    "municipality",
    "lat",
    "lon",
    "eligible_ha",
    "non_eligible_ha",
    "n_subparcels",
    "n_eligible_subparcels",
]


def field_latest_plots(field_plots: DataFrame, columns: Sequence[str] = FIELD_COLUMNS) -> DataFrame:
    """Each plot's most recent visit (latest ``recorded_at``, then higher record id).

    An arg-max aggregation: partial results are combined map-side, so a plot
    visited many times never gathers all its visits in one place.
    """
    latest = F.max_by(
        F.struct(*[c for c in columns if c != "plot_code"]),
        F.struct("recorded_at", "record_id"),
    )
    return (
        field_plots.groupBy("plot_code").agg(latest.alias("_r")).select("plot_code", "_r.*")
    ).select(*columns)


def residual(total: F.Column, eligible: F.Column) -> F.Column:
    """Declared minus eligible area, rounded half to even at 4 decimals."""
    return round_half_even(total - eligible, 4)


def harmonise_source(
    latest: DataFrame, parishes: DataFrame, cover_classes: DataFrame, area: str = "area_m2", per_hectare: float = 10000.0
) -> DataFrame:
    """Latest field plots in the parcel-rollup schema, with exact decimal areas.

    ``area`` names the column of plot areas, of which ``per_hectare`` units make a hectare.

    Parish names are matched to the parish list after trimming and
    upper-casing both sides; tax numbers keep their nine digits.
    """
    lookup = parishes.groupBy(F.upper(strip_ws("parish_name")).alias("_pk")).agg(
        F.min("parish_name").alias("_parish")
    )
    names = eligible_class_names(cover_classes)
    p = latest.withColumn("_pk", F.upper(strip_ws("parish")))
    j = p.join(lookup, "_pk", "left").join(
        names, F.col("crop") == F.col("_eligible_class"), "left"
    )
    total = F.col(area) / F.lit(float(per_hectare))
    elig = F.col("_eligible_class").isNotNull()
    e = F.when(elig, total).otherwise(F.lit(0.0))
    return j.select(
        F.concat(F.lit("FP:"), F.col("plot_code")).alias("parcel_id"),
        tax_number("tax_ref").alias("holding_id"),
        F.col("owner").alias("holding_name"),
        F.col("plot_code").alias("parcel_name"),
        total.alias("total_ha"),
        F.col("_parish").alias("parish"),
        "municipality",
        "lat",
        "lon",
        e.alias("eligible_ha"),
        residual(total, e).alias("non_eligible_ha"),
        F.when(F.col("crop").isNotNull(), F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias(
            "n_subparcels"
        ),
        F.when(elig, F.lit(1)).otherwise(F.lit(0)).cast("bigint").alias("n_eligible_subparcels"),
        # Sums and rankings count a missing area as 0, as for registry parcels.
        F.coalesce(exact(e), F.lit(0).cast(EXACT)).alias("_eligible_dec"),
        exact(total).alias("_total_dec"),
    )


def merge_sources(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Parcel-grain universe: all primary rows, plus secondary rows of unseen holdings.

    ``primary`` is an exact parcel roll-up, ``secondary`` a harmonised field
    table.  Secondary rows without a tax number, or whose holding is in the
    primary registry, are left out, so merging the same data twice adds nothing.
    A primary that is itself a merged universe keeps its source labels.
    """
    seen = primary.filter(F.col("holding_id").isNotNull()).select("holding_id").distinct()
    extra = (
        secondary.filter(F.col("holding_id").isNotNull())
        .join(seen, "holding_id", "left_anti")
        .withColumn("source", F.lit("field"))
    )
    source = F.col("source") if "source" in primary.columns else F.lit("parcels")
    prim = primary.withColumn("source", source).withColumn(
        "eligible_ha", F.col("_eligible_dec").cast("double")
    ).withColumn(
        "non_eligible_ha", residual(F.col("_total_dec").cast("double"), F.col("_eligible_dec").cast("double"))
    )
    cols = MERGED_COLUMNS + ["_eligible_dec", "_total_dec"]
    return prim.select(*cols).unionByName(extra.select(*cols))


INTEGRATED_COLUMNS = [
    "holding_id",
    "source",
    "holding_name",
    "eligible_ha",
    "total_ha",
    "non_eligible_ha",
    "eligible_pct",
    "n_parcels",
    "n_eligible_parcels",
    "n_subparcels",
    "n_eligible_subparcels",
    "seat_parish",
    "seat_parcel_id",
    "lat",
    "lon",
]


def integrated_holdings(merged: DataFrame) -> DataFrame:
    """Holding rules applied to the merged universe, with each holding's source."""
    return holdings_from_rollup(merged, carry=["source"]).select(*INTEGRATED_COLUMNS)


def source_contribution(integrated: DataFrame) -> DataFrame:
    """Holdings and eligible area per source, with shares of the whole universe."""
    agg = integrated.groupBy("source").agg(
        F.count(F.lit(1)).alias("n_holdings"), F.sum(exact("eligible_ha")).alias("_e")
    )
    everything = Window.partitionBy()
    n_all = F.sum("n_holdings").over(everything)
    e_all = F.sum("_e").over(everything)
    return agg.select(
        "source",
        F.col("n_holdings").cast("bigint"),
        F.col("_e").cast("double").alias("eligible_ha"),
        (F.col("n_holdings") * F.lit(100.0) / n_all).alias("holdings_pct"),
        F.when(e_all != 0, F.col("_e").cast("double") * F.lit(100.0) / e_all.cast("double")).alias(
            "eligible_pct"
        ),
    )


def source_overlap(primary: DataFrame, secondary: DataFrame) -> DataFrame:
    """Holdings in both registries, in one only, and field plots without identity."""
    from landledger.operators.quality import one_row

    p = primary.filter(F.col("holding_id").isNotNull()).select("holding_id").distinct()
    f = secondary.filter(F.col("holding_id").isNotNull()).select("holding_id").distinct()
    both = p.withColumn("_p", F.lit(True)).join(
        f.withColumn("_f", F.lit(True)), "holding_id", "full"
    )
    counts = both.agg(
        F.count_if(F.col("_p").isNotNull() & F.col("_f").isNotNull()).alias("n_both"),
        F.count_if(F.col("_p").isNotNull() & F.col("_f").isNull()).alias("n_parcels_only"),
        F.count_if(F.col("_p").isNull() & F.col("_f").isNotNull()).alias("n_field_only"),
    )
    unidentified = secondary.agg(
        F.count_if(F.col("holding_id").isNull()).alias("n_field_plots_unidentified")
    )
    out = one_row(primary.sparkSession, counts, unidentified)
    return out.select(*[F.col(c).cast("bigint").alias(c) for c in out.columns])


def seated_holdings(merged: DataFrame) -> DataFrame:
    """Integrated holdings with the ``municipality`` of their seat parcel."""
    return holdings_from_rollup(merged, carry=["source"], seat_values=["municipality"])


def municipality_by_source(seated: DataFrame) -> DataFrame:
    """Holdings and eligible area by seat-parcel municipality and source."""
    return seated.groupBy("municipality", "source").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_holdings"),
        F.sum(exact("eligible_ha")).cast("double").alias("eligible_ha"),
    )


def survey_strata(seated: DataFrame) -> DataFrame:
    """Sampling-frame strata: holdings by seat municipality and size band."""
    return seated.groupBy(
        "municipality", size_band(F.col("eligible_ha")).alias("band")
    ).agg(
        F.count(F.lit(1)).cast("bigint").alias("n_holdings"),
        F.count_if(F.col("source") == "field").cast("bigint").alias("n_field"),
        F.sum(exact("eligible_ha")).cast("double").alias("eligible_ha"),
    )


def field_farm_summary(latest: DataFrame) -> DataFrame:
    """Per field farm: current plots, area, tax numbers seen, last visit."""
    tax = tax_number("tax_ref")
    return latest.groupBy("farm_code").agg(
        F.count(F.lit(1)).cast("bigint").alias("n_plots"),
        F.coalesce(F.sum(exact("area_m2")), F.lit(0).cast(EXACT)).cast("double").alias("_m2"),
        F.array_sort(F.collect_set(tax)).alias("tax_numbers"),
        F.max("recorded_at").alias("last_visit"),
    ).select(
        "farm_code",
        "n_plots",
        (F.col("_m2") / F.lit(10000.0)).alias("area_ha"),
        "tax_numbers",
        "last_visit",
    )


def holding_identity_clusters(field_plots: DataFrame) -> DataFrame:
    """Field farms linked directly or through chains of shared tax numbers.

    Nodes are farm codes and normalised tax numbers; every visit links its
    farm to its tax number.  ``cluster_id`` is the smallest farm code of the
    component.
    """
    rows = field_plots.select("farm_code", tax_number("tax_ref").alias("_t"))
    farm_node = F.concat(F.lit("F"), F.col("farm_code"))
    tax_node = F.concat(F.lit("T"), F.col("_t").cast("string"))
    edges = rows.filter(F.col("_t").isNotNull()).select(
        farm_node.alias("a"), tax_node.alias("b")
    ).distinct()
    nodes = rows.select(farm_node.alias("node")).unionByName(
        rows.filter(F.col("_t").isNotNull()).select(tax_node.alias("node"))
    )
    comp = connected_components(edges, nodes)
    is_farm = F.substring("node", 1, 1) == "F"
    name = F.expr("substring(node, 2)")
    per = comp.groupBy("component").agg(
        F.min(F.when(is_farm, name)).alias("cluster_id"),
        F.count_if(is_farm).cast("bigint").alias("n_farms"),
        F.count_if(~is_farm).cast("bigint").alias("n_tax_numbers"),
    )
    farms = comp.filter(is_farm).select(name.alias("farm_code"), "component")
    return farms.join(per, "component").select("farm_code", "cluster_id", "n_farms", "n_tax_numbers")


def double_counted_land(plots: DataFrame, land: DataFrame) -> DataFrame:
    """Per holding: its plots, those with an outline, and how much of these registered parcels cover.

    ``plots`` has ``holding_id`` and ``id``, the outline of the plot or null; ``land`` has
    ``id, outline_m2, covered_m2`` for outlines that are not empty.
    """
    sums = plots.join(land, "id", "left").groupBy("holding_id").agg(
        F.count(F.lit(1)).alias("n_plots"),
        F.count("outline_m2").alias("n_outlined"),
        *[(F.coalesce(F.sum(c), F.lit(0.0)) / 10000.0).alias(name)
          for c, name in (("outline_m2", "outline_ha"), ("covered_m2", "covered_ha"))],
    )
    share = F.least(F.lit(100.0), F.col("covered_ha") * 100.0 / F.col("outline_ha"))
    return sums.withColumn("covered_pct", F.when(F.col("outline_ha") != 0, share))


def farm_holding_crosswalk(visits: DataFrame, by_land: DataFrame, registered: DataFrame) -> DataFrame:
    """``farm_code, holding_id, method, shared_ha, registered`` for each farm of ``visits``.

    A farm is the holding named on most of its ``visits`` (``farm_code, holding_id``); without
    any, the one whose parcels share most land with it (``by_land``: ``farm_code, holding_id,
    overlap_ha``).  Ties go to the smaller number.  ``registered`` lists the holdings of the
    parcel registry.
    """
    named = visits.filter("holding_id is not null").groupBy("farm_code", "holding_id").count().groupBy(
        "farm_code").agg(F.min(F.struct(-F.col("count"), "holding_id"))["holding_id"].alias("_named"))
    land = by_land.filter("holding_id is not null").groupBy("farm_code", "holding_id").agg(
        F.sum(exact("overlap_ha")).alias("ha")).groupBy("farm_code").agg(
        F.min(F.struct((-F.col("ha")).alias("less"), "holding_id", "ha")).alias("_land"))
    found = visits.select("farm_code").distinct().join(named, "farm_code", "left").join(land, "farm_code", "left")
    is_named = F.col("_named").isNotNull()
    chosen = found.select(
        "farm_code",
        F.coalesce("_named", "_land.holding_id").alias("holding_id"),
        F.when(is_named, "tax").when(F.col("_land").isNotNull(), "land").otherwise("none").alias("method"),
        F.when(~is_named, F.col("_land.ha").cast("double")).alias("shared_ha"),
    )
    known = registered.filter("holding_id is not null").distinct().withColumn("registered", F.lit(True))
    return chosen.join(known, "holding_id", "left").select(
        "farm_code", "holding_id", "method", "shared_ha", F.coalesce("registered", F.lit(False)).alias("registered"))
