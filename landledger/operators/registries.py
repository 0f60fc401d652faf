"""Any number of plot registries beside the parcel registry, each described by a mapping.

A mapping says which column of a registry holds which value and in which unit areas are.
No code depends on a registry's own names, so a further one needs a mapping and nothing else.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.operators.conform import parcel_centroids
from landledger.operators.field import (
    INTEGRATED_COLUMNS,
    MERGED_COLUMNS,
    field_latest_plots,
    harmonise_source,
)
from landledger.operators.seat import holdings_from_rollup
from landledger.sources.tables import quoted

#: What a mapping has to give: one row per visit of a plot.
VISIT_COLUMNS = [
    "plot_code",
    "record_id",
    "recorded_at",
    "tax_ref",
    "owner",
    "parish",
    "municipality",
    "crop",
    "area",
    "lon",
    "lat",
]


@dataclass(frozen=True)
class PlotRegistry:
    """A registry of plot visits: its rows, its name in results, and how to read them.

    ``columns`` maps each of ``VISIT_COLUMNS`` to the registry's own column;
    ``per_hectare`` is how many of its area units make a hectare.
    """

    name: str
    rows: DataFrame
    columns: Mapping[str, str]
    per_hectare: float = 1.0


def require_mapped(registries: Sequence[PlotRegistry]) -> None:
    """Raise one ``ValueError`` naming every value or column that any registry lacks."""
    missing = []
    for registry in registries:
        present = set(registry.rows.columns)
        missing += [f"{registry.name}: nothing mapped to {v}" for v in VISIT_COLUMNS if v not in registry.columns]
        missing += [
            f"{registry.name}.{registry.columns[v]}"
            for v in VISIT_COLUMNS
            if v in registry.columns and registry.columns[v] not in present
        ]
    if missing:
        raise ValueError(f"missing mapped column(s): {', '.join(missing)}")


def outline_points(outlines: DataFrame) -> DataFrame:
    """``plot_code, lat, lon``: the centroid of each plot's outline with the lowest id."""
    first = outlines.groupBy("plot_code").agg(F.min_by("geom", "outline_id").alias("geom"))
    return parcel_centroids(first).select("plot_code", "lat", "lon")


def registry_rollup(
    registry: PlotRegistry, parishes: DataFrame, cover_classes: DataFrame, outlines: DataFrame | None = None
) -> DataFrame:
    """The registry's latest visits in the parcel-rollup schema.

    A plot with an outline is located at its centroid, any other as it was recorded.
    """
    visits = registry.rows.select(*[quoted(registry.columns[v]).alias(v) for v in VISIT_COLUMNS])
    latest = field_latest_plots(visits, VISIT_COLUMNS)
    plots = harmonise_source(latest, parishes, cover_classes, area="area", per_hectare=registry.per_hectare)
    if outlines is None:
        return plots
    drawn = outline_points(outlines).select(
        F.col("plot_code").alias("parcel_name"), F.struct("lat", "lon").alias("_drawn")
    )
    located = F.col("_drawn.lat").isNotNull()
    return plots.join(drawn, "parcel_name", "left").select(*[
        F.when(located, F.col(f"_drawn.{c}")).otherwise(F.col(c)).alias(c) if c in ("lat", "lon") else F.col(c)
        for c in plots.columns
    ])


def holdings_by_precedence(rollups: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """One row per holding, with the totals and the seat that the first registry to know it gives.

    ``rollups`` lists names and exact roll-ups in order of precedence.  The holding rules run
    once over all of them, apart for each registry; then each holding takes its first result.
    So no roll-up is read twice, and adding a registry again at the end changes nothing.
    """
    columns = [c for c in MERGED_COLUMNS if c not in ("source", "eligible_ha", "non_eligible_ha")]
    universe = None
    for rank, (name, rollup) in enumerate(rollups):
        rows = rollup.filter(F.col("holding_id").isNotNull()).select(
            *columns, "_eligible_dec", "_total_dec"
        ).withColumn("holding_id", F.struct("holding_id", F.lit(rank).alias("rank"))).withColumn("source", F.lit(name))
        universe = rows if universe is None else universe.unionByName(rows)
    results = holdings_from_rollup(universe, carry=["source"]).select(*INTEGRATED_COLUMNS)
    values = [c for c in INTEGRATED_COLUMNS if c != "holding_id"]
    first = F.min_by(F.struct(*values), F.col("holding_id.rank"))
    return results.groupBy(F.col("holding_id.holding_id").alias("holding_id")).agg(first.alias("_first")).select(
        "holding_id", "_first.*")
