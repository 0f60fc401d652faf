"""Seat of a holding: dominant parish, seat parcel and seat point.

The dominant parish is the holding's parish with most eligible area (then
declared area, then name in code-point order).  Inside it, the seat parcel
has most eligible area (then declared area with nulls last, then key).
Arg-max picks are expressed as ``min_by`` aggregations over a composite
ordering, which Spark combines map-side: no window has to gather all of a
holding's parcels in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numeric import EXACT
from landledger.operators.rollup import holding_measures
from landledger.operators.running import LARGE_GROUP, ranked

BASELINE_COLUMNS = [
    "holding_id",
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
    "seat_parish_eligible_ha",
    "seat_parish_total_ha",
    "seat_parish_n_parcels",
    "seat_parcel_id",
    "seat_parcel_name",
    "seat_parcel_eligible_ha",
    "seat_parcel_total_ha",
    "lat",
    "lon",
]

SEAT_PARCEL_COLUMNS = [
    "holding_id",
    "seat_parcel_id",
    "seat_parcel_name",
    "seat_parcel_eligible_ha",
    "seat_parcel_total_ha",
    "lat",
    "lon",
]


def _holding_parish_sums(rollup: DataFrame) -> DataFrame:
    zero = F.lit(0).cast(EXACT)
    return (
        rollup.filter(F.col("holding_id").isNotNull() & F.col("parish").isNotNull())
        .groupBy("holding_id", "parish")
        .agg(
            F.sum("_eligible_dec").alias("_e"),
            F.sum(F.coalesce(F.col("_total_dec"), zero)).alias("_t"),
            F.count(F.lit(1)).alias("n_parcels"),
        )
    )


def holding_parish_rollup(rollup: DataFrame) -> DataFrame:
    """Eligible area, declared area and parcels per (holding, parish), ranked.

    Parishes are matched by exact name.  ``rank`` numbers a holding's parishes
    by eligible area, then declared area (both descending, exact sums), then
    name.  The window holds one row per parish of a holding, so its partitions
    stay as small as the parish list.
    """
    sums = _holding_parish_sums(rollup)
    w = Window.partitionBy("holding_id").orderBy(
        F.col("_e").desc(), F.col("_t").desc(), F.col("parish").asc()
    )
    return sums.select(
        "holding_id",
        "parish",
        F.col("_e").cast("double").alias("eligible_ha"),
        F.col("_t").cast("double").alias("total_ha"),
        "n_parcels",
        F.row_number().over(w).alias("rank"),
    )


def dominant_parish(rollup: DataFrame) -> DataFrame:
    """One row per holding with a parish: its rank-1 parish and that parish's sums."""
    sums = _holding_parish_sums(rollup)
    best = F.min_by(
        F.struct("parish", "_e", "_t", "n_parcels"),
        F.struct((-F.col("_e")).alias("a"), (-F.col("_t")).alias("b"), F.col("parish").alias("c")),
    )
    return (
        sums.groupBy("holding_id")
        .agg(best.alias("_d"))
        .select(
            "holding_id",
            F.col("_d.parish").alias("seat_parish"),
            F.col("_d._e").cast("double").alias("seat_parish_eligible_ha"),
            F.col("_d._t").cast("double").alias("seat_parish_total_ha"),
            F.col("_d.n_parcels").alias("seat_parish_n_parcels"),
        )
    )


def _candidates(rollup: DataFrame, dominant: DataFrame) -> DataFrame:
    d = dominant.select("holding_id", "seat_parish")
    return rollup.filter(F.col("holding_id").isNotNull() & F.col("parish").isNotNull()).join(
        d, "holding_id"
    ).filter(F.col("parish") == F.col("seat_parish"))


def candidate_order() -> Column:
    """What the seat parcel is the smallest in, among a holding's parcels of one parish."""
    return F.struct(
        (-F.col("_eligible_dec")).alias("a"),
        F.col("_total_dec").isNull().alias("b"),
        (-F.col("_total_dec")).alias("c"),
        F.col("parcel_id").alias("d"),
    )


def seat_candidates(rollup: DataFrame, dominant: DataFrame, large: int = LARGE_GROUP) -> DataFrame:
    """Parcels lying in their holding's seat parish, ranked for the seat choice.

    Ranked by eligible area descending, declared area descending with nulls
    last, then key in code-point order.  Several tasks rank a very large holding.
    """
    cand = _candidates(rollup, dominant).select(
        "holding_id", "parcel_id", "_eligible_dec", "_total_dec", "total_ha", "parcel_name", "lat", "lon"
    )
    order = [F.col("_eligible_dec").desc(), F.col("_total_dec").desc_nulls_last(), F.col("parcel_id").asc()]
    return ranked(cand, "holding_id", order, large).select(
        "holding_id",
        "parcel_id",
        "rank",
        F.col("_eligible_dec").cast("double").alias("eligible_ha"),
        "total_ha",
        "parcel_name",
        "lat",
        "lon",
    )


def seat_parcel(rollup: DataFrame, dominant: DataFrame, fill: bool = True) -> DataFrame:
    """Each holding's seat parcel and seat point.

    The key and eligible area belong to the rank-1 candidate.  With ``fill``
    (the registry practice) name, declared area, lat and lon are each the first
    non-null value among the candidates in rank order, so they may come from a
    runner-up; without it they are the winner's own values.
    """
    cand = _candidates(rollup, dominant)
    order = candidate_order()
    if fill:
        def pick(c):
            return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))

        aggs = [
            F.min_by("parcel_id", order).alias("seat_parcel_id"),
            F.min_by("_eligible_dec", order).cast("double").alias("seat_parcel_eligible_ha"),
            pick("parcel_name").alias("seat_parcel_name"),
            pick("total_ha").alias("seat_parcel_total_ha"),
            pick("lat").alias("lat"),
            pick("lon").alias("lon"),
        ]
        return cand.groupBy("holding_id").agg(*aggs).select(*SEAT_PARCEL_COLUMNS)
    win = F.min_by(
        F.struct("parcel_id", "parcel_name", "_eligible_dec", "total_ha", "lat", "lon"), order
    )
    return (
        cand.groupBy("holding_id")
        .agg(win.alias("_w"))
        .select(
            "holding_id",
            F.col("_w.parcel_id").alias("seat_parcel_id"),
            F.col("_w.parcel_name").alias("seat_parcel_name"),
            F.col("_w._eligible_dec").cast("double").alias("seat_parcel_eligible_ha"),
            F.col("_w.total_ha").alias("seat_parcel_total_ha"),
            F.col("_w.lat").alias("lat"),
            F.col("_w.lon").alias("lon"),
        )
    )


def holdings_from_rollup(rollup: DataFrame, carry=(), seat_values=()) -> DataFrame:
    """Per holding: totals, dominant parish and seat parcel (20 columns).

    ``rollup`` is an exact parcel roll-up, read once: parcels are grouped by
    (holding, parish) with their sums and the seat choice inside each parish,
    then by holding to add up the sums and choose the parish.  Parcels without
    a parish count in the totals only.  Every value is an aggregate of its own,
    so a job that needs no seat point reads no outlines.

    ``carry`` names columns constant per holding (such as a source tag) to
    keep; ``seat_values`` names further columns to take from the seat parcel.
    """
    order = candidate_order()

    def filled(c):
        return F.min_by(F.col(c), F.when(F.col(c).isNotNull(), order))

    seat = {
        "seat_parcel_id": F.min_by("parcel_id", order),
        "seat_parcel_name": filled("parcel_name"),
        "seat_parcel_eligible_ha": F.min_by("_eligible_dec", order).cast("double"),
        "seat_parcel_total_ha": filled("total_ha"),
        "lat": filled("lat"),
        "lon": filled("lon"),
    } | {c: F.min_by(c, order) for c in seat_values}
    counts = ["n_parcels", "n_eligible_parcels", "n_subparcels", "n_eligible_subparcels"]
    by_parish = rollup.filter(F.col("holding_id").isNotNull()).groupBy("holding_id", "parish").agg(
        F.min(F.when(F.col("holding_name").isNotNull(), F.struct("parcel_id", "holding_name"))).alias("_name"),
        F.sum("_eligible_dec").alias("_e"),
        F.sum(F.coalesce(F.col("_total_dec"), F.lit(0).cast(EXACT))).alias("_t"),
        F.count(F.lit(1)).alias("n_parcels"),
        F.count_if(F.col("n_eligible_subparcels") > 0).alias("n_eligible_parcels"),
        F.sum("n_subparcels").alias("n_subparcels"),
        F.sum("n_eligible_subparcels").alias("n_eligible_subparcels"),
        *[F.min(c).alias(c) for c in carry],
        *[value.alias(f"_seat_{c}") for c, value in seat.items()],
    )
    best = F.when(F.col("parish").isNotNull(), F.struct(
        (-F.col("_e")).alias("a"), (-F.col("_t")).alias("b"), F.col("parish").alias("c")
    ))
    chosen = {
        "seat_parish": F.col("parish"),
        "seat_parish_eligible_ha": F.col("_e").cast("double"),
        "seat_parish_total_ha": F.col("_t").cast("double"),
        "seat_parish_n_parcels": F.col("n_parcels"),
    } | {c: F.col(f"_seat_{c}") for c in seat}
    holdings = by_parish.groupBy("holding_id").agg(
        F.min("_name")["holding_name"].alias("holding_name"),
        F.sum("_e").alias("_e"),
        F.sum("_t").alias("_t"),
        *[F.sum(c).cast("bigint").alias(c) for c in counts],
        *[F.min(c).alias(c) for c in carry],
        *[F.min_by(value, best).alias(c) for c, value in chosen.items()],
    )
    return holdings.select(
        "holding_id", "holding_name", *holding_measures(), *counts, *chosen, *carry
    ).select(*BASELINE_COLUMNS, *carry, *seat_values)
