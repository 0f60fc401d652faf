"""Parcel and holding roll-ups of eligible area.

Join semantics follow the registry practice: a parcel key found on ``k``
parcel rows pairs each of its land-cover patches ``k`` times, so eligible
area and patch counts are multiplied by ``k`` while the declared area counts
once.  Instead of materialising that pairing, patches are first summed per key
(a map-side combine that also absorbs hot keys), and the per-key totals are
joined to the parcel rows; summing over the ``k`` parcel rows then gives the
same figures with one shuffle of pre-aggregated data.

Areas are summed as exact decimals (``_eligible_dec``, ``_total_dec``) so that
results and tie-breaks do not depend on partitioning; public columns are
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from landledger.functions.numeric import EXACT, exact, round_half_even

ROLLUP_COLUMNS = [
    "parcel_id",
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

FIRST_VALUE_COLUMNS = [
    "holding_id",
    "holding_name",
    "parcel_name",
    "total_ha",
    "parish",
    "municipality",
    "lat",
    "lon",
]


def first_non_null(value: str, order: Column) -> Column:
    """First non-null ``value`` in ``order`` - deterministic after any shuffle.

    ``min_by`` skips rows whose ordering is null, so nulling the ordering of
    null values picks the first non-null value; unlike ``first`` this does
    not depend on row arrival order.
    """
    return F.min_by(F.col(value), F.when(F.col(value).isNotNull(), order)).alias(value)


def join_subparcels(parcels: DataFrame, patches: DataFrame) -> DataFrame:
    """Every parcel row paired with every patch of equal key.

    ``parcels`` is a conformed parcel table, ``patches`` a flagged sub-parcel
    table.  Parcels without patches give one row with null patch columns and
    ``eligible`` false; patches whose key is null or matches no parcel are
    dropped.  Parcels without patches are added after an inner join, as Spark can
    split a key with very many patches there and not in an outer join.
    """
    p = parcels.filter(F.col("parcel_id").isNotNull()).select("object_id", "parcel_id")
    s = patches.filter(F.col("parcel_id").isNotNull()).select(
        "parcel_id", "subparcel_no", "cover_class", "sub_area_ha", "eligible"
    )
    alone = p.join(s.select("parcel_id").distinct(), "parcel_id", "left_anti").withColumn(
        "eligible", F.lit(False)
    )
    return p.join(s, "parcel_id").unionByName(alone, allowMissingColumns=True).select(
        "object_id",
        "parcel_id",
        "subparcel_no",
        "cover_class",
        "sub_area_ha",
        F.coalesce(F.col("eligible"), F.lit(False)).alias("eligible"),
    )


def patch_totals_by_key(patches: DataFrame) -> DataFrame:
    """Per parcel key: exact eligible area, patches with a number, eligible patches."""
    return (
        patches.filter(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            F.sum(F.when(F.col("eligible"), exact("sub_area_ha"))).alias("_key_eligible"),
            F.count("subparcel_no").alias("_key_n"),
            F.count_if(F.col("eligible")).alias("_key_n_eligible"),
        )
    )


def parcel_rollup_exact(
    parcels: DataFrame,
    patches: DataFrame,
    order: Column | None = None,
    dedupe: bool = False,
) -> DataFrame:
    """One row per non-null parcel key, keeping exact decimal areas.

    Attributes are each the first non-null value among the key's parcel rows
    in ``order`` (default: ascending ``object_id``), so declared area counts
    once.  With ``dedupe`` only the first row of each key counts: its values
    are taken as they are (nulls included) and its patches pair once.  Output
    columns: ``ROLLUP_COLUMNS`` minus the public doubles, plus
    ``_eligible_dec``, ``_total_dec`` and ``_copies`` (parcel rows of the key
    that count, i.e. how many times each of its patches pairs).
    """
    if order is None:
        order = F.col("object_id")
    rows = parcels.filter(F.col("parcel_id").isNotNull()).withColumn("_ord", order)
    totals = patch_totals_by_key(patches)
    joined = rows.join(totals, "parcel_id", "left")
    if dedupe:
        # One aggregate per column, not one struct, so that unused columns are pruned.
        grouped = joined.groupBy("parcel_id").agg(
            *[F.min_by(c, "_ord").alias(c) for c in FIRST_VALUE_COLUMNS],
            F.min_by("_key_eligible", "_ord").alias("_eligible_dec"),
            F.min_by("_key_n", "_ord").alias("n_subparcels"),
            F.min_by("_key_n_eligible", "_ord").alias("n_eligible_subparcels"),
        ).withColumn("_copies", F.lit(1).cast("bigint"))
    else:
        grouped = joined.groupBy("parcel_id").agg(
            *[first_non_null(c, F.col("_ord")) for c in FIRST_VALUE_COLUMNS],
            F.sum("_key_eligible").alias("_eligible_dec"),
            F.sum("_key_n").alias("n_subparcels"),
            F.sum("_key_n_eligible").alias("n_eligible_subparcels"),
            F.count(F.lit(1)).alias("_copies"),
        )
    return grouped.select(
        "parcel_id",
        *FIRST_VALUE_COLUMNS,
        F.coalesce(F.col("_eligible_dec"), F.lit(0).cast(EXACT)).cast(EXACT).alias("_eligible_dec"),
        F.coalesce(F.col("n_subparcels"), F.lit(0)).cast("bigint").alias("n_subparcels"),
        F.coalesce(F.col("n_eligible_subparcels"), F.lit(0))
        .cast("bigint")
        .alias("n_eligible_subparcels"),
        exact("total_ha").alias("_total_dec"),
        "_copies",
    )


def parcel_rollup_public(exact_rollup: DataFrame) -> DataFrame:
    """Public parcel roll-up: doubles, residual area rounded at 4 decimals."""
    return exact_rollup.select(
        "parcel_id",
        "holding_id",
        "holding_name",
        "parcel_name",
        "total_ha",
        "parish",
        "municipality",
        "lat",
        "lon",
        F.col("_eligible_dec").cast("double").alias("eligible_ha"),
        round_half_even(
            F.col("_total_dec").cast("double") - F.col("_eligible_dec").cast("double"), 4
        ).alias("non_eligible_ha"),
        "n_subparcels",
        "n_eligible_subparcels",
    )


def eligible_share(eligible: Column, total: Column) -> Column:
    """Eligible over declared area in percent, rounded half to even at 2 places.

    Null when the declared area is 0 (or null); may exceed 100.
    """
    return F.when(total != 0, round_half_even(eligible / total * F.lit(100.0), 2))


def holding_measures() -> list[Column]:
    """Public areas and share of a holding from its exact sums ``_e`` and ``_t``."""
    e = F.col("_e").cast("double")
    t = F.col("_t").cast("double")
    return [
        e.alias("eligible_ha"),
        t.alias("total_ha"),
        # Rounded on the exact sums: as doubles, a tie such as 0.16495 can fall to either side.
        F.bround(F.col("_t") - F.col("_e"), 4).cast("double").alias("non_eligible_ha"),
        eligible_share(e, t).alias("eligible_pct"),
    ]


def holding_totals(rollup: DataFrame) -> DataFrame:
    """Per non-null holding: name, areas, residual, share and counts.

    ``rollup`` is an exact parcel roll-up.  The name is the first non-null one
    in ascending ``parcel_id`` order.  The holding-level ``groupBy`` combines
    partial sums map-side, so a holding owning a large share of parcels does
    not concentrate rows in one task.
    """
    agg = (
        rollup.filter(F.col("holding_id").isNotNull())
        .groupBy("holding_id")
        .agg(
            first_non_null("holding_name", F.col("parcel_id")),
            F.sum("_eligible_dec").alias("_e"),
            F.sum(F.coalesce(F.col("_total_dec"), F.lit(0).cast(EXACT))).alias("_t"),
            F.count(F.lit(1)).alias("n_parcels"),
            F.count_if(F.col("n_eligible_subparcels") > 0).alias("n_eligible_parcels"),
            F.sum("n_subparcels").cast("bigint").alias("n_subparcels"),
            F.sum("n_eligible_subparcels").cast("bigint").alias("n_eligible_subparcels"),
        )
    )
    return agg.select(
        "holding_id",
        "holding_name",
        *holding_measures(),
        "n_parcels",
        "n_eligible_parcels",
        "n_subparcels",
        "n_eligible_subparcels",
    )
