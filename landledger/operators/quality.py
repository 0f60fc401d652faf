"""Data-quality diagnostics of the registry inputs and the baseline.

One-row summaries are built from per-table aggregates combined through
scalar subqueries, so no table is joined to another just to line figures up.
Counts that involve the parcel x patch pairing are computed from per-key
aggregates (``k`` parcel rows x patch statistics) instead of the pairing
itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from landledger.functions.numeric import exact
from landledger.functions.text import WHITE_SPACE, strip_ws


def one_row(spark: SparkSession, *stats: DataFrame) -> DataFrame:
    """Combine one-row aggregates into a single row, columns in order.

    Each aggregate is packed into a struct and read back as a scalar
    subquery; Spark runs each subquery once.
    """
    cols = []
    names = []
    for i, s in enumerate(stats):
        packed = s.select(F.struct(*s.columns).alias("v")).scalar()
        cols.append(packed.alias(f"_s{i}"))
        names.extend((f"_s{i}", c) for c in s.columns)
    base = spark.range(1).select(*cols)
    return base.select(*[F.col(f"{s}.{c}").alias(c) for s, c in names])


def input_profile(parcels: DataFrame, subparcels: DataFrame) -> DataFrame:
    """Row counts and key health of both inputs (one row)."""
    spark = parcels.sparkSession
    pk = parcels.select("holder_tax_no", "parcel_ref", strip_ws("parcel_ref").alias("k"))
    p_stats = pk.agg(
        F.count(F.lit(1)).alias("parcel_rows"),
        F.count_distinct("holder_tax_no").alias("holdings"),
        F.count_if(F.col("parcel_ref").isNull()).alias("null_parcel_keys"),
    )
    dup = (
        pk.filter(F.col("k").isNotNull())
        .groupBy("k")
        .count()
        .agg(F.count_if(F.col("count") > 1).alias("duplicated_parcel_keys"))
    )
    sk = subparcels.select("parcel_ref", strip_ws("parcel_ref").alias("k"))
    s_stats = sk.agg(
        F.count(F.lit(1)).alias("subparcel_rows"),
        F.count_distinct("k").alias("subparcel_keys"),
        F.count_if(F.col("parcel_ref").isNull()).alias("null_subparcel_keys"),
    )
    out = one_row(spark, p_stats, dup, s_stats)
    return out.select(
        *[
            F.col(c).cast("bigint").alias(c)
            for c in [
                "parcel_rows",
                "holdings",
                "null_parcel_keys",
                "duplicated_parcel_keys",
                "subparcel_rows",
                "subparcel_keys",
                "null_subparcel_keys",
            ]
        ]
    )


def join_coverage(parcels: DataFrame, patches: DataFrame) -> DataFrame:
    """Joined rows, null classes, numbered and eligible rows, unmatched and orphans.

    ``parcels`` holds the stripped ``parcel_id`` of every parcel row (a
    conformed table will do), ``patches`` is flagged.  Every figure is derived
    from per-key aggregates joined once (full outer) on the key: a key on
    ``k`` parcel rows with ``n`` patches yields ``k * max(n, 1)`` joined rows.
    """
    pk = (
        parcels.filter(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(F.count(F.lit(1)).alias("k"))
    )
    sk = (
        patches.filter(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count_if(F.col("cover_class").isNull()).alias("n_null_class"),
            F.count("subparcel_no").alias("n_numbered"),
            F.count_if(F.col("eligible")).alias("n_eligible"),
        )
    )
    j = pk.join(sk, "parcel_id", "full")
    k = F.coalesce(F.col("k"), F.lit(0))
    n = F.coalesce(F.col("n"), F.lit(0))
    matched = F.col("k").isNotNull()
    return j.agg(
        F.sum(F.when(matched, k * F.greatest(n, F.lit(1)))).alias("joined_rows"),
        F.sum(
            F.when(matched, k * F.when(n == 0, F.lit(1)).otherwise(F.col("n_null_class")))
        ).alias("null_class_rows"),
        F.sum(F.when(matched, k * F.coalesce(F.col("n_numbered"), F.lit(0)))).alias(
            "with_subparcel_no"
        ),
        F.sum(F.when(matched, k * F.coalesce(F.col("n_eligible"), F.lit(0)))).alias(
            "eligible_rows"
        ),
        F.count_if(matched & (n == 0)).alias("unmatched_parcels"),
        F.sum(F.when(~matched, n)).alias("orphan_subparcels"),
    ).select(
        *[
            F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c)
            for c in [
                "joined_rows",
                "null_class_rows",
                "with_subparcel_no",
                "eligible_rows",
                "unmatched_parcels",
                "orphan_subparcels",
            ]
        ]
    )


def parcel_composition(rollup: DataFrame) -> DataFrame:
    """Parcels fully, partly and not eligible by patch counts (independent counts)."""
    n = F.col("n_subparcels")
    e = F.col("n_eligible_subparcels")
    return rollup.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_parcels"),
        F.count_if(e == n).cast("bigint").alias("n_fully_eligible"),
        F.count_if((e > 0) & (e < n)).cast("bigint").alias("n_mixed"),
        F.count_if(e == 0).cast("bigint").alias("n_not_eligible"),
    )


def stage_counts(holdings: DataFrame) -> DataFrame:
    """Seat parishes, seat parcels, holdings, holdings with eligible area, points."""
    return holdings.agg(
        F.count_if(F.col("seat_parish").isNotNull()).cast("bigint").alias("n_dominant_parishes"),
        F.count_if(F.col("seat_parcel_id").isNotNull()).cast("bigint").alias("n_seat_parcels"),
        F.count(F.lit(1)).cast("bigint").alias("n_holdings"),
        F.count_if(F.col("eligible_ha") > 0).cast("bigint").alias("n_with_eligible"),
        F.count_if(F.col("lat").isNotNull() & F.col("lon").isNotNull())
        .cast("bigint")
        .alias("n_points"),
    )


def zone_summary(holdings: DataFrame) -> DataFrame:
    """Zone-wide headline figures over all holdings (one row)."""
    e = exact("eligible_ha")
    return holdings.agg(
        F.count(F.lit(1)).cast("bigint").alias("n_holdings"),
        F.count_if(F.col("eligible_ha") > 0).cast("bigint").alias("n_with_eligible"),
        F.sum(e).alias("_esum"),
        F.max("eligible_ha").alias("eligible_ha_max"),
        F.sum(exact("total_ha")).alias("_tsum"),
        F.sum(exact("eligible_pct")).alias("_psum"),
        F.count("eligible_pct").alias("_pn"),
    ).select(
        "n_holdings",
        "n_with_eligible",
        F.coalesce(F.col("_esum"), F.lit(0)).cast("double").alias("eligible_ha_sum"),
        "eligible_ha_max",
        F.try_divide(F.col("_esum").cast("double"), F.col("n_holdings")).alias("eligible_ha_mean"),
        F.coalesce(F.col("_tsum"), F.lit(0)).cast("double").alias("total_ha_sum"),
        F.when(F.col("_pn") > 0, F.col("_psum").cast("double") / F.col("_pn")).alias(
            "eligible_pct_mean"
        ),
    )


def _class_stats(patches: DataFrame) -> DataFrame:
    """Rows and exact area per class value (null class is its own group)."""
    return patches.groupBy("cover_class").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.coalesce(F.sum(exact("sub_area_ha")), F.lit(0)).cast("double").alias("area_ha"),
    )


def unreviewed_classes(patches: DataFrame, cover_classes: DataFrame) -> DataFrame:
    """Class values nobody has ruled on: not exactly a reviewed class name.

    ``patches`` are conformed sub-parcels, orphans and repeats included.
    """
    reviewed = cover_classes.filter(F.col("reviewed")).select(
        F.col("class_name").alias("cover_class")
    )
    stats = _class_stats(patches.filter(F.col("cover_class").isNotNull()))
    return stats.join(reviewed, "cover_class", "left_anti").select(
        "cover_class", F.col("n_rows").cast("bigint"), "area_ha"
    )


def class_area_summary(patches: DataFrame, cover_classes: DataFrame) -> DataFrame:
    """Rows and area per class value, with whether it is listed and eligible."""
    flags = cover_classes.groupBy(F.col("class_name").alias("cover_class")).agg(
        F.lit(True).alias("listed"), F.bool_or("eligible").alias("_elig")
    )
    stats = _class_stats(patches)
    return stats.join(flags, "cover_class", "left").select(
        "cover_class",
        F.col("n_rows").cast("bigint"),
        "area_ha",
        F.coalesce(F.col("listed"), F.lit(False)).alias("listed"),
        F.coalesce(F.col("_elig"), F.lit(False)).alias("eligible"),
    )


def _loose(c):
    return F.lower(F.btrim(c, F.lit(WHITE_SPACE)))


def class_near_misses(subparcels: DataFrame, cover_classes: DataFrame) -> DataFrame:
    """Class values matching a listed name only after trimming and lower-casing.

    ``subparcels`` is the raw table (``area_ha`` with NaN skipped).
    """
    from landledger.functions.numeric import nan_to_null

    stats = (
        subparcels.filter(F.col("cover_class").isNotNull())
        .groupBy("cover_class")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.coalesce(F.sum(exact(nan_to_null("area_ha"))), F.lit(0)).cast("double").alias(
                "area_ha"
            ),
        )
    )
    names = cover_classes.select(F.col("class_name").alias("cover_class"))
    loose_names = cover_classes.groupBy(_loose(F.col("class_name")).alias("_l")).agg(
        F.min("class_name").alias("class_name")
    )
    misses = stats.join(names, "cover_class", "left_anti").withColumn(
        "_l", _loose(F.col("cover_class"))
    )
    return misses.join(loose_names, "_l").select(
        "cover_class", "class_name", F.col("n_rows").cast("bigint"), "area_ha"
    )


def duplicate_parcel_keys(parcels: DataFrame) -> DataFrame:
    """Stripped keys found on two or more parcel rows, with their object ids."""
    return (
        parcels.withColumn("parcel_id", strip_ws("parcel_ref"))
        .filter(F.col("parcel_id").isNotNull())
        .groupBy("parcel_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.array_sort(F.collect_list("object_id")).alias("object_ids"),
            F.count_distinct("holder_tax_no").alias("n_holdings"),
        )
        .filter(F.col("n_rows") > 1)
        .select("parcel_id", "n_rows", "object_ids", F.col("n_holdings").cast("bigint"))
    )


def holding_name_conflicts(parcels: DataFrame) -> DataFrame:
    """Holdings declared under two or more distinct names (exact comparison)."""
    names = (
        parcels.filter(F.col("holder_tax_no").isNotNull() & F.col("holder_name").isNotNull())
        .select("holder_tax_no", "holder_name")
        .distinct()
    )
    return (
        names.groupBy("holder_tax_no")
        .agg(
            F.count(F.lit(1)).alias("n_names"),
            F.array_sort(F.collect_list("holder_name")).alias("names"),
        )
        .filter(F.col("n_names") >= 2)
        .select("holder_tax_no", F.col("n_names").cast("bigint"), "names")
    )


QUARANTINE_REASONS = ["null_key", "bad_key", "duplicate_key", "no_holding", "bad_area", "no_geometry"]


def parcel_checks(parcels: DataFrame) -> DataFrame:
    """Every parcel row with ``reasons``: the checks it fails, in a fixed order.

    The duplicate test joins per-key counts back (an aggregate with map-side
    combine) rather than counting over a window, so a hot key is not
    gathered in one task.
    """
    # Looked at before the join, so that a caller without need of outlines does not shuffle them.
    keyed = parcels.withColumn("_k", strip_ws("parcel_ref")).withColumn(
        "_no_outline", F.col("geom").isNull() | (F.size("geom") == 0)
    )
    counts = (
        keyed.filter(F.col("_k").isNotNull())
        .groupBy("_k")
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") > 1)
    )
    j = keyed.join(counts, "_k", "left")
    k = F.col("_k")
    area = F.col("area_ha")
    checks = [
        ("null_key", k.isNull() | (k == "")),
        ("bad_key", (k != "") & k.rlike("[^0-9]")),
        ("duplicate_key", F.col("_n").isNotNull()),
        ("no_holding", F.col("holder_tax_no").isNull()),
        ("bad_area", area.isNull() | F.isnan(area) | (area < 0)),
        ("no_geometry", F.col("_no_outline")),
    ]
    reasons = F.filter(
        F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(name)) for name, c in checks]),
        lambda x: x.isNotNull(),
    )
    return j.withColumn("reasons", reasons).drop("_k", "_n", "_no_outline")


def parcel_quarantine(parcels: DataFrame) -> DataFrame:
    """Parcel rows failing at least one check, with their reasons."""
    checked = parcel_checks(parcels)
    return checked.filter(F.size("reasons") > 0).select("object_id", "parcel_ref", "reasons")


def split_quarantine(parcels: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(quarantined rows with reasons, clean rows unchanged)."""
    checked = parcel_checks(parcels)
    bad = checked.filter(F.size("reasons") > 0).select("object_id", "parcel_ref", "reasons")
    good = checked.filter(F.size("reasons") == 0).select(*parcels.columns)
    return bad, good


def orphan_subparcels(parcels: DataFrame, subparcels: DataFrame) -> DataFrame:
    """Patches whose stripped key is null or matches no parcel key, as stored."""
    keys = (
        parcels.select(strip_ws("parcel_ref").alias("_k"))
        .filter(F.col("_k").isNotNull())
        .distinct()
        .withColumn("_hit", F.lit(True))
    )
    s = subparcels.withColumn("_k", strip_ws("parcel_ref"))
    j = s.join(keys, "_k", "left")
    reason = F.when(F.col("_k").isNull(), F.lit("null_key")).when(
        F.col("_hit").isNull(), F.lit("no_parcel")
    )
    return (
        j.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select("parcel_ref", "subparcel_no", "cover_class", "area_ha", "reason")
    )
