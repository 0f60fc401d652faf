"""The registry over time: versions of parcels, and territorial figures month by month.

A change decides its parcel key from its instant until the next one of the key.  Everything
here derives from these periods, so a state of the past needs no replay of the feed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.functions.numeric import EXACT, exact, nan_to_null
from landledger.functions.text import strip_ws
from landledger.operators.changes import CHANGE_VALUES
from landledger.operators.rollup import patch_totals_by_key
from landledger.operators.seat import candidate_order
from landledger.sources.tables import PARCELS

HISTORY_COLUMNS = [
    "parcel_ref",
    "change_id",
    "object_id",
    "valid_from",
    "valid_to",
    "holder_tax_no",
    "holder_name",
    "parcel_no",
    "area_ha",
    "parish",
    "municipality",
]


def change_periods(changes: DataFrame) -> DataFrame:
    """``parcel_ref, valid_from, valid_to`` with the change that decides the key in between.

    Of changes of one key and instant the highest id counts, which also makes redelivered
    copies one.  ``valid_to`` is the key's next instant with a change, null if there is none.
    """
    keyed = changes.select(
        strip_ws("parcel_ref").alias("parcel_ref"), F.col("changed_at").alias("valid_from"),
        F.struct("op", "change_id", *CHANGE_VALUES).alias("_change"),
    ).filter("parcel_ref is not null")
    decided = keyed.groupBy("parcel_ref", "valid_from").agg(
        F.max_by("_change", F.col("_change.change_id")).alias("_change"))
    following = F.lead("valid_from").over(Window.partitionBy("parcel_ref").orderBy("valid_from"))
    return decided.withColumn("valid_to", following).select("parcel_ref", "valid_from", "valid_to", "_change.*")


def _first_change(periods: DataFrame) -> DataFrame:
    return periods.groupBy("parcel_ref").agg(F.min("valid_from").alias("valid_to"))


def parcel_history(parcels: DataFrame, changes: DataFrame) -> DataFrame:
    """Every version of every parcel with its period of validity.

    At any instant, the versions that are valid then are the parcel table as of it.  Versions
    of the opening table have neither a change nor a start; a deletion ends a version and
    starts none.
    """
    periods = change_periods(changes)
    base = parcels.select(*[c for c in PARCELS.names if c != "geom"]).withColumn("parcel_ref", strip_ws("parcel_ref"))
    keyed = base.filter("parcel_ref is not null")
    opening = keyed.join(_first_change(periods), "parcel_ref", "left").unionByName(
        base.filter("parcel_ref is null").withColumn("valid_to", F.lit(None).cast("timestamp")))
    lowest = F.min(F.struct("object_id", "parcel_no"))
    own = keyed.groupBy("parcel_ref").agg(lowest.alias("_p")).select("parcel_ref", "_p.*")
    later = periods.filter("op = 'upsert'").drop("op").join(own, "parcel_ref", "left")
    return opening.unionByName(later, allowMissingColumns=True).select(*HISTORY_COLUMNS)


def _month(instant: Column) -> Column:
    """Months since year 0 of an instant in UTC, whatever the session's time zone."""
    day = F.date_from_unix_date(F.floor(F.unix_seconds(instant) / 86_400).cast("int"))
    return F.year(day) * 12 + F.month(day) - 1


def _rollup_periods(rollup: DataFrame, patches: DataFrame, periods: DataFrame) -> DataFrame:
    """Parcel roll-up rows with the period in which each holds; those that a change made have no point.

    A change leaves a key one row, so its patches count once from then on.
    """
    figures = ["parcel_id", "lat", "lon", "municipality", "parish", "holding_id", "_eligible_dec", "_total_dec", "n_subparcels", "valid_from", "valid_to"]
    opening = rollup.join(
        _first_change(periods).withColumnRenamed("parcel_ref", "parcel_id"), "parcel_id", "left"
    ).withColumn("valid_from", F.lit(None).cast("timestamp"))
    totals = patch_totals_by_key(patches).withColumnRenamed("parcel_id", "parcel_ref")
    later = periods.filter("op = 'upsert'").join(totals, "parcel_ref", "left").select(
        F.col("parcel_ref").alias("parcel_id"), *[F.lit(None).cast("double").alias(c) for c in ("lat", "lon")], "municipality", "parish", F.col("holder_tax_no").alias("holding_id"),
        F.coalesce("_key_eligible", F.lit(0).cast(EXACT)).cast(EXACT).alias("_eligible_dec"),
        exact(nan_to_null("area_ha")).alias("_total_dec"),
        F.coalesce("_key_n", F.lit(0)).cast("bigint").alias("n_subparcels"), "valid_from", "valid_to",
    )
    return opening.select(*figures).unionByName(later.select(*figures))


def territory_history(rollup: DataFrame, patches: DataFrame, changes: DataFrame) -> DataFrame:
    """The territorial roll-up at the end of every month of the feed.

    ``rollup`` is the exact parcel roll-up before all changes, ``patches`` the flagged patches.
    Parcels are added in the month in which a version begins and taken off in the month in
    which it ends; running sums over the months give the figures.  A holding is counted while
    the running number of its parcels in an area is above 0.  So the work grows with the
    versions and not with parcels times months.
    """
    months = changes.agg(_month(F.min("changed_at")).alias("first"), _month(F.max("changed_at")).alias("last"))
    first, last = months.select("first").scalar(), months.select("last").scalar()
    held = _rollup_periods(rollup, patches, change_periods(changes)).withColumns({
        "_from": F.coalesce(_month(F.col("valid_from")), first), "_to": _month(F.col("valid_to"))
    }).filter("_from is not null and (_to is null or _from < _to)")

    counted = {
        "_e": F.col("_eligible_dec"), "_t": F.coalesce("_total_dec", F.lit(0).cast(EXACT)),
        "n_parcels": F.lit(1).cast("bigint"), "n_subparcels": F.col("n_subparcels"),
    }
    def step(month, sign):
        return F.struct(month.alias("month"), *[(value * sign).cast(EXACT if c in ("_e", "_t") else "bigint").alias(c)
                                                for c, value in counted.items()])

    steps = F.array_compact(F.array(step(F.col("_from"), 1), F.when(F.col("_to").isNotNull(), step(F.col("_to"), -1))))
    area = ["level", "municipality", "parish"]

    def level(name, municipality, parish, there):
        return F.when(there, F.struct(F.lit(name).alias("level"), municipality.alias("municipality"), parish.alias("parish")))

    m, p, none = F.col("municipality"), F.col("parish"), F.lit(None).cast("string")
    levels = F.array_compact(F.array(
        level("parish", m, p, m.isNotNull() & p.isNotNull()), level("municipality", m, none, m.isNotNull()),
        level("zone", none, none, F.lit(True)),
    ))
    sums = [F.sum(c).alias(c) for c in counted]
    by_holding = held.select("municipality", "parish", "holding_id", F.inline(steps)).groupBy(
        "municipality", "parish", "holding_id", "month").agg(*sums).select(
        F.inline(levels), "holding_id", "month", *counted).groupBy(*area, "holding_id", "month").agg(*sums)
    running = F.sum("n_parcels").over(Window.partitionBy(*area, "holding_id").orderBy("month"))
    appears = (running > 0).cast("bigint") - (running - F.col("n_parcels") > 0).cast("bigint")
    by_area = by_holding.withColumn(
        "n_holdings", F.when(F.col("holding_id").isNotNull(), appears).otherwise(0)
    ).groupBy(*area, "month").agg(*sums, F.sum("n_holdings").alias("n_holdings"))

    in_order = Window.partitionBy(*area).orderBy("month")
    figures = by_area.select(
        *area, "month", F.coalesce(F.lead("month").over(in_order) - 1, last).alias("_until"),
        *[F.sum(c).over(in_order).alias(c) for c in [*counted, "n_holdings"]],
    ).filter("n_parcels > 0")
    return figures.withColumn("month", F.explode(F.sequence("month", "_until"))).select(
        F.make_date(F.floor(F.col("month") / 12).cast("int"), F.col("month") % 12 + 1, F.lit(1)).alias("month"), *area,
        F.col("_e").cast("double").alias("eligible_ha"), F.col("_t").cast("double").alias("total_ha"),
        "n_parcels", "n_subparcels", "n_holdings",
    )


def _day(instant: Column) -> Column:
    """Days since 1970 of an instant in UTC, whatever the session's time zone."""
    return F.floor(F.unix_seconds(instant) / 86_400).cast("int")


def _blocks(start: Column, stop: Column, levels: int) -> Column:
    """The days from ``start`` up to ``stop`` as few blocks: block ``n`` of level ``k`` has days ``n * 2**k`` on.

    Each day lies in exactly one of them, and no level gives more than two.
    """
    def of(k):
        low = F.call_function("shiftright", start + F.call_function("shiftleft", F.lit(1), k) - 1, k)
        high = F.call_function("shiftright", stop, k)
        return F.array(
            F.when((low < high) & (low % 2 == 1), F.struct(k.alias("level"), low.alias("block"))),
            F.when((low < high) & (high % 2 == 1), F.struct(k.alias("level"), (high - 1).alias("block"))),
        )

    return F.array_compact(F.flatten(F.transform(F.sequence(F.lit(0), F.lit(levels)), of)))


def holding_seat_history(rollup: DataFrame, parcels: DataFrame, patches: DataFrame, changes: DataFrame) -> DataFrame:
    """Each holding's seat with the days on which it holds, as of the end of every day with changes.

    ``rollup`` is the exact parcel roll-up before all changes, ``parcels`` the conformed parcels
    and ``patches`` the flagged patches.  A holding is looked at only on days when one of its
    parcels changes.  Areas and the best parcel are gathered for blocks of days, and a day's
    state is put together from the blocks that it lies in; so a holding with very many parcels
    costs a few rows for each version and not one for each parcel and day.

    ``valid_from`` is null for seats from before the feed, ``valid_to`` for those that last.
    Days on which a holding has no parcel in a parish have no row.
    """
    first, last = changes.agg(_day(F.min("changed_at")), _day(F.max("changed_at"))).first()
    # Days are numbered from 1 at the feed's first change; 0 is the state before it.  2 ** levels is after the last.
    first, levels = (0, 0) if first is None else (first, (last - first + 1).bit_length())
    points = parcels.filter("parcel_id is not null").groupBy("parcel_id").agg(
        F.min_by(F.struct("lat", "lon"), F.col("object_id")).alias("_own"))
    is_later = F.col("valid_from").isNotNull()
    held = _rollup_periods(rollup, patches, change_periods(changes)).filter(
        "holding_id is not null and parish is not null"
    ).join(points, "parcel_id", "left").select(
        "holding_id", "parish", "parcel_id", "_eligible_dec", "_total_dec",
        *[F.when(is_later, F.col(f"_own.{c}")).otherwise(F.col(c)).alias(c) for c in ("lat", "lon")],
        F.when(is_later, _day(F.col("valid_from")) - (first - 1)).otherwise(0).alias("_from"),
        F.coalesce(_day(F.col("valid_to")) - (first - 1), F.lit(1 << levels)).alias("_to"),
    ).filter("_from < _to")

    order = candidate_order()
    best = {"parcel": F.min(order)} | {
        c: F.min(F.when(F.col(c).isNotNull(), F.struct(order.alias("order"), F.col(c).alias("value")))) for c in ("lat", "lon")}
    by_block = held.select("*", F.inline(_blocks(F.col("_from"), F.col("_to"), levels))).groupBy(
        "holding_id", "level", "block", "parish"
    ).agg(
        F.sum("_eligible_dec").alias("_e"), F.sum(F.coalesce("_total_dec", F.lit(0).cast(EXACT))).alias("_t"),
        *[value.alias(c) for c, value in best.items()],
    )
    days = held.select("holding_id", F.explode(F.array("_from", "_to")).alias("day")).filter(
        F.col("day") < 1 << levels).distinct()
    around = F.transform(F.sequence(F.lit(0), F.lit(levels)), lambda k: F.struct(
        k.alias("level"), F.call_function("shiftright", F.col("day"), k).alias("block")))
    by_parish = days.select("holding_id", "day", F.inline(around)).join(
        by_block, ["holding_id", "level", "block"], "left"
    ).groupBy("holding_id", "day", "parish").agg(
        F.sum("_e").alias("_e"), F.sum("_t").alias("_t"), *[F.min(c).alias(c) for c in best])
    seat = F.struct(
        F.col("parish").alias("seat_parish"), F.col("parcel.d").alias("seat_parcel_id"),
        F.col("lat.value").alias("lat"), F.col("lon.value").alias("lon"),
    )
    first_parish = F.when(F.col("parish").isNotNull(), F.struct(-F.col("_e"), -F.col("_t"), "parish"))
    states = by_parish.groupBy("holding_id", "day").agg(F.min_by(seat, first_parish).alias("seat"))

    in_order = Window.partitionBy("holding_id").orderBy("day")  # at most one row for each day
    runs = states.select("*", F.lag("seat").over(in_order).alias("_last")).filter(
        ~F.col("seat").eqNullSafe(F.col("_last"))
    ).withColumn("_until", F.lead("day").over(in_order)).filter("seat is not null")

    def date(day):
        return F.when(F.col(day) > 0, F.date_from_unix_date(F.col(day) + (first - 1)))

    return runs.select("holding_id", date("day").alias("valid_from"), date("_until").alias("valid_to"), "seat.*")
