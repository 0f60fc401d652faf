"""Drawing the annual farmer survey from the integrated holdings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.operators.territory import size_band

#: Leading hexadecimal digits of a digest by which a stratum is counted.
DIGITS = 3


def survey_sample(seated: DataFrame, seed: str = "2026", one_in: int = 10) -> DataFrame:
    """One holding in ``one_in`` of each stratum, rounded up, with its weight.

    ``seated`` has integrated holdings with the ``municipality`` of their seat; a stratum is a
    municipality (or none) and a size band.  Those with the lowest digests of seed and holding
    are drawn, so the sample does not depend on the order of rows.  No stratum is sorted:
    holdings are counted by the start of their digest, which tells where the draw ends, and
    only those that share the start at this border are ranked.
    """
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("holding_id").cast("string")).cast("binary"), 256)
    frame = seated.select(
        "holding_id", "source", "municipality", size_band(F.col("eligible_ha")).alias("band"), "lat", "lon",
        digest.alias("_digest"), F.substring(digest, 1, DIGITS).alias("_start"),
    )
    stratum = Window.partitionBy("municipality", "band")
    size = F.sum("n").over(stratum)
    before = F.sum("n").over(stratum.orderBy("_start")) - F.col("n")
    starts = frame.groupBy("municipality", "band", "_start").agg(F.count(F.lit(1)).alias("n")).select(
        "municipality", "band", "_start", "n", size.alias("_size"), before.alias("_before"),
        F.ceil(size / F.lit(one_in)).alias("_drawn"),
    ).filter("_before < _drawn")
    near = starts.select(*[F.col(c).alias(f"{c}_s") if c in ("municipality", "band", "_start") else c for c in starts.columns])
    met = frame.join(near, (
        F.col("municipality").eqNullSafe(F.col("municipality_s"))
        & (F.col("band") == F.col("band_s")) & (F.col("_start") == F.col("_start_s"))
    ))
    whole = F.col("_before") + F.col("n") <= F.col("_drawn")
    place = F.row_number().over(Window.partitionBy("municipality", "band", "_start").orderBy("_digest"))
    drawn = met.filter(whole).unionByName(
        met.filter(~whole).withColumn("_place", place).filter(F.col("_before") + F.col("_place") <= F.col("_drawn")).drop("_place"))
    return drawn.select(
        "holding_id", "source", "municipality", "band", (F.col("_size") / F.col("_drawn")).alias("weight"), "lat", "lon")
