"""Joins to one row per key that stay even where a few keys hold most of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A key is hot from one in so many rows on, so that fewer keys than this are ever broadcast.
HOT_SHARE = 1_000


def attach(rows: DataFrame, table: DataFrame, key: str, uses: str) -> DataFrame:
    """``rows`` with the other columns of ``table`` beside them, null where it lacks the key.

    ``table`` has one row for each ``key``, a null one included, and says in ``uses`` how many
    of ``rows`` hold it.  Rows of hot keys stay where they are and get their few table rows
    by broadcast; all others are shuffled.  Both inputs are read twice.
    """
    table = table.withColumnRenamed(key, "_key")
    total = table.agg(F.sum(uses)).first()[0] or 0
    is_hot = F.col(uses) * HOT_SHARE > F.lit(total)
    hot, rest = F.broadcast(table.filter(is_hot)).drop(uses), table.filter(~is_hot).drop(uses)
    match = F.col(key).eqNullSafe(F.col("_key"))
    return rows.join(hot, match).unionByName(
        rows.join(hot.select("_key"), match, "left_anti").join(rest, match, "left")
    ).drop("_key")
