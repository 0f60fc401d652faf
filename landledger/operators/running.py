"""Running aggregates within groups of any size.

A window puts each group in one task.  That holds for most groups, but not for a holding or a
parcel key with a large share of all rows.  Such a group is cut into ranges of its order; each
range has a window of its own, and what the earlier ranges add up to is joined to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

#: Groups of more rows are cut into ranges.
LARGE_GROUP = 1_000_000


def _earlier(keys: Sequence[str], order: Sequence[Column]):
    return Window.partitionBy(*keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)


def before_each(
    rows: DataFrame, group: str, order: Sequence[Column], name: str, value: Column,
    combine: Callable[[Column], Column], merge: Callable[[Column, Column], Column], large: int = LARGE_GROUP,
) -> DataFrame:
    """``rows`` with ``name``: the aggregate of ``value`` over the rows before each one in its group.

    ``combine`` aggregates values, and also the aggregates of several ranges; ``merge`` does the
    same for two of them, of which either may be null.  A group's first row is merged from nulls.
    Rows with a null ``group`` are a group.  Rows are written to the checkpoint folder first.
    """
    checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    # Fewer than one group for each ``large`` rows, so the table is small at any size of the input.
    groups = rows.groupBy(F.col(group).alias("_group")).agg(F.count("*").alias("_n")).filter(F.col("_n") > large)
    is_large = F.col(group).eqNullSafe(F.col("_group"))
    nothing = F.lit(None)

    whole = rows.join(F.broadcast(groups), is_large, "left_anti").withColumn(
        name, merge(combine(value).over(_earlier([group], order)), nothing)
    )
    # Both reads must see the same ranges, and their bounds are sampled anew in each run.
    ranged = rows.join(F.broadcast(groups), is_large, "left_semi").repartitionByRange(group, *order).withColumn(
        "_range", F.spark_partition_id()
    ).checkpoint()
    ranges = ranged.groupBy(F.col(group).alias("_group"), F.col("_range").alias("_number")).agg(
        combine(value).alias("_sum")
    ).select("_group", "_number", combine(F.col("_sum")).over(_earlier(["_group"], [F.col("_number")])).alias("_before"))
    cut = ranged.withColumn("_inside", combine(value).over(_earlier([group, "_range"], order))).join(
        F.broadcast(ranges), is_large & (F.col("_range") == F.col("_number"))
    ).withColumn(name, merge(F.col("_inside"), F.col("_before")))
    return whole.unionByName(cut.select(*whole.columns))


def ranked(rows: DataFrame, group: str, order: Sequence[Column], large: int = LARGE_GROUP) -> DataFrame:
    """``rows`` with ``rank``, their number from 1 within the group."""
    def add(a: Column, b: Column) -> Column:
        return F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0))

    found = before_each(rows, group, order, "rank", F.lit(1), F.sum, add, large)
    return found.withColumn("rank", (F.col("rank") + 1).cast("int"))
