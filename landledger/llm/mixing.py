"""Mixing sources to target weights by dependent rounding.

Every source gets a target number of words.  A document of a source whose target
is 1.4 times its size should be taken 1.4 times; pivotal rounding settles these
fractions so that each source meets its target to within one small document.  Open
fractions are paired and words move from one to the other, in a random direction
that keeps both expectations, until one of the two is a whole number.

A large document would outlast every small partner and be rounded alone.  So the large
documents of a source, a thousand at most, are settled first, each against all smaller ones
together, which stay open and share what moves.  Then blocks of small documents are settled
in parallel and leave at most one open document each; these meet in the next level of the
reduction tree.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

#: A document is large from one part in so many of its source's words on.
LARGE_SHARE = 1_000
BLOCK_ROWS = 1_000
FAN_IN = 1_000
WORD = r"[^\x20\x09-\x0D]+"


def word_count(text: Column) -> Column:
    """Number of runs of anything but ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def numbered(df: DataFrame, *order: Column) -> DataFrame:
    """Add ``position``, gapless from 0 in the given order, without one task seeing all rows."""
    checkpoint_dir(df.sparkSession)
    sorted_parts = df.repartitionByRange(*order).sortWithinPartitions(*order).select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row"),
    ).checkpoint()
    # One row per partition, so this window is bounded by the partition count.
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sorted_parts.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("_start")
    )
    return sorted_parts.join(starts, "_part").withColumn(
        "position", F.col("_start") + F.col("_row")
    ).drop("_part", "_row", "_start")


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: float) -> DataFrame:
    """Target words per source: ``source, source_size, rows, target``.

    ``sizes`` has ``source`` and ``size``.  Sources in code-point order, null last,
    take ``weights`` in turn and share the total size by them.  A target stops at
    ``max_repeats`` times its source's size and the excess is shared again.
    """
    sources = numbered(
        sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows")),
        F.col("source").asc_nulls_last(),
    )
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    sources = sources.withColumn(
        "weight", F.get(cycle, (F.col("position") % len(weights)).cast("int"))
    ).checkpoint()
    most = F.col("source_size") * float(max_repeats)
    level, full = 0.0, -1
    while True:  # every pass fills at least one more source, or is the last
        at_most = most <= level * F.col("weight")
        row = sources.agg(
            F.sum("source_size").alias("total"),
            F.sum(F.when(at_most, most).otherwise(0.0)).alias("used"),
            F.sum(F.when(at_most, 0.0).otherwise(F.col("weight"))).alias("open"),
            F.count(F.when(at_most, 1)).alias("full"),
        ).first()
        if row["full"] == full or not row["open"]:
            break
        full, level = row["full"], (row["total"] - row["used"]) / row["open"]
    return sources.select(
        "source", "source_size", "rows", F.least(most, level * F.col("weight")).alias("target")
    )


def settle(size: np.ndarray, part: np.ndarray, draw: np.ndarray, last: bool) -> np.ndarray:
    """Round the fractions ``part`` to 0 or 1, keeping the sum of ``size * part``.

    ``draw`` holds a uniform number for each row.  One fraction may stay open; with
    ``last`` it goes to the nearer whole number.
    """
    part = part.astype(float).tolist()
    size, draw = size.tolist(), draw.tolist()
    held = -1
    for i, p in enumerate(part):
        if not 0.0 < p < 1.0:
            continue
        if held < 0:
            held = i
            continue
        a, b, q = size[held], size[i], part[held]
        up, down = min((1 - q) * a, p * b), min(q * a, (1 - p) * b)
        if draw[i] * (up + down) < down:  # the held row gains what row i loses
            whole_held, whole_i = up == (1 - q) * a, up == p * b
            part[held] = 1.0 if whole_held else q + up / a
            part[i] = 0.0 if whole_i else p - up / b
        else:
            whole_held, whole_i = down == q * a, down == (1 - p) * b
            part[held] = 0.0 if whole_held else q - down / a
            part[i] = 1.0 if whole_i else p + down / b
        if 0.0 < part[i] < 1.0:
            held = i
        elif not 0.0 < part[held] < 1.0:
            held = -1
    if last and held >= 0:
        part[held] = float(part[held] >= 0.5)
    return np.array(part)


def settle_large(size: np.ndarray, part: float, others: int, draw: np.ndarray) -> tuple[np.ndarray, float]:
    """Round the fraction ``part`` of documents in descending ``size`` to 0 or 1.

    Each is paired with all that follow and ``others`` words of further documents, which have
    one fraction in common; its new value is returned as well.  Both expectations are kept
    where those that follow can make up for either outcome.  Where they can for one alone, this
    is taken, so that the target is met; where for none, the nearer whole number is.
    """
    chosen, rest = np.zeros(len(size)), float(size.sum() + others)
    for i, (a, u) in enumerate(zip(size.astype(float), draw)):
        rest -= a
        up, down = min((1 - part) * a, part * rest), min(part * a, (1 - part) * rest)
        can_take, can_leave = up == (1 - part) * a, down == part * a
        if can_take if can_take != can_leave else u * (up + down) < down:
            chosen[i], moved = part + up / a, -up
        else:
            chosen[i], moved = part - down / a, down
        part = min(1.0, max(0.0, part + moved / rest)) if rest > 0 else part
    return np.floor(chosen + 0.5), part


def _large_rounder(rows: pd.DataFrame) -> pd.DataFrame:
    rows = rows.sort_values(["size", "draw"], ascending=False)
    size = rows["size"].to_numpy()
    rows["part"], rows["left"] = settle_large(
        size, rows["part"].iloc[0], int(rows["source_size"].iloc[0] - size.sum()), rows["draw"].to_numpy() / 2.0**64 + 0.5)
    return rows


def _block_rounder(last: bool) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["size", "draw"], ascending=False)
        rows["part"] = settle(
            rows["size"].to_numpy(), rows["part"].to_numpy(),
            rows["draw"].to_numpy() / 2.0**64 + 0.5, last,
        )
        rows["block"] //= FAN_IN
        return rows

    return run


def mix(
    docs: DataFrame,
    weights: Sequence[float] = (5, 2, 1),
    max_repeats: int = 3,
    seed: int = 17,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """How many words of each document the mix takes.

    ``docs`` has ``doc_id``, ``source`` and ``size`` (words; null counts as 0).
    Returns ``doc_id, size, source_size, target, taken, copies``: ``copies`` is the
    floor or the ceiling of target / source size, and ``taken`` is copies * size.
    Decisions depend only on ids, sizes and ``seed``, so reruns agree.  A null
    source is a source; empty documents are taken 0 times; repeated rows are
    rounded each on their own.
    """
    checkpoint_dir(docs.sparkSession)
    docs = docs.select("doc_id", "source", F.coalesce("size", F.lit(0)).cast("long").alias("size"))
    targets = source_targets(docs, weights, max_repeats).checkpoint()
    rate = F.when(F.col("size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    blocks = F.ceil(F.col("rows") / F.lit(block_rows))
    open_rows = (
        docs.alias("d")
        .join(targets.alias("t"), F.col("d.source").eqNullSafe(F.col("t.source")))
        .select(
            "doc_id", "d.source", "size", "source_size", "target",
            F.floor(rate).alias("whole"), (rate - F.floor(rate)).alias("part"),
            F.pmod(F.xxhash64("doc_id", "size", F.lit(seed)), blocks).alias("block"),
        )
    )
    # All documents of a source have the same fraction until its large ones are settled.
    is_large = (F.col("size") * LARGE_SHARE > F.col("source_size")) & (F.col("part") > 0)
    large = open_rows.filter(is_large).withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed - 1))).withColumn(
        "left", F.lit(0.0))
    large = large.groupBy("source").applyInPandas(_large_rounder, large.schema).checkpoint()
    shared = large.groupBy(F.col("source").alias("_source")).agg(F.max("left").alias("left"))
    small = open_rows.filter(~is_large).join(shared, F.col("source").eqNullSafe(F.col("_source")), "left")
    part = F.when(F.col("size") > 0, F.coalesce("left", "part")).otherwise(0.0)
    open_rows = small.withColumn("part", part).drop("_source", "left")

    levels = 1
    most_blocks = targets.agg(F.max(F.ceil(F.col("rows") / F.lit(block_rows)))).first()[0] or 1
    while most_blocks > 1:
        most_blocks, levels = -(-most_blocks // FAN_IN), levels + 1

    settled = [large.drop("left")]
    for level in range(levels):
        last = level == levels - 1
        open_rows = open_rows.withColumn("draw", F.xxhash64("doc_id", "size", F.lit(seed + level)))
        dealt = open_rows.groupBy("source", "block").applyInPandas(
            _block_rounder(last), open_rows.schema
        ).checkpoint()
        is_open = (F.col("part") > 0) & (F.col("part") < 1)
        settled.append(dealt.filter(~is_open))
        open_rows = dealt.filter(is_open)
    result = settled[0]
    for more in settled[1:]:
        result = result.unionByName(more)
    copies = (F.col("whole") + F.col("part")).cast("int")
    return result.select(
        "doc_id", "size", "source_size", "target",
        (copies * F.col("size")).alias("taken"), copies.alias("copies"),
    )

