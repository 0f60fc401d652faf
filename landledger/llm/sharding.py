"""Sharding documents into shards of near-equal bytes by sampled splitters.

Documents are ordered by a hash of their text and then by id, so equal texts are
neighbours.  A size-weighted sample of keys gives quantile boundaries; ranges that
turn out overfull are divided again by a denser sample of their own.  Running byte
counts inside the ranges then place every document.  Built-in expressions only.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

SAMPLES_PER_RANGE = 32
#: A group of equal texts stays in one shard up to this part of a shard's bytes.
GROUP_SHARE = 0.02


def _table(splitters: Sequence[tuple]) -> Column:
    return F.array(*[
        F.struct(F.lit(h).alias("h"), F.lit(i).alias("doc_id")) for h, i in splitters
    ])


def _range_of(splitters: Sequence[tuple]) -> Column:
    """How many splitters are at or below the row's key, by binary search."""
    if not splitters:
        return F.lit(0)
    table, key = _table(splitters), F.struct("h", "doc_id")
    steps = [1 << k for k in reversed(range(len(splitters).bit_length()))]
    return F.aggregate(
        F.array(*map(F.lit, steps)), F.lit(0),
        lambda at, step: F.when(
            (at + step <= len(splitters)) & (F.get(table, at + step - 1) <= key), at + step
        ).otherwise(at),
    )


def _order(splitter: tuple) -> tuple:
    h, i = splitter
    return h, i is not None, i if i is not None else 0


def _quantiles(sample: list[tuple], pieces: int) -> list[tuple]:
    """``pieces - 1`` boundaries that cut the sorted sample evenly."""
    sample = sorted(sample, key=_order)
    return [sample[len(sample) * k // pieces] for k in range(1, pieces)] if sample else []


def draw_splitters(keys: DataFrame, ranges: int, seed: int) -> tuple[list[tuple], dict[int, tuple]]:
    """Splitters for about ``ranges`` even ranges, and ``{range: (rows, bytes, largest)}``.

    ``keys`` has ``doc_id, h, size``.  What reaches the driver is a sample of about
    ``SAMPLES_PER_RANGE`` keys a range and one total per range.
    """
    total = keys.agg(F.sum("size")).first()[0] or 0
    if not total:
        return [], {}
    even = total / ranges

    def drawn(rows: DataFrame, salt: int) -> DataFrame:
        uniform = F.xxhash64("h", "doc_id", F.lit(seed + salt)) / F.lit(2.0**64) + 0.5
        return rows.filter(uniform < F.col("size") * (SAMPLES_PER_RANGE / even))

    # Boundaries fall between texts at first; only an overfull range is cut inside a text's group.
    sample = [(r["h"], None) for r in drawn(keys, 0).select("h").collect()]
    splitters = sorted(set(_quantiles(sample, ranges)), key=_order)
    salt = 0
    while True:
        ranged = keys.withColumn("range", _range_of(splitters))
        totals = {
            r["range"]: (r["n"], r["bytes"], r["largest"]) for r in ranged.groupBy("range").agg(
                F.count("*").alias("n"), F.sum("size").alias("bytes"), F.max("size").alias("largest")
            ).collect()
        }
        overfull = [k for k, (_, size, largest) in totals.items() if size - largest > 2 * even]
        salt += 1
        samples: dict[int, list[tuple]] = {}
        if overfull:
            for r in drawn(ranged.filter(F.col("range").isin(overfull)), salt).collect():
                samples.setdefault(r["range"], []).append((r["h"], r["doc_id"]))
        more = {
            s for k, found in samples.items()
            for s in _quantiles(found, math.ceil(totals[k][1] / even))
        } - set(splitters)
        if not more:
            return splitters, totals
        splitters = sorted({*splitters, *more}, key=_order)


def shard_by_bytes(docs: DataFrame, shards: int = 24, ranges: int | None = None, seed: int = 5) -> DataFrame:
    """Place documents in ``shards`` shards of near-equal bytes.

    ``docs`` has ``doc_id, text``.  Returns ``doc_id, size, text_crc32, shard, slot``:
    ``size`` is the text's UTF-8 bytes plus 8 (a null text has none), ``slot`` counts
    from 0 without gaps inside the shard.  Shards differ by one document and a small
    group of equal texts at most; larger groups are split.  ``ranges`` sets how finely
    the rows are dealt out for counting (16 a shard by default).  Repeated rows lie
    side by side.
    """
    checkpoint_dir(docs.sparkSession)
    text = F.coalesce("text", F.lit(""))
    keys = docs.select(
        "doc_id", F.xxhash64(text).alias("h"),
        (F.octet_length(text) + 8).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
    ).checkpoint()
    splitters, totals = draw_splitters(keys, ranges or 16 * shards, seed)
    rows_before, bytes_before, rows, size = [], [], 0, 0
    for k in range(len(splitters) + 1):
        rows_before.append(rows)
        bytes_before.append(size)
        n, more, _ = totals.get(k, (0, 0, 0))
        rows, size = rows + n, size + more

    inside = Window.partitionBy("range").orderBy("h", "doc_id")
    group = Window.partitionBy("range", "h")
    longs = lambda values: F.array(*[F.lit(v).cast("long") for v in values])
    placed = (
        keys.withColumn("range", _range_of(splitters))
        .withColumn("row", F.get(longs(rows_before), F.col("range")) + F.row_number().over(inside) - 1)
        .withColumn("start", F.get(longs(bytes_before), F.col("range")) - F.col("size")
                    + F.sum("size").over(inside.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumn("group_start", F.min("start").over(group))
        .withColumn("group_bytes", F.sum("size").over(group))
    )
    per_shard = max(size, 1) / shards
    at = F.when(
        F.col("group_bytes") <= GROUP_SHARE * per_shard, F.col("group_start") + F.col("group_bytes") / 2
    ).otherwise(F.col("start") + F.col("size") / 2)
    placed = placed.withColumn("shard", F.least(F.floor(at / per_shard), F.lit(shards - 1)).cast("int"))
    firsts = placed.groupBy("shard").agg(F.min("row").alias("first"))
    return placed.join(F.broadcast(firsts), "shard").select(  # one row per shard
        "doc_id", "size", "text_crc32", "shard", (F.col("row") - F.col("first")).alias("slot")
    )
