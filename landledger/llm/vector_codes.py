"""Product quantisation of vectors, trained by k-means with norm-of-sum bounds.

Vectors are cut into parts, and each part position has a codebook.  A round assigns every
part to the nearest entry of its codebook and then moves the entries to the means of their
parts.  For each part the state keeps how far the second nearest entry was when all entries
were last measured, and a stamp of that round.  All codebooks so far are retained, so the
net way of each entry since the stamp is known; it is never longer than the sum of its
moves, and the bound less the longest such way still holds.  Only parts whose own entry is
not surely nearer than that are measured against all entries again.  (Newling and Fleuret,
"Fast k-means with accurate bounds", ICML 2016.)

Components are integers and all comparisons that decide a code are exact.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

#: Scaled components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
Batches = Iterator[pa.RecordBatch]


def _lists(values: np.ndarray, kind: pa.DataType) -> pa.Array:
    """A column of lists from the rows of a matrix."""
    offsets = np.arange(len(values) + 1, dtype=np.int32) * values.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.ravel(), kind))


def _assign(history: np.ndarray) -> Callable[[Batches], Batches]:
    """Assign parts to the last codebook of ``history`` (round, part, entry, component).

    Rows come out with their new state, and behind them the task's sums for each slot: the
    components and the number of the parts that each entry got.
    """
    books, now = history[-1], len(history) - 1
    parts, entries, width = books.shape
    ways = np.sqrt(((history - books) ** 2).sum(-1))
    longest = np.zeros_like(ways)  # of all entries but one
    for entry in range(entries if entries > 1 else 0):
        longest[:, :, entry] = np.delete(ways, entry, axis=2).max(2)
    position = np.arange(parts)

    def run(batches: Batches) -> Batches:
        sums = np.zeros((parts, entries, width + 1), np.int64)
        out = None
        for batch in batches:
            matrix = lambda name: batch.column(name).flatten().to_numpy().reshape(batch.num_rows, parts, -1)
            x = matrix("vector").astype(np.int64)
            code, seen, others = (matrix(name)[:, :, 0].copy() for name in ("code", "seen", "others"))
            near = ((x - books[position, code]) ** 2).sum(-1)
            bound = others - longest[seen, position, code]
            unsure = np.sqrt(near) * (1 + 1e-9) + 1e-6 >= bound
            for part in position:
                rows = np.flatnonzero(unsure[:, part])
                if len(rows):
                    apart = ((x[rows, part, None] - books[part]) ** 2).sum(-1)
                    code[rows, part] = apart.argmin(1)
                    apart.sort(axis=1)
                    near[rows, part] = apart[:, 0]
                    second = np.sqrt(apart[:, 1]) if entries > 1 else np.full(len(rows), np.inf)
                    others[rows, part] = np.nextafter(second.astype(np.float32), np.float32(0))
                    seen[rows, part] = now
                chosen = (code[:, part] == np.arange(entries)[:, None]).astype(float)
                # Sums of a batch are below 2**53, where doubles are exact.
                sums[part, :, :width] += (chosen @ x[:, part]).astype(np.int64)
                sums[part, :, width] += chosen.sum(1).astype(np.int64)
            n = batch.num_rows
            out = pa.RecordBatch.from_arrays(
                [
                    batch.column("vec_id"), batch.column("label"), batch.column("vector"),
                    _lists(code, pa.int16()), _lists(seen, pa.int16()), _lists(others, pa.float32()),
                    pa.array(near.sum(1)), pa.nulls(n, pa.int32()), pa.nulls(n, pa.int64()),
                ],
                ["vec_id", "label", "vector", "code", "seen", "others", "error", "slot", "total"],
            )
            yield out
        if out is not None:
            slots = np.flatnonzero(sums)
            blank = [pa.nulls(len(slots), kind) for kind in out.schema.types[:7]]
            yield pa.RecordBatch.from_arrays(
                [*blank, pa.array(slots, pa.int32()), pa.array(sums.ravel()[slots])], schema=out.schema
            )

    return run


def compress(
    vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096
) -> tuple[DataFrame, np.ndarray]:
    """Codes of ``vectors`` (``vec_id, vector, label``) and the codebooks that they refer to.

    The frame has ``vec_id, label, code, error`` for each vector: the entry of each part and
    the summed squared distances to them.  The codebooks have the axes part, entry, component.
    They start as the parts of the ``entries`` smallest ids, or of fewer vectors if there are
    no more; ties go to the lower entry, and an entry without parts stays.

    Each component becomes ``floor(scale * x)``.  Vectors that are null or empty, or hold null
    or non-finite components, are left out, as are those of another length than most.
    Repeated rows count each time and a null id comes last.  Without vectors both results are
    empty.  A length that the parts do not divide and a scaled component of 2**27 or more are
    errors.
    """
    checkpoint_dir(vectors.sparkSession)

    def whole(x):
        scaled = F.floor(x.cast("double") * scale)
        too_large = F.raise_error(F.lit("a vector component is too large for this scale"))
        return F.when(F.abs(x.cast("double") * scale) < LARGEST, scaled.cast("int")).otherwise(too_large)

    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))  # NaN is above infinity
    kept = vectors.select("vec_id", "label", "vector").filter(F.coalesce(sound, F.lit(False)) & (F.size("vector") > 0))
    common = kept.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), "length").first()
    length = common["length"] if common else parts
    if length % parts:
        raise ValueError(f"vectors of {length} components cannot be cut into {parts} equal parts")
    blank = [F.array_repeat(F.lit(0).cast(kind), parts).alias(name) for name, kind in
             (("code", "short"), ("seen", "short"), ("others", "float"))]
    state = kept.filter(F.size("vector") == length).select(
        "vec_id", "label", F.transform("vector", whole).alias("vector"), *blank
    ).checkpoint()
    names = {field.name: field.dataType.simpleString() for field in state.schema}
    schema = ", ".join(f"`{name}` {kind}" for name, kind in names.items()) + ", error long, slot int, total long"

    first = state.orderBy(F.col("vec_id").asc_nulls_last(), "vector").limit(entries).select("vector").collect()
    start = np.array([row["vector"] for row in first], np.int64).reshape(len(first), parts, length // parts)
    history = [start.transpose(1, 0, 2)]
    if not first:
        return state.select("vec_id", "label", "code", F.lit(0).cast("long").alias("error")), history[0]
    for _ in range(rounds):
        state = state.select(*names).mapInArrow(_assign(np.stack(history)), schema).checkpoint()
        sums = np.zeros((parts, len(first), length // parts + 1), np.int64)
        for slot, total in state.filter("slot is not null").groupBy("slot").agg(F.sum("total")).collect():
            sums.flat[slot] = total
        count = sums[:, :, -1:]
        history.append(np.where(count > 0, sums[:, :, :-1] // np.maximum(count, 1), history[-1]))
        state = state.filter("slot is null")
    final = state.select(*names).mapInArrow(_assign(np.stack(history)), schema).filter("slot is null")
    return final.select("vec_id", "label", "code", "error").checkpoint(), history[-1]
