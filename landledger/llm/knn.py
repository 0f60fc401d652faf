"""Exact top-k search by inner product as a Voronoi join.

Queries and vectors are assigned to their nearest pivot.  For each cell its size and
radius give bounds on the inner product with a query: query . pivot plus or minus
|query| * radius.  The lower bounds of cells that together hold k vectors set a score
that the k-th best reaches for certain; only cells whose upper bound comes up to it
are copied to the query's group, where blocks of rows are multiplied as matrices.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

PIVOTS = 8
BLOCK_ROWS = 4_000


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Rows as floats, shorter ones filled up with zeros."""
    width = max(map(len, vectors), default=0)
    return np.array([np.pad(v, (0, width - len(v))) for v in vectors], dtype=float).reshape(len(vectors), width)


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact integer inner products of the rows of ``a`` and ``b``."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width], b[:, :width]
    bound = np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * max(width, 1)
    if bound < 2.0**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.astype(np.int64).T


def nearest(vectors: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest pivot, and the distance to it."""
    squares = (vectors**2).sum(1)[:, None] - 2 * vectors @ pivots.T + (pivots**2).sum(1)
    cell = squares.argmin(1)
    return cell, np.sqrt(((vectors - pivots[cell]) ** 2).sum(1))


def needed_cells(
    queries: np.ndarray, pivots: np.ndarray, count: np.ndarray, radius: np.ndarray, k: int
) -> np.ndarray:
    """For each query and cell, whether the cell may hold one of its k best.

    One row more than k is asked for, as a query may itself be among the vectors.
    """
    middle = queries @ pivots.T
    reach = np.linalg.norm(queries, axis=1)[:, None] * radius * (1 + 1e-9) + 1e-6
    low, high = middle - reach, middle + reach
    order = np.argsort(-low, axis=1)
    enough = np.cumsum(count[order], axis=1) > k
    at = np.where(enough.any(1), enough.argmax(1), len(count) - 1)
    floor = np.take_along_axis(low, order, 1)[np.arange(len(queries)), at]
    floor[~enough.any(1)] = -np.inf
    return (high >= floor[:, None]) & (count > 0)


def top_k(vectors: DataFrame, is_query, k: int = 5, pivots: int = PIVOTS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """The ``k`` rows of highest inner product for each query row, ties to the smaller id.

    ``vectors`` has ``vec_id`` and ``vector``, an array of whole numbers as doubles;
    ``is_query`` is a condition on its rows.  Returns ``query_id, rank, vec_id, score``;
    a query is never its own result.  Rows with a null id or vector, or with a null or
    non-finite component, take no part; missing trailing components count as 0.  Of rows
    that repeat an id, the one with the smallest vector counts.
    """
    checkpoint_dir(vectors.sparkSession)
    bad = lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))
    rows = vectors.select("vec_id", "vector", F.coalesce(is_query, F.lit(False)).alias("is_query")).filter(
        "vec_id is not null and vector is not null"
    ).filter(~F.exists("vector", bad)).groupBy("vec_id").agg(
        F.min("vector").alias("vector"), F.max("is_query").alias("is_query")
    )
    kind = rows.schema["vec_id"].dataType.simpleString()
    chosen = rows.orderBy(F.xxhash64("vec_id"), "vec_id").select("vector").limit(pivots).toPandas()
    centres = _matrix(chosen["vector"])

    def assign(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                own = _matrix(frame["vector"])
                width = max(own.shape[1], centres.shape[1])
                pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                frame["cell"], frame["distance"] = nearest(pad(own), pad(centres))
                yield frame

    schema = f"vec_id {kind}, vector array<double>, is_query boolean, cell int, distance double"
    rows = rows.mapInPandas(assign, schema).checkpoint() if len(centres) else rows.withColumns(
        {"cell": F.lit(0), "distance": F.lit(0.0)}
    )
    asked_blocks = max(1, -(-rows.filter("is_query").count() // block_rows))
    summary = rows.groupBy("cell").agg(F.count("*").alias("n"), F.max("distance").alias("r")).toPandas()
    count, radius = np.zeros(len(centres)), np.zeros(len(centres))
    count[summary["cell"]], radius[summary["cell"]] = summary["n"], summary["r"]

    def reach(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if len(frame):
                own = _matrix(frame["vector"])
                width = max(own.shape[1], centres.shape[1])
                pad = lambda m: np.pad(m, ((0, 0), (0, width - m.shape[1])))
                needed = needed_cells(pad(own), pad(centres), count, radius, k)
                groups, cells = [], []
                for group in frame["group"].unique():
                    hit = np.flatnonzero(needed[(frame["group"] == group).to_numpy()].any(0))
                    groups += [group] * len(hit)
                    cells += hit.tolist()
                yield pd.DataFrame({"group": groups, "cell": cells})

    # A group is the queries of one cell, or a block of them where they are many.
    queries = rows.filter("is_query").withColumn(
        "group", F.col("cell") * F.lit(asked_blocks).cast("long") + F.pmod(F.xxhash64("vec_id"), F.lit(asked_blocks))
    )
    pairs = queries.mapInPandas(reach, "group long, cell int").distinct()
    blocks = F.pmod(F.xxhash64("vec_id"), F.lit(max(1, -(-int(count.sum()) // block_rows))))
    data = rows.join(pairs, "cell").select("group", blocks.alias("block"), "vec_id", "vector")
    spread = data.select(F.col("group").alias("g"), F.col("block").alias("b")).distinct()
    asked = queries.select(
        F.col("group").alias("g"), F.col("vec_id").alias("query_id"), F.col("vector").alias("query")
    ).join(spread, "g")

    def solve(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(left) and len(right):
            right = right.sort_values("vec_id")
            ids, table = right["vec_id"].to_numpy(), _matrix(right["vector"])
            for at in range(0, len(left), 500):
                part = left.iloc[at : at + 500]
                scores = _products(_matrix(part["query"]), table)
                own = part["query_id"].to_numpy()[:, None] == ids
                order = np.where(own, np.iinfo(np.int64).max, -scores)
                best = np.argsort(order, axis=1, kind="stable")[:, : k + 1]
                found.append(pd.DataFrame({
                    "query_id": np.repeat(part["query_id"].to_numpy(), best.shape[1]),
                    "vec_id": ids[best].ravel(), "score": np.take_along_axis(scores, best, 1).ravel(),
                }))
        return pd.concat(found) if found else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    partial = asked.groupBy("g", "b").cogroup(data.groupBy("group", "block")).applyInPandas(
        solve, f"query_id {kind}, vec_id {kind}, score long"
    ).filter("query_id != vec_id")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return partial.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score"
    )
