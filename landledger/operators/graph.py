"""Connected components of a large graph with DataFrame joins.

Implements the alternating large-star / small-star algorithm of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014).  Each round
is one aggregation (minimum neighbour per node) and one join; the number of
rounds grows with the logarithm of the component size, not with chain length.
The edge set is checkpointed every round to keep the lineage short.  Both stars keep
their edges in order, the larger end first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from landledger.session import checkpoint_dir

#: Edges for each task of a round, once there are more than the cluster's cores share.
TASK_EDGES = 1 << 18


def _directed(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("a").alias("u"), F.col("b").alias("v")).unionByName(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v"))
    )


def _large_star(edges: DataFrame, tasks: int) -> DataFrame:
    d = _directed(edges)
    m = d.groupBy("u").agg(F.min("v").alias("mv")).select(
        "u", F.least(F.col("u"), F.col("mv")).alias("m")
    )
    out = d.filter(F.col("v") > F.col("u")).join(m, "u").select(
        F.col("v").alias("a"), F.col("m").alias("b")
    )
    return out.coalesce(tasks).distinct().coalesce(tasks)


def _small_star(edges: DataFrame, tasks: int) -> DataFrame:
    m = edges.groupBy("a").agg(F.min("b").alias("m"))
    nbrs = edges.join(m, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b")
    return nbrs.unionByName(m.withColumnRenamed("m", "b")).coalesce(tasks).distinct().coalesce(tasks)


def _canon(edges: DataFrame) -> DataFrame:
    return edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).filter(F.col("a") != F.col("b")).distinct()


def _digest(edges: DataFrame) -> tuple:
    """Number of edges and a sum of their hashes; two rounds that agree in it are equal."""
    spread = F.xxhash64("a", "b").cast("decimal(20,0)")
    return tuple(edges.agg(F.count("*"), F.sum(spread)).first())


def connected_components(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``edges`` has columns ``a`` and ``b`` of one type; ``nodes`` has column ``node``
    (isolated nodes are labelled with themselves).  Returns ``node, component``.
    """
    spark = edges.sparkSession
    checkpoint_dir(spark)
    cur, before = _canon(edges).checkpoint(), None
    while (now := _digest(cur)) != before:
        # A shuffle leaves files for each of its tasks, which few edges do not need.
        tasks = max(spark.sparkContext.defaultParallelism, now[0] // TASK_EDGES + 1)
        before, cur = now, _small_star(_large_star(cur.coalesce(tasks), tasks), tasks).checkpoint()
    # In the converged graph every node is linked to its component's minimum, and to nothing else.
    label = cur.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.select("node").distinct().join(label, "node", "left").select(
        "node", F.coalesce(F.col("component"), F.col("node")).alias("component")
    )
