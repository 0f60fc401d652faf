"""Identity clusters against union-find; approximate queries within their bounds."""

import math
import re
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql import functions as F

from landledger.operators.graph import connected_components
from landledger.plans import integration as IN
from landledger.session import checkpoint_dir
from tests.conftest import scale_dir


def _tax(ref):
    if ref is None:
        return None
    d = re.sub(r"[^0-9]", "", ref)
    return int(d) if len(d) == 9 else None


def _brute_clusters(rows):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for farm, ref in rows:
        find(("F", farm))
        t = _tax(ref)
        if t is not None:
            a, b = find(("F", farm)), find(("T", t))
            parent[a] = b
    comps = {}
    for node in list(parent):
        comps.setdefault(find(node), []).append(node)
    out = {}
    for members in comps.values():
        farms = sorted(m[1] for m in members if m[0] == "F")
        taxes = [m for m in members if m[0] == "T"]
        for f in farms:
            out[f] = (farms[0], len(farms), len(taxes))
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_identity_clusters_match_union_find(spark, folder):
    data = scale_dir(folder)
    rows = [(r.farm_code, r.tax_ref) for r in spark.read.parquet(f"{data}/field_plots.parquet").collect()]
    got = {r.farm_code: (r.cluster_id, r.n_farms, r.n_tax_numbers) for r in IN.holding_identity_clusters(spark, data).collect()}
    assert got == _brute_clusters(rows)


def test_few_edges_take_few_tasks(spark):
    checkpoint_dir(spark)
    folder = Path(urlparse(spark.sparkContext.getCheckpointDir()).path)
    cores, before = spark.sparkContext.defaultParallelism, set(folder.glob("rdd-*"))
    settings = {"spark.sql.shuffle.partitions": str(8 * cores), "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    old = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        edges = spark.range(40).select(F.col("id").alias("a"), (F.col("id") + 1).alias("b"))
        found = connected_components(edges, spark.range(41).withColumnRenamed("id", "node"))
        assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)}
    finally:
        for name, value in old.items():
            spark.conf.set(name, value)
    parts = [len(list(rdd.glob("part-*"))) for rdd in set(folder.glob("rdd-*")) - before]
    assert len(parts) > 2 and sum(n > cores for n in parts) <= 1  # the given edges, and then each round


def test_long_chain_is_one_component(spark):
    # A made-up path graph 0-1-2-...-199: one component labelled "n000".
    edges = spark.createDataFrame([(f"n{i:03d}", f"n{i + 1:03d}") for i in range(199)], "a string, b string")
    nodes = spark.createDataFrame([(f"n{i:03d}",) for i in range(200)] + [("zz",)], "node string")
    comp = {r.node: r.component for r in connected_components(edges, nodes).collect()}
    assert set(comp[f"n{i:03d}"] for i in range(200)) == {"n000"} and comp["zz"] == "zz"
