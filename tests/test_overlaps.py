"""Overlap jobs against all pairs of the odd tables, and on small made-up maps."""

import itertools

import numpy as np
import pyarrow as pa
import pytest
from landledger.operators import field

OUTLINES = "source string, id long, geom array<array<array<array<double>>>>"


def box(x0, y0, x1, y1):
    return [[[[float(x), float(y)] for x, y in ((x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0))]]]


def bounds(geom):
    vertices = np.array([v for polygon in geom for ring in polygon for v in ring])
    return *vertices.min(0), *vertices.max(0)


def test_farms_are_linked_by_tax_number_then_land(spark):
    visits = spark.createDataFrame([
        ("a", 2), ("a", 1), ("a", 2), ("b", 3), ("b", 1), ("c", None), ("d", None), ("e", None)], "farm_code string, holding_id long")
    land = spark.createDataFrame([
        ("a", 9, 5.0), ("c", 8, 1.0), ("c", 7, 0.5), ("c", 7, 0.5), ("d", None, 4.0)], "farm_code string, holding_id long, overlap_ha double")
    known = spark.createDataFrame([(2,), (7,), (7,), (None,)], "holding_id long")
    assert sorted(map(tuple, field.farm_holding_crosswalk(visits, land, known).collect())) == [
        ("a", 2, "tax", None, True), ("b", 1, "tax", None, False), ("c", 7, "land", 1.0, True),
        ("d", None, "none", None, False), ("e", None, "none", None, False)]
