"""Projection anchors and centroid / area cases with known answers."""

import math

import pytest

from landledger.functions.geo import centroid_lonlat, planar_area, reproject_geom

GEOM = "g array<array<array<array<double>>>>"

# (x, y) metres in the national grid -> (lon, lat) degrees.
ANCHORS = [
    ((0.0, 0.0), (-8.1331083, 39.6682583)),
    ((-54000.0, 207000.0), (-8.7801468, 41.5305270)),
    ((-51000.0, 187000.0), (-8.7425153, 41.3506549)),
    ((100000.0, -250000.0), (-7.0035745, 37.4107479)),
]


def test_reprojection_anchors(spark):
    df = spark.createDataFrame([([[[[x, y]]]],) for (x, y), _ in ANCHORS], GEOM)
    out = [r.w[0][0][0] for r in df.select(reproject_geom("g").alias("w")).collect()]
    for (lon, lat), (_, (elon, elat)) in zip(out, ANCHORS):
        assert abs(lon - elon) < 6e-8 and abs(lat - elat) < 6e-8


def test_reprojection_keeps_structure(spark):
    g = [[[[0.0, 0.0], [10.0, 0.0], [10.0, 10.0], [0.0, 0.0]], [[1.0, 1.0], [2.0, 1.0], [1.0, 1.0]]], []]
    df = spark.createDataFrame([(g,), ([],)], GEOM)
    rows = df.select(reproject_geom("g").alias("w")).collect()
    w = rows[0].w
    assert [len(p) for p in w] == [2, 0] and [len(r) for r in w[0]] == [4, 3]
    assert rows[1].w == []


def _brute_centroid(geom):
    # Shoelace sums relative to the first vertex (keeps small parcels precise).
    if not geom or not geom[0] or not geom[0][0]:
        return None
    ox, oy = geom[0][0][0]
    geom = [[[[x - ox, y - oy] for x, y in ring] for ring in poly] for poly in geom]
    w = mx = my = 0.0
    for poly in geom:
        for j, ring in enumerate(poly):
            c = sx = sy = 0.0
            for i in range(len(ring)):
                x0, y0 = ring[i]
                x1, y1 = ring[(i + 1) % len(ring)]
                cr = x0 * y1 - x1 * y0
                c += cr
                sx += (x0 + x1) * cr
                sy += (y0 + y1) * cr
            sign = 1.0 if j == 0 else -1.0
            if c != 0:
                w += sign * abs(c)
                mx += sign * math.copysign(1, c) * sx
                my += sign * math.copysign(1, c) * sy
    return None if w == 0 else (mx / (3 * w) + ox, my / (3 * w) + oy)


CASES = [
    ([[[[0, 0], [2, 0], [2, 2], [0, 2], [0, 0]]]], (1.0, 1.0)),
    ([[[[0, 0], [0, 2], [2, 2], [2, 0], [0, 0]]]], (1.0, 1.0)),
    ([[[[0, 0], [3, 0], [0, 3], [0, 0]]]], (1.0, 1.0)),
    (
        [[[[0, 0], [4, 0], [4, 4], [0, 4], [0, 0]], [[0.5, 0.5], [2.5, 0.5], [2.5, 2.5], [0.5, 2.5], [0.5, 0.5]]]],
        (13 / 6, 13 / 6),
    ),
    ([[[[0, 0], [1, 0], [1, 1], [0, 1], [0, 0]]], [[[2, 0], [4, 0], [4, 2], [2, 2], [2, 0]]]], (2.5, 0.9)),
    (
        [[[[-8.7512, 41.4537], [-8.7511, 41.4537], [-8.7511, 41.4538], [-8.7512, 41.4538], [-8.7512, 41.4537]]]],
        (-8.75115, 41.45375),
    ),
    ([[[[0, 0], [1, 1], [2, 2], [0, 0]]]], None),
    ([], None),
    (None, None),
]


def _as_float(g):
    return None if g is None else [[[[float(v) for v in p] for p in r] for r in poly] for poly in g]


@pytest.mark.parametrize("geom,expected", CASES)
def test_centroid_cases(spark, geom, expected):
    df = spark.createDataFrame([(_as_float(geom),)], GEOM)
    c = df.select(centroid_lonlat("g").alias("c")).collect()[0].c
    if expected is None:
        assert c.lon is None and c.lat is None
    else:
        assert round(c.lon, 6) == round(expected[0], 6) and round(c.lat, 6) == round(expected[1], 6)
        if geom:
            bx, by = _brute_centroid(_as_float(geom))
            assert abs(c.lon - bx) < 1e-9 and abs(c.lat - by) < 1e-9


def test_planar_area(spark):
    g = [[[[0.0, 0.0], [0.0, 4.0], [4.0, 4.0], [4.0, 0.0], [0.0, 0.0]],
          [[1.0, 1.0], [2.0, 1.0], [2.0, 2.0], [1.0, 2.0], [1.0, 1.0]]],
         [[[10.0, 10.0], [12.0, 10.0], [12.0, 11.0], [10.0, 10.0]]]]
    df = spark.createDataFrame([(g,)], GEOM)
    assert df.select(planar_area("g").alias("a")).collect()[0].a == pytest.approx(15.0 + 1.0)


def test_parcel_centroids_match_brute_force(spark):
    from tests.conftest import scale_dir
    from landledger.plans import baseline as B

    data = scale_dir("sf0.001")
    got = {r.object_id: (r.lat, r.lon) for r in B.centroid(spark, data).collect()}
    wgs = {r.object_id: r.geom_wgs84 for r in B.reproject(spark, data).collect()}
    checked = 0
    for oid, g in wgs.items():
        b = _brute_centroid(g)
        lat, lon = got[oid]
        if b is None:
            assert lat is None and lon is None
        else:
            assert abs(lon - b[0]) <= 5.1e-7 and abs(lat - b[1]) <= 5.1e-7
            checked += 1
    assert checked > 100
