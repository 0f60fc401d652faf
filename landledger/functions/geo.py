"""Geometry as column expressions.

Geometries are nested arrays ``array<array<array<array<double>>>>``:
polygons -> rings (the first is the outer ring, the rest are holes) ->
vertices -> ``[x, y]``.  No geometry library is involved; every function
builds a Catalyst expression from higher-order functions (``transform``,
``zip_with``, ``aggregate``), so the work runs inside the executors' JVMs
next to the scan, before any shuffle.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


@dataclass(frozen=True)
class TransverseMercator:
    """Transverse Mercator projection on an ellipsoid.

    The inverse uses the Krueger series in the third flattening ``n`` as
    written by Karney (2011), "Transverse Mercator with an accuracy of a few
    nanometers", J. Geodesy 85; terms to ``n**4`` keep the error far below a
    millimetre inside a national grid.
    """

    a: float
    inv_f: float
    lat0: float
    lon0: float
    k0: float = 1.0
    false_easting: float = 0.0
    false_northing: float = 0.0
    consts: dict = field(init=False, repr=False, compare=False, hash=False)

    def __post_init__(self):
        f = 1.0 / self.inv_f
        n = f / (2.0 - f)
        e = math.sqrt(f * (2.0 - f))
        n2, n3, n4 = n * n, n**3, n**4
        rect = self.a / (1.0 + n) * (1.0 + n2 / 4.0 + n4 / 64.0)
        alpha = (
            n / 2 - 2 * n2 / 3 + 5 * n3 / 16 + 41 * n4 / 180,
            13 * n2 / 48 - 3 * n3 / 5 + 557 * n4 / 1440,
            61 * n3 / 240 - 103 * n4 / 140,
            49561 * n4 / 161280,
        )
        beta = (
            n / 2 - 2 * n2 / 3 + 37 * n3 / 96 - n4 / 360,
            n2 / 48 + n3 / 15 - 437 * n4 / 1440,
            17 * n3 / 480 - 37 * n4 / 840,
            4397 * n4 / 161280,
        )
        delta = (
            2 * n - 2 * n2 / 3 - 2 * n3 + 116 * n4 / 45,
            7 * n2 / 3 - 8 * n3 / 5 - 227 * n4 / 45,
            56 * n3 / 15 - 136 * n4 / 35,
            4279 * n4 / 630,
        )
        phi0 = math.radians(self.lat0)
        s0 = math.sin(phi0)
        chi0 = math.asin(math.tanh(math.atanh(s0) - e * math.atanh(e * s0)))
        xi0 = chi0 + sum(al * math.sin(2 * (j + 1) * chi0) for j, al in enumerate(alpha))
        object.__setattr__(
            self,
            "consts",
            {"A": rect, "alpha": alpha, "beta": beta, "delta": delta, "xi0": xi0, "e": e},
        )

    def inverse_vertices(self, ring: Column) -> Column:
        """``array<[x, y]>`` in metres -> ``array<[lon, lat]>`` in degrees."""
        c = self.consts
        scale = self.k0 * c["A"]
        beta, delta = c["beta"], c["delta"]
        fe, fn, xi0 = self.false_easting, self.false_northing, c["xi0"]

        # Stage 1: normalised coordinates on the rectifying sphere.
        s1 = F.transform(
            ring,
            lambda v: F.struct(
                ((v.getItem(1) - F.lit(fn)) / F.lit(scale) + F.lit(xi0)).alias("xi"),
                ((v.getItem(0) - F.lit(fe)) / F.lit(scale)).alias("eta"),
            ),
        )

        # Stage 2: remove the Krueger series to get the spherical coordinates.
        def stage2(s):
            xi, eta = s["xi"], s["eta"]
            dxi = sum(
                F.lit(b) * F.sin(F.lit(2.0 * (j + 1)) * xi) * F.cosh(F.lit(2.0 * (j + 1)) * eta)
                for j, b in enumerate(beta)
            )
            deta = sum(
                F.lit(b) * F.cos(F.lit(2.0 * (j + 1)) * xi) * F.sinh(F.lit(2.0 * (j + 1)) * eta)
                for j, b in enumerate(beta)
            )
            return F.struct((xi - dxi).alias("xi"), (eta - deta).alias("eta"))

        s2 = F.transform(s1, stage2)

        # Stage 3: conformal latitude and longitude offset.
        s3 = F.transform(
            s2,
            lambda s: F.struct(
                F.asin(F.sin(s["xi"]) / F.cosh(s["eta"])).alias("chi"),
                F.atan2(F.sinh(s["eta"]), F.cos(s["xi"])).alias("lam"),
            ),
        )

        # Stage 4: conformal -> geodetic latitude, radians -> degrees.
        def stage4(s):
            chi = s["chi"]
            phi = chi + sum(
                F.lit(d) * F.sin(F.lit(2.0 * (j + 1)) * chi) for j, d in enumerate(delta)
            )
            return F.array(
                F.degrees(s["lam"]) + F.lit(self.lon0),
                F.degrees(phi),
            )

        return F.transform(s3, stage4)


def _dms(deg: int, minutes: int, seconds: float) -> float:
    return deg + minutes / 60.0 + seconds / 3600.0


# Portuguese national grid (ETRS89 / PT-TM06): GRS80 ellipsoid, origin
# 39 deg 40' 05.73" N, 8 deg 07' 59.19" W, scale 1, no false easting or
# northing.  ETRS89 is taken as WGS84 (no datum shift).
PT_TM06 = TransverseMercator(
    a=6378137.0,
    inv_f=298.257222101,
    lat0=_dms(39, 40, 5.73),
    lon0=-_dms(8, 7, 59.19),
)


def reproject_geom(geom: Column | str, projection: TransverseMercator = PT_TM06) -> Column:
    """Every vertex to WGS84 ``[lon, lat]``; nesting, order and counts are kept."""
    g = _col(geom)
    return F.transform(
        g, lambda poly: F.transform(poly, lambda ring: projection.inverse_vertices(ring))
    )


def let(value: Column, body) -> Column:
    """Evaluate ``value`` once and pass it to ``body`` as a lambda variable.

    Catalyst may inline a projected column into every place that references
    it; for a geometry that would repeat a whole-outline computation per
    vertex.  Binding it through a one-element ``transform`` evaluates it once.
    """
    return F.transform(F.array(value), body).getItem(0)


def _first_vertex(g: Column) -> tuple[Column, Column]:
    v = F.try_element_at(F.try_element_at(F.try_element_at(g, F.lit(1)), F.lit(1)), F.lit(1))
    return F.try_element_at(v, F.lit(1)), F.try_element_at(v, F.lit(2))


def _ring_moments(ring: Column, ox: Column, oy: Column) -> Column:
    """Shoelace sums of one ring, relative to the origin ``(ox, oy)``.

    Returns ``struct(c, sx, sy)`` with ``c`` twice the signed area and
    ``sx``/``sy`` the first-moment sums (centroid = ``sx / (3c)``).  The ring
    is closed on itself, so an explicitly closed ring adds a zero edge.
    """
    nxt = F.concat(F.slice(ring, 2, F.size(ring)), F.slice(ring, 1, 1))

    def edge(a, b):
        x0, y0 = a.getItem(0) - ox, a.getItem(1) - oy
        x1, y1 = b.getItem(0) - ox, b.getItem(1) - oy
        cr = x0 * y1 - x1 * y0
        return F.struct(cr.alias("c"), ((x0 + x1) * cr).alias("sx"), ((y0 + y1) * cr).alias("sy"))

    zero = F.struct(
        F.lit(0.0).alias("c"), F.lit(0.0).alias("sx"), F.lit(0.0).alias("sy")
    )
    return F.aggregate(
        F.zip_with(ring, nxt, edge),
        zero,
        lambda acc, e: F.struct(
            (acc["c"] + e["c"]).alias("c"),
            (acc["sx"] + e["sx"]).alias("sx"),
            (acc["sy"] + e["sy"]).alias("sy"),
        ),
    )


def centroid_lonlat(geom: Column | str) -> Column:
    """Area-weighted planar centroid as ``struct(lon, lat)``, unrounded.

    Each polygon's first ring counts with positive area and its holes with
    negative area, whatever their winding; the centroid is the area-weighted
    mean of the ring centroids over all polygons.  Coordinates are shifted to
    the geometry's first vertex before the sums so that small parcels keep
    their precision.  Null geometry, empty geometry or zero total area give a
    null point.  Pass a column (not an inline expression) so the geometry is
    evaluated once.
    """
    return let(_col(geom), _centroid_of)


def _centroid_of(g: Column) -> Column:
    ox, oy = _first_vertex(g)

    def ring_term(ring, j):
        sign = F.when(j == 0, F.lit(1.0)).otherwise(F.lit(-1.0))

        def weigh(m):
            s = sign * F.signum(m["c"])
            return F.struct(
                (sign * F.abs(m["c"])).alias("w"),
                (s * m["sx"]).alias("mx"),
                (s * m["sy"]).alias("my"),
            )

        return let(_ring_moments(ring, ox, oy), weigh)

    terms = F.flatten(F.transform(g, lambda poly: F.transform(poly, ring_term)))
    zero = F.struct(F.lit(0.0).alias("w"), F.lit(0.0).alias("mx"), F.lit(0.0).alias("my"))
    tot = F.aggregate(
        terms,
        zero,
        lambda acc, t: F.struct(
            (acc["w"] + t["w"]).alias("w"),
            (acc["mx"] + t["mx"]).alias("mx"),
            (acc["my"] + t["my"]).alias("my"),
        ),
    )

    def point(t):
        ok = t["w"] != 0
        return F.struct(
            F.when(ok, t["mx"] / (F.lit(3.0) * t["w"]) + ox).alias("lon"),
            F.when(ok, t["my"] / (F.lit(3.0) * t["w"]) + oy).alias("lat"),
        )

    return let(tot, point)


def planar_area(geom: Column | str) -> Column:
    """Planar area in the geometry's own units squared.

    Each polygon's first ring adds its absolute area and every further ring
    subtracts its absolute area, whatever the winding; polygons add up.
    """
    return let(_col(geom), _area_of)


def _area_of(g: Column) -> Column:
    ox, oy = _first_vertex(g)

    def ring_area(ring, j):
        a = F.abs(_ring_moments(ring, ox, oy)["c"]) / F.lit(2.0)
        return F.when(j == 0, a).otherwise(-a)

    areas = F.flatten(F.transform(g, lambda poly: F.transform(poly, ring_area)))
    return F.aggregate(areas, F.lit(0.0), lambda acc, x: acc + x)
