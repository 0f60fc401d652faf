"""Reference SQL (DuckDB dialect) for the baseline stages.

These statements restate what each baseline stage returns in plain relational
terms - a materialised parcel x patch join, window ranks, vertex rows with a
``lead`` for the shoelace sums - over views named after the input tables.
The test suite runs them in DuckDB and compares with the Spark jobs, whose
plans are built differently (pre-aggregated joins, ``min_by`` picks and
higher-order functions over nested geometry).
"""

from landledger.functions.geo import PT_TM06
from landledger.functions.text import WHITE_SPACE


def _sql_string(s: str) -> str:
    return "(" + " || ".join(f"chr({ord(ch)})" for ch in s) + ")"


_K = PT_TM06.consts
_S = PT_TM06.k0 * _K["A"]
_B = _K["beta"]
_D = _K["delta"]


def _series(fn, arg, coeffs, other=None, other_fn=None):
    terms = []
    for j, c in enumerate(coeffs, start=1):
        t = f"{c!r} * {fn}({2 * j} * {arg})"
        if other is not None:
            t += f" * {other_fn}({2 * j} * {other})"
        terms.append(t)
    return " + ".join(terms)


WS_CHARS = _sql_string(WHITE_SPACE)

# Parcel centroid (lat, lon) per object_id: vertices as rows, projected,
# shifted to the first vertex, shoelace sums per ring, holes negative.
def parcel_points_sql(source: str = "parcels") -> str:
    """CTEs ending in ``parcel_points(object_id, lat, lon)`` over ``source``."""
    return _POINTS_TEMPLATE.replace("__SOURCE__", source)


_POINTS_TEMPLATE = f"""
polys AS (
  SELECT object_id, unnest(geom) AS poly, unnest(generate_series(1, len(geom))) AS pi
  FROM __SOURCE__ WHERE geom IS NOT NULL AND object_id IS NOT NULL
),
rings AS (
  SELECT object_id, pi, unnest(poly) AS ring, unnest(generate_series(1, len(poly))) AS ri FROM polys
),
verts AS (
  SELECT object_id, pi, ri, unnest(ring) AS v, unnest(generate_series(1, len(ring))) AS vi FROM rings
),
norm AS (
  SELECT object_id, pi, ri, vi,
         v[2] / {_S!r} + {_K['xi0']!r} AS xi, v[1] / {_S!r} AS eta
  FROM verts
),
sph AS (
  SELECT object_id, pi, ri, vi,
         xi - ({_series('sin', 'xi', _B, 'eta', 'cosh')}) AS xp,
         eta - ({_series('cos', 'xi', _B, 'eta', 'sinh')}) AS ep
  FROM norm
),
conf AS (
  SELECT object_id, pi, ri, vi,
         asin(sin(xp) / cosh(ep)) AS chi, atan2(sinh(ep), cos(xp)) AS lam
  FROM sph
),
deg AS (
  SELECT object_id, pi, ri, vi,
         degrees(lam) + {PT_TM06.lon0!r} AS x,
         degrees(chi + {_series('sin', 'chi', _D)}) AS y
  FROM conf
),
shifted AS (
  SELECT object_id, pi, ri, vi,
         x - first_value(x) OVER (PARTITION BY object_id ORDER BY pi, ri, vi) AS x,
         y - first_value(y) OVER (PARTITION BY object_id ORDER BY pi, ri, vi) AS y,
         first_value(x) OVER (PARTITION BY object_id ORDER BY pi, ri, vi) AS ox,
         first_value(y) OVER (PARTITION BY object_id ORDER BY pi, ri, vi) AS oy
  FROM deg
),
edges AS (
  SELECT object_id, pi, ri, ox, oy, x AS x0, y AS y0,
         coalesce(lead(x) OVER w, first_value(x) OVER w) AS x1,
         coalesce(lead(y) OVER w, first_value(y) OVER w) AS y1
  FROM shifted
  WINDOW w AS (PARTITION BY object_id, pi, ri ORDER BY vi)
),
ring_sums AS (
  SELECT object_id, pi, ri, any_value(ox) AS ox, any_value(oy) AS oy,
         sum(x0 * y1 - x1 * y0) AS c,
         sum((x0 + x1) * (x0 * y1 - x1 * y0)) AS sx,
         sum((y0 + y1) * (x0 * y1 - x1 * y0)) AS sy
  FROM edges GROUP BY object_id, pi, ri
),
points AS (
  SELECT object_id,
         sum(CASE WHEN ri = 1 THEN 1 ELSE -1 END * abs(c)) AS w,
         sum(CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(c) * sx) AS mx,
         sum(CASE WHEN ri = 1 THEN 1 ELSE -1 END * sign(c) * sy) AS my,
         any_value(ox) AS ox, any_value(oy) AS oy
  FROM ring_sums GROUP BY object_id
),
parcel_points AS (
  SELECT object_id,
         CASE WHEN w <> 0 THEN round_even(my / (3 * w) + oy, 6) END AS lat,
         CASE WHEN w <> 0 THEN round_even(mx / (3 * w) + ox, 6) END AS lon
  FROM points
)"""

PARCEL_POINTS_SQL = parcel_points_sql()

CONFORMED_SQL = f"""
pc AS (
  SELECT p.object_id, trim(p.parcel_ref, {WS_CHARS}) AS parcel_id,
         p.holder_tax_no AS holding_id, p.holder_name AS holding_name,
         p.parcel_no AS parcel_name,
         CASE WHEN isnan(p.area_ha) THEN NULL ELSE p.area_ha END AS total_ha,
         p.parish, p.municipality, pp.lat, pp.lon
  FROM parcels p LEFT JOIN parcel_points pp USING (object_id)
),
sc AS (
  SELECT trim(s.parcel_ref, {WS_CHARS}) AS parcel_id, s.subparcel_no, s.cover_class,
         CASE WHEN isnan(s.area_ha) THEN NULL ELSE s.area_ha END AS sub_area_ha,
         coalesce(s.cover_class IN (SELECT class_name FROM cover_classes WHERE eligible), false) AS eligible
  FROM subparcels s
),
joined AS (
  SELECT pc.object_id, pc.parcel_id, sc.subparcel_no, sc.cover_class, sc.sub_area_ha,
         coalesce(sc.eligible, false) AS eligible
  FROM pc LEFT JOIN sc ON pc.parcel_id = sc.parcel_id
  WHERE pc.parcel_id IS NOT NULL
),
pr AS (
  SELECT j.parcel_id,
         arg_min(pc.holding_id, pc.object_id) FILTER (WHERE pc.holding_id IS NOT NULL) AS holding_id,
         arg_min(pc.holding_name, pc.object_id) FILTER (WHERE pc.holding_name IS NOT NULL) AS holding_name,
         arg_min(pc.parcel_name, pc.object_id) FILTER (WHERE pc.parcel_name IS NOT NULL) AS parcel_name,
         arg_min(pc.total_ha, pc.object_id) FILTER (WHERE pc.total_ha IS NOT NULL) AS total_ha,
         arg_min(pc.parish, pc.object_id) FILTER (WHERE pc.parish IS NOT NULL) AS parish,
         arg_min(pc.municipality, pc.object_id) FILTER (WHERE pc.municipality IS NOT NULL) AS municipality,
         arg_min(pc.lat, pc.object_id) FILTER (WHERE pc.lat IS NOT NULL) AS lat,
         arg_min(pc.lon, pc.object_id) FILTER (WHERE pc.lon IS NOT NULL) AS lon,
         coalesce(sum(CASE WHEN j.eligible THEN CAST(j.sub_area_ha AS DECIMAL(38,10)) END), 0) AS e,
         count(j.subparcel_no) AS n_subparcels,
         count(*) FILTER (WHERE j.eligible) AS n_eligible_subparcels
  FROM joined j JOIN pc ON pc.object_id = j.object_id
  GROUP BY j.parcel_id
),
hp AS (
  SELECT holding_id, parish, sum(e) AS e,
         sum(coalesce(CAST(total_ha AS DECIMAL(38,10)), 0)) AS t, count(*) AS n,
         row_number() OVER (PARTITION BY holding_id ORDER BY sum(e) DESC,
             sum(coalesce(CAST(total_ha AS DECIMAL(38,10)), 0)) DESC, parish COLLATE "binary" ASC) AS rnk
  FROM pr WHERE holding_id IS NOT NULL AND parish IS NOT NULL
  GROUP BY holding_id, parish
),
dom AS (SELECT holding_id, parish AS seat_parish, e, t, n FROM hp WHERE rnk = 1),
cand AS (
  SELECT pr.*, row_number() OVER (PARTITION BY pr.holding_id ORDER BY pr.e DESC,
         pr.total_ha DESC NULLS LAST, pr.parcel_id COLLATE "binary" ASC) AS rnk
  FROM pr JOIN dom ON pr.holding_id = dom.holding_id AND pr.parish = dom.seat_parish
),
seat AS (
  SELECT holding_id,
         arg_min(parcel_id, rnk) AS seat_parcel_id,
         arg_min(e, rnk) AS seat_e,
         arg_min(parcel_name, rnk) FILTER (WHERE parcel_name IS NOT NULL) AS seat_parcel_name,
         arg_min(total_ha, rnk) FILTER (WHERE total_ha IS NOT NULL) AS seat_parcel_total_ha,
         arg_min(lat, rnk) FILTER (WHERE lat IS NOT NULL) AS lat,
         arg_min(lon, rnk) FILTER (WHERE lon IS NOT NULL) AS lon
  FROM cand GROUP BY holding_id
),
tot AS (
  SELECT holding_id,
         arg_min(holding_name, parcel_id COLLATE "binary") FILTER (WHERE holding_name IS NOT NULL) AS holding_name,
         sum(e) AS e, sum(coalesce(CAST(total_ha AS DECIMAL(38,10)), 0)) AS t,
         count(*) AS n_parcels,
         count(*) FILTER (WHERE n_eligible_subparcels > 0) AS n_eligible_parcels,
         sum(n_subparcels) AS n_subparcels, sum(n_eligible_subparcels) AS n_eligible_subparcels
  FROM pr WHERE holding_id IS NOT NULL GROUP BY holding_id
)"""

PARCEL_ROLLUP_SQL = f"""
WITH {PARCEL_POINTS_SQL},{CONFORMED_SQL}
SELECT parcel_id, holding_id, holding_name, parcel_name, total_ha, parish, municipality,
       lat, lon, CAST(e AS DOUBLE) AS eligible_ha,
       CAST(round_even(CAST(total_ha AS DECIMAL(38,10)) - e, 4) AS DOUBLE) AS non_eligible_ha,
       CAST(n_subparcels AS BIGINT) AS n_subparcels,
       CAST(n_eligible_subparcels AS BIGINT) AS n_eligible_subparcels
FROM pr
"""

_HB_SELECT = """
SELECT tot.holding_id, tot.holding_name,
       CAST(tot.e AS DOUBLE) AS eligible_ha, CAST(tot.t AS DOUBLE) AS total_ha,
       CAST(round_even(tot.t - tot.e, 4) AS DOUBLE) AS non_eligible_ha,
       CASE WHEN tot.t <> 0 THEN round_even(CAST(tot.e AS DOUBLE) / CAST(tot.t AS DOUBLE) * 100 * 100, 0) / 100 END AS eligible_pct,
       CAST(tot.n_parcels AS BIGINT) AS n_parcels,
       CAST(tot.n_eligible_parcels AS BIGINT) AS n_eligible_parcels,
       CAST(tot.n_subparcels AS BIGINT) AS n_subparcels,
       CAST(tot.n_eligible_subparcels AS BIGINT) AS n_eligible_subparcels,
       dom.seat_parish, CAST(dom.e AS DOUBLE) AS seat_parish_eligible_ha,
       CAST(dom.t AS DOUBLE) AS seat_parish_total_ha, CAST(dom.n AS BIGINT) AS seat_parish_n_parcels,
       seat.seat_parcel_id, seat.seat_parcel_name, CAST(seat.seat_e AS DOUBLE) AS seat_parcel_eligible_ha,
       seat.seat_parcel_total_ha, seat.lat, seat.lon
FROM tot LEFT JOIN dom USING (holding_id) LEFT JOIN seat USING (holding_id)
"""

# CTEs ending with ``hb``: the holdings baseline, for queries built on it.
BASELINE_CTES = f"{PARCEL_POINTS_SQL},{CONFORMED_SQL},\nhb AS ({_HB_SELECT})"

HOLDINGS_BASELINE_SQL = f"WITH {BASELINE_CTES}\nSELECT * FROM hb"
