"""Reference SQL (DuckDB dialect) for the territorial and structure jobs."""

from landledger.plans.baseline_sql import BASELINE_CTES, WS_CHARS

_D = "DECIMAL(38,10)"

TERRITORY_ROLLUP_SQL = f"""
WITH {BASELINE_CTES}
SELECT 'parish' AS level, municipality, parish,
       CAST(sum(e) AS DOUBLE) AS eligible_ha, CAST(sum(coalesce(CAST(total_ha AS {_D}), 0)) AS DOUBLE) AS total_ha,
       count(*) AS n_parcels, CAST(sum(n_subparcels) AS BIGINT) AS n_subparcels,
       count(DISTINCT holding_id) AS n_holdings
FROM pr WHERE municipality IS NOT NULL AND parish IS NOT NULL GROUP BY municipality, parish
UNION ALL
SELECT 'municipality', municipality, NULL,
       CAST(sum(e) AS DOUBLE), CAST(sum(coalesce(CAST(total_ha AS {_D}), 0)) AS DOUBLE),
       count(*), CAST(sum(n_subparcels) AS BIGINT), count(DISTINCT holding_id)
FROM pr WHERE municipality IS NOT NULL GROUP BY municipality
UNION ALL
SELECT 'zone', NULL, NULL,
       CAST(coalesce(sum(e), 0) AS DOUBLE), CAST(coalesce(sum(coalesce(CAST(total_ha AS {_D}), 0)), 0) AS DOUBLE),
       count(*), CAST(coalesce(sum(n_subparcels), 0) AS BIGINT), count(DISTINCT holding_id)
FROM pr
"""

HOLDING_FRAGMENTATION_SQL = f"""
WITH {BASELINE_CTES}
SELECT holding_id, count(DISTINCT parish) AS n_parishes, count(DISTINCT municipality) AS n_municipalities
FROM pr WHERE holding_id IS NOT NULL GROUP BY holding_id
"""

FRAGMENTATION_SUMMARY_SQL = f"""
WITH {BASELINE_CTES},
f AS (SELECT holding_id, count(DISTINCT parish) AS n FROM pr WHERE holding_id IS NOT NULL GROUP BY holding_id)
SELECT count(*) AS n_holdings, avg(n) AS mean_parishes, max(n) AS max_parishes,
       CASE WHEN count(*) > 0 THEN 100.0 * count(*) FILTER (WHERE n = 1) / count(*) END AS single_parish_pct
FROM f WHERE n >= 1
"""

_BAND = """CASE WHEN eligible_ha <= 0 THEN 'none' WHEN eligible_ha < 1 THEN '0-1'
  WHEN eligible_ha < 5 THEN '1-5' WHEN eligible_ha < 20 THEN '5-20' ELSE '20+' END"""

HOLDING_SIZE_BANDS_SQL = f"""
WITH {BASELINE_CTES}
SELECT {_BAND} AS band, count(*) AS n_holdings,
       CAST(sum(CAST(eligible_ha AS {_D})) AS DOUBLE) AS eligible_ha,
       CAST(sum(CAST(total_ha AS {_D})) AS DOUBLE) AS total_ha
FROM hb GROUP BY 1
"""

TOP_HOLDINGS_SQL = f"""
WITH {BASELINE_CTES}
SELECT CAST(row_number() OVER (ORDER BY eligible_ha DESC, holding_id ASC) AS INTEGER) AS rank,
       holding_id, holding_name, eligible_ha, total_ha, seat_parish
FROM hb ORDER BY eligible_ha DESC, holding_id ASC LIMIT 20
"""

SEAT_DENSITY_SQL = f"""
WITH {BASELINE_CTES},
c AS (
  SELECT CAST(floor(CAST(round(lon * 1000000) AS BIGINT) / 10000.0) AS BIGINT) AS cell_x,
         CAST(floor(CAST(round(lat * 1000000) AS BIGINT) / 10000.0) AS BIGINT) AS cell_y,
         eligible_ha
  FROM hb WHERE lat IS NOT NULL AND lon IS NOT NULL
)
SELECT cell_x, cell_y, count(*) AS n_seats, CAST(sum(CAST(eligible_ha AS {_D})) AS DOUBLE) AS eligible_ha
FROM c GROUP BY cell_x, cell_y
"""

_SEAT_MUNI = """
sm AS (
  SELECT hb.holding_id, hb.seat_parish, hb.eligible_ha, pr.municipality AS seat_muni
  FROM hb JOIN pr ON pr.parcel_id = hb.seat_parcel_id
)"""

PARISH_LAND_USE_SHARE_SQL = f"""
WITH {BASELINE_CTES},{_SEAT_MUNI}
SELECT p.parish_id, p.parish_name, p.municipality, p.in_zone,
       (SELECT count(*) FROM pr WHERE pr.municipality = p.municipality AND pr.parish = p.parish_name) AS n_parcels,
       CAST(coalesce((SELECT sum(e) FROM pr WHERE pr.municipality = p.municipality AND pr.parish = p.parish_name), 0) AS DOUBLE) AS eligible_ha,
       100.0 * CAST(coalesce((SELECT sum(e) FROM pr WHERE pr.municipality = p.municipality AND pr.parish = p.parish_name), 0) AS DOUBLE) / p.land_area_ha AS eligible_share_pct,
       (SELECT count(*) FROM sm WHERE sm.seat_muni = p.municipality AND sm.seat_parish = p.parish_name) AS n_seats
FROM parishes p
"""

ZONE_SEAT_HOLDINGS_SQL = f"""
WITH {BASELINE_CTES},{_SEAT_MUNI}
SELECT holding_id, seat_muni AS municipality, seat_parish, eligible_ha
FROM sm
WHERE EXISTS (SELECT 1 FROM parishes p WHERE p.in_zone AND p.municipality = sm.seat_muni
              AND p.parish_name = sm.seat_parish)
"""

CLASS_AREA_BY_MUNICIPALITY_SQL = f"""
WITH {BASELINE_CTES}
SELECT pr.municipality, j.cover_class, count(*) AS n_rows,
       CAST(coalesce(sum(CAST(j.sub_area_ha AS {_D})), 0) AS DOUBLE) AS area_ha,
       coalesce(j.cover_class IN (SELECT class_name FROM cover_classes WHERE eligible), false) AS eligible
FROM joined j JOIN pr USING (parcel_id)
WHERE j.cover_class IS NOT NULL
GROUP BY pr.municipality, j.cover_class
"""

HOLDING_CLASS_MIX_SQL = f"""
WITH {BASELINE_CTES},
m AS (
  SELECT pr.holding_id, j.cover_class, coalesce(sum(CAST(j.sub_area_ha AS {_D})), 0) AS a
  FROM joined j JOIN pr USING (parcel_id)
  WHERE j.cover_class IS NOT NULL AND pr.holding_id IS NOT NULL
  GROUP BY pr.holding_id, j.cover_class
)
SELECT holding_id, cover_class, CAST(a AS DOUBLE) AS area_ha,
       CASE WHEN sum(a) OVER (PARTITION BY holding_id) <> 0
            THEN CAST(a AS DOUBLE) / CAST(sum(a) OVER (PARTITION BY holding_id) AS DOUBLE) END AS share
FROM m
"""

APPROX_DISTINCT_EXACT_SQL = """
SELECT parish, CAST(count(DISTINCT holder_tax_no) AS DOUBLE) AS est_holdings, count(*) AS n_rows
FROM parcels WHERE parish IS NOT NULL AND holder_tax_no IS NOT NULL GROUP BY parish
"""

HOT_PARCEL_KEYS_EXACT_SQL = f"""
WITH k AS (SELECT trim(parcel_ref, {WS_CHARS}) AS parcel_id FROM subparcels WHERE parcel_ref IS NOT NULL)
SELECT parcel_id, count(*) AS est_rows FROM k GROUP BY parcel_id
HAVING count(*) >= 0.0075 * (SELECT count(*) FROM k)
"""
